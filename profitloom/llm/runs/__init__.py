"""Periodic runs: spans of text in which a word sequence repeats consecutively."""
