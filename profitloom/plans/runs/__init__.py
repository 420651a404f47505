"""Scheduled end-to-end pipeline runs."""
