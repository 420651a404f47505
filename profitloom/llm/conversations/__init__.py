"""Represent conversations with shared prefixes as a trie."""
