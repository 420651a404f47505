"""Compressed binary storage for token ids."""
