"""Similarity joins that return each row's duplicate class and link count instead of the pairs."""
