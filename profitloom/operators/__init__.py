"""Business rules implemented as DataFrame transformations, independent of storage paths."""
