"""Variants, unit costs and bundles."""
