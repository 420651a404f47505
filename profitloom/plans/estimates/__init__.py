"""Approximations and predictions."""
