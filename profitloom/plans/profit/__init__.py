"""Profit and loss (P&L) reports."""
