"""Profit and loss reporting for a retailer with marketplace, social and point-of-sale channels."""

from profitloom.settings import Settings

__all__ = ["Settings"]
