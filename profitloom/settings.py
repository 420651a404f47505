"""Retailer-specific business settings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Accounting configuration for a retailer.

    Attributes:
        utc_offset_hours: UTC offset that defines business day boundaries.
        vat_rate: Tax charged on top of the cost shown in marketplace ad reports.
        pinned_pages: Maps a social channel to the single page that is allocated all its ad spend.
            Spend on any other channel is allocated across its pages in proportion to revenue.
        marketplace_sources: Expense sources whose document code is an order name.
        direct_sources: Expense sources whose `reference` cell ends in an order number.
        marketplace_ad_channel: The sales channel that the downloaded ad reports belong to.
        prefer_newest_export: Whether the newest export takes precedence, rather than the oldest,
            when several provide a cost, recipe or name for the same SKU.
    """

    utc_offset_hours: float = 7
    vat_rate: Decimal = Decimal("0.08")
    pinned_pages: Mapping[str, str] = field(
        default_factory=lambda: {"facebook": "Kelvuna", "instagram": "Kelvuna"}
    )
    marketplace_sources: Sequence[str] = ("shopee", "tiktokshop", "lazada")
    direct_sources: Sequence[str] = (
        "facebook",
        "instagram",
        "zalo",
        "zalo-oa",
        "admin",
        "pos",
        "other",
        "web",
    )
    marketplace_ad_channel: str = "shopee"
    prefer_newest_export: bool = False

    def __post_init__(self) -> None:
        if not -18 <= self.utc_offset_hours <= 18:
            raise ValueError(
                f"utc_offset_hours is out of range: {self.utc_offset_hours}"
            )
        if not 0 <= self.vat_rate <= 1:
            raise ValueError(
                f"vat_rate must be a fraction such as 0.08, not {self.vat_rate}"
            )
        if overlap := set(self.marketplace_sources) & set(self.direct_sources):
            raise ValueError(
                f"sources cannot be both marketplace and direct: {sorted(overlap)}"
            )

    @property
    def utc_offset_minutes(self) -> int:
        return round(self.utc_offset_hours * 60)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object containing any subset of the attributes."""
        return cls(**json.loads(text, parse_float=Decimal))


DEFAULTS = Settings()
