"""Allocate ad spend to shops and pages.

Social spend is only reported per channel, so it is pinned to one page or split across pages.
Marketplace spend is reported per shop and is allocated directly. Spend with no matching sales still
gets a row, so totals are preserved. Allocation is daily if spend has a `date` column, and all-time
otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.functions.numbers import AMOUNT_TYPE
from profitloom.functions.text import is_in, literal
from profitloom.operators.keyed import join_dimension
from profitloom.operators.orders import SHOP_KEY
from profitloom.operators.social_ads import CHANNELS


def allocate_direct_spend(spend: DataFrame, basis: str = "direct") -> DataFrame:
    """Allocate non-zero spend that is already attributed to a shop."""
    return spend.filter("spend != 0").selectExpr(
        *_period_columns(spend), *SHOP_KEY, f"'{basis}' AS basis", "spend AS ads_spend"
    )


def pinned_page_sql(pinned_pages: Mapping[str, str]) -> str:
    """Return SQL that looks up the page a row's `channel` is pinned to (null if unpinned)."""
    map_entries = ", ".join(
        f"{literal(channel)}, {literal(page)}" for channel, page in pinned_pages.items()
    )
    return f"try_element_at(cast(map({map_entries}) AS map<string, string>), channel)"


def allocate_pinned_spend(
    spend: DataFrame, pinned_pages: Mapping[str, str]
) -> DataFrame:
    """Allocate each pinned channel's entire spend to its page."""
    pinned_spend = spend.filter(is_in("channel", pinned_pages))
    return allocate_direct_spend(
        pinned_spend.selectExpr("*", f"{pinned_page_sql(pinned_pages)} AS shop_page"),
        "pinned",
    )


def allocate_shared_spend(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Split each channel's spend across its pages by revenue, or equally if the total is not positive.

    Channel totals are aggregated separately and joined back with an inner join, which Spark can
    broadcast or split on skew. A window or outer join would put all of a channel's pages in one task.
    """
    join_keys = [*_period_columns(spend), "channel"]
    page_revenue = revenue.selectExpr(*join_keys, "shop_page", "gross_revenue")
    channel_revenue = page_revenue.groupBy(*join_keys).agg(
        *alias_expressions(earned="sum(gross_revenue)", pages="count(*)")
    )
    channel_spend = (
        spend.filter("spend != 0")
        .selectExpr(*join_keys, "spend")
        .join(channel_revenue, join_keys, "left")
    )
    unassigned_spend = channel_spend.filter("pages IS NULL")
    return (
        join_dimension(page_revenue, channel_spend, join_keys, "inner")
        .unionByName(unassigned_spend, True)
        .selectExpr(
            *join_keys,
            "coalesce(shop_page, '') AS shop_page",
            """CASE WHEN pages IS NULL THEN 'unassigned' WHEN earned > 0 THEN 'revenue' ELSE 'equal' END
            AS basis""",
            """IF(earned > 0, try_divide(double(spend) * double(gross_revenue), double(earned)),
            double(spend) / coalesce(pages, 1)) AS ads_spend""",
        )
    )


def allocate(
    revenue: DataFrame,
    social_spend: DataFrame | None,
    marketplace_spend: DataFrame | None,
    pinned_pages: Mapping[str, str],
    spend_type: str = AMOUNT_TYPE,
) -> DataFrame:
    """Allocate social and marketplace spend, returning rows of shop, `basis` and `ads_spend`."""
    allocations = []
    if social_spend is not None and pinned_pages:
        allocations.append(allocate_pinned_spend(social_spend, pinned_pages))
    if social_spend is not None and not set(CHANNELS) <= set(pinned_pages):
        allocations.append(
            allocate_shared_spend(
                social_spend.filter(f"NOT {is_in('channel', pinned_pages)}"), revenue
            )
        )
    if marketplace_spend is not None:
        allocations.append(allocate_direct_spend(marketplace_spend))
    cast_expr = f"cast(ads_spend AS {spend_type}) AS ads_spend"
    return reduce(
        DataFrame.unionByName,
        (df.selectExpr("* EXCEPT (ads_spend)", cast_expr) for df in allocations),
    )


def allocation_report(
    revenue: DataFrame,
    social_spend: DataFrame | None,
    marketplace_spend: DataFrame | None,
    pinned_pages: Mapping[str, str],
) -> DataFrame:
    """Return unrounded allocated spend joined with each shop's gross revenue."""
    spend = allocate(revenue, social_spend, marketplace_spend, pinned_pages, "double")
    join_keys = [*_period_columns(spend), *SHOP_KEY]
    return spend.join(revenue, join_keys, "left").selectExpr(
        *join_keys, "coalesce(gross_revenue, 0) AS gross_revenue", "basis", "ads_spend"
    )


def _period_columns(spend: DataFrame) -> list[str]:
    return ["date"] if "date" in spend.columns else []
