"""Detect late-arriving order updates and their impact on previously reported figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, totals
from profitloom.functions.dates import (
    date_literal,
    end_of_day,
    timestamp_to_business_date,
)
from profitloom.operators.orders import (
    SHOP_DAY_KEY,
    current_orders,
    daily_sales,
    enrich_orders,
    order_date,
)
from profitloom.settings import DEFAULTS, Settings


def lookback_rank_sql(lookback_days: int, settings: Settings = DEFAULTS) -> str:
    """Build a SQL rank that is highest for the order version a limited-lookback refresh keeps.

    Such a refresh keeps the last version fetched within `lookback_days` of the order date, falling
    back to the first version seen. The rank is independent of arrival order, so it also works in
    streaming queries.
    """
    fetch_date = timestamp_to_business_date("fetched_at", settings.utc_offset_minutes)
    is_outside_lookback = (
        f"datediff({fetch_date}, {order_date(settings)}) > {int(lookback_days)}"
    )
    return f"""IF({is_outside_lookback},
        named_struct('in_reach', false, 'seq', ~seq), named_struct('in_reach', true, 'seq', seq))"""


def find_missed_changes(
    feed: DataFrame, lookback_days: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return orders whose revenue changed after they fell outside the lookback window."""
    ranked_versions = enrich_orders(feed.filter("id IS NOT NULL"), settings).selectExpr(
        "order_id",
        "struct(seq, date, net_revenue) AS copy",
        f"{lookback_rank_sql(lookback_days, settings)} AS rank",
    )
    comparison = ranked_versions.groupBy("order_id").agg(
        *alias_expressions(limited="max_by(copy, rank)", latest="max(copy)")
    )
    return comparison.filter("limited.net_revenue != latest.net_revenue").selectExpr(
        "order_id",
        "latest.date",
        "limited.seq AS limited_seq",
        "latest.seq AS current_seq",
        "limited.net_revenue AS limited_net",
        "latest.net_revenue AS current_net",
        "limited.net_revenue - latest.net_revenue AS overstated",
    )


def find_restated_days(
    feed: DataFrame, closed_through: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return shop-days whose order count or revenue changed since the end of `closed_through`."""
    cutoff_date = date_literal(closed_through)

    def summarize_sales(versions: DataFrame, prefix: str) -> DataFrame:
        daily_totals = daily_sales(enrich_orders(current_orders(versions), settings))
        return daily_totals.filter(f"date <= {cutoff_date}").selectExpr(
            *SHOP_DAY_KEY,
            f"orders AS {prefix}_orders",
            f"gross_revenue AS {prefix}_revenue",
        )

    feed_at_close = feed.filter(
        f"fetched_at < {end_of_day(closed_through, settings.utc_offset_minutes)}"
    )
    snapshots = summarize_sales(feed_at_close, "closed").unionByName(
        summarize_sales(feed, "current"), allowMissingColumns=True
    )
    comparison = snapshots.groupBy(*SHOP_DAY_KEY).agg(
        *alias_expressions(
            closed_orders="coalesce(sum(closed_orders), 0)",
            current_orders="coalesce(sum(current_orders), 0)",
        ),
        *totals("closed_revenue", "current_revenue"),
    )
    changed = comparison.filter(
        "closed_orders != current_orders OR closed_revenue != current_revenue"
    )
    return changed.selectExpr("*", "current_revenue - closed_revenue AS revenue_change")
