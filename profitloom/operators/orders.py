"""Order deduplication, date and shop attribution, and revenue calculation.

    before_refund = item revenue - discounts
    net_revenue   = before_refund - refunds

Cancelled orders are included, matching the store's own revenue report. An order's `total_price`
includes shipping and ignores refunds, so it is never used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.functions.dates import (
    parse_business_date,
    date_literal,
    parse_date_prefix,
)
from profitloom.functions.numbers import amount, line_value, array_sum, number, total
from profitloom.operators.keyed import first_in_place, first_per_key, join_dimension
from profitloom.settings import DEFAULTS, Settings

SHOP_KEY = ["channel", "shop_page"]
SHOP_DAY_KEY = ["date", *SHOP_KEY]

PROFIT_COLUMNS = [
    "order_id",
    "name",
    "order_number",
    *SHOP_DAY_KEY,
    "before_refund",
    "net_revenue",
    "refund_events",
    "variant_ids",
    "quantities",
]
"""Enriched order columns required by the profit reports."""

REPORT_COLUMNS = [*PROFIT_COLUMNS, "prices", "titles", "item_revenue", "discount"]
"""Enriched order columns required by the profit and product reports combined."""

LINE_COLUMNS = {
    "quantity": number("quantities[pos]"),
    "revenue": line_value("prices[pos]", "quantities[pos]"),
    "title": "titles[pos]",
    "lines_in_order": "size(variant_ids)",
}
"""Line item columns available in addition to `variant_id` and `pos`."""

HAS_CANCELLATION_TIME = "coalesce(cancelled_on, '') != ''"

# Predicates for the orders that each cancellation policy keeps. Production reports use the first.
CANCELLATION_POLICIES = {
    "no_filter": "true",
    "status_cancelled_only": "NOT status <=> 'cancelled'",
    "cancelled_on_only": f"NOT {HAS_CANCELLATION_TIME}",
    "status_or_cancelled_on": f"NOT (status <=> 'cancelled' OR {HAS_CANCELLATION_TIME})",
    "financial_status_voided_only": "NOT financial_status <=> 'voided'",
}

# Tag prefixes that identify a marketplace shop or a social page. Shop tags take precedence.
SHOP_TAG = "(?:shopee|tiktok|lazada)_"
PAGE_TAG = "page_(?!id_)"


def current_orders(
    feed: DataFrame, order_by: str = "seq DESC", *, in_place: bool = False
) -> DataFrame:
    """Return the latest full record for each order. Records without an id cannot be tracked and are dropped.

    Use `in_place` deduplication only for a feed that is read directly from Parquet.
    """
    deduplicate = first_in_place if in_place else first_per_key
    return deduplicate(feed.filter("id IS NOT NULL"), ["id"], order_by)


def first_seen(feed: DataFrame) -> DataFrame:
    """Return the `seq` at which each order was first ingested."""
    return (
        feed.selectExpr("id AS order_id", "seq")
        .groupBy("order_id")
        .agg(*alias_expressions(first_seq="min(seq)"))
    )


def order_date(settings: Settings = DEFAULTS) -> str:
    """Build SQL for an order's business date. A malformed timestamp falls back to its date prefix."""
    local_date = parse_business_date("created_on", settings.utc_offset_minutes)
    return f"coalesce({local_date}, {parse_date_prefix('created_on')})"


def refund_date(refund: str, settings: Settings = DEFAULTS) -> str:
    """Build SQL for a refund's business date, or null if it has none."""
    processed_date, created_date = (
        parse_business_date(f"{refund}.{field}", settings.utc_offset_minutes)
        for field in ("processed_at", "created_on")
    )
    return f"coalesce({processed_date}, {created_date})"


def enrich_orders(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the business date, channel, shop, revenue components and `refund_events` to raw orders.

    No shuffle is needed, and Spark prunes the columns that a job does not use. Line items are
    split into one array per field, so that the scan can prune unused nested fields too.
    """
    line_refund_sql = f"""IF(line.subtotal IS NULL,
        {line_value('line.line_item.price', 'line.quantity')}, {number('line.subtotal')})"""
    refund_amount_sql = array_sum("refund.refund_line_items", "line", line_refund_sql)
    events_sql = f"""transform(refunds, (refund, pos) -> struct(
        pos AS refund_pos, refund.id AS refund_id,
        {refund_date('refund', settings)} AS refund_date, {refund_amount_sql} AS amount))"""
    return orders.selectExpr(
        "*",
        "id AS order_id",
        f"{order_date(settings)} AS date",
        "source_name AS channel",
        f"coalesce({_tag_suffix_sql(SHOP_TAG)}, {_tag_suffix_sql(PAGE_TAG)}, '') AS shop_page",
        f"{number('total_line_items_price')} AS item_revenue",
        f"{number('total_discounts')} AS discount",
        f"{array_sum('refunds', 'refund', refund_amount_sql)} AS refund_value",
        f"{array_sum('shipping_lines.price', 'price', number('price'))} AS shipping_fee",
        f"coalesce(filter({events_sql}, event -> event.amount != 0), array()) AS refund_events",
        "line_items.variant_id AS variant_ids",
        "line_items.quantity AS quantities",
        "line_items.price AS prices",
        "line_items.title AS titles",
    ).selectExpr(
        "*",
        "item_revenue - discount AS before_refund",
        f"{amount('item_revenue - discount - refund_value')} AS net_revenue",
    )


def _tag_suffix_sql(prefix: str) -> str:
    """Build SQL for the trimmed, non-empty suffix of the first comma-separated tag with `prefix`."""
    whitespace = r"\p{IsWhite_Space}"
    pattern = f",{whitespace}*+(?i:{prefix}){whitespace}*+([^,]*[^,{whitespace}])"
    # `nullif(regexp_extract(...))` would add a projection that prevents nested schema pruning.
    return f"get(regexp_extract_all(concat(',', tags), r'{pattern}', 1), 0)"


def explode_order_lines(
    orders: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per line item with `variant_id`, its index `pos` and any order or line `columns`.

    With `keep_empty`, an order without line items produces one row with a null `pos`.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return orders.selectExpr(
        "*", f"{explode_fn}(variant_ids) AS (pos, variant_id)"
    ).selectExpr(
        "variant_id",
        "pos",
        *(f"{LINE_COLUMNS.get(name, name)} AS {name}" for name in columns),
    )


def filter_recent(
    df: DataFrame, as_of: dt.date, lookback_days: int | None
) -> DataFrame:
    """Keep rows dated on or after `as_of` minus `lookback_days`. `None` keeps all history."""
    if lookback_days is None:
        return df
    return df.filter(
        f"date >= {date_literal(as_of - dt.timedelta(days=lookback_days))}"
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by day and shop, with sales on the order date and refunds on the refund date.

    Orders without a channel cannot be attributed to a shop and are excluded.
    """
    events = orders.filter("channel IS NOT NULL").selectExpr(
        "*", "explode(array_prepend(refund_events, NULL)) AS refund"
    )
    entries = events.selectExpr(
        "coalesce(refund.refund_date, date) AS date",
        *SHOP_KEY,
        "IF(refund IS NULL, 1, 0) AS orders",
        "refund.amount AS refund_amount",
        "IF(refund IS NULL, before_refund, NULL) AS before_refund",
    )
    daily_totals = entries.groupBy(*SHOP_DAY_KEY).agg(
        *sum_columns("orders"), *totals("before_refund", "refund_amount")
    )
    return daily_totals.selectExpr(
        "*", f"{amount('before_refund - refund_amount')} AS gross_revenue"
    )


def compare_cancellation_policies(orders: DataFrame) -> DataFrame:
    """Total the orders and revenue that each cancellation policy keeps and drops, in a single pass."""
    policy_structs = ", ".join(
        f"""struct('{policy}' AS policy,
            count_if({predicate}) AS kept_orders, count_if(NOT ({predicate})) AS dropped_orders,
            {total(f'IF({predicate}, net_revenue, NULL)')} AS kept_revenue,
            {total(f'IF({predicate}, NULL, net_revenue)')} AS dropped_revenue)"""
        for policy, predicate in CANCELLATION_POLICIES.items()
    )
    return orders.agg(
        *alias_expressions(outcomes=f"array({policy_structs})")
    ).selectExpr("inline(outcomes)")


def profile_statuses(orders: DataFrame) -> DataFrame:
    """Count orders by status, by payment status and by whether a cancellation time is set."""
    unpivoted = orders.selectExpr(
        f"""stack(3, 'status', status, 'financial_status', financial_status,
            'cancelled_on', IF({HAS_CANCELLATION_TIME}, 'set', 'unset')) AS (dimension, value)"""
    )
    return unpivoted.groupBy("dimension", "value").agg(
        *alias_expressions(orders="count(*)")
    )


def first_per_channel(feed: DataFrame) -> DataFrame:
    """Return the first record ingested for each channel, to show how the channel tags its orders.

    The records are identified from two narrow columns to avoid sorting long notes and tags.
    """
    first_seqs = feed.groupBy("source_name").agg(*alias_expressions(seq="min(seq)"))
    first_records = join_dimension(feed, first_seqs, "seq", "left_semi").selectExpr(
        "source_name AS channel", "seq", "id AS order_id", "name", "tags", "note"
    )
    return first_records.distinct()
