"""Match ledger fees to orders and measure the match quality.

Each order is joined on both name and number, and the two fees are added. The ledger is aggregated
per key before any join, so joins never fan out, even when many orders or charges share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.functions.dates import parse_day_first_date
from profitloom.functions.numbers import rounded_ratio, total
from profitloom.functions.text import is_in
from profitloom.operators.keyed import join_dimension, top_per_key
from profitloom.operators.ledger import FEE_KEY, with_fee_keys
from profitloom.operators.orders import SHOP_KEY, SHOP_DAY_KEY
from profitloom.settings import DEFAULTS, Settings

JOIN_FIELDS = {"name": "fee_by_name", "order_number": "fee_by_number"}


def order_keys(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot orders to one row per order and join key, dropping null and empty keys."""
    stack_args = ", ".join(f"'{field}', {field}" for field in JOIN_FIELDS)
    keys = orders.selectExpr(
        *extra_columns,
        f"stack({len(JOIN_FIELDS)}, {stack_args}) AS (join_field, join_key)",
    )
    return keys.filter("join_key != ''")


def join_order_fees(orders: DataFrame, fee_totals: DataFrame) -> DataFrame:
    """Join fees to orders. `has_fee_data` distinguishes a zero fee from one not yet booked."""
    for field, fee_column in JOIN_FIELDS.items():
        fees = fee_totals.filter(f"join_field = '{field}' AND join_key != ''")
        orders = join_dimension(
            orders,
            fees.selectExpr(f"join_key AS {field}", f"total_fee AS {fee_column}"),
            field,
        )
    return orders.selectExpr(
        "*",
        "coalesce(fee_by_name, 0) + coalesce(fee_by_number, 0) AS total_fee",
        "coalesce(fee_by_name, fee_by_number) IS NOT NULL AS has_fee_data",
    )


def settled_revenue_sql(revenue: str) -> str:
    """Build SQL for the fee-rate denominator: an order's revenue if its fees are booked, else 0."""
    return f"IF(has_fee_data, {revenue}, 0)"


def compute_fee_coverage(orders_with_fees: DataFrame) -> DataFrame:
    """Return total and settled order counts and pre-refund revenue per month and shop."""
    orders_with_channel = orders_with_fees.filter("channel IS NOT NULL")
    return orders_with_channel.groupBy(
        *alias_expressions(month="trunc(date, 'MM')"), *SHOP_KEY
    ).agg(
        *alias_expressions(
            orders="count(*)",
            settled_orders="count_if(has_fee_data)",
            before_refund=total("before_refund"),
            revenue_recorded=total(settled_revenue_sql("before_refund")),
        )
    )


def fees_by_order_and_name(
    orders: DataFrame, totals_by_name: DataFrame, *extra_columns: str
) -> DataFrame:
    """Sum fees by order and fee name across both join keys, keeping `extra_columns`."""
    matched = _join_fees_by_order(orders, totals_by_name, *extra_columns)
    return matched.groupBy("order_id", *extra_columns, "fee_name").agg(
        *totals("amount")
    )


def _join_fees_by_order(
    orders: DataFrame, totals_by_name: DataFrame, *extra_columns: str
) -> DataFrame:
    keys = order_keys(orders, "order_id", *extra_columns)
    return join_dimension(keys, totals_by_name, FEE_KEY, "inner").repartition(
        "order_id"
    )


def booked_fees(orders: DataFrame, totals_by_name: DataFrame) -> DataFrame:
    """Join orders to the ledger once, as the shared input for profit and the fee mix.

    Returns the fee `amount` and the number of `orders` per day, shop and fee name. Each order's
    revenue is counted once, under its first fee name.
    """
    orders_with_channel = orders.filter("channel IS NOT NULL")
    revenue_columns = ("before_refund", "net_revenue")
    matched = _join_fees_by_order(
        orders_with_channel, totals_by_name, *SHOP_DAY_KEY, *revenue_columns
    ).selectExpr(
        "*", "lag(fee_name) OVER (PARTITION BY order_id ORDER BY fee_name) AS earlier"
    )
    return matched.groupBy(*SHOP_DAY_KEY, "fee_name").agg(
        *alias_expressions(orders="count_if(NOT earlier <=> fee_name)"),
        *totals("amount"),
        *alias_expressions(
            **{
                name: total(f"IF(earlier IS NULL, {name}, NULL)")
                for name in revenue_columns
            }
        ),
    )


def fee_mix(fees: DataFrame, keys: list[str]) -> DataFrame:
    """Break down each profit row's fees by name, using the order date, not the ledger date."""
    if keys == SHOP_DAY_KEY:
        return fees.select(*keys, "fee_name", "orders", "amount")
    return fees.groupBy(*keys, "fee_name").agg(
        *sum_columns("orders"), *totals("amount")
    )


def with_fee_breakdown(
    profit: DataFrame, fees_by_name: DataFrame, keys: list[str]
) -> DataFrame:
    """Add `fee_breakdown`, a map of fee name to amount, to each profit row."""
    fee_map = (
        "map_from_entries(sort_array(collect_list(struct(fee_name, double(amount)))))"
    )
    breakdowns = fees_by_name.groupBy(*keys).agg(*alias_expressions(fees=fee_map))
    return join_dimension(profit, breakdowns, keys, match_nulls=True).selectExpr(
        "* EXCEPT (fees)", "coalesce(fees, map()) AS fee_breakdown"
    )


def with_matching_order_counts(fee_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the number of matching orders to each ledger key."""
    counts = (
        order_keys(orders)
        .groupBy(*FEE_KEY)
        .agg(*alias_expressions(matching_orders="count(*)"))
    )
    return fee_totals.join(counts, FEE_KEY, "left").fillna(0, ["matching_orders"])


def match_rates(fee_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the percentage of ledger keys that match an order, per join field and for "all"."""
    scopes = {
        **{field: f"join_field = '{field}'" for field in JOIN_FIELDS},
        "all": "true",
    }
    metric_structs = ", ".join(
        f"""struct('{scope}' AS join_field, count_if({predicate}) AS ledger_keys,
            count_if({predicate} AND matching_orders > 0) AS matched,
            {total(f'IF({predicate}, total_fee, NULL)')} AS ledger_fee)"""
        for scope, predicate in scopes.items()
    )
    metrics = with_matching_order_counts(fee_totals, orders).agg(
        *alias_expressions(scopes=f"array({metric_structs})")
    )
    return metrics.selectExpr("inline(scopes)").selectExpr(
        "join_field",
        "ledger_keys",
        "matched",
        f"{rounded_ratio('matched', 'ledger_keys', 1, times=100, if_zero='NULL')} AS match_rate",
        "ledger_fee",
    )


def find_key_exceptions(ledger_keys: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ledger fees that the reports omit ("orphan") or count more than once ("shared")."""
    return (
        with_matching_order_counts(ledger_keys, orders)
        .filter("matching_orders != 1")
        .selectExpr(
            *FEE_KEY,
            "channel",
            "IF(matching_orders = 0, 'orphan', 'shared') AS problem",
            "matching_orders",
            "total_fee",
            "total_fee * (matching_orders - 1) AS misstated_fee",
        )
    )


def monthly_corrections(
    charges: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the full ledger with the fees in the profit reports, per booking month.

    `overhead` has no order source, `unmatched_fee` matches no order with a channel, and
    `overcounted_fee` is the amount duplicated across orders that share a key. Charges are
    aggregated before the join, so each key has one row per month.
    """
    month = f"trunc({parse_day_first_date('recorded_on')}, 'MM')"
    grouped_charges = with_fee_keys(charges, settings).groupBy(
        *alias_expressions(month=month), *FEE_KEY
    )
    orders_with_channel = orders.filter("channel IS NOT NULL")
    return (
        with_matching_order_counts(
            grouped_charges.agg(*sum_columns("amount")), orders_with_channel
        )
        .groupBy("month")
        .agg(
            *alias_expressions(
                overhead=total("IF(join_field IS NULL, amount, 0)"),
                unmatched_fee=total(
                    "IF(join_field IS NOT NULL AND matching_orders = 0, amount, 0)"
                ),
                overcounted_fee=total("amount * greatest(matching_orders - 1, 0)"),
            )
        )
    )


def sample_join_keys(
    fee_totals: DataFrame, orders: DataFrame, sample_size: int
) -> DataFrame:
    """Return the first distinct order names and ledger keys, sorted as text, to compare formats."""
    names = orders.filter("name != ''").selectExpr(
        "'order_name' AS side", "name AS value"
    )
    keys = fee_totals.selectExpr("'ledger_key' AS side", "join_key AS value")
    samples = top_per_key(names.union(keys).distinct(), ["side"], "value", sample_size)
    return samples.select("side", "position", "value")


def marketplace_orders(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return marketplace orders that have a date. Marketplaces book fees only after delivery."""
    return orders.filter(
        f"date IS NOT NULL AND {is_in('channel', settings.marketplace_sources)}"
    )


def estimate_unsettled_fees(orders_with_fees: DataFrame, window_days: int) -> DataFrame:
    """Estimate unsettled fees per shop-day from the shop's fee rate over a trailing window."""
    daily_totals = orders_with_fees.groupBy(*SHOP_DAY_KEY).agg(
        *alias_expressions(
            recorded_fee=total("total_fee"),
            revenue_recorded=total(settled_revenue_sql("before_refund")),
            revenue_unrecorded=total("IF(has_fee_data, 0, before_refund)"),
        )
    )
    # Each shop now has one row per day, so window partition size is bounded by the date range.
    window = f"""(PARTITION BY channel, shop_page ORDER BY unix_date(date)
        RANGE BETWEEN {int(window_days) - 1} PRECEDING AND CURRENT ROW)"""
    fees = f"sum(recorded_fee) OVER {window}"
    revenue = f"sum(revenue_recorded) OVER {window}"
    daily_rates = daily_totals.selectExpr(
        "*",
        f"IF({revenue} > 0, try_divide(double({fees}), double({revenue})), NULL) AS fee_rate",
    )
    return daily_rates.selectExpr(
        "*", "coalesce(fee_rate * revenue_unrecorded, 0) AS estimated_fee"
    ).selectExpr("*", "recorded_fee + estimated_fee AS expected_fee")
