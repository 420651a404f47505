"""Approximate aggregations for metrics whose exact values would require a full sort or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions, sum_columns
from profitloom.functions.dates import format_month
from profitloom.operators.fees import JOIN_FIELDS, order_keys
from profitloom.operators.orders import SHOP_KEY, explode_order_lines

QUANTILE_ACCURACY = 10_000
"""Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY."""

SKETCH_BITS = 14
"""HyperLogLog precision (2^14 buckets): about 0.8% standard error, and exact for small sets."""

_HAS_DATE_AND_CHANNEL = "date IS NOT NULL AND channel IS NOT NULL"


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per channel and month."""
    monthly_quantiles = (
        orders.filter(_HAS_DATE_AND_CHANNEL)
        .groupBy("channel", *alias_expressions(month="trunc(date, 'MM')"))
        .agg(
            *alias_expressions(
                orders="count(*)",
                at=f"""percentile_approx(
                double(before_refund), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})""",
            )
        )
    )
    return monthly_quantiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def estimate_distinct_variants(orders: DataFrame) -> DataFrame:
    """Estimate the distinct variants sold per shop and channel, by month and over all time.

    Line items are scanned once into a sketch per shop and month; coarser grouping sets merge them.
    """
    valid_orders = orders.filter(_HAS_DATE_AND_CHANNEL).selectExpr(
        "*", f"{format_month('date')} AS month"
    )
    lines = explode_order_lines(valid_orders, "month", *SHOP_KEY).filter(
        "variant_id IS NOT NULL"
    )
    # With this many sketches Spark uses sort-based aggregation; a leading hash key speeds up the sort.
    monthly_sketches = lines.groupBy(
        F.xxhash64("month", *SHOP_KEY), "month", *SHOP_KEY
    ).agg(
        *alias_expressions(
            line_count="count(*)", sketch=f"hll_sketch_agg(variant_id, {SKETCH_BITS})"
        )
    )
    grouping_sets = [["month", *SHOP_KEY], ["month", "channel"], SHOP_KEY, ["channel"]]
    estimates = monthly_sketches.groupingSets(grouping_sets, "month", *SHOP_KEY).agg(
        *sum_columns("line_count"),
        *alias_expressions(variants="hll_sketch_estimate(hll_union_agg(sketch))"),
    )
    return estimates.selectExpr(
        "coalesce(month, 'all') AS period",
        *SHOP_KEY,
        "line_count",
        "least(variants, line_count) AS variants",
    )


def estimate_fee_key_overlap(orders: DataFrame, routed_fees: DataFrame) -> DataFrame:
    """Estimate the distinct order keys, ledger keys and matched keys for each join field.

    The error of a sketch intersection scales with the larger set. Instead, every ledger key is
    matched against the order keys by 64-bit hash, and the matches go into a separate sketch.
    """

    def hash_join_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr("join_field", "xxhash64(join_key) AS key")

    def approx_distinct_sql(condition: str) -> str:
        sketch = f"hll_sketch_agg(IF({condition}, key, NULL), {SKETCH_BITS + 2})"
        return f"hll_sketch_estimate({sketch})"

    join_fields = orders.sparkSession.range(1).select(
        F.explode(F.lit(list(JOIN_FIELDS)))
    )
    tagged_keys = (
        hash_join_keys(order_keys(orders))
        .selectExpr("*", "1 AS sides")
        .union(hash_join_keys(routed_fees).selectExpr("*", "2"))
        .union(join_fields.selectExpr("*", "NULL", "0"))
    )
    distinct_keys = tagged_keys.groupBy("join_field", "key").agg(
        *alias_expressions(sides="bit_or(sides)")
    )
    estimates = distinct_keys.groupBy("join_field").agg(
        *alias_expressions(
            order_keys=approx_distinct_sql("sides & 1 > 0"),
            ledger_keys=approx_distinct_sql("sides & 2 > 0"),
        ),
        *alias_expressions(both=approx_distinct_sql("sides = 3")),
    )
    return estimates.selectExpr(
        "* EXCEPT (both)", "least(order_keys, ledger_keys, both) AS matched_keys"
    )
