"""Approximate aggregations that trade a small, bounded error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import sketches
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate order value quantiles per channel and month."""
    return sketches.order_value_quantiles(Books(spark, data_dir, settings).orders)


def approx_assortment_sold(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct variants sold per shop and channel, monthly and overall."""
    return sketches.estimate_distinct_variants(Books(spark, data_dir, settings).orders)


def approx_fee_key_overlap(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each side's key cardinality and their overlap as a cheap check of the fee join."""
    books = Books(spark, data_dir, settings)
    return sketches.estimate_fee_key_overlap(books.current_orders, books.routed_charges)
