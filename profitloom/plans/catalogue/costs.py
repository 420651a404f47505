"""Variant-to-SKU mapping, unit costs and cost of goods sold (COGS)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import costs
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output


def variant_sku_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU of each product variant."""
    return Books(spark, data_dir).variants


def product_cost_scan(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one unit cost per SKU across product exports, cleaning manually entered amounts."""
    return select_report_columns(Books(spark, data_dir, settings).product_costs)


def cost_override_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manual cost override for each SKU."""
    return select_report_columns(
        costs.get_latest_overrides(Books(spark, data_dir).input("cost_overrides"))
    )


def combo_cost(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each bundle's cost from its components, including nested bundles."""
    return select_report_columns(Books(spark, data_dir, settings).combo_costs)


def effective_cost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve each SKU's effective unit cost from exports, bundle components and overrides.

    Publishes `effective_cost` and `sku_counts`.
    """
    books = Books(spark, data_dir, settings)
    return Output(spark, out_dir).publish(
        effective_cost=books.costs,
        sku_counts=costs.sku_counts(
            books.product_costs, books.combo_costs, books.costs
        ),
    )


def order_cogs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each order's COGS and count its lines with no known cost."""
    books = Books(spark, data_dir, settings)
    return select_report_columns(costs.order_cogs(books.orders, books.variant_costs))


def missing_cost_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sold variants whose cost silently defaults to zero, inflating the margin."""
    books = Books(spark, data_dir, settings)
    return select_report_columns(
        costs.find_uncosted_variants(books.orders, books.variant_costs)
    )
