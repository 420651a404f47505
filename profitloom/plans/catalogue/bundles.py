"""Bundle bills of materials (BOMs) and bundle detection in orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import bundles, itemsets, recipes
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings

_BASKET_COLUMNS = ["order_id", "sku", "title", "quantity", "revenue"]


def combo_group_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each bundle sheet row's SKU and name from the populated row in its group."""
    filled = Books(spark, data_dir).filled_combo_rows
    return filled.selectExpr(
        "file_name", "row_no", "combo_alias", "combo_sku", "combo_name"
    )


def combo_bom_scan(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bundle's components, quantities and source export."""
    return select_report_columns(
        Books(spark, data_dir, settings).recipes, *recipes.RECIPE_COLUMNS
    )


def combo_name_dim(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the display name of each bundle."""
    return Books(spark, data_dir, settings).combo_names


def combo_explosion(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recursively expand each bundle into its leaf components, flagging cycles."""
    return recipes.flatten_recipes(Books(spark, data_dir, settings).recipes)


def order_sku_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order and SKU."""
    return select_report_columns(Books(spark, data_dir).baskets, *_BASKET_COLUMNS)


def combo_reassembly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the bundles and standalone products sold in each order."""
    books = Books(spark, data_dir, settings).keeping(
        "recipes", baskets=[*_BASKET_COLUMNS, "lines_in_order"]
    )
    transfers = bundles.combo_transfers(books.baskets, books.recipes)
    return select_report_columns(
        bundles.reassemble_orders(bundles.build_sales_entries(books.baskets, transfers))
    )


def bundle_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find frequent itemsets of two or three SKUs and flag those that are already bundles."""
    books = Books(spark, data_dir, settings)
    books = books.keeping("recipes", baskets=["order_id", "sku", "quantity"])
    return itemsets.find_frequent_itemsets(books.baskets, books.recipes, min_orders)
