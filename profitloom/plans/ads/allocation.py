"""Ad spend allocation jobs, one per allocation method."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators.allocation import allocation_report
from profitloom.operators.orders import daily_sales
from profitloom.operators.pnl import shop_sales
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.scratch import materialize

UNPINNED_SETTINGS = replace(DEFAULTS, pinned_pages={})


def ads_prorata_allocation(
    spark: SparkSession, data_dir: str, *, settings: Settings = UNPINNED_SETTINGS
) -> DataFrame:
    """Allocate each channel's lifetime social spend to its pages by revenue, unless pinned."""
    books = Books(spark, data_dir, settings)
    revenue = materialize(shop_sales(books.orders))
    return select_report_columns(
        allocation_report(revenue, books.social_totals, None, settings.pinned_pages)
    )


def ads_daily_allocation(
    spark: SparkSession, data_dir: str, *, settings: Settings = UNPINNED_SETTINGS
) -> DataFrame:
    """Allocate daily ad spend to shops and pages.

    Social spend is prorated by revenue unless pinned. Marketplace spend is attributed directly.
    """
    books = Books(spark, data_dir, settings)
    revenue = materialize(daily_sales(books.orders))
    return select_report_columns(
        allocation_report(
            revenue, books.social_days, books.marketplace_days, settings.pinned_pages
        )
    )


def ads_pinned_allocation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate daily social spend to its pinned page, matching the daily report."""
    books = Books(spark, data_dir, settings)
    revenue = daily_sales(books.orders)
    return select_report_columns(
        allocation_report(revenue, books.social_days, None, settings.pinned_pages)
    )


def ads_direct_attribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lifetime marketplace spend and revenue per shop.

    Spend without revenue suggests a shop name mismatch.
    """
    books = Books(spark, data_dir, settings)
    return select_report_columns(
        allocation_report(shop_sales(books.orders), None, books.marketplace_totals, {})
    )
