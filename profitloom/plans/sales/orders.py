"""Reports built from the order feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import history, orders
from profitloom.operators.orders import SHOP_DAY_KEY
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings


def order_shop_page(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's business date, channel and the shop or page parsed from its tags."""
    return Books(spark, data_dir, settings).orders.selectExpr("order_id", *SHOP_DAY_KEY)


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue, using the same breakdown as the store's own report."""
    return select_report_columns(
        Books(spark, data_dir).orders.selectExpr(
            "order_id",
            "item_revenue",
            "discount",
            "refund_value",
            "shipping_fee",
            "0D AS tax",
            "before_refund",
            "net_revenue",
            "net_revenue + shipping_fee AS total_revenue",
        )
    )


def daily_sales_refunds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue by day and shop, booking sales by order date and refunds by refund date."""
    return select_report_columns(
        orders.daily_sales(Books(spark, data_dir, settings).orders)
    )


def cancellation_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the orders and revenue retained under each policy for excluding cancellations."""
    return select_report_columns(
        orders.compare_cancellation_policies(Books(spark, data_dir).orders)
    )


def order_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, payment status and presence of a cancellation timestamp."""
    return orders.profile_statuses(Books(spark, data_dir).current_orders)


def channel_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first order seen on each channel as a sample for inspecting tags."""
    return orders.first_per_channel(Books(spark, data_dir).input("order_feed"))


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = dt.date(2026, 7, 31),
    days: int | None = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the orders a refresh on `as_of` would refetch with a lookback window of `days`."""
    recent_df = orders.filter_recent(
        Books(spark, data_dir, settings).orders, as_of, days
    )
    return select_report_columns(recent_df, "order_id", *SHOP_DAY_KEY, "net_revenue")


def lookback_missed_changes(
    spark: SparkSession, data_dir: str, *, days: int = 60, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders left with stale revenue when each refresh uses a lookback window of `days`."""
    feed_df = Books(spark, data_dir).input("order_feed")
    return select_report_columns(history.find_missed_changes(feed_df, days, settings))


def revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    closed_through: dt.date = dt.date(2026, 6, 30),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report changes to closed days since the period close at the end of `closed_through`."""
    feed_df = Books(spark, data_dir).input("order_feed")
    return select_report_columns(
        history.find_restated_days(feed_df, closed_through, settings)
    )
