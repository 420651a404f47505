"""Jobs that join ledger fees to orders and audit the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import fees
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output

KEY_SAMPLE_SIZE = 15


def order_fees(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's ledger fees by both join keys, distinguishing zero from unbooked fees."""
    return select_report_columns(
        Books(spark, data_dir, settings).orders_with_fees.selectExpr(
            "order_id",
            "fee_by_name",
            "fee_by_number",
            "total_fee",
            "has_fee_data",
            f"{fees.settled_revenue_sql('net_revenue')} AS revenue_recorded",
            f"{fees.settled_revenue_sql('before_refund')} AS before_refund_recorded",
        )
    )


def fee_coverage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and revenue of orders with booked fees, per month and shop."""
    return select_report_columns(
        fees.compute_fee_coverage(Books(spark, data_dir, settings).orders_with_fees)
    )


def order_fee_breakdown(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each order's fees by fee type."""
    books = Books(spark, data_dir, settings)
    return select_report_columns(
        fees.fees_by_order_and_name(books.orders, books.named_fee_totals)
    )


def fee_mix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the fees in each daily P&L row by fee type."""
    return select_report_columns(Books(spark, data_dir, settings).daily_fee_mix)


def fee_match_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of ledger keys that match an order. A drop indicates a key format change.

    Publishes `fee_match_rate` and `join_key_samples`.
    """
    books = Books(spark, data_dir, settings)
    books = books.keeping("fee_totals", current_orders=list(fees.JOIN_FIELDS))
    return Output(spark, out_dir).publish(
        fee_match_rate=fees.match_rates(books.fee_totals, books.current_orders),
        join_key_samples=fees.sample_join_keys(
            books.fee_totals, books.current_orders, KEY_SAMPLE_SIZE
        ),
    )


def join_key_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = KEY_SAMPLE_SIZE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the lexicographically first order names and ledger keys for manual format checks."""
    books = Books(spark, data_dir, settings)
    return fees.sample_join_keys(books.fee_totals, books.current_orders, size)


def fee_key_exceptions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ledger fees that the profit reports omit or count more than once."""
    books = Books(spark, data_dir, settings)
    return select_report_columns(
        fees.find_key_exceptions(books.ledger_keys, books.current_orders)
    )


def fee_estimate_unsettled(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate unsettled marketplace fees from each shop's recent fee rate."""
    orders = fees.marketplace_orders(
        Books(spark, data_dir, settings).orders_with_fees, settings
    )
    return select_report_columns(fees.estimate_unsettled_fees(orders, window_days))
