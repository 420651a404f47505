"""Refund reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import refunds
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings


def refund_events(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date and amount of each refund so it can be booked on its refund date."""
    return select_report_columns(
        refunds.refund_events(Books(spark, data_dir, settings).orders)
    )


def refund_formula_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each refunded order's refund amount under six alternative formulas."""
    return select_report_columns(
        refunds.refunds_by_formula(Books(spark, data_dir).orders)
    )


def refund_lag_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: Sequence[int] = (7, 30, 60, 365),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report refunds over time by monthly sales cohort and channel."""
    return select_report_columns(
        refunds.refund_cohorts(Books(spark, data_dir, settings).orders, within_days)
    )
