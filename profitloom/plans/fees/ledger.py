"""Jobs that deduplicate overlapping expense exports and aggregate fees by order key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import ledger
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output


def expense_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate charges across expense exports."""
    return select_report_columns(Books(spark, data_dir).charges)


def fee_routing(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each charge with its join key and the order field it joins on."""
    routed = Books(spark, data_dir, settings).routed_charges
    return select_report_columns(
        routed, "file_name", "row_no", *ledger.FEE_KEY, "source", "fee_name", "amount"
    )


def fees_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate fees by order key.

    Publishes `fees_by_key`, `fees_by_key_and_type` and `expense_file_audit`, which accounts for
    dropped rows.
    """
    books = Books(spark, data_dir, settings).keeping("charges")
    return Output(spark, out_dir).publish(
        fees_by_key=books.ledger_keys,
        fees_by_key_and_type=books.named_fee_totals,
        expense_file_audit=ledger.audit_expense_files(
            books.input("expense_rows"), books.charges, settings
        ),
    )


def fees_by_key_and_type(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate fees by order key and fee type."""
    return select_report_columns(Books(spark, data_dir, settings).named_fee_totals)


def expense_file_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the retained, duplicate and dropped rows of each expense export, with reasons.

    Publishes `expense_file_audit` and `expense_rows_by_source`.
    """
    books = Books(spark, data_dir, settings)
    return Output(spark, out_dir).publish(
        expense_file_audit=ledger.audit_expense_files(
            books.input("expense_rows"), books.charges, settings
        ),
        expense_rows_by_source=ledger.count_rows_per_source(books.coded_expenses),
    )
