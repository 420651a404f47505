"""Audit of all raw input files, with each file's row count or rejection reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from profitloom.plans.books import Books
from profitloom.plans.ingest.workbooks import materialize_sheets
from profitloom.sources.ad_reports import IS_REPORT, audit_reports
from profitloom.sources.pages import audit_pages
from profitloom.sources.workbooks import (
    COMBOS_EXPORT,
    EXPENSES_EXPORT,
    PRODUCTS_EXPORT,
    audit_export_files,
)

_WORKBOOKS = {
    "expense_workbook": EXPENSES_EXPORT,
    "product_workbook": PRODUCTS_EXPORT,
    "combo_workbook": COMBOS_EXPORT,
}


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count or rejection reason for each API page, ad report and workbook.

    Includes files that no job reads because of their name or location.
    """
    books = Books(spark, data_dir).allowing_absent("workbook_files", "ad_report_files")
    return landed_files(books, decode_all(books))


def decode_all(books: Books) -> DataFrame:
    return materialize_sheets(books, *_WORKBOOKS.values())


def landed_files(books: Books, sheets_df: DataFrame) -> DataFrame:
    """Audit the API pages, ad reports and workbooks, given the decoded sheets in `sheets_df`."""
    is_export = " OR ".join(export.matches for export in _WORKBOOKS.values())
    audit_dfs = [
        audit_pages(books.pages).selectExpr(
            "'api_page'", "path", "nullif(status, 'ok')", "records"
        ),
        audit_reports(books.ad_reports).selectExpr(
            "'ad_report'", "path", "nullif(status, 'ok')", "coalesce(row_count, 0)"
        ),
        books.input("ad_report_files")
        .filter(f"NOT {IS_REPORT}")
        .selectExpr(
            "'ad_report'",
            "path",
            "IF(endswith(path, '.csv'), 'too_deep', 'not_csv')",
            "0",
        ),
        books.input("workbook_files")
        .filter(f"NOT ({is_export})")
        .selectExpr("'other_workbook'", "path", "'unknown_name'", "0"),
        *(
            audit_export_files(sheets_df, export).selectExpr(
                f"'{kind}'", "path", "skip_reason", "rows_kept"
            )
            for kind, export in _WORKBOOKS.items()
        ),
    ]
    return reduce(DataFrame.union, audit_dfs).toDF(
        "kind", "item", "problem", "rows_kept"
    )
