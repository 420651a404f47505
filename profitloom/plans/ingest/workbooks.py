"""Ingest new spreadsheet exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import ledger
from profitloom.operators.recipes import RECIPE_COLUMNS
from profitloom.plans.books import Books
from profitloom.plans.ingest.stores import STORES
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.inputs import ensure_parallelism
from profitloom.sources.spreadsheets import read_sheets
from profitloom.sources.workbooks import (
    COMBOS_EXPORT,
    EXPENSES_EXPORT,
    PRODUCTS_EXPORT,
    ExportSpec,
    audit_export_files,
    extract_export_rows,
    explode_sheet_cells,
)

_COST_TABLES = {
    "product_costs": PRODUCTS_EXPORT,
    "recipes": COMBOS_EXPORT,
    "combo_names": COMBOS_EXPORT,
}


def materialize_sheets(books: Books, *exports: ExportSpec) -> DataFrame:
    """Materialize the sheet rows of the given export types so each file is decoded only once."""
    files_df = books.input("workbook_files").filter(
        " OR ".join(export.matches for export in exports)
    )
    return materialize(read_sheets(ensure_parallelism(files_df)))


def merge_ledger(
    books: Books, out: Output, sheets_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert new charges into `ledger_store` and return the existing and inserted charges."""
    store = out.keyed(STORES["charges"], ledger.CHARGE_KEY)
    existing_df = store.read() if store.exists() else store.replace(books.charges)
    incoming_df = ledger.deduplicate_charges(
        ledger.parse_coded_rows(extract_export_rows(sheets_df, EXPENSES_EXPORT))
    )
    new_charges_df = materialize(
        ledger.find_new_charges(materialize(incoming_df), existing_df)
    )
    store.insert(new_charges_df)
    out.publish(
        ledger_totals=books.using(
            charges=existing_df.unionByName(new_charges_df)
        ).ledger_keys,
        expense_workbook_audit=audit_export_files(sheets_df, EXPENSES_EXPORT),
    )
    return existing_df, new_charges_df


def reload_costs(books: Books, out: Output, sheets_df: DataFrame) -> Books:
    """Overwrite the cost, recipe and name stores with workbook data and return it as `Books`.

    A store is left unchanged if its export type has no accepted file.
    """
    imported_books = (
        Books(books.spark, books.data_dir, books.settings)
        .using(
            cost_rows=extract_export_rows(sheets_df, PRODUCTS_EXPORT),
            combo_rows=extract_export_rows(sheets_df, COMBOS_EXPORT),
        )
        .sharing(*_COST_TABLES)
    )

    def reload_store(table_name: str, export: ExportSpec) -> None:
        if (
            not audit_export_files(sheets_df, export)
            .filter("skip_reason IS NULL")
            .isEmpty()
        ):
            out.table(STORES[table_name]).replace(getattr(imported_books, table_name))

    audit_df = audit_export_files(sheets_df, PRODUCTS_EXPORT).union(
        audit_export_files(sheets_df, COMBOS_EXPORT)
    )
    reload_tasks = (partial(reload_store, *pair) for pair in _COST_TABLES.items())
    run_concurrently(
        books.spark, *reload_tasks, lambda: out.publish(cost_workbook_audit=audit_df)
    )
    return imported_books


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of all spreadsheet exports, plus a marker per unreadable file."""
    return explode_sheet_cells(
        read_sheets(ensure_parallelism(Books(spark, data_dir).input("workbook_files")))
    )


def expense_ledger_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the expense workbooks into typed charges, without deduplicating.

    Publishes `workbook_expenses`, and `expense_workbook_audit` with each file's row counts or
    skip reason.
    """
    sheets_df = materialize_sheets(Books(spark, data_dir), EXPENSES_EXPORT)
    charges_df = ledger.parse_coded_rows(
        extract_export_rows(sheets_df, EXPENSES_EXPORT, file_name="path")
    )
    return Output(spark, out_dir).publish(
        workbook_expenses=charges_df.withColumnRenamed("file_name", "path"),
        expense_workbook_audit=audit_export_files(sheets_df, EXPENSES_EXPORT),
    )


def expense_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new workbook charges into the stored ledger and summarize the changes per order key.

    Only charges missing from the ledger are inserted, so reruns are idempotent. Maintains
    `ledger_store`, `ledger_totals` and `expense_workbook_audit`.
    """
    books = Books(spark, data_dir, settings).allowing_absent("expense_rows")
    existing_df, new_charges_df = merge_ledger(
        books, Output(spark, out_dir), materialize_sheets(books, EXPENSES_EXPORT)
    )
    return select_report_columns(
        ledger.summarize_merge(existing_df, new_charges_df, settings)
    )


def cost_workbook_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Import the product and bundle workbooks and return the unit cost of every SKU.

    Publishes `workbook_costs`, `workbook_recipes`, `workbook_combo_names`, and
    `cost_workbook_audit` with each file's row counts or skip reason. Maintains the cost,
    recipe and name stores, which later refreshes and exports use.
    """
    books = Books(spark, data_dir, settings)
    out = Output(spark, out_dir)
    books = reload_costs(
        books, out, materialize_sheets(books, PRODUCTS_EXPORT, COMBOS_EXPORT)
    )
    return out.publish(
        workbook_costs=books.costs,
        workbook_recipes=books.recipes.selectExpr(*RECIPE_COLUMNS),
        workbook_combo_names=books.combo_names,
    )
