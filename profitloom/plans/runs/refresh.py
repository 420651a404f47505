"""Jobs that ingest API pulls and workbooks.

Each job reads the stores in `out_dir`, falling back to the history in `data_dir` for any store
that does not exist yet. Every step is idempotent, so an interrupted job can simply be rerun. A
successful run records the row counts and monetary totals of its writes in `written_totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators.ledger import FEE_COLUMNS
from profitloom.plans.books import Books
from profitloom.plans.ingest import stores
from profitloom.plans.ingest.audit import decode_all, landed_files
from profitloom.plans.ingest.pages import quarantine_pages
from profitloom.plans.ingest.stores import with_stores
from profitloom.plans.ingest.workbooks import merge_ledger, reload_costs
from profitloom.plans.profit.reports import publish_all_profit, publish_daily_pnl
from profitloom.plans.runs.totals import recorded_run
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sources.ad_reports import get_rejected_reports


def first_run_from_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bootstrap all stores from API pages, workbooks and ad reports, then publish profit tables.

    Only the API pages are required. Applies `cost_overrides.csv` if present and ignores prepared
    tables. Publishes `daily_pnl`, `channel_pnl`, `product_pnl` and `fee_mix`, and records each
    file's row count, or the reason it produced no rows, in `landed_files`. Returns `daily_pnl`.
    """
    books = stores.from_raw_inputs(Books(spark, data_dir, settings))
    books = books.allowing_absent("workbook_files", "ad_report_files")
    books.check("api_pages", "workbook_files", "cost_overrides")
    books, sheets_df = run_concurrently(
        spark, lambda: books.keeping("pages", "ad_reports"), lambda: decode_all(books)
    )
    with recorded_run(spark, out_dir, "first_run_from_raw") as run:
        run_concurrently(
            spark,
            lambda: ingest_pull(books, run),
            lambda: ingest_workbooks(books, run, sheets_df),
            lambda: run.publish(
                rejected_ad_reports=get_rejected_reports(books.ad_reports),
                landed_files=landed_files(books, sheets_df),
            ),
        )
        stores.create_missing_stores(books, run)
        return publish_all_profit(with_stores(books, run), run)


def scheduled_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the latest API pull and republish daily profit over the full history.

    Maintains the order, ad-day and variant stores, their status tables, and `rejected_pages`.
    All days are recomputed because a reloaded catalogue also changes the cost of old orders.
    """
    with recorded_run(spark, out_dir, "scheduled_report_refresh") as run:
        return publish_daily_pnl(
            _load_books_after_pull(Books(spark, data_dir, settings), run), run
        )


def workbook_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest new cost and expense workbooks, republish all profit tables and return `daily_pnl`.

    New charges are merged into the ledger. Accepted cost and bundle exports fully overwrite the
    stored ones.
    """
    with recorded_run(spark, out_dir, "workbook_report_refresh") as run:
        books = _load_stored_books(Books(spark, data_dir, settings), run)
        books.check("workbook_files")
        ingest_workbooks(books, run, decode_all(books))
        return publish_all_profit(with_stores(books, run), run)


def workbook_profit_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest workbooks, then the API pull, and return daily profit after each, tagged by `run`."""
    with recorded_run(spark, out_dir, "workbook_profit_cycle") as run:
        first_pnl_df = workbook_report_refresh(
            spark, data_dir, run.root, settings=settings
        )
        second_pnl_df = publish_all_profit(
            _load_books_after_pull(Books(spark, data_dir, settings), run), run
        )
    return first_pnl_df.selectExpr("1 AS run", "*").union(
        second_pnl_df.selectExpr("2", "*")
    )


def ingest_pull(
    books: Books, out: Output, *, with_ads: bool = True
) -> dict[str, DataFrame]:
    """Merge API pages into the stores and return the updated stores by `Books` table name."""
    merge_actions = {
        "current_orders": lambda: stores.merge_orders(books, out).after,
        "variants": lambda: stores.reload_variants(books, out)[1],
    }
    if with_ads:
        merge_actions["ad_days"] = lambda: stores.merge_ad_days(books, out).after
    results = run_concurrently(
        books.spark, *merge_actions.values(), lambda: quarantine_pages(books, out)
    )
    return dict(zip(merge_actions, results))


def ingest_workbooks(books: Books, out: Output, sheets_df: DataFrame) -> None:
    run_concurrently(
        books.spark,
        lambda: merge_ledger(books, out, sheets_df),
        lambda: reload_costs(books, out, sheets_df),
    )


def _load_stored_books(books: Books, out: Output) -> Books:
    books = with_stores(books, out).allowing_absent("ad_report_files")
    books.check_essential_inputs()
    return books


def _load_books_after_pull(books: Books, out: Output) -> Books:
    books = _load_stored_books(books, out)
    merged_tables, materialized_books = run_concurrently(
        books.spark,
        lambda: ingest_pull(books, out),
        lambda: books.keeping("costs", "marketplace_days", routed_charges=FEE_COLUMNS),
    )
    return materialized_books.using(**merged_tables)
