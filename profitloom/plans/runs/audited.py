"""Full production refresh, audited with control totals before and after the run."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.numbers import sum_for_report
from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators.orders import REPORT_COLUMNS
from profitloom.plans.ads.marketplace import REPORTS_END, REPORTS_START
from profitloom.plans.books import Books
from profitloom.plans.ingest.audit import decode_all, landed_files
from profitloom.plans.ingest.stores import HISTORY_INPUTS, with_stores
from profitloom.plans.runs import export
from profitloom.plans.runs.refresh import ingest_pull, ingest_workbooks
from profitloom.plans.runs.totals import recorded_run
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.tally import Tally

_AUDIT_SCHEMA = "metric string, opening double, closing double"

# Each metric aggregates a single table that the run already writes.
METRICS = {
    "orders": {"orders": "count(*)"},
    "variant_costs": {"variants": "count(*)"},
    "costs": {"costed_skus": "count(*)"},
    "fee_totals": {"fee_keys": "count(*)", "ledger_fee": sum_for_report("total_fee")},
    "fee_match_rate": {"matched_keys": "max(IF(join_field = 'all', matched, 0))"},
    "ad_spend_daily_channel": {"ad_dates": "size(collect_set(date))"},
    "ad_lifetime": {"ads": "count(*)", "social_spend": sum_for_report("spend")},
    "ad_hierarchy_rollup": {
        "adsets": "count_if(level = 'adset')",
        "campaigns": "count_if(level = 'campaign')",
    },
    "ad_rule_violations": {"violations": "count(*)"},
    "ad_report_daily": {
        "report_days": "count(*)",
        "marketplace_spend": sum_for_report("spend"),
    },
    "ad_report_gaps": {"missing_report_days": "count(*)"},
    "channel_pnl": {"channel_rows": "count(*)"},
    "daily_pnl": {
        "daily_rows": "count(*)",
        "reported_fee": sum_for_report("total_fee"),
        "margin": sum_for_report("gross_margin_amount"),
    },
    "product_pnl": {"product_rows": "count(*)"},
    "landed_files": {
        "pages": "count_if(kind = 'api_page')",
        "rejected_pages": "count_if(kind = 'api_page' AND problem IS NOT NULL)",
    },
}


def audited_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gaps_start: dt.date = REPORTS_START,
    gaps_end: dt.date = REPORTS_END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the API pull and workbooks, republish every report, and return audit metrics.

    Each metric's `opening` value is computed from the pre-run stores, falling back to history in
    the data directory, then to empty inputs. Its `closing` value is observed during table writes.
    Both are published as `run_audit` and retained for all runs in `run_audit_history`.
    `landed_files` lists every page and workbook with its row count or rejection reason.

    Orders, costs and fees are all read before anything is written. A failing ad source or
    diagnostic is recorded in the `manifest`, and its metrics default to 0.
    """
    datasets = export.datasets(gaps_start, gaps_end)
    books = Books(spark, data_dir, settings)
    books = books.allowing_absent(
        *HISTORY_INPUTS, "api_pages", "workbook_files", "ad_report_files"
    )
    books.check("api_pages", "workbook_files")
    with recorded_run(spark, out_dir, "audited_full_refresh", METRICS) as run:
        books, opening_metrics = books.keeping("pages"), Tally(METRICS)
        stored_books = with_stores(books, run)
        (opening_books, errors), sheets_df = run_concurrently(
            spark,
            lambda: export.load(
                stored_books, opening_metrics, "charges", order_columns=REPORT_COLUMNS
            ),
            lambda: decode_all(books),
        )
        optional_tables = {
            table_name: getattr(opening_books, table_name)
            for source, table_name in export.OPTIONAL_INPUTS.items()
            if source not in errors
        }
        history_books = stored_books.using(
            charges=opening_books.charges, **optional_tables
        )

        def collect_opening_metrics(dataset: export.Dataset) -> None:
            dataset.process(
                opening_books, errors, partial(opening_metrics.measure, dataset.name)
            )

        file_audit_df = landed_files(books.without("ad_report_files"), sheets_df)
        run_concurrently(
            spark,
            # Skip ads if their history failed to load: a store initialized from the pull alone
            # would permanently mask that history.
            lambda: ingest_pull(
                history_books, run, with_ads="ad_insights" not in errors
            ),
            lambda: ingest_workbooks(history_books, run, sheets_df),
            lambda: run.publish(landed_files=file_audit_df),
            *(
                partial(collect_opening_metrics, dataset)
                for dataset in datasets
                if dataset.name in METRICS
            ),
        )
        closing_books = with_stores(books.using(**optional_tables), run)
        export.publish_datasets(*export.load(closing_books, run.tally), datasets, run)

        closing_values = run.tally.values()
        audit_rows = (
            (metric, value, closing_values[metric])
            for metric, value in opening_metrics.values().items()
        )
        audit_df = run.stamped(create_local_dataframe(spark, audit_rows, _AUDIT_SCHEMA))
        run.keyed("run_audit_history", ["run_at", "metric"]).upsert(audit_df)
        return run.publish(run_audit=audit_df).drop("run_at")
