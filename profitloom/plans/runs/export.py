"""Production export job that publishes all profit, ad and audit tables with a manifest."""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators.ad_rules import find_ad_and_adset_violations
from profitloom.operators.fees import match_rates
from profitloom.operators.ledger import FEE_COLUMNS
from profitloom.operators.marketplace_ads import find_missing_days
from profitloom.operators.orders import REPORT_COLUMNS
from profitloom.operators.social_ads import hierarchy_totals
from profitloom.plans.ads.marketplace import REPORTS_END, REPORTS_START
from profitloom.plans.books import Books
from profitloom.plans.ingest.stores import with_stores
from profitloom.plans.runs.totals import Run, recorded_run
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.json_pages import write_json_pages
from profitloom.sinks.output import Output, sort_for_display
from profitloom.sinks.scratch import materialize
from profitloom.sinks.tally import Tally
from profitloom.sources.inputs import InputSchemaError, create_empty_input
from profitloom.sources.schemas import INPUT_SCHEMAS

log = logging.getLogger(__name__)

# Inputs whose failure does not fail the run. Materializing the mapped table forces a full read.
OPTIONAL_INPUTS = {
    "ad_insights": "ad_days",
    "ad_report_files": "marketplace_days",
    "ad_rules": "rule_sets",
    "api_pages": "listings",
    "control_totals": "control_days",
}

_ORDER_COLUMNS = [
    *REPORT_COLUMNS,
    "created_on",
    "cancelled_on",
    "status",
    "financial_status",
    "refunds",
    "refund_value",
    "shipping_fee",
]
_MANIFEST_SCHEMA = """dataset string, row_count bigint, total double, failed boolean, error string,
    json_index string, json_pages bigint"""
_HANDLED_ERRORS = (InputSchemaError, PySparkException, Py4JJavaError)

# Retryable cluster failures, unrelated to the data. Publishing zero spend would be misleading.
_CLUSTER_ERROR_PATTERN = re.compile(
    "ExecutorLostFailure|FetchFailed|OutOfMemoryError|SPARK_JOB_CANCELLED|SparkContext was shut"
)


@dataclass(frozen=True)
class Dataset:
    """Definition of a published table."""

    name: str
    build: Callable[[Books], DataFrame]
    total: str | None = None
    """Column to sum for the manifest total."""
    needs: tuple[str, ...] = ()
    """Optional inputs this table depends on. It is published empty if any of them fails."""
    essential: bool = False
    """Whether a failure of this table fails the run."""

    def process[T](
        self, books: Books, errors: dict[str, str], action: Callable[[DataFrame], T]
    ) -> tuple[T, str | None]:
        """Run `action` on the dataset and return its result and any error message.

        Falls back to an empty DataFrame if an input in `needs` or a non-essential dataset fails.
        """
        error = " | ".join(errors[source] for source in self.needs if source in errors)
        try:
            df = self.build(books)
            return action(df.limit(0) if error else df), error or None
        except _HANDLED_ERRORS as exc:
            if self.essential:
                raise
            error = _describe_or_reraise(self.name, exc)
        empty_books = Books(books.spark, books.data_dir).without(*INPUT_SCHEMAS)
        return action(self.build(empty_books).limit(0)), error


def datasets(gaps_start: dt.date, gaps_end: dt.date) -> list[Dataset]:
    margin_col = "gross_margin_amount"
    social_inputs = ("ad_insights",)
    report_inputs = ("ad_report_files",)
    return [
        Dataset("product_pnl", lambda b: b.product_pnl, margin_col, essential=True),
        Dataset("daily_pnl", lambda b: b.daily_pnl, margin_col, essential=True),
        Dataset("channel_pnl", lambda b: b.lifetime_pnl, margin_col, essential=True),
        Dataset("fee_mix", lambda b: b.daily_fee_mix, "amount", essential=True),
        Dataset("join_key_discovery", lambda b: b.key_paths, needs=("api_pages",)),
        Dataset(
            "revenue_reconciliation", lambda b: b.verdicts, needs=("control_totals",)
        ),
        Dataset("fee_match_rate", lambda b: match_rates(b.fee_totals, b.orders)),
        Dataset(
            "ad_spend_daily_channel",
            lambda b: b.social_days.drop("ads"),
            "spend",
            social_inputs,
        ),
        Dataset("ad_lifetime", lambda b: b.ads, "spend", social_inputs),
        Dataset(
            "ad_hierarchy_rollup",
            lambda b: hierarchy_totals(b.ads),
            "spend",
            social_inputs,
        ),
        Dataset(
            "ad_rule_violations",
            lambda b: find_ad_and_adset_violations(b.ads, b.rule_sets),
            "spend",
            (*social_inputs, "ad_rules"),
        ),
        Dataset(
            "ad_report_daily", lambda b: b.marketplace_days, "spend", report_inputs
        ),
        Dataset(
            "ad_report_shop_totals",
            lambda b: b.marketplace_totals,
            "spend",
            report_inputs,
        ),
        Dataset(
            "ad_report_gaps",
            lambda b: find_missing_days(b.marketplace_days, gaps_start, gaps_end),
            needs=report_inputs,
        ),
    ]


def full_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores_dir: str | None = None,
    gaps_start: dt.date = REPORTS_START,
    gaps_end: dt.date = REPORTS_END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every report over the full history as Parquet and JSON, and return the manifest.

    All inputs are validated and read before anything is published. A failed ad source or
    diagnostic results in empty tables, zero spend and an error in `manifest`. The manifest is
    written last and records each dataset's `json_index`, so a dashboard that reads through it
    never sees a partial run. Its row counts and totals are observed during the table writes.

    If `stores_dir` is set, history is read from the stores that the refresh and import jobs
    maintain there instead of from `data_dir`.
    """
    books = Books(spark, data_dir, settings)
    books = with_stores(books, Output(spark, stores_dir)) if stores_dir else books
    with recorded_run(spark, out_dir, "full_report_export") as run:
        manifest_df = publish_datasets(
            *load(books, run.tally), datasets(gaps_start, gaps_end), run
        )
    return manifest_df.selectExpr("dataset", "row_count", "total", "failed")


def load(
    books: Books,
    tally: Tally,
    *extra_tables: str,
    order_columns: Sequence[str] = _ORDER_COLUMNS,
) -> tuple[Books, dict[str, str]]:
    """Validate and read every input once, returning the books and any errors by optional input.

    Materializes the tables shared by several datasets, plus `extra_tables`.
    """
    spark, books, errors = books.spark, books.counting_into(tally), {}
    books.check_essential_inputs()

    def load_optional_input(source: str, table: str) -> DataFrame:
        try:
            if table not in books.given:
                books.check(source)
            return materialize(getattr(books, table))
        except _HANDLED_ERRORS as exc:
            errors[source] = _describe_or_reraise(source, exc)
            fallback_books = Books(
                spark, books.data_dir, **{source: create_empty_input(spark, source)}
            )
            return getattr(fallback_books, table)

    def load_essential_inputs() -> Books:
        full_tables = (
            "recipes",
            "combo_names",
            "costs",
            "variant_costs",
            "fee_totals",
            "booked_fees",
        )
        projections = {"orders": order_columns, "routed_charges": FEE_COLUMNS}
        return books.keeping(
            *full_tables, "sold_lines", "daily_costs", *extra_tables, **projections
        )

    loaded_books, *optional_dfs = run_concurrently(
        spark,
        load_essential_inputs,
        *(partial(load_optional_input, *pair) for pair in OPTIONAL_INPUTS.items()),
    )
    empty_inputs = {source: create_empty_input(spark, source) for source in errors}
    return (
        loaded_books.using(
            **dict(zip(OPTIONAL_INPUTS.values(), optional_dfs)), **empty_inputs
        ),
        errors,
    )


def publish_datasets(
    books: Books, errors: dict[str, str], selected_datasets: list[Dataset], run: Run
) -> DataFrame:
    """Publish datasets from the loaded books as tables and JSON, then publish their manifest."""
    json_dir = run.run_folder("json", run.at)

    def publish_dataset(dataset: Dataset) -> tuple:
        name = dataset.name
        published_df, error = dataset.process(
            books, errors, lambda df: run.publish(**{name: df})
        )
        json_output = write_json_pages(
            sort_for_display(name, published_df), f"{json_dir}/{name}"
        )
        metrics = run.tally.last(name)
        return (
            name,
            metrics["row_count"],
            metrics.get(dataset.total),
            bool(error),
            error,
            *json_output,
        )

    entries = run_concurrently(
        run.spark, *(partial(publish_dataset, dataset) for dataset in selected_datasets)
    )
    thresholds_df = books.rule_sets.selectExpr(
        "to_json(sort_array(collect_list(struct(*))))"
    )
    manifest_df = run.stamped(
        create_local_dataframe(run.spark, entries, _MANIFEST_SCHEMA)
    )
    manifest_df = run.publish(
        manifest=manifest_df.withColumn("rule_thresholds", thresholds_df.scalar())
    )
    write_json_pages(manifest_df, f"{json_dir}/manifest")
    return manifest_df


def _describe_or_reraise(name: str, error: Exception) -> str:
    """Log a non-fatal error and return its manifest message. Re-raise cluster failures."""
    cause = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    if _CLUSTER_ERROR_PATTERN.search(cause):
        raise error
    log.warning("%s failed and is published empty", name, exc_info=error)
    return f"{name}: {cause.strip().splitlines()[0]}"
