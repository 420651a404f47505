"""Run audit metrics: per-run write metrics and pipeline control totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators.costs import sku_counts
from profitloom.plans.books import Books
from profitloom.plans.ingest.stores import with_stores
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.tally import Tally

_WRITE_METRICS_SCHEMA = (
    "job string, table string, version string, figure string, value double"
)


class Run(Output):
    """An `Output` scoped to a single run that collects metrics for every table write."""

    def __init__(self, spark: SparkSession, out_dir: str | None, tally: Tally) -> None:
        super().__init__(spark, out_dir, tally)
        self.at = dt.datetime.now(dt.UTC)

    def stamped(self, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(self.at).alias("run_at"), "*")


@contextmanager
def recorded_run(
    spark: SparkSession,
    out_dir: str | None,
    job: str,
    metrics: Mapping[str, Mapping[str, str]] | None = None,
) -> Iterator[Run]:
    """Yield a `Run`; on success, upsert its row counts and monetary totals to `written_totals`."""
    run = Run(spark, out_dir, Tally(metrics))
    yield run
    metric_rows = (
        (job, write.table, write.version, metric, float(value or 0))
        for write in run.tally.writes
        for metric, value in write.figures.items()
        if write.version
    )
    history_table = run.keyed("written_totals", ["table", "version", "figure"])
    history_table.upsert(
        run.stamped(create_local_dataframe(spark, metric_rows, _WRITE_METRICS_SCHEMA))
    )


def run_control_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute counts and totals at each pipeline stage to detect missing or duplicated data.

    Stores in `stores_dir` (default: `out_dir`) take precedence over the history in `data_dir`.
    The order store is already deduplicated. Publishes the metrics with the run timestamp as
    `run_control_totals` and retains the metrics of all runs in `run_control_history`.
    """
    out = Output(spark, out_dir)
    books = with_stores(
        Books(spark, data_dir, settings), Output(spark, stores_dir or out.root)
    )
    source_orders_df = books.given.get("current_orders") or books.input("order_feed")
    books = books.allowing_absent("ad_report_files")
    books = books.ready_for_profit("daily_sales", "ad_days", "marketplace_days")
    aggregate_dfs = [
        source_orders_df.selectExpr(
            "count(*) AS order_copies", "count_if(id IS NULL) AS copies_without_id"
        ),
        books.orders.selectExpr(
            "count(*) AS orders",
            "count_if(channel IS NULL) AS orders_without_channel",
            "count_if(date IS NULL) AS orders_without_date",
        ),
        books.variants.selectExpr("count(*) AS variants"),
        sku_counts(books.product_costs, books.combo_costs, books.costs),
        books.fee_totals.selectExpr(
            "count(*) AS fee_keys", "sum(total_fee) AS ledger_fee"
        ),
        books.ad_days.selectExpr(
            "count(DISTINCT ad_id) AS ads", "sum(spend) AS social_spend"
        ),
        books.daily_pnl.selectExpr(
            "count(*) AS daily_rows", "sum(total_fee) AS reported_fee"
        ),
        books.marketplace_days.selectExpr("sum(spend) AS marketplace_spend"),
    ]
    metrics_df = reduce(DataFrame.union, map(_unpivot_metrics, aggregate_dfs))
    published_df = out.publish(
        run_control_totals=metrics_df.selectExpr("current_timestamp() AS run_at", "*")
    )
    out.keyed("run_control_history", ["run_at", "metric"]).upsert(published_df)
    return published_df.drop("run_at")


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', coalesce(double({name}), 0)" for name in figures.columns
    )
    return figures.selectExpr(
        f"stack({len(figures.columns)}, {stack_args}) AS (metric, value)"
    )
