"""Publish the channel, daily and product P&L tables as a paginated JSON feed."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators.fees import with_fee_breakdown
from profitloom.operators.orders import SHOP_KEY, SHOP_DAY_KEY
from profitloom.plans.books import Books
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.json_pages import read_json_pages, write_json_pages
from profitloom.sinks.output import Output, sort_for_display

_MANIFEST_SCHEMA = (
    "run_at timestamp, dataset string, json_index string, json_pages bigint"
)


def dashboard_json_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = 1000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the P&L tables as ordered JSON pages, then read back and return their records.

    Shop and day records include a nested fee breakdown. Every run writes to a new directory.
    `feed_manifest` points to each dataset's page index and is replaced once all pages are written.
    """
    run_at = dt.datetime.now(dt.UTC)
    out = Output(spark, out_dir)
    books = Books(spark, data_dir, settings).ready_for_all_reports()
    datasets = {
        "channel_pnl": with_fee_breakdown(
            books.lifetime_pnl, books.lifetime_fee_mix, SHOP_KEY
        ),
        "daily_pnl": with_fee_breakdown(
            books.daily_pnl, books.daily_fee_mix, SHOP_DAY_KEY
        ),
        "product_pnl": books.product_pnl,
    }
    datasets = {name: sort_for_display(name, df) for name, df in datasets.items()}
    run_dir = out.run_folder("feed", run_at)

    def write_dataset(name: str) -> tuple:
        return (
            run_at,
            name,
            *write_json_pages(datasets[name], f"{run_dir}/{name}", page_size),
        )

    manifest_rows = run_concurrently(
        spark, *(partial(write_dataset, name) for name in datasets)
    )
    manifest_df = out.publish(
        feed_manifest=create_local_dataframe(spark, manifest_rows, _MANIFEST_SCHEMA)
    )
    write_json_pages(manifest_df, f"{run_dir}/manifest")

    published_dfs = (
        read_json_pages(spark, index_path, datasets[name].schema).withColumn(
            "dataset", F.lit(name)
        )
        for name, index_path in manifest_df.select("dataset", "json_index").collect()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), published_dfs
    ).selectExpr(
        "dataset",
        "position",
        "page",
        *SHOP_DAY_KEY,
        "product",
        "sku",
        "coalesce(gross_revenue, revenue) AS revenue",
        "gross_margin_amount",
        "array_size(map_keys(fee_breakdown)) AS fee_kinds",
        "aggregate(map_values(fee_breakdown), 0D, (fees, fee) -> fees + fee) AS fee_total",
    )
