"""Streaming job that updates the daily profit table as orders and social ad metrics arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import social_ads
from profitloom.operators.orders import PROFIT_COLUMNS, SHOP_DAY_KEY, enrich_orders
from profitloom.plans.books import Books
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sources.inputs import get_input_fingerprint, stream_input
from profitloom.streaming.live_books import LiveLedger
from profitloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    multiplex_streams,
    rebuild_if_stale,
    run_stream,
    demultiplex_batch,
)

_STATIC_INPUTS = (
    "product_feed",
    "cost_rows",
    "combo_rows",
    "cost_overrides",
    "expense_rows",
    "ad_report_files",
)


def stream_daily_pnl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep `live_daily_pnl` in sync with the batch report, republishing only changed rows.

    An order update reverses the previous version's entries and posts its own, so no other order is
    read. Current orders and ad-days are stored in `live_pnl_orders` and `live_pnl_ad_days`.
    Costs, fees and marketplace spend are loaded on the first start, and reloaded only if their
    files or the settings have changed, in which case all orders are repriced.
    """
    out = Output(spark, out_dir)
    live_ledger = LiveLedger(out, "live_daily_pnl", "live_pnl", settings)

    def load_static_inputs() -> None:
        books = Books(spark, data_dir, settings)
        spend = books.marketplace_days.select(*SHOP_DAY_KEY, "spend_before_vat")
        run_concurrently(
            spark,
            lambda: live_ledger.costs.replace(books.variant_costs),
            lambda: live_ledger.fees.replace(books.fee_totals),
            lambda: live_ledger.marketplace_days.replace(spend),
        )
        if live_ledger.orders.exists():
            live_ledger.orders.replace(live_ledger.priced(live_ledger.orders.read()))
        if live_ledger.published.exists():
            live_ledger.republish()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        order_updates, ad_updates = demultiplex_batch(batch, spark)
        order_diff, ad_day_diff = run_concurrently(
            spark,
            lambda: live_ledger.preview_orders(order_updates),
            lambda: live_ledger.ad_days.preview(ad_updates, "seq DESC"),
        )
        live_ledger.post(
            batch_id, {live_ledger.orders: order_diff, live_ledger.ad_days: ad_day_diff}
        )

    fingerprints = [
        get_input_fingerprint(spark, data_dir, name) for name in _STATIC_INPUTS
    ]
    rebuild_if_stale(
        out, "live_daily_pnl", (settings, fingerprints), load_static_inputs
    )
    feed = stream_input(spark, data_dir, "order_feed", pace.files_per_batch)
    insights = stream_input(spark, data_dir, "ad_insights", pace.files_per_batch)
    combined_stream = multiplex_streams(
        enrich_orders(feed.filter("id IS NOT NULL"), settings).select(
            "seq", *PROFIT_COLUMNS
        ),
        social_ads.valid_ad_day_records(insights, "seq"),
    )
    run_stream(combined_stream, on_batch, out, "live_daily_pnl", pace)
    return live_ledger.read()
