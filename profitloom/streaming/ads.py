"""Streaming jobs for social ad metrics and marketplace ad reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.columns import select_report_columns
from profitloom.operators import ad_rules, marketplace_ads, social_ads
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.ad_reports import parse_reports, get_rejected_reports
from profitloom.sources.inputs import LandingStream, get_input_fingerprint, read_input
from profitloom.streaming.feeds import Feed
from profitloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    multiplex_streams,
    rebuild_if_stale,
    run_stream,
    demultiplex_batch,
)


def stream_ad_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    open_days: int = social_ads.OPEN_DAYS,
    from_raw: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily social ad spend in `live_social_spend`, closing each day after `open_days`.

    Lateness is based on a record's fetch time, not its processing time. The streaming state holds
    the latest accepted record for each ad-day, and those updated by a micro-batch are upserted into
    `live_open_ad_days`. Late records are written to `late_ad_copies` for a batch backfill.
    With `from_raw`, records are read from incoming API pages.
    """
    out = Output(spark, out_dir)
    ad_days_table = out.keyed("live_open_ad_days", social_ads.AD_DAY_KEY, by_date=True)
    late_table = out.keyed(
        "late_ad_copies", ["seq", *social_ads.AD_DAY_KEY], best_first="seq"
    )
    spend_table = out.keyed("live_social_spend", ["date", "channel"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df, late_records_df = demultiplex_batch(batch_df, spark)
        (min_date, max_date), *_ = run_concurrently(
            spark,
            latest_df.selectExpr("min(date)", "max(date)").first,
            lambda: ad_days_table.upsert(latest_df),
            lambda: late_table.upsert(late_records_df),
        )
        if min_date:
            affected_dates_df = latest_df.select("date")
            daily_spend_df = social_ads.daily_channel_spend(
                ad_days_table.read_groups(affected_dates_df, min_date, max_date)
            )
            spend_table.replace_groups(
                affected_dates_df,
                select_report_columns(daily_spend_df.drop("day_spend")),
            )

    feed = Feed(out, data_dir, "live_social_spend", "ad_insights", pace, from_raw)
    records_df = social_ads.valid_ad_day_records(feed.stream(), "seq", "fetched_at")
    on_time_sql = social_ads.fetched_while_open_sql(open_days, settings)
    multiplexed_df = multiplex_streams(
        social_ads.latest(records_df.filter(on_time_sql)),
        records_df.filter(f"NOT {on_time_sql}"),
    )
    run_stream(
        multiplexed_df, process_batch, out, "live_social_spend", pace, landings=[feed]
    )
    return spend_table.read_or_empty(
        "date date, channel string, ads bigint, spend double"
    )


def stream_pulled_ad_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily social ad spend in `live_social_spend` directly from incoming API pages.

    A raw page's fetch time is its file modification time, so preserve that when copying files.
    Invalid pages are written to `live_social_spend_rejected_pages`.
    """
    options = {"from_raw": True, "pace": pace, "settings": settings}
    return stream_ad_restatement(spark, data_dir, out_dir, **options)


def stream_ad_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_raw: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise and clear alerts in `live_ad_alerts` for ads that violate a spending rule.

    Each micro-batch re-evaluates only the ads it contains, using their history in
    `live_alert_ad_days`. All ads are re-evaluated at startup if the rules have changed since the
    previous run. With `from_raw`, metrics are read from incoming API pages.
    """
    out = Output(spark, out_dir)
    rule_sets_df = read_input(spark, data_dir, "ad_rules")
    ad_days_table = out.keyed(
        "live_alert_ad_days",
        social_ads.AD_DAY_KEY,
        best_first="seq DESC",
        bucket_by=["ad_id"],
    )
    alerts_table = out.keyed(
        "live_ad_alerts", ["rule_set", "ad_id"], bucket_by=["ad_id"]
    )

    def build_alerts(ad_days_df: DataFrame) -> DataFrame:
        violations_df = ad_rules.find_violations(
            social_ads.ad_totals(ad_days_df), rule_sets_df
        )
        return select_report_columns(
            violations_df, "rule_set", "ad_id", "spend", "violation_reasons"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df, spark)
        ad_days_table.upsert(updates_df)
        affected_ads_df = updates_df.select("ad_id")
        alerts_table.replace_groups(
            affected_ads_df, build_alerts(ad_days_table.read_groups(affected_ads_df))
        )

    def rebuild_all_alerts() -> None:
        if alerts_table.exists():
            alerts_table.replace(build_alerts(ad_days_table.read()))

    rebuild_if_stale(
        out,
        "live_ad_alerts",
        get_input_fingerprint(spark, data_dir, "ad_rules"),
        rebuild_all_alerts,
    )
    feed = Feed(out, data_dir, "live_ad_alerts", "ad_insights", pace, from_raw)
    records_df = social_ads.valid_ad_day_records(feed.stream(), "seq")
    run_stream(records_df, process_batch, out, "live_ad_alerts", pace, landings=[feed])
    return alerts_table.read_or_empty(
        "rule_set string, ad_id string, spend double, violation_reasons array<string>"
    )


def stream_ad_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the maximum reported total per shop and day in `live_marketplace_spend`.

    Old days can be backfilled, so days never close and the streaming state holds the maximum for
    every shop-day. Invalid files are recorded in `live_rejected_ad_reports`. If the VAT rate has
    changed, it is applied to all stored days at startup.
    """
    out = Output(spark, out_dir)
    name = "live_marketplace_spend"
    rejected_table = out.keyed("live_rejected_ad_reports", ["path"], best_first="path")
    spend_table = out.keyed(name, ["shop_page", "date"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df, spark)
        daily_spend_df = marketplace_ads.daily_spend(updates_df, settings)
        run_concurrently(
            spark,
            lambda: spend_table.upsert(
                select_report_columns(
                    daily_spend_df, "shop_page", "date", "spend_before_vat", "spend"
                )
            ),
            lambda: rejected_table.upsert(get_rejected_reports(updates_df)),
        )

    def apply_vat() -> None:
        if spend_table.exists():
            spend = F.expr(
                f"double({marketplace_ads.cost_with_vat_sql('spend_before_vat', settings)})"
            )
            spend_table.replace(spend_table.read().withColumn("spend", spend))

    rebuild_if_stale(out, name, settings.vat_rate, apply_vat)
    landing = LandingStream(
        spark, data_dir, "ad_report_files", out.path(f"staged/{name}")
    )
    max_totals_df = marketplace_ads.max_report_totals(
        parse_reports(landing.stream(pace.files_per_batch))
    )
    run_stream(max_totals_df, process_batch, out, name, pace, landings=[landing])
    return spend_table.read_or_empty(
        "shop_page string, date date, spend_before_vat double, spend double"
    )
