"""Reconciliation of source-reported lifetime social ad totals against stored daily records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import social_ads
from profitloom.plans.books import Books
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.pages import page_insights, rejected_pages, validate_pages


def ad_lifetime_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pages_dir: str | None = None,
    open_days: int = social_ads.OPEN_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest API pages at lifetime grain and flag ads whose stored daily records have drifted.

    Reads `api_pages` from `pages_dir` (default: `<data_dir>/lifetime`). The result is empty if
    there are no pages. Daily records accept restatements for `open_days`, so later restatements
    are flagged here as `needs_reload`. Publishes `ad_lifetime_reconciliation`, `lifetime_ads`
    (including raw actions), `lifetime_ad_rollup` and `rejected_lifetime_pages`.
    """
    lifetime_books = Books(spark, pages_dir or f"{data_dir}/lifetime").allowing_absent(
        "api_pages"
    )
    books = Books(spark, data_dir, settings)
    out = Output(spark, out_dir)
    return reconcile_lifetime_pages(
        lifetime_books.input("api_pages"), books, out, open_days
    )


def reconcile_lifetime_pages(
    pages: DataFrame, books: Books, out: Output, open_days: int = social_ads.OPEN_DAYS
) -> DataFrame:
    """Ingest raw lifetime API pages and reconcile them against the ad history in `books`."""
    pages = validate_pages(pages)
    ads = materialize(social_ads.lifetime_ads(page_insights(pages)))
    within_window = social_ads.fetched_while_open_sql(open_days, books.settings)
    daily_records = social_ads.valid_ad_day_records(
        books.input("ad_insights"), "seq", "fetched_at"
    )
    stored_days = social_ads.latest(daily_records.filter(within_window))
    drift, _ = run_concurrently(
        books.spark,
        lambda: out.publish(
            ad_lifetime_reconciliation=social_ads.detect_drift(ads, stored_days),
            lifetime_ads=ads,
            lifetime_ad_rollup=social_ads.hierarchy_totals(ads),
        ),
        lambda: out.keyed("rejected_lifetime_pages", ["path"]).upsert(
            rejected_pages(pages)
        ),
    )
    return drift
