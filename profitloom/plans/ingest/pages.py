"""Parse the response pages of the latest API pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.functions.numbers import array_sum, number, try_parse_number
from profitloom.functions.text import is_in
from profitloom.operators.orders import enrich_orders
from profitloom.operators.social_ads import (
    CPA,
    METRIC_COLUMNS,
    LABEL_COLUMNS,
    parse_insights,
)
from profitloom.plans.books import Books
from profitloom.session import run_concurrently
from profitloom.sinks.output import Output
from profitloom.sources.pages import (
    audit_pages,
    page_insights,
    page_orders,
    rejected_pages,
)

LINE_COUNT = "coalesce(array_size(variant_ids), 0) AS line_count"


def quarantine_pages(books: Books, out: Output, *endpoints: str) -> None:
    """Upsert rejected pages into `rejected_pages` for the given endpoints (all by default)."""
    pages_df = (
        books.pages.filter(is_in("endpoint", endpoints)) if endpoints else books.pages
    )
    out.keyed("rejected_pages", ["path"]).upsert(rejected_pages(pages_df))


def _filter_to_endpoint(books: Books, endpoint: str) -> Books:
    """Return a `Books` that validates only the given endpoint's pages."""
    return books.using(
        api_pages=books.input("api_pages").filter(is_in("endpoint", [endpoint]))
    )


def api_page_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation status and record count of each raw API response.

    Quarantines invalid pages in `rejected_pages` with their body and reason. A raw file not named
    `<endpoint>/<number>.json` has no sequence number and is rejected as "bad_name".
    """
    books = Books(spark, data_dir)
    quarantine_pages(books, Output(spark, out_dir))
    return audit_pages(books.pages).drop("path")


def orders_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every order record in the pull with its revenue components.

    Publishes `pulled_orders` (nested columns plus the full JSON) and `rejected_pages`.
    """
    books = _filter_to_endpoint(Books(spark, data_dir), "orders")
    out = Output(spark, out_dir)
    orders_df = page_orders(books.pages)
    stored_df, _ = run_concurrently(
        spark,
        lambda: out.table("pulled_orders").replace(orders_df),
        lambda: quarantine_pages(books, out, "orders"),
    )
    return select_report_columns(
        enrich_orders(stored_df).selectExpr(
            "seq",
            "pos",
            "order_id",
            "name",
            "order_number",
            "created_on",
            "source_name",
            "tags",
            "status",
            "item_revenue",
            "discount",
            "refund_value",
            "shipping_fee",
            LINE_COUNT,
            f"{array_sum('quantities', 'quantity', number('quantity'))} AS units",
        )
    )


def ad_insights_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every social ad-day record in the pull with typed columns and its channel.

    Publishes `pulled_ad_days` (including the raw actions and source-reported ratios) and
    `rejected_pages`.
    """
    books = _filter_to_endpoint(Books(spark, data_dir), "insights")
    out = Output(spark, out_dir)
    source_ratio_exprs = (
        f"{try_parse_number(name, 'double')} AS {name}" for name in ("ctr", "cpc")
    )
    insights_df = parse_insights(
        page_insights(books.pages), "seq", "pos", "actions", *source_ratio_exprs
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: out.publish(pulled_ad_days=insights_df.selectExpr("*", CPA)),
        lambda: quarantine_pages(books, out, "insights"),
    )
    return stored_df.selectExpr(
        "seq", "pos", "ad_id", *LABEL_COLUMNS, "channel", "date", *METRIC_COLUMNS, "cpa"
    )
