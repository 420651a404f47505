"""Merge the latest API pull into the order, ad-day and variant stores.

Stores are persisted in `out_dir`. A missing or empty store is first backfilled from any history in
the data directory. Each step is idempotent, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.columns import select_report_columns
from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators import catalogue, social_ads
from profitloom.operators.orders import SHOP_DAY_KEY, current_orders, enrich_orders
from profitloom.plans.books import Books
from profitloom.plans.ingest.pages import LINE_COUNT, quarantine_pages
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize, materialize_observing
from profitloom.sinks.tables import Table
from profitloom.sources.inputs import resolve_input_path
from profitloom.sources.pages import page_insights, page_orders, extract_page_products

# Maps each `Books` table to the store that supersedes it.
STORES = {
    "current_orders": "order_store",
    "ad_days": "ad_day_store",
    "variants": "variant_store",
    "charges": "ledger_store",
    "product_costs": "cost_store",
    "recipes": "recipe_store",
    "combo_names": "combo_name_store",
}

# Inputs containing historical data that predates the stores.
HISTORY_INPUTS = (
    "order_feed",
    "product_feed",
    "ad_insights",
    "cost_rows",
    "combo_rows",
    "expense_rows",
)

_BUCKET_KEYS = {"order_store": ["id"], "ad_day_store": social_ads.AD_DAY_KEY}
_STATUS_SCHEMA = (
    "updated_at timestamp, fetched_rows bigint, total_rows bigint, version string"
)


def open_store(out: Output, name: str) -> Table:
    return (
        out.bucketed(name, _BUCKET_KEYS[name])
        if name in _BUCKET_KEYS
        else out.table(name)
    )


def with_stores(books: Books, out: Output) -> Books:
    """Return `books` with its tables overridden by the stores that exist in `out`."""
    tables = {name: open_store(out, store_name) for name, store_name in STORES.items()}
    return books.using(
        **{name: table.read() for name, table in tables.items() if table.exists()}
    )


def from_raw_inputs(books: Books) -> Books:
    """Return `books` without preprocessed inputs. Cost overrides are raw only as a manual CSV."""
    overrides_are_parquet = resolve_input_path(
        books.spark, books.data_dir, "cost_overrides"
    ).endswith(".parquet")
    return books.without(
        *HISTORY_INPUTS, *(["cost_overrides"] if overrides_are_parquet else [])
    )


def create_missing_stores(books: Books, out: Output) -> None:
    """Initialize any missing stores so that later runs can start from the stores alone."""

    def create_store(table_name: str, store: Table) -> None:
        store.replace(
            _orders_with_null_json(books)
            if table_name == "current_orders"
            else getattr(books, table_name)
        )

    stores = (
        (table_name, open_store(out, store_name))
        for table_name, store_name in STORES.items()
    )
    run_concurrently(
        out.spark,
        *(partial(create_store, *pair) for pair in stores if not pair[1].exists()),
    )


@dataclass(frozen=True)
class MergeResult:
    """Snapshots of a store before and after upserting the incoming rows (`fresh`)."""

    keys: list[str]
    before: DataFrame
    fresh: DataFrame
    replaced: DataFrame
    """Keys in both `before` and `fresh`, with the `previous_` values of the compared columns."""
    after: DataFrame

    def with_actions(self) -> DataFrame:
        """Return the merged rows with their merge action and previous values."""
        replaced_df = self.replaced.selectExpr("'replaced' AS action", "*")
        upserted_df = self.fresh.join(replaced_df, self.keys, "left").fillna(
            "inserted", ["action"]
        )
        previous_columns = self.replaced.drop(*self.keys).columns
        unchanged_df = self.before.join(self.fresh, self.keys, "left_anti").selectExpr(
            "*",
            "'kept' AS action",
            *(f"{c.removeprefix('previous_')} AS {c}" for c in previous_columns),
        )
        return unchanged_df.unionByName(upserted_df)


def merge_pull(
    out: Output,
    name: str,
    history: DataFrame,
    pull: Callable[[], DataFrame],
    *compared: str,
) -> MergeResult:
    """Upsert a pull into a store, writing only the incoming rows, and update `<name>_status`.

    Existing rows are never shuffled. To distinguish updates from inserts, only the keys and the
    `compared` columns are read, and only within the id or date range that the pull covers.
    """
    store = open_store(out, name)
    range_column = store.keys[-1]

    def read_or_backfill_store() -> tuple[DataFrame, int]:
        if store.exists() and (row_count := _row_count(out, name)):
            return store.read(), row_count
        backfilled_df = store.replace(history)
        return backfilled_df, backfilled_df.count()

    def materialize_pull() -> tuple[DataFrame, Row]:
        bound_exprs = {"first": f"min({range_column})", "last": f"max({range_column})"}
        return materialize_observing(pull(), rows="count(*)", **bound_exprs)

    (existing_df, existing_count), (incoming_df, pull_stats) = run_concurrently(
        out.spark, read_or_backfill_store, materialize_pull
    )
    in_range_df = existing_df.filter(
        F.col(range_column).between(F.lit(pull_stats.first), F.lit(pull_stats.last))
    )
    matched_df = in_range_df.join(incoming_df, store.keys, "left_semi").selectExpr(
        *store.keys, *(f"{column} AS previous_{column}" for column in compared)
    )
    (replaced_df, match_stats), _ = run_concurrently(
        out.spark,
        lambda: materialize_observing(matched_df, rows="count(*)"),
        partial(store.upsert if existing_count else store.replace, incoming_df),
    )
    record_update(
        out, name, pull_stats.rows, existing_count + pull_stats.rows - match_stats.rows
    )
    return MergeResult(store.keys, existing_df, incoming_df, replaced_df, store.read())


def record_update(out: Output, name: str, fetched_rows: int, total_rows: int) -> None:
    status_row = (
        dt.datetime.now(dt.UTC),
        fetched_rows,
        total_rows,
        out.table(name).live_versions()[-1],
    )
    out.table(f"{name}_status").replace(
        create_local_dataframe(out.spark, [status_row], _STATUS_SCHEMA)
    )


def _row_count(out: Output, name: str) -> int:
    """Return the last recorded row count, or recount if stale (e.g. after an interrupted run)."""
    store = open_store(out, name)
    status_table = out.table(f"{name}_status")
    last_status = status_table.read().first().asDict() if status_table.exists() else {}
    is_current = last_status.get("version") == store.live_versions()[-1]
    return last_status["total_rows"] if is_current else store.read().count()


def _orders_with_null_json(books: Books) -> DataFrame:
    return books.orders_to_write.drop("json").selectExpr("*", "string(NULL) AS json")


def pulled_orders(books: Books) -> DataFrame:
    """Return the latest record for each order in the API pages, in the order store's schema."""
    latest_df = current_orders(page_orders(books.pages), "seq DESC, pos DESC")
    return latest_df.selectExpr("* EXCEPT (pos, json)", "json")


def merge_orders(books: Books, out: Output) -> MergeResult:
    return merge_pull(
        out, "order_store", _orders_with_null_json(books), partial(pulled_orders, books)
    )


def merge_ad_days(books: Books, out: Output) -> MergeResult:
    def read_incoming_ad_days() -> DataFrame:
        return social_ads.get_latest_ad_days(page_insights(books.pages)).drop("seq")

    merge_result = merge_pull(
        out, "ad_day_store", books.ad_days, read_incoming_ad_days, "spend"
    )
    daily_spend_df = materialize(
        social_ads.daily_channel_spend(merge_result.after).drop("ads")
    )
    out.publish(
        ad_spend_daily_channel=daily_spend_df,
        ad_spend_daily=daily_spend_df.selectExpr(
            "date", "day_spend AS spend"
        ).distinct(),
    )
    return merge_result


def reload_variants(books: Books, out: Output) -> tuple[DataFrame, DataFrame]:
    """Reload the variant map and return (old, new). Unchanged if no catalogue page is valid."""
    store = out.table("variant_store")
    old_df = store.read() if store.exists() else books.variants
    incoming_df = catalogue.get_latest_variant_skus(
        extract_page_products(books.pages), "seq, pos"
    )
    no_catalogue = books.pages.filter(
        "endpoint = 'products' AND status = 'ok'"
    ).isEmpty()
    new_df = store.replace(old_df if no_catalogue else incoming_df)
    row_count = new_df.count()
    record_update(out, "variant_store", 0 if no_catalogue else row_count, row_count)
    return old_df, new_df


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the pulled orders by id and return each order with its merge action.

    Maintains `order_store`, `order_store_status` and `rejected_pages`.
    """
    books = (
        Books(spark, data_dir, settings).allowing_absent("order_feed").sharing("pages")
    )
    out = Output(spark, out_dir)
    merge_result, _ = run_concurrently(
        spark,
        lambda: merge_orders(books, out),
        lambda: quarantine_pages(books, out, "orders"),
    )
    return select_report_columns(
        enrich_orders(merge_result.with_actions(), settings).selectExpr(
            "order_id",
            "action",
            "name",
            "status",
            *SHOP_DAY_KEY,
            LINE_COUNT,
            "refund_value",
            "net_revenue",
        )
    )


def ad_facts_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert restated social ad metrics and return each ad-day with its merge action.

    Maintains `ad_day_store`, its status table, `ad_spend_daily`, `ad_spend_daily_channel` and
    `rejected_pages`.
    """
    books = Books(spark, data_dir).allowing_absent("ad_insights").sharing("pages")
    out = Output(spark, out_dir)
    merge_result, _ = run_concurrently(
        spark,
        lambda: merge_ad_days(books, out),
        lambda: quarantine_pages(books, out, "insights"),
    )
    return select_report_columns(
        merge_result.with_actions(),
        *social_ads.AD_DAY_KEY,
        "action",
        "campaign_name",
        "channel",
        *social_ads.METRIC_COLUMNS,
        "previous_spend",
    )


def variant_map_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the variant-to-SKU map with the pulled catalogue and return the diff.

    Maintains `variant_store`, its status table and `rejected_pages`.
    """
    books = Books(spark, data_dir).allowing_absent("product_feed").sharing("pages")
    out = Output(spark, out_dir)
    (old_df, new_df), _ = run_concurrently(
        spark,
        lambda: reload_variants(books, out),
        lambda: quarantine_pages(books, out, "products"),
    )
    return catalogue.diff_variants(old_df, new_df)
