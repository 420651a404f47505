"""Field profiling and join key discovery for raw API records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import discovery
from profitloom.operators.keyed import top_per_key
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sources.json_leaves import find_oversized_numbers
from profitloom.sources.pages import extract_page_products

KEY_SAMPLE_SIZE = 10


def order_leaf_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each pulled order's raw JSON into one row per leaf value, with its path.

    Publishes `order_leaf_table`. A number too large to store in full, such as 1e999999999,
    has no value there; its original text is preserved in `rejected_leaves`.
    """
    books = Books(spark, data_dir).keeping("listings")
    return Output(spark, out_dir).publish(
        order_leaf_table=books.order_leaves,
        rejected_leaves=find_oversized_numbers(books.listings),
    )


def join_key_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the raw order JSON fields that contain the expense ledger's join keys.

    Publishes `join_key_discovery`, `join_key_search_sizes` and `join_key_search_samples`.
    """
    books = Books(spark, data_dir, settings).keeping("listings", "ledger_key_sets")
    ledger_keys_df = books.ledger_key_sets
    return Output(spark, out_dir).publish(
        join_key_discovery=books.key_paths,
        join_key_search_sizes=discovery.count_search_inputs(
            books.listings, ledger_keys_df
        ),
        join_key_search_samples=top_per_key(
            ledger_keys_df, ["family"], "key", KEY_SAMPLE_SIZE
        ),
    )


def source_field_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the fields of raw orders, products and variants, flagging their likely content.

    Publishes `source_field_profile`, `variant_types` and `special_products`.
    """
    pages_df = Books(spark, data_dir).keeping("pages").pages
    products_df = extract_page_products(pages_df)
    return Output(spark, out_dir).publish(
        source_field_profile=discovery.profile_fields(pages_df),
        variant_types=discovery.variant_types(products_df),
        special_products=discovery.special_products(products_df),
    )
