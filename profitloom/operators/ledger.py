"""Build the expense ledger, one row per charge, from exports with overlapping date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions, totals
from profitloom.functions.numbers import number, total
from profitloom.functions.text import is_in, extract_trailing_digits, trim_whitespace
from profitloom.operators.bloom import apply_bloom_filter
from profitloom.operators.keyed import join_dimension
from profitloom.settings import DEFAULTS, Settings

CHARGE_KEY = ["amount", "document_code", "recorded_on", "fee_name"]
"""Deduplication key for charges."""

EXPORT_ORDER = "file_name, row_no"
FEE_KEY = ["join_field", "join_key"]

FEE_COLUMNS = [*FEE_KEY, "fee_name", "amount"]
"""The columns of a routed charge that the profit reports require."""

OTHER_FEE = "Khác"
"""Default fee name for charges that have none."""


def parse_coded_rows(expense_rows: DataFrame) -> DataFrame:
    """Keep rows that have a document code, trimming the code and parsing the amount."""
    return expense_rows.filter("document_code IS NOT NULL").selectExpr(
        "file_name",
        "row_no",
        "recorded_on",
        f"{trim_whitespace('document_code')} AS document_code",
        "fee_name",
        f"{number('amount')} AS amount",
        "source",
        "reference",
    )


def deduplicate_charges(coded_rows: DataFrame) -> DataFrame:
    """Keep each charge's first row in export order, with its occurrence count in `copies`."""
    charges = _group_with_hash(coded_rows, CHARGE_KEY).agg(
        *alias_expressions(
            first=f"min(struct({EXPORT_ORDER}, source, reference))", copies="count(*)"
        )
    )
    return charges.selectExpr(
        "first.file_name",
        "first.row_no",
        "recorded_on",
        "document_code",
        "fee_name",
        "amount",
        "first.source",
        "first.reference",
        "copies",
    )


def _group_with_hash(rows: DataFrame, keys: list[str]) -> GroupedData:
    """Group by `keys` with a leading `_hash` column.

    Spark uses sort-based aggregation for strings, and the hash makes row comparisons cheap.
    """
    return rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)


def find_new_charges(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming charges that are not in the existing ledger.

    Both inputs should be materialized and deduplicated. A Bloom filter prunes the ledger first,
    so only its matching charges and a few false positives are shuffled.
    """
    candidate_duplicates = apply_bloom_filter(
        existing.select(*CHARGE_KEY), incoming.select(*CHARGE_KEY)
    )
    return join_dimension(
        incoming, candidate_duplicates, CHARGE_KEY, "left_anti", match_nulls=True
    )


def with_fee_keys(charges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the order column to join on (`join_field`) and its value (`join_key`), null if unknown.

    Marketplaces book a fee under the order name. Direct channels book it under a reference that
    ends in the order number.
    """
    is_marketplace = is_in("source", settings.marketplace_sources)
    is_direct = is_in("source", settings.direct_sources)
    return charges.selectExpr(
        "*",
        f"CASE WHEN {is_marketplace} THEN 'name' WHEN {is_direct} THEN 'order_number' END AS join_field",
        f"""CASE WHEN {is_marketplace} THEN document_code
            WHEN {is_direct} THEN {extract_trailing_digits('reference')} END AS join_key""",
    )


def routed_charges(charges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the charges that have an order join key, with normalized fee names."""
    return (
        with_fee_keys(charges, settings)
        .filter("join_key IS NOT NULL")
        .selectExpr(
            "* EXCEPT (fee_name)",
            f"coalesce({trim_whitespace('fee_name')}, '{OTHER_FEE}') AS fee_name",
        )
    )


def fee_totals(keyed_charges: DataFrame) -> DataFrame:
    """Sum signed charge amounts per order join key."""
    return keyed_charges.groupBy(*FEE_KEY).agg(
        *alias_expressions(total_fee="sum(amount)")
    )


def ledger_keys(keyed_charges: DataFrame) -> DataFrame:
    """Return the total fee, charge count and first charge's source per order join key."""
    return (
        _group_with_hash(keyed_charges, FEE_KEY)
        .agg(
            *alias_expressions(
                channel=f"min_by(source, struct({EXPORT_ORDER}))",
                charges="count(*)",
                total_fee="sum(amount)",
            )
        )
        .drop("_hash")
    )


def fee_totals_by_name(keyed_charges: DataFrame) -> DataFrame:
    """Sum signed charge amounts per order join key and fee name."""
    return keyed_charges.groupBy(*FEE_KEY, "fee_name").agg(*totals("amount"))


def audit_expense_files(
    expense_rows: DataFrame, charges: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each export's rows by outcome. The five outcome counts sum to `rows_read`."""
    row_counts = expense_rows.groupBy("file_name").agg(
        *alias_expressions(
            rows_read="count(*)", no_code="count_if(document_code IS NULL)"
        )
    )
    charge_stats = (
        with_fee_keys(charges, settings)
        .groupBy("file_name")
        .agg(
            *alias_expressions(
                charges="count(*)",
                known_source="count(join_field)",
                keyed="count(join_key)",
                keyed_amount=total("IF(join_key IS NULL, NULL, amount)"),
            )
        )
    )
    return row_counts.join(charge_stats, "file_name", "left").selectExpr(
        "file_name",
        "rows_read",
        "no_code",
        "rows_read - no_code - coalesce(charges, 0) AS duplicates",
        "coalesce(charges - known_source, 0) AS unknown_source",
        "coalesce(known_source - keyed, 0) AS no_reference",
        "coalesce(keyed, 0) AS routed",
        "coalesce(keyed_amount, 0) AS routed_amount",
    )


def count_rows_per_source(coded_rows: DataFrame) -> DataFrame:
    """Count rows with a document code per export and source, including unknown sources."""
    return coded_rows.groupBy("file_name", "source").agg(
        *alias_expressions(coded_rows="count(*)")
    )


def summarize_merge(
    existing: DataFrame, added: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize a merge per order join key: existing fees, added fees and the new total."""
    combined = existing.selectExpr("*", "false AS added").unionByName(
        added.selectExpr("*", "true AS added")
    )
    return (
        routed_charges(combined, settings)
        .groupBy(*FEE_KEY)
        .agg(
            *alias_expressions(
                stored_fee=total("IF(added, NULL, amount)"),
                added_charges="count_if(added)",
                added_fee=total("IF(added, amount, NULL)"),
                total_fee=total("amount"),
            )
        )
    )
