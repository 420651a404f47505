"""Flatten raw, schemaless order JSON into path and value rows.

Orders are parsed as variants in the JVM. A variant would convert long numbers to floats, so they
arrive as strings with a marker prefix and are expanded at the end. The Python fallback handles
only records that Spark cannot parse: those nested over 1,000 levels deep or with duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.numbers import parse_integer, expand_scientific_notation
from profitloom.functions.python_rows import expand_rows
from profitloom.operators.keyed import first_per_key
from profitloom.sources.deep_json import leaves
from profitloom.sources.inputs import ensure_parallelism
from profitloom.sources.pages import NUMBER_MARKER, extract_page_records

# A longer string would overflow a task's row and page buffers.
MAX_EXPANDED_ZEROS = 1 << 25

_NUMBER_LITERAL_SQL = f"substr(text, {len(NUMBER_MARKER) + 1})"


def get_latest_order_records(pages: DataFrame) -> DataFrame:
    """Return the latest record for each `order_id` in the validated pages.

    The JSON is in `marked` if Spark can parse it, and in `refused` otherwise.
    """
    records_df = extract_page_records(pages, "orders").selectExpr(
        "seq",
        "pos",
        "inline(array(from_json(readable, 'id string')))",
        "IF(try_parse_json(marked) IS NULL, array(NULL, json), array(marked, NULL)) AS forms",
    )
    keyed_df = records_df.selectExpr("*", f"{parse_integer('id')} AS order_id")
    latest_df = first_per_key(
        keyed_df.dropna(subset="order_id"), ["order_id"], "seq DESC, pos DESC"
    )
    return latest_df.selectExpr("order_id", "forms[0] AS marked", "forms[1] AS refused")


def order_leaves(orders_df: DataFrame) -> DataFrame:
    """Flatten each order record into one row per non-empty string, number or boolean, at any depth.

    `value` is null for the numbers reported by `find_oversized_numbers`.
    """
    value_expr = f"IF(startswith(text, '{NUMBER_MARKER}'), {expand_scientific_notation(_NUMBER_LITERAL_SQL, MAX_EXPANDED_ZEROS)}, text)"
    return _extract_scalars(orders_df).selectExpr(
        "order_id", "path", f"{value_expr} AS value"
    )


def find_oversized_numbers(orders_df: DataFrame) -> DataFrame:
    """Return the leaves whose exponent is too large to expand, with the literal in `numeral`."""
    has_long_exponent = rf"RLIKE r'\d[eE][+-]?\d{{{len(str(MAX_EXPANDED_ZEROS))}}}'"
    candidates_df = _extract_scalars(
        orders_df.filter(f"coalesce(marked, refused) {has_long_exponent}")
    )
    numbers_df = candidates_df.filter(
        f"startswith(text, '{NUMBER_MARKER}') AND text {has_long_exponent}"
    )
    return numbers_df.filter(
        f"{expand_scientific_notation(_NUMBER_LITERAL_SQL, MAX_EXPANDED_ZEROS)} IS NULL"
    ).selectExpr(
        "order_id",
        "path",
        f"{_NUMBER_LITERAL_SQL} AS numeral",
        "'too_many_digits' AS reason",
    )


def _extract_scalars(orders_df: DataFrame) -> DataFrame:
    """Return the `order_id`, `path` and `text` of each non-empty scalar."""
    parsed_df = ensure_parallelism(orders_df.filter("marked IS NOT NULL")).selectExpr(
        "order_id",
        "parse_json(marked) AS record",
        "octet_length(marked) - octet_length(replace(replace(marked, '{'), '[')) AS brackets",
    )
    fields_df = parsed_df.lateralJoin(
        orders_df.sparkSession.tvf.variant_explode(F.col("record").outer())
    )
    scalars_df = fields_df.selectExpr(
        "order_id", f"inline({_flatten_variant_sql('key', 'value', 'brackets')})"
    )
    scalars_df = scalars_df.filter("text != ''")
    fallback_df = orders_df.filter("refused IS NOT NULL").withColumn(
        "mark", F.lit(NUMBER_MARKER)
    )
    if fallback_df.isEmpty():
        return scalars_df
    schema = "order_id bigint, path string, text string"
    return scalars_df.union(
        expand_rows(fallback_df, ["order_id"], ["refused", "mark"], leaves, schema)
    )


def _flatten_variant_sql(path: str, variant: str, max_depth: str) -> str:
    """Build SQL to flatten a variant breadth-first in its row, so one plan handles any depth."""

    def build_node_sql(path: str, variant: str) -> str:
        children = f"""coalesce(
            transform(map_entries(try_cast({variant} AS map<string, variant>)),
                field -> struct(concat({path}, '.', field.key) AS path, field.value AS part)),
            transform(try_cast({variant} AS array<variant>),
                (item, n) -> struct(concat({path}, '[', n, ']') AS path, item AS part)))"""
        return f"struct({path} AS path, {variant} AS part, {children} AS children)"

    scalars = """transform(filter(walk.level, node -> node.children IS NULL),
        node -> struct(node.path, try_cast(node.part AS string) AS text))"""
    next_level = f"""transform(flatten(array_compact(walk.level.children)),
        child -> {build_node_sql('child.path', 'child.part')})"""
    empty_array = "cast(array() AS array<struct<path: string, text: string>>)"
    return f"""IF(
        try_cast({variant} AS struct<>) IS NULL AND try_cast({variant} AS array<variant>) IS NULL,
        array(struct({path} AS path, try_cast({variant} AS string) AS text)),
        aggregate(
            sequence(1, {max_depth}),
            struct(array({build_node_sql(path, variant)}) AS level, {empty_array} AS found),
            (walk, step) -> IF(size(walk.level) = 0, walk,
                struct({next_level} AS level, concat(walk.found, {scalars}) AS found)),
            walk -> walk.found))"""
