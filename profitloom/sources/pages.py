"""Validate raw API response pages and parse the valid ones into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.numbers import parse_integer
from profitloom.functions.python_rows import expand_rows
from profitloom.functions.text import trim_whitespace
from profitloom.sinks.scratch import materialize, materialize_observing
from profitloom.sources.deep_json import second_look
from profitloom.sources.schemas import AD_INSIGHT_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA

# The key under which each endpoint lists its records, and the field that identifies a record.
LIST_KEYS = {"orders": "orders", "products": "products", "insights": "data"}
ID_FIELDS = {"orders": "id", "products": "id", "insights": "ad_id"}

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = "end of page"
_JSON_BOUNDARY_PATTERN = r'\{\}|\[\]|""|[\d-]\d'
_METADATA_COLUMNS = ["seq", "fetched_at", "endpoint", "path"]

# Spark parses unquoted decimals as doubles, losing precision. These numbers are quoted first and
# prefixed with a marker to distinguish them from strings. The pattern skips all other tokens.
NUMBER_MARKER = "\ufdd0bare\ufdd0"
_INEXACT_NUMBER_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d{1,18}+(?![\d.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Materialize each page with its validation `status` and, if valid, its JSON `records`.

    Only rejected pages retain their `body`. Spark's parser also rejects valid JSON that is nested
    too deeply, so malformed pages that start and end like JSON are revalidated in Python. For
    pages accepted there, `records` is truncated in depth and `whole_records` holds the full JSON.
    """
    validated_df, metrics = materialize_observing(
        _validate_in_jvm(pages), doubts="count_if(doubtful)"
    )
    resolved_df = validated_df.filter("NOT doubtful").drop("doubtful")
    if not metrics.doubts:
        return resolved_df
    fallback_df = validated_df.filter("doubtful").selectExpr(
        "*",
        "make_valid_utf8(body) AS text",
        f"{_endpoint_case_sql(LIST_KEYS)} AS list_key",
    )
    input_columns = ["text", "list_key"]
    schema = resolved_df.schema.toDDL()
    revalidated_df = expand_rows(
        fallback_df, [*_METADATA_COLUMNS, "body"], input_columns, second_look, schema, 8
    )
    body = F.expr("IF(status = 'ok', NULL, body)")
    return resolved_df.union(materialize(revalidated_df.withColumn("body", body)))


def _validate_in_jvm(pages: DataFrame) -> DataFrame:
    """Validate pages in the JVM using Spark's JSON parser.

    The parser stops after the first value and ignores trailing content. The body is therefore
    parsed as the first element of an array, and is complete only if the second is the end sentinel.
    """
    endpoint_cases = " ".join(
        f"""WHEN '{endpoint}' THEN from_json(
            concat('[', exact, ',{{"{key}":["{_END_SENTINEL}"]}}]'),
            'array<struct<{key}: array<string>>>', {_STRICT_JSON_OPTIONS}).{key}"""
        for endpoint, key in LIST_KEYS.items()
    )
    any_json_sql = f"""from_json(concat('[', exact, ',"{_END_SENTINEL}"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    status_sql = f"""CASE
        WHEN seq IS NULL THEN 'bad_name'
        WHEN list_key IS NULL THEN 'unknown_endpoint'
        WHEN slice(lists, 2, 2) = array(array('{_END_SENTINEL}')) AND get(lists, 0) IS NOT NULL THEN 'ok'
        WHEN body IS NULL OR {trim_whitespace('body')} = '' THEN 'empty'
        WHEN slice({any_json_sql}, 2, 2) = array('{_END_SENTINEL}') THEN 'no_list'
        ELSE 'malformed' END"""
    quote_numbers_sql = f"""regexp_replace(body, r'{_INEXACT_NUMBER_PATTERN}', '$1"{NUMBER_MARKER}$2"') AS exact"""
    parsed_df = (
        pages.selectExpr("*", quote_numbers_sql)
        .selectExpr(
            "*",
            f"{_endpoint_case_sql(LIST_KEYS)} AS list_key",
            f"CASE endpoint {endpoint_cases} END AS lists",
        )
        .selectExpr("*", f"{status_sql} AS status")
    )
    records = nullify_non_objects_sql("get(lists, 0)", "exact", "list_key")
    path_sql = "path" if "path" in pages.columns else "NULL"
    boundary_chars_sql = (
        f"left({trim_whitespace('body')}, 1) || right({trim_whitespace('body')}, 1)"
    )
    # Emit these columns through a generator so that downstream operators do not recompute them.
    return parsed_df.selectExpr(
        "seq",
        "fetched_at",
        "endpoint",
        f"coalesce({path_sql}, concat_ws('/', endpoint, seq)) AS path",
        f"""inline(array(named_struct(
            'body', IF(status = 'ok', NULL, body),
            'status', status,
            'records', IF(status = 'ok', {records}, NULL),
            'whole_records', cast(NULL AS array<string>),
            'doubtful', status = 'malformed' AND {boundary_chars_sql} RLIKE r'{_JSON_BOUNDARY_PATTERN}')))""",
    )


def nullify_non_objects_sql(array_sql: str, document_sql: str, key: str) -> str:
    """Build SQL that replaces the non-object elements of a JSON array with null.

    `array_sql` is the array under `key` in `document_sql`, parsed as strings. In that form a string
    starting with a brace looks like an object, so the rare document that may contain one is
    reparsed as a variant to recover the element types.
    """
    variants_sql = f"try_variant_get(try_parse_json({document_sql}), concat('$.', {key}), 'array<variant>')"
    return f"""zip_with(
        {array_sql}, coalesce(IF(contains({document_sql}, '"{{'), {variants_sql}, NULL), array()),
        (item, typed) -> IF(
            startswith(item, '{{') AND NOT schema_of_variant(typed) <=> 'STRING', item, NULL))"""


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return the record count and missing-ID count for each validated page."""
    id_schema = ", ".join(
        f"{field} string" for field in sorted(set(ID_FIELDS.values()))
    )
    record_id_cases = " ".join(
        f"WHEN '{endpoint}' THEN from_json(record, '{id_schema}').{field}"
        for endpoint, field in ID_FIELDS.items()
    )
    objects_df = pages.selectExpr(
        "*", "array_compact(coalesce(records, array())) AS objects"
    )
    return objects_df.selectExpr(
        "path",
        "seq",
        "endpoint",
        "status",
        "bigint(size(objects)) AS records",
        f"""bigint(size(filter(objects, record -> CASE endpoint {record_id_cases} END IS NULL)))
            AS missing_ids""",
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with their body and rejection reason."""
    return pages.filter("status != 'ok'").selectExpr(
        *_METADATA_COLUMNS, "status AS reason", "body"
    )


def extract_page_records(pages: DataFrame, *endpoints: str) -> DataFrame:
    """Explode pages into one row per object, with its `json`, page `seq` and array index `pos`.

    `readable` is the same JSON in a form from which Spark parses every declared field losslessly.
    In `marked`, numbers that could lose precision are strings prefixed with `NUMBER_MARKER`; the
    column is null if Spark's parser rejected the page.
    """
    exploded_df = pages.filter(F.col("endpoint").isin(*endpoints)).selectExpr(
        "seq",
        "fetched_at",
        "endpoint",
        """posexplode(transform(records, (record, n) ->
            struct(record AS marked, get(whole_records, n) AS whole))) AS (pos, item)""",
    )
    unquote_numbers_sql = f"""IF(contains(item.marked, '{NUMBER_MARKER}'),
        regexp_replace(item.marked, '"{NUMBER_MARKER}([^"]*+)"', '$1'), item.marked)"""
    return exploded_df.filter("item.marked IS NOT NULL").selectExpr(
        "* EXCEPT (item)",
        f"coalesce(item.whole, {unquote_numbers_sql}) AS json",
        f"replace(item.marked, '{NUMBER_MARKER}', '') AS readable",
        "IF(item.whole IS NULL, item.marked, NULL) AS marked",
    )


def page_orders(pages: DataFrame) -> DataFrame:
    """Parse orders from validated pages into the stored order schema, retaining their full JSON."""
    orders_df = _parse_typed_records(pages, "orders", ORDER_SCHEMA.format(id="string"))
    return orders_df.withColumns(
        {
            "id": F.expr(parse_integer("id")),
            "line_items": _with_integer_ids(
                orders_df, "line_items", "product_id", "variant_id"
            ),
            "refunds": _with_integer_ids(orders_df, "refunds", "id"),
        }
    )


def extract_page_products(pages: DataFrame) -> DataFrame:
    """Parse products from validated pages into the stored product schema."""
    products_df = _parse_typed_records(
        pages, "products", PRODUCT_SCHEMA.format(id="string")
    )
    return products_df.withColumns(
        {
            "id": F.expr(parse_integer("id")),
            "variants": _with_integer_ids(products_df, "variants", "id"),
        }
    )


def page_insights(pages: DataFrame) -> DataFrame:
    """Parse ad metrics from validated pages, including any source-reported `ctr` and `cpc`."""
    return _parse_typed_records(
        pages, "insights", f"{AD_INSIGHT_SCHEMA}, ctr string, cpc string"
    )


def _endpoint_case_sql(values_by_endpoint: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{endpoint}' THEN '{value}'"
        for endpoint, value in values_by_endpoint.items()
    )
    return f"CASE endpoint {cases} END"


def _parse_typed_records(pages: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Parse records with `schema`, setting only the values that do not match it to null.

    `from_json` is fast but drops an entire array if one element is invalid. Records that it flags
    as corrupt fall back to the slower variant cast, which nulls only that element.
    """
    schema = f"{schema}, _misshapen string"
    from_json_sql = f"from_json(readable, '{schema}', map('columnNameOfCorruptRecord', '_misshapen'))"
    variant_cast_sql = f"try_variant_get(try_parse_json(readable), '$', '{schema}')"
    return (
        extract_page_records(pages, endpoint)
        .selectExpr("*", f"{from_json_sql} AS quick")
        .selectExpr(
            "seq",
            "fetched_at",
            "pos",
            "json",
            f"inline(array(IF(quick._misshapen IS NULL, quick, coalesce({variant_cast_sql}, quick))))",
        )
        .drop("_misshapen")
    )


def _with_integer_ids(records: DataFrame, array_column: str, *id_fields: str) -> Column:
    fields = ", ".join(
        f"{parse_integer(f'item.{name}') if name in id_fields else f'item.{name}'} AS {name}"
        for name in records.schema[array_column].dataType.elementType.names
    )
    return F.expr(f"transform({array_column}, item -> struct({fields}))")
