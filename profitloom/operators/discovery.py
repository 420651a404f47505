"""Profile the fields of raw API records and discover which one is the ledger's join key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.functions.numbers import try_parse_number
from profitloom.functions.text import trim_whitespace
from profitloom.operators.bloom import apply_bloom_filter
from profitloom.operators.keyed import join_dimension, top_per_key
from profitloom.operators.ledger import with_fee_keys
from profitloom.settings import DEFAULTS, Settings
from profitloom.sources.pages import nullify_non_objects_sql, extract_page_records

# Keywords used to infer a field's topic from its name, per record type. First match wins.
TOPIC_KEYWORDS = {
    "order": {
        "discount": ["discount", "voucher", "coupon", "aff", "commission", "promo"],
        "shop": [
            "location",
            "shop",
            "page",
            "channel_id",
            "referring",
            "landing",
            "pos_",
            "store",
        ],
    },
    "product": {
        "combo": ["combo", "component", "bundle", "child", "item_id", "included"]
    },
    "variant": {"cost": ["cost", "von", "purchase", "import", "avg"]},
}


def ledger_key_sets(coded_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ledger's distinct order join keys as `family` and `key`.

    Order numbers are included both as written and without leading zeros.
    """
    keyed_rows = with_fee_keys(coded_rows, settings).filter("join_key IS NOT NULL")
    key_forms = r"""IF(join_field = 'name',
        array(join_key), array(join_key, regexp_replace(join_key, r'^0+(?=\d)', '')))"""
    return keyed_rows.selectExpr(
        "IF(join_field = 'name', 'document', 'reference') AS family",
        f"explode({key_forms}) AS key",
    ).distinct()


def find_candidate_keys(leaves: DataFrame, key_sets: DataFrame) -> DataFrame:
    """Return JSON leaves that may be ledger keys, one row per (`reading`, `family`, `key`).

    Each value is compared as text, and also as an integer for order numbers. A Bloom filter
    drops nearly all non-matching leaves map-side, so they are never shuffled.
    """
    candidates = leaves.selectExpr(
        "path", "value", f"{trim_whitespace('value')} AS text"
    ).selectExpr(
        "path",
        "value",
        f"""stack(3, 1, 'document', text, 2, 'reference', text,
            3, 'reference', string(bigint({try_parse_number('value')}))) AS (reading, family, key)""",
    )
    return apply_bloom_filter(candidates, key_sets)


def rank_key_paths(
    leaves: DataFrame, key_sets: DataFrame, limit: int = 20
) -> DataFrame:
    """Rank JSON paths by how often their values match each family of ledger keys.

    Each matching representation of a value adds 1 to the score. `key_sets` should be materialized.
    """
    candidates = find_candidate_keys(leaves, key_sets)
    candidates = candidates.groupBy(*candidates.columns).agg(
        *alias_expressions(leaves="count(*)")
    )
    matches = join_dimension(candidates, key_sets, ["key", "family"], "left_semi")
    value_scores = matches.groupBy("family", "path", "value", "leaves").agg(
        *alias_expressions(points="count(*)")
    )
    path_scores = value_scores.groupBy("family", "path").agg(
        *alias_expressions(score="sum(points * leaves)", matched_leaves="sum(leaves)")
    )
    ranked = top_per_key(path_scores, ["family"], "score DESC, path", limit)
    return ranked.selectExpr("family", "position", "path", "score", "matched_leaves")


def count_search_inputs(listings: DataFrame, key_sets: DataFrame) -> DataFrame:
    """Return a single row counting the orders scanned and the keys in each family."""
    families = listings.selectExpr("'order' AS family").union(key_sets.select("family"))
    return families.selectExpr(
        "count_if(family = 'order') AS orders_scanned",
        "count_if(family = 'document') AS document_keys",
        "count_if(family = 'reference') AS reference_keys",
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count how often each top-level order, product and variant field is present and non-null."""
    as_map = "from_json({}, 'map<string, string>')".format
    variants = nullify_non_objects_sql(
        "from_json(readable, 'variants array<string>').variants",
        "readable",
        "'variants'",
    )
    objects = extract_page_records(pages, "orders", "products").selectExpr(
        "endpoint",
        f"""posexplode(array_prepend(
            coalesce(IF(endpoint = 'products', {variants}, NULL), array()), readable))
            AS (pos, object)""",
    )
    entries = objects.selectExpr(
        "CASE WHEN endpoint = 'orders' THEN 'order' WHEN pos = 0 THEN 'product' ELSE 'variant' END"
        " AS scope",
        f"explode(array({as_map('object')})) AS fields",
    ).selectExpr(
        "scope",
        "reverse(map_keys(fields)) AS names",
        "reverse(map_values(fields)) AS texts",
    )
    # For duplicate JSON keys, keep the last value.
    fields = entries.selectExpr("*", "posexplode(names) AS (pos, field)").filter(
        "array_position(names, field) = pos + 1"
    )
    field_counts = fields.groupBy("scope", "field").agg(
        *alias_expressions(records="count(*)", filled="count(texts[pos])")
    )
    topic_cases = " ".join(
        f"WHEN scope = '{scope}' AND field RLIKE '(?iu){'|'.join(keywords)}' THEN '{topic}'"
        for scope, by_topic in TOPIC_KEYWORDS.items()
        for topic, keywords in by_topic.items()
    )
    return field_counts.selectExpr("*", f"CASE {topic_cases} END AS topic")


def variant_types(products: DataFrame) -> DataFrame:
    """Count variants by type."""
    types = products.selectExpr("explode(variants.type) AS type")
    return types.groupBy("type").agg(*alias_expressions(variants="count(*)"))


def special_products(products: DataFrame) -> DataFrame:
    """Return possible bundles: products with a variant whose type is set and is not "normal"."""
    special = products.filter(
        "exists(variants, variant -> variant.type NOT IN ('', 'normal'))"
    )
    return special.selectExpr(
        "seq", "pos", "id AS product_id", "name", "variants", "json"
    )
