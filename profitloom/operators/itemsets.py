"""Frequent itemset mining: find products often bought together, as candidates for new bundles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns
from profitloom.operators.keyed import join_dimension, top_per_key
from profitloom.sinks.scratch import materialize

SMALL_BASKET_THRESHOLD = 16
"""Maximum basket size, in SKUs, for which pairs are counted directly."""

PREFIXES_PER_CHUNK = 64
"""Number of prefix SKUs per chunk when a long basket's pair generation is split across tasks."""


class _FrequentPairs(NamedTuple):
    frequent: DataFrame
    spared: DataFrame
    """The (prefix SKU, basket) combinations skipped during pair generation."""
    probed: DataFrame
    """The pair occurrences found by probing the skipped baskets."""


def find_frequent_itemsets(
    basket_rows: DataFrame,
    recipes: DataFrame,
    min_orders: int,
    small_basket_threshold: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of two or three SKUs in at least `min_orders` orders, with exact counts.

    An itemset is frequent only if its subsets are (the Apriori property), so infrequent SKUs are
    pruned first and triples are built only from frequent pairs. Each basket is sorted by ascending
    support and each itemset uses its rarest SKU as the prefix, which limits skew from best sellers.
    """
    items = basket_rows.filter("sku != '' AND quantity > 0").select("order_id", "sku")
    support = (
        items.groupBy("sku")
        .agg(*alias_expressions(support="count(*)"))
        .filter(f"support >= {min_orders}")
    )
    baskets = (
        join_dimension(items, support, "sku", "inner")
        .groupBy("order_id")
        .agg(
            *alias_expressions(
                skus="sort_array(collect_list(struct(support, sku))).sku", orders="1L"
            )
        )
    )
    baskets = _deduplicate_baskets(baskets, small_basket_threshold)
    pairs = _find_frequent_pairs(baskets, [], min_orders)
    # A frequent triple is a frequent pair in the conditional baskets of its rarest SKU.
    conditional_baskets = (
        _find_pair_occurrences(baskets, pairs)
        .groupBy("basket", "orders", *alias_expressions(c="a"))
        .agg(*alias_expressions(skus="sort_array(collect_list(b))"))
    )
    triples = _find_frequent_pairs(
        _deduplicate_baskets(conditional_baskets, small_basket_threshold, "c"),
        ["c"],
        min_orders,
    )
    itemsets = pairs.frequent.selectExpr(
        "sort_array(array(a, b)) AS skus", "orders"
    ).unionByName(
        triples.frequent.selectExpr("sort_array(array(a, b, c)) AS skus", "orders")
    )
    total_orders = items.selectExpr("double(count(DISTINCT order_id))").scalar()
    itemset_members = join_dimension(
        itemsets.selectExpr("*", "explode(skus) AS sku"), support, "sku", "inner"
    )
    itemsets_with_support = itemset_members.groupBy("skus", "orders").agg(
        *alias_expressions(supports="sort_array(collect_list(support))")
    )
    return (
        itemsets_with_support.withColumn("all_orders", total_orders)
        .join(_recipe_itemsets(recipes), "skus", "left")
        .selectExpr(
            *(f"get(skus, {index}) AS sku_{index + 1}" for index in range(3)),
            "orders",
            "aggregate(supports, orders / all_orders, (lift, n) -> lift * all_orders / n) AS lift",
            "has_combo <=> true AS has_combo",
        )
    )


def _deduplicate_baskets(
    baskets: DataFrame, small_basket_threshold: int, *given: str
) -> DataFrame:
    """Merge identical `skus` lists into one row with a `basket` ID and the total `orders`."""
    distinct_baskets = (
        baskets.filter("size(skus) > 1")
        .groupBy(*given, "skus")
        .agg(*sum_columns("orders"))
    )
    is_long = f"size(skus) > {small_basket_threshold} AS is_long"
    return materialize(
        distinct_baskets.selectExpr(
            "*", "monotonically_increasing_id() AS basket", is_long
        )
    )


def _find_frequent_pairs(
    baskets: DataFrame, given: list[str], min_orders: int
) -> _FrequentPairs:
    """Find the frequent pairs (a, b) among baskets that share the same `given` SKUs.

    Pair occurrences are aggregated as they are generated, never materialized. Each prefix SKU
    skips its longest baskets, which are too few to make a pair frequent on their own. This is the
    prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). Skipped
    baskets are probed only for candidates that can still reach minimum support, so an occasional
    wholesale order adds little cost and probes never outnumber the counted pairs.
    """
    prefix_key = [*given, "a"]
    pair_key = [*given, "a", "b"]
    max_skipped = min_orders // 2
    long_basket_items = _explode_baskets(baskets.filter("is_long"))
    skipped = top_per_key(
        long_basket_items.filter("orders = 1"),
        prefix_key,
        "length DESC, basket",
        max_skipped,
    )
    skipped = materialize(skipped.select(*prefix_key, "basket", "orders"))

    occurrences = _pair_up(baskets, skipped, given)
    candidates = materialize(
        _filter_by_min_support(occurrences, pair_key, min_orders - max_skipped)
    )
    probes = join_dimension(candidates.drop("orders"), skipped, prefix_key, "inner")
    probe_matches = join_dimension(
        probes,
        long_basket_items.selectExpr("basket", "a AS b"),
        ["basket", "b"],
        "left_semi",
    )
    pairs = materialize(
        _filter_by_min_support(
            candidates.unionByName(probe_matches.drop("basket")), pair_key, min_orders
        )
    )
    return _FrequentPairs(pairs, skipped, probe_matches)


def _find_pair_occurrences(baskets: DataFrame, pairs: _FrequentPairs) -> DataFrame:
    """Return each basket's frequent pairs (a, b) that could extend to a triple with prefix `a`.

    `a` must be the prefix of at least two frequent pairs, and `b` must appear in at least two.
    Baskets are trimmed to those SKUs before pairs are regenerated, as in the transaction trimming
    of Park, Chen and Yu (SIGMOD 1995), so the long tail of SKUs with no frequent pair is expanded
    only once.
    """
    pair_counts = pairs.frequent.selectExpr(
        "stack(2, a, 1, b, 0) AS (sku, heads)"
    ).groupBy("sku")
    pair_counts = pair_counts.agg(
        *alias_expressions(pairs="count(*)", headed="sum(heads)")
    )
    extendable_pairs = pairs.frequent.drop("orders")
    for column, predicate in (("a", "headed > 1"), ("b", "pairs > 1")):
        skus = pair_counts.filter(predicate).selectExpr(f"sku AS {column}")
        extendable_pairs = join_dimension(extendable_pairs, skus, column, "left_semi")
    extendable_pairs = materialize(extendable_pairs)

    skus = extendable_pairs.selectExpr("explode(array(a, b)) AS a").distinct()
    candidate_items = join_dimension(
        _explode_baskets(baskets.filter("size(skus) > 2")), skus, "a", "left_semi"
    )
    trimmed_baskets = candidate_items.groupBy("basket", "orders", "is_long").agg(
        *alias_expressions(skus="sort_array(collect_list(struct(pos, a))).a")
    )
    occurrences = _pair_up(
        materialize(trimmed_baskets.filter("size(skus) > 2")), pairs.spared, []
    )
    return join_dimension(
        occurrences.unionByName(pairs.probed), extendable_pairs, ["a", "b"], "left_semi"
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr(
        "* EXCEPT (skus)", "size(skus) AS length", "posexplode(skus) AS (pos, a)"
    )


def _pair_up(baskets: DataFrame, spared: DataFrame, given: list[str]) -> DataFrame:
    """Pair each SKU `a` with every later SKU `b` in its basket, skipping prefixes in `spared`."""
    long_baskets = baskets.filter("is_long")
    chunks = (
        _explode_baskets(long_baskets)
        .join(spared, ["basket", "a"], "left_anti")
        .groupBy("basket", *alias_expressions(part=f"pos div {PREFIXES_PER_CHUNK}"))
    )
    chunks = join_dimension(
        chunks.agg(*alias_expressions(heads="collect_list(pos)")),
        long_baskets,
        "basket",
        "inner",
    )
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    baskets_with_prefixes = (
        baskets.filter("NOT is_long")
        .selectExpr("*", "sequence(0, size(skus) - 2) AS heads")
        .unionByName(chunks.repartition(num_partitions, "basket", "part").drop("part"))
    )
    return baskets_with_prefixes.selectExpr("*", "explode(heads) AS pos").selectExpr(
        *given,
        "basket",
        "orders",
        "skus[pos] AS a",
        "explode(slice(skus, pos + 2, size(skus))) AS b",
    )


def _filter_by_min_support(
    occurrences: DataFrame, item_columns: list[str], min_orders: int
) -> DataFrame:
    return (
        occurrences.groupBy(*item_columns)
        .agg(*sum_columns("orders"))
        .filter(f"orders >= {min_orders}")
    )


def _recipe_itemsets(recipes: DataFrame) -> DataFrame:
    """Return the distinct component sets of recipes with two or three components."""
    component_counts = recipes.groupBy("combo_sku").agg(
        *alias_expressions(components="count(component_sku)")
    )
    small_recipes = join_dimension(
        recipes,
        component_counts.filter("components IN (2, 3)"),
        "combo_sku",
        "left_semi",
    )
    itemsets = small_recipes.groupBy("combo_sku").agg(
        *alias_expressions(skus="sort_array(collect_list(component_sku))")
    )
    return itemsets.selectExpr("skus", "true AS has_combo").distinct()
