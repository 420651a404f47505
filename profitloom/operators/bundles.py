"""Reassemble bundles that the store splits into one order line per component."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.operators.keyed import first_per_key, join_dimension, semi_join
from profitloom.operators.orders import LINE_COLUMNS, explode_order_lines
from profitloom.sinks.scratch import materialize

UNTITLED = "(không tên)"
"""Fallback label for a line that has neither title nor SKU."""

SHARE_TYPE = "decimal(38,10)"
"""Type for prorated line revenue, with extra scale because shares can be repeating decimals."""

_QUANTITY_TYPE = "decimal(28,4)"

# Spark may rerun the duplicate check for every line of an order, so larger orders skip the check
# and are always aggregated.
_SMALL_ORDER_THRESHOLD = 32


def build_sku_baskets(
    orders: DataFrame, variants: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per order and SKU with its first line's title. Unknown variants use SKU ""."""
    return _aggregate_by_order_sku(
        _lines_with_skus(orders, variants, *extra_columns), extra_columns
    )


def sold_lines(
    orders: DataFrame, variants: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join order lines to their variants so that several reports can reuse one join.

    `alone` marks lines whose SKU is guaranteed to be unique within the order: either it is the only
    line, or the order has no duplicate variants and no other variant shares the SKU.
    """
    sku_uniqueness = variants.groupBy("sku").agg(
        *alias_expressions(own_sku="count(*) = 1")
    )
    no_duplicates_expr = f"""size(variant_ids) <= {_SMALL_ORDER_THRESHOLD}
        AND size(array_distinct(variant_ids)) = size(variant_ids) AS no_repeats"""
    lines = _lines_with_skus(
        orders.selectExpr("*", no_duplicates_expr),
        join_dimension(variants, sku_uniqueness, "sku"),
        "no_repeats",
        *extra_columns,
    )
    return lines.selectExpr(
        "* EXCEPT (variant_id, no_repeats, own_sku)",
        "lines_in_order = 1 OR sku != '' AND no_repeats AND own_sku AS alone",
    )


def build_baskets_from_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the same result as `build_sku_baskets` from materialized `sold_lines`.

    Only lines not marked `alone` are aggregated.
    """
    unique_sku_lines = lines.filter("alone").selectExpr(
        "order_id",
        "sku",
        "lines_in_order",
        *extra_columns,
        f"{_label_sql('title')} AS title",
        f"cast(quantity AS {_QUANTITY_TYPE}) AS quantity",
        "revenue",
    )
    return unique_sku_lines.unionByName(
        materialize(_aggregate_by_order_sku(lines.filter("NOT alone"), extra_columns))
    )


def _lines_with_skus(
    orders: DataFrame, variants: DataFrame, *extra_columns: str
) -> DataFrame:
    lines = explode_order_lines(orders, "order_id", *LINE_COLUMNS, *extra_columns)
    return join_dimension(lines, variants, "variant_id").fillna("", ["sku"])


def _aggregate_by_order_sku(
    lines: DataFrame, extra_columns: tuple[str, ...]
) -> DataFrame:
    return lines.groupBy("order_id", "sku").agg(
        *alias_expressions(
            **{
                name: f"any_value({name})"
                for name in ("lines_in_order", *extra_columns)
            }
        ),
        *alias_expressions(title=_label_sql("min_by(title, pos)")),
        *sum_columns("quantity"),
        *totals("revenue"),
    )


def _label_sql(title: str) -> str:
    return f"coalesce(nullif({title}, ''), nullif(sku, ''), '{UNTITLED}')"


def combo_transfers(
    baskets: DataFrame, recipes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the entries that reclassify basket rows as combos.

    Each component used in a combo produces two entries, which move its units and prorated revenue
    from kind "product" to kind "combo". This way only orders containing a combo are re-aggregated,
    and total revenue is preserved exactly. When only part of a line is used, `fraction` is the
    absolute unrounded revenue share and `remainder` is its rounding error.

    Both inputs are read several times and should be materialized.
    """
    sold_items = baskets.filter("quantity > 0")
    fraction_expr = """IF(units = part.quantity, NULL,
        double(part.revenue) * double(units) / double(part.quantity)) AS fraction"""
    allocations = (
        _allocate_components(_find_candidate_combos(sold_items, recipes, extra_columns))
        .selectExpr("*", fraction_expr)
        .selectExpr(
            "*",
            f"coalesce(cast(fraction AS {SHARE_TYPE}), cast(part.revenue AS {SHARE_TYPE})) AS share",
        )
    )
    return allocations.selectExpr(
        "order_id",
        *extra_columns,
        f"""stack(2,
            'product', part.sku, part.title, -units, -share, share - fraction,
            'combo', combo_sku, NULL, cast(IF(pos = 0, made, 0) AS {_QUANTITY_TYPE}),
                share, fraction - share
        ) AS (kind, sku, title, quantity, revenue, remainder)""",
        "abs(fraction) AS fraction",
    )


def with_combo_titles(transfers: DataFrame, combo_names: DataFrame) -> DataFrame:
    """Set `title` to the combo name on combo transfers. Plain basket rows do not need this join."""
    names = combo_names.selectExpr("combo_sku AS sku", "combo_name")
    return join_dimension(transfers, names, "sku").selectExpr(
        "* EXCEPT (title, combo_name)",
        "IF(kind = 'combo', coalesce(combo_name, concat('Combo ', sku)), title) AS title",
    )


def build_sales_entries(baskets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union product sales and combo transfers into unaggregated sales entries."""
    products = baskets.filter("quantity > 0").selectExpr(
        "* EXCEPT (revenue)",
        "'product' AS kind",
        f"cast(revenue AS {SHARE_TYPE}) AS revenue",
        "double(NULL) AS remainder",
        "double(NULL) AS fraction",
    )
    return products.selectExpr(*transfers.columns).union(transfers)


def reassemble_orders(entries: DataFrame) -> DataFrame:
    """Aggregate sales entries into each order's combos and remaining standalone products."""
    item_totals = entries.groupBy("order_id", "kind", "sku").agg(
        *sum_columns("quantity", "revenue")
    )
    return item_totals.filter("quantity > 0")


def _allocate_components(candidates: DataFrame) -> DataFrame:
    """Return one row per assembled combo and `part`, with the count `made` and `units` consumed.

    Combos compete for components, so allocation within an order is greedy: each combo in turn is
    assembled as many times as the remaining quantities allow. This is a fold over the order's
    small array of candidate combos.
    """
    consumed_units_expr = f"""aggregate(filter(state.taken, t -> t.sku = p.sku), cast(0 AS {_QUANTITY_TYPE}),
        (so_far, t) -> cast(so_far + t.units AS {_QUANTITY_TYPE}))"""
    max_combos_expr = f"array_min(transform(combo.parts, p -> (p.quantity - {consumed_units_expr}) div p.qty_per))"
    allocations_expr = f"""transform(filter(combo.parts, p -> n > 0),
        p -> struct(p.sku AS sku, cast(n * p.qty_per AS {_QUANTITY_TYPE}) AS units))"""
    greedy_counts_expr = f"""aggregate(
        combos,
        struct(cast(array() AS array<bigint>) AS made,
            cast(array() AS array<struct<sku: string, units: {_QUANTITY_TYPE}>>) AS taken),
        (state, combo) -> transform(array({max_combos_expr}), n -> struct(
            array_append(state.made, n) AS made, concat(state.taken, {allocations_expr}) AS taken))[0],
        state -> state.made)"""
    single_combo_expr = (
        "array(array_min(transform(combos[0].parts, p -> p.quantity div p.qty_per)))"
    )
    counts_expr = f"IF(size(combos) = 1, {single_combo_expr}, {greedy_counts_expr})"
    combo_counts = candidates.selectExpr(
        "* EXCEPT (combos)",
        f"inline(arrays_zip(combos, {counts_expr})) AS (combo, made)",
    )
    components = combo_counts.filter("made > 0").selectExpr(
        "* EXCEPT (combo)",
        "combo.combo_order.combo_sku",
        "posexplode(combo.parts) AS (pos, part)",
    )
    return components.selectExpr(
        "*", f"cast(made * part.qty_per AS {_QUANTITY_TYPE}) AS units"
    )


def _find_candidate_combos(
    sold_items: DataFrame, recipes: DataFrame, extra_columns: tuple[str, ...]
) -> DataFrame:
    """Return the `combos` that each order has enough components for, longest recipe first.

    Quantities only decrease during allocation, so no other combo can become eligible later. Basket
    rows whose SKU is not in any recipe are filtered out before the join on order.
    """
    components = semi_join(
        sold_items, recipes.selectExpr("component_sku AS sku"), ["sku"]
    )
    order_skus = sold_items.select("order_id", "sku", "lines_in_order")
    candidate_recipes = join_dimension(
        order_skus, _index_recipes_by_rarest_sku(recipes, order_skus), "sku", "inner"
    )
    required_components = candidate_recipes.filter(
        "lines_in_order >= size(recipe)"
    ).selectExpr(
        "order_id", "combo_order", "size(recipe) AS components", "inline(recipe)"
    )
    matched_components = required_components.join(
        components, ["order_id", "sku"]
    ).filter("quantity >= qty_per")
    partitioned_by_order = matched_components.repartition("order_id")
    combos = partitioned_by_order.groupBy(
        "order_id", "components", "combo_order", *extra_columns
    ).agg(
        *alias_expressions(
            parts="collect_list(struct(sku, title, qty_per, quantity, revenue))"
        )
    )
    return (
        combos.filter("size(parts) = components")
        .groupBy("order_id", *extra_columns)
        .agg(
            *alias_expressions(
                combos="sort_array(collect_list(struct(-components, combo_order, parts)))"
            )
        )
    )


def _index_recipes_by_rarest_sku(
    recipes: DataFrame, order_skus: DataFrame
) -> DataFrame:
    """Return one row per usable `recipe`, keyed by the `sku` of its least often sold component.

    Joining on every component would fan out each order of a best seller to every recipe that uses
    it. Infeasible recipes are dropped before their components are collected, so no array is longer
    than a real order. Identical recipes are deduplicated to the first, which would consume all the
    components anyway.
    """
    sku_stats = order_skus.groupBy("sku").agg(
        *alias_expressions(sold="count(*)", longest_order="max(lines_in_order)")
    )
    components = join_dimension(
        recipes.withColumnRenamed("component_sku", "sku"), sku_stats, "sku"
    )
    recipe_keys = components.groupBy("combo_sku").agg(
        *alias_expressions(
            sku="min(struct(sold, sku)).sku",
            usable="bool_and(qty_per > 0 AND sold IS NOT NULL) AND count(*) <= min(longest_order)",
        )
    )
    indexed_recipes = (
        join_dimension(recipes, recipe_keys.filter("usable"), "combo_sku", "inner")
        .groupBy("sku", "combo_order")
        .agg(
            *alias_expressions(
                recipe="sort_array(collect_list(struct(component_sku AS sku, qty_per)))"
            )
        )
    )
    return first_per_key(indexed_recipes, ["sku", "recipe"], "combo_order")
