"""Unit costs and cost of goods sold (COGS) per order. Only current costs are tracked, no history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.functions.numbers import (
    AMOUNT_TYPE,
    amount,
    multiply_amount,
    number,
    multiply_with_excess,
)
from profitloom.functions.text import trim_whitespace
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.operators.orders import SHOP_DAY_KEY, explode_order_lines
from profitloom.operators.recipes import normalize_sku_sql, file_precedence_sql, roll_up
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.scratch import materialize

UNIT_COST = ["unit_cost", "unit_cost_excess"]
LINE_COST = multiply_with_excess("cogs", "unit_cost", "quantity")

_IS_COSTED = "unit_cost IS NOT NULL OR unit_cost_excess IS NOT NULL"


def product_costs(cost_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one cost per SKU, taken from its last row in the highest-precedence export.

    Costs are entered manually, so everything except digits, "." and "-" is stripped:
    "41,500 đ" parses as 41500.
    """
    rows = cost_rows.selectExpr(
        f"{normalize_sku_sql('sku')} AS sku",
        "unit_cost",
        "file_name",
        "modified_at",
        "row_no",
    ).filter("sku IS NOT NULL")
    deduplicated = first_per_key(
        rows, ["sku"], f"{file_precedence_sql(settings)} DESC, row_no DESC"
    )
    cleaned_cost = "regexp_replace(unit_cost, '[^0-9.-]', '')"
    return deduplicated.selectExpr(
        "sku", f"{number(cleaned_cost)} AS unit_cost", "file_name"
    )


def get_latest_overrides(cost_overrides: DataFrame) -> DataFrame:
    """Return the latest manual cost override for each SKU."""
    rows = cost_overrides.selectExpr(
        f"{trim_whitespace('sku')} AS sku",
        f"{number('unit_cost')} AS unit_cost",
        "row_no",
    )
    return (
        rows.filter("sku != ''")
        .groupBy("sku")
        .agg(*alias_expressions(unit_cost="max_by(unit_cost, row_no)"))
    )


def combo_costs(recipes: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up component costs into a cost per combo, at any nesting depth.

    A nested combo is expanded only if it precedes its parent in combo order. All other
    components use the cost from the product exports, so circular recipes still terminate.

    A cost that overflows the 28-digit amount type is returned in `unit_cost_excess` instead.
    """
    component_costs = products.selectExpr(
        "sku AS component_sku", "unit_cost AS listed_cost"
    )
    is_nested = "inner_order < combo_order"
    cost_terms = materialize(
        join_dimension(recipes, component_costs, "component_sku").selectExpr(
            "combo_sku",
            "component_sku",
            "qty_per",
            f"IF({is_nested}, component_sku, NULL) AS inner_sku",
            f"IF({is_nested}, NULL, {multiply_amount('listed_cost', 'qty_per')}) AS value",
        )
    )
    component_counts = cost_terms.groupBy("combo_sku").agg(
        *alias_expressions(
            components="count(component_sku)",
            missing_components="count(component_sku) - count(inner_sku) - count(value)",
        )
    )
    cost = f"IF(excess = 0, value, try_cast(value + excess AS {AMOUNT_TYPE}))"
    return (
        roll_up(cost_terms)
        .join(component_counts, "combo_sku", "left")
        .selectExpr(
            "combo_sku",
            f"{cost} AS unit_cost",
            "components",
            "missing_components",
            "depth",
            f"IF({cost} IS NULL, value + excess, NULL) AS unit_cost_excess",
        )
    )


def resolve_effective_costs(
    products: DataFrame, combos: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Resolve each SKU's cost by precedence: override, then recipe, then product export.

    Overrides are applied after the roll-up, so overriding a component does not affect the combos
    that contain it.
    """

    def select_candidates(
        costs: DataFrame, sku_column: str, origin: str, rank: int
    ) -> DataFrame:
        return costs.selectExpr(
            f"{sku_column} AS sku",
            f"{amount('unit_cost')} AS unit_cost",
            f"'{origin}' AS origin",
            f"{rank} AS rank",
            (
                "unit_cost_excess"
                if costs is combos
                else "double(NULL) AS unit_cost_excess"
            ),
        )

    candidates = (
        select_candidates(overrides, "sku", "override", 1)
        .unionByName(select_candidates(combos, "combo_sku", "combo", 2))
        .unionByName(select_candidates(products, "sku", "regular", 3))
    )
    return first_per_key(candidates, ["sku"], "rank").drop("rank")


def sku_counts(products: DataFrame, combos: DataFrame, costs: DataFrame) -> DataFrame:
    """Return a single row counting product-export SKUs, combo SKUs and all costed SKUs."""
    sku_kinds = (
        products.selectExpr("'regular' AS kind")
        .union(combos.selectExpr("'combo'"))
        .union(costs.selectExpr("'costed'"))
    )
    return sku_kinds.selectExpr(
        *(
            f"count_if(kind = '{kind}') AS {kind}_skus"
            for kind in ("regular", "combo", "costed")
        )
    )


def variant_costs(variants: DataFrame, costs: DataFrame) -> DataFrame:
    """Join unit costs to variants by SKU, so that order lines need only one join."""
    return join_dimension(variants, costs.selectExpr("sku", *UNIT_COST), "sku")


def costed_lines(
    orders: DataFrame, variants: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return `cogs` and `cogs_excess` (null if unknown) plus `extra_columns` per order line."""
    lines = join_dimension(
        explode_order_lines(orders, "quantity", *extra_columns), variants, "variant_id"
    )
    return line_costs(lines, *extra_columns)


def line_costs(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the `costed_lines` output for order lines that already have a unit cost."""
    return lines.selectExpr(*extra_columns, *LINE_COST)


def daily_costs(lines: DataFrame) -> DataFrame:
    """Aggregate costed lines by day and shop. Longer periods can be rolled up from the result."""
    return lines.groupBy(*SHOP_DAY_KEY).agg(
        *totals("cogs"), *sum_columns("cogs_excess")
    )


def order_cogs(orders: DataFrame, variants: DataFrame) -> DataFrame:
    """Return `cogs`, `cogs_excess` and line counts per order. Uncosted lines contribute 0."""
    lines = explode_order_lines(orders, "order_id", "quantity", keep_empty=True)
    costed = join_dimension(lines, variants, "variant_id").selectExpr("*", *LINE_COST)
    return costed.groupBy("order_id").agg(
        *alias_expressions(
            line_count="count(pos)",
            uncosted_lines=f"count(pos) - count_if({_IS_COSTED})",
        ),
        *totals("cogs"),
        *sum_columns("cogs_excess"),
    )


def find_uncosted_variants(orders: DataFrame, variants: DataFrame) -> DataFrame:
    """Return sold variants whose cost is missing or zero, with the reason and sales totals."""
    lines = join_dimension(
        explode_order_lines(orders, "order_id", "quantity", "revenue"),
        variants,
        "variant_id",
    )
    uncosted = lines.filter(
        "coalesce(unit_cost, 0) = 0 AND unit_cost_excess IS NULL"
    ).selectExpr(
        "*",
        """CASE WHEN variant_id IS NULL THEN 'no_variant' WHEN sku IS NULL THEN 'unknown_variant'
            WHEN sku = '' THEN 'no_sku' WHEN unit_cost IS NULL THEN 'no_cost'
            ELSE 'zero_cost' END AS reason""",
    )
    return uncosted.groupBy("variant_id", "sku", "reason").agg(
        *alias_expressions(line_count="count(*)", orders="count(DISTINCT order_id)"),
        *sum_columns("quantity"),
        *totals("revenue"),
    )
