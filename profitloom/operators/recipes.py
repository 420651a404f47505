"""Bundle ("combo") recipes, parsed from spreadsheet exports with one row per component."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.functions.numbers import EXACT_DECIMAL_LIMIT, amount, number, total
from profitloom.functions.text import trim_whitespace
from profitloom.operators.keyed import join_dimension, anti_join
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.scratch import materialize

FILL_BLOCK_ROWS = 65_536
LEVELS_PER_PASS = 4

RECIPE_COLUMNS = ["combo_sku", "component_sku", "qty_per", "file_name"]

LOAD_ORDER = "struct(-unix_micros(modified_at) AS age, file_name)"
"""Sort key for the load order of export files: newest first, then by name."""

_GROUP_KEY = ["file_name", "modified_at", "combo_alias"]
_FILL_COLUMNS = ("combo_sku", "combo_name")
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def normalize_sku_sql(expr: str) -> str:
    """Build SQL that trims a spreadsheet SKU and maps blanks and "nan" (an empty cell) to null."""
    return f"IF({trim_whitespace(expr)} IN ('', 'nan'), NULL, {trim_whitespace(expr)})"


def file_precedence_sql(settings: Settings = DEFAULTS) -> str:
    """Build SQL for an export file's precedence. Conflicts resolve to the highest value."""
    if settings.prefer_newest_export:
        return "struct(unix_micros(modified_at) AS recency, file_name)"
    return LOAD_ORDER


def fill_groups(combo_rows: DataFrame, block_size: int = FILL_BLOCK_ROWS) -> DataFrame:
    """Forward-fill, then backward-fill, the combo SKU and name within each alias.

    A window over an entire alias would run in one task regardless of its size, so rows are filled
    within blocks of row numbers. If any sheet exceeds one block, a summary row per block
    propagates values across block boundaries. Rows without an alias belong to no combo.
    """
    df = combo_rows.selectExpr("*", f"row_no div {int(block_size)} AS block")
    block_window = f"PARTITION BY {', '.join(_GROUP_KEY)}, block ORDER BY row_no"
    if combo_rows.filter(f"row_no NOT BETWEEN 0 AND {int(block_size) - 1}").isEmpty():
        fallbacks = {
            column: f"first({column}, true) OVER ({block_window} {_UNBOUNDED_FRAME})"
            for column in _FILL_COLUMNS
        }
    else:
        df = df.join(_block_fill_values(df), [*_GROUP_KEY, "block"], "left")
        fallbacks = {column: f"carried_{column}" for column in _FILL_COLUMNS}
    fill_exprs = {
        column: f"""IF(combo_alias IS NULL, NULL, coalesce(
            last({column}, true) OVER ({block_window} ROWS UNBOUNDED PRECEDING), {fallbacks[column]}))"""
        for column in _FILL_COLUMNS
    }
    return df.selectExpr(
        *(f"{fill_exprs.get(name, name)} AS {name}" for name in combo_rows.columns)
    )


def _block_fill_values(df: DataFrame) -> DataFrame:
    """Return, per block, the last non-null value in preceding blocks, or else the group's first."""
    boundary_values = df.groupBy(*_GROUP_KEY, "block").agg(
        *alias_expressions(
            **{
                f"{boundary}_{column}": f"{agg_fn}({column}, IF({column} IS NULL, NULL, row_no))"
                for column in _FILL_COLUMNS
                for boundary, agg_fn in (("first", "min_by"), ("last", "max_by"))
            }
        )
    )
    group_window = f"PARTITION BY {', '.join(_GROUP_KEY)} ORDER BY block"
    preceding_window = (
        f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return boundary_values.selectExpr(
        *_GROUP_KEY,
        "block",
        *(
            f"""coalesce(last(last_{column}, true) OVER ({preceding_window}),
                first(first_{column}, true) OVER ({group_window} {_UNBOUNDED_FRAME})) AS carried_{column}"""
            for column in _FILL_COLUMNS
        ),
    )


def combo_recipes(filled_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per combo and component, using only each combo's highest-precedence file.

    An empty recipe is one row with a null component. `combo_order` sorts combos by the first file
    they appear in, then by SKU. `inner_order` is the component's `combo_order` if it is a nested combo.
    """
    normalized = filled_rows.selectExpr(
        f"{normalize_sku_sql('combo_sku')} AS combo_sku",
        f"{normalize_sku_sql('component_sku')} AS component_sku",
        f"{number('qty_per')} AS qty_per",
        f"{file_precedence_sql(settings)} AS precedence",
        f"{LOAD_ORDER} AS load_order",
    ).filter("combo_sku IS NOT NULL")
    components = normalized.groupBy(
        "combo_sku", "component_sku", "precedence", "load_order"
    ).agg(*alias_expressions(qty_per="sum(IF(component_sku IS NULL, 0, qty_per))"))
    combo_sources = normalized.groupBy("combo_sku").agg(
        *alias_expressions(
            winner="max(struct(precedence, component_sku IS NOT NULL AS has_components))",
            combo_order="struct(min(load_order) AS first_file, combo_sku)",
        )
    )
    selected_components = join_dimension(
        components, combo_sources, "combo_sku", "inner"
    ).filter(
        "precedence = winner.precedence AND (component_sku IS NOT NULL) = winner.has_components"
    )
    inner_combos = combo_sources.selectExpr(
        "combo_sku AS component_sku", "combo_order AS inner_order"
    )
    return join_dimension(
        selected_components, inner_combos, "component_sku"
    ).selectExpr(
        "combo_sku",
        "component_sku",
        "qty_per",
        "precedence.file_name",
        "combo_order",
        "inner_order",
    )


def combo_names(filled_rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each combo's first display name from the highest-precedence file that provides one."""
    names = filled_rows.selectExpr(
        f"{normalize_sku_sql('combo_sku')} AS combo_sku",
        "combo_name",
        f"struct({file_precedence_sql(settings)}, ~row_no) AS precedence",
    ).filter("combo_sku IS NOT NULL AND combo_name IS NOT NULL")
    return names.groupBy("combo_sku").agg(
        *alias_expressions(combo_name="max_by(combo_name, precedence)")
    )


def roll_up(terms: DataFrame) -> DataFrame:
    """Compute each combo's `value` and nesting `depth`. Depth is null if the combo reaches a cycle.

    A term contributes its `value` to its `combo_sku`, plus `qty_per` times the value of the nested
    combo `inner_sku`, if any. `terms` is read several times and should be materialized.
    Values too large for a decimal are summed separately in the double column `excess`.

    This uses tree contraction (Miller and Reif, FOCS 1985): a nested combo is substituted into the
    terms that reference it once it has at most one unresolved dependency. The row count never
    grows, regardless of the number of paths, and long chains resolve in O(log n) passes.
    """
    terms = terms.selectExpr(
        "combo_sku",
        "inner_sku",
        *_split("value"),
        "double(qty_per) AS units",
        "1 AS levels_down",
        "1 AS depth",
    )
    previous_count = None
    while True:
        terms = materialize(_substitute_inner_combos(terms))
        unresolved = terms.filter("inner_sku IS NOT NULL")
        if (
            unresolved.isEmpty()
            or (unresolved_count := unresolved.count()) == previous_count
        ):
            return terms.groupBy("combo_sku").agg(
                *alias_expressions(value=total("value"), excess="sum(excess)"),
                *alias_expressions(depth="IF(count(inner_sku) = 0, max(depth), NULL)"),
            )
        previous_count = unresolved_count


def _substitute_inner_combos(terms: DataFrame) -> DataFrame:
    combos = terms.groupBy("combo_sku").agg(
        *alias_expressions(
            waits_for="count(inner_sku)",
            known=f"struct({total('value')} + sum(excess) AS value, max(depth) AS depth)",
            next="max(struct(inner_sku, units, levels_down))",
        )
    )
    substitutions = combos.filter("waits_for <= 1").selectExpr(
        "combo_sku AS inner_sku", "known", "next"
    )
    unresolved = terms.filter("inner_sku IS NOT NULL")
    for _ in range(LEVELS_PER_PASS):
        unresolved = join_dimension(unresolved, substitutions, "inner_sku").selectExpr(
            "combo_sku",
            "IF(known IS NULL, inner_sku, next.inner_sku) AS inner_sku",
            *_split("IF(known.value = 0, 0, units * known.value)", "value", "excess"),
            "units * coalesce(next.units, 1) AS units",
            "try_add(levels_down, coalesce(next.levels_down, 0)) AS levels_down",
            "greatest(depth, try_add(levels_down, known.depth)) AS depth",
        )
    return terms.filter("inner_sku IS NULL").unionByName(unresolved)


def _split(value: str, exact_sum: str = "0", excess_sum: str = "0D") -> list[str]:
    """Build SQL that adds `value` to the decimal sum, or to the double `excess` if it might overflow."""
    fits_decimal = f"abs({value}) < {EXACT_DECIMAL_LIMIT}"
    return [
        f"""{amount(f"{exact_sum} + {amount(f'IF({fits_decimal}, {value}, 0)')}")} AS value""",
        f"{excess_sum} + IF(NOT {fits_decimal}, double({value}), 0) AS excess",
    ]


def flatten_recipes(recipes: DataFrame) -> DataFrame:
    """Expand nested combos into leaf products and flag cyclic recipes.

    As in `roll_up`, each pass expands only nested combos with at most one unresolved dependency, so
    long chains take O(log n) passes. Paths to the same leaf are summed as they converge.
    """
    edges = materialize(
        recipes.selectExpr(
            "combo_sku",
            "IF(inner_order IS NULL, component_sku, NULL) AS leaf_sku",
            "IF(inner_order IS NULL, NULL, component_sku) AS inner_sku",
            "double(qty_per) AS units",
            "1 AS depth",
        )
    )
    combos = roll_up(
        edges.selectExpr("combo_sku", "inner_sku", "0 AS value", "1 AS qty_per")
    )
    terms = join_dimension(
        edges, combos.filter("depth IS NOT NULL"), "combo_sku", "left_semi"
    )
    terms = materialize(_expand_ready_combos(terms))
    while not terms.filter("inner_sku IS NOT NULL").isEmpty():
        terms = materialize(_expand_ready_combos(terms))
    leaves = terms.filter("leaf_sku IS NOT NULL").selectExpr(
        "combo_sku", "leaf_sku", "'ok' AS status", "units", "depth"
    )
    combos_without_leaves = anti_join(combos, leaves, ["combo_sku"]).selectExpr(
        "combo_sku", "IF(depth IS NULL, 'cyclic', 'empty') AS status"
    )
    return leaves.unionByName(combos_without_leaves, allowMissingColumns=True)


def _expand_ready_combos(terms: DataFrame) -> DataFrame:
    dependency_counts = terms.groupBy("combo_sku").agg(
        *alias_expressions(waits_for="count(inner_sku)")
    )
    substitutions = join_dimension(
        terms, dependency_counts.filter("waits_for <= 1"), "combo_sku", "left_semi"
    ).selectExpr(
        "combo_sku AS inner_sku", "struct(leaf_sku, inner_sku, units, depth) AS part"
    )
    expanded = join_dimension(
        terms.filter("inner_sku IS NOT NULL"), substitutions, "inner_sku"
    ).selectExpr(
        "combo_sku",
        "part.leaf_sku",
        "IF(part IS NULL, inner_sku, part.inner_sku) AS inner_sku",
        "units * coalesce(part.units, 1) AS units",
        "depth + coalesce(part.depth, 0) AS depth",
    )
    all_terms = terms.filter("inner_sku IS NULL").unionByName(expanded)
    return all_terms.groupBy("combo_sku", "leaf_sku", "inner_sku").agg(
        *alias_expressions(units="sum(units)", depth="max(depth)")
    )
