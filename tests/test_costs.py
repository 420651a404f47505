"""Tests for unit costs and bundle recipes (bills of materials)."""

import random
from functools import cache
from unittest import mock

import pytest

from profitloom import Settings
from profitloom.operators.costs import order_cogs, find_uncosted_variants
from profitloom.operators.recipes import fill_groups
from profitloom.plans.books import Books
from profitloom.plans.catalogue import bundles
from profitloom.plans.catalogue import costs as jobs
from profitloom.plans.profit.reports import daily_pnl
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from tests.builders import costs, line, order, make_product, make_combo_rows
from tests.support import (
    DataFolder,
    assert_matches_sql,
    assert_same_rows,
    parse_utc_timestamp,
    collect_sorted_rows,
)

OLD_FILE_METADATA = {
    "file_name": "old",
    "modified_at": parse_utc_timestamp("2026-01-01"),
}


def test_overrides_take_precedence_but_do_not_propagate_to_combos(
    spark, folder, out_dir
):
    folder.add("cost_rows", *costs(A=40, B="120 đ", K2=1))
    folder.add(
        "combo_rows",
        *make_combo_rows("K1", {"A": 2, "B": 1, "C": 1}),
        *make_combo_rows("K2", {"A": 1, "B": 1}),
    )
    folder.add(
        "cost_overrides", *costs(A=44), {"sku": " A ", "unit_cost": "45"}, {"sku": " "}
    )
    assert collect_sorted_rows(jobs.effective_cost(spark, folder.path, out_dir)) == [
        ("A", 45, "override"),
        ("B", 120, "regular"),
        ("K1", 200, "combo"),
        ("K2", 160, "combo"),
    ]
    assert collect_sorted_rows(Output(spark, out_dir).table("sku_counts").read()) == [
        (3, 2, 4)
    ]


@pytest.mark.parametrize("newest, cost, component", [(False, 1, "X"), (True, 2, "Y")])
def test_export_precedence_is_configurable(spark, folder, newest, cost, component):
    folder.add("cost_rows", costs(A=1)[0] | OLD_FILE_METADATA, *costs(A=2))
    folder.add(
        "combo_rows",
        *make_combo_rows("K", {"X": 1}, **OLD_FILE_METADATA),
        *make_combo_rows("K", {"Y": 1}),
    )
    settings = Settings(prefer_newest_export=newest)
    assert (
        jobs.product_cost_scan(spark, folder.path, settings=settings).first().unit_cost
        == cost
    )
    components_df = bundles.combo_bom_scan(spark, folder.path, settings=settings)
    assert collect_sorted_rows(components_df, "component_sku") == [(component,)]


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_group_fill_does_not_depend_on_block_size(spark, folder, block_rows):
    rng = random.Random(3)
    rows = [
        {
            "row_no": row_no,
            "combo_alias": rng.choice(
                ["long", "long", "long", "other", f"rare {row_no}", None]
            ),
            "combo_sku": rng.choice([f"K{row_no}", *[None] * 15]),
            "combo_name": rng.choice([f"Name {row_no}", "", *[None] * 30]),
        }
        for row_no in range(1, 200)
    ]
    folder.add("combo_rows", *rows)
    filled_df = fill_groups(Books(spark, folder.path).input("combo_rows"), block_rows)
    actual_df = filled_df.select(
        "file_name", "row_no", "combo_alias", "combo_sku", "combo_name"
    )
    assert_matches_sql(actual_df, folder.path, "combo_group_fill")


def test_cyclic_recipe_resolution_terminates(spark, folder):
    folder.add("cost_rows", *costs(A=10, K2=7))
    recipes = {
        "K1": {"K2": 1, "A": 1},
        "K2": {"K1": 2},
        "K3": {"K2": 0},
        "K4": {"K4": 1},
        "K5": {None: 3},
        "K6": {"K5": 1},
    }
    folder.add(
        "combo_rows",
        *(row for item in recipes.items() for row in make_combo_rows(*item)),
    )
    assert collect_sorted_rows(jobs.combo_cost(spark, folder.path)) == [
        ("K1", 17, 2, 0, 1),
        ("K2", 34, 1, 0, 2),
        ("K3", 0, 1, 0, 3),
        ("K4", 0, 1, 1, 1),
        ("K5", 0, 0, 0, 1),
        ("K6", 0, 1, 0, 2),
    ]
    statuses = collect_sorted_rows(
        bundles.combo_explosion(spark, folder.path), "combo_sku", "status"
    )
    assert [status for _, status in statuses] == ["cyclic"] * 4 + ["empty"] * 2


def test_cost_rollup_handles_300_nesting_levels(spark, folder):
    folder.add("cost_rows", *costs(A=1))
    chain = (
        make_combo_rows(f"K{n:03}", {f"K{n - 1:03}": 1, "A": 1}) for n in range(1, 301)
    )
    folder.add("combo_rows", *(row for rows in chain for row in rows))
    actual = collect_sorted_rows(
        jobs.combo_cost(spark, folder.path), "combo_sku", "unit_cost", "depth"
    )
    assert actual == [(f"K{n:03}", n, n) for n in range(1, 301)]


def test_densely_nested_bundles_match_recursive_reference(spark, folder):
    rng = random.Random(5)
    leaf_costs, recipes = {"A": 3, "B": 41.5}, {}
    for level in range(6):
        lower_level_skus = [*leaf_costs, *recipes]
        for n in range(4):
            components = rng.sample(lower_level_skus[-6:], 2) + rng.sample(
                lower_level_skus, 1
            )
            recipes[f"K{level}{n}"] = {
                sku: rng.choice([0.5, 1, 3]) for sku in components
            }
    folder.add("cost_rows", *costs(**leaf_costs))
    folder.add(
        "combo_rows",
        *(row for item in recipes.items() for row in make_combo_rows(*item)),
    )

    @cache
    def compute_cost(sku):
        return leaf_costs.get(sku) or sum(
            n * compute_cost(component) for component, n in recipes[sku].items()
        )

    actual = collect_sorted_rows(
        jobs.combo_cost(spark, folder.path), "combo_sku", "unit_cost"
    )
    assert_same_rows(actual, [(sku, compute_cost(sku)) for sku in recipes])
    assert_matches_sql(
        bundles.combo_explosion(spark, folder.path), folder.path, "combo_explosion"
    )


def test_cost_exceeding_decimal_range_is_reported_without_failing(spark, small_shop):
    chain = (
        make_combo_rows(f"K{n:02}", {f"K{n - 1:02}" if n > 1 else "B": 10})
        for n in range(1, 41)
    )
    small_shop.add("combo_rows", *(row for rows in chain for row in rows))
    expected = [(f"K{n:02}", 120.0 * 10**n) for n in range(1, 41)]
    combo_costs_df = jobs.combo_cost(spark, small_shop.path)
    assert_same_rows(
        collect_sorted_rows(combo_costs_df, "combo_sku", "unit_cost"), expected
    )
    effective_costs_df = jobs.effective_cost(spark, small_shop.path).filter(
        "origin = 'combo'"
    )
    assert_same_rows(
        collect_sorted_rows(effective_costs_df, "sku", "unit_cost"), expected
    )
    assert (
        sum(
            cogs
            for cogs, in collect_sorted_rows(daily_pnl(spark, small_shop.path), "cogs")
        )
        == 280
    )


@pytest.fixture(scope="module")
def outsized_books(spark, tmp_path_factory) -> Books:
    """Return Books with bundles nested 26 levels deep, each holding ten of the level below.

    Net sales over three days are 20 units costing 1e27 each, two costing 1e29 each (plus A
    and an unknown variant), and one unit of A.
    """
    folder = DataFolder(tmp_path_factory.mktemp("outsized"))
    chain = (
        make_combo_rows(f"K{n:02}", {f"K{n - 1:02}" if n > 1 else "B": 10})
        for n in range(1, 27)
    )
    folder.add("combo_rows", *(row for rows in chain for row in rows))
    folder.add("cost_rows", *costs(A=0.5, B=1000)).add(
        "product_feed", make_product(A=1, K24=2, K26=3)
    )
    folder.add(
        "order_feed",
        *(order(n, line_items=[line(2)]) for n in range(10, 30)),
        order(1, created_on="2026-06-02", line_items=[line(3, 2), line(1), line(9)]),
        order(
            2,
            created_on="2026-06-03",
            line_items=[line(1), line(3), line(3, -1), line(3, 0)],
        ),
    )
    return Books(spark, folder.path).ready_for_all_reports()


def test_order_cogs_includes_very_large_costs(spark, outsized_books):
    cogs_df = jobs.order_cogs(spark, outsized_books.data_dir).filter("order_id <= 10")
    assert_same_rows(
        collect_sorted_rows(cogs_df),
        [(1, 3, 1, 2e29), (2, 4, 0, 0.5), (10, 1, 0, 1e27)],
    )
    uncosted_df = find_uncosted_variants(
        outsized_books.orders, outsized_books.variant_costs
    )
    assert collect_sorted_rows(uncosted_df, "variant_id") == [(9,)]


def test_deeply_nested_bundles_are_exploded_in_few_passes(spark, folder):
    chain = (
        make_combo_rows(f"K{n:03}", {f"K{n - 1:03}": 1, "A": 2}) for n in range(1, 201)
    )
    folder.add("combo_rows", *(row for rows in chain for row in rows))
    with mock.patch(
        "profitloom.operators.recipes.materialize", wraps=materialize
    ) as materialize_spy:
        leaves_df = bundles.combo_explosion(spark, folder.path).filter("leaf_sku = 'A'")
    assert materialize_spy.call_count < 20
    assert collect_sorted_rows(leaves_df, "combo_sku", "units", "depth") == [
        (f"K{n:03}", 2 * n, n) for n in range(1, 201)
    ]
