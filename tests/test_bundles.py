"""Tests for bundle reassembly and frequent itemset mining against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from profitloom.operators import itemsets
from profitloom.operators.itemsets import find_frequent_itemsets
from profitloom.plans.books import Books
from profitloom.plans.catalogue import bundles
from profitloom.plans.profit import reports
from profitloom.sinks.scratch import materialize
from tests.builders import costs, line, order, make_product, make_combo_rows
from tests.support import assert_same_rows, collect_sorted_rows


def test_combos_with_more_components_are_matched_first(spark, folder):
    folder.add(
        "order_feed",
        order(1, line_items=[line(1, 5, 100), line(2, 2, 200), line(3, 1, 50)]),
    )
    folder.add("product_feed", make_product(A=1, B=2, C=3))
    folder.add(
        "combo_rows",
        *make_combo_rows("K0", {"A": 1, "B": 1}),
        *make_combo_rows("K1", {"A": 2, "B": 1, "C": 1}),
    )
    assert collect_sorted_rows(bundles.combo_reassembly(spark, folder.path)) == [
        (1, "combo", "K0", 1, 300),
        (1, "combo", "K1", 1, 450),
        (1, "product", "A", 2, 200),
    ]


def test_reassembly_matches_brute_force(spark, folder):
    rng = random.Random(11)
    skus = list("ABCDEFG")
    recipes = {
        f"K{n:02}": {
            sku: rng.choice([1, 1, 1, 2, 0.5, 0])
            for sku in rng.sample(skus, rng.randint(1, 3))
        }
        for n in range(30)
    }
    recipes["K99"] = recipes["K01"]
    baskets = {
        n: [
            (rng.choice(skus), rng.choice([1, 2, 3, 7, 1.5, -1]), rng.randrange(1000))
            for _ in range(n % 9)
        ]
        for n in range(200)
    }
    folder.add("product_feed", make_product(**{sku: n for n, sku in enumerate(skus)}))
    folder.add(
        "combo_rows",
        *(row for item in recipes.items() for row in make_combo_rows(*item)),
    )
    folder.add(
        "order_feed",
        *(
            order(
                n,
                line_items=[
                    line(skus.index(sku), units, price) for sku, units, price in lines
                ],
            )
            for n, lines in baskets.items()
        ),
    )

    expected = []
    for order_id, lines in baskets.items():
        remaining, revenue = Counter(), Counter()
        for sku, units, price in lines:
            remaining[sku] += units
            revenue[sku] += units * price
        unit_price = {
            sku: revenue[sku] / units for sku, units in remaining.items() if units > 0
        }
        for combo in sorted(recipes, key=lambda name: (-len(recipes[name]), name)):
            components, combo_count = recipes[combo], 0
            while all(0 < units <= remaining[sku] for sku, units in components.items()):
                remaining.subtract(components)
                combo_count += 1
            if combo_count:
                price = sum(
                    units * unit_price[sku] for sku, units in components.items()
                )
                expected.append(
                    (order_id, "combo", combo, combo_count, combo_count * price)
                )
        expected += [
            (order_id, "product", sku, n, n * unit_price[sku])
            for sku, n in (+remaining).items()
        ]
    assert_same_rows(
        collect_sorted_rows(bundles.combo_reassembly(spark, folder.path)), expected
    )


def test_margin_rounds_half_even_with_repeating_decimal_revenue(spark, folder):
    folder.add(
        "order_feed",
        order(1, line_items=[line(1, 2, 100_000), line(1, 1, 200_000), line(2, 1, 0)]),
    )
    folder.add("product_feed", make_product(A=1, B=2))
    folder.add("cost_rows", *costs(A=51_000))
    folder.add("combo_rows", *make_combo_rows("K", {"A": 1, "B": 1}))
    assert 100 * (1 - 51_000 / Fraction(400_000, 3)) == Fraction("61.75")
    pnl_df = reports.product_pnl(spark, folder.path)
    assert collect_sorted_rows(pnl_df, "product", "gross_margin_pct") == [
        ("A", 61.8),
        ("Combo K", 61.8),
    ]


def test_margin_rounds_half_even_with_large_loss_on_small_revenue(spark, folder):
    lines = [line(1, "1239.25", 0), line(1, 1, 4000), line(2, 1239, 0)]
    folder.add("order_feed", order(1, line_items=lines))
    folder.add("product_feed", make_product(A=1, B=2))
    folder.add("cost_rows", *costs(A=40))
    folder.add("combo_rows", *make_combo_rows("K", {"A": 1, "B": 1}))
    assert 100 * (1 - 40 / (4000 / Fraction("1240.25"))) == Fraction("-1140.25")
    remainder_df = reports.product_pnl(spark, folder.path).filter("sku = 'A'")
    assert collect_sorted_rows(remainder_df, "quantity", "gross_margin_pct") == [
        (1.25, -1140.2)
    ]


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, folder, small_basket
):
    rng = random.Random(2)
    baskets = [rng.sample(range(12), rng.randint(1, 4)) for _ in range(80)]
    baskets += [rng.sample(range(30), rng.randint(8, 20)) for _ in range(10)]
    folder.add("product_feed", make_product(**{f"S{n:02}": n for n in range(30)}))
    folder.add(
        "order_feed",
        *(order(n, line_items=list(map(line, b))) for n, b in enumerate(baskets)),
    )
    support_counts = Counter(
        (*(f"S{n:02}" for n in itemset), None)[:3]
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    books = Books(spark, folder.path).keeping("baskets", "recipes")
    itemsets_df = find_frequent_itemsets(books.baskets, books.recipes, 4, small_basket)
    assert_same_rows(
        collect_sorted_rows(itemsets_df, "sku_1", "sku_2", "sku_3", "orders"),
        [
            (*itemset, support)
            for itemset, support in support_counts.items()
            if support >= 4
        ],
    )


def test_large_baskets_do_not_inflate_materialized_intermediates(spark):
    rng = np.random.default_rng(0)
    basket_matrix = np.zeros((600, 3000), np.float32)
    for basket in basket_matrix:
        basket[rng.choice(3000, 200, replace=False)] = 1
    basket_matrix[0] = 1
    pair_counts = np.triu(basket_matrix.T @ basket_matrix, 1)
    rows = [
        (int(order_id), f"S{sku:04}", 1)
        for order_id, sku in zip(*basket_matrix.nonzero())
    ]
    baskets_df = spark.createDataFrame(rows, "order_id long, sku string, quantity long")
    recipes_df = spark.createDataFrame([], "combo_sku string, component_sku string")
    materialized_dfs = []

    def spy_on_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    with mock.patch("profitloom.operators.itemsets.materialize", spy_on_materialize):
        actual = collect_sorted_rows(
            find_frequent_itemsets(baskets_df, recipes_df, 14),
            "sku_1",
            "sku_2",
            "sku_3",
            "orders",
        )
    assert actual and actual == [
        (f"S{a:04}", f"S{b:04}", None, pair_counts[a, b])
        for a, b in zip(*np.nonzero(pair_counts >= 14))
    ]
    assert max(df.count() for df in materialized_dfs) < len(rows)


def test_products_in_no_frequent_pair_are_pruned_after_first_pass(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (order_id, sku, 1)
        for order_id in range(200)
        for sku in ("A", "B", "C", *(f"S{n}" for n in rng.sample(range(300), 30)))
        if len(sku) > 1 or order_id < 15
    ]
    baskets_df = spark.createDataFrame(rows, "order_id long, sku string, quantity long")
    recipes_df = spark.createDataFrame([], "combo_sku string, component_sku string")
    pair_dfs, original_pair_up = [], itemsets._pair_up

    def spy_on_pair_up(*args):
        pair_dfs.append(original_pair_up(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(itemsets, "_pair_up", spy_on_pair_up)
    itemsets_df = find_frequent_itemsets(baskets_df, recipes_df, 15)
    assert set(
        collect_sorted_rows(itemsets_df, "sku_1", "sku_2", "sku_3", "orders")
    ) == {
        ("A", "B", None, 15),
        ("A", "C", None, 15),
        ("B", "C", None, 15),
        ("A", "B", "C", 15),
    }
    first_pass_count, second_pass_count, _ = (df.count() for df in pair_dfs)
    assert first_pass_count > 10_000 and second_pass_count <= 3 * 15


def test_margin_handles_near_zero_allocated_revenue(spark, folder):
    folder.add("product_feed", make_product(A=1)).add("cost_rows", *costs(A=10))
    folder.add("combo_rows", *make_combo_rows("K", {"A": 2}))
    folder.add("order_feed", order(1, line_items=[line(1, 2, "0.0001"), line(1, 1, 0)]))
    assert collect_sorted_rows(
        reports.product_pnl(spark, folder.path), "sku", "gross_margin_pct"
    ) == [
        ("A", -14999900.0),
        ("K", -14999900.0),
    ]


def test_materialized_lines_preserve_baskets_and_costs_and_limit_regrouping(
    spark, folder
):
    folder.add(
        "product_feed", make_product(A=1, B=2, C=3), make_product(**{"C": 4, "": 5})
    )
    folder.add("cost_rows", *costs(A=10, C=3))
    order_variants = [
        (1, 2),
        (1, 2, 1),
        (4, 1, 3),
        (5, 2, 8, None),
        (3,),
        (9,),
        (1, *range(2, 50)),
        (),
    ]
    folder.add(
        "order_feed",
        *(
            order(
                n,
                line_items=[
                    line(v, i + 1) | {"title": "T" * i} for i, v in enumerate(ids)
                ],
            )
            for n, ids in enumerate(order_variants)
        ),
    )
    lazy_books = Books(spark, folder.path)
    materialized_books = lazy_books.ready_for_all_reports()
    assert materialized_books.baskets.dtypes == lazy_books.baskets.dtypes
    assert collect_sorted_rows(materialized_books.baskets) == collect_sorted_rows(
        lazy_books.baskets
    )
    assert collect_sorted_rows(materialized_books.daily_costs) == collect_sorted_rows(
        lazy_books.daily_costs
    )
    assert collect_sorted_rows(
        materialized_books.sold_lines.filter("alone"), "order_id", "sku"
    ) == [
        (0, "A"),
        (0, "B"),
        (2, "A"),
        (3, "B"),
        (4, "C"),
        (5, ""),
    ]
