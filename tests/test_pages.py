"""Test validation, type casting, flattening and profiling of raw API pages."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profitloom.functions.python_rows import format_plain_decimal
from profitloom.plans.ingest import pages
from profitloom.plans.quality import discovery
from profitloom.sinks.output import Output
from profitloom.sources import deep_json
from tests.builders import make_ad_insight, make_expense_row, order, page
from tests.support import sort_rows, collect_sorted_rows


def add_order_pages(folder, *bodies):
    return folder.add(
        "api_pages", *({"endpoint": "orders", "body": body} for body in bodies)
    )


def test_audit_reports_status_and_quarantines_invalid_pages(spark, folder, out_dir):
    # The invalid responses are synthetic test data.
    cases = {
        ' {"orders": []}\n': ("ok", 0, 0),
        '{"data": 5, "orders": [{"id": 1}, {"id": null}, {}, 7, null, [], "{}"]}': (
            "ok",
            3,
            2,
        ),
        None: ("empty", 0, 0),
        " \N{NO-BREAK SPACE}": ("empty", 0, 0),
        '{"orders": [{"id": 1}': ("malformed", 0, 0),
        '{"orders": []} and more': ("malformed", 0, 0),
        '{"orders": []}]': ("malformed", 0, 0),
        '{"orders": []}, {"orders": []}': ("malformed", 0, 0),
        "{'orders': []}": ("malformed", 0, 0),
        '{"orders": [{"id": NaN}]}': ("malformed", 0, 0),
        "<html>busy</html>": ("malformed", 0, 0),
        '[{"orders": []}]': ("no_list", 0, 0),
        '{"orders": {"id": 1}}': ("no_list", 0, 0),
        '{"orders": "[]"}': ("no_list", 0, 0),
        '{"Orders": []}': ("no_list", 0, 0),
        "null": ("no_list", 0, 0),
    }
    add_order_pages(folder, *cases).add("api_pages", page("customers"))
    audit_df = pages.api_page_audit(spark, folder.path, out_dir)
    assert [row[2:] for row in collect_sorted_rows(audit_df)] == [
        *cases.values(),
        ("unknown_endpoint", 0, 0),
    ]

    pages.api_page_audit(spark, folder.path, out_dir)
    quarantine_df = Output(spark, out_dir).table("rejected_pages").read().orderBy("seq")
    assert [row.body for row in quarantine_df.collect()][:-1] == list(cases)[2:]


def test_corrupt_page_validation_matches_strict_parser(spark, folder):
    rng = random.Random(7)
    valid_body = '{"a": [1, {"b": "x"}], "orders": [{"id": 1, "l": [{"q": 2.5}]}, {"i": ""}], "z": null}'

    # Generate synthetic responses by randomly mutating a few characters of the valid body.
    def make_corrupt_body() -> str:
        characters = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(valid_body))] = rng.choice(
                ["", *'{}[]",:1 x\\']
            )
        return "".join(characters)

    def get_expected_result(body: str) -> tuple[str, int]:
        try:
            orders = json.loads(body).get("orders")
        except ValueError:
            return "malformed", 0
        if not isinstance(orders, list):
            return "no_list", 0
        return "ok", sum(isinstance(item, dict) for item in orders)

    bodies = [make_corrupt_body() for _ in range(3000)]
    audit_rows = (
        pages.api_page_audit(spark, add_order_pages(folder, *bodies).path)
        .orderBy("seq")
        .collect()
    )
    assert {b: (row.status, row.records) for b, row in zip(bodies, audit_rows)} == {
        b: get_expected_result(b) for b in bodies
    }


def test_invalid_field_does_not_invalidate_record(spark, folder, out_dir):
    records = [
        {
            "id": "7",
            "order_number": 1007,
            "total_line_items_price": 12345678.5,
            "extra": {"a": 1},
        },
        {
            "id": 1.5,
            "line_items": "none",
            "shipping_lines": {"price": 9},
            "total_line_items_price": "3",
        },
        {
            "id": 8,
            "line_items": [5, {"quantity": 2, "variant_id": "x"}, {"quantity": [1]}],
        },
    ]
    folder.add("api_pages", page("orders", "not an order", *records))
    orders_df = pages.orders_scan(spark, folder.path, out_dir).orderBy("pos")
    actual_df = orders_df.select(
        "pos", "order_id", "order_number", "item_revenue", "line_count", "units"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (1, 7, "1007", 12345678.5, 0, 0),
        (2, None, None, 3, 0, 0),
        (3, 8, None, 0, 3, 2),
    ]
    stored_df = Output(spark, out_dir).table("pulled_orders").read().orderBy("pos")
    assert [json.loads(row.json) for row in stored_df.collect()] == records


def test_insights_preserve_actions_and_source_ratios(spark, folder, out_dir):
    actions = [
        {"action_type": "click", "value": 3},
        {"action_type": "like", "value": "many"},
    ]
    folder.add(
        "api_pages",
        page(
            "insights",
            make_ad_insight("a", "2026-06-01", 100, actions=actions, ctr="1.234567"),
        ),
    )
    insights_df = pages.ad_insights_scan(spark, folder.path, out_dir)
    assert collect_sorted_rows(insights_df, "results", "cpa") == [(3, 33.33)]
    stored_row = Output(spark, out_dir).table("pulled_ad_days").read().first()
    assert (stored_row.ctr, stored_row.cpc, stored_row.actions[1].value) == (
        1.234567,
        None,
        "many",
    )


def test_reads_pages_from_json_files(spark, tmp_path):
    (tmp_path / "api_pages" / "orders").mkdir(parents=True)
    (tmp_path / "api_pages" / "orders" / "0012.json").write_text(
        page("orders", order(1))["body"]
    )
    assert collect_sorted_rows(pages.api_page_audit(spark, str(tmp_path))) == [
        (12, "orders", "ok", 1, 0)
    ]


def test_flattening_preserves_precision_at_any_depth(spark, folder):
    digits = "0.1234567890123456789012345678901234567890123"
    body = f"""{{"orders": [{{"id": 1, "old": true}}, {{"no_id": 1}}, {{
        "id": 1, "A.b": [[2.0, 1e3], {{}}, [], "", null, false], "n": {digits}, "s": " 2.0",
        "half": "\\ud800", "deep": {'[' * 200}0{']' * 200}}}]}}"""
    leaves_df = discovery.order_leaf_table(spark, add_order_pages(folder, body).path)
    assert dict(collect_sorted_rows(leaves_df, "path", "value")) == {
        "id": "1",
        "A.b[0][0]": "2",
        "A.b[0][1]": "1000",
        "A.b[5]": "false",
        "n": digits,
        "s": " 2.0",
        "half": "?",
        "deep" + "[0]" * 200: "0",
    }


def test_discovers_ledger_join_keys(spark, folder, out_dir):
    folder.add("api_pages", page("orders", order(1), order(3, more={"number": 1003.9})))
    folder.add(
        "expense_rows",
        make_expense_row("M1", 1),
        make_expense_row("X", 1, "pos", reference="SON01003"),
    )
    assert collect_sorted_rows(
        discovery.join_key_discovery(spark, folder.path, out_dir)
    ) == [
        ("document", 1, "name", 1, 1),
        ("reference", 1, "order_number", 2, 1),
        ("reference", 2, "more.number", 1, 1),
    ]
    output = Output(spark, out_dir)
    assert collect_sorted_rows(output.table("join_key_search_sizes").read()) == [
        (2, 1, 2)
    ]
    assert collect_sorted_rows(
        output.table("join_key_search_samples").read(), "key"
    ) == [
        ("01003",),
        ("1003",),
        ("M1",),
    ]


def test_field_profile(spark, folder, out_dir):
    add_order_pages(
        folder,
        '{"orders": [{"Shop_Voucher": 1, "Shop_Voucher": null}, {"Shop_Voucher": {}}]}',
    )
    variants = [{"avg": None, "type": "combo"}, 4, {"type": "normal"}]
    folder.add(
        "api_pages", page("products", {"variants": variants}, {"variants": "[{}]"})
    )
    assert collect_sorted_rows(
        discovery.source_field_profile(spark, folder.path, out_dir)
    ) == [
        ("order", "Shop_Voucher", 2, 1, "discount"),
        ("product", "variants", 2, 2, None),
        ("variant", "avg", 1, 0, "cost"),
        ("variant", "type", 2, 2, None),
    ]
    assert Output(spark, out_dir).table("special_products").read().count() == 1


def test_unquoted_numbers_preserve_precision(spark, folder, out_dir):
    record = """{"id":9007199254740993.0,"name":1.50,"order_number":12345678.0,"tags":"a\\":1.50,",\
"status":-0,"total_line_items_price":99999999999999.9999}"""
    add_order_pages(
        folder,
        f'{{"orders": [{record}]}}',
        '{"orders": [], 1.5: 2}',
        '{"orders": [01.5]}',
    )
    columns = "order_id", "name", "order_number", "tags", "status", "item_revenue"
    assert collect_sorted_rows(
        pages.orders_scan(spark, folder.path, out_dir), *columns
    ) == [
        (9007199254740993, "1.50", "12345678.0", 'a":1.50,', "-0", 99999999999999.9999)
    ]
    output = Output(spark, out_dir)
    assert output.table("pulled_orders").read().first().json == record
    assert (
        collect_sorted_rows(output.table("rejected_pages").read(), "reason")
        == [("malformed",)] * 2
    )

    body = '{"data": [{"ad_id": 12345678.0, "spend": 99999999999999.9999}]}'
    folder.add("api_pages", {"endpoint": "insights", "body": body})
    assert collect_sorted_rows(
        pages.ad_insights_scan(spark, folder.path), "ad_id", "spend"
    ) == [("12345678.0", 99999999999999.9999)]


@pytest.mark.parametrize("depth", [1200, 30_000])
def test_parses_deeply_nested_pages(spark, folder, depth):
    record = f'{{"id": 1, "name": 1.50, "x": {"[" * depth}2.0{"]" * depth}}}'
    add_order_pages(
        folder,
        f'{{"orders": [{record}, 7, {{"id": 2}}]}}',
        f"[{record}]",
        f'{{"orders": [{record},]}}',
    )
    assert collect_sorted_rows(
        pages.api_page_audit(spark, folder.path), "seq", "status", "records"
    ) == [
        (1, "ok", 2),
        (2, "no_list", 0),
        (3, "malformed", 0),
    ]
    orders_df = pages.orders_scan(spark, folder.path)
    assert collect_sorted_rows(orders_df, "pos", "order_id", "name") == [
        (0, 1, "1.50"),
        (2, 2, None),
    ]
    assert collect_sorted_rows(discovery.order_leaf_table(spark, folder.path)) == [
        (1, "id", "1"),
        (1, "name", "1.5"),
        (1, "x" + "[0]" * depth, "2"),
        (2, "id", "2"),
    ]


def test_flattening_handles_extreme_exponents_and_duplicate_keys(
    spark, folder, out_dir
):
    huge_exponent = "e99999999999999999999"
    numeric_fields = f'"long": 1e1001, "longer": 1e1000020, "endless": 1{huge_exponent}, "zero": 0{huge_exponent}'
    add_order_pages(
        folder,
        f'{{"orders": [{{"id": 4, {numeric_fields}}}]}}',
        '{"orders": [{"id": 5}], "orders": 5}',
    )
    leaves_df = discovery.order_leaf_table(spark, folder.path, out_dir).filter(
        "path != 'id'"
    )
    assert dict(collect_sorted_rows(leaves_df, "path", "value")) == {
        "long": "1" + "0" * 1001,
        "longer": "1" + "0" * 1_000_020,
        "endless": None,
        "zero": "0",
    }
    assert collect_sorted_rows(
        Output(spark, out_dir).table("rejected_leaves").read()
    ) == [(4, "endless", f"1{huge_exponent}", "too_many_digits")]


def test_flattening_random_records_matches_python_traversal(spark, folder):
    rng = random.Random(2)

    def generate_digits() -> str:
        return "".join(rng.choices("00019", k=rng.choice([1, 3, 25])))

    def generate_json(depth: int) -> str:
        kind = rng.randrange(5 if depth else 3)
        if kind == 0:
            return json.dumps(
                rng.choice([None, True, "", "{}", "[1]", " 1.0", 'é"\\{', "😀"])
            )
        if kind < 3:
            fraction = rng.choice(["", f".{generate_digits()}"])
            exponent = rng.choice(["", "e0", "E+2", "e-03", "e40", "e-40"])
            return (
                f"{rng.choice(['', '-'])}{int(generate_digits())}{fraction}{exponent}"
            )
        keys = rng.sample(["a", "A", "", "a.b", "[0]"], rng.randrange(4))
        if kind == 3:
            return f"[{', '.join(generate_json(depth - 1) for _ in keys)}]"
        return (
            "{"
            + ", ".join(f'"{key}": {generate_json(depth - 1)}' for key in keys)
            + "}"
        )

    records = [
        f'{{"id": {n}, "x": {generate_json(6)}, "": {generate_json(3)}}}'
        for n in range(1500)
    ]
    add_order_pages(folder, f'{{"orders": [{", ".join(records)}]}}')
    assert collect_sorted_rows(
        discovery.order_leaf_table(spark, folder.path)
    ) == sort_rows(
        (
            order_id,
            path,
            format_plain_decimal(text[1:]) if text.startswith("#") else text,
        )
        for order_id, record in enumerate(records)
        for path, text in deep_json.leaves(record, "#")
    )


@given(
    st.lists(st.sampled_from([*"{}[],: ", '"orders"', '{"orders":[', "1", "null"])).map(
        "".join
    )
)
@settings(max_examples=500, deadline=None)
def test_revalidate_page_matches_standard_parser(body):
    try:
        document = json.loads(body)
        has_order_list = isinstance(document, dict) and isinstance(
            document.get("orders"), list
        )
        expected = "ok" if has_order_list else "no_list"
    except ValueError:
        expected = "malformed"
    assert deep_json.revalidate_page(body, "orders")[0] == expected
