"""Tests for ingesting raw downloaded files, from the initial load through later refreshes."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profitloom.filesystem import Folder
from profitloom.jobs import JOBS
from profitloom.sinks.output import Output
from profitloom.sources.inputs import InputSchemaError, read_input
from profitloom.sources.workbooks import COMBOS_EXPORT, EXPENSES_EXPORT, PRODUCTS_EXPORT
from tests.builders import (
    make_ad_insight,
    ad_report,
    make_expense_row,
    costs,
    line,
    order,
    page,
    make_product,
    make_combo_rows,
    sheet,
    xlsx,
)
from tests.support import (
    assert_same_rows,
    json_pages,
    collect_sorted_rows,
    stopped_while_writing,
)

PROFIT_COLUMNS = (
    "channel",
    "gross_revenue",
    "total_fee",
    "cogs",
    "ads_spend",
    "gross_margin_amount",
)


@pytest.fixture
def land(tmp_path):
    def write_files(files: dict[str, bytes], folder: str = "raw") -> str:
        for name, content in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_bytes(content)
        return str(tmp_path / folder)

    return write_files


def pages(**records_by_endpoint: list) -> dict[str, bytes]:
    return {
        f"api_pages/{endpoint}/{seq}.json": page(endpoint, *records)["body"].encode()
        for seq, (endpoint, records) in enumerate(records_by_endpoint.items())
    }


@pytest.fixture
def new_shop(land) -> str:
    """Write raw inputs: one order (2 x A, 1 x B, total 300, fee 20) and ads on two channels."""
    return land(
        {
            **pages(
                orders=[order(1, 300, line_items=[line(1, 2), line(2)])],
                products=[make_product(A=1, B=2)],
                insights=[make_ad_insight("a", "2026-06-01", 25)],
            ),
            "workbook_files/costs/products_export.xlsx": xlsx(
                sheet(PRODUCTS_EXPORT, costs(A=40, B=10))
            ),
            "workbook_files/costs/combos_export.xlsx": xlsx(
                sheet(COMBOS_EXPORT, make_combo_rows("K", {"A": 2}))
            ),
            "workbook_files/expenses/june.xlsx": xlsx(
                sheet(EXPENSES_EXPORT, [make_expense_row("M1", 20)] * 2)
            ),
            "ad_report_files/north.csv": ad_report(rows=[[1, "Candles", 50]]),
        }
    )


def test_reads_hidden_and_empty_files(spark, land, out_dir):
    names = ["a.csv", "_b.csv", "_may/c.csv", ".d.csv", "_x=1/e.csv"]
    reports = {
        f"ad_report_files/{name}": ad_report(name, rows=[[1, "Ad", 5]])
        for name in names
    }
    workbooks = {
        "workbook_files/_a.xlsx": xlsx([["h"], ["v"]]),
        "workbook_files/empty.xlsx": b"",
    }
    data_dir = land(reports | workbooks | {"ad_report_files/empty.csv": b""})
    assert dict(
        collect_sorted_rows(JOBS["ad_report_audit"](spark, data_dir), "path", "status")
    ) == {
        **dict.fromkeys(names, "ok"),
        "empty.csv": "no_preamble",
    }
    assert dict(
        collect_sorted_rows(JOBS["workbook_scan"](spark, data_dir), "path", "readable")
    ) == {
        "_a.xlsx": True,
        "empty.xlsx": False,
    }
    for job in ("ad_report_daily", "stream_ad_reports"):
        assert {
            row.shop_page for row in JOBS[job](spark, data_dir, out_dir).collect()
        } == {*names}
    land({"ad_report_files/_later.csv": ad_report("later", rows=[[1, "Ad", 5]])})
    assert JOBS["stream_ad_reports"](spark, data_dir, out_dir).count() == len(names) + 1
    rejected_df = Output(spark, out_dir).table("live_rejected_ad_reports").read()
    assert collect_sorted_rows(rejected_df, "path") == [("empty.csv",)]


def test_local_and_mounted_folders_return_same_rows(spark, land, mounted):
    names = [
        "a.csv",
        "_b.csv",
        "_may/c.csv",
        "_may/x/.old/d [1].csv",
        "_may/_e",
        "_x=1/f",
        "_y=2.csv",
        "g._COPYING_",
        "tiệm 😀/h%20.csv",
        "_tiệm\n😀",
        "_metadata/i",
        "_" + "j" * 240,
    ]
    files = {name: f"\n{name}\n".encode() + b"\xff\0" for name in names} | {
        "_may/none": b""
    }
    local_dir = land(
        {f"ad_report_files/{name}": content for name, content in files.items()}, "a [b]"
    )
    os.utime(f"{local_dir}/ad_report_files/_b.csv", (0, 1_000_000))
    local_rows = collect_sorted_rows(read_input(spark, local_dir, "ad_report_files"))
    assert [(path, content) for path, _, content in local_rows] == sorted(files.items())
    assert {path: mtime.timestamp() for path, mtime, _ in local_rows}[
        "_b.csv"
    ] == 1_000_000
    assert (
        collect_sorted_rows(read_input(spark, f"{mounted}/a [b]", "ad_report_files"))
        == local_rows
    )


def test_only_files_with_hidden_basenames_are_aliased(spark, land):
    data_dir = land(
        {f"workbook_files/{name}": b"x" for name in ("a", "_old/b", "_old/c/d", "_e")}
    )
    files = read_input(spark, data_dir, "workbook_files").inputFiles()
    assert sorted(data_dir in file for file in files) == [False, True, True, True]


def test_hidden_files_are_read_in_place_regardless_of_count(spark, land, monkeypatch):
    monkeypatch.setattr(Folder, "copy_in", None)
    for count in (2, 80):
        files = {
            f"_{n} #?,%41${{x}}.csv": b"%d of %d" % (n, count) for n in range(count)
        }
        data_dir = land(
            {f"ad_report_files/{name}": content for name, content in files.items()}
        )
        files_df = read_input(spark, data_dir, "ad_report_files")
        assert collect_sorted_rows(files_df, "path", "content") == sorted(files.items())


def test_unreadable_hidden_file_has_null_content(spark, land, monkeypatch):
    data_dir = land({"ad_report_files/a.csv": b"a", "ad_report_files/_b.csv": b"b"})
    monkeypatch.setattr(Folder, "_open_if_possible", lambda folder, path: None)
    files_df = read_input(spark, data_dir, "ad_report_files")
    assert dict(collect_sorted_rows(files_df, "path", "content")) == {
        "a.csv": b"a",
        "_b.csv": None,
    }


def test_batch_and_streaming_jobs_run_on_mounted_folder(spark, land, new_shop, mounted):
    land({"ad_report_files/_b.csv": ad_report(rows=[[1, "Candles", 100]])})
    daily_pnl_df = JOBS["first_run_from_raw"](spark, f"{mounted}/raw", f"{mounted}/out")
    assert collect_sorted_rows(daily_pnl_df, *PROFIT_COLUMNS)[1] == (
        "shopee",
        300,
        20,
        90,
        108,
        82,
    )
    spend_df = JOBS["stream_ad_reports"](spark, f"{mounted}/raw", f"{mounted}/out")
    assert collect_sorted_rows(spend_df, "spend") == [(108,)]


def test_misnamed_pages_are_audited_and_quarantined(spark, land, out_dir):
    body = page("orders", order(1))["body"]
    invalid_names = [
        "orders/page_1.json",
        "orders/may/2.json",
        "orders/_3.json",
        "4.json",
        "orders/5",
    ]
    invalid_names.append(f"orders/{'9' * 30}.json")
    validly_named_files = {
        "orders/6.json": body,
        f"orders/{7:030}.json": body,
        "products/6.json": "",
    }
    files = dict.fromkeys(invalid_names, body) | validly_named_files
    data_dir = land(
        {f"api_pages/{name}": text.encode() for name, text in files.items()}
    )
    problems = dict.fromkeys(invalid_names, "bad_name") | {"products/6.json": "empty"}
    audit_df = JOBS["ingest_audit"](spark, data_dir)
    assert (
        dict(collect_sorted_rows(audit_df, "item", "problem"))
        == dict.fromkeys(validly_named_files) | problems
    )
    JOBS["api_page_audit"](spark, data_dir, out_dir)
    rejected_df = Output(spark, out_dir).table("rejected_pages").read()
    assert collect_sorted_rows(rejected_df, "path", "reason", "body") == sorted(
        (name, reason, files[name]) for name, reason in problems.items()
    )


def test_misplaced_files_are_audited(spark, folder, test_data):
    folder.add("ad_report_files", {"path": "a/b/c.csv"}, {"path": "a.csv.bak"})
    folder.add("workbook_files", {"path": "costs/prices.xlsx"})
    assert dict(
        collect_sorted_rows(JOBS["ingest_audit"](spark, folder.path), "item", "problem")
    ) == {
        "a/b/c.csv": "too_deep",
        "a.csv.bak": "not_csv",
        "costs/prices.xlsx": "unknown_name",
    }
    raw_tables = ("api_pages", "ad_report_files", "workbook_files")
    assert JOBS["ingest_audit"](spark, str(test_data / "sf0.01")).count() == sum(
        pq.read_metadata(test_data / "sf0.01" / f"{name}.parquet").num_rows
        for name in raw_tables
    )


def test_computes_pnl_from_raw_inputs_and_applies_later_updates(
    spark, land, new_shop, out_dir
):
    out = Output(spark, out_dir)
    facebook_row = ("facebook", 0, 0, 0, 25, -25)
    with stopped_while_writing("recipe_store"):
        JOBS["first_run_from_raw"](spark, new_shop, out_dir)
    daily_pnl_df = JOBS["first_run_from_raw"](spark, new_shop, out_dir)
    assert collect_sorted_rows(daily_pnl_df, *PROFIT_COLUMNS) == [
        facebook_row,
        ("shopee", 300, 20, 90, 54, 136),
    ]
    assert collect_sorted_rows(out.table("product_pnl").read(), "sku", "cogs") == [
        ("B", 10),
        ("K", 80),
    ]
    assert out.table("landed_files").read().filter("problem IS NULL").count() == 7
    assert ("ledger_fee", 20) in collect_sorted_rows(
        JOBS["run_control_totals"](spark, new_shop, out_dir)
    )

    land(
        {
            "workbook_files/costs/products_export.xlsx": xlsx(
                sheet(PRODUCTS_EXPORT, costs(A=50))
            ),
            "workbook_files/expenses/july.xlsx": xlsx(
                sheet(EXPENSES_EXPORT, [make_expense_row("M1", 3)])
            ),
        }
    )
    JOBS["cost_workbook_import"](spark, new_shop, out_dir)
    JOBS["expense_ledger_merge"](spark, new_shop, out_dir)
    expected = [facebook_row, ("shopee", 300, 23, 100, 54, 123)]
    JOBS["full_report_export"](spark, new_shop, out_dir, stores_dir=out_dir)
    assert (
        collect_sorted_rows(out.table("daily_pnl").read(), *PROFIT_COLUMNS) == expected
    )
    assert (
        collect_sorted_rows(
            JOBS["scheduled_report_refresh"](spark, new_shop, out_dir), *PROFIT_COLUMNS
        )
        == expected
    )


def test_runs_with_only_api_pages_and_applies_cost_overrides(spark, land, out_dir):
    files = pages(orders=[order(1, line_items=[line(1)])], products=[make_product(A=1)])
    data_dir = land(files | {"cost_overrides.csv": b"sku,gia_von\nA,30\n"})
    for job in ("first_run_from_raw", "scheduled_report_refresh"):
        daily_pnl_df = JOBS[job](spark, data_dir, out_dir)
        assert collect_sorted_rows(daily_pnl_df, *PROFIT_COLUMNS) == [
            ("shopee", 100, 0, 30, 0, 70)
        ]


def test_invalid_workbook_schema_fails_first_run(spark, new_shop, out_dir):
    pq.write_table(pa.table({"path": [1]}), f"{new_shop}/workbook_files.parquet")
    with pytest.raises(InputSchemaError, match="content is missing"):
        JOBS["first_run_from_raw"](spark, new_shop, out_dir)
    assert not Path(out_dir).exists()


def test_workbook_imports_persist_across_api_pulls(spark, small_shop, out_dir):
    expense_workbook = xlsx(
        sheet(EXPENSES_EXPORT, [make_expense_row("M1", 20), make_expense_row("M9", 4)])
    )
    small_shop.add(
        "workbook_files",
        {
            "path": "costs/products_export.xlsx",
            "content": xlsx(sheet(PRODUCTS_EXPORT, costs(A=1))),
        },
        {"path": "costs/combos_export.xlsx", "content": None},
        {"path": "expenses/new.xlsx", "content": expense_workbook},
    )
    small_shop.add("combo_rows", *make_combo_rows("B", {"A": 5}))
    small_shop.add("api_pages", page("orders", order(9, line_items=[line(1)])))

    def run_and_collect_totals():
        runs_df = JOBS["workbook_profit_cycle"](spark, small_shop.path, out_dir)
        return collect_sorted_rows(
            runs_df.groupBy("run").sum("orders", "total_fee", "cogs")
        )

    assert run_and_collect_totals() == [(1, 3, 27, 9), (2, 4, 31, 10)]
    assert run_and_collect_totals() == [(1, 4, 31, 10), (2, 4, 31, 10)]


def test_feed_manifest_references_sorted_pages(spark, small_shop, out_dir):
    shop_orders = [
        order(100 + n, 1000 + n // 2, tags=f"Shopee_S{n:02}") for n in range(24)
    ]
    JOBS["dashboard_json_feed"](spark, small_shop.path, out_dir)
    small_shop.add("order_feed", *shop_orders)
    feed_df = JOBS["dashboard_json_feed"](spark, small_shop.path, out_dir, page_size=2)

    manifest_df = Output(spark, out_dir).table("feed_manifest").read()
    feed_pages = json_pages(
        manifest_df.filter("dataset = 'channel_pnl'").first().json_index
    )
    records = [
        (feed_page["page"], row)
        for feed_page in feed_pages
        for row in feed_page["rows"]
    ]
    assert [feed_page["page"] for feed_page in feed_pages] == list(
        range(1, len(feed_pages) + 1)
    )
    assert max(len(feed_page["rows"]) for feed_page in feed_pages) == 2
    shops_by_revenue_desc = [f"S{n ^ 1:02}" for n in reversed(range(24))] + [
        "North",
        "Kelvuna",
    ]
    assert [row["shop_page"] for _, row in records] == shops_by_revenue_desc
    assert [row["fee_breakdown"] for _, row in records[-3:]] == [
        {},
        {"Commission": 20, "Payment": 7},
        {"Commission": 0},
    ]
    assert_same_rows(
        collect_sorted_rows(
            feed_df.filter("dataset = 'channel_pnl'"), "position", "page", "shop_page"
        ),
        [
            (n, page_number, row["shop_page"])
            for n, (page_number, row) in enumerate(records, 1)
        ],
    )
    assert collect_sorted_rows(
        feed_df.filter("dataset = 'product_pnl'"), "position", "channel", "fee_kinds"
    ) == [
        (1, "facebook", None),
        (2, "shopee", None),
        (3, "shopee", None),
    ]
