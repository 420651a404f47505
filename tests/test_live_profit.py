"""Test incremental daily P&L updates using signed deltas, from prepared tables and raw files."""

import random
from pathlib import Path

from profitloom import Settings
from profitloom.jobs import JOBS
from profitloom.sinks.output import Output
from profitloom.sinks.tables import KeyedTable, Table
from profitloom.sources.workbooks import COMBOS_EXPORT, EXPENSES_EXPORT, PRODUCTS_EXPORT
from profitloom.streaming.profit import stream_daily_pnl
from profitloom.streaming.raw import stream_profit_from_raw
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
    DataFolder,
    assert_matches_sql,
    assert_same_rows,
    parse_iso_date,
    collect_sorted_rows,
    stopped_while_writing,
    stored_rows,
)


def test_order_update_reads_only_affected_keys(spark, folder, out_dir, monkeypatch):
    ids = range(3000)
    orders = (order(n, tags=f"Shopee_S{n}", line_items=[line(n)]) for n in ids)
    folder.add("order_feed", *orders).add(
        "expense_rows", *(make_expense_row(f"M{n}", n) for n in ids)
    )
    folder.add("product_feed", make_product(**{f"P{n}": n for n in ids}))
    folder.add("cost_rows", *costs(**{f"P{n}": n for n in ids}))
    stream_daily_pnl(spark, folder.path, out_dir)

    scans, original_scan = [], Table._scan

    def record_scan(table: Table, *args):
        scans.append((Path(table.path).name, df := original_scan(table, *args)))
        return df

    monkeypatch.setattr(Table, "_scan", record_scan)
    monkeypatch.setattr("profitloom.plans.books.read_input", None)
    folder.add(
        "order_feed", order(7, name="M8", tags="Shopee_S9", line_items=[line(10)])
    )
    daily_df = stream_daily_pnl(spark, folder.path, out_dir)
    scan_counts = [
        (name, df.count()) for name, df in scans if name.startswith("live_pnl_")
    ]
    assert {
        "live_pnl_orders",
        "live_pnl_fees",
        "live_pnl_costs",
        "live_pnl_balances",
    } <= {name for name, count in scan_counts if count}
    assert max(count for _, count in scan_counts) < 10
    assert_matches_sql(daily_df, folder.path, "daily_pnl")
    [changes_dir] = Path(out_dir, "live_daily_pnl").glob("*-changes")
    assert collect_sorted_rows(spark.read.parquet(str(changes_dir)), "shop_page") == [
        ("S7",),
        ("S9",),
    ]


def test_initial_load_skips_keyed_fee_and_cost_lookups(spark, small_shop, monkeypatch):
    monkeypatch.setattr(KeyedTable, "read_groups", None)
    assert_matches_sql(
        stream_daily_pnl(spark, small_shop.path), small_shop.path, "daily_pnl"
    )


def test_allocated_spend_and_large_costs_are_fully_retracted(spark, folder, out_dir):
    def process_orders(*orders: dict) -> list[tuple]:
        folder.add("order_feed", *orders)
        daily_df = stream_daily_pnl(
            spark, folder.path, out_dir, settings=Settings(pinned_pages={})
        )
        return collect_sorted_rows(daily_df, "shop_page", "cogs", "ads_spend")

    def make_order(order_id: int, revenue: int, shop: str, quantity: object) -> dict:
        channel_fields = {"source_name": "facebook", "tags": f"page_{shop}"}
        return order(
            order_id, revenue, line_items=[line(1, quantity)], **channel_fields
        )

    folder.add("product_feed", make_product(A=1)).add("cost_rows", *costs(A=3 * 10**13))
    folder.add("ad_insights", make_ad_insight("a", "2026-06-01", 60))
    assert process_orders() == [("", 0, 60)]
    initial_orders = (
        make_order(1, 100, "A", "7e13"),
        make_order(2, 100, "A", 100_001),
        make_order(3, 100, "B", 1),
    )
    assert_same_rows(
        process_orders(*initial_orders),
        [("A", 2.1e27 + 100_001 * 3e13, 40), ("B", 3e13, 20)],
    )
    assert process_orders(make_order(1, 400, "B", 0)) == [
        ("A", 100_001 * 3e13, 10),
        ("B", 3e13, 50),
    ]
    assert process_orders(*(order(n, source_name=None) for n in (1, 2, 3))) == [
        ("", 0, 60)
    ]


def test_checkpoint_loss_after_interrupted_write_does_not_double_count(
    spark, small_shop, out_dir
):
    stream_daily_pnl(spark, small_shop.path, out_dir)
    small_shop.add("order_feed", order(4))
    with stopped_while_writing("live_pnl_orders"):
        stream_daily_pnl(spark, small_shop.path, out_dir)
    Path(out_dir, "checkpoints").rename(Path(out_dir, "set aside"))
    daily_df = stream_daily_pnl(spark, small_shop.path, out_dir)
    assert_matches_sql(daily_df, small_shop.path, "daily_pnl")


def test_out_of_order_raw_files_match_batch_result(spark, folder, test_data, out_dir):
    source_dir = test_data / "sf0.001"
    rng = random.Random(0)
    batches = {}
    for table in ("api_pages", "workbook_files", "ad_report_files"):
        rng.shuffle(rows := stored_rows(source_dir, table))
        batches[table] = [rows[n::3] + rows[: 1 + len(rows) // 10] for n in range(3)]

    def process_next_batch():
        for table, pending_batches in batches.items():
            folder.add(table, *pending_batches.pop())
        return stream_profit_from_raw(spark, folder.path, out_dir)

    process_next_batch()
    with stopped_while_writing("live_raw_orders"):
        process_next_batch()
    expected_df = JOBS["first_run_from_raw"](spark, str(source_dir))
    assert_same_rows(
        collect_sorted_rows(process_next_batch()), collect_sorted_rows(expected_df)
    )


def make_workbook_file(path: str, spec, rows: list[dict]) -> dict:
    return {"path": path, "content": xlsx(sheet(spec, rows))}


def test_late_charge_and_cost_read_only_affected_orders(
    spark, folder, out_dir, monkeypatch
):
    ids = range(2000)
    folder.add(
        "api_pages",
        page("orders", *(order(n, line_items=[line(n)]) for n in ids)),
        page("products", make_product(**{f"P{n}": n for n in ids})),
    )
    charges = [make_expense_row(f"M{n}", 1) for n in ids]
    folder.add(
        "workbook_files",
        make_workbook_file("expenses/a.xlsx", EXPENSES_EXPORT, charges),
    )
    stream_profit_from_raw(spark, folder.path, out_dir)

    scans, original_scan = [], Table._scan

    def record_scan(table: Table, *args):
        scans.append((Path(table.path).name, df := original_scan(table, *args)))
        return df

    monkeypatch.setattr(Table, "_scan", record_scan)
    folder.add(
        "workbook_files",
        make_workbook_file(
            "expenses/b.xlsx", EXPENSES_EXPORT, [make_expense_row("M7", 5)]
        ),
        make_workbook_file("costs/products_export.xlsx", PRODUCTS_EXPORT, costs(P9=40)),
    )
    daily_df = stream_profit_from_raw(spark, folder.path, out_dir)
    assert collect_sorted_rows(daily_df, "orders", "total_fee", "cogs") == [
        (2000, 2005, 40)
    ]
    large_tables = (
        "ledger_store",
        "live_raw_orders",
        "live_raw_charges",
        "live_raw_fees",
    )
    scan_counts = [
        (name, df.count()) for name, df in scans if name.startswith(large_tables)
    ]
    assert {"ledger_store", "live_raw_orders"} <= {
        name for name, count in scan_counts if count
    }
    assert max(count for _, count in scan_counts) < 10


def test_catalog_update_reads_only_affected_variants(
    spark, folder, out_dir, monkeypatch
):
    variants = {f"P{n}": n for n in range(2000)}
    folder.add(
        "api_pages",
        page("orders", order(1, line_items=[line(7), line(8), line(9)])),
        page("products", make_product(**variants)),
    )
    folder.add(
        "workbook_files",
        make_workbook_file(
            "costs/products_export.xlsx", PRODUCTS_EXPORT, costs(**variants)
        ),
        make_workbook_file(
            "costs/combos_export.xlsx", COMBOS_EXPORT, make_combo_rows("K", {"P100": 3})
        ),
    )
    assert collect_sorted_rows(
        stream_profit_from_raw(spark, folder.path, out_dir), "cogs"
    ) == [(7 + 8 + 9,)]

    scans, original_scan = [], Table._scan

    def record_scan(table: Table, *args):
        scans.append((Path(table.path).name, df := original_scan(table, *args)))
        return df

    monkeypatch.setattr(Table, "_scan", record_scan)
    monkeypatch.setattr("profitloom.operators.costs.roll_up", None)
    folder.add("api_pages", page("products", make_product(K=7, P8=8)))
    with stopped_while_writing("live_raw_orders"):
        stream_profit_from_raw(spark, folder.path, out_dir)
    assert collect_sorted_rows(
        stream_profit_from_raw(spark, folder.path, out_dir), "cogs"
    ) == [(300 + 8 + 9,)]
    large_tables = {"live_raw_variants", "live_raw_sku_costs", "live_raw_costs"}
    scan_counts = [(name, df.count()) for name, df in scans if name in large_tables]
    assert large_tables == {name for name, count in scan_counts if count}
    assert max(count for _, count in scan_counts) < 10

    [changes_dir] = Path(out_dir, "live_raw_costs").glob("*-changes")
    assert collect_sorted_rows(
        spark.read.parquet(str(changes_dir)), "variant_id", "sku"
    ) == [(7, "K")]
    stored_df = Output(spark, out_dir).table("variant_store").read()
    assert dict(collect_sorted_rows(stored_df)) == {
        n: sku for sku, n in variants.items()
    } | {7: "K"}


def test_recomputed_total_includes_batch_merged_charges(
    spark, folder, tmp_path, out_dir
):
    def add_charge(data_folder: DataFolder, name: str, amount: int) -> str:
        workbook = make_workbook_file(
            f"expenses/{name}.xlsx", EXPENSES_EXPORT, [make_expense_row("M1", amount)]
        )
        return data_folder.add("workbook_files", workbook).path

    folder.add("api_pages", page("orders", order(1)))
    stream_profit_from_raw(spark, add_charge(folder, "a", 1), out_dir)
    JOBS["expense_ledger_merge"](
        spark, add_charge(DataFolder(tmp_path / "other"), "b", 20), out_dir
    )
    daily_df = stream_profit_from_raw(spark, add_charge(folder, "c", 300), out_dir)
    assert collect_sorted_rows(daily_df, "total_fee") == [(321,)]


def test_indexes_update_when_marketplace_sources_change(spark, folder, out_dir):
    def process_charge(name: str, amount: int, **settings) -> list[tuple]:
        workbook = make_workbook_file(
            f"expenses/{name}.xlsx", EXPENSES_EXPORT, [make_expense_row("M1", amount)]
        )
        data_dir = folder.add("workbook_files", workbook).path
        daily_df = stream_profit_from_raw(
            spark, data_dir, out_dir, settings=Settings(**settings)
        )
        return collect_sorted_rows(daily_df, "total_fee")

    folder.add("api_pages", page("orders", order(1)))
    assert process_charge("a", 1, marketplace_sources=["lazada"]) == [(0,)]
    assert process_charge("b", 20) == [(21,)]


def test_late_costs_and_charges_update_existing_orders(spark, tmp_path, out_dir):
    def process_files(files: dict) -> list[tuple]:
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            is_page = isinstance(content, dict)
            (tmp_path / name).write_bytes(
                content["body"].encode() if is_page else content
            )
        return collect_sorted_rows(
            stream_profit_from_raw(spark, str(tmp_path), out_dir), *columns
        )

    columns = "date", "orders", "total_fee", "cogs", "ads_spend"
    june_1 = parse_iso_date("2026-06-01")
    june_2 = parse_iso_date("2026-06-02")
    orders = order(1, line_items=[line(1)]), order(
        2, created_on="2026-06-02", line_items=[line(2)]
    )
    assert process_files(
        {
            "api_pages/orders/5.json": page("orders", *orders),
            "api_pages/orders/page six.json": page("orders", order(6)),
        }
    ) == [(june_1, 1, 0, 0, 0), (june_2, 1, 0, 0, 0)]

    with stopped_while_writing("ledger_store"):
        process_files(
            {
                "api_pages/products/3.json": page("products", make_product(A=1, K=2)),
                "workbook_files/costs/_products_export.xlsx": xlsx(
                    sheet(PRODUCTS_EXPORT, costs(A=40))
                ),
                "workbook_files/costs/combos_export.xlsx": xlsx(
                    sheet(COMBOS_EXPORT, make_combo_rows("K", {"A": 2}))
                ),
                "workbook_files/expenses/b.xlsx": xlsx(
                    sheet(EXPENSES_EXPORT, [make_expense_row("M1", 20)])
                ),
                "workbook_files/expenses/empty.xlsx": b"",
                "ad_report_files/north.csv": ad_report(rows=[[1, "Candles", 50]]),
            }
        )
    assert process_files({}) == [(june_1, 1, 20, 40, 54), (june_2, 1, 0, 80, 0)]

    duplicate_charge = make_expense_row("M1", 20, "web", reference="SON1002")
    daily_rows = process_files(
        {
            "api_pages/orders/4.json": page(
                "orders", order(2, created_on="2026-01-01")
            ),
            "api_pages/products/2.json": page("products", make_product(K=1)),
            "workbook_files/expenses/a.xlsx": xlsx(
                sheet(EXPENSES_EXPORT, [duplicate_charge])
            ),
            "ad_report_files/noon.csv": ad_report(rows=[[1, "Candles", 10]]),
        }
    )
    assert daily_rows == [(june_1, 1, 0, 40, 54), (june_2, 1, 20, 80, 0)]

    output = Output(spark, out_dir)
    landed_files_df = output.table("live_landed_files").read()
    assert landed_files_df.count() == 12
    assert collect_sorted_rows(
        landed_files_df.filter("problem IS NOT NULL"), "item"
    ) == [
        ("expenses/empty.xlsx",),
        ("orders/page six.json",),
    ]
    (tmp_path / "next pull" / "api_pages").mkdir(parents=True)
    refreshed_df = JOBS["scheduled_report_refresh"](
        spark, str(tmp_path / "next pull"), out_dir
    )
    assert collect_sorted_rows(refreshed_df, *columns[:-1]) == [
        row[:-1] for row in daily_rows
    ]
