"""Tests for streams that ingest raw API pages and workbooks instead of prepared tables."""

import random
from pathlib import Path

import pytest

from profitloom.cli import build_parser
from profitloom.jobs import JOBS
from profitloom.sinks.output import Output
from profitloom.sources.workbooks import EXPENSES_EXPORT
from profitloom.streaming.ads import stream_ad_alerts, stream_pulled_ad_spend
from profitloom.streaming.orders import (
    stream_order_fees,
    stream_orders_upsert,
    stream_pulled_orders,
)
from tests.builders import make_ad_insight, make_expense_row, order, page, sheet, xlsx
from tests.support import (
    assert_matches_sql,
    parse_iso_date,
    parse_utc_timestamp,
    collect_sorted_rows,
    stopped_while_writing,
    stored_rows,
)


def write_raw_files(root: Path, files: dict) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        is_page = isinstance(content, dict)
        (root / name).write_bytes(content["body"].encode() if is_page else content)
    return str(root)


@pytest.mark.parametrize(
    "name, stop_in",
    [
        ("stream_pulled_orders", "live_orders"),
        ("stream_pulled_ad_spend", "live_open_ad_days"),
    ],
)
def test_stream_recovers_with_out_of_order_and_duplicate_pages(
    spark, folder, test_data, out_dir, name, stop_in
):
    pages = stored_rows(source_dir := test_data / "sf0.01", "api_pages")
    random.Random(name).shuffle(pages)
    with stopped_while_writing(stop_in):
        JOBS[name](spark, folder.add("api_pages", *pages[::2]).path, out_dir)
    result_df = JOBS[name](
        spark, folder.add("api_pages", *pages[1::2], *pages[:9]).path, out_dir
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, source_dir, name)


def test_keeps_latest_order_version_and_rejects_invalid_pages(spark, tmp_path, out_dir):
    def ingest_orders(files: dict) -> list[tuple]:
        orders_df = stream_pulled_orders(
            spark, write_raw_files(tmp_path, files), out_dir
        )
        return collect_sorted_rows(orders_df, "order_id", "seq", "net_revenue")

    assert ingest_orders({}) == []
    assert ingest_orders(
        {
            "api_pages/orders/5.json": page(
                "orders", order(1, 10), order(None), order(1, 20)
            ),
            "api_pages/orders/_6.json": page("orders", order(6)),
            "api_pages/ordres/7.json": page("orders", order(7)),
            # Synthetic truncated and empty downloads.
            "api_pages/orders/8.json": b'{"orders": [{"id": 8',
            "api_pages/orders/9.json": b"",
            "api_pages/insights/9.json": b"",
        }
    ) == [(1, 5, 20)]
    earlier_page = page("orders", order(1, 30), order(2, 40))
    assert ingest_orders({"api_pages/orders/4.json": earlier_page}) == [
        (1, 5, 20),
        (2, 4, 40),
    ]
    rejected_df = Output(spark, out_dir).table("live_orders_rejected_pages").read()
    assert dict(collect_sorted_rows(rejected_df, "path", "reason")) == {
        "orders/_6.json": "bad_name",
        "ordres/7.json": "unknown_endpoint",
        "orders/8.json": "malformed",
        "orders/9.json": "empty",
    }


def test_all_late_records_in_page_are_quarantined(spark, folder, out_dir):
    insights = [
        make_ad_insight(ad, date, 10)
        for ad in "ab"
        for date in ("2026-06-01", "2026-06-08")
    ]
    folder.add(
        "api_pages",
        page("insights", *insights, fetched_at=parse_utc_timestamp("2026-06-09")),
    )
    spend_df = stream_pulled_ad_spend(spark, folder.path, out_dir)
    assert collect_sorted_rows(spend_df) == [
        (parse_iso_date("2026-06-08"), "facebook", 2, 20)
    ]
    late_df = Output(spark, out_dir).table("late_ad_copies").read()
    assert collect_sorted_rows(late_df, "ad_id") == [("a",), ("b",)]


def test_later_page_clears_alert(spark, folder, out_dir):
    def run_alert_stream(*insights: dict) -> list[tuple]:
        folder.add("api_pages", page("insights", *insights))
        return collect_sorted_rows(
            stream_ad_alerts(spark, folder.path, out_dir, from_raw=True), "ad_id"
        )

    folder.add("ad_rules", {"rule_set": "waste", "spend_no_result_threshold": 5.0})
    assert run_alert_stream(
        make_ad_insight("a", "2026-06-01", 10), make_ad_insight("b", "2026-06-01", 10)
    ) == [("a",), ("b",)]
    assert run_alert_stream(
        make_ad_insight("a", "2026-06-01", 10, actions=[{"value": "1"}])
    ) == [("b",)]


def test_fees_are_matched_from_raw_pages_and_workbooks(spark, tmp_path, out_dir):
    def run_fee_stream(files: dict) -> list[tuple]:
        return collect_sorted_rows(
            stream_order_fees(
                spark, write_raw_files(tmp_path, files), out_dir, from_raw=True
            )
        )

    first_export = [make_expense_row("M1", 20)]
    second_export = [
        make_expense_row("M1", 20),
        make_expense_row("X", 3, "web", reference="S1002"),
    ]
    assert (
        run_fee_stream(
            {
                "workbook_files/expenses/a.xlsx": xlsx(
                    sheet(EXPENSES_EXPORT, first_export)
                )
            }
        )
        == []
    )
    assert run_fee_stream(
        {
            "api_pages/orders/1.json": page("orders", order(1), order(2), order(3)),
            "workbook_files/expenses/_b.xlsx": xlsx(
                sheet(EXPENSES_EXPORT, second_export)
            ),
            "workbook_files/expenses/junk.xlsx": b"no workbook, as made up for the test",
        }
    ) == [(1, 20, True), (2, 3, True), (3, 0, False)]
    audit_df = Output(spark, out_dir).table("live_order_fees_workbook_audit").read()
    assert collect_sorted_rows(audit_df.filter("skip_reason IS NOT NULL"), "path") == [
        ("expenses/junk.xlsx",)
    ]


@pytest.mark.parametrize("from_raw", [False, True])
def test_stream_rejects_input_mode_change_on_restart(spark, folder, out_dir, from_raw):
    stream_orders_upsert(spark, folder.path, out_dir, from_raw=from_raw)
    with pytest.raises(ValueError, match=f"from_raw={from_raw}"):
        stream_orders_upsert(spark, folder.path, out_dir, from_raw=not from_raw)


def test_cli_parses_from_raw_flag():
    argv = ["stream_order_fees", "--data", "in"]
    assert not build_parser().parse_args(argv).from_raw
    assert build_parser().parse_args([*argv, "--from-raw"]).from_raw
