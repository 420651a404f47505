"""Tests that streams match the batch jobs regardless of batching, arrival order or interruptions."""

import os
import random
from pathlib import Path

import pytest

from profitloom import Settings
from profitloom.jobs import JOBS
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import scratch_path
from profitloom.sources.schemas import INPUT_SCHEMAS
from profitloom.streaming.ads import (
    stream_ad_alerts,
    stream_ad_reports,
    stream_ad_restatement,
)
from profitloom.streaming.orders import stream_order_fees, stream_orders_upsert
from profitloom.streaming.profit import stream_daily_pnl
from profitloom.streaming.runner import TriggerConfig
from tests.builders import (
    make_ad_insight,
    ad_report,
    make_expense_row,
    line,
    order,
    refund,
)
from tests.support import (
    assert_matches_sql,
    parse_iso_date,
    parse_utc_timestamp,
    collect_sorted_rows,
    stopped_while_writing,
    stored_rows,
)


@pytest.mark.parametrize(
    "name, streamed, stop_in",
    [
        ("stream_orders_upsert", ["order_feed"], "live_orders"),
        ("stream_order_fees", ["order_feed", "expense_rows"], "live_order_fees"),
        ("stream_order_fees", ["order_feed", "expense_rows"], "live_charges"),
        ("stream_ad_restatement", ["ad_insights"], "live_social_spend"),
        ("stream_ad_alerts", ["ad_insights"], "live_ad_alerts"),
        ("stream_ad_reports", ["ad_report_files"], "live_marketplace_spend"),
        ("stream_daily_pnl", ["order_feed", "ad_insights"], "live_daily_pnl"),
        ("stream_daily_pnl", ["order_feed", "ad_insights"], "live_pnl_ad_days"),
        ("stream_daily_pnl", ["order_feed", "ad_insights"], "live_pnl_balances"),
    ],
)
def test_stream_handles_out_of_order_rows_duplicates_and_interruption(
    spark, folder, test_data, out_dir, name, streamed, stop_in
):
    source_dir = test_data / "sf0.001"
    rng = random.Random(stop_in)
    batches = {}
    for table in INPUT_SCHEMAS:
        rows = stored_rows(source_dir, table)
        if table in streamed:
            rng.shuffle(rows)
            batches[table] = [rows[n::3] + rows[: len(rows) // 10] for n in range(3)]
        else:
            folder.add(table, *rows)

    def run_next_batch():
        for table, pending_batches in batches.items():
            folder.add(table, *pending_batches.pop())
        return JOBS[name](spark, folder.path, out_dir)

    run_next_batch()
    with stopped_while_writing(stop_in):
        run_next_batch()
    assert_matches_sql(run_next_batch(), source_dir, name)


def test_micro_batches_clean_up_scratch_tables(spark, small_shop, out_dir):
    scratch_dir = Path(scratch_path(spark).removeprefix("file:")).parent
    initial_entries = set(scratch_dir.iterdir())
    fees_df = stream_order_fees(
        spark, small_shop.path, out_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert fees_df.count() == 3
    assert set(scratch_dir.iterdir()) == initial_entries


def test_horizon_selects_same_order_version_regardless_of_arrival_order(spark, folder):
    late_ts = parse_utc_timestamp("2026-09-01")
    order_versions = [
        order(1, 10, seq=3, fetched_at=late_ts),
        order(1, 20, seq=2),
        order(1, 30, seq=1),
        order(2, 40, seq=6, fetched_at=late_ts),
        order(2, 50, seq=4, fetched_at=late_ts),
        order(2, 60, seq=5, fetched_at=late_ts),
    ]
    for n in range(3):
        folder.add("order_feed", *order_versions[n::3])
    orders_df = stream_orders_upsert(
        spark, folder.path, horizon_days=60, pace=TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(orders_df, "order_id", "net_revenue") == [
        (1, 20),
        (2, 50),
    ]


def test_fees_are_rematched_for_late_orders_renamed_orders_and_earlier_exports(
    spark, folder, out_dir
):
    def run_fee_stream():
        return collect_sorted_rows(stream_order_fees(spark, folder.path, out_dir))

    folder.add(
        "expense_rows",
        make_expense_row("M1", 20, file_name="b"),
        make_expense_row("M9", 3, file_name="b"),
    )
    assert run_fee_stream() == []
    folder.add("order_feed", order(1), order(2))
    assert run_fee_stream() == [(1, 20, True), (2, 0, False)]
    folder.add(
        "expense_rows",
        make_expense_row("M1", 20, "web", file_name="a", reference="SON1002"),
    )
    assert run_fee_stream() == [(1, 0, False), (2, 20, True)]
    folder.add("order_feed", order(2, name="M9", order_number=None))
    assert run_fee_stream() == [(1, 0, False), (2, 3, True)]


def test_restatement_reassigns_spend_and_late_restatement_is_quarantined(
    spark, folder, out_dir
):
    folder.add("ad_insights", make_ad_insight("a", "2026-06-01", 10))
    stream_ad_restatement(spark, folder.path, out_dir)
    folder.add(
        "ad_insights",
        make_ad_insight(
            "a",
            "2026-06-01",
            12,
            "IG",
            fetched_at=parse_utc_timestamp("2026-06-04 16:59"),
        ),
        make_ad_insight(
            "a", "2026-06-01", 99, fetched_at=parse_utc_timestamp("2026-06-04 17:00")
        ),
    )
    assert collect_sorted_rows(stream_ad_restatement(spark, folder.path, out_dir)) == [
        (parse_iso_date("2026-06-01"), "instagram", 1, 12)
    ]
    late_records_df = Output(spark, out_dir).keyed("late_ad_copies", ["seq"]).read()
    assert collect_sorted_rows(late_records_df, "spend") == [(99,)]


def test_ad_streams_deduplicate_from_state_without_rereading_inputs(
    spark, small_shop, out_dir
):
    def run_ad_streams() -> list[tuple]:
        social_df = stream_ad_restatement(spark, small_shop.path, out_dir)
        marketplace_df = stream_ad_reports(spark, small_shop.path, out_dir)
        return collect_sorted_rows(social_df, "spend") + collect_sorted_rows(
            marketplace_df, "spend"
        )

    initial_spend = run_ad_streams()
    for table in ("ad_insights", "ad_report_files"):
        for file in (small_shop.root / f"{table}.parquet").iterdir():
            file.write_bytes(b"archived since, as made up for the test")
    small_shop.add("ad_insights", make_ad_insight("a", "2026-06-01", 1, seq=0))
    small_shop.add(
        "ad_report_files", {"path": "noon.csv", "content": ad_report(rows=[[1, "", 9]])}
    )
    assert run_ad_streams() == initial_spend == [(10,), (25,), (54,)]
    for stream in ("live_social_spend", "live_marketplace_spend"):
        assert any(Path(out_dir, "checkpoints", stream, "state").iterdir())


def test_alert_clears_when_ad_reports_results(spark, folder, out_dir):
    folder.add("ad_rules", {"rule_set": "waste", "spend_no_result_threshold": 5.0})
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 10),
        make_ad_insight("b", "2026-06-01", 10),
    )
    assert collect_sorted_rows(
        stream_ad_alerts(spark, folder.path, out_dir), "ad_id"
    ) == [("a",), ("b",)]
    folder.add(
        "ad_insights", make_ad_insight("a", "2026-06-01", 10, actions=[{"value": "1"}])
    )
    assert collect_sorted_rows(
        stream_ad_alerts(spark, folder.path, out_dir), "ad_id"
    ) == [("b",)]
    folder.add("ad_rules", {"rule_set": "dear", "cpa_max": 5.0})
    alerts_df = stream_ad_alerts(spark, folder.path, out_dir)
    assert collect_sorted_rows(alerts_df, "rule_set", "ad_id") == [
        ("dear", "a"),
        ("waste", "b"),
    ]


def test_downloaded_reports_are_ingested_and_never_reduce_daily_spend(
    spark, tmp_path, out_dir
):
    download_dir = tmp_path / "data" / "ad_report_files"
    download_dir.mkdir(parents=True)
    assert stream_ad_reports(spark, str(download_dir.parent), out_dir).isEmpty()
    for cost, expected in ((50, 50), (40, 50), (60, 60)):
        (download_dir / f"{cost}.csv").write_bytes(
            ad_report(rows=[[1, "Candles", cost]])
        )
        if cost == 60:
            os.utime(
                download_dir / f"{cost}.csv",
                (parse_utc_timestamp("2020-01-01").timestamp(),) * 2,
            )
        daily_spend_df = stream_ad_reports(spark, str(download_dir.parent), out_dir)
        assert collect_sorted_rows(daily_spend_df, "spend_before_vat") == [(expected,)]


def test_only_affected_dates_are_republished(spark, small_shop, out_dir):
    table = Output(spark, out_dir).table("live_daily_pnl")

    def run_and_get_written_dates() -> set[str]:
        previous_versions = table.live_versions()
        assert_matches_sql(
            stream_daily_pnl(spark, small_shop.path, out_dir),
            small_shop.path,
            "daily_pnl",
        )
        new_paths = (
            f"{table.path}/{name}"
            for name in table.live_versions()
            if name not in previous_versions
        )
        return {
            str(row.date)
            for path in new_paths
            for row in spark.read.parquet(path).collect()
        }

    def make_second_order(**overrides) -> dict:
        base_order = order(
            2, 200, created_on="2026-06-01T17:00:00Z", line_items=[line(2, 1, 200)]
        )
        return base_order | overrides

    assert len(run_and_get_written_dates()) == 3
    small_shop.add("order_feed", make_second_order(status="closed"), order(1, 5, seq=0))
    assert run_and_get_written_dates() == set()
    small_shop.add("order_feed", make_second_order(refunds=[refund(10, "2026-07-09")]))
    assert run_and_get_written_dates() == {"2026-07-09"}
    small_shop.add("order_feed", make_second_order(created_on=None))
    assert run_and_get_written_dates() == {"2026-06-02", "2026-07-09", "None"}
    small_shop.add("expense_rows", make_expense_row("M2", 11))
    assert len(run_and_get_written_dates()) == 4


def test_settings_changes_apply_to_previously_stored_data(spark, small_shop, out_dir):
    def run_streams(settings):
        daily_spend_df = stream_ad_reports(
            spark, small_shop.path, out_dir, settings=settings
        )
        fees_df = stream_order_fees(spark, small_shop.path, out_dir, settings=settings)
        return (
            daily_spend_df.first().spend,
            fees_df.filter("order_id = 1").first().total_fee,
        )

    assert run_streams(Settings(marketplace_sources=["lazada"])) == (54, 0)
    assert run_streams(Settings(vat_rate=0.1)) == (55, 27)
    small_shop.add("expense_rows", make_expense_row("M1", 3))
    assert run_streams(Settings(vat_rate=0.1)) == (55, 30)
