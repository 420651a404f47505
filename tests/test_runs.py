"""Tests for the production run, its failure handling, and the CLI."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from profitloom import Settings, cli
from profitloom.jobs import JOBS
from profitloom.operators import social_ads
from profitloom.plans.runs import export
from profitloom.plans.runs.totals import run_control_totals
from profitloom.sinks.output import Output
from profitloom.sources.inputs import InputSchemaError
from tests.builders import order, page
from tests.support import (
    assert_matches_sql,
    parse_iso_date,
    read_json_rows,
    collect_sorted_rows,
    stopped_while_writing,
)


def test_rerun_overwrites_interrupted_export(spark, small_shop, out_dir):
    small_shop.add("ad_rules", {"rule_set": "waste", "spend_no_result_threshold": 0.0})
    out = Output(spark, out_dir)
    with stopped_while_writing("channel_pnl"):
        export.full_report_export(spark, small_shop.path, out_dir)
    assert not out.table("manifest").exists()

    export.full_report_export(spark, small_shop.path, out_dir)
    manifest = out.table("manifest").read().collect()
    assert len(manifest) == 14
    for entry in manifest:
        assert_matches_sql(
            out.table(entry.dataset).read(), small_shop.path, entry.dataset
        )
        assert len(read_json_rows(entry.json_index)) == entry.row_count
        assert entry.run_at and not entry.failed and entry.error is None
        assert json.loads(entry.rule_thresholds)[0]["rule_set"] == "waste"


def test_ad_source_and_diagnostic_failures_are_isolated(
    spark, small_shop, out_dir, monkeypatch
):
    # Simulate a corrupt file, a missing input and a failing diagnostic.
    (small_shop.root / "ad_insights.parquet" / "part-9.parquet").write_bytes(
        b"not parquet"
    )
    (small_shop.root / "control_totals.parquet" / "part-0000.parquet").unlink()
    monkeypatch.setattr(
        export,
        "match_rates",
        lambda fees, orders: fees.selectExpr("int(raise_error('broken')) AS n"),
    )
    export.full_report_export(spark, small_shop.path, out_dir)
    out = Output(spark, out_dir)
    failed_entries = out.table("manifest").read().filter("failed").collect()
    assert {row.dataset: row.error.split(":")[0] for row in failed_entries} == {
        "ad_spend_daily_channel": "ad_insights",
        "ad_lifetime": "ad_insights",
        "ad_hierarchy_rollup": "ad_insights",
        "ad_rule_violations": "ad_insights",
        "revenue_reconciliation": "control_totals",
        "fee_match_rate": "fee_match_rate",
    }
    assert all(
        row.row_count == 0 and read_json_rows(row.json_index) == []
        for row in failed_entries
    )
    assert "ctr" in out.table("ad_lifetime").read().columns
    channel_pnl_df = out.table("channel_pnl").read()
    assert collect_sorted_rows(channel_pnl_df, "channel", "ads_spend") == [
        ("facebook", 0),
        ("shopee", 54),
    ]


def test_executor_loss_is_not_treated_as_ad_source_failure(
    spark, folder, out_dir, monkeypatch
):
    def raise_executor_lost(insights):
        # Synthetic error message.
        raise PySparkException("Job aborted due to stage failure: ExecutorLostFailure")

    monkeypatch.setattr(social_ads, "ad_days", raise_executor_lost)
    with pytest.raises(PySparkException, match="ExecutorLostFailure") as exc_info:
        export.full_report_export(spark, folder.path, out_dir)
    assert exc_info.value.__context__ is None
    assert not Path(out_dir).exists()


def test_invalid_expense_schema_fails_run_before_publishing(spark, folder, out_dir):
    pq.write_table(
        pa.table({"amount": [1.5]}),
        folder.root / "expense_rows.parquet" / "part-0000.parquet",
    )
    with pytest.raises(
        InputSchemaError, match="document_code is missing.*amount is double, not string"
    ):
        export.full_report_export(spark, folder.path, out_dir)
    assert not Path(out_dir).exists()


def test_export_reads_stores_merged_by_refresh(spark, small_shop, out_dir):
    small_shop.add("api_pages", page("orders", order(9, 70, tags="Shopee_South")))
    path_args = ["--data", small_shop.path, "--out", out_dir]
    cli.main(["scheduled_report_refresh", *path_args])
    cli.main(["full_report_export", *path_args, "--stores-dir", out_dir])
    out = Output(spark, out_dir)
    assert_matches_sql(
        out.table("daily_pnl").read(), small_shop.path, "scheduled_report_refresh"
    )
    assert ("South", 70) in collect_sorted_rows(
        out.table("channel_pnl").read(), "shop_page", "gross_revenue"
    )

    metrics = dict(
        collect_sorted_rows(run_control_totals(spark, small_shop.path, out_dir))
    )
    assert (metrics["orders"], metrics["order_copies"], metrics["daily_rows"]) == (
        4,
        4,
        6,
    )
    written_totals_df = out.table("written_totals").read()
    refresh_totals_df = written_totals_df.filter("job = 'scheduled_report_refresh'")
    assert collect_sorted_rows(
        refresh_totals_df.filter("table = 'order_store'"), "version", "figure", "value"
    ) == [
        ("00000001-full", "row_count", 3),
        ("00000002-changes", "row_count", 1),
    ]
    for job_totals_df in (
        refresh_totals_df,
        written_totals_df.filter("job = 'full_report_export'"),
    ):
        assert dict(
            collect_sorted_rows(
                job_totals_df.filter("table = 'daily_pnl'"), "figure", "value"
            )
        ) == {
            "row_count": 6,
            "gross_revenue": 550,
            "total_fee": 27,
            "cogs": 280,
            "ads_spend": 89,
            "gross_margin_amount": 154,
        }


def test_control_totals_history_retains_every_run(spark, small_shop, out_dir):
    for _ in range(2):
        metrics = dict(
            collect_sorted_rows(run_control_totals(spark, small_shop.path, out_dir))
        )
        assert metrics["reported_fee"] == 27
    history_df = (
        Output(spark, out_dir).keyed("run_control_history", ["run_at", "metric"]).read()
    )
    assert collect_sorted_rows(history_df.groupBy("run_at").count(), "count") == [
        (16,),
        (16,),
    ]


def test_cli_passes_options_and_publishes_output(spark, small_shop, out_dir, tmp_path):
    path_args = ["--data", small_shop.path, "--out", out_dir]
    cli.main(
        ["ad_report_gaps", *path_args, "--start", "2026-06-01", "--end", "2026-06-02"]
    )
    (tmp_path / "shop.json").write_text('{"vat_rate": 0.1}')
    cli.main(
        ["stream_ad_reports", *path_args, "--settings", str(tmp_path / "shop.json")]
    )
    out = Output(spark, out_dir)
    assert collect_sorted_rows(out.table("ad_report_gaps").read()) == [
        ("North", parse_iso_date("2026-06-02"))
    ]
    assert collect_sorted_rows(out.table("live_marketplace_spend").read(), "spend") == [
        (55,)
    ]


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "wrong",
    [{"vat_rate": 8}, {"utc_offset_hours": 420}, {"direct_sources": ["shopee"]}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
