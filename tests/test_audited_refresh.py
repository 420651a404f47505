"""Tests for the audited full refresh and its control totals."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from profitloom.plans.runs.audited import audited_full_refresh
from profitloom.sinks.output import Output
from profitloom.sinks.tally import Tally
from profitloom.sources.workbooks import EXPENSES_EXPORT, PRODUCTS_EXPORT
from tests.builders import (
    make_ad_insight,
    make_expense_row,
    costs,
    line,
    order,
    page,
    sheet,
    xlsx,
)
from tests.support import collect_sorted_rows, stopped_while_writing


def run_audit(spark, data_dir, out_dir) -> dict[str, tuple]:
    rows = audited_full_refresh(spark, str(data_dir), out_dir).collect()
    return {metric: (opening, closing) for metric, opening, closing in rows}


def test_metrics_are_collected_during_write_in_single_pass(spark, out_dir):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = (
        spark.range(100)
        .mapInArrow(count_rows, "id long")
        .selectExpr(
            "date_add(DATE'2026-01-01', int(id)) AS date",
            "0.1D AS amount",
            "IF(id = 0, 1e40, 0) cogs",
        )
    )
    output = Output(
        spark, out_dir, Tally({"fee_mix": {"months": "size(collect_set(month(date)))"}})
    )
    output.publish(fee_mix=df)
    assert output.tally.last("fee_mix") == {
        "row_count": 100,
        "amount": 10,
        "cogs": 1e40,
        "months": 4,
    }
    assert rows_scanned.value == 100
    output.publish(fee_mix=df.filter(F.lit(False)))
    assert output.tally.last("fee_mix") == {
        "row_count": 0,
        "amount": 0,
        "cogs": 0,
        "months": 0,
    }


def test_control_totals_are_consistent_after_interrupted_rerun(
    spark, small_shop, out_dir
):
    expense_workbook = xlsx(
        sheet(
            EXPENSES_EXPORT,
            [
                make_expense_row("M1", 20),
                make_expense_row("M9", 4),
                make_expense_row("M8", 2),
            ],
        )
    )
    small_shop.add(
        "workbook_files",
        {
            "path": "costs/products_export.xlsx",
            "content": xlsx(sheet(PRODUCTS_EXPORT, costs(A=1))),
        },
        {"path": "expenses/new.xlsx", "content": expense_workbook},
        {"path": "notes.txt"},
    )
    new_ad = make_ad_insight("b", "2026-06-05", 5, adset_id="other")
    api_pages = page("orders", order(9, line_items=[line(1)])), page("insights", new_ad)
    small_shop.add("api_pages", *api_pages, {"endpoint": "products"})
    small_shop.add("ad_rules", {"rule_set": "waste", "spend_no_result_threshold": 0.0})
    expected = {
        "orders": (3, 4),
        "variants": (2, 2),
        "costed_skus": (2, 1),
        "fee_keys": (2, 4),
        "matched_keys": (2, 3),
        "ledger_fee": (27, 33),
        "reported_fee": (27, 31),
        "ads": (1, 2),
        "adsets": (1, 2),
        "campaigns": (1, 1),
        "ad_dates": (2, 3),
        "violations": (2, 4),
        "social_spend": (35, 40),
        "marketplace_spend": (54, 54),
        "report_days": (1, 1),
        "missing_report_days": (121, 121),
        "channel_rows": (2, 2),
        "daily_rows": (5, 6),
        "product_rows": (3, 3),
        "margin": (84, 450),
        "pages": (0, 3),
        "rejected_pages": (0, 1),
    }
    assert run_audit(spark, small_shop.path, out_dir) == expected
    output = Output(spark, out_dir)
    assert collect_sorted_rows(
        output.table("manifest").read().groupBy("failed").count()
    ) == [(False, 14)]
    skipped_df = output.table("landed_files").read().filter("problem IS NOT NULL")
    assert collect_sorted_rows(skipped_df, "item", "problem") == [
        ("notes.txt", "unknown_name"),
        ("products/3", "empty"),
    ]

    with stopped_while_writing("order_store"):
        run_audit(spark, small_shop.path, out_dir)
    expected_on_rerun = {
        metric: (closing, closing) for metric, (_, closing) in expected.items()
    }
    assert run_audit(spark, small_shop.path, out_dir) == expected_on_rerun | {
        "pages": (0, 3),
        "rejected_pages": (0, 1),
    }
    assert output.table("run_audit_history").read().count() == 44


def test_first_run_tolerates_unreadable_ad_history(spark, tmp_path, out_dir):
    for seq, api_page in enumerate(
        [page("orders", order(1)), page("insights", make_ad_insight("a", "", 1))]
    ):
        (endpoint_dir := tmp_path / "api_pages" / api_page["endpoint"]).mkdir(
            parents=True
        )
        (endpoint_dir / f"{seq}.json").write_text(api_page["body"])
    (tmp_path / "ad_insights.parquet").write_bytes(b"damage, made up for the test")
    nonzero_totals = {
        metric: pair
        for metric, pair in run_audit(spark, tmp_path, out_dir).items()
        if any(pair)
    }
    assert nonzero_totals == {
        "orders": (0, 1),
        "channel_rows": (0, 1),
        "daily_rows": (0, 1),
        "margin": (0, 100),
        "pages": (0, 2),
    }
    output = Output(spark, out_dir)
    assert ("ad_lifetime",) in collect_sorted_rows(
        output.table("manifest").read().filter("failed"), "dataset"
    )
    assert not output.table("ad_day_store").exists()


def test_unreadable_ledger_fails_run_before_any_write(spark, folder, out_dir):
    (folder.root / "expense_rows.parquet" / "part-9.parquet").write_bytes(
        b"made-up damage"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="expense_rows"):
        audited_full_refresh(spark, folder.path, out_dir)
    assert not Path(out_dir).exists()
