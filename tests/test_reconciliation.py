"""Tests that reconciliation identifies the rules used to produce a control report."""

from decimal import Decimal

from profitloom.plans.quality import reconciliation
from profitloom.sinks.output import Output
from tests.builders import order, refund
from tests.support import parse_iso_date, collect_sorted_rows


def make_control_totals(
    report_date: str, order_count: int, item_revenue: int, refund_value: int
) -> dict:
    amounts = {
        "item_revenue": item_revenue,
        "discount": 0,
        "refund_value": refund_value,
        "net_revenue": item_revenue - refund_value,
    }
    return {
        "report_date": parse_iso_date(report_date),
        "order_count": order_count,
        **{k: Decimal(v) for k, v in amounts.items()},
    }


def test_selects_best_matching_rules_and_publishes_diagnostics(spark, folder, out_dir):
    folder.add(
        "order_feed",
        order(
            1,
            refunds=[
                refund(30, "2026-06-02T05:00:00Z"),
                refund(10, "2026-06-01T05:00:00Z"),
            ],
        ),
        order(2, created_on="2026-06-01T20:00:00Z"),
        order(3, created_on="2026-06-01T21:00:00Z", status="cancelled"),
        order(4, financial_status="voided"),
    )
    folder.add(
        "control_totals",
        make_control_totals("2026-06-01", 1, 100, 25),
        make_control_totals("2026-06-02", 2, 200, 30),
    )
    results_df = reconciliation.revenue_reconciliation(spark, folder.path, out_dir)
    assert collect_sorted_rows(results_df, "check_name", "best", "sum_abs_diff") == [
        ("daily_net", "production", 115),
        ("order_counts", "financial_status_voided_only|local", 0),
        ("refund_dating", "refund_date", 15),
        ("refund_formula", "line_fields", 45),
    ]
    expected_counts = {
        "recon_order_counts": 10,
        "recon_refund_formulas": 6,
        "recon_refund_dating": 2,
        "recon_daily_net": 2,
        "recon_daily_components": 4,
        "order_status_profile": 5,
        "refund_samples": 1,
        "refund_samples_raw": 1,
        "worst_day_drilldown": 4,
        "worst_day_refund_events": 2,
    }
    assert {
        name: Output(spark, out_dir).table(name).read().count()
        for name in expected_counts
    } == expected_counts


def test_defaults_to_first_rules_with_zero_diff_without_control_totals(
    spark, small_shop
):
    assert collect_sorted_rows(
        reconciliation.revenue_reconciliation(spark, small_shop.path)
    ) == [
        ("daily_net", "production", 0, 0, 0),
        ("order_counts", "no_filter|raw", 0, 0, 0),
        ("refund_dating", "order_date", 0, 0, 0),
        ("refund_formula", "price_times_qty", 0, 0, 0),
    ]
