"""Test the profit reports on a dataset small enough to verify by hand."""

import pytest

from profitloom import Settings
from profitloom.plans.profit import reports
from profitloom.sinks.output import Output
from tests.builders import line, order
from tests.support import parse_iso_date, collect_sorted_rows

JUNE_1, JUNE_2, JUNE_3 = (parse_iso_date(f"2026-06-0{n}") for n in (1, 2, 3))


def test_daily_pnl(spark, small_shop, out_dir):
    assert collect_sorted_rows(reports.daily_pnl(spark, small_shop.path, out_dir)) == [
        (JUNE_1, "facebook", "Kelvuna", 1, 100, 0, 100, 100, 40, 25, 35, 35.0),
        (JUNE_1, "shopee", "North", 1, 270, 27, 270, 243, 120, 54, 69, 28.4),
        (JUNE_2, "facebook", "Kelvuna", 0, 0, 0, 0, 0, 0, 10, -10, 0.0),
        (JUNE_2, "shopee", "North", 1, 200, 0, 0, 200, 120, 0, 80, 40.0),
        (JUNE_3, "shopee", "North", 0, -90, 0, 0, -90, 0, 0, -90, 100.0),
    ]
    output = Output(spark, out_dir)
    assert (
        collect_sorted_rows(output.table("daily_pnl").read(JUNE_2, JUNE_2), "date")
        == [(JUNE_2,)] * 2
    )
    assert collect_sorted_rows(
        output.table("fee_mix").read(), "channel", "fee_name", "amount"
    ) == [
        ("facebook", "Commission", 0),
        ("shopee", "Commission", 20),
        ("shopee", "Payment", 7),
    ]


def test_channel_pnl_reports_lifetime_totals_in_descending_order(
    spark, small_shop, out_dir
):
    channel_df = reports.channel_pnl(spark, small_shop.path, out_dir)
    assert [tuple(row) for row in channel_df.collect()] == [
        ("shopee", "North", 2, 380, 27, 180, 353, 240, 54, 59, 16.7, 59),
        ("facebook", "Kelvuna", 1, 100, 0, 100, 100, 40, 35, 25, 25.0, 25),
    ]
    assert Output(spark, out_dir).table("channel_fee_mix").read().count() == 3


def test_daily_pnl_allocates_unpinned_spend_by_revenue(spark, small_shop):
    small_shop.add(
        "order_feed", order(4, 400, source_name="facebook", tags="page_Second")
    )
    daily_df = reports.daily_pnl(
        spark, small_shop.path, settings=Settings(pinned_pages={})
    )
    assert collect_sorted_rows(
        daily_df.filter("channel = 'facebook'"), "date", "shop_page", "ads_spend"
    ) == [
        (JUNE_1, "Kelvuna", 5),
        (JUNE_1, "Second", 20),
        (JUNE_2, "", 10),
    ]


def test_recent_channel_report_supports_custom_date_ranges(spark, small_shop):
    columns = "shop_page", "orders", "gross_margin_amount", "unallocated_ads_spend"
    single_day_df = reports.recent_channel_report(
        spark, small_shop.path, as_of=JUNE_2, days=0
    )
    assert collect_sorted_rows(single_day_df, *columns) == [("North", 1, 80, 10)]
    full_history_df = reports.recent_channel_report(spark, small_shop.path, days=None)
    assert collect_sorted_rows(full_history_df, *columns) == [
        ("Kelvuna", 1, 60, 35),
        ("North", 2, 113, 35),
    ]


@pytest.mark.parametrize("report", [reports.daily_pnl, reports.product_pnl])
def test_reports_handle_extreme_amounts_and_dates(spark, small_shop, report):
    max_value = "99999999999999"
    small_shop.add("cost_overrides", {"sku": "A", "unit_cost": max_value})
    small_shop.add(
        "order_feed",
        order(
            7,
            "0.0001",
            created_on="0001-01-01",
            line_items=[line(1, max_value, "0.0001")],
        ),
        order(
            8,
            max_value,
            created_on="1582-10-10",
            line_items=[line(2, max_value, max_value)],
        ),
        order(9, created_on="9999-12-31T23:00:00Z", line_items=[line(2)]),
    )
    report_df = report(spark, small_shop.path).filter("year(date) != 2026")
    margins = dict(
        collect_sorted_rows(report_df.selectExpr("year(date)", "gross_margin_amount"))
    )
    assert (margins[1], margins[10000]) == (
        pytest.approx(-1e28),
        -20,
    ) and 1582 in margins
