"""Check jobs against hand-computed results for edge cases: null keys, ties and zero totals."""

from decimal import Decimal

import pytest

from profitloom.jobs import JOBS
from tests.builders import (
    make_ad_insight,
    ad_report,
    make_expense_row,
    costs,
    line,
    order,
    make_product,
    make_combo_rows,
    refund,
)
from tests.support import assert_same_rows, parse_iso_date, collect_sorted_rows

JUNE_1, JUNE_2, JUNE_3, JUNE_4 = (parse_iso_date(f"2026-06-0{n}") for n in (1, 2, 3, 4))


@pytest.fixture
def gives(spark, folder):
    def assert_job_output(
        job_name: str, columns: str, *expected: tuple, **options
    ) -> None:
        result_df = JOBS[job_name](spark, folder.path, **options)
        assert_same_rows(collect_sorted_rows(result_df, *columns.split()), expected)

    return assert_job_output


def test_daily_sales_keep_null_dates_and_drop_null_channels(folder, gives):
    folder.add(
        "order_feed",
        order(1, created_on=None, refunds=[refund(10), refund(20, "2026-06-03")]),
        order(2, source_name=None, refunds=[refund(5, "2026-06-03")]),
    )
    gives(
        "daily_sales_refunds",
        "date orders gross_revenue",
        (None, 1, 90),
        (JUNE_3, 0, -20),
    )


def test_cancellation_policies_match_exactly(folder, gives):
    folder.add(
        "order_feed",
        order(1, 1, status="Cancelled", cancelled_on=""),
        order(2, 20, status="cancelled"),
        order(3, 300, cancelled_on="soon"),
    )
    gives(
        "cancellation_policies",
        "",
        ("no_filter", 3, 0, 321, 0),
        ("status_cancelled_only", 2, 1, 301, 20),
        ("cancelled_on_only", 2, 1, 21, 300),
        ("status_or_cancelled_on", 1, 2, 1, 320),
        ("financial_status_voided_only", 3, 0, 321, 0),
    )


def test_channel_samples_include_superseded_versions_and_null_channels(folder, gives):
    folder.add(
        "order_feed",
        order(1, source_name=""),
        order(1),
        order(None, source_name=None),
        order(2),
    )
    gives(
        "channel_sample_orders",
        "channel seq order_id",
        ("", 1, 1),
        ("shopee", 2, 1),
        (None, 3, None),
    )


def test_lookback_window_starts_at_local_midnight(folder, gives):
    timestamps = ["2026-05-31T16:59:59Z", "2026-05-31T17:00:00Z", None, "2027-01-01"]
    folder.add(
        "order_feed", *(order(n, created_on=ts) for n, ts in enumerate(timestamps))
    )
    gives("lookback_filter", "order_id", (1,), (3,))


def test_refund_cohorts_include_the_last_day(folder, gives):
    late_refunds = [refund(10, "2026-06-08"), refund(30, "2026-06-09")]
    folder.add(
        "order_feed",
        order(1, 200, refunds=late_refunds),
        order(2, 0, source_name="pos"),
    )
    gives(
        "refund_lag_cohorts",
        "channel within_days refunded_orders refund_share",
        ("shopee", 7, 1, 0.05),
        *(("shopee", days, 1, 0.2) for days in (30, 60, 365)),
        *(("pos", days, 0, None) for days in (7, 30, 60, 365)),
    )


def test_null_sku_overwrites_earlier_sku(folder, gives):
    updated_product = {"variants": [{"id": 1, "sku": None}, {"id": None, "sku": "X"}]}
    folder.add(
        "product_feed", make_product(A=1, B=2, b=2), updated_product, {"variants": None}
    )
    gives("variant_sku_dim", "", (1, ""), (2, "b"))


def test_missing_cost_report_covers_every_reason(folder, gives):
    folder.add("product_feed", make_product(**{"": 1, "new": 2, "free": 3, "A": 4}))
    folder.add("cost_rows", *costs(free=0, A=5, NEW=5))
    folder.add(
        "order_feed",
        order(1, line_items=[*map(line, (None, 9, 1, 2, 3, 4)), line(2, "?")]),
    )
    gives(
        "missing_cost_report",
        "variant_id reason line_count orders revenue",
        (None, "no_variant", 1, 1, 100),
        (9, "unknown_variant", 1, 1, 100),
        (1, "no_sku", 1, 1, 100),
        (2, "no_cost", 2, 1, 100),
        (3, "zero_cost", 1, 1, 100),
    )


def test_baskets_group_unknown_variants_and_keep_zero_totals(folder, gives):
    line_items = [
        line(1, 2, 10, ""),
        line(1, -2, 10, "Later"),
        line(None),
        line(9, 1, 5, "Nine"),
    ]
    folder.add("product_feed", make_product(A=1)).add(
        "order_feed", order(1, line_items=line_items), order(2)
    )
    gives("order_sku_basket", "", (1, "A", "A", 0, 0), (1, "", "(không tên)", 2, 105))


def test_bundle_candidates_report_lift_and_flag_existing_bundles(folder, gives):
    baskets = [(1, 2, 3), (1, 2, 3), (1, 2), (1,), (4,), (9,)]
    folder.add("product_feed", make_product(A=1, B=2, C=3, D=4))
    folder.add(
        "order_feed",
        *(order(n, line_items=[*map(line, b)]) for n, b in enumerate(baskets)),
    )
    folder.add(
        "combo_rows",
        *make_combo_rows("K", {"B": 7, "A": 1}),
        *make_combo_rows("L", dict.fromkeys("ABCD", 1)),
    )
    gives(
        "bundle_candidates",
        "",
        ("A", "B", None, 3, 5 / 4, True),
        ("A", "C", None, 2, 5 / 4, False),
        ("B", "C", None, 2, 5 / 3, False),
        ("A", "B", "C", 2, 25 / 12, False),
        min_orders=2,
    )


def test_expense_dedup_uses_numeric_and_null_safe_equality(folder, gives):
    folder.add(
        "expense_rows",
        make_expense_row(" M1", "5.0", "web", fee_name=None, file_name="b"),
        make_expense_row("M1", 5, fee_name=None, file_name="a"),
        make_expense_row("M1", 5, fee_name=""),
        make_expense_row(None, 5),
    )
    gives(
        "expense_dedup",
        "file_name source copies",
        ("a", "shopee", 2),
        ("export", "shopee", 1),
    )


def test_fee_routing_requires_exact_source_and_trailing_digits(folder, gives):
    folder.add(
        "expense_rows",
        make_expense_row(" M1 ", 1, fee_name=None),
        make_expense_row("M1", 2, "Shopee"),
        make_expense_row("X", 3, "pos", reference="SON007", fee_name=" Ship "),
        make_expense_row("X", 4, "pos", reference="SON7 "),
    )
    gives(
        "fee_routing",
        "join_field join_key fee_name",
        ("name", "M1", "Khác"),
        ("order_number", "007", "Ship"),
    )


def test_fee_coverage_includes_fees_that_net_to_zero(folder, gives):
    folder.add(
        "order_feed", order(1, 10), order(2, 200, name="M1"), order(3, 3000, name="")
    )
    folder.add(
        "expense_rows",
        make_expense_row("M1", 5),
        make_expense_row("X", -5, "pos", reference="1001"),
        make_expense_row("", 9),
    )
    gives("order_fee_breakdown", "", (1, "Commission", 0), (2, "Commission", 5))
    gives("fee_coverage", "", (JUNE_1, "shopee", "North", 3, 2, 3210, 210))


def test_renamed_campaign_attributes_all_spend_to_latest_name(folder, gives):
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 99),
        make_ad_insight(
            "a", "2026-06-01", 1, "BIG deal", clicks="8", impressions="1.5"
        ),
        make_ad_insight("a", "2026-06-02", 4, "x_ig_y"),
        make_ad_insight("b", "2026-06-01", "N/A", None, campaign_id=None),
        make_ad_insight("b", "2026-02-30", 7),
        make_ad_insight(None, "2026-06-01", 7),
    )
    gives(
        "ad_day_facts",
        "ad_id date channel spend",
        ("a", JUNE_1, "facebook", 1),
        ("a", JUNE_2, "instagram", 4),
        ("b", JUNE_1, "facebook", 0),
    )
    gives("ad_spend_by_channel", "", ("instagram", 5), ("facebook", 0))
    gives(
        "campaign_spend",
        "",
        ("campaign", "x_ig_y", 5, 0, 8, 0, 0.62, 5),
        (None, None, 0, 0, 0, 0, 0, 5),
    )


def test_ad_reports_deduplicate_to_most_complete_per_shop_and_day(folder, gives):
    header = ("Thứ tự", "Tên chiến dịch", "Chi phí", "Doanh thu")
    reports = {
        "a.csv": ad_report(rows=[[1, "Soap", 100, 216], [2, "", 0, 5]], header=header),
        "b.csv": ad_report(rows=[[1, "Tied", 100]]),
        "c.csv": ad_report(period="02/06/2026 - 02/06/2026"),
        "d.csv": ad_report(period="03/06/2026 - 04/06/2026", rows=[[1, "Soap", 7]]),
    }
    folder.add(
        "ad_report_files", *({"path": p, "content": c} for p, c in reports.items())
    )
    gives(
        "ad_report_spend_vat",
        "path row_count spend",
        ("a.csv", 2, 108),
        ("b.csv", 1, 108),
        ("c.csv", 0, 0),
    )
    gives("ad_report_shop_totals", "", ("shopee", "North", 2, JUNE_1, JUNE_2, 100, 108))
    gives(
        "marketplace_campaign_returns",
        "campaign spend roas",
        ("Soap", 108, 2),
        (None, 0, None),
    )
    gives("ads_direct_attribution", "", ("shopee", "North", 0, "direct", 108))


def test_pinned_allocation_keeps_days_without_sales_and_drops_zero_spend(
    small_shop, gives
):
    small_shop.add("ad_insights", make_ad_insight("a", "2026-06-03", 0))
    gives(
        "ads_pinned_allocation",
        "date shop_page gross_revenue ads_spend",
        (JUNE_1, "Kelvuna", 100, 25),
        (JUNE_2, "Kelvuna", 0, 10),
    )


def test_recon_worst_days_breaks_ties_by_latest_date(folder, gives):
    net_revenue_by_date = {JUNE_1: 50, JUNE_2: 50, JUNE_3: 7, JUNE_4: 1}
    folder.add("order_feed", order(1, 100))
    folder.add(
        "control_totals",
        *(
            {"report_date": d, "net_revenue": Decimal(n)}
            for d, n in net_revenue_by_date.items()
        ),
    )
    gives("recon_worst_days", "", (JUNE_2, 1, -50), (JUNE_1, 2, 50), (JUNE_3, 3, -7))


def test_break_even_order_is_not_flagged_as_loss(small_shop, gives):
    small_shop.add(
        "order_feed",
        order(4, 40, source_name=None, line_items=[line(1)]),
        order(5, 40, line_items=[line(1)], refunds=[refund(1)]),
    )
    gives(
        "order_profit",
        "order_id margin_before_ads is_loss",
        (1, 33, False),
        (2, 80, False),
        (3, 60, False),
        (4, 0, False),
        (5, -1, True),
    )


def test_trailing_periods_end_on_as_of_date(folder, gives):
    dates = ["2026-07-24", "2026-07-25", "2026-08-01", None]
    folder.add(
        "order_feed",
        *(order(n, 10**n % 100, created_on=d) for n, d in enumerate(dates)),
    )
    revenue_by_period = {
        "2026": 11,
        "2026-07": 11,
        "2026-08": 0,
        "last_7_days": 10,
        "last_30_days": 11,
    }
    gives(
        "pnl_period_rollup",
        "period level gross_revenue gross_margin_pct",
        *(
            (period, level, revenue, 100 if revenue else 0)
            for period, revenue in revenue_by_period.items()
            for level in ("shop", "channel", "total")
        ),
    )


def test_products_tie_on_rounded_margin(folder, gives):
    line_items = [
        line(2, 1, "5.005"),
        line(1, 1, 2, "Old"),
        line(1, 1, 3),
        line(3, 1, 1),
        line(9),
    ]
    folder.add("product_feed", make_product(A=1, B=2, C=3)).add(
        "order_feed", order(1, line_items=line_items)
    )
    columns = "position sku gross_margin_amount"
    gives("top_products_by_shop", columns, (1, "A", 5), (2, "B", 5), size=2)


def test_product_margin_bridge_reconciles_to_daily_profit(small_shop, gives):
    small_shop.add("order_feed", order(4, 7, created_on=None, line_items=[line(1, -1)]))
    gives(
        "product_margin_bridge",
        "",
        (None, "shopee", "North", 0, 7, -40, 0, 0, 0, 0, 47),
        (JUNE_1, "facebook", "Kelvuna", 60, 0, 0, 0, 0, 0, 25, 35),
        (JUNE_1, "shopee", "North", 180, 0, 0, 30, 0, 27, 54, 69),
        (JUNE_2, "facebook", "Kelvuna", 0, 0, 0, 0, 0, 0, 10, -10),
        (JUNE_2, "shopee", "North", 80, 0, 0, 0, 0, 0, 0, 80),
        (JUNE_3, "shopee", "North", 0, 0, 0, 0, 90, 0, 0, -90),
    )


def test_monthly_operating_profit_counts_every_charge_once(folder, gives):
    folder.add("order_feed", order(1), order(2, name="M1"), order(3, source_name=None))
    folder.add(
        "expense_rows",
        make_expense_row("M1", 10, recorded_on="02/07/2026"),
        make_expense_row("M3", 4),
        make_expense_row("X", 2, "pos", reference="no digits"),
        make_expense_row("Rent", 50, "cash book"),
        make_expense_row("Y", -3, None, recorded_on="2026-06-05"),
        make_expense_row("M9", 1, recorded_on="31/06/2026"),
    )
    gives(
        "monthly_operating_profit",
        """month gross_revenue total_fee cogs ads_spend gross_margin_amount overhead unmatched_fee
        overcounted_fee operating_profit""",
        (parse_iso_date("2026-06-01"), 200, 20, 0, 0, 180, 50, 6, 0, 124),
        (parse_iso_date("2026-07-01"), 0, 0, 0, 0, 0, 0, 0, 10, 10),
        (None, 0, 0, 0, 0, 0, -3, 1, 0, 2),
    )
