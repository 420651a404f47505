"""Test order attribution, revenue, refunds and restatements."""

from profitloom import Settings
from profitloom.plans.sales import orders, refunds
from tests.builders import order, refund
from tests.support import parse_iso_date, parse_utc_timestamp, collect_sorted_rows


def test_latest_order_version_replaces_all_fields(spark, folder):
    latest_order = order(1, 70, seq=9, tags=None)
    folder.add(
        "order_feed",
        latest_order,
        order(1, 100, seq=2),
        latest_order,
        order(None, seq=20),
    )
    assert collect_sorted_rows(
        orders.order_revenue(spark, folder.path), "order_id", "net_revenue"
    ) == [(1, 70)]
    assert collect_sorted_rows(
        orders.order_shop_page(spark, folder.path), "shop_page"
    ) == [("",)]


def test_extracts_shop_page_from_tags(spark, folder):
    cases = {
        "page_X, tiktok_Y": "Y",
        "page_id_9": "",
        "PAGE_ID_9,page_ Main ": "Main",
        "Shopee_ ,Lazada_B": "B",
        "my Shopee_A": "",
        "\N{NO-BREAK SPACE}sHOPEE_Nhà  A\t, x": "Nhà  A",
        "\N{LATIN SMALL LETTER LONG S}hopee_A": "",
        "page_id": "id",
        None: "",
    }
    folder.add("order_feed", *(order(n, tags=tags) for n, tags in enumerate(cases)))
    actual = collect_sorted_rows(
        orders.order_shop_page(spark, folder.path), "order_id", "shop_page"
    )
    assert actual == list(enumerate(cases.values()))


def test_order_date_uses_configured_offset_and_falls_back_to_date_prefix(spark, folder):
    timestamps = ["2026-06-01T23:00:00Z", "2026-06-01T23:00 or so", "unknown"]
    folder.add(
        "order_feed", *(order(n, created_on=ts) for n, ts in enumerate(timestamps))
    )
    for offset, expected_date in ((7, "2026-06-02"), (0, "2026-06-01")):
        orders_df = orders.order_shop_page(
            spark, folder.path, settings=Settings(utc_offset_hours=offset)
        )
        assert collect_sorted_rows(orders_df, "order_id", "date") == [
            (0, parse_iso_date(expected_date)),
            (1, parse_iso_date("2026-06-01")),
            (2, None),
        ]


def test_only_missing_subtotal_falls_back_to_price_times_quantity(spark, folder):
    order_refunds = [
        refund(None, "2026-06-03T18:00:00Z"),
        refund(0),
        refund(""),
        None,
        refund(80, "never", created_on="2026-06-09"),
        refund(-5),
    ]
    folder.add("order_feed", order(1, refunds=order_refunds))
    events_df = refunds.refund_events(spark, folder.path)
    assert collect_sorted_rows(events_df, "refund_pos", "booked_date", "amount") == [
        (0, parse_iso_date("2026-06-04"), 100),
        (4, parse_iso_date("2026-06-09"), 80),
        (5, parse_iso_date("2026-06-01"), -5),
    ]


def test_refund_formulas(spark, folder):
    order_refunds = [
        refund(80, id=7, amount="81"),
        refund(None, id=7, total_price="", amount="5"),
        refund(1),
    ]
    folder.add("order_feed", order(1, refunds=order_refunds), order(2, refunds=[]))
    amounts_df = refunds.refund_formula_variants(spark, folder.path)
    assert dict(collect_sorted_rows(amounts_df, "formula", "amount")) == {
        "price_times_qty": 300,
        "price_only": 150,
        "dedup_refund_id": 200,
        "line_fields": 181,
        "refund_fields": 81,
        "subtotal_only": 81,
    }


def test_reports_changes_missed_by_lookback_window(spark, folder):
    day_60 = parse_utc_timestamp("2026-07-31 16:59")
    day_61 = parse_utc_timestamp("2026-07-31 17:00")
    folder.add(
        "order_feed",
        order(1, 100),
        order(1, 90, fetched_at=day_60),
        order(1, 40, fetched_at=day_61),
        order(2, 100, fetched_at=day_61),
        order(2, 30, fetched_at=day_61),
        order(3, 100),
        order(3, 100, fetched_at=day_61, status="closed"),
    )
    missed_df = orders.lookback_missed_changes(spark, folder.path)
    assert collect_sorted_rows(missed_df, "order_id", "limited_seq", "overstated") == [
        (1, 2, 50),
        (2, 4, 70),
    ]


def test_shop_change_after_period_close_restates_both_shops(spark, folder):
    reassigned_order = order(
        1, tags="Shopee_South", fetched_at=parse_utc_timestamp("2026-06-30 17:00")
    )
    folder.add("order_feed", order(1), order(2, tags="Shopee_East"), reassigned_order)
    restated_df = orders.revenue_restatement(spark, folder.path)
    assert collect_sorted_rows(restated_df, "shop_page", "revenue_change") == [
        ("North", -100),
        ("South", 100),
    ]


def test_period_close_uses_business_timezone(spark, folder):
    order_fields = {"created_on": "2026-07-01T02:00:00Z"}
    folder.add(
        "order_feed",
        order(
            1, 100, fetched_at=parse_utc_timestamp("2026-07-01 04:59"), **order_fields
        ),
        order(
            1, 60, fetched_at=parse_utc_timestamp("2026-07-01 05:00"), **order_fields
        ),
    )
    restated_df = orders.revenue_restatement(
        spark, folder.path, settings=Settings(utc_offset_hours=-5)
    )
    assert collect_sorted_rows(restated_df, "date", "revenue_change") == [
        (parse_iso_date("2026-06-30"), -40)
    ]
