"""Tests for social ads, marketplace ad reports, alerts and spend allocation."""

from decimal import Decimal

import pytest

from profitloom import Settings
from profitloom.operators.ad_rules import find_violations
from profitloom.plans.ads import allocation, marketplace, social
from profitloom.plans.books import Books
from profitloom.sinks.output import Output
from tests.builders import make_ad_insight, ad_report, order
from tests.support import parse_iso_date, collect_sorted_rows


def test_channel_is_derived_from_campaign_name(spark, folder):
    instagram_names = ["IG Story", "x_ig_y", "Đig", "myINSTAGRAMads"]
    names = [*instagram_names, "BIG sale", "ig2", "İG", None]
    folder.add(
        "ad_insights",
        *(
            make_ad_insight(str(n), "2026-06-01", 1, name)
            for n, name in enumerate(names)
        ),
    )
    actual = dict(
        collect_sorted_rows(
            social.campaign_channel(spark, folder.path), "campaign_name", "channel"
        )
    )
    assert actual == {
        name: "instagram" if name in instagram_names else "facebook" for name in names
    }


def test_ratios_are_computed_after_aggregation(spark, folder):
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 100, impressions="1000", clicks="10"),
        make_ad_insight("b", "2026-06-01", 50, impressions="100", clicks="10"),
    )
    rollup_df = social.ad_hierarchy_rollup(spark, folder.path)
    assert (
        collect_sorted_rows(rollup_df, "spend", "ctr", "cpc", "cpa")
        == [(150, 1.82, 7.5, None)] * 3
    )


def test_alerts_list_violation_reasons(spark, folder):
    folder.add(
        "ad_insights",
        make_ad_insight(
            "a", "2026-06-01", "3000024.5", impressions="20000", clicks="50"
        ),
    )
    folder.add(
        "ad_rules",
        {
            "rule_set": "on",
            "cpc_max": 10_000.5,
            "ctr_min": 0.5,
            "spend_no_result_threshold": 1e6,
        },
        {"rule_set": "just met", "cpc_max": 60_000.49, "ctr_min": 0.25, "cpa_max": 0.0},
        {"rule_set": "off", "ctr_min": float("nan")},
    )
    reasons = [
        "CPC 60.000đ > ngưỡng 10.000đ",
        "CTR 0.25% < ngưỡng 0.50%",
        "Đã chi 3.000.024đ nhưng chưa có kết quả nào",
    ]
    alerts_df = social.ad_rule_violations(spark, folder.path)
    assert collect_sorted_rows(alerts_df, "rule_set", "level", "violation_reasons") == [
        ("on", "ad", reasons),
        ("on", "adset", reasons),
    ]


def test_rule_sets_are_evaluated_in_batches(spark, folder):
    folder.add("ad_insights", make_ad_insight("a", "2026-06-01", 7))
    folder.add(
        "ad_rules",
        *({"rule_set": str(n), "spend_no_result_threshold": n} for n in range(9)),
    )
    books = Books(spark, folder.path)
    violations_df = find_violations(books.ads, books.rule_sets, per_pass=2)
    assert collect_sorted_rows(violations_df, "rule_set") == [
        (str(n),) for n in range(7)
    ]


def test_report_audit_classifies_each_parse_error(spark, folder):
    valid_report = ad_report(rows=[[1, "Candles", 40]])
    # The corruption in these files is synthetic.
    files = {
        "ok": valid_report.replace(b"\n", b"\r\n"),
        "unreadable": None,
        "no_preamble": ad_report(period="31/06/2026 - 31/06/2026"),
        "multi_day": ad_report(period="01/06/2026-02/06/2026"),
        "no_header": ad_report(header=("No", "Chi phí")),
        "bad_table": valid_report + b'2,"Soap',
        "shop/bad_table": valid_report + b"2,\xe1\xbb",
        "no_cost_column": ad_report(header=("Thứ tự", "Chi phí mỗi đơn")),
    }
    ignored_files = [
        {"path": path, "content": valid_report}
        for path in ("a/b/deep.csv", "old.csv.bak")
    ]
    folder.add(
        "ad_report_files",
        *ignored_files,
        *(
            {"path": f"{name}.csv", "content": content}
            for name, content in files.items()
        ),
    )
    status_by_path = dict(
        collect_sorted_rows(
            marketplace.ad_report_audit(spark, folder.path), "path", "status"
        )
    )
    assert status_by_path == {
        f"{name}.csv": name.removeprefix("shop/") for name in files
    }


def test_campaign_rows_are_parsed_by_header(spark, folder):
    header = ("Thứ tự", "Tên chiến dịch", "Doanh thu", "Chi phí", "Chi phí")
    rows = [
        [1, 'Gift "box", red', 900, 40, 1],
        [],
        [2, "", "1,200", "N/A", 1, "extra"],
        [3, "Cut", 5],
    ]
    folder.add(
        "ad_report_files",
        {"path": "r.csv", "content": ad_report(rows=rows, header=header)},
    )
    parsed_df = marketplace.ad_report_rows(spark, folder.path).orderBy("row_no")
    assert [
        tuple(row) for row in parsed_df.select("campaign", "cost", "is_short").collect()
    ] == [
        ('Gift "box", red', 40, False),
        (None, 0, False),
        ("Cut", 0, True),
    ]
    audit_df = marketplace.ad_report_audit(spark, folder.path)
    assert collect_sorted_rows(
        audit_df, "row_count", "short_rows", "spend_before_vat"
    ) == [(3, 1, 40)]


def test_ingests_directory_of_downloaded_reports(spark, tmp_path, out_dir):
    files = {
        "tải về (1).csv": ad_report(rows=[[1, "Candles", 50]]),
        "north/early.csv": ad_report(rows=[[1, "Candles", 40]]),
        "north/third.csv": ad_report(period="03/06/2026 - 03/06/2026"),
        "north/notes.csv": b"nothing to see",
        "north/archive/deep.csv": ad_report(rows=[[1, "Candles", 999]]),
    }
    data_dir = tmp_path / "my [shop] data"
    for name, content in files.items():
        path = data_dir / "ad_report_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    settings = Settings(vat_rate=Decimal("0.1"))
    daily_df = marketplace.ad_report_daily(
        spark, str(data_dir), out_dir, settings=settings
    )
    assert collect_sorted_rows(daily_df, "date", "files", "spend") == [
        (parse_iso_date("2026-06-01"), 2, 55),
        (parse_iso_date("2026-06-03"), 1, 0),
    ]
    output = Output(spark, out_dir)
    rejected_df = output.table("rejected_ad_reports").read()
    assert collect_sorted_rows(rejected_df, "path", "reason") == [
        ("north/notes.csv", "no_preamble")
    ]
    assert output.table("repeated_ad_reports").read().count() == 2

    start_date = parse_iso_date("2026-06-01")
    end_date = parse_iso_date("2026-06-04")
    gaps_df = marketplace.ad_report_gaps(
        spark, str(data_dir), start=start_date, end=end_date
    )
    assert collect_sorted_rows(gaps_df, "date") == [
        (parse_iso_date("2026-06-02"),),
        (end_date,),
    ]
    assert marketplace.ad_report_gaps(
        spark, str(data_dir), start=end_date, end=start_date
    ).isEmpty()


@pytest.mark.parametrize(
    "revenues, pins, expected",
    [
        ([300, 100], {}, [("0", "revenue", 75), ("1", "revenue", 25)]),
        (
            [300, -100],
            {"instagram": "Other"},
            [("0", "revenue", 150), ("1", "revenue", -50)],
        ),
        ([50, -50], {}, [("0", "equal", 50), ("1", "equal", 50)]),
        ([], {}, [("", "unassigned", 100)]),
        ([300], {"facebook": "Jo's"}, [("Jo's", "pinned", 100)]),
    ],
)
@pytest.mark.parametrize(
    "job", [allocation.ads_prorata_allocation, allocation.ads_daily_allocation]
)
def test_allocation_preserves_total_spend(spark, folder, job, revenues, pins, expected):
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 100),
        make_ad_insight("b", "2026-06-01", 0, "IG"),
    )
    folder.add(
        "order_feed",
        *(
            order(n, revenue, source_name="facebook", tags=f"page_{n}")
            for n, revenue in enumerate(revenues)
        ),
    )
    allocation_df = job(spark, folder.path, settings=Settings(pinned_pages=pins))
    assert (
        collect_sorted_rows(allocation_df, "shop_page", "basis", "ads_spend")
        == expected
    )
