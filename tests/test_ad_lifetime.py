"""Tests for reconciling lifetime ad totals with stored daily insights."""

from profitloom.plans.ads.lifetime import ad_lifetime_reconciliation
from profitloom.sinks.output import Output
from tests.builders import make_ad_insight, page
from tests.support import parse_utc_timestamp, collect_sorted_rows


def test_late_restatement_is_reported_as_drift(spark, folder, out_dir):
    late_fetched_at = parse_utc_timestamp("2026-06-04 17:00")
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 10, clicks="4"),
        make_ad_insight("a", "2026-06-02", 20, clicks="4"),
        make_ad_insight("a", "2026-06-01", 15, clicks="4", fetched_at=late_fetched_at),
        make_ad_insight("b", "2026-06-01", 7, actions=[{"value": "2"}]),
        make_ad_insight("c", "2026-06-01", 1, impressions="9"),
    )
    actions = [
        {"action_type": "like", "value": 1},
        {"action_type": "sale", "value": "1"},
    ]
    pages = {
        "1.json": page(
            "insights", make_ad_insight("a", None, 99), make_ad_insight(None, None, 1)
        )["body"],
        "2.json": page(
            "insights",
            make_ad_insight("a", None, 35, "IG sale", clicks=8, ctr="1.2345", cpc=4.4),
            make_ad_insight("b", None, 7, actions=actions),
            make_ad_insight("c", None, 1, impressions=10),
            make_ad_insight("d", None, 0),
        )["body"],
        "3.json": "<html>An error page, made up for the test.</html>",
    }
    (landing_dir := folder.root / "lifetime" / "api_pages" / "insights").mkdir(
        parents=True
    )
    for name, body in pages.items():
        (landing_dir / name).write_text(body)

    assert collect_sorted_rows(
        ad_lifetime_reconciliation(spark, folder.path, out_dir)
    ) == [
        ("a", "IG sale", "instagram", 35, 0, 8, 0, 1.2345, 4.4, None, 2, 30, 5, True),
        ("b", "Sale", "facebook", 7, 0, 0, 2, 0, 0, 3.5, 1, 7, 0, False),
        ("c", "Sale", "facebook", 1, 10, 0, 0, 0, 0, None, 1, 1, 0, True),
        ("d", "Sale", "facebook", 0, 0, 0, 0, 0, 0, None, 0, 0, 0, False),
    ]
    output = Output(spark, out_dir)
    lifetime_ads_df = output.table("lifetime_ads").read()
    assert lifetime_ads_df.filter("ad_id = 'b'").first().actions == [
        ("like", "1"),
        ("sale", "1"),
    ]
    campaigns_df = (
        output.table("lifetime_ad_rollup").read().filter("level = 'campaign'")
    )
    assert collect_sorted_rows(campaigns_df, "campaign_name", "spend", "cpc") == [
        ("IG sale", 35, 4.38),
        ("Sale", 8, 0),
    ]
    rejected_df = output.table("rejected_lifetime_pages").read()
    assert collect_sorted_rows(rejected_df, "path", "reason") == [
        ("insights/3.json", "malformed")
    ]
