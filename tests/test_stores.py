"""Tests for upserting API pulls into the stores, including reruns and interrupted runs."""

from unittest import mock

import pytest

from profitloom.plans.ingest import stores
from profitloom.plans.runs.refresh import scheduled_report_refresh
from profitloom.sinks.output import Output
from tests.builders import make_ad_insight, line, order, page, make_product
from tests.support import (
    assert_matches_sql,
    parse_iso_date,
    collect_sorted_rows,
    stopped_while_writing,
)


def test_upsert_replaces_entire_stored_order(spark, folder, out_dir):
    folder.add("order_feed", order(1, seq=99), order(2, status="open"))
    folder.add(
        "api_pages", page("orders", order(1, 5), {"id": 1}, order(3), order(None))
    )
    columns = "order_id", "action", "name", "net_revenue"
    assert sorted(
        collect_sorted_rows(stores.orders_upsert(spark, folder.path, out_dir), *columns)
    ) == [
        (1, "replaced", None, 0),
        (2, "kept", "M2", 100),
        (3, "inserted", "M3", 100),
    ]
    out = Output(spark, out_dir)
    stored_orders = out.keyed("order_store", ["id"]).read().orderBy("id").collect()
    assert collect_sorted_rows(
        out.table("order_store_status").read(), "fetched_rows", "total_rows"
    ) == [(2, 3)]

    rerun_df = stores.orders_upsert(spark, folder.path, out_dir)
    assert collect_sorted_rows(rerun_df, "order_id", "action") == [
        (1, "replaced"),
        (2, "kept"),
        (3, "replaced"),
    ]
    assert (
        out.keyed("order_store", ["id"]).read().orderBy("id").collect() == stored_orders
    )


def test_row_count_updates_incrementally_and_recovers_after_interruption(
    spark, folder, out_dir
):
    def upsert_and_get_row_count(*order_ids: int) -> list[tuple]:
        folder.add("api_pages", page("orders", *map(order, order_ids)))
        stores.orders_upsert(spark, folder.path, out_dir)
        return collect_sorted_rows(
            Output(spark, out_dir).table("order_store_status").read(), "total_rows"
        )

    folder.add("order_feed", order(1), order(5), order(9))
    assert upsert_and_get_row_count(5, 6) == [(4,)]
    with mock.patch.object(
        type(spark.range(0)), "count", side_effect=AssertionError("recounted")
    ):
        assert upsert_and_get_row_count(7) == [(5,)]
    with stopped_while_writing("order_store_status"):
        upsert_and_get_row_count(8)
    assert upsert_and_get_row_count() == [(6,)]


def test_empty_store_triggers_full_load(spark, folder, out_dir):
    assert stores.orders_upsert(spark, folder.path, out_dir).isEmpty()
    folder.add("order_feed", order(1))
    assert collect_sorted_rows(
        stores.orders_upsert(spark, folder.path, out_dir), "action"
    ) == [("kept",)]


def test_restated_ad_metrics_replace_stored_rows_and_update_spend_tables(
    spark, folder, out_dir
):
    folder.add(
        "ad_insights",
        make_ad_insight("a", "2026-06-01", 10),
        make_ad_insight("a", "2026-06-02", 20),
    )
    folder.add(
        "api_pages",
        page(
            "insights",
            make_ad_insight("a", "2026-06-02", 15),
            make_ad_insight("a", "2026-06-03", 5),
        ),
    )
    merged_df = stores.ad_facts_upsert(spark, folder.path, out_dir)
    assert collect_sorted_rows(merged_df, "action", "spend", "previous_spend") == [
        ("inserted", 5, None),
        ("kept", 10, 10),
        ("replaced", 15, 20),
    ]
    assert collect_sorted_rows(
        Output(spark, out_dir).table("ad_spend_daily").read()
    ) == [
        (parse_iso_date("2026-06-01"), 10),
        (parse_iso_date("2026-06-02"), 15),
        (parse_iso_date("2026-06-03"), 5),
    ]


def test_variant_map_is_unchanged_when_pull_has_no_valid_page(spark, folder, out_dir):
    folder.add("product_feed", make_product(A=1, B=2)).add(
        "api_pages", {"endpoint": "products"}
    )
    unchanged_df = stores.variant_map_refresh(spark, folder.path, out_dir)
    assert collect_sorted_rows(unchanged_df, "change") == [("same",), ("same",)]
    folder.add("api_pages", page("products", make_product(a=1, C=3)))
    assert collect_sorted_rows(
        stores.variant_map_refresh(spark, folder.path, out_dir)
    ) == [
        (1, "A", "a", "changed"),
        (2, "B", None, "removed"),
        (3, None, "C", "added"),
    ]


@pytest.mark.parametrize("table", ["order_store", "ad_day_store_status", "daily_pnl"])
def test_interrupted_refresh_can_be_retried(spark, small_shop, out_dir, table):
    updated_order = order(
        1, 80, created_on="2026-05-20", tags="Shopee_South", line_items=[line(1)]
    )
    small_shop.add(
        "api_pages",
        page("orders", updated_order),
        page("insights", make_ad_insight("a", "2026-06-02", 0)),
        page("products", make_product(B=1)),
    )
    with stopped_while_writing(table):
        scheduled_report_refresh(spark, small_shop.path, out_dir)
    daily_pnl_df = scheduled_report_refresh(spark, small_shop.path, out_dir)
    assert_matches_sql(daily_pnl_df, small_shop.path, "scheduled_report_refresh")
    assert daily_pnl_df.filter(
        "date = DATE'2026-06-03' OR date = DATE'2026-06-02' AND orders = 0"
    ).isEmpty()
