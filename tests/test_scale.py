"""Tests for the query plan properties that jobs need to scale on a cluster."""

import re

import pytest

from profitloom.functions.columns import select_report_columns
from profitloom.functions.python_rows import expand_rows
from profitloom.jobs import JOBS
from profitloom.operators import (
    allocation,
    bloom,
    bundles,
    costs,
    discovery,
    fees,
    keyed,
)
from profitloom.operators.ledger import CHARGE_KEY
from profitloom.operators.orders import PROFIT_COLUMNS
from profitloom.plans.books import Books
from profitloom.plans.ingest import stores
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources import json_leaves, pages
from profitloom.sources.workbooks import EXPENSES_EXPORT
from tests.builders import make_expense_row, order, page, make_combo_rows, sheet, xlsx
from tests.support import assert_matches_sql, collect_sorted_rows, session_conf

# Simulate cluster-scale data with a few megabytes: disable auto-broadcast and lower skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_final_plan(df) -> str:
    with session_conf(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture
def skewed_orders(spark):
    """Return orders where a third share a name and variant, and another third have a null number."""
    key_expr = "IF(id % 3 = 0, 0, id)"
    return spark.range(0, 120_000, 1, 16).selectExpr(
        "xxhash64(id) AS order_id",
        f"string({key_expr}) AS name",
        "IF(id % 3 = 1, NULL, string(id)) AS order_number",
        f"array({key_expr}) AS variant_ids",
        *(f"array('1') AS {name}" for name in ("quantities", "prices", "titles")),
    )


def test_skew_join_splits_hot_variant_against_aggregated_dimension(
    spark, skewed_orders
):
    variant_records = spark.range(1000).selectExpr("id % 500 AS variant_id", "id AS n")
    variants = (
        variant_records.groupBy("variant_id")
        .count()
        .selectExpr(
            "*", "count AS unit_cost", "double(NULL) AS unit_cost_excess", "'A' AS sku"
        )
    )
    with session_conf(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(costs.order_cogs(skewed_orders, variants))
        assert "skew=true" in get_final_plan(
            bundles.build_sku_baskets(skewed_orders, variants)
        )


def test_skew_join_splits_hot_key_before_grouping_by_join_key(spark, skewed_orders):
    names = spark.range(1000).selectExpr("string(id) AS name", "id AS weight")
    with session_conf(spark, LARGE_SCALE_CONF):
        joined = keyed.join_dimension(skewed_orders, names, "name")
        grouped = joined.groupBy("name", "order_id").sum("weight")
        assert "skew=true" in get_final_plan(grouped)


def test_skew_join_splits_duplicate_and_null_fee_keys(spark, skewed_orders):
    charges = spark.range(1000).selectExpr(
        "IF(id % 2 = 0, 'name', 'order_number') AS join_field",
        "string(id) AS join_key",
        "id AS amount",
    )
    totals = Books(spark, "unused", routed_charges=charges).fee_totals
    with session_conf(spark, LARGE_SCALE_CONF):
        assert (
            get_final_plan(fees.join_order_fees(skewed_orders, totals)).count(
                "skew=true"
            )
            == 2
        )
        names = charges.selectExpr("join_key AS name")
        assert "skew=true" in get_final_plan(
            keyed.semi_join(skewed_orders, names, ["name"])
        )


def test_partial_deduplication_runs_before_shuffle(spark, small_shop):
    books = Books(spark, small_shop.path)
    for df in (books.current_orders, books.ad_days):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_final_plan(df),
        )


def test_profit_reports_prune_titles_and_prices(spark, small_shop):
    plan = get_final_plan(
        Books(spark, small_shop.path).orders.selectExpr(*PROFIT_COLUMNS)
    )
    assert "line_items:array<struct<variant_id:bigint,quantity:string>>" in plan


def test_order_cogs_reads_only_required_fields(spark, small_shop):
    plan = get_final_plan(JOBS["order_cogs"](spark, small_shop.path))
    assert "line_items:array<struct<variant_id:bigint,quantity:string>>" in plan
    assert "IsNotNull(id)" in plan
    assert not re.search("ReadSchema.*(tags|note|refunds)", plan)


@pytest.mark.parametrize(
    "table", ["daily_pnl", "lifetime_pnl", "product_pnl", "daily_fee_mix", "verdicts"]
)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, small_shop, table):
    df = getattr(Books(spark, small_shop.path), table)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Python|MapIn|Cartesian|NestedLoop", plan)


def test_python_fallback_only_receives_rows_spark_cannot_parse(
    spark, folder, monkeypatch
):
    fallback_counts = []

    def spy_flat_map_rows(df, *args):
        fallback_counts.append(df.count())
        return expand_rows(df, *args)

    # NOTE: The patch target must match the renamed function expand_rows.
    for module in (pages, json_leaves):
        monkeypatch.setattr(module, "expand_rows", spy_flat_map_rows)
    # These malformed responses are synthetic.
    malformed_pages = [
        {"endpoint": "orders", "body": body}
        for body in ("<html>", '{"orders": [{"id": 1')
    ]
    folder.add(
        "api_pages",
        page("orders", order(1, more=[[{"n": 1.5}]]), order(2)),
        *malformed_pages,
    )
    assert not re.search(
        "Python|MapIn", get_final_plan(Books(spark, folder.path).order_leaves)
    )
    assert not fallback_counts

    duplicate_key_json = '{"orders": [{"id": 3, "n": 1, "n": 2.50}, {"id": 4}]}'
    folder.add(
        "api_pages",
        *({"endpoint": "orders", "body": body} for body in (duplicate_key_json, "{,}")),
    )
    leaves = Books(spark, folder.path).order_leaves
    assert collect_sorted_rows(leaves.filter("order_id = 3")) == [
        (3, "id", "3"),
        (3, "n", "2.5"),
    ]
    assert fallback_counts == [1, 1]


@pytest.mark.parametrize(
    "most_words, strangers", [(bloom.MAX_WORDS, 0.01), (1500, 0.2), (9, 1)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, most_words, strangers
):
    df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    keys = df.filter("id < 20000").select("key")
    filtered = bloom.apply_bloom_filter(df, keys, most_words)
    true_positives, false_positives = filtered.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert (
        true_positives == 20_000
        and strangers / 10 < false_positives / 180_000 <= strangers
    )


def test_non_candidate_json_leaves_are_filtered_before_shuffle(spark, test_data):
    books = Books(spark, str(test_data / "sf0.01"))
    leaves = materialize(books.order_leaves)
    with session_conf(spark, LARGE_SCALE_CONF):
        candidates = discovery.find_candidate_keys(leaves, books.ledger_key_sets)
        plan = get_final_plan(candidates)
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*FileScan", plan
    )
    match_count = candidates.join(
        books.ledger_key_sets, ["family", "key"], "left_semi"
    ).count()
    assert 0 < match_count <= candidates.count() < match_count + 0.02 * leaves.count()


@pytest.mark.parametrize("name", ["daily_pnl", "product_pnl", "ads_daily_allocation"])
def test_results_do_not_depend_on_partitioning_or_ansi_mode(spark, test_data, name):
    def run_job():
        return sorted(
            map(repr, JOBS[name](spark, str(test_data / "sf0.001")).collect())
        )

    baseline = run_job()
    with session_conf(spark, LARGE_SCALE_CONF | {"spark.sql.ansi.enabled": "false"}):
        assert run_job() == baseline


def test_skew_join_splits_hot_channel_and_preserves_total_spend(spark):
    channel_expr = "CASE WHEN id < 100000 THEN 'hot' WHEN id < 100010 THEN 'idle' ELSE string(id) END"
    revenue = spark.range(0, 120_000, 1, 16).selectExpr(
        f"{channel_expr} AS channel",
        "hex(xxhash64(id)) AS shop_page",
        "int(id < 100000) gross_revenue",
    )
    spend = spark.sql(
        "VALUES ('hot', 700), ('idle', 30), ('absent', 5) AS t(channel, spend)"
    )
    with session_conf(spark, LARGE_SCALE_CONF):
        shares = allocation.allocate_shared_spend(spend, revenue)
        assert "skew=true" in get_final_plan(shares)
        totals = dict(shares.groupBy("basis").sum("ads_spend").collect())
    assert totals == pytest.approx({"revenue": 700, "equal": 30, "unassigned": 5})


def find_exchanges_above_scan(plan: str, scan_path: str) -> list[str]:
    """Return the Exchange nodes between each scan of `scan_path` and the root of the plan."""
    exchanges, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [*(node for node in ancestors if node[0] < depth), (depth, line)]
        if "FileScan" in line and scan_path in line:
            exchanges += [text for _, text in ancestors if "Exchange" in text]
    assert scan_path in plan
    return exchanges


@pytest.mark.parametrize("merge", [stores.merge_orders, stores.merge_ad_days])
def test_upsert_does_not_shuffle_stored_history(
    spark, test_data, out_dir, monkeypatch, merge
):
    written_dfs = []
    original_materialize = stores.materialize_observing
    monkeypatch.setattr(
        stores,
        "materialize_observing",
        lambda df, **metrics: written_dfs.append(df)
        or original_materialize(df, **metrics),
    )
    books = Books(spark, str(test_data / "sf0.001"))
    for partitions in ("4", "7"):
        with session_conf(
            spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": partitions}
        ):
            merged = merge(books, Output(spark, out_dir))
            for result_df in (merged.after, merged.with_actions(), written_dfs[-1]):
                plan = get_final_plan(result_df)
                assert "Bucketed: true" in plan and "Broadcast" not in plan
                assert not find_exchanges_above_scan(plan, "_store/00000001-full")
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("most_blocks", [keyed.MAX_MARKED_BLOCKS, 3])
def test_in_place_deduplication_keeps_first_row_per_key(spark, most_blocks):
    records = spark.range(0, 9000, 1, 3).selectExpr(
        "nullif(xxhash64(id) % 2000, 0) AS key",
        "id AS seq",
        "hex(xxhash64(id)) AS note",
    )
    df = materialize(records.union(records.filter("seq % 5 = 0")))
    deduplicated = keyed.first_in_place(df, ["key"], "seq DESC", most_blocks)
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        keyed.first_per_key(records, ["key"], "seq DESC")
    )
    assert ("Exchange hashpartitioning" in get_final_plan(deduplicated)) == (
        most_blocks == 3
    )


def test_large_feed_orders_are_materialized_without_shuffle(
    spark, test_data, monkeypatch
):
    plans, data_dir = [], str(test_data / "sf0.001")
    monkeypatch.setattr("profitloom.plans.books.LARGE_FEED_BYTES", 0)
    monkeypatch.setattr(
        "profitloom.plans.books.materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    books = Books(spark, data_dir).keeping(orders=PROFIT_COLUMNS)
    assert not re.search("Exchange hashpartitioning|Sort", plans[0])
    assert "line_items:array<struct<variant_id:bigint,quantity:string>>" in plans[0]
    assert_matches_sql(select_report_columns(books.daily_pnl), data_dir, "daily_pnl")


def test_insert_only_ledger_is_read_without_join(spark, folder, out_dir):
    existing_rows = [
        make_expense_row("M1", 1),
        make_expense_row("M2", 2, fee_name=None),
    ]
    folder.add("expense_rows", *existing_rows)
    for number in (3, 4):
        content = xlsx(
            sheet(
                EXPENSES_EXPORT,
                [*existing_rows, make_expense_row(f"M{number}", number)],
            )
        )
        folder.add(
            "workbook_files", {"path": f"expenses/{number}.xlsx", "content": content}
        )
        JOBS["expense_ledger_merge"](spark, folder.path, out_dir)
    store = Output(spark, out_dir).keyed("ledger_store", CHARGE_KEY)
    assert collect_sorted_rows(store.read(), "amount") == [(1,), (2,), (3,), (4,)]
    assert not re.search("Join|Exchange", get_final_plan(store.read()))

    store.upsert(
        store.read()
        .filter("amount = 3")
        .selectExpr("* EXCEPT (copies)", "9L AS copies")
    )
    assert collect_sorted_rows(store.read(), "amount", "copies") == [
        (1, 1),
        (2, 1),
        (3, 9),
        (4, 1),
    ]


def test_combo_components_are_shuffled_by_order_only_once(spark, small_shop):
    small_shop.add("combo_rows", *make_combo_rows("K", {"A": 2}))
    books = Books(spark, small_shop.path).keeping("baskets", "recipes")
    assert (
        get_final_plan(books.combo_transfers).count(
            "Exchange hashpartitioning(order_id"
        )
        == 1
    )


def test_ledger_uses_hash_as_leading_sort_key(spark, small_shop):
    plan = get_final_plan(Books(spark, small_shop.path).ledger_keys)
    leading_keys = re.findall(r"Sort \[(\S+)", plan)
    assert leading_keys and all(
        re.search(rf"xxhash64\(.* AS {key}", plan) for key in leading_keys
    )


def test_fees_are_aggregated_by_day_and_shop_counting_distinct_orders(spark, folder):
    folder.add("order_feed", order(1, 100), order(2, 200), order(3, 400))
    folder.add(
        "expense_rows",
        make_expense_row("M1", 1, fee_name="Payment"),
        make_expense_row("X", 2, "facebook", reference="SON1001", fee_name="Payment"),
        make_expense_row("M1", 4, fee_name="Shipping"),
        make_expense_row("M2", 8, fee_name="Shipping"),
    )
    booked_fees = Books(spark, folder.path).booked_fees
    assert collect_sorted_rows(
        booked_fees, "fee_name", "orders", "amount", "before_refund"
    ) == [
        ("Payment", 1, 3, 100),
        ("Shipping", 2, 12, 200),
    ]


def test_large_feed_reaches_order_store_without_sort(spark, test_data, monkeypatch):
    plans = {}
    original_merge = stores.merge_pull
    data_dir = str(test_data / "sf0.001")

    def spy_merge_pull(out, name, history, *args):
        plans[name] = history._jdf.queryExecution().executedPlan().toString()
        return original_merge(out, name, history, *args)

    monkeypatch.setattr("profitloom.plans.books.LARGE_FEED_BYTES", 0)
    monkeypatch.setattr(stores, "merge_pull", spy_merge_pull)
    daily_report = JOBS["scheduled_report_refresh"](spark, data_dir)
    assert "Sort" not in plans["order_store"]
    assert_matches_sql(daily_report, data_dir, "scheduled_report_refresh")
