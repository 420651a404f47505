"""Published tables: atomic replacement, upserts and date ranges."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from profitloom.functions.python_rows import create_local_dataframe
from profitloom.sinks import scratch, tables
from profitloom.sinks.tables import KeyedTable, Table
from tests.support import (
    parse_iso_date,
    sort_rows,
    collect_sorted_rows,
    session_conf,
    stopped_while_writing,
)


def values(spark, columns: str, *rows: tuple):
    rows_sql = ", ".join(
        repr(row).replace("None", "int(NULL)").replace(",)", ")") for row in rows
    )
    return spark.sql(f"VALUES {rows_sql} AS t({columns})")


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with stopped_while_writing("numbers"):
        table.replace(spark.range(5))
    assert table.read().count() == 2
    assert table.superseded() == []
    table.replace(spark.range(3))
    assert Table(spark, table.path).read().count() == 3
    assert [Path(path).name for path in table.superseded()] == [
        "00000001-full",
        "00000002-full",
    ]


def test_date_range_read_prunes_month_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), by_date=True)
    dates_df = spark.range(100).selectExpr(
        "date_add(DATE'2026-01-01', int(nullif(id, 99))) AS date", "id"
    )
    assert collect_sorted_rows(table.replace(dates_df)) == collect_sorted_rows(dates_df)
    for file in tmp_path.glob("*/in_month=2026-01-01/*.parquet"):
        file.write_bytes(b"damage, made up for the test")
    assert (
        table.read(parse_iso_date("2026-02-27"), parse_iso_date("2026-03-02")).count()
        == 4
    )


@pytest.mark.parametrize("by_date", [False, True])
def test_empty_table_preserves_schema(spark, tmp_path, by_date):
    empty_df = spark.range(0).selectExpr("current_date() AS date", "id")
    Table(spark, str(tmp_path), by_date=by_date).replace(empty_df)
    assert Table(spark, str(tmp_path)).read().dtypes == empty_df.dtypes


@pytest.mark.parametrize("best_first", [None, "seq DESC"])
def test_upserts_behave_like_a_dict_across_compactions(
    spark, tmp_path, monkeypatch, best_first
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], best_first=best_first),
        {},
    )
    rng = random.Random(4)
    for _ in range(6):
        updates = {key: rng.randrange(100) for key in rng.sample([None, *range(5)], 3)}
        table.upsert(values(spark, "key, seq", *updates.items()))
        expected |= {
            k: max(seq, expected.get(k, 0)) if best_first else seq
            for k, seq in updates.items()
        }
        assert collect_sorted_rows(Table(spark, table.path).read()) == sort_rows(
            expected.items()
        )
        assert len(table.live_versions()) <= 3


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 1)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000))
    table.upsert(spark.range(10))
    assert table.live_versions() == ["00000001-full", "00000002-changes"]
    table.upsert(spark.range(50_000))
    assert table.live_versions() == ["00000004-full"]


def test_replace_groups_deletes_rows_missing_from_replacement(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["shop", "item"])
    table.replace(
        values(spark, "shop, item, n", (1, 1, 0), (1, 2, 0), (None, 1, 0), (3, 1, 0))
    )
    table.replace_groups(
        values(spark, "shop", (1,), (None,)), values(spark, "shop, item, n", (1, 2, 9))
    )
    assert collect_sorted_rows(table.read()) == [(1, 2, 9), (3, 1, 0)]


def test_preview_excludes_stale_and_duplicate_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(values(spark, "key, seq", (1, 5), (2, 5), (3, 5)))
    incoming_df = values(spark, "key, seq", (1, 4), (2, 5), (3, 6), (3, 7), (4, 1))
    change = table.preview(incoming_df, "seq DESC")
    assert (collect_sorted_rows(change.new), collect_sorted_rows(change.old)) == (
        [(3, 7), (4, 1)],
        [(3, 5)],
    )
    assert collect_sorted_rows(change.merged()) == [(1, 5), (2, 5), (3, 7), (4, 1)]
    assert table.read().count() == 3


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = scratch.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_compaction_bounds_live_versions_across_small_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(300_000).selectExpr("id", "0 AS n"))
    table.replace_where("id = 99", table.read().limit(0))
    for n in range(1, 51):
        table.upsert(spark.sql(f"SELECT {n % 20}L AS id, {n} AS n"))
        assert len(table.live_versions()) <= tables.FOLD_EVERY
    versions = table.live_versions()
    table.upsert(table.read().limit(0))
    assert table.live_versions() == versions and versions[0] == "00000001-full"
    assert len(table.superseded()) == len(list(tmp_path.iterdir())) - len(versions)
    changed_df = Table(spark, table.path).read().filter("n > 0 OR id = 99")
    assert collect_sorted_rows(changed_df) == sort_rows(
        (n % 20, n) for n in range(31, 51)
    )


def test_read_groups_pushes_down_bucket_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["ad", "day"], bucket_by=["ad"])
    table.upsert(spark.range(300_000).selectExpr("id div 3 AS ad", "id % 3 AS day"))
    table.upsert(spark.sql("SELECT 7L AS ad, 3L AS day"))
    groups_df = table.read_groups(values(spark, "ad", (7,), (None,)))
    assert collect_sorted_rows(groups_df) == [(7, n) for n in range(4)]
    physical_plan = groups_df._jdf.queryExecution().sparkPlan().toString()
    assert physical_plan.count("PushedFilters: [Or(In(_bucket") == 2
    assert Table(spark, table.path).read().columns == ["ad", "day"]


def count_scanned_rows(df) -> int:
    """Execute the query and count the rows output by its Parquet scans. Requires a non-AQE plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )


def test_reading_recent_ids_skips_older_rows_in_every_bucket(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("profitloom.sinks.tables.BUCKETS", 2)
    table = KeyedTable(spark, out_dir, ["id"], bucket_by=["id"])
    table.replace(spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS id"))
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = table.read_groups(spark.range(999_000, 1_001_000))
        assert 1000 <= count_scanned_rows(recent_df) < 100_000
    assert collect_sorted_rows(recent_df) == [(n,) for n in range(999_000, 1_000_000)]


def test_id_range_filter_includes_bounds_and_null_key(spark, out_dir):
    min_long, max_long = -(2**63), 2**63 - 1
    table = KeyedTable(spark, out_dir, ["id"], bucket_by=["id"])
    for value, ids in enumerate(([None, min_long, 0, 5, max_long], [None, 5])):
        table.upsert(
            create_local_dataframe(
                spark, [(n, value) for n in ids], "id long, value int"
            )
        )
    expected = {None: 1, min_long: 0, 0: 0, 5: 1, max_long: 0}
    for ids in ([], [None], [None, 5], [min_long, max_long]):
        result_df = table.read_groups(
            create_local_dataframe(spark, zip(ids), "id long")
        )
        assert dict(collect_sorted_rows(result_df)) == {n: expected[n] for n in ids}
