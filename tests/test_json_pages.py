"""Test paginated JSON output and its index tree."""

import json
import shutil
from itertools import accumulate

import pytest

from profitloom.operators.prefix_sums import prefix_sums
from profitloom.sinks.json_pages import read_json_pages, write_json_pages
from tests.support import json_pages, read_json_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "count, partitions, levels", [(0, 2, 0), (12, 1, 0), (13, 1, 1), (70, 11, 2)]
)
def test_pages_contain_every_row_once_in_order(
    spark, tmp_path, count, partitions, levels
):
    df = spark.range(0, count, 1, partitions).selectExpr("id", "string(NULL) AS note")
    output = write_json_pages(df, str(tmp_path / "a feed"), rows_per_page=4, fan_out=3)
    assert read_json_rows(output.index) == [
        {"id": n, "note": None} for n in range(count)
    ]
    assert len(json_pages(output.index)) == output.pages
    assert (
        json.loads((tmp_path / "a feed" / "index.json").read_text())["levels"] == levels
    )
    assert all(
        len(list(partition_dir.iterdir())) <= 3
        for partition_dir in tmp_path.glob("*/*/shelf=*")
    )
    actual_df = read_json_pages(spark, output.index, df.schema)
    assert collect_sorted_rows(actual_df, "position", "id") == [
        (n + 1, n) for n in range(count)
    ]


def test_read_ignores_unindexed_pages(spark, tmp_path):
    output = write_json_pages(spark.range(3).coalesce(1), str(tmp_path))
    [page_path] = tmp_path.glob("level-0/*/*/*.json")
    shutil.copy(page_path, page_path.with_name("part-of-an-earlier-attempt.json"))
    assert read_json_pages(spark, output.index, spark.range(0).schema).count() == 3


def test_prefix_sums_handle_gaps_in_partition_ids(spark):
    partitions_df = spark.range(200).filter("id % 7 != 0 AND id NOT BETWEEN 30 AND 90")
    sizes_df = partitions_df.selectExpr("id AS part", "id % 5 AS size")
    partition_ids, sizes = zip(*collect_sorted_rows(sizes_df))
    expected = list(zip(partition_ids, accumulate(sizes, initial=0)))
    assert (
        collect_sorted_rows(prefix_sums(sizes_df, ["size"], 199, fan_out=4)) == expected
    )


def test_pages_are_grouped_into_directories(spark, tmp_path):
    df = spark.range(0, 250, 1, 3)
    output = write_json_pages(df, str(tmp_path), rows_per_page=1)
    assert [page["page"] for page in json_pages(output.index)] == list(range(1, 251))
    assert read_json_rows(output.index) == [{"id": n} for n in range(250)]
    assert (
        len({page_path.parent for page_path in tmp_path.glob("level-0/*/*/*.json")})
        == 3
    )
