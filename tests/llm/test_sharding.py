import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profitloom.llm.queries import document_shards
from profitloom.llm.sharding import assign_shards, pack, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def validate_and_get_shard_loads(assigned_df):
    """Validate slots and groups, then return size, tokens and rows per shard divided by the mean."""
    rows = assigned_df.toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert rows.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    totals = rows.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    return totals / totals.mean()


def test_pack_aligns_demand_with_remaining_capacity():
    capacity = np.array([[5.0, 9.0, 0.0], [5.0, 1.0, 90.0], [0.5, 99.0, 99.0]])
    assert pack(np.array([[1.0, 3.0, 0.0], [1.0, 0.0, 8.0]]), capacity).tolist() == [
        0,
        1,
    ]


def test_shards_are_balanced_by_size_tokens_and_rows(spark, test_data):
    loads = validate_and_get_shard_loads(
        document_shards(spark, str(test_data / "sf0.1"))
    )
    assert loads.index.tolist() == list(range(16))
    assert ((loads - 1).abs().max() < [0.01, 0.01, 0.05]).all()


def test_shard_balance_with_one_third_duplicate_rows(spark):
    def make_corpus(duplicate_text):
        rows = [
            (n, generate_text(n, 10 + n % 90) if n % 3 else duplicate_text)
            for n in range(3000)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string")

    assert (
        validate_and_get_shard_loads(assign_shards(make_corpus(""), 8))["size"] - 1
    ).abs().max() < 0.08
    *others, largest = sorted(
        validate_and_get_shard_loads(
            assign_shards(make_corpus(generate_text(0, 60)), 8)
        )["size"]
    )
    assert largest > 2 and max(others) / min(others) < 1.02


@pytest.mark.parametrize("copies", [100, 400])
def test_query_keeps_duplicate_group_in_one_shard_regardless_of_size(
    spark, tmp_path, copies
):
    texts = [generate_text(n, 30) for n in range(3000)] + [
        generate_text(0, 30)
    ] * copies
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    *others, largest = sorted(
        validate_and_get_shard_loads(document_shards(spark, str(tmp_path)))["size"]
    )
    assert (largest > 1.5) == (copies == 400) and max(others) / min(others) < 1.03


def test_large_group_assignment_matches_greedy_bin_packing(spark):
    texts = [generate_text(n, 400 + 37 * n, 10 ** (1 + n % 4)) for n in range(11)]
    copies = {text: 1 + n % 3 for n, text in enumerate(texts)}
    demands = np.array(
        [[(len(t) + 1) * c, len(t.split()) * c, c] for t, c in copies.items()]
    )
    weights = np.array([1, 1, 1 / 8])
    demands = 3 * weights * demands / demands.sum(axis=0)
    remaining = np.tile(weights, (3, 1))
    expected = {}
    for demand, text in sorted(
        zip(demands.tolist(), texts), key=lambda pair: -sum(pair[0])
    ):
        candidates = [
            s
            for s in range(3)
            if remaining[s, 0] >= min(demand[0] - 0.01, remaining[:, 0].max())
        ]
        expected[zlib.crc32(text.encode())] = shard = max(
            candidates, key=lambda s: remaining[s] @ demand
        )
        remaining[shard] -= demand
    rows = list(enumerate(text for text, count in copies.items() for _ in range(count)))
    assigned_df = assign_shards(
        spark.createDataFrame(rows, "doc_id long, text string"), 3
    )
    assert dict(collect_sorted_rows(assigned_df, "text_crc32", "shard")) == expected


def test_assignment_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 900, n % 30)) for n in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert collect_sorted_rows(assign_shards(docs, 3)) == collect_sorted_rows(
        assign_shards(docs.repartition(5), 3)
    )


def test_edge_case_documents(odd_docs):
    assigned_df = assign_shards(odd_docs, 16)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert collect_sorted_rows(
        assigned_df, "doc_id", "size", "text_crc32"
    ) == sort_rows((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts)
    assert validate_and_get_shard_loads(assigned_df).index.isin(range(16)).all()


def test_written_shards_match_assignment(spark, odd_docs, out_dir):
    write_shards(odd_docs, out_dir, 4)
    written_df = spark.read.parquet(out_dir)
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        odd_docs.drop("shard")
    )
    assigned_df = assign_shards(odd_docs, 4)
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assigned_df, "doc_id", "shard"
    )


def test_empty_input(no_docs):
    assert not assign_shards(no_docs, 4).collect()
