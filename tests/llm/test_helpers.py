from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profitloom.llm.arrays import hash_spans, as_ragged_bytes, find_word_spans
from profitloom.llm.files import create_file
from profitloom.llm.frames import with_offsets
from profitloom.llm.tasks import BATCH_BYTES_OPTION, map_batches, rebatch_by_group
from tests.llm.corpus import words_of
from tests.support import session_conf


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\0é ", max_size=40), min_size=1))
def test_word_spans_do_not_cross_text_boundaries(texts):
    data, offsets = as_ragged_bytes(pa.array(["sliced off", *texts])[1:])
    starts, ends, word_offsets = find_word_spans(data, offsets)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    assert [words[start:end] for start, end in pairwise(word_offsets)] == list(
        map(words_of, texts)
    )
    hashes = hash_spans(data, starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = (
        pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
        if keys
        else []
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(iter(batches), ["key"])
        for start, end in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_offsets_accumulate_across_buckets_of_skewed_null_key(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 7) AS key")
    offsets_df = with_offsets(df, ["key"], F.expr("id div 100"), ["id"], F.col("id"))
    offsets = [
        row.offset for row in offsets_df.filter("key IS NULL").orderBy("id").collect()
    ]
    assert offsets == list(accumulate(range(0, 2997, 3), initial=0))


def test_create_file_is_atomic_and_idempotent_on_retry(tmp_path):
    uri = f"file:{tmp_path}/with space/part"
    with pytest.raises(ConnectionError), create_file(uri) as file:
        file.write(b"half")
        raise ConnectionError("a lost executor, made up for the test")
    assert not list(tmp_path.glob("*/[!.]*"))
    for _ in range(2):
        with create_file(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("*/[!.]*")] == [b"whole"]


def test_map_batches_limits_batch_size_unless_session_overrides_it(spark):
    def collect_batch_sizes():
        texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
        sizes_df = map_batches(
            texts_df, lambda batches: ([[b.num_rows]] for b in batches), "rows long"
        )
        return [num_rows for num_rows, in sizes_df.collect()]

    default_sizes = collect_batch_sizes()
    assert sum(default_sizes) == 200 and max(default_sizes) < 50
    with session_conf(spark, {BATCH_BYTES_OPTION: "32m"}):
        assert collect_batch_sizes() == [200]
