import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from profitloom.llm.queries import stored_token_ids
from profitloom.llm.tables import BYTE_BPE, read_table, tokenizer_file
from profitloom.llm.tokens import encoder, range_coder
from profitloom.llm.tokens.blocks import CorruptBlockError, pack_block, unpack_block
from profitloom.llm.tokens.store import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

TOKENIZER_FILE = tokenizer_file(BYTE_BPE)
FRAGMENTS = st.sampled_from(
    [" ", "\n", " ", " ", "\x1f", "it", "'s", "'", ".", "1", "я"]
)
ADDED_TOKEN_FRAGMENTS = st.sampled_from(["<|endoftext|>", "<|endof", "text|>"])
TEXTS = st.lists(
    FRAGMENTS | ADDED_TOKEN_FRAGMENTS | st.text(max_size=3), max_size=25
).map("".join)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_documents(docs, end_id):
    encode = load_reference_encoder(TOKENIZER_FILE)
    start = 0
    for doc_id, text in sorted(
        docs, key=lambda d: (d[0] is not None, d[0], d[1] or "")
    ):
        yield doc_id, start, len(ids := [*encode(text or ""), end_id]), ids
        start += len(ids)


@pytest.fixture(scope="module", params=[BYTE_BPE, "word_bpe_49k.json"])
def both(request):
    path = tokenizer_file(request.param)
    return encoder.TextEncoder(
        Path(path).read_text(encoding="utf-8")
    ), load_reference_encoder(path)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_cached_word_encoding_matches_reference_tokenizer(both, texts):
    text_encoder, reference_encode = both
    assert text_encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_full_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(encoder, "MEMO_BYTES", 1000)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert both[0].encode(pa.array([text])).to_pylist() == [both[1](text)]


@pytest.mark.parametrize("count", [0, 1, 2, 513, 200_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 100_000])
def test_range_coder_round_trip(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    encoded = range_coder.encode(symbols, alphabet)
    assert np.array_equal(range_coder.decode(encoded, count, alphabet), symbols)


def test_compression_rate_for_each_context_order():
    def bits_per_symbol(symbols):
        return 8 * len(range_coder.encode(symbols, 256)) / len(symbols)

    rng = np.random.default_rng(0)
    assert 8 < bits_per_symbol(rng.integers(0, 256, 200_000)) < 8.3
    assert bits_per_symbol(rng.integers(0, 4, 200_000)) < 2.3
    assert bits_per_symbol(np.tile(rng.permutation(251), 800)) < 0.5
    # This cycle needs order-2 context: a symbol has about eight successors, a pair about one.
    assert bits_per_symbol(np.tile(rng.integers(0, 256, 2000), 100)) < 1


def test_corrupt_block_is_detected():
    block = pack_block(pa.array([7]), pa.array([[1, 2, 3] * 50], pa.list_(pa.int32())))
    assert unpack_block(block)[1].to_pylist() == [[1, 2, 3] * 50]
    # Deliberately corrupt each byte in turn by flipping one bit.
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            unpack_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )


def test_edge_case_documents_are_stored_in_order(spark, odd_docs, out_dir):
    write_token_files(odd_docs, out_dir, TOKENIZER_FILE, end_id=50256, block_bytes=500)
    expected = expected_documents([row[:2] for row in EDGE_CASE_DOCUMENTS], 50256)
    assert collect_sorted_rows(read_token_files(spark, out_dir)) == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, out_dir, TOKENIZER_FILE, end_id=0)


def test_special_token_round_trip_on_mount_table_path(spark, mounted):
    out_dir = f"{mounted}/new/tokens"
    docs = spark.createDataFrame(
        [(1, "a <|endoftext|> b"), (2, "a")], "doc_id long, text string"
    )
    write_token_files(docs, out_dir, TOKENIZER_FILE, end_id=0)
    assert collect_sorted_rows(read_token_files(spark, out_dir)) == [
        (1, 0, 5, [64, 220, 50256, 275, 0]),
        (2, 5, 2, [64, 0]),
    ]


def test_generated_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(stored_token_ids(spark, data_dir)) == sort_rows(
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_documents(docs, 0)
    )


def test_empty_input(spark, no_docs, out_dir):
    write_token_files(no_docs, out_dir, TOKENIZER_FILE, end_id=0)
    assert not read_token_files(spark, out_dir).collect()
