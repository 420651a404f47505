from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from profitloom.llm.pieces.coding import decode_pieces, encode_pieces
from profitloom.llm.pieces.model import parse_model
from profitloom.llm.pieces.transducer import Transducer
from profitloom.llm.queries import sentencepiece_ids
from profitloom.llm.tables import PIECE_MODEL, read_table, tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows, collect_sorted_rows

MODEL_FILE = tokenizer_file(PIECE_MODEL)
MODEL_PROTO = Path(MODEL_FILE).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)

# Serialized protobuf fields that override the model's settings when appended to MODEL_PROTO.
SQUEEZED = b"\x1a\x02\x20\x01"
UNPREFIXED = b"\x1a\x02\x18\x00"
AS_UNIGRAM = b"\x12\x02\x18\x01"
NO_BYTE_FALLBACK_PROTO = b"\x12\x03\x98\x02\x00"
NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc_cf", escape_whitespaces=True)

FRAGMENTS = st.sampled_from(["  ", "the", "ing", *" ▁aE=\n\0\1é\u0301ﬁｶﾞ語𠀀"])
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join)


@pytest.fixture(
    scope="module",
    params=[b"", SQUEEZED, UNPREFIXED, NFKC.serialized_model_proto() + SQUEEZED],
    ids=["as given", "squeezed", "unprefixed", "with a character map"],
)
def both(request):
    model = MODEL_PROTO + request.param
    return Transducer(parse_model(model)), SentencePieceProcessor(model_proto=model)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
@example(["▁:", "▁▁ a"])
def test_encode_and_decode_match_sentencepiece(both, texts):
    transducer, reference = both
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(i) for i in ids.to_pylist()
    ]


def test_long_runs_with_tied_merges(both):
    transducer, reference = both
    texts = [
        f"a{char * length}b"
        for char in " =x"
        for length in [*range(70), 255, 256, 3000]
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_unigram_model_finds_most_likely_segmentation():
    model = MODEL_PROTO + AS_UNIGRAM
    words = ["internationalisation", "thethething", "éléphantesque", "a𠀀b"]
    encoded = Transducer(parse_model(model)).encode(pa.array(words)).to_pylist()
    for actual, expected in zip(
        encoded, SentencePieceProcessor(model_proto=model).encode(words)
    ):
        assert sum(map(REFERENCE_TOKENIZER.get_score, actual)) == sum(
            map(REFERENCE_TOKENIZER.get_score, expected)
        )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        parse_model(MODEL_PROTO + NO_BYTE_FALLBACK_PROTO)


def test_generated_documents_match_reference(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        sentencepiece_ids(spark, data_dir), "doc_id", "ids", "round_trip"
    ) == sort_rows(
        (doc_id, REFERENCE_TOKENIZER.encode(text), True) for doc_id, text in docs
    )


def test_edge_case_rows_round_trip(odd_docs):
    encoded_df = encode_pieces(odd_docs, MODEL_FILE)
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == sort_rows(
        (i, REFERENCE_TOKENIZER.encode(t)) for i, t in texts
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, MODEL_FILE)) == sort_rows(
        texts
    )


def test_decodes_id_sequences_the_encoder_never_produces(spark):
    id_lists = [
        None,
        [],
        [1, 272, None, 2],
        [0, 272],
        [3 + 0xE6, 3 + 0x97, 272],
        [3 + 0x20, 272],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<long>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, MODEL_FILE)) == [
        (n, REFERENCE_TOKENIZER.decode([i for i in ids or [] if i is not None]))
        for n, ids in enumerate(id_lists)
    ]


def test_empty_input(no_docs):
    assert not decode_pieces(encode_pieces(no_docs, MODEL_FILE), MODEL_FILE).collect()
