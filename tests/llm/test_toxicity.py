import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profitloom.llm.queries import toxicity_scores
from profitloom.llm.recipe import train_toxicity_scorer
from profitloom.llm.tables import read_table
from profitloom.llm.toxicity import parcels
from profitloom.llm.toxicity.counting import (
    FOLDS,
    aggregate_class_counts,
    count_bigrams,
)
from profitloom.llm.toxicity.kneser_ney import (
    FOLLOWERS,
    LEADERS,
    STEM,
    STEMS,
    USES,
    VOCABULARY,
    split_words,
)
from profitloom.llm.toxicity.models import Models, might_contain, build_bloom_filter
from profitloom.llm.toxicity.scoring import fit_toxicity
from profitloom.llm.toxicity.word_codes import WordCodes
from profitloom.sinks.scratch import SHUFFLE_CLEANUP, application_scratch_dir
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TEXTS_SCHEMA = "text string, fold int, toxic int"
# Synthetic insults. The last one is a bigram of two individually non-toxic words.
INSULTS = ["grubnik", "Snorfle!", "blatherwump", "wet sock"]


def generate_comment(seed, toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 80, vocabulary=400).split()
    for phrase in ["wet day", "one sock", *rng.choices(INSULTS, k=3 * toxic)]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def remarks(spark):
    rows = [(n, generate_comment(n, n % 7 == 0), int(n % 7 == 0)) for n in range(1500)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def scorer(remarks):
    return train_toxicity_scorer(remarks, remarks)


def extract_token_contexts(text):
    """Return a (context, word, stem) tuple for each token position in the text."""
    grams, stems, _ = split_words(pa.array([text]))
    return [
        (*divmod(gram, VOCABULARY), stem)
        for gram, stem in zip(grams.tolist(), stems.tolist())
    ]


def test_bigram_counts_match_single_pass_reference(spark):
    rows = [(generate_text(n, 50, vocabulary=40), n % 4, n % 3 % 2) for n in range(100)]
    counts = count_bigrams(spark.createDataFrame(rows, TEXTS_SCHEMA))
    for held_out_fold in (None, 2):
        expected = defaultdict(lambda: [0, 0])
        for label in (0, 1):
            tokens = [
                s
                for t, fold, k in rows
                if fold != held_out_fold and k == label
                for s in extract_token_contexts(t)
            ]
            bigram_counts = Counter(token[:2] for token in tokens)
            grams = Counter(
                {bigram: count for bigram, count in bigram_counts.items() if count > 1}
            )
            grams.update(
                key for v, _, stem in tokens for key in ((USES, v), (STEM, stem))
            )
            grams.update(
                key for v, w in bigram_counts for key in ((FOLLOWERS, v), (LEADERS, w))
            )
            for gram, count in grams.items():
                expected[gram][label] = count
        assert expected == {
            divmod(gram, VOCABULARY): [
                n if n > 1 or gram >= VOCABULARY**2 else 0 for n in class_counts
            ]
            for gram, *class_counts in aggregate_class_counts(
                counts, held_out_fold
            ).collect()
        }


def test_query_ratios_match_per_token_reference_formula(spark, tmp_path):
    texts = [generate_text(n, 60, 100 + 50 * (n % 2)) for n in range(40)]
    table = pa.table({"doc_id": range(40), "text": texts, "toxic": [0, 1] * 20})
    for name in ("documents", "labels"):
        pq.write_table(table, tmp_path / f"{name}.parquet")
    train_ids = [n for n in range(40) if zlib.crc32(b"%d" % n) % 5]
    class_tokens = [
        [
            token
            for n in train_ids
            if n % 2 == label
            for token in extract_token_contexts(texts[n])
        ]
        for label in (0, 1)
    ]
    bigram_counts = [Counter(token[:2] for token in tokens) for tokens in class_tokens]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    stem_counts = [Counter(token[2] for token in tokens) for tokens in class_tokens]

    def compute_probability_terms(counters, vocab_size, label, item):
        types = sum(map(len, counters))
        class_counts = counters[label]
        weight = (types + 1) / (sum(counter.total() for counter in counters) + 2)
        shared = (sum(item in counter for counter in counters) + 0.01) / (
            types + 0.01 * vocab_size
        )
        return (1 - weight) * max(class_counts[item] - 1, 0) / (
            class_counts.total() - len(class_counts)
        ), weight * shared

    def compute_log_ratio(context, word, stem):
        stem_probs = [
            sum(compute_probability_terms(stem_counts, STEMS, label, stem))
            for label in (0, 1)
        ]
        stem_ratios = stem_probs / np.average(
            stem_probs, weights=[len(tokens) + 1 for tokens in class_tokens]
        )
        next_word_counts = [
            Counter({w: n for (v, w), n in counts.items() if v == context})
            for counts in bigram_counts
        ]
        lower_order_probs = [
            np.dot(
                compute_probability_terms(continuation_counts, VOCABULARY, k, word),
                [1, stem_ratios[k]],
            )
            for k in (0, 1)
        ]
        context_counts, types, count = np.maximum(
            [(c.total(), len(c), c[word]) for c in next_word_counts], 1
        ).T
        shared = 4 * context_counts / sum(context_counts)
        backoff = (types + shared) * lower_order_probs
        ordinary, toxic = (count - 1 + backoff + 4 * backoff / sum(backoff)) / (
            context_counts + shared
        )
        return math.log(0.998 + 0.002 * toxic / ordinary)

    expected = {
        n: np.mean(
            [compute_log_ratio(*token) for token in extract_token_contexts(text)]
        )
        for n, text in enumerate(texts)
    }
    actual = dict(
        collect_sorted_rows(toxicity_scores(spark, str(tmp_path)), "doc_id", "ratio")
    )
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-8)


def test_word_order_affects_scores_even_for_rare_phrases(spark):
    phrase_counts = {"wet sock": 2, "old boot": 5, "cold soup": 31, "flat tyre": 32}
    rows = [(generate_text(n, 300, 200), 0, n % 2) for n in range(20)]
    for phrase, count in phrase_counts.items():
        first, second = phrase.split()
        rows += [(f"w{n} {phrase} w{n}", 0, 1) for n in range(count)]
        rows += [(f"w{n} {first} w{n} {second} w{n}", 0, n % 2) for n in range(80)]
    models = Models(
        aggregate_class_counts(
            count_bigrams(spark.createDataFrame(rows, TEXTS_SCHEMA))
        ),
        0.002,
        10**6,
    )
    forward_ratios, reversed_ratios = (
        models.pair.value.log_ratios(
            pa.array(" ".join(p.split()[::step]) for p in phrase_counts)
        )
        for step in (1, -1)
    )
    assert (forward_ratios > reversed_ratios).all() and forward_ratios[
        0
    ] < forward_ratios[1] < forward_ratios[2]
    assert forward_ratios[2] == pytest.approx(forward_ratios[3], rel=0.1)


def test_classifies_held_out_comments_correctly(remarks, scorer):
    assert collect_sorted_rows(
        scorer.scores(remarks), "doc_id", "predicted"
    ) == collect_sorted_rows(remarks, "doc_id", "toxic")


def test_filter_considers_word_order_and_end_of_text(spark, scorer):
    endings = ["one sock w1 wet day w2 " * 20, "wet sock, " * 20, "“GRUBNIK” " * 20]
    rows = [
        (n, f"{generate_text(0, 700, 400)} {ending}")
        for n, ending in enumerate(endings)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert collect_sorted_rows(scorer.without_toxic(docs), "doc_id") == [(0,)]


def test_held_out_labels_do_not_leak_into_training(remarks, scorer):
    flipped_labels = remarks.selectExpr(
        "doc_id", "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    retrained_scorer = train_toxicity_scorer(remarks.repartition(3), flipped_labels)
    assert collect_sorted_rows(retrained_scorer.scores(remarks)) == collect_sorted_rows(
        scorer.scores(remarks)
    )


def test_larger_corpus_yields_more_bigrams(spark):
    def collect_bigrams(num_texts):
        rows = [
            (generate_text(n, 200, vocabulary=20 + n // 50), 0, 0)
            for n in range(num_texts)
        ]
        counts = aggregate_class_counts(
            count_bigrams(spark.createDataFrame(rows, TEXTS_SCHEMA))
        )
        return set(collect_sorted_rows(counts.where(f"gram < {VOCABULARY**2}"), "gram"))

    assert set() < collect_bigrams(100) < collect_bigrams(600)


def test_joining_bigrams_over_broadcast_limit_preserves_scores(spark):
    rows = [
        (
            n,
            generate_text(n, 150, 25) + " w1 w2" * 9 + " w3 w4" * (n % 5 == 0),
            int(n % 5 == 0),
        )
        for n in range(200)
    ]
    rows += rows[:9] + [(doc_id, text, None) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = with_conflicting_columns(labels)
    broadcast_scorer = fit_toxicity(docs, labels)
    join_scorer = fit_toxicity(docs, labels, broadcast_bigrams=50)
    assert broadcast_scorer.models.stored is None
    broadcast_sizes = [
        len(scorer.models.pair.value.bigrams[0])
        for scorer in (broadcast_scorer, join_scorer)
    ]
    assert (
        0
        < broadcast_sizes[1]
        <= 50
        < broadcast_sizes[0]
        == broadcast_sizes[1] + join_scorer.models.stored.count()
    )

    def collect_scores(scorer):
        return (
            scorer.scores(docs)
            .fillna(-1)
            .orderBy("doc_id", "ratio")
            .toPandas()
            .to_numpy()
        )

    assert collect_scores(join_scorer) == pytest.approx(
        collect_scores(broadcast_scorer), rel=1e-9, abs=1e-15
    )
    assert collect_sorted_rows(
        join_scorer.without_toxic(docs, 0.2)
    ) == collect_sorted_rows(broadcast_scorer.without_toxic(docs, 0.2))


def test_skewed_bigram_counts_still_fill_broadcast(spark):
    counts = spark.range(1, 1001).selectExpr(
        "id AS gram", "100000000 DIV (id * id) AS ordinary", "0L AS toxic"
    )
    models = Models(counts, 0.5, 200)
    broadcast_grams = models.pair.value.bigrams[0].tolist()
    stored_grams = sorted(models.stored.toPandas().gram)
    assert 190 <= len(broadcast_grams) <= 200
    assert broadcast_grams + stored_grams == list(range(1, 1001))
    assert Models(counts, 0.5, 1000).stored is None


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_million_bigram_models_build_within_memory_limit(spark):
    counts = spark.range(1 << 20).selectExpr(
        "id AS gram", "id % 900 AS ordinary", "2L AS toxic"
    )
    assert measure_peak_memory(lambda: Models(counts, 0.5, 1 << 20)) < 60 << 20


def test_batch_tokenization_matches_per_text_results_within_memory_limit():
    distinct_texts = [generate_text(n, 50 * n) for n in range(20)]
    texts = pa.array(distinct_texts * 100)
    batched = split_words(texts)
    per_text = [split_words(pa.array([text])) for text in distinct_texts] * 100
    assert np.array_equal(
        batched.grams, np.concatenate([tokens.grams for tokens in per_text])
    )
    assert np.array_equal(
        batched.stems, np.concatenate([tokens.stems for tokens in per_text])
    )
    assert np.diff(batched.offsets).tolist() == [
        len(tokens.grams) for tokens in per_text
    ]
    assert measure_peak_memory(lambda: split_words(texts)) < 3 * (
        batched.grams.nbytes + batched.stems.nbytes
    )


def test_training_scans_texts_twice_plus_once_per_fold(spark, remarks):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = remarks.mapInArrow(count_rows, remarks.schema)
    assert fit_toxicity(docs, remarks, broadcast_bigrams=50).models.stored is not None
    assert rows_read.value == (2 + FOLDS) * remarks.count()


def list_temp_files(spark):
    """Return the paths of the session's shuffle files and scratch Parquet files."""
    directories = [
        str(d)
        for d in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]
    directories.append(urlparse(application_scratch_dir(spark)).path)
    paths = (
        Path(root, name)
        for d in directories
        for root, _, names in os.walk(d)
        for name in names
    )
    return {path for path in paths if path.suffix in (".data", ".parquet")}


def test_training_and_scoring_remove_shuffle_files_and_keep_only_counts_and_ratios(
    spark, remarks
):
    existing_files = list_temp_files(spark)
    cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP)
    scores = fit_toxicity(remarks, remarks, broadcast_bigrams=50).scores(remarks)

    def list_new_files(suffix):
        return {
            path
            for path in list_temp_files(spark) - existing_files
            if path.suffix == suffix
        }

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_new_files(".data") and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_new_files(".data")
    assert len({path.parent for path in list_new_files(".parquet")}) == 2
    assert spark.conf.get(SHUFFLE_CLEANUP) == cleanup_setting
    assert collect_sorted_rows(scores, "doc_id", "predicted") == collect_sorted_rows(
        remarks, "doc_id", "toxic"
    )


def test_word_encoding_batching_sharding_and_label_join_preserve_scores(
    spark, monkeypatch
):
    rows = [
        (n, generate_comment(n % 150, n % 5 == 0), int(n % 5 == 0)) for n in range(200)
    ]
    rows += rows[:9] + [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")

    def collect_scores(scorer):
        return (
            scorer.scores(docs)
            .fillna(-1)
            .orderBy("doc_id", "ratio")
            .toPandas()
            .to_numpy()
        )

    expected = collect_scores(fit_toxicity(docs, docs))
    # NOTE: The first two patch targets must match the renamed constants
    # RANKING_BYTES and BROADCAST_ROWS.
    for limit, value in {
        "word_codes.RANKING_BYTES": 20_000,
        "scoring.BROADCAST_ROWS": 10,
        "models.BIGRAMS_PER_SHARD": 1000,
        "models.LANE_BYTES": 2000,
        "models.WAVE_BYTES": 30_000,
    }.items():
        monkeypatch.setattr(f"profitloom.llm.toxicity.{limit}", value)
    actual = collect_scores(fit_toxicity(docs, docs, broadcast_bigrams=50))
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-15)


def test_frequent_words_get_small_codes_and_ids_round_trip():
    frequent_ids = np.array([VOCABULARY - 1, 0, 70_000, 2, 70_000])
    codes = WordCodes(frequent_ids * STEMS + [5, 6, 7, 8, 9])
    swap = codes.swapper()
    grams = np.arange(STEM + 1) * (VOCABULARY - 1)
    assert swap(frequent_ids).tolist() == [
        3 * VOCABULARY + code for code in (1, 3, 4, 5, 4)
    ]
    assert codes.usual_stems(np.array([1, 3, 4, 5, 0, 99])).tolist() == [
        5,
        6,
        7,
        8,
        0,
        0,
    ]
    assert np.array_equal(swap(swap(grams)), grams)


@pytest.mark.parametrize("count", [1, 2, 5000])
def test_packing_round_trips_int64_values(count):
    rng = np.random.default_rng(count)
    numbers = rng.integers(-(2**63), 2**63, (4, count)) >> rng.integers(
        64, size=(4, count)
    )
    numbers[0] = rng.choice([0, -1, 2**63 - 1, -(2**63)], count)
    for entries in (numbers, np.sort(numbers), 0 * numbers):
        assert np.array_equal(parcels.unpack(parcels.pack(entries), 4), entries)


@pytest.mark.parametrize("shards", [1, 7, 3000])
def test_sharded_entries_round_trip_with_one_shard_per_key_pair(shards):
    entries = np.random.default_rng(0).integers([[5], [4000], [9]], size=(3, 5000))
    types = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()
    columns = list(map(pa.array, parcels.pack_by_shard(entries, shards), types))
    batch = pa.record_batch(columns, ["shard", "sender", "plain", "packed"])
    unpacked = [
        shard_entries.T.tolist()
        for _, shard_entries in parcels.opened(batch, 3, shards)
    ]
    assert sorted(
        entry for shard_entries in unpacked for entry in shard_entries
    ) == sorted(entries.T.tolist())
    key_pairs = [
        {tuple(entry[:2]) for entry in shard_entries} for shard_entries in unpacked
    ]
    assert sum(map(len, key_pairs)) == len(set().union(*key_pairs))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored, absent = np.random.default_rng(0).integers(VOCABULARY**2, size=(2, 5000))
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"gram": stored})), len(stored)
    )
    assert might_contain(bloom_filter, stored).all()
    assert might_contain(bloom_filter, absent).mean() < 0.02


def test_held_out_accuracy_on_generated_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scores = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scores = scores.toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    rejection_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.02


def test_scores_edge_case_documents(spark, odd_docs, scorer):
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (3, 0), (4, None), (None, 1), (8, 0)], LABELS_SCHEMA
    )
    for current_scorer in (scorer, fit_toxicity(odd_docs, labels)):
        scores = current_scorer.scores(odd_docs).collect()
        assert len(scores) == len(EDGE_CASE_DOCUMENTS)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
            for row in scores
        )
        assert {
            (row.ratio, row.predicted) for row in scores if row.doc_id in (3, 4, 5)
        } == {(0, 0)}
    assert collect_sorted_rows(scorer.without_toxic(odd_docs)) == collect_sorted_rows(
        odd_docs
    )


def test_without_labels_nothing_is_rejected(spark, remarks, no_docs):
    scorer = fit_toxicity(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert scorer.without_toxic(remarks).count() == remarks.count()
    assert not scorer.scores(no_docs).collect()
