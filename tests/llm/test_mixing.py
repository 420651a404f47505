from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from profitloom.llm.mixing.mix import mix_sources
from profitloom.llm.mixing.schedule import Schedule, compute_capped_targets, permute
from profitloom.llm.queries import source_mix
from profitloom.llm.recipe import build_training_mix
from profitloom.llm.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    collect_sorted_rows,
    words_of,
)

# Every word is unique and prefixed with its document ID. One source holds half of the rows.
ROWS = [
    (n, " ".join(f"{n}:{w}" for w in range(n % 40)), "aabc"[n % 4]) for n in range(200)
]
WEIGHTS = {"a": 1, "b": 1, "c": 6}


def run_mix_sources(docs, **options):
    return mix_sources(
        docs, WEIGHTS, budget=1.2, block_words=16, shard_blocks=4, **options
    )


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)


def test_excess_over_cap_is_redistributed():
    assert compute_capped_targets([10, 30, 160], [5, 2, 1], 1.5, 2) == [20, 60, 220]
    assert compute_capped_targets([0, 100, 100, 10], [5, 2, 1, 0], 1, 2) == [
        0,
        140,
        70,
        0,
    ]
    assert compute_capped_targets([10, 10], [1, 1], 5, 2) == [20, 20]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_selects_a_permutation(size):
    first_permutation, second_permutation = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first_permutation) == sorted(second_permutation) == list(range(size))
    assert size < 64 or first_permutation != second_permutation


def test_source_counts_per_shard_are_multinomial():
    sizes = np.array([300_000, 100_000])
    schedule = Schedule(sizes, sizes, block_words=10, shard_blocks=100, seed=0)
    shards = [
        columns[2] for run in range(schedule.runs) for columns in schedule.draws(run)
    ]
    second_source_counts = [sources.sum() for sources in shards]
    assert {len(sources) for sources in shards} == {100} and sum(
        second_source_counts
    ) == 10_000
    assert np.var(second_source_counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_each_source_meets_its_exact_word_target(docs):
    sampled_counts, targets = Counter(), {}
    for row in run_mix_sources(docs).usage().collect():
        assert row.size == row.doc_id % 40 and row.taken <= 2 * row.size
        sampled_counts[ROWS[row.doc_id][2]] += row.taken
        targets[ROWS[row.doc_id][2]] = row.target
    assert sampled_counts == targets == {"a": 1290, "b": 1290, "c": 2100}


def test_blocks_and_passages_contain_sampled_words(docs):
    mix = run_mix_sources(docs)
    sampled_counts = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    blocks = mix.blocks(docs).collect()
    slots_by_shard = defaultdict(list)
    word_counts = Counter(
        word for block in blocks for word in " ".join(block.texts).split()
    )
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert (
        Counter(w for row in mix.passages(docs).collect() for w in row.text.split())
        == word_counts
    )
    assert max(word_counts.values()) == 2
    assert sum(len(" ".join(block.texts).split()) != 16 for block in blocks) <= 5
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    baseline = collect_sorted_rows(run_mix_sources(docs).usage())
    assert baseline == collect_sorted_rows(run_mix_sources(docs.repartition(3)).usage())
    assert baseline != collect_sorted_rows(run_mix_sources(docs, seed=1).usage())


def test_edge_case_rows(odd_docs):
    mix = build_training_mix(odd_docs)
    usage = mix.usage().collect()
    sizes = [(doc_id, len(words_of(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert sort_rows(row[:2] for row in usage) == sort_rows(sizes)
    assert all(row.taken == 2 * row.size for row in usage if row.source_size < 1000)
    passages_df = mix.passages(odd_docs)
    assert passages_df.columns == odd_docs.columns
    total_words = sum(len(words_of(row.text)) for row in passages_df.collect())
    assert (
        total_words
        == sum(row.taken for row in usage)
        == round(1.5 * sum(n for _, n in sizes))
    )


def test_empty_input(no_docs):
    mix = build_training_mix(no_docs)
    assert not mix.usage().collect() and not mix.blocks(no_docs).collect()


def test_source_mix_meets_targets_computed_by_bisection(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    sizes = Counter()
    sampled_counts = Counter()
    docs_by_id = {
        row.doc_id: row for row in read_table(spark, data_dir, "documents").collect()
    }
    for doc in docs_by_id.values():
        sizes[doc.source] += len(words_of(doc.text))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    low = 0
    high = 2 * sizes.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * sizes[source]) for source in sizes
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )
    for row in source_mix(spark, data_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (
            len(words_of(doc.text)),
            sizes[doc.source],
        )
        assert (
            row.target == pytest.approx(targets[doc.source])
            and row.taken <= 2 * row.size
        )
        sampled_counts[doc.source] += row.taken
    assert not docs_by_id and sampled_counts == pytest.approx(targets, abs=1)
