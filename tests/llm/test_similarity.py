import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from profitloom.llm.queries import near_duplicate_documents
from profitloom.llm.similarity import range_join
from profitloom.llm.similarity.classes import connected_components
from profitloom.llm.similarity.jaccard import JaccardJoin
from profitloom.llm.similarity.minhash import MinHashTest, compute_posteriors
from profitloom.llm.similarity.range_join import find_near_duplicate_vectors
from profitloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    words_of,
)


def brute_force_components(ids, is_linked):
    """Return (id, component id, link count) rows by comparing every pair."""
    link_counts = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            link_counts[i] += 1
            link_counts[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min((ids[m] for m in c if ids[m] is not None), default=None) for c in components
    ]
    return sort_rows(zip(ids, component_ids, link_counts))


def compute_jaccard_components(docs, shingle_words=5, threshold=0.8):
    word_lists = [words_of((text or "").lower()) for _, text, *_ in docs]
    shingles = [
        {
            tuple(w[i : i + shingle_words])
            for i in range(max(len(w) - shingle_words + 1, 1))
        }
        for w in word_lists
    ]

    def is_linked(i, j):
        overlap = len(shingles[i] & shingles[j])
        return overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold

    return brute_force_components([doc[0] for doc in docs], is_linked)


def apply_random_edits(text, num_edits, rng):
    words = words_of(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def near_copies():
    """Return (doc_id, text) rows covering several near-duplicate patterns.

    Includes a cluster with similarities above and below the threshold, a chain of successive
    edits, documents that share a passage, and many exact duplicates.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 200), rng.randrange(5), rng)
        for _ in range(90)
    ]
    texts.append(generate_text(2, 200))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [
        f"{generate_text(3, 100)} {generate_text(100 + n, 5 + n)}" for n in range(40)
    ]
    texts += [generate_text(4, 50)] * 90 + [
        generate_text(4, 50).upper(),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_rows=16),
        JaccardJoin(3, 0.6, block_bytes=40_000),
    ],
)
def test_jaccard_join_matches_brute_force(spark, near_copies, join):
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    expected = compute_jaccard_components(
        near_copies, join.shingle_words, join.threshold
    )
    assert collect_sorted_rows(join.classes(docs)) == expected
    assert collect_sorted_rows(join.deduplicate(docs), "doc_id") == sort_rows(
        {row[1:2] for row in expected}
    )


def test_dense_cluster_is_tiled_once_and_deduplicated_in_linear_time(
    spark, monkeypatch
):
    rng = random.Random(1)
    text = generate_text(1, 300)
    tile_row_counts = []
    original_links = JaccardJoin._links

    def links_spy(join, docs, nodes, tiles):
        tile_row_counts.append(tiles.count())
        return original_links(join, docs, nodes, tiles)

    monkeypatch.setattr(JaccardJoin, "_links", links_spy)
    rows = [(n, f"{text} e{rng.random()}") for n in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    join = JaccardJoin(block_rows=100)
    assert set(collect_sorted_rows(join.classes(docs), "class_id", "n_links")) == {
        (0, 1599)
    }
    assert tile_row_counts.pop() < 17 * len(rows)
    assert collect_sorted_rows(join.deduplicate(docs), "doc_id") == [(0,)]
    assert sum(tile_row_counts) < 2 * len(rows)


def test_generated_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, data_dir)
    ) == compute_jaccard_components(docs)


def test_edge_case_documents(odd_docs):
    assert collect_sorted_rows(
        JaccardJoin().classes(odd_docs)
    ) == compute_jaccard_components(EDGE_CASE_DOCUMENTS)
    deduplicated_df = JaccardJoin().deduplicate(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "source"
    ) == sort_rows(EDGE_CASE_DOCUMENTS[row] for row in (0, 2, 5, 6, 7, 9, 10, 12, 13))


def test_jaccard_join_handles_empty_input(no_docs):
    assert not JaccardJoin().classes(no_docs).collect()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert compute_posteriors(32, 0.8)[20] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


def test_prune_drops_unlikely_pairs_and_earlier_band_matches():
    minhash = MinHashTest(5, 0.8, 1e-6)
    signatures = np.tile(np.arange(4 * minhash.bands, dtype="<u2"), (4, 1))
    signatures[1, 0] = signatures[2, 0] = signatures[2, 8::2] = 999
    _, right = minhash.prune(
        signatures, np.ones(4, int), np.zeros(3, int), np.arange(1, 4)
    )
    assert right.tolist() == [1]


def test_connected_components_spanning_multiple_tasks(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, neighbor) for neighbor in range(1000, 1200)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long"), 100
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in range(1001, 1200)),
        ]
    )


def collect_vector_components(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result = find_near_duplicate_vectors(
        with_conflicting_columns(vectors), **options
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    return sort_rows((row.vec_id, row.component_id, row.n_links) for row in result)


@pytest.mark.parametrize(
    ("length", "threshold", "cell_rows"), [(3, 0.995, 8), (6, 0.9, 16), (64, 0.9, 4096)]
)
def test_range_join_matches_brute_force(spark, length, threshold, cell_rows):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(300, length))
    cluster = base_vectors[0] + rng.normal(size=(150, length)) * math.sqrt(
        1 - threshold
    )
    vectors = np.vstack(
        [base_vectors, cluster, base_vectors[:20], 3 * base_vectors[:20]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, vectors.tolist()))
    actual = collect_vector_components(
        spark, rows, threshold=threshold, cell_rows=cell_rows
    )
    assert actual == brute_force_components(ids, lambda i, j: adjacency[i, j])


def test_clustered_vectors_are_replicated_to_few_tiles(spark, monkeypatch):
    rng = np.random.default_rng(0)
    count = 100_000
    tile_dfs = []
    centroids = rng.normal(size=(1000, 64))
    original_tiles = range_join._tiles
    vectors = np.tile(centroids, (100, 1)) + 0.15 * rng.normal(size=(count, 64))
    embeddings = pa.ListArray.from_arrays(
        range(0, vectors.size + 1, 64), vectors.ravel()
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(count), "embedding": embeddings})
    )
    monkeypatch.setattr(
        range_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    components_df = find_near_duplicate_vectors(vectors_df)
    assert (
        components_df.filter("n_links = 99 AND component_id = vec_id % 1000").count()
        == count
    )
    assert tile_dfs[0].count() < 2.5 * count


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    # Vectors 4 and 5 have a cosine similarity of exactly 0.9.
    rows += [(3, [1.0, 1.0, 0.0]), (4, [1.0, 0.0, 0.0, 0.0]), (5, [9.0, 3.0, 3.0, 1.0])]
    assert collect_vector_components(spark, rows) == sort_rows(
        [
            (1, 1, 2),
            (2, 1, 2),
            (2, 1, 2),
            (None, None, 0),
            (3, 3, 0),
            (4, 4, 1),
            (5, 4, 1),
        ]
        + [(100 + n, 100 + n, 0) for n in range(len(invalid_vectors))]
    )


def test_range_join_handles_empty_input(spark):
    assert not collect_vector_components(spark, [])
