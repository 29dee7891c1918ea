import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import configured, frame, list_scratch_tables
from tillcast.llm import near_duplicates
from tillcast.llm.components import connected_components
from tillcast.llm.minhash import SimilaritySettings, sketch
from tillcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillcast.llm.queries import HIGH_SIMILARITY


def reference_shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(1, len(words) - size + 1))
        if words
    }


def reference_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity, slice_size", [(HIGH_SIMILARITY, 3), (SimilaritySettings(), 256)]
)
def test_duplicate_groups_match_all_pairs_comparison(spark, similarity, slice_size):
    rng = random.Random(0)
    variants = [
        apply_random_edits(prose(1, 150), rng.randint(1, 7), rng) for _ in range(90)
    ]
    chain = [prose(2, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    long_text = prose(3, 60_000)
    overlapping = [prose(4, 80) + " " + prose(seed, 40) for seed in range(10, 30)]
    texts = [
        *variants,
        *chain,
        *overlapping,
        long_text,
        apply_random_edits(long_text, 50, rng),
        "two words",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[prose(5, 30)] * 20,
        long_text[:200_000],
    ]
    rng.shuffle(texts)

    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= similarity.min_percent * (len(a) + len(b) - n_shared)
    ]
    roots = reference_roots(range(len(texts)), edges)

    docs = documents(spark, texts, "sketch", "digest", "component_id")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}):
        actual = collect_by_id(find_near_duplicates(docs, similarity, slice_size))
    assert {
        n: (row.n_shingles, row.component_id, row.kept) for n, row in actual.items()
    } == {n: (len(shingle_sets[n]), root, root == n) for n, root in roots.items()}


@pytest.fixture
def seats(monkeypatch):
    """Record how many rows each second pass over oversized buckets assigns to tiles."""
    counts = []

    def spy(*args, original=near_duplicates._seats_across_slices):
        counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(near_duplicates, "_seats_across_slices", spy)
    return counts


def all_pairs_roots(texts, similarity):
    """Compute ``reference_roots`` over all similar pairs, vectorized to handle thousands of texts."""
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    shared = [
        shingle
        for shingle, n in Counter(
            s for shingles in shingle_sets for s in shingles
        ).items()
        if n > 1
    ]
    incidence = np.array(
        [[shingle in shingles for shingle in shared] for shingles in shingle_sets],
        np.float32,
    )
    sizes = np.array([*map(len, shingle_sets)])
    roots = np.arange(len(shingle_sets))
    for start in range(0, len(shingle_sets), 1000):
        intersection = incidence[start : start + 1000] @ incidence.T
        union = sizes[start : start + 1000, None] + sizes - intersection
        for is_similar in 100 * intersection >= similarity.min_percent * union:
            if len(roots_to_merge := np.unique(roots[is_similar])) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return dict(enumerate(roots.tolist()))


def test_tile_assignments_scale_near_linearly_with_template_variants(spark, seats):
    rng, template = random.Random(3), prose(1, 300)
    texts = [apply_random_edits(template, 8, rng) for _ in range(8000)]
    for subset in (texts[:2000], texts):
        groups_df = find_near_duplicates(documents(spark, subset), HIGH_SIMILARITY)
        expected = all_pairs_roots(subset, HIGH_SIMILARITY)
        assert dict(groups_df["doc_id", "component_id"].collect()) == expected
    assert seats[1] < 15 * len(texts) and seats[1] < 8 * seats[0]


def test_repeated_bucket_splitting_preserves_components(spark, seats):
    rng, template = random.Random(4), prose(1, 200)
    texts = [apply_random_edits(template, rng.randint(3, 5), rng) for _ in range(1500)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:50]]
    groups_df = find_near_duplicates(documents(spark, texts), slice_size=2)
    expected = all_pairs_roots(texts, SimilaritySettings())
    assert dict(groups_df["doc_id", "component_id"].collect()) == expected
    assert seats[0] and 100 < len(set(expected.values())) < 1400


def test_near_copies_and_shared_passages_need_no_second_pass(spark, seats):
    copies = [f"{prose(1, 300)} {i}" for i in range(1500)]
    overlapping = [f"{prose(2, 80)} {prose(seed, 25)}" for seed in range(10, 1510)]
    groups_df = find_near_duplicates(
        documents(spark, copies + overlapping), HIGH_SIMILARITY, slice_size=64
    )
    assert {row.doc_id for row in groups_df.where("kept").collect()} == {
        0,
        *range(1500, 3000),
    }
    assert seats == [0]


def test_signatures_estimate_similarity_and_pruning_respects_miss_probability():
    rng = random.Random(1)
    similarity = SimilaritySettings(
        shingle_words=1, min_percent=85, n_bands=32, miss_probability=0.01
    )

    def sample_cumulative_matches(n_shared):
        texts = []
        for _ in range(2000):
            words = [str(rng.random()) for _ in range(40)]
            n_unique = (40 - n_shared) // 2
            texts += [" ".join(words[n_unique:]), " ".join(words[:-n_unique])]
        raw = b"".join(
            sketch(pa.array(texts), similarity).field("signature").to_pylist()
        )
        signatures = np.frombuffer(raw, np.uint8).reshape(2000, 2, -1)
        return (signatures[:, 0] == signatures[:, 1]).cumsum(axis=1)

    def is_pruned(matches, prefix_lengths):
        return np.any(
            [matches[:, n - 1] < similarity.least_matches[n] for n in prefix_lengths],
            axis=0,
        )

    at_threshold = sample_cumulative_matches(34)
    dissimilar = sample_cumulative_matches(16)
    rate = similarity.match_rate
    assert at_threshold[:, -1].mean() == pytest.approx(256 * rate, rel=0.005)
    assert at_threshold[:, -1].var() == pytest.approx(256 * rate * (1 - rate), rel=0.15)
    assert is_pruned(at_threshold, similarity.least_matches).mean() <= 0.01
    assert is_pruned(dissimilar, [32]).mean() > 0.95
    assert (
        max(
            HIGH_SIMILARITY.band_miss_probability,
            SimilaritySettings().band_miss_probability,
        )
        < 2e-4
    )


@pytest.mark.parametrize("links_at_once", [10, 1000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_at_once):
    rng = random.Random(2)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *[(999, n) for n in range(900, 999)], (500, 500)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(edges)
    edges_df = frame(spark, "a BIGINT, b BIGINT", edges)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual = connected_components(edges_df, len(edges), links_at_once).collect()
    roots = reference_roots({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (6, other_text),
        (7, other_text),
        (None, text),
    ]
    docs = documents(spark, [*rows, (8, None), (9, None)], "row", "kept")
    duplicate_df = documents(spark, [(5, text)], "row").withColumn(
        "kept", F.lit("other")
    )
    tables_before = list_scratch_tables(spark)
    deduplicated_df = drop_near_duplicates(duplicate_df.union(docs).union(duplicate_df))
    # Only the scratch table of ids to drop remains.
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, "mine", "mine")
        for row in [(5, text), (8, None), (9, None), (None, text)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
