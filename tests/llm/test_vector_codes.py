import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id
from tests.support import list_scratch_tables
from tillcast.llm.anchor_tree import AnchorTree, to_exact_integers
from tillcast.llm.queries import compressed_embeddings, vector_codes
from tillcast.llm.tables import read_table
from tillcast.llm.vector_codes import (
    Codebooks,
    Quantizer,
    compress_vectors,
    encode_vectors,
)

SMALL_QUANTIZER = Quantizer(
    n_parts=2, n_entries=5, n_rounds=3, scale=4, block_values=200, leaf_size=2
)
COORDINATE = st.integers(-3, 3) | st.sampled_from([2**40, 2**40 + 1, -(2**100), 2**139])
POINTS = st.lists(st.tuples(COORDINATE, COORDINATE), min_size=1, max_size=60)


def find_nearest_entry(point, entries):
    """Return the minimum squared distance and the index of the first entry at that distance."""
    distances = [sum((x - y) ** 2 for x, y in zip(point, entry)) for entry in entries]
    return min(distances), distances.index(min(distances))


def reference_codes(rows, quantizer):
    """Compute the codebooks and each row's (id, code, error) by brute force."""
    rows = sorted(rows, key=lambda row: (row[0] is None, *row))
    scaled = np.array(
        [[math.floor(quantizer.scale * x) for x in row[1]] for row in rows], object
    )
    codebooks, nearest = [], []
    for subvectors in np.split(scaled, quantizer.n_parts, axis=1):
        entries = subvectors[: quantizer.n_entries].tolist()
        for _ in range(quantizer.n_rounds):
            assignments = np.array(
                [find_nearest_entry(point, entries)[1] for point in subvectors]
            )
            for entry in set(assignments):
                cluster = subvectors[assignments == entry]
                entries[entry] = (cluster.sum(axis=0) // len(cluster)).tolist()
        codebooks.append(entries)
        nearest.append([find_nearest_entry(point, entries) for point in subvectors])
    encoded = [(row[0], *zip(*parts)) for row, *parts in zip(rows, *nearest)]
    return codebooks, [
        (vec_id, bytes(codes), sum(errors)) for vec_id, errors, codes in encoded
    ]


def make_embeddings(spark, rows, n_partitions=3):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    conflicting_columns = dict.fromkeys(
        ["vector", "kept", "trees", "code", "error"], F.lit("mine")
    )
    return df.repartition(n_partitions).withColumns(conflicting_columns)


@settings(deadline=None, max_examples=200)
@given(POINTS, POINTS, st.integers(1, 5))
def test_anchor_tree_matches_brute_force(points, entries, leaf_size):
    tree = AnchorTree.build(np.array(points, float), leaf_size)
    codebook = to_exact_integers(np.array(entries, float))
    expected = [find_nearest_entry(point, entries) for point in points]
    assignments, errors = tree.assign(codebook)
    assert list(zip(errors, assignments)) == expected
    for index, total in enumerate(tree.totals(codebook).tolist()):
        cluster = [
            point for point, (_, entry) in zip(points, expected) if entry == index
        ]
        assert total == [
            sum(x for x, _ in cluster),
            sum(y for _, y in cluster),
            len(cluster),
        ]


def test_clustered_and_duplicate_points_are_assigned_per_ball():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(16, size=9000)] + rng.integers(-50, 50, (9000, 8))
    points[:3000] = points[0]
    ownership = AnchorTree.build(points.astype(float), leaf_size=16).ownership(
        centroids
    )
    assert len(ownership.points) == 0 and len(ownership.balls) < 50


@pytest.mark.parametrize(
    "n_partitions, largest", [(1, 1.0), (5, 1.0), (3, 1e12), (3, 3e38)]
)
def test_codes_match_reference_with_ties_and_invalid_vectors(
    spark, n_partitions, largest
):
    rng = random.Random(2)
    valid_rows = [
        (n // 2, [rng.randrange(-9, 9) / 8 for _ in range(4)]) for n in range(200)
    ]
    valid_rows += (
        [(0, valid_rows[0][1])] * 2
        + [(300, [0.3] * 4)] * 100
        + [(None, [-largest, 0.0] * 2)]
    )
    valid_rows.append((400, [-largest / 2, 0.0, 0.0, largest]))
    invalid_vectors = [
        None,
        [],
        [0.5] * 6,
        *[[x, 0.0, 0.0, 0.0] for x in (None, math.nan, -math.inf)],
    ]
    df = make_embeddings(
        spark, valid_rows + [(-1, vector) for vector in invalid_vectors], n_partitions
    )
    codebooks, codes_df = compress_vectors(df, SMALL_QUANTIZER)
    expected_codebooks, expected = reference_codes(valid_rows, SMALL_QUANTIZER)
    assert codebooks.entries.tolist() == expected_codebooks
    assert Counter(map(tuple, codes_df.collect())) == Counter(
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, code, error in expected
    )


def test_small_input_becomes_codebook_and_encodes_new_vectors(spark):
    rows = [(2, [1.0, 1.0, 0.0, 0.0]), (1, [-0.1, 0.0, 2.0, 2.0])]
    codebooks, codes_df = compress_vectors(
        make_embeddings(spark, rows), SMALL_QUANTIZER, keep=["trees"]
    )
    assert sorted(codes_df.collect()) == [
        (1, "mine", b"\0\0", 0),
        (2, "mine", b"\1\1", 0),
    ]
    encoded_df = encode_vectors(
        make_embeddings(spark, [(3, [1.0, 0.75, 2.5, 2.0])]), codebooks
    )
    decoded_df = encoded_df.withColumn("vector", codebooks.decoded(F.col("code")))
    assert decoded_df.collect() == [(3, b"\1\0", 1 + 4, [1.125, 1.125, 2.125, 2.125])]


def test_accepts_empty_input_and_rejects_indivisible_vector_length(spark):
    codebooks, codes_df = compress_vectors(make_embeddings(spark, []), SMALL_QUANTIZER)
    assert codebooks.entries.size == 0 and codes_df.collect() == []
    with pytest.raises(ValueError, match="length 3"):
        compress_vectors(make_embeddings(spark, [(1, [0.0] * 3)]), SMALL_QUANTIZER)


def test_report_sums_errors_by_label_with_nulls_as_one_group(
    spark, sample_dir, tmp_path
):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    embeddings_df = embeddings_df.withColumn("label", F.nullif("label", F.lit(3)))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = collect_by_id(embeddings_df)
    codebooks, expected = reference_codes(
        [row[:2] for row in rows.values()], Quantizer()
    )
    totals = Counter()
    for vec_id, _, error in expected:
        totals[rows[vec_id].label] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    assert sorted(vector_codes(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, totals[rows[vec_id].label], digest)
        for vec_id, code, error in expected
    ]


@pytest.mark.parametrize("n_entries, largest", [(0, 1), (3, 9), (3, 2**100 + 1)])
def test_codebooks_save_and_load_round_trip(spark, tmp_path, n_entries, largest):
    values = np.array([largest, -7, 0, 1] * n_entries, object)
    entries = to_exact_integers(values.reshape(2, n_entries, 2))
    path = str(tmp_path / "books.json")
    Codebooks(SMALL_QUANTIZER, entries).save(spark, path)
    loaded = Codebooks.load(spark, path)
    assert loaded.quantizer == SMALL_QUANTIZER
    np.testing.assert_array_equal(loaded.entries, entries, strict=True)


def test_later_batch_is_encoded_with_saved_codebooks(spark, sample_dir, tmp_path):
    path = str(tmp_path / "books.json")
    initial = collect_by_id(compressed_embeddings(spark, sample_dir, path))
    batch_df = read_table(spark, sample_dir, "embeddings").where("vec_id >= 50")
    batch_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_by_id(compressed_embeddings(spark, str(tmp_path), path))
    assert actual and actual == {
        vec_id: row for vec_id, row in initial.items() if vec_id >= 50
    }


def test_scratch_trees_are_deleted_after_codes_are_materialized(spark):
    rows = [(n, [n / 4, -n / 2]) for n in range(9)]
    tables_before = list_scratch_tables(spark)
    _, codes_df = compress_vectors(make_embeddings(spark, rows), SMALL_QUANTIZER)
    (codes_path,) = list_scratch_tables(spark) - tables_before
    assert spark.read.parquet(str(codes_path)).columns == ["vec_id", "code", "error"]
    assert (
        sorted(map(tuple, codes_df.collect()))
        == reference_codes(rows, SMALL_QUANTIZER)[1]
    )
