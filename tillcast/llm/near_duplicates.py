"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Documents whose signatures match on a band share an LSH bucket.
3. Buckets are split into tiles of bounded size. Within a tile, signatures are compared in batches
   and pairs unlikely to be similar are pruned. Text is shuffled only for documents in a remaining
   pair, to verify the match on the full shingle sets.
4. Hot buckets are first processed slice by slice, which connects a group of true duplicates in
   linear time. Buckets that still span several components, typically due to a template or common
   passage, are regrouped by the rest of their shared content (see ``crowds``) and repeat step 3.

Candidate pairs exist only inside tasks. Only documents and a smaller number of edges are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.crowds import split_clusters, find_unresolved_clusters
from tillcast.llm.minhash import (
    BAND_HASHES,
    SHINGLE_SET_TYPE,
    SKETCH_TYPE,
    SimilaritySettings,
    TileBatch,
    full_sets,
    sketch,
)
from tillcast.llm.tables import select_keyed_texts
from tillcast.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_key
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize, working_tables

# Shingles per slot of slice capacity. Long documents occupy several slots.
_SHINGLES_PER_SLOT = 2048
# One in N documents is replicated to its parent slice, so that all slices are connected.
_SLICE_OVERLAP_INTERVAL = 16
# Slice size multipliers. A hot bucket's initial slices are small because they only need to connect
# true duplicates. Slices of cluster groups are large because cheap bounds prune most pairs.
_THIN, _THICK = 1 / 4, 8

_TILE_COLUMNS = ("tile", "side", "label", "serial", "signature")


def _slot_count() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _find_candidates(
    texts: DataFrame,
    unique_docs: DataFrame,
    similarity: SimilaritySettings,
    slice_size: int,
) -> DataFrame:
    """Return documents that share an LSH bucket, with their text and the shared ``buckets``."""
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * BAND_HASHES + 1, BAND_HASHES)
        )
        for band in range(similarity.n_bands)
    ]
    members = unique_docs.select(
        "serial",
        _slot_count().alias("places"),
        F.posexplode(F.array(*band_keys)).alias("band", "bucket"),
    )
    membership_hash = F.bit_xor(F.xxhash64("serial")).alias("roster")
    n_small_slices = F.ceil(F.col("places") / max(2, _THIN * slice_size))
    n_slices = F.when(F.col("places") > slice_size, n_small_slices).otherwise(1)
    buckets = materialize(
        members.groupBy("bucket", "band")
        .agg(
            F.count("*").alias("size"), F.sum("places").alias("places"), membership_hash
        )
        .where(F.col("size") > 1)
        # Near duplicates collide in many bands, so deduplicate buckets with identical members.
        .groupBy("roster", "size", "places")
        .agg(F.min_by("bucket", "band").alias("bucket"))
        .select("bucket", n_slices.alias("n_slices"))
    )
    shared_buckets = (
        members.join(buckets, "bucket")
        .groupBy("serial")
        .agg(F.collect_list(F.struct("bucket", "band", "n_slices")).alias("buckets"))
    )
    candidates = materialize(
        unique_docs.join(shared_buckets, "serial").drop("digest", "copied")
    )
    join_keys = ["doc_id", "text_hash"]
    return materialize(texts.join(candidates, join_keys).dropDuplicates(join_keys))


def _assign_to_slices(candidates: DataFrame) -> DataFrame:
    """Assign each document to one slice per bucket, replicating a sample to the parent slice."""
    slice_id = F.pmod(F.xxhash64("serial", "bucket"), F.col("n_slices"))
    is_replicated = (slice_id > 0) & (
        F.pmod(F.hash("serial", "bucket"), F.lit(_SLICE_OVERLAP_INTERVAL)) == 0
    )
    slices = F.when(
        is_replicated, F.array(slice_id, F.shiftright(slice_id, 1))
    ).otherwise(F.array(slice_id))
    return (
        candidates.select(
            F.col("doc_id").alias("label"), "serial", "signature", F.inline("buckets")
        )
        .withColumn("slice", F.explode(slices))
        .withColumns({"tile": F.xxhash64("bucket", "slice"), "side": F.lit(0)})
        .select(*_TILE_COLUMNS, "band")
    )


def _seats_across_slices(members: DataFrame, slice_places: int) -> DataFrame:
    """Assign rows to tiles that compare a group's outliers (``is_stray``) with all its members.

    A group that fits in one slice becomes a single tile.
    """
    is_small = F.col("group_places") <= slice_places
    is_outlier = is_small | F.col("is_stray")
    n_outlier_slices = F.ceil(F.col("stray_places") / slice_places)
    n_core_slices = F.ceil(
        (F.col("group_places") - F.col("stray_places")) / slice_places
    )
    row_hash = F.xxhash64("serial", "group")
    slice_id = F.when(is_outlier, F.pmod(row_hash, n_outlier_slices)).otherwise(
        n_outlier_slices + F.pmod(row_hash, n_core_slices)
    )
    n_tiles = F.when(
        is_outlier & ~is_small, n_outlier_slices + n_core_slices
    ).otherwise(n_outlier_slices)
    other_slice = F.col("other")
    tile = F.xxhash64(
        "group", F.least(slice_id, other_slice), F.greatest(slice_id, other_slice)
    )
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"tile": tile, "side": F.signum(slice_id - other_slice).cast("int")}
        )
        .select(*_TILE_COLUMNS, "excess", "tolerance", "n_shingles", "parity")
    )


def _verify_candidate_pairs(
    tile_rows: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile", "label", "serial")

    def prune(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            yield batch.filter(
                TileBatch(batch, similarity).with_survivor()
            ).drop_columns("signature")

    def verify(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            edges = np.array(TileBatch(batch, similarity).links(), np.int64).reshape(
                -1, 2
            )
            yield pa.record_batch(
                {"one": edges[:, 0].copy(), "other": edges[:, 1].copy()}
            )

    filtered = map_batches(
        partition_by_tile(tile_rows), prune, tile_rows.drop("signature").schema.toDDL()
    )
    with_texts = filtered.join(
        candidates.select("serial", "signature", "text"), "serial"
    )
    return map_batches(
        partition_by_tile(with_texts), verify, "one BIGINT, other BIGINT"
    )


def _find_hot_bucket_edges(
    candidates: DataFrame,
    roots: DataFrame,
    similarity: SimilaritySettings,
    slice_places: int,
) -> DataFrame | None:
    """Return the edges missed by slicing hot buckets, or None if none could have been missed."""
    members = (
        candidates.where(F.array_max("buckets.n_slices") > 1)
        .join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .select(
            "serial", F.coalesce("root", "doc_id").alias("label"), F.inline("buckets")
        )
    )
    if (clusters := find_unresolved_clusters(members.where("n_slices > 1"))) is None:
        return None
    shingle_udf = make_text_udf(
        roots.sparkSession, partial(full_sets, similarity=similarity), SHINGLE_SET_TYPE
    )
    documents = materialize(
        candidates.join(clusters, "serial")
        .withColumns({"set": shingle_udf("text"), "places": _slot_count()})
        .select(*clusters.columns, "places", "n_shingles", "signature", "set.*")
    )
    split_result = split_clusters(documents, similarity, slice_places)
    sketches = documents.select("serial", "n_shingles", "signature", "parity")
    tile_rows = _seats_across_slices(
        split_result.members.join(sketches, "serial"), slice_places
    )
    return materialize(
        _verify_candidate_pairs(tile_rows, candidates, similarity).union(
            split_result.links
        )
    )


def _find_component_roots(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
    slice_size: int,
) -> DataFrame:
    """Map each document to the smallest id in its connected component, omitting the roots."""
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_docs = materialize(
        valid_sketches.groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
                "first"
            ),
            (F.count("*") > 1).alias("copied"),
        )
        .select(
            "digest",
            "copied",
            "first.*",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    canonical_ids = unique_docs.where("copied").select(
        "digest", F.col("doc_id").alias("original")
    )
    duplicates = lookup(
        valid_sketches, materialize(canonical_ids), ["digest"], ["doc_id"]
    )

    candidates = _find_candidates(texts, unique_docs, similarity, slice_size)
    edges = _verify_candidate_pairs(
        _assign_to_slices(candidates), candidates, similarity
    )
    n_docs = sketches.count()
    roots = connected_components(
        edges.union(duplicates.select("doc_id", "original")), n_docs
    )
    edges = _find_hot_bucket_edges(candidates, roots, similarity, _THICK * slice_size)
    if edges is not None and not edges.isEmpty():
        roots = connected_components(edges.union(roots), n_docs)
    return roots


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    slice_size: int = 256,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Every edge is verified on the full shingle sets of the untruncated texts. A pair at the
    similarity threshold may be missed, with the small probabilities given by ``similarity``.
    ``slice_size`` bounds the work per task and does not affect the result.

    Returns:
        One row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
        component's smallest ``doc_id``) and ``kept`` (whether the row has that id).

    Null and empty texts never match. Rows that share an id are treated as one document with the
    edges of all their texts. Rows with a null id never match, have no component and are kept.
    Other columns are dropped, regardless of name. Empty input returns an empty DataFrame.
    """
    texts = select_keyed_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(sketch, similarity=similarity), SKETCH_TYPE
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "text_hash", "sketch.*"
        )
    )
    with working_tables(docs.sparkSession) as persist:
        roots = persist(_find_component_roots(texts, sketches, similarity, slice_size))
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping one row per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by text sort order, then by the other
    columns serialized as JSON. All columns are preserved, regardless of name. Every row with a null
    id is kept, as is one row per id that has no words. Empty input returns an empty DataFrame.
    """
    with working_tables(docs.sparkSession) as persist:
        duplicate_ids = persist(
            find_near_duplicates(docs, **options).where("NOT kept").select("doc_id")
        )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = (
        rows.where(F.col("doc_id").isNotNull())
        .join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.struct("row.text", tiebreaker)).alias("row"))
    )
    return deduplicated.union(rows.where(F.col("doc_id").isNull())).select("row.*")
