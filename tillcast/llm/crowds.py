"""Split clusters of similar documents into small groups without separating any similar pair.

Pages generated from one template all share LSH bands, but few are similar enough to be linked. Each
document is therefore represented by its *deviations*: the symmetric difference between its shingles
and the cluster's core (the shingles present in most of the cluster). Two shingle sets have the same
symmetric difference as their deviations. With D deviations, n shingles and a threshold of p percent,
a document's *excess* is (100 + p) D - (100 - p) n. Two documents meet the threshold if and only if
their excesses sum to at most 2 (100 + p) times the number of deviations they share.

Pairs that need no shared deviation are all connected through the document with the minimum excess.
Any other similar pair is compared in the group of its rarest shared deviation, and a document joins
a group only if it has enough deviations remaining (prefix filtering; Xiao et al., 2008). Groups that
are still large are split again on the next shared deviation, if that lowers the estimated cost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.minhash import SimilaritySettings
from tillcast.operators.reshape import union_by_name
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize


def find_unresolved_clusters(members: DataFrame) -> DataFrame | None:
    """Return ``serial``, ``label`` and ``crowd`` (cluster id) for documents in mixed-label buckets.

    Buckets that share a document are merged into one cluster to avoid comparing a pair once per
    band. Returns None if no ``bucket`` has more than one label.
    """
    is_mixed = (F.min("label") != F.max("label")).alias("mixed")
    mixed_buckets = materialize(members.groupBy("bucket").agg(is_mixed).where("mixed"))
    if not (n_buckets := mixed_buckets.count()):
        return None
    documents = materialize(
        lookup(members, mixed_buckets, ["bucket"], ["serial"])
        .where("mixed")
        .groupBy("serial", "label")
        .agg(F.min("bucket").alias("node"), F.collect_list("bucket").alias("buckets"))
    )
    edges = documents.select("node", F.explode("buckets")).distinct()
    clustered = lookup(
        documents, connected_components(edges, n_buckets), ["node"], ["serial"]
    )
    return clustered.select(
        "serial", "label", F.coalesce("root", "node").alias("crowd")
    )


def _compute_deviations(documents: DataFrame, min_percent: int) -> DataFrame:
    """Compute each document's ``excess`` and the ``deviations`` it shares with others, rarest first."""
    cluster_sizes = materialize(
        documents.groupBy("crowd").agg(F.count("*").alias("size"))
    )
    shingles = documents.select("crowd", F.explode("shingles").alias("shingle"))
    shared_shingles = shingles.groupBy("crowd", "shingle").count().where("count > 1")
    n_with = F.col("count")
    n_without = F.col("size") - F.col("count")
    shingle_stats = materialize(
        lookup(shared_shingles, cluster_sizes, ["crowd"], ["shingle"]).select(
            "crowd",
            "shingle",
            (n_with > n_without).alias("in_core"),
            F.least(n_with, n_without).alias("n_deviating"),
        )
    )
    cores = (
        shingle_stats.where("in_core")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("core"))
    )
    core = F.coalesce("core", F.array())
    symmetric_diff = F.concat(
        F.array_except("shingles", core), F.array_except(core, "shingles")
    )
    n_deviations, n_shingles = (
        F.size(name).cast("long") for name in ("differing", "shingles")
    )
    doc_columns = ["serial", "crowd", "label", "places", "excess"]
    exploded = (
        lookup(documents, materialize(cores), ["crowd"], ["serial"])
        .withColumn("differing", symmetric_diff)
        .withColumn(
            "excess",
            (100 + min_percent) * n_deviations - (100 - min_percent) * n_shingles,
        )
        .select(*doc_columns, F.explode_outer("differing").alias("shingle"))
    )
    rarity_key = F.when(F.col("n_deviating") > 1, F.struct("n_deviating", "shingle"))
    return materialize(
        lookup(exploded, shingle_stats, ["crowd", "shingle"], ["serial"])
        .groupBy(*doc_columns)
        .agg(F.sort_array(F.collect_list(rarity_key))["shingle"].alias("deviations"))
    )


def _is_probe_candidate() -> Column:
    """Check whether a member can be the lower-excess side of a similar pair.

    Two members that both fail this check need not be compared.
    """
    return F.col("tolerance") >= F.col("excess")


def _compute_group_stats(members: DataFrame, tile_size: int) -> DataFrame:
    """Compute the size, ``hub`` and comparison cost (``work``) of each group that may add a link.

    Members with the ``main`` label need not be compared with each other. If ``main`` is null, the
    same holds for members that are not probe candidates. The remaining members are the probes, and
    ``stray_places`` is their total size.
    """
    total_size = F.sum("places")
    non_main_size = total_size - F.max("places")
    candidate_size = F.sum("leading")
    probe_size = F.col("stray_places")
    # Shuffling a member to a tile costs about as much as checking 1 in 64 of its pairs there.
    replicated_size = F.col("places") * F.ceil(probe_size / tile_size)
    return materialize(
        members.groupBy("parent", "group", "label")
        .agg(
            total_size.alias("places"),
            F.sum(F.when(_is_probe_candidate(), F.col("places")).otherwise(0)).alias(
                "leading"
            ),
            F.min("excess").alias("excess"),
        )
        .groupBy("parent", "group")
        .agg(
            total_size.alias("places"),
            F.least(non_main_size, candidate_size).alias("stray_places"),
            F.when(
                non_main_size < candidate_size, F.max(F.struct("places", "label")).label
            ).alias("main"),
            F.min(F.struct("excess", "label")).alias("hub"),
        )
        .where(probe_size > 0)
        .withColumn(
            "work",
            probe_size * (F.col("places") - probe_size / 2)
            + replicated_size * (tile_size / 64),
        )
    )


@dataclass(frozen=True)
class ClusterSplit:
    """The ``members`` of the final groups, and the ``links`` established from excess values alone.

    Each member row carries its group's sizes in ``group_places`` and ``stray_places``. ``is_stray``
    flags the probes, which must be compared with every member; other members are compared only with
    probes. ``tolerance`` is the maximum ``excess`` that a match in this group can have.
    """

    members: DataFrame
    links: DataFrame


def split_clusters(
    documents: DataFrame, similarity: SimilaritySettings, tile_size: int
) -> ClusterSplit:
    """Split clusters into smaller comparison groups by prefix filtering.

    Expects materialized documents with ``serial``, ``crowd``, ``label``, ``places`` and ``shingles``.
    """
    deviations = _compute_deviations(documents, similarity.min_percent)
    deviation_weight = 100 + similarity.min_percent
    excess, n_left = F.col("excess"), F.col("n_left")

    def with_tolerance(df: DataFrame, **columns: Column) -> DataFrame:
        aliased = [column.alias(name) for name, column in columns.items()]
        members = df.select("serial", "label", "places", *aliased)
        return members.withColumn(
            "tolerance", 2 * deviation_weight * n_left.cast("long") - excess
        )

    def split_by_next_deviation(members: DataFrame) -> DataFrame:
        min_overlap = F.ceil((excess + F.col("hub.excess")) / (2 * deviation_weight))
        prefix_length = F.greatest(
            n_left - F.greatest(min_overlap, F.lit(1)) + 1, F.lit(0)
        ).cast("int")
        prefix = F.slice("deviations", F.size("deviations") - n_left + 1, prefix_length)
        with_deviations = members.join(
            deviations.select("serial", "deviations"), "serial"
        )
        return with_tolerance(
            with_deviations.select("*", F.posexplode(prefix).alias("nth", "shingle")),
            parent=F.col("group"),
            group=F.xxhash64("group", "shingle"),
            excess=excess - deviation_weight,
            n_left=n_left - F.col("nth") - 1,
        )

    def join_group_stats(groups: DataFrame, members: DataFrame) -> DataFrame:
        stats = groups.drop("parent").withColumnRenamed("places", "group_places")
        return lookup(members, stats, ["group"], ["serial"]).where(
            F.col("hub").isNotNull()
        )

    cluster_id = F.col("crowd")
    n_deviations = F.size("deviations")
    members = with_tolerance(
        deviations,
        parent=cluster_id,
        group=cluster_id,
        excess=excess,
        n_left=n_deviations,
    )
    groups = large_groups = _compute_group_stats(members, tile_size)
    final_members = []
    split_members = [join_group_stats(groups, members).limit(0)]
    while not large_groups.isEmpty():
        child_members = split_by_next_deviation(join_group_stats(large_groups, members))
        child_groups = _compute_group_stats(child_members, tile_size)
        split_costs = child_groups.groupBy(F.col("parent").alias("group")).agg(
            F.sum("work").alias("after")
        )
        reduces_cost = F.zeroifnull("after") < F.col("work")
        groups_to_split = materialize(
            large_groups.join(split_costs, "group", "left")
            .where(reduces_cost)
            .drop("after")
        )
        final_members.append(
            join_group_stats(
                groups.join(groups_to_split, "group", "left_anti"), members
            )
        )
        split_members.append(join_group_stats(groups_to_split, members))
        members = materialize(split_by_next_deviation(split_members[-1]))
        groups = child_groups.join(
            groups_to_split.select(F.col("group").alias("parent")),
            "parent",
            "left_semi",
        )
        large_groups = groups.where(F.col("places") > tile_size)
    final_members.append(join_group_stats(groups, members))

    is_probe = F.coalesce(F.col("label") != F.col("main"), _is_probe_candidate())
    hub_matches = union_by_name(split_members).where(
        "excess + hub.excess <= 0 AND label != hub.label"
    )
    return ClusterSplit(
        union_by_name(final_members)
        .where("tolerance >= hub.excess")
        .withColumn("is_stray", is_probe),
        hub_matches.select(
            F.col("label").alias("one"), F.col("hub.label").alias("other")
        ),
    )
