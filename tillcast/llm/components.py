"""Connected components via partition-local contraction followed by iterative joins."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tasks import Batches, map_batches
from tillcast.sources import folders


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``target``; drop self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    return edges.where(src != dst).select(*endpoints).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, if below the node, and whether it is the only one."""
    directions = ("node", "target"), ("target", "node")
    pairs = [
        F.struct(F.col(u).alias("node"), F.col(v).alias("other")) for u, v in directions
    ]
    return (
        edges.select(F.inline(F.array(*pairs)))
        .groupBy("node")
        .agg(
            F.min("other").alias("parent"),
            (F.min("other") == F.max("other")).alias("settled"),
        )
        .where(F.col("parent") < F.col("node"))
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, linking every other node directly to the smallest."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "target": nodes[root]}).filter(
        nodes != nodes[root]
    )


def _contract_locally(
    edges: DataFrame, n_partitions: int, edges_per_batch: int
) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(
                np.array([column.to_numpy() for column in batch.columns], np.int64)
            )
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_batch:
                yield _contract_to_stars(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    partitioned_edges = (
        edges.toDF("one", "other").where("one != other").repartition(n_partitions)
    )
    return map_batches(
        partitioned_edges, contract_partition, "node BIGINT, target BIGINT"
    )


def connected_components(
    pairs: DataFrame, estimated_edges: int, edges_per_batch: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list and is evaluated once. ``estimated_edges`` approximates its
    row count and only determines the number of partitions.

    Each partition is first contracted locally, ``edges_per_batch`` edges at a time. Then, in each
    iteration, a node takes its smallest neighbour as its parent, its parent edge is redirected to
    its grandparent, and its other edges move to their endpoints' parents (after Liu and Tarjan,
    2019), until no node with a parent has another edge. Path halving keeps the iteration count low,
    and no step collects a node's neighbours, so components may be of any size. Each iteration
    deletes the previous one's intermediate tables.
    """
    n_partitions = max(1, math.ceil(estimated_edges / edges_per_batch))
    spark = pairs.sparkSession
    edges = _contract_locally(pairs, n_partitions, edges_per_batch)
    prev_dir = None
    while True:
        work_dir = folders.new_working_folder(spark)
        edges = folders.materialize(edges, folders.join(work_dir, "edges"))
        parents = folders.materialize(
            _find_parents(edges), folders.join(work_dir, "parents")
        )
        if prev_dir:
            folders.remove(spark, prev_dir)
        if parents.where("NOT settled").isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        target_parents = parents.select(
            F.col("node").alias("target"), F.col("parent").alias("beyond")
        )
        is_parent_edge = F.col("target") == F.col("parent")
        edges = _orient_edges(
            edges.join(parents, "node").join(target_parents, "target", "left"),
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("beyond", "target"),
        )
        prev_dir = work_dir
