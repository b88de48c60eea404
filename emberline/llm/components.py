"""Distributed connected components that never require a whole component to fit in one task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import Batches, coalesce_batches, map_batches
from emberline.operators.skew import skew_safe_join
from emberline.session import cached, materialize

# Number of edges a task contracts into star graphs at a time between shuffles.
EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``key`` to its ``root``, the smallest key reachable from it.

    ``edges_df`` has two long columns. Each iteration contracts edges within tasks, then uses a
    join to halve the paths that span tasks. The edge count never grows.
    """
    contracted_df = _contract_edges(edges_df)
    while not _is_star_forest(contracted_df):
        contracted_df = _contract_edges(_compress_paths(contracted_df))
    return contracted_df


def with_component_id(
    members_df: DataFrame, components_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest member id in the component.

    Members are joined to graph nodes on ``key``. A null key forms a singleton component.
    """
    keyed_df = members_df.filter("key IS NOT NULL")
    with_root_df = skew_safe_join(keyed_df, components_df, ["key"], "left", [id_column])
    with_root_df = materialize(
        with_root_df.withColumn("root", F.coalesce("root", "key")), "rooted"
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    singletons_df = members_df.filter("key IS NULL").withColumn(
        "component_id", F.col(id_column)
    )
    labelled_df = skew_safe_join(
        with_root_df, component_ids_df, ["root"], spread_by=[id_column]
    )
    return labelled_df.unionByName(singletons_df, allowMissingColumns=True)


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src`` with ``dst`` in place. ``labels`` holds each node's smallest reachable node."""
    while len(src):
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Return equivalent edges from each ``key`` to a smaller ``root``, with lineage truncated."""
    with cached(edges_df.toDF("a", "b")) as cached_df:
        # Contracting more edges per task reduces the number of remaining iterations.
        num_partitions = math.ceil(cached_df.count() / EDGE_BATCH_SIZE)
        coalesced_df = cached_df.coalesce(
            max(num_partitions, edges_df.sparkSession.sparkContext.defaultParallelism)
        )
        return materialize(
            map_batches(coalesced_df, _build_spanning_stars, "key long, root long"),
            "edges",
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every key has exactly one root and is not itself the root of another key."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "key")).alias("is_key", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_key").alias("is_key"), F.count("*").alias("links")
    )
    return not nodes_df.filter("is_key = 1 AND links > 1").count()


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Apply one pointer-jumping step, then connect each key and its roots to the smallest root.

    After contraction a key has at most one root per ``EDGE_BATCH_SIZE`` edges, which bounds the
    size of the collected set.
    """
    parents_df = edges_df.groupBy("key").agg(F.min("root")).toDF("root", "beyond")
    joined_df = skew_safe_join(
        edges_df, parents_df, ["root"], "left", spread_by=["key"]
    )
    roots_df = joined_df.groupBy("key").agg(
        F.collect_set(F.coalesce("beyond", "root")).alias("roots")
    )
    node = F.explode(F.array_append("roots", F.col("key")))
    return roots_df.select(
        node.alias("key"), F.array_min("roots").alias("root")
    ).filter("key != root")


def _build_spanning_stars(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, EDGE_BATCH_SIZE):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        keys, node_indices = np.unique(endpoints, return_inverse=True)
        labels = np.arange(len(keys))
        union_components(labels, *node_indices.reshape(2, -1))
        roots = keys[labels]
        yield pa.record_batch(
            {"key": keys[keys != roots], "root": roots[keys != roots]}
        )
