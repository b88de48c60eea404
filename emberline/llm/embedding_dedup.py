"""Cluster near-duplicate embeddings using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards, so a large cluster is spread across all of them.
Each shard's index is built once, validated against brute-force search and materialised. One task
per shard pair then queries each index with the other shard's vectors, verifies the candidates, and
emits only a neighbour count and one spanning edge per vector, never the full set of pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import flatten_lists, to_list_array, sizes_to_offsets
from emberline.llm.components import (
    connected_components,
    union_components,
    with_component_id,
)
from emberline.llm.hnsw import MAX_LINKS, Graph
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize, ship_library

# The index uses single precision, so search with a slightly lower threshold and verify afterwards.
ROUNDING_MARGIN = 1e-4

_NODE_SCHEMA = "key long, vector array<double>, copies long, dimension int, shard long"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching vectors with a cosine similarity of at least ``threshold``.

    A shard holds up to about ``shard_size`` vectors, and a task loads two shards. Each shard's beam
    width starts at ``first_beam`` and doubles until a sample of ``audit_queries`` vectors reaches
    the target ``recall``. Each pair is searched in both directions, so overall recall is higher.
    """

    threshold: float = 0.9
    recall: float = 0.95
    audit_queries: int = 256
    first_beam: int = 8
    shard_size: int = 30_000
    min_shards: int = 4


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows that match directly, ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags rows with that id. Cosine similarities are verified
    in double precision.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, and
    neither do vectors of different dimensions. Rows with a duplicate or null id are compared like
    any other; ``component_id`` is null only if all ids in the component are. Empty input produces
    no rows, and other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    keyed_df = embeddings_df.select(
        "vec_id",
        F.when(is_valid, F.xxhash64(vector)).alias("key"),
        vector.alias("vector"),
    )
    nodes_df = materialize(
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies")),
        "vectors",
    )
    num_shards = max(config.min_shards, math.ceil(nodes_df.count() / config.shard_size))
    matches_df = materialize(
        _search_shards(build_index(nodes_df, num_shards, config), num_shards, config),
        "found",
    )

    degrees_df = matches_df.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    members_df = materialize(keyed_df.drop("vector"), "members")
    with_degree_df = skew_safe_join(
        members_df.filter("key IS NOT NULL"), degrees_df, ["key"], "left", ["vec_id"]
    )
    members_df = with_degree_df.unionByName(
        members_df.filter("key IS NULL"), allowMissingColumns=True
    )
    components_df = connected_components(matches_df.select("key", "peer"))
    return with_component_id(members_df, components_df, "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def build_index(
    nodes_df: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    """Index the nodes, adding ``shard``, ``links`` and the shard's ``beam`` and ``recall``."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        graph = Graph.build(_l2_normalise(_rescale_vectors(shard)))
        beam_width, recall = tune_beam_width(graph, config)
        # Concatenate each node's adjacency lists across layers, bottom layer first.
        node_ids = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(graph.layers)]
        )
        links = np.concatenate(graph.layers[::-1])[np.argsort(node_ids, kind="stable")]
        links = to_list_array(
            links.ravel(), sizes_to_offsets(np.bincount(node_ids) * MAX_LINKS)
        )
        return (
            shard.append_column("links", links)
            .append_column("beam", pa.repeat(beam_width, len(shard)))
            .append_column("recall", pa.repeat(recall, len(shard)))
        )

    ship_library(nodes_df.sparkSession)
    sharded_df = nodes_df.selectExpr(
        "*", "size(vector) AS dimension", f"pmod(key, {num_shards}) AS shard"
    )
    # Shards are small in bytes but compute-heavy, so they must not be coalesced by size.
    grouped = sharded_df.repartition(4 * num_shards, "dimension", "shard").groupBy(
        "dimension", "shard"
    )
    schema = f"{_NODE_SCHEMA}, links array<int>, beam long, recall double"
    return materialize(grouped.applyInArrow(build_shard_index, schema), "graphs")


def tune_beam_width(graph: Graph, config: SearchConfig) -> tuple[int, float]:
    """Return the first beam width that meets the recall target, and its recall against brute force.

    A shard may contain few true matches, so recall is also measured on worst-case queries: the
    sampled vectors, rotated in a random direction until their similarity drops to the threshold.
    """
    num_nodes = len(graph.vectors)
    threshold = config.threshold
    rng = np.random.default_rng(0)
    sample_ids = rng.choice(
        num_nodes, min(config.audit_queries, num_nodes), replace=False
    )
    samples = graph.vectors[sample_ids]
    orthogonal = rng.standard_normal(samples.shape, np.float32)
    orthogonal -= np.vecdot(orthogonal, samples)[:, None] * samples
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-30)
    rotated = threshold * samples + math.sqrt(1 - threshold**2) * orthogonal

    min_cosine = threshold - ROUNDING_MARGIN
    sample_truth = samples @ graph.vectors.T >= min_cosine
    rotated_truth = rotated @ graph.vectors.T >= min_cosine
    sample_truth[np.arange(len(samples)), sample_ids] = False

    def measure_recall(
        queries: np.ndarray, ground_truth: np.ndarray, beam_width: int
    ) -> float:
        hits = sum(
            ground_truth[pairs].sum()
            for pairs in graph.within(queries, min_cosine, beam_width)
        )
        return float(hits / ground_truth.sum()) if ground_truth.any() else 1.0

    beam_width = config.first_beam
    while beam_width < num_nodes:
        recall = min(
            measure_recall(samples, sample_truth, beam_width),
            measure_recall(rotated, rotated_truth, beam_width),
        )
        if recall >= config.recall:
            return beam_width, recall
        beam_width *= 2
    return num_nodes, 1.0


def _search_shards(
    index_df: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    def search_pair(shard_pair: pa.Table) -> pa.Table:
        return _link_shard_pair(
            shard_pair.sort_by([("shard", "ascending"), ("key", "ascending")]), config
        )

    partner_shard = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    pair_columns = {
        "low": F.least("shard", "partner"),
        "high": F.greatest("shard", "partner"),
    }
    return (
        index_df.withColumn("partner", partner_shard)
        .withColumns(pair_columns)
        .repartition(2 * num_shards * (num_shards + 1), "dimension", *pair_columns)
        .groupBy("dimension", *pair_columns)
        .applyInArrow(search_pair, "key long, n_links long, peer long")
    )


def _link_shard_pair(shard_pair: pa.Table, config: SearchConfig) -> pa.Table:
    """Return each matched node's degree and local root for two shards, or a shard with itself."""
    keys, copies, shard_ids = (
        shard_pair[name].to_numpy() for name in ("key", "copies", "shard")
    )
    low = shard_pair["low"][0].as_py()
    high = shard_pair["high"][0].as_py()
    low_rows = np.flatnonzero(shard_ids == low)
    high_rows = np.flatnonzero(shard_ids == high)
    vectors = _rescale_vectors(shard_pair)
    unit_vectors = _l2_normalise(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    n_links = copies - 1 if low == high else np.zeros_like(copies)
    labels = np.arange(len(keys))
    # One bit per pair, to deduplicate pairs found in both directions.
    seen_bitmap = np.zeros((len(low_rows), len(high_rows) // 8 + 1), np.uint8)

    for query_rows, index_rows in [(low_rows, high_rows), (high_rows, low_rows)][
        : 1 + (low != high)
    ]:
        if not len(query_rows) or not len(index_rows):
            break
        graph = Graph(
            unit_vectors[index_rows],
            _unpack_layers(shard_pair["links"].take(index_rows).combine_chunks()),
        )
        beam_width = shard_pair["beam"][index_rows[0]].as_py()
        for query_ids, node_ids in graph.within(
            unit_vectors[query_rows], config.threshold - ROUNDING_MARGIN, beam_width
        ):
            endpoints = np.sort([query_rows[query_ids], index_rows[node_ids]], axis=0)
            src, dst = np.divmod(
                np.unique(endpoints[0] * len(keys) + endpoints[1]), len(keys)
            )
            byte_index = (dst - high_rows[0]) // 8
            bit_mask = (1 << (dst - high_rows[0]) % 8).astype(np.uint8)
            is_new = (src != dst) & (seen_bitmap[src, byte_index] & bit_mask == 0)
            np.bitwise_or.at(seen_bitmap, (src, byte_index), bit_mask)
            src, dst = src[is_new], dst[is_new]
            is_match = (
                np.vecdot(vectors[src], vectors[dst]) / (norms[src] * norms[dst])
                >= config.threshold
            )
            src, dst = src[is_match], dst[is_match]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            union_components(labels, src, dst)
    return pa.table({"key": keys, "n_links": n_links, "peer": keys[labels]}).filter(
        n_links > 0
    )


def _rescale_vectors(nodes: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two so that squaring its elements cannot overflow."""
    vectors = (
        nodes["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _unpack_layers(links: pa.Array) -> list[np.ndarray]:
    flat_links, offsets = flatten_lists(links)
    adjacency = flat_links.to_numpy().reshape(-1, MAX_LINKS)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    levels = reversed(range(lengths.max() // MAX_LINKS))
    return [
        adjacency[starts[lengths > level * MAX_LINKS] // MAX_LINKS + level]
        for level in levels
    ]
