import math

import numpy as np

from emberline.llm import queries
from emberline.llm.embedding_dedup import (
    SearchConfig,
    find_near_duplicate_vectors,
    tune_beam_width,
)
from emberline.llm.hnsw import Graph
from tests.billing import values
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_approximate_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((3000, 64))
    near_threshold = base_vectors[:600] + 0.46 * rng.standard_normal((600, 64))
    dense_cluster = base_vectors[-1] + 0.15 * rng.standard_normal((1200, 64))
    vectors = np.vstack(
        [base_vectors, near_threshold, dense_cluster, base_vectors[[5] * 200]]
    )
    result_df = find_near_duplicate_vectors(
        corpus.create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    ids, degrees, components, is_canonical = np.array(values(result_df)).T

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_degrees = adjacency.sum(axis=1)
    expected_components = np.array(
        list(
            corpus.find_connected_components(
                ids, np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (degrees <= expected_degrees).all() and (
        expected_components[components] == expected_components
    ).all()
    for mask in (expected_degrees == 1, expected_degrees > 1):
        assert degrees[mask].sum() >= 0.98 * expected_degrees[mask].sum() > 0
    assert (components == expected_components).mean() > 0.995 and (
        is_canonical == (ids == components)
    ).all()


def test_beam_width_increases_until_target_recall_is_met():
    vectors = unit(np.random.default_rng(1).standard_normal((4000, 64))).astype(
        np.float32
    )
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [15, 250, 4000]
    low_recall_width, _ = tune_beam_width(graph, SearchConfig(recall=0.5, first_beam=1))
    high_recall_width, recall = tune_beam_width(
        graph, SearchConfig(recall=0.99, first_beam=1)
    )
    assert low_recall_width < high_recall_width < 200 and recall >= 0.99

    disconnected_graph = Graph(vectors[:100], [np.arange(100, dtype=np.int32)[:, None]])
    assert tune_beam_width(disconnected_graph, SearchConfig()) == (100, 1.0)


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-10, 1)),
        (3, make_unit_vector(0.9 - 1e-10, -1)),
    ]
    result_df = find_near_duplicate_vectors(
        corpus.create_df(spark, EMBEDDINGS_SCHEMA, rows)
    )
    assert values(result_df, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            corpus.create_df(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )


def test_query_returns_one_row_per_vector(spark, sample):
    embeddings_df = queries.read_table(spark, sample, "embeddings")
    result_df = queries.embedding_components(spark, sample)
    assert values(result_df, "vec_id") == values(embeddings_df, "vec_id")
