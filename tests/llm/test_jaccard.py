import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from emberline.llm import jaccard, queries, queries_sql
from emberline.llm.components import connected_components
from emberline.llm.jaccard import SimilarityConfig
from tests.billing import values
from tests.comparison import assert_matches_sql
from tests.llm import corpus


def generate_near_duplicates(seed):
    """Generate texts by repeated small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        corpus.generate_text(n, rng.choice([3, 12, 60, 150])).split() for n in range(12)
    ]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                rng.choice(["x", "y", str(rng.random())])
            ]
        texts.append(words)
    return dict(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def brute_force_jaccard(texts, similarity):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.split()
        starts = range(max(1, len(words) - similarity.words + 1))
        shingles[doc_id] = {tuple(words[i : i + similarity.words]) for i in starts}
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    }
    return shingles, {
        pair: score for pair, score in scores.items() if score >= similarity.ratio
    }


def assert_groups_are_exact(spark, texts, similarity):
    shingles, edges = brute_force_jaccard(texts, similarity)
    component_ids = corpus.find_connected_components(texts, edges)
    groups_df = jaccard.find_near_duplicate_groups(
        corpus.create_documents_df(spark, texts.items()), similarity
    )
    assert values(groups_df) == [
        (n, len(shingles[n]), component_ids[n]) for n in sorted(texts)
    ]


def test_groups_match_brute_force(spark):
    assert_groups_are_exact(spark, generate_near_duplicates(0), SimilarityConfig())


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.3)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = generate_near_duplicates(2)
    pairs_df, members_df = jaccard.find_similar_pairs(
        corpus.create_documents_df(spark, texts.items()), similarity
    )
    set_keys = dict(values(members_df))
    _, edges = brute_force_jaccard(texts, similarity)
    expected = {
        (*sorted((set_keys[a], set_keys[b])), float(score))
        for (a, b), score in edges.items()
        if score < 1
    }
    assert sorted(
        (*sorted(pair), score) for *pair, score in values(pairs_df)
    ) == sorted(expected)


def test_groups_edge_case_rows_and_pair_at_threshold(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  WORDS"),
        (5, "two\twords\n"),
        (6, "two"),
    ]
    rows += [(7, "a b c d e f g h"), (8, "a b c d e f g h i"), (9, "É"), (10, "é")]
    rows += [
        (11, long_text),
        (12, long_text + " end"),
        (None, "two"),
        (5, "two"),
        (9, "É"),
    ]
    assert values(
        jaccard.find_near_duplicate_groups(corpus.create_documents_df(spark, rows))
    ) == [
        (None, 1, 5),
        *[(n, 0, n) for n in (1, 2, 3)],
        *[(4, 1, 4), (5, 1, 4), (5, 1, 5), (6, 1, 5)],
        *[(7, 4, 7), (8, 5, 7)],
        *[(9, 1, 9), (9, 1, 9), (10, 1, 10)],
        *[(11, 99_996, 11), (12, 99_997, 11)],
    ]


def test_keeps_one_document_from_large_near_duplicate_group(spark):
    text = corpus.generate_text(0, 100)
    rows = [(n, f"{text} copy{n}") for n in range(5, 3005)] + [
        (1, None),
        (6, "same id, own text"),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    assert values(deduplicated_df, "doc_id", "text") == [rows[-2], rows[0], rows[-1]]
    assert corpus.preserves_conflicting_columns(corpus.collect_records(deduplicated_df))


def test_prefix_is_extended_only_while_cost_is_low():
    assert (
        jaccard.choose_match_count(np.array([3] * 200), basic_prefix=20)
        == jaccard.MAX_MATCHES
    )
    assert (
        jaccard.choose_match_count(np.array([3] * 21 + [9000] * 179), basic_prefix=20)
        == 2
    )
    assert (
        jaccard.choose_match_count(np.array([3] * 20 + [9000] * 180), basic_prefix=20)
        == 1
    )


def test_connected_components_resolves_long_chains_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    edges = [edge for n, edge in enumerate(zip(nodes, nodes[1:])) if n != 70] + [
        (nodes[0],) * 2
    ]
    components_df = connected_components(
        corpus.create_df(spark, "a long, b long", edges).repartition(4)
    )
    expected = corpus.find_connected_components(nodes, edges).items()
    assert values(components_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard.find_near_duplicate_groups(
            corpus.create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_query_matches_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.shingle_components(spark, data_dir),
        queries_sql.SHINGLE_COMPONENTS,
        data_dir,
    )
