"""Exact Jaccard similarity self-join of shingle sets using adaptive prefix filtering.

Shingles are sorted by ascending frequency. If two sets share at least ``min_overlap`` shingles,
their prefixes of length ``size - min_overlap + m`` share at least ``m``. A larger ``m`` makes the
prefix join more expensive but leaves fewer candidates to verify, so each set chooses its own from
its shingle frequencies (Wang, Li and Feng, 2012), and a pair must reach the smaller of the two.

Exact duplicates collapse into one set. A shingle unique to one set can never match, so it counts
towards the prefix length but is not stored. This leaves most documents with an empty prefix.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.batches import columns_except
from emberline.llm.components import connected_components, with_component_id
from emberline.llm.shingles import shingle_corpus, unpack_bucket
from emberline.operators.lookups import prefilter_by_key_hash
from emberline.operators.skew import skew_safe_join
from emberline.session import cached, materialize, temporary_conf

# Maximum number of prefix matches a set may require, and the cost of one prefix match expressed
# as a number of shingle comparisons during verification.
MAX_MATCHES = 4
SHINGLES_PER_MATCH = 16

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One row per candidate set: its sorted shared shingles, its prefix, the number of prefix matches
# it requires, and its mean shingle frequency (typicality).
_SET_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "matches": pa.int64(),
        "typicality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard index (``threshold``) for near-duplicates."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and a threshold above 0 and up to 1: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.
    Null texts and texts without words match nothing. Rows with duplicate or null ids are compared
    by text like any other; ``component_id`` is null only if all ids in the component are null. The
    threshold is inclusive. Long texts are not truncated, empty input returns no rows, and other
    columns are ignored.
    """
    return _find_components(documents, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Texts without words are always kept. Rows in a group that share an id are kept or dropped
    together.
    """
    components = _find_components(documents, config)
    duplicates = components.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    duplicates = materialize(
        duplicates.select("doc_id", "text_hash").distinct(), "near-duplicates"
    )
    rows = documents.select(F.struct(*columns_except(documents)).alias("row"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    same_text = F.xxhash64("row.text") == F.col("text_hash")
    return rows.join(duplicates, same_id & same_text, "left_anti").select("row.*")


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct sets (``a``, ``b``, ``jaccard``) and each row's set ``key``.

    The number of pairs is quadratic in the size of a near-duplicate group. Use
    ``find_near_duplicate_groups`` to avoid that cost when only the groups are needed.
    """
    members, sets = _build_index(documents, config)
    postings = _build_postings(sets.withColumn("root", F.col("key")))
    prefix_matches = _join_postings(postings, postings).where("set.key < other.key")
    candidates = materialize(
        _find_candidate_pairs(prefix_matches, config), "candidates"
    )
    return _verify_candidates(candidates, sets, config), members.select("doc_id", "key")


def choose_match_count(frequencies: np.ndarray, basic_prefix: int) -> int:
    """Return the required match count that minimises a set's estimated join and verification cost.

    ``frequencies`` are those of the set's shared shingles, in order. Each additional required match
    extends the prefix by one. The number of candidates is bounded by the total number of prefix
    matches divided by the number required per candidate.
    """
    prefix_matches = np.cumsum(frequencies[: basic_prefix + MAX_MATCHES - 1] - 1)[
        basic_prefix - 1 :
    ]
    candidates = prefix_matches // np.arange(1, len(prefix_matches) + 1)
    return 1 + int(
        np.argmin(prefix_matches + candidates * len(frequencies) / SHINGLES_PER_MATCH)
    )


def _find_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute exact connected components, skipping pairs that are already connected.

    The first pass compares each set only with the leader of each of its prefix shingles, which
    connects a near-duplicate group in linear time. The second pass compares sets outside the
    leader's component with all other sets that have that shingle.
    """
    members, sets = _build_index(documents, config)
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            return stack.enter_context(cached(df))

        def find_edges(prefix_matches: DataFrame) -> DataFrame:
            candidates = cache(_find_candidate_pairs(prefix_matches, config))
            return _verify_candidates(candidates, sets, config).select("a", "b")

        postings = _build_postings(sets.withColumn("root", F.col("key")))
        components = connected_components(
            find_edges(_join_postings(postings, _select_leaders(postings)))
        )

        sets_with_roots = sets.drop("shingles").join(components, "key", "left")
        postings = _build_postings(
            cache(sets_with_roots.withColumn("root", F.coalesce("root", "key")))
        )
        leaders = _select_leaders(postings).select(
            "shingle", F.col("set.root").alias("leading")
        )
        postings = cache(
            skew_safe_join(postings, leaders, ["shingle"], spread_by=["set.key"])
        )
        prefix_matches = _join_postings(postings, postings.where("set.root != leading"))
        new_edges = cache(
            find_edges(
                prefix_matches.where("set.root = leading OR set.key < other.key")
            )
        )
        if new_edges.count():
            components = connected_components(components.union(new_edges))
    return with_component_id(members, components, "doc_id")


def _build_index(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set keys, and the candidate sets with their prefixes."""
    corpus = shingle_corpus(documents, config.words)
    sizes = (
        corpus.members.where("key IS NOT NULL").select("key", "n_shingles").distinct()
    )
    sizes = sizes.withColumn("bucket", F.pmod("key", F.lit(corpus.buckets)))
    sets = (
        corpus.shared.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(
            lambda shared, sizes: _choose_prefixes(shared, sizes, config.ratio),
            from_arrow_schema(_SET_SCHEMA),
        )
    )
    with temporary_conf(documents.sparkSession, SHUFFLE_CLEANUP_SETTING, True):
        return corpus.members, materialize(sets, "prefixes")


def _choose_prefixes(
    shared: pa.Table, sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    keys, shingles, frequencies = unpack_bucket(
        shared, "keys", "shingles", "frequencies"
    )
    size_by_key = dict(zip(sizes["key"].to_pylist(), sizes["n_shingles"].to_pylist()))
    key_order = np.argsort(keys)
    runs = np.unique(keys[key_order], return_index=True, return_counts=True)
    sets = []
    for key, start, count in zip(*(column.tolist() for column in runs)):
        size = size_by_key[key]
        basic_prefix = count - math.ceil(threshold * size) + 1
        if basic_prefix > 0:
            indices = key_order[start : start + count]
            indices = indices[np.lexsort((shingles[indices], frequencies[indices]))]
            # Estimate costs against a set of the same size, which needs a shorter prefix.
            same_size_prefix = (
                count - math.ceil(2 * threshold / (1 + threshold) * size) + 1
            )
            matches = choose_match_count(frequencies[indices], max(1, same_size_prefix))
            prefix = shingles[indices[: basic_prefix + matches - 1]]
            row = (
                key,
                size,
                count,
                matches,
                frequencies[indices].sum() / size,
                prefix,
                shingles[indices],
            )
            sets.append(dict(zip(_SET_SCHEMA.names, row)))
    return pa.Table.from_pylist(sets, _SET_SCHEMA)


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per set and prefix shingle.

    ``rest`` is the number of shared shingles from that position onwards.
    """
    remaining = (F.col("shared") - F.col("position")).alias("rest")
    set_metadata = F.struct(
        "key", "root", "size", "shared", "matches", "typicality", remaining
    )
    exploded = sets.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.select("shingle", set_metadata.alias("set"))


def _select_leaders(postings: DataFrame) -> DataFrame:
    """Select a leader set for each shingle that spans multiple components.

    The leader has the highest mean shingle frequency, so it is likely to match the most sets.
    """
    leader = F.max_by("set", F.struct("set.typicality", "set.key"))
    shingles = postings.groupBy("shingle").agg(
        leader.alias("set"), (F.min("set.root") < F.max("set.root")).alias("divided")
    )
    return shingles.where("divided").drop("divided")


def _join_postings(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.select("shingle", F.col("set").alias("other"))
    joined = skew_safe_join(left, right, ["shingle"], spread_by=["set.key"])
    return joined.where("set.root != other.root")


def _find_candidate_pairs(
    prefix_matches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the positional filter and have enough prefix matches."""
    required = F.least("set.matches", "other.matches")
    max_overlap = F.least(
        "set.shared", "other.shared", F.least("set.rest", "other.rest") + required - 1
    )
    # Put the set with higher typicality second, so that side has few distinct join keys.
    endpoints = [
        F.struct(f"{side}.typicality", f"{side}.key") for side in ("set", "other")
    ]
    return (
        prefix_matches.where(
            config.is_reached(max_overlap, F.col("set.size"), F.col("other.size"))
        )
        .groupBy(
            F.least(*endpoints)["key"].alias("a"),
            F.greatest(*endpoints)["key"].alias("b"),
            required.alias("required"),
        )
        .count()
        .where("count >= required")
        .select("a", "b")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = candidates
    counts = candidates.withColumn("count", F.lit(1))
    for join_key, other_key, alias in (("a", "b", "one"), ("b", "a", "two")):
        lookup = sets.select("key", F.struct("size", "shingles")).toDF(join_key, alias)
        filtered_lookup = prefilter_by_key_hash(lookup, candidates, join_key)
        pairs = skew_safe_join(
            pairs, filtered_lookup, [join_key], spread_by=[other_key], counts=counts
        )
    overlap = F.size(F.array_intersect("one.shingles", "two.shingles")).cast("long")
    size = F.col("one.size")
    other_size = F.col("two.size")
    return pairs.where(config.is_reached(overlap, size, other_size)).select(
        "a", "b", (overlap / (size + other_size - overlap)).alias("jaccard")
    )
