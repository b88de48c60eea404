"""Compute the word shingles of a corpus and count the distinct shingle sets containing each one.

Shingles and shingle sets are identified by 64-bit hashes. A corpus has about as many shingles as
words, so they are shuffled as packed byte strings, one per input slice and hash bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import (
    Batches,
    to_binary_array,
    derive_columns,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_batches,
    to_struct_array,
)
from emberline.operators.sizes import get_shuffle_partitions
from emberline.session import materialize

# Approximate number of shingle occurrences a task counts at a time.
SHINGLES_PER_BUCKET = 1_500_000

# A shingle is hot if its count over slices meeting the slice threshold reaches the corpus threshold.
# The hottest are broadcast with that count (16 bytes each) and salted across all buckets.
SLICE_HOT_THRESHOLD = 3
CORPUS_HOT_THRESHOLD = 2_000
MAX_HOT_SHINGLES = 1_000_000

# The 64-bit golden ratio, an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingledCorpus:
    """``members`` holds ``doc_id``, ``text_hash``, ``n_shingles`` and the shingle set's ``key``.

    ``shared`` holds the shingles that may occur in multiple sets, as packed ``keys``, ``shingles``
    and ``frequencies``. All entries for a set are in the same ``bucket``: its key modulo
    ``buckets``.
    """

    members: DataFrame
    shared: DataFrame
    buckets: int


def shingle_corpus(documents: DataFrame, shingle_size: int) -> ShingledCorpus:
    """Shingle the corpus in two passes: size buckets and find hot shingles, then count all shingles."""
    spark = documents.sparkSession
    summary_df = derive_columns(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"),
        "text",
        "key long, n_shingles long, frequent array<struct<shingle long, frequency long>>",
        lambda texts: _summarise_sets(shingle_sets(texts, shingle_size)),
        drop=["text"],
    )
    members = materialize(summary_df, "shingle-sets")
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil(total_shingles / SHINGLES_PER_BUCKET)
    )
    hot_shingles = spark.sparkContext.broadcast(_find_hot_shingles(members))

    def partition_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets_by_key = {
                hash_shingle_set(hashes): hashes
                for hashes in shingle_sets(batch["text"], shingle_size)
            }
            sets_by_key.pop(None, None)
            if sets_by_key:
                shingles = np.concatenate(list(sets_by_key.values()))
                keys = np.repeat(
                    list(sets_by_key), list(map(len, sets_by_key.values()))
                )
                salted = np.where(
                    _lookup_hot_frequencies(hot_shingles.value, shingles) > 0,
                    shingles ^ keys,
                    shingles,
                )
                yield _pack_buckets(salted, n_buckets, keys=keys, shingles=shingles)

    def count_shingles(bucket: pa.Table) -> pa.Table:
        keys, shingles, frequencies = _find_shared_shingles(bucket, hot_shingles.value)
        packed = _pack_buckets(
            keys, n_buckets, keys=keys, shingles=shingles, frequencies=frequencies
        )
        return pa.table(packed)

    schema = "bucket long, keys binary, shingles binary"
    bucketed_df = map_batches(documents.select("text"), partition_shingles, schema)
    shared_df = bucketed_df.groupBy("bucket").applyInArrow(
        count_shingles, f"{schema}, frequencies binary"
    )
    return ShingledCorpus(members.drop("frequent"), shared_df, n_buckets)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than
    ``shingle_size`` yields one shingle, and a text with no words yields none.
    """
    words, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    hashes = hashes[dict_encoded.indices.to_numpy()[is_word]]
    offsets = sizes_to_offsets(is_word)[offsets]

    ngram_hashes = _hash_ngrams(hashes, shingle_size)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(ngram_hashes[start : end - shingle_size + 1])
            sets.append(shingles[run_starts(shingles)])
        else:
            sets.append(_hash_ngrams(hashes[start:end], max(end - start, 1)))
    return sets


def hash_shingle_set(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles) - 2**63 if len(shingles) else None


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def unpack_bucket(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    columns = (bucket[name].cast(pa.large_binary()).combine_chunks() for name in names)
    return [flatten_bytes(column)[0].view(np.int64) for column in columns]


def _pack_buckets(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition the columns by ``hashes`` and return one row of packed bytes per non-empty bucket."""
    bucket_ids = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    packed_cols = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed_cols}
    )


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes.view(np.int64)


def _summarise_sets(sets: list[np.ndarray]) -> list[pa.Array]:
    """Return each set's key and size, with the whole slice's frequent shingles in the first row."""
    keys = list(map(hash_shingle_set, sets))
    occurrences = np.concatenate(list(dict(zip(keys, sets)).values()))
    shingles, counts = np.unique(occurrences, return_counts=True)
    is_frequent = counts >= SLICE_HOT_THRESHOLD
    frequent = to_struct_array(
        shingle=shingles[is_frequent], frequency=counts[is_frequent]
    )
    return [
        pa.array(keys, pa.int64()),
        pa.array(map(len, sets), pa.int64()),
        to_list_array(frequent, np.append(0, np.full(len(sets), len(frequent)))),
    ]


def _find_hot_shingles(members: DataFrame) -> pa.Table:
    return (
        members.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
        .filter(F.col("frequency") >= CORPUS_HOT_THRESHOLD)
        .orderBy(F.desc("frequency"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )


def _lookup_hot_frequencies(hot_shingles: pa.Table, shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's frequency if it is hot, otherwise 0."""
    return (
        hot_shingles["frequency"]
        .take(pc.index_in(shingles, hot_shingles["shingle"]))
        .fill_null(0)
        .to_numpy()
    )


def _find_shared_shingles(
    bucket: pa.Table, hot_shingles: pa.Table
) -> tuple[np.ndarray, ...]:
    keys, shingles = unpack_bucket(bucket, "keys", "shingles")
    # Most shingles occur only once, so filter them out before the more expensive two-column sort.
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_repeated = (counts[inverse] > 1) | (
        _lookup_hot_frequencies(hot_shingles, shingles) > 0
    )
    keys = keys[is_repeated]
    shingles = shingles[is_repeated]

    order = np.lexsort((shingles, keys))
    order = order[
        run_starts(keys[order]) | run_starts(shingles[order])
    ]  # Deduplicate (key, shingle) pairs.
    keys, shingles = keys[order], shingles[order]
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    hot_frequencies = _lookup_hot_frequencies(hot_shingles, shingles)
    frequencies = np.where(hot_frequencies > 0, hot_frequencies, counts[inverse])
    return (
        keys[frequencies > 1],
        shingles[frequencies > 1],
        frequencies[frequencies > 1],
    )
