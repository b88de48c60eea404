"""Cheap, approximate prefilters that prune a table by join key.

They keep every matching row but allow false positives, so the join itself is still required.
Filter size is bounded regardless of the number of lookup keys.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 2**22
NUM_KEY_RANGES = 64


def prefilter_by_key_hash(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys share a hash bucket with a ``lookup`` row, without shuffling ``df``."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_BUCKETS))
    lookup_buckets = lookup.select(bucket.alias("wanted_slot")).distinct()
    return df.join(
        F.broadcast(lookup_buckets), bucket == F.col("wanted_slot"), "left_semi"
    )


def compute_covering_ranges(lookup: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a small list of inclusive ranges that cover the integer keys in ``lookup``."""
    min_key, max_key = lookup.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = F.shiftright(key, ((max_key - min_key) // NUM_KEY_RANGES).bit_length())
    return [
        row[1:] for row in lookup.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ]


def in_ranges(value: Column, ranges: Iterable[tuple]) -> Column:
    """Build a range predicate that supports pushdown and statistics-based data skipping."""
    return reduce(
        or_, (value.between(lower, upper) for lower, upper in ranges), F.lit(False)
    )
