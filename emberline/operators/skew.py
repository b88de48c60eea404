"""Joins on skewed keys.

Adaptive query execution detects skew by compressed size, so it misses the worst case: duplicates
of one record, which compress to almost nothing. This module detects hot keys by row count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.dates import explode_range
from emberline.operators.sizes import can_broadcast, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It only affects salting; the join uses every row.
SKEW_SAMPLE_FRACTION = 0.01


def skew_safe_join(
    large_df: DataFrame,
    small_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join: broadcast ``small_df`` if it fits, else salt hot keys.

    Each hot key gets one salt bucket per shuffle partition it would fill, and only hot-key rows of
    ``small_df`` are replicated. ``spread_by`` names columns that vary within a key. Pass ``counts``
    (the join keys and a row ``count``) to avoid scanning ``large_df`` for hot keys.
    """
    join_keys = list(join_keys)
    if can_broadcast(small_df):
        return large_df.join(F.broadcast(small_df), join_keys, how)

    if counts is None:
        counts = (
            large_df.select(*join_keys)
            .sample(SKEW_SAMPLE_FRACTION, seed=0)
            .withColumn("count", F.lit(1))
        )
    hot_keys = _find_hot_keys(counts, join_keys)
    if not hot_keys:
        return large_df.join(small_df, join_keys, how)

    hot_keys_df = F.broadcast(large_df.sparkSession.createDataFrame(hot_keys))
    num_salts = F.coalesce("ways", F.lit(1))
    # Duplicates match in every column, so salt them by input split, which is stable across retries.
    salt_source = F.hash(*spread_by) if spread_by else F.spark_partition_id()
    salted_df = large_df.join(hot_keys_df, join_keys, "left").withColumn(
        "salt", F.pmod(salt_source, num_salts)
    )
    replicated_df = small_df.join(hot_keys_df, join_keys, "left").withColumn(
        "salt", explode_range(F.lit(0), num_salts - 1)
    )
    return (
        salted_df.drop("ways")
        .join(replicated_df.drop("ways"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def _find_hot_keys(counts: DataFrame, join_keys: list[str]) -> pa.Table:
    """Find keys exceeding one partition's share of rows. There are fewer of them than partitions."""
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    top_counts = (
        counts.groupingSets([join_keys, []], *join_keys)
        .agg(F.sum("count").alias("count"), F.grouping_id().alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("count"))
        .limit(num_partitions + 1)
        .toArrow()
    )
    row_counts = top_counts["count"].to_numpy()
    num_salts = np.ceil(row_counts[1:] / row_counts[:1] * num_partitions).astype(
        np.int32
    )
    return (
        top_counts.slice(1)
        .select(join_keys)
        .append_column("ways", [num_salts])
        .filter(num_salts > 1)
    )
