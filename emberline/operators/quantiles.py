"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram buckets have equal width on a log scale: about 1.6% of their values.
BUCKETS_PER_LOG_UNIT = 64


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``observations`` and a linearly interpolated quantile per probability.

    Spark's ``percentile`` collects all values of a group in one task. This instead uses a histogram
    to find the few buckets containing the target ranks, and sorts only those. ``df`` is scanned
    twice and must have no nulls in ``keys`` or ``value_col``.
    """
    bucket = F.signum(value_col) * F.floor(
        F.log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.select(*keys, value_col, bucket.cast("int").alias("band"))

    group_window = Window.partitionBy(*keys)
    row_count = F.col("count")
    rows_below = F.col("below")
    ranks = {
        name: (F.col("observations") - 1) * probability
        for name, probability in probabilities.items()
    }
    contains_rank = [
        (rows_below <= F.ceil(rank)) & (F.floor(rank) < rows_below + row_count)
        for rank in ranks.values()
    ]
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumn(
            "below", F.sum(row_count).over(group_window.orderBy("band")) - row_count
        )
        .withColumn("observations", F.sum(row_count).over(group_window))
        .filter(reduce(or_, contains_rank))
        .drop("count")
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = (
        bucketed.groupBy(*keys, "band", value_col)
        .count()
        .join(target_buckets, [*keys, "band"])
        .withColumn("through", rows_below + F.sum(row_count).over(bucket_window))
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("through") > rank, F.col(value_col)))

    def interpolate(rank: Column) -> Column:
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return ranked.groupBy(*keys, "observations").agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )
