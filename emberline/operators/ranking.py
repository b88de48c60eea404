"""Top-N selection per group without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_amount_desc(amount: Column) -> list[Column]:
    """Sort by a decimal amount descending, nulls last, comparing as double first for speed."""
    return [amount.cast("double").desc(), amount.desc()]


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark also applies the limit in every map task, so even a very large group shuffles only
    ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, treating nulls as oldest."""
    latest_first = [F.col(name).desc_nulls_last() for name in order_by]
    return get_top_n_per_group(df, keys, latest_first, 1).drop("position")
