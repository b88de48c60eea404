"""Size-based broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Price and discount lists scale with the product catalogue, not usage, and stay far below this.
CATALOGUE_BYTES = 16 * 1024**2

# A table is several times larger in memory than in its compressed files.
BROADCAST_MARGIN = 4

# The size up to which an input has too few splits to fill a cluster, and the minimum task size.
FEW_SPLITS_BYTES = 1024**3
SMALLEST_TASK_BYTES = 128 * 1024

# Up to this size, file creation overhead dominates a partitioned write.
SMALL_WRITE_BYTES = 32 * 1024**2
SMALL_WRITE_TASKS = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all sources of ``df`` from statistics, without running a job.

    A source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the sources of ``df`` are well within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own check is insufficient for join results, whose size it estimates as the product of
    both sides. Use this only for DataFrames that are no larger than their sources.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        estimate_source_bytes(df) * BROADCAST_MARGIN
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a price or discount list that fits within ``CATALOGUE_BYTES``.

    Larger lists use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if estimate_source_bytes(df) <= CATALOGUE_BYTES else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    source_bytes = estimate_source_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        source_bytes // SMALLEST_TASK_BYTES,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and source_bytes <= FEW_SPLITS_BYTES
        else df
    )


def rebalance_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by ``partition_col`` before a partitioned write.

    Rebalancing produces few files per partition while splitting oversized partitions. It would
    coalesce a small DataFrame into a single task, so small inputs are repartitioned instead.
    """
    if estimate_source_bytes(df) > SMALL_WRITE_BYTES:
        return df.hint("rebalance", partition_col)
    return df.repartition(SMALL_WRITE_TASKS, partition_col)
