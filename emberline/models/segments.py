"""K-means segmentation of accounts by their spend distribution across product groups."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.functions.money import ratio, sum_money
from emberline.plans.spend import price_usage_at_list
from emberline.session import cached, materialize
from emberline.sources.tables import BillingTables

MAX_ITERATIONS = 100
MAX_GROUPS = 100_000

# K-means initialization depends on partitioning. Derive the partition count only from the number
# of accounts, so that segments are reproducible on any Spark cluster.
FEWEST_PARTITIONS = 4
ACCOUNTS_PER_PARTITION = 250_000

# Distances below this tolerance are floating-point error in the mean.
SAME_MIX = 1e-13


def workload_mix_segments(
    spark: SparkSession, data: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster accounts by each product group's share of their list cost.

    ``distance`` is the Euclidean distance from an account's mix to its segment's mean mix.
    """
    tables = BillingTables(spark, data)
    costs = materialize(
        price_usage_at_list(tables.usage("account_id"), tables)
        .filter("product_group IS NOT NULL")
        .groupBy("account_id", "product_group")
        .agg(sum_money("list_cost_usd").alias("cost"))
        .filter("cost > 0"),
        "account-costs",
    )
    groups, (num_accounts,) = (
        _collect_product_groups(costs),
        costs.agg(F.approx_count_distinct("account_id")).first(),
    )
    num_partitions = FEWEST_PARTITIONS + num_accounts // ACCOUNTS_PER_PARTITION
    dimensions = spark.range(1, numPartitions=1).select(
        F.posexplode(_array_literal(groups, "array<string>")).alias(
            "dimension", "product_group"
        )
    )
    indexed_costs = costs.join(F.broadcast(dimensions), "product_group")
    mixes = _compute_workload_mixes(
        indexed_costs.repartition(num_partitions, "account_id")
    )

    centroids = means = [[0.0]]
    if num_accounts:
        vector = _sparse_vector(len(groups)).alias("vector")
        with cached(
            mixes.sortWithinPartitions("account_id").select("mix", vector)
        ) as points:
            centroids, means = _reseed_empty_segments(
                points, _fit_kmeans(points, segments, seed), segments
            )
    return mixes.withColumn("segment", _nearest_segment(centroids)).select(
        "account_id",
        "top_group",
        "top_share",
        "segment",
        _euclidean_distance(_points_literal(means)[F.col("segment")]).alias("distance"),
    )


def _collect_product_groups(costs: DataFrame) -> list[str]:
    """Collect the sorted product groups. Each is a dimension, so reject excessive cardinality."""
    rows = costs.select("product_group").distinct().limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(
            f"Usage has over {MAX_GROUPS} spellings of product groups; clean it first"
        )
    return sorted(group for (group,) in rows)


def _compute_workload_mixes(costs: DataFrame) -> DataFrame:
    """Build each account's ``mix``: a sparse, sorted array of ``dimension`` and cost ``share``.

    Decimal division gives accounts with proportional costs exactly the same shares.
    """
    accounts = costs.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("dimension", "cost"))).alias("costs"),
        sum_money("cost").alias("whole"),
        F.min_by("product_group", F.struct(-F.col("cost"), "product_group")).alias(
            "top_group"
        ),
        ratio(F.max("cost"), sum_money("cost")).alias("top_share"),
    )

    def to_share(entry: Column) -> Column:
        share = (entry["cost"] / F.col("whole")).cast("double")
        return F.struct(entry["dimension"].alias("dimension"), share.alias("share"))

    return accounts.withColumn("mix", F.transform("costs", to_share))


def _sparse_vector(size: int) -> Column:
    """Convert ``mix`` to a sparse vector via JSON, as Spark has no built-in function for this."""
    fields = (
        f"0 AS type, {size} AS size, mix.dimension AS indices, mix.share AS `values`"
    )
    vector_json = F.to_json(F.expr(f"struct(struct({fields}) AS vector)"))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> list[list[float]]:
    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        featuresCol="vector",
        k=segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        solver="row",
    )
    return [centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()]


def _reseed_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> tuple[list[list[float]], list[list[float]]]:
    """Reseed empty segments and return the centroids and member means of the non-empty ones.

    K-means can produce too few segments even when there are enough distinct mixes. In that case,
    the mix farthest from its centroid becomes a new centroid.
    """
    while True:
        distance = _euclidean_distance(_points_literal(centroids)[F.col("segment")])
        segment_stats = sorted(
            points.withColumn("segment", _nearest_segment(centroids))
            .groupBy("segment")
            .agg(
                vector_to_array(Summarizer.mean(F.col("vector"))).alias("mean"),
                F.max(F.struct(distance.alias("distance"), "mix")).alias("farthest"),
            )
            .collect()
        )
        centroids = [centroids[row.segment] for row in segment_stats]
        farthest = max(row.farthest for row in segment_stats)
        if len(segment_stats) == num_segments or farthest.distance < SAME_MIX:
            return centroids, [row.mean for row in segment_stats]
        centroids.append(
            SparseVector(len(centroids[0]), farthest.mix).toArray().tolist()
        )


def _array_literal(values: Sequence, kind: str) -> Column:
    """Build a single array literal; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _points_literal(points: list[list[float]]) -> Column:
    """Build a literal of each point's shares and squared norm, matching Spark's summation order."""
    records = [
        {"shares": point, "squares": np.square(point).cumsum()[-1]} for point in points
    ]
    return _array_literal(
        records, "array<struct<shares array<double>, squares double>>"
    )


def _euclidean_distance(point: Column) -> Column:
    """Compute the distance from ``mix`` to ``point``, iterating only over the mix's entries."""

    def sum_squares(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.transform("mix", value_fn), F.lit(0.0), lambda acc, x: acc + x * x
        )

    def point_share(entry: Column) -> Column:
        return point["shares"][entry["dimension"]]

    remaining_squares = point["squares"] - sum_squares(point_share)
    return F.sqrt(
        sum_squares(lambda entry: entry["share"] - point_share(entry))
        + remaining_squares
    )


def _nearest_segment(centroids: list[list[float]]) -> Column:
    distances = F.transform(
        _points_literal(centroids),
        lambda centroid, i: F.struct(_euclidean_distance(centroid), i.alias("segment")),
    )
    return F.array_min(distances)["segment"]
