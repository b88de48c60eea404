"""Impute the product group for usage records that lack one and therefore missed their discount.

The most frequent label is computed for increasingly specific contexts: all usage, SKU, SKU and
account, then resource. Each record gets the label from its highest-confidence context.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.money import coalesce_zero, ratio
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize
from emberline.sources.tables import BillingTables

LABEL = "billing_origin_product"

# The context at depth n is keyed by the first n of these columns.
CONTEXT = ("sku_name", "account_id", "resource_id")

# Pseudo-count given to the prior (the mean agreement at a depth) when smoothing confidence.
PRIOR_RECORDS = 2


def missing_group_imputation(
    spark: SparkSession, data: str, hold_out_one_in: int = 10
) -> DataFrame:
    """Predict the product group for all unlabelled records and a labelled holdout set.

    Holdout records are excluded from training, so they can be used to measure accuracy.
    """
    usage = BillingTables(spark, data).read(
        "usage_records", "record_id", *CONTEXT, LABEL
    )
    is_labelled = F.isnotnull(LABEL)
    is_training = is_labelled & (F.col("record_id") % hold_out_one_in != 0)
    context_stats = materialize(
        _count_votes(usage.filter(is_training).distinct()), "group-votes"
    )

    # Records with the same context get the same prediction, so predict once per distinct context.
    targets = usage.filter(~is_training).withColumn("context", F.struct(*CONTEXT))
    predictions = _predict(targets.select(*CONTEXT).distinct(), context_stats)
    return (
        skew_safe_join(targets, materialize(predictions, "group-answers"), ["context"])
        .select(
            "record_id", is_labelled.alias("held_out"), "predicted_group", "confidence"
        )
        .distinct()
    )


def _count_votes(training: DataFrame) -> DataFrame:
    """Return each context's ``depth``, top label (``winner``), vote counts and ``agreement``.

    Agreement is the probability that two records in the context have the same product group.
    """
    grouping_sets = [[LABEL, *CONTEXT[:depth]] for depth in range(len(CONTEXT) + 1)]
    depth = len(CONTEXT) - sum(F.grouping(name) for name in CONTEXT)
    votes, n_records = F.col("votes"), F.sum("votes")
    return (
        training.groupBy(LABEL, *CONTEXT)
        .count()
        .groupingSets(grouping_sets, LABEL, *CONTEXT)
        .agg(depth.alias("depth"), F.sum("count").cast("double").alias("votes"))
        .groupBy("depth", *CONTEXT)
        .agg(
            F.min_by(LABEL, F.struct(-votes, LABEL)).alias("winner"),
            F.max(votes).alias("winning_votes"),
            n_records.alias("records"),
            ratio(F.sum(votes * (votes - 1)), n_records * (n_records - 1)).alias(
                "agreement"
            ),
        )
    )


def _predict(targets: DataFrame, context_stats: DataFrame) -> DataFrame:
    """Return the highest-confidence label across each leaf ``context`` and its ancestors."""
    candidate_cols = []
    leaf_stats = context_stats.filter(F.col("depth") == len(CONTEXT))
    for depth in range(len(CONTEXT) + 1):
        stats = context_stats.filter(F.col("depth") == depth)
        col_name = f"guess_{depth}"
        # Average as decimals so the result does not depend on task completion order.
        prior = stats.agg(
            coalesce_zero(F.avg(F.col("agreement").cast("decimal(7,6)")))
        ).scalar()
        candidate = F.struct(
            _confidence(prior).alias("confidence"), "depth", "winner"
        ).alias(col_name)
        if depth == 0:
            targets = targets.withColumn(col_name, stats.select(candidate).scalar())
        else:
            # A struct join key makes the join null-safe.
            key = F.struct(*CONTEXT[:depth]).alias("key")
            counts = leaf_stats.select(key, F.lit(1).alias("count"))
            targets = skew_safe_join(
                targets.select("*", key),
                stats.select(key, candidate),
                ["key"],
                "left",
                CONTEXT,
                counts,
            ).drop("key")
        candidate_cols.append(col_name)
    best = F.greatest(*candidate_cols)
    return targets.select(
        F.struct(*CONTEXT).alias("context"),
        best["winner"].alias("predicted_group"),
        coalesce_zero(best["confidence"]).alias("confidence"),
    )


def _confidence(prior_agreement: Column) -> Column:
    """Estimate the fraction of a context's other records that match its most frequent label.

    Small samples are unreliable, so it is smoothed towards the mean agreement at that depth.
    """
    smoothed_votes = F.col("winning_votes") - 1 + prior_agreement * PRIOR_RECORDS
    return smoothed_votes / (F.col("records") - 1 + PRIOR_RECORDS)
