"""Merge overlapping or adjacent time intervals into contiguous runs (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import SECONDS_PER_DAY, time_bucket
from emberline.functions.money import sum_quantity

RESOURCE_KEY = ("account_id", "resource_id")


def merge_contiguous_runs(intervals: DataFrame) -> DataFrame:
    """Merge usage records or previously merged runs into one row per resource and contiguous run.

    Inputs must have ``run_start``, ``run_end``, ``records`` and ``dbus``. Records can be heavily
    skewed towards one resource, so intervals are merged within each day first. Only those that
    reach another day or its intervals are then merged in a single task.
    """
    distinct_intervals = intervals.groupBy(*RESOURCE_KEY, "run_start", "run_end").agg(
        *_run_aggregations()
    )
    day = time_bucket("run_start", SECONDS_PER_DAY).alias("day")
    daily_runs = _joined(distinct_intervals.select("*", day), "day").select("*", day)

    day_window = Window.partitionBy(*RESOURCE_KEY).orderBy("day")
    max_prior_end = F.max(F.max("run_end")).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_end_by_day = (
        intervals.select("*", day)
        .groupBy(*RESOURCE_KEY, "day")
        .agg(max_prior_end.alias("reached"))
    )
    ends_on_later_day = time_bucket("run_end", SECONDS_PER_DAY) > F.col("day")
    partition_day = F.when(
        ends_on_later_day | F.expr("run_start <= reached"), F.lit(None)
    ).otherwise(F.col("day"))
    return _joined(
        daily_runs.join(prior_end_by_day, [*RESOURCE_KEY, "day"]).withColumn(
            "day", partition_day
        ),
        "day",
    )


def _joined(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    interval_window = Window.partitionBy(*RESOURCE_KEY, *partition_cols).orderBy(
        "run_start", "run_end"
    )
    max_prior_end = F.max("run_end").over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("run_start") > max_prior_end)
        .withColumn("run", F.count_if("after_gap").over(interval_window))
        .groupBy(*RESOURCE_KEY, *partition_cols, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *_run_aggregations()
        )
        .drop(*partition_cols, "run")
    )


def _run_aggregations() -> list[Column]:
    return [F.sum("records").alias("records"), sum_quantity("dbus").alias("dbus")]
