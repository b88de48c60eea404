"""Effective-dated price list: validity periods, point-in-time joins and upserts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import utc_day
from emberline.operators.sizes import broadcast_if_small
from emberline.terms import PRICE_FIELDS

PRICE_KEY = ("sku_name", "price_start_time")

# Ordering columns that determine the latest update to a price version.
UPDATE_ORDER = ("published_at", "update_id")


def build_price_versions(
    list_prices: DataFrame, price_type: str = "published"
) -> DataFrame:
    """Build price versions effective over ``[valid_from, valid_to)``, in whole UTC days.

    An intraday change applies to the entire day, so a version that ends on its first day never
    takes effect and is dropped. ``valid_to`` is null for open-ended versions.
    """
    versions = list_prices.withColumns(
        {
            "valid_from": utc_day("price_start_time"),
            "valid_to": utc_day("price_end_time"),
            "list_price_usd": F.col(PRICE_FIELDS[price_type]),
        }
    )
    return versions.filter("valid_to IS NULL OR valid_to > valid_from").drop(
        "price_start_time", "price_end_time", "pricing"
    )


def is_effective_on(day: Column | date) -> Column:
    return is_effective_between(day, day)


def is_effective_between(start_date: Column | date, end_date: Column | date) -> Column:
    """Check whether a version is effective on any day in the inclusive date range."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= end_date) & (
        valid_to.isNull() | (valid_to > start_date)
    )


def join_effective_prices(
    df: DataFrame, versions: DataFrame, how: str = "inner", day: str = "usage_date"
) -> DataFrame:
    """Join each row to every price version of its SKU that is effective on its date."""
    prices = broadcast_if_small(versions.withColumnRenamed("sku_name", "listed_sku"))
    join_condition = F.expr("sku_name = listed_sku") & is_effective_on(F.col(day))
    return df.join(prices, join_condition, how).drop(
        "listed_sku", "valid_from", "valid_to"
    )


def compute_price_coverage(versions: DataFrame) -> DataFrame:
    """Flatten versions into disjoint periods covering each SKU from its earliest start date.

    The ``versions`` column counts effective versions: 0 is a gap and more than 1 an overlap. Each
    day falls in at most one period, so ``join_effective_prices`` on the result never fans out.
    """
    boundaries = (
        versions.select(
            "sku_name", F.explode(F.array("valid_from", "valid_to")).alias("cut")
        )
        .filter("cut IS NOT NULL")
        .repartition("sku_name")
        .distinct()
    )
    next_boundary = F.lead("cut").over(Window.partitionBy("sku_name").orderBy("cut"))
    periods = boundaries.withColumn("next_cut", next_boundary)
    return (
        join_effective_prices(
            periods, versions.withColumn("in_force", F.lit(True)), "left", day="cut"
        )
        .groupBy("sku_name", "cut", "next_cut")
        .agg(
            F.count("in_force").alias("versions"),
            F.min("list_price_usd").alias("min_price"),
            F.max("list_price_usd").alias("max_price"),
            F.count("list_price_usd").alias("priced_versions"),
            F.sum("list_price_usd").cast("decimal(18,4)").alias("summed_price"),
        )
        .withColumnsRenamed({"cut": "valid_from", "next_cut": "valid_to"})
    )


def apply_price_updates(list_prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each SKU and start time into the price list.

    Each output row records its source update (null for unchanged rows). Further updates can be
    applied to the result; those older than a row's current update are ignored.
    """
    latest_first_window = Window.partitionBy(*PRICE_KEY).orderBy(
        *map(F.desc_nulls_last, UPDATE_ORDER)
    )
    is_latest = F.row_number().over(latest_first_window) == 1
    never_updated = F.first("update_id").over(latest_first_window).isNull()
    return (
        list_prices.unionByName(updates, allowMissingColumns=True)
        .withColumn("stays", is_latest | never_updated)
        .filter("stays")
        .drop("stays")
    )
