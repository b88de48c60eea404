"""Impact of late-arriving data, retractions and restatements on previously reported totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import explode_range, month_of, utc_day
from emberline.functions.money import (
    decimals_to_doubles,
    to_money,
    coalesce_zero,
    sum_quantity,
    sum_money_or_zero,
    sum_money_where,
)
from emberline.operators.contracts import single_contract
from emberline.operators.skew import skew_safe_join
from emberline.plans.spend import build_contract_rollup
from emberline.session import materialize
from emberline.sources.schemas import CORRECTION_TYPES
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, Contract

# Composite key that identifies a slice of metered usage.
SLICE_KEY = ("account_id", "resource_id", "sku_name", "usage_unit", "usage_start_time")


def net_corrected_usage(spark: SparkSession, data: str) -> DataFrame:
    """Return the original and net quantity for each usage slice that has corrections."""
    usage = BillingTables(spark, data).read(
        "usage_records",
        *SLICE_KEY,
        "record_id",
        "record_type",
        "usage_quantity",
        "ingested_at",
    )
    is_correction = F.col("record_type").isin(*CORRECTION_TYPES)
    # Few slices have corrections, so a semi join on the key hash is a cheap, null-safe prefilter.
    # The final corrections > 0 filter removes false positives from hash collisions.
    hashed_usage = usage.withColumn("slice_hash", F.xxhash64(*SLICE_KEY))
    corrected_hashes = materialize(
        hashed_usage.filter(is_correction).select("slice_hash").distinct(), "slices"
    )
    quantity = F.col("usage_quantity")
    slice_totals = (
        skew_safe_join(hashed_usage, corrected_hashes, ["slice_hash"], "left_semi")
        .distinct()
        .groupBy(*SLICE_KEY)
        .agg(
            coalesce_zero(sum_quantity(F.when(~is_correction, quantity))).alias(
                "original_quantity"
            ),
            coalesce_zero(sum_quantity(quantity)).alias("net_quantity"),
            F.count_if(is_correction).alias("corrections"),
            F.max(F.when(is_correction, F.col("ingested_at"))).alias(
                "last_corrected_at"
            ),
        )
        .filter("corrections > 0")
    )
    return decimals_to_doubles(
        slice_totals.withColumn("cancelled", F.col("net_quantity") == 0)
    )


def month_close_restatement(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    closing_day: int = 5,
) -> DataFrame:
    """Return monthly spend per product group at close, plus late usage and later corrections.

    Each month closes at 00:00 UTC on ``closing_day`` of the following month.
    """
    tables = BillingTables(spark, data)
    close_date = F.date_add(F.last_day("usage_date"), closing_day)
    arrival_status = (
        F.when(utc_day("ingested_at") < close_date, "closed")
        .when(F.col("record_type").isin(*CORRECTION_TYPES), "corrections")
        .otherwise("late")
    )
    usage = tables.usage("ingested_at", "record_type")
    rows_after_close = F.when(
        F.col("arrival") != "closed", F.col("priced_rows")
    ).otherwise(0)
    monthly_spend = (
        build_contract_rollup(usage, tables, contract, arrival_status.alias("arrival"))
        .groupBy(month_of(), "product_group")
        .agg(
            *[
                sum_money_where(F.col("arrival") == status, "contract_cost_usd").alias(
                    f"{status}_usd"
                )
                for status in ("closed", "late", "corrections")
            ],
            sum_money_or_zero("contract_cost_usd").alias("final_usd"),
            F.sum(rows_after_close).alias("rows_after_close"),
        )
    )
    return decimals_to_doubles(monthly_spend)


def spend_as_known(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Compare point-in-time and final cumulative spend for each day of the contract."""
    tables = BillingTables(spark, data)
    known_on = F.greatest("usage_date", utc_day("ingested_at")).alias("known_on")
    spend = build_contract_rollup(
        tables.usage("ingested_at"), tables, contract, known_on
    )
    # A cost counts toward the final total from its usage date, and the known total once ingested.
    events = spend.unpivot(
        ["priced_rows", "contract_cost_usd"],
        ["usage_date", "known_on"],
        "event",
        "report_date",
    ).filter(F.col("report_date") <= contract.end)
    calendar = single_contract(spark, contract).select(
        explode_range(F.col("contract_start"), F.col("contract_end")).alias(
            "report_date"
        )
    )
    is_arrival = F.col("event") == "known_on"
    row_count = F.col("priced_rows")
    daily_totals = (
        events.unionByName(calendar, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(
            sum_money_where(is_arrival, "contract_cost_usd").alias("known"),
            sum_money_where(~is_arrival, "contract_cost_usd").alias("used"),
            coalesce_zero(
                F.sum(F.when(is_arrival, -row_count).otherwise(row_count))
            ).alias("pending"),
        )
    )
    # An unpartitioned window is safe here: the input has only one row per contract day.
    cumulative_window = Window.orderBy("report_date")
    known_spend, final_spend = (
        to_money(F.sum(name).over(cumulative_window)) for name in ("known", "used")
    )
    history = daily_totals.select(
        "report_date",
        known_spend.alias("known_usd"),
        final_spend.alias("final_usd"),
        (final_spend - known_spend).alias("pending_usd"),
        F.sum("pending").over(cumulative_window).alias("pending_rows"),
    )
    return decimals_to_doubles(history)
