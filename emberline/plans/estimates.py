"""Approximate reports that use sketches and sampling to avoid large shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import (
    decimals_to_doubles,
    at_least_zero,
    coalesce_zero,
    sum_money,
    sum_money_or_zero,
)
from emberline.operators import pricing
from emberline.operators.price_list import join_effective_prices, compute_price_coverage
from emberline.operators.sizes import broadcast_if_small
from emberline.plans.spend import (
    price_contract_usage,
    get_contract_price_versions,
    get_contract_discounts,
)
from emberline.session import materialize
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, Contract

# Theta sketches are exact up to 2**13 distinct values, with a 1.1% standard error beyond that.
SKETCH_LOG_SIZE = 13

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DRAW_RANGE = 2**52


def approx_active_resources(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Estimate the contract's distinct resource and workspace counts per product group and month.

    Rows with a null month cover the full term and are computed by merging the monthly sketches.
    Theta sketches are unaffected by input order and duplicates.
    """
    id_cols = {"resources": "resource_id", "workspaces": "workspace_id"}
    usage = pricing.filter_contract_usage(
        BillingTables(spark, data).usage(*id_cols.values()), contract
    )
    monthly_sketches = usage.groupBy("product_group", month_of()).agg(
        F.count("*").alias("usage_rows"),
        *[
            F.theta_sketch_agg(id_col, SKETCH_LOG_SIZE).alias(name)
            for name, id_col in id_cols.items()
        ],
    )
    group_keys = ["product_group", "month"]
    return monthly_sketches.groupingSets(
        [group_keys, ["product_group"]], *group_keys
    ).agg(
        F.sum("usage_rows").alias("usage_rows"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_LOG_SIZE)).alias(
                name
            )
            for name in id_cols
        ],
    )


def approx_cost_quantiles(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Estimate daily workspace spend quantiles per product group, for setting alert thresholds."""
    tables = BillingTables(spark, data)
    usage = tables.usage("workspace_id").filter("workspace_id IS NOT NULL")
    quantiles = F.percentile_approx(
        "spend", list(COST_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        price_contract_usage(usage, tables, contract)
        .groupBy("product_group", "workspace_id", "usage_date")
        .agg(F.sum("contract_cost_usd").cast("double").alias("spend"))
        .filter("spend IS NOT NULL")
        .groupBy("product_group")
        .agg(
            F.count("*").alias("observations"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(COST_QUANTILES)
            ],
        )
    )


def approx_top_resources(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    one_in: int = 1_000,
) -> DataFrame:
    """Return resources that each account for at least 1 / ``one_in`` of the contract's charges.

    Credits are excluded. Map-side aggregation shuffles only one small row per resource and task,
    so no sketch is needed and the results are exact.
    """
    tables = BillingTables(spark, data)
    usage = tables.usage("resource_id").filter("resource_id IS NOT NULL")
    resource_spend = (
        price_contract_usage(usage, tables, contract)
        .groupBy("resource_id")
        .agg(
            sum_money_or_zero(at_least_zero("contract_cost_usd")).alias("estimated_usd")
        )
    )
    with_total = resource_spend.withColumn(
        "total_usd", resource_spend.agg(sum_money("estimated_usd")).scalar()
    )
    cost = F.col("estimated_usd")
    return decimals_to_doubles(
        with_total.filter((cost > 0) & (cost * one_in >= F.col("total_usd")))
    )


def sampled_spend_estimate(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    rows_per_group: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate spend and its standard error per product group using stratified sampling.

    Only sampled rows are priced. Groups with at most ``rows_per_group`` rows are included in full.
    """
    tables = BillingTables(spark, data)
    random_value = _deterministic_random(seed, tables.is_plain_files("usage_records"))
    usage = pricing.filter_contract_usage(
        tables.usage("record_id").withColumn("draw", random_value), contract
    )
    # Materialize the counts so their size is known for the broadcast threshold check.
    stratum_counts = usage.groupBy(F.col("product_group").alias("stratum")).count()
    strata = materialize(stratum_counts, "sample-strata").withColumn(
        "chance", F.least(F.lit(1.0), rows_per_group / F.col("count"))
    )
    sample_condition = F.expr("product_group <=> stratum AND draw < chance")
    sample = usage.join(broadcast_if_small(strata), sample_condition)

    price_periods = compute_price_coverage(
        get_contract_price_versions(tables.read("list_prices"), contract)
    )
    priced = pricing.with_discount(
        join_effective_prices(sample, price_periods, "left"),
        get_contract_discounts(tables, contract),
    )
    sample_costs = priced.select(
        "stratum",
        coalesce_zero(
            pricing.apply_discount(pricing.cost_at_price("summed_price"))
        ).alias("value"),
    )
    sampling_rate = F.max("chance")
    sum_squares = coalesce_zero(F.sum(F.pow("value", 2)))
    return (
        sample_costs.unionByName(strata, allowMissingColumns=True)
        .groupBy(F.col("stratum").alias("product_group"))
        .agg(
            F.max("count").alias("usage_rows"),
            F.count("value").alias("sampled_rows"),
            (sum_money_or_zero("value") / sampling_rate).alias("estimated_usd"),
            (F.sqrt((1 - sampling_rate) * sum_squares) / sampling_rate).alias(
                "std_error_usd"
            ),
        )
    )


def _deterministic_random(seed: int, is_file_source: bool) -> Column:
    """Return a pseudorandom value in [0, 1) by hashing the seed, record ID and row location.

    Including the location lets duplicate records be sampled independently. For file sources, the
    value is reproducible on any cluster. For views, it is reproducible only if the partitioning
    is unchanged.
    """
    metadata_cols = ["_metadata.file_name", "_metadata.row_index"]
    location_cols = (
        metadata_cols if is_file_source else [F.monotonically_increasing_id()]
    )
    return (
        F.pmod(F.xxhash64(F.lit(seed), "record_id", *location_cols), F.lit(DRAW_RANGE))
        / DRAW_RANGE
    )
