"""Spend breakdowns by aggregation level, workspace, team, resource and day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import (
    decimals_to_doubles,
    to_money,
    coalesce_zero,
    sum_quantity,
    ratio,
    sum_money,
    sum_money_or_zero,
    sum_money_where,
)
from emberline.functions.text import tag_value
from emberline.operators.periods import with_previous_month
from emberline.operators.ranking import order_by_amount_desc, get_top_n_per_group
from emberline.plans.spend import (
    price_contract_usage,
    load_contract_spend,
    read_valid_contracts,
    build_portfolio_rollup,
)
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, Contract

# Grouping columns for each aggregation level of the drill-down table.
SUBTOTAL_LEVELS = {
    "total": (),
    "month": ("month",),
    "group": ("product_group",),
    "month_group": ("month", "product_group"),
    "group_sku": ("product_group", "sku_name"),
    "month_group_sku": ("month", "product_group", "sku_name"),
}

BASELINE_DAYS = 28
FEWEST_ACTIVE_DAYS = 7
SPIKE_DEVIATIONS = 3


def spend_subtotals(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Sum contract spend by month, product group and SKU, with subtotals and a grand total."""
    dimensions = SUBTOTAL_LEVELS["month_group_sku"]
    agg_exprs = [
        F.sum("priced_rows").alias("priced_rows"),
        coalesce_zero(sum_quantity("dbus")).alias("dbus"),
        sum_money_or_zero("list_cost_usd").alias("list_cost_usd"),
        sum_money_or_zero("contract_cost_usd").alias("contract_cost_usd"),
    ]

    def null_if_rolled_up(dimension: str) -> Column:
        levels = [
            level for level, columns in SUBTOTAL_LEVELS.items() if dimension in columns
        ]
        return F.when(F.col("level").isin(levels), F.col(dimension)).alias(dimension)

    # Add a placeholder row: grouping sets would return no grand total for a contract without usage.
    placeholder_total = spark.sql("SELECT 'total' AS level, 0L AS priced_rows")
    subtotals = (
        load_contract_spend(BillingTables(spark, data), contract)
        .withColumn("month", month_of())
        .groupBy(*dimensions)
        .agg(*agg_exprs)
        .withColumn("level", F.explode(F.lit(list(SUBTOTAL_LEVELS))))
        .unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("level", *map(null_if_rolled_up, dimensions))
        .agg(*agg_exprs)
    )
    return decimals_to_doubles(subtotals)


def top_monthly_movers(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT, top: int = 10
) -> DataFrame:
    """Return each month's top (workspace, product group) pairs by absolute change in spend."""
    tables = BillingTables(spark, data)
    group_keys = ["workspace_id", "product_group"]
    monthly_spend = (
        price_contract_usage(tables.usage("workspace_id"), tables, contract)
        .groupBy(month_of(), *group_keys)
        .agg(sum_money("contract_cost_usd").alias("cost_usd"))
    )
    changes = (
        with_previous_month(monthly_spend, group_keys, ["cost_usd"], contract)
        .withColumnRenamed("previous_cost_usd", "previous_usd")
        .withColumn("change_usd", F.expr("cost_usd - previous_usd"))
        .filter("change_usd != 0")
    )
    ranked = get_top_n_per_group(
        changes,
        ["month"],
        [*order_by_amount_desc(F.abs("change_usd")), *group_keys],
        top,
    )
    return decimals_to_doubles(ranked.select("month", "position", *changes.columns[1:]))


def team_chargeback(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    tag: str = "team",
) -> DataFrame:
    """Return monthly spend per account and team, allocating untagged spend proportionally.

    Untagged spend is allocated only to teams with positive spend. If there are none, it remains
    unallocated.
    """
    tables = BillingTables(spark, data)
    team_spend = (
        price_contract_usage(
            tables.usage("account_id", "custom_tags"), tables, contract
        )
        .groupBy("account_id", month_of(), tag_value("custom_tags", tag).alias("team"))
        .agg(sum_money_or_zero("contract_cost_usd").alias("direct_usd"))
    )
    direct_cost = F.col("direct_usd")
    is_untagged = F.isnull("team")
    is_eligible = ~is_untagged & (direct_cost > 0)
    # Use a join instead of a window: tags are free text, so teams per account are unbounded.
    account_totals = team_spend.groupBy("account_id", "month").agg(
        sum_money_where(is_untagged, "direct_usd").alias("to_share"),
        sum_money_where(is_eligible, "direct_usd").alias("base"),
    )
    allocated_cost = ratio(
        F.col("to_share").cast("double") * direct_cost, F.col("base")
    )
    chargeback = (
        F.when(is_eligible, direct_cost + allocated_cost)
        .when(is_untagged & (F.col("base") > 0), 0.0)
        .otherwise(direct_cost)
    )
    joined = team_spend.join(account_totals, ["account_id", "month"])
    return decimals_to_doubles(
        joined.select(*team_spend.columns, chargeback.alias("charged_usd"))
    )


def top_resources_per_contract(
    spark: SparkSession, data: str, top: int = 10
) -> DataFrame:
    """Return each contract's top resources by cost, with their percentage of its total spend."""
    tables = BillingTables(spark, data)
    usage = tables.usage("account_id", "resource_id")
    resource_keys = ["contract_id", "resource_id"]
    costs = (
        build_portfolio_rollup(
            usage, tables, read_valid_contracts(tables), "resource_id"
        )
        .groupBy(*resource_keys, "usage_date")
        .agg(sum_money("contract_cost_usd").alias("cost_usd"))
        .groupingSets([resource_keys, ["contract_id"]], *resource_keys)
        .agg(
            sum_money_or_zero("cost_usd").alias("cost_usd"),
            F.count("*").alias("active_days"),
            (F.grouping("resource_id") == 1).alias("is_whole"),
        )
        .filter("is_whole OR resource_id IS NOT NULL")
    )
    # Rank the contract total first so the top-N filter retains it for use as the denominator.
    sort_order = [
        F.desc("is_whole"),
        *order_by_amount_desc(F.col("cost_usd")),
        "resource_id",
    ]
    total_cost = F.first("cost_usd").over(
        Window.partitionBy("contract_id").orderBy("position")
    )
    ranked = (
        get_top_n_per_group(costs, ["contract_id"], sort_order, top + 1)
        .withColumn("pct_of_spend", ratio(F.col("cost_usd") * 100, total_cost))
        .filter("NOT is_whole")
        .withColumn("position", F.col("position") - 1)
        .select(
            "contract_id",
            "position",
            "resource_id",
            "cost_usd",
            "active_days",
            "pct_of_spend",
        )
    )
    return decimals_to_doubles(ranked)


def daily_spend_spikes(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Find days when an account's spend is over three standard deviations above its baseline.

    The baseline is the mean of the previous 28 days and requires at least seven days with positive
    spend. A zero-spend day is never a spike against such a baseline, so missing dates do not need
    to be filled in.
    """
    tables = BillingTables(spark, data)
    daily_spend = (
        price_contract_usage(tables.usage("account_id"), tables, contract)
        .groupBy("account_id", "usage_date")
        .agg(sum_money_or_zero("contract_cost_usd").alias("spend_usd"))
    )
    # Subtract exact totals so rounding error cannot flag constant spend as a spike.
    scaled_excess = F.col("spend_usd") * BASELINE_DAYS - F.col("baseline_total")
    spikes = _with_baseline(daily_spend).filter(
        (F.col("usage_date") >= contract.start + timedelta(days=BASELINE_DAYS))
        & (F.col("days_active") >= FEWEST_ACTIVE_DAYS)
        & (scaled_excess > F.col("stddev_usd") * SPIKE_DEVIATIONS * BASELINE_DAYS)
    )
    return decimals_to_doubles(
        spikes.select(*daily_spend.columns, "baseline_usd", "stddev_usd")
    )


def _with_baseline(days: DataFrame) -> DataFrame:
    """Add the rolling mean and standard deviation of prior days, treating missing days as zero."""
    account_window = Window.partitionBy("account_id").orderBy("day")
    baseline_window = account_window.rangeBetween(-BASELINE_DAYS, -1)

    def get_cumulative_spend(lag_days: int) -> Column:
        cumulative_window = account_window.rangeBetween(
            Window.unboundedPreceding, -lag_days
        )
        return coalesce_zero(F.sum("spend_usd").over(cumulative_window))

    indexed = days.selectExpr(
        "*", "unix_date(usage_date) AS day", "double(spend_usd) AS amount"
    )
    rolling_stats = indexed.withColumns(
        {
            "baseline_total": to_money(
                get_cumulative_spend(1) - get_cumulative_spend(BASELINE_DAYS + 1)
            ),
            "days_used": F.count("*").over(baseline_window),
            "days_active": F.count_if(F.col("amount") > 0).over(baseline_window),
            "variance_used": F.var_pop("amount").over(baseline_window),
        }
    )
    baseline_total = F.col("baseline_total")
    days_used = F.col("days_used")
    # Total sum of squares: the within-group term for days with usage, plus the between-group
    # term for days with and without usage.
    missing_fraction = 1 - days_used / BASELINE_DAYS
    sum_squares = days_used * (
        F.col("variance_used")
        + missing_fraction * ratio(baseline_total, days_used) ** 2
    )
    return rolling_stats.withColumns(
        {
            "baseline_usd": ratio(baseline_total, F.lit(BASELINE_DAYS)),
            "stddev_usd": F.sqrt(sum_squares / (BASELINE_DAYS - 1)),
        }
    )
