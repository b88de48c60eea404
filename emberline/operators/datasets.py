"""Per-contract dashboard aggregates, computed from a priced usage rollup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.dates import count_days_inclusive, month_of
from emberline.functions.money import (
    to_money,
    sum_quantity,
    ratio,
    rounded_ratio,
    sum_money,
)
from emberline.operators.contracts import prepaid_amount, remaining_balance
from emberline.operators.ranking import order_by_amount_desc
from emberline.terms import DAYS_PER_BURN_MONTH

DETAIL_ROWS = 100


def kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions required by ``compute_kpis``."""
    return [
        sum_money("contract_cost_usd").alias("spent_to_date_usd"),
        sum_money("list_cost_usd").alias("list_cost_to_date_usd"),
        F.min("usage_date").alias("earliest_usage_date"),
        F.max("usage_date").alias("latest_usage_date"),
    ]


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Compute KPIs from contract totals. KPIs are null, not zero, for contracts without costs."""
    spent = F.col("spent_to_date_usd")
    active_days = count_days_inclusive("earliest_usage_date", "latest_usage_date")
    amount = F.col("contract_amount_usd")
    exact_pct = F.when(
        prepaid_amount() == amount, rounded_ratio(spent * 100, prepaid_amount(), 2)
    )
    return totals.withColumns(
        {
            "remaining_usd": remaining_balance(spent),
            "pct_consumed": exact_pct.otherwise(F.round(ratio(spent * 100, amount), 2)),
            "avg_monthly_burn_usd": rounded_ratio(
                spent * DAYS_PER_BURN_MONTH, active_days, 2
            ),
        }
    )


def aggregate_monthly_spend(priced: DataFrame) -> DataFrame:
    """Aggregate spend and DBUs by calendar month and product group."""
    return priced.groupBy("contract_id", month_of(), "product_group").agg(
        sum_rounded_to_cents("contract_cost_usd"), _sum_dbus()
    )


def aggregate_spend_by_group(priced: DataFrame) -> DataFrame:
    """Aggregate spend by product group, with each group's share of the unrounded contract total.

    For a single contract, Spark warns about an unpartitioned window. It has only one row per group.
    """
    group_totals = priced.groupBy("contract_id", "product_group").agg(
        _sum_dbus(),
        sum_rounded_to_cents("list_cost_usd"),
        sum_rounded_to_cents("contract_cost_usd"),
        _avg_discount_percent().alias("avg_discount_pct"),
        sum_money("contract_cost_usd").alias("part"),
    )
    return (
        group_totals.withColumn(
            "whole", to_money(F.sum("part").over(Window.partitionBy("contract_id")))
        )
        .withColumn(
            "pct_of_total", rounded_ratio(F.col("part") * 100, F.col("whole"), 2)
        )
        .drop("part", "whole")
    )


def aggregate_spend_by_sku(priced: DataFrame) -> DataFrame:
    """Aggregate spend by product group and SKU. Averages are per priced row, not cost-weighted."""
    mean_price = rounded_ratio(sum_money("price_sum"), F.sum("rows_with_price"), 4)
    return priced.groupBy("contract_id", "product_group", "sku_name").agg(
        _sum_dbus(),
        mean_price.alias("avg_list_price"),
        _avg_discount_percent().alias("discount_pct"),
        sum_rounded_to_cents("list_cost_usd"),
        sum_rounded_to_cents("contract_cost_usd"),
    )


def order_by_cost_desc(*tie_breakers: str) -> list[Column]:
    """Return sort keys: displayed (rounded) cost descending, then ``tie_breakers`` ascending."""
    return [
        *order_by_amount_desc(F.col("contract_cost_usd")),
        *map(F.asc_nulls_first, tie_breakers),
    ]


def sum_rounded_to_cents(column_name: str) -> Column:
    """Sum a cost column and round to cents, keeping the column name."""
    return F.round(sum_money(column_name), 2).alias(column_name)


def _sum_dbus() -> Column:
    return F.round(sum_quantity("dbus"), 1).alias("dbus")


def _avg_discount_percent() -> Column:
    """Average the discount over priced rows, since per-SKU discounts can vary within a group."""
    percent_points = (F.col("discount_pct") * 100).cast("long")
    return rounded_ratio(
        F.sum(percent_points * F.col("priced_rows")), F.sum("priced_rows"), 1
    )
