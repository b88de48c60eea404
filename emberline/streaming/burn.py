"""Streaming usage aggregates: the burn-down curve, contract balances and sliding-window burn.

Rows may arrive out of order and arbitrarily late. See ``run_stream`` for ``poll_seconds``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.money import decimals_to_doubles, sum_money, sum_money_or_zero
from emberline.operators import curves
from emberline.operators.contracts import (
    remaining_balance,
    single_contract,
    term_literals,
)
from emberline.operators.pricing import total_cost
from emberline.plans.spend import (
    price_contract_usage,
    price_usage_at_list,
    read_valid_contracts,
    build_portfolio_rollup,
)
from emberline.sources.store import Store, Write
from emberline.sources.tables import BillingTables
from emberline.sources.totals import compute_updated_totals
from emberline.streaming.runner import Batch, run_stream
from emberline.terms import EXAMPLE_CONTRACT, Contract

# The partition count is stored in the checkpoint and cannot change after the stream's first run.
CURVE_STATE_PARTITIONS = 4

BURN_PERIOD = "24 hours"
BURN_STEP = "6 hours"


def stream_daily_burn(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a contract's burn-down curve through its latest usage date.

    The streaming state holds one total per contract day. A late row affects every subsequent day,
    so the curve is recomputed from those totals after each micro-batch. Usage is priced with the
    price lists as of stream startup.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "daily-burn", contract.pricing_basis)
    curve_table = store.table("curve")
    daily_spend_df = (
        price_contract_usage(tables.usage_stream(), tables, contract)
        .groupBy("usage_date")
        .agg(sum_money("contract_cost_usd").alias("contract_cost_usd"))
    )

    def build_writes(batch: Batch) -> Iterator[Write]:
        yield curve_table.replace(_build_burndown_curve(batch.rows, contract))

    run_stream(
        daily_spend_df, store, build_writes, poll_seconds, CURVE_STATE_PARTITIONS
    )
    return decimals_to_doubles(curve_table.read())


def stream_contract_balance(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the total spend and remaining balance of every contract with usage.

    Each micro-batch looks up and upserts only the affected balances.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "contract-balances")
    table = store.table("balances", keys=["contract_id"])
    max_columns = ["latest_usage_date", "last_ingested_at"]

    def build_writes(batch: Batch) -> Iterator[Write]:
        contracts = read_valid_contracts(tables)
        increments_df = batch.keep(
            _aggregate_contract_totals(batch.rows, tables, contracts)
        )
        totals_df = compute_updated_totals(table, increments_df, greatest=max_columns)
        remaining_usd = remaining_balance(F.col("spent_usd")).alias("remaining_usd")
        balances_df = totals_df.join(contracts, "contract_id", "left")
        columns = [
            "contract_id",
            "priced_rows",
            "spent_usd",
            remaining_usd,
            *max_columns,
        ]
        yield table.upsert(balances_df.select(*columns))

    run_stream(
        tables.usage_stream("account_id", "ingested_at"),
        store,
        build_writes,
        poll_seconds,
    )
    return decimals_to_doubles(table.read())


def stream_sliding_burn(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each account's list cost over 24-hour windows that slide every six hours."""
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "sliding-burn")
    table = store.table("periods", keys=["start_second", "account_id"])

    def build_writes(batch: Batch) -> Iterator[Write]:
        periods_df = batch.keep(
            _aggregate_burn_periods(price_usage_at_list(batch.rows, tables))
        )
        yield table.upsert(
            compute_updated_totals(table, periods_df, greatest=["period_start"])
        )

    run_stream(
        tables.usage_stream("account_id", "usage_start_time"),
        store,
        build_writes,
        poll_seconds,
    )
    return decimals_to_doubles(table.read().drop("start_second"))


def _build_burndown_curve(daily_spend_df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per day from the contract start through the latest usage date."""
    terms = term_literals(contract)
    usage_days_df = daily_spend_df.withColumns(
        {"contract_id": terms["contract_id"], "used": F.lit(1)}
    )
    steps_df = curves.spend_steps(
        single_contract(daily_spend_df.sparkSession, contract),
        usage_days_df,
        also=("used",),
    )
    date_with_usage = F.when(F.col("cumulative_used") > 0, F.col("usage_date"))
    steps_df = (
        steps_df.withColumn(
            "last_used", F.max(date_with_usage).over(Window.partitionBy("contract_id"))
        )
        .filter("last_used IS NOT NULL")
        .withColumn("step_end", F.least("step_end", "last_used"))
    )
    curve_df = curves.build_daily_curve(steps_df).withColumns(terms)
    return curve_df.select(
        "usage_date",
        "daily_spend",
        "cumulative_spend",
        remaining_balance(F.col("cumulative_spend")).alias("remaining_usd"),
        curves.is_over_pace(F.col("usage_date")).alias("over_pace"),
    )


def _aggregate_contract_totals(
    usage: DataFrame, tables: BillingTables, contracts: DataFrame
) -> DataFrame:
    spend_df = build_portfolio_rollup(usage, tables, contracts, latest=["ingested_at"])
    return spend_df.groupBy("contract_id").agg(
        F.sum("priced_rows").alias("priced_rows"),
        total_cost().alias("spent_usd"),
        F.max("usage_date").alias("latest_usage_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _aggregate_burn_periods(priced_df: DataFrame) -> DataFrame:
    """Aggregate row counts and list cost per account and sliding window.

    Pre-aggregating by slide interval avoids replicating every input row into four windows.
    """
    step_start = F.window("usage_start_time", BURN_STEP)["start"]
    step_totals_df = priced_df.groupBy(
        "account_id", step_start.alias("step_start")
    ).agg(
        F.count("*").alias("priced_rows"),
        sum_money("list_cost_usd").alias("list_cost_usd"),
    )
    period_start = F.window("step_start", BURN_PERIOD, BURN_STEP)["start"]
    return (
        step_totals_df.groupBy("account_id", period_start.alias("period_start"))
        .agg(
            F.sum("priced_rows").alias("priced_rows"),
            sum_money_or_zero("list_cost_usd").alias("list_cost_usd"),
        )
        .withColumn("start_second", F.unix_seconds("period_start"))
    )
