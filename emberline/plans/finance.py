"""Finance reports: prepaid liability, invoice lines and late usage accruals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import explode_months, month_of, utc_day
from emberline.functions.money import (
    decimals_to_doubles,
    at_least_zero,
    sum_dollars,
    to_clamped_money,
    overflow_amount,
    coalesce_zero,
    ratio,
    sum_money,
    sum_money_where,
)
from emberline.functions.statistics import clamp
from emberline.operators.contracts import (
    with_contract_totals,
    prepaid_amount,
    prepaid_overflow,
    aggregate_top_ups,
)
from emberline.operators.curves import cumulative_window
from emberline.operators.pricing import total_cost
from emberline.operators.rollover import (
    renewal_chain_window,
    with_carryover,
    with_chain_head,
)
from emberline.plans.spend import (
    build_contract_rollup,
    read_valid_contracts,
    load_portfolio_spend,
    read_usage_through,
)
from emberline.session import materialize
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY, Contract

CENT = Decimal("0.01")


def prepaid_liability(
    spark: SparkSession, data: str, today: date = EXAMPLE_TODAY, rollover: bool = False
) -> DataFrame:
    """Return the monthly roll-forward of the prepaid liability through ``today``.

    Opening + signed + topped up - consumed - expired = closing. Spend above the prepaid balance
    counts as overage rather than consumption, and is reversed if later funding covers it.

    An unused balance expires with its contract. With ``rollover`` it carries over to the renewal,
    following the rules of ``renewal_rollover``, and expires only at the end of the renewal chain.
    """
    balance = F.col("balance")
    previous_balance = coalesce_zero(
        F.lag(balance).over(Window.partitionBy("contract_id").orderBy("month"))
    )
    is_closing_month = _falls_in_month("closes_on", today)
    overage = at_least_zero(-balance) - at_least_zero(-previous_balance)
    amounts = {
        "opening_usd": at_least_zero(previous_balance),
        "signed_usd": F.col("signed"),
        "topped_up_usd": F.expr("topped_up + topped_up_excess"),
        "consumed_usd": F.col("spent") - overage,
        "expired_usd": F.when(
            is_closing_month & ~F.col("renewed"), at_least_zero(balance)
        ),
        "closing_usd": F.when(~is_closing_month, at_least_zero(balance)),
        "overage_usd": overage,
    }
    monthly_balances = _compute_monthly_balances(
        BillingTables(spark, data), today, rollover
    ).withColumns(amounts)
    return monthly_balances.groupBy("month").agg(
        *[sum_dollars(F.col(name)).alias(name) for name in amounts]
    )


def monthly_invoice_lines(spark: SparkSession, data: str) -> DataFrame:
    """Return monthly cost per contract and product group, in cents that sum to the invoice total.

    Rounding each line independently can miss the rounded total by a few cents. This uses the
    largest remainder method: lines are rounded down, and the shortfall is allocated one cent each
    to the lines with the largest remainders.
    """
    tables = BillingTables(spark, data)
    lines = (
        load_portfolio_spend(tables, read_valid_contracts(tables))
        .groupBy("contract_id", month_of(), "product_group")
        .agg(total_cost().alias("exact_usd"))
        .withColumn("whole_cents", F.floor("exact_usd", F.lit(2)))
    )
    remainder_window = Window.partitionBy("contract_id", "month").orderBy(
        F.expr("exact_usd - whole_cents").desc(), "product_group"
    )
    invoice_window = remainder_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    invoice_total = F.round(F.sum("exact_usd").over(invoice_window), 2)
    shortfall = invoice_total - F.sum("whole_cents").over(invoice_window)
    extra_cent = F.when(
        F.row_number().over(remainder_window) * CENT <= shortfall, CENT
    ).otherwise(0)
    invoiced = lines.withColumns(
        {
            "invoiced_usd": F.col("whole_cents") + extra_cent,
            "invoice_total_usd": invoice_total,
        }
    )
    return decimals_to_doubles(invoiced.drop("whole_cents"))


def late_usage_accrual(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
    open_days: int = 90,
) -> DataFrame:
    """Estimate the late-arriving spend for each of the last ``open_days`` days.

    Earlier days are treated as complete and give the share of daily spend expected at each
    ingestion lag. Typical daily spend is estimated from the open days, weighted by those shares,
    and each day accrues the portion not yet expected to have arrived. Rows ingested after
    ``today`` are excluded.
    """
    # These unpartitioned windows only receive one row per day of lag.
    running_window = Window.orderBy("days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    usage_date = F.date_sub(F.lit(today), "days")
    share = F.col("expected_share")
    typical_daily_spend = ratio(
        F.sum("known_usd").over(full_window), F.sum(share).over(full_window)
    )
    accruals = (
        _aggregate_spend_by_lag(BillingTables(spark, data), contract, today, open_days)
        .withColumn(
            "expected_share",
            ratio(F.sum("past").over(running_window), F.sum("past").over(full_window)),
        )
        .filter(
            (F.col("days") < open_days)
            & usage_date.between(contract.start, contract.end)
        )
        .select(
            usage_date.alias("usage_date"),
            "known_usd",
            share,
            (typical_daily_spend * (1 - share)).alias("accrued_usd"),
        )
    )
    return decimals_to_doubles(accruals)


def _compute_monthly_balances(
    tables: BillingTables, today: date, rollover: bool
) -> DataFrame:
    """Compute inflows, outflows and the running ``balance`` for each month a contract is open."""
    contracts = read_valid_contracts(
        tables, *(["renews_contract_id"] if rollover else [])
    )
    movements = load_portfolio_spend(tables, contracts).unionByName(
        aggregate_top_ups(tables.read("top_ups"), contracts), allowMissingColumns=True
    )
    monthly = (
        movements.filter(F.col("usage_date") <= today)
        .groupBy("contract_id", month_of())
        .agg(
            sum_money("top_up_usd").alias("topped_up"),
            F.sum("top_up_excess").alias("topped_up_excess"),
            total_cost().alias("spent"),
        )
    )
    if rollover:
        monthly = materialize(monthly, "monthly-movements")
        contract_periods = _with_rollover(contracts, monthly)
    else:
        contract_periods = contracts.selectExpr(
            "*",
            "contract_start AS carried_on",
            "0D AS carried_in_usd",
            "contract_end AS closes_on",
            "false AS renewed",
        )

    opens_on = F.least("contract_start", "carried_on")
    signed_amount = F.when(
        _falls_in_month("contract_start", today), F.col("contract_amount_usd")
    )
    inflows = [
        signed_amount,
        F.when(_falls_in_month("carried_on", today), F.col("carried_in_usd")),
    ]
    net_change = sum(
        (coalesce_zero(to_clamped_money(amount)) for amount in inflows),
        F.expr("topped_up - spent"),
    )
    overflow = sum(map(overflow_amount, inflows), F.col("topped_up_excess"))
    balance = F.sum(net_change).over(cumulative_window("month")) + F.sum(overflow).over(
        cumulative_window("month")
    )
    return (
        contract_periods.filter(opens_on <= today)
        .withColumn(
            "month", explode_months(opens_on, F.least("closes_on", F.lit(today)))
        )
        .join(monthly, ["contract_id", "month"], "left")
        .fillna(0, ["topped_up", "topped_up_excess", "spent"])
        .withColumns({"signed": signed_amount, "balance": balance})
    )


def _with_rollover(contracts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Add each contract's carryover, closing date and renewal flag.

    A contract closes and carries its balance over once it and all its predecessors have ended.
    """
    totals = with_contract_totals(
        with_chain_head(contracts),
        monthly,
        net=sum_money(coalesce_zero("topped_up") - F.col("spent")),
        net_excess=F.sum("topped_up_excess"),
    )
    return (
        with_carryover(
            totals,
            prepaid_amount() + F.col("net"),
            prepaid_overflow() + F.col("net_excess"),
        )
        .withColumn("closes_on", F.max("contract_end").over(renewal_chain_window()))
        .withColumn("carried_on", F.lag("closes_on").over(renewal_chain_window()))
        .withColumn(
            "renewed", F.lead("contract_id").over(renewal_chain_window()).isNotNull()
        )
    )


def _falls_in_month(day: str, today: date) -> Column:
    return (F.col("month") == F.trunc(day, "month")) & (F.col(day) <= today)


def _aggregate_spend_by_lag(
    tables: BillingTables, contract: Contract, today: date, open_days: int
) -> DataFrame:
    """Aggregate spend by age or ingestion lag, for each value of ``days`` up to ``open_days``.

    ``known_usd`` is the spend of the open day of that age. ``past`` is the spend of complete days
    that arrived with that lag, with all longer lags bucketed into the last row.
    """
    as_of_date = F.lit(today)
    ingestion_date = utc_day("ingested_at")
    usage = read_usage_through(tables, today, "ingested_at").filter(
        ingestion_date <= as_of_date
    )
    delay = clamp(F.datediff(ingestion_date, "usage_date"), 0, open_days).alias("delay")
    age_days = F.datediff(as_of_date, "usage_date")
    is_open = age_days < open_days
    age_spine = tables.spark.range(open_days, numPartitions=1).selectExpr(
        "int(id) AS days"
    )
    return (
        build_contract_rollup(usage, tables, contract, delay)
        .withColumn("days", F.when(is_open, age_days).otherwise(F.col("delay")))
        .unionByName(age_spine, allowMissingColumns=True)
        .groupBy("days")
        .agg(
            sum_money_where(is_open, "contract_cost_usd").alias("known_usd"),
            sum_money_where(~is_open, "contract_cost_usd").alias("past"),
        )
    )
