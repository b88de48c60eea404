"""Burn-down curves.

Cumulative spend is a step function that changes only on days with usage. Curves are therefore
shuffled and aggregated as steps, and expanded to daily rows only at the end, when needed.
A contract has at most one step per calendar day, which bounds the size of every window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.functions.dates import count_days_inclusive, explode_range
from emberline.functions.money import (
    SMALLEST_MONEY,
    at_least_zero,
    to_money,
    coalesce_zero,
    integer_divide,
)
from emberline.operators.contracts import (
    CONTRACT_DETAIL_COLUMNS,
    days_since_start,
    prepaid_amount,
    term_days,
)

# Burn-down chart series labels, mapped to their curve columns.
ACTUAL_SERIES = "Actual contract spend"
SERIES = {
    ACTUAL_SERIES: "cumulative_spend",
    "Expected linear burn": "expected_spend",
    "Contract budget": "contract_amount",
}


def cumulative_window(*order_by: Column | str) -> WindowSpec:
    """Return a window over a contract's rows up to and including the current row."""
    window = Window.partitionBy("contract_id").orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def spend_steps(
    contracts: DataFrame,
    priced: DataFrame,
    today: date | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Compute each contract's cumulative spend steps, from its start through its end or ``today``.

    ``cumulative_spend`` applies from ``usage_date`` through ``step_end``. Every contract has an
    initial zero-spend step, which is empty if usage begins on day 0 or the start is after ``today``.
    ``also`` lists additional amount columns of ``priced`` to accumulate as ``cumulative_<name>``.
    """
    last_day = F.col("contract_end")
    if today is not None:
        priced = priced.filter(F.col("usage_date") <= today)
        last_day = F.least(last_day, F.lit(today))
    priced = priced.withColumn("spend", to_money("contract_cost_usd"))
    amount_types = {name: priced.schema[name].dataType for name in ("spend", *also)}
    daily_totals = priced.groupBy("contract_id", "usage_date").agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in amount_types.items()]
    )
    initial_rows = contracts.withColumn("usage_date", F.col("contract_start"))

    # Only the initial row has the contract terms, so sort it first and forward-fill them.
    order_by = ("usage_date", F.asc_nulls_last("contract_start"))
    window = cumulative_window(*order_by)
    next_step_date = F.lead("usage_date").over(
        Window.partitionBy("contract_id").orderBy(*order_by)
    )
    steps = daily_totals.unionByName(initial_rows, allowMissingColumns=True).select(
        "contract_id",
        "usage_date",
        coalesce_zero("spend").alias("daily_spend"),
        F.date_sub(next_step_date, 1).alias("step_end"),
        *[F.first(name).over(window).alias(name) for name in CONTRACT_DETAIL_COLUMNS],
        *[
            coalesce_zero(F.sum(name).over(window))
            .cast(dtype)
            .alias(f"cumulative_{name}")
            for name, dtype in amount_types.items()
        ],
    )
    return steps.withColumn("step_end", F.coalesce("step_end", last_day))


def step_days() -> Column:
    return at_least_zero(count_days_inclusive("usage_date", "step_end"))


def build_daily_curve(steps: DataFrame) -> DataFrame:
    """Expand steps to one row per contract and day, with the expected linear spend and budget."""
    day = F.col("day")
    step_start = F.col("usage_date")
    amount = F.col("contract_amount_usd")
    return steps.withColumn("day", explode_range(step_start, F.col("step_end"))).select(
        "contract_id",
        day.alias("usage_date"),
        F.when(day == step_start, F.col("daily_spend"))
        .otherwise(0)
        .alias("daily_spend"),
        "cumulative_spend",
        (amount * days_since_start(day) / term_days()).alias("expected_spend"),
        amount.alias("contract_amount"),
    )


def unpivot_curve(curve: DataFrame) -> DataFrame:
    """Unpivot a single contract's curve to one row per day and series, for a line chart."""
    series_columns = [
        F.col(column).cast("double").alias(label) for label, column in SERIES.items()
    ]
    return curve.select("usage_date", *series_columns).unpivot(
        "usage_date", None, "series", "value_usd"
    )


def is_over_pace(day: Column) -> Column:
    """Check whether ``cumulative_spend`` exceeds the plan for ``day``, using exact arithmetic."""
    return F.col(
        "cumulative_spend"
    ) * term_days() > prepaid_amount() * days_since_start(day)


def first_over_budget() -> Column:
    """Aggregate steps to the first day on which cumulative spend exceeds the prepaid amount."""
    return F.min(
        F.when(F.col("cumulative_spend") > prepaid_amount(), F.col("usage_date"))
    )


def pace_status(steps: DataFrame, today: date) -> DataFrame:
    """Summarize each contract's days over pace, first day over budget, and need for a top-up."""
    spent = F.col("cumulative_spend")
    step_length = step_days()
    # Spend is constant within a step while the plan rises, so it is over pace up to a cutoff day.
    cutoff_offset = integer_divide(
        spent * term_days() - F.lit(SMALLEST_MONEY), prepaid_amount()
    )
    days_over_pace = (
        F.when(spent > prepaid_amount(), step_length)
        .when(
            spent > 0,
            F.least(
                step_length,
                at_least_zero(cutoff_offset - days_since_start("usage_date") + 1),
            ),
        )
        .otherwise(0)
    )
    is_over_pace_today = (
        (step_length > 0) & (F.col("step_end") == today) & is_over_pace(F.lit(today))
    )
    over_budget_date = first_over_budget()
    return steps.groupBy("contract_id").agg(
        F.sum(days_over_pace).alias("days_over_pace"),
        F.bool_or(is_over_pace_today).alias("over_pace_now"),
        over_budget_date.alias("first_over_budget"),
        F.coalesce(over_budget_date < F.max("contract_end"), F.lit(False)).alias(
            "top_up_needed"
        ),
    )
