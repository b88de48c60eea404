"""Predict the risk that an active contract overspends its prepaid pool.

The model is trained on snapshots of completed contracts taken every 30 days, each labelled with
the contract's final outcome. Active contracts are scored on a single snapshot as of today.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import explode_range
from emberline.functions.statistics import clamp
from emberline.operators.contracts import (
    days_since_start,
    with_contract_totals,
    prepaid_amount,
    term_days,
)
from emberline.operators.pricing import total_cost
from emberline.plans.spend import (
    read_valid_contracts,
    build_portfolio_rollup,
    read_usage_through,
)
from emberline.session import materialize
from emberline.sources.tables import BillingTables
from emberline.terms import DAYS_PER_BURN_MONTH, EXAMPLE_TODAY

logger = logging.getLogger(__name__)

RECENT_MONTHS = 3
RECENT_DAYS = RECENT_MONTHS * DAYS_PER_BURN_MONTH
FEATURES = ("at_lifetime_rate", "at_recent_rate")
FEATURE_LIMIT = 3.0
REGULARIZATION = 0.001

# Fallback intercept and weights, used until the training data contains both classes.
STARTING_MODEL = (0.0, 2.0, 2.0)


def overrun_risk(
    spark: SparkSession, data: str, today: date = EXAMPLE_TODAY
) -> DataFrame:
    """Return the overrun probability for each active contract that is at least 90 days old."""
    snapshots = materialize(
        _build_snapshots(BillingTables(spark, data), today), "contract-snapshots"
    )
    intercept, *weights = _fit(snapshots.filter("overran IS NOT NULL"))
    log_odds = intercept + sum(
        F.col(name) * w for name, w in zip(FEATURES, weights, strict=True)
    )
    return snapshots.filter("overran IS NULL").select(
        "contract_id", "spent_usd", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _fit(labelled_snapshots: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression and return its intercept and weights."""
    (has_both_classes,) = labelled_snapshots.agg(
        F.min("overran") < F.max("overran")
    ).first()
    if not has_both_classes:
        logger.warning(
            "No contracts have finished both ways yet; risks use the starting weights"
        )
        return STARTING_MODEL
    examples = labelled_snapshots.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("overran").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=REGULARIZATION).fit(
        examples
    )
    # Round because the trailing digits depend on task completion order.
    return tuple(
        round(float(weight), 4) for weight in (model.intercept, *model.coefficients)
    )


def _build_snapshots(tables: BillingTables, today: date) -> DataFrame:
    """Compute ``FEATURES`` and ``spent_usd`` per snapshot; ``overran`` is null if still active."""
    today_col = F.lit(today)
    contracts = read_valid_contracts(tables).filter(
        F.col("contract_start") <= today - timedelta(days=RECENT_DAYS)
    )
    cutoff_date = F.least("contract_end", today_col)

    def months_before_cutoff(date_col: str) -> Column:
        return F.floor(F.datediff(cutoff_date, date_col) / DAYS_PER_BURN_MONTH)

    spend = build_portfolio_rollup(
        read_usage_through(tables, today, "account_id"), tables, contracts
    )
    monthly_costs = with_contract_totals(
        contracts.withColumn(
            "back", explode_range(F.lit(0), months_before_cutoff("contract_start"))
        ),
        spend.withColumn("back", months_before_cutoff("usage_date")),
        "back",
        cost=total_cost(),
    )

    contract_window = Window.partitionBy("contract_id").orderBy(F.desc("back"))

    def sum_cost_between(start: int, end: int) -> Column:
        return F.sum("cost").over(contract_window.rowsBetween(start, end))

    is_completed = F.col("contract_end") <= today_col
    lifetime_cost = sum_cost_between(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_elapsed = (
        days_since_start(cutoff_date) + 1 - F.col("back") * DAYS_PER_BURN_MONTH
    )
    snapshots = monthly_costs.withColumns(
        {
            "spent_usd": sum_cost_between(Window.unboundedPreceding, 0).cast("double"),
            "recent_usd": sum_cost_between(1 - RECENT_MONTHS, 0).cast("double"),
            "overran": F.when(is_completed, lifetime_cost > prepaid_amount()),
            "days_left": term_days() + 1 - days_elapsed,
        }
    ).filter((days_elapsed > RECENT_DAYS) & (is_completed == (F.col("back") > 0)))
    return snapshots.select(
        "contract_id",
        "spent_usd",
        "overran",
        _projected_overrun(F.col("spent_usd") / days_elapsed).alias("at_lifetime_rate"),
        _projected_overrun(F.col("recent_usd") / RECENT_DAYS).alias("at_recent_rate"),
    )


def _projected_overrun(daily_rate: Column) -> Column:
    """Return the log ratio of projected spend to contract amount, scaled up as the end nears."""
    days_left = F.col("days_left")
    projected_ratio = (F.col("spent_usd") + daily_rate * days_left) / F.col(
        "contract_amount_usd"
    )
    scaled = F.log(projected_ratio) / F.sqrt(days_left / term_days())
    # The log of a zero projection is null, which clamp maps to the lower limit.
    return clamp(scaled, -FEATURE_LIMIT, FEATURE_LIMIT)
