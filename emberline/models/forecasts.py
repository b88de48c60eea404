"""Forecast prepaid pool exhaustion dates and spend per product group."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import DAYS_PER_WEEK, inclusive_sequence, explode_range
from emberline.functions.money import at_least_zero, ratio, sum_money
from emberline.operators.contracts import (
    days_since_start,
    in_contract_window,
    term_days,
)
from emberline.operators.curves import first_over_budget, spend_steps
from emberline.plans.spend import (
    build_contract_rollup,
    read_valid_contracts,
    load_portfolio_spend,
    read_usage_through,
)
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY, Contract

# Minimum days of history required by either forecast.
FEWEST_DAYS = 28

# Product group model parameters. The full history is used with exponential decay: the level tracks
# recent weeks, while the trend, day-of-week factors and interval width adapt more slowly.
ACTIVE_MONTHS = 6
LEVEL_HALF_LIFE_DAYS = 56
SHAPE_HALF_LIFE_DAYS = 120
TREND_DAMPING = 0.5
WEEKDAY_PRIOR_WEEKS = 1.5
LOWEST_FIT_SHARE = 0.1


def exhaustion_trend_forecast(
    spark: SparkSession, data: str, today: date = EXAMPLE_TODAY
) -> DataFrame:
    """Fit a linear trend to each active contract's daily spend and extrapolate to its end date.

    Days without usage count as 0. They contribute nothing to the least-squares sums, so missing
    dates do not need to be filled in. Forecast daily spend is floored at 0.
    """
    tables = BillingTables(spark, data)
    active_contracts = read_valid_contracts(tables).filter(
        in_contract_window(today)
        & in_contract_window(today - timedelta(days=FEWEST_DAYS - 1))
    )
    age_today = days_since_start(F.lit(today))
    sums = (
        spend_steps(
            active_contracts, load_portfolio_spend(tables, active_contracts), today
        )
        .groupBy(
            "contract_id", "contract_start", "contract_years", "contract_amount_usd"
        )
        .agg(
            sum_money("daily_spend").cast("double").alias("spent"),
            F.sum(
                F.col("daily_spend") * (days_since_start("usage_date") * 2 - age_today)
            ).alias("tilt"),
            first_over_budget().alias("exhausted_on"),
        )
    )
    n_days = age_today + 1.0
    slope = ratio(F.col("tilt"), n_days * (n_days * n_days - 1) / 6)
    trends = sums.withColumns(
        {
            "intercept_usd": F.col("spent") / n_days - slope * age_today / 2,
            "slope_usd": slope,
        }
    )

    def accumulate_spend(acc: Column, day: Column) -> Column:
        spent = acc["spent"] + at_least_zero(
            F.col("intercept_usd") + F.col("slope_usd") * day
        )
        overrun_date = F.when(
            spent > F.col("contract_amount_usd"), F.date_add("contract_start", day)
        )
        exhausted_on = F.coalesce(acc["exhausted_on"], overrun_date)
        return F.struct(spent.alias("spent"), exhausted_on.alias("exhausted_on"))

    future_days = F.coalesce(inclusive_sequence(age_today + 1, term_days()), F.array())
    projection = F.aggregate(
        future_days, F.struct("spent", "exhausted_on"), accumulate_spend
    )
    return trends.withColumn("outlook", projection).selectExpr(
        "contract_id",
        "intercept_usd",
        "slope_usd",
        "outlook.spent AS projected_total_usd",
        "outlook.exhausted_on AS exhaustion_date",
    )


def group_spend_forecast(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
    days_ahead: int = 92,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast daily spend per product group after today, with a prediction interval.

    The forecast is the recent level plus a damped trend, multiplied by a day-of-week factor.
    The interval uses percentiles of historical actual-to-fitted ratios. Groups with spend on fewer
    than 28 days in the last six months are excluded.
    """
    tables = BillingTables(spark, data)
    daily_spend = (
        build_contract_rollup(read_usage_through(tables, today), tables, contract)
        .groupBy("product_group", "usage_date")
        .agg(
            at_least_zero(sum_money("contract_cost_usd").cast("double")).alias("spend")
        )
    )
    predictions = _with_expected_spend(
        _build_group_calendars(daily_spend, today, days_ahead)
    )

    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    # F.percentile only accepts integer frequencies.
    frequency = F.ceil(_decay_weight(SHAPE_HALF_LIFE_DAYS) * 1e6)
    ratio_bounds = F.percentile(F.expr("spend / fitted"), quantiles, frequency)
    return (
        predictions.withColumn(
            "misses", ratio_bounds.over(Window.partitionBy("product_group"))
        )
        .filter("day > 0")
        .select(
            "product_group",
            F.date_add(F.lit(today), "day").alias("usage_date"),
            "forecast_usd",
            F.expr("forecast_usd * least(misses[0], 1) AS lower_usd"),
            F.expr("forecast_usd * greatest(misses[1], 1) AS upper_usd"),
        )
    )


def _build_group_calendars(
    daily_spend: DataFrame, today: date, days_ahead: int
) -> DataFrame:
    """Build a date spine for each active group from its first usage, where ``day`` 0 is today.

    ``spend`` is 0 on past days without usage, and null on future days.
    """
    today_col = F.lit(today)
    day = F.datediff("usage_date", today_col)
    is_recent = F.col("usage_date") >= F.add_months(
        F.date_add(today_col, 1), -ACTIVE_MONTHS
    )
    return (
        daily_spend.groupBy("product_group")
        .agg(
            F.count_if(is_recent & (F.col("spend") > 0)).alias("active_days"),
            F.min(day).alias("first_day"),
            F.map_from_entries(F.collect_list(F.struct(day, "spend"))).alias("history"),
        )
        .filter(F.col("active_days") >= FEWEST_DAYS)
        .withColumn("day", explode_range(F.col("first_day"), F.lit(days_ahead)))
        .selectExpr(
            "product_group",
            "day",
            "if(day > 0, NULL, ifnull(history[day], 0)) AS spend",
        )
    )


def _with_expected_spend(days: DataFrame) -> DataFrame:
    """Add ``fitted``, the in-sample estimate for past days, and ``forecast_usd``."""
    day, spend = F.col("day"), F.col("spend")
    group_window = Window.partitionBy("product_group")
    weekday_window = Window.partitionBy(
        "product_group", F.pmod(day, F.lit(DAYS_PER_WEEK))
    )
    slow_decay = _decay_weight(SHAPE_HALF_LIFE_DAYS)
    fast_decay = _decay_weight(LEVEL_HALF_LIFE_DAYS)

    def weighted_avg(value: Column, weight: Column = slow_decay) -> Column:
        return F.sum(weight * value).over(group_window) / F.sum(weight).over(
            group_window
        )

    mean = weighted_avg(spend)
    mean_day = weighted_avg(day)
    # Pseudo-observations at the mean shrink the day-of-week factors of sparse groups towards 1.
    weekday_mean = (
        F.sum(slow_decay * spend).over(weekday_window) + mean * WEEKDAY_PRIOR_WEEKS
    ) / (F.sum(slow_decay).over(weekday_window) + WEEKDAY_PRIOR_WEEKS)
    slope = (weighted_avg(spend * day) - mean * mean_day) / (
        weighted_avg(day**2) - mean_day**2
    )
    components = days.withColumns(
        {
            "mean": mean,
            "factor": weekday_mean / mean,
            "slope": slope * TREND_DAMPING,
            "middle_day": mean_day,
            "level_day": weighted_avg(day, fast_decay),
        }
    )

    mean, factor, slope = map(F.col, ("mean", "factor", "slope"))
    level = weighted_avg(spend, fast_decay) / weighted_avg(factor, fast_decay)
    trend = F.greatest(
        mean + slope * (day - F.col("middle_day")), mean * LOWEST_FIT_SHARE
    )
    return components.withColumns(
        {
            "fitted": trend * factor,
            "forecast_usd": at_least_zero(level + slope * (day - F.col("level_day")))
            * factor,
        }
    )


def _decay_weight(half_life_days: int) -> Column:
    """Return a weight that is 1 today, decays exponentially with age, and is 0 for future days."""
    return F.when(
        F.col("day") <= 0, F.pow(2.0, F.col("day") / half_life_days)
    ).otherwise(0.0)
