"""Model each account's historical demand at list price and forecast it over multi-year terms.

Demand is aggregated into 30-day months, indexed by ``back`` (months before today). A weighted
linear regression is fitted to the full history, with exponentially decaying weights. The trend is
damped over the forecast horizon. Total demand for a term is assumed to be log-normal.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.dates import explode_range
from emberline.functions.money import at_least_zero, coalesce_zero
from emberline.terms import DAYS_PER_BURN_MONTH, DAYS_PER_YEAR

MONTHS_PER_YEAR = DAYS_PER_YEAR / DAYS_PER_BURN_MONTH
HALF_LIFE_MONTHS = 6

# Cap the trend at this many months of growth, and floor demand at this fraction of the mean.
TREND_REACH_MONTHS = 12
MIN_DEMAND_SHARE = 0.25

# Typical yearly random drift in the demand level, excluding trend.
YEARLY_DRIFT = 0.15


def months_back(today: date) -> Column:
    return F.floor(F.datediff(F.lit(today), "usage_date") / DAYS_PER_BURN_MONTH).cast(
        "int"
    )


def fit_demand(monthly_costs: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to each account's ``list_cost`` from its first month of usage.

    ``level`` is the weighted mean cost, ``age`` the weighted mean of ``back``, and ``trend`` the
    slope per month. ``months`` is the effective sample size, and ``scatter`` the residual variance
    divided by the squared level. ``trust``, from 0 to 1, measures the strength of the trend
    relative to that noise. Missing months are treated as 0.
    """
    lag = F.col("back")
    weight = F.pow(0.5, lag / HALF_LIFE_MONTHS)
    cost = coalesce_zero(F.col("costs")[lag]).cast("double")

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    level = weighted_avg(cost)
    mean_lag = weighted_avg(lag)
    n_eff = F.sum(weight) / weighted_avg(weight)
    lag_var = weighted_avg(lag**2) - mean_lag**2
    trend = coalesce_zero(
        F.try_divide(level * mean_lag - weighted_avg(cost * lag), lag_var)
    )
    residual_var = at_least_zero(weighted_avg(cost**2) - level**2 - lag_var * trend**2)
    trend_var = F.try_divide(residual_var, n_eff * lag_var)
    # With too few months to estimate the variance, assume a coefficient of variation of 1.
    relative_var = F.when(
        n_eff > 2.5, F.try_divide(residual_var * n_eff, (n_eff - 2) * level**2)
    )
    return (
        monthly_costs.groupBy("account_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("back", "list_cost"))).alias(
                "costs"
            )
        )
        .withColumn("back", explode_range(F.lit(0), F.array_max(F.map_keys("costs"))))
        .groupBy("account_id")
        .agg(
            level.alias("level"),
            mean_lag.alias("age"),
            trend.alias("trend"),
            n_eff.alias("months"),
            relative_var.otherwise(1.0).alias("scatter"),
            F.try_divide(trend**2, trend**2 + trend_var).alias("trust"),
        )
        .filter("level > 0")
    )


def forecast_term_demand(years_to_start: Column, years: Column) -> dict[str, Column]:
    """Return a term's expected ``demand`` and log-scale ``sigma`` from the fitted trend."""
    level, n_eff = F.col("level"), F.col("months")
    years_to_midpoint = years_to_start + years / 2
    term_months = years * MONTHS_PER_YEAR
    horizon = F.col("age") + 0.5 + years_to_midpoint * MONTHS_PER_YEAR
    damped_horizon = TREND_REACH_MONTHS * (1 - F.exp(-horizon / TREND_REACH_MONTHS))
    # Shrink the trend when it is noisy or estimated from only a few months.
    trend_weight = (
        coalesce_zero("trust") * F.least(n_eff / MONTHS_PER_YEAR, F.lit(1.0)) ** 2
    )
    monthly_demand = level + F.col("trend") * damped_horizon * trend_weight
    # Residual variance adds uncertainty to both the estimated level and the future months.
    sampling_var = F.col("scatter") * (1 / n_eff + 1 / term_months)
    return {
        "demand": F.greatest(monthly_demand, level * MIN_DEMAND_SHARE) * term_months,
        "sigma": F.sqrt(F.log1p(sampling_var) + years_to_midpoint * YEARLY_DRIFT**2),
    }
