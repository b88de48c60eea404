"""Detect sustained anomalies in contract spend and identify their causes.

Spend is aggregated into full weeks from the contract start to remove day-of-week seasonality,
then square-root transformed so that a single outlier week does not dominate the baseline.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import DAYS_PER_WEEK, explode_range
from emberline.functions.money import sum_money, sum_money_where
from emberline.operators.contracts import (
    days_since_start,
    with_contract_totals,
    term_days,
)
from emberline.operators.ranking import get_top_n_per_group
from emberline.plans.spend import (
    read_valid_contracts,
    build_portfolio_rollup,
    read_usage_through,
)
from emberline.session import materialize
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_TODAY

# The baseline band is centred on the rolling mean of the preceding weeks.
BASELINE_WEEKS = 12
FEWEST_BASELINE_WEEKS = 8
BAND_DEVIATIONS = 2
SMALLEST_DEVIATION_SHARE = 0.05

# Dimensions used to explain an anomaly, mapped to their usage columns.
DIMENSIONS = {"sku": "sku_name", "workspace": "workspace_id", "resource": "resource_id"}
DEPARTURE_KEY = ["contract_id", "first_day"]


def spend_anomaly_explanations(
    spark: SparkSession,
    data: str,
    today: date = EXAMPLE_TODAY,
    lasting_weeks: int = 3,
    top: int = 3,
    least_share_of_plan: float = 0.0,
) -> DataFrame:
    """Find spend that stayed above or below baseline for consecutive weeks, and rank its causes.

    Each anomaly has up to ``top`` rows per dimension: the SKUs, workspaces and resources whose
    weekly spend changed most in the same direction. A null ``cause`` means unattributed usage.
    Anomalies smaller than ``least_share_of_plan`` of the planned weekly burn are excluded.
    """
    tables = BillingTables(spark, data)
    weeks = _flag_anomalous_weeks(_weekly_contract_spend(tables, today), lasting_weeks)
    anomalies = materialize(
        _find_anomaly_periods(weeks, least_share_of_plan), "spend-departures"
    )

    change = F.col("change_weekly_usd")
    total_change = F.expr("weekly_usd - normal_weekly_usd")
    causes = (
        _spend_by_cause(tables, anomalies, today)
        .join(anomalies, DEPARTURE_KEY)
        .withColumn(
            "change_weekly_usd",
            F.expr("double(during / weeks - before / normal_weeks)"),
        )
        .filter(change * total_change > 0)
    )
    sort_order = [F.abs(change).desc(), "cause"]
    return get_top_n_per_group(
        causes, [*DEPARTURE_KEY, "dimension"], sort_order, top
    ).select(
        *DEPARTURE_KEY,
        "last_day",
        F.when(total_change > 0, "up").otherwise("down").alias("direction"),
        "normal_weekly_usd",
        "weekly_usd",
        "dimension",
        "position",
        "cause",
        change,
        (change * 100 / total_change).alias("pct_of_change"),
    )


def _contract_week_index(day: Column | str) -> Column:
    return F.floor(days_since_start(day) / DAYS_PER_WEEK).cast("int")


def _weekly_contract_spend(tables: BillingTables, today: date) -> DataFrame:
    """Return ``spend`` per contract and complete ``week`` to date, including zero-usage weeks."""
    contracts = read_valid_contracts(tables)
    last_week = (
        _contract_week_index(F.date_add(F.least("contract_end", F.lit(today)), 1)) - 1
    )
    spend = build_portfolio_rollup(
        read_usage_through(tables, today, "account_id"), tables, contracts
    )
    return with_contract_totals(
        contracts.withColumn("week", explode_range(F.lit(0), last_week)),
        spend.withColumn("week", _contract_week_index("usage_date")),
        "week",
        spend=sum_money("contract_cost_usd").cast("double"),
    )


def _flag_anomalous_weeks(weeks: DataFrame, lasting_weeks: int) -> DataFrame:
    """Add each week's baseline band and ``side``: 1 if spend stays above, -1 if below, else 0."""
    contract_window = Window.partitionBy("contract_id").orderBy("week")
    baseline_window = contract_window.rowsBetween(-BASELINE_WEEKS, -1)
    lookahead_window = contract_window.rowsBetween(0, lasting_weeks - 1)
    weekly_stats = weeks.withColumn(
        "level", F.expr("signum(spend) * sqrt(abs(spend))")
    ).withColumns(
        {
            "centre": F.avg("level").over(baseline_window),
            "deviation": F.stddev("level").over(baseline_window),
            "normal_weeks": F.count("*").over(baseline_window).cast("int"),
            "normal_weekly_usd": F.avg("spend").over(baseline_window),
            "weeks_ahead": F.count("*").over(lookahead_window),
            "lowest_ahead": F.min("level").over(lookahead_window),
            "highest_ahead": F.max("level").over(lookahead_window),
        }
    )
    half_width = (
        F.greatest("deviation", F.abs("centre") * SMALLEST_DEVIATION_SHARE)
        * BAND_DEVIATIONS
    )
    direction = (
        F.when(F.col("normal_weeks") < FEWEST_BASELINE_WEEKS, 0)
        .when(F.col("weeks_ahead") < lasting_weeks, 0)
        .when(F.expr("lowest_ahead > centre + reach"), 1)
        .when(F.expr("highest_ahead < centre - reach"), -1)
        .otherwise(0)
    )
    return weekly_stats.withColumn("reach", half_width).withColumn("side", direction)


def _find_anomaly_periods(weeks: DataFrame, least_share_of_plan: float) -> DataFrame:
    """Return one row per anomaly, which ends when spend returns to the baseline band at onset."""
    contract_window = Window.partitionBy("contract_id").orderBy("week")
    anomaly_window = Window.partitionBy("contract_id", "onset.week").orderBy("week")
    is_onset = (F.col("side") != 0) & (
        F.col("side") != F.lag("side").over(contract_window)
    )
    onset = F.struct(
        "week", "side", "centre", "reach", "normal_weeks", "normal_weekly_usd"
    )
    is_outside_band = F.expr("(level - onset.centre) * onset.side > onset.reach")
    week_start = F.date_add("contract_start", F.col("week") * DAYS_PER_WEEK)
    planned_weekly_spend = F.col("contract_amount_usd") * DAYS_PER_WEEK / term_days()
    return (
        weeks.withColumn("onset", F.when(is_onset, onset))
        .withColumn("onset", F.last("onset", ignorenulls=True).over(contract_window))
        .filter("onset IS NOT NULL")
        .withColumn("lasts", F.bool_and(is_outside_band).over(anomaly_window))
        .filter("lasts")
        .groupBy("contract_id", "account_id", "onset")
        .agg(
            F.min(week_start).alias("first_day"),
            F.date_add(F.max(week_start), DAYS_PER_WEEK - 1).alias("last_day"),
            F.count("*").cast("int").alias("weeks"),
            F.avg("spend").alias("weekly_usd"),
            F.max(planned_weekly_spend * least_share_of_plan).alias("smallest_change"),
        )
        .select("*", "onset.normal_weeks", "onset.normal_weekly_usd")
        .filter("abs(weekly_usd - normal_weekly_usd) >= smallest_change")
        .drop("onset", "smallest_change")
    )


def _spend_by_cause(
    tables: BillingTables, anomalies: DataFrame, today: date
) -> DataFrame:
    """Sum spend ``before`` and ``during`` each anomaly, per ``dimension`` and ``cause``."""
    # Price each anomaly as a contract running from the start of its baseline through its last day.
    periods = anomalies.select(
        *DEPARTURE_KEY,
        "account_id",
        F.date_sub("first_day", F.col("normal_weeks") * DAYS_PER_WEEK).alias(
            "contract_start"
        ),
        F.col("last_day").alias("contract_end"),
    )
    usage = read_usage_through(tables, today, "account_id", *DIMENSIONS.values())
    in_anomaly = F.expr("usage_date >= first_day")
    cause_cols = [
        F.col(column).cast("string").alias(name) for name, column in DIMENSIONS.items()
    ]
    return (
        build_portfolio_rollup(usage, tables, periods, "workspace_id", "resource_id")
        .groupBy(*DEPARTURE_KEY, *DIMENSIONS.values())
        .agg(
            sum_money_where(~in_anomaly, "contract_cost_usd").alias("before"),
            sum_money_where(in_anomaly, "contract_cost_usd").alias("during"),
        )
        .unpivot([*DEPARTURE_KEY, "before", "during"], cause_cols, "dimension", "cause")
        .groupBy(*DEPARTURE_KEY, "dimension", "cause")
        .agg(sum_money("before").alias("before"), sum_money("during").alias("during"))
    )
