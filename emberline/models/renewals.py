"""Renewal sizing for each account's next contract.

Larger or longer commitments earn higher discounts, per the tiers in ``discount_ladder``. However,
prepayment has a cost of capital, unused balance expires, and overage is billed at list price. Each
tier has one optimal commitment, and the tier with the highest expected annual saving is selected.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.money import (
    at_least_zero,
    coalesce_zero,
    sum_money,
    sum_money_where,
)
from emberline.functions.statistics import normal_cdf, normal_quantile
from emberline.models.demand import fit_demand, months_back, forecast_term_demand
from emberline.operators.contracts import with_contract_totals, aggregate_top_ups
from emberline.operators.pricing import total_cost
from emberline.operators.ranking import get_latest_per_key, get_top_n_per_group
from emberline.plans.spend import (
    price_usage_at_list,
    read_valid_contracts,
    build_portfolio_rollup,
    read_usage_through,
)
from emberline.session import materialize
from emberline.sources.tables import BillingTables
from emberline.terms import DAYS_PER_BURN_MONTH, DAYS_PER_YEAR, EXAMPLE_TODAY


def renewal_sizing(
    spark: SparkSession,
    data: str,
    today: date = EXAMPLE_TODAY,
    interest_rate: float = 0.04,
) -> DataFrame:
    """Recommend a renewal term and amount for each account with demand or a contract.

    The renewal starts after the account's latest valid contract, and no earlier than tomorrow.
    ``pool_usd`` is the recommended commitment, and ``prepay_usd`` is the payment due after the
    expected carryover. The term is null if no commitment has a positive expected saving.
    """
    tables = BillingTables(spark, data)
    demand = fit_demand(_monthly_demand(tables, today, today))
    next_start = F.date_add(F.greatest("contract_end", F.lit(today)), 1)
    accounts = demand.join(
        _get_latest_contracts(tables, today), "account_id", "full"
    ).withColumns({"next_start": next_start, "carried": _carryover_balance(today)})
    years_to_start = F.datediff("next_start", F.lit(today)) / DAYS_PER_YEAR
    has_saving = F.col("saving") > 0
    commitment = F.col("pool")
    carryover = F.col("carried")

    def rounded_or_zero(amount: Column) -> Column:
        return F.round(F.when(has_saving, amount).otherwise(0.0), 2)

    return _select_best_offers(
        accounts, _discount_tiers(tables), years_to_start, interest_rate
    ).select(
        "account_id",
        F.col("contract_id").alias("renews_contract_id"),
        "next_start",
        F.when(has_saving, F.col("term_years")).alias("term_years"),
        F.round(coalesce_zero(F.expr("demand / term_years")), 2).alias(
            "annual_list_demand_usd"
        ),
        F.when(has_saving, F.col("discount")).alias("discount_pct"),
        rounded_or_zero(commitment).alias("pool_usd"),
        F.round(carryover, 2).alias("carried_in_usd"),
        rounded_or_zero(at_least_zero(commitment - carryover)).alias("prepay_usd"),
        rounded_or_zero(F.col("unused")).alias("expected_unused_usd"),
        rounded_or_zero(F.col("saving")).alias("expected_saving_usd"),
    )


def renewal_backtest(
    spark: SparkSession,
    data: str,
    today: date = EXAMPLE_TODAY,
    interest_rate: float = 0.04,
) -> DataFrame:
    """Backtest renewal sizing against a baseline, holding out the year ending today.

    The baseline renews for one year at the prior year's spend, using the best eligible tier. For
    both strategies, the cost is one year's share of the commitment with interest, plus overage at
    list price. Returns one row per account with demand before the holdout year.
    """
    tables = BillingTables(spark, data)
    cutoff_date = today - timedelta(days=DAYS_PER_YEAR)
    monthly = materialize(_monthly_demand(tables, cutoff_date, today), "monthly-demand")
    annual_totals = monthly.groupBy("account_id").agg(
        sum_money_where(F.col("back") < 0, "list_cost")
        .cast("double")
        .alias("list_cost_usd"),
        sum_money("year_before").cast("double").alias("year_before"),
    )
    accounts = fit_demand(monthly.filter("back >= 0")).join(annual_totals, "account_id")
    offers = _select_best_offers(
        accounts, _discount_tiers(tables), F.lit(0), interest_rate
    )
    actual = F.col("list_cost_usd")
    prior_spend = F.col("year_before")
    term = F.col("term_years")

    def annual_cost(covered: Column, discount: Column, term: Column) -> Column:
        prepaid = covered * (1 - discount) * _interest_factor(term, interest_rate)
        return F.round(F.coalesce(prepaid + at_least_zero(actual - covered), actual), 2)

    def is_eligible(tier: Column) -> Column:
        return (tier["term_years"] == 1) & (
            prior_spend * (1 - tier["discount"]) >= tier["least"]
        )

    recommended = F.when(F.col("saving") > 0, F.col("covered") / term)
    baseline_discount = F.nullifzero(
        F.array_max(F.filter("ladder", is_eligible)["discount"])
    )
    return offers.select(
        "account_id",
        F.round(actual, 2).alias("list_cost_usd"),
        annual_cost(recommended, F.col("discount"), term).alias("recommended_cost_usd"),
        annual_cost(prior_spend, baseline_discount, F.lit(1)).alias("rule_cost_usd"),
    )


def _discount_tiers(tables: BillingTables) -> Column:
    """Return the discount tiers as an array that always includes an undiscounted one-year tier.

    Only the lowest threshold per term and discount matters, so each term has at most 100 tiers.
    """
    tiers = (
        tables.read("discount_ladder")
        .filter("term_years > 0 AND discount_pct > 0 AND discount_pct < 1")
        .groupBy("term_years", F.col("discount_pct").cast("double").alias("discount"))
        .agg(F.min("min_annual_usd").alias("least"))
    )
    no_discount_tier = F.expr("struct(1 AS term_years, 0D AS discount, 0D AS least)")
    return F.array_append(
        tiers.agg(F.collect_list(F.struct(*tiers.columns))).scalar(), no_discount_tier
    )


def _monthly_demand(tables: BillingTables, day: date, today: date) -> DataFrame:
    """Sum list cost by account and months ``back`` from ``day``, with a prior-year subtotal."""
    in_prior_year = F.datediff(F.lit(day), "usage_date").between(0, DAYS_PER_YEAR - 1)
    return (
        price_usage_at_list(read_usage_through(tables, today, "account_id"), tables)
        .groupBy("account_id", months_back(day).alias("back"))
        .agg(
            sum_money("list_cost_usd").alias("list_cost"),
            sum_money_where(in_prior_year, "list_cost_usd").alias("year_before"),
        )
    )


def _get_latest_contracts(tables: BillingTables, today: date) -> DataFrame:
    """Return each account's latest valid contract, with its top-ups and costs to date."""
    contracts = read_valid_contracts(tables)
    latest = get_latest_per_key(
        contracts, ["account_id"], ["contract_end", "contract_id"]
    )
    # Discounts entered as percentages instead of fractions would not be honoured.
    discounts = tables.read("contract_discounts").filter("discount_pct BETWEEN 0 AND 1")
    usage = read_usage_through(tables, today, "account_id")
    transactions = build_portfolio_rollup(
        usage, tables, latest, discounts=discounts
    ).unionByName(
        aggregate_top_ups(tables.read("top_ups"), latest).filter(
            F.col("usage_date") <= today
        ),
        allowMissingColumns=True,
    )
    return with_contract_totals(
        latest,
        transactions,
        topped_up=sum_money("top_up_usd") + F.sum("top_up_excess"),
        drawn=total_cost(),
        drawn_at_list=sum_money("list_cost_usd"),
    )


def _carryover_balance(today: date) -> Column:
    """Project the latest contract's closing balance, assuming demand stays at its current level."""
    net_to_list_ratio = F.coalesce(F.try_divide("drawn", "drawn_at_list"), F.lit(1.0))
    daily_cost = at_least_zero(F.col("level") * net_to_list_ratio / DAYS_PER_BURN_MONTH)
    drawn_through = F.greatest(F.lit(today), F.date_sub("contract_start", 1))
    remaining_days = F.datediff("contract_end", drawn_through)
    balance = F.expr("contract_amount_usd + topped_up - drawn")
    return at_least_zero(balance - daily_cost * at_least_zero(remaining_days))


def _select_best_offers(
    accounts: DataFrame, tiers: Column, years_to_start: Column, interest_rate: float
) -> DataFrame:
    """Select each account's best tier, with its ``pool``, ``unused`` and ``saving`` amounts."""
    years, demand, sigma = map(F.col, ("term_years", "demand", "sigma"))
    covered = F.col("covered")
    used = F.col("used")
    net_rate = 1 - F.col("discount")
    unit_cost = net_rate * _interest_factor(years, interest_rate)
    # Covering another dollar of demand is worthwhile while its probability exceeds its cost.
    unconstrained_optimum = demand * F.exp(sigma * F.col("best_score") - sigma**2 / 2)
    z_score = (F.log(covered / demand) + sigma**2 / 2) / sigma
    # Expected value of log-normal demand, capped at the covered amount.
    overage_probability = normal_cdf(-F.col("score"))
    expected_usage = (
        demand * normal_cdf(F.col("score") - sigma) + covered * overage_probability
    )
    offers = (
        accounts.withColumn("ladder", tiers)
        .select("*", F.inline("ladder"))
        .withColumns(forecast_term_demand(years_to_start, years))
        .withColumn("best_score", normal_quantile(1 - unit_cost))
        .withColumn(
            "covered",
            F.greatest(unconstrained_optimum, F.col("least") * years / net_rate),
        )
        .withColumn("score", z_score)
        .withColumn("used", coalesce_zero(expected_usage))
        .withColumns(
            {
                "pool": covered * net_rate,
                "unused": (covered - used) * net_rate,
                "saving": used - covered * unit_cost,
            }
        )
    )
    sort_order = [F.expr("saving / term_years").desc(), "term_years", "pool"]
    return get_top_n_per_group(offers, ["account_id"], sort_order, 1)


def _interest_factor(years: Column, interest_rate: float) -> Column:
    """Return the simple interest factor. On average, funds stay prepaid for half the term."""
    return 1 + years * interest_rate / 2
