"""Operators for validating contract terms and joining contracts to the usage they cover.

A *contracts* DataFrame has one row per valid contract, with ``contract_id`` and the columns in
``CONTRACT_DETAIL_COLUMNS``. A single contract passed as parameters becomes a one-row DataFrame, so
the same operators work for one customer and for the whole portfolio.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import (
    LAST_DAY_NUMBER,
    explode_month_buckets,
    month_bucket,
)
from emberline.functions.money import (
    FRACTION,
    to_clamped_money,
    overflow_amount,
    coalesce_zero,
    sum_money_or_zero,
)
from emberline.operators.pricing import with_contract_cost
from emberline.terms import DAYS_PER_YEAR, Contract

TERM_COLUMNS = (
    "contract_start",
    "contract_years",
    "contract_amount_usd",
    "expected_annual_dbu_usd",
)
CONTRACT_DETAIL_COLUMNS = ("account_id", *TERM_COLUMNS, "contract_end")

# Largest top-up stored exactly, leaving headroom to sum many of them without decimal overflow.
MAX_EXACT_TOP_UP_USD = 1e11


def prepaid_amount() -> Column:
    """Return the prepaid amount clamped to the money type, whose limit spend never reaches."""
    return to_clamped_money(F.col("contract_amount_usd"))


def prepaid_overflow() -> Column:
    """Return the prepaid amount lost to clamping, to be added back to reported balances."""
    return overflow_amount(F.col("contract_amount_usd"))


def remaining_balance(spent: Column) -> Column:
    """Return the remaining prepaid balance as a double."""
    return prepaid_amount() - spent + prepaid_overflow()


def term_days() -> Column:
    return _clamp_days(F.col("contract_years").cast("long") * DAYS_PER_YEAR)


def days_since_start(day: Column | str) -> Column:
    """Return the number of days since the contract start, which is day 0."""
    return F.datediff(day, "contract_start")


def in_contract_window(day: Column | date) -> Column:
    """Check whether ``day`` is between the contract's start and end dates, inclusive."""
    return (F.col("contract_start") <= day) & (F.col("contract_end") >= day)


def validate_terms(terms: DataFrame) -> DataFrame:
    """Add ``valid``, ``problems`` (invalid columns) and, for valid contracts, ``contract_end``."""
    invalid_columns = [
        F.when(check, F.lit(None)).otherwise(name)
        for name, check in _term_checks().items()
    ]
    validated = terms.withColumn("problems", F.concat_ws(",", *invalid_columns))
    is_valid = F.col("problems") == ""
    return validated.withColumns(
        {"valid": is_valid, "contract_end": F.when(is_valid, _contract_end())}
    )


def filter_valid_contracts(terms: DataFrame) -> DataFrame:
    """Return the contracts that pass ``validate_terms``, with ``contract_end`` added."""
    has_start, valid_years, valid_amount, valid_expected_spend = _term_checks().values()
    valid_contracts = terms.filter(
        has_start & valid_years & valid_amount & valid_expected_spend
    )
    return valid_contracts.withColumn("contract_end", _contract_end())


def _term_checks() -> dict[str, Column]:
    """Return a validity predicate per term column. Numbers must be positive and finite."""
    start_column, *numeric_columns = TERM_COLUMNS
    return {start_column: F.isnotnull(start_column)} | {
        name: (F.col(name) > 0) & (F.col(name) < math.inf) for name in numeric_columns
    }


def _contract_end() -> Column:
    """Compute the contract end date, clamped to Spark's maximum date."""
    epoch_days = (
        F.unix_date("contract_start")
        + F.col("contract_years").cast("long") * DAYS_PER_YEAR
    )
    return F.date_from_unix_date(_clamp_days(epoch_days))


def _clamp_days(days: Column) -> Column:
    return (
        F.when(F.abs(days) > LAST_DAY_NUMBER, LAST_DAY_NUMBER)
        .otherwise(days)
        .cast("int")
    )


def term_literals(contract: Contract) -> dict[str, Column]:
    """Return literal columns for a single contract that covers the usage of all accounts."""
    return {
        "contract_id": F.lit(0).cast("long"),
        "account_id": F.lit(None).cast("long"),
        "contract_start": F.lit(contract.start),
        "contract_years": F.lit(contract.years),
        "contract_amount_usd": F.lit(float(contract.amount_usd)),
        "expected_annual_dbu_usd": F.lit(float(contract.expected_annual_usd)),
        "contract_end": F.lit(contract.end),
    }


def single_contract(spark: SparkSession, contract: Contract) -> DataFrame:
    return (
        spark.range(1, numPartitions=1).withColumns(term_literals(contract)).drop("id")
    )


def with_discount_lists(
    contracts: DataFrame, contract_discounts: DataFrame
) -> DataFrame:
    """Add a ``discounts`` map from product group to discount for each contract.

    The map has at most one entry per product group. Storing it on the contract row avoids a
    second shuffle of the usage by contract and product group.

    Force a sort-merge join: the maps grow with the number of contracts, and their in-memory size
    is about 30 times the stored size that Spark uses to decide whether to broadcast.
    """
    entries = F.collect_list(F.struct("product_group", "discount_pct"))
    discount_maps = contract_discounts.groupBy("contract_id").agg(
        F.map_from_entries(entries).alias("discounts")
    )
    return contracts.join(discount_maps.hint("merge"), "contract_id", "left")


def join_by_month(rollup: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join rolled-up usage to active contracts on account and month.

    Use this when the contracts are too large to broadcast. Including the month in the join key
    reduces skew by spreading a large account over many tasks.

    Force a sort-merge join, which can spill. The exploded contract rows compress so well that
    Spark would underestimate their size and broadcast them to every executor.
    """
    contract_months = contracts.withColumn(
        "running_in", explode_month_buckets("contract_start", "contract_end")
    )
    usage = rollup.withColumn("running_in", month_bucket("usage_date"))
    return usage.join(contract_months.hint("merge"), ["account_id", "running_in"]).drop(
        "running_in"
    )


def price_covered_usage(contract_usage: DataFrame) -> DataFrame:
    """Filter list-priced usage to its joined contract's window and apply contract pricing.

    Replaces the contract's ``discounts`` map with ``discount_pct`` and ``contract_cost_usd``.
    """
    discount = coalesce_zero(F.try_element_at("discounts", "product_group")).cast(
        FRACTION
    )
    covered = contract_usage.filter(in_contract_window(F.col("usage_date"))).withColumn(
        "discount_pct", discount
    )
    return with_contract_cost(covered.drop("discounts"))


def aggregate_top_ups(top_ups: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sum ``top_up_usd`` and ``top_up_excess`` per contract and day within the contract window.

    Duplicate rows are dropped. Null and non-finite amounts count as 0.
    """
    amount = F.when(F.abs("amount_usd") < math.inf, F.col("amount_usd"))
    daily = (
        top_ups.distinct()
        .groupBy("contract_id", F.col("purchased_on").alias("usage_date"))
        .agg(
            sum_money_or_zero(to_clamped_money(amount, MAX_EXACT_TOP_UP_USD)).alias(
                "top_up_usd"
            ),
            F.sum(overflow_amount(amount, MAX_EXACT_TOP_UP_USD)).alias("top_up_excess"),
        )
    )
    eligible = daily.join(contracts, "contract_id").filter(
        in_contract_window(F.col("usage_date"))
    )
    return eligible.select(*daily.columns)


def with_contract_totals(
    contracts: DataFrame, facts: DataFrame, *extra_keys: str, **totals: Column
) -> DataFrame:
    """Aggregate ``totals`` over ``facts`` and left-join them to ``contracts``, defaulting to 0.

    The join keys are ``contract_id`` and ``extra_keys``.
    """
    join_keys = ["contract_id", *extra_keys]
    aggregated = facts.groupBy(*join_keys).agg(
        *[column.alias(name) for name, column in totals.items()]
    )
    return contracts.join(aggregated, join_keys, "left").fillna(0, list(totals))
