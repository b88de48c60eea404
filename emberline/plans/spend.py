"""Shared report inputs: the billing tables, priced for one contract or the whole portfolio.

The ``build_*_rollup`` functions pre-aggregate usage before pricing when that is cheaper, so each
output row represents ``priced_rows`` rows. ``price_contract_usage`` and ``price_portfolio_usage``
always price row by row, which suits record-level reports and high-cardinality keys that gain
nothing from pre-aggregation.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.money import FRACTION
from emberline.operators import pricing
from emberline.operators.contracts import (
    TERM_COLUMNS,
    price_covered_usage,
    join_by_month,
    filter_valid_contracts,
    with_discount_lists,
)
from emberline.operators.price_list import is_effective_between, build_price_versions
from emberline.operators.sizes import can_broadcast
from emberline.operators.skew import skew_safe_join
from emberline.sources.tables import BillingTables
from emberline.terms import DISCOUNT_TABLES, Contract


def read_usage_through(
    tables: BillingTables, today: date, *extra_columns: str
) -> DataFrame:
    """Read usage up to and including ``today``; later dates are pruned from the scan."""
    return tables.usage(*extra_columns).filter(F.col("usage_date") <= today)


def read_list_price_versions(tables: BillingTables) -> DataFrame:
    """Read all versions of the published prices."""
    return build_price_versions(tables.read("list_prices"))


def price_usage_at_list(usage: DataFrame, tables: BillingTables) -> DataFrame:
    """Price billable usage at the published price, without filtering by date."""
    return pricing.with_list_cost(
        pricing.filter_billable_usage(usage), read_list_price_versions(tables)
    )


def get_contract_price_versions(
    list_prices: DataFrame, contract: Contract
) -> DataFrame:
    """Return the price versions effective during the contract term, using its pricing basis."""
    versions = build_price_versions(list_prices, contract.price)
    return versions.filter(is_effective_between(contract.start, contract.end))


def get_contract_discounts(tables: BillingTables, contract: Contract) -> DataFrame:
    """Return the contract's own discounts, falling back to the stored discount table."""
    if contract.discounts is None:
        return tables.read(DISCOUNT_TABLES[contract.discount_by])
    return _create_discounts_df(tables.spark, contract.discount_by, contract.discounts)


def _create_discounts_df(
    spark: SparkSession, key: str, fractions: Mapping
) -> DataFrame:
    string_map = F.create_map(
        *[F.lit(str(part)) for entry in fractions.items() for part in entry]
    )
    discount_map = string_map.cast(f"map<string,{FRACTION}>")
    return spark.range(1, numPartitions=1).select(
        F.explode(discount_map).alias(key, "discount_pct")
    )


def price_for_contract(
    usage: DataFrame,
    tables: BillingTables,
    contract: Contract,
    list_prices: DataFrame | None = None,
) -> DataFrame:
    """Price raw or aggregated billable usage with ``list_prices`` (default: the stored list)."""
    if list_prices is None:
        list_prices = tables.read("list_prices")
    priced = pricing.with_list_cost(
        usage, get_contract_price_versions(list_prices, contract)
    )
    return pricing.with_contract_cost(
        pricing.with_discount(priced, get_contract_discounts(tables, contract))
    )


def price_contract_usage(
    usage: DataFrame, tables: BillingTables, contract: Contract
) -> DataFrame:
    """Price a single contract's usage, with one row per record and effective price version."""
    return price_for_contract(
        pricing.filter_contract_usage(usage, contract), tables, contract
    )


def build_contract_rollup(
    usage: DataFrame, tables: BillingTables, contract: Contract, *keys: Column | str
) -> DataFrame:
    """Price usage like ``price_contract_usage``, pre-aggregating large inputs.

    The finest supported grain is day, product group, SKU and ``keys``.
    """
    rollup = pricing.preaggregate_if_large(
        pricing.filter_contract_usage(usage, contract), "product_group", *keys
    )
    return pricing.with_row_weights(price_for_contract(rollup, tables, contract))


def load_contract_spend(tables: BillingTables, contract: Contract) -> DataFrame:
    """Apply ``build_contract_rollup`` to all stored usage."""
    return build_contract_rollup(tables.usage(), tables, contract)


def read_contract_terms(tables: BillingTables, *extra_columns: str) -> DataFrame:
    return tables.read(
        "contract_terms", "contract_id", "account_id", *TERM_COLUMNS, *extra_columns
    )


def read_valid_contracts(tables: BillingTables, *extra_columns: str) -> DataFrame:
    """Read all valid contracts."""
    return filter_valid_contracts(read_contract_terms(tables, *extra_columns))


def price_portfolio_usage(
    usage: DataFrame, tables: BillingTables, contracts: DataFrame
) -> DataFrame:
    """Price usage per effective price version and covering contract, applying its discounts."""
    discounts = tables.read("contract_discounts")
    return price_usage_with_discounts(
        usage, tables, with_discount_lists(contracts, discounts)
    )


def price_usage_with_discounts(
    usage: DataFrame,
    tables: BillingTables,
    contracts: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Price usage like ``price_portfolio_usage``, for contracts with discounts already attached.

    Optional row ``counts`` are passed to the skew-safe join.
    """
    joined = skew_safe_join(
        pricing.filter_billable_usage(usage), contracts, ["account_id"], counts=counts
    )
    return price_covered_usage(
        pricing.with_list_cost(joined, read_list_price_versions(tables))
    )


def build_portfolio_rollup(
    usage: DataFrame,
    tables: BillingTables,
    contracts: DataFrame,
    *keys: str,
    latest: Sequence[str] = (),
    discounts: DataFrame | None = None,
) -> DataFrame:
    """Price usage like ``price_portfolio_usage``, pre-aggregating if the join needs a shuffle.

    The finest supported grain is day, product group, SKU and ``keys``. Pre-aggregation keeps the
    maximum of each column in ``latest``. It is skipped when the contracts can be broadcast, as it
    would only add a shuffle. ``discounts`` overrides the stored discount lists.
    """
    if discounts is None:
        discounts = tables.read("contract_discounts")
    contracts = with_discount_lists(contracts, discounts)
    billable = pricing.filter_billable_usage(usage)
    if can_broadcast(contracts):
        weighted_usage = billable.withColumn("usage_rows", F.lit(1))
        joined = weighted_usage.join(F.broadcast(contracts), "account_id")
    else:
        max_aggregates = [F.max(name).alias(name) for name in latest]
        rollup = pricing.aggregate_usage(
            billable, "account_id", "product_group", *keys, also=max_aggregates
        )
        joined = join_by_month(rollup, contracts)
    return pricing.with_row_weights(
        price_covered_usage(
            pricing.with_list_cost(joined, read_list_price_versions(tables))
        )
    )


def load_portfolio_spend(tables: BillingTables, contracts: DataFrame) -> DataFrame:
    """Apply ``build_portfolio_rollup`` to all stored usage."""
    return build_portfolio_rollup(tables.usage("account_id"), tables, contracts)
