"""Reports on how list prices and price changes affect a contract's spend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import (
    decimals_to_doubles,
    to_money,
    sum_quantity,
    rounded_ratio,
    sum_money,
    sum_money_or_zero,
    sum_money_where,
)
from emberline.operators import pricing
from emberline.operators.periods import with_previous_month
from emberline.operators.price_list import (
    is_effective_on,
    join_effective_prices,
    compute_price_coverage,
    apply_price_updates,
)
from emberline.operators.sizes import broadcast_if_small
from emberline.plans.spend import (
    load_contract_spend,
    get_contract_price_versions,
    read_list_price_versions,
    price_for_contract,
)
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, PRICE_FIELDS, Contract


def price_coverage_timeline(spark: SparkSession, data: str) -> DataFrame:
    """Return each SKU's price history as disjoint periods, exposing version gaps and overlaps."""
    periods = compute_price_coverage(
        read_list_price_versions(BillingTables(spark, data))
    ).selectExpr(
        "sku_name",
        "valid_from AS from_day",
        "valid_to AS to_day",
        "versions",
        "min_price",
        "max_price",
    )
    return decimals_to_doubles(periods)


def pricing_basis_comparison(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Compare product group spend at published and promotional prices under each discount list."""
    tables = BillingTables(spark, data)
    list_prices = tables.read("list_prices").withColumns(
        {
            "published": F.col(PRICE_FIELDS["published"]),
            "promo": F.col(PRICE_FIELDS["promotional"]),
        }
    )
    versions = get_contract_price_versions(list_prices, contract)
    priced = join_effective_prices(_load_usage_rollup(tables, contract), versions)
    priced = pricing.with_discount(priced, tables.read("group_discounts"), "group")
    priced = pricing.with_discount(priced, tables.read("sku_discounts"), "sku")

    def sum_spend(price_col: str, discount_col: str) -> Column:
        cost = pricing.apply_discount(pricing.cost_at_price(price_col), discount_col)
        return sum_money_or_zero(cost).alias(f"{price_col}_{discount_col}_usd")

    rows_without_promo = F.when(F.isnull("promo"), F.col("usage_rows")).otherwise(0)
    comparison = priced.groupBy("product_group").agg(
        *[
            sum_spend(price, discount)
            for price in ("published", "promo")
            for discount in ("group", "sku")
        ],
        F.sum(rows_without_promo).alias("promo_missing_rows"),
    )
    return decimals_to_doubles(comparison)


def price_lock_savings(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Compute the savings per SKU had its price been locked on the contract start date.

    If several prices were effective on that date, the lowest is locked. A SKU with no effective
    price on that date keeps its actual prices.
    """
    tables = BillingTables(spark, data)
    locked_prices = (
        get_contract_price_versions(tables.read("list_prices"), contract)
        .filter(is_effective_on(contract.start))
        .groupBy("sku_name")
        .agg(F.min("list_price_usd").alias("locked_price"))
    )
    locked_cost = pricing.apply_discount(
        pricing.cost_at_price(F.coalesce("locked_price", "list_price_usd"))
    )
    savings = (
        _load_non_null_spend(tables, contract)
        .join(broadcast_if_small(locked_prices), "sku_name", "left")
        .groupBy("sku_name", "locked_price")
        .agg(
            sum_money("contract_cost_usd").alias("actual_usd"),
            sum_money(locked_cost).alias("locked_usd"),
        )
        .withColumn("savings_usd", F.expr("actual_usd - locked_usd"))
    )
    return decimals_to_doubles(savings)


def price_volume_variance(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Split the month-over-month spend change per product group into volume, price and other.

    Volume variance is the change in units at the previous month's rate, and price variance is the
    remainder. SKUs that were not used in both months have no comparable rate and count as other.
    """
    monthly = (
        _load_non_null_spend(BillingTables(spark, data), contract)
        .groupBy(month_of(), "product_group", "sku_name")
        .agg(
            sum_quantity("dbus").alias("units"),
            sum_money("contract_cost_usd").alias("cost"),
        )
    )
    month_over_month = with_previous_month(
        monthly, ["product_group", "sku_name"], ["units", "cost"], contract
    )
    cost, previous_cost, cost_at_previous_rate = map(
        F.col, ("cost", "previous_cost", "at_old_rate")
    )
    previous_rate = rounded_ratio(previous_cost, F.col("previous_units"), 6).cast(
        "decimal(19,6)"
    )
    is_comparable = F.expr("units > 0 AND previous_units > 0")
    variance = (
        month_over_month.withColumn(
            "at_old_rate",
            F.when(is_comparable, to_money(F.col("units") * previous_rate)),
        )
        .groupBy("month", "product_group")
        .agg(
            sum_money_or_zero(cost_at_previous_rate - previous_cost).alias(
                "volume_usd"
            ),
            sum_money_or_zero(cost - cost_at_previous_rate).alias("price_usd"),
            sum_money_or_zero(F.when(~is_comparable, cost - previous_cost)).alias(
                "other_usd"
            ),
            sum_money(cost - previous_cost).alias("change_usd"),
        )
    )
    return decimals_to_doubles(variance)


def price_revision_impact(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Compute the impact of the pending price updates on monthly spend per product group."""
    tables = BillingTables(spark, data)
    current_prices = tables.read("list_prices")
    revised_prices = apply_price_updates(
        current_prices, tables.read("price_updates")
    ).select(*current_prices.columns)
    # Union the two price lists so that a single pass over the usage prices it against both.
    combined_prices = current_prices.withColumn("revised", F.lit(False)).unionByName(
        revised_prices.withColumn("revised", F.lit(True))
    )
    impact = (
        price_for_contract(
            _load_usage_rollup(tables, contract), tables, contract, combined_prices
        )
        .groupBy(month_of(), "product_group")
        .agg(
            sum_money_where(~F.col("revised"), "contract_cost_usd").alias("before_usd"),
            sum_money_where(F.col("revised"), "contract_cost_usd").alias("after_usd"),
        )
        .withColumn("change_usd", F.expr("after_usd - before_usd"))
    )
    return decimals_to_doubles(impact)


def _load_usage_rollup(tables: BillingTables, contract: Contract) -> DataFrame:
    return pricing.preaggregate_if_large(
        pricing.filter_contract_usage(tables.usage(), contract), "product_group"
    )


def _load_non_null_spend(tables: BillingTables, contract: Contract) -> DataFrame:
    return load_contract_spend(tables, contract).filter(
        "dbus IS NOT NULL AND list_price_usd IS NOT NULL"
    )
