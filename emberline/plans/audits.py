"""Audits for silent pricing errors: dropped usage, duplicate charges and missed discounts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import (
    decimals_to_doubles,
    coalesce_zero,
    sum_quantity,
    sum_money_or_zero,
)
from emberline.functions.text import normalise_key
from emberline.operators import pricing
from emberline.operators.contracts import with_contract_totals
from emberline.operators.price_list import join_effective_prices, compute_price_coverage
from emberline.operators.sizes import broadcast_if_small
from emberline.plans.spend import (
    get_contract_price_versions,
    get_contract_discounts,
    read_valid_contracts,
    load_portfolio_spend,
)
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, Contract


def audit_usage_funnel(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Classify all raw usage rows by month and outcome: counted against the contract, or why not."""
    tables = BillingTables(spark, data)
    usage = pricing.preaggregate_if_large(
        pricing.rename_billing_columns(tables.usage()),
        F.col("usage_unit").eqNullSafe(contract.unit).alias("billable"),
        F.isnotnull("dbus").alias("measured"),
    )
    usage_date = F.col("usage_date")
    version_count = coalesce_zero("versions")
    outcome = (
        F.when(~F.col("billable"), "other_unit")
        .when(usage_date < contract.start, "before_contract")
        .when(usage_date > contract.end, "after_contract")
        .when(version_count == 0, "no_price")
        .when(version_count > 1, "multiplied")
        .when(F.expr("NOT measured OR priced_versions = 0"), "null_cost")
        .otherwise("counted")
    )
    funnel = (
        join_effective_prices(
            usage,
            compute_price_coverage(_read_price_versions(tables, contract)),
            "left",
        )
        .groupBy(month_of(), outcome.alias("outcome"))
        .agg(
            F.sum("usage_rows").alias("usage_rows"),
            coalesce_zero(sum_quantity("dbus")).alias("quantity"),
        )
    )
    return decimals_to_doubles(funnel)


def audit_unpriced(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Report usage that goes uncharged because its price is missing, by SKU and reason.

    For an unknown SKU, ``likely_sku`` is a price list SKU with the same normalised name.
    """
    tables = BillingTables(spark, data)
    versions = _read_price_versions(tables, contract)
    sku_names = tables.read("list_prices", "sku_name")
    listed_skus = sku_names.distinct().withColumn("listed", F.lit(True))
    normalised_skus = sku_names.groupBy(
        normalise_key("sku_name").alias("spelling")
    ).agg(F.min("sku_name").alias("likely_sku"))

    # Unpriced rows are rare, so filter down to them before any shuffle.
    usage = pricing.filter_contract_usage(tables.usage(), contract)
    unpriced_usage = join_effective_prices(
        usage, versions.filter("list_price_usd IS NOT NULL"), "left_anti"
    )
    reason = (
        F.when(F.isnull("listed"), "unknown_sku")
        .when(coalesce_zero("versions") == 0, "no_version")
        .otherwise("null_price")
    )
    is_near_match = F.expr("reason = 'unknown_sku'") & (
        normalise_key("sku_name") == F.col("spelling")
    )
    findings = (
        join_effective_prices(
            pricing.aggregate_usage(unpriced_usage),
            compute_price_coverage(versions),
            "left",
        )
        .join(broadcast_if_small(listed_skus), "sku_name", "left")
        .groupBy("sku_name", reason.alias("reason"))
        .agg(
            F.sum("usage_rows").alias("usage_rows"),
            coalesce_zero(sum_quantity("dbus")).alias("dbus"),
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
        )
        .join(broadcast_if_small(normalised_skus), is_near_match, "left")
    )
    return decimals_to_doubles(findings.drop("spelling"))


def audit_price_overlap(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Usage that overlapping price versions charge more than once, per SKU and day.

    The excess is what was charged beyond the highest of the prices.
    """
    tables = BillingTables(spark, data)
    overlaps = compute_price_coverage(_read_price_versions(tables, contract)).filter(
        "versions > 1"
    )
    affected_usage = join_effective_prices(
        pricing.filter_contract_usage(tables.usage(), contract), overlaps
    )
    charged_cost = coalesce_zero(pricing.cost_at_price("summed_price"))
    daily_charges = pricing.aggregate_usage(
        affected_usage, "versions", "summed_price", "max_price"
    ).select(
        "sku_name",
        "usage_date",
        "versions",
        "usage_rows",
        coalesce_zero("dbus").alias("dbus"),
        charged_cost.alias("charged_list_usd"),
        (charged_cost - coalesce_zero(pricing.cost_at_price("max_price"))).alias(
            "excess_list_usd"
        ),
    )
    return decimals_to_doubles(daily_charges)


def audit_repeated_records(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """How far records that were delivered more than once inflate each account's monthly spend."""
    tables = BillingTables(spark, data)
    usage = pricing.filter_contract_usage(
        tables.usage("record_id", "account_id"), contract
    )
    # Joining on disjoint periods avoids fan-out when price versions overlap. Price first so that
    # the shuffle by record carries a single cost column rather than the SKU and product group.
    periods = compute_price_coverage(_read_price_versions(tables, contract)).filter(
        "versions > 0"
    )
    priced_usage = pricing.with_discount(
        join_effective_prices(usage, periods), get_contract_discounts(tables, contract)
    )
    cost = pricing.apply_discount(pricing.cost_at_price("summed_price")).alias("cost")

    duplicate_count = F.col("count") - 1
    monthly_totals = (
        priced_usage.groupBy("account_id", month_of(), "record_id", cost)
        .count()
        .groupBy("account_id", "month")
        .agg(
            F.count_if(duplicate_count > 0).alias("repeated_records"),
            F.sum(duplicate_count).alias("surplus_rows"),
            sum_money_or_zero("cost").alias("deduplicated_usd"),
            sum_money_or_zero(
                F.when(duplicate_count > 0, _multiply_cost("cost", duplicate_count))
            ).alias("overstated_usd"),
        )
    )
    findings = monthly_totals.filter("repeated_records > 0").selectExpr(
        "account_id",
        "month",
        "repeated_records",
        "surplus_rows",
        "deduplicated_usd + overstated_usd AS reported_usd",
        "deduplicated_usd",
        "overstated_usd",
    )
    return decimals_to_doubles(findings)


def audit_discount_coverage(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Reconcile discounts with usage to flag unlisted, unused and misspelled product groups."""
    tables = BillingTables(spark, data)
    discounts = get_contract_discounts(
        tables, replace(contract, discount_by="product_group")
    )
    usage = pricing.preaggregate_if_large(
        pricing.filter_contract_usage(tables.usage(), contract), "product_group"
    )
    listed_groups = discounts.select("product_group", F.lit(True).alias("listed"))
    group_totals = (
        pricing.with_list_cost(usage, _read_price_versions(tables, contract))
        .unionByName(listed_groups, allowMissingColumns=True)
        .groupBy("product_group")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            coalesce_zero(F.sum("usage_rows")).alias("priced_rows"),
            sum_money_or_zero("list_cost_usd").alias("list_cost_usd"),
        )
    )

    normalised_groups = discounts.groupBy(
        normalise_key("product_group").alias("spelling")
    ).agg(
        F.min("product_group").alias("likely_group"),
        F.min_by("discount_pct", "product_group").alias("missed_pct"),
    )
    is_near_match = ~F.col("listed") & (
        normalise_key("product_group") == F.col("spelling")
    )
    status = (
        F.when(F.col("priced_rows") == 0, "unused")
        .when(F.col("listed"), "listed")
        .when(F.isnotnull("likely_group"), "near_miss")
        .otherwise("unlisted")
    )
    coverage = group_totals.join(
        broadcast_if_small(normalised_groups), is_near_match, "left"
    ).select(
        "product_group",
        status.alias("status"),
        "likely_group",
        "priced_rows",
        "list_cost_usd",
        (F.col("list_cost_usd") * coalesce_zero("missed_pct")).alias(
            "missed_discount_usd"
        ),
    )
    return decimals_to_doubles(coverage)


def audit_contract_discounts(spark: SparkSession, data: str) -> DataFrame:
    """Report invalid contract-specific discounts and the list cost affected by each."""
    tables = BillingTables(spark, data)
    problem = (
        F.when(F.isnull("account_id"), "unknown_contract")
        .when(F.isnull("discount_pct"), "null_fraction")
        .when(~F.col("discount_pct").between(0, 1), "out_of_range")
    )
    invalid_discounts = (
        tables.read("contract_discounts")
        .join(
            tables.read("contract_terms", "contract_id", "account_id"),
            "contract_id",
            "left",
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )
    affected_contracts = read_valid_contracts(tables).join(
        invalid_discounts, "contract_id", "left_semi"
    )
    findings = with_contract_totals(
        invalid_discounts.select(
            "contract_id", "product_group", "problem", "discount_pct"
        ),
        load_portfolio_spend(tables, affected_contracts),
        "product_group",
        affected_list_usd=sum_money_or_zero("list_cost_usd"),
    )
    return decimals_to_doubles(findings)


def _read_price_versions(tables: BillingTables, contract: Contract) -> DataFrame:
    return get_contract_price_versions(tables.read("list_prices"), contract)


def _multiply_cost(cost: str, count: Column) -> Column:
    """Multiply a record's cost by a count, using decimals narrow enough to avoid losing scale."""
    return F.col(cost).cast("decimal(24,8)") * count.cast("decimal(13,0)")
