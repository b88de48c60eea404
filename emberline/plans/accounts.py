"""Account-level reports: coverage gaps, contract overlaps, pooled drawdown and family spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.dates import (
    count_days_inclusive,
    explode_month_buckets,
    month_of,
    month_bucket,
)
from emberline.functions.money import (
    decimals_to_doubles,
    to_money,
    coalesce_zero,
    sum_money,
)
from emberline.operators import pricing
from emberline.operators.drawdown import compute_drawdown
from emberline.operators.hierarchy import compute_hierarchy_totals
from emberline.operators.skew import skew_safe_join
from emberline.plans.spend import price_usage_at_list, read_valid_contracts
from emberline.sources.tables import BillingTables


def uncovered_usage(spark: SparkSession, data: str) -> DataFrame:
    """Report the list cost of usage outside any prepaid contract, by account, month and reason."""
    tables = BillingTables(spark, data)
    started_count, ended_count, contract_count = map(
        F.col, ("started", "ended", "contracts")
    )
    reason = (
        F.when(contract_count == 0, "no_contract")
        .when(started_count == 0, "before_first")
        .when(ended_count == contract_count, "after_last")
        .otherwise("between")
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("usage_date")
    account_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    uncovered = (
        _build_account_days(tables, read_valid_contracts(tables))
        .withColumns(
            {
                "started": F.sum("starting").over(cumulative_window),
                "ended": F.sum("ending").over(cumulative_window) - F.col("ending"),
                "contracts": F.sum("starting").over(account_window),
            }
        )
        .filter("started = ended AND priced_rows > 0")
        .groupBy("account_id", month_of(), reason.alias("reason"))
        .agg(
            F.sum("priced_rows").alias("priced_rows"),
            sum_money("list_cost_usd").alias("list_cost_usd"),
        )
    )
    return decimals_to_doubles(uncovered)


def audit_contract_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Report each account's overlapping contract pairs and the list cost charged to both."""
    tables = BillingTables(spark, data)
    contracts = read_valid_contracts(tables)
    overlaps = _find_overlapping_contracts(contracts)

    # The cost of a date range is the difference of two running totals. Joining only on the
    # bounds keeps the work per pair constant, regardless of how much usage lies between them.
    cumulative_cost = F.sum("list_cost_usd").over(
        Window.partitionBy("account_id").orderBy("usage_date")
    )
    running_totals = (
        _build_account_days(tables, contracts)
        .withColumn("through", to_money(cumulative_cost))
        .filter("starting + ending > 0")
    )
    bounds = overlaps.select(
        "*",
        F.posexplode(F.array("overlap_start", "overlap_end")).alias(
            "is_end", "usage_date"
        ),
    )
    signed_total = F.expr("if(is_end = 1, through, list_cost_usd - through)")
    return decimals_to_doubles(
        bounds.join(running_totals, ["account_id", "usage_date"])
        .groupBy(*overlaps.columns)
        .agg(sum_money(signed_total).alias("list_cost_usd"))
    )


def pooled_drawdown(spark: SparkSession, data: str) -> DataFrame:
    """Allocate each account's daily spend to its contracts, earliest expiry first.

    Unlike in the portfolio reports, usage covered by multiple contracts is counted once.
    Unallocated spend is reported on a row without a contract.
    """
    tables = BillingTables(spark, data)
    priced_usage = price_usage_at_list(tables.usage("account_id"), tables)
    daily_spend = (
        pricing.with_contract_cost(
            pricing.with_discount(priced_usage, tables.read("group_discounts"))
        )
        .groupBy("account_id", "usage_date")
        .agg(sum_money("contract_cost_usd").alias("spend_usd"))
    )
    return decimals_to_doubles(
        compute_drawdown(daily_spend, read_valid_contracts(tables))
    )


def account_family_spend(spark: SparkSession, data: str) -> DataFrame:
    """Report each account's list cost with and without subsidiaries, to size a pooled contract."""
    tables = BillingTables(spark, data)
    accounts = tables.read("accounts", "account_id", "parent_account_id")
    account_costs = (
        price_usage_at_list(tables.usage("account_id"), tables)
        .groupBy("account_id")
        .agg(sum_money("list_cost_usd").alias("own"))
    )
    parent_links = accounts.withColumnRenamed("parent_account_id", "parent")
    account_ids = accounts.selectExpr("account_id AS parent")
    valid_links = skew_safe_join(parent_links, account_ids, ["parent"], "left_semi")
    nodes = (
        accounts.join(valid_links, "account_id", "left")
        .join(account_costs, "account_id", "left")
        .select(
            F.col("account_id").alias("node"),
            "parent",
            coalesce_zero("own").alias("own"),
        )
    )
    families = compute_hierarchy_totals(nodes).selectExpr(
        "node AS account_id",
        "root AS root_account_id",
        "members",
        "own AS own_list_usd",
        "amount AS family_list_usd",
    )
    return decimals_to_doubles(families)


def _build_account_days(tables: BillingTables, contracts: DataFrame) -> DataFrame:
    """Build one row per account and day that has list-priced usage or a contract start or end.

    An account has at most one row per day, so windows partitioned by account stay small.
    """
    daily_usage = (
        price_usage_at_list(tables.usage("account_id"), tables)
        .groupBy("account_id", "usage_date")
        .agg(
            F.count("*").alias("priced_rows"),
            sum_money("list_cost_usd").alias("list_cost_usd"),
        )
    )
    bounds = contracts.unpivot(
        "account_id", ["contract_start", "contract_end"], "bound", "usage_date"
    )
    contract_events = bounds.groupBy("account_id", "usage_date").agg(
        F.expr("count_if(bound = 'contract_start') AS starting"),
        F.expr("count_if(bound = 'contract_end') AS ending"),
    )
    return daily_usage.join(
        contract_events, ["account_id", "usage_date"], "full"
    ).fillna(0)


def _find_overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Find overlapping contract pairs per account, using a range join bucketed by month.

    Two date ranges overlap if one starts within the other, so each contract is compared only with
    those active in its start month rather than with all of the account's contracts.
    """
    contract_months = contracts.withColumn(
        "month", explode_month_buckets("contract_start", "contract_end")
    )
    contract_starts = contracts.select(
        "account_id",
        month_bucket("contract_start").alias("month"),
        F.col("contract_id").alias("later_id"),
        F.col("contract_start").alias("overlap_start"),
        F.col("contract_end").alias("later_end"),
    )
    overlap_end = F.least("contract_end", "later_end")
    return (
        contract_months.join(contract_starts, ["account_id", "month"])
        .filter("overlap_start BETWEEN contract_start AND contract_end")
        .filter("overlap_start > contract_start OR later_id > contract_id")
        .select(
            F.least("contract_id", "later_id").alias("contract_id"),
            F.greatest("contract_id", "later_id").alias("other_contract_id"),
            "account_id",
            "overlap_start",
            overlap_end.alias("overlap_end"),
            count_days_inclusive("overlap_start", overlap_end).alias("shared_days"),
        )
    )
