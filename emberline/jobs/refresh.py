"""Full-refresh jobs for priced tables and dashboard datasets.

Each job writes to the store at ``output`` in a single commit, so a rerun atomically overwrites the
previous output, and returns a report computed by reading back the written data.

Dashboard datasets are also published as catalog views with stable names, such as ``<views>_kpis``,
which switch to a new refresh atomically. A run without ``output`` or ``views`` publishes no views.
"""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import decimals_to_doubles, coalesce_zero, sum_quantity
from emberline.operators import pricing
from emberline.operators.contracts import (
    validate_terms,
    with_contract_totals,
    remaining_balance,
)
from emberline.operators.curves import ACTUAL_SERIES
from emberline.plans.dashboard import Dashboard
from emberline.plans.portfolio import Portfolio
from emberline.plans.spend import (
    build_contract_rollup,
    load_contract_spend,
    read_valid_contracts,
    price_portfolio_usage,
    load_portfolio_spend,
    read_contract_terms,
)
from emberline.session import materialize
from emberline.sources.store import Store
from emberline.sources.tables import BillingTables
from emberline.sources.views import publish_views
from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY, Contract

# Maps each portfolio dataset to its row count column in the refresh report.
ROW_COUNTS = {
    "cum": "cum_rows",
    "monthly": "monthly_rows",
    "by_sku": "group_rows",
    "detail": "detail_rows",
}


def dashboard_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
    views: str | None = None,
) -> DataFrame:
    """Write a contract's five dashboard datasets and report their row counts and control totals.

    Usage is read and priced once for all of them.
    """
    store = Store.at(spark, output, "dashboard")
    datasets = _build_dashboard_datasets(
        load_contract_spend(BillingTables(spark, data), contract), contract, today
    )
    store.replace(**datasets)
    if output or views:
        publish_views(store, datasets, views)

    actual_date = F.when(F.col("series") == ACTUAL_SERIES, F.col("usage_date"))
    total_cost = F.sum(F.col("contract_cost_usd").cast("decimal(20,2)")).cast("double")
    control_totals = {
        "kpis": F.max("spent_to_date_usd"),
        "cum": coalesce_zero(F.max_by("value_usd", actual_date)),
        "monthly": total_cost,
        "by_sku": total_cost,
        "detail": total_cost,
    }
    reports = [
        store.table(name).read().agg(F.lit(name), F.count("*"), control_total)
        for name, control_total in control_totals.items()
    ]
    return reduce(DataFrame.union, reports).toDF("dataset", "row_count", "total_usd")


def dashboard_publish(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
    views: str | None = None,
) -> DataFrame:
    """Publish a contract's views and check that an interrupted refresh does not affect readers.

    Refresh 1 publishes usage ingested through ``today``. Refresh 2 processes all usage as of the
    contract's end but stops after staging one dataset. Refresh 3 reruns it to completion. The
    result reports what reading each view returned after each refresh.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "dashboard")
    cutoff = datetime.combine(today + timedelta(days=1), time(), UTC)
    ingested_df = tables.usage("ingested_at").filter(F.col("ingested_at") < cutoff)
    datasets = _build_dashboard_datasets(
        build_contract_rollup(ingested_df, tables, contract), contract, today
    )
    store.replace(**datasets)
    view_names = publish_views(store, datasets, views)
    reports = [_read_published_views(spark, view_names, refresh=1)]

    datasets = _build_dashboard_datasets(
        load_contract_spend(tables, contract), contract, contract.end
    )
    store.table("kpis").replace(datasets["kpis"]).stage()
    reports.append(_read_published_views(spark, view_names, refresh=2))

    store.replace(**datasets)
    publish_views(store, datasets, views)
    return reduce(
        DataFrame.union, [*reports, _read_published_views(spark, view_names, refresh=3)]
    )


def portfolio_refresh(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    today: date = EXAMPLE_TODAY,
    views: str | None = None,
    balances: bool = False,
) -> DataFrame:
    """Write the five dashboard datasets for all contracts and report row counts per contract.

    Contracts with invalid terms go to ``rejects`` and do not block the others. If ``balances`` is
    set, a table of that name stores each contract's priced row count, spend and remaining balance.
    """
    tables = BillingTables(spark, data)
    store = Store.at(spark, output, "portfolio")
    contracts = read_valid_contracts(tables)
    rollup = _materialise_priced_usage(
        load_portfolio_spend(tables, contracts), "contract_id"
    )
    datasets = Portfolio(contracts, rollup, today).datasets()
    rejects_df = (
        validate_terms(read_contract_terms(tables))
        .filter("NOT valid")
        .drop("valid", "contract_end")
    )
    optional_datasets = (
        {"balances": _compute_balances(contracts, rollup)} if balances else {}
    )
    store.replace(**datasets, **optional_datasets, rejects=rejects_df)
    if output or views:
        publish_views(store, datasets, views)

    output_dfs = [
        store.table("kpis").read().select("contract_id", "spent_to_date_usd")
    ] + [
        store.table(name).read().select("contract_id", F.lit(True).alias(count_column))
        for name, count_column in ROW_COUNTS.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs)
        .groupBy("contract_id")
        .agg(
            F.max("spent_to_date_usd").alias("spent_usd"),
            *[
                F.count(count_column).alias(count_column)
                for count_column in ROW_COUNTS.values()
            ],
        )
    )


def priced_daily_rollup(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    contract: Contract = EXAMPLE_CONTRACT,
) -> DataFrame:
    """Write priced usage aggregated by day, product group and SKU.

    The table holds exact sums and the weights needed for averages, so ``Dashboard`` can rebuild
    every dataset from it without the raw rows.
    """
    store = Store.at(spark, output, "daily-rollup")
    store.replace(
        rollup=pricing.aggregate_daily_spend(
            load_contract_spend(BillingTables(spark, data), contract)
        )
    )
    return decimals_to_doubles(store.table("rollup").read())


def portfolio_priced_usage(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write every usage row, priced under each contract that covers it."""
    tables = BillingTables(spark, data)
    usage_df = tables.usage("account_id", "record_id")
    priced_df = price_portfolio_usage(usage_df, tables, read_valid_contracts(tables))
    store = Store.at(spark, output, "portfolio-usage")
    table = store.table("priced_usage", partition_by="month")
    output_df = priced_df.select(
        "contract_id", "record_id", *pricing.PRICED_COLUMNS, month_of()
    )
    store.commit(table.replace(output_df))
    return decimals_to_doubles(table.read().drop("month"))


def _build_dashboard_datasets(
    spend: DataFrame, contract: Contract, today: date
) -> dict[str, DataFrame]:
    return Dashboard(_materialise_priced_usage(spend), contract, today).datasets()


def _read_published_views(
    spark: SparkSession, views: dict[str, str], refresh: int
) -> DataFrame:
    """Snapshot each published view's row count, along with the spend reported by ``kpis``."""
    view_dfs = {dataset: spark.table(view) for dataset, view in views.items()}
    counts = [
        df.agg(F.lit(name).alias("dataset"), F.count("*"))
        for name, df in view_dfs.items()
    ]
    spent_usd = view_dfs["kpis"].select("spent_to_date_usd").scalar()
    report_df = reduce(DataFrame.union, counts).select(F.lit(refresh), "*", spent_usd)
    return materialize(
        report_df.toDF("refresh", "dataset", "row_count", "spent_usd"), "published"
    )


def _compute_balances(contracts: DataFrame, rollup: DataFrame) -> DataFrame:
    totals_df = with_contract_totals(
        contracts,
        rollup,
        priced_rows=F.sum("priced_rows"),
        spent_usd=pricing.total_cost(),
    )
    remaining_usd = remaining_balance(F.col("spent_usd")).alias("remaining_usd")
    return decimals_to_doubles(
        totals_df.select("contract_id", "priced_rows", "spent_usd", remaining_usd)
    )


def _materialise_priced_usage(spend: DataFrame, *keys: str) -> DataFrame:
    """Aggregate and materialise priced usage for reuse across datasets.

    Only quantities, prices and discounts are written, as they are far narrower than derived costs.
    """
    cost_inputs_df = spend.groupBy(
        *keys,
        "usage_date",
        "product_group",
        "sku_name",
        "list_price_usd",
        "discount_pct",
    ).agg(sum_quantity("dbus").alias("dbus"), F.sum("usage_rows").alias("usage_rows"))
    list_cost_df = materialize(cost_inputs_df, "priced-rollup").withColumn(
        "list_cost_usd", pricing.cost_at_price("list_price_usd")
    )
    return pricing.with_row_weights(pricing.with_contract_cost(list_cost_df))
