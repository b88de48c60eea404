"""Portfolio dashboard for all customers, with each account's usage priced under its contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.money import decimals_to_doubles
from emberline.operators import curves, datasets
from emberline.operators.ranking import get_top_n_per_group
from emberline.plans.spend import read_valid_contracts, load_portfolio_spend
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_TODAY


class Portfolio:
    """Dashboard datasets for multiple contracts, all derived from one priced rollup.

    Usage covered by two contracts of the same account counts toward both.
    """

    def __init__(
        self, contracts: DataFrame, priced: DataFrame, today: date = EXAMPLE_TODAY
    ):
        self.contracts = contracts
        self.priced = priced
        self.today = today

    @classmethod
    def read(
        cls, spark: SparkSession, data: str, today: date = EXAMPLE_TODAY
    ) -> "Portfolio":
        tables = BillingTables(spark, data)
        contracts = read_valid_contracts(tables)
        return cls(contracts, load_portfolio_spend(tables, contracts), today)

    def kpis(self) -> DataFrame:
        totals = self.priced.groupBy("contract_id").agg(*datasets.kpi_aggregates())
        all_contracts = self.contracts.join(totals, "contract_id", "left")
        contract_kpis = datasets.compute_kpis(all_contracts).select(
            "contract_id",
            "contract_end",
            "spent_to_date_usd",
            "list_cost_to_date_usd",
            "remaining_usd",
            "pct_consumed",
            "avg_monthly_burn_usd",
            "earliest_usage_date",
            "latest_usage_date",
        )
        return decimals_to_doubles(contract_kpis)

    def steps(self) -> DataFrame:
        return curves.spend_steps(self.contracts, self.priced, self.today)

    def curve(self) -> DataFrame:
        return curves.build_daily_curve(decimals_to_doubles(self.steps()))

    def monthly(self) -> DataFrame:
        return decimals_to_doubles(datasets.aggregate_monthly_spend(self.priced))

    def by_product_group(self) -> DataFrame:
        return decimals_to_doubles(datasets.aggregate_spend_by_group(self.priced))

    def detail(self) -> DataFrame:
        sku_spend = datasets.aggregate_spend_by_sku(self.priced)
        sort_order = datasets.order_by_cost_desc("product_group", "sku_name")
        ranked = get_top_n_per_group(
            sku_spend, ["contract_id"], sort_order, datasets.DETAIL_ROWS
        )
        return decimals_to_doubles(
            ranked.select("contract_id", "position", *sku_spend.columns[1:])
        )

    def datasets(self) -> dict[str, DataFrame]:
        """Return the five datasets, keyed by the names the dashboard uses."""
        return {
            "kpis": self.kpis(),
            "cum": self.curve(),
            "monthly": self.monthly(),
            "by_sku": self.by_product_group(),
            "detail": self.detail(),
        }


def portfolio_kpis(spark: SparkSession, data: str) -> DataFrame:
    """Return the KPIs for every valid contract."""
    return Portfolio.read(spark, data).kpis()


def portfolio_cumulative(
    spark: SparkSession, data: str, today: date = EXAMPLE_TODAY
) -> DataFrame:
    """Return each contract's daily burn-down curve through the earlier of its end and ``today``."""
    return Portfolio.read(spark, data, today).curve()


def portfolio_monthly(spark: SparkSession, data: str) -> DataFrame:
    """Return spend and units per contract, calendar month and product group."""
    return Portfolio.read(spark, data).monthly()


def portfolio_by_product_group(spark: SparkSession, data: str) -> DataFrame:
    """Return each product group's costs, discount and share of spend per contract."""
    return Portfolio.read(spark, data).by_product_group()


def portfolio_detail_top100(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 100 (product group, SKU) pairs by cost for each contract."""
    return Portfolio.read(spark, data).detail()


def portfolio_burn_status(
    spark: SparkSession, data: str, today: date = EXAMPLE_TODAY
) -> DataFrame:
    """Report which contracts burn faster than planned, are over budget, or need a top-up."""
    steps = Portfolio.read(spark, data, today).steps()
    return curves.pace_status(steps, today).drop("over_pace_now")
