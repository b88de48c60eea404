"""Single-contract burn-down reports: priced usage, the five dashboard datasets and their feeds."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_of
from emberline.functions.money import decimals_to_doubles, sum_money
from emberline.operators import curves, datasets, pricing
from emberline.operators.contracts import single_contract, term_literals
from emberline.plans.spend import price_contract_usage, load_contract_spend
from emberline.sources.tables import BillingTables
from emberline.terms import EXAMPLE_CONTRACT, EXAMPLE_TODAY, Contract

# The KPI columns that the dashboard shows as counters, from left to right.
TILES = (
    "contract_amount_usd",
    "spent_to_date_usd",
    "remaining_usd",
    "pct_consumed",
    "avg_monthly_burn_usd",
    "list_cost_to_date_usd",
)


class Dashboard:
    """Dashboard datasets for one contract, all derived from a single priced rollup.

    The rollup can be computed from the source tables (``Dashboard.read``) or loaded from the table
    written by ``priced_daily_rollup``. ``today`` is the cutoff date for the curve only; totals
    include all usage within the contract term.
    """

    def __init__(
        self, rollup: DataFrame, contract: Contract, today: date = EXAMPLE_TODAY
    ):
        self.today = today
        self.contract = contract
        self.terms = term_literals(contract)
        self.priced = rollup.withColumn("contract_id", self.terms["contract_id"])

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data: str,
        contract: Contract,
        today: date = EXAMPLE_TODAY,
    ) -> "Dashboard":
        return cls(
            load_contract_spend(BillingTables(spark, data), contract), contract, today
        )

    def kpis(self) -> DataFrame:
        totals = self.priced.agg(*datasets.kpi_aggregates()).withColumns(self.terms)
        metrics = datasets.compute_kpis(totals).select(
            "contract_amount_usd",
            "contract_end",
            "contract_start",
            "expected_annual_dbu_usd",
            "spent_to_date_usd",
            "list_cost_to_date_usd",
            "remaining_usd",
            "pct_consumed",
            "avg_monthly_burn_usd",
            "latest_usage_date",
            "earliest_usage_date",
        )
        return decimals_to_doubles(metrics)

    def steps(self) -> DataFrame:
        return curves.spend_steps(self._contracts(), self.priced, self.today)

    def curve(self) -> DataFrame:
        return curves.build_daily_curve(decimals_to_doubles(self.steps())).drop(
            "contract_id"
        )

    def curve_lines(self) -> DataFrame:
        return curves.unpivot_curve(self.curve())

    def monthly(self) -> DataFrame:
        monthly_spend = datasets.aggregate_monthly_spend(self.priced).drop(
            "contract_id"
        )
        return decimals_to_doubles(monthly_spend.orderBy("month", "product_group"))

    def by_product_group(self) -> DataFrame:
        group_spend = datasets.aggregate_spend_by_group(self.priced).drop("contract_id")
        return decimals_to_doubles(
            group_spend.orderBy(*datasets.order_by_cost_desc("product_group"))
        )

    def detail(self) -> DataFrame:
        sku_spend = datasets.aggregate_spend_by_sku(self.priced).drop("contract_id")
        ranked = sku_spend.orderBy(
            *datasets.order_by_cost_desc("product_group", "sku_name")
        )
        return decimals_to_doubles(ranked.limit(datasets.DETAIL_ROWS))

    def datasets(self) -> dict[str, DataFrame]:
        """Return the five datasets, keyed by the names the dashboard uses."""
        return {
            "kpis": self.kpis(),
            "cum": self.curve_lines(),
            "monthly": self.monthly(),
            "by_sku": self.by_product_group(),
            "detail": self.detail(),
        }

    def charts(self) -> DataFrame:
        """Return data for the three charts. Bar totals are rounded to cents, as in the datasets."""
        daily_spend = self.priced.groupBy(
            "contract_id", "usage_date", "product_group"
        ).agg(sum_money("contract_cost_usd").alias("contract_cost_usd"))

        def build_bar_series(chart_name: str, date_col: Column) -> DataFrame:
            grouped = daily_spend.groupBy(F.lit(chart_name), date_col, "product_group")
            return decimals_to_doubles(
                grouped.agg(datasets.sum_rounded_to_cents("contract_cost_usd"))
            )

        # Apply the cutoff date after building the curve so all charts share one usage scan.
        curve = curves.build_daily_curve(
            curves.spend_steps(self._contracts(), daily_spend)
        )
        line_series = curves.unpivot_curve(
            curve.filter(F.col("usage_date") <= self.today)
        )
        return (
            line_series.selectExpr(
                "'line' AS chart", "usage_date AS day", "series", "value_usd"
            )
            .union(build_bar_series("monthly_bar", month_of()))
            .union(build_bar_series("group_bar", F.lit(None).cast("date")))
        )

    def _contracts(self) -> DataFrame:
        return single_contract(self.priced.sparkSession, self.contract)


def priced_usage(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return each usage row within the contract with its list price, discount and costs."""
    tables = BillingTables(spark, data)
    priced = price_contract_usage(tables.usage(), tables, contract)
    return decimals_to_doubles(priced.select(*pricing.PRICED_COLUMNS))


def priced_usage_sku_discount(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return priced usage with discounts applied per SKU instead of per product group."""
    return priced_usage(spark, data, replace(contract, discount_by="sku_name"))


def priced_usage_effective_list(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return usage at the effective price after promotions. Cost is null if that is missing."""
    return priced_usage(spark, data, replace(contract, price="promotional"))


def base_burndown(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return priced usage with the contract terms on every row, for ad hoc analysis."""
    terms = term_literals(contract)
    term_cols = (
        "contract_amount_usd",
        "contract_years",
        "expected_annual_dbu_usd",
        "contract_start",
        "contract_end",
    )
    return priced_usage(spark, data, contract).withColumns(
        {name: terms[name] for name in term_cols}
    )


def kpis(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return one row of KPIs: spend, remaining balance, percent consumed and monthly burn rate."""
    return Dashboard.read(spark, data, contract).kpis()


def cumulative(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
) -> DataFrame:
    """Return the burn-down curve by day: daily, cumulative and expected spend, plus the budget."""
    return Dashboard.read(spark, data, contract, today).curve()


def cum_long(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
) -> DataFrame:
    """Return the burn-down curve with one row per day and series (actual, expected, budget)."""
    return Dashboard.read(spark, data, contract, today).curve_lines()


def monthly(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return spend and DBUs per calendar month and product group."""
    return Dashboard.read(spark, data, contract).monthly()


def by_product_group(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return DBUs, costs, mean discount and spend share per product group, by descending cost."""
    return Dashboard.read(spark, data, contract).by_product_group()


def detail_top100(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Return the top 100 (product group, SKU) pairs by cost."""
    return Dashboard.read(spark, data, contract).detail()


def feed_kpi_tiles(
    spark: SparkSession, data: str, contract: Contract = EXAMPLE_CONTRACT
) -> DataFrame:
    """Unpivot the dashboard's six KPI counters into (tile, value) rows."""
    return kpis(spark, data, contract).unpivot([], list(TILES), "tile", "value")


def feed_charts(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
) -> DataFrame:
    """Return data for the burn-down line, monthly stacked bar and product group bar charts."""
    return Dashboard.read(spark, data, contract, today).charts()


def burn_status(
    spark: SparkSession,
    data: str,
    contract: Contract = EXAMPLE_CONTRACT,
    today: date = EXAMPLE_TODAY,
) -> DataFrame:
    """Report if spend is ahead of plan, when it first exceeded budget and if a top-up is needed."""
    steps = Dashboard.read(spark, data, contract, today).steps()
    return curves.pace_status(steps, today).drop("contract_id")
