"""End-to-end billing cycle, from raw tables to published burn-downs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import loads, refresh
from emberline.session import new_scratch_path, run_concurrently
from emberline.sources.store import Store
from emberline.sources.tables import BillingTables

EXAMPLE_CYCLE_END = date(2028, 1, 31)


def billing_cycle_run(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    today: date = EXAMPLE_CYCLE_END,
    views: str | None = None,
) -> DataFrame:
    """Validate terms, load usage, merge feed and price updates, and publish contract burn-downs.

    The load steps write to ``<output>/<table>``, and the burn-downs in ``<output>/portfolio`` are
    priced from those tables. Each step is idempotent and commits independently, so an interrupted
    cycle can simply be rerun. Returns each contract's priced row count, spend and balance.
    """
    output = (output or new_scratch_path(spark, "billing-cycle")).rstrip("/")
    steps = {
        "contract_terms": loads.contract_terms_validation,
        "contract_discounts": _copy_discounts,
        "usage_records": loads.usage_feed_merge,
        "list_prices": loads.price_list_merge,
    }
    run_concurrently(
        spark,
        [
            partial(step, spark, data, f"{output}/{table}")
            for table, step in steps.items()
        ],
    )
    refresh.portfolio_refresh(
        spark, output, f"{output}/portfolio", today, views, balances=True
    )
    return Store(spark, f"{output}/portfolio").table("balances").read()


def _copy_discounts(spark: SparkSession, data: str, output: str) -> None:
    discounts = BillingTables(spark, data).read("contract_discounts")
    Store.at(spark, output, "contract-discounts").replace(contract_discounts=discounts)
