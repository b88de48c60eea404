"""Usage pricing: cost = quantity x list price effective that day x (1 - discount).

The price depends only on SKU and day, and the discount only on the product group or SKU, so
usage can be aggregated *before* pricing with the same result. ``aggregate_usage`` does this with
map-side partial aggregation: however many rows an account or SKU has, its output is bounded by
the number of days times the size of the product catalogue. All pricing steps accept both raw
and pre-aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.money import (
    FRACTION,
    LIST_MONEY_TYPE,
    sum_raw_quantity,
    to_money,
    coalesce_zero,
    sum_quantity,
    sum_money,
    sum_money_or_zero,
)
from emberline.operators.price_list import join_effective_prices
from emberline.operators.sizes import broadcast_if_small, estimate_source_bytes
from emberline.terms import CONTRACT_UNIT, Contract

PRICED_COLUMNS = (
    "usage_date",
    "product_group",
    "sku_name",
    "dbus",
    "list_price_usd",
    "discount_pct",
    "list_cost_usd",
    "contract_cost_usd",
)

# At this on-disk size, usage has several rows per day, product group and SKU.
ROLLUP_THRESHOLD_BYTES = 256 * 1024**2


def rename_billing_columns(usage: DataFrame) -> DataFrame:
    return usage.withColumnsRenamed(
        {"billing_origin_product": "product_group", "usage_quantity": "dbus"}
    )


def filter_billable_usage(usage: DataFrame, unit: str = CONTRACT_UNIT) -> DataFrame:
    """Return usage metered in the unit that is billed against contracts."""
    return rename_billing_columns(
        usage.filter(F.col("usage_unit") == unit).drop("usage_unit")
    )


def filter_contract_usage(usage: DataFrame, contract: Contract) -> DataFrame:
    """Return billable usage between the contract's start and end dates, inclusive."""
    return filter_billable_usage(usage, contract.unit).filter(
        F.col("usage_date").between(contract.start, contract.end)
    )


def aggregate_usage(
    usage: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum raw ``dbus`` and count rows per day, SKU and ``keys``, plus any ``also`` aggregates."""
    return usage.groupBy("usage_date", "sku_name", *keys).agg(
        sum_raw_quantity("dbus").alias("dbus"), F.count("*").alias("usage_rows"), *also
    )


def preaggregate_if_large(usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply ``aggregate_usage`` if the input size justifies a shuffle; otherwise keep raw rows."""
    if estimate_source_bytes(usage) >= ROLLUP_THRESHOLD_BYTES:
        return aggregate_usage(usage, *keys)
    return usage.select(
        "usage_date", "sku_name", *keys, "dbus", F.lit(1).alias("usage_rows")
    )


def cost_at_price(price: Column | str) -> Column:
    """Return the cost of ``dbus`` at the given price, before discounts."""
    return (F.col("dbus") * (F.col(price) if isinstance(price, str) else price)).cast(
        LIST_MONEY_TYPE
    )


def with_list_cost(usage: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``list_price_usd`` and ``list_cost_usd``.

    Usage with no effective price version is dropped, and usage with overlapping versions is
    charged once per version. The audit reports quantify both cases.
    """
    return join_effective_prices(usage, versions).withColumn(
        "list_cost_usd", cost_at_price("list_price_usd")
    )


def with_discount(
    usage: DataFrame, discounts: DataFrame, output_col: str = "discount_pct"
) -> DataFrame:
    """Add the discount fraction from a (key, discount_pct) lookup, using 0 if missing or null.

    The lookup's key column, ``product_group`` or ``sku_name``, is the join key. A duplicate key
    fails the job because it would double-charge the matching usage.
    """
    (join_key,) = set(discounts.columns) - {"discount_pct"}
    error_message = F.concat(
        F.lit("The discount list has more than one entry for "), join_key
    )
    fraction = F.when(F.count("*") > 1, F.raise_error(error_message)).otherwise(
        F.max("discount_pct")
    )
    discount_lookup = broadcast_if_small(
        discounts.groupBy(join_key).agg(fraction.alias(output_col))
    )
    return usage.join(discount_lookup, join_key, "left").withColumn(
        output_col, coalesce_zero(output_col).cast(FRACTION)
    )


def apply_discount(list_cost: Column, discount_col: str = "discount_pct") -> Column:
    return to_money(list_cost * (1 - F.col(discount_col)))


def with_contract_cost(priced_usage: DataFrame) -> DataFrame:
    return priced_usage.withColumn(
        "contract_cost_usd", apply_discount(F.col("list_cost_usd"))
    )


def with_row_weights(priced_usage: DataFrame) -> DataFrame:
    """Add the additive measures needed for row-level counts and means of pre-aggregated usage."""
    price = F.col("list_price_usd")
    row_count = F.col("usage_rows")
    return priced_usage.withColumns(
        {
            "priced_rows": row_count,
            "rows_with_price": F.when(price.isNotNull(), row_count).otherwise(0),
            "price_sum": price * row_count,
        }
    )


def aggregate_daily_spend(priced_usage: DataFrame) -> DataFrame:
    """Total a single contract's priced, pre-aggregated usage by day, product group and SKU."""
    return priced_usage.groupBy("usage_date", "product_group", "sku_name").agg(
        F.sum("priced_rows").alias("priced_rows"),
        F.sum("rows_with_price").alias("rows_with_price"),
        sum_money("price_sum").alias("price_sum"),
        F.max("discount_pct").alias("discount_pct"),
        sum_quantity("dbus").alias("dbus"),
        sum_money("list_cost_usd").alias("list_cost_usd"),
        sum_money("contract_cost_usd").alias("contract_cost_usd"),
    )


def total_cost() -> Column:
    """Sum ``contract_cost_usd``, treating null costs as 0."""
    return sum_money_or_zero("contract_cost_usd")


def aggregate_count_and_cost(priced_usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``priced_rows`` and ``contract_cost_usd`` by ``keys``, treating null costs as 0."""
    return priced_usage.groupBy(*keys).agg(
        F.sum("priced_rows").alias("priced_rows"),
        total_cost().alias("contract_cost_usd"),
    )
