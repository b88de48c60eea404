"""Month-over-month comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.money import coalesce_zero
from emberline.terms import Contract


def with_previous_month(
    monthly: DataFrame, keys: Sequence[str], amounts: Sequence[str], contract: Contract
) -> DataFrame:
    """Add ``previous_<amount>`` for each amount column, for the contract's months after the first.

    ``monthly`` must have one row per ``month`` and key. A key is included if it appears in either
    month, with 0 for the missing month. Null keys are matched like any other value.
    """
    lag = F.col("lag")

    def amount_at_lag(amount: str, lag_months: int) -> Column:
        return coalesce_zero(F.max(F.when(lag == lag_months, F.col(amount))))

    return (
        monthly.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("month", F.add_months("month", lag))
        .filter((F.col("month") > contract.start) & (F.col("month") <= contract.end))
        .groupBy("month", *keys)
        .agg(
            *[amount_at_lag(amount, 0).alias(amount) for amount in amounts],
            *[
                amount_at_lag(amount, 1).alias(f"previous_{amount}")
                for amount in amounts
            ],
        )
    )
