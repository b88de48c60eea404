"""Exact decimal arithmetic for monetary amounts.

Costs stay decimal until the final step of a report, so sums are independent of row order and
budget comparisons are exact. Spark reduces the scale when a result would exceed 38 digits of
precision; the types here are narrow enough that adding amounts, or multiplying one by an int,
never hits that limit.

User-entered amounts are doubles of arbitrary magnitude. Values outside the exact range are split
into a decimal part (``to_clamped_money``) and a remainder (``overflow_amount``), which stays a
double and is added back at the end.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Quantity (scale 2) x price (scale 4) has scale 6, or 8 after applying a discount (scale 2).
QUANTITY_TYPE = "decimal(18,2)"
FRACTION = "decimal(4,2)"
LIST_MONEY_TYPE = "decimal(24,6)"
MONEY_TYPE = "decimal(26,8)"
POOLED_MONEY_TYPE = "decimal(34,8)"
SMALLEST_MONEY = Decimal("0.00000001")
MAX_EXACT_USD = 1e17


def to_money(amount: Column | str) -> Column:
    """Cast to ``MONEY_TYPE``. Doubles convert by their printed value: 0.1 is exactly ten cents."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY_TYPE)


def to_clamped_money(amount: Column, limit: float = MAX_EXACT_USD) -> Column:
    """Clamp a finite double to ``[-limit, limit]`` dollars and cast it to ``MONEY_TYPE``."""
    return to_money(
        F.when(F.abs(amount) > limit, F.signum(amount) * limit).otherwise(amount)
    )


def overflow_amount(amount: Column, limit: float = MAX_EXACT_USD) -> Column:
    """Return the part removed by ``to_clamped_money`` as a double, or 0 if within ``limit``."""
    return F.when(F.abs(amount) > limit, amount - F.signum(amount) * limit).otherwise(
        0.0
    )


def sum_dollars(amount: Column) -> Column:
    """Sum doubles of any magnitude, returning a double that is independent of row order."""
    return coalesce_zero(F.sum(to_clamped_money(amount))) + F.sum(
        overflow_amount(amount)
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def at_least_zero(value: Column | str) -> Column:
    return F.greatest(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    return coalesce_zero(sum_money(amount))


def sum_money_where(condition: Column, amount: str) -> Column:
    """Apply ``sum_money_or_zero`` to the rows matching ``condition``."""
    return sum_money_or_zero(F.when(condition, F.col(amount)))


def sum_quantity(quantity: Column | str) -> Column:
    """Return the exact sum of the non-null quantities, or null if there are none."""
    return F.sum(quantity).cast(QUANTITY_TYPE)


def sum_raw_quantity(quantity: str) -> Column:
    """Sum raw usage like ``sum_quantity``, but using integer hundredths instead of decimals.

    Raw quantities have ten digits of precision, so the intermediate cast to double is lossless.
    """
    hundredths = F.rint(F.col(quantity).cast("double") * 100).cast("long")
    return (F.sum(hundredths) * F.lit(Decimal("0.01"))).cast(QUANTITY_TYPE)


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient truncated towards zero. The result must fit in a long."""
    return F.call_function("div", numerator, denominator)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio rounded half away from zero to ``scale`` decimal places.

    The result is null if the denominator is 0. Decimal division already rounds, and double rounding
    can change the last digit. Truncating the exact quotient at one extra place avoids this.
    """
    scale_factor = Decimal(10 ** (scale + 1))
    scaled = numerator * F.lit(scale_factor)
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated.cast("decimal(30,0)") * F.lit(1 / scale_factor), scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use this as the final step of a report."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
