"""Small helpers for column expressions over arrays and strings."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def case_when(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    (condition, value), *remaining_cases = cases
    expr = F.when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Replace each character of a short string with ``func(character, zero_based_index)``."""
    return F.array_join(F.transform(F.split(text, ""), func), "")
