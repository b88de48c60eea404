"""Statistical expressions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale and polynomial coefficients from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Numerator and denominator coefficients from Abramowitz and Stegun, formula 26.2.23.
QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)


def normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF at ``z_score`` to within 1e-7."""
    t = 1 / (1 + F.abs(z_score) * TAIL_SCALE)
    polynomial = sum(
        t**power * coeff for power, coeff in enumerate(TAIL_COEFFICIENTS, 1)
    )
    tail = F.exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi) * polynomial
    return 0.5 + F.signum(z_score) * (0.5 - tail)


def normal_quantile(probability: Column) -> Column:
    """Approximate the inverse of ``normal_cdf`` to within 5e-4. Return null outside (0, 1)."""
    t = F.sqrt(-2 * F.log(F.least(probability, 1 - probability)))
    numerator, denominator = (
        sum(t**power * coeff for power, coeff in enumerate(coefficients))
        for coefficients in (QUANTILE_NUMERATOR, QUANTILE_DENOMINATOR)
    )
    return F.signum(probability - 0.5) * (t - numerator / denominator)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. Null becomes ``lower_bound``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
