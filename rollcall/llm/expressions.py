"""Column expression helpers that use only built-in Spark functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if projections are collapsed."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def binomial_lower_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact binomial P(X <= ``successes``), or 1 if ``successes`` is at least the mean.

    The sum covers the largest term and those below it, until they are negligible in double
    precision.
    """
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * F.log(rate)
        + (trials - successes) * F.log1p(-rate)
    )
    min_k = F.greatest(successes - (12 * F.sqrt(successes) + 50).cast("long"), F.lit(0))
    relative_sum = F.aggregate(
        F.sequence(min_k, successes),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(
        successes < trials * rate, F.exp(log_max_term) * relative_sum
    ).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(
        stirling + correction
    )
