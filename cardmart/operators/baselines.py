"""Spending baselines: mean, sample standard deviation, and the outlier threshold for purchases.

A baseline is derived from exact integer sums of cents. These sums can be added and subtracted in
any order, so batch, streaming and sliding-window computations give identical results, and rounding
error can never flag a series of identical amounts as outliers.
"""

import functools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.evaluation import with_columns_once

OUTLIER_STDDEVS = 3
MOMENT_COLUMNS = ("n", "cents", "squares_high", "squares_low")

_BILLION = 10**9
_WIDE_DECIMAL = "decimal(38,0)"


def moment_terms(amount: Column, weight: Column | None = None) -> dict[str, Column]:
    """Return a non-negative amount's contribution to each of ``MOMENT_COLUMNS``, times ``weight``.

    The square is split into high and low parts at 10^18 so that neither sum can overflow.
    """
    cents = (amount * 100).cast("bigint")
    high = _integer_divide(cents, _BILLION)
    low = cents % _BILLION
    terms = {
        "cents": cents,
        "squares_high": high * high + 2 * _integer_divide(high * low, _BILLION),
        "squares_low": low * low + 2 * (high * low % _BILLION) * _BILLION,
    }
    terms = {"n": amount.isNotNull().cast("bigint")} | {
        name: term.cast("decimal(20,0)") for name, term in terms.items()
    }
    return (
        terms
        if weight is None
        else {name: term * weight for name, term in terms.items()}
    )


def moment_sums(amount: Column) -> list[Column]:
    """Return aggregate expressions that compute ``MOMENT_COLUMNS`` over the non-null amounts."""
    return [F.sum(term).alias(name) for name, term in moment_terms(amount).items()]


def with_baseline(df: DataFrame) -> DataFrame:
    """Add ``mean``, ``stddev`` and ``ceiling`` to a DataFrame that contains ``MOMENT_COLUMNS``.

    ``ceiling`` is the outlier threshold: the highest amount that does not exceed the mean plus
    three standard deviations. Like ``stddev``, it is null for fewer than two amounts.
    """
    stats_df = df
    for build_columns in (_split_mean, _scatter, _deviation, _ceiling):
        stats_df = with_columns_once(stats_df, build_columns())
    return stats_df.select(
        *df.columns,
        F.try_divide(F.col("cents").cast("double"), 100 * F.col("n")).alias("mean"),
        (F.col("_deviation") / 100).alias("stddev"),
        (F.col("_ceiling").cast("decimal(20,0)") * Decimal("0.01")).alias("ceiling"),
    )


def _split_mean() -> dict[str, Column]:
    """Express the mean in cents as an integer quotient ``_pivot`` and a remainder ``_excess``."""
    n, cents = F.col("n"), F.col("cents")
    return {
        "_pivot": F.when(n > 0, _integer_divide(cents, n)),
        "_excess": F.try_mod(cents, n).cast("bigint"),
    }


def _scatter() -> dict[str, Column]:
    """Compute the exact sum of squared deviations from the pivot, or null beyond 38 digits."""
    sum_squares = F.try_add(
        _exact_product(F.col("squares_high"), _BILLION**2), "squares_low"
    )
    correction = _exact_product(F.col("_pivot"), F.col("cents") + F.col("_excess"))
    return {"_scatter": F.try_subtract(sum_squares, correction)}


def _deviation() -> dict[str, Column]:
    """Compute the sample standard deviation in cents.

    Centring on the pivot avoids catastrophic cancellation.
    """
    n, remainder = F.col("n"), F.col("_excess")
    sum_squares = F.col("squares_high") * float(_BILLION**2) + F.col("squares_low")
    approx_scatter = sum_squares - F.col("_pivot").cast("double") * (
        F.col("cents") + remainder
    )
    sum_sq_dev = F.coalesce("_scatter", approx_scatter) - F.pow(remainder, 2) / n
    return {
        "_deviation": F.when(
            n > 1, F.sqrt(F.greatest(sum_sq_dev, F.lit(0.0)) / (n - 1))
        )
    }


def _ceiling() -> dict[str, Column]:
    """Round the threshold down to whole cents, using integer arithmetic for borderline cases."""
    n, remainder = F.col("n"), F.col("_excess")
    threshold = F.try_divide(remainder, n) + OUTLIER_STDDEVS * F.col("_deviation")
    rounded = F.floor(threshold + 0.5)

    def exceeds_threshold(scaled_diff: Column) -> Column:
        scaled_sum_sq_dev = F.try_subtract(
            _exact_product(n, F.col("_scatter")), _exact_product(remainder, remainder)
        )
        return (scaled_diff > 0) & (
            _exact_product(scaled_diff, scaled_diff, n - 1)
            > _exact_product(OUTLIER_STDDEVS**2 * n, scaled_sum_sq_dev)
        )

    exact_check = F.when(
        F.abs(rounded - threshold) < 0.01,
        exceeds_threshold(_exact_product(n, rounded) - remainder),
    )
    is_rounded_up = F.coalesce(exact_check, rounded > threshold)
    return {"_ceiling": F.col("_pivot") + rounded - is_rounded_up.cast("int")}


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _exact_product(*factors: Column | int) -> Column:
    """Multiply integers exactly, returning null if the product exceeds 38 digits."""
    return functools.reduce(
        F.try_multiply, (F.lit(factor).cast(_WIDE_DECIMAL) for factor in factors)
    )
