import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cardmart.operators.baselines import moment_sums, with_baseline
from tests.builders import make_df

MAX_CENTS = 10**18 - 1


def collect_baselines(spark, groups: list[list[int]]) -> list:
    rows = [
        (key, Decimal(c).scaleb(-2)) for key, cents in enumerate(groups) for c in cents
    ]
    amounts_df = make_df(spark, "key int, amount decimal(18,2)", rows)
    sums_df = amounts_df.groupBy("key").agg(*moment_sums(F.col("amount")))
    return with_baseline(sums_df).orderBy("key").collect()


def is_outlier(amount: int, cents: list[int]) -> bool:
    exact_cents = [Fraction(c) for c in cents]
    deviation = amount - statistics.mean(exact_cents)
    return deviation > 0 and deviation**2 > 9 * statistics.variance(exact_cents)


def test_ceiling_is_largest_amount_within_three_stddevs(spark):
    rng = random.Random(3)
    groups = [
        [base + rng.randint(0, spread) for _ in range(rng.randint(2, 9))]
        for base in (0, 1999, 10**13)
        for spread in (0, 1, 2, 3, 500, 10**9)
        for _ in range(40)
    ]
    for cents, row in zip(groups, collect_baselines(spark, groups), strict=True):
        ceiling = int(row.ceiling * 100)
        assert not is_outlier(ceiling, cents) and is_outlier(ceiling + 1, cents)
        assert row.mean == pytest.approx(statistics.mean(cents) / 100, rel=1e-12)
        assert row.stddev == pytest.approx(
            statistics.stdev(cents) / 100, rel=1e-12, abs=0
        )


def test_single_amount_has_null_stddev_and_ceiling(spark):
    (row,) = collect_baselines(spark, [[250]])
    assert (row.mean, row.stddev, row.ceiling) == (2.5, None, None)


def test_max_amounts_do_not_overflow(spark):
    constant_row, mixed_row = collect_baselines(
        spark, [[MAX_CENTS] * 500, [MAX_CENTS, 0] * 250]
    )
    assert constant_row.ceiling * 100 >= MAX_CENTS
    assert mixed_row.stddev == pytest.approx(
        statistics.stdev([MAX_CENTS, 0] * 250) / 100
    )
