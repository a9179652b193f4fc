import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cardmart.functions.money import (
    to_cents,
    percent,
    ratio,
    total,
    sum_cents_as_dollars,
)
from tests.builders import make_df


def round_to_cents(value: Fraction) -> Decimal | None:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value > 0 else -cents) / 100 if cents < 10**18 else None


def test_ratio_and_percent_match_exact_fractions_rounded_once(spark):
    rng = random.Random(1)

    def random_amount():
        return Decimal(
            rng.randint(1, 10 ** rng.randint(1, 27)) * rng.choice([1, -1])
        ).scaleb(-2)

    pairs = [(random_amount(), random_amount()) for _ in range(2000)]
    pairs += [
        (Decimal(n), Decimal(d))
        for n, d in [(100, 20001), (1, 200), (-1, 200), (1, 20000)]
    ]
    n, d = F.col("n"), F.col("d")
    df = make_df(spark, "n decimal(28,2), d decimal(28,2)", pairs)
    for numerator, denominator, actual_ratio, actual_percent in df.select(
        n, d, ratio(n, d), percent(n, d)
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert (actual_ratio, actual_percent) == (
            round_to_cents(exact),
            round_to_cents(100 * exact),
        )


def test_sum_cents_as_dollars_is_exact_beyond_64_bits(spark):
    max_amount = Decimal("9999999999999999.99")
    groups = [
        [max_amount] * 50,
        [-max_amount] * 50,
        [Decimal(10**7), Decimal("-0.01"), None],
        [None],
    ]
    amounts = [(key, amount) for key, group in enumerate(groups) for amount in group]
    grouped = make_df(spark, "key int, amount decimal(18,2)", amounts).groupBy("key")
    totals = grouped.agg(sum_cents_as_dollars(to_cents(F.col("amount"))).alias("total"))
    assert dict(totals.collect()) == {
        0: max_amount * 50,
        1: max_amount * -50,
        2: Decimal("9999999.99"),
        3: None,
    }
    assert totals.schema == grouped.agg(total("amount").alias("total")).schema


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = make_df(spark, "n bigint, d bigint", [(1, 0), (1, None), (None, 1)])
    assert df.select(ratio(F.col("n"), F.col("d"))).distinct().collect() == [(None,)]
