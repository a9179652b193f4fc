"""Test the merchant similarity and association rule jobs at their threshold boundaries."""

import datetime as dt
import itertools
import random

import pytest

from cardmart.analytics.baskets import mine_category_association_rules
from cardmart.network import similarity
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.plans import rows_moved


def make_purchases(spark, customer_sets: dict[int, set[int]]):
    rows = [
        (merchant, id, 1)
        for merchant, ids in customer_sets.items()
        for id in [*ids, None]
    ]
    return make_df(spark, "merchant_id bigint, client_id bigint, amount int", rows * 2)


@pytest.mark.parametrize("pct", [10, 30, 75])
def test_prefix_filtering_finds_all_similar_pairs(spark, pct, tiny_slices):
    rng = random.Random(pct)
    customer_sets = {}
    for merchant in range(150):
        customer_ids = range(rng.choice([13, 26, 40, 130]))
        customer_sets[merchant] = set(
            rng.sample(customer_ids, rng.randint(8, len(customer_ids)))
        )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(customer_sets.items(), 2)
        if min(len(x), len(y)) >= 10 and 100 * len(x & y) >= pct * len(x | y)
    ]
    assert any(row[-1] == pct / 100 for row in expected)
    assert_same_rows(
        similarity.find_similar_merchants(
            make_purchases(spark, customer_sets), pct
        ).collect(),
        expected,
    )


def test_customers_shared_by_all_merchants_generate_no_candidate_pairs(spark):
    # A self-join on even one of the four shared customers would take 800 million comparisons.
    customer_sets = {
        m: {-1, -2, -3, -4, *range(6 * m, 6 * m + 6)} for m in range(40_000)
    }
    pairs_df = similarity.find_similar_merchants(
        make_purchases(spark, customer_sets | {-1: customer_sets[0]})
    )
    assert pairs_df.collect() == [(-1, 0, 10, 10, 10, 1.0)]


def test_shuffle_scales_linearly_with_many_small_merchants_and_few_customers(spark):
    shuffled_row_counts = []
    for num_merchants in (1000, 4000):
        rng = random.Random(0)
        customer_sets = {
            merchant: set(rng.sample(range(300), 12))
            for merchant in range(num_merchants)
        }
        with rows_moved(spark) as metrics:
            similarity.find_similar_merchants(
                make_purchases(spark, customer_sets)
            ).collect()
        shuffled_row_counts.append(metrics["shuffled"])
    assert shuffled_row_counts[1] < 4.5 * shuffled_row_counts[0]


def test_itemset_with_exactly_one_percent_support_is_frequent(spark):
    baskets = (
        [[2, 10, 3]] * 7
        + [[4, 5]] * 6
        + [[2]] * 7
        + [[code] for code in range(100, 780)]
    )
    day = dt.date(2024, 1, 1)
    rows = [(id, day, code, 1) for id, codes in enumerate(baskets) for code in codes]
    transactions_df = make_df(
        spark, "client_id bigint, date date, mcc bigint, amount int", rows
    )
    rules = {
        row[:2]: row[2:]
        for row in mine_category_association_rules(transactions_df).collect()
    }
    assert len(rules) == 9
    assert rules["2,10", 3] == pytest.approx((7, 0.01, 1, 100))
    assert rules["2", 10] == pytest.approx((7, 0.01, 0.5, 50))
