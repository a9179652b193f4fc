import bisect
import collections
import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardmart.estimates import jobs, sampling, sketches
from cardmart.quality.jobs import raw_column_profile
from tests.builders import make_edge_case_tables, make_df, write_sources
from tests.comparison import fetch_sql_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, source_dir, tmp_path_factory):
    if request.param == "sample":
        return source_dir
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=5)
    )


def assert_last_column_is_close(estimated_df, exact_rows) -> None:
    expected = {row[:-1]: row[-1] for row in exact_rows}
    estimates = {tuple(row)[:-1]: row[-1] for row in estimated_df.collect()}
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    exact_rows = fetch_sql_rows("FROM exact_column_profile", folder)
    assert_last_column_is_close(raw_column_profile(spark, folder), exact_rows)


def test_approx_active_customers_is_within_tolerance_at_every_level(spark, folder):
    exact_rows = fetch_sql_rows("FROM exact_active_customers", folder)
    assert_last_column_is_close(jobs.approx_active_customers(spark, folder), exact_rows)


def test_percentiles_are_observed_values_within_rank_error(spark, folder):
    amounts_by_group = collections.defaultdict(list)
    for row in fetch_sql_rows("FROM clean_transactions WHERE amount >= 0", folder):
        bisect.insort(amounts_by_group[row.mcc, row.use_chip], row.amount)
    result = jobs.approx_amount_percentiles(spark, folder).collect()
    assert len(result) == len(amounts_by_group)
    for row in result:
        amounts = amounts_by_group[row.mcc, row.channel]
        assert (row.purchase_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.PERCENTILES.items():
            lower_rank = bisect.bisect_left(amounts, row[name])
            upper_rank = bisect.bisect(amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.001) * len(amounts)
            assert upper_rank >= (quantile - 0.001) * len(amounts)


def test_percentiles_preserve_precision_of_large_decimals(spark):
    amounts = [Decimal("9999999999999999.99") - Decimal("0.07") * n for n in range(200)]
    df = make_df(
        spark, "amount decimal(18,2), mcc bigint, use_chip string", zip(amounts)
    )
    row = sketches.compute_amount_percentiles(df).first()
    assert [row.p50, row.p90, row.p99] == [amounts[100], amounts[20], amounts[2]]


@pytest.mark.parametrize(
    "order", [sorted, lambda ids: random.Random(0).sample(ids, len(ids))]
)
def test_heavy_hitter_error_bounds_hold_regardless_of_input_order(spark, order):
    counts = {2**62 + 1: 20_000, -1: 300, 2: 239, 3: 270} | dict.fromkeys(
        range(10, 39_201), 1
    )
    ids = order([merchant for merchant, count in counts.items() for _ in range(count)])
    rows = [(dt.date(2024, 1, 1), id) for id in [*ids, None]]
    rows += [(None, 2), (dt.date(2023, 1, 1), 2)]
    result_df = sketches.find_heavy_hitter_merchants(
        make_df(spark, "date date, merchant_id bigint", rows)
    )
    by_year_and_merchant = {
        (row.year, row.merchant_id): row for row in result_df.collect()
    }

    assert by_year_and_merchant.pop((2023, 2)) == (2023, 2, 1, 1)
    assert by_year_and_merchant.keys() - {(2024, 3)} == {(2024, 2**62 + 1), (2024, -1)}
    for row in by_year_and_merchant.values():
        assert row.year_transactions == 60_000
        assert abs(row.approx_transactions - counts[row.merchant_id]) <= 60


def test_audit_sample_draws_one_percent_of_each_stratum(spark, folder):
    strata = collections.defaultdict(dict)
    for row in fetch_sql_rows("FROM dedup_transactions", folder):
        month = row.ts and row.ts.date().replace(day=1)
        strata[month, row.use_chip][row.transaction_id] = row.amount
    sample = jobs.audit_sample(spark, folder).collect()

    sample_sizes = collections.Counter(
        (row.month_start, row.channel) for row in set(sample)
    )
    assert sample_sizes == {
        stratum: math.ceil(len(rows) / 100) for stratum, rows in strata.items()
    }
    assert len(sample) == sample_sizes.total()
    for row in sample:
        stratum = row.month_start, row.channel
        assert strata[stratum][row.transaction_id] == row.amount
        assert row.stratum_size == len(strata[stratum])
        assert row.weight == row.stratum_size / sample_sizes[stratum]


def test_audit_sample_is_unbiased_and_deterministic_for_a_seed(spark):
    payments_df = spark.range(200_000).select(
        F.col("id").alias("transaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit("Online").alias("use_chip"),
        F.lit(1).alias("amount"),
    )

    def sample_ids(df, seed):
        return {
            row.transaction_id for row in sampling.draw_audit_sample(df, seed).collect()
        }

    baseline_ids = sample_ids(payments_df, 1)
    assert baseline_ids == sample_ids(payments_df.repartition(13), 1)
    assert len(baseline_ids & sample_ids(payments_df, 2)) < 60
    assert abs(sum(id < 100_000 for id in baseline_ids) - 1000) < 5 * math.sqrt(
        2000 / 4
    )
