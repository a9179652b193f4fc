import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardmart.operators import ordering
from cardmart.operators.quantiles import summarize_with_median
from cardmart.sources.scratch import stage
from tests.builders import make_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def lopsided(spark):
    """Return skewed rows (a third key 0, a third null) with nulls and ties in the sort column."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, None, rng.randint(1, 300)]),
            rng.choice([None, 5, rng.randint(0, 50)]),
            id,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for id in range(3000)
    ]
    return make_df(spark, "key int, moment int, id int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_native_window_functions(lopsided, keys):
    value = F.coalesce("value", F.lit(0))
    sparse_id = F.when(F.col("id") % 400 == 0, F.col("id"))
    actual_df = ordering.add_running_columns(
        lopsided,
        keys,
        ["moment", -F.col("id")],
        {"sum": value},
        {"max": sparse_id},
        ["id", "value"],
    )
    window = Window.partitionBy(*keys).orderBy("moment", F.desc("id"))
    expected_df = lopsided.select(
        "*",
        *(
            c.over(window)
            for c in (F.sum(value), F.max(sparse_id), F.lag(F.struct("id", "value")))
        ),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_skewed_group_is_split_across_partitions(lopsided, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    numbered_df = ordering.add_row_numbers(lopsided, "n", ["moment", "id"], ["key"])
    sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("n")
    )
    assert max(row.rows for row in sizes_df.collect()) < 300


def test_row_numbers_are_contiguous_with_thousands_of_range_boundaries(spark, settings):
    settings({"spark.sql.shuffle.partitions": 2000})
    numbered_df = ordering.add_row_numbers(
        spark.range(40_000), "n", [-F.col("id")], after=10
    )
    assert numbered_df.filter(F.col("n") + F.col("id") == 40_010).count() == 40_000


def test_row_numbers_by_file_position_are_contiguous_across_files_and_scans(spark):
    scans = [stage(spark.range(n).repartition(5)) for n in (700, 0, 30)]
    row_numbers = (
        ordering.add_row_numbers_by_file_position("n", *scans).select("n").collect()
    )
    assert sorted(n for (n,) in row_numbers) == list(range(1, 731))


def test_medians_are_exact(lopsided):
    values_by_key = {}
    for row in lopsided.collect():
        values_by_key.setdefault(row.key, []).extend(
            [] if row.moment is None else [row.moment]
        )
    histogram_df = lopsided.groupBy("key", "moment").count()
    medians = dict(summarize_with_median(histogram_df, ["key"], "moment").collect())
    assert medians == {
        key: statistics.median(v) if v else None for key, v in values_by_key.items()
    }
