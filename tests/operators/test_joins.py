import pytest
from pyspark.sql import functions as F

from cardmart.operators import joins
from cardmart.operators.survivors import keep_first, keep_last, get_most_frequent
from tests.builders import make_df
from tests.plans import get_executed_plan


@pytest.fixture
def rows(spark, settings):
    """Disable automatic broadcast joins and return a DataFrame with a third of rows on one key."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.floor(F.col("id") / 3000))
    return spark.range(300_000, numPartitions=8).withColumn("key", key)


def test_pruned_anti_join_splits_skewed_key(spark, rows, monkeypatch):
    plans, real_stage = [], joins.stage
    monkeypatch.setattr(
        joins, "stage", lambda df: plans.append(get_executed_plan(df)) or real_stage(df)
    )
    unmatched_df = joins.pruned_anti_join(
        spark.range(-1, 100).toDF("key"), rows, ["key"]
    )
    assert unmatched_df.collect() == [(-1,)]
    assert any("skew=true" in plan for plan in plans)


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    left, right = (
        spark.range(size).selectExpr("if(id % 2 = 0, 0, id) AS key", f"id AS {name}")
        for size, name in ((50, "a"), (80, "b"))
    )
    assert sorted(joins.tiled_join(left, right, ["key"]).collect()) == sorted(
        left.join(right, "key").collect()
    )


def test_lookup_join_splits_skewed_key_when_table_is_too_large_to_broadcast(rows):
    joined_df = joins.lookup_join(rows, rows.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.select(F.sum(F.col("id") * F.col("count")))
    )


def test_table_over_row_limit_is_not_broadcast(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for size, is_broadcast in [(10, True), (11, False)]:
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(size)), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    records = [(1, 1, "a"), (1, 2, None), (None, 3, "c"), (None, 4, "d")]
    df = make_df(spark, "key int, place int, value string", records)
    assert set(keep_last(df, "key", "place").collect()) == {records[1], records[3]}
    assert set(keep_first(df, "key", "place").collect()) == {records[0], records[2]}


def test_get_most_frequent_counts_column_combinations(spark):
    records = [(1, "A", "X")] * 3 + [(1, "B", "Y"), (1, "C", "Y")] * 2
    ties = [(2, None, "A"), (2, "b", "A"), (2, "Z", "B"), (2, "Z", "C")]
    df = make_df(spark, "key int, city string, state string", records + ties)
    most_frequent_df = get_most_frequent(df, "key", ["city", "state"])
    assert set(most_frequent_df.collect()) == {(1, "A", "X"), (2, "Z", "B")}
