"""Test the physical plan properties that determine whether the core jobs scale."""

import re

import pytest

from cardmart.cleaning.transactions import clean_transactions
from cardmart.marts.catalog import MARTS
from cardmart.marts.measures import summarize
from cardmart.plans.workspace import Workspace
from cardmart.quality.jobs import orphan_keys
from cardmart.sources.warehouse import Warehouse
from cardmart.star.fact import Dimensions, fact_transactions
from cardmart.tables import DIMENSIONS, TRANSACTIONS
from tests.builders import card, make_df, payment, text_row, write_sources
from tests.plans import get_plan_text, plans_written


def test_clean_transactions_avoids_shuffle_and_parses_each_value_once(
    spark, source_dir
):
    cleaned_df = clean_transactions(Workspace(spark, source_dir).raw("transactions"))
    plan = get_plan_text(
        cleaned_df.filter("amount > 0").select("date", "amount"), "formatted"
    )
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "errors" not in re.search("ReadSchema: .*", plan)[0]
    assert plan.count("as timestamp_ntz") == 1


def test_payment_deduplication_uses_partial_aggregation_before_shuffle(
    spark, source_dir
):
    plan = get_plan_text(Workspace(spark, source_dir).payments("ts", "amount"))
    assert "partial_min" in plan.partition("Exchange")[2]
    assert "merchant_city" not in plan


def test_fact_key_assignment_does_not_shuffle_transactions(spark, warehouse_dir):
    read_table = Warehouse(spark, warehouse_dir).read
    fact_df = fact_transactions(
        read_table(TRANSACTIONS), Dimensions(*map(read_table, DIMENSIONS))
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", get_plan_text(fact_df, "formatted")
    )
    assert shuffle_inputs and not any("amount" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("name", sorted(MARTS.keys() - {"suspicious_transactions"}))
def test_marts_aggregate_facts_before_shuffle(spark, warehouse_dir, name):
    mart_df = MARTS[name].build(
        *map(Warehouse(spark, warehouse_dir).read, MARTS[name].inputs)
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", get_plan_text(mart_df, "formatted")
    )
    assert shuffle_inputs and not any(
        re.search(r"\bamount#", columns) for columns in shuffle_inputs
    )


def test_fact_aggregation_avoids_wide_decimal_sums(spark):
    fact_df = make_df(
        spark, "key int, amount decimal(18,2), is_refund boolean", [(1, 5, False)]
    )
    summary_df = summarize(fact_df, "key")
    # A decimal sum shows up in the plan as an isEmpty flag in Spark's aggregation buffer.
    assert "isEmpty" not in get_plan_text(summary_df, "formatted")
    assert summary_df.collect() == [(1, 1, 0, 1, 5, 5)]


def test_orphan_check_looks_up_each_distinct_key_once(spark, tmp_path):
    parent_tables = {"raw_users": [text_row(id=1)], "raw_cards": [card(10)]}
    input_dir = write_sources(
        tmp_path, raw_transactions=[payment(id) for id in range(200)], **parent_tables
    )
    with plans_written(spark) as plans:
        orphans_df = orphan_keys(spark, input_dir)
    for plan in [*plans, get_plan_text(orphans_df)]:
        assert "Expand" not in plan.partition("LeftAnti")[2]
    assert "LeftAnti, BuildRight" not in get_plan_text(orphans_df)
    assert [row[:3] for row in orphans_df.collect()] == [("transaction_mcc", 100, 200)]
