import datetime as dt
import random

import pytest

from cardmart import tables
from cardmart.definitions import load_definition, inline_dependencies
from cardmart.incremental import change_log, followers, jobs
from cardmart.marts.catalog import MARTS
from cardmart.payments.jobs import refund_matching
from cardmart.plans.build import Build
from cardmart.plans.workspace import Workspace
from cardmart.quality import jobs as quality
from cardmart.sources.warehouse import Warehouse
from tests.builders import (
    make_edge_case_tables,
    card,
    delivery_lines,
    change_message,
    payment,
    replace_tables,
    source_table,
    text_row,
    write_sources,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_before_writing
from tests.plans import get_executed_plan, rows_moved

ROWS = make_edge_case_tables(seed=3)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, tmp_path):
    input_dir = write_sources(tmp_path, **ROWS)
    workspace = Workspace(spark, input_dir)
    table = workspace.stored(tables.TRANSACTIONS).table(tables.TRANSACTIONS)

    messages = list(ROWS["transaction_updates"])
    random.Random(0).shuffle(messages)
    batches = [
        source_table(spark, "transaction_updates", messages[i::3]) for i in range(3)
    ]
    for batch_df in batches:
        workspace.changes.add_messages(batch_df)
    merged_df = workspace.changes.with_last_seq(workspace.transactions, "id")
    version = table.version
    workspace.changes.add_messages(batches[0])

    assert workspace.holds(tables.TRANSACTIONS) and table.version == version
    assert_matches_sql(
        merged_df, load_definition("merge_transaction_updates"), input_dir
    )


def test_restatement_updates_only_changed_months(spark, tmp_path):
    history = [payment(month, f"2024-0{month}-01") for month in (1, 2, 3, 4)]
    updates = [
        change_message(1, id=1, date="2024-05-01"),
        change_message(2, id=2, date="2024-02-02", amount="$7"),
        change_message(3, id=3, date="2024-03-03"),
        change_message(4, id=4, date="never"),
        change_message(5, id=4, change_type="Delete"),
    ]
    input_dir = write_sources(
        tmp_path, raw_transactions=history, transaction_updates=updates
    )
    target_dir = str(tmp_path / "warehouse")
    with stopped_before_writing("marts.finance_monthly", after_writes=1):
        jobs.restate_finance_monthly(spark, input_dir, target_dir)

    report_df = jobs.restate_finance_monthly(spark, input_dir, target_dir)
    months_df = report_df.select(
        "month", "previous_net_revenue", "net_revenue", "status"
    )
    assert sorted(months_df.collect()) == [
        (1, 10, None, "removed"),
        (2, 10, 7, "restated"),
        (3, 10, 10, "unchanged"),
        (4, 10, 10, "unchanged"),
        (5, None, 10, "new"),
    ]
    warehouse = Warehouse(spark, target_dir)
    mart_df = warehouse.read("marts.finance_monthly")
    assert dict(mart_df.select("month", "net_revenue").collect()) == {
        2: 7,
        3: 10,
        4: 10,
        5: 10,
    }
    assert "2024-04" not in warehouse.table(tables.TRANSACTIONS).notes["changed_in"]
    rejected_df = warehouse.read("quarantine.transaction_updates").select(
        "seq", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (4, "unreadable: date"),
        (5, "unknown_change_type"),
    ]
    rerun_df = jobs.restate_finance_monthly(spark, input_dir, target_dir)
    assert {row.status for row in rerun_df.collect()} == {"unchanged"}


def test_delivery_is_appended_exactly_once_after_failed_attempt(spark, tmp_path):
    input_dir = write_sources(tmp_path / "sources", **ROWS)
    target_dir = str(tmp_path / "warehouse")
    warehouse = Workspace(spark, input_dir, target_dir).stored(tables.FACT)
    snapshots = {
        name: warehouse.read(name) for name in (tables.FACT, *tables.DIMENSIONS)
    }
    with stopped_before_writing(tables.FACT):
        jobs.append_fact_delivery(spark, input_dir, target_dir)

    appended_df = jobs.append_fact_delivery(spark, input_dir, target_dir).drop(
        "transaction_key"
    )
    assert (
        assert_matches_sql(
            appended_df, load_definition("appended_facts_without_keys"), input_dir
        )
        > 0
    )
    assert jobs.append_fact_delivery(spark, input_dir, target_dir).isEmpty()

    assert all(
        df.exceptAll(warehouse.read(name)).isEmpty() for name, df in snapshots.items()
    )
    assert (
        quality.star_constraint_check(spark, input_dir, target_dir)
        .filter("violations > 0")
        .isEmpty()
    )
    quarantine_df = warehouse.read("quarantine.deliveries")
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_delivery_propagates_to_marts_without_reinserting_deleted_ids(spark, tmp_path):
    input_dir = write_sources(
        tmp_path,
        raw_transactions=[payment(1), payment(2)],
        transaction_updates=[
            change_message(1, id=2, amount=20),
            change_message(2, id=4, change_type="delete"),
        ],
        transaction_lines=delivery_lines(
            "f.csv", [payment(3, amount=300), payment(4, amount=4000)]
        ),
    )
    target_dir = str(tmp_path / "warehouse")
    build = Build.begin(spark, input_dir, target_dir)
    build.run()
    assert (
        jobs.restate_finance_monthly(spark, input_dir, target_dir).first().net_revenue
        == 30
    )

    jobs.append_fact_delivery(spark, input_dir, target_dir)
    assert build.run() == [f"marts.{name}" for name in MARTS]
    assert build.warehouse.read("marts.finance_monthly").first().net_revenue == 330
    assert (
        jobs.restate_finance_monthly(spark, input_dir, target_dir).first().net_revenue
        == 330
    )


def test_corrections_propagate_to_all_marts_and_stale_messages_are_ignored(
    spark, tmp_path
):
    input_dir = write_sources(
        tmp_path, raw_transactions=[payment(1), payment(2), payment(3)]
    )
    target_dir = str(tmp_path / "warehouse")

    def rebuild_and_get_totals(*messages):
        replace_tables(input_dir, transaction_updates=messages)
        report_df = jobs.rebuild_with_updates(spark, input_dir, target_dir)
        return {row.control_total for row in report_df.collect()} - {None}

    assert rebuild_and_get_totals(
        change_message(5, id=1, amount=100), change_message(6, 2, "delete")
    ) == {110}
    assert rebuild_and_get_totals(
        change_message(4, id=2), change_message(7, id=9, amount=1000)
    ) == {1110}

    fact_table = Warehouse(spark, target_dir).table(tables.FACT)
    version = fact_table.version
    assert rebuild_and_get_totals(change_message(3, id=1)) == {1110}
    assert fact_table.version == version


def test_rebuild_with_updates_matches_restatement(spark, tmp_path):
    input_dir = write_sources(tmp_path, **ROWS)
    target_dir = str(tmp_path / "warehouse")
    with stopped_before_writing(tables.FACT):
        jobs.rebuild_with_updates(spark, input_dir, target_dir)
    jobs.rebuild_with_updates(spark, input_dir, target_dir)
    restated_sql = inline_dependencies("""
        SELECT * EXCLUDE (previous_net_revenue, status)
        FROM restate_finance_monthly WHERE status <> 'removed'
    """)
    assert_matches_sql(
        Warehouse(spark, target_dir).read("marts.finance_monthly"),
        restated_sql,
        input_dir,
    )


def test_appends_sample_delivery(spark, source_dir):
    appended_df = jobs.append_fact_delivery(spark, source_dir).drop("transaction_key")
    assert (
        assert_matches_sql(
            appended_df, load_definition("appended_facts_without_keys"), source_dir
        )
        > 0
    )


def test_customer_upsert_preserves_surrogate_keys_and_is_idempotent(spark, tmp_path):
    def make_update(seq, changed_at, **values):
        return {"seq": seq, "changed_at": changed_at} | text_row(**values)

    ts = dt.datetime(2024, 1, 1)
    input_dir = write_sources(
        tmp_path / "sources",
        raw_users=[text_row(id=5, gender="F"), text_row(id=9, gender="M")],
        user_updates=[
            make_update(1, ts, id=5, gender="X"),
            make_update(2, ts, id=5),
            make_update(3, ts, id=1),
            make_update(4, None, id=9),
            make_update(5, ts, id="x"),
            make_update(5, ts, id="x"),
        ],
    )
    target_dir = str(tmp_path / "warehouse")
    first_run_df = jobs.upsert_dim_customer(spark, input_dir, target_dir)
    assert sorted(
        first_run_df.select(
            "customer_key", "customer_id", "gender", "outcome"
        ).collect()
    ) == [(1, 5, None, "updated"), (2, 9, "M", "unchanged"), (3, 1, None, "inserted")]
    warehouse = Warehouse(spark, target_dir)
    version = warehouse.table(tables.DIM_CUSTOMER).version
    rerun_df = jobs.upsert_dim_customer(spark, input_dir, target_dir)
    assert_same_rows(
        rerun_df.drop("outcome").collect(), first_run_df.drop("outcome").collect()
    )
    assert warehouse.table(tables.DIM_CUSTOMER).version == version
    assert sorted(
        warehouse.read("quarantine.user_updates").select("seq", "reason").collect()
    ) == [(4, "missing_time"), (5, "unreadable: id")]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_customer_upsert_handles_out_of_order_batches(spark, tmp_path, order):
    updates = [
        {"seq": seq, "changed_at": dt.datetime(year, 1, 1)}
        | text_row(id=5, credit_score=score)
        for seq, year, score in [(2, 2025, 800), (3, 2022, 600), (1, 2025, 700)]
    ]
    input_dir = write_sources(tmp_path, raw_users=[text_row(id=5)])
    target_dir = str(tmp_path / "warehouse")
    for index in order:
        replace_tables(input_dir, user_updates=[updates[index]])
        dim_customer_df = jobs.upsert_dim_customer(spark, input_dir, target_dir)
    assert dim_customer_df.first().credit_score == 800


def test_restatement_includes_delivery_for_month_absent_from_change_feed(
    spark, tmp_path
):
    input_dir = write_sources(
        tmp_path,
        raw_transactions=[payment(1, "2024-01-10")],
        transaction_lines=delivery_lines(
            "f.csv", [payment(2, amount=300), payment(3, amount=-100)]
        ),
        transaction_updates=[change_message(1, id=4, date="2024-02-01")],
    )
    target_dir = str(tmp_path / "warehouse")
    Build.begin(spark, input_dir, target_dir).run(["finance_monthly"])
    jobs.append_fact_delivery(spark, input_dir, target_dir)
    months_df = jobs.restate_finance_monthly(spark, input_dir, target_dir).select(
        "month", "net_revenue", "status"
    )
    assert sorted(months_df.collect()) == [(1, 210, "restated"), (2, 10, "new")]


def test_analyses_and_rebuilt_star_schema_include_deliveries_and_corrections(
    spark, tmp_path
):
    input_dir = write_sources(
        tmp_path,
        raw_transactions=[
            payment(1),
            payment(2, "2024-01-11", -10),
            payment(5),
            payment(5),
        ],
        raw_cards=[card(10)],
        transaction_lines=delivery_lines(
            "f.csv", [payment(1, amount=9), payment(3, "2024-01-12 08:30", -10)]
        ),
        transaction_updates=[
            change_message(1, 2, "delete"),
            change_message(2, 5, date="2024-03-01 07:15"),
        ],
    )
    target_dir = str(tmp_path / "warehouse")
    history_df = jobs.current_payment_history(spark, input_dir, target_dir)
    assert sorted(
        history_df.selectExpr("transaction_id", "string(ts)", "origin").collect()
    ) == [
        (1, "2024-01-10 12:00:00", "history"),
        (3, "2024-01-12 08:30:00", "delivery"),
        (5, "2024-03-01 07:15:00", "update"),
    ]
    replace_tables(input_dir, transaction_lines=[], transaction_updates=[])
    assert refund_matching(spark, input_dir, target_dir).select(
        "refund_id", "purchase_id"
    ).collect() == [(3, 1)]
    rebuilt_warehouse = Workspace(spark, input_dir, target_dir).stored(
        tables.FACT, redo=["transformation"]
    )
    assert sorted(
        rebuilt_warehouse.read(tables.FACT).select("transaction_id").collect()
    ) == [(1,), (3,), (5,)]


def test_small_merge_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    input_dir = write_sources(
        tmp_path,
        raw_transactions=[payment(id) for id in range(200_000)],
        transaction_updates=[
            change_message(id, id, amount=1) for id in range(70_000, 70_010)
        ],
    )
    target_dir = str(tmp_path / "warehouse")
    Workspace(spark, input_dir, target_dir).stored(tables.TRANSACTIONS)
    with rows_moved(spark) as metrics:
        jobs.merge_transaction_updates(spark, input_dir, target_dir)
    assert metrics["wrote"] <= 100 and metrics["read"] <= 25_000


def test_readers_do_not_broadcast_changed_ids_above_threshold(
    spark, tmp_path, monkeypatch
):
    for module in (change_log, followers):
        monkeypatch.setattr(module, "MAX_BROADCAST_IDS", 1, raising=False)
    input_dir = write_sources(
        tmp_path, raw_transactions=[payment(1), payment(2), payment(3)]
    )
    workspace = Workspace(spark, input_dir)
    updates = [change_message(1, 1, "delete"), change_message(2, 2, amount=7)]
    workspace.stored(tables.FACT, tables.PAYMENTS)
    workspace.changes.add_messages(source_table(spark, "transaction_updates", updates))
    fact_table = workspace.stored(tables.FACT).table(tables.FACT)

    for df in (
        workspace.payments("amount"),
        fact_table.read().select("transaction_id", "amount"),
    ):
        assert "Broadcast" not in get_executed_plan(df)
        assert sorted(df.collect()) == [(2, 7), (3, 10)]
    assert sorted(fact_table.read().select("transaction_key").collect()) == [(2,), (3,)]
    assert workspace.holds(tables.FACT) and followers.has_corrections(fact_table)
