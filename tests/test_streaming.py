"""Test streaming jobs with out-of-order input and restarts against Python and SQL references."""

import collections
import contextlib
import datetime as dt
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardmart.definitions import load_definition
from cardmart.incremental.change_feed import clean_upserts
from cardmart.plans.workspace import Workspace
from cardmart.sources import scratch
from cardmart.streaming import jobs
from cardmart.streaming.runtime import ROCKSDB_STATE_CONF, read_parquet_stream
from cardmart.streaming.totals import maintain_customer_baselines
from cardmart.tables import TRANSACTIONS
from tests.builders import (
    arrow_table,
    make_edge_case_tables,
    change_message,
    payment,
    text_row,
    write_sources,
)
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.faults import stopped_before_writing
from tests.plans import rows_moved

ROWS = make_edge_case_tables(seed=4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("streamed"), **ROWS)


@pytest.fixture(scope="module")
def cleaned(folder):
    return fetch_sql_rows("FROM timed_transactions", folder)


@pytest.fixture
def workspace(spark, folder, tmp_path):
    return Workspace(spark, folder, str(tmp_path / "warehouse"))


@pytest.fixture
def feed(spark, workspace, tmp_path):
    """Write each batch to a Parquet file and run a streaming job until all input is processed."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def run(name, *batches):
        job = jobs.STREAMING_JOBS[name]
        for batch in batches:
            path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(arrow_table(job.consumes, batch), path)
        return job.run(
            workspace, read_parquet_stream(spark, str(input_dir), job.consumes, 1)
        )

    return run


@pytest.fixture
def feed_all(feed):
    """Process all rows in random order across two runs.

    If ``stop_at`` is set, the second run fails before writing to that table and is restarted.
    """

    def run(name, stop_at=None):
        rows = ROWS[jobs.STREAMING_JOBS[name].consumes]
        rows = random.Random(0).sample(rows, len(rows))
        feed(name, rows[0::3])
        if stop_at is None:
            return feed(name, rows[1::3], rows[2::3])
        with stopped_before_writing(stop_at):
            feed(name, rows[1::3], rows[2::3])
        return feed(name)

    return run


def group_by_key(rows, key) -> dict:
    groups = collections.defaultdict(list)
    for row in rows:
        if getattr(row, key) is not None:
            groups[getattr(row, key)].append(row)
    return groups


def net(rows) -> Decimal:
    return sum(row.amount or 0 for row in rows)


def errors(rows) -> int:
    return sum(row.errors != "N/A" for row in rows)


def test_file_ingest(feed_all, workspace, folder):
    base_query = "FROM read_payment_rows WHERE origin = 'transaction_lines' AND"
    expected = fetch_sql_rows(
        f"SELECT DISTINCT cleaned.* {base_query} is_accepted", folder
    )
    assert_same_rows(feed_all("file_ingest").collect(), expected)

    quarantine_df = workspace.warehouse.read("quarantine.live_transactions")
    rejected = fetch_sql_rows(
        f"SELECT file_name, line_no {base_query} NOT is_accepted", folder
    )
    assert_same_rows(
        quarantine_df.dropna().select("file_name", "line_no").collect(), rejected
    )


def test_finance_monthly(feed_all, folder):
    result_df = feed_all("finance_monthly", stop_at="live.finance_monthly")
    assert_matches_sql(result_df, load_definition("finance_monthly"), folder)


def test_customer_baselines(feed_all, cleaned):
    expected = []
    for client_id, rows in group_by_key(cleaned, "client_id").items():
        purchases = [
            row.amount for row in rows if row.amount is not None and row.amount >= 0
        ]
        dates = [row.date for row in rows if row.date]
        expected.append(
            (
                client_id,
                len(rows),
                len(purchases),
                sum(purchases),
                sum(purchases) - net(rows),
                float(statistics.mean(purchases)),
                float(statistics.stdev(purchases)),
                min(dates),
                max(dates),
            )
        )
    assert_same_rows(
        feed_all("customer_baselines", "live.customer_baselines").collect(), expected
    )


@pytest.mark.parametrize("stop_at", ["live.merchant_totals", "live.corrections"])
def test_merchant_totals(feed_all, folder, stop_at):
    merged = fetch_sql_rows("FROM merge_transaction_updates", folder)
    expected = [
        (
            merchant_id,
            len(rows),
            sum((row.amount or 0) < 0 for row in rows),
            errors(rows),
            net(rows),
        )
        for merchant_id, rows in group_by_key(merged, "merchant_id").items()
    ]
    assert_same_rows(feed_all("merchant_totals", stop_at).collect(), expected)


def test_merchant_totals_drop_empty_merchants_and_ignore_later_appends(feed, workspace):
    def get_merchant_ids(df):
        return {row.merchant_id for row in df.collect()}

    assert 77 in get_merchant_ids(
        feed("merchant_totals", [change_message(1, id=8000, merchant_id=77)])
    )
    history = workspace.stored(TRANSACTIONS).table(TRANSACTIONS)
    history.append(
        history.read().withColumns({"id": F.lit(8001), "merchant_id": F.lit(1)})
    )
    totals_df = feed(
        "merchant_totals", [change_message(id, id, "delete") for id in (8000, 8001)]
    )
    assert 77 not in get_merchant_ids(totals_df) and 1 in get_merchant_ids(totals_df)


def test_suspicious_alerts(feed_all, workspace, folder):
    leaked_ids = {
        card.card_id
        for card in fetch_sql_rows("FROM dim_card WHERE card_on_dark_web", folder)
    }
    baselines = {
        row.customer_id: row
        for row in fetch_sql_rows("FROM customer_baselines", folder)
    }
    expected = set()
    for row in clean_upserts(workspace.sources.table("transaction_updates")).collect():
        baseline = baselines.get(row.client_id)
        reasons = {
            "Dark Web Card": row.card_id in leaked_ids,
            "Transaction Error": row.errors != "N/A",
            "High Value Outlier": baseline
            and (row.amount or 0) * 100 > baseline.limit_cents,
        }
        for reason in [reason for reason, applies in reasons.items() if applies][:1]:
            mean = baseline and baseline.customer_avg_amount
            expected.add(
                (row.seq, row.id, row.client_id, row.card_id, row.amount, mean, reason)
            )
    assert_same_rows(feed_all("suspicious_alerts").collect(), expected)


def test_merchant_error_rates(feed_all, cleaned):
    windows = collections.defaultdict(list)
    for row in cleaned:
        for hours in range(3 if row.ts and row.merchant_id else 0):
            start = row.ts.replace(minute=0, second=0) - dt.timedelta(hours=hours)
            windows[row.merchant_id, start].append(row)
    expected = [
        (
            *key,
            len(rows),
            errors(rows),
            (Decimal(100 * errors(rows)) / len(rows)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
        )
        for key, rows in windows.items()
        if errors(rows) >= max(3, len(rows) / 2)
    ]
    assert expected
    alerts_df = feed_all("merchant_error_rates", "live.merchant_error_rates")
    assert_same_rows(alerts_df.collect(), expected)


def test_late_successful_payments_retract_error_rate_alert(feed):
    assert feed("merchant_error_rates", [payment(1, errors="Late")] * 3).count() == 3
    alerts_df = feed("merchant_error_rates", [payment(2, "2024-01-10 13:00")] * 4)
    assert [row.window_start for row in alerts_df.collect()] == [
        dt.datetime(2024, 1, 10, 10)
    ]


@pytest.mark.parametrize("stop_at", ["live.card_slots", "live.card_bursts"])
def test_card_bursts(feed_all, cleaned, stop_at):
    bursts = []
    for rows in group_by_key([row for row in cleaned if row.ts], "card_id").values():
        rows.sort(key=lambda row: row.ts)
        for prev_row, row in zip([None, *rows], rows):
            if prev_row is None or row.ts - prev_row.ts > dt.timedelta(minutes=15):
                bursts.append([])
            bursts[-1].append(row)
    expected = [
        (rows[0].card_id, rows[0].ts, rows[-1].ts, len(rows), errors(rows), net(rows))
        for rows in bursts
        if len(rows) >= 4
    ]
    assert any(first_ts.month != last_ts.month for _, first_ts, last_ts, *_ in expected)
    assert_same_rows(feed_all("card_bursts", stop_at).collect(), expected)


def test_late_payment_merges_burst_with_short_session_at_max_gap(feed):
    def make_payments(*minutes):
        return [
            payment(1, dt.datetime(2024, 1, 31, 23) + dt.timedelta(minutes=m))
            for m in minutes
        ]

    assert (
        feed(
            "card_bursts", make_payments(14, 29, 44, 74, 75), make_payments(89, 104)
        ).count()
        == 1
    )
    bursts_df = feed("card_bursts", make_payments(59))
    assert bursts_df.selectExpr("minute(first_ts)", "transaction_count").collect() == [
        (14, 8)
    ]


def test_adjacent_slot_lookup_does_not_fan_out_batch(spark, feed):
    def make_batch(ts):
        return [payment(card_id, ts, card_id=card_id) for card_id in range(1000)]

    feed("card_bursts", make_batch("2024-01-10 08:00"))
    with rows_moved(spark) as metrics:
        feed("card_bursts", make_batch("2024-01-10 12:00"))
    assert metrics["wrote"] <= 4100 and metrics["shuffled"] <= 6100


@pytest.mark.parametrize("stop_at", ["live.daily_close", "live.open_days"])
def test_daily_close(feed, folder, stop_at):
    rows = sorted(
        ROWS["transaction_updates"], key=lambda row: (row["posted_at"], -row["seq"])
    )
    feed("daily_close", rows[:130])
    with stopped_before_writing(stop_at, after_writes=stop_at == "live.open_days"):
        feed("daily_close", rows[100:260])
    assert assert_matches_sql(
        feed("daily_close", rows[260:] + rows[:50]),
        load_definition("closed_days"),
        folder,
    )


def test_daily_close_finalizes_day_at_cutoff_and_evicts_state(feed, workspace):
    def make_message(seq, id, posted_at, **overrides):
        return change_message(
            seq,
            id,
            posted_at=dt.datetime.fromisoformat(posted_at),
            date="2025-06-01",
            **overrides,
        )

    before_cutoff = "2025-06-02 23:59:59"
    cutoff = "2025-06-03 00:00"
    on_time = [
        make_message(1, 1, "2025-06-01"),
        make_message(2, 2, "2025-06-01"),
        make_message(3, 3, before_cutoff, amount=-4),
        make_message(4, 2, before_cutoff, change_type="delete"),
    ]
    assert feed("daily_close", on_time).isEmpty()
    expected = [(dt.date(2025, 6, 1), 7, 2, 1, 6)]
    assert (
        feed("daily_close", [make_message(5, 1, cutoff, amount=99)]).collect()
        == expected
    )
    assert (
        feed("daily_close", [*on_time, make_message(6, "x", "2025-06-05")]).collect()
        == expected
    )
    assert workspace.warehouse.read("quarantine.late_payments").select(
        "seq"
    ).collect() == [(5,)]
    assert workspace.warehouse.read("live.open_days").isEmpty()


@pytest.mark.parametrize(
    "name", ["card_bursts", "full_refunds", "merchant_totals", "suspicious_alerts"]
)
def test_batch_io_does_not_grow_with_history_size(spark, tmp_path, settings, name):
    settings({"parquet.page.row.count.limit": 100})
    job, costs = jobs.STREAMING_JOBS[name], []

    def make_row(id, **values):
        values = {
            "client_id": id // 5,
            "card_id": id // 5,
            "merchant_id": id // 5,
            "errors": "Late",
        } | values
        return change_message(
            id, id, date=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=id), **values
        )

    for size in (2_000, 20_000):
        history = [make_row(id) for id in range(size)]
        input_dir = tmp_path / f"arrivals{size}"
        users = [text_row(id=id) for id in range(size // 5)]
        workspace = Workspace(
            spark,
            write_sources(
                tmp_path / str(size), raw_transactions=history, raw_users=users
            ),
        )
        input_dir.mkdir()
        for batch_id, batch in enumerate(
            [
                history,
                [
                    make_row(id, amount=-10) | {"seq": 10**6 + id}
                    for id in range(900, 920)
                ],
            ]
        ):
            pq.write_table(
                arrow_table(job.consumes, batch), input_dir / f"{batch_id}.parquet"
            )
        with batch_costs(spark) as batch_metrics:
            job.run(
                workspace, read_parquet_stream(spark, str(input_dir), job.consumes, 1)
            )
        costs.append(batch_metrics[-1])
    assert costs[1]["wrote"] == costs[0]["wrote"] < 500
    assert costs[1]["read"] <= 1.2 * costs[0]["read"]


@contextlib.contextmanager
def batch_costs(spark):
    """Collect ``rows_moved`` metrics per micro-batch by wrapping each batch's scratch scope."""
    costs, original_scoped = [], scratch.scoped

    @contextlib.contextmanager
    def scoped_with_metrics(session):
        with rows_moved(spark) as metrics, original_scoped(session):
            yield
        costs.append(metrics)

    with mock.patch.object(scratch, "scoped", scoped_with_metrics):
        yield costs


def test_full_refunds(feed_all, cleaned):
    candidates = {
        row
        for row in cleaned
        if row.ts and row.card_id and row.merchant_id and row.amount
    }
    expected = {
        (
            purchase.id,
            refund.id,
            purchase.card_id,
            purchase.merchant_id,
            purchase.amount,
        )
        + (purchase.ts, refund.ts)
        for refund in candidates
        if refund.amount < 0
        for purchase in candidates
        if (purchase.card_id, purchase.merchant_id)
        == (refund.card_id, refund.merchant_id)
        and purchase.amount == -refund.amount
        and purchase.ts <= refund.ts <= purchase.ts + dt.timedelta(days=60)
    }
    assert_same_rows(feed_all("full_refunds", "live.refund_pairs").collect(), expected)


def test_new_purchase_is_shuffled_once_for_matching_and_once_for_write(
    spark, feed, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    purchases = [payment(card_id, card_id=card_id) for card_id in range(1000)]
    duplicates = [purchases[5], payment(2000, "2024-01-11", -10, card_id=5)] * 3
    with rows_moved(spark) as metrics:
        pairs_df = feed("full_refunds", purchases + duplicates)
    assert pairs_df.select("purchase_id", "refund_id").collect() == [(5, 2000)]
    assert metrics["wrote"] <= 2100 and metrics["shuffled"] <= 2100


def test_refund_pairs_are_written_exactly_once_after_failure_before_state_write(feed):
    with stopped_before_writing("live.payments_seen"):
        feed("full_refunds", [payment(1), payment(2, "2024-01-11", -10)])
    pairs_df = feed("full_refunds", [payment(3, "2024-01-12", -10)])
    assert sorted(pairs_df.select("purchase_id", "refund_id").collect()) == [
        (1, 2),
        (1, 3),
    ]


@pytest.mark.parametrize("name", jobs.STREAMING_JOBS)
def test_stream_starts_with_empty_source(feed, name):
    assert feed(name).isEmpty() == (name != "merchant_totals")


@pytest.mark.parametrize("name", jobs.STREAMING_JOBS)
def test_batch_replay_is_idempotent(spark, feed, tmp_path, name):
    rows = ROWS[jobs.STREAMING_JOBS[name].consumes]
    expected = feed(name, rows[::2], rows[1::2]).collect()
    # Deleting the checkpoint commit file simulates a failure after the writes and forces a replay.
    commit_files = list(tmp_path.glob("warehouse/*/*/progress/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_same_rows(feed(name).collect(), expected)
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_STATE_CONF
    )


def test_running_stream_picks_up_new_files(spark, workspace, tmp_path):
    input_dir = tmp_path / "live"
    input_dir.mkdir()
    raw_df = read_parquet_stream(spark, str(input_dir), "raw_transactions")
    table = workspace.warehouse.table("live.customers")
    query = maintain_customer_baselines(raw_df, table, every="100 milliseconds")
    try:
        for count in (1, 2):
            staging_path = tmp_path / "draft.parquet"
            pq.write_table(
                arrow_table("raw_transactions", [payment(count)]), staging_path
            )
            staging_path.rename(input_dir / f"{count}.parquet")
            # The first call may return after a poll that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert table.read().first().total_transactions == count
    finally:
        query.stop()
