import datetime as dt

from tests.builders import payment


def after(days: int = 0, seconds: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 10, 12) + dt.timedelta(days, seconds)


def test_dedup_keeps_earliest_row_and_breaks_ties_by_lowest_values(run):
    rows = [
        payment(1, None, 1),
        payment("01", after(1), 2),
        payment(1, after(), 4),
        payment(1, after(), 3),
        payment(2),
        payment(2),
        payment(3, client_id=None, card_id=5),
        payment(3, client_id=5, card_id=None),
    ]
    assert run(
        "dedup_transactions",
        "transaction_id client_id amount copies conflicting",
        raw_transactions=rows,
    ) == {
        (1, 1, 3, 4, True),
        (2, 1, 10, 2, False),
        (3, 5, 10, 2, True),
    }


def test_refund_matches_latest_covering_purchase_within_60_days(run):
    rows = [
        payment(1, after(), 10),
        payment(2, after(), 20),
        payment(3, after(1), 5),
        payment(4, after(60), -20),
        payment(5, after(60, 1), -10),
        payment(6, after(), -10),
        payment(7, after(2), -5),
        payment(8, after(2), -5, card_id=None),
        payment(9, after(0, -1), -1),
    ]
    assert run(
        "refund_matching",
        "refund_id purchase_id days_between match_kind",
        raw_transactions=rows,
    ) == {
        (4, 2, 60, "full"),
        (5, None, None, "none"),
        (6, 2, 0, "partial"),
        (7, 3, 1, "full"),
        (8, None, None, "none"),
        (9, None, None, "none"),
    }


def test_detects_double_charges_within_300_seconds(run):
    rows = [
        payment(1, after()),
        payment(1, after()),
        payment(2, after()),
        payment(3, after(0, 300)),
        payment(4, after(0, 400), errors="Late"),
        payment(5, after(0, 601)),
        payment(6, after(), 11),
    ]
    assert run(
        "double_charges",
        "transaction_id previous_id gap_seconds",
        raw_transactions=rows,
    ) == {
        (2, 1, 0),
        (3, 2, 300),
    }


def test_retry_on_any_card_recovers_failures_within_15_minutes(run):
    failures = [
        payment(id, after(0, -gap), errors="Late")
        for id, gap in enumerate([901, 900, 0, -1])
    ]
    rows = [
        *failures,
        payment(8, after(), 7, errors=""),
        payment(9, after(), card_id=11),
    ]
    assert run("failed_payment_recovery", raw_transactions=rows) == {(7, 5, 2, 40, 27)}


def test_recurring_payments_require_intervals_of_26_to_35_days(run):
    days_by_amount = {
        1: [0, 26, 26, 61],
        2: [0, 25, 55],
        3: [0, 30, 66],
        4: [0, 30, 60],
        5: [96],
    }
    rows = [
        payment(1000 * amount + index, after(day), amount)
        for amount, days in days_by_amount.items()
        for index, day in enumerate(days)
    ]
    assert run(
        "recurring_payments",
        "amount last_date charge_count is_active",
        raw_transactions=rows,
    ) == {
        (1, "2024-03-11", 3, True),
        (4, "2024-03-10", 3, False),
    }


def test_detects_state_changes_between_in_store_payments_within_one_hour(run):
    visits = [(0, "NV"), (10, " nv"), (20, None), (3610, "tx"), (7211, "NV")]
    rows = [
        payment(id, after(0, offset), merchant_state=state)
        for id, (offset, state) in enumerate(visits)
    ]
    rows.append(
        payment(9, after(0, 30), merchant_state="CA", use_chip="Online Transaction")
    )
    columns = "transaction_id state previous_id previous_state gap_seconds"
    assert run("rapid_state_changes", columns, raw_transactions=rows) == {
        (3, "TX", 1, "NV", 3600)
    }


def test_trailing_baseline_requires_ten_purchases_in_prior_365_days(run):
    cases = {
        1: (10, 365, 10.01),
        2: (10, 366, 99),
        3: (9, 1, 99),
        4: (10, 0, 99),
        5: (10, 1, 10),
    }
    rows = []
    for client_id, (count, day, amount) in cases.items():
        rows += [
            payment(100 * client_id + n, after(), 10, client_id=client_id)
            for n in range(count)
        ]
        rows.append(payment(client_id, after(day, 60), amount, client_id=client_id))
    assert run("trailing_spend_outliers", raw_transactions=rows) == {
        (1, 1, "2025-01-09", 10.01, 10, 10, 0)
    }


def test_clipping_iterates_until_no_outliers_remain(run):
    rows = [
        payment(id, amount=amount)
        for id, amount in enumerate([10] * 20 + [100, 10_000, -5])
    ]
    assert run(
        "clipped_spend_baselines", raw_transactions=[*rows, payment(99, client_id=2)]
    ) == {
        (1, 22, 2, 2, 10, 0, 10),
        (2, 1, 0, 0, 10, None, 10),
    }
