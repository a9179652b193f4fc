import datetime as dt

from tests.builders import change_message, payment, text_row

FEBRUARY = "2024-02-01 00:00:00"
MARCH = "2024-03-01 00:00:00"
CUSTOMER_UPDATES = [
    (4, FEBRUARY, 1, 500, "F"),
    (1, MARCH, 1, 600, "F"),
    (2, MARCH, 1, 700, "F"),
    (3, MARCH, 2, 400, "M"),
]
CUSTOMER_TABLES = {
    "raw_users": [text_row(id=1, credit_score=500)],
    "user_updates": [
        {"seq": seq, "changed_at": dt.datetime.fromisoformat(changed_at)}
        | text_row(id=id, credit_score=score, gender=gender)
        for seq, changed_at, id, score, gender in CUSTOMER_UPDATES
    ],
}


def test_scd2_creates_version_only_when_tracked_column_changes(run):
    columns = "customer_id version valid_from valid_to is_current credit_score"
    assert run("customer_history", columns, **CUSTOMER_TABLES) == {
        (1, 1, None, MARCH, False, 500),
        (1, 2, MARCH, None, True, 700),
        (2, 1, MARCH, None, True, 400),
    }


def test_point_in_time_join_treats_valid_from_as_inclusive(run):
    before_change = "2024-02-29 23:59:59"
    rows = [
        payment(1, before_change),
        payment(2, MARCH),
        payment(3, None),
        payment(4, before_change, client_id=2),
    ]
    assert run(
        "transactions_with_profile",
        "transaction_id credit_score",
        raw_transactions=rows,
        **CUSTOMER_TABLES,
    ) == {
        (1, 500),
        (2, 700),
        (3, None),
        (4, None),
    }


def test_message_is_late_when_delay_exceeds_one_day(run):
    dates = ["2025-06-03", "2025-06-01", "2025-05-31", "2025-05-01", None]
    messages = [change_message(seq, 1, date=day) for seq, day in enumerate(dates)]
    assert run("late_arrival_report", transaction_updates=messages * 2) == {
        ("2025-06-02", 4, 2, 2, 20, 1.5, 32)
    }
