import datetime as dt

from cardmart.incremental.jobs import append_fact_delivery
from cardmart.quality.jobs import validate_transaction_files
from cardmart.sources.warehouse import Warehouse
from tests.builders import (
    card,
    delivery_lines,
    payment,
    replace_tables,
    text_row,
    write_sources,
)

LABEL_TABLES = {
    "raw_users": [
        text_row(employment_status=s)
        for s in (" Studnt", "Student", "studint", "Pilot", None)
    ],
    "label_aliases": [
        {"field": "employment_status", "spelling": "Studnt", "label": "Student"}
    ],
}
DELIVERY = delivery_lines(
    "a.csv", [payment(1), payment(1), payment(None), payment(2, "x"), "1,2"]
)


def test_type_check_counts_invalid_values_per_column(run):
    rows = [
        payment("7.0", "2023-02-29"),
        payment(2, ""),
        payment(None, "x"),
        payment(3, None, None),
    ]
    report = run(
        "strict_type_check",
        raw_transactions=rows,
        raw_cards=[card(1, None), card("x", "x")],
    )
    assert len(report) == 19
    assert {row for row in report if row[3]} == {
        ("raw_transactions", "id", 3, 1, "7.0", False),
        ("raw_transactions", "date", 3, 2, "", False),
        ("raw_cards", "client_id", 1, 1, None, False),
    }


def test_spellings_match_exactly_after_trimming(run):
    assert run(
        "label_spellings", "raw_value label status row_count", **LABEL_TABLES
    ) == {
        (" Studnt", "Student", "alias", 1),
        ("Student", "Student", "standard", 1),
        ("studint", "studint", "unlisted", 1),
        ("Pilot", "Pilot", "unlisted", 1),
        (None, None, "missing", 1),
        (None, None, "missing", 5),
    }


def test_suggests_labels_only_within_edit_distance_threshold(run):
    assert run("spelling_suggestions", **LABEL_TABLES) == {
        ("employment_status", "studint", 1, "Student", 1)
    }


def test_reports_parse_rule_for_each_credit_limit(run):
    expected = {
        (None, 0, "missing"),
        ("$9,999,999", None, "placeholder"),
        ("Ten Thousand", 10_000, "words"),
        ("-1.5K", -1500, "scaled"),
        ("-2.005", 2.01, "plain"),
        ("plenty", None, "unreadable"),
    }
    cards = [card(1, credit_limit=raw_value) for raw_value, *_ in expected]
    assert (
        run("money_parse_report", "raw_value parsed_value outcome", raw_cards=cards)
        == expected
    )


def test_superseded_records_reference_the_retained_record(run):
    tables = {
        "raw_users": [text_row(id=1), text_row(id="01"), text_row(id=1)],
        "raw_cards": [
            card(id, card_number=number)
            for id, number in [(1, "99.0"), (2, 99), (2, 99)]
        ],
        "raw_mcc": [text_row(code=5), text_row(code="MCC5")],
    }
    assert run("superseded_records", **tables) == {
        ("users", 1, 3, True, False),
        ("users", 2, 3, False, False),
        ("cards", 1, 3, False, True),
        ("cards", 2, 3, True, False),
        ("mcc", 2, 1, False, False),
    }


def test_orphan_rows_are_aggregated_by_unmatched_foreign_key(run):
    rows = [
        payment(1, client_id=9),
        payment(2, "2024-03-01", -4, client_id=9),
        payment(3, None, None, mcc=None),
    ]
    dim_tables = {
        "raw_users": [text_row(id=1)],
        "raw_cards": [card(10, 8)],
        "raw_mcc": [text_row(code=100)],
    }
    assert run("orphan_keys", raw_transactions=rows, **dim_tables) == {
        ("transaction_customer", 9, 2, 6, "2024-01-10", "2024-03-01"),
        ("transaction_mcc", None, 1, None, None, None),
        ("card_customer", 8, 1, None, None, None),
    }


def test_reconciliation_accounts_for_facts_excluded_by_each_mart(run):
    rows = [
        payment(1, amount=1),
        payment(2, None, 2),
        payment(3, amount=4, mcc=5),
        payment(4, amount=8, client_id=5),
        payment(5, amount=16, merchant_id=None),
        payment(6, amount=32, merchant_id=8, merchant_state=None),
    ]
    dim_tables = {"raw_users": [text_row(id=1)], "raw_mcc": [text_row(code=100)]}
    excluded_net = {
        "finance_monthly": 2,
        "finance_by_category": 4,
        "industry_growth": 6,
        "customer_ltv": 10,
        "merchant_performance": 16,
        "finance_by_state": 48,
        "revenue_by_geography": 48,
    }
    report = run(
        "mart_reconciliation",
        "mart mart_net excluded_net balanced",
        raw_transactions=rows,
        **dim_tables,
    )
    assert report == {
        (mart, 63 - amount, amount, True) for mart, amount in excluded_net.items()
    }


def test_reports_tied_merchant_locations(run):
    city_amounts = [("Reno", 1), ("Reno ", 1), ("Waco", 2), ("Waco", 3), (None, 4)]
    rows = [
        payment(1, amount=amount, merchant_city=city) for city, amount in city_amounts
    ]
    assert run(
        "merchant_location_conflicts",
        raw_transactions=[*rows, payment(2, merchant_id=8)],
    ) == {
        (7, "Reno", "NV", 3, 5, 3, 9, True),
    }


def test_card_validity_includes_opening_and_expiry_months(run):
    days = ["2023-12-31 23:59", "2024-01-01", "2024-02-29 23:59", "2024-03-01"]
    rows = [
        *(payment(id, day) for id, day in enumerate(days)),
        payment(8, None, client_id=2),
        payment(9, client_id=None),
    ]
    cards = [card(10, acct_open_date="Jan-24", expires="Feb-24")]
    columns = "transaction_id wrong_owner after_expiry before_opening"
    assert run(
        "card_usage_violations", columns, raw_transactions=rows, raw_cards=cards
    ) == {
        (0, False, False, True),
        (3, False, True, False),
        (8, True, False, False),
    }


def test_row_count_audit_reports_dropped_rows_and_join_fan_out(run):
    cards = [card(10), card(10), card(10, card_number=77), card("x")]
    audit = run(
        "row_count_audit",
        raw_transactions=[payment(1), payment(1), payment("x")],
        raw_cards=cards,
    )
    assert len(audit) == 16
    assert {row for row in audit if row[3]} == {
        ("transactions", "usable", 2, -1),
        ("transactions", "curated", 4, 2),
        ("cards", "usable", 3, -1),
        ("cards", "cleaned", 2, -1),
    }


def test_cleaning_impact_counts_values_by_change_type(run):
    cards = [
        card(id, credit_limit=limit)
        for id, limit in enumerate(["5.00", "$5", "$6", "n/a", None])
    ]
    assert ("cards", "credit_limit", 1, 2, 1, 1) in run(
        "cleaning_impact", raw_cards=cards
    )


def test_volume_check_requires_four_weeks_of_history_and_uses_four_deviation_threshold(
    run,
):
    monday_counts = {
        dt.date(2024, 1, 1) + dt.timedelta(weeks=week): n
        for week, n in enumerate([24] * 4 + [44, 45, 3])
    }
    rows = [
        payment(1, day) for day, count in monday_counts.items() for _ in range(count)
    ]
    assert run("daily_volume_check", raw_transactions=rows) >= {
        ("2024-01-22", 24, None, "ok"),
        ("2024-01-29", 44, 24, "ok"),
        ("2024-01-30", 0, 0, "empty"),
        ("2024-02-05", 45, 24, "high"),
        ("2024-02-12", 3, 24, "low"),
    }


def test_file_validation_assigns_one_outcome_per_record(run):
    assert run(
        "validate_transaction_files",
        transaction_lines=DELIVERY + delivery_lines("b.csv", []),
    ) == {
        ("a.csv", 5, 1, 1, 1, 2, 20, False),
        ("b.csv", 0, 0, 0, 0, 0, 0, True),
    }


def test_file_validation_preserves_quarantined_rows_from_other_files_and_jobs(
    spark, tmp_path
):
    source_dir = write_sources(tmp_path, transaction_lines=DELIVERY)
    warehouse_dir = str(tmp_path / "warehouse")
    append_fact_delivery(spark, source_dir, warehouse_dir)
    validate_transaction_files(spark, source_dir, warehouse_dir)
    for records in (["x", "y"], ["x"]):
        replace_tables(source_dir, transaction_lines=delivery_lines("b.csv", records))
        validate_transaction_files(spark, source_dir, warehouse_dir)

    read_table = Warehouse(spark, warehouse_dir).read
    assert dict(
        read_table("quarantine.validated_files").groupBy("file_name").count().collect()
    ) == {"a.csv": 3, "b.csv": 1}
    assert read_table("quarantine.deliveries").count() == 3
