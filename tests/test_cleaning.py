"""Tests for the cleaning rules. All dirty values, including card numbers, are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest

from cardmart.cleaning import cards, categories, money_fields, transactions, users
from cardmart.cleaning.labels import standardize_labels
from cardmart.sources.vocabulary import default_aliases
from tests.builders import apply_rule, card, make_df, payment, source_table, text_row

AS_OF = dt.date(2025, 6, 15)

RULE_CASES = {
    transactions.channel: {
        "Chip Card Transaction": "In-Store",
        "Online Transaction": "Online",
        "online transaction": "Unknown",
        " Chip Transaction": "Unknown",
        None: "Unknown",
    },
    transactions.city: {
        "Online": "N/A",
        " ONLINE": "ONLINE",
        "online\n": "online\n",
        " Reno\t ": "Reno\t",
        None: None,
    },
    transactions.zip_code: {
        "89501.0": "89501",
        "501.0": "501",
        ".5": "",
        "": "",
        None: "N/A",
    },
    users.credit_score: {
        "299": None,
        "300": 300,
        "299.5": None,
        "849.5": 850,
        "8.5e2": 850,
        "850.00000000001": None,
        "851": None,
        "-400": None,
        None: None,
    },
    users.card_count: {"-1": 0, "x": 0, None: 0, "2.9": 2, "1e10": 0},
    cards.card_digits: {
        "9900000000000001.0": "9900000000000001",
        "0042": "42",
        "0": "0",
        "": None,
    },
    cards.security_code: {"4": "004", "1234": "1234", "-5": "-05", None: None},
    cards.month_or_unknown: {
        "Jan-68": "01/2068",
        "dec-69": "12/1969",
        "1/5": "Unknown",
        None: "Unknown",
    },
    categories.category_code: {
        '"42"': 42,
        "mcc 042": 42,
        'M"CC42': 42,
        "NOTE": None,
        "42.0": None,
        "-12": None,
        "9" * 20: None,
        None: None,
    },
    categories.category_name: {
        " men's off-the-rack (new)": "Men's Off-The-Rack (New)",
        "BAKER'S": "Baker'S",
        "24h  crêpes": "24H  Crêpes",
        None: None,
    },
    money_fields.read_income: {
        "$45,000": (45000, "plain"),
        "1.5K": (1500, "scaled"),
        "-300": (-300, "plain"),
        None: (0, "missing"),
        "": (0, "unreadable"),
        "n/a": (0, "unreadable"),
    },
    money_fields.read_credit_limit: {
        None: (0, "missing"),
        "": (None, "placeholder"),
        "$9,999,999": (None, "placeholder"),
        "9999999.0": (9999999, "plain"),
        "Ten Thousand ": (10000, "words"),
        "-500": (500, "plain"),
        "-5k": (-5000, "scaled"),
        "junk": (None, "unreadable"),
    },
}

LABEL_CASES = {
    "employment_status": {" Studnt": "Student", "sTuDeNt": "sTuDeNt", None: None},
    "education_level": {"high \t school": "High School", "BA/BS": "Bachelor Degree"},
    "card_brand": {
        "Master Card": "Mastercard",
        "Amex": "American Express",
        "American Express": "AmericanExpress",
        " ": "",
        None: "Unknown",
    },
    "card_type": {"Debit (Prepaid)": "Debit (Prepaid)", "De bit": "Debit", "V": "V"},
    "issuer_bank_name": {"Chase Bk": "JPMorgan Chase"},
    "issuer_bank_state": {"North Carolina": "NC", "Ca": "Ca"},
    "issuer_bank_type": {"Online Only": "Online"},
    "issuer_risk_rating": {"Low Risk": "Low", "Medium Risk": "Medium Risk"},
}


@pytest.mark.parametrize("rule", RULE_CASES, ids=lambda rule: rule.__name__)
def test_column_rules(spark, rule):
    assert apply_rule(spark, rule, RULE_CASES[rule]) == RULE_CASES[rule]


@pytest.mark.parametrize("field", LABEL_CASES)
def test_standardizes_labels_with_default_aliases(spark, field):
    df = make_df(
        spark,
        f"text string, {field} string",
        [(text, text) for text in LABEL_CASES[field]],
    )
    assert (
        dict(standardize_labels(df, default_aliases(spark), field).collect())
        == LABEL_CASES[field]
    )


def test_payments_are_cleaned_dropped_or_rejected(spark):
    rows = [payment(1)] * 2 + [
        payment(None, "x"),
        payment(2, "", "5k"),
        payment(3, None, None),
    ]
    raw_df = source_table(spark, "raw_transactions", rows)
    cleaned_df = (
        transactions.clean_transactions(raw_df)
        .select("id", "date", "amount")
        .orderBy("id")
    )
    assert cleaned_df.collect() == [(1, dt.date(2024, 1, 10), 10)] * 2 + [
        (3, None, None)
    ]
    rejected_df = transactions.rejected_transactions(raw_df).select(
        "id", "amount", "reason"
    )
    assert rejected_df.collect() == [("2", "5k", "unreadable: date, amount")]


def test_clean_users_keeps_last_record_per_numeric_id(spark):
    rows = [
        text_row(id=7, birth_year=1900, birth_month=1, gender="F"),
        text_row(
            id="007", birth_year=1990, birth_month=6, current_age=1, latitude="1.005"
        ),
        text_row(id=8, birth_year=1990, birth_month=7),
        text_row(id=9, birth_year=1990),
        text_row(id="9.0"),
        text_row(id=None),
    ]
    raw_df = source_table(spark, "raw_users", rows)
    cleaned_df = users.clean_users(raw_df, default_aliases(spark), AS_OF)
    assert cleaned_df.orderBy("id").select(
        "id", "current_age", "gender", "latitude"
    ).collect() == [
        (7, 35, None, Decimal("1.01")),
        (8, 34, None, None),
        (9, None, None, None),
    ]
    assert users.rejected_users(raw_df).select("id", "reason").collect() == [
        ("9.0", "unreadable: id")
    ]


def test_clean_cards_keeps_last_valid_record_per_card_number(spark):
    rows = [
        card(1, card_number="990001"),
        card("2.0", card_number="990001.0", cvv="7.0"),
        card(3, client_id=None, card_number="990001"),
        card(2, card_number="990002", cvv=""),
        card(4, card_number=None),
        card(5, card_number=""),
        card(6, cvv="x"),
        card("pending", cvv="x"),
    ]
    raw_df = source_table(spark, "raw_cards", rows)
    cleaned_df = cards.clean_cards(raw_df, default_aliases(spark)).select(
        "id", "card_number", "cvv"
    )
    assert set(cleaned_df.collect()) == {
        (2, "990001", "007"),
        (2, "990002", None),
        (5, None, None),
    }
    rejected_df = cards.rejected_cards(raw_df).select("id", "reason")
    assert set(rejected_df.collect()) == {
        ("3", "unreadable: client_id"),
        ("6", "unreadable: cvv"),
    }
