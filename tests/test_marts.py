"""Test the marts against hand-calculated results for a warehouse of six payments."""

import datetime as dt
from decimal import Decimal

import pytest

from cardmart.marts import jobs
from cardmart.marts.catalog import read_mart
from cardmart.marts.customers import DEMOGRAPHIC_COLUMNS
from cardmart.plans.build import Build
from tests.builders import card, payment, text_row, write_csv_sources, write_sources
from tests.comparison import assert_same_rows

ONLINE = {
    "use_chip": "Online Transaction",
    "merchant_id": 8,
    "merchant_city": "ONLINE",
    "merchant_state": None,
    "mcc": 200,
}
WACO = {"merchant_city": "Waco", "merchant_state": "TX"}
SOURCES = {
    "raw_users": [text_row(id=id) for id in (1, 2, 3)],
    "raw_mcc": [
        text_row(code=100, description="alpha"),
        text_row(code=200, description="BETA"),
    ],
    "raw_cards": [
        card(
            10,
            1,
            card_type="CC",
            has_chip="YES",
            credit_limit="1k",
            card_on_dark_web="No",
        ),
        card(
            11,
            1,
            card_type="Debit",
            has_chip="NO",
            credit_limit="n/a",
            card_on_dark_web="Yes",
        ),
        card(
            20,
            2,
            card_type="Prepaid",
            has_chip="YES",
            credit_limit="$50",
            card_on_dark_web="No",
        ),
    ],
    "raw_transactions": [
        payment(1, "2020-01-10", "$100"),
        payment(2, "2020-01-20", "$-20"),
        payment(3, "2021-03-05", "$120", card_id=11, errors="Timeout", **WACO),
        payment(4, "2020-01-25", "$50", errors="Declined", **ONLINE),
        payment(
            5, "2022-06-01", "$-10", client_id=2, card_id=20, errors="Timeout", **ONLINE
        ),
        payment(
            6,
            "2022-06-02",
            50,
            client_id=9,
            card_id=99,
            merchant_id=9,
            mcc=9,
            use_chip="",
            **WACO
        ),
    ],
}
ONE_THIRD_PCT = Decimal("33.33")
EXPECTED = {
    "finance_monthly": [
        (2020, 1, "January", 3, 150, 20, 130, 1, ONE_THIRD_PCT),
        (2021, 3, "March", 1, 120, 0, 120, 0, 0),
        (2022, 6, "June", 2, 50, 10, 40, 1, 50),
    ],
    "finance_by_state": [("NV", 3, 220, 200, 1, 80), ("TX", 1, 50, 50, 0, 20)],
    "finance_by_category": [
        (100, "Alpha", 3, 220, 200, 110),
        (200, "Beta", 2, 50, 40, 50),
    ],
    "customer_ltv": [
        (1, 4, 270, 20, 90, dt.date(2020, 1, 10), dt.date(2021, 3, 5)),
        (2, 1, 0, 10, None, dt.date(2022, 6, 1), dt.date(2022, 6, 1)),
    ],
    "customer_channel": [(2, 1, 0, -10, 0, 100, 0), (1, 1, 3, 50, 200, 25, 75)],
    "customer_cards": [
        (1, 2, 1, 1, 1000, 1000, 1, 1, 0),
        (2, 1, 1, 0, 50, 50, 0, 0, 1),
        (3, 0, 0, 0, None, None, 0, 0, 0),
    ],
    "suspicious_transactions": [
        (
            3,
            1,
            2,
            dt.date(2021, 3, 5),
            120,
            90.0,
            "In-Store",
            "Timeout",
            True,
            "Dark Web Card",
        ),
        (
            4,
            1,
            1,
            dt.date(2020, 1, 25),
            50,
            90.0,
            "Online",
            "Declined",
            False,
            "Transaction Error",
        ),
    ],
    "merchant_performance": [
        (7, "Reno", "NV", "Alpha", 3, 220, 200, 1, 110),
        (8, "N/A", "N/A", "Beta", 2, 50, 40, 1, 50),
        (9, "Waco", "TX", None, 1, 50, 50, 0, 50),
    ],
    "industry_growth": [
        (100, "Alpha", 2021, 1, 120, 80, 50),
        (100, "Alpha", 2020, 2, 80, None, None),
        (200, "Beta", 2020, 1, 50, None, None),
        (200, "Beta", 2022, 1, -10, None, None),
    ],
    "merchant_errors": [
        (8, "N/A", "N/A", 2, 2, 100, "Declined, Timeout"),
        (7, "Reno", "NV", 3, 1, ONE_THIRD_PCT, "Timeout"),
    ],
    "revenue_by_geography": [
        ("NV", "Reno", 3, 220, 200, 110, 1),
        ("TX", "Waco", 1, 50, 50, 50, 0),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")
    build = Build.begin(
        spark, write_csv_sources(base_dir, **SOURCES), base_dir / "warehouse"
    )
    build.run()
    return build.warehouse


@pytest.mark.parametrize("mart", EXPECTED)
def test_mart_matches_expected_rows(warehouse, mart):
    assert_same_rows(
        read_mart(warehouse, mart).drop(*DEMOGRAPHIC_COLUMNS).collect(), EXPECTED[mart]
    )


def test_dim_date_contains_every_day_with_iso_week(warehouse):
    dim_date_df = warehouse.read("curated.dim_date")
    assert dim_date_df.count() == 875
    assert dim_date_df.filter("full_date = '2021-01-03'").first() == (
        360,
        dt.date(2021, 1, 3),
        2021,
        1,
        1,
        "January",
        53,
        3,
        7,
        "Sunday",
        True,
    )


def test_outlier_requires_eleven_purchases_and_nonzero_variance(spark, tmp_path):
    amounts = {1: [10] * 10 + [1000], 2: [10] * 9 + [1000], 3: ["0.07"] * 30}
    rows = [
        payment(1, amount=a, client_id=client)
        for client in amounts
        for a in amounts[client]
    ]
    input_dir = write_sources(tmp_path, **SOURCES | {"raw_transactions": rows})
    flagged_df = jobs.suspicious_transactions(spark, input_dir)
    assert flagged_df.select("customer_id", "amount", "flag_reason").collect() == [
        (1, 1000, "High Value Outlier")
    ]
