from tests.builders import card, payment, text_row

MCC_ROWS = [text_row(code=100)]
ONLINE = "Online Transaction"


def users(*ids) -> list[dict]:
    return [text_row(id=id) for id in ids]


def test_rollup_sums_measures_but_counts_distinct_customers(run):
    rows = [
        payment(1, "2024-03-31"),
        payment(2, "2024-04-01", -4, use_chip=ONLINE),
        payment(3, None),
    ]
    report = run("finance_rollup", raw_transactions=rows, raw_users=users(1))
    assert len(report) == 14
    assert report >= {
        ("month", 2024, 1, 3, "In-Store", 1, 0, 10, 10, 1),
        ("quarter", 2024, 2, None, "All", 1, 1, 0, -4, 1),
        ("total", None, None, None, "All", 2, 1, 10, 6, 1),
    }


def test_revenue_trend_uses_7_and_28_day_windows_and_364_day_lag(run):
    rows = [payment(1, "2023-01-01", 1), payment(2, "2024-01-01", 2)]
    columns = "full_date net_7_days net_28_days net_year_to_date net_year_ago"
    trend = run("daily_revenue_trend", columns, raw_transactions=rows, raw_mcc=MCC_ROWS)
    assert len(trend) == 366
    assert trend >= {
        ("2023-01-07", 1, 1, 1, None),
        ("2023-01-08", 0, 1, 1, None),
        ("2023-01-28", 0, 1, 1, None),
        ("2023-01-29", 0, 0, 1, None),
        ("2023-12-31", 0, 0, 1, 1),
        ("2024-01-01", 2, 2, 2, 0),
    }


def test_top_ten_merchants_break_ties_by_lowest_id(run):
    rows = [payment(id, "2023-05-01", merchant_id=id) for id in range(1, 12)]
    rows.append(payment(12, "2024-05-01", merchant_id=11))
    columns = "year position merchant_id share_pct prior_position"
    assert run("top_merchants_by_state", columns, raw_transactions=rows) == {
        *((2023, id, id, 9.09, None) for id in range(1, 11)),
        (2024, 1, 11, 100, 11),
    }


def test_concentration_threshold_of_80_percent_is_inclusive(run):
    rows = [
        payment(id, amount=amount, merchant_id=id)
        for id, amount in enumerate([-9, 40, 40, 20])
    ]
    assert run("category_concentration", raw_transactions=rows, raw_mcc=MCC_ROWS) == {
        (100, 2024, 100, 3, 1, 0.4, 0.36, 2),
    }


def test_error_types_are_deduplicated_within_a_row(run):
    rows = [
        payment(1, errors="Late, Bad,Late"),
        payment(2, errors=" Late,"),
        payment(3),
    ]
    assert run("error_type_breakdown", raw_transactions=rows) == {
        ("Late", "In-Store", 2, 1, 1, 20, 66.67),
        ("Bad", "In-Store", 1, 0, 1, 10, 33.33),
    }


def test_issuer_exposure_counts_each_credit_limit_once(run):
    cards = [
        card(10, issuer_bank_name="A", credit_limit=100, card_on_dark_web="yes"),
        card(11, issuer_bank_name="A", credit_limit=50),
        card(12),
    ]
    rows = [payment(1), payment(1), payment(2, amount=-3, card_id=11)]
    assert run("issuer_exposure", raw_transactions=rows, raw_cards=cards) == {
        ("A", None, 2, 1, 150, 3, 17, 1, 100, 20),
        (None, None, 1, 1, 0, 0, 0, 0, 0, 0),
    }


def test_over_limit_check_uses_end_of_day_balance(run):
    spending = [(1, 100), (2, 50), (2, -50), (3, 0.01), (4, -60)]
    rows = [payment(1, f"2024-01-0{day}", amount) for day, amount in spending] + [
        payment(2, "2024-02-01", 99)
    ]
    cards = [card(10, card_type="Credit", credit_limit=100)]
    assert run("card_utilization", raw_transactions=rows, raw_cards=cards) == {
        (1, "2024-01-01", 100, 40.01, 40.01, "2024-01-03"),
        (1, "2024-02-01", 100, 99, 99, None),
    }


def test_active_cards_are_unexpired_and_used_within_a_year(run):
    cases = [
        ("2024-06-16", "Jun-25"),
        ("2025-06-15", None),
        ("2024-06-15", None),
        ("2025-06-16", None),
        ("2025-01-01", "May-25"),
    ]
    tables = {
        "raw_transactions": [
            payment(id, day, card_id=id) for id, (day, _) in enumerate(cases)
        ],
        "raw_cards": [card(id, expires=expiry) for id, (_, expiry) in enumerate(cases)],
    }
    assert run("active_cards_distribution", raw_users=users(1, 2), **tables) == {
        (0, 1, 50, 50, True),
        (2, 1, 50, 100, False),
    }


def test_cube_distinguishes_subtotals_from_null_values(run):
    birth_months = [(1995, 6), (1995, 7), (1996, 1), (None, None)]
    customers = [
        text_row(id=id, birth_year=y, birth_month=m)
        for id, (y, m) in enumerate(birth_months)
    ]
    rows = [
        payment(id, amount=amount, client_id=id)
        for id, amount in enumerate([1, 2, 5, 100])
    ]
    columns = "rolled_up age_band customer_count avg_spend median_spend"
    bands = [(30, 1, 1, 1), (20, 2, 3.5, 3.5), (None, 1, 100, 100)]
    assert run(
        "demographic_spend_cube", columns, raw_transactions=rows, raw_users=customers
    ) == {
        *((level, *band) for level in range(4) for band in bands),
        *((level, None, 4, 27, 3.5) for level in range(4, 8)),
    }


def test_rfm_assigns_equal_scores_to_ties(run):
    purchases = [
        (1, "2025-06-15", 1),
        (1, "2025-01-01", 1),
        (2, "2025-06-05", 9),
        (3, "2025-06-05", 5),
    ]
    rows = [
        payment(1, day, amount, client_id=client_id)
        for client_id, day, amount in purchases
    ]
    assert run("customer_rfm", raw_transactions=rows, raw_users=users(1, 2, 3)) == {
        (1, 0, 2, 2, 4, 4, 1),
        (2, 10, 1, 9, 1, 1, 4),
        (3, 10, 1, 5, 1, 1, 2),
    }


def test_cohort_retention_includes_inactive_months(run):
    rows = [
        payment(1, "2023-12-31"),
        payment(2, "2023-12-01", client_id=2),
        payment(3, "2024-01-05", -5),
        payment(4, "2024-02-01", 7),
    ]
    assert run("cohort_retention", raw_transactions=rows) == {
        ("2023-12-01", 0, 2, 2, 20, 100),
        ("2023-12-01", 1, 2, 0, 0, 0),
        ("2023-12-01", 2, 2, 1, 7, 50),
    }


def test_revenue_bridge_reconciles_year_over_year_change(run):
    purchases = [
        (2023, 1, 10),
        (2023, 2, 20),
        (2024, 2, 25),
        (2024, 3, 40),
        (2024, None, 1),
    ]
    rows = [
        payment(1, f"{year}-05-01", amount, client_id=client_id)
        for year, client_id, amount in purchases
    ]
    assert run("revenue_bridge", raw_transactions=rows, raw_mcc=MCC_ROWS) == {
        (100, 2024, 30, 40, -10, 5, 1, 66)
    }


def test_forecast_requires_24_months_and_extrapolates_trend_and_seasonality(run):
    rows = [
        payment(n, f"{2022 + n // 12}-{n % 12 + 1:02d}-01", 2 * n + 50 * (n % 12 == 1))
        for n in range(24)
    ]
    assert run(
        "category_revenue_forecast", raw_transactions=rows, raw_mcc=MCC_ROWS
    ) == {
        (100, f"2024-0{month}-01", revenue, 2)
        for month, revenue in enumerate([48, 100, 52, 54, 56, 58], 1)
    }
    assert (
        run("category_revenue_forecast", raw_transactions=rows[1:], raw_mcc=MCC_ROWS)
        == set()
    )
