from tests.builders import card, payment, text_row

CUSTOMER_ADDRESSES = [
    (1, "1 Oak", 1),
    (2, "1 OAK", 1.004),
    (3, "1 Oak", 1.005),
    (4, "", 1),
    (5, "", 1),
    (6, None, 1),
]
# Customers 1 and 2 share an address. Customer 3 used customer 2's card, and customer 4 used
# customer 3's. Customer 9 is not in raw_users.
LINKED_CUSTOMER_TABLES = {
    "raw_users": [
        text_row(id=id, address=address, latitude=lat, longitude=2)
        for id, address, lat in CUSTOMER_ADDRESSES
    ],
    "raw_cards": [
        card(id, id, card_on_dark_web="yes" if id in (1, 3) else "no")
        for id in range(1, 7)
    ],
    "raw_transactions": [
        payment(1, client_id=client_id, card_id=card_id)
        for client_id, card_id in [(3, 2), (4, 3), (9, 5), (9, 6)]
    ],
}


def test_groups_customers_by_shared_addresses_and_cards(run):
    assert run("linked_customer_groups", **LINKED_CUSTOMER_TABLES) == {
        (1, 1, 4, 1),
        (2, 1, 4, 2),
        (3, 1, 4, 2),
        (4, 1, 4, 1),
        (5, 5, 1, 0),
        (6, 6, 1, 0),
    }


def test_dark_web_distance_breaks_ties_by_lowest_id(run):
    assert run("dark_web_distance", **LINKED_CUSTOMER_TABLES) == {
        (1, 0, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 3),
    }


def test_common_point_of_purchase_requires_three_leaked_cards(run):
    cards = [
        card(id, card_on_dark_web="yes" if id <= 3 else "no") for id in range(1, 8)
    ]
    cards_by_merchant = {7: [1, 1, 2, 3, 4, 99], 8: [1, 2, 5, 6]}
    rows = [
        payment(1, merchant_id=merchant_id, card_id=id)
        for merchant_id, ids in cards_by_merchant.items()
        for id in ids
    ]
    assert run("common_points_of_purchase", raw_transactions=rows, raw_cards=cards) == {
        (7, 4, 3, 0.75, 1.5, 2)
    }


def test_risk_propagation_runs_twenty_iterations(run):
    rows = [payment(1), payment(2, card_id=11, merchant_id=8)]
    # Iterating the merchant score m -> 0.85 (1 - m) from 0 gives 0.85 (1 - 0.85^20) / 1.85.
    assert run(
        "merchant_risk_propagation",
        raw_transactions=rows,
        raw_cards=[card(10, card_on_dark_web="yes")],
    ) == {
        ("card", 10, 1, 0.558349),
        ("merchant", 7, 1, 0.441651),
        ("card", 11, 1, 0),
        ("merchant", 8, 1, 0),
    }
