"""Check that every batch job runs on empty tables and on boundary values of each data type."""

import datetime as dt
import itertools
import re

import pytest

from cardmart.cli import discover_batch_jobs
from cardmart.plans.build import Build
from tests.builders import (
    card,
    delivery_lines,
    change_message,
    payment,
    text_row,
    write_sources,
)
from tests.plans import plans_written

# Jobs in these packages produce the warehouse tables, so the fixture's full build covers them.
BUILD_PACKAGES = ("plans", "cleaning", "star", "marts")
JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if job.__module__.split(".")[1] not in BUILD_PACKAGES
    or name == "export_facts_by_month"
}

IDS = (-(2**63), 0, 2**63 - 1)
AMOUNTS = ("9999999999999999.99", "-9999999999999999.99", "0.01")
DATES = ("1969-12-31 23:59:59", "1970-01-01", "2024-06-01")
EXTREME_PAYMENTS = [
    payment(
        transaction_id, date, amount, client_id=id, card_id=id, merchant_id=id, mcc=id
    )
    for transaction_id, (id, amount, date) in enumerate(
        40 * [*itertools.product(IDS, AMOUNTS, DATES)]
    )
]
EXTREME_TABLES = {
    "raw_transactions": [*EXTREME_PAYMENTS, text_row(), text_row(id=IDS[0])],
    "raw_users": [
        text_row(id=id, birth_year=year, birth_month=1, yearly_income=amount)
        for id, year, amount in zip(IDS, (-(2**31), 2**31 - 1, 0), AMOUNTS)
    ],
    "raw_cards": [
        card(
            id,
            id,
            card_number=id,
            card_type="Credit",
            credit_limit=limit,
            card_on_dark_web="yes",
        )
        for id, limit in zip(IDS, AMOUNTS)
    ],
    "raw_mcc": [text_row(code=id) for id in IDS],
    "transaction_updates": [
        change_message(id, id, amount=amount) for id, amount in zip(IDS, AMOUNTS)
    ],
    "transaction_lines": delivery_lines("f.csv", [payment(IDS[2], amount=AMOUNTS[0])]),
    "user_updates": [{"seq": IDS[0], "changed_at": dt.datetime.min} | text_row(id=0)],
}


@pytest.fixture(scope="module", params=[{}, EXTREME_TABLES], ids=["empty", "extreme"])
def folders(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("degenerate")
    dirs = write_sources(base_dir / "sources", **request.param), str(
        base_dir / "warehouse"
    )
    Build.begin(spark, *dirs).run()
    return dirs


@pytest.mark.parametrize("name", JOBS)
def test_job_completes_without_cross_joins_or_python_udfs(spark, name, folders):
    with plans_written(spark) as plans:
        JOBS[name](spark, *folders).write.format("noop").mode("overwrite").save()
    assert plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", "".join(plans)
    )
