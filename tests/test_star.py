import dataclasses
import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.incremental.jobs import append_fact_delivery, merge_transaction_updates
from cardmart.plans.workspace import Workspace
from cardmart.quality.constraints import check_star_constraints
from cardmart.sources import scratch
from cardmart.sources.files import Location
from cardmart.sources.warehouse import Warehouse
from cardmart.star import exports, jobs
from cardmart.star.fact import Dimensions
from tests.builders import (
    card,
    delivery_lines,
    change_message,
    payment,
    replace_tables,
    write_csv_sources,
    write_sources,
)
from tests.plans import get_plan_text, rows_moved

# The secret and the card numbers are synthetic test data.
SECRET = b"made-up secret"


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_masked_cards_show_last_four_digits_and_hmac_token(spark, tmp_path, secret):
    masks = {
        "9900000000001234": "************1234",
        "12345": "*2345",
        "1234": "****",
        None: None,
    }
    cards = [card(id, card_number=number) for id, number in enumerate(masks)]
    input_dir = write_sources(tmp_path, raw_cards=cards)
    export_df = jobs.masked_card_export(spark, input_dir, secret=secret.decode())
    assert not {"card_number", "cvv"} & set(export_df.columns)
    assert export_df.orderBy("card_id").select(
        "masked_number", "card_token"
    ).collect() == [
        (mask, number and hmac.new(secret, number.encode(), "sha256").hexdigest())
        for number, mask in masks.items()
    ]


@pytest.mark.parametrize("write", [write_sources, write_csv_sources])
def test_masked_export_writes_no_sensitive_data_to_disk(
    spark, tmp_path, monkeypatch, write
):
    card_number = "9900000000001234"
    cvv = "987654321"
    output_dir = tmp_path / "written"
    input_dir = write(
        tmp_path / "sources",
        raw_cards=[card(1, card_number=card_number, cvv=cvv), card(1)],
    )
    monkeypatch.setattr(
        scratch, "_application_area", lambda spark: Location(spark, output_dir)
    )
    export_df = jobs.masked_card_export(
        spark, input_dir, str(output_dir), secret=SECRET.decode()
    )
    assert sorted(export_df.select("card_key", "masked_number").collect()) == [
        (1, "*" * 12 + "1234"),
        (2, "*9001"),
    ]

    files = [path for path in output_dir.rglob("*") if path.is_file()]
    contents = str(
        [
            pq.read_table(f).to_pylist() if f.suffix == ".parquet" else f.read_bytes()
            for f in files
        ]
    )
    assert "*1234" in contents
    assert not any(value in contents for value in (card_number, cvv, SECRET.decode()))


def test_masked_export_requires_secret(spark, source_dir, monkeypatch):
    monkeypatch.delenv(jobs.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=jobs.SECRET_ENV_VAR):
        jobs.masked_card_export(spark, source_dir)


def test_hmac_key_is_not_exposed_in_query_plan(spark, warehouse_dir):
    masked_df = exports.mask_cards(
        Warehouse(spark, warehouse_dir).read(tables.DIM_CARD), SECRET
    )
    plan = get_plan_text(masked_df, "extended").lower()
    assert all(
        bytes(b ^ pad for b in SECRET).hex() not in plan for pad in (0, 0x36, 0x5C)
    )


def test_monthly_export_rewrites_only_changed_partitions(spark, tmp_path):
    history = [
        payment(1, "2024-01-05"),
        payment(2, "2024-02-05"),
        payment(3, "2024-03-05"),
    ]
    late_lines = delivery_lines(
        "late.csv", [payment(4, "2024-02-06"), payment(5, None)]
    )
    input_dir = write_sources(
        tmp_path / "sources", raw_transactions=history, transaction_lines=late_lines
    )
    target_dir = tmp_path / "warehouse"
    jobs.export_facts_by_month(spark, input_dir, str(target_dir))
    january_files = set(target_dir.glob("exports/**/month=1/*.parquet"))

    append_fact_delivery(spark, input_dir, str(target_dir))
    report_df = jobs.export_facts_by_month(spark, input_dir, str(target_dir))
    assert dict(report_df.select("month", "row_count").collect()) == {
        1: 1,
        2: 2,
        3: 1,
        None: 1,
    }
    assert january_files and january_files == set(
        target_dir.glob("exports/**/month=1/*.parquet")
    )

    for seq, updated_id, expected in [
        (1, 4, {1: 1, 2: 1, 3: 2, None: 1}),
        (2, 2, {1: 1, 3: 3, None: 1}),
    ]:
        replace_tables(
            input_dir,
            transaction_updates=[change_message(seq, updated_id, date="2024-03-09")],
        )
        merge_transaction_updates(spark, input_dir, str(target_dir))
        report_df = jobs.export_facts_by_month(spark, input_dir, str(target_dir))
        assert dict(report_df.select("month", "row_count").collect()) == expected


def test_reading_one_month_avoids_full_table_scan(spark, tmp_path):
    history = [payment(id, f"2024-{id % 10 + 1:02d}-05") for id in range(200_000)]
    warehouse = Workspace(
        spark, write_sources(tmp_path, raw_transactions=history)
    ).stored(tables.FACT)
    dimensions = Dimensions(*map(warehouse.read, tables.DIMENSIONS))
    with rows_moved(spark) as metrics:
        assert (
            exports.read_facts_for_months(
                warehouse.read(tables.FACT), dimensions, ["2024-04"]
            ).count()
            == 20_000
        )
    assert metrics["read"] < 45_000


def test_constraint_check_reports_only_injected_violations(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    fact_df = warehouse.read(tables.FACT)
    dimensions = Dimensions(*map(warehouse.read, tables.DIMENSIONS))
    corrupted_dimensions = dataclasses.replace(
        dimensions,
        dates=dimensions.dates.filter("date_key <> 5"),
        categories=dimensions.categories.union(
            dimensions.categories.filter("mcc_key <= 2")
        ),
    )
    corrupted_fact_df = fact_df.withColumn(
        "is_refund", F.col("is_refund") != (F.col("transaction_key") <= 3)
    )
    report = check_star_constraints(corrupted_fact_df, corrupted_dimensions).collect()
    assert {row.rule: row.violations for row in report if row.violations} == {
        "no day is missing": 1,
        "date_key runs from 1 without gaps": 1,
        "date_key is in dim_date": fact_df.filter("date_key = 5").count(),
        "mcc_key runs from 1 without gaps": 2,
        "mcc_code is unique": 2,
        "is_refund follows the amount": 3,
    }
