"""Builders for small test source tables. All people, cards and payments are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.schemas import SCHEMAS, SOURCE_COLUMNS, TRANSACTION_COLUMNS


def text_row(**values) -> dict:
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def payment(id, date="2024-01-10 12:00", amount="$10.00", **overrides) -> dict:
    defaults = {
        "client_id": 1,
        "card_id": 10,
        "use_chip": "Chip Transaction",
        "merchant_id": 7,
        "merchant_city": "Reno",
        "merchant_state": "NV",
        "zip": "89501.0",
        "mcc": 100,
    }
    return text_row(id=id, date=date, amount=amount, **defaults | overrides)


def change_message(
    seq, id, change_type="upsert", posted_at=dt.datetime(2025, 6, 2), **overrides
) -> dict:
    return {"seq": seq, "posted_at": posted_at, "change_type": change_type} | payment(
        id, **overrides
    )


def card(id, client_id=1, **overrides) -> dict:
    return text_row(
        id=id, client_id=client_id, **{"card_number": f"9900{id}"} | overrides
    )


def csv_record(values) -> str:
    def format_field(value):
        needs_quotes = value == "" or any(char in (value or "") for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(map(format_field, values))


def delivery_lines(file_name: str, records) -> list[dict]:
    """Build the lines of one delivered file. Each record is a payment dict or a raw line string."""
    lines = [
        (
            record
            if isinstance(record, str)
            else csv_record(map(record.get, TRANSACTION_COLUMNS))
        )
        for record in [",".join(TRANSACTION_COLUMNS), *records]
    ]
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def arrow_table(name: str, rows) -> pa.Table:
    numbered_rows = [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(SCHEMAS[name]))


def source_table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_sources(folder: Path, **tables) -> str:
    """Write all source tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def replace_tables(folder: str, **tables) -> None:
    """Overwrite the given source tables in ``folder``, leaving the other files untouched."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(folder) / f"{name}.parquet")


def write_csv_sources(folder: Path, **tables) -> str:
    """Write the four source tables to ``folder`` as CSV files."""
    folder.mkdir(exist_ok=True)
    for source, columns in SOURCE_COLUMNS.items():
        rows = [map(row.get, columns) for row in tables.get(f"raw_{source}", ())]
        text = "".join(csv_record(row) + "\r\n" for row in [columns, *rows])
        (folder / f"{source}.csv").write_bytes(text.encode())
    return str(folder)


def apply_rule(spark: SparkSession, column_fn, texts) -> dict:
    """Apply a column function to each string and return a dict of input to output."""
    result: Column = column_fn(F.col("text"))
    return dict(
        make_df(spark, "text string", zip(texts)).select("text", result).collect()
    )


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate skewed, low-cardinality source tables with ties, nulls, duplicates and bad values.

    One customer, card and merchant account for about half of the payments. Timestamps cluster
    around month ends and a DST transition, with gaps at the boundaries of the rule thresholds.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def skewed_key(max_key):
        return pick(1, 1, 1, 1, 1, *(rng.randint(2, max_key) for _ in range(5)), None)

    def random_timestamp():
        anchor = pick(
            "2022-12-31 23:45",
            "2023-03-12 01:50",
            "2023-05-11 01:50",
            "2025-01-31 23:50",
        )
        days = pick(0, 0, 0, 0, 1, 26, 35, 52, 60, 70, 365, 366, rng.randint(0, 120))
        seconds = pick(0, 1, 300, 301, 900, 901, 3600, 3601) * rng.randint(0, 3)
        return dt.datetime.fromisoformat(anchor) + dt.timedelta(days, seconds)

    def random_payment(max_id):
        key = skewed_key(12)
        amount = pick(
            5,
            5,
            5,
            20,
            20,
            0,
            rng.randint(1, 9000) / 100,
            round(rng.paretovariate(1), 2),
        )
        return payment(
            pick(*[rng.randint(1, max_id)] * 30, None, "x"),
            pick(*[random_timestamp()] * 20, None, "soon"),
            pick(*[f"${amount}"] * 12, f"-${amount}", f"$-{amount}", None),
            client_id=pick(key, key, key, skewed_key(14)),
            card_id=pick(key, key, key, key, key, skewed_key(14)),
            merchant_id=pick(key, skewed_key(9)),
            mcc=skewed_key(6),
            use_chip=pick(
                "Chip Transaction", "Swipe Transaction", "Online Transaction", None
            ),
            merchant_city=pick("Reno", " Reno", "Waco", "online", "", None),
            merchant_state=pick("NV", "nv ", "TX", "", None),
            errors=pick(*[None] * 6, "Late", "Late, Bad,Late", "", 'say "no"\nthen'),
        )

    def random_user():
        return text_row(
            id=pick(*[skewed_key(13)] * 12, "x"),
            birth_year=pick(1950, "1987.5", 2030, "?", None),
            birth_month=pick(6, 7, None),
            address=pick("1 OAK lane", "1 Oak  Lane", "2 Elm", "", None),
            latitude=pick("1.004", 1, None),
            longitude=2,
            yearly_income=pick("$1,000", "1k", "junk", rng.randint(1, 3), None),
            credit_score=pick(299, 700, None),
            employment_status=pick("Studnt", " Student", "studint", None),
        )

    def random_card():
        return card(
            pick(*[rng.randint(1, 12)] * 8, "3.0", "pending"),
            pick(*[rng.randint(1, 14)] * 8, None),
            card_number=pick(*[9900 + rng.randint(0, 20)] * 8, "", None, "x"),
            card_type=pick("CC", "Credit", "Debit", None),
            credit_limit=pick("$50", "0.1k", "n/a", None),
            card_on_dark_web=pick("Yes", " yes", "no", "no", "no", None),
            expires=pick("Mar-23", "Jun-25", "May-25", None),
            acct_open_date=pick("Jan-23", "Jan-99", "soon"),
            issuer_bank_name=pick("A", "B", None),
        )

    def recurring_payments(first_id):
        day = dt.date(2023, 1, 1)
        for id in range(first_id, first_id + 45):
            day += dt.timedelta(pick(0, 25, 26, 26, 30, 30, 30, 35, 35, 36))
            yield payment(id, day, first_id / 100, errors=pick(*[None] * 9, "Late"))

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)

    change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
    history = [
        *(random_payment(5800) for _ in range(2000)),
        *recurring_payments(5801),
        *recurring_payments(5901),
    ]
    return {
        "raw_transactions": with_duplicates(history),
        "raw_users": [random_user() for _ in range(60)],
        "raw_cards": [
            *(random_card() for _ in range(30)),
            *(card(id, client_id=2, card_on_dark_web="YES") for id in (2, 4, 6)),
        ],
        "raw_mcc": [
            text_row(code=code, description=pick("ALPHA", "beta's shop", None))
            for code in (1, '"2"', "MCC3", "03", 4, "NOTE", None)
        ],
        "label_aliases": [
            {"field": "card_type", "spelling": "CC", "label": "Credit"},
            {"field": "employment_status", "spelling": "Studnt", "label": "Student"},
        ],
        "transaction_updates": with_duplicates(
            [
                {
                    "seq": seq,
                    "posted_at": random_timestamp(),
                    "change_type": pick(*change_types),
                }
                | random_payment(400)
                for seq in rng.sample(range(1000), 300)
            ]
        ),
        "user_updates": with_duplicates(
            [
                {"seq": seq, "changed_at": pick(*[random_timestamp()] * 9, None)}
                | random_user()
                for seq in rng.sample(range(1000), 400)
            ]
        ),
        "transaction_lines": [
            *delivery_lines(
                "a.csv", with_duplicates([random_payment(9000) for _ in range(80)])
            ),
            *delivery_lines(
                "b.csv",
                ["", "1,2", payment(9001, "2019-12-30", merchant_id=99), '"open'],
            ),
            *delivery_lines(
                "c.csv", [payment(9001, "2020-01-01"), payment(9002, "2027-01-01")]
            ),
            *delivery_lines("header only.csv", []),
        ],
        "fraud_labels": with_duplicates(
            [
                {
                    "transaction_id": pick(*[f"0{rng.randint(1, 500)}"] * 9, "x"),
                    "reviewed_at": random_timestamp(),
                    "is_fraud": pick(True, False, None),
                }
                for _ in range(600)
            ]
        ),
    }
