"""Explicit schemas for the source tables. The library never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the four source files, in file order.
TRANSACTION_COLUMNS = (
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)
USER_COLUMNS = (
    "id",
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "latitude",
    "longitude",
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
    "employment_status",
    "education_level",
)
CARD_COLUMNS = (
    "id",
    "client_id",
    "card_brand",
    "card_type",
    "card_number",
    "expires",
    "cvv",
    "has_chip",
    "num_cards_issued",
    "credit_limit",
    "acct_open_date",
    "year_pin_last_changed",
    "card_on_dark_web",
    "issuer_bank_name",
    "issuer_bank_state",
    "issuer_bank_type",
    "issuer_risk_rating",
)
MCC_COLUMNS = ("code", "description", "notes", "updated_by")

SOURCE_COLUMNS = {
    "transactions": TRANSACTION_COLUMNS,
    "users": USER_COLUMNS,
    "cards": CARD_COLUMNS,
    "mcc": MCC_COLUMNS,
}
ALIAS_COLUMNS = ("field", "spelling", "label")


def text_schema(columns: Iterable[str], **leading_fields: DataType) -> StructType:
    """Build a schema of nullable string ``columns``, preceded by any typed ``leading_fields``."""
    types = {**leading_fields, **dict.fromkeys(columns, StringType())}
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# ``row_no`` is a record's position in its file; it determines which duplicate is retained.
SCHEMAS = {
    "raw_transactions": text_schema(TRANSACTION_COLUMNS),
    "raw_users": text_schema(USER_COLUMNS, row_no=LongType()),
    "raw_cards": text_schema(CARD_COLUMNS, row_no=LongType()),
    "raw_mcc": text_schema(MCC_COLUMNS, row_no=LongType()),
    "label_aliases": text_schema(ALIAS_COLUMNS),
    "transaction_lines": text_schema(
        ["line"], file_name=StringType(), line_no=LongType()
    ),
    "transaction_updates": text_schema(
        TRANSACTION_COLUMNS,
        seq=LongType(),
        posted_at=TimestampNTZType(),
        change_type=StringType(),
    ),
    "user_updates": text_schema(
        USER_COLUMNS, seq=LongType(), changed_at=TimestampNTZType()
    ),
    "fraud_labels": text_schema(
        [],
        transaction_id=StringType(),
        reviewed_at=TimestampNTZType(),
        is_fraud=BooleanType(),
    ),
}
