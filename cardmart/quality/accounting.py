"""Row-level audits that trace where rows were dropped, superseded, duplicated or excluded."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.cleaning.cards import usable_cards, whole_id
from cardmart.cleaning.categories import usable_categories
from cardmart.cleaning.users import usable_users
from cardmart.functions.money import total, total_or_zero
from cardmart.marts.measures import filter_physical_merchants
from cardmart.operators.joins import lookup_join
from cardmart.operators.reshape import union_all
from cardmart.operators.survivors import keep_first, keep_last
from cardmart.schemas import SOURCE_COLUMNS
from cardmart.sources.scratch import stage

STAGES = ("loaded", "usable", "cleaned", "curated")
OUTCOMES = ("malformed", "missing_id", "unreadable", "accepted")

# The attributes that must be non-null for a fact row to be included in each revenue mart.
MART_REQUIREMENTS = {
    "finance_monthly": ["date"],
    "finance_by_state": ["state"],
    "finance_by_category": ["category"],
    "customer_ltv": ["date", "customer"],
    "merchant_performance": ["merchant"],
    "industry_growth": ["date", "category"],
    "revenue_by_geography": ["state"],
}


def row_count_audit(stages_by_source: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Return each source's row count at the four ``STAGES`` and the change from the prior stage."""
    counts = union_all(
        df.select(
            F.lit(source).alias("source"),
            F.lit(stage_name).alias("stage"),
            F.lit(stage_index).alias("place"),
            F.count("*").alias("row_count"),
        )
        for source, stage_dfs in stages_by_source.items()
        for stage_index, (stage_name, df) in enumerate(
            zip(STAGES, stage_dfs, strict=True)
        )
    )
    previous_count = F.lag("row_count").over(
        Window.partitionBy("source").orderBy("place")
    )
    return counts.withColumn("row_change", F.col("row_count") - previous_count).drop(
        "place"
    )


def count_file_outcomes(
    lines: DataFrame, accepted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count each delivered file's records, in total and by accepted or quarantined outcome."""
    file_counts = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).alias("record_count")
    )
    records = union_all(
        [
            accepted.select("file_name", F.lit("accepted").alias("outcome"), "amount"),
            quarantined.select("file_name", "outcome"),
            file_counts,
        ]
    )
    report = records.groupBy("file_name").agg(
        F.max("record_count").alias("record_count"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        total_or_zero("amount").alias("accepted_amount"),
    )
    return report.withColumn(
        "passes_strict", F.col("malformed") + F.col("unreadable") == 0
    )


def superseded_records(
    raw_users: DataFrame, raw_cards: DataFrame, raw_mcc: DataFrame
) -> DataFrame:
    """Return the usable records dropped by deduplication, each with the row kept in its place.

    ``id_lost`` flags a dropped card whose ID is on no retained card, which orphans its payments.
    """
    cards = _to_keyed_records(
        "cards", usable_cards(raw_cards), whole_id(F.col("id")).alias("card_id")
    )
    deduped_cards = stage(keep_last(cards, "key", "row_no"))
    retained_ids = deduped_cards.select(
        "card_id", F.lit(False).alias("id_lost")
    ).distinct()
    users = _to_keyed_records("users", usable_users(raw_users))
    categories = _to_keyed_records("mcc", usable_categories(raw_mcc))
    discarded_cards = lookup_join(
        _find_discarded_records(cards, deduped_cards), retained_ids, "card_id", "left"
    )

    discarded = union_all(
        [
            discarded_cards.fillna({"id_lost": True}),
            _find_discarded_records(users, stage(keep_last(users, "key", "row_no"))),
            _find_discarded_records(
                categories, stage(keep_first(categories, "key", "row_no"))
            ),
        ]
    )
    output_cols = ("source", "row_no", "kept_row_no", "exact_repeat", "id_lost")
    return discarded.fillna({"id_lost": False}).select(*output_cols)


def _to_keyed_records(
    source: str, usable_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    # Wrap the key and the record in structs so that comparisons on both are null-safe.
    return usable_df.select(
        F.lit(source).alias("source"),
        "row_no",
        F.struct("key").alias("key"),
        F.struct(*SOURCE_COLUMNS[source]).alias("record"),
        *extra_cols,
    )


def _find_discarded_records(records: DataFrame, deduped: DataFrame) -> DataFrame:
    retained = deduped.select("key", "row_no", "record").toDF(
        "key", "kept_row_no", "kept_record"
    )
    discarded = records.join(retained, "key").filter(
        F.col("row_no") != F.col("kept_row_no")
    )
    return discarded.withColumn(
        "exact_repeat", F.col("record") == F.col("kept_record")
    ).drop("key", "record", "kept_record")


def mart_reconciliation(
    fact: DataFrame, merchants: DataFrame, read_mart: Callable[[str], DataFrame]
) -> DataFrame:
    """Check that each revenue mart's totals plus its exclusions equal the fact table's totals."""
    net_overrides = {"customer_ltv": F.col("lifetime_spend") - F.col("total_refunded")}
    mart_totals = union_all(
        read_mart(mart).select(
            F.lit(mart).alias("mart"),
            _sum_or_zero(F.col("total_transactions")).alias("mart_transactions"),
            total_or_zero(net_overrides.get(mart, "net_revenue")).alias("mart_net"),
        )
        for mart in MART_REQUIREMENTS
    )
    counts_match = F.col("mart_transactions") + F.col("excluded_transactions") == F.col(
        "all_facts"
    )
    is_balanced = counts_match & (
        F.col("mart_net") + F.col("excluded_net") == F.col("all_net")
    )
    return mart_totals.join(_count_mart_exclusions(fact, merchants), "mart").select(
        *mart_totals.columns,
        "excluded_transactions",
        "excluded_net",
        is_balanced.alias("balanced"),
    )


def _count_mart_exclusions(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute each mart's excluded totals and the overall totals in one scan of the fact table."""
    foreign_keys = {
        "date": "date_key",
        "customer": "customer_key",
        "category": "mcc_key",
    }
    grouped_facts = (
        fact.groupBy(
            "merchant_key",
            *(F.isnotnull(key).alias(flag) for flag, key in foreign_keys.items()),
        )
        .agg(F.count("*").alias("facts"), total("amount").alias("net"))
        .join(filter_physical_merchants(merchants), "merchant_key", "left")
        .withColumn("merchant", F.isnotnull("merchant_key"))
        .withColumn("state", F.isnotnull("merchant_state"))
    )

    def build_exclusion_totals(mart: str) -> Column:
        is_excluded = F.array_contains(F.array(*MART_REQUIREMENTS[mart]), False)
        return F.struct(
            F.lit(mart).alias("mart"),
            _sum_or_zero(F.when(is_excluded, F.col("facts"))).alias(
                "excluded_transactions"
            ),
            total_or_zero(F.when(is_excluded, F.col("net"))).alias("excluded_net"),
            _sum_or_zero(F.col("facts")).alias("all_facts"),
            total_or_zero("net").alias("all_net"),
        )

    exclusions = grouped_facts.agg(
        F.array(*map(build_exclusion_totals, MART_REQUIREMENTS)).alias("marts")
    )
    return exclusions.select(F.inline("marts"))


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
