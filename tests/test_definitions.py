"""Compare every job that produces an exact result against its reference SQL definition."""

import pytest

from cardmart.cli import discover_batch_jobs
from cardmart.definitions import load_definition, has_definition
from cardmart.marts.catalog import MARTS, read_mart
from cardmart.operators import as_of
from cardmart.payments import outliers, refunds
from cardmart.plans.build import Build
from cardmart.sources.warehouse import Warehouse
from tests.builders import make_edge_case_tables, write_sources
from tests.comparison import assert_matches_sql

JOBS = {
    name: job for name, job in discover_batch_jobs().items() if has_definition(name)
}

# These jobs overwrite or modify tables from the build, so each runs in an isolated warehouse.
BUILD_MUTATING_JOBS = [
    *(name for name in JOBS if name.startswith(("clean_", "dim_"))),
    "current_payment_history",
    "merge_transaction_updates",
    "restate_finance_monthly",
    "upsert_dim_customer",
]
# These jobs first materialize the star schema if none is provided. All others compute their
# inputs on the fly.
STAR_DEPENDENT_JOBS = [
    *MARTS,
    "export_facts_by_month",
    "mart_reconciliation",
    "suspicion_rule_review",
]
SORT_COLUMNS = {
    "finance_monthly": ["year", "month"],
    "finance_by_state": ["net_revenue"],
    "finance_by_category": ["net_revenue"],
    "customer_ltv": ["lifetime_spend"],
    "customer_channel": ["online_pct"],
    "customer_cards": ["total_cards"],
    "suspicious_transactions": ["full_date"],
    "merchant_performance": ["total_transactions"],
    "industry_growth": ["yoy_growth_pct"],
    "merchant_errors": ["error_rate_pct"],
    "revenue_by_geography": ["net_revenue"],
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Build a warehouse from edge-case rows and return the source and warehouse directories."""
    base_dir = tmp_path_factory.mktemp("awkward")
    dirs = write_sources(base_dir / "sources", **make_edge_case_tables(seed=1)), str(
        base_dir / "warehouse"
    )
    Build.begin(spark, *dirs).run()
    return dirs


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(spark, name, source_dir, warehouse_dir):
    result_df = JOBS[name](
        spark, source_dir, warehouse_dir if name in STAR_DEPENDENT_JOBS else None
    )
    assert assert_matches_sql(result_df, load_definition(name), source_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases_with_skew_handling(
    spark, name, awkward, tiny_slices, monkeypatch
):
    monkeypatch.setattr(refunds, "MAX_DIRECT_PURCHASES", 10)
    monkeypatch.setattr(as_of, "MAX_DIRECT_VERSIONS", 15)
    monkeypatch.setattr(outliers, "AMOUNTS_PER_CHUNK", 20)
    sources, warehouse = awkward
    result_df = JOBS[name](
        spark, sources, None if name in BUILD_MUTATING_JOBS else warehouse
    )
    assert assert_matches_sql(result_df, load_definition(name), sources) > 0


def test_facts_have_dimension_keys_and_contiguous_surrogate_keys(
    spark, source_dir, warehouse_dir, awkward
):
    for sources, warehouse in [(source_dir, warehouse_dir), awkward]:
        fact_df = Warehouse(spark, warehouse).read("curated.fact_transactions")
        without_key_df = fact_df.drop("transaction_key")
        row_count = assert_matches_sql(
            without_key_df, load_definition("facts_without_keys"), sources
        )
        keys = [key for (key,) in fact_df.select("transaction_key").collect()]
        assert sorted(keys) == list(range(1, row_count + 1))


@pytest.mark.parametrize("name", MARTS)
def test_read_mart_returns_rows_in_sort_order(spark, name, warehouse_dir):
    mart_df = read_mart(Warehouse(spark, warehouse_dir), name)
    keys = [tuple(row) for row in mart_df.select(SORT_COLUMNS[name]).collect()]
    null_keys = [key for key in keys if None in key]
    sorted_keys = sorted(
        (key for key in keys if None not in key), reverse=name != "finance_monthly"
    )
    assert keys == (
        sorted_keys + null_keys
        if name == "industry_growth"
        else null_keys + sorted_keys
    )
