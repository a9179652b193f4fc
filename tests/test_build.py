import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from cardmart import cli, tables
from cardmart.cleaning.transactions import STRICT
from cardmart.functions.parsing import read_time
from cardmart.incremental.jobs import merge_transaction_updates
from cardmart.marts.catalog import MARTS
from cardmart.plans import jobs, steps
from cardmart.plans.build import AS_OF_ENV_VAR, Build
from cardmart.plans.workspace import Workspace
from cardmart.schemas import SOURCE_COLUMNS
from cardmart.sources.csv_files import MalformedRecordError
from cardmart.sources.warehouse import MissingTableError, Warehouse
from tests.builders import (
    make_edge_case_tables,
    change_message,
    payment,
    replace_tables,
    source_table,
    text_row,
    write_csv_sources,
    write_sources,
)
from tests.comparison import assert_same_rows, collect_rows

ROWS = make_edge_case_tables(seed=2)
AS_OF = dt.date(2030, 1, 1)


def written(report_df) -> set[str]:
    return {row.table_name for row in report_df.collect() if row.written}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    return write_csv_sources(tmp_path_factory.mktemp("csv"), **ROWS)


@pytest.fixture(scope="module")
def built(spark, csv_dir, tmp_path_factory):
    """Run one uninterrupted build and return the warehouse and the build report rows."""
    target = str(tmp_path_factory.mktemp("built"))
    return (
        Warehouse(spark, target),
        jobs.build_warehouse(spark, csv_dir, target, AS_OF).collect(),
    )


def test_raw_layer_matches_source_files(spark, built):
    for source in SOURCE_COLUMNS:
        expected_df = source_table(spark, f"raw_{source}", ROWS[f"raw_{source}"])
        assert_same_rows(
            collect_rows(built[0].read(f"ingestion.{source}")),
            collect_rows(expected_df),
        )


def test_every_payment_with_an_id_is_cleaned_or_quarantined(built):
    valid_df, rejected_df = map(
        built[0].read, (tables.TRANSACTIONS, "quarantine.transactions")
    )
    assert (
        rejected_df.filter("reason LIKE 'unreadable: %'").count()
        == rejected_df.count()
        > 0
    )
    rows_with_id = [row for row in ROWS["raw_transactions"] if row["id"] is not None]
    assert valid_df.count() + rejected_df.count() == len(rows_with_id)


def test_quarantine_does_not_reparse_cleaned_payments(spark, tmp_path, monkeypatch):
    valid_rows = [payment(id, "2020-02-02") for id in range(10, 60)]
    mixed_rows = [
        payment(1),
        payment("01", "x"),
        payment("01", "x"),
        payment("x"),
        payment(None, "x"),
    ]
    sources = write_sources(tmp_path, raw_transactions=valid_rows + mixed_rows)
    build = Build.begin(spark, sources, tmp_path / "warehouse")
    build.run([tables.TRANSACTIONS])

    def fail_on_reparse(text):
        return F.when(text == "2020-02-02", F.raise_error("read again")).otherwise(
            read_time(text)
        )

    monkeypatch.setitem(STRICT.readers, "date", fail_on_reparse)
    build.run(["quarantine.transactions"])
    rejected_rows = (
        build.warehouse.read("quarantine.transactions").select("id", "reason").collect()
    )
    assert sorted(rejected_rows) == [("01", "unreadable: date")] * 2 + [
        ("x", "unreadable: id")
    ]


def test_rejected_row_is_still_quarantined_after_payment_is_corrected(spark, tmp_path):
    rows = {
        "raw_transactions": [payment(1, "x")],
        "transaction_updates": [change_message(1, 1)],
    }
    sources = write_sources(tmp_path, **rows)
    target = str(tmp_path / "warehouse")
    assert merge_transaction_updates(spark, sources, target).count() == 1
    rejected_df = jobs.refresh_table(spark, sources, target, "quarantine.transactions")
    assert rejected_df.select("id", "date").collect() == [("1", "x")]


def test_strict_mode_quarantines_invalid_row_before_failing(spark, tmp_path):
    sources = write_sources(tmp_path, raw_transactions=[payment(1)])
    target = tmp_path / "warehouse"
    table_names = [tables.TRANSACTIONS, "quarantine.transactions"]
    Build.begin(spark, sources, target, strict=True).run(table_names)
    replace_tables(sources, raw_transactions=[payment(1, "x")])
    with pytest.raises(steps.RejectedRowsError):
        Build.reopen(spark, target).run(table_names)
    assert Warehouse(spark, target).read(table_names[1]).select(
        "id", "date"
    ).collect() == [("1", "x")]


def test_rebuild_overwrites_all_25_tables_with_identical_report(
    spark, built, csv_dir, tmp_path
):
    warehouse, report = built
    target = str(shutil.copytree(str(warehouse.folder), tmp_path / "copy"))
    assert len(report) == 25
    assert_same_rows(
        jobs.build_warehouse(spark, csv_dir, target, AS_OF).collect(), report
    )
    rebuilt = Warehouse(spark, target)
    assert {rebuilt.table(name).version for name in rebuilt.table_names()} == {2}


def test_later_jobs_inherit_build_as_of_date(spark, built, csv_dir):
    assert Workspace(spark, csv_dir, str(built[0].folder)).as_of == AS_OF


def test_resuming_failed_build_reruns_only_required_steps(
    spark, built, csv_dir, tmp_path, monkeypatch
):
    target = str(tmp_path)
    real_fact = steps.fact_transactions
    failure = F.when(F.col("transaction_key") > 500, F.raise_error("lost the cluster"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(
            steps,
            "fact_transactions",
            lambda *args: real_fact(*args).filter(failure.isNull()),
        )
        jobs.build_warehouse(spark, csv_dir, target, AS_OF)

    with pytest.raises(MissingTableError, match=tables.FACT):
        jobs.resume_warehouse_build(spark, target, start_at="finance_monthly")
    downstream = {"fact_transactions", *MARTS}
    assert written(jobs.resume_warehouse_build(spark, target)) == downstream
    assert written(jobs.resume_warehouse_build(spark, target)) == set()
    rerun_report_df = jobs.resume_warehouse_build(spark, target, start_at="dim_mcc")
    assert written(rerun_report_df) == {"dim_mcc", *downstream}

    resumed = Warehouse(spark, target)
    for name in resumed.table_names():
        row_sets = (
            collect_rows(w.read(name).drop("transaction_key"))
            for w in (resumed, built[0])
        )
        assert_same_rows(*row_sets)


def test_tables_from_previous_build_are_not_treated_as_complete(spark, tmp_path):
    sources = write_sources(tmp_path / "sources")
    target = str(tmp_path / "warehouse")
    Build.begin(spark, sources, target).run(["dim_mcc"])
    Build.begin(spark, sources, target)
    rebuilt_tables = Build.reopen(spark, target).run(["dim_mcc"])
    assert rebuilt_tables == ["ingestion.mcc", tables.MCC, tables.DIM_MCC]


def test_strict_mode_fails_before_overwriting_table(spark, tmp_path):
    target = tmp_path / "warehouse"
    valid_dir = write_sources(
        tmp_path / "good", raw_transactions=[payment(1), payment(None, "x")]
    )
    invalid_dir = write_sources(
        tmp_path / "bad", raw_transactions=[payment(2), payment(3, "x")]
    )
    Build.begin(spark, valid_dir, target, strict=True).run([tables.TRANSACTIONS])
    with pytest.raises(steps.RejectedRowsError, match="unreadable: date"):
        Build.begin(spark, invalid_dir, target, strict=True).run([tables.TRANSACTIONS])
    assert Warehouse(spark, target).read(tables.TRANSACTIONS).select(
        "id"
    ).collect() == [(1,)]


@pytest.mark.parametrize("source", ["users", "cards"])
def test_unparseable_record_raises_if_strict_and_is_otherwise_quarantined(
    spark, tmp_path, source
):
    sources = write_sources(tmp_path, **ROWS)
    target = str(tmp_path / "warehouse")
    clean_job = cli.discover_batch_jobs()[f"clean_{source}"]
    warehouse = Warehouse(spark, target)
    with pytest.raises(steps.RejectedRowsError, match=source):
        clean_job(spark, sources, target, strict=True)
    assert not warehouse.table(f"transformation.{source}").exists()

    assert clean_job(spark, sources, target).count() > 0
    assert (
        warehouse.read(f"quarantine.{source}").filter("reason IS NOT NULL").count() > 0
    )


def test_malformed_file_does_not_block_other_sources(spark, tmp_path):
    sources = write_csv_sources(tmp_path / "sources")
    target = str(tmp_path / "warehouse")
    (tmp_path / "sources" / "mcc.csv").write_text(
        "code,description,notes,updated_by\n1,short\n"
    )
    with pytest.raises(MalformedRecordError):
        jobs.load_raw_layer(spark, sources, target)
    warehouse = Warehouse(spark, target)
    loaded = {
        name for name in SOURCE_COLUMNS if warehouse.table(f"ingestion.{name}").exists()
    }
    assert loaded == {"transactions", "users", "cards"}


def test_cli_runs_jobs_and_sql(spark, built, csv_dir, tmp_path, capsys):
    output = str(tmp_path / "users")
    cli.main(["clean_users", csv_dir, "--as-of", AS_OF.isoformat(), "--output", output])
    assert_same_rows(
        spark.read.parquet(output).collect(), built[0].read(tables.USERS).collect()
    )

    statement = "SELECT concat(count(*), ' codes') FROM curated.dim_mcc"
    cli.main(["sql", str(built[0].folder), statement])
    assert "4 codes" in capsys.readouterr().out


def test_changed_source_or_as_of_date_rebuilds_only_dependent_tables(spark, tmp_path):
    user_row = text_row(id=1, birth_year=1990, birth_month=3)
    sources = write_sources(
        tmp_path, raw_users=[user_row], raw_transactions=[payment(1)]
    )
    target = str(tmp_path / "warehouse")

    def refresh_ages(as_of):
        mart_df = jobs.refresh_table(spark, sources, target, "customer_ltv", as_of)
        return mart_df.select("customer_id", "current_age").collect()

    assert (
        refresh_ages(dt.date(2025, 6, 1))
        == refresh_ages(dt.date(2025, 6, 30))
        == [(1, 35)]
    )
    # Adding a lower id shifts the surrogate key, so stale facts would join to the wrong customer.
    replace_tables(sources, raw_users=[user_row, text_row(id=0)])
    assert not Workspace(spark, sources, target).holds(tables.FACT)
    assert refresh_ages(dt.date(2025, 6, 30)) == [(1, 35)]
    assert refresh_ages(dt.date(2040, 6, 1)) == [(1, 50)]

    get_table = Warehouse(spark, target).table
    table_names = ("ingestion.users", tables.FACT, tables.TRANSACTIONS, tables.DIM_CARD)
    assert [get_table(name).version for name in table_names] == [2, 3, 1, 1]
    assert Workspace(spark, sources, target).holds("marts.customer_ltv")


def test_job_reloads_when_source_dir_changes(spark, tmp_path):
    clean_job = cli.discover_batch_jobs()["clean_transactions"]
    target = str(tmp_path / "warehouse")
    clean_job(
        spark, write_sources(tmp_path / "old", raw_transactions=[payment(1)]), target
    )
    new_sources = write_sources(
        tmp_path / "new", raw_transactions=[payment(2), payment(3, "x")]
    )
    with pytest.raises(steps.RejectedRowsError):
        clean_job(spark, new_sources, target, strict=True)
    assert clean_job(spark, new_sources, target).select("id").collect() == [(2,)]


def test_as_of_date_defaults_to_today_and_is_preserved_on_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    sources = write_sources(tmp_path)
    target = str(tmp_path / "warehouse")
    assert Workspace(spark, sources, target).as_of == dt.date.today()
    Build.begin(spark, sources, target, AS_OF)
    jobs.load_raw_layer(spark, sources, target)
    assert Workspace(spark, sources, target).as_of == AS_OF
