import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardmart.operators import ordering
from cardmart.plans.build import AS_OF_ENV_VAR, Build
from cardmart.sources.scratch import CHECKPOINT_DIR_KEY

pytest.register_assert_rewrite("tests.comparison")

# The as-of date that the SQL definitions use to compute ages and recency.
os.environ[AS_OF_ENV_VAR] = "2025-06-15"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def warehouse_dir(spark, source_dir, tmp_path_factory) -> str:
    """Build a full, shared warehouse from ``source_dir``. Tests must leave it unchanged."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    Build.begin(spark, source_dir, path).run()
    return path


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the slice threshold so that a group of a few dozen rows is split across tasks."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 8)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
