"""Fixtures for tests that check each rule's boundary cases against hand-calculated results."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from cardmart.cli import discover_batch_jobs
from tests.builders import write_sources


@pytest.fixture
def run(spark, tmp_path):
    """Run a batch job on the given source tables and return its rows as a set of tuples.

    ``columns`` is a space-separated list of columns to select, and defaults to all of them.
    """
    run_ids = itertools.count()

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 6)
        return str(value) if isinstance(value, dt.date) else value

    def run_job(name: str, columns: str = "*", **tables) -> set[tuple]:
        source_dir = write_sources(tmp_path / str(next(run_ids)), **tables)
        rows = (
            discover_batch_jobs()[name](spark, source_dir)
            .select(columns.split())
            .collect()
        )
        assert len(rows) == len(set(rows))
        return {tuple(map(normalize_value, row)) for row in rows}

    return run_job
