"""Fault injection helpers for failing a job at a specific write."""

import contextlib
from collections.abc import Iterator
from unittest import mock

import pytest

from cardmart.sources.warehouse import Table


@contextlib.contextmanager
def stopped_before_writing(table_name: str, after_writes: int = 0) -> Iterator[None]:
    """Fail writes to ``table_name`` after the first ``after_writes``; assert the block raises."""
    original_write, write_attempts = Table._write, []

    def failing_write(table, *args):
        if str(table.folder).endswith(table_name.replace(".", "/")):
            write_attempts.append(table)
            if len(write_attempts) > after_writes:
                raise RuntimeError("stopped on purpose")
        return original_write(table, *args)

    with mock.patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
