"""Run and resume warehouse builds.

Each stored table's metadata records its build number, source fingerprints, as-of date, the edition
(rebuild ID) of every input, and its change log position. This is enough for a new process to tell
up-to-date tables from missing and outdated ones. Surrogate keys can change whenever a dimension is
rebuilt, so this tracking is what keeps stale keys out of the fact table.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import os
import uuid
from collections.abc import Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardmart.incremental.change_log import ChangeLog
from cardmart.plans.steps import AS_OF_SETTING, build_warehouse_steps
from cardmart.sources import scratch
from cardmart.sources.folder import SourceFolder
from cardmart.sources.journal import Journal
from cardmart.sources.warehouse import MissingTableError, TableStatus, Table, Warehouse

AS_OF_ENV_VAR = "CARDMART_AS_OF"

log = logging.getLogger(__name__)


def get_as_of_date() -> dt.date:
    """Return the reference date for ages and recency.

    Defaults to today. A scheduler can override it by setting ``CARDMART_AS_OF``.
    """
    override = os.environ.get(AS_OF_ENV_VAR)
    return dt.date.fromisoformat(override) if override else dt.date.today()


class Build:
    """The latest build of a warehouse. A layer name used as a target selects all of its tables."""

    def __init__(
        self,
        sources: SourceFolder,
        warehouse: Warehouse,
        as_of: dt.date | None = None,
        strict: bool = False,
    ):
        latest = _builds(warehouse).latest() or {
            "build": 0,
            "as_of": get_as_of_date().isoformat(),
        }
        self.sources = sources
        self.warehouse = warehouse
        self.changes = ChangeLog(warehouse)
        self.as_of = as_of or dt.date.fromisoformat(latest["as_of"])
        self.steps = build_warehouse_steps(sources, self.as_of, strict)
        self._number = latest["build"]
        self._strict = strict
        self._fingerprint = functools.cache(sources.fingerprint)

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str,
        as_of: dt.date | None = None,
        strict: bool = False,
    ) -> Build:
        """Register a new build. Existing tables become outdated but remain readable."""
        sources = SourceFolder(spark, source_dir)
        warehouse = Warehouse(spark, warehouse_dir)
        build = cls(sources, warehouse, as_of or get_as_of_date(), strict)
        build._number += 1
        build._record(strict=strict)
        return build

    @classmethod
    def reopen(cls, spark: SparkSession, warehouse_dir: str) -> Build:
        """Load the warehouse's most recent build with its last recorded settings."""
        warehouse = Warehouse(spark, warehouse_dir)
        settings = _builds(warehouse).latest()
        if settings is None:
            raise MissingTableError(f"No build was begun in {warehouse_dir}")
        sources = SourceFolder(spark, settings["source_dir"])
        return cls(sources, warehouse, strict=settings["strict"])

    def run(
        self, targets: Iterable[str] | None = None, redo: Iterable[str] = ()
    ) -> list[str]:
        """Update ``targets`` (default: the whole warehouse) and return the table names written.

        Up-to-date tables are skipped unless they are in ``redo`` or downstream of a table that is.
        Independent steps run concurrently.
        """
        if targets is None:
            targets = [name for name, step in self.steps.items() if not step.on_request]
        self._record()
        self._fingerprint.cache_clear()
        required = self._with_inputs(self.resolve(targets))
        outdated, lagging = self.stale(required, self.resolve(redo))
        pending = [
            name
            for name in self.steps
            if name in required and name in outdated | lagging
        ]

        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(max_workers=len(self.steps)) as pool:
            for name in pending:
                upstream_futures = [
                    futures[dep] for dep in self._upstream(name) if dep in futures
                ]
                helper_future = futures.get(self.steps[name].helped_by)
                update = inheritable_thread_target(self.warehouse.spark)(self._update)
                futures[name] = pool.submit(
                    update, name, name in outdated, upstream_futures, helper_future
                )
        for future in futures.values():
            future.result()
        return pending

    def rerun_from(self, start: str) -> list[str]:
        """Rebuild ``start`` and everything downstream of it. Its inputs must already be built."""
        start_tables = self.resolve([start])
        inputs = self._with_inputs(start_tables) - start_tables
        if missing := inputs & self.stale(inputs)[0]:
            raise MissingTableError(
                f"Cannot begin at {start}: {', '.join(sorted(missing))} not built"
            )
        return self.run(redo=start_tables)

    def stale(
        self, names: Collection[str], redo: Collection[str] = ()
    ) -> tuple[set[str], set[str]]:
        """Find the stale tables among ``names`` and their upstream dependencies.

        Returns two sets: tables that need a rebuild, and tables that only lag the change log.
        """
        outdated = set(redo)
        lagging = set()
        log_position = self.changes.position
        candidates = self._with_inputs(names, followed=True)
        statuses = self._statuses(candidates)
        for name in filter(candidates.__contains__, self.steps):
            step = self.steps[name]
            rebuild_triggers = outdated | lagging if step.is_summary else outdated
            if rebuild_triggers.intersection(
                self._upstream(name)
            ) or not self._is_valid(name, statuses):
                outdated.add(name)
            elif (
                step.absorb and statuses[name].notes["basis"]["position"] < log_position
            ):
                lagging.add(name)
        return outdated, lagging

    def settings(self, name: str) -> dict[str, str]:
        """Return the source fingerprints and as-of month that a table transitively depends on.

        A source whose files have been removed is omitted, so its last load remains valid.
        """
        keys = {
            key
            for table in self._with_inputs([name])
            for key in self.steps[table].settings
        }
        values = {
            key: (
                f"{self.as_of:%Y-%m}"
                if key == AS_OF_SETTING
                else self._fingerprint(key)
            )
            for key in keys
        }
        return {key: value for key, value in values.items() if value}

    def _statuses(self, names: Iterable[str]) -> dict[str, TableStatus]:
        return {name: self.warehouse.table(name).status for name in names}

    def _is_valid(self, name: str, statuses: dict[str, TableStatus]) -> bool:
        """Return whether this build wrote the table from the current sources and inputs."""
        metadata = statuses[name].notes
        return (
            metadata.get("build") == self._number
            and metadata["settings"].items() >= self.settings(name).items()
            and metadata["inputs"] == self._input_states(name, statuses)
        )

    def _record(self, **overrides) -> None:
        """Persist the source directory and as-of date as defaults for later jobs."""
        journal = _builds(self.warehouse)
        latest = journal.latest()
        run_params = {
            "source_dir": str(self.sources.folder),
            "as_of": self.as_of.isoformat(),
        }
        entry = (
            (latest or {"strict": self._strict})
            | run_params
            | {"build": self._number}
            | overrides
        )
        if entry != latest:
            journal.add(entry, latest)

    def _update(
        self,
        name: str,
        rebuild: bool,
        upstream_futures: list[Future],
        helper_future: Future | None,
    ) -> None:
        for future in upstream_futures:
            future.result()
        if helper_future:
            # Unlike an input, the helper table is optional: its failure must not fail this step.
            wait([helper_future])
        step = self.steps[name]
        table = self.warehouse.table(name)
        if rebuild:
            with scratch.scoped(self.warehouse.spark):
                self._rebuild(name)
        for batch in self.changes.after(table.notes["basis"]) if step.absorb else ():
            with scratch.scoped(self.warehouse.spark):
                step.absorb(table, batch, *map(self.warehouse.read, step.inputs[1:]))
        log.info("Stored %s", name)

    def _rebuild(self, name: str) -> None:
        step = self.steps[name]
        table = self.warehouse.table(name)
        edition = uuid.uuid4().hex
        inputs = [self.warehouse.table(dep) for dep in step.inputs]
        metadata = {
            "build": self._number,
            "edition": edition,
            "settings": self.settings(name),
            "inputs": self._input_states(name, self._statuses(self._upstream(name))),
            "basis": (
                inputs[0].notes["basis"] if inputs else {"load": edition, "position": 0}
            ),
            "sorted_by": step.sorted_by,
        }
        read_input = _read_materialized if step.reads_files else Table.read
        df = step.compute(*map(read_input, inputs), *self._help_for(name))
        layer, source = name.split(".")
        if layer == "ingestion" and not self.sources.csv_paths(source):
            # Register Parquet sources in place instead of copying them.
            table.attach(
                self.sources.parquet_path(f"raw_{source}"), df.schema, **metadata
            )
        else:
            table.replace(df, **metadata)

    def _help_for(self, name: str) -> list[DataFrame]:
        """Return the step's ``helped_by`` table if it is current and has no incremental changes."""
        helper_name = self.steps[name].helped_by
        if helper_name is None or helper_name in self.stale([helper_name])[0]:
            return []
        table = self.warehouse.table(helper_name)
        return [] if table.notes["basis"]["position"] else [table.read()]

    def _input_states(
        self, name: str, statuses: dict[str, TableStatus]
    ) -> dict[str, int | str | None]:
        if self.steps[name].is_summary:
            return {dep: statuses[dep].version for dep in self._upstream(name)}
        return {dep: statuses[dep].notes.get("edition") for dep in self._upstream(name)}

    def _upstream(self, name: str) -> tuple[str, ...]:
        return self.steps[name].inputs + self.steps[name].follows

    def _with_inputs(self, names: Collection[str], followed: bool = False) -> set[str]:
        required = set(names)
        for name in reversed(self.steps):
            if name in required:
                required.update(
                    self._upstream(name) if followed else self.steps[name].inputs
                )
        return required

    def resolve(self, selectors: Iterable[str]) -> set[str]:
        """Expand selectors like ``curated.dim_card``, ``dim_card`` or ``marts`` to full table names."""
        names = set()
        for selector in selectors:
            matches = {
                name
                for name in self.steps
                if selector == name or selector in name.split(".")
            }
            if not matches:
                raise KeyError(f"No table or layer is called {selector}")
            names |= matches
        return names


def _read_materialized(table: Table) -> DataFrame:
    return scratch.stage(table.read()) if table.patches() else table.read()


def _builds(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.folder / "_builds")
