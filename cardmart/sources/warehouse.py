"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and is then committed by a small numbered JSON manifest that
lists the directories making up the table::

    <warehouse>/<layer>/<table>/data/<write id>/*.parquet
    <warehouse>/<layer>/<table>/versions/00000001.json

A job that fails mid-write therefore leaves the previous version readable, and a table can be
overwritten by a query that reads from it. This module never deletes data;
``Table.unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.sources.files import Location
from cardmart.sources.journal import Journal
from cardmart.sources.patches import Patches, to_patch_rows

MAX_PATCHES = 100

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class TableStatus(NamedTuple):
    """A table's latest committed version number and its commit metadata."""

    version: int
    notes: dict


class Table:
    """A versioned table, optionally split into partitions that can be overwritten individually.

    A ``part`` argument is an expression giving each row's partition value: a short, non-null string
    that is safe in a directory name. ``notes`` are commit metadata, recorded atomically with the
    data. The ``sorted_by`` note lists the columns by which this and later writes sort each file, so
    that selective filters on those columns can skip most of the data.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._versions = Journal(folder / "versions")

    def exists(self) -> bool:
        return self._versions.latest() is not None

    @property
    def status(self) -> TableStatus:
        manifest = self._versions.latest() or {}
        return TableStatus(manifest.get("number", 0), manifest.get("notes", {}))

    @property
    def version(self) -> int:
        return self.status.version

    @property
    def notes(self) -> dict:
        return self.status.notes

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later writes do not affect it."""
        return self._rows(self._current(), parts)

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``, provided its data directories are still retained."""
        return self._rows(self._versions.entry(version))

    def appended_in(self, version: int) -> DataFrame:
        """Read the rows in the data directories added by ``version``."""
        manifest = self._versions.entry(version)
        previous = self._versions.entry(version - 1)
        added_paths = sorted(set(self._paths(manifest)) - set(self._paths(previous)))
        return self._scan(StructType.fromJson(manifest["schema"]), added_paths)

    def parts(self) -> dict[str, int]:
        """Return the number of data directories for each partition value."""
        return {label: len(paths) for label, paths in self._current()["parts"].items()}

    def paths(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current version's Parquet directories, for tools that read files directly."""
        return self._paths(self._current(), parts)

    def patches(self) -> Patches | None:
        """Return the pending patches that a reader of ``paths`` must apply, if any."""
        return self._patches(self._current())

    def create_if_missing(self, schema: StructType, **notes) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._versions.add(
                {"schema": schema.jsonValue(), "parts": {}, "notes": notes}, None
            )

    def replace(self, df: DataFrame, part: Column | None = None, **notes) -> None:
        """Overwrite the whole table with ``df``."""
        previous = self._versions.latest()
        parts = self._write(df, part, notes)
        self._versions.add(
            {"schema": df.schema.jsonValue(), "parts": parts, "notes": notes}, previous
        )

    def replace_parts(
        self, df: DataFrame, part: Column | None, labels: Iterable[str], **notes
    ) -> None:
        """Drop the partitions in ``labels`` and append ``df``. The others keep their files."""
        previous, dropped = self._current(), set(labels)
        if dropped and previous.get("patches"):
            raise ValueError(
                f"{self.folder} has patches, so its parts cannot be replaced singly"
            )
        parts = {
            label: paths
            for label, paths in previous["parts"].items()
            if label not in dropped
        }
        aligned_df = df.to(StructType.fromJson(previous["schema"]).toNullable())
        for label, paths in self._write(aligned_df, part, previous["notes"]).items():
            parts[label] = parts.get(label, []) + paths
        self._versions.add(
            {**previous, "parts": parts, "notes": previous["notes"] | notes}, previous
        )

    def append(self, df: DataFrame, part: Column | None = None, **notes) -> None:
        """Append ``df`` to the table. It must not contain a key that has been patched."""
        self.replace_parts(df, part, (), **notes)

    def patch(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        keep: Column | None = None,
        **notes,
    ) -> None:
        """Upsert rows by their non-null ``keys``; a row that fails ``keep`` deletes its key.

        Only the changes are written, and they are merged on read. The table is compacted every
        ``MAX_PATCHES`` patches, which suits small, frequent updates.
        """
        previous = self._current()
        written = self._write(
            to_patch_rows(changes, previous["number"], keep), None, previous["notes"]
        )
        patches = previous.get("patches", []) + written[_DEFAULT_PARTITION]
        manifest = {
            **previous,
            "keys": keys,
            "patches": patches,
            "notes": previous["notes"] | notes,
        }
        self._versions.add(manifest, previous)
        if len(patches) >= MAX_PATCHES:
            self.replace(self.read(), **self.notes)

    def limit_patches(self, max_rows: int) -> None:
        """Compact the table if its patches contain more than ``max_rows`` rows."""
        patches = self.patches()
        if patches and patches.row_count(self.folder.spark) > max_rows:
            self.replace(self.read(), **self.notes)

    def attach(self, path: str, schema: StructType, **notes) -> None:
        """Point the table at externally written Parquet files without copying them."""
        manifest = {
            "schema": schema.jsonValue(),
            "parts": {},
            "attached": path,
            "notes": notes,
        }
        self._versions.add(manifest, self._versions.latest())

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, including any still in progress."""
        data_dir = self.folder / "data"
        manifest_json = json.dumps(self._versions.latest())
        return [
            str(data_dir / write_id)
            for write_id in data_dir.names()
            if write_id not in manifest_json
        ]

    def new_data_folder(self) -> str:
        """Return a new, unused data path under this table."""
        return str(self.folder / "data" / uuid.uuid4().hex)

    def _current(self) -> dict:
        if manifest := self._versions.latest():
            return manifest
        raise MissingTableError(f"No table is stored at {self.folder}")

    def _rows(self, manifest: dict, parts: Iterable[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        df = self._scan(schema, self._paths(manifest, parts))
        if patches := self._patches(manifest):
            return patches.apply(df)
        return df

    def _patches(self, manifest: dict) -> Patches | None:
        paths = [f"{self.folder}/data/{path}" for path in manifest.get("patches", ())]
        return Patches(paths, manifest["keys"]) if paths else None

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        if paths:
            return spark.read.schema(schema).parquet(*paths)
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_columns)

    def _paths(self, manifest: dict, parts: Iterable[str] | None = None) -> list[str]:
        partition_paths = manifest["parts"]
        labels = partition_paths if parts is None else dict.fromkeys(parts)
        paths = [
            f"{self.folder}/data/{path}"
            for label in labels
            for path in partition_paths.get(label, ())
        ]
        return [manifest["attached"], *paths] if "attached" in manifest else paths

    def _write(
        self, df: DataFrame, part: Column | None, notes: dict
    ) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        sort_columns = notes.get("sorted_by", ())
        target = self.folder / "data" / write_id
        if part is None:
            (
                df.sortWithinPartitions(*sort_columns) if sort_columns else df
            ).write.parquet(str(target))
            return {_DEFAULT_PARTITION: [write_id]}
        # Rebalance to write few files per partition while splitting any too large for one task.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *sort_columns
        ).write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        partition_dirs = target.names(f"{_PARTITION_COLUMN}=*")
        return {
            name.partition("=")[2]: [f"{write_id}/{name}"] for name in partition_dirs
        }


class Warehouse:
    """A directory of tables, each named ``layer.table``. Layers are created on first write."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder).absolute()

    def table(self, name: str) -> Table:
        layer, table = name.split(".")
        return Table(self.folder / layer / table)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List every table that has a directory, even if it has no committed version."""
        layers = self.folder.names("[!_]*")
        return [
            f"{layer}.{table}"
            for layer in layers
            for table in (self.folder / layer).names()
        ]
