"""Reader for a directory of source data."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardmart.schemas import ALIAS_COLUMNS, SCHEMAS, SOURCE_COLUMNS
from cardmart.sources.csv_files import read_raw_csv
from cardmart.sources.files import Location
from cardmart.sources.vocabulary import default_aliases


class SourceFolder:
    """Reads the four sources, the label aliases and any feeds from one directory.

    A source such as ``users`` is either CSV (``users*.csv``: files or directories of files) or the
    all-string Parquet table ``raw_users.parquet``. Feeds are Parquet tables named as in
    ``cardmart.schemas.SCHEMAS``.
    """

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder).absolute()

    def parquet_path(self, table_name: str) -> str:
        return str(self.folder / f"{table_name}.parquet")

    def csv_paths(self, source: str) -> list[str]:
        names = self.folder.names(f"{source}*.{{csv,csv.gz,csv.bz2}}")
        return [str(self.folder / name) for name in names]

    def fingerprint(self, source: str) -> str | None:
        """Hash a source's file paths, sizes and modification times; return None if it is absent."""
        table_path = self.parquet_path(
            f"raw_{source}" if source in SOURCE_COLUMNS else source
        )
        locations = [
            Location(self.spark, path)
            for path in self.csv_paths(source) or [table_path]
        ]
        file_stats = [
            location.file_stamps() for location in locations if location.exists()
        ]
        if not file_stats and source not in SOURCE_COLUMNS:
            # When there is user data to clean, a missing alias table selects the built-in aliases.
            return self.fingerprint("users") and "built-in"
        return (
            hashlib.sha256(repr(file_stats).encode()).hexdigest()
            if file_stats
            else None
        )

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.parquet_path(name))

    def raw(self, source: str) -> DataFrame:
        """Read one of the four sources as strings, preferring CSV files over Parquet."""
        table_name = f"raw_{source}"
        if paths := self.csv_paths(source):
            numbered = "row_no" in SCHEMAS[table_name].names
            return read_raw_csv(self.spark, paths, SOURCE_COLUMNS[source], numbered)
        return self.table(table_name)

    def aliases(self) -> DataFrame:
        """Read the directory's ``label_aliases``, falling back to the built-in aliases."""
        if paths := self.csv_paths("label_aliases"):
            return read_raw_csv(self.spark, paths, ALIAS_COLUMNS)
        if (self.folder / "label_aliases.parquet").exists():
            return self.table("label_aliases")
        return default_aliases(self.spark)
