"""Parsing and validation of strictly typed columns, where any invalid value rejects the row."""

import functools
import operator
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.evaluation import with_columns_once


@dataclass(frozen=True)
class StrictColumns:
    """Parsing and validation rules for the strictly typed columns of a source.

    Attributes:
        readers: Column names mapped to functions that parse the string, returning null on failure.
        required: Columns in which a null also rejects the row.
        may_be_empty: Columns in which an empty string is treated as null.
    """

    readers: Mapping[str, Callable[[Column], Column]]
    required: Collection[str] = ()
    may_be_empty: Collection[str] = ()

    def read(self, raw_df: DataFrame) -> DataFrame:
        """Parse the columns into the struct ``typed``, which the other methods require."""
        parsed_cols = {
            f"_{name}": parse(F.col(name)) for name, parse in self.readers.items()
        }
        typed_struct = F.struct(
            *(F.col(f"_{name}").alias(name) for name in self.readers)
        )
        return with_columns_once(raw_df, parsed_cols).select(
            *raw_df.columns, typed_struct.alias("typed")
        )

    def is_bad(self, name: str) -> Column:
        """Return whether the given column fails validation."""
        is_unparsed = F.col("typed")[name].isNull()
        if name in self.required:
            return is_unparsed
        if name in self.may_be_empty:
            return is_unparsed & F.col(name).isNotNull() & (F.col(name) != "")
        return is_unparsed & F.col(name).isNotNull()

    def is_rejected(self) -> Column:
        """Return whether any column fails validation."""
        return functools.reduce(operator.or_, map(self.is_bad, self.readers))

    def reason(self) -> Column:
        """Text such as ``unreadable: date, amount`` for a rejected row, else null."""
        invalid_names = F.concat_ws(
            ", ", *(F.when(self.is_bad(name), name) for name in self.readers)
        )
        return F.when(
            self.is_rejected(), F.concat(F.lit("unreadable: "), invalid_names)
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the rows that pass validation."""
        return parsed_df.filter(~self.is_rejected())

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with their raw values and a ``reason``."""
        return (
            parsed_df.filter(self.is_rejected())
            .withColumn("reason", self.reason())
            .drop("typed")
        )
