"""Shared text rules: white space is the six ASCII characters, and only A-Z are lower-cased."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.session import ship_package

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else; pure ASCII texts take the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def digest(*parts: Column) -> Column:
    """128-bit key of the parts (NULL differs from any value)."""
    tagged = [F.coalesce(F.concat(F.lit("="), p.cast("string")), F.lit("-")) for p in parts]
    return F.unhex(F.md5(F.concat_ws("\x00", *tagged)))


def add_columns(df: DataFrame, text: str, fields: T.StructType,
                start: Callable[[], Callable[[list], list[list]]], rows: int = 256) -> DataFrame:
    """``df`` with ``fields`` computed from one column by Python, in Arrow batches.

    ``start`` runs once per task and returns the function that maps a list of
    values to one list per field. At most ``rows`` rows are worked on at a time,
    so memory follows the longest texts of a slice, not the partition. Columns
    of ``df`` named like one of ``fields`` are replaced.
    """
    ship_package(df.sparkSession)
    names = set(fields.fieldNames())
    kept = [f for f in df.schema.fields if f.name not in names]
    out = T.StructType([*kept, *fields.fields])
    types = to_arrow_schema(fields).types
    source = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias("_value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = compute(part.column(part.num_columns - 1).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=out.fieldNames())

    return source.mapInArrow(run, out)
