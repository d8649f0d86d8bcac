"""Delimited text readers: strict all-text loads and locale-aware typed reads.

Strict loads read every field as text with an explicit schema and fail on the
first line with a wrong field count. Decimal commas and day-first dates are not
left to the CSV reader (with a decimal schema it reads ``1,5`` as 15); they are
read as text and converted with :mod:`strata.functions.convert`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.quality import CheckFailed


def _reader(spark: SparkSession, sep: str, header: bool, multiline: bool, quoted: bool = True):
    reader = (spark.read.option("sep", sep).option("header", header).option("encoding", "UTF-8")
              .option("multiLine", multiline))
    if quoted:
        # doubled quotes inside a quoted field stand for one quote
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    return reader


def read_delimited(spark: SparkSession, folder: str | list[str], schema: StructType, header: bool = True,
                   sep: str = ";", strict: bool = True, multiline: bool = False,
                   quoted: bool = True, file_name_column: str | None = None) -> DataFrame:
    """Read delimited files positionally under ``schema``.

    ``strict`` fails the read on a line with too few or too many fields, also
    when a query reads only some columns (CSV column pruning is off for it).
    Files are split across tasks unless ``multiline`` allows line breaks inside
    quoted fields; such files are read by one task each.
    """
    reader = _reader(spark, sep, header, multiline, quoted).schema(schema)
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if strict:
        # parse every field even when a query needs none, so the field count is always checked
        reader = reader.option("columnPruning", False)
    df = reader.csv(folder)
    if file_name_column:
        df = df.withColumn(file_name_column, F.col("_metadata.file_name"))
    return df


def files_with_line_breaks(spark: SparkSession, folder: str) -> set[str]:
    """Paths of the files in which a quoted field holds a line break; fails on a blank line outside quotes.

    The CSV reader skips blank lines silently, so they are looked for here, in
    one pass over the lines. A line with an odd number of quotes opens or closes
    a field that spans lines; only such files with blank lines are read whole.
    """
    line, file = F.col("value"), F.col("_metadata.file_path").alias("file")
    blank = F.trim(F.translate(line, "\t\r", "  ")) == ""
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    found = (spark.read.text(folder).select(file, blank.alias("blank"), odd.alias("odd")).where("blank or odd")
             .groupBy("file").agg(F.bool_or("blank").alias("blank"), F.bool_or("odd").alias("spans")).collect())
    failed = [r.file for r in found if r.blank and not r.spans]
    if unsure := [r.file for r in found if r.blank and r.spans]:
        outside = F.regexp_replace("value", '"[^"]*"', "q")
        whole = spark.read.text([_path(f) for f in unsure], wholetext=True)
        failed += [r.file for r in whole.where(outside.rlike(r"(^|\n)[ \t\r]*\n|\n[ \t\r]+\z")).select(file).collect()]
    if failed:
        raise CheckFailed("blank line in delimited file", [{"file": f} for f in sorted(failed)[:5]])
    return {_path(r.file) for r in found if r.spans}


def _path(url: str) -> str:
    """A file's path as readers take it; Spark reports it with escapes, and an empty host in two ways."""
    return unquote(url).replace(":///", ":/", 1)


def read_splitting(spark: SparkSession, folder: str, read: Callable[[str | list[str], bool], DataFrame]) -> DataFrame:
    """``read(files, multiline)`` over a folder, with ``multiline`` only for the files that need it.

    A file with a line break inside quotes is read by one task; the others are
    split across tasks.
    """
    whole = files_with_line_breaks(spark, folder)
    if not whole:
        return read(folder, False)
    split = [f for f in map(_path, spark.read.text(folder).inputFiles()) if f not in whole]
    parts = [read(sorted(whole), True)] + ([read(split, False)] if split else [])
    return reduce(DataFrame.unionByName, parts)


def read_named_columns(spark: SparkSession, folder: str, columns: Sequence[str],
                       sep: str = ";") -> DataFrame:
    """Headered files: keep ``columns`` by header name, every field read as text."""
    def read(files: str | list[str], multiline: bool) -> DataFrame:
        return _reader(spark, sep, header=True, multiline=multiline).option("mode", "FAILFAST").csv(files).select(*columns)

    return read_splitting(spark, folder, read)


def read_headerless(spark: SparkSession, folder: str, names: Sequence[str],
                    sep: str = ";") -> DataFrame:
    """Headerless files with supplied column names; every field read as text."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": "string", "nullable": True, "metadata": {}} for n in names]})
    return read_delimited(spark, folder, schema, header=False, strict=True)
