"""Bronze: landed order and return files copied as all-text tables.

Every field is read as nullable text so nothing is converted implicitly; the
only checks are structural (field count, 255-character limit). A malformed line
aborts the write job (FAILFAST), and over-long values are found on the written
Parquet before the commit, so a failed load leaves the previous Bronze intact.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import CheckFailed, too_long
from strata.plans.schemas import (BRONZE_ORDERS, BRONZE_RETURNS, ORDER_FIELDS, RETURN_FIELDS,
                                    TEXT_LIMIT, _text)
from strata.sources.delimited import read_delimited, read_splitting
from strata.sources.tables import Warehouse


def _read_landed(spark: SparkSession, folder: str, fields) -> DataFrame:
    return read_splitting(spark, folder, lambda files, multiline: read_delimited(
        spark, files, _text(fields), header=True, strict=True, multiline=multiline, file_name_column="file_name"))


def read_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``;`` order files (UTF-8, header row, quoted fields) with their file name.

    Files are split across tasks, but for those in which a quoted field holds a
    line break: each of them is read by one task. A blank line fails the read.
    """
    return _read_landed(spark, folder, ORDER_FIELDS)


def read_landed_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _read_landed(spark, folder, RETURN_FIELDS)


def _length_check(written: DataFrame, columns, name: str) -> None:
    too = reduce(operator.or_, [F.length(c) > TEXT_LIMIT for c in columns])
    if written.where(too).limit(1).count():
        rows = too_long(written, columns, ["file_name"], TEXT_LIMIT).limit(3).collect()
        raise CheckFailed(f"{name} text longer than {TEXT_LIMIT}", [r.asDict() for r in rows])


def load_bronze(warehouse: Warehouse, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Replace both Bronze tables in one commit; raise and keep the old ones on any bad line."""
    with warehouse.begin() as writes:
        written_orders = writes.write(BRONZE_ORDERS, orders)
        _length_check(written_orders, ORDER_FIELDS, "bronze orders")
        written_returns = writes.write(BRONZE_RETURNS, returns)
        _length_check(written_returns, RETURN_FIELDS, "bronze returns")
        writes.commit(step="load_bronze")
    return warehouse.read(BRONZE_ORDERS)


# Expected-result SQL: Bronze orders equal the landed lines' 21 fields and file name.
BRONZE_ORDERS_SQL = "select " + ", ".join(ORDER_FIELDS) + ", file_name from order_lines_raw"
