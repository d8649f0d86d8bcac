"""Which fields landed API payloads hold, whatever their shape."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_LAST_VALUE_COUNTS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _repeated_names(spark: SparkSession):
    """While open, JSON objects may repeat a name; the last value counts."""
    before = spark.conf.get(_LAST_VALUE_COUNTS)
    spark.conf.set(_LAST_VALUE_COUNTS, "true")
    try:
        yield
    finally:
        spark.conf.set(_LAST_VALUE_COUNTS, before)


def whole_json(text: Column) -> Column:
    """An object with the value of JSON ``text`` as ``v``; NULL if it is not valid JSON from end to end.

    The parser ignores what follows a value. Only text that is one value parses
    both as an object's field and as an array's element.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), as_field)


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    name = F.schema_of_variant(value)
    return (F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name == "VOID", "null").otherwise("number"))


def field_inventory(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Every path and type that occurs in a column of JSON texts.

    A path lists the field names from the top, with NULL for a step into an
    array. ``payloads`` counts the rows that hold such a value, ``occurrences``
    the values. A text that is missing or not valid JSON counts once, at the
    top, as ``invalid``. Values are opened level by level, all rows at once, and
    counted per row before they are shuffled by path.
    """
    spark = payloads.sparkSession
    checkpoint_dir(spark)
    with _repeated_names(spark):
        level = payloads.select(F.monotonically_increasing_id().alias("row"), F.lit(None).cast("array<string>").alias("path"),
                                whole_json(F.col(column)).alias("value")).checkpoint()
    invalid = level.where("value is null").select("row", F.array().cast("array<string>").alias("path"), F.lit("invalid").alias("type"))
    found = [invalid]
    level = level.where("value is not null")
    while not level.isEmpty():
        # the first step leads from the wrapping object to the payload itself
        path = F.when(F.col("path").isNull(), F.array().cast("array<string>")).otherwise(F.concat("path", F.array("key")))
        inner = level.withColumnRenamed("value", "outer").lateralJoin(spark.tvf.variant_explode(F.col("outer").outer()))
        opened = inner.select("row", path.alias("path"), "value", json_type(F.col("value")).alias("type"))
        opened = opened.checkpoint()
        found.append(opened.drop("value"))
        level = opened.where(F.col("type").isin("object", "array")).drop("type")
    per_row = [f.groupBy("row", "path", "type").agg(F.count("*").alias("n")) for f in found]
    return reduce(DataFrame.unionByName, per_row).groupBy("path", "type").agg(
        F.count("*").alias("payloads"), F.sum("n").alias("occurrences"))
