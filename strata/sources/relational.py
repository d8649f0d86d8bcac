"""Relational sources read over JDBC, filtered and split at the source.

The filter is part of the query the database runs, so only matching rows
travel; a numeric column splits the read into ``partitions`` range queries that
executors run in parallel. Credentials and URLs come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               where: str | None = None, split_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Rows of ``table`` matching the SQL condition ``where``.

    With ``split_column`` and bounds, the read is split into ``partitions``
    parallel range queries (the bounds only shape the split; no row is dropped).
    """
    source = f"(select * from {table} where {where}) filtered" if where else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split_column and lower is not None and upper is not None and partitions > 1:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def region_customers(spark: SparkSession, url: str, properties: dict[str, str],
                     region: str, table: str = "Clienti") -> DataFrame:
    """Customers of one region, with the birth date parsed as a date."""
    quoted = region.replace("'", "''")
    df = read_table(spark, url, table, properties, where=f"RegioneResidenza = '{quoted}'")
    return df.select(F.col("IdCliente").cast("bigint").alias("id_cliente"), F.col("Nome").alias("nome"),
                     F.col("Cognome").alias("cognome"), F.col("DataNascita").cast("date").alias("data_nascita"),
                     F.col("RegioneResidenza").alias("regione_residenza"))
