"""Imports of side sources landed as files: customer and invoice exports, JSON documents.

Locale-specific values (decimal commas, day-first dates) are read as text and
converted with the shared converters; integer fields keep NULLs, and a value
that is present but not a whole number fails the read instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.convert import (cell_number, comma_to_dot, day_first_date, fill_null_integer,
                                      iso_timestamp, whole_number)
from strata.plans.workbooks import strict
from strata.sources.delimited import read_headerless, read_named_columns

CUSTOMER_COLUMNS = ("NumeroCliente", "Nome", "DataNascita", "Regione")
INVOICE_NAMES = ("NumeroFattura", "Tipologia", "Importo", "Iva", "IdCliente", "ResidenzaCliente",
                 "DataFattura", "NumeroFornitore")


def customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Named columns of headered ``;`` customer files; only the number and the date are converted."""
    df = read_named_columns(spark, folder, CUSTOMER_COLUMNS)
    number, born = whole_number("NumeroCliente"), iso_timestamp("DataNascita").cast("date")
    return df.select(strict(number, F.col("NumeroCliente"), "NumeroCliente").alias("numero_cliente"),
                     F.col("Nome").alias("nome"),
                     strict(born, F.col("DataNascita"), "DataNascita").alias("data_nascita"),
                     F.col("Regione").alias("regione"))


def birth_timestamps(customers: DataFrame) -> DataFrame:
    """Customers' birth dates from ISO text to timestamps, with the year; any other layout fails the job."""
    born = strict(iso_timestamp("data_nascita"), F.col("data_nascita"), "data_nascita")
    return customers.select("_id", born.alias("data_nascita")).withColumn("anno_nascita", F.year("data_nascita"))


def invoices_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless ``;`` invoice files with supplied names, decimal commas and day-first dates."""
    raw = read_headerless(spark, folder, INVOICE_NAMES)

    def integer(name: str):
        return strict(whole_number(name), F.col(name), name)

    amount = cell_number(comma_to_dot("Importo"))
    supplier = integer("NumeroFornitore")
    return raw.select(
        integer("NumeroFattura").alias("numero_fattura"),
        F.col("Tipologia").alias("tipologia"),
        strict(amount, F.col("Importo"), "Importo").alias("importo"),
        integer("Iva").alias("iva"),
        integer("IdCliente").alias("id_cliente"),
        F.col("ResidenzaCliente").alias("residenza_cliente"),
        strict(day_first_date("DataFattura"), F.col("DataFattura"), "DataFattura").alias("data_fattura"),
        supplier.alias("numero_fornitore"),
        fill_null_integer(supplier).alias("numero_fornitore_filled"))


CUSTOMER_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("cognome", T.StringType()),
    T.StructField("data_nascita", T.StringType()),
    T.StructField("regione_residenza", T.StringType()),
    T.StructField("indirizzo", T.StructType([T.StructField(n, T.StringType()) for n in ("via", "citta", "cap")])),
    T.StructField("telefoni", T.ArrayType(T.StringType())),
])


def customers_json(spark: SparkSession, folder: str, schema: T.StructType = CUSTOMER_DOC_SCHEMA) -> DataFrame:
    """Documents from JSON files that each hold one array; nested values stay nested.

    An array file is parsed whole by one task, so land documents in many files.
    """
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
            .option("recursiveFileLookup", True).json(folder))


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields as top-level columns named by their dotted path; lists stay lists."""
    def leaves(schema: T.StructType, prefix: tuple[str, ...]):
        for f in schema.fields:
            path = prefix + (f.name,)
            if isinstance(f.dataType, T.StructType):
                yield from leaves(f.dataType, path)
            else:
                yield path
    cols = []
    for path in leaves(df.schema, ()):
        ref = F.col(".".join(f"`{p}`" for p in path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


# Customer documents with the address object spread into dotted columns.
CUSTOMER_DOCS_FLAT_SQL = """
select _id, id_cliente, nome, cognome, data_nascita, regione_residenza,
       indirizzo.via as "indirizzo.via", indirizzo.citta as "indirizzo.citta", indirizzo.cap as "indirizzo.cap",
       telefoni
from customer_docs
"""
