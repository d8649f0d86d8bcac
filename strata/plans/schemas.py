"""Schemas and keys of the eight warehouse tables.

Bronze keeps every source field as nullable text, so nothing is converted
implicitly on landing. Silver types the orders; Gold holds the star schema,
where customer, city and product ids are integer surrogates (Silver keeps the
source text ids under the same names, so never join the layers on those names).
"""

from __future__ import annotations

from pyspark.sql import types as T

from strata.sources.tables import TableSpec

# The 21 text fields of a landed order line, in file order.
ORDER_FIELDS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
)
RETURN_FIELDS = ("returned", "order_id")
MEASURES = ("sales", "quantity", "discount", "profit")
MONEY = T.DecimalType(18, 4)
TEXT_LIMIT = 255


def _text(names, extra=()):
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names] + list(extra))


BRONZE_ORDERS = TableSpec(
    "bronze.orders", _text(ORDER_FIELDS, [T.StructField("file_name", T.StringType(), True)]))
BRONZE_RETURNS = TableSpec(
    "bronze.returns", _text(RETURN_FIELDS, [T.StructField("file_name", T.StringType(), True)]))

SILVER_SCHEMA = T.StructType([
    T.StructField("row_id", T.IntegerType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("ship_date", T.DateType(), False),
    T.StructField("ship_mode", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("customer_name", T.StringType(), False),
    *[T.StructField(n, T.StringType(), True) for n in
      ("segment", "country", "city", "state", "postal_code", "region")],
    T.StructField("product_id", T.StringType(), False),
    *[T.StructField(n, T.StringType(), True) for n in ("category", "sub_category", "product_name")],
    *[T.StructField(n, MONEY, False) for n in MEASURES],
])
SILVER_ORDERS = TableSpec("silver.orders", SILVER_SCHEMA, primary_key=("row_id",),
                          natural_key=("order_id", "product_id"))

DIM_CUSTOMER = TableSpec("gold.dim_customer", T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_id_origin", T.StringType(), False),
    T.StructField("customer_name", T.StringType(), True),
    T.StructField("segment", T.StringType(), True),
]), primary_key=("customer_id",), natural_key=("customer_id_origin",))

DIM_CITY = TableSpec("gold.dim_city", T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("city_origin", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("state", T.StringType(), True),
    T.StructField("postal_code", T.StringType(), False),
    T.StructField("region", T.StringType(), True),
]), primary_key=("city_id",), natural_key=("city_origin", "postal_code"))

DIM_PRODUCT = TableSpec("gold.dim_product", T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_id_origin", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("sub_category", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
]), primary_key=("product_id",), natural_key=("product_id_origin",))

DIM_DATE = TableSpec("gold.dim_date", T.StructType([
    T.StructField("id_date", T.IntegerType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("giorno", T.IntegerType(), False),
    T.StructField("mese", T.IntegerType(), False),
    T.StructField("anno", T.IntegerType(), False),
]), primary_key=("id_date",), natural_key=("date",))

FACT_SALES = TableSpec("gold.fact_sales", T.StructType([
    T.StructField("id_sales", T.LongType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("order_date", T.IntegerType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("city_id", T.LongType(), False),
    T.StructField("ship_date", T.IntegerType(), False),
    T.StructField("ship_mode", T.StringType(), True),
    *[T.StructField(n, MONEY, True) for n in MEASURES],
]), mode="append", primary_key=("id_sales",), natural_key=("order_id", "product_id"))

# The same table with the row id (as landed text) of the line each fact came from;
# NULL for facts written without it.
SOURCE_ROW = "source_row_id"
SOURCED_FACTS = TableSpec(
    FACT_SALES.name, T.StructType([*FACT_SALES.schema.fields, T.StructField(SOURCE_ROW, T.StringType(), True)]),
    FACT_SALES.mode, FACT_SALES.primary_key, FACT_SALES.natural_key)

PRODUCT_HISTORY = TableSpec("gold.product_history", T.StructType([
    T.StructField("product_id_origin", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("sub_category", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("valid_from_file", T.StringType(), False),
    T.StructField("valid_to_file", T.StringType(), True),
]), natural_key=("product_id_origin", "version"))

SEQUENCES = TableSpec("silver.sequences", T.StructType([
    T.StructField("accession", T.StringType(), True),
    T.StructField("sequence", T.StringType(), False),
    T.StructField("seq_length", T.IntegerType(), False),
    T.StructField("records", T.LongType(), False),
]), natural_key=("accession", "sequence"))

# Sales loaded month by month: one row per change of a fact, and the lines that were refused.
SALES_CHANGES = TableSpec("gold.sales_changes", T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField(SOURCE_ROW, T.StringType(), False),
    T.StructField("sales", MONEY, False),
    T.StructField("loaded_month", T.StringType(), False),
    T.StructField("returned_month", T.StringType(), True),
    T.StructField("month", T.StringType(), False),
]), mode="append", natural_key=("order_id", "product_id", "month"))
LINES_SET_ASIDE = TableSpec("silver.lines_set_aside", _text(
    ORDER_FIELDS, [T.StructField("file_name", T.StringType(), True), T.StructField("month", T.StringType(), True),
                   T.StructField("problems", T.ArrayType(T.StringType()), True)]), mode="append")

CUSTOMER_MASTER = TableSpec("gold.customer_master", T.StructType([
    T.StructField("person_id", T.StringType(), False),
    T.StructField("documents", T.LongType(), False),
    T.StructField("customer_ids", T.ArrayType(T.LongType()), False),
    T.StructField("nome", T.StringType(), True),
    T.StructField("cognome", T.StringType(), True),
    T.StructField("data_nascita", T.DateType(), True),
    T.StructField("regione_residenza", T.StringType(), True),
    T.StructField("indirizzo", _text(("via", "citta", "cap")), True),
    T.StructField("telefoni", T.ArrayType(T.StringType()), False),
    T.StructField("invoices", T.LongType(), False),
    T.StructField("invoiced", T.DoubleType(), False),
]), primary_key=("person_id",))

INVOICE_LEDGER = TableSpec("gold.invoice_ledger", T.StructType([
    T.StructField("numero_fattura", T.LongType(), False),
    T.StructField("records", T.LongType(), False),
    T.StructField("amounts", T.LongType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("id_cliente", T.LongType(), True),
    T.StructField("data_fattura", T.DateType(), True),
    T.StructField("tipologia", T.StringType(), True),
    T.StructField("importo", T.DoubleType(), True),
    T.StructField("iva", T.LongType(), True),
]), primary_key=("numero_fattura",))

WAREHOUSE_TABLES = (BRONZE_ORDERS, BRONZE_RETURNS, SILVER_ORDERS, DIM_CITY, DIM_CUSTOMER,
                    DIM_PRODUCT, DIM_DATE, FACT_SALES)
