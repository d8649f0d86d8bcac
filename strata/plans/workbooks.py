"""Workbook sheets, read from decoded cells (one row per sheet row).

A sheet is selected by name and its columns by letter position; typed columns
are converted with the shared converters. Conversions that must not fail
silently use ``raise_error`` inside the projection, so a bad cell fails the
job without an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.convert import cell_number, comma_decimal, day_first_date, whole_number


def cell(letter: str) -> Column:
    """The cell in column ``letter`` (A, B, ...) of the row; NULL if the row is shorter."""
    position = ord(letter.upper()) - ord("A") + 1
    return F.try_element_at(F.col("cells"), F.lit(position))


def strict(value: Column, raw: Column, what: str) -> Column:
    """``value``, failing the job when a non-empty ``raw`` cell did not convert."""
    bad = raw.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), raw))).otherwise(value)


def data_rows(rows: DataFrame, sheet: str) -> DataFrame:
    """Rows below the header of every sheet named exactly ``sheet``."""
    return rows.where((F.col("sheet") == F.lit(sheet)) & (F.col("row_no") >= 1))


def price_list(rows: DataFrame, sheet: str = "Tabelle1") -> DataFrame:
    """Columns A-D and F of each workbook's price list."""
    return data_rows(rows, sheet).select(
        "path", "row_no",
        cell("A").alias("codice"), cell("B").alias("descrizione"),
        cell_number(cell("C")).alias("prezzo"),
        whole_number(cell("D")).alias("giacenza"),
        whole_number(cell("F")).alias("fornitore"))


def sheet_counts(rows: DataFrame) -> DataFrame:
    """Every sheet of every workbook with its position and number of data rows."""
    return rows.groupBy("path", "sheet").agg(
        F.min("sheet_index").alias("sheet_index"),
        F.count_if(F.col("row_no") >= 1).alias("data_rows"))


WORKBOOK_SHEET_COUNTS_SQL = """
select path, sheet, min(sheet_index) as sheet_index, count(*) filter (where row_no >= 1) as data_rows
from workbook_rows group by path, sheet
"""


def invoice_sheet(rows: DataFrame, sheet: str = "Fatture") -> DataFrame:
    """The invoice sheet of every workbook, typed; a bad non-empty cell fails the job."""
    def typed(letter, conv, what):
        return strict(conv(cell(letter)), cell(letter), what)
    return data_rows(rows, sheet).select(
        "path", "row_no",
        typed("A", whole_number, "NumeroFattura").alias("numero_fattura"),
        cell("B").alias("tipologia"),
        typed("C", comma_decimal, "Importo").alias("importo"),
        typed("D", whole_number, "Iva").alias("iva"),
        typed("E", whole_number, "IdCliente").alias("id_cliente"),
        typed("F", day_first_date, "DataFattura").alias("data_fattura"))


# Expected-result SQL over ``workbook_rows`` (lists are 1-based; a missing cell is NULL).
WORKBOOK_SHEET_READ_SQL = """
select path, row_no, cells[1] as codice, cells[2] as descrizione, try_cast(cells[3] as double) as prezzo,
       try_cast(trim(cells[4]) as bigint) as giacenza, try_cast(trim(cells[6]) as bigint) as fornitore
from workbook_rows where sheet = 'Tabelle1' and row_no >= 1
"""

WORKBOOK_INVOICES_SQL = """
select path, row_no, cast(trim(cells[1]) as bigint) as numero_fattura, cells[2] as tipologia,
       cast(replace(cells[3], ',', '.') as decimal(18,4)) as importo, cast(trim(cells[4]) as bigint) as iva,
       cast(trim(cells[5]) as bigint) as id_cliente, cast(strptime(cells[6], '%d/%m/%Y') as date) as data_fattura
from workbook_rows where sheet = 'Fatture' and row_no >= 1
"""
