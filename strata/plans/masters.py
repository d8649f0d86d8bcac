"""Master records built from documents that repeat: one per person, and one per invoice number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.documents import customer_identities
from strata.plans.schemas import CUSTOMER_MASTER, INVOICE_LEDGER
from strata.plans.workbooks import invoice_sheet
from strata.session import scratch_path
from strata.sources.tables import Warehouse


def _number(c: str) -> Column:
    """The amount, NULL instead of NaN."""
    return F.when(~F.isnan(c), F.col(c))


def _listed(rows: DataFrame, value: str, name: str) -> DataFrame:
    """The distinct non-null values of each person, ascending; repeats go before the lists are built."""
    found = rows.select("person_id", F.col(value).alias("v")).where("v is not null").distinct()
    return found.groupBy("person_id").agg(F.sort_array(F.collect_list("v")).alias(name))


def customer_master(warehouse: Warehouse, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Write and return one record per person, as :func:`customer_identities` tells persons apart.

    A field comes from the person's document with the greatest ``_id`` that has
    it; ids and phone numbers of all documents are listed. Of invoices sent again
    the one with the greatest ``_id`` counts. NULL and NaN amounts add nothing.
    """
    path = scratch_path(warehouse.spark, "identified-customers")
    customer_identities(customers).drop("documents").join(customers, "_id").write.parquet(path)
    docs = warehouse.spark.read.parquet(path)
    fields = ("nome", "cognome", "data_nascita", "regione_residenza", "indirizzo")
    latest = [F.max(F.when(F.isnotnull(c), F.struct("_id", c)))[c].alias(c) for c in fields]
    people = docs.groupBy("person_id").agg(F.count("*").alias("documents"), *latest)
    phones = _listed(docs.select("person_id", F.explode("telefoni").alias("phone")), "phone", "telefoni")

    # invoices without a number are groups of their own, not one large group
    own = F.when(F.isnull("id_fattura"), F.col("_id")).alias("own")
    sent = (invoices.groupBy("id_fattura", own).agg(F.max(F.struct("_id", "id_cliente", "importo")).alias("doc"))
            .select("doc.*").groupBy("id_cliente").agg(F.count("*").alias("n"), F.sum(_number("importo")).alias("amount")))
    owners = docs.where("id_cliente is not null").select("id_cliente", "person_id").distinct()
    billed = (sent.join(owners, "id_cliente").groupBy("person_id")
              .agg(F.sum("n").alias("invoices"), F.sum("amount").alias("invoiced")))

    whole = people
    for part in (_listed(docs, "id_cliente", "customer_ids"), phones, billed):
        whole = whole.join(part, "person_id", "left")
    empty = {"customer_ids": F.array().cast("array<bigint>"), "telefoni": F.array().cast("array<string>"),
             "invoices": F.lit(0), "invoiced": F.lit(0.0)}
    with warehouse.begin() as writes:
        out = writes.write(CUSTOMER_MASTER, whole.withColumns({c: F.coalesce(c, v) for c, v in empty.items()}))
        writes.commit(step="customer_master")
    return out


CUSTOMER_MASTER_SQL = """
with docs as (select i.person_id, c.* from identities i join customer_docs c using (_id)),
latest as (
  select * from invoice_docs
  qualify id_fattura is null or row_number() over (partition by id_fattura order by _id desc) = 1),
billed as (
  select person_id, count(*) as invoices, coalesce(sum(importo) filter (where not isnan(importo)), 0) as invoiced
  from latest join (select distinct person_id, id_cliente from docs) using (id_cliente) group by person_id),
phones as (
  select person_id, list(distinct phone order by phone) as telefoni
  from (select person_id, unnest(telefoni) as phone from docs) where phone is not null group by person_id)
select person_id, count(*) as documents,
       coalesce(list(distinct id_cliente order by id_cliente) filter (where id_cliente is not null), []) as customer_ids,
       arg_max(nome, _id) as nome, arg_max(cognome, _id) as cognome, arg_max(data_nascita, _id) as data_nascita,
       arg_max(regione_residenza, _id) as regione_residenza, arg_max(indirizzo, _id) as indirizzo,
       coalesce(any_value(p.telefoni), []) as telefoni, coalesce(any_value(b.invoices), 0) as invoices,
       coalesce(any_value(b.invoiced), 0) as invoiced
from docs left join phones p using (person_id) left join billed b using (person_id) group by person_id
"""


def invoice_ledger(warehouse: Warehouse, invoices: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Write and return one typed entry per invoice number of the documents and all workbooks.

    A document goes before a workbook row, then the greatest ``_id`` (or path and
    row) counts. ``amounts`` above 1 shows that the records of a number disagree.
    A workbook cell that does not convert fails the load, in rows without a number too.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("data_fattura") / 86_400).cast("int"))  # in UTC
    kind = F.lower(F.trim("tipologia")).alias("tipologia")
    documents = invoices.select(
        F.col("id_fattura").alias("numero_fattura"), F.lit(1).alias("rank"), F.col("_id").alias("place"),
        F.lit(0).alias("row_no"), F.lit("documents").alias("source"), "id_cliente", day.alias("data_fattura"), kind,
        _number("importo").alias("importo"), "iva")
    sheets = invoice_sheet(workbook_rows).select(
        "numero_fattura", F.lit(0).alias("rank"), F.col("path").alias("place"), "row_no",
        F.lit("workbooks").alias("source"), "id_cliente", "data_fattura", kind, F.col("importo").cast("double"), "iva")
    records = documents.unionByName(sheets)
    values = records.columns[1:]
    # counting, not filtering, the numbers lets every row be read and so checked
    entries = (records.groupBy("numero_fattura", "importo").agg(
                   F.count("numero_fattura").alias("records"), F.max(F.struct(*values)).alias("entry"))
               .groupBy("numero_fattura").agg(F.sum("records").alias("records"), F.count("importo").alias("amounts"),
                                              F.max("entry").alias("entry")).where("records > 0"))
    with warehouse.begin() as writes:
        out = writes.write(INVOICE_LEDGER, entries.select("numero_fattura", "records", "amounts", "entry.*"))
        writes.commit(step="invoice_ledger")
    return out


INVOICE_LEDGER_SQL = """
with records as (
  select id_fattura as numero_fattura, 1 as rank, _id as place, 0 as row_no, 'documents' as source, id_cliente,
         cast(timezone('UTC', data_fattura) as date) as data_fattura, lower(trim(tipologia)) as tipologia,
         case when not isnan(importo) then importo end as importo, iva
  from invoice_docs
  union all
  select cast(trim(cells[1]) as bigint), 0, path, row_no, 'workbooks', cast(trim(cells[5]) as bigint),
         cast(strptime(cells[6], '%d/%m/%Y') as date), lower(trim(cells[2])),
         cast(cast(replace(cells[3], ',', '.') as decimal(18,4)) as double), cast(trim(cells[4]) as bigint)
  from workbook_rows where sheet = 'Fatture' and row_no >= 1)
select numero_fattura, count(*) over number as records,
       (select count(distinct importo) from records s where s.numero_fattura = r.numero_fattura) as amounts,
       source, id_cliente, data_fattura, tipologia, importo, iva
from records r where numero_fattura is not null
window number as (partition by numero_fattura)
qualify row_number() over (partition by numero_fattura order by rank desc, place desc, row_no desc) = 1
"""
