"""Document filters, nesting and payload parsing."""

import datetime as dt
import math

from strata.plans import workbooks

UTC = dt.timezone.utc


def test_invoice_sheet_fails_on_bad_cell(spark):
    header = ["NumeroFattura", "Tipologia", "Importo", "Iva", "IdCliente", "DataFattura"]
    rows = [("w.xlsx", "Fatture", 1, 0, header),
            ("w.xlsx", "Fatture", 1, 1, ["10", "sale", "1,5", None, "7", "1/3/2020"])]
    df = spark.createDataFrame(rows, "path string, sheet string, sheet_index int, row_no int, cells array<string>")
    out = workbooks.invoice_sheet(df).collect()
    assert [(r.numero_fattura, str(r.importo), r.iva, r.data_fattura.isoformat()) for r in out] == [
        (10, "1.5000", None, "2020-03-01")]
    bad = spark.createDataFrame(rows[:1] + [("w.xlsx", "Fatture", 1, 2, ["x1", "sale", "1", "4", "7", "1/3/2020"])],
                                df.schema)
    try:
        workbooks.invoice_sheet(bad).collect()
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "NumeroFattura" in str(e)
