"""File readers: strict delimited loads, sequence files and JSON documents."""

import json
import os

import pytest

from strata.operators.quality import CheckFailed
from strata.plans.bronze import read_landed_orders
from strata.plans.schemas import ORDER_FIELDS
from strata.plans.imports import birth_timestamps, customers_csv, customers_json, invoices_csv
from strata.sources import delimited
from strata.sources.sequences import fasta_records, genbank_records, sequence_library


def write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


HEADER = ";".join(ORDER_FIELDS)


def test_quoted_fields_crlf_and_file_names(spark, scratch):
    fields = ['1', '"a;""b"" é"'] + [""] * 19
    write(scratch, "orders_2019-03.csv", HEADER + "\r\n" + ";".join(fields) + "\r\n", newline="")
    row = read_landed_orders(spark, scratch).collect()[0]
    assert row.order_id == 'a;"b" é' and row.row_id == "1" and row.ship_mode is None
    assert row.file_name == "orders_2019-03.csv"


@pytest.mark.parametrize("count", [20, 22])
def test_wrong_field_count_fails_even_when_counting(spark, scratch, count):
    # made-up file whose second data line has a wrong number of fields
    write(scratch, "orders.csv", HEADER + "\n" + ";".join(["x"] * 21) + "\n" + ";".join(["y"] * count) + "\n")
    with pytest.raises(Exception):
        read_landed_orders(spark, scratch).count()


def test_unquoted_load_keeps_quote_characters(spark, scratch):
    from strata.sources.delimited import read_delimited
    from strata.plans.schemas import _text
    write(scratch, "r.csv", 'returned;order_id\nYes;"O-1"\nNo;O"2\n')
    plain = read_delimited(spark, scratch, _text(["returned", "order_id"]), quoted=False)
    assert sorted(r.order_id for r in plain.collect()) == ['"O-1"', 'O"2']
    quoted = read_delimited(spark, scratch, _text(["returned", "order_id"]))
    assert sorted(r.order_id for r in quoted.collect()) == ['O"2', "O-1"]


def test_line_break_inside_a_quoted_field(spark, scratch):
    # made-up line whose quoted order id holds a line break
    fields = ['1', '"two\nlines"'] + ["x"] * 19
    write(scratch, "orders.csv", HEADER + "\n" + ";".join(fields) + "\n")
    row = read_landed_orders(spark, scratch).collect()[0]
    assert row.order_id == "two\nlines" and row.profit == "x"


def test_blank_lines_fail_unless_quoted(spark, scratch):
    # made-up lines; the first file's blank line is part of a field
    line = ";".join(["x"] * 20)
    write(scratch, "a/o.csv", f'{HEADER}\n"1\n\n2";{line}\n')
    assert read_landed_orders(spark, f"{scratch}/a").collect()[0].row_id == "1\n\n2"
    for name, text in (("b", f"{HEADER}\n1;{line}\n\n2;{line}\n"), ("c", f'{HEADER}\n"1\n2";{line}\n\n2;{line}\n')):
        write(scratch, f"{name}/o.csv", text)
        with pytest.raises(CheckFailed, match="blank line"):
            read_landed_orders(spark, f"{scratch}/{name}")


def test_headerless_invoices_with_locale_values(spark, scratch):
    write(scratch, "f.csv", "1;sale;1234,5;22;7;Nord;01/03/2020;\n2;SALE ;;;8;Sud;1/3/2020;12\n")
    rows = sorted(invoices_csv(spark, scratch).collect())
    assert rows[0].importo == 1234.5 and rows[0].numero_fornitore is None
    assert rows[0].numero_fornitore_filled == 0 and rows[1].tipologia == "SALE "
    assert rows[1].iva is None and rows[1].data_fattura.isoformat() == "2020-03-01"
    write(scratch, "g.csv", "3;sale;1,0;2.5;9;X;01/03/2020;\n")
    with pytest.raises(Exception):
        invoices_csv(spark, scratch).collect()


def brute_fasta(text):
    """Plain Python FASTA parse: split at every '>', drop the first piece."""
    out = []
    for piece in text.split(">")[1:]:
        lines = piece.replace("\r", "").split("\n")
        seq_lines = lines[1:]
        out.append((lines[0].split(" ")[0], seq_lines[0] if seq_lines else "", "".join(seq_lines)))
    return out


def test_fasta_preamble_crlf_wrapping_and_empty_records(spark, scratch):
    # made-up sequence files for the test
    write(scratch, "a.fasta", "; comment\n>A1 x\nACGT\nGG\n>A2 y\n>A1 z\r\nTT\r\n", newline="")
    write(scratch, "b.fasta", ">B1\nCC\n")
    first = sorted(tuple(r) for r in fasta_records(spark, scratch).collect())
    assert first == [("a.fasta", "A1", "ACGT"), ("a.fasta", "A1", "TT"), ("a.fasta", "A2", ""),
                     ("b.fasta", "B1", "CC")]
    full = sorted(tuple(r) for r in fasta_records(spark, scratch, join_lines=True).collect())
    assert ("a.fasta", "A1", "ACGTGG", 6) in full and ("a.fasta", "A2", "", 0) in full


def test_fasta_and_genbank_on_landed_sequence_files(spark, data_dir, scratch):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.1", "sequence_files.parquet")).collect()
    expected_fasta, expected_gb = [], []
    for f in files:
        write(scratch, f.path, f.content, newline="")
        if f.format == "fasta":
            expected_fasta += [(f.path, a, s) for a, s, _ in brute_fasta(f.content)]
        else:
            for rec in f.content.replace("\r", "").split("\n//"):
                if "LOCUS" not in rec:
                    continue
                lines = rec.strip("\n").split("\n")
                version = next(l.split()[1] for l in lines if l.startswith("VERSION"))
                i = next(i for i, l in enumerate(lines) if l.startswith("DEFINITION"))
                parts = [lines[i][len("DEFINITION"):].strip()]
                for l in lines[i + 1:]:
                    if not l.startswith(" "):
                        break
                    parts.append(l.strip())
                text = " ".join(parts)
                expected_gb.append((f.path, version, text[:-1] if text.endswith(".") else text))
    fasta_root = os.path.join(scratch, "landing", "sequences", "fasta")
    got = sorted((os.path.join("landing/sequences/fasta", p), a, s)
                 for p, a, s in fasta_records(spark, fasta_root).collect())
    assert got == sorted(expected_fasta) and len(got) > 100
    gb = sorted(tuple(r) for r in genbank_records(spark, scratch).collect())
    assert gb == sorted(expected_gb)


def test_json_array_files_keep_nesting(spark, scratch):
    docs = [{"_id": "1", "id_cliente": 5, "nome": " Ann ", "cognome": None, "data_nascita": "1990-01-02",
             "regione_residenza": "Nord", "indirizzo": None, "telefoni": []},
            {"_id": "2", "id_cliente": None, "nome": "Bé", "cognome": "C", "data_nascita": None,
             "regione_residenza": None, "indirizzo": {"via": "V", "citta": None, "cap": "001"},
             "telefoni": ["1", "2"]}]
    write(scratch, "0.json", json.dumps(docs, indent=1))
    rows = {r["_id"]: r for r in customers_json(spark, scratch).collect()}
    assert rows["1"].nome == " Ann " and rows["1"].telefoni == [] and rows["1"].indirizzo is None
    assert rows["2"].indirizzo.cap == "001" and rows["2"].telefoni == ["1", "2"]


def test_customer_text_columns_keep_their_digits(spark, scratch):
    write(scratch, "c.csv", "NumeroCliente;Nome;DataNascita;Regione;Note\n7;007;1990-01-02;01;x\n")
    row = customers_csv(spark, scratch).collect()[0]
    assert (row.numero_cliente, row.nome, row.regione, str(row.data_nascita)) == (7, "007", "01", "1990-01-02")


def test_birth_timestamps_reject_other_layouts(spark):
    good = spark.createDataFrame([("a", "1990-01-02"), ("b", None)], "_id string, data_nascita string")
    assert [r.anno_nascita for r in birth_timestamps(good).orderBy("_id").collect()] == [1990, None]
    for text in ("01/03/2017", "2017-02-30"):
        with pytest.raises(Exception, match="data_nascita"):
            birth_timestamps(spark.createDataFrame([("a", text)], "_id string, data_nascita string")).collect()


def test_a_cut_off_genbank_record_is_left_out(spark, scratch):
    # made-up records; the last one has no end line
    record = "LOCUS       X{0}\nDEFINITION  thing {0}.\nVERSION     X{0}.1\n"
    write(scratch, "g.gb", record.format(1) + "//\n" + record.format(2) + "//\n" + record.format(3))
    assert sorted(map(tuple, genbank_records(spark, scratch).select("record_id", "description").collect())) == [
        ("X1.1", "thing 1"), ("X2.1", "thing 2")]


def test_sequence_library_merges_formats(spark, tmp_path):
    # made-up sequences: one record in both formats, one without VERSION and ORIGIN, one cut off
    (tmp_path / "fasta").mkdir()
    (tmp_path / "genbank").mkdir()
    (tmp_path / "fasta" / "a.fasta").write_text("; comment\n>A.1 first\nacgt\nAC\n>A.1 other\nTTT\n>B.1\n")
    (tmp_path / "genbank" / "a.gb").write_bytes(
        b"LOCUS x\r\nVERSION     A.1\r\nORIGIN\r\n        1 acg tac\r\n//\r\n"
        b"LOCUS y\r\nDEFINITION  none\r\n//\r\nLOCUS z\r\nVERSION     C.1\r\nORIGIN\r\n 1 ggg\r\n")
    found = sequence_library(spark, str(tmp_path / "fasta"), str(tmp_path / "genbank"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("A.1", "ACGTAC", 6, 2), ("A.1", "TTT", 3, 1), ("B.1", "", 0, 1), (None, "", 0, 1)], key=str)


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, scratch):
    # made-up lines; one file name needs escaping in a URL
    write(scratch, "landed/a b.csv", 'x;y\n1;"two\nlines"\n2;q\n')
    write(scratch, "landed/c.csv", 'x;y\n3;"a;b"\n4;""""\n')
    whole = delimited.files_with_line_breaks(spark, f"{scratch}/landed")
    assert [p.rsplit("/", 1)[1] for p in whole] == ["a b.csv"]
    got = delimited.read_named_columns(spark, f"{scratch}/landed", ["y", "x"])
    assert sorted(map(tuple, got.collect())) == [('"', "4"), ("a;b", "3"), ("q", "2"), ("two\nlines", "1")]
