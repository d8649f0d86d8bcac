import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.convert import (cell_number, comma_decimal, date_key, day_first_date, fill_null_integer,
                                      folded, integer_text, iso_timestamp, sentinel_to_null, whole_number)


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_comma_decimal_rounds_half_up_and_rejects_other_forms(spark):
    got = _one(spark, comma_decimal, ["1,5", "1,23455", "-3,6188", "1.234,56", "1e3",
                                       "100000000000000", " 1,5", "+1", None, "7"])
    assert got == [Decimal("1.5000"), Decimal("1.2346"), Decimal("-3.6188"), None, None, None,
                   None, None, None, Decimal("7.0000")]


def test_day_first_date_accepts_optional_padding_only(spark):
    got = _one(spark, day_first_date, ["01/03/2017", "1/3/2017", "31/02/2017", "2019-03-01",
                                        "1/3/19", "29/02/2020", "1/3/2017 10:00", None])
    assert got == [dt.date(2017, 3, 1), dt.date(2017, 3, 1), None, None, None,
                   dt.date(2020, 2, 29), None, None]


def test_date_key_and_whole_numbers(spark):
    assert _one(spark, date_key, [dt.date(2000, 2, 29)], "date") == [20000229]
    assert _one(spark, whole_number, ["42", " 7 ", "2.5", "x", None]) == [42, 7, None, None, None]


def test_sentinel_and_integer_text_keep_nulls(spark):
    assert _one(spark, sentinel_to_null, ["<NA>", "<NA> ", "4", None]) == [None, "<NA> ", "4", None]
    assert _one(spark, integer_text, [22, None], "bigint") == ["22", None]
    assert _one(spark, fill_null_integer, [None, 3], "bigint") == [0, 3]


def test_folded_ignores_case_and_trailing_spaces(spark):
    got = _one(spark, folded, ["Zebra  ", "zebra", " Zebra", "ÉCOLE", "école"])
    assert got[0] == got[1] and got[2] != got[1]
    assert got[3] == got[4]


def test_iso_timestamp_takes_only_year_first_text(spark):
    got = _one(spark, iso_timestamp, ["2019-03-01", "2019-03-01 10:20:30", "2019-03-01T10:20:30.5",
                                      "01/03/2019", "2019-02-30", "2019-3-1", None])
    assert got == [dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 1, 10, 20, 30),
                   dt.datetime(2019, 3, 1, 10, 20, 30, 500000), None, None, None, None]


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("1,5\n",), ("1,5",)], "v string")
    assert [r[0] is None for r in df.select(comma_decimal("v")).collect()] == [True, False]
    cells = spark.createDataFrame([("5d",), (" 5.5 ",), ("1e3",), ("NaN",)], "v string")
    assert [r[0] for r in cells.select(cell_number("v")).collect()] == [None, 5.5, 1000.0, None]


def test_case_folding_joins_and_separates_the_right_letters(spark):
    same = [("GROẞ", "groß"), ("groß", "GROSS"), ("ΣΑΣ", "σας"), ("É", "é")]
    apart = [("ıl", "il"), ("ı", "I"), ("É", "E")]
    for pairs, equal in ((same, True), (apart, False)):
        for a, b in pairs:
            x, y = _one(spark, folded, [a, b])
            assert (x == y) == equal, (a, b)


def test_case_folding_agrees_with_unicode_for_all_letters(spark):
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()] + ["ẞ"]
    found = dict(zip(letters, _one(spark, folded, letters)))
    assert all((found[a] == found[b]) == (a.casefold() == b.casefold()) for a in letters for b in letters)
