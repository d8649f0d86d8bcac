"""Column expressions that convert landed text to typed values.

All of them stay inside Spark's generated code (no Python per row). Converters
return NULL for input that does not convert; the ``*_ok`` predicates tell a
failed conversion apart from a missing value, so loads can reject bad rows
instead of silently nulling them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after the decimal comma became a dot: optional minus,
# digits, optional fraction. No exponent, no thousands separator, no sign '+'.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A number as a spreadsheet cell holds it: a sign, a bare fraction or an exponent are fine.
CELL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Day/month/four-digit year, day and month with one or two digits.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"
# ISO date with an optional time of day: 2019-03-01, 2019-03-01 10:20:30, 2019-03-01T10:20:30.5
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_to_dot(c) -> Column:
    """Replace every decimal comma with a dot."""
    return F.replace(_col(c), F.lit(","), F.lit("."))


def comma_decimal(c, precision: int = 18, scale: int = 4) -> Column:
    """Decimal-comma text to ``decimal(precision, scale)``, rounded half up.

    NULL when the text is missing, is not a plain number, or overflows.
    """
    text = comma_to_dot(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def cell_number(c) -> Column:
    """Text holding a number to a double, white space around it ignored; NULL otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(CELL_NUMBER), text.try_cast("double"))


def comma_decimal_ok(c, precision: int = 18, scale: int = 4) -> Column:
    """True when the value is NULL or converts with :func:`comma_decimal`."""
    return _col(c).isNull() | comma_decimal(c, precision, scale).isNotNull()


def day_first_date(c) -> Column:
    """``d/M/yyyy`` text (zero padding optional) to a date; NULL if not a real day."""
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d/M/yyyy"))


def day_first_date_ok(c) -> Column:
    return _col(c).isNull() | day_first_date(c).isNotNull()


def iso_timestamp(c) -> Column:
    """ISO date or date-time text to a timestamp without time zone; NULL otherwise.

    Only the year-month-day layout is accepted: day-first or month-first text is
    ambiguous and needs an explicit format (see :func:`day_first_date`).
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TIME), c.try_cast("timestamp_ntz"))


def whole_number(c, type_name: str = "bigint") -> Column:
    """Text holding a whole number to an integer type; NULL otherwise."""
    c = _col(c)
    return F.when(F.trim(c).rlike(WHOLE_NUMBER), F.trim(c).try_cast(type_name))


def date_key(c) -> Column:
    """A date as its ``yyyymmdd`` integer calendar key."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def sentinel_to_null(c, sentinel: str = "<NA>") -> Column:
    """Turn a whole-value placeholder back into NULL; other values are kept."""
    return F.nullif(_col(c), F.lit(sentinel))


def integer_text(c) -> Column:
    """An integer column as its decimal digits; NULL stays NULL (never a placeholder)."""
    return _col(c).cast("string")


def fill_null_integer(c, default: int = 0) -> Column:
    """Replace NULL with ``default`` and truncate to a whole number."""
    return F.coalesce(_col(c), F.lit(default)).cast("bigint")


def case_folded(c) -> Column:
    """Text with letter case removed (Unicode case folding): ``ß``, ``ẞ`` and ``SS`` compare as one.

    Upper-cased first, so that one letter's expansions compare as one. Two
    letters need help: upper-casing keeps ``ẞ``, and would turn the dotless
    ``ı`` into ``I``, so a code that no text holds takes its place. The empty
    suffix keeps the optimizer from dropping the inner conversion.
    """
    return F.lower(F.concat(F.upper(F.translate(_col(c), "ẞı", "ß\ufdd0")), F.lit("")))


def folded(c) -> Column:
    """Comparison key ignoring case and trailing spaces, as a case-insensitive
    collation compares text: trailing spaces removed, then upper- and
    lower-cased, so letters with several case forms compare as one."""
    return case_folded(F.rtrim(_col(c)))
