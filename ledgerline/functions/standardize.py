"""Column expressions that standardize raw sales and engagement values.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so it runs inside whole-stage code generation and
needs no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import NULL_TOKENS

ColumnOrName = Column | str

# A decimal number: optional sign, digits with at most one point, optional
# exponent. Anything else (commas, percent signs, 'NaN', 'inf', '1_000',
# 'd'/'f' suffixes) is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted sale-date layouts, tried in this order; the first that gives a
# real calendar date wins. Each pattern captures year, month and day.
DATE_LAYOUTS = [
    # yyyy-M-d
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    # d/M/yyyy
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 2, 1)),
    # yyyy/M/d
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", (1, 2, 3)),
    # d-M-yyyy
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)),
    # d.M.yyyy
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", (3, 2, 1)),
    # yyyyMMdd
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", (1, 2, 3)),
    # M/d/yyyy
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2)),
]

# White space of Unicode, no-break spaces included.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# A time of day after the date: a blank or 'T', h or hh, ':', mm, rest.
_TRAILING_TIME = r"[ T][0-9]{1,2}:[0-9]{2}.*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: ColumnOrName, tokens: list[str] | None = None) -> Column:
    """Null when the text equals a null token exactly (case-sensitive, untrimmed)."""
    c = _col(c)
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when(~c.isin(tokens), c)


def trim_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.btrim(_col(c), F.lit(BLANKS))


def ascii_digits(c: ColumnOrName) -> Column:
    """Only the ASCII digits 0-9 of the text, in order; null gives ''."""
    # The usual marks go first: a pattern that then finds nothing costs little.
    unmarked = F.replace(F.replace(F.coalesce(_col(c), F.lit("")), F.lit("."), F.lit("")), F.lit("-"), F.lit(""))
    return F.regexp_replace(unmarked, "[^0-9]++", "")


def standardize_cpf(c: ColumnOrName) -> Column:
    """Taxpayer id as ddd.ddd.ddd-dd: 10 digits get one leading zero, 11 are
    formatted, any other count is null. Check digits are not verified."""
    return cpf_from_digits(ascii_digits(c))


def cpf_from_digits(d: ColumnOrName) -> Column:
    """``standardize_cpf`` of a text already reduced to its digits."""
    d = _col(d)
    # Counted from the end, so that only the first part needs the leading zero.
    first = F.substring(F.concat(F.lit("0"), d), -11, 3)
    part = lambda start, length: F.substring(d, start, length)
    return F.when(F.length(d).isin(10, 11), F.concat(first, F.lit("."), part(-8, 3), F.lit("."), part(-5, 3), F.lit("-"), part(-2, 2)))


def mask_cpf(c: ColumnOrName) -> Column:
    """Masked taxpayer id ***.ddd.ddd-** showing digits four to nine.
    Needs exactly 11 digits (no zero padding), else null."""
    return mask_from_digits(ascii_digits(c))


def mask_from_digits(d: ColumnOrName) -> Column:
    """``mask_cpf`` of a text already reduced to its digits."""
    d = _col(d)
    return F.when(
        F.length(d) == 11,
        F.concat(F.lit("***."), F.substring(d, 4, 3), F.lit("."), F.substring(d, 7, 3), F.lit("-**")),
    )


def standardize_cep(c: ColumnOrName) -> Column:
    """Postal code as eight digits: left-pad with zeros and keep the last
    eight; no digit at all gives null."""
    return cep_from_digits(ascii_digits(c))


def cep_from_digits(d: ColumnOrName) -> Column:
    """``standardize_cep`` of a text already reduced to its digits."""
    d = _col(d)
    return F.when(d != "", F.substring(F.concat(F.lit("00000000"), d), -8, 8))


def date_text(c: ColumnOrName) -> Column:
    """Sale-date text with blanks trimmed and a trailing time of day removed."""
    t = trim_blanks(c)
    return F.when(t.contains(":"), F.regexp_replace(t, _TRAILING_TIME, "")).otherwise(t)


# The accepted layouts fall into three shapes that cannot overlap; the same
# separator must be used twice. Day-first text with '/' that is not a real
# date is tried month-first (the last layout).
_YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})$"
_DAY_FIRST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def date_from_text(t: ColumnOrName) -> Column:
    """Date of a text from ``date_text`` in the accepted layouts, tried in
    the order of ``DATE_LAYOUTS``; null when none gives a calendar date.
    Pass a column (not an expression) so the text is computed once."""
    t = _col(t)
    # Written as year-month-day, a text is cast without a date format, which
    # would cost most of the time here.
    date = lambda pattern, order: F.regexp_replace(t, pattern, order).try_cast("date")
    day_first = F.coalesce(date(_DAY_FIRST, "$4-$3-$1"), F.when(t.contains("/"), date(_DAY_FIRST, "$4-$1-$3")))
    return F.when(t.rlike(_DAY_FIRST), day_first).when(t.rlike(_YEAR_FIRST), F.replace(t, F.lit("/"), F.lit("-")).try_cast("date")).when(t.rlike(_COMPACT), date(_COMPACT, "$1-$2-$3"))


def standardize_date(c: ColumnOrName) -> Column:
    """Parse a sale date in any accepted layout (see ``DATE_LAYOUTS``) after
    trimming blanks and dropping a trailing time of day; null otherwise."""
    return date_from_text(date_text(c))


def month_key(c: ColumnOrName) -> Column:
    """yyyy-MM month key of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def iso_date_text(c: ColumnOrName) -> Column:
    """yyyy-MM-dd text of a date."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def truncate_month(c: ColumnOrName) -> Column:
    """First seven characters of a month text, not validated."""
    return F.substring(_col(c), 1, 7)


def _round_decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal value of a number text, rounded once, half away from zero, to
    ``scale`` places; a value that does not fit fails the query (ANSI cast)."""
    return F.when(text.rlike(DECIMAL_TEXT), text).cast(f"decimal({precision},{scale})")


def amount_text(c: ColumnOrName) -> Column:
    """Amount text with every 'R$' and all white space removed and, when a
    comma remains, dots (thousands marks) removed and the comma made the
    decimal point."""
    plain = F.replace(F.replace(_col(c), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    t = F.regexp_replace(plain, r"(?U)\s", "")
    return F.when(t.contains(","), F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(t)


def amount_from_text(t: ColumnOrName) -> Column:
    """decimal(12,2) of a text from ``amount_text``; null unless it is a
    plain decimal number. Rounds half away from zero."""
    return _round_decimal_text(_col(t), 12, 2)


def standardize_amount(c: ColumnOrName) -> Column:
    """Brazilian-real amount to decimal(12,2). Removes every 'R$' and all
    white space; when a comma remains, dots are thousands marks and the comma
    is the decimal mark. Anything that is then not a plain decimal number is
    null. Rounds half away from zero."""
    return amount_from_text(amount_text(c))


def is_amount(c: ColumnOrName) -> Column:
    """True when a text is an amount that fits; never fails."""
    t = amount_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(12,2)")).isNotNull()


def coerce_metric(c: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """Engagement metric text to decimal(precision, scale); text that is not a
    plain decimal number after trimming is null. No range check."""
    c = _col(c)
    # Most metrics have no blanks around them and needn't be trimmed.
    return _round_decimal_text(F.when(c.rlike(DECIMAL_TEXT), c).otherwise(trim_blanks(c)), precision, scale)


def metric_as_double(c: ColumnOrName) -> Column:
    """Metric text to double; only plain decimal numbers, so NaN, infinity and
    malformed text become SQL null and never NaN."""
    t = trim_blanks(c)
    x = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)
