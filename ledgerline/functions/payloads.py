"""Column expressions that read JSON text: engagement records and the answers
of the address and holiday services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import ENGAGEMENT_FIELDS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: ColumnOrName) -> Column:
    """True when the text is one valid JSON object (arrays, scalars, cut-off
    or empty text are not)."""
    return F.json_object_keys(_col(c)).isNotNull()


def has_member(c: ColumnOrName, name: str | Column) -> Column:
    """True when the JSON object text has the member, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(c)), F.lit(name)), F.lit(False))


# The next number outside strings that is a whole JSON value, with what lies
# before it. Runs of characters are greedy, not possessive: Java matches these
# faster, and as no run can end earlier, there is nothing to try again.
_NEXT_NUMBER = (
    r'\G([^"0-9-]*(?:"[^"\\]*(?:\\.[^"\\]*)*+"[^"0-9-]*)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)


# Spark's parser renders numbers anew, so they are parsed as strings that begin
# with a control character, which is taken off again.
_MARK = r'^\x01(?=[0-9-])|"\\u0001([^"]*+)"'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(c: Column, fields: list[str], kind: str) -> Column:
    """Items of the JSON array [c], each of ``kind`` over a struct of the
    members. As an item, a value can't be followed by other text."""
    record = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    marked = F.regexp_replace(c, _NEXT_NUMBER, r'$1"\\u0001$2"')
    return F.from_json(F.concat(F.lit("["), marked, F.lit("]")), kind.format(record), _STRICT)


def _members(item: Column, fields: list[str]) -> Column:
    """The parsed members with numbers as written; null for a null item."""
    return F.when(item.isNotNull(), F.struct(*[member_text(item, f).alias(f) for f in fields]))


def member_text(item: Column, name: str) -> Column:
    """A member of an item of ``parsed_record`` as text, with numbers as written."""
    text = item[name]
    return F.when(text.contains("\x01") | text.contains("\\u0001"), F.regexp_replace(text, _MARK, "$1")).otherwise(text)


def parsed_record(c: ColumnOrName, fields: list[str]) -> Column:
    """The JSON objects that a text holds, as an array: one for a valid record.
    Take it with ``only_item`` and its members with ``member_text``."""
    return _parsed(_col(c), fields, "array<{}>")


def only_item(items: ColumnOrName) -> Column:
    """The item of an array that holds just one, else null."""
    return F.when(F.size(_col(items)) == 1, F.get(_col(items), F.lit(0)))


def record_fields(c: ColumnOrName, fields: list[str] | None = None) -> Column:
    """Struct of the named members of a JSON object as text: a string's
    content exactly, a number's literal, a nested value's JSON text; null when
    the member is null or absent. The struct is null unless the text is one
    valid JSON object with nothing behind it."""
    fields = ENGAGEMENT_FIELDS if fields is None else fields
    one = lambda items: F.when(F.size(items) == 1, _members(F.get(items, F.lit(0)), fields))
    # As the item of an array, the parsed text is computed once for all members.
    return F.transform(F.array(_parsed(_col(c), fields, "array<{}>")), one)[0]


def array_records(c: ColumnOrName, fields: list[str] | None = None) -> Column:
    """The objects of a JSON array, in order, each as by ``record_fields``; null
    unless the text is one valid array of objects."""
    fields = ENGAGEMENT_FIELDS if fields is None else fields
    one = lambda items: F.when(F.size(items) == 1, F.transform(F.get(items, F.lit(0)), lambda item: _members(item, fields)))
    return F.transform(F.array(_parsed(_col(c), fields, "array<array<{}>>")), one)[0]


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def address_fields(body: ColumnOrName) -> Column:
    """Struct (cidade, uf, bairro) of an address-service answer: the English
    member when it is a non-empty string, else the Portuguese one, else null."""
    parsed = F.try_parse_json(_col(body))

    def text(name: str) -> Column:
        member = F.try_variant_get(parsed, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(member) == "STRING", _non_empty(F.try_variant_get(parsed, f"$.{name}", "string")))

    return F.struct(
        F.coalesce(text("city"), text("cidade")).alias("cidade"),
        F.coalesce(text("state"), text("uf")).alias("uf"),
        F.coalesce(text("neighborhood"), text("bairro")).alias("bairro"),
    )


def holiday_items(body: ColumnOrName) -> Column:
    """The ``date`` texts of a holiday-service answer's items, or null when
    the text is not a JSON array."""
    body = _col(body)
    items = F.from_json(body, "array<struct<date:string>>")
    is_array = F.substring(F.ltrim(body), 1, 1) == "["
    return F.when(is_array, F.transform(items, lambda item: item["date"]))


def holiday_dates_valid(body: ColumnOrName) -> Column:
    """True when the answer is a JSON array whose items all carry a date."""
    dates = holiday_items(body)
    return F.coalesce(dates.isNotNull() & ~F.exists(dates, lambda d: d.isNull()), F.lit(False))


def holiday_date_set(body: ColumnOrName) -> Column:
    """Distinct date texts of a valid holiday answer, sorted ascending."""
    dates = holiday_items(body)
    return F.when(holiday_dates_valid(body), F.array_sort(F.array_distinct(dates)))
