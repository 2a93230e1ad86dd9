"""Positions of regular expression matches, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches from the left: an array of (start, end,
    value), in code points, end exclusive. The lengths of the matches and of
    what lies between them add up to the positions."""
    none = F.expr("CAST(array() AS array<struct<start: bigint, end: bigint, value: string>>)")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(F.coalesce(end, start).cast("long").alias("at"), F.when(pair["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], found)).alias("found"))

    # Most texts have no match; then one search is enough.
    texts = F.when(text.rlike(pattern), text)
    gaps, values = F.split(texts, pattern, -1), F.regexp_extract_all(texts, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.coalesce(F.aggregate(pairs, start, add, lambda done: done["found"]), none)


def joined(spans: Column) -> Column:
    """An array of (kind, start, end) as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(spans: Column) -> Column:
    return F.sha2(joined(spans).cast("binary"), 256)
