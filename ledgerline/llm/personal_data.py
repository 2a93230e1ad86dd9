"""Find personal data in texts by weak supervision, with SQL functions alone.

Emails, IP addresses, card numbers and international phone numbers have exact
rules; these spans are always kept. Names, national ids, account numbers and
local phone numbers are only likely: for each candidate span, three labelers
vote without any labelled data - one looks at the span's form, one at a word
list, one at the words before it. Expectation-maximisation over the counts of
all vote patterns estimates how reliable each labeler is, and with that how
likely each pattern marks personal data. These estimates give the final
weights of a span's votes and kind; spans whose weights add up to more than
zero are added.

Long texts are searched in parts, cut where neither a span nor the words that
point to one can lie on both sides, so time grows with the length of a text. Only
a text that is nothing but numbers between blanks has no such place.

Null and empty texts have no spans. Repeated rows are searched one by one; an
empty table gives an empty result. Columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import matches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "national_id", "account", "name")

# A match may begin in the middle of a run only where the last one ended. This
# and the possessive repeats change no match; they keep long runs linear.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Candidates: groups of digits, account numbers, two capitalised words.
_NUMBER = r"[(]?[0-9]{2,4}[)]?(?:[\x20.-][0-9]{2,4}){2,3}(?![0-9])"
_ACCOUNT = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}"
_NAME = r"(?:(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20)?\p{Lu}\p{Ll}+\x20\p{Lu}\p{Ll}+"
# In a run of capitalised words the first search takes every other pair, as in
# "Dear John" Smith; this one takes those between, which begin behind such a word.
_INNER_NAME = rf"(?=\p{{Lu}})(?<=(?<![\p{{L}}0-9+])\p{{Lu}}\p{{Ll}}{{1,40}}\x20){_NAME}"
_CANDIDATE = f"(?=[(0-9\\p{{Lu}}])(?<![\\p{{L}}0-9+])(?:{_ACCOUNT}|{_NUMBER}|{_NAME})"

_TITLE = r"^(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.?\x20"
_CUES = r"(?i)(?:phone|tel|call|fax|mobile|name|contact|signed|dear|ssn|social security|passport|iban|account|nom|konto|telefon|nombre)[^\p{L}0-9]*(?:is|no|number)?[^\p{L}0-9]*$"
# Common given names of several languages.
_GIVEN = (
    "James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Susan Thomas Sarah Daniel Karen "
    "Anna Maria Peter Hans Klaus Petra Jean Pierre Marie Sophie Claire Louis José Carlos Juan Carmen Ana Luis Pedro"
).split()
_CONTEXT_CHARS = 24
# A part ends behind a digit and a separator that no span holds, or before a
# small letter that begins neither "is", "no", "number" nor "security".
_PART_CHARS = 8192
_PART = (
    rf"(?s).{{{_PART_CHARS},}}?(?:[0-9][^\p{{L}}\p{{M}}0-9._%+@()\x20-]|[^\p{{L}}\p{{M}}0-9._%+@-](?=[a-hj-mo-rt-z])|\z)|.+"
)
_LABELERS = 3


@dataclass(frozen=True)
class SpanModel:
    """Log-odds of a span: a prior, a weight per labeler and vote, and one per
    kind."""

    prior: float
    votes: tuple[tuple[float, float], ...]
    kinds: dict[str, float]


def base_spans(text: Column) -> Column:
    """Spans of the exact rules, by kind as listed, then by start: an array of
    (kind, start, end)."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    rules = {
        "email": (_EMAIL, "@", lambda v: F.lit(True)),
        "ip": (_IP, ".", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (_CARD, "", lambda v: F.length(digits(v)).between(16, 19) & F.coalesce(F.call_function("luhn_check", digits(v)), F.lit(False))),
        "phone": (_PHONE, "+", lambda v: F.length(digits(v)).between(8, 15)),
    }
    found = []
    with_digits = F.when(text.rlike("[0-9]"), text).otherwise("")
    for kind, (pattern, needed, valid) in rules.items():
        searched = text if kind == "email" else with_digits
        searched = F.when(F.contains(searched, F.lit(needed)), searched).otherwise("")
        found.append(_valid_spans(matches(searched, pattern), kind, valid))
    return F.concat(*found)


def _valid_spans(found: Column, kind: str, valid: Callable[[Column], Column]) -> Column:
    return F.transform(F.filter(found, lambda m: valid(m["value"])), lambda m: _span(F.lit(kind), m))


def _span(kind: Column, at: Column) -> Column:
    return F.struct(kind.alias("kind"), at["start"].alias("start"), at["end"].alias("end"))


def candidates(text: Column) -> Column:
    """Likely spans with the labelers' votes (0 or 1): an array of (kind,
    start, end, votes)."""

    def judged(match: Column) -> Column:
        value = match["value"]
        first = F.greatest(match["start"] - _CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, (first + 1).cast("int"), (match["start"] - first).cast("int"))
        national = value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
        account = value.rlike("^[A-Z]{2}[0-9]{2}")
        name = value.rlike(r"^\p{Lu}\p{Ll}*")
        kind = F.when(account, "account").when(name, "name").when(national, "national_id").otherwise("local_phone")
        form = account | national | value.rlike(_TITLE) | value.rlike(r"^[(]?[0-9]{3}[)]?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$")
        listed = F.split_part(F.regexp_replace(value, _TITLE, ""), F.lit(" "), F.lit(1)).isin(_GIVEN)
        votes = F.array(*[vote.cast("int") for vote in (form, listed, before.rlike(_CUES))])
        return F.struct(kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end"), votes.alias("votes"))

    return F.transform(F.concat(matches(text, _CANDIDATE), matches(text, _INNER_NAME)), judged)


def estimate(patterns: Sequence[tuple[str, Sequence[int], int]], rounds: int = 50) -> SpanModel:
    """Expectation-maximisation over (kind, votes, count) patterns. Labelers
    start out as mostly right and vote independently given the truth; one
    pseudo-count each keeps rates off 0 and 1. The final classifier is fitted
    to the estimated truth of each pattern."""
    share, right, wrong = 0.05, [0.7] * _LABELERS, [0.05] * _LABELERS
    logit = lambda p: math.log(p / (1 - p))
    truth = []
    for _ in range(rounds):
        truth = []
        for _, votes, _ in patterns:
            odds = logit(share) + sum(math.log(r / w) if v else math.log((1 - r) / (1 - w)) for v, r, w in zip(votes, right, wrong))
            truth.append(1 / (1 + math.exp(-odds)))
        total = sum(n for *_, n in patterns)
        true = sum(t * n for t, (*_, n) in zip(truth, patterns))
        # The prior counts 20 imagined true spans and as many false ones as
        # labelers rarely vote for, so that they keep their meaning.
        share = min(max((true + 1) / (total + 20), 1e-4), 0.5)
        for k in range(_LABELERS):
            hits = sum(t * n for t, (_, votes, n) in zip(truth, patterns) if votes[k])
            misses = sum((1 - t) * n for t, (_, votes, n) in zip(truth, patterns) if votes[k])
            right[k] = (hits + 14) / (true + 20)
            wrong[k] = min((misses + 1) / (total - true + 20), right[k] / 2)
    kinds = {}
    for kind in KINDS[len(BASE_KINDS) :]:
        of_kind = [(t, n) for t, (k, _, n) in zip(truth, patterns) if k == kind]
        rate = (sum(t * n for t, n in of_kind) + share * 20) / (sum(n for _, n in of_kind) + 20)
        kinds[kind] = min(max(logit(min(max(rate, 1e-6), 1 - 1e-6)) - logit(share), -1.0), 1.0)
    votes = tuple((math.log((1 - r) / (1 - w)), math.log(r / w)) for r, w in zip(right, wrong))
    return SpanModel(logit(share), votes, kinds)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Count the vote patterns of all texts and estimate the model. There are
    at most 32 patterns, however many texts there are."""
    spans = docs.select(F.explode(F.flatten(F.transform(_parts(F.coalesce("text", F.lit(""))), candidates))).alias("span"))
    counts = spans.groupBy("span.kind", "span.votes").count()
    return estimate(sorted((r["kind"], tuple(r["votes"]), r["count"]) for r in counts.collect()))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once; functions on arrays would
    compute it again for each element."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column) -> Column:
    return F.when(F.length(text) > _PART_CHARS, F.regexp_extract_all(text, F.lit(_PART), F.lit(0))).otherwise(F.array(text))


def _part_spans(text: Column, model: SpanModel) -> Column:
    """Base spans, then accepted candidates that overlap none of them. Names
    that share a word become one span."""

    def accepted(span: Column) -> Column:
        odds = F.lit(model.prior)
        for k, (no, yes) in enumerate(model.votes):
            odds = odds + F.when(span["votes"][k] == 1, yes).otherwise(no)
        for kind, weight in model.kinds.items():
            odds = odds + F.when(span["kind"] == kind, weight).otherwise(0.0)
        return odds > 0

    likely = F.filter(candidates(text), accepted)
    order = {kind: i for i, kind in enumerate(KINDS)}
    added = F.array_sort(F.transform(likely, lambda s: _span(s["kind"], s)), lambda a, b: _compare(a, b, order))
    clear = lambda s, base: ~F.exists(base, lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    return _once(base_spans(text), lambda base: F.concat(base, _joined(F.filter(added, lambda s: clear(s, base)))))


def all_spans(text: Column, model: SpanModel) -> Column:
    """The spans of a text, by kind as listed and start."""

    def add(done: Column, part: Column) -> Column:
        return F.struct((done["at"] + F.length(part)).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    def moved(part: Column, at: Column) -> Column:
        place = lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end"))
        return F.transform(_part_spans(part, model), place)

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.expr("CAST(array() AS array<bigint>)").alias("starts"))
    found = _once(_parts(text), lambda parts: F.flatten(F.zip_with(parts, F.aggregate(parts, zero, add, lambda done: done["starts"]), moved)))
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    return _once(found, lambda spans: F.concat(*[of_kind(spans, kind) for kind in KINDS]))


def _joined(spans: Column) -> Column:
    """Sorted spans, with overlapping ones of a kind as one."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        both = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        overlap = F.coalesce((last["kind"] == span["kind"]) & (span["start"] < last["end"]), F.lit(False))
        before = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(overlap, F.concat(before, F.array(both))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("CAST(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"), add)


def _compare(a: Column, b: Column, order: dict[str, int]) -> Column:
    place = lambda s: F.coalesce(*[F.when(s["kind"] == kind, i) for kind, i in order.items()]).cast("long") * (1 << 40) + s["start"]
    return F.signum(place(a) - place(b)).cast("int")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per row: doc_id and ``spans``, an array of (kind, start, end) in code
    points, end exclusive, by kind as listed and start."""
    return docs.select("doc_id", all_spans(F.coalesce("text", F.lit("")), model).alias("spans"))


def _masked(text: Column, model: SpanModel) -> Column:
    spans = F.array_sort(_part_spans(text, model), lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))

    def add(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        gap = F.substring(text, (done["at"] + 1).cast("int"), (start - done["at"]).cast("int"))
        label = F.when(span["start"] >= done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["text"], gap, label).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), add, rest)


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets and
    ``n_chars`` brought up to date; other columns and null texts stay."""
    masked = F.array_join(F.transform(_parts(docs["text"]), lambda part: _masked(part, model)), "")
    changed = docs.withColumn("text", F.when(docs["text"].isNotNull(), masked))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
