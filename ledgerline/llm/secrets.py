"""Find credentials in texts with one automaton for all rules.

Every rule's expression is read backwards, and one automaton of all of them
passes once over a text's bytes from its end. It stops in an accepting state
exactly where a match of a rule begins. From there, the rule's own automaton
gives the longest match; matches of one rule never overlap.

Null is an empty text. Repeated rows are scanned one by one; an empty table
gives an empty result. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automaton import Automaton, compile_rules, parse, reverse


@dataclass(frozen=True)
class Rule:
    """``head`` and ``value`` are expressions over ASCII. A match whose value
    is shorter than ``least`` characters is dropped and not searched again."""

    kind: str
    head: str
    value: str
    least: int = 1


def either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_WORDS = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))

RULES = (
    Rule("assign", rf"""({_WORDS})["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "AKIA", "[A-Z0-9]+", 12),
    Rule("hex", "", "[0-9a-f]{32}[0-9a-f]*"),
    Rule("private_key", "-----BEGIN\\x20([A-Z]+\\x20)*", "PRIVATE\\x20KEY-----"),
    Rule("web_token", "eyJ", "[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 30),
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("chat_bot", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    Rule("payment", "[sr]k_live_", "[A-Za-z0-9]+", 20),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        whole = [parse(f"{r.head}({r.value})") for r in rules]
        self.starts = compile_rules([reverse(node) for node in whole], anywhere=True)
        self.whole = [compile_rules([node]) for node in whole]
        self.heads = [compile_rules([parse(r.head)]) if r.head else None for r in rules]

    @staticmethod
    def _longest(automaton: Automaton, data: bytes, start: int) -> int:
        """Where the longest match that begins at ``start`` ends."""
        step, state, end = automaton.step, automaton.start, start
        for at in range(start, len(data)):
            state = step[state + data[at]]
            if state >= automaton.accepting:
                end = at + 1
            elif state == automaton.dead:
                break
        return end

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start, then in rule order."""
        data = (text or "").encode("utf-8", "surrogatepass")
        step, accepting, state = self.starts.step, self.starts.accepting, self.starts.start
        begins = []
        for back, byte in enumerate(reversed(data), 1):
            state = step[state + byte]
            if state >= accepting:
                begins.append((back, state))
        if not begins:
            return []
        found, done = [], [0] * len(self.rules)
        for back, state in reversed(begins):
            start = len(data) - back
            for rule in self.starts.rules[state]:
                if start < done[rule]:
                    continue
                done[rule] = end = self._longest(self.whole[rule], data, start)
                value = self._longest(self.heads[rule], data, start) if self.heads[rule] else start
                if end - value >= self.rules[rule].least:
                    found.append((start, rule, end))
        place = (lambda at: at) if len(data) == len(text) else (lambda at: len(data[:at].decode("utf-8", "surrogatepass")))
        return [(self.rules[rule].kind, place(start), place(end)) for start, rule, end in sorted(found)]


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """The scanner of the standard rules, compiled once per process."""
    return Scanner()


def _spans(texts: pd.Series) -> pd.Series:
    find = scanner().find
    return texts.map(lambda t: ",".join(f"{kind}:{start}:{end}" for kind, start, end in find(t)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and ``secrets``, an array of (kind, start, end) with
    code point positions, end exclusive."""
    joined = F.pandas_udf(_spans, "string")(F.coalesce("text", F.lit("")))
    part = lambda span, n: F.split_part(span, F.lit(":"), F.lit(n))
    spans = F.transform(
        F.filter(F.split(joined, ","), lambda s: s != ""),
        lambda s: F.struct(part(s, 1).alias("kind"), part(s, 2).cast("long").alias("start"), part(s, 3).cast("long").alias("end")),
    )
    return docs.select("doc_id", spans.alias("secrets"))
