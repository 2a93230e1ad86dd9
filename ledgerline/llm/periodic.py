"""Find and collapse stretches of text that repeat themselves at once.

A run is a stretch of consecutive words whose words equal those a period
before them, at least four periods and six words long, and no longer so with
one more word on either side. Its period is the smallest that fits.

Each text is compressed with Re-Pair: the most frequent pair of neighbouring
symbols becomes a new symbol, until no pair occurs twice. Pairs that outrank
all pairs they overlap are replaced together, which gives the same rules as one
after the other. The symbols that are left are then paired up level by level.
Every rule thus joins two parts, and each run of the text crosses the boundary
of the smallest rule that holds it. So the runs across each boundary are
computed once per rule, copied to all places where the rule is used, and
merged.

Words are separated by blanks and ASCII control white space; case and
punctuation count. Null and empty texts have no words and no runs. Repeated
rows, null ids and any other columns pass through. Texts are handled whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import mix, slices

PERIODS, WORDS = 4, 6
# Pairs of positions that are compared at once.
COMPARED = 1 << 22
_NONE = np.zeros((0, 3), np.int64)


def _replace_pairs(symbols: np.ndarray, ends: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a pair is to be replaced, and by which symbol (numbered from
    ``first``). ``ends`` marks the last symbol of each text."""
    at = np.arange(len(symbols) - 1)
    same = symbols[:-1] == symbols[1:]
    # In a row of equal symbols, only every other pair counts.
    begins = np.concatenate([[True], ~same | ends[:-1]])[:-1]
    odd = same & ((at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 1)
    at = at[~ends[:-1] & ~odd]
    pairs, which, counts = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
    rank = np.empty(len(pairs), np.int64)
    rank[np.lexsort((mix(pairs.view(np.uint64)), counts))] = np.arange(len(pairs))
    ranks = np.full(len(symbols) + 1, -1)
    frequent = counts[which] > 1
    ranks[at[frequent] + 1] = rank[which[frequent]]
    mine = ranks[1:]
    outranked = np.zeros(len(pairs), bool)
    outranked[mine[(mine >= 0) & (np.maximum(ranks[:-1], np.append(ranks[2:], -1)) > mine)]] = True
    at = np.flatnonzero(mine >= 0)
    at = at[~outranked[mine[at]]]
    return at, first + np.unique(mine[at], return_inverse=True)[1]


def grammar(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress texts of word numbers that differ between texts. Returns the
    rules as (start, boundary, end) of their first use, and every use as (rule)
    and (start)."""
    offsets = np.unique(offsets)
    starts, stops = np.arange(len(words)), np.arange(1, len(words) + 1)
    symbols, ends = words.astype(np.int64), np.isin(stops, offsets)
    spans, rules, uses, total, left = [], [], [], 0, []
    following = int(words.max(initial=-1)) + 1

    def join(at: np.ndarray, rule: np.ndarray) -> None:
        nonlocal symbols, starts, stops, ends, total
        _, place = np.unique(rule, return_index=True)
        spans.append(np.stack([starts[at], stops[at], stops[at + 1]], axis=1)[place])
        rules.append(rule - rule.min() + total)
        uses.append(starts[at])
        total += len(place)
        symbols[at], stops[at], ends[at] = rule, stops[at + 1], ends[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, starts, stops, ends = symbols[keep], starts[keep], stops[keep], ends[keep]

    while len(symbols) > 1:
        at, rule = _replace_pairs(symbols, ends, following)
        # Texts without a repeated pair are set aside.
        text = np.cumsum(ends) - ends
        busy = np.zeros(int(text[-1]) + 1, bool)
        busy[text[at]] = True
        busy = busy[text]
        left.append((symbols[~busy], starts[~busy], stops[~busy], ends[~busy]))
        at = (np.cumsum(busy) - 1)[at]
        symbols, starts, stops, ends = symbols[busy], starts[busy], stops[busy], ends[busy]
        if len(at):
            join(at, rule)
            following += int(rule.max()) + 1 - following
    left.append((symbols, starts, stops, ends))
    symbols, starts, stops, ends = (np.concatenate(part) for part in zip(*left))
    while not ends.all():
        at = np.arange(len(symbols))
        begins = np.concatenate([[True], ends[:-1]])
        at = at[((at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0) & ~ends]
        join(at, following + np.arange(len(at)))
        following += len(at)
    if not spans:
        return _NONE, _NONE[:, 0], _NONE[:, 0]
    return np.concatenate(spans), np.concatenate(rules), np.concatenate(uses)


class _Squares:
    """Finds where a stretch is followed by an equal one."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)])
            self.sums = np.r_[np.uint64(0), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * self.powers[:-1])]

    def at(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Which of the squares at ``start`` may hold; those that do always do."""
        found = np.flatnonzero(self.words[start] == self.words[start + size])
        a, q = start[found], size[found]
        found = found[self.words[a + q - 1] == self.words[a + 2 * q - 1]]
        a, q = start[found], size[found]
        one, two = self.sums[a + q] - self.sums[a], self.sums[a + 2 * q] - self.sums[a + q]
        return found[one * self.powers[q] == two]


def _stretch(words: np.ndarray, start: int, end: int, anchor: int, period: int) -> tuple[int, int]:
    """The longest stretch between ``start`` and ``end`` with this period whose
    words at ``anchor`` and a period later are equal."""
    low, high, step = anchor, anchor + 1, 64
    while low > start:
        at = max(start, low - step)
        other = np.flatnonzero(words[at:low] != words[at + period : low + period])
        if len(other):
            low = at + int(other[-1]) + 1
            break
        low, step = at, step * 4
    step = 64
    while high + period < end:
        to = min(end - period, high + step)
        other = np.flatnonzero(words[high:to] != words[high + period : to + period])
        if len(other):
            high += int(other[0])
            break
        high, step = to, step * 4
    return low, high + period


def _runs_across(words: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs inside each span across its boundary: the span, and (start, end,
    period). Half of such a run's periods are on one side of the boundary."""
    squares = _Squares(words)
    which, found = [], []
    for right in (True, False):
        room = spans[:, 2] - spans[:, 1] if right else spans[:, 1] - spans[:, 0]
        length = spans[:, 2] - spans[:, 0]
        largest = np.where(length >= WORDS, np.minimum(length // PERIODS, room // 2), 0)
        wide = np.flatnonzero(largest)
        for a, b in _portions(largest[wide]):
            span = np.repeat(wide[a:b], largest[wide[a:b]])
            before = np.cumsum(largest[wide[a:b]]) - largest[wide[a:b]]
            period = np.arange(len(span)) - np.repeat(before, largest[wide[a:b]]) + 1
            boundary = spans[span, 1]
            hits = squares.at(boundary if right else boundary - 2 * period, period)
            past = (-1, 0, 0)
            for s, q in zip(span[hits].tolist(), period[hits].tolist()):
                # Multiples of a period give the same stretch again.
                if s == past[0] and q % past[1] == 0 and 2 * q <= past[2]:
                    continue
                start, middle, end = spans[s].tolist()
                low, high = _stretch(words, start, end, middle if right else middle - q - 1, q)
                past = (s, q, high - middle if right else middle - low)
                if high - low >= max(WORDS, PERIODS * q):
                    which.append(s)
                    found.append((low, high, q))
    return np.array(which, np.int64), np.array(found, np.int64).reshape(-1, 3)


def _portions(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of consecutive sizes that add up to about ``COMPARED``."""
    part = (np.cumsum(sizes) - sizes) // COMPARED
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return list(zip(cuts, [*cuts[1:], len(sizes)]))


def runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of the texts as (start, end, period), in order of start and
    period, with positions over all texts."""
    spans, rules, uses = grammar(words, offsets)
    if not len(spans):
        return _NONE
    which, found = _runs_across(words, spans)
    if not len(which):
        return _NONE
    order = np.argsort(rules, kind="stable")
    first, last = np.searchsorted(rules[order], [which, which + 1])
    source = np.repeat(np.arange(len(which)), last - first)
    use = order[np.arange(len(source)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + np.repeat(first, last - first)]
    placed = found[source]
    placed[:, :2] += (uses[use] - spans[which[source], 0])[:, None]
    # Parts of a run lie within the whole of it, which the smallest rule that
    # holds it has given.
    placed = placed[np.lexsort((-placed[:, 1], placed[:, 0], placed[:, 2]))]
    reach = placed[:, 2] * (len(words) + 1) + placed[:, 1]
    placed = placed[np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])]
    placed = placed[np.lexsort((placed[:, 2], placed[:, 1], placed[:, 0]))]
    placed = placed[np.concatenate([[True], (placed[1:, :2] != placed[:-1, :2]).any(axis=1)])]
    return placed[np.lexsort((placed[:, 2], placed[:, 0]))]


def _collapse(texts: Sequence[str | None]) -> tuple[list[list[dict]], list[str]]:
    """Per text, its runs and the text with one period of each run left."""
    found, kept = [], []
    for a, b in slices(texts):
        lists = [(text or "").encode().split() for text in texts[a:b]]
        offsets = np.concatenate([[0], np.cumsum([len(words) for words in lists])])
        # 64-bit hashes tell words apart; adding the text's own keeps texts apart.
        words = np.fromiter(map(hash, chain.from_iterable(lists)), np.int64, offsets[-1]).view(np.uint64)
        words = mix(words) + np.repeat(mix(np.arange(1, b - a + 1, dtype=np.uint64)), np.diff(offsets))
        words = np.unique(words, return_inverse=True)[1]
        placed = runs(words, offsets)
        bounds = np.searchsorted(placed[:, 0], offsets)
        for i, words in enumerate(lists):
            own = placed[bounds[i] : bounds[i + 1]] - [offsets[i], offsets[i], 0]
            found.append([{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()])
            if len(own):
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, own[:, 1], -1)
                words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
            kept.append(b" ".join(words).decode())
    return found, kept


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repetition``: its ``runs`` (start, length and period in
    words, in order of start and period) and the ``text`` without all words
    that follow the first period of a run, joined by single blanks."""

    def collapsed(texts: pd.Series) -> pd.DataFrame:
        found, kept = _collapse(list(texts))
        return pd.DataFrame({"runs": pd.Series(found, dtype=object), "text": pd.Series(kept, dtype=object)})

    kind = "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.withColumn("repetition", F.pandas_udf(collapsed, kind)(F.coalesce("text", F.lit(""))))
