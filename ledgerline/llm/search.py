"""Rank documents for queries by the words they share, with Block-Max MaxScore.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lowered. A document's score for a query adds, over the query's
words, the rarity of the word times a share that grows with how often the
document has it and shrinks with the document's length. Scores are integers, so
they don't depend on how documents are spread.

Documents are indexed once in segments, for the words of the queries alone. A
word's postings in a range of documents form a compressed block that carries
the largest share in it. For each query and segment, the words whose bounds
together can't reach the results found so far are set aside; the others give
the candidates of each range. The remaining words then go from the largest
bound down, and their blocks are opened only while some candidate can still
reach the results. Each task keeps its best results over all its segments; these
are merged at the end.

Queries are worked off in blocks of ``QUERIES``, so what is sent to the tasks is
bounded. Null and empty texts, of documents or queries, have no words: they are
neither found nor find anything. Documents with equal scores follow their ids,
null ids first. Repeated document rows are ranked as often as they occur, and a
query row that repeats another one counts once. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import kept

# How much a document's length counts, in percent, and how fast repeats of a
# word lose weight, in thousandths.
LENGTH_PERCENT, SATURATION = 25, 1200
QUERIES = 2000
RANGE_DOCS = 2048
NO_ID = -(1 << 63)
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SEGMENT = "docs binary, terms array<int>, ranges array<int>, counts array<int>, best array<int>, ends array<long>, blocks binary"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).split()


def _index(docs: DataFrame, numbers: dict[bytes, int], count: int, total: int) -> DataFrame:
    """One row per segment with the blocks of each known word in turn."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            ids = batch["doc_id"].to_numpy(np.int64)
            order = np.argsort(ids, kind="stable")
            lengths, owners, found = [], [], []
            for place, text in enumerate(batch["text"].to_numpy()[order]):
                own = words(text)
                terms = np.fromiter(map(numbers.get, own, repeat(-1)), np.int64, len(own))
                found.append(terms[terms >= 0])
                owners.append(np.full(len(found[-1]), place))
                lengths.append(len(own))
            size = len(order)
            keys, often = np.unique(np.concatenate(found) * size + np.concatenate(owners), return_counts=True)
            term, doc = keys // size, keys % size
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.array(lengths)[doc] * count // max(total, 1)
            share = 1_000_000_000 * often // (1000 * often + SATURATION // 100 * norm)
            block = term * (size // RANGE_DOCS + 1) + doc // RANGE_DOCS
            first = np.flatnonzero(np.diff(block, prepend=-1))
            bounds = [*first.tolist(), len(keys)]
            data = [zlib.compress((doc[a:b] % RANGE_DOCS).astype("<u2").tobytes() + share[a:b].astype("<u4").tobytes(), 1) for a, b in zip(bounds, bounds[1:])]
            yield pd.DataFrame(
                {
                    "docs": [ids[order].tobytes()],
                    "terms": [term[first]],
                    "ranges": [doc[first] // RANGE_DOCS],
                    "counts": [np.diff(bounds)],
                    "best": [np.maximum.reduceat(share, first) if len(first) else first],
                    "ends": [np.cumsum([len(d) for d in data], dtype=np.int64)],
                    "blocks": [b"".join(data)],
                }
            )

    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return kept(known.mapInPandas(segments, _SEGMENT), "postings")


class _Segment:
    """Blocks of one segment, opened when they are first needed."""

    def __init__(self, row: tuple) -> None:
        self.ids = np.frombuffer(row.docs, np.int64)
        self.best = np.asarray(row.best, np.int64)
        self.ends, self.data = row.ends, row.blocks
        self.ranges: list[dict[int, int]] = [{} for _ in range(len(self.ids) // RANGE_DOCS + 1)]
        self.tops: dict[int, int] = {}
        for i, (term, place) in enumerate(zip(np.asarray(row.terms).tolist(), np.asarray(row.ranges).tolist())):
            self.ranges[place][term] = i
            self.tops[term] = max(self.tops.get(term, 0), int(self.best[i]))
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the range, and shares."""
        if i not in self.opened:
            raw = zlib.decompress(self.data[self.ends[i - 1] if i else 0 : self.ends[i]])
            n = len(raw) // 6
            self.opened[i] = np.frombuffer(raw, "<u2", n).astype(np.int64), np.frombuffer(raw, "<u4", n, 2 * n).astype(np.int64)
        return self.opened[i]


class _Results:
    """The best documents of one query so far."""

    def __init__(self, size: int) -> None:
        self.size, self.needed = size, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scores, self.ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((self.ids, -self.scores))[: self.size]
        self.scores, self.ids = self.scores[order], self.ids[order]
        if len(order) == self.size:
            self.needed = int(self.scores[-1])


def _search(segment: _Segment, query: dict[int, int], results: _Results) -> None:
    """Add the segment's documents that reach the query's results. ``query``
    has the weight of each word."""
    terms = sorted((t for t in query if t in segment.tops), key=lambda t: query[t] * segment.tops[t])
    bounds = np.cumsum([query[t] * segment.tops[t] for t in terms])
    for place, blocks in enumerate(segment.ranges):
        # Documents that have only the first words can't reach the results.
        aside = int(np.searchsorted(bounds, results.needed))
        present = [(t, blocks[t]) for t in terms[aside:] if t in blocks]
        others = [(t, blocks[t]) for t in terms[:aside] if t in blocks]
        rest = sum(query[t] * int(segment.best[i]) for t, i in others)
        if not present or rest + sum(query[t] * int(segment.best[i]) for t, i in present) < results.needed:
            continue
        scores = np.zeros(RANGE_DOCS, np.int64)
        for term, i in present:
            docs, shares = segment.block(i)
            scores[docs] += query[term] * shares
        reach = (scores > 0) & (scores + rest >= results.needed)
        for term, i in sorted(others, key=lambda other: -query[other[0]] * segment.best[other[1]]):
            if not reach.any():
                break
            docs, shares = segment.block(i)
            scores[docs] += query[term] * shares
            rest -= query[term] * int(segment.best[i])
            reach &= scores + rest >= results.needed
        found = np.flatnonzero(reach)
        if len(found):
            results.add(scores[found], segment.ids[place * RANGE_DOCS + found])


def _rank_block(docs: DataFrame, queries: list, count: int, total: int, size: int) -> DataFrame:
    asked = [Counter(words(row.text)) for row in queries]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*asked)))}
    segments = _index(docs, numbers, count, total)
    postings = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("block")).groupBy("block.terms").agg(F.sum("block.counts"))
    # At most one row per word of the queries.
    rarity = {term: int(1000 * log((2 * count + 2) / (2 * having + 1))) for term, having in postings.collect()}
    weights = [{numbers[w]: n * rarity.get(numbers[w], 0) for w, n in counts.items()} for counts in asked]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Results(size) for _ in weights]
        for batch in batches:
            for row in batch.itertuples():
                segment = _Segment(row)
                for query, results in zip(weights, best):
                    _search(segment, query, results)
        parts = [pd.DataFrame({"query": i, "doc_id": r.ids, "score": r.scores}) for i, r in enumerate(best) if len(r.ids)]
        if parts:
            yield pd.concat(parts)

    found = segments.mapInPandas(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(queries)], "query int, item_id long")
    return ranked.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 20) -> DataFrame:
    """For each query (item_id, text), the ``size`` documents with the highest
    scores above 0, fewer if there aren't as many: item_id, rank from 1, doc_id
    and score."""
    lengths = docs.select(F.regexp_count("text", F.lit(WORD)).alias("n"))
    count, total = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct = queries.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-distinct.count() // QUERIES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, (_rank_block(docs, distinct.where(part == b).collect(), count, total, size) for b in range(blocks)))
