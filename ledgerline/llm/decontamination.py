"""Find passages of benchmark items in documents.

A document is read in windows of as many words as the item has; one with fewer
words than the item is a single window. Windows and items have 64-bit SimHash fingerprints of their five-word shingles, weighted
by how often each occurs. Fingerprints are looked up in six blocks of bits:
two within 17 bits of each other differ by at most two bits in some block, so
looking up every value within two bits of each item's blocks misses none of
them. The weighted Jaccard similarity of the shingles then decides: a passage
counts from 0.8 on.

A window that similar shares at least four ninths of its own and the item's
shingles taken together: eight ninths of its own if both are equally long.
Windows with fewer shingles of any item get no fingerprint.

Null and empty texts hold no passage, and items without words are in none.
Items without an id are found too, each under a null id.
Items of fewer than five words count as one shingle. Repeated rows are
searched one by one; without documents or items nothing is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import SHINGLE_WORDS, mix, slices, windows, word_hashes
from ledgerline.llm.work import kept

SIMILARITY = 0.8
RADIUS = 17
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit, bits
ITEMS_PER_PASS = 20_000
_U64 = np.uint64
_TABLE_BITS = 22


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes; repeats in a row weigh more."""
    bits = np.unpackbits(np.ascontiguousarray(mix(shingles)).view(np.uint8).reshape(*shingles.shape, 8), axis=-1)
    return np.packbits(bits.sum(axis=1, dtype=np.int32) * 2 > shingles.shape[1], axis=-1).view(_U64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two arrays of shingles."""
    keys, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(places[: len(a)], minlength=len(keys)), np.bincount(places[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items by their number of words, then by blocks of bits."""

    def __init__(self, ids: Sequence[int | None], texts: Sequence[str | None]) -> None:
        words, offsets = word_hashes(texts)
        # Each item without an id stays an item of its own.
        self.ids = [(i is None, n if i is None else i) for n, i in enumerate(ids)]
        self.shingles: dict[int, np.ndarray] = {}
        by_length: dict[int, list[int]] = defaultdict(list)
        for i in range(len(self.ids)):
            own = words[offsets[i] : offsets[i + 1]]
            if len(own):
                self.shingles[i], _ = windows(own, np.array([0, len(own)]), min(SHINGLE_WORDS, len(own)))
                by_length[len(own)].append(i)
        self.lengths = {length: self._blocks(items) for length, items in sorted(by_length.items())}
        # Whether any item has a shingle, by the size of the shingle in words.
        self.known = {}
        for size in {min(SHINGLE_WORDS, length) for length in by_length}:
            every = [self.shingles[i] for length, items in by_length.items() if min(SHINGLE_WORDS, length) == size for i in items]
            self.known[size] = np.zeros(1 << _TABLE_BITS, bool)
            self.known[size][np.concatenate(every) >> _U64(64 - _TABLE_BITS)] = True

    def _blocks(self, items: list[int]) -> tuple[dict[int, int], dict[tuple[int, int], list[int]]]:
        prints = {i: int(fingerprints(self.shingles[i][None, :])[0]) for i in items}
        table = defaultdict(list)
        near = RADIUS // len(BLOCKS)
        for i, value in prints.items():
            for block, (first, bits) in enumerate(BLOCKS):
                own = value >> first & (1 << bits) - 1
                for flips in range(near + 1):
                    for chosen in combinations(range(bits), flips):
                        table[block, own ^ sum(1 << b for b in chosen)].append(i)
        return prints, dict(table)

    def find(self, texts: Sequence[str | None]) -> list[dict[tuple[bool, int], float]]:
        """Per text: items, as (whether its id is null, id or place), and the similarity of their best window."""
        found: list[dict[tuple[bool, int], float]] = [{} for _ in texts]
        words, offsets = word_hashes(texts)
        for size, known in self.known.items():
            shingles, starts = windows(words, offsets, size)
            hits = known[shingles >> _U64(64 - _TABLE_BITS)]
            if not hits.any():
                continue
            before = np.concatenate([[0], np.cumsum(hits)])
            places = np.flatnonzero(hits)
            own = np.diff(starts)
            shared = before[starts[1:]] - before[starts[:-1]]
            for length in (n for n in self.lengths if min(SHINGLE_WORDS, n) == size):
                count = length - size + 1
                for text in np.flatnonzero((own < count) & (shared > 0) & (shared * 9 >= (own + count) * 4)):
                    self._match(shingles, starts[text : text + 1], [text], length, own[text], found)
                # A similar window holds a known shingle among its first ones.
                slack = count // 9
                first = np.unique((places[:, None] - np.arange(slack + 1)).ravel()) if slack else places
                first = first[first >= 0]
                owner = np.searchsorted(starts, first, "right") - 1
                first, owner = (x[first + count <= starts[owner + 1]] for x in (first, owner))
                enough = (before[first + count] - before[first]) * 9 >= count * 8
                for a in range(0, int(enough.sum()), 4096):
                    self._match(shingles, first[enough][a : a + 4096], owner[enough][a : a + 4096], length, count, found)
        return found

    def _match(self, shingles, first, owner, length, count, found) -> None:
        rows = shingles[first[:, None] + np.arange(count)]
        prints, table = self.lengths[length]
        for row, text, value in zip(rows, owner, fingerprints(rows).tolist()):
            near = {i for block, (low, bits) in enumerate(BLOCKS) for i in table.get((block, value >> low & (1 << bits) - 1), ())}
            for i in near:
                if (value ^ prints[i]).bit_count() <= RADIUS and found[text].get(self.ids[i], 0) < 1:
                    similarity = weighted_similarity(row, self.shingles[i])
                    if similarity >= SIMILARITY:
                        found[text][self.ids[i]] = max(similarity, found[text].get(self.ids[i], 0))


def _passes(items: DataFrame) -> Iterator[tuple[ItemIndex, bool]]:
    """Indexes of a bounded number of items each, together all items, and
    whether it is the last one."""
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    passes = items.count() // ITEMS_PER_PASS + 1
    place = F.pmod(F.when(F.col("item_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("item_id")), F.lit(passes))
    for k in range(passes):
        rows = items.where(place == k).collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows]), k == passes - 1


def _leaked_items(docs: DataFrame, index: ItemIndex) -> Column:
    """Array of (item_id, similarity) of the index's items found in a text."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def find(texts: pd.Series) -> pd.Series:
        texts = list(texts)
        rows = [found for a, b in slices(texts) for found in shared.value.find(texts[a:b])]
        return pd.Series([[{"item_id": None if unnamed else i, "similarity": s} for (unnamed, i), s in sorted(row.items())] for row in rows], dtype=object)

    return F.pandas_udf(find, "array<struct<item_id: bigint, similarity: double>>")(docs["text"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document row and item found in it: doc_id, item_id and the
    similarity of the best window. A pass is written before the next one
    begins, so that tasks hold the index of one pass only."""
    found = []
    for index, last in _passes(items):
        leaks = docs.select("doc_id", F.explode(_leaked_items(docs, index)).alias("leak")).select("doc_id", "leak.*")
        found.append(leaks if last else kept(leaks, "leaks"))
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all columns. Each pass
    searches what the one before it left."""
    for index, last in _passes(items):
        docs = docs.where(F.size(_leaked_items(docs, index)) == 0)
        docs = docs if last else kept(docs, "searched")
    return docs
