"""Group near-duplicate documents by ProbMinHash signatures.

Texts are multisets of five-word shingles; two are near duplicates if their
weighted Jaccard similarity (shared over all shingles, repeats counted) is at
least 0.8. Each shingle of a text throws points at the registers of its
signature: a Poisson process whose rate is the shingle's count. A register
keeps the shingle that reaches it first, so two texts agree in a register with
their probability Jaccard similarity, which is never below the weighted one of
near duplicates. A shingle stops as soon as its next point comes later than
every register's first.

Texts that agree in all registers of a band are compared exactly. Equal texts
are joined beforehand and stand for one. A bucket with many different texts is
cut into blocks, and each pair of blocks is compared in a task of its own; of
the links found there, only those that connect the block's texts are kept.

Null is an empty text. Texts without words are near duplicates only of equal
ones; those of fewer than five words have one shingle. Repeated rows and null
ids are rows like others. An empty table gives an empty result. Columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.text import mix, shingles, slices
from ledgerline.llm.work import kept

SIMILARITY = 0.8
# At a similarity of 0.8, all but one pair in 20,000 agree in some band.
BANDS, ROWS = 25, 5
FIRST_BANDS = 4
BLOCK_TEXTS = 512
_U64 = np.uint64
_STEP = _U64(0xD1342543DE82EF95)


def counted(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, how often each occurs, and the texts' offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])) if len(found) else np.zeros(0, int)
    return found[first], np.diff(first, append=len(found)), np.searchsorted(owner[first], np.arange(len(offsets)))


def signatures(found: np.ndarray, counts: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` registers per text; zeros if it has no shingles."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    times, holders = np.full(texts * size, np.inf), np.zeros(texts * size, _U64)
    active, at = np.arange(len(found)), np.zeros(len(found))
    drawn, batch = 0, 1
    while len(active):
        steps = np.arange(drawn, drawn + batch, dtype=_U64) * _STEP
        random = mix(found[active, None] + steps)
        waits = -np.log((random >> _U64(11)).astype(float) * 2.0**-53 + 2.0**-54) / counts[active, None]
        arrivals = at[active, None] + np.cumsum(waits, axis=1)
        register = ((mix(random ^ _STEP) >> _U64(32)) * _U64(size) >> _U64(32)).astype(np.int64) + owner[active, None] * size
        early = np.flatnonzero(arrivals.ravel() < times[register.ravel()])
        early = early[np.argsort(-arrivals.ravel()[early], kind="stable")]  # the earliest is written last
        times[register.ravel()[early]] = arrivals.ravel()[early]
        holders[register.ravel()[early]] = found[active[early // batch]]
        at[active] = arrivals[:, -1]
        latest = times.reshape(texts, size).max(axis=1)
        active = active[at[active] < latest[owner[active]]]
        drawn, batch = drawn + batch, min(2 * batch, 32)
    return holders.reshape(texts, size)


def band_keys(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Per text, one 64-bit key for each band; none if it has no words."""
    keys = []
    for a, b in slices(texts):
        found, counts, offsets = counted(*shingles(texts[a:b]))
        registers = signatures(found, counts, offsets, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
        total = np.arange(BANDS, dtype=_U64)[None, :].repeat(b - a, axis=0)
        for k in range(ROWS):
            total = mix((total + registers[:, :, k]) * _STEP)
        filled = np.diff(offsets) > 0
        keys += [row if full else row[:0] for row, full in zip(total.view(np.int64), filled)]
    return keys


def similarities(texts: Sequence[str | None]) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, as a matrix."""
    found, counts, offsets = counted(*shingles(texts))
    # The n-th occurrence of a shingle is an element of its own, which makes
    # the weighted similarity that of plain sets.
    element = np.repeat(found, counts)
    nth = np.arange(len(element)) - np.repeat(np.cumsum(counts) - counts, counts)
    element = mix(element + nth.astype(_U64) * _STEP)
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(offsets)), counts)
    sizes = np.bincount(owner, minlength=len(texts)).astype(float)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    column = np.cumsum(np.diff(element, prepend=element[:1]) != 0) if len(element) else element.astype(int)
    repeated = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    column, owner = column[repeated], owner[repeated]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0) if len(column) else column
    shared = np.zeros((len(texts), len(texts)))
    width = 1 << 13
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(texts), width), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    return shared / np.maximum(sizes[:, None] + sizes[None, :] - shared, 1)


def connecting(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first member of each connected group to the others."""
    label = np.full(len(linked), -1)
    pairs = []
    for first in range(len(linked)):
        if label[first] >= 0:
            continue
        label[first], todo = first, [first]
        while todo:
            new = np.flatnonzero(linked[todo].any(axis=0) & (label < 0))
            label[new] = first
            todo = list(new)
            pairs += [(first, int(n)) for n in new]
    return pairs


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the texts of each group; its rows follow each other, perhaps
    over several batches."""

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        pairs = connecting(similarities(list(group["text"])) >= SIMILARITY) if len(group) > 1 else []
        return pd.DataFrame({"a": [nodes[i] for i, _ in pairs], "b": [nodes[j] for _, j in pairs]})

    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch[["bucket", "i", "j"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist()]
        found = [compared(batch.iloc[a:b]) for a, b in zip(bounds, bounds[1:])]
        rest = batch.iloc[bounds[-1] :]
        if found:
            yield pd.concat(found)
    if rest is not None:
        yield compared(rest)


def _text_key(docs: DataFrame) -> F.Column:
    return F.unhex(F.md5(F.coalesce(docs["text"], F.lit("")).cast("binary")))


def _compare(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar texts of each bucket, given its
    members and the components they are known to be in."""
    several = F.min("component") != F.max("component")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("all"), several.alias("open"))
    # Buckets with the same members are compared once.
    buckets = buckets.where("open").groupBy("n", "least", "all").agg(F.min("bucket").alias("bucket"))
    buckets = buckets.select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = members.join(buckets, "bucket").withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("node", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    groups = placed.join(texts, "node").select("bucket", "i", "j", "node", "text")
    groups = groups.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "node")
    return kept(groups.mapInPandas(_links, "a binary, b binary"), "links")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents as (doc_id, node), and the different texts as (node,
    class_id, kept_node), where a node is the digest of a text."""
    keys = F.pandas_udf(lambda texts: pd.Series(band_keys(list(texts))), "array<long>")
    keyed = kept(docs.select("doc_id", _text_key(docs).alias("node"), keys(F.coalesce("text", F.lit(""))).alias("bands")), "signatures")
    nodes = keyed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(members.join(shared.select("bucket"), "bucket"), "members")
    # Different texts with the same digest don't occur; any one will do.
    texts = docs.select(_text_key(docs).alias("node"), "text").join(members.select("node").distinct(), "node", "left_semi")
    texts = kept(texts.groupBy("node").agg(F.first("text").alias("text")), "texts")
    links = _compare(members.where(F.col("band") < FIRST_BANDS).select("bucket", "node", F.col("node").alias("component")), texts)
    # Most groups are connected by now. What is left to compare are buckets of
    # the other bands whose texts aren't.
    reached = components(links)
    rest = members.where(F.col("band") >= FIRST_BANDS).join(reached, "node", "left")
    more = _compare(rest.select("bucket", "node", F.coalesce("component", "node").alias("component")), texts)
    reached = components(more.union(reached.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    classes = nodes.select("node", "doc_id").join(reached, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    first = classes.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    classes = classes.join(first, "component").select("node", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("kept_node"))
    return keyed.select("doc_id", "node"), classes


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and class_id, the smallest id among the documents that
    near-duplicate links connect with it, itself included."""
    keyed, classes = _classes(docs)
    return keyed.join(classes, "node").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates with all its columns: the one
    with the smallest id."""
    _, classes = _classes(docs)
    chosen = classes.where("node = kept_node").select("node", F.col("class_id").alias("id"))
    # Whole rows travel as one column, so that no name can clash.
    rows = docs.select(_text_key(docs).alias("node"), docs["doc_id"].alias("id"), F.struct("*").alias("row"))
    match = (rows["node"] == chosen["node"]) & rows["id"].eqNullSafe(chosen["id"])
    return rows.join(chosen, match, "left_semi").dropDuplicates(["node", "id"]).select("row.*")
