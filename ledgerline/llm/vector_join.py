"""Find similar vectors of the same label by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each
other, and so do their projections on any direction. The projections on the
leading principal directions are cut into cells of that width, and vectors are
sorted by their cells. Intervals of this order are joined recursively; two
intervals whose cells lie more than one apart in some direction hold no link
and are skipped. Spark sorts the vectors and cuts the order into blocks; each
pair of blocks that may hold links is a row of its own.

Equal vectors stand for one, with their number. Vectors that are null, zero,
or hold null or non-finite components, and those without a label, link with
nothing. Vectors of different lengths never link. Repeated rows are vectors
like others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.work import kept

SIMILARITY = 0.93
DIRECTIONS = 4
BLOCK_VECTORS = 4096
LEAF_VECTORS = 256


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the leading directions of all unit vectors. Tasks add
    up products of components, so only one matrix per length is gathered."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, group in batch.groupby("size"):
                unit = _unit(np.stack(group["vector"].to_numpy()))
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "at": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select("size", "vector").mapInPandas(products, "size int, at int, value double").groupBy("size", "at").agg(F.sum("value").alias("value"))
    found = {}
    for size, group in rows.toPandas().groupby("size"):
        matrix = group.sort_values("at")["value"].to_numpy().reshape(size, size)
        found[size] = np.linalg.eigh(matrix)[1][:, ::-1][:, :DIRECTIONS]
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling first keeps very large and very small components in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _stars(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as all pairs (a, b), one per node."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    nodes = np.flatnonzero(label != np.arange(size))
    return nodes, label[nodes]


def join_blocks(vectors: tuple, cells: tuple, copies: tuple, same: bool, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join two blocks in grid order, or one with itself. Returns how many
    vectors each one links with (first block, then second) and connecting
    links between places in both blocks, one after the other."""
    first = len(vectors[0])
    units = [_unit(v) for v in vectors]
    counts = [np.zeros(len(v), np.int64) for v in vectors]
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    todo = [(0, first, 0, len(vectors[1]))]
    while todo:
        i, j, k, m = todo.pop()
        if same and k < i:
            continue  # the mirrored pair of intervals is joined
        x, y = cells[0][i:j], cells[1][k:m]
        if ((x.min(axis=0) > y.max(axis=0) + 1) | (y.min(axis=0) > x.max(axis=0) + 1)).any():
            continue
        if j - i > LEAF_VECTORS or m - k > LEAF_VECTORS:
            # Halves fall on the same places on both sides.
            left = [(i, j)] if j - i <= LEAF_VECTORS else [(i, i + _half(j - i)), (i + _half(j - i), j)]
            right = [(k, m)] if m - k <= LEAF_VECTORS else [(k, k + _half(m - k)), (k + _half(m - k), m)]
            todo += [(*p, *q) for p in left for q in right]
            continue
        linked = units[0][i:j] @ units[1][k:m].T >= similarity
        if same and i == k:
            np.fill_diagonal(linked, False)
        counts[0][i:j] += linked @ copies[1][k:m]
        if not (same and i == k):
            counts[1][k:m] += copies[0][i:j] @ linked
        near, far = np.nonzero(linked)
        a, b = np.concatenate([a, near + i]), np.concatenate([b, far + k + (0 if same else first)])
        if len(a) > 1 << 20:
            a, b = _stars(a, b, first + len(vectors[1]))
    return np.concatenate([counts[0] + counts[1]] if same else counts), *_stars(a, b, first + len(vectors[1]))


def _half(n: int) -> int:
    """The largest power of two times the leaf size below ``n``."""
    return LEAF_VECTORS << ((n - 1) // LEAF_VECTORS).bit_length() - 1


def _blocks(vectors: DataFrame, directions: dict[int, np.ndarray], width: float) -> DataFrame:
    """The vectors in grid order, cut into blocks of one label and length."""
    names = [f"c{k}" for k in range(DIRECTIONS)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.zeros((len(batch), DIRECTIONS), np.int64)
            for size, at in batch.groupby("size").indices.items():
                projected = _unit(np.stack(batch["vector"].to_numpy()[at])) @ directions[size]
                cells[at, : projected.shape[1]] = np.floor(projected / width)
            yield batch.assign(**dict(zip(names, cells.T)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            change = (batch[["label", "size"]].to_numpy()[1:] != batch[["label", "size"]].to_numpy()[:-1]).any(axis=1)
            bounds = [0, *(np.flatnonzero(change) + 1).tolist()]
            for a, b in zip(bounds, bounds[1:]):
                yield from (block(batch.iloc[i : min(i + BLOCK_VECTORS, b)]) for i in range(a, b, BLOCK_VECTORS))
            at = bounds[-1]
            while len(batch) - at > BLOCK_VECTORS:
                yield block(batch.iloc[at : at + BLOCK_VECTORS])
                at += BLOCK_VECTORS
            rest = batch.iloc[at:]
        if rest is not None and len(rest):
            yield block(rest)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        cells = rows[names].to_numpy()
        return pd.DataFrame(
            {
                "block": [rows["node"].iloc[0]],
                "label": [rows["label"].iloc[0]],
                "size": [rows["size"].iloc[0]],
                "low": [cells.min(axis=0)],
                "high": [cells.max(axis=0)],
                "nodes": [b"".join(rows["node"])],
                "copies": [rows["copies"].to_numpy().tobytes()],
                "cells": [cells.tobytes()],
                "vectors": [np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()],
            }
        )

    schema = "node binary, label string, size int, vector array<double>, copies long, " + ", ".join(f"{n} long" for n in names)
    ordered = vectors.mapInPandas(place, schema).repartitionByRange("label", "size", *names, "node").sortWithinPartitions("label", "size", *names, "node")
    return ordered.mapInPandas(cut, "block binary, label string, size int, low array<long>, high array<long>, nodes binary, copies binary, cells binary, vectors binary")


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Pairs of blocks whose cells are next to each other in all directions.
    They are matched by the cells of the first direction, which sort first."""
    sides = blocks.select("block", "label", "size", "low", "high")
    left = sides.withColumn("cell", F.explode(F.sequence(F.col("low")[0], F.col("high")[0])))
    right = sides.withColumn("cell", F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)))
    near = " AND ".join(f"l.low[{k}] <= r.high[{k}] + 1 AND r.low[{k}] <= l.high[{k}] + 1" for k in range(DIRECTIONS))
    pairs = left.alias("l").join(right.alias("r"), ["label", "size", "cell"]).where(f"l.block <= r.block AND {near}")
    return pairs.select(F.col("l.block").alias("one"), F.col("r.block").alias("two")).distinct()


def _join_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per pair of blocks: links of each vector, and connecting links."""
    for batch in batches:
        for row in batch.itertuples():
            same = row.one == row.two
            vectors = tuple(np.frombuffer(v, np.float64).reshape(-1, row.size) for v in (row.vectors_one, row.vectors_two))
            cells = tuple(np.frombuffer(c, np.int64).reshape(-1, DIRECTIONS) for c in (row.cells_one, row.cells_two))
            copies = tuple(np.frombuffer(c, np.int64) for c in (row.copies_one, row.copies_two))
            counts, a, b = join_blocks(vectors, cells, copies, same)
            nodes = np.frombuffer(row.nodes_one if same else row.nodes_one + row.nodes_two, "V16")
            linked = np.flatnonzero(counts)
            names = lambda at: [nodes[i].tobytes() for i in at]
            yield pd.DataFrame({"a": names(linked) + names(a), "b": [None] * len(linked) + names(b), "links": np.concatenate([counts[linked], np.zeros(len(a), np.int64)])})


def link_similar_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (how
    many others it links with directly) and component_id (the smallest vec_id
    that links lead to, itself included)."""
    width = float(np.sqrt(2 - 2 * SIMILARITY)) * (1 + 1e-9)
    exact = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    identity = F.unhex(F.md5(F.concat_ws(" ", F.col("label").cast("string"), F.transform("embedding", lambda x: (x + 0.0).cast("string"))).cast("binary")))
    rows = kept(vectors.select("vec_id", F.when(F.col("label").isNotNull() & usable, identity).alias("node"), F.col("label").cast("string").alias("label"), exact.alias("vector")), "vectors")
    distinct = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("label").alias("label"), F.size(F.first("vector")).alias("size"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    blocks = kept(_blocks(distinct, principal_directions(distinct), width), "blocks")
    side = lambda name: blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("nodes", "copies", "cells", "vectors")], *(["size"] if name == "one" else []))
    pairs = _block_pairs(blocks).join(side("one"), "one").join(side("two"), "two")
    found = kept(pairs.repartition("one", "two").mapInPandas(_join_rows, "a binary, b binary, links long"), "links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    reached = components(found.where("b IS NOT NULL").select("a", "b"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    nodes = nodes.join(links, "node", "left").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(nodes, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
