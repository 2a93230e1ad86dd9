"""Deal documents to shards that are alike in bytes, words and rows at once.

This is vector bin packing: every item has a size in each of the three
measures, and the largest items go first, each to the shard where the dot
product of its sizes and the shard's residual capacity is highest.

Equal texts form a group, which stays together if it fits in a shard. A larger
one is cut into pieces of a small part of a shard. Small groups are packed by
the bundle: hashes put them into a fixed number of bundles. So the number of
items to pack depends on the number of shards alone, however many documents
there are; their sizes are added up by Spark, and only the packing of these
sums runs on the driver.

Null is an empty text. Repeated rows and null ids are rows like others. Other
columns are ignored. An empty table gives an empty result. With few or very long
documents, shards can't be alike; each document is in one shard all the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import kept

# A group is an item of its own from this part of a shard on; the others share
# as many bundles per shard. Pieces of cut groups are a little larger.
GRAIN, PIECES = 256, 64
# Bytes that each row takes besides its text.
ROW_BYTES = 16
_BLOCK_ROWS = 1 << 16
MEASURES = ["size", "words", "rows"]


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given its size in each measure."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    residual = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        placed[item] = shard = int(np.argmax(residual @ share[item]))
        residual[shard] -= share[item]
    return placed


def _items(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with the ``item`` that each belongs to."""
    sums = [F.sum(m).alias(m) for m in MEASURES]
    total = rows.agg(*sums).first()
    part = F.greatest(*(F.col(m) * F.lit(shards / max(total[m] or 0, 1)) for m in MEASURES))
    # Fewer than 3 * shards * GRAIN groups are as large as that.
    large = rows.groupBy("text_key").agg(*sums).withColumn("part", part).where(F.col("part") >= 1 / GRAIN)
    large = large.select("text_key", F.when(F.col("part") > 1, F.ceil(F.col("part") * PIECES)).otherwise(1).alias("pieces"))
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(shards * GRAIN)).cast("string")
    piece = F.concat_ws(":", F.hex("text_key"), F.pmod("row", "pieces"))
    return rows.join(F.broadcast(large), "text_key", "left").withColumn("item", F.when(F.col("pieces").isNull(), bundle).otherwise(piece))


def deal_to_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per row: doc_id, size (bytes of the text and ``ROW_BYTES``), text_crc32,
    shard from 0, and slot, its place in the shard from 0 without gaps."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Row numbers are written, as they could differ if computed again.
    rows = _items(kept(rows, "rows"), shards)
    items = rows.groupBy("item").agg(*(F.sum(m).alias(m) for m in MEASURES)).toPandas().sort_values("item", ignore_index=True)
    places = items[["item"]].assign(shard=pack(items[MEASURES].to_numpy(float), shards))
    places = docs.sparkSession.createDataFrame(places, "item string, shard int")
    placed = rows.join(F.broadcast(places), "item").withColumn("block", F.floor(F.col("row") / _BLOCK_ROWS))
    # Slots follow the row numbers: counted in each block of rows, behind the
    # rows of earlier blocks.
    blocks = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    slots = placed.withColumn("slot", within).join(blocks.select("shard", "block", before.alias("before")), ["shard", "block"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).cast("long").alias("slot"))
