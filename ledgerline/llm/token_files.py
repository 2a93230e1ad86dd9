"""Token ids of a corpus as flat binary files that training can memory-map.

Documents are ordered by id over all files. Each part has three files:

* ``NNNNN.ids``: the ids of its documents, end id included, one after the
  other, as little-endian unsigned integers (16 bits if the vocabulary fits);
* ``NNNNN.offsets``: where each document begins in that file, and the end, as
  64-bit unsigned integers;
* ``NNNNN.docs``: the document ids as 64-bit integers.

``index.json`` lists the parts with the number of ids before each of them.

Null texts are empty: they hold the end id alone. Null document ids come
first and are stored as the smallest 64-bit integer. Rows that repeat an id
follow each other in text order. Other columns are ignored. An empty table
gives an index without documents.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import WordCache
from ledgerline.llm.work import mounted

NO_ID = -(1 << 63)
READ_IDS = 4_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    if it is printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in printable else next(free)) for b in range(256)}


class WordEncoder(WordCache):
    """Encodes texts with a byte-level tokenizer that lowers them and drops
    white space. It works word by word, so that frequent words are encoded
    once."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.code = {2: "H", 4: "I"}[self.kind.itemsize]
        self.letters = _byte_letters()

    def make(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and word == word.lower():
            # One run of letters: nothing to split or normalise.
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            stem = word.rstrip("$%&*#!.,;:?|")
            if stem != word and stem.isalpha() and stem.lower().isalpha():
                # Letters and the symbols behind them are separate tokens, unless
                # lowering leaves a mark behind the last letter, as with "İ".
                return self[stem] + self[word[len(stem) :]]
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode(self, text: str | None) -> bytes:
        """The text's ids in the file format."""
        self.renew()
        text = (text or "").replace("\n", " ")
        # The tokenizer lowers texts itself. Doing so here lets words share an
        # entry, but special tokens and the Greek sigma depend on their case.
        if "<|" not in text and "Σ" not in text and "İ" not in text:
            # It composes characters before lowering and not again afterwards;
            # texts where that makes a difference stay as they are.
            lowered = unicodedata.normalize("NFC", text).lower()
            text = lowered if unicodedata.is_normalized("NFC", lowered) else text
        return b"".join(map(self.__getitem__, text.split(" ")))


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _write_part(folder: str, part: int, rows: Iterable[tuple[int, bytes]], end: bytes) -> tuple[int, int]:
    """Write one part's files. Each appears under its name only when complete,
    and a repeated attempt replaces it by the same content."""
    names = {kind: os.path.join(folder, f"{part:05d}.{kind}") for kind in ("ids", "offsets", "docs")}
    attempt = f".{uuid.uuid4().hex}"
    docs, offsets = [], [0]
    with open(names["ids"] + attempt, "wb") as out:
        for doc, ids in rows:
            out.write(ids)
            out.write(end)
            docs.append(doc)
            offsets.append(offsets[-1] + len(ids) // len(end) + 1)
    np.array(offsets, "<u8").tofile(names["offsets"] + attempt)
    np.array(docs, "<i8").tofile(names["docs"] + attempt)
    for name in names.values():
        os.replace(name + attempt, name)
    return len(docs), offsets[-1]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the files below ``folder``."""
    folder = mounted(folder)
    os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        rows = ((doc, encoder.encode(text)) for batch in batches for doc, text in zip(batch["doc_id"], batch["text"]))
        part = TaskContext.get().partitionId()
        count, ids = _write_part(folder, part, rows, np.array(end_id, encoder.kind).tobytes())
        yield pd.DataFrame({"part": [part], "docs": [count], "ids": [ids], "width": [encoder.kind.itemsize]})

    ordered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # One row per part, whatever the number of documents.
    parts = sorted(ordered.mapInPandas(write, "part int, docs long, ids long, width int").collect())
    first, listed = 0, []
    for row in parts:
        listed.append({"part": row.part, "docs": row.docs, "ids": row.ids, "first": first})
        first += row.ids
    with open(os.path.join(folder, "index.json"), "w") as out:
        json.dump({"id_bytes": parts[0].width if parts else 4, "ids": first, "parts": listed}, out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids before it in the corpus), n_tokens and
    ids, as packed little-endian unsigned 32-bit integers. One task maps the
    files of one part and copies a bounded number of ids at a time."""
    folder = mounted(folder)
    with open(os.path.join(folder, "index.json")) as source:
        index = json.load(source)
    parts, kind = [p for p in index["parts"] if p["docs"]], np.dtype(f"<u{index['id_bytes']}")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (parts[i] for i in batch["id"]):
                open_map = lambda name, dtype: np.memmap(os.path.join(folder, f"{part['part']:05d}.{name}"), dtype, "r")
                ids, offsets, docs = open_map("ids", kind), open_map("offsets", "<u8").astype(np.int64), open_map("docs", "<i8")
                at = 0
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(docs[at:to], "Int64").copy(),
                            "start": offsets[at:to] + part["first"],
                            "n_tokens": np.diff(offsets[at : to + 1]),
                            "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1 : to + 1])],
                        }
                    )
                    at = to

    table = spark.range(0, len(parts), 1, max(len(parts), 1)).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
    return table.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
