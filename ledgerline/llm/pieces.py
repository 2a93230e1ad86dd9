"""Encode and decode texts with the pieces of a SentencePiece vocabulary.

The best path maximises the sum of the pieces' scores. It is found by a
Viterbi pass that keeps only a window of the longest piece's length: as soon
as the paths to all positions in the window run through one boundary, what
lies before it is settled and leaves memory.

Space becomes the mark U+2581, also put in front of the text. Characters that
no piece covers, and that mark itself, become bytes; decoding gives back every
text exactly. Null stays null; an empty text has no pieces. Repeated rows are
encoded one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import slices
from ledgerline.llm.words import LONGEST, WordCache

SPACE = "▁"


class PieceCodec(WordCache):
    def __init__(self, path: str) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(self.names) if model.is_byte(i)}
        self.byte_ids = {i: b for b, i in self.bytes.items()}
        ordinary = [i for i in range(len(self.names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = {self.names[i]: (model.get_score(i), i) for i in ordinary}
        self.longest = max(map(len, self.scores))
        self.unknown = min(score for score, _ in self.scores.values()) - 10.0
        # By character: (nodes behind it, score, id), the last two of the piece
        # that ends there.
        self.tree: dict = {}
        for name in sorted(self.scores):
            nodes = self.tree
            for k, char in enumerate(name, 1):
                nodes = nodes.setdefault(char, ({}, *self.scores.get(name[:k], (0.0, -1))))[0]
        # Between two characters that no piece holds side by side, every path
        # has a boundary, so that both sides can be settled on their own.
        self.pairs = {name[k : k + 2] for name in self.scores for k in range(len(name) - 1)}
        self.by_word = not any(pair[1] == SPACE != pair[0] for pair in self.pairs)

    def settle(self, text: str) -> Iterator[list[int]]:
        """Ids of the best path through ``text``, in runs, as each is settled."""
        tree, longest, unknown, low = self.tree, self.longest, self.unknown, float("-inf")
        settled = at = 0  # the last settled boundary; how far behind it paths have been extended
        best, back = [0.0], [(0, -1)]  # per boundary from there on: score; where its last piece begins, and its id

        def path(end: int) -> list[int]:
            ids = []
            while end:
                begin, piece = back[end]
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[settled + begin : settled + end].encode("utf-8", "surrogatepass"))]
                end = begin
            return ids[::-1]

        while True:
            stop = min(len(text) - settled, at + 4 * longest)
            more = stop + longest + 1 - len(best)
            best += [low] * more
            back += [(0, -1)] * more
            for begin in range(at, stop):
                here, end, nodes = best[begin], begin, tree
                for char in text[settled + begin : settled + begin + longest]:
                    if char not in nodes:
                        break
                    nodes, score, piece = nodes[char]
                    end += 1
                    if piece >= 0 and here + score > best[end]:
                        best[end], back[end] = here + score, (begin, piece)
                if here + unknown > best[begin + 1]:
                    best[begin + 1], back[begin + 1] = here + unknown, (begin, -1)
            at = stop
            if settled + at == len(text):
                yield path(at)
                return
            # Follow the paths to all open boundaries back until they meet.
            ends = {end for end in range(at, len(best)) if best[end] > low}
            while len(ends) > 1:
                latest = max(ends)
                ends.remove(latest)
                ends.add(back[latest][0])
            if met := ends.pop():
                yield path(met)
            settled, at = settled + met, at - met
            best = [score - best[met] for score in best[met:]]
            back = [(0, -1)] + [(begin - met, piece) for begin, piece in back[met + 1 :]]

    def make(self, word: str) -> bytes:
        pairs = self.pairs
        # Each cut is one call deeper, so long words are settled whole.
        for k in range(len(word) - 1, max(len(word) - 5, 0), -1) if len(word) <= LONGEST else ():
            if word[k - 1 : k + 1] not in pairs:
                return self[word[:k]] + self[word[k:]]
        return b"".join([struct.pack(f"<{len(run)}i", *run) for run in self.settle(word)])

    def encode(self, text: str | None) -> np.ndarray | None:
        if not text:
            return None if text is None else np.zeros(0, np.int32)
        self.renew()
        mark = np.array([self.bytes[b] for b in SPACE.encode()], "<i4").tobytes()
        parts = []
        for k, part in enumerate(text.split(SPACE)):
            part = part if k else " " + part
            if self.by_word:
                # A word starts at its first space; further spaces belong to it.
                words = re.findall(" +[^ ]*|[^ ]+", part) if "  " in part else [w if i == 0 else " " + w for i, w in enumerate(part.split(" "))]
                parts.append(b"".join(map(self.__getitem__, [w.replace(" ", SPACE) for w in words if w])))
            else:
                parts.append(self.make(part.replace(" ", SPACE)))
        return np.frombuffer(mark.join(parts), "<i4")

    def decode(self, ids: Iterable[int] | None) -> str | None:
        if ids is None:
            return None
        ids, names = list(ids), self.names
        if self.byte_ids.keys().isdisjoint(ids):
            text = "".join([names[i] for i in ids]).replace(SPACE, " ")
        else:
            joined = b"".join([bytes([self.byte_ids[i]]) if i in self.byte_ids else names[i].replace(SPACE, " ").encode() for i in ids])
            text = joined.decode("utf-8", "surrogatepass")
        return text[1:]


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a model file, read once per process."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Per row: doc_id, ids (the text's pieces) and exact (whether they decode
    to the same text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(path)
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            for a, b in slices(texts):
                ids = [pieces.encode(t) for t in texts[a:b]]
                exact = [pieces.decode(None if i is None else i.tolist()) == t for i, t in zip(ids, texts[a:b])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].array, "ids": pd.Series(ids, dtype=object), "exact": exact})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, exact boolean"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def decoded(ids: Column, path: str) -> Column:
    """A column of piece ids as texts."""
    return F.pandas_udf(lambda rows: pd.Series([codec(path).decode(r) for r in rows], dtype=object), "string")(ids)
