"""Word and shingle hashes of whole texts, computed with numpy inside tasks.

A word is a maximal run of letters and digits. Texts are handled in slices
of bounded size, so a task's memory does not follow the size of its batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U64 = np.uint64


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Per code point: 0 white space and control characters, 1 letters and
    digits, 2 everything else."""
    chars = map(chr, range(0x110000))
    return np.fromiter((1 if c.isalnum() else 0 if c.isspace() or c < " " else 2 for c in chars), np.uint8, 0x110000)


def _make_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], _U64).repeat(size, axis=1)
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1, dtype=_U64))


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _make_powers(SLICE_CHARS + 2)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h ^= h >> _U64(27)
    h *= _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _pieces(text: str) -> Iterator[str]:
    """Cut a very long text behind white space into parts of a slice's size.
    A single word longer than that is cut where the slice ends."""
    at = 0
    while len(text) - at > SLICE_CHARS:
        cut = max(text.rfind(" ", at, at + SLICE_CHARS), text.rfind("\n", at, at + SLICE_CHARS)) + 1
        cut = cut if cut > at else at + SLICE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``chars`` characters; a
    longer text gets a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None], lower: bool = True, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` in order, and the offsets of each text
    in them. Null is an empty text. With ``symbols``, a run of other visible
    characters counts as a word too."""
    parts, owners = [], []
    for i, text in enumerate(texts):
        for piece in _pieces((text or "").lower() if lower else text or ""):
            parts.append(piece)
            owners.append(i)
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for a, b in slices(parts, SLICE_CHARS):
        h, n = _slice_hashes(parts[a:b], symbols)
        hashes.append(h)
        np.add.at(counts, owners[a:b], n)
    return np.concatenate(hashes) if hashes else np.zeros(0, _U64), np.concatenate([[0], np.cumsum(counts)])


def _slice_hashes(parts: list[str], symbols: bool) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[points]
    if not symbols:
        kind = kind * (kind == 1)
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    first = edge[:-1][kind[edge[:-1]] > 0] if len(edge) else edge
    last = edge[1:][kind[edge[:-1]] > 0] if len(edge) else edge
    # Lowering a text can lengthen it a little, so a slice may pass its bound.
    powers, inverses = _slice_powers() if len(points) <= SLICE_CHARS else _make_powers(len(points) + 1)
    sums = np.zeros(len(points) + 1, _U64)
    np.cumsum((points.astype(_U64) + _U64(1)) * powers[: len(points)], out=sums[1:])
    ends = np.cumsum([len(p) + 1 for p in parts])
    return mix((sums[last] - sums[first]) * inverses[first]), np.diff(np.searchsorted(first, ends), prepend=0)


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``size`` consecutive words inside one text, and the
    offsets of each text in them."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.zeros(0, _U64), starts
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], counts)
    total = np.zeros(len(at), _U64)
    for k in range(size):
        total = (total + hashes[at + k]) * _U64(_BASE)
    return mix(total), starts


def shingles(texts: Sequence[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, repeats included. A text of
    fewer words has one shingle of all its words; one without words has none."""
    words, offsets = word_hashes(texts)
    found, starts = windows(words, offsets, size)
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return found, starts
    whole = []
    for i in short:
        total = _U64(counts[i])
        with np.errstate(over="ignore"):
            for w in words[offsets[i] : offsets[i + 1]]:
                total = (total + w) * _U64(_BASE)
        whole.append(total)
    found = np.insert(found, starts[short], mix(np.array(whole, _U64)))
    grown = np.diff(starts)
    grown[short] = 1
    return found, np.concatenate([[0], np.cumsum(grown)])
