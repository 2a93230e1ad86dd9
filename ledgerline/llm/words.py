"""A cache of what words turn into, for encoders that run word by word."""

from __future__ import annotations

MAX_WORDS = 200_000
LONGEST = 64


class WordCache(dict):
    """Maps a word to its packed ids. Frequent words stay; those not met for a
    while are dropped, so its size is bounded. Subclasses define ``make``."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def make(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        found = self.make(word) if found is None else found
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def renew(self) -> None:
        """Between texts: if the cache is full, keep only what is met again."""
        if len(self) > MAX_WORDS:
            self.older = dict(self)
            self.clear()
