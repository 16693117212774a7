"""Encoding each distinct word once, as long as a worker remembers it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress

# Words remembered before the memory starts afresh, about 180 bytes each.
REMEMBERED = 700_000
# Words handed to the encoder at once.
TOGETHER = 1024


class WordMemory:
    """Looks up the encoded form of words, asking the encoder only for new ones."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], most: int = REMEMBERED
    ) -> None:
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {"": b""}

    def current(self) -> dict[str, bytes]:
        """The words known so far; too many are forgotten first."""
        if len(self.known) > self.most:
            self.known = {"": b""}
        return self.known

    def learn(self, words: Iterable[str]) -> None:
        """Encodes the words that are not known yet."""
        new = list(set(words).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            some = new[at : at + TOGETHER]
            self.known.update(zip(some, self.encode(some), strict=True))

    def values(self, texts: list[list[str]]) -> Iterator[bytes]:
        """The joined encoded words of each text; frequent lookups happen once a word."""
        known = self.current()
        found = [list(map(known.get, words)) for words in texts]
        partly = [None in x for x in found]
        self.learn(chain.from_iterable(compress(texts, partly)))
        for words, values, gaps in zip(texts, found, partly, strict=True):
            yield b"".join(map(known.__getitem__, words) if gaps else values)
