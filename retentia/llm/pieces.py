"""Token ids of words, remembered between texts, as little-endian 32-bit numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import AnyStr

#: Memory that a Python worker gives to remembered words. Frequent words come early, so the first ones are kept.
REMEMBERED_BYTES = 96 << 20
#: What a word and its ids take besides their own bytes.
ENTRY_BYTES = 170


class WordIds:
    """Looks up the ids of words; only words not seen before are encoded, all of a call together."""

    def __init__(self, encode: Callable[[list[AnyStr]], Iterable[bytes]], room: int = REMEMBERED_BYTES) -> None:
        self.encode, self.room, self.known = encode, room, {}

    def join(self, texts: list[list[AnyStr]]) -> list[bytes]:
        """For each text, given as its words, the ids of all words in a row."""
        known = self.known
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, self.encode(new), strict=True) if new else ())
        out = [b"".join(map(known.__getitem__, words)) for words in texts]
        if self.room > 0:
            self.room -= sum(map(len, new)) + sum(map(len, map(known.__getitem__, new))) + len(new) * ENTRY_BYTES
        else:
            for word in new:
                del known[word]
        return out
