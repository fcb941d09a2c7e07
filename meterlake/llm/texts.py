"""Helpers shared by the corpus operators: word splitting, row keys and bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as Spark's trim functions take it.
BLANKS = " \t\n\x0b\f\r"

#: Maps UTF-8 bytes to lower-case letters, digits and non-ASCII bytes; everything else to a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 0x20 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def in_slices(texts: Iterable[str | None], most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, nulls as empty, in lists of about ``most`` characters so that splitting them stays small."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


class Memo(dict):
    """Values of recurring pieces of text, worked out many at a time.

    ``compute`` gets a list of new pieces and returns one value for each. The
    memo starts anew when it holds ``most`` pieces, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[list], Iterable], most: int = 400_000) -> None:
        super().__init__()
        self.compute = compute
        self.most = most

    def learn(self, pieces: Iterable[list]) -> None:
        """Make sure that every piece in the lists has a value."""
        seen = set().union(*pieces)
        new = [piece for piece in seen if piece not in self]
        if len(self) + len(new) > self.most and len(self):
            self.clear()
            new = list(seen)
        if new:
            self.update(zip(new, self.compute(new), strict=True))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over 64 bits (a fixed bijection)."""
    x = np.asarray(values).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
