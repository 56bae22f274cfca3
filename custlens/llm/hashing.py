"""Word hashes of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

BYTES = np.arange(256)
# ASCII letters in lower case; every other byte stands for itself.
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
# Bytes of words that white space separates, and bytes of words made of letters only.
NOT_SPACE = ~np.isin(BYTES, [32, 9, 10, 11, 12, 13])
LETTER = (BYTES >= 128) | ((LOWER >= 97) & (LOWER <= 122))

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        grown = max(n, CHUNK_BYTES + 1)
        for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
            factors = np.full(grown, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, offsets) of runs of whole texts of about ``limit`` bytes; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of some texts: where they start and end, and their hashes.

    ``first`` holds, for each text and one past the last, the index of its first word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE):
        n = len(data)
        is_word = np.zeros(n + 2, bool)
        is_word[1:-1] = inside[data]
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        self.start = np.flatnonzero(is_word[1:] & (~is_word[:-1] | cut))
        self.end = np.flatnonzero(is_word[:-1] & (~is_word[1:] | cut))
        self.first = np.searchsorted(self.start, offsets)
        up, self._down = powers(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])
