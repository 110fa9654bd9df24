"""Array views of many texts at once, for use inside tasks.

A block is a run of whole texts from one Arrow batch, cut so that it holds a few MB.
Words are maximal runs of bytes other than ASCII white space, which splits UTF-8 the
same way as splitting its characters. Every span hash is a 64-bit polynomial over a
random byte table, computed from prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(size, np.uint64(_BASE))
    down = np.full(size, np.uint64(inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Block:
    """Whole texts laid end to end.

    ``first`` is the row of the first text in its batch, ``offsets`` the byte where
    each text starts (one more entry than texts). Null texts are empty.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.size = len(offsets) - 1
        self._sums: np.ndarray | None = None

    def lower(self) -> "Block":
        """The same texts with A-Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are set in ``mask``."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and text number of every word."""
        inside = ~_SPACE[self.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        start = inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]]))
        end = inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))
        at = np.flatnonzero(start)
        return at, np.flatnonzero(end) + 1, self.text_of(at)

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, at, "right") - 1

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span [start, end)."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        up, down = _powers(size)
        if self._sums is None:
            self._sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[self.data] * up[: len(self.data)])])
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in order, as blocks of about ``limit`` bytes; a longer text is a block alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def runs(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` neighbouring items within one text, and the item each run starts at."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - length + 1
    out = np.zeros(last, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k: k + last]
    at = np.flatnonzero(text[:last] == text[length - 1:])
    return mix(out[at]), at


def shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as (hash, text) sorted by text and hash.

    A text with fewer words than ``length`` has one shingle, its whole word sequence;
    a text without words has none.
    """
    start, end, text = block.words()
    words = block.spans(start, end)
    hashes, at = runs(words, text, length)
    of = text[at]
    counts = np.bincount(text, minlength=block.size)
    for t in np.flatnonzero((counts > 0) & (counts < length)):
        lo, hi = np.searchsorted(text, [t, t + 1])
        whole, _ = runs(words[lo:hi], text[lo:hi], hi - lo)
        hashes, of = np.append(hashes, mix(whole + np.uint64(hi - lo))), np.append(of, t)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], of[new]


def joined(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the neighbouring items [first, last) for each pair of bounds."""
    up, down = _powers(1 << max(16, int(len(hashes)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[: len(hashes)])])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
