"""Find license notices and whole license texts, also reworded or broken ones, by patience alignment.

Every window of a text that holds enough of a notice's words is aligned with it: words that
occur once in both are anchors, the longest run of anchors in the same order is kept, and the
gaps between them are aligned in the same way; a gap without anchors gets its longest common
subsequence. The coverage is the share of the notice's words that found their place.

Words in braces name the license and its version. They must be found, and each such word of a
text counts for one notice only: the one with the most words found less words missing.

Words are runs of letters and digits without regard to case. Odd input: null and empty texts hold
no notice; a text that holds a notice several times gives every place that does not overlap an
earlier one; repeated rows each give their own findings; a null doc_id stays null.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innkeep.llm.blocks import Block, blocks

_FOLDER = Path(__file__).parent / "licenses"


def license_notices() -> list[tuple[str, str]]:
    """The short notices and file headers in common use, and the whole texts of the licenses, each with its license."""
    short = [tuple(line.split(": ", 1)) for line in (_FOLDER / "notices.txt").read_text("utf-8").splitlines()]
    return short + [(f.stem, f.read_text("utf-8")) for f in sorted(_FOLDER.glob("*.txt")) if f.stem != "notices"]


_PLAIN = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[65:91] = np.arange(97, 123)


def _words(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, start byte and end byte of every word."""
    plain = Block(b.first, _PLAIN[b.data], b.offsets)
    start, end, text = plain.words()
    return plain.spans(start, end), text, start, end


def _longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience piles."""
    tops: list[int] = []
    top_values: list[int] = []
    below = [-1] * len(values)
    for i, v in enumerate(values):
        pile = bisect_left(top_values, v)
        below[i] = tops[pile - 1] if pile else -1
        tops[pile: pile + 1], top_values[pile: pile + 1] = [i], [v]
    out, i = [], tops[-1] if tops else -1
    while i >= 0:
        out.append(i)
        i = below[i]
    return out[::-1]


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """The pairs (place in text, place in notice) of a patience alignment, in order."""
    head = 0
    while head < min(len(text), len(notice)) and text[head] == notice[head]:
        head += 1
    tail = 0
    while tail < min(len(text), len(notice)) - head and text[-1 - tail] == notice[-1 - tail]:
        tail += 1
    pairs = [(k, k) for k in range(head)]
    a, b = text[head: len(text) - tail], notice[head: len(notice) - tail]
    in_a, in_b = Counter(a), Counter(b)
    place = {w: i for i, w in enumerate(a) if in_a[w] == 1}
    shared = [(place[w], j) for j, w in enumerate(b) if in_b[w] == 1 and w in place]
    if shared:
        anchors = [shared[k] for k in _longest_rising([i for i, _ in shared])]
        low = (0, 0)
        for i, j in [*anchors, (len(a), len(b))]:
            pairs += [(x + low[0] + head, y + low[1] + head) for x, y in align(a[low[0]: i], b[low[1]: j])]
            if i < len(a) and j < len(b):
                pairs.append((i + head, j + head))
            low = (i + 1, j + 1)
    else:
        places: dict[int, list[int]] = {}
        for j in reversed(range(len(b))):
            places.setdefault(b[j], []).append(j)
        same = [(i, j) for i, w in enumerate(a) for j in places.get(w, ())]
        pairs += [(same[k][0] + head, same[k][1] + head) for k in _longest_rising([j for _, j in same])]
    return pairs + [(len(text) - k, len(notice) - k) for k in range(tail, 0, -1)]


class _Notice(NamedTuple):
    """A notice by the numbers of its words: all in order, how often each occurs, and how often in braces."""

    name: str
    words: list[int]
    room: np.ndarray
    naming: np.ndarray
    is_naming: list[bool]
    needed: int


def _numbered(notices: list[tuple[str, str]], min_coverage: float) -> tuple[np.ndarray, list[_Notice]]:
    """The hashes of all words of the notices in order, and the notices by their places in it."""
    found = []
    for name, notice in notices:
        parts = re.split(r"[{}]", notice)
        (b,) = blocks(pa.array([" ".join(parts)]))
        sizes = [len(_words(next(blocks(pa.array([part]))))[0]) for part in parts]
        found.append((name, _words(b)[0], np.repeat(np.arange(len(parts)) % 2 == 1, sizes)))
    known = np.unique(np.concatenate([words for _, words, _ in found]))
    out = []
    for name, words, marked in found:
        at = np.searchsorted(known, words)
        room, naming = (np.bincount(x, minlength=len(known) + 1).astype(np.int16) for x in (at, at[marked]))
        # Without braces every word names the license, and none of them alone must be found.
        out.append(_Notice(name, at.tolist(), room, naming, (marked | ~marked.any()).tolist(),
                           max(1, int(np.ceil(min_coverage * len(at) - 1e-9)))))
    return known, out


def _held(text: np.ndarray, room: np.ndarray, reach: int) -> np.ndarray:
    """For the window of ``reach`` words from each word on: how many it holds, each word up to its ``room``."""
    at = np.flatnonzero(room[text])
    at = at[np.argsort(text[at], kind="stable")]
    word, k = text[at], np.arange(len(at))
    earlier = k - room[word]
    # A word counts in the windows that reach it and do not already hold enough of the same word before it.
    full = np.where(earlier >= np.searchsorted(word, word), at[np.maximum(earlier, 0)], -1)
    change = np.bincount(np.maximum(np.maximum(full, at - reach) + 1, 0), minlength=len(text) + 1)
    return np.cumsum(change - np.bincount(at + 1, minlength=len(text) + 1))[:-1]


def _places(text: np.ndarray, notice: _Notice) -> Iterator[list[tuple[int, int]]]:
    """The alignments of every place of a notice in one text, from left to right without overlap."""
    reach = len(notice.words) + len(notice.words) // 2

    def pairs_from(low: int) -> list[tuple[int, int]]:
        return [(low + i, j) for i, j in align(text[low: low + reach].tolist(), notice.words)]

    enough = (_held(text, notice.room, reach) >= notice.needed) & (notice.room[text] > 0)
    if notice.naming.any():
        enough &= _held(text, notice.naming, reach) >= notice.naming.sum()
    starts, k = np.flatnonzero(enough), 0
    while k < len(starts):
        pairs = pairs_from(int(starts[k]))
        # The window may end within the notice; from the first word found it reaches further.
        while pairs and len(more := pairs_from(pairs[0][0])) > len(pairs):
            pairs = more
        named = sum(notice.is_naming[j] for _, j in pairs) >= notice.naming.sum()
        if len(pairs) >= notice.needed and named:
            yield pairs
            after = pairs[-1][0] + 1
        else:
            # Each word further on adds at most one word to what is found.
            after = int(starts[k]) + max(1, notice.needed - len(pairs))
        k = int(np.searchsorted(starts, after))


def _findings(text: np.ndarray, notices: list[_Notice]) -> Iterator[tuple[str, float, int, int]]:
    """License, coverage, first and last word of every notice in one text."""
    found = [(len(n.words) - 2 * len(pairs), pairs[0][0], n.name, k, pairs)
             for k, n in enumerate(notices) for pairs in _places(text, n)]
    taken: set[int] = set()
    for _, first, name, k, pairs in sorted(found):
        naming = {i for i, j in pairs if notices[k].is_naming[j]}
        if taken.isdisjoint(naming):
            taken |= naming
            yield name, len(pairs) / len(notices[k].words), first, pairs[-1][0]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, coverage, start, length): every place of a notice; start and length count bytes of UTF-8.

    ``notices`` are pairs of a license and a wording of its notice; a license may have several.
    Without them the texts in the folder ``licenses`` are sought."""
    known, wanted = _numbered(notices or license_notices(), min_coverage)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for b in blocks(batch.column("text")):
                words, text, start, end = _words(b)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                number = np.where(known[at] == words, at, len(known))
                hits = np.flatnonzero(number < len(known))
                pair, times = np.unique(text[hits] * len(known) + number[hits], return_counts=True)
                of, word = np.divmod(pair, len(known))
                likely: dict[int, list[_Notice]] = {}
                for notice in wanted:
                    enough = np.bincount(of, np.minimum(notice.room[word], times), b.size) >= notice.needed
                    enough &= np.bincount(of, np.minimum(notice.naming[word], times), b.size) >= notice.naming.sum()
                    for t in np.flatnonzero(enough).tolist():
                        likely.setdefault(t, []).append(notice)
                for t, some in likely.items():
                    low, high = np.searchsorted(text, [t, t + 1])
                    for name, share, first, last in _findings(number[low:high], some):
                        begin = int(start[low + first])
                        rows.append((b.first + t, begin - int(b.offsets[t]), name, share, int(end[low + last]) - begin))
            row, begin, name, share, length = zip(*sorted(rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()),
                 pa.array(begin, pa.int64()), pa.array(length, pa.int64())],
                ["doc_id", "license", "coverage", "start", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        each, f"doc_id {kind}, license string, coverage double, start long, length long")


def document_licenses(spark, folder: str) -> DataFrame:
    """The license notices of all documents."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
