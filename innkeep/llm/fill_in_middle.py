"""Cut texts into prefix, middle and suffix for fill-in-the-middle training.

A text is a row of units: runs of ASCII letters, and every other character alone. The cuts
fall between units, at places drawn from a digest of the document's id, so reruns agree.
To find the k-th unit without walking whole texts, a rolling hash splits each text into
chunks whose borders depend on the nearby bytes only. Passages that documents share
therefore give equal chunks, and a task summarises each of those once: units, characters, and
whether the chunk starts and ends inside a run of letters. Summaries add up along a text, less one
unit wherever a run crosses a border, and only the chunk that holds a cut is looked at again.

Odd input: a null text counts as empty and an empty text stays plain; a null doc_id draws its
cuts as an empty id does; rows that repeat a doc_id are each cut at that id's draw; other
columns are not returned.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from innkeep.llm.blocks import Block, blocks, mix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK_BITS, LONGEST_CHUNK = 11, 1 << 16  # about 2 KB a chunk, 64 KB at most
CACHED_CHUNKS = 20_000  # per task; older chunks are summarised again when they return

_GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class Summary(NamedTuple):
    units: int       # starts of units, if nothing comes before the chunk
    chars: int
    opens: bool      # the first character is a letter
    closes: bool     # the last one is


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end: after bytes at which the hash of the last 32 bytes has its top bits clear."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint64(width))
    whole = np.append((data[1:] & 0xC0) != 0x80, True)  # never inside a character
    ends = np.flatnonzero((rolling >> np.uint64(64 - CHUNK_BITS) == 0) & whole) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    starts = np.concatenate([[0], ends[:-1]])
    if (ends - starts).max() <= LONGEST_CHUNK:
        return ends
    out = []
    for low, high in zip(starts.tolist(), ends.tolist()):
        while high - low > LONGEST_CHUNK:
            low += LONGEST_CHUNK
            while not whole[low - 1]:
                low -= 1
            out.append(low)
        out.append(high)
    return np.array(out)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The bytes at which a unit starts, taking the first character as one."""
    letter = _LETTER[data]
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


class Cutter:
    """Finds units in texts, with the summaries of the chunks seen before."""

    def __init__(self, size: int = CACHED_CHUNKS):
        self.size, self.known = size, OrderedDict()

    def summary(self, chunk: np.ndarray) -> Summary:
        key = chunk.tobytes()  # equal bytes, not just equal hashes
        found = self.known.pop(key, None)
        if found is None:
            found = Summary(len(unit_starts(chunk)), int(((chunk & 0xC0) != 0x80).sum()),
                            bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]]))
            if len(self.known) >= self.size:
                self.known.popitem(last=False)
        self.known[key] = found
        return found

    def layout(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per chunk: its end, the units and characters up to there, and whether a run crosses into it."""
        ends = chunk_ends(data)
        parts = [self.summary(data[low:high]) for low, high in zip([0, *ends[:-1].tolist()], ends.tolist())]
        units, chars, opens, closes = (np.array(x) for x in zip(*parts))
        joined = np.concatenate([[False], opens[1:] & closes[:-1]])
        return ends, np.cumsum(units - joined), np.cumsum(chars), joined


def place(data: np.ndarray, layout: tuple[np.ndarray, ...], k: int) -> tuple[int, int]:
    """The byte and the character at which unit ``k`` (from 0) starts; the end of the text if there is none."""
    ends, units, chars, joined = layout
    at = int(np.searchsorted(units, k, "right"))
    if at == len(ends):
        return len(data), int(chars[-1])
    low = int(ends[at - 1]) if at else 0
    chunk = data[low: ends[at]]
    inside = k - (int(units[at - 1]) if at else 0) + int(joined[at])
    start = int(unit_starts(chunk)[inside])
    return low + start, (int(chars[at - 1]) if at else 0) + int(((chunk[:start] & 0xC0) != 0x80).sum())


def _form(text: bytes, draw: int, order: int, plain: int, suffix_first: int) -> str:
    if not text or draw % 100 >= 100 - plain or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain"
    return "spm" if order % 100 < suffix_first else "psm"


def _cut(block: Block, ids: list, cutter: Cutter, seed: int, plain: int, suffix_first: int) -> Iterator[tuple]:
    for t, doc in enumerate(ids):
        data = block.data[block.offsets[t]: block.offsets[t + 1]]
        digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
        first, second, draw, order = (int.from_bytes(digest[k: k + 4], "big") for k in (0, 4, 8, 12))
        text = data.tobytes()
        form = _form(text, draw, order, plain, suffix_first)
        if not text:
            yield doc, 0, form, None, None, ""
            continue
        layout = cutter.layout(data)
        n = int(layout[1][-1])
        if form == "plain":
            yield doc, n, form, None, None, text.decode()
            continue
        (low, before), (high, until) = (place(data, layout, k) for k in sorted((first % (n + 1), second % (n + 1))))
        head, middle, tail = text[:low].decode(), text[low:high].decode(), text[high:].decode()
        out = (f"{PREFIX}{head}{SUFFIX}{tail}{MIDDLE}{middle}" if form == "psm"
               else f"{SUFFIX}{tail}{PREFIX}{head}{MIDDLE}{middle}")
        yield doc, n, form, before, until - before, out


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """One training text per document: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``plain`` of 100 documents stay as they are, as do those that hold one of the marks; of
    the rest, ``suffix_first`` of 100 give the suffix before the prefix (form spm, else psm).
    n counts units; both lengths are in characters, null for plain texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter()
        for batch in batches:
            ids = batch.column("doc_id")
            types = [ids.type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            for b in blocks(batch.column("text")):
                rows = zip(*_cut(b, ids.slice(b.first, b.size).to_pylist(), cutter, seed, plain, suffix_first))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        each, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output, form):
    """The text that an output of :func:`fill_in_middle` was made from, as a column."""
    part = partial(F.get, F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1))
    return (F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2)))
            .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(output)))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for infilling, with checksums of the training text and of the text rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
