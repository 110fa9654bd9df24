"""Pack tokenised documents into as few training sequences as possible.

The plan is made on counts per piece length, so its size depends on the sequence length and
not on the corpus. Pieces above a third of a sequence fit at most twice into one: from the
longest down, each is matched with the longest partner that still fits. Shorter pieces then
fill the gaps, longest first, each into the tightest gap. Spark ranks the pieces of each length
and looks their place up in the plan.

Odd input: null and empty texts are one end token; texts longer than a sequence are cut into
full pieces after a shorter first one; rows that repeat a document are packed each on their own;
an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
import tiktoken

from innkeep.llm.scratch import materialise

END = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
_PARTS = 256


@lru_cache(maxsize=2)
def _encoders(folder: str, name: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """The rank file's encoder, several times as fast, and the full one for texts with special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(f"{folder}/{name}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return (tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
            Tokenizer.from_file(f"{folder}/{name}.json"))


def _ids(text: str | None, folder: str, name: str) -> np.ndarray:
    fast, full = _encoders(folder, name)
    text = text or ""
    found = full.encode(text, add_special_tokens=False).ids if SPECIAL in text else fast.encode_to_numpy(text)
    return np.append(np.asarray(found, "<u4"), np.uint32(END)).astype("<u4")


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False,
                 name: str = "byte_bpe_50k") -> DataFrame:
    """The pieces of every document: (doc_id, piece, start, length, ids_crc32), with ``with_ids`` also their ids."""
    long = lambda c: StructField(c, LongType())
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("piece", IntegerType()),
                         long("start"), long("length"), long("ids_crc32"),
                         *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                owner, piece, start, length, crc, parts = [], [], [], [], [], []
                for row, text in enumerate(part.column("text")):
                    ids = _ids(text.as_py(), tokenizer_dir, name)
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        owner.append(row), piece.append(k), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
                        parts += [ids[a:b]] * with_ids
                columns = [part.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                           *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(each, schema)


class _Plan:
    """Where the pieces of each length go: rows (length, first rank, pieces per sequence, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.left = dict(counts)
        self.done = dict.fromkeys(counts, 0)
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.open = 0  # bit g is set while sequences with a gap of g tokens exist
        large = sorted((s for s in counts if 3 * s > capacity), reverse=True)
        for size in large:
            self._match(size, large)
        for size in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
            self._fill(size)

    def _put(self, size: int, number: int, each: int, first: int, gap: int) -> None:
        """Place ``each`` pieces in each of ``number`` sequences that have ``gap`` tokens left."""
        self.rows.append((size, self.done[size], each, first, self.capacity - gap))
        self.done[size] += number * each
        self.left[size] -= number * each

    def _keep(self, number: int, first: int, gap: int) -> None:
        if number and gap:
            self.gaps.setdefault(gap, []).append((number, first))
            self.open |= 1 << gap

    def _new(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def _match(self, size: int, large: list[int]) -> None:
        for other in large:
            if other > size or size + other > self.capacity:
                continue
            number = self.left[size] // 2 if other == size else min(self.left[size], self.left[other])
            if number:
                first = self._new(number)
                self._put(size, number, 1, first, self.capacity)
                self._put(other, number, 1, first, self.capacity - size)
                self._keep(number, first, self.capacity - size - other)
            if not self.left[size]:
                return
        if number := self.left[size]:
            first = self._new(number)
            self._put(size, number, 1, first, self.capacity)
            self._keep(number, first, self.capacity - size)

    def _fill(self, size: int) -> None:
        while self.left[size]:
            if wide := self.open >> size:
                gap = size + (wide & -wide).bit_length() - 1
                number, first = self.gaps[gap].pop()
                if not self.gaps[gap]:
                    self.open &= ~(1 << gap)
            else:
                gap = self.capacity
                number = -(-self.left[size] // (gap // size))
                first = self._new(number)
            each = gap // size
            full = min(number, self.left[size] // each)
            if full:
                self._put(size, full, each, first, gap)
                self._keep(full, first, gap - each * size)
            if full < number and (rest := self.left[size]):
                self._put(size, 1, rest, first + full, gap)
                self._keep(1, first + full, gap - rest * size)
                full += 1
            self._keep(number - full, first + full, gap)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces(doc_id, piece, length, ...)``, of which none is longer than ``capacity``."""
    counts = dict(pieces.groupBy("length").count().collect())
    plan = _Plan(counts, capacity)
    rows = np.array(sorted(plan.rows), np.int64).reshape(-1, 5)
    shift = np.int64(1 << 44)  # more pieces than that of one length cannot occur
    keys = rows[:, 0] * shift + rows[:, 1]

    # Ranks within a length come from ranks within its parts, so no task sorts all pieces of a frequent length.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(_PARTS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (parted.withColumn("own", F.row_number().over(own)).join(starts, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("own") - 1).select(*pieces.columns, "rank"))

    names = pieces.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            size, low, per, first, offset = rows[np.searchsorted(keys, length * shift + rank, "right") - 1].T
            found = [first + (rank - low) // per, offset + (rank - low) % per * size]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(x) for x in found)],
                                             [*names, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(each, schema)


def packed_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in the sequences."""
    return pack(materialise(token_pieces(docs, tokenizer_dir, capacity, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed ``with_ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def document_packing(spark, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer that ``TOKENIZER_DIR`` holds."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
