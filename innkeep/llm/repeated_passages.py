"""Remove passages that other documents, or earlier parts of the same one, already hold.

Every run of a few consecutive sentences, longer where sentences are short, gets a hash. Of all places with the same run the
first one (smallest doc_id, then position) keeps it; a sentence covered by any other place
is removed. Runs overlap, so a repeated passage goes from its first to its last sentence.

Sentences end at ``.``, ``!``, ``?`` or a line break. Of every ``WINDOW`` words within one sentence the
one with the smallest hash ends a sentence too. So text is cut alike wherever it stands, and each
passage of 50 words holds a run, also one that starts and ends in mid-sentence.

Odd input: null texts, texts of fewer sentences than a run, and up to ``LONG`` times the same word stay as they are; rows that repeat
both doc_id and text are one document and stay alike; a null doc_id comes before all others.
Documents of which nothing is left are dropped. An ``n_chars`` column follows the new text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from innkeep.llm.blocks import Block, blocks, joined

LONG = 40
WINDOW = 10
_ENDS = np.zeros(256, bool)
_ENDS[[33, 46, 63]] = True


def _chosen(words: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Marks the word with the smallest hash, the last of equals, of every window without the end of a sentence."""
    chosen = np.zeros(len(words), bool)
    windows = len(words) - WINDOW + 1
    if windows > 0:
        least, at = words[:windows].copy(), np.arange(windows)
        for k in range(1, WINDOW):
            lower = words[k: k + windows] <= least
            least[lower] = words[k: k + windows][lower]
            at[lower] = np.flatnonzero(lower) + k
        ends = np.concatenate([[0], np.cumsum(stop)])
        changes = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
        sizes = np.diff(np.flatnonzero(stop), prepend=-1)
        varied = (changes[WINDOW - 1:] > changes[:windows]) | (sizes[ends[:windows]] > LONG)
        chosen[at[(ends[WINDOW:] == ends[:windows]) & varied]] = True
    return chosen


def _sentences(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last word of every sentence, its text, and the words' start bytes and hashes."""
    start, end, text = b.words()
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none, start, np.zeros(0, np.uint64)
    words = b.spans(start, end)
    breaks = np.concatenate([[0], np.cumsum(b.data == 10)])
    stop = np.append(text[1:] != text[:-1], True) | _ENDS[b.data[end - 1]]
    stop[:-1] |= breaks[start[1:]] > breaks[end[:-1]]
    last = np.flatnonzero(stop | _chosen(words, stop)) + 1
    first = np.concatenate([[0], last[:-1]])
    return first, last, text[first], start, words


def _runs(first: np.ndarray, last: np.ndarray, text: np.ndarray, run: int, min_words: int) -> tuple[np.ndarray, ...]:
    """The sentences at which a run starts and ends, and the run's number in its text.

    From each sentence goes the shortest run of enough sentences and words, from the last such one also
    a run to the end of the text."""
    at = np.arange(len(first))
    to = np.maximum(at + run - 1, np.searchsorted(last, first + min_words))
    inside = to < len(first)
    inside[inside] = text[to[inside]] == text[at[inside]]
    at, to = at[inside], to[inside]
    opens, closes = np.searchsorted(text, text[at]), np.searchsorted(text, text[at], "right") - 1
    open_end = np.flatnonzero(np.append(text[at[1:]] != text[at[:-1]], True)[: len(at)] & (to < closes))
    return (np.append(at, at[open_end]), np.append(to, closes[open_end]),
            np.append(at - opens, (closes - opens + 1)[open_end]))


def _places(docs: DataFrame, run: int, min_words: int) -> DataFrame:
    """A row (span, doc_id, place) for every run of sentences.

    ``place`` holds the text's key in its upper half and the run's number in its lower one, so that places of a
    doc_id sort as their texts and runs do. It is inverted, and so negative, where the place cannot be the first one,
    as its own batch holds an earlier one. So a passage that a third of all documents share is compared once per batch.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for b in blocks(batch.column("text")):
                first, last, text, _, words = _sentences(b)
                at, to, number = _runs(first, last, text, run, min_words)
                parts.append((joined(words, first[at], last[to]).view(np.int64), text[at] + b.first, number))
            if not any(len(spans) for spans, *_ in parts):
                continue
            span, row, at = (np.concatenate(x) for x in zip(*parts))
            ids = batch.column("doc_id")
            rank = np.unique(ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), return_inverse=True)[1]
            key = batch.column("text_key").to_numpy(zero_copy_only=False)
            order = np.lexsort((at, key[row], rank[row], span))
            span, row, at = span[order], row[order], at[order]
            new = np.append(True, span[1:] != span[:-1])
            lead = np.flatnonzero(new)[np.cumsum(new) - 1]
            known = (rank[row] != rank[row[lead]]) | (key[row] != key[row[lead]]) | (at != at[lead])
            place = (key[row] << 32) | at
            yield pa.RecordBatch.from_arrays(
                [pa.array(span), ids.take(pa.array(row)), pa.array(np.where(known, ~place, place))], ["span", "doc_id", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text", _text_key().alias("text_key")).mapInArrow(
        each, "span long, doc_id long, place long")


def _text_key() -> Column:
    """31 bits that tell texts of the same doc_id apart."""
    return F.shiftrightunsigned(F.xxhash64("text"), 33)


def repeated_runs(docs: DataFrame, run: int = 2, min_words: int = 12) -> DataFrame:
    """Per text the numbers (``at``, from 0) of the repeated runs that are not at their first place."""
    known = F.col("place") < 0
    place = F.struct("doc_id", "place")
    same = Window.partitionBy("span", F.when(known, F.xxhash64("doc_id", "place")))
    found = _places(docs, run, min_words).withColumn("first", F.min(place).over(same)).where(known | (F.col("first") != place))
    at = F.when(known, F.bitwise_not("place")).otherwise(F.col("place"))
    return (found.select("doc_id", F.shiftright(at, 32).alias("text_key"), at.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("at"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("at")))


def remove_repeated_passages(docs: DataFrame, run: int = 2, min_words: int = 12) -> DataFrame:
    """``docs`` without the sentences that repeated runs cover.

    A run has at least ``run`` sentences and ``min_words`` words.
    """
    cuts = repeated_runs(docs, run, min_words).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "at")
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    row = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("_doc"), "text", _text_key().alias("_text"))
    joined_rows = row.join(cuts, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts = batch.column("text"), batch.column("at")
            out = texts.to_pylist()
            touched = np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False))
            for i in touched:
                (b,) = blocks(texts.slice(i, 1))
                first, last, text, start, _ = _sentences(b)
                at, to, number = _runs(first, last, text, run, min_words)
                known = np.isin(number, starts[i].as_py())
                gone = np.zeros(len(first) + 1, np.int64)
                np.add.at(gone, at[known], 1)
                np.add.at(gone, to[known] + 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                # A sentence reaches to the start of the next one; what stands before the first stays.
                edges = np.append(start[first], len(b.data))
                left = [b.data[: edges[0]], *(b.data[edges[k]: edges[k + 1]] for k in np.flatnonzero(~gone))]
                out[i] = None if gone.all() else np.concatenate(left).tobytes().decode()
            emptied = np.zeros(len(out), bool)
            emptied[[i for i in touched if out[i] is None]] = True
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], ["row", "text"]).filter(
                pa.array(~emptied))

    kind = row.schema["row"].dataType.simpleString()
    left = joined_rows.select("row", "text", "at").mapInArrow(cut, f"row {kind}, new_text string")
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return left.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Every document with the text that is its own: (doc_id, text, n_chars)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    return remove_repeated_passages(docs)
