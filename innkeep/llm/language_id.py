"""Name the language of a text by how few phrases of known text it can be parsed into.

For each language a suffix automaton holds every substring of a piece of labelled text. A new
text is parsed greedily: each phrase is the longest match from where the last one ended. To name a
phrase takes as many bits as the logarithm of the known text's length, so a language known from little
text, which gives shorter phrases, is not at a disadvantage. The language that needs the fewest bits wins; the score is the
share of them that it saves against the runner-up.

The automata are tables of transitions in which a missing transition leads on as if from the
start and counts a phrase, so numpy follows many stretches of text at once.

Odd input: null texts and texts without a letter are ``und`` with score 0; labelled rows
with a null language or text teach nothing; with no labelled text at all every document is
``und``; repeated rows are judged alike. Of languages that tie, the first in code-point order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from innkeep.llm.blocks import blocks

SYMBOLS = 64
STRETCH = 512
_LETTER = regex.compile(r"\p{L}")

#: Letters a-z in either case are 1 to 26, the bytes of other letters 27 to 63, the rest is 0. Later bytes of a
#: character keep five bits, which tells the letters of a script apart and often joins the cases of one.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 32
_SYMBOL[192:] = 59 + np.arange(64) % 5


def _folded(data: np.ndarray) -> np.ndarray:
    return _SYMBOL[data]


@lru_cache(maxsize=64)
def _automaton(text: str) -> np.ndarray:
    """Transitions [state * SYMBOLS + symbol] of all substrings, as 2 * SYMBOLS * next state + whether a phrase ended."""
    to: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in _folded(np.frombuffer(text.encode(), np.uint8)).tolist():
        new = len(to)
        to.append({}), link.append(0), length.append(length[last] + 1)
        p, last = last, new
        while p >= 0 and symbol not in to[p]:
            to[p][symbol] = new
            p = link[p]
        if p < 0:
            continue
        q = to[p][symbol]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        twin = len(to)
        to.append(dict(to[q])), link.append(link[q]), length.append(length[p] + 1)
        link[q] = link[new] = twin
        while p >= 0 and to[p].get(symbol) == q:
            to[p][symbol] = twin
            p = link[p]
    table = np.full((len(to), SYMBOLS), -1, np.int32)
    for state, ways in enumerate(to):
        table[state, list(ways)] = list(ways.values())
    start = np.where(table[0] < 0, 0, table[0])
    missing = table < 0
    return (np.where(missing, start, table) * (2 * SYMBOLS) + missing).astype(np.int32).ravel()


def _phrases(symbols: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How many phrases each text needs; stretches of STRETCH bytes are parsed side by side."""
    parts = np.maximum(1, -(-np.diff(offsets) // STRETCH))
    owner = np.repeat(np.arange(len(parts)), parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = offsets[owner] + place * STRETCH
    size = np.minimum(start + STRETCH, offsets[owner + 1]) - start
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    # A text opens as after a space, so that its first word is matched from the word's start.
    state, found = np.where(place[order] == 0, table[0] & ~1, 0).astype(np.int32), np.ones(len(order), np.int64)
    running = np.searchsorted(-size, -np.arange(1, STRETCH + 1), "right")
    for k, n in enumerate(running):
        if not n:
            break
        step = table[(state[:n] >> 1) + symbols[start[:n] + k]]
        found[:n] += step & 1
        state[:n] = step & ~1
    return np.bincount(owner[order], found, minlength=len(parts))


def learn_languages(docs: DataFrame, learn: Column, samples: int = 256, sample_chars: int = 96_000) -> dict[str, str]:
    """Text of each language from the rows where ``learn`` holds: whole texts, ``sample_chars`` characters in all.

    Of the ``samples`` different texts with the lowest hash those count that fit, or the shortest if none does.
    """
    known = docs.where(learn).where("text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", "text", F.xxhash64("text").alias("hash"), F.length("text").alias("size"))
    long = F.when(F.col("size") > sample_chars, F.col("size")).otherwise(0)
    order = Window.partitionBy("lang").orderBy("long", "hash")
    few = (known.select("lang", "hash", "size", long.alias("long")).distinct()
           .withColumn("n", F.row_number().over(order)).where(F.col("n") <= samples))
    fits = few.withColumn("sum", F.sum("size").over(order)).where((F.col("sum") <= sample_chars) | (F.col("n") == 1))
    # ``fits`` has at most ``samples`` rows per language.
    rows = (known.join(F.broadcast(fits.select("lang", "hash")), ["lang", "hash"]).groupBy("lang", "hash")
            .agg(F.min("text").alias("text")).orderBy("lang", "hash").collect())
    return {lang: " ".join(r["text"] for r in rows if r["lang"] == lang) for lang in dict.fromkeys(r["lang"] for r in rows)}


def identify_languages(docs: DataFrame, known: dict[str, str]) -> DataFrame:
    """``docs`` with lang_pred and score, from the text alone; ``known`` holds labelled text per language."""
    names = sorted(known)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept) + "lang_pred string, score double"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_automaton(known[n]) for n in names]
        bits = np.log2([[2 + len(known[n].encode())] for n in names])
        for batch in batches:
            found, score = [], []
            for b in blocks(batch.column("text")):
                symbols = _folded(b.data)
                lettered = b.count((symbols > 0) & (b.data < 128)) > 0
                for i in np.flatnonzero(~lettered & (np.diff(b.offsets) > 0)):
                    lettered[i] = bool(_LETTER.search(b.data[b.offsets[i]: b.offsets[i + 1]].tobytes().decode()))
                if not names:
                    found += ["und"] * b.size
                    score.append(np.zeros(b.size))
                    continue
                counts = bits * np.stack([_phrases(symbols, b.offsets, t) for t in tables])
                best = counts.argmin(0)
                found += [names[k] if ok else "und" for k, ok in zip(best, lettered)]
                least = np.sort(counts, 0)
                second = least[1] if len(names) > 1 else least[0]
                score.append(np.where(lettered, 1 - least[0] / second, 0.0))
            columns = [*(batch.column(c) for c in kept), pa.array(found, pa.string()),
                       pa.array(np.concatenate(score) if score else np.zeros(0))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    return docs.select(*kept, "text").mapInArrow(each, schema)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned without the third of them that is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), learn_languages(docs, ~held_out))
