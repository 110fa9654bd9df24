"""Link documents whose word-shingle sets have a high Jaccard similarity.

The join is exact. Set sizes fall into bands, and within a band every shingle belongs by
its hash to one of m segments. Two linked sets differ in at most d shingles, so among
d + 1 + e segments more than e are equal in both. So each set may leave out its e most crowded
segments, in an order that all sets share: empty ones first, then those that most sets hold, as a
passage quoted in many documents makes. At least one equal segment is still looked up on both sides.
A band may instead get half as many segments, twice as large, each looked up together with
every variant that lacks one shingle: then one segment differs by at most one shingle.
That takes more keys per document but far fewer chance meetings, so a cost model picks it
for the bands that hold many documents for the size of their segments.
Candidates are verified on their full shingle sets.

Copies never multiply: equal sets are one class. Classes that share a segment are first
compared with the smallest and the largest of them only; pairs of classes are listed just
where that leaves them in different components. Sizes and sketches rule out most pairs before
any text is read.

Odd input: null texts and texts without words have an empty set and link with nothing;
shorter texts than a shingle count as one shingle; rows that repeat a doc_id are one
document with several texts, each linked on its own; a null doc_id gets a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from innkeep.llm.blocks import Block, blocks, mix, shingle_sets
from innkeep.llm.components import connected_components
from innkeep.llm.scratch import materialise

_SALT = np.uint64(0x9E3779B97F4A7C15)
_WORDS = 8  # 64-bit words of a parity sketch
_FIRST_KEYS = 32  # keys by which two sets tell that they have met before


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lowest set size of each band. A band spans two steps of the size ratio that linked sets may have."""
    bands = [1]
    while bands[-1] <= largest:
        # The largest partner of size s has floor(100 s / percent) shingles; a band ends two such steps on.
        bands.append(100 * (100 * bands[-1] // percent) // percent + 1)
    return np.array(bands, np.int64)


def _difference(band: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles in which linked sets can differ if the smaller one lies in ``band``."""
    return (100 - percent) * (bands[band + 1] - 1) // percent


def _spare(differ: np.ndarray) -> np.ndarray:
    """How many segments of a set need not be looked up."""
    return differ // 3 + 2


def _segments(hashes: np.ndarray, of: np.ndarray, band: np.ndarray, differ: np.ndarray, near: bool
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lookup keys of the sets of one block, the set of each key, and how many more keys each set may leave out.

    band: per set, -1 for no keys. differ: in how many shingles linked sets of the band can differ.
    near: larger segments, looked up also without each of their shingles.
    """
    count = differ // 2 + 1 if near else differ + 1 + _spare(differ)
    use = band[of] >= 0
    hashes, of = hashes[use], of[use]
    base = np.concatenate([[0], np.cumsum(np.where(band >= 0, count, 0))])
    segment = base[of] + (hashes >> np.uint64(8)) % count[of].astype(np.uint64)
    segment = segment.astype(np.int64)
    parts = mix(hashes ^ _SALT)
    sums = np.zeros(base[-1], np.uint64)
    np.add.at(sums, segment, parts)
    owner = np.repeat(np.arange(len(band)), np.diff(base))
    place = (np.arange(base[-1]) - base[owner]).astype(np.uint64)
    place_key = mix(place * np.uint64(4096) + band[owner].astype(np.uint64) + np.uint64(1))
    keys = mix(sums + place_key)
    if near:
        return (np.concatenate([keys, mix(sums[segment] - parts + place_key[segment])]), np.concatenate([owner, of]),
                np.zeros(len(band), np.int64))
    empty = np.bincount(segment, minlength=base[-1]) == 0
    empties, spare = np.bincount(owner[empty], minlength=len(band)), _spare(differ)
    before = np.cumsum(empty) - empty
    look_up = ~empty | (before - before[base[owner]] < (empties - spare)[owner])
    return keys[look_up], owner[look_up], np.maximum(spare - empties, 0)


def _closer_bands(held: dict[int, int], bands: np.ndarray, percent: int) -> list[int]:
    """The bands for which larger segments with one-deletion variants cost fewer rows.

    held: different sets per band. Segments are filled like Poisson draws, and two of them
    meet by chance mainly when both are (nearly) empty; smaller segments do so only in sets with
    more empty ones than are spared.
    """
    closer = []
    for band, n in held.items():
        size = float(bands[band] + bands[band + 1]) / 2
        differ = int(_difference(np.array(band), bands, percent))
        spare = int(_spare(np.array(differ)))
        few, many = differ // 2 + 1, differ + 1 + spare
        empty = many * np.exp(-size / many)
        term = np.exp(-empty) * np.cumprod(np.append(1.0, empty / np.arange(1, spare + 1)))
        plain = n * many + n * n / 2 * many * np.exp(-2 * size / many) * max(0.0, 1 - term.sum()) ** 2
        near = n * (size + few) + n * n / 2 * few * (np.exp(-size / few) * (1 + size / few)) ** 2
        if near < plain:
            closer.append(band)
    return closer


def _sets(docs: DataFrame, words: int, bands: np.ndarray) -> DataFrame:
    """doc_id, the size and band of the row's shingle set, and a hash that equal sets share (null if empty)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                size, name = _names(b, *shingle_sets(b.lower(), words))
                band = np.searchsorted(bands, size, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(b.first, b.size), pa.array(size), pa.array(band, pa.int32()),
                     pa.array(name, mask=size == 0)], ["doc_id", "n_shingles", "band", "set"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, n_shingles long, band int, set long")


def _names(block: Block, hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size, name = np.bincount(of, minlength=block.size), np.zeros(block.size, np.uint64)
    np.add.at(name, of, mix(hashes))
    return size, mix(name + size.astype(np.uint64)).view(np.int64)


def _with_parity(owned: DataFrame, words: int) -> DataFrame:
    """The rows (owned, text) whose text has the set ``owned``, with its size and a parity sketch.

    Each shingle flips one bit, so two sketches differ in at most as many bits as their sets do in shingles.
    """
    wide = 64 * _WORDS

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                hashes, of = shingle_sets(b.lower(), words)
                size, name = _names(b, hashes, of)
                flips = np.bincount(of * wide + (hashes >> np.uint64(20)).astype(np.int64) % wide, minlength=b.size * wide)
                bits = np.packbits((flips & 1).astype(bool)).view(np.int64)
                part = batch.slice(b.first, b.size)
                own = part.column("owned").to_numpy(zero_copy_only=False) == name
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), part.column("text"), pa.array(size),
                     pa.ListArray.from_arrays(np.arange(b.size + 1, dtype=np.int32) * _WORDS, bits)],
                    ["set", "text", "size", "bits"]).filter(pa.array(own & (size > 0)))

    return owned.select("owned", "text").mapInArrow(each, "set long, text string, size long, bits array<long>")


def _lookups(docs: DataFrame, words: int, percent: int, bands: np.ndarray, closer: list[int]) -> DataFrame:
    """A row (key, set, lower, spare) for every lookup key of every different set that a task sees.

    lower: the key is for meeting sets of the band below. spare: how many of these keys the set may leave out.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for b in blocks(batch.column("text")):
                hashes, of = shingle_sets(b.lower(), words)
                size, name = _names(b, hashes, of)
                new = np.zeros(b.size, bool)
                new[np.unique(name, return_index=True)[1]] = True
                new &= (size > 0) & ~np.isin(name, seen)
                seen = np.concatenate([seen, name[new]])
                own = np.where(new, np.searchsorted(bands, size, "right") - 1, -1)
                # A set also meets the smaller sets of the band below, if those can be large enough for it.
                meets = (own > 0) & (percent * size <= 100 * (bands[np.maximum(own, 0)] - 1))
                for lower, band in enumerate((own, np.where(meets, own - 1, -1))):
                    for near in (False, True):
                        used = np.where(np.isin(band, closer) == near, band, -1)
                        keys, owner, spare = _segments(hashes, of, used, _difference(np.maximum(used, 0), bands, percent), near)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), pa.array(name[owner]), pa.array(np.full(len(keys), lower == 1)),
                             pa.array(spare[owner], pa.int32())], ["key", "set", "lower", "spare"])

    return docs.select("text").mapInArrow(each, "key long, set long, lower boolean, spare int")


def _meetings(lookups: DataFrame) -> DataFrame:
    """The (key, set) rows of keys that two or more different sets look up, with the first and last set of the key."""
    key = Window.partitionBy("key")
    ends = {"head": F.min("set").over(key), "tail": F.max("set").over(key)}
    crowded = Window.partitionBy("set", "lower").orderBy(F.desc("held"), F.desc("key"))
    shared = lookups.withColumns(ends | {"held": F.count("set").over(key)}).where("head != tail").drop("head", "tail").distinct()
    needed = shared.withColumn("rank", F.row_number().over(crowded)).where("rank > spare").select("key", "set")
    return materialise(needed.withColumns(ends).where("head != tail"), "meetings")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that their sizes and parity sketches allow to be linked."""
    side = lambda c: sketches.select(F.col("set").alias(c), F.col("size").alias(f"size_{c}"), F.col("bits").alias(f"bits_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link("a", "b", percent)).select("a", "b")


def _may_link(a: str, b: str, percent: int) -> str:
    """The condition that sizes and sketches of two sets set to a link. A sketch differs in at most as many bits as its set."""
    differ = " + ".join(f"bit_count(bits_{a}[{k}] ^ bits_{b}[{k}])" for k in range(_WORDS))
    return (f"100 * least(size_{a}, size_{b}) >= {percent} * greatest(size_{a}, size_{b})"
            f" AND {100 + percent} * ({differ}) <= {100 - percent} * (size_{a} + size_{b})")


def _apart(left: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (set_a, set_b) that share a key, belong to different parts and may be linked.

    left: (key, set, part, main), where main marks the part of a key whose sets need not meet each other.
    Sets just below the threshold share many keys. They pair up at the first one only: a pair is left out where the
    first few keys of both sets have an earlier one in common.
    """
    first = left.groupBy("set").agg(F.slice(F.sort_array(F.collect_set("key")), 1, _FIRST_KEYS).alias("first"))
    known = left.join(sketches.join(first, "set"), "set")
    side = lambda c: known.select("key", *(F.col(x).alias(f"{x}_{c}") for x in ("set", "part", "main", "size", "bits", "first")))
    return side("a").where("NOT main_a").join(side("b"), "key").where(
        f"(main_b OR part_a < part_b) AND {_may_link('a', 'b', percent)}"
        " AND coalesce(array_min(array_intersect(first_a, first_b)), key) >= key").select("set_a", "set_b")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose shingles overlap enough."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sides = []
                for side in ("text_a", "text_b"):
                    found = [(h + mix(of + b.first), of + b.first) for b in blocks(part.column(side))
                             for h, of in [shingle_sets(b.lower(), words)]]
                    sides.append([np.concatenate(x) for x in zip(*found)])
                (a, of_a), (b, of_b) = sides
                count = lambda rows: np.bincount(rows, minlength=part.num_rows)
                both = count(of_a[np.isin(a, b)])
                linked = 100 * both >= percent * (count(of_a) + count(of_b) - both)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    side = lambda c: texts.select(F.col("set").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(each, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the component of its links, as (doc_id, n_shingles, component_id).

    Documents link when their sets of lower-cased ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. component_id is the smallest doc_id that
    links reach, the document itself included.
    """
    docs, bands = docs.select("doc_id", "text"), size_bands(percent)
    sets = materialise(_sets(docs, words, bands), "sets")
    held = dict(sets.where("set IS NOT NULL").groupBy("band").agg(F.approx_count_distinct("set")).collect())
    meetings = _meetings(_lookups(docs, words, percent, bands, _closer_bands(held, bands, percent)))

    owners = sets.join(meetings.select("set").distinct(), "set").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    owned = docs.join(owners.withColumnRenamed("set", "owned"), "doc_id")
    # A repeated doc_id brings other texts along; only the one with the owned set is wanted.
    texts = materialise(_with_parity(owned, words), "texts")
    ends = F.explode(F.array_distinct(F.array("head", "tail")))
    stars = meetings.select("set", ends.alias("end")).where("set != end")
    sketches = texts.select("set", "size", "bits").distinct()
    near_ends = materialise(_likely(_pairs(stars, "set", "end"), sketches, percent), "pairs")
    links = materialise(_verified(near_ends, texts, words, percent), "links")

    parts = connected_components(links).select(F.col("id").alias("set"), F.col("component_id").alias("part"))
    # The ends of a key have met all its sets. Of the others, those of its largest part need not meet each other.
    key, part = Window.partitionBy("key"), Window.partitionBy("key", "part")
    left = materialise(
        meetings.join(parts, "set", "left").where("set != head AND set != tail")
        .withColumn("part", F.coalesce("part", "set")).withColumn("held", F.count("set").over(part))
        .withColumn("main", F.max(F.struct("held", "part")).over(key)["part"] == F.col("part"))
        .withColumn("apart", F.min("main").over(key)).where("NOT apart").select("key", "set", "part", "main"), "left")
    pairs = materialise(_pairs(_apart(left, sketches, percent), "set_a", "set_b"), "pairs")
    links = links.union(materialise(_verified(pairs, texts, words, percent), "links"))

    found = connected_components(links).select(F.col("id").alias("set"), F.col("component_id").alias("part"))
    placed = sets.join(found, "set", "left").withColumn("part", F.coalesce("part", "set"))
    first = placed.where("part IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "part", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("component_id"))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    """The different unordered pairs of two columns, smaller value first."""
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def document_groups(spark, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each component only the rows of its smallest doc_id stay.

    Rows whose doc_id is null stay, as nothing names them.
    """
    groups = similar_documents(docs, words, percent)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
