"""Link near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has its own codebook, and the
pairs of codes form a grid of cells, each of which holds the vectors nearest to its two centres.
A query visits cells in the order of their distance, the sum over both halves, and stops where a
neighbour at the similarity threshold would have been met with the target recall. All vectors of
visited cells are verified by their exact cosine in double precision.

How far past its nearest cell a query must go is learned from a bounded sample: sample vectors
are turned by the threshold's angle in random directions, and the distances at which the turned
ones' cells are met give the margin. A pair is found if either of the two meets the other.

Equal vectors are one class, so copies never multiply. Members and queries of a code meet in blocks
of bounded size, which give counts and a spanning forest of their links instead of pairs.

Odd input: vectors that are null, empty or zero or hold null or non-finite components link with
nothing; shorter vectors count as padded with zeros; rows that repeat a vec_id are vectors
of their own under one id; a null vec_id gets a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from innkeep.llm.components import connected_components
from innkeep.llm.scratch import materialise

BLOCK = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


class MultiIndex:
    """Two codebooks and the margin that a query needs for the target recall."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.books = [self._fit(part, min(codes, len(sample)), rng) for part in self.halves(sample)]
        noise = rng.standard_normal(sample.shape)
        noise = _unit(noise - (noise * sample).sum(1, keepdims=True) * sample)
        turned = cosine * sample + np.sqrt(1 - cosine**2) * noise
        far, (i, j) = self.distances(sample), self.cells(turned)
        rows = np.arange(len(sample))
        beyond = far[0][rows, i] + far[1][rows, j] - far[0].min(1) - far[1].min(1)
        self.margin = float(np.quantile(beyond, recall)) if len(sample) else 0.0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half:]

    @staticmethod
    def _fit(points: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
        """k-means from random starting points; a centre that loses all its points stays where it is."""
        centres = points[rng.choice(len(points), codes, replace=False)].copy() if len(points) else np.zeros((1, points.shape[1]))
        for _ in range(rounds if len(points) else 0):
            near = _distances(points, centres).argmin(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, points)
            held = np.bincount(near, minlength=len(centres))
            centres[held > 0] = sums[held > 0] / held[held > 0, None]
        return centres

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_distances(part, book) for part, book in zip(self.halves(vectors), self.books)]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(vectors)
        return first.argmin(1), second.argmin(1)

    def reach(self, far: list[np.ndarray]) -> np.ndarray:
        """Per query the distance up to which it visits cells."""
        return far[0].min(1) + far[1].min(1) + self.margin

    def first_codes(self, far: list[np.ndarray]) -> np.ndarray:
        """Whether a query visits any cell with each code of the first half."""
        return far[0] + far[1].min(1)[:, None] <= self.reach(far)[:, None]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as unit rows in double precision."""
    lists = column.to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    for row, v in zip(out, lists):
        row[: len(v)] = v
    return _unit(out)


def _forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (end, end) that connect what the matrix ``linked`` of ids ``a`` and ``b`` connects."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked, a, b = linked[np.ix_(rows, columns)], a[rows], b[columns]
    none, of_a, of_b = np.iinfo(np.int64).max, a, b
    while len(a):
        new_a = np.minimum(of_a, np.where(linked, of_b, none).min(1))
        new_b = np.minimum(of_b, np.where(linked, new_a[:, None], none).min(0))
        if (new_a == of_a).all() and (new_b == of_b).all():
            break
        of_a, of_b = new_a, new_b
    return np.concatenate([a, b]), np.concatenate([of_a, of_b])


def _meet(table: pa.Table, index: MultiIndex, code: int, cosine: float, width: int) -> pa.Table:
    """Verify the queries of a block against its members, whose cells all have the first code ``code``."""
    asks = table.column("asks").to_numpy()
    ids, weight = table.column("class").to_numpy(), table.column("weight").to_numpy()
    vectors = _matrix(table.column("vector").combine_chunks(), width)
    q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
    links, counts = [], []
    far_m = index.distances(vectors[m])
    cell_m, reach_m = far_m[1].argmin(1), index.reach(far_m)
    for low in range(0, len(q), 512):
        part = q[low: low + 512]
        far = index.distances(vectors[part])
        visited = (far[0][:, code, None] + far[1] <= index.reach(far)[:, None])[:, cell_m]
        linked = visited & (vectors[part] @ vectors[m].T >= cosine) & (ids[part][:, None] != ids[m])
        if not linked.any():
            continue
        # The member counts the link here only if it does not meet the query by itself.
        i, j = far[0].argmin(1), far[1].argmin(1)
        back = (far_m[0][:, i] + far_m[1][:, j] <= reach_m[:, None]).T
        counts += [(ids[part], linked @ weight[m]), (ids[m], weight[part] @ (linked & ~back))]
        links.append(_forest(linked, ids[part], ids[m]))
    pick = lambda found, k: np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64)
    a, b, owner, number = pick(links, 0), pick(links, 1), pick(counts, 0), pick(counts, 1)
    a, b, owner, number = a[a != b], b[a != b], owner[number > 0], number[number > 0]
    return pa.table({"a": pa.array(np.concatenate([a, owner]), pa.int64()),
                     "b": pa.array(np.concatenate([b, owner]), pa.int64()),
                     "links": pa.array(np.concatenate([np.zeros(len(a), np.int64), number]), pa.int64())})


def link_embeddings(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97, sample_size: int = 8192) -> DataFrame:
    """Every row of ``vectors(vec_id, embedding)`` as (vec_id, n_links, component_id, kept).

    The index is fitted on ``sample_size`` vectors, those with the lowest hash; all are indexed.
    """
    usable = ("embedding IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0) AND "
              "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = vectors.select("vec_id", F.expr(f"CASE WHEN {usable} THEN embedding END").alias("vector"))
    rows = materialise(rows.withColumn("hash", F.when(F.col("vector").isNotNull(), F.md5(F.to_json(F.struct("vector"))))), "rows")
    classes = materialise(
        rows.where("vector IS NOT NULL").groupBy("hash").agg(
            F.count("*").alias("weight"), F.any_value("vector").alias("vector")).withColumn("class", F.xxhash64("hash")), "classes")
    total, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = classes.orderBy("class").limit(sample_size).select("vector").toArrow()
    width = max(width or 2, 2)
    codes = int(2 ** np.clip(np.round(np.log2(max(total, 1) / BLOCK)), 3, 10))
    index = MultiIndex(_matrix(sample.column("vector").combine_chunks(), width), codes, cosine, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for the class as a member of its own code, and one for each first code that it visits."""
        for whole in batches:
            for low in range(0, whole.num_rows, 2000):
                batch = whole.slice(low, 2000)
                far = index.distances(_matrix(batch.column("vector"), width))
                row, code = np.nonzero(index.first_codes(far))
                every = pa.array(np.concatenate([np.arange(batch.num_rows), row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([far[0].argmin(1), code]), pa.int32()),
                     pa.array(np.arange(len(every)) >= batch.num_rows), *(batch.column(c).take(every) for c in kept)],
                    ["code", "asks", *kept])

    kept = ["class", "weight", "vector"]
    kind = classes.schema["vector"].dataType.simpleString()
    visits = materialise(classes.select(*kept).mapInArrow(
        placed, f"code int, asks boolean, class long, weight long, vector {kind}"), "visits")

    # Blocks of members and of queries: each side is repeated for every block of the other.
    sides = visits.groupBy("code").agg(*(F.ceil(F.count_if(F.col("asks") == side) / BLOCK).alias(name)
                                         for side, name in ((False, "m_blocks"), (True, "q_blocks"))))
    own = lambda blocks: F.pmod("class", F.greatest(blocks, F.lit(1)))
    others = lambda blocks: F.expr(f"sequence(0L, greatest({blocks}, 1) - 1)")
    blocked = (visits.join(F.broadcast(sides), "code")  # one row per code
               .withColumn("other", F.explode(F.when(F.col("asks"), others("m_blocks")).otherwise(others("q_blocks"))))
               .select("code", F.when(F.col("asks"), F.col("other")).otherwise(own(F.col("m_blocks"))).alias("m"),
                       F.when(F.col("asks"), own(F.col("q_blocks"))).otherwise(F.col("other")).alias("q"), "asks", *kept))

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        return _meet(table, index, key[0].as_py(), cosine, width)

    found = materialise(blocked.groupBy("code", "m", "q").applyInArrow(meet, "a long, b long, links long"), "found")
    counts = found.where("links > 0").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("links = 0")).select(F.col("id").alias("class"), F.col("component_id").alias("part"))
    known = (classes.select("hash", "class", "weight").join(counts, "class", "left").join(parts, "class", "left")
             .select("hash", F.coalesce("part", "class").alias("part"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    named = materialise(rows.select("vec_id", "hash").join(known, "hash", "left"), "named")
    first = named.where("part IS NOT NULL").groupBy("part").agg(F.min("vec_id").alias("first"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("first", "vec_id"))
    return named.join(first, "part", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Links of all embeddings with a cosine of 0.9 or more."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
