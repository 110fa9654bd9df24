"""Mix sources to target weights without sorting the documents.

Each source gets a share of all words by its weight, at most ``most`` times what it holds;
what a capped source leaves is shared again by weight. A target of 2.3 times the source takes
every document twice and then those whose hash lies under a threshold. The threshold comes
from nested histograms: words are summed per hash bucket, the running sum finds the bucket in
which the budget ends, and only that bucket is split into finer ones.

Odd input: null texts have size 0; a null source is a source of its own and comes last; rows
that repeat a document are taken alike; an empty table gives an empty result. Sources are
expected to be few enough for one row each in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from innkeep.llm.scratch import materialise

WORD = r"[^\x20\x09-\x0D]+"
_BITS = 12


def _slot(level: int) -> Column:
    """The histogram bucket of a document at a level, from the next bits of its hash."""
    return F.shiftrightunsigned("hash", 64 - _BITS * level).bitwiseAND((1 << _BITS) - 1)


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``; weights repeat along the sources in code-point order."""
    every = Window.partitionBy()
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most
    ranked = sources.withColumn("weight", weight).withColumn("full_at", room / F.col("weight"))
    # With the sources in the order in which they fill up, the level at which the rest is spent is the first
    # that does not fill the next source. Sources that fill up together give several levels, of which the first holds.
    filling = every.orderBy("full_at", "source")
    before = F.coalesce(F.sum(room).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - before) / still
    ranked = ranked.withColumn("level", level).withColumn("place", F.row_number().over(filling)).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(every)["level"])
    return ranked.select("source", "source_size",
                         F.least(room.cast("double"), F.coalesce(F.col("level") * F.col("weight"), room)).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame, levels: int = 3) -> DataFrame:
    """Per source, how often all its documents are taken (``whole``) and the hash prefix below which one more is."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole.cast("long")).withColumns(
        {"rest": F.col("target") - F.col("whole") * F.col("source_size"), "prefix": F.lit(0).cast("long")})
    of = Window.partitionBy("source").orderBy("slot")
    for level in range(1, levels + 1):
        plan = materialise(plan, "plan")
        inside = F.lit(True) if level == 1 else F.shiftrightunsigned("hash", 64 - _BITS * (level - 1)) == F.col("prefix")
        p = plan.withColumnRenamed("source", "of")
        sums = (sized.join(p, F.col("source").eqNullSafe(F.col("of"))).where(inside & (F.col("rest") > 0))
                .groupBy("source", _slot(level).alias("slot"), "rest").agg(F.sum("size").alias("words")))
        run = sums.withColumn("upto", F.sum("words").over(of))
        # The bucket in which the budget ends; at the last level it is taken if that comes nearer to the target.
        end = run.where("upto >= rest").groupBy("source").agg(F.min_by(F.struct("slot", "upto", "words"), "slot").alias("end"))
        end = end.withColumnRenamed("source", "of")
        slot, before = F.col("end.slot"), F.col("end.upto") - F.col("end.words")
        if level == levels:
            slot = slot + (F.col("end.upto") - F.col("rest") < F.col("rest") - before).cast("long")
        base = F.col("prefix") * (1 << _BITS)
        # Without such a bucket, rounding left a budget of all words: everything below the next prefix.
        plan = plan.join(end, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole",
            F.when(F.col("end").isNotNull(), F.col("rest") - before).otherwise(F.col("rest")).alias("rest"),
            F.when(F.col("end").isNotNull(), base + slot)
            .when(F.col("rest") > 0, base + (1 << _BITS) - (0 if level == levels else 1)).otherwise(base).alias("prefix"))
    return materialise(plan, "plan").withColumn("bits", F.lit(_BITS * levels))


def _copies(plan_bits: int) -> Column:
    return F.col("whole") + (F.shiftrightunsigned("hash", 64 - plan_bits) < F.col("prefix")).cast("long")


def _planned(docs: DataFrame, weights: tuple[int, ...], most: int) -> tuple[DataFrame, DataFrame]:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialise(docs.select("doc_id", "source", size.alias("size"), _document_hash().alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, _thresholds(sized, source_targets(sources, weights, most)).withColumnRenamed("source", "of")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words that the mix takes of it."""
    sized, plan = _planned(docs, weights, most)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(3 * _BITS)).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or several times."""
    _, plan = _planned(docs, weights, most)
    taken = (docs.select(F.struct(*docs.columns).alias("row"), "source", _document_hash().alias("hash"))
             .join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies(3 * _BITS)))
    return (taken.where("copies > 0").select("row", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
            .select("row.*"))


def document_mix(spark, folder: str) -> DataFrame:
    """The mix of all documents with weights 1, 2, 3 along the sources."""
    return mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
