"""Collapse logged snapshots of growing conversations and render what is left.

Chat services log a conversation anew after every turn, so most rows are prefixes of longer
ones. A rolling hash after each turn names every prefix; a conversation whose last hash is an
inner prefix of a longer conversation is dropped by an anti-join, and of equal conversations the
smallest conv_id stays. The rest are rendered as one text each.

Odd input: turns count in the order (turn, role, text), turns that repeat exactly count once, and
null roles and texts are empty; rows without a conv_id are left out. All columns but conv_id, turn,
role and text are ignored. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from innkeep.llm.scratch import materialise

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conversations that no other one continues, as (conv_id, n_turns, snapshots).

    ``snapshots`` counts the logged conversations with exactly these turns, itself included.
    """
    # Two hashes of 64 bits, as a wrong match would lose a conversation.
    said = _turns(conversations).select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("a"),
                                        F.xxhash64("text", F.lit(1), "role").alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = said.withColumn("place", F.row_number().over(order).cast("long"))
    # The hash after a turn adds up the hashes of (place, turn) so far; bits are cut so that sums stay in range.
    mixed = lambda c: F.shiftrightunsigned(F.xxhash64("place", c), 22)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = materialise(
        placed.select("conv_id", "place", F.sum(mixed("a")).over(so_far).alias("a"), F.sum(mixed("b")).over(so_far).alias("b"),
                      F.lead("place").over(order).isNull().alias("last")), "prefixes")

    whole = (prefixes.where("last").groupBy("place", "a", "b")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots")))
    inner = prefixes.where("NOT last").select("place", "a", "b").distinct()
    return whole.join(inner, ["place", "a", "b"], "left_anti").select("conv_id", F.col("place").alias("n_turns"), "snapshots")


def render(conversations: DataFrame, kept: DataFrame) -> DataFrame:
    """One text per conversation of ``kept``, its turns between role-naming markers.

    Markers inside a turn's own text are broken up by a space, so a turn cannot pose as another.
    """
    safe = lambda c: F.replace(F.replace(c, F.lit(OPEN), F.lit("< |im_start|>")), F.lit(CLOSE), F.lit("< |im_end|>"))
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    shown = F.transform(turns, lambda t: F.concat(F.lit(OPEN), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(CLOSE)))
    texts = _turns(conversations).join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.array_join(shown, "\n").alias("text"))
    return kept.join(texts, "conv_id")


def chat_texts(spark, folder: str) -> DataFrame:
    """Every maximal conversation of the log as a training text."""
    log = spark.read.parquet(f"{folder}/conversations.parquet")
    return render(log, materialise(maximal_conversations(log), "kept"))
