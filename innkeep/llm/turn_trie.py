"""The prefix trie of a set of conversations, for training on shared heads once.

Conversations can be forks: the head of another conversation followed by turns of their own.
A fork's texts are never put together. Every sequence of turns has a fingerprint, the exclusive
or of one hash per turn and position; fingerprints of neighbouring sequences combine
to that of the whole, so a fork's prefixes follow from the one of its borrowed head and
those of its own turns. Equal prefixes are one node of the trie, and each node is a grouped
aggregate over the conversations that start with it.

Fingerprints are not trusted: turns that share a hash are compared by role and text, and the members
of a node by their last turn and the node above, which settles whole prefixes from the root
down. Where two differ, everything is hashed anew.

Sums over subtrees need no walk. A conversation names the nodes of which it is the smallest member,
and these are the lower end of its path; every node is named once. So a node's
subtree is summed over its members, each of which adds what it names below the node.

Odd input: a null role or text is empty; turns with a null number come first, and turns of one
number go by role, then text (repeated rows count as turns each); rows without conv_id are left out; a fork
whose base does not exist keeps only its own turns; a conversation may end up with no
turn and is then a member of the root alone. No conversations give no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from innkeep.llm.scratch import materialise

TURNS_PER_BLOCK = 4096
IDS_PER_TEXT = 10_000


def _running(rows: DataFrame, key: str, block: Column, order: list, **sums: tuple) -> DataFrame:
    """``rows`` with running totals over each ``key`` in the order of block, then ``order``.

    sums: name=(aggregate, how two totals combine, value). Totals run within blocks first and take up
    the total of the blocks before, so one long conversation is spread over many tasks.
    """
    rows = rows.withColumn("block", block)
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "block").agg(*(agg(value).alias(f"_{n}") for n, (agg, _, value) in sums.items()))
    carried = totals.select(key, "block", *(F.coalesce(agg(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}")
                                            for n, (agg, _, _) in sums.items()))
    run = rows.withColumns({n: agg(value).over(within) for n, (agg, _, value) in sums.items()})
    return run.join(carried, [key, "block"]).withColumns(
        {n: join(F.col(n), F.col(f"_{n}")) for n, (_, join, _) in sums.items()}).drop("block", *(f"_{n}" for n in sums))


_PLUS = (F.sum, lambda a, b: a + b)
_XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _print_of(at: str) -> dict[str, tuple]:
    """The two halves of a running fingerprint over turns (a, b) at positions ``at``."""
    return {"x": (*_XOR, F.xxhash64(F.col(at), "a", "b")), "y": (*_XOR, F.xxhash64("b", "a", F.col(at)))}


def _hashes(salt: int) -> dict[str, Column]:
    """The two hashes of a turn."""
    return {"a": F.xxhash64(F.lit(salt), "role", "text"), "b": F.xxhash64("text", "role", F.lit(~salt))}


def _hashed(turns: DataFrame, salt: int) -> DataFrame:
    """The turns of each conversation in order: position, hashes, length and running length."""
    rows = turns.withColumns(_hashes(salt) | {"chars": F.length("text").cast("long")})
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-1 << 62))
    placed = _running(rows, "conv_id", block, ["turn", "role", "text"], at=(*_PLUS, F.lit(1)), until=(*_PLUS, F.col("chars")))
    return placed.select("conv_id", "at", "a", "b", "chars", "until")


def _turns_agree(turns: DataFrame, salt: int) -> bool:
    """Whether turns with equal hashes are equal."""
    told = F.struct("role", "text")
    found = turns.groupBy(*_hashes(salt).values()).agg(F.min(told).alias("low"), F.max(told).alias("high"))
    return found.where("low != high").isEmpty()


def _paths(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """A row for each conversation and each of its prefixes, the empty one included.

    turns: from :func:`_hashed`. above: characters before the last turn. total: those of the whole conversation.
    """
    turns = materialise(_running(turns, "conv_id", F.floor(F.col("at") / TURNS_PER_BLOCK), ["at"], **_print_of("at")), "turns")
    longest = forks.agg(F.max("head")).first()[0] or 0
    heads = turns.where(F.col("at") <= longest).select(
        F.col("conv_id").alias("base_id"), "at", "a", "b", "chars", "until", "x", "y")
    borrowed = forks.join(heads, "base_id").where("at <= head")
    joint = borrowed.groupBy("conv_id").agg(F.max("at").alias("taken"), F.max("until").alias("before"),
                                            F.max_by(F.struct("x", "y"), "at").alias("joint"))
    own = turns.drop("x", "y").join(forks, "conv_id").where("at > head")
    own = own.join(joint, "conv_id", "left").withColumns(
        {"depth": F.col("at") - F.col("head") + F.coalesce("taken", F.lit(0)), "before": F.coalesce("before", F.lit(0))})
    own = _running(own.drop("until"), "conv_id", F.floor(F.col("depth") / TURNS_PER_BLOCK), ["depth"],
                   until=(*_PLUS, F.col("chars")), **_print_of("depth"))
    whole = lambda half: F.col(half).bitwiseXOR(F.coalesce(F.col("joint")[half], F.lit(0))).alias(half)
    columns = ["conv_id", "depth", "a", "b", "chars"]
    nodes = own.select(*columns, (F.col("before") + F.col("until")).alias("until"), whole("x"), whole("y")).unionByName(
        borrowed.withColumnRenamed("at", "depth").select(*columns, "until", "x", "y"))
    zero = F.lit(0).cast("long")
    nodes = nodes.unionByName(forks.select("conv_id", *(zero.alias(c) for c in nodes.columns[1:])))
    ends = nodes.groupBy("conv_id").agg(F.max("depth").alias("last"), F.max("until").alias("total"))
    last = [F.xxhash64(*p).bitwiseXOR(F.col(c)) for c, p in (("x", ("depth", "a", "b")), ("y", ("b", "a", "depth")))]
    root = F.col("depth") == 0
    return nodes.join(ends, "conv_id").select(
        "conv_id", "depth", "x", "y", "a", "b", "chars", (F.col("until") - F.col("chars")).alias("above"), "total", "last",
        *(F.when(~root, c).alias(n) for n, c in zip(("up_x", "up_y"), last)))


def prefix_nodes(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations of ``forks``.

    turns: (conv_id, turn, role, text). forks: one row (conv_id, base_id, head) per conversation, which is the
    first ``head`` turns of ``base_id`` and then its own turns after its first ``head``; head 0 leaves it as it is.
    Returns per node: conv_id (its smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (characters that sharing saves) of its subtree, and ends_sha256 of the
    members that end here.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    node, salt = ["depth", "x", "y"], 0
    while True:
        while not _turns_agree(turns, salt):
            salt += 1
        paths = materialise(_paths(_hashed(turns, salt), forks), "paths")
        mark = F.struct("a", "b", "up_x", "up_y")
        found = materialise(paths.groupBy(*node).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("up_x").alias("up_x"),
            F.first("up_y").alias("up_y"), F.min_by("above", "conv_id").alias("above"),
            (F.min(mark) == F.max(mark)).alias("same")), "nodes")
        if found.where("NOT same").isEmpty():
            break
        salt += 1

    below = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y"))
    found = found.join(below.agg(F.count(F.lit(1)).alias("n_children")), node, "left").fillna(0, ["n_children"])
    named = found.groupBy("conv_id").agg(F.min_by("above", "depth").alias("named_from"),
                                         (F.max_by("n_children", "depth") == 0).cast("long").alias("leaf"))
    members = paths.join(named, "conv_id", "left")
    spared = F.greatest(F.coalesce("named_from", "total") - F.col("above"), F.lit(0))
    sums = members.groupBy(*node).agg(F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(spared).alias("saved_tokens"))

    some = paths.where("depth = last").groupBy(*node, F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = some.groupBy(*node).agg(F.array_join(F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"], ",").alias("ids"))
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (found.join(sums, node).join(ends, node, "left").join(parents, ["depth", "up_x", "up_y"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.sha2(F.coalesce("ids", F.lit("")), 256).alias("ends_sha256")))


def conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each forked from the first of its hundred after up to five turns."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    ids = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    forks = ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 100).alias("base_id"),
                       (F.crc32(F.col("conv_id").cast("string")) % 6).alias("head"))
    return prefix_nodes(turns, forks)
