"""Connected components of a link table, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from innkeep.llm.scratch import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id named in ``links(a, b)``, as (id, component_id).

    ``component_id`` is the smallest id that links reach, so a component's first member
    names it. Links to itself or with a null end say nothing. In each round every id moves
    to the neighbour (or itself) with the lowest random rank and links are redrawn between
    those, which shrinks the graph by a constant share, also along chains. Only grouped
    minimums and joins on ids are used: a hub with a third of all links is combined before
    the shuffle, and nothing reaches the driver but a count per round.
    """
    links = links.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = materialise(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    places = links.select(F.col("a").alias("id")).distinct().withColumn("place", F.col("id"))
    step = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("id"))
        moves = materialise(
            links.groupBy("a").agg(F.min(rank("b")).alias("near"))
            .select("a", F.least("near", rank("a"))["id"].alias("to")), "moves")
        places = materialise(
            places.join(moves, places.place == moves.a, "left").select("id", F.coalesce("to", "place").alias("place")),
            "places")
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = materialise(
            links.join(moves, "a").join(ends, "b").where("to != to_b")
            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        step += 1
    names = places.groupBy("place").agg(F.min("id").alias("component_id"))
    return places.join(names, "place").select("id", "component_id")
