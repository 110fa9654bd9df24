"""The catalog: rooms, services, resources and their nested seasons, capabilities and hours.

Nested lists are handled inside each row with higher-order functions, so no job here needs a
join to reason about a single room's seasons or a single resource's week. Staff edits are
applied by :mod:`innkeep.operators.catalog_edits`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.schemas import HOUR, PRICE_RULE, RESOURCE_TYPES

# Default opening hours added where a weekday has none: Monday to Saturday, 09:00-18:00.
DEFAULT_WEEKDAYS = (1, 2, 3, 4, 5, 6)
DEFAULT_OPEN_MIN, DEFAULT_CLOSE_MIN = 540, 1080

_WS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def trimmed(c) -> F.Column:
    """Text without the white space at both ends."""
    return F.regexp_replace(c, _WS, "")


def trimmed_length(c) -> F.Column:
    """Length in code points after trimming white space at both ends."""
    return F.length(trimmed(c))


def fill_default_hours(bookable_resource: DataFrame) -> DataFrame:
    """Default hours for each Monday-Saturday weekday on which a resource has no hour row."""
    have = F.transform(F.coalesce("hours", F.array().cast(f"array<{HOUR.simpleString()}>")),
                       lambda h: h["weekday"])
    missing = F.filter(F.array(*[F.lit(d) for d in DEFAULT_WEEKDAYS]), lambda d: ~F.array_contains(have, d))
    return bookable_resource.select("resource_id", F.explode(missing).alias("weekday")).select(
        "resource_id", F.col("weekday").cast("int"), F.lit(DEFAULT_OPEN_MIN).alias("open_min"),
        F.lit(DEFAULT_CLOSE_MIN).alias("close_min"))


def repair_overlapping_seasons(room_listing: DataFrame) -> DataFrame:
    """Re-admit each room's seasons in stored order, rejecting empty or overlapping ones.

    A fold over the room's own array keeps the accepted seasons so far; a
    season may start on the day another ends.
    """
    acc_t = "array<struct<f:date,t:date>>"
    out_t = "array<struct<rule_id:string,accepted:boolean,reason:string>>"
    init = F.struct(F.array().cast(acc_t).alias("acc"), F.array().cast(out_t).alias("out"))

    def step(acc, r):
        empty = ~F.coalesce(r["season_from"] < r["season_to"], F.lit(False))
        ov = F.exists(acc["acc"], lambda a: (a["f"] < r["season_to"]) & (r["season_from"] < a["t"]))
        reason = F.when(empty, F.lit("empty")).when(ov, F.lit("overlap"))
        keep = reason.isNull()
        new_acc = F.when(keep, F.concat(acc["acc"], F.array(F.struct(r["season_from"].alias("f"),
                                                                      r["season_to"].alias("t")))))\
                   .otherwise(acc["acc"])
        new_out = F.concat(acc["out"], F.array(F.struct(r["rule_id"].alias("rule_id"), keep.alias("accepted"),
                                                        reason.alias("reason"))))
        return F.struct(new_acc.alias("acc"), new_out.alias("out"))

    rules = F.coalesce("price_rules", F.array().cast(f"array<{PRICE_RULE.simpleString()}>"))
    folded = F.aggregate(rules, init, step)
    return (room_listing.select("room_id", F.explode(folded["out"]).alias("o"))
            .select("room_id", "o.rule_id", "o.accepted", "o.reason"))


def validate_catalog_rows(room_listing: DataFrame, service_offer: DataFrame,
                          bookable_resource: DataFrame) -> DataFrame:
    """Catalog rows breaking an editing rule, with the first broken rule per row."""
    def between(c, lo, hi):
        return F.coalesce((c >= lo) & (c <= hi), F.lit(False))

    name_ok = between(trimmed_length(F.col("name")), 1, 120)
    room_rule = (F.when(~name_ok, "name")
                 .when(~between(trimmed_length(F.col("room_type")), 1, 60), "room_type")
                 .when(~between(F.col("capacity"), 1, 50), "capacity")
                 .when(~between(F.col("price_night"), 0, 100000), "price")
                 .when(~between(F.col("min_nights"), 1, 365), "min_nights")
                 .when(~F.coalesce(F.forall(F.coalesce("price_rules", F.array()),
                                            lambda r: F.coalesce(r["season_from"] < r["season_to"], F.lit(False))),
                                   F.lit(False)), "season"))
    rooms = room_listing.select(F.lit("room").alias("kind"), F.col("room_id").alias("id"), room_rule.alias("rule"))
    svc_rule = (F.when(~name_ok, "name")
                .when(~between(F.col("duration_min"), 5, 1440), "duration")
                .when(~between(F.col("buffer_min"), 0, 1440), "buffer")
                .when(~between(F.col("price"), 0, 100000), "price"))
    svcs = service_offer.select(F.lit("service").alias("kind"), F.col("service_id").alias("id"),
                                svc_rule.alias("rule"))
    hours = F.coalesce("hours", F.array())
    res_rule = (F.when(~name_ok, "name")
                .when(~F.coalesce(F.col("resource_type").isin(*RESOURCE_TYPES), F.lit(False)), "type")
                .when(F.size(hours) > 7, "hours_count")
                .when(~F.coalesce(F.forall(hours, lambda h: between(h["weekday"], 0, 6)
                                           & F.coalesce(h["open_min"] < h["close_min"], F.lit(False))),
                                  F.lit(False)), "hours"))
    ress = bookable_resource.select(F.lit("resource").alias("kind"), F.col("resource_id").alias("id"),
                                    res_rule.alias("rule"))
    return rooms.unionByName(svcs).unionByName(ress).where(F.col("rule").isNotNull())
