"""Applying a log of staff edits to the catalog: rooms, services, resources and seasonal prices.

Edits count in seq order and each sees what earlier accepted ones left, but no row's edits are gone through one by
one. Whether an edit is valid depends on its own values; whether its target is there, on the first valid insert of that
target. Of the accepted edits the last to set a field decides it, which is a grouped maximum per field.
An explicit null in a patch clears a field where that is allowed; fields that a patch does not name stay.

Seasons are admitted like bookings (:func:`innkeep.operators.admission.first_come`): a season takes its
room's days until the edit that deletes it, so days freed by a delete can be taken again, and a
room with very many edits is no heavier than many rooms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs
from innkeep.operators.admission import NEVER, ROWS_AT_ONCE, first_come
from innkeep.operators.catalog import trimmed, trimmed_length
from innkeep.session import cut_lineage
from innkeep.sources.schemas import PRICE_RULE, RESOURCE_TYPES

HIGHEST_PRICE = 100_000


def _within(low: int, high: int):
    return lambda c: F.coalesce(c.between(low, high), F.lit(False))


def _text(longest: int):
    return lambda c: _within(1, longest)(trimmed_length(c))


def _hours(c: Column) -> Column:
    fine = lambda h: _within(0, 6)(h["weekday"]) & F.coalesce(h["open_min"] < h["close_min"], F.lit(False))
    return F.coalesce((F.size(c) <= 7) & F.forall(c, fine), F.lit(False))


_ANY, _GIVEN = lambda c: F.lit(True), lambda c: c.isNotNull()
# Per kind: its table, the fields that staff may set with the rule for each, and what an insert takes for a missing one.
KINDS = {
    "room": ("room_listing", {
        "name": _text(120), "room_type": _text(60), "capacity": _within(1, 50), "price": _within(0, HIGHEST_PRICE),
        "min_nights": _within(1, 365), "cancellation_policy_id": _ANY, "active": _GIVEN}, {"min_nights": 1}),
    "service": ("service_offer", {
        "name": _text(120), "duration_min": _within(5, 1440), "buffer_min": _within(0, 1440), "price": _within(0, HIGHEST_PRICE),
        "cancellation_policy_id": _ANY, "resource_ids": _GIVEN, "active": _GIVEN}, {"buffer_min": 0, "resource_ids": []}),
    "resource": ("bookable_resource", {
        "name": _text(120), "resource_type": lambda c: F.coalesce(c.isin(*RESOURCE_TYPES), F.lit(False)), "hours": _hours,
        "active": _GIVEN}, {"hours": []}),
}
COLUMN = {"price": {"room_listing": "price_night"}}  # where the table calls a field otherwise


def _column(field: str, table: str) -> str:
    return COLUMN.get(field, {}).get(table, field)


def decide_edits(edits: DataFrame, table: DataFrame, kind: str) -> DataFrame:
    """The edits of one kind with their values made ready, the fields each sets, and why it is refused.

    reason: ``invalid`` (a value breaks its rule, or nothing is set), ``exists`` (an insert of a known row),
    ``not_found`` (any other edit of a row that is not there at that moment); null if the edit counts.
    """
    _, rules, defaults = KINDS[kind]
    mine = edits.where((F.col("kind") == kind) & F.col("action").isin("insert", "patch", "deactivate")).dropDuplicates(["seq"])
    new, ends = F.col("action") == "insert", F.col("action") == "deactivate"
    named = F.array_intersect(F.coalesce("set_fields", F.array().cast("array<string>")), F.array(*map(F.lit, rules)))
    values = {f: F.when(new, F.coalesce(f, F.lit(v).cast(edits.schema[f].dataType) if v != [] else F.array().cast(edits.schema[f].dataType)))
              .otherwise(F.col(f)) for f, v in defaults.items()}
    values["active"] = F.when(new, F.lit(True)).when(ends, F.lit(False)).otherwise(F.col("active"))
    values["name"] = trimmed(F.col("name"))
    if "resource_ids" in rules:
        values["resource_ids"] = F.array_distinct(values["resource_ids"])
    ready = mine.withColumns(values).withColumn(
        "sets", F.when(new, F.array(*map(F.lit, rules))).when(ends, F.array(F.lit("active"))).otherwise(named))
    broken = F.size("sets") == 0
    for field, rule in rules.items():
        broken = broken | (F.array_contains("sets", field) & ~rule(F.col(field)))
    ready = cut_lineage(ready.withColumn("broken", broken))
    key = table.columns[0]
    stored = table.select(F.col(key).alias("target_id"), F.lit(-1).cast("long").alias("since"))
    added = ready.where("action = 'insert' AND NOT broken").select("target_id", F.col("seq").alias("since"))
    there = stored.join(ready, "target_id", "left_semi").union(added).groupBy("target_id").agg(F.min("since").alias("since"))
    reason = (F.when(F.col("broken"), "invalid").when(new, F.when(F.col("since") < F.col("seq"), "exists"))
              .when(F.coalesce(F.col("since") > F.col("seq"), F.lit(True)), "not_found"))
    return ready.join(there, "target_id", "left").withColumn("reason", reason).drop("broken", "since")


def edited_rows(table: DataFrame, decided: DataFrame, kind: str) -> DataFrame:
    """The rows of ``table`` that the accepted edits change or add."""
    name, rules, _ = KINDS[kind]
    key, good = table.columns[0], decided.where("reason IS NULL")
    at = lambda f: F.when(F.array_contains("sets", f), F.col("seq"))
    last = good.groupBy(F.col("target_id").alias(key)).agg(
        F.max_by("property_id", F.when(F.col("action") == "insert", F.col("seq"))).alias("new_property"),
        *(F.max_by(F.struct(f), at(f)).alias(f"new_{f}") for f in rules))
    rows = last.join(table, key, "left").withColumn("property_id", F.coalesce("property_id", "new_property"))
    for f in rules:
        column = _column(f, name)
        rows = rows.withColumn(column, F.when(F.col(f"new_{f}").isNotNull(), F.col(f"new_{f}")[f]).otherwise(F.col(column)))
    if "price_rules" in table.columns:
        rows = rows.withColumn("price_rules", F.coalesce("price_rules", F.array().cast(f"array<{PRICE_RULE.simpleString()}>")))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in table.schema.fields))


def decide_seasons(edits: DataFrame, room_listing: DataFrame, new_rooms: DataFrame, at_once: int = ROWS_AT_ONCE
                   ) -> tuple[DataFrame, DataFrame]:
    """Admit and delete seasonal prices in seq order: (decisions, the seasons of every room that an edit changes).

    new_rooms: (room_id, since), rooms there only after an edit. Decisions: seq, action, rule_id, outcome, reason, where
    reason is ``invalid``, ``unknown_room`` or ``overlap`` for inserts and ``not_found`` for deletes. Stored
    seasons that overlap each other stay. Seasons: room_id, price_rules, with stored ones first and new ones in seq order.
    """
    rows = cut_lineage(edits.where("kind = 'price_rule'").dropDuplicates(["seq"]).withColumnRenamed("target_id", "rule_id"))
    deletes = rows.where("action = 'delete'").select("rule_id", F.col("seq").alias("gone"))
    stored = room_listing.select("room_id", F.posexplode("price_rules").alias("pos", "rule")).select(
        F.lit(-1).cast("long").alias("seq"), "room_id", "pos", "rule.*")
    rooms = room_listing.select("room_id", F.lit(-1).cast("long").alias("since")).unionByName(new_rooms)
    asked = rows.where("action = 'insert'").join(rooms.groupBy("room_id").agg(F.min("since").alias("since")), "room_id", "left").select(
        "seq", "room_id", F.lit(0).alias("pos"), "rule_id", "season_from", "season_to", F.col("price").alias("price_night"), "since")

    def lasting(seasons: DataFrame) -> DataFrame:
        """Seasons with ``until``, the first delete of their id that comes after them."""
        ends = seasons.select("seq", "rule_id").join(deletes, "rule_id").where("gone > seq").groupBy("seq", "rule_id").agg(
            F.min("gone").alias("until"))
        return seasons.join(ends, ["seq", "rule_id"], "left").withColumn("until", F.coalesce("until", F.lit(NEVER)))

    sound = F.coalesce((F.col("season_from") < F.col("season_to")) & F.col("price_night").between(0, HIGHEST_PRICE), F.lit(False))
    asked = cut_lineage(lasting(asked).withColumn("reason", F.when(~sound, "invalid").when(
        F.coalesce(F.col("since") > F.col("seq"), F.lit(True)), "unknown_room")))
    stored = cut_lineage(lasting(stored.join(asked.select("room_id").union(
        stored.join(deletes, "rule_id", "left_semi").select("room_id")).distinct(), "room_id", "left_semi")))
    wanted = asked.where("reason IS NULL")
    side = lambda df, p: df.select(*(F.col(c).alias(p + c) for c in ("seq", "room_id", "season_from", "season_to", "until")))
    taken = overlap_pairs(side(wanted, "a_"), side(stored, "b_"), [("a_room_id", "b_room_id")], ("a_season_from", "a_season_to"),
                          ("b_season_from", "b_season_to"), unit="date", bucket_days=31, extra=F.col("a_seq") < F.col("b_until"))
    open_ = wanted.join(taken.select(F.col("a_seq").alias("seq")).distinct(), "seq", "left_anti")
    days = open_.select("seq", "until", "room_id", F.explode(F.sequence("season_from", F.date_sub("season_to", 1))).alias("day"))
    won = cut_lineage(first_come(days.select("seq", F.concat_ws("|", "room_id", "day").alias("cell"), "until"), at_once))
    added = asked.join(won, "seq", "left_semi")

    both = stored.unionByName(added.select(*stored.columns))
    removed = both.where(F.col("until") < NEVER).select(F.col("until").alias("seq")).distinct()
    said = lambda df, reason: df.select("seq", "action", "rule_id", F.when(reason.isNull(), "applied").otherwise("rejected").alias("outcome"),
                                        reason.alias("reason"))
    inserts = asked.join(won.withColumn("won", F.lit(True)), "seq", "left").withColumn("action", F.lit("insert"))
    dropped = rows.where("action = 'delete'").join(removed.withColumn("done", F.lit(True)), "seq", "left")
    decisions = said(inserts, F.when(F.col("won").isNull(), F.coalesce("reason", F.lit("overlap")))).unionByName(
        said(dropped, F.when(F.col("done").isNull(), "not_found")))
    touched = both.where((F.col("until") < NEVER) | (F.col("seq") >= 0)).select("room_id").distinct()
    rule = F.struct("seq", "pos", F.struct("rule_id", "season_from", "season_to", "price_night").alias("rule"))
    seasons = both.join(touched, "room_id", "left_semi").groupBy("room_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("until") == NEVER, rule)))["rule"].alias("price_rules"))
    return decisions, seasons


def apply_edits(edits: DataFrame, room_listing: DataFrame, service_offer: DataFrame, bookable_resource: DataFrame,
                at_once: int = ROWS_AT_ONCE) -> dict[str, DataFrame]:
    """Apply all edits: outcomes (seq, kind, action, target_id, outcome, reason) and the catalog rows that change, by table."""
    tables = {"room": room_listing, "service": service_offer, "resource": bookable_resource}
    decided = {kind: cut_lineage(decide_edits(edits, table, kind)) for kind, table in tables.items()}
    new_rooms = decided["room"].where("action = 'insert' AND reason IS NULL").select(
        F.col("target_id").alias("room_id"), F.col("seq").alias("since"))
    seasons, rules = decide_seasons(edits, room_listing, new_rooms, at_once)
    out = {KINDS[kind][0]: edited_rows(table, decided[kind], kind) for kind, table in tables.items()}
    rows = cut_lineage(out["room_listing"])
    others = room_listing.join(rules, "room_id", "left_semi").join(rows, "room_id", "left_anti")
    out["room_listing"] = rows.unionByName(others).join(rules.withColumnRenamed("price_rules", "new"), "room_id", "left").withColumn(
        "price_rules", F.coalesce("new", "price_rules")).select(*room_listing.columns)
    outcomes = seasons.select("seq", F.lit("price_rule").alias("kind"), "action", F.col("rule_id").alias("target_id"), "outcome", "reason")
    for kind, rows in decided.items():
        outcomes = outcomes.unionByName(rows.select(
            "seq", "kind", "action", "target_id", F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"), "reason"))
    return {"outcomes": outcomes, "seasons": seasons, **out}
