"""Moving booked service slots away from staff absences.

Slots move in order of their start, each to the first other resource of its service that is open and free
then, and every move counts for the slots after it. Only slots that compete for a resource on the same day
can affect each other, so what never changes (opening hours, absences, all other slots) is sorted out with joins,
and the rest is settled in groups: the slots of one pool of interchangeable resources on one day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs
from innkeep.functions.timeutil import minutes_after_midnight, utc_date, weekday_sun0
from innkeep.operators.availability import busy_intervals
from innkeep.operators.partner_feed import absence_conflicts
from innkeep.session import cut_lineage


def slots_to_move(absences: DataFrame, reservation_slot: DataFrame, since: Column) -> DataFrame:
    """The active slots from ``since`` on that clash with an absence, with the seq of the first such absence."""
    pairs = absence_conflicts(absences, reservation_slot.where(F.col("starts_at") >= since))
    return pairs.groupBy("item_id", "booking_id", "service_id", "resource_id", "starts_at", "ends_at").agg(F.min("seq").alias("seq"))


def move_slots(slots: DataFrame, absences: DataFrame, reservation_slot: DataFrame, service_offer: DataFrame,
               bookable_resource: DataFrame) -> DataFrame:
    """``slots`` with new_resource_id, null where no other resource of the service fits or the service is unknown."""
    standing = reservation_slot.join(slots.select("item_id"), "item_id", "left_anti")
    options = _options(slots, busy_intervals(standing, absences), service_offer, bookable_resource)
    choice = options.groupBy("item_id").agg(F.sort_array(F.collect_set("option")).alias("options"))
    choice = cut_lineage(slots.join(choice, "item_id", "left").withColumn(
        "options", F.coalesce("options", F.array().cast("array<string>"))))
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slots.schema.fields)
    return choice.join(_groups(choice), "item_id").groupBy("group").applyInPandas(_settle, f"{kind}, new_resource_id string")


def _options(slots: DataFrame, busy: DataFrame, service_offer: DataFrame, bookable_resource: DataFrame) -> DataFrame:
    """Where each slot could go if no other slot moved: item_id, option."""
    able = service_offer.select("service_id", F.explode("resource_ids").alias("option")).distinct()
    hours = bookable_resource.where("active").select(F.col("resource_id").alias("option"), "hours")
    day = utc_date(F.col("starts_at"))
    open_then = F.exists("hours", lambda h: (
        (h["weekday"] == weekday_sun0(day)) & (minutes_after_midnight(day, h["open_min"]) <= F.col("starts_at"))
        & (F.col("ends_at") <= minutes_after_midnight(day, h["close_min"]))))
    options = (slots.join(able, "service_id").join(hours, "option").where((F.col("option") != F.col("resource_id")) & open_then)
               .select("item_id", "option", "starts_at", "ends_at"))
    first = slots.agg(F.min(F.unix_micros("starts_at"))).first()[0]
    others = busy.where(F.col("ends_at") > F.timestamp_micros(F.lit(first or 0))).select(
        "resource_id", F.col("starts_at").alias("busy_from"), F.col("ends_at").alias("busy_to"))
    taken = overlap_pairs(options, others, [("option", "resource_id")], ("starts_at", "ends_at"), ("busy_from", "busy_to"),
                          bucket_days=1.0)
    return options.join(taken.select("item_id", "option").distinct(), ["item_id", "option"], "left_anti")


def _groups(choice: DataFrame) -> DataFrame:
    """item_id and group: slots that hold or could take the same resource on the same day share a group.

    The smallest item_id spreads over shared resources; interchangeable resources make that a few steps.
    """
    last = F.timestamp_micros(F.unix_micros("ends_at") - 1)
    links = cut_lineage(
        choice.select("item_id", F.explode(F.array_union("options", F.array("resource_id"))).alias("place"),
                      F.sequence(utc_date(F.col("starts_at")), utc_date(last)).alias("days"))
        .select("item_id", "place", F.explode("days").alias("day")))
    groups, changed = choice.select("item_id", F.col("item_id").alias("group")), True
    while changed:
        near = links.join(groups, "item_id").groupBy("place", "day").agg(F.min("group").alias("near"))
        new = links.join(near, ["place", "day"]).groupBy("item_id").agg(F.min("near").alias("near"))
        step = cut_lineage(groups.join(new, "item_id"))
        changed = not step.where("near < group").isEmpty()
        groups = step.select("item_id", F.col("near").alias("group"))
    return groups


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Move the slots of one group in order; a slot that finds no place stays where it is."""
    group = group.sort_values(["starts_at", "item_id"], ignore_index=True)
    place, new = group["resource_id"].copy(), []
    for i, slot in enumerate(group.itertuples()):
        beside = (group["starts_at"] < slot.ends_at) & (group["ends_at"] > slot.starts_at) & (group.index != i)
        taken = set(place[beside])
        new.append(next((r for r in slot.options if r not in taken), None))
        place[i] = new[-1] or place[i]
    return group.drop(columns=["options", "group"]).assign(new_resource_id=pd.Series(new, dtype=object))


def moved_slot_rows(moves: DataFrame, reservation_slot: DataFrame) -> DataFrame:
    """The slot rows that move, with their new resource and all else unchanged."""
    new = moves.where("new_resource_id IS NOT NULL").select("item_id", F.col("new_resource_id").alias("resource_id"))
    return reservation_slot.drop("resource_id").join(new, "item_id").select(*reservation_slot.columns)


def move_audit_rows(moves: DataFrame, absences: DataFrame) -> DataFrame:
    """One slot_moved audit row per moved slot, dated by the absence that caused it."""
    detail = F.to_json(F.struct(F.col("item_id").alias("itemId"), F.col("resource_id").alias("from"),
                                F.col("new_resource_id").alias("to"), F.col("seq").cast("string").alias("timeoffId")))
    return moves.where("new_resource_id IS NOT NULL").join(absences.select("seq", "received_at"), "seq").select(
        "booking_id", F.lit("service_manager").alias("actor"), F.lit("slot_moved").alias("action"), detail.alias("detail"),
        F.col("received_at").alias("created_at"), "seq")
