"""Integrity audits that the source database used to enforce with constraints.

Parquet enforces nothing, so these jobs list what breaks the rules instead of
rejecting writes: overlapping active items or seasons (exclusion rules),
orphan references, duplicate unique keys, bad domains and item statuses that
drifted from their header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs
from innkeep.sources.schemas import ACTIVE_STATUSES, BOOKING_STATUSES, PAYMENT_STATUSES
from innkeep.sources.tables import room_price_rules


def _pairs(df: DataFrame, key: str, rid: str, start: str, end: str, unit: str, bucket_days, kind: str):
    a = df.select(F.col(key).alias("a_key"), F.col(rid).alias("id_a"), F.col(start).alias("a_s"),
                  F.col(end).alias("a_e"))
    b = df.select(F.col(key).alias("b_key"), F.col(rid).alias("id_b"), F.col(start).alias("b_s"),
                  F.col(end).alias("b_e"))
    p = overlap_pairs(a, b, [("a_key", "b_key")], ("a_s", "a_e"), ("b_s", "b_e"), unit=unit,
                      bucket_days=bucket_days, extra=F.col("id_a") < F.col("id_b"))
    return p.select(F.lit(kind).alias("kind"), F.col("a_key").alias("key_id"), "id_a", "id_b")


def overlap_violations(reservation_room: DataFrame, reservation_slot: DataFrame,
                       room_listing: DataFrame) -> DataFrame:
    """Unordered pairs breaking the no-overlap rules, with id_a < id_b.

    Stays and slots use time-bucketed overlap joins, so a room or resource with
    a long history is compared bucket by bucket rather than all pairs at once.
    """
    stays = reservation_room.where(F.col("status").isin(*ACTIVE_STATUSES))
    slots = reservation_slot.where(F.col("status").isin(*ACTIVE_STATUSES))
    seasons = room_price_rules(room_listing)
    return (_pairs(stays, "room_id", "item_id", "check_in", "check_out", "date", 7, "stay")
            .unionByName(_pairs(slots, "resource_id", "item_id", "starts_at", "ends_at", "timestamp", 1.0, "slot"))
            .unionByName(_pairs(seasons, "room_id", "rule_id", "season_from", "season_to", "date", 31, "season")))


def _orphans(child: DataFrame, ref_col: str, parent: DataFrame, parent_key: str, violation: str,
             table: str, row_id: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(ref_col)).distinct()
    return (child.where(F.col(ref_col).isNotNull()).join(keys, ref_col, "left_anti")
            .select(F.lit(violation).alias("violation"), F.lit(table).alias("table_name"),
                    F.col(row_id).alias("row_id")))


def _dups(df: DataFrame, key, violation: str, table: str, row_id: str) -> DataFrame:
    k = df.select(F.col(row_id), key.alias("_dk")).where(F.col("_dk").isNotNull())
    dup = k.groupBy("_dk").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_dk")
    return (k.join(dup, "_dk", "left_semi")
            .select(F.lit(violation).alias("violation"), F.lit(table).alias("table_name"),
                    F.col(row_id).alias("row_id")))


def constraint_violations(snap) -> DataFrame:
    """One row per (violation, table, row) over the snapshot's integrity rules."""
    rr, rs, res = snap.reservation_room, snap.reservation_slot, snap.reservation
    parts = [
        _orphans(rr, "room_id", snap.room_listing, "room_id", "orphan_room", "reservation_room", "item_id"),
        _orphans(rs, "service_id", snap.service_offer, "service_id", "orphan_service", "reservation_slot", "item_id"),
        _orphans(rs, "resource_id", snap.bookable_resource, "resource_id", "orphan_resource",
                 "reservation_slot", "item_id"),
        _orphans(rr, "booking_id", res, "booking_id", "orphan_booking", "reservation_room", "item_id"),
        _orphans(rs, "booking_id", res, "booking_id", "orphan_booking", "reservation_slot", "item_id"),
        _orphans(res, "guest_id", snap.guest, "guest_id", "orphan_guest", "reservation", "booking_id"),
    ]
    pol = snap.cancel_policy
    for df, table, rid in ((snap.room_listing, "room_listing", "room_id"),
                           (snap.service_offer, "service_offer", "service_id"),
                           (rr, "reservation_room", "item_id"), (rs, "reservation_slot", "item_id")):
        parts.append(_orphans(df, "cancellation_policy_id", pol, "policy_id", "orphan_policy", table, rid))
    g = snap.guest
    parts += [
        _dups(g, F.lower("email"), "dup_email", "guest", "guest_id"),
        _dups(g, F.col("erp_customer_id"), "dup_erp_customer", "guest", "guest_id"),
        _dups(res, F.col("idempotency_key"), "dup_idempotency_key", "reservation", "booking_id"),
        _dups(res, F.col("erp_invoice_id"), "dup_invoice", "reservation", "booking_id"),
        res.where(~F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False))
                  | ~F.coalesce(F.col("payment_status").isin(*PAYMENT_STATUSES), F.lit(False)))
           .select(F.lit("bad_status").alias("violation"), F.lit("reservation").alias("table_name"),
                   F.col("booking_id").alias("row_id")),
    ]
    head = res.select("booking_id", F.col("status").alias("_hs"))
    for df, table in ((rr, "reservation_room"), (rs, "reservation_slot")):
        parts.append(df.join(head, "booking_id")
                     .where(~F.col("status").eqNullSafe(F.col("_hs")))
                     .select(F.lit("status_drift").alias("violation"), F.lit(table).alias("table_name"),
                             F.col("item_id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates()
