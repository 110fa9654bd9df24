"""A whole day's hold, confirm and cancel requests on one ledger, each seeing what all earlier ones left.

Unlike the batch jobs, which decide holds and commands apart, here a booking that was cancelled or has expired
frees its rooms and slots for the requests after it. The order matters only where requests meet,
so the day needs no loop over its requests:

* Before each request a sweep cancels the holds expired by then. "Then" is the latest arrival so far, to the minute, so
  for each minute one seq is the first that finds it gone by: a table of at most 1440 rows a day.
* Commands name stored bookings and never depend on the new holds, so they are settled first, each booking's by grouped
  minimums. That gives for every ledger item the seq that frees it.
* A new hold is freed at its own expiry, which its arrival fixes. Holds then take their turn as in a plain admission,
  where every item in the way knows until which seq it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.timeutil import MICROS_PER_MINUTE, add_minutes, ts_lit
from innkeep.operators import ledger as lg
from innkeep.operators.admission import HOLD_TTL_MIN, NEVER, ROWS_AT_ONCE, admit_holds, admitted_ledger_rows
from innkeep.operators.audit import audit_rows
from innkeep.operators.customers import bookings_with_guests
from innkeep.session import cut_lineage
from innkeep.sources.requests import commands, parse_hold_requests

ACTIONS = ("hold", "confirm", "cancel")


def sweeps(requests: DataFrame) -> DataFrame:
    """When the day's sweeps reach each minute: minute, swept_seq (the first request after it), swept_at.

    requests: (seq, received_at). Minutes count from the epoch; the first one stands for all before it.
    """
    minute = F.floor(F.unix_micros("received_at") / MICROS_PER_MINUTE)
    seen = requests.groupBy(minute.alias("minute")).agg(F.min("seq").alias("seq"))
    every = seen.agg(F.explode(F.sequence(F.min("minute"), F.max("minute"))).alias("minute"))
    # One row per minute of the log, however many requests it has, so one task can order them.
    later = Window.orderBy(F.desc("minute"))
    first = every.join(seen, "minute", "left").select("minute", F.min("seq").over(later).alias("swept_seq"))
    reached = F.max("minute").over(Window.partitionBy("swept_seq"))
    return first.select("minute", "swept_seq", F.timestamp_micros(reached * MICROS_PER_MINUTE).alias("swept_at"))


def _with_sweep(rows: DataFrame, expiry: str, times: DataFrame) -> DataFrame:
    """``rows`` with the swept_seq and swept_at of an expiry column; null if the day ends before."""
    first = times.agg(F.min("minute")).first()[0]
    due = F.ceil(F.unix_micros(expiry) / MICROS_PER_MINUTE)
    due = due if first is None else F.greatest(due, F.lit(first))
    return rows.withColumn("minute", F.when(F.col(expiry).isNotNull(), due)).join(times, "minute", "left").drop("minute")


def replay_requests(s, end_of_day, at_once: int = ROWS_AT_ONCE) -> dict[str, DataFrame]:
    """Replay the requests of a snapshot; returns outcomes and the rows that the day changes or adds, by table.

    outcomes: seq, action, outcome, reason, total_price, hold_expires_at, refund, fee. A last sweep comes at ``end_of_day``.
    """
    asked = s.booking_request.where(F.col("action").isin(*ACTIONS))
    times = cut_lineage(sweeps(asked))
    end = ts_lit(end_of_day)

    holding = s.reservation.withColumn("expiry", F.when(F.col("status") == "hold", F.col("hold_expires_at")))
    ledger = _with_sweep(holding, "expiry", times)
    ch = lg.apply_commands(ledger, commands(asked), s.reservation_room, s.reservation_slot, s.cancel_policy)
    ch = lg.LedgerChange(cut_lineage(ch.outcomes), cut_lineage(ch.bookings))
    settled = lg.final_states(s.reservation, ch)
    expired = cut_lineage(ledger.where(F.col("expiry") <= end).join(ch.bookings, "booking_id", "left_anti").select(
        "booking_id", F.lit("cancelled").alias("status"), "hold_expires_at", F.coalesce("swept_at", end).alias("updated_at"),
        F.lit("expire").alias("cause"), F.coalesce("swept_seq", F.lit(NEVER)).alias("until")))
    freed = ch.outcomes.where("action = 'cancel' AND reason IS NULL").select("booking_id", F.col("seq").alias("until"))
    freed = freed.union(expired.select("booking_id", "until"))
    lasting = lambda items: items.join(freed, "booking_id", "left").withColumn("until", F.coalesce("until", F.lit(NEVER)))

    parsed = parse_hold_requests(asked).withColumn("expiry", add_minutes(F.col("received_at"), F.lit(HOLD_TTL_MIN)))
    parsed = _with_sweep(parsed, "expiry", times).withColumn(
        "until", F.greatest(F.coalesce("swept_seq", F.lit(NEVER)), F.col("seq") + 1)).drop("expiry", "swept_seq")
    adm = admit_holds(parsed, s.reservation, lasting(s.reservation_room), lasting(s.reservation_slot), s.room_listing,
                      s.service_offer, s.bookable_resource, at_once=at_once)

    bookings, stays, slots, created = admitted_ledger_rows(adm)
    gone = F.col("hold_expires_at") <= end
    swept = _with_sweep(bookings, "hold_expires_at", times).withColumns({
        "status": F.when(gone, "cancelled").otherwise(F.col("status")),
        "updated_at": F.when(gone, F.greatest(F.coalesce("swept_at", end), "created_at")).otherwise(F.col("updated_at")),
        "cause": F.when(gone, "expire")})
    bookings = cut_lineage(swept.drop("swept_at", "swept_seq"))
    states = settled.select("booking_id", "status", "hold_expires_at", "updated_at", "cause").unionByName(expired.drop("until"))
    old = lg.changed_rows(s.reservation, s.reservation_room, s.reservation_slot, states)
    new = bookings_with_guests(bookings, adm.requests.where("accepted"), s.guest, s.reservation.columns)

    none = lambda kind: F.lit(None).cast(kind)
    held = adm.outcomes.select(
        "seq", F.lit("hold").alias("action"), F.when(F.col("outcome") == "accepted", "applied").otherwise("rejected").alias("outcome"),
        "reason", "total_price", "hold_expires_at", none("decimal(10,2)").alias("refund"), none("decimal(10,2)").alias("fee"))
    told = ch.outcomes.select("seq", "action", "outcome", "reason", none("decimal(10,2)").alias("total_price"),
                              none("timestamp").alias("hold_expires_at"), "refund", "fee")
    return {
        "outcomes": held.unionByName(told),
        "reservation": old["reservation"].unionByName(new["reservation"]), "guest": new["guest"],
        "reservation_room": old["reservation_room"].unionByName(lg.propagate_status(bookings, stays)),
        "reservation_slot": old["reservation_slot"].unionByName(lg.propagate_status(bookings, slots)),
        "rejects": adm.requests.where("reason = 'invalid'").select("seq", "received_at", "reason"),
        "outbox": lg.lifecycle_events(ch.outcomes),
        "audit": audit_rows(created, lg.lifecycle_audit(ch.outcomes, states), lg.expiry_audit(bookings))}
