"""The booking state machine as a stream of confirm and cancel commands.

Per micro-batch the commands apply in seq order to the ledger as left by
earlier micro-batches (the snapshot with the newest state of each booking that one of them changed),
with the same rules as the batch job. A batch writes only the bookings it changes. Commands more than the lateness
bound older than the newest event seen go to a reject output. A hold past its expiry can still be cancelled by a
command that comes later, so holds are swept where the batch job sweeps them too: at the final event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.timeutil import MICROS_PER_HOUR, ts_lit
from innkeep.operators import ledger as lg
from innkeep.session import cut_lineage
from innkeep.sources.archive import latest_rows, read_batches, write_batch
from innkeep.sources.requests import commands
from innkeep.sources.tables import Snapshot
from innkeep.streaming.common import run_to_end, table_stream, undecided

LATENESS_HOURS = 1
OUTCOME = ("seq long, booking_id string, action string, outcome string, reason string, refund decimal(10,2), fee decimal(10,2), "
           "actor string, ts timestamp")
STATE = ("booking_id string, status string, hold_expires_at timestamp, updated_at timestamp, refund decimal(10,2), "
         "fee decimal(10,2), cause string")


def _now(reservation: DataFrame, states: DataFrame) -> DataFrame:
    """The reservation headers with newer states in place."""
    new = states.select("booking_id", F.struct("status", "hold_expires_at", "updated_at").alias("new"))
    return reservation.join(new, "booking_id", "left").withColumns(
        {c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)) for c in ("status", "hold_expires_at", "updated_at")}
    ).drop("new")


def lifecycle_micro_batch(snap: Snapshot, work: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch and write what it decides and changes under its number."""
    spark = snap.spark
    asked = undecided(commands(batch), f"{work}/outcomes", OUTCOME, batch_id)
    newest = read_batches(spark, f"{work}/newest", "ts timestamp", batch_id).agg(F.max("ts")).first()[0]
    bound = F.lit(newest) - F.make_dt_interval(hours=F.lit(LATENESS_HOURS))
    late = F.lit(False) if newest is None else F.col("ts") < bound
    named = asked.select("booking_id").distinct()
    states = latest_rows(spark, f"{work}/states", STATE, batch_id).join(named, "booking_id", "left_semi")
    now = cut_lineage(_now(snap.reservation.join(named, "booking_id", "left_semi"), states))
    ch = lg.apply_commands(now, asked.where(~late), snap.reservation_room, snap.reservation_slot, snap.cancel_policy)
    ch = lg.LedgerChange(cut_lineage(ch.outcomes), cut_lineage(ch.bookings))
    changed = lg.final_states(now, ch, None)
    for name, rows in {"states": changed, "outbox": lg.lifecycle_events(ch.outcomes), "audit": lg.lifecycle_audit(ch.outcomes, changed),
                       "rejects": asked.where(late), "newest": asked.agg(F.max("ts").alias("ts")), "outcomes": ch.outcomes}.items():
        write_batch(rows, f"{work}/{name}", batch_id)


def stream_booking_lifecycle(spark: SparkSession, snapshot: str, requests_folder: str, work: str,
                             end_event_time, max_files: int | None = None) -> DataFrame:
    """Run the command stream to the end and sweep at ``end_event_time``.

    Returns one row per booking that a command or the expiry changed: booking_id,
    status, hold_expires_at, refund, fee. The sweep's audit rows lie in ``expiry_audit`` beside those of the batches.
    """
    snap = Snapshot(spark, snapshot)
    q = (table_stream(spark, requests_folder, "booking_request", max_files).writeStream
         .foreachBatch(lambda df, bid: lifecycle_micro_batch(snap, work, df, bid))
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    states = latest_rows(spark, f"{work}/states", STATE)
    at = ts_lit(end_event_time)
    swept = cut_lineage(_now(snap.reservation, states).where((F.col("status") == "hold") & (F.col("hold_expires_at") <= at)).select(
        "booking_id", F.lit("cancelled").alias("status"), "hold_expires_at", at.alias("updated_at"),
        *(F.lit(None).cast("decimal(10,2)").alias(c) for c in ("refund", "fee")), F.lit("expire").alias("cause")))
    write_batch(lg.expiry_audit(swept), f"{work}/expiry_audit", 0)
    kept = states.join(swept.select("booking_id"), "booking_id", "left_anti")
    return kept.unionByName(swept).select("booking_id", "status", "hold_expires_at", "refund", "fee")
