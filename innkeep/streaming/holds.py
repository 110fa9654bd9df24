"""Hold admission as a stream: each micro-batch of requests is admitted against the
ledger as left by every earlier micro-batch.

The ledger is the snapshot plus what earlier batches added (holds, their items and guests). Requests that an
earlier batch decided are dropped, so no request is decided twice and no key books twice. Used keys stay
in the ledger for ever; nothing is expired by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators.admission import admit_holds, admitted_ledger_rows
from innkeep.operators.customers import bookings_with_guests
from innkeep.sources.archive import latest_rows, read_batches, write_batch
from innkeep.sources.requests import parse_hold_requests
from innkeep.sources.schemas import SCHEMAS
from innkeep.sources.tables import Snapshot
from innkeep.streaming.common import run_to_end, table_stream, undecided

OUTCOME = "seq long, outcome string, reason string, booking_id string, total_price decimal(10,2), hold_expires_at timestamp"


def admit_micro_batch(snap: Snapshot, work: str, batch: DataFrame, batch_id: int) -> None:
    """Admit one micro-batch and write what it decides and adds under its number."""
    spark = snap.spark
    asked = undecided(batch.where("action = 'hold'"), f"{work}/outcomes", OUTCOME, batch_id)
    added = {name: read_batches(spark, f"{work}/{name}", SCHEMAS[name], batch_id)
             for name in ("reservation", "reservation_room", "reservation_slot")}
    now = snap.with_tables(**{name: snap[name].unionByName(rows) for name, rows in added.items()})
    now = now.after({"guest": latest_rows(spark, f"{work}/guest", SCHEMAS["guest"], batch_id)})
    adm = admit_holds(parse_hold_requests(asked), now.reservation, now.reservation_room, now.reservation_slot, now.room_listing,
                      now.service_offer, now.bookable_resource)
    bookings, stays, slots, audit = admitted_ledger_rows(adm)
    made = bookings_with_guests(bookings, adm.requests.where("accepted"), now.guest, now.reservation.columns)
    rejects = adm.requests.where("reason = 'invalid'").select("seq", "received_at", "reason")
    for name, rows in {**made, "reservation_room": stays, "reservation_slot": slots, "audit": audit, "rejects": rejects,
                       "outcomes": adm.outcomes}.items():
        write_batch(rows, f"{work}/{name}", batch_id)


def stream_hold_admission(spark: SparkSession, snapshot: str, requests_folder: str, work: str,
                          max_files: int | None = None) -> DataFrame:
    """Run the admission stream over the request files until none is left; return all outcomes."""
    snap = Snapshot(spark, snapshot)
    q = (table_stream(spark, requests_folder, "booking_request", max_files).writeStream
         .foreachBatch(lambda df, bid: admit_micro_batch(snap, work, df, bid))
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_batches(spark, f"{work}/outcomes", OUTCOME)
