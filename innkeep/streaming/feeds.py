"""Partner feed streams: latest payment status per invoice, and time-off conflict alerts.

Both verify and parse each delivery with the batch expressions. Payments are
an update-mode aggregation (last seq wins) of which each micro-batch writes the invoices it
changes; bad deliveries go to a quarantine sink. The absences of a micro-batch are matched against
those slots of the snapshot that lie in their span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.partner_feed import SNAPSHOT_SECRETS, absence_conflicts, applied_absences
from innkeep.sources.archive import latest_rows, read_batches, write_batch
from innkeep.sources.tables import Snapshot
from innkeep.functions.signatures import hmac_sha256_hex, signature_matches
from innkeep.sources.webhooks import parse_partner_events
from innkeep.streaming.common import run_to_end, table_stream


def _verified_stream(spark: SparkSession, folder: str, max_files, secrets) -> DataFrame:
    raw = table_stream(spark, folder, "partner_webhook", max_files)
    expected = None
    for endpoint, secret in secrets.items():
        h = hmac_sha256_hex(secret.encode("ascii"), F.col("raw_body"))
        expected = (F.when(F.col("endpoint") == endpoint, h) if expected is None
                    else expected.when(F.col("endpoint") == endpoint, h))
    ok = F.col("signature").isNotNull() & signature_matches(None, expected, F.col("signature"))
    return raw.withColumn("verified", F.coalesce(ok & expected.isNotNull(), F.lit(False)))


def stream_payment_status(spark: SparkSession, snapshot: str, feed_folder: str, work: str,
                          max_files: int | None = None, secrets=None) -> DataFrame:
    """Latest payment status per invoice from the verified payment feed."""
    ver = _verified_stream(spark, feed_folder, max_files, secrets or SNAPSHOT_SECRETS).where(F.col("endpoint") == "payment")
    parsed = parse_partner_events(ver.where(F.col("verified")))
    good = parsed.where(F.col("reject_reason").isNull())
    latest = (good.groupBy("invoice_id")
              .agg(F.max_by("payment_status", "seq").alias("payment_status"), F.max("seq").alias("last_seq")))
    q1 = (latest.writeStream.outputMode("update")
          .foreachBatch(lambda rows, batch: write_batch(rows, f"{work}/latest", batch))
          .option("checkpointLocation", f"{work}/checkpoint-latest").trigger(availableNow=True).start())
    bad = ver.where(~F.col("verified")).select("seq", "endpoint", F.lit("bad_signature").alias("reason")).unionByName(
        parsed.where(F.col("reject_reason").isNotNull()).select("seq", "endpoint", F.lit("invalid").alias("reason")))
    q2 = (bad.writeStream.format("parquet").option("path", f"{work}/quarantine")
          .option("checkpointLocation", f"{work}/checkpoint-quarantine").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)
    final = latest_rows(spark, f"{work}/latest", "invoice_id string, payment_status string, last_seq long")
    book = (Snapshot(spark, snapshot).reservation.where(F.col("erp_invoice_id").isNotNull())
            .groupBy(F.col("erp_invoice_id").alias("invoice_id")).agg(F.min("booking_id").alias("booking_id")))
    return final.join(book, "invoice_id", "left").select("invoice_id", "payment_status", "last_seq", "booking_id")


ALERT = ("seq long, item_id string, booking_id string, resource_id string, absence_start timestamp, absence_end timestamp, "
         "starts_at timestamp")


def stream_timeoff_conflicts(spark: SparkSession, snapshot: str, feed_folder: str, work: str,
                             max_files: int | None = None, secrets=None) -> DataFrame:
    """Conflict alerts (seq, item) for each verified, valid absence against the slot snapshot.

    The stream keeps no state, so an absence counts however late it arrives; deliveries logged
    twice are told apart when the alerts are read.
    """
    snap, secrets = Snapshot(spark, snapshot), secrets or SNAPSHOT_SECRETS

    def alert(feed: DataFrame, batch: int) -> None:
        found = absence_conflicts(applied_absences(snap.with_tables(partner_webhook=feed), secrets), snap.reservation_slot)
        write_batch(found.select("seq", "item_id", "booking_id", "resource_id", "absence_start", "absence_end", "starts_at"),
                    f"{work}/alerts", batch)

    q = (table_stream(spark, feed_folder, "partner_webhook", max_files).writeStream.foreachBatch(alert)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return read_batches(spark, f"{work}/alerts", ALERT).dropDuplicates(["seq", "item_id"])
