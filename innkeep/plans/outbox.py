"""Outbox jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import emails as em
from innkeep.operators import outbox as ob
from innkeep.session import cut_lineage, scratch_path
from innkeep.sources.archive import save_new
from innkeep.sources.tables import Snapshot

AS_OF = "2026-10-01 00:00:00"



# Due outbox rows at the standard instant (DuckDB).
DUE_OUTBOX_SQL = """
SELECT id, target, event_type, attempts, next_retry FROM outbox_event
WHERE status = 'pending' AND next_retry <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""

# Handler of each due row (DuckDB).
ROUTE_OUTBOX_SQL = """
WITH d AS (SELECT id, target, event_type, json_extract_string(payload, '$.bookingId') AS booking_id
           FROM outbox_event
           WHERE status = 'pending' AND next_retry <= TIMESTAMPTZ '2026-10-01 00:00:00+00')
SELECT id, target, event_type, booking_id,
  CASE WHEN target = 'erp' THEN
         CASE WHEN event_type = 'booking.confirmed' THEN
                CASE WHEN EXISTS (SELECT 1 FROM reservation b WHERE b.booking_id = d.booking_id)
                     THEN 'erp_invoice' ELSE 'skip_missing_booking' END
              WHEN event_type = 'booking.cancelled' THEN 'erp_cancellation'
              ELSE 'skip_unknown_type' END
       WHEN target = 'email' THEN
         CASE WHEN event_type IN ('booking.confirmed', 'booking.cancelled') THEN
                CASE WHEN EXISTS (SELECT 1 FROM reservation b WHERE b.booking_id = d.booking_id)
                     THEN CASE WHEN event_type = 'booking.confirmed' THEN 'mail_confirmation'
                               ELSE 'mail_cancellation' END
                     ELSE 'skip_missing_booking' END
              ELSE 'skip_unknown_type' END
       ELSE 'skip_unhandled_target' END AS handler
FROM d
"""

# ERP cancellation notices (DuckDB).
CANCELLATION_NOTICES_SQL = """
SELECT id AS outbox_id, json_extract_string(payload, '$.bookingId') AS booking_id,
       CAST(COALESCE(round(TRY_CAST(json_extract(payload, '$.refund') AS DECIMAL(38,10)), 2), 0) AS DECIMAL(10,2))
         AS refund,
       CAST(COALESCE(round(TRY_CAST(json_extract(payload, '$.fee') AS DECIMAL(38,10)), 2), 0) AS DECIMAL(10,2))
         AS fee
FROM outbox_event WHERE target = 'erp' AND event_type = 'booking.cancelled'
"""


# ERP invoice bases of the confirmation events (DuckDB).
INVOICE_BASIS_SQL = """
WITH ev AS (SELECT id AS outbox_id, json_extract_string(payload, '$.bookingId') AS booking_id
            FROM outbox_event WHERE target = 'erp' AND event_type = 'booking.confirmed')
SELECT ev.outbox_id, b.booking_id, g.erp_customer_id, g.name AS customer_name, g.email AS customer_email,
  list_concat(
    COALESCE((SELECT list({'type': 'room', 'description': 'Ubytovanie: ' || rl.name,
                           'from': strftime(CAST(s.check_in AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.000Z'),
                           'to': strftime(CAST(s.check_out AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.000Z'),
                           'price': s.price} ORDER BY s.check_in, s.item_id)
              FROM reservation_room s LEFT JOIN room_listing rl ON rl.room_id = s.room_id
              WHERE s.booking_id = b.booking_id), []),
    COALESCE((SELECT list({'type': 'service', 'description': 'Služba: ' || so.name,
                           'from': strftime(s.starts_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                           'to': strftime(s.ends_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                           'price': s.price} ORDER BY s.starts_at, s.item_id)
              FROM reservation_slot s LEFT JOIN service_offer so ON so.service_id = s.service_id
              WHERE s.booking_id = b.booking_id), [])) AS lines,
  b.total_price, 'EUR' AS currency
FROM ev JOIN reservation b ON b.booking_id = ev.booking_id LEFT JOIN guest g ON g.guest_id = b.guest_id
"""

# Which due mail rows really send (DuckDB).
DEDUPE_EMAILS_SQL = """
WITH d AS (SELECT id, json_extract_string(payload, '$.bookingId') AS booking_id,
                  CASE WHEN event_type = 'booking.confirmed' THEN 'confirmation' ELSE 'cancellation' END AS template
           FROM outbox_event
           WHERE status = 'pending' AND next_retry <= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND target = 'email'
             AND event_type IN ('booking.confirmed', 'booking.cancelled')
             AND json_extract_string(payload, '$.bookingId') IN (SELECT booking_id FROM reservation)),
sent AS (SELECT DISTINCT json_extract_string(payload, '$.bookingId') AS booking_id,
                CASE WHEN event_type = 'booking.confirmed' THEN 'confirmation' ELSE 'cancellation' END AS template
         FROM outbox_event WHERE target = 'email' AND status = 'sent'
           AND event_type IN ('booking.confirmed', 'booking.cancelled'))
SELECT d.id, d.booking_id, d.template,
       d.id = min(d.id) OVER (PARTITION BY d.booking_id, d.template)
         AND NOT EXISTS (SELECT 1 FROM sent WHERE sent.booking_id = d.booking_id AND sent.template = d.template)
         AS send
FROM d
"""

def due_outbox(spark: SparkSession, base: str) -> DataFrame:
    d = ob.due_outbox(Snapshot(spark, base).outbox_event, AS_OF)
    return d.select("id", "target", "event_type", "attempts", "next_retry")


def route_outbox(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    r = ob.route_outbox(ob.due_outbox(s.outbox_event, AS_OF), s.reservation)
    return r.select("id", "target", "event_type", "booking_id", "handler")


def dedupe_emails(spark: SparkSession, base: str) -> DataFrame:
    """Which due mails really send; those are written to the sent-mail log under (booking_id, template)."""
    s = Snapshot(spark, base)
    r = ob.route_outbox(ob.due_outbox(s.outbox_event, AS_OF), s.reservation)
    decided = cut_lineage(ob.dedupe_emails(r, s.outbox_event))
    return save_new(spark, "mail", {"decided": decided, "email_log": decided.where("send").select("booking_id", "template")})["decided"]


def cancellation_notices(spark: SparkSession, base: str) -> DataFrame:
    return ob.cancellation_notices(Snapshot(spark, base).outbox_event)


def invoice_basis(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ob.invoice_basis(s.outbox_event, s.reservation, s.guest, s.reservation_room, s.reservation_slot,
                            s.room_listing, s.service_offer)


def render_emails(spark: SparkSession, base: str) -> DataFrame:
    """Every confirmation and cancellation mail event of the outbox, rendered."""
    s = Snapshot(spark, base)
    mails = (s.outbox_event.where((F.col("target") == "email")
                                  & F.col("event_type").isin("booking.confirmed", "booking.cancelled"))
             .select("id", ob.payload_booking_id(F.col("payload")).alias("booking_id"),
                     F.when(F.col("event_type") == "booking.confirmed", "confirmation")
                     .otherwise("cancellation").alias("template"),
                     ob.payload_amount(F.col("payload"), "refund").alias("refund"),
                     ob.payload_amount(F.col("payload"), "fee").alias("fee")))
    return em.render_emails(mails, s.reservation, s.guest, s.reservation_room, s.reservation_slot,
                            s.room_listing, s.service_offer)


def export_delivery_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the due rows written as JSON lines partitioned by target; returns what was written."""
    s = Snapshot(spark, base)
    due = ob.due_outbox(s.outbox_event, AS_OF)
    _, docs = ob.outbox_documents(s, due)
    path = scratch_path(spark, "documents")
    ob.export_documents(docs, path)
    written = spark.read.text(path)
    if "target" not in written.columns:
        written = written.withColumn("target", F.lit(None).cast("string"))
    return written.select("target", F.col("value").alias("document"))


def deliver_outbox_batch(spark: SparkSession, base: str) -> DataFrame:
    done = ob.deliver_outbox_batch(Snapshot(spark, base), AS_OF, scratch_path(spark, "delivery"))
    return save_new(spark, "delivered", done)["outcomes"]


def apply_delivery_results(spark: SparkSession, base: str) -> DataFrame:
    """The outbox rows that answers change, with their new state."""
    s = Snapshot(spark, base)
    now = ob.apply_delivery_results(s.outbox_event, ob.delivery_answers(s.service_log), AS_OF)
    old = s.outbox_event.select("id", F.col("status").alias("old_status"), F.col("attempts").alias("old_attempts"))
    changed = now.join(old, "id").where("status != old_status OR attempts != old_attempts").select(*s.outbox_event.columns)
    return save_new(spark, "answers", {"outbox_event": changed})["outbox_event"]


def link_invoices(spark: SparkSession, base: str) -> DataFrame:
    """The bookings that get an invoice id from the ERP's answers."""
    s = Snapshot(spark, base)
    done = ob.apply_delivery_results(s.outbox_event, ob.delivery_answers(s.service_log), AS_OF)
    return save_new(spark, "invoices", {"reservation": ob.link_invoices(s.reservation, done)})["reservation"].select(
        "booking_id", "erp_invoice_id")
