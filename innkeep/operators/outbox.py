"""The delivery outbox: due rows, routing, documents, send-once mail, backoff.

One outbox row per event and target. A run takes the pending rows whose
``next_retry`` has come, decides the handler of each, builds the ERP invoice
basis, ERP cancellation notices and mails, sends each mail at most once per
(booking, template), and records results: success marks a row sent; failure
adds an attempt and waits ``min(2^attempts, 60)`` minutes, and the tenth
failure marks it failed. Rows no handler can deliver count as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.money import MONEY
from innkeep.functions.timeutil import add_minutes, iso_millis_z, ts_lit, utc_midnight
from innkeep.session import cut_lineage

MAX_ATTEMPTS = 10
MAX_WAIT_MIN = 60

LINE_T = "array<struct<type:string,description:string,from:string,to:string,price:decimal(10,2)>>"


def payload_booking_id(payload: Column) -> Column:
    return F.get_json_object(payload, "$.bookingId")


def payload_amount(payload: Column, field: str) -> Column:
    """A number of the payload as money rounded half up to cents; 0.00 when missing or null."""
    raw = F.get_json_object(payload, f"$.{field}")
    return F.coalesce(F.round(raw.try_cast("decimal(38,10)"), 2), F.lit(0)).cast(MONEY)


def due_outbox(outbox_event: DataFrame, as_of, limit: int | None = None) -> DataFrame:
    """Pending rows with ``next_retry <= as_of``, by id; ``limit`` None takes all."""
    d = outbox_event.where((F.col("status") == "pending") & (F.col("next_retry") <= ts_lit(as_of)))
    if limit is not None:
        d = d.orderBy("id").limit(limit)
    return d


def route_outbox(due: DataFrame, reservation: DataFrame) -> DataFrame:
    """The handler of each due row, or why it is skipped (and counted as sent)."""
    known = reservation.select(F.col("booking_id").alias("_bid"), F.lit(True).alias("_exists"))
    d = due.withColumn("booking_id", payload_booking_id(F.col("payload")))
    d = d.join(known, d["booking_id"] == known["_bid"], "left").drop("_bid")
    t, e = F.col("target"), F.col("event_type")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    conf, canc = e == "booking.confirmed", e == "booking.cancelled"
    handler = (F.when(t == "erp", F.when(conf, F.when(exists, "erp_invoice").otherwise("skip_missing_booking"))
                      .when(canc, "erp_cancellation").otherwise("skip_unknown_type"))
               .when(t == "email", F.when(conf, F.when(exists, "mail_confirmation").otherwise("skip_missing_booking"))
                     .when(canc, F.when(exists, "mail_cancellation").otherwise("skip_missing_booking"))
                     .otherwise("skip_unknown_type"))
               .otherwise("skip_unhandled_target"))
    return d.withColumn("handler", handler).drop("_exists")


def dedupe_emails(routed: DataFrame, outbox_event: DataFrame, email_log: DataFrame | None = None) -> DataFrame:
    """Which mail rows really send: the smallest id per (booking, template) unless already sent.

    Already sent means a sent email row of the outbox for that booking and
    event, or an entry (booking_id, template) of ``email_log``.
    """
    mails = routed.where(F.col("handler").isin("mail_confirmation", "mail_cancellation")).withColumn(
        "template", F.when(F.col("handler") == "mail_confirmation", "confirmation").otherwise("cancellation"))
    sent = (outbox_event.where((F.col("target") == "email") & (F.col("status") == "sent")
                               & F.col("event_type").isin("booking.confirmed", "booking.cancelled"))
            .select(payload_booking_id(F.col("payload")).alias("booking_id"),
                    F.when(F.col("event_type") == "booking.confirmed", "confirmation")
                    .otherwise("cancellation").alias("template"))
            .distinct())
    if email_log is not None:
        sent = sent.unionByName(email_log.select("booking_id", "template")).distinct()
    sent = sent.withColumn("_sent", F.lit(True))
    first = mails.groupBy("booking_id", "template").agg(F.min("id").alias("_first"))
    j = mails.join(first, ["booking_id", "template"]).join(sent, ["booking_id", "template"], "left")
    send = (F.col("id") == F.col("_first")) & F.col("_sent").isNull()
    return j.select("id", "booking_id", "template", send.alias("send"))


def cancellation_notices(outbox_event: DataFrame) -> DataFrame:
    """ERP cancellation notices: booking id, refund and fee (0.00 when missing)."""
    c = outbox_event.where((F.col("target") == "erp") & (F.col("event_type") == "booking.cancelled"))
    return c.select(F.col("id").alias("outbox_id"), payload_booking_id(F.col("payload")).alias("booking_id"),
                    payload_amount(F.col("payload"), "refund").alias("refund"),
                    payload_amount(F.col("payload"), "fee").alias("fee"))


def invoice_basis(events: DataFrame, reservation: DataFrame, guest: DataFrame, reservation_room: DataFrame,
                  reservation_slot: DataFrame, room_listing: DataFrame, service_offer: DataFrame,
                  currency: str = "EUR") -> DataFrame:
    """Invoice basis per ERP ``booking.confirmed`` row whose booking exists.

    Lines are the room items by check-in then id, then the service items by
    start then id (service ends include the buffer), with ISO instants in
    milliseconds and Z. Item statuses are not rechecked.
    """
    ev = (events.where((F.col("target") == "erp") & (F.col("event_type") == "booking.confirmed"))
          .select(F.col("id").alias("outbox_id"), payload_booking_id(F.col("payload")).alias("booking_id")))
    needed = ev.select("booking_id").distinct()
    rooms = (reservation_room.join(needed, "booking_id", "left_semi")
             .join(room_listing.select("room_id", F.col("name").alias("_n")), "room_id", "left")
             .groupBy("booking_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "check_in", "item_id", F.concat(F.lit("Ubytovanie: "), F.col("_n")).alias("d"),
                 iso_millis_z(utc_midnight(F.col("check_in"))).alias("f"),
                 iso_millis_z(utc_midnight(F.col("check_out"))).alias("t"), "price"))).alias("_r")))
    slots = (reservation_slot.join(needed, "booking_id", "left_semi")
             .join(service_offer.select("service_id", F.col("name").alias("_n")), "service_id", "left")
             .groupBy("booking_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "starts_at", "item_id", F.concat(F.lit("Služba: "), F.col("_n")).alias("d"),
                 iso_millis_z(F.col("starts_at")).alias("f"), iso_millis_z(F.col("ends_at")).alias("t"),
                 "price"))).alias("_s")))
    line = lambda kind: (lambda x: F.struct(F.lit(kind).alias("type"), x["d"].alias("description"),
                                            x["f"].alias("from"), x["t"].alias("to"), x["price"].alias("price")))
    g = guest.select("guest_id", "erp_customer_id", F.col("name").alias("customer_name"),
                     F.col("email").alias("customer_email"))
    b = reservation.select("booking_id", "guest_id", "total_price")
    j = (ev.join(b, "booking_id").join(g, "guest_id", "left").join(rooms, "booking_id", "left")
         .join(slots, "booking_id", "left"))
    empty = F.array().cast(LINE_T)
    lines = F.concat(F.coalesce(F.transform("_r", line("room")), empty),
                     F.coalesce(F.transform("_s", line("service")), empty))
    return j.select("outbox_id", "booking_id", "erp_customer_id", "customer_name", "customer_email",
                    lines.alias("lines"), "total_price", F.lit(currency).alias("currency"))


def invoice_document(basis: DataFrame) -> DataFrame:
    """The ERP request body of each invoice basis (a null ERP customer id is omitted)."""
    body = F.to_json(F.struct(
        F.col("booking_id").alias("bookingId"),
        F.struct(F.col("erp_customer_id").alias("erpCustomerId"), F.col("customer_name").alias("name"),
                 F.col("customer_email").alias("email")).alias("customer"),
        "lines", F.col("total_price").alias("totalPrice"), "currency"))
    return basis.select("outbox_id", F.lit("erp").alias("target"), F.lit("invoice").alias("kind"),
                        body.alias("document"))


def delivery_answers(service_log: DataFrame) -> DataFrame:
    """The answers to deliveries, in order of id: id, outbox_id, ok, invoice_id. One that doesn't say is a failure."""
    return service_log.where("kind = 'delivery' AND outbox_id IS NOT NULL").select(
        "id", "outbox_id", F.coalesce("ok", F.lit(False)).alias("ok"), "invoice_id")


def apply_delivery_results(outbox_event: DataFrame, answers: DataFrame, as_of) -> DataFrame:
    """Record the answers (id, outbox_id, ok, invoice_id) to the deliveries made from ``as_of`` on; one row per event.

    A pending row is delivered when it is due and again after each failure, once the wait for it is over: 1 minute, then
    doubled each time up to an hour. Success marks it sent and the tenth failure failed; answers after that change
    nothing. Adds invoice_id, the one that came with the success.
    """
    first = answers.where("ok").groupBy("outbox_id").agg(F.min("id").alias("done"), F.min_by("invoice_id", "id").alias("invoice_id"))
    told = answers.join(first.select("outbox_id", "done"), "outbox_id", "left").groupBy("outbox_id").agg(
        F.count_if(~F.col("ok") & (F.col("id") < F.coalesce("done", F.lit(2**62)))).cast("int").alias("failures"))
    told = told.join(first, "outbox_id", "left").withColumnRenamed("outbox_id", "id")
    pending = F.col("status") == "pending"
    failures = F.when(pending & F.col("failures").isNotNull(), F.least("failures", F.lit(MAX_ATTEMPTS) - F.col("attempts")))
    waits = F.aggregate(F.sequence("attempts", F.col("attempts") + F.col("failures") - 1), F.lit(0), lambda sum_, n: sum_ + F.least(
        F.pow(F.lit(2), n).cast("int"), F.lit(MAX_WAIT_MIN)))
    j = outbox_event.join(told, "id", "left").withColumn("failures", F.coalesce(failures, F.lit(0)))
    spent = F.col("attempts") + F.col("failures") >= MAX_ATTEMPTS
    sent = pending & F.col("done").isNotNull() & ~spent
    return j.withColumns({
        "next_retry": F.when(F.col("failures") > 0, add_minutes(F.greatest("next_retry", ts_lit(as_of)), waits)).otherwise(F.col("next_retry")),
        "status": F.when(sent, "sent").when(pending & (F.col("failures") > 0) & spent, "failed").otherwise(F.col("status")),
        "attempts": F.col("attempts") + F.col("failures"), "invoice_id": F.when(sent, F.col("invoice_id")),
    }).drop("failures", "done")


def link_invoices(reservation: DataFrame, delivered: DataFrame) -> DataFrame:
    """The reservation rows that get an invoice id, from delivered events (id, target, event_type, payload, invoice_id).

    Only ERP confirmations make invoices. If a booking has several, that of the latest event counts.
    """
    made = delivered.where("target = 'erp' AND event_type = 'booking.confirmed' AND invoice_id IS NOT NULL")
    made = made.groupBy(payload_booking_id(F.col("payload")).alias("booking_id")).agg(F.max_by("invoice_id", "id").alias("new"))
    return reservation.join(made, "booking_id").withColumn("erp_invoice_id", F.col("new")).select(*reservation.columns)


def notice_document(notices: DataFrame) -> DataFrame:
    """The ERP cancellation request body of each notice."""
    body = F.to_json(F.struct(F.col("booking_id").alias("bookingId"), F.col("refund").cast("double").alias("refund"),
                              F.col("fee").cast("double").alias("fee")))
    return notices.select("outbox_id", F.lit("erp").alias("target"), F.lit("cancellation").alias("kind"),
                          body.alias("document"))


def mail_document(rendered: DataFrame) -> DataFrame:
    """The mailer request body of each rendered mail."""
    body = F.to_json(F.struct(F.col("booking_id").alias("bookingId"), F.col("recipient").alias("to"),
                              "subject", "text", "html"))
    return rendered.select(F.col("id").alias("outbox_id"), F.lit("email").alias("target"),
                           F.col("template").alias("kind"), body.alias("document"))


def outbox_documents(snap, due: DataFrame, email_log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Route due rows and build every document to deliver; returns (routed, documents).

    Documents: ERP invoice bases, ERP cancellation notices and the mails that
    really send (one per booking and template, none already sent).
    """
    from innkeep.operators.emails import render_emails
    routed = cut_lineage(route_outbox(due, snap.reservation))
    inv_rows = due.join(routed.where(F.col("handler") == "erp_invoice").select("id"), "id", "left_semi")
    invoices = invoice_document(invoice_basis(inv_rows, snap.reservation, snap.guest, snap.reservation_room,
                                              snap.reservation_slot, snap.room_listing, snap.service_offer))
    canc_rows = due.join(routed.where(F.col("handler") == "erp_cancellation").select("id"), "id", "left_semi")
    notices = notice_document(cancellation_notices(canc_rows))
    sends = dedupe_emails(routed, snap.outbox_event, email_log).where(F.col("send"))
    mails = (sends.join(due.select("id", "payload"), "id")
             .select("id", "booking_id", "template", payload_amount(F.col("payload"), "refund").alias("refund"),
                     payload_amount(F.col("payload"), "fee").alias("fee")))
    rendered = render_emails(mails, snap.reservation, snap.guest, snap.reservation_room, snap.reservation_slot,
                             snap.room_listing, snap.service_offer)
    docs = invoices.unionByName(notices).unionByName(mail_document(rendered))
    return routed, docs


def export_documents(docs: DataFrame, path: str) -> None:
    """Append documents as JSON lines under ``path/target=<target>/``."""
    docs.select("target", "document").write.mode("append").partitionBy("target").text(path)


def deliver_outbox_batch(snap, as_of, out_path: str, limit: int | None = None) -> dict[str, DataFrame]:
    """Drain due rows: write their documents for delivery and record the answers of the ERP and the mail service.

    Rows without a document (no handler, a missing booking, or a mail sent before) count as sent at once. A row that
    nobody has answered yet stays as it is. Returns the due rows' new outbox state with their handler, the
    bookings that get an invoice id, and the log of sent mails.
    """
    due = cut_lineage(due_outbox(snap.outbox_event, as_of, limit))
    routed, docs = outbox_documents(snap, due)
    docs = cut_lineage(docs)
    export_documents(docs, out_path)
    quiet = routed.join(docs.select(F.col("outbox_id").alias("id")), "id", "left_anti")
    skipped = quiet.select(F.lit(-1).cast("long").alias("id"), F.col("id").alias("outbox_id"), F.lit(True).alias("ok"),
                           F.lit(None).cast("string").alias("invoice_id"))
    answers = delivery_answers(snap.service_log).join(quiet.select(F.col("id").alias("outbox_id")), "outbox_id", "left_anti")
    updated = cut_lineage(apply_delivery_results(due, answers.unionByName(skipped), as_of))
    mails = docs.where("target = 'email'").join(updated.where("status = 'sent'").select(F.col("id").alias("outbox_id")), "outbox_id", "left_semi")
    return {"outcomes": updated.join(routed.select("id", "handler"), "id").select(
                "id", "target", "event_type", "handler", "status", "attempts", "next_retry"),
            "outbox_event": updated.select(*snap.outbox_event.columns), "reservation": link_invoices(snap.reservation, updated),
            "email_log": mails.select(F.get_json_object("document", "$.bookingId").alias("booking_id"), F.col("kind").alias("template"))}
