"""What jobs change and add: holds never double book, statuses reach the items, jobs continue from one another."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from innkeep.operators import outbox as ob
from innkeep.operators.audit import audit_trail, stored_audit_rows
from innkeep.operators.quality import overlap_violations
from innkeep.session import scratch_path
from innkeep.sources.archive import insert_missing
from innkeep.sources.tables import Snapshot


def snapshot(spark, data_root, name):
    return Snapshot(spark, os.path.join(data_root, name))


def test_loads_add_only_missing_rows(spark):
    """Made-up rows: a second load brings known and new keys, and runs twice."""
    path = scratch_path(spark, "archive")
    rows = lambda *keys: spark.createDataFrame([(k, str(k)) for k in keys], "seq long, body string")
    assert insert_missing(spark, path, rows(1, 2, 2), ["seq"], load=1).count() == 2
    for _ in range(2):
        assert {r.seq for r in insert_missing(spark, path, rows(2, 3), ["seq"], load=2).collect()} == {3}
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_deliveries_equal_a_loop_over_their_answers(spark, data_root, folder):
    s = snapshot(spark, data_root, folder)
    start, answers = dt.datetime(2026, 10, 1), {}
    for a in sorted(s.service_log.where("kind = 'delivery'").collect(), key=lambda a: a.id):
        answers.setdefault(a.outbox_id, []).append(a)
    want, made = {}, {}
    for e in sorted(s.outbox_event.collect(), key=lambda e: e.id):
        status, attempts, due = e.status, e.attempts, e.next_retry.replace(tzinfo=None)
        for a in answers.get(e.id, []):
            if status != "pending":
                break
            if a.ok:
                status = "sent"
                if a.invoice_id and (e.target, e.event_type) == ("erp", "booking.confirmed"):
                    made[e.payload.split('"')[3]] = a.invoice_id
                continue
            due = max(due, start) + dt.timedelta(minutes=min(2 ** attempts, 60))
            attempts += 1
            status = "failed" if attempts == 10 else "pending"
        want[e.id] = (status, attempts, due)
    done = ob.apply_delivery_results(s.outbox_event, ob.delivery_answers(s.service_log), start)
    rows = done.collect()
    assert {r.id: (r.status, r.attempts, r.next_retry.replace(tzinfo=None)) for r in rows} == want and len(rows) == len(want)
    linked = {r.booking_id: r.erp_invoice_id for r in ob.link_invoices(s.reservation, done).collect()}
    known = {r.booking_id for r in s.reservation.select("booking_id").collect()}
    assert linked == {b: i for b, i in made.items() if b in known} and linked


def test_audit_trail_keeps_the_newest_rows_when_merged(spark, data_root):
    s = snapshot(spark, data_root, "sf0.01")
    log = stored_audit_rows(s.service_log)
    half = log.where("seq % 2 = 0")
    merged = audit_trail(audit_trail(half, 50).select(log.columns).unionByName(log.where("seq % 2 = 1")), 50)
    by_booking = {}
    for r in log.where("booking_id IS NOT NULL").collect():
        by_booking.setdefault(r.booking_id, []).append((r.created_at, r.seq))
    want = {(b, k + 1, seq) for b, rows in by_booking.items() for k, (_, seq) in enumerate(sorted(rows, reverse=True)[:50])}
    assert max(map(len, by_booking.values())) > 50
    assert {(r.booking_id, r["rank"], r.seq) for r in merged.collect()} == want
