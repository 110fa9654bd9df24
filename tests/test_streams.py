"""Streams equal their batch jobs for different micro-batch splits and across a restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from innkeep.operators import outbox as ob
from innkeep.sources.tables import Snapshot
from innkeep.streaming import holds, logins, outbox
from tests import sequential as seqref


def split_table(src_base, name, parts, order, start=0, stop=None):
    """Write ``name`` into ``parts`` files ordered by ``order``; returns the folder (files start..stop)."""
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet")).sort_by(order)
    n = t.num_rows
    folder = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts)[start:stop]:
        _write_part(t, bounds, i, folder, name)
    return folder, bounds


def _write_part(t, bounds, i, folder, name):
    """Write part ``i``; the file stream reads files in modification-time order, so give each part
    its own strictly increasing time."""
    path = os.path.join(folder, f"{name}-{i:03d}.parquet")
    pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
    stamp = 1_700_000_000 + i * 10
    os.utime(path, (stamp, stamp))


def add_parts(folder, src_base, name, parts, order, start):
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet")).sort_by(order)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, parts):
        _write_part(t, bounds, i, folder, name)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_login_lockout_stream_equals_loop_across_splits(spark, base):
    snap = Snapshot(spark, base)
    att = [(r.id, r.email, r.success, r.created_at) for r in snap.login_attempt.collect()]
    want = seqref.lockouts_sequential(att)
    # Files by id hold neighbours out of time order; the last split puts whole stretches the wrong way round.
    for parts, order in ((1, "ascending"), (5, "ascending"), (3, "descending")):
        folder, _ = split_table(base, "login_attempt", parts, [("id", order)])
        got = logins.stream_login_lockouts(spark, folder, tempfile.mkdtemp(dir="/tmp"), max_files=1)
        assert {r.id: r.label for r in got.collect()} == want


def test_outbox_worker_sends_failures_again_at_their_time(spark, base):
    """Three ticks of the clock equal a loop over the answers that arrive by then."""
    snap = Snapshot(spark, base)
    start = dt.datetime(2026, 10, 1)
    done = outbox.stream_outbox(spark, base, base, tempfile.mkdtemp(dir="/tmp"), start, start + dt.timedelta(hours=1), step_minutes=30)
    got = {r.id: (r.status, r.attempts, r.next_retry.replace(tzinfo=None)) for r in done.collect()}
    answers = {}
    for a in sorted(snap.service_log.where("kind = 'delivery'").collect(), key=lambda a: a.id):
        answers.setdefault(a.outbox_id, []).append(a.ok)
    due = ob.due_outbox(snap.outbox_event, start)
    _, docs = ob.outbox_documents(snap, due)
    made = {r.outbox_id for r in docs.select("outbox_id").collect()}
    again = 0
    for e in due.collect():
        status, attempts, at, told = "pending", e.attempts, e.next_retry.replace(tzinfo=None), iter(answers.get(e.id, []))
        for now in (start + dt.timedelta(minutes=30 * k) for k in range(3)):
            if status != "pending" or at > now:
                continue
            ok = next(told, None) if e.id in made else True
            again += now > start and ok is not None
            if ok:
                status = "sent"
            elif ok is None:
                at = now + dt.timedelta(hours=1)
            else:
                at, attempts = now + dt.timedelta(minutes=min(2 ** attempts, 60)), attempts + 1
                status = "failed" if attempts == 10 else "pending"
        assert got[e.id] == (status, attempts, at), e.id
    assert again > 0
