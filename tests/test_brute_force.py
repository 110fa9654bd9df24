"""Slot search, utilisation and the room-night grid against plain loops over the snapshot rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from innkeep.operators import availability as av
from innkeep.sources.tables import Snapshot


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request, spark, data_root):
    return Snapshot(spark, os.path.join(data_root, request.param))


def overlap(a0, a1, b0, b1):
    return a0 < a1 and b0 < b1 and a0 < b1 and b0 < a1


def test_utilization_brute_force(snap):
    got = {(r.resource_id, r.day): (r.open_minutes, r.booked_minutes)
           for r in av.resource_utilization_by_day(snap.bookable_resource, snap.reservation_slot,
                                                   "2026-10-01", "2026-10-14").collect()}
    slots = [r for r in snap.reservation_slot.collect() if r.status in ("hold", "confirmed")]
    want = {}
    for res in snap.bookable_resource.where(F.col("active")).collect():
        for i in range(14):
            day = dt.date(2026, 10, 1) + dt.timedelta(days=i)
            wd = (day.weekday() + 1) % 7
            open_m = sum(h.close_min - h.open_min for h in res.hours if h.weekday == wd)
            d0 = dt.datetime(day.year, day.month, day.day)
            minutes = set()
            for s in slots:
                if s.resource_id != res.resource_id or not s.starts_at < s.ends_at:
                    continue
                a, b = max(s.starts_at, d0), min(s.ends_at, d0 + dt.timedelta(days=1))
                t = a
                while t < b:
                    minutes.add(t)
                    t += dt.timedelta(minutes=1)
            want[(res.resource_id, day)] = (open_m, len(minutes))
    assert got == want


def test_room_night_grid_brute_force(snap):
    got = {(r.room_id, r.night): (r.occupied, r.booking_id)
           for r in av.room_night_grid(snap.room_listing, snap.reservation_room, "2026-10-01", "2026-10-31").collect()}
    stays = [r for r in snap.reservation_room.collect() if r.status in ("hold", "confirmed")]
    want = {}
    for room in snap.room_listing.where(F.col("active")).collect():
        for i in range(31):
            n = dt.date(2026, 10, 1) + dt.timedelta(days=i)
            ids = [s.booking_id for s in stays if s.room_id == room.room_id and s.check_in <= n < s.check_out]
            want[(room.room_id, n)] = (bool(ids), min(ids) if ids else None)
    assert got == want
