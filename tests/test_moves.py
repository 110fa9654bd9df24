"""Slots moved away from staff absences, against a plain loop over all slots."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from innkeep.operators.moves import move_slots

SINCE = dt.datetime(2026, 10, 1)


def loop(s, absences):
    """Every clashing slot in order, compared with all absences and with all slots as they stand by then."""
    services = {r.service_id: r.resource_ids for r in s.service_offer.collect()}
    hours = {r.resource_id: r.hours for r in s.bookable_resource.where("active").collect()}
    slots = [r.asDict() for r in s.reservation_slot.where("status IN ('hold', 'confirmed') AND starts_at < ends_at").collect()]
    meets = lambda a, b: a["starts_at"] < b["ends_at"] and b["starts_at"] < a["ends_at"]
    away, booked = {}, {}
    for a in absences:
        if a["starts_at"] < a["ends_at"]:
            away.setdefault(a["resource_id"], []).append(a)
    for slot in slots:
        booked.setdefault(slot["resource_id"], []).append(slot)
    clash = [x for x in slots if x["starts_at"] >= SINCE and any(meets(x, a) for a in away.get(x["resource_id"], []))]
    found = {}
    for slot in sorted(clash, key=lambda x: (x["starts_at"], x["item_id"])):
        midnight = dt.datetime.combine(slot["starts_at"].date(), dt.time())
        since = lambda t: (t - midnight) / dt.timedelta(minutes=1)
        old, new = slot["resource_id"], None
        for r in sorted(services.get(slot["service_id"]) or []):
            opened = any(h.weekday == midnight.isoweekday() % 7 and h.open_min <= since(slot["starts_at"])
                         and since(slot["ends_at"]) <= h.close_min for h in hours.get(r, []))
            if r != old and opened and not any(meets(slot, x) for x in away.get(r, []) + booked.get(r, [])):
                new = r
                booked[old].remove(slot)
                booked.setdefault(r, []).append(slot)
                break
        found[slot["item_id"]] = (old, new)
    return found


def test_moves_count_at_once(spark):
    """Three therapists: the first slot takes the only free one, and the place it leaves serves a later slot."""
    at = lambda h, m=0: dt.datetime(2026, 10, 5, h, m)
    hours = [(1, 480, 1200)]
    resources = spark.createDataFrame([(r, True, hours) for r in "abc"],
                                      "resource_id string, active boolean, hours array<struct<weekday int, open_min int, close_min int>>")
    services = spark.createDataFrame([("s", ["a", "b", "c"])], "service_id string, resource_ids array<string>")
    slots = spark.createDataFrame(
        [("1", "x", "s", "a", at(10), at(11), "confirmed"), ("2", "x", "s", "b", at(10, 30), at(11, 30), "hold"),
         ("3", "x", "gone", "b", at(15), at(16), "hold"), ("4", "x", "s", "c", at(10, 30), at(12), "cancelled")],
        "item_id string, booking_id string, service_id string, resource_id string, starts_at timestamp, ends_at timestamp, status string")
    absences = spark.createDataFrame([(1, "a", at(10), at(10, 15)), (2, "b", at(10), at(18))],
                                     "seq long, resource_id string, starts_at timestamp, ends_at timestamp")
    moving = slots.where("item_id < '4'").drop("status").withColumn("seq", F.lit(1))
    got = move_slots(moving, absences, slots, services, resources).collect()
    assert {r.item_id: r.new_resource_id for r in got} == {"1": "c", "2": "a", "3": None}
    assert move_slots(moving.limit(0), absences, slots, services, resources).count() == 0
