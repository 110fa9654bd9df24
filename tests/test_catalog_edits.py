"""Staff edits equal a plain loop over the edit log, edit by edit."""

import json
import os

import pytest

from innkeep.operators.catalog_edits import apply_edits
from innkeep.operators.reports import admin_catalog
from innkeep.sources.tables import Snapshot

TEXT = {"name": 120, "room_type": 60}
NUMBER = {"capacity": (1, 50), "price": (0, 100_000), "min_nights": (1, 365), "duration_min": (5, 1440), "buffer_min": (0, 1440)}
FIELDS = {"room": ["name", "room_type", "capacity", "price", "min_nights", "cancellation_policy_id", "active"],
          "service": ["name", "duration_min", "buffer_min", "price", "cancellation_policy_id", "resource_ids", "active"],
          "resource": ["name", "resource_type", "hours", "active"]}
DEFAULTS = {"min_nights": 1, "buffer_min": 0, "resource_ids": [], "hours": [], "active": True}


def sound(field, value):
    if field == "cancellation_policy_id":
        return True
    if value is None:
        return False
    if field in TEXT:
        return 1 <= len(value.strip()) <= TEXT[field]
    if field in NUMBER:
        return NUMBER[field][0] <= value <= NUMBER[field][1]
    if field == "resource_type":
        return value in ("staff", "room", "equipment")
    if field == "hours":
        return len(value) <= 7 and all(0 <= h["weekday"] <= 6 and h["open_min"] < h["close_min"] for h in value)
    return True


def by_loop(snap):
    """seq -> reason, and the catalog after the edits as {(kind, id): fields}."""
    known, seasons, out = {}, {}, {}
    for kind, table in (("room", snap.room_listing), ("service", snap.service_offer), ("resource", snap.bookable_resource)):
        for r in table.collect():
            row = r.asDict(recursive=True)
            known[kind, r[0]] = {f: row["price_night" if (kind, f) == ("room", "price") else f] for f in FIELDS[kind]}
            if kind == "room":
                seasons[r[0]] = [(p["rule_id"], p["season_from"], p["season_to"], p["price_night"]) for p in row["price_rules"]]
    for e in sorted(snap.catalog_edit.dropDuplicates(["seq"]).collect(), key=lambda e: e.seq):
        e, reason = e.asDict(recursive=True), None
        if e["kind"] == "price_rule" and e["action"] == "insert":
            days = (e["season_from"], e["season_to"])
            if None in days or days[0] >= days[1] or not sound("price", e["price"]):
                reason = "invalid"
            elif e["room_id"] not in seasons:
                reason = "unknown_room"
            elif any(a < days[1] and days[0] < b for _, a, b, _ in seasons[e["room_id"]]):
                reason = "overlap"
            else:
                seasons[e["room_id"]].append((e["target_id"], *days, e["price"]))
        elif e["kind"] == "price_rule":
            held = [room for room, rules in seasons.items() if any(r[0] == e["target_id"] for r in rules)]
            reason = None if held else "not_found"
            for room in held:
                seasons[room] = [r for r in seasons[room] if r[0] != e["target_id"]]
        else:
            key, fields = (e["kind"], e["target_id"]), FIELDS[e["kind"]]
            new = e["action"] == "insert"
            sets = fields if new else ["active"] if e["action"] == "deactivate" else [f for f in e["set_fields"] or [] if f in fields]
            value = {f: DEFAULTS.get(f) if new and e[f] is None else e[f] for f in fields}
            value["active"] = True if new else False if e["action"] == "deactivate" else e["active"]
            if not sets or not all(sound(f, value[f]) for f in sets):
                reason = "invalid"
            elif new == (key in known):
                reason = "exists" if new else "not_found"
            else:
                row = known.setdefault(key, {})
                row |= {f: value[f] for f in sets}
                row["name"] = row["name"].strip() if "name" in sets else row["name"]
                if "resource_ids" in sets:
                    row["resource_ids"] = list(dict.fromkeys(value["resource_ids"]))
                if new and e["kind"] == "room":
                    seasons[e["target_id"]] = []
        out[e["seq"]] = reason
    return out, known, seasons


@pytest.mark.parametrize("folder,at_once", [("sf0.1", 0), ("odd", 50_000)])
def test_edits_equal_a_loop(spark, data_root, folder, at_once):
    snap = Snapshot(spark, os.path.join(data_root, folder))
    want, known, seasons = by_loop(snap)
    done = apply_edits(snap.catalog_edit, snap.room_listing, snap.service_offer, snap.bookable_resource, at_once)
    assert {r.seq: r.reason for r in done["outcomes"].collect()} == want
    assert {"invalid", "overlap", "not_found", None} <= set(want.values())
    after = snap.after(done)
    for kind, table in (("room", after.room_listing), ("service", after.service_offer), ("resource", after.bookable_resource)):
        rows = {r[0]: r.asDict(recursive=True) for r in table.collect()}
        assert {k for k, _ in known.items() if k[0] == kind} == {(kind, i) for i in rows}
        for (_, i), fields in ((k, v) for k, v in known.items() if k[0] == kind):
            assert fields == {f: rows[i]["price_night" if (kind, f) == ("room", "price") else f] for f in fields}, i
            if kind == "room":
                assert [tuple(p.values()) for p in rows[i]["price_rules"]] == seasons[i]


def test_staff_catalog_lists_and_counts_entries(spark, data_root):
    snap = Snapshot(spark, os.path.join(data_root, "sf0.01"))
    rows = admin_catalog(snap.room_listing, snap.service_offer, snap.bookable_resource, snap.cancel_policy).collect()
    stored = {"room": snap.room_listing, "service": snap.service_offer, "resource": snap.bookable_resource, "policy": snap.cancel_policy}
    for kind, table in stored.items():
        mine = [(not r.active, r.name) for r in rows if r.kind == kind]
        assert len(mine) == table.count() and mine == sorted(mine)
    (published,) = [json.loads(r.doc) for r in rows if r.kind == "published"]
    assert published == {"rooms": snap.room_listing.where("active").count(), "services": snap.service_offer.where("active").count()}
