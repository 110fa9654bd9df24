"""Plain sequential restatements of the order-dependent jobs, used as test oracles."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

ACTIVE = ("hold", "confirmed")


def overlap(a0, a1, b0, b1):
    return a0 < a1 and b0 < b1 and a0 < b1 and b0 < a1


def check_items(r, stays, slots, rooms, services, resources):
    """First failing check of a request, item by item in request order; else its price and the items it takes.
    stays/slots: (key) -> intervals in the way. rooms: id -> (price_night, rules, min_nights).
    services: id -> (duration, buffer, price) of active services. resources: set of ids."""
    total, taken = Decimal("0.00"), []
    free = lambda known, kind, key, s, e: not any(
        overlap(s, e, a, b) for a, b in [*known(key), *((x, y) for k, i, x, y in taken if (k, i) == (kind, key))])
    for room_id, ci, co in r["rooms"]:
        if room_id not in rooms:
            return "unknown_room", None, None
        price_night, rules, min_n = rooms[room_id]
        if (co - ci).days < min_n:
            return "min_nights", None, None
        if not free(stays, "room", room_id, ci, co):
            return "room_conflict", None, None
        taken.append(("room", room_id, ci, co))
        total += next((p for (f, t, p) in rules if f <= ci < t), price_night) * (co - ci).days
    for sid, rid, start in r["services"]:
        if sid not in services or rid not in resources:
            return "unknown_service", None, None
        dur, buf, price = services[sid]
        end = start + dt.timedelta(minutes=dur + buf)
        if not free(slots, "slot", rid, start, end):
            return "slot_conflict", None, None
        taken.append(("slot", rid, start, end))
        total += price
    return None, total.quantize(Decimal("0.01")), taken


def admit_sequential(requests, stays, slots, ledger_keys, rooms, services, resources, ttl_min=15):
    """requests: dicts with seq, received_at, valid, key, rooms [(room_id, ci, co)], services [(sid, rid, start)].
    stays/slots: lists of (key, start, end) of the active ledger; the rest as in check_items."""
    held = {("room", k): list(v) for k, v in stays.items()} | {("slot", k): list(v) for k, v in slots.items()}
    keys = set(ledger_keys)
    out = {}
    for r in sorted(requests, key=lambda x: x["seq"]):
        reason = "invalid" if not r["valid"] else "key_used" if r["key"] in keys else None
        if reason is None:
            reason, total, taken = check_items(r, lambda k: held.get(("room", k), []), lambda k: held.get(("slot", k), []),
                                               rooms, services, resources)
        if reason is not None:
            out[r["seq"]] = ("rejected", reason, None, None)
            continue
        keys.add(r["key"])
        for kind, k, s, e in taken:
            held.setdefault((kind, k), []).append((s, e))
        out[r["seq"]] = ("accepted", None, total, r["received_at"] + dt.timedelta(minutes=ttl_min))
    return out


def refund_pct(tiers, policy_id, hours):
    if policy_id is None:
        return 100 if hours >= 0 else 0
    best = None
    for hb, pct in tiers.get(policy_id, []):
        if hb <= hours and (best is None or hb > best[0]):
            best = (hb, pct)
    return best[1] if best else 0


def settle(items, tiers, at, confirmed):
    refund = fee = Decimal("0.00")
    for (start, price, pol) in items:
        if not confirmed:
            continue
        h = (start - at).total_seconds() / 3600.0
        pct = refund_pct(tiers, pol, h)
        r = (price * pct / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        refund += r
        fee += price - r
    return refund, fee


def lifecycle_sequential(cmds, headers, items, tiers):
    """cmds: (seq, ts, action, booking_id); headers: id -> [status, expires]; items: id -> [(start, price, pol)]."""
    state = {k: list(v) for k, v in headers.items()}
    out = {}
    for seq, ts, action, bid in sorted(cmds):
        if bid not in state:
            out[seq] = ("rejected", "not_found", None, None)
            continue
        st, exp = state[bid]
        if action == "confirm":
            if st == "hold" and exp is not None and exp > ts:
                state[bid] = ["confirmed", None]
                out[seq] = ("applied", None, None, None)
            else:
                out[seq] = ("rejected", "wrong_state", None, None)
        else:
            if st in ACTIVE:
                rf, fe = settle(items.get(bid, []), tiers, ts, st == "confirmed")
                state[bid] = ["cancelled", exp]
                out[seq] = ("applied", None, rf, fe)
            else:
                out[seq] = ("rejected", "wrong_state", None, None)
    return out


def lockouts_sequential(attempts, window=dt.timedelta(minutes=15), limit=5):
    """attempts: (id, email, success, created_at) -> id -> label."""
    fails = {}
    out = {}
    for id_, email, ok, t in sorted(attempts, key=lambda a: (a[3], a[0])):
        k = email.lower()
        recent = [f for f in fails.get(k, []) if t - window < f <= t]
        if len(recent) >= limit:
            out[id_] = "locked"
        elif ok:
            out[id_] = "ok"
        else:
            out[id_] = "invalid"
            fails.setdefault(k, []).append(t)
    return out


def replay_sequential(requests, headers, booked, tiers, rooms, services, resources, keys, end, ttl_min=15):
    """A day of requests, one after the other on one ledger.

    requests: as in admit_sequential, with action, and booking_id for commands. headers: id -> [status, expires].
    booked: id -> items (kind, key, start, end, starts_at, price, policy). The rest as in check_items and settle.
    Returns seq -> (outcome, reason, total, expires, refund, fee) and the final headers; new holds are named by their seq.
    """
    state, booked, keys = {k: list(v) for k, v in headers.items()}, dict(booked), set(keys)
    active = {}
    for bid, (status, _) in state.items():
        for kind, key, s, e, *_ in booked.get(bid, []) if status in ACTIVE else []:
            active.setdefault((kind, key), {}).setdefault(bid, []).append((s, e))
    held = {b for b, (status, _) in state.items() if status == "hold"}

    def release(bid):
        state[bid][0] = "cancelled"
        held.discard(bid)
        for kind, key, *_ in booked.get(bid, []):
            active.get((kind, key), {}).pop(bid, None)

    def sweep(now):
        for bid in [b for b in held if state[b][1] is not None and state[b][1] <= now]:
            release(bid)

    out, latest = {}, None
    taken = lambda kind: lambda key: [x for spans in active.get((kind, key), {}).values() for x in spans]
    for r in sorted(requests, key=lambda x: x["seq"]):
        ts = r["received_at"]
        latest = ts if latest is None else max(latest, ts)
        sweep(latest.replace(second=0, microsecond=0))
        if r["action"] == "hold":
            reason = "invalid" if not r["valid"] else "key_used" if r["key"] in keys else None
            if reason is None:
                reason, total, items = check_items(r, taken("room"), taken("slot"), rooms, services, resources)
            if reason:
                out[r["seq"]] = ("rejected", reason, None, None, None, None)
                continue
            expires = ts + dt.timedelta(minutes=ttl_min)
            keys.add(r["key"])
            bid = r["seq"]
            state[bid], booked[bid] = ["hold", expires], items
            held.add(bid)
            for kind, key, s, e in items:
                active.setdefault((kind, key), {}).setdefault(bid, []).append((s, e))
            out[r["seq"]] = ("applied", None, total, expires, None, None)
            continue
        bid = r["booking_id"]
        if bid not in state:
            out[r["seq"]] = ("rejected", "not_found", None, None, None, None)
        elif r["action"] == "confirm" and state[bid][0] == "hold" and state[bid][1] is not None and state[bid][1] > ts:
            state[bid] = ["confirmed", None]
            held.discard(bid)
            out[r["seq"]] = ("applied", None, None, None, None, None)
        elif r["action"] == "cancel" and state[bid][0] in ACTIVE:
            refund, fee = settle([i[4:] for i in booked.get(bid, [])], tiers, ts, state[bid][0] == "confirmed")
            release(bid)
            out[r["seq"]] = ("applied", None, None, None, refund, fee)
        else:
            out[r["seq"]] = ("rejected", "wrong_state", None, None, None, None)
    sweep(end)
    return out, state
