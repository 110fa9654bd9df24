"""Admitting a batch of hold requests first come, first served, never double booking.

The sequential rule: requests are decided in seq order against the ledger; a request is
accepted only when every check passes, all items or none. The body must be valid and its
idempotency key unused. Then item by item in request order, rooms first: a room must exist, the
stay meet its minimum, and no active stay overlap it; a service must be active and its resource
known, and no active slot overlap it. What is active are ledger items, items of earlier
accepted requests and earlier items of the request itself. Expired holds still block unless
the caller says from which request on they are gone (``until``).

"Reject whatever overlaps an earlier request" is wrong (if A beats B and B overlaps C, C must
still win), so the accepted requests are found in waves over the *cells* that requests occupy,
which show conflicts without listing pairs:

* a room item occupies one cell per (room, night): stays overlap exactly when they share a night;
* a slot occupies one cell per (resource, start of a candidate slot inside it): of two
  half-open intervals that overlap, one holds the other's start;
* a request occupies the cell of its idempotency key.

Requests that share no cell are accepted at once. Of the rest, each wave accepts those that come first in all
their cells and rejects those whom the accepted ones block. A wave is a few grouped minimums, so a room that a third of the
batch wants is combined before the shuffle. Once few rows are left, one task decides them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs, overlaps
from innkeep.functions.money import MONEY
from innkeep.functions.timeutil import MICROS_PER_DAY, add_minutes
from innkeep.operators.pricing import season_price
from innkeep.session import cut_lineage, stored
from innkeep.sources.requests import room_items, service_items
from innkeep.sources.schemas import ACTIVE_STATUSES

HOLD_TTL_MIN = 15
NEVER = 2**62  # as a seq: after every request
ROWS_AT_ONCE = 50_000  # cells that one task may decide in order


@dataclass
class Admission:
    outcomes: DataFrame      # seq, outcome, reason, booking_id, total_price, hold_expires_at
    requests: DataFrame      # parsed requests with their outcome
    room_items: DataFrame    # priced room items of every valid request
    slot_items: DataFrame    # priced slot items of every valid request


def booking_id_for(seq_col) -> F.Column:
    """A stable UUID-shaped id for the hold admitted from request ``seq``."""
    h = F.sha2(F.concat(F.lit("hold:"), seq_col.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _failure(item: int, pos, check: int, reason: str) -> Column:
    """A failed check, ordered as the checks are: rooms (0) before services (1), by position, then check."""
    return F.struct(F.lit(item).alias("item"), F.lit(pos).alias("pos") if isinstance(pos, int) else F.col(pos).alias("pos"),
                    F.lit(check).alias("check"), F.lit(reason).alias("reason")).alias("failed")


def _clashes(items: DataFrame, taken: DataFrame, key: str, start: str, end: str, item: int, after: bool = False) -> DataFrame:
    """The items (seq, pos) that overlap rows of ``taken`` still there when the request comes, as failures.

    after: the rows of ``taken`` are items of requests and count only for later ones.
    """
    unit, bucket = ("date", 7) if item == 0 else ("timestamp", 1.0)
    mine = items.select("seq", "pos", F.col(key).alias("i_key"), F.col(start).alias("i_start"), F.col(end).alias("i_end"))
    theirs = taken.select(F.col(key).alias("t_key"), F.col(start).alias("t_start"), F.col(end).alias("t_end"), "until",
                          *([F.col("seq").alias("t_seq")] if after else []))
    there = F.col("seq") < F.col("until")
    found = overlap_pairs(mine, theirs, [("i_key", "t_key")], ("i_start", "i_end"), ("t_start", "t_end"), unit=unit,
                          bucket_days=bucket, extra=there & (F.col("t_seq") < F.col("seq")) if after else there)
    return found.select("seq", _failure(item, "pos", 2, "slot_conflict" if item else "room_conflict"))


def _own_clashes(items: DataFrame, key: str, start: str, end: str, item: int) -> DataFrame:
    """Items that overlap an earlier item of their own request (pairs bounded by the request's size)."""
    first = items.select("seq", F.col("pos").alias("before"), key, F.col(start).alias("b_start"), F.col(end).alias("b_end"))
    pairs = items.join(first, ["seq", key]).where(
        (F.col("before") < F.col("pos")) & overlaps(F.col(start), F.col(end), F.col("b_start"), F.col("b_end")))
    return pairs.select("seq", _failure(item, "pos", 2, "slot_conflict" if item else "room_conflict"))


def _beyond_prices(room_items: DataFrame) -> DataFrame:
    """Requests whose rooms cost more than an amount can say, such as a stay of thousands of years."""
    price = F.sum(F.coalesce("price", F.lit(10**8).cast("decimal(20,2)")))
    return room_items.where("room_found").groupBy("seq").agg(price.alias("price")).where(F.col("price") >= 10**8)


def price_items(parsed: DataFrame, room_listing: DataFrame, service_offer: DataFrame,
                bookable_resource: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Room and slot items of valid requests with lookup results and prices."""
    rooms = room_listing.select("room_id", F.lit(True).alias("room_found"), "price_night", "price_rules",
                                "min_nights", F.col("cancellation_policy_id").alias("policy_id"))
    ri = room_items(parsed).join(rooms, "room_id", "left")
    nights = F.datediff("check_out", "check_in")
    nightly = season_price(F.col("price_rules"), F.col("check_in"), F.col("price_night"))
    ri = ri.select("seq", "pos", "room_id", "check_in", "check_out",
                   F.coalesce("room_found", F.lit(False)).alias("room_found"),
                   (nights < F.col("min_nights")).alias("too_short"),
                   (nightly * nights).try_cast(MONEY).alias("price"), "policy_id")
    svc = service_offer.where(F.col("active")).select(
        "service_id", F.lit(True).alias("svc_found"), "duration_min", "buffer_min",
        F.col("price").alias("price"), F.col("cancellation_policy_id").alias("policy_id"))
    res = bookable_resource.select("resource_id").distinct().withColumn("res_found", F.lit(True))
    si = service_items(parsed).join(svc, "service_id", "left").join(res, "resource_id", "left")
    ok = F.coalesce("svc_found", F.lit(False)) & F.coalesce("res_found", F.lit(False))
    si = si.select("seq", "pos", "service_id", "resource_id", "starts_at",
                   F.when(ok, add_minutes(F.col("starts_at"), F.col("duration_min") + F.col("buffer_min")))
                   .alias("ends_at"), ok.alias("service_ok"), F.when(ok, F.col("price")).alias("price"),
                   F.when(ok, F.col("policy_id")).alias("policy_id"))
    return ri, si


def _cells(cand: DataFrame, ri: DataFrame, si: DataFrame) -> DataFrame:
    """(seq, cell, until) for candidate requests: room nights, slot start points inside slots, the key.

    until: the first request for which the cell is free again, if this one gets it. Keys stay used.
    """
    live = cand.select("seq", "until")
    room_cells = ri.join(live, "seq").select(
        "seq", "until", "room_id", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night")).select(
        "seq", "until", F.concat_ws("|", F.lit("r"), "room_id", F.col("night").cast("string")).alias("cell"))
    cs = si.join(live, "seq")
    day = lambda c: F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY))
    points = cs.select("resource_id", F.col("starts_at").alias("p")).distinct().withColumn("_d", day(F.col("p")))
    spans = cs.select("seq", "until", "resource_id", "starts_at", "ends_at",
                      F.explode(F.sequence(day(F.col("starts_at")),
                                           day(F.timestamp_micros(F.unix_micros("ends_at") - 1)))).alias("_d"))
    slot_cells = (spans.join(points, ["resource_id", "_d"])
                  .where((F.col("starts_at") <= F.col("p")) & (F.col("p") < F.col("ends_at")))
                  .select("seq", "until", F.concat_ws("|", F.lit("s"), "resource_id",
                                                      F.unix_micros("p").cast("string")).alias("cell")))
    key_cells = cand.select("seq", F.lit(NEVER).alias("until"), F.concat(F.lit("k|"), F.col("idempotency_key")).alias("cell"))
    return room_cells.unionByName(slot_cells).unionByName(key_cells)


def _in_order(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the requests of a few cells one after the other."""
    taken: dict[str, int] = {}
    won = []
    for seq, cells in pd.concat(list(parts)).groupby("seq", sort=True):
        if all(taken.get(cell, 0) <= seq for cell in cells["cell"]):
            taken.update(zip(cells["cell"], cells["until"]))
            won.append(seq)
    yield pd.DataFrame({"seq": pd.Series(won, dtype="int64")})


def first_come(cells: DataFrame, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """The seqs accepted when requests are decided in seq order and each needs all its cells.

    cells: (seq, cell, until); an accepted request keeps a cell from those between its seq and ``until``.
    Each wave decides at least the first open request of every cell, so the loop ends; ``at_once`` is the number of
    rows below which one task finishes the work.
    """
    cells = cut_lineage(cells)
    shared = cells.groupBy("cell").agg(F.min("seq").alias("low"), F.max("seq").alias("high")).where("low < high")
    left = cut_lineage(cells.join(shared, "cell", "left_semi"))
    won = cells.select("seq").distinct().join(left, "seq", "left_anti")
    while (rows := left.count()) > at_once:
        head = left.groupBy("cell").agg(F.min(F.struct("seq", "until")).alias("head"))
        seen = left.join(head, "cell").select("seq", F.col("head.seq").alias("first"), F.col("head.until").alias("until"))
        now = cut_lineage(seen.groupBy("seq").agg(F.max(F.col("first") < F.col("seq")).alias("waits")).where("NOT waits").select("seq"))
        beaten = seen.where("first < seq AND seq < until").join(now.withColumnRenamed("seq", "first"), "first", "left_semi")
        left = cut_lineage(left.join(now.union(beaten.select("seq")), "seq", "left_anti"))
        won = won.union(now)
    return won.union(left.coalesce(1).mapInPandas(_in_order, "seq long")) if rows else won


def admit_holds(parsed: DataFrame, reservation: DataFrame, reservation_room: DataFrame,
                reservation_slot: DataFrame, room_listing: DataFrame, service_offer: DataFrame,
                bookable_resource: DataFrame, ttl_min: int = HOLD_TTL_MIN, at_once: int = ROWS_AT_ONCE) -> Admission:
    """Decide every hold request of ``parsed`` (from :func:`parse_hold_requests`).

    Requests and ledger items may carry ``until``, the first seq that finds them gone; without it they stay.
    """
    stay = lambda df: df if "until" in df.columns else df.withColumn("until", F.lit(NEVER))
    # Written out, since the plan that parses and prices requests is long and used many times below.
    parsed = cut_lineage(stay(parsed))
    ri, si = map(cut_lineage, price_items(parsed, room_listing, service_offer, bookable_resource))
    stays = stay(reservation_room).where(F.col("status").isin(*ACTIVE_STATUSES))
    slots = stay(reservation_slot).where(F.col("status").isin(*ACTIVE_STATUSES))
    # Only ledger items inside the batch's own span can conflict; two scalars per kind bound the
    # ledger scan, so Parquet statistics skip the history instead of exploding all of it.
    r_lo, r_hi = ri.agg(F.min("check_in"), F.max("check_out")).first()
    if r_lo is not None:
        stays = stays.where((F.col("check_out") > F.lit(r_lo)) & (F.col("check_in") < F.lit(r_hi)))
    s_lo, s_hi = si.agg(F.min(F.unix_micros("starts_at")), F.max(F.unix_micros("ends_at"))).first()
    if s_lo is not None:
        slots = slots.where((F.col("ends_at") > F.timestamp_micros(F.lit(s_lo)))
                            & (F.col("starts_at") < F.timestamp_micros(F.lit(s_hi))))
    rooms, services = ri.where("room_found"), si.where("service_ok")
    room, slot = ("room_id", "check_in", "check_out", 0), ("resource_id", "starts_at", "ends_at", 1)
    failed = [ri.where("NOT room_found").select("seq", _failure(0, "pos", 0, "unknown_room")),
              rooms.where("too_short").select("seq", _failure(0, "pos", 1, "min_nights")),
              _clashes(rooms, stays, *room), _own_clashes(rooms, *room),
              si.where("NOT service_ok").select("seq", _failure(1, "pos", 0, "unknown_service")),
              _clashes(services, slots, *slot), _own_clashes(services, *slot),
              _beyond_prices(ri).select("seq", _failure(2, 0, 0, "price_range"))]
    first = _union(failed).groupBy("seq").agg(F.min("failed").alias("failed"))
    keys = parsed.where("valid").select("seq", "idempotency_key").join(
        stored(reservation.select("idempotency_key")), "idempotency_key", "left_semi").select("seq", F.lit(True).alias("used"))
    req = cut_lineage(parsed.join(first, "seq", "left").join(keys, "seq", "left"))
    cand = req.where("valid AND used IS NULL AND failed IS NULL")
    accepted = cut_lineage(first_come(_cells(cand, ri, si), at_once))

    # The first failure of the others can also be an accepted request that came before.
    got = parsed.join(accepted, "seq", "left_semi").select("seq", "until", "idempotency_key")
    lost = parsed.where("valid").join(accepted, "seq", "left_anti").select("seq", "idempotency_key")
    beaten = _union([_clashes(i.join(lost, "seq", "left_semi"), i.join(got, "seq"), *kind, after=True)
                     for i, kind in ((rooms, room), (services, slot))])
    late = (lost.join(got.select(F.col("seq").alias("earlier"), "idempotency_key"), "idempotency_key")
            .where("earlier < seq").select("seq", F.lit(True).alias("reused")))
    out = (req.join(accepted.withColumn("accepted", F.lit(True)), "seq", "left").join(late, "seq", "left")
           .join(beaten.groupBy("seq").agg(F.min("failed").alias("beaten")), "seq", "left"))
    acc = F.coalesce("accepted", F.lit(False))
    reason = (F.when(acc, F.lit(None)).when(~F.col("valid"), "invalid")
              .when(F.coalesce("used", "reused"), "key_used").otherwise(F.least("failed", "beaten")["reason"]))
    totals = (ri.select("seq", "price").unionByName(si.select("seq", "price"))
              .groupBy("seq").agg(F.sum("price").try_cast(MONEY).alias("_total")))
    out = out.join(totals, "seq", "left").withColumn("reason", reason)
    outcomes = out.select(
        "seq", F.when(acc, "accepted").otherwise("rejected").alias("outcome"), "reason",
        F.when(acc, booking_id_for(F.col("seq"))).alias("booking_id"),
        F.when(acc, F.coalesce(F.col("_total"), F.lit(0).cast(MONEY))).alias("total_price"),
        F.when(acc, add_minutes(F.col("received_at"), F.lit(ttl_min))).alias("hold_expires_at"))
    requests = out.select("seq", "received_at", "actor", "idempotency_key", "email", "name", "phone",
                          "erp_customer_id", "note", acc.alias("accepted"), "reason")
    return Admission(outcomes=outcomes, requests=requests, room_items=ri, slot_items=si)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def admitted_ledger_rows(adm: Admission) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """New holds from an admission: (bookings, stays, slots, audit) rows to append.

    bookings lack guest_id; :func:`innkeep.operators.customers.upsert_guest_contacts`
    assigns it from the e-mail.
    """
    o = adm.outcomes.where(F.col("outcome") == "accepted")
    r = adm.requests.select("seq", "received_at", "idempotency_key", "email", "note")
    bookings = o.join(r, "seq").select(
        "booking_id", "seq", "email", F.lit("hold").alias("status"), "hold_expires_at", "idempotency_key",
        "total_price", F.lit(None).cast("string").alias("erp_invoice_id"), F.lit("unpaid").alias("payment_status"),
        "note", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    ids = o.select("seq", "booking_id")
    item_id = lambda kind: booking_id_for(F.concat(F.lit(kind), F.col("seq").cast("string"), F.lit(":"),
                                                   F.col("pos").cast("string")))
    stays = adm.room_items.join(ids, "seq").select(
        item_id("r").alias("item_id"), "booking_id", "room_id", "check_in", "check_out", "price",
        F.col("policy_id").alias("cancellation_policy_id"), F.lit("hold").alias("status"))
    slots = adm.slot_items.join(ids, "seq").select(
        item_id("s").alias("item_id"), "booking_id", "service_id", "resource_id", "starts_at", "ends_at", "price",
        F.col("policy_id").alias("cancellation_policy_id"), F.lit("hold").alias("status"))
    audit = bookings.select("booking_id", F.lit("web").alias("actor"), F.lit("create_hold").alias("action"),
                            F.to_json(F.struct("seq")).alias("detail"), "created_at", "seq")
    return bookings, stays, slots, audit
