"""Availability: free rooms, opening windows, free service slots, busy intervals,
the room-night grid and resource utilisation.

Everything is half-open. An expired hold still blocks inventory until the
sweep cancels it; room search ignores minimum stay and capacity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs
from innkeep.functions.money import MONEY
from innkeep.functions.timeutil import (MICROS_PER_MINUTE, add_minutes, date_lit,
                                        minutes_after_midnight, ts_lit, utc_date, utc_midnight, weekday_sun0)
from innkeep.operators.pricing import season_price
from innkeep.sources.schemas import ACTIVE_STATUSES


def active_stays(reservation_room: DataFrame) -> DataFrame:
    return reservation_room.where(F.col("status").isin(*ACTIVE_STATUSES))


def active_slots(reservation_slot: DataFrame) -> DataFrame:
    return reservation_slot.where(F.col("status").isin(*ACTIVE_STATUSES))


def free_rooms(room_listing: DataFrame, reservation_room: DataFrame, start, end) -> DataFrame:
    """Active rooms with no active stay overlapping ``[start, end)``, with the stay price.

    The range filter on stays is pushed to the scan; the remaining blockers are
    anti-joined by room id.
    """
    s, e = date_lit(start), date_lit(end)
    blockers = (active_stays(reservation_room)
                .where((F.col("check_in") < e) & (F.col("check_out") > s)
                       & (F.col("check_in") < F.col("check_out")))
                .select("room_id"))
    rooms = room_listing.where(F.col("active"))
    free = rooms.join(blockers, "room_id", "left_anti")
    nights = F.datediff(e, s)
    nightly = season_price(F.col("price_rules"), s, F.col("price_night")).cast(MONEY)
    return free.select("room_id", "property_id", nightly.alias("nightly_price"),
                       nights.cast("int").alias("nights"),
                       (nightly * nights).cast(MONEY).alias("stay_total"))


def _spine(spark, first, last) -> DataFrame:
    return (spark.range(1)
            .select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))
            .withColumn("weekday", weekday_sun0(F.col("day"))))


def resource_work_windows(service_offer: DataFrame, bookable_resource: DataFrame,
                          first, last) -> DataFrame:
    """Opening windows of each active capable resource, per active service and day.

    Hours are read as UTC; split shifts give one row per window and repeated
    identical hour rows one row. Days join hours on the weekday (0 = Sunday).
    """
    spark = service_offer.sparkSession
    caps = (service_offer.where(F.col("active"))
            .select("service_id", F.explode("resource_ids").alias("resource_id")))
    hours = (bookable_resource.where(F.col("active"))
             .select("resource_id", F.explode("hours").alias("h"))
             .select("resource_id", F.col("h.weekday").alias("weekday"),
                     F.col("h.open_min").alias("open_min"), F.col("h.close_min").alias("close_min"))
             .dropDuplicates())
    days = _spine(spark, first, last)
    w = (caps.join(hours, "resource_id").join(F.broadcast(days), "weekday")
         .select("service_id", "resource_id", "day",
                 minutes_after_midnight(F.col("day"), F.col("open_min")).alias("window_start"),
                 minutes_after_midnight(F.col("day"), F.col("close_min")).alias("window_end")))
    return w.dropDuplicates()


def free_service_slots(windows: DataFrame, service_offer: DataFrame, busy: DataFrame,
                       step_min: int = 15) -> DataFrame:
    """Bookable starts on a ``step_min`` grid from each window's opening.

    A start ``s`` is free when ``s + duration + buffer`` fits in the window and
    ``[s, s + len)`` overlaps no busy interval ``(resource_id, starts_at, ends_at)``
    of the resource; a service without duration and buffer overlaps nothing. Candidates are generated per window (bounded by its length)
    and anti-joined against busy intervals with a day-bucketed overlap join.
    """
    lens = service_offer.select("service_id",
                                (F.col("duration_min") + F.col("buffer_min")).alias("len_min"))
    win = windows.join(lens, "service_id")
    span_min = ((F.unix_micros("window_end") - F.unix_micros("window_start"))
                / F.lit(MICROS_PER_MINUTE)).cast("long")
    last_k = F.floor((span_min - F.col("len_min")) / F.lit(step_min))
    cand = (win.where((F.col("len_min") >= 0) & (span_min >= F.col("len_min")))
            .select("service_id", "resource_id", "window_start", "len_min",
                    F.explode(F.sequence(F.lit(0).cast("long"), last_k)).alias("k"))
            .select("service_id", "resource_id",
                    add_minutes(F.col("window_start"), F.col("k") * F.lit(step_min)).alias("slot_start"),
                    "len_min")
            .withColumn("slot_end", add_minutes(F.col("slot_start"), F.col("len_min")))
            .dropDuplicates(["service_id", "resource_id", "slot_start"]))
    b = busy.select(F.col("resource_id").alias("b_resource_id"), F.col("starts_at").alias("b_start"),
                    F.col("ends_at").alias("b_end"))
    hit = (overlap_pairs(cand, b, [("resource_id", "b_resource_id")], ("slot_start", "slot_end"),
                         ("b_start", "b_end"), unit="timestamp", bucket_days=1.0)
           .select("service_id", "resource_id", "slot_start").dropDuplicates())
    return (cand.join(hit, ["service_id", "resource_id", "slot_start"], "left_anti")
            .select("service_id", "resource_id", "slot_start"))


def busy_intervals(reservation_slot: DataFrame, absences: DataFrame | None) -> DataFrame:
    """Active slots and applied absences as (resource_id, kind, source_id, starts_at, ends_at)."""
    slots = active_slots(reservation_slot).select(
        "resource_id", F.lit("slot").alias("kind"), F.col("item_id").alias("source_id"),
        "starts_at", "ends_at")
    if absences is None:
        return slots
    offs = absences.select("resource_id", F.lit("timeoff").alias("kind"),
                           F.col("seq").cast("string").alias("source_id"), "starts_at", "ends_at")
    return slots.unionByName(offs)


def within_days(intervals: DataFrame, first, last) -> DataFrame:
    """The intervals that reach into the days ``[first, last]``, by plain bounds that a scan can use."""
    return intervals.where((F.col("ends_at") > ts_lit(f"{first} 00:00:00"))
                           & (F.col("starts_at") < ts_lit(f"{last} 00:00:00") + F.expr("INTERVAL 24 HOURS")))


def resource_busy_intervals(busy: DataFrame, bookable_resource: DataFrame, first, last) -> DataFrame:
    """Per known resource and day of ``[first, last]``: the intervals touching the day, unclipped."""
    lo, hi = date_lit(first), date_lit(last)
    d0 = F.greatest(utc_date(F.col("starts_at")), lo)
    end_day = utc_date(F.timestamp_micros(F.unix_micros("ends_at") - F.lit(1)))
    d1 = F.least(end_day, hi)
    known = bookable_resource.select("resource_id")
    return (within_days(busy, first, last).where(F.col("starts_at") < F.col("ends_at"))
            .join(known, "resource_id", "left_semi")
            .where(d0 <= d1)
            .select("resource_id", F.explode(F.sequence(d0, d1)).alias("day"), "kind", "source_id",
                    "starts_at", "ends_at"))


def room_night_grid(room_listing: DataFrame, reservation_room: DataFrame, first, last) -> DataFrame:
    """Every active room and night of ``[first, last]``: occupied, its booking and the night's price.

    The grid is generated inside each room row; stays are clipped to the range
    and exploded into nights before the join, so a long stay costs its nights
    in range only.
    """
    lo, hi = date_lit(first), date_lit(last)
    grid = (room_listing.where(F.col("active"))
            .select("room_id", "price_night", "price_rules",
                    F.explode(F.sequence(lo, hi)).alias("night")))
    s = F.greatest(F.col("check_in"), lo)
    e = F.least(F.date_sub(F.col("check_out"), 1), hi)
    taken = (active_stays(reservation_room)
             .where((F.col("check_in") <= hi) & (F.col("check_out") > lo)
                    & (F.col("check_in") < F.col("check_out")))
             .select("room_id", "booking_id", F.explode(F.sequence(s, e)).alias("night"))
             .groupBy("room_id", "night").agg(F.min("booking_id").alias("booking_id")))
    g = grid.join(taken, ["room_id", "night"], "left")
    return g.select("room_id", "night", F.col("booking_id").isNotNull().alias("occupied"), "booking_id",
                    season_price(F.col("price_rules"), F.col("night"), F.col("price_night"))
                    .cast(MONEY).alias("price"))


def union_length(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Total length in microseconds of the union of intervals per ``keys`` (overlaps once).

    Sorted by start, each interval contributes what lies past the running
    maximum end of the intervals before it.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.unix_micros(end)).over(w)
    s = F.unix_micros(start)
    e = F.unix_micros(end)
    contrib = F.greatest(F.lit(0), e - F.greatest(s, F.coalesce(prev_end, s)))
    return df.withColumn("_c", contrib).groupBy(*keys).agg(F.sum("_c").alias("union_micros"))


def resource_utilization_by_day(bookable_resource: DataFrame, reservation_slot: DataFrame,
                                first, last) -> DataFrame:
    """Booked share of each active resource's opening minutes per day.

    Opening minutes come from the resource's own hours array (no join); booked
    minutes are the union of its active slots clipped to the day, counted once
    where slots overlap, in or outside opening hours.
    """
    lo, hi = date_lit(first), date_lit(last)
    res = (bookable_resource.where(F.col("active"))
           .select("resource_id", "hours", F.explode(F.sequence(lo, hi)).alias("day")))
    wd = weekday_sun0(F.col("day"))
    open_min = F.aggregate(F.filter(F.col("hours"), lambda h: h["weekday"] == wd), F.lit(0),
                           lambda acc, h: acc + (h["close_min"] - h["open_min"]))
    res = res.select("resource_id", "day", open_min.cast("int").alias("open_minutes"))
    d0 = F.greatest(utc_date(F.col("starts_at")), lo)
    d1 = F.least(utc_date(F.timestamp_micros(F.unix_micros("ends_at") - F.lit(1))), hi)
    pieces = (within_days(active_slots(reservation_slot), first, last)
              .where(F.col("starts_at") < F.col("ends_at"))
              .select("resource_id", "starts_at", "ends_at")
              .where(d0 <= d1)
              .select("resource_id", "starts_at", "ends_at", F.explode(F.sequence(d0, d1)).alias("day"))
              .select("resource_id", "day",
                      F.greatest(F.col("starts_at"), utc_midnight(F.col("day"))).alias("s"),
                      F.least(F.col("ends_at"), utc_midnight(F.date_add(F.col("day"), 1))).alias("e")))
    booked = union_length(pieces, ["resource_id", "day"], "s", "e")
    out = res.join(booked, ["resource_id", "day"], "left")
    booked_min = F.coalesce(F.floor(F.col("union_micros") / F.lit(MICROS_PER_MINUTE)), F.lit(0)).cast("int")
    return out.select("resource_id", "day", "open_minutes", booked_min.alias("booked_minutes"),
                      F.when(F.col("open_minutes") != 0,
                             booked_min.cast("double") / F.col("open_minutes").cast("double"))
                      .alias("utilization"))
