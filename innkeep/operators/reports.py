"""Dashboard and trend reports over one snapshot and one ``as_of``.

Each report scans a table once with conditional aggregates instead of one
query per metric. Single-row aggregates are combined by joining on a constant
key (each side has exactly one row). Percentages round half up with integer
arithmetic, so there is no floating-point edge at .5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.timeutil import date_lit, ts_lit, utc_date, utc_month
from innkeep.sources.schemas import ACTIVE_STATUSES


def pct_half_up(num: Column, den: Column) -> Column:
    """``round(100 * num / den)`` half up for non-negative integers; 0 when den is 0."""
    n, d = num.cast("long"), den.cast("long")
    return F.when(d > 0, F.floor((F.lit(200) * n + d) / (F.lit(2) * d))).otherwise(F.lit(0)).cast("int")


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(0))


def overview_kpis(reservation: DataFrame, reservation_room: DataFrame, room_listing: DataFrame,
                  outbox_event: DataFrame, as_of, today, month_start) -> DataFrame:
    """The ten headline metrics plus tonight's occupancy percentage (not capped).

    Expired holds are not counted as active holds; stay metrics count confirmed
    stays on rooms of any activity while the divisor counts active rooms only;
    revenue is confirmed totals by creation time since the month start.
    """
    at, day, m0 = ts_lit(as_of), date_lit(today), ts_lit(month_start)
    st = F.col("status")
    b = _one(reservation.agg(
        F.count_if(st == "confirmed").alias("confirmed_total"),
        F.count_if((st == "hold") & (F.col("hold_expires_at") > at)).alias("active_holds"),
        F.coalesce(F.sum(F.when((st == "confirmed") & (F.col("created_at") >= m0), F.col("total_price"))),
                   F.lit(0)).cast("decimal(20,2)").alias("revenue_month"),
        F.count_if((st == "confirmed") & (F.col("payment_status") == "unpaid")).alias("unpaid_count")))
    conf = reservation_room.where(F.col("status") == "confirmed")
    r = _one(conf.agg(
        F.count_if(F.col("check_in") == day).alias("arrivals_today"),
        F.count_if(F.col("check_out") == day).alias("departures_today"),
        F.count_if((F.col("check_in") <= day) & (day < F.col("check_out"))).alias("occupied_tonight")))
    rooms = _one(room_listing.agg(F.count_if(F.col("active")).alias("rooms_active")))
    o = _one(outbox_event.agg(F.count_if(F.col("status") == "failed").alias("outbox_failed"),
                              F.count_if(F.col("status") == "pending").alias("outbox_pending")))
    j = b.join(r, "_k").join(rooms, "_k").join(o, "_k")
    return j.select("confirmed_total", "active_holds", "arrivals_today", "departures_today",
                    "occupied_tonight", "rooms_active", "revenue_month", "unpaid_count",
                    "outbox_failed", "outbox_pending",
                    pct_half_up(F.col("occupied_tonight"), F.col("rooms_active")).alias("occupancy_pct"))


def occupancy_by_day(reservation_room: DataFrame, room_listing: DataFrame, first, days: int = 14) -> DataFrame:
    """Active stays covering each night of a ``days``-long series, zero-filled, with
    the capped percentage of active rooms. Holds count, expired ones too."""
    spark = reservation_room.sparkSession
    lo = date_lit(first)
    hi = F.date_add(lo, days - 1)
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    s = F.greatest(F.col("check_in"), lo)
    e = F.least(F.date_sub(F.col("check_out"), 1), hi)
    nights = (reservation_room.where(F.col("status").isin(*ACTIVE_STATUSES)
                                     & (F.col("check_in") <= hi) & (F.col("check_out") > lo)
                                     & (F.col("check_in") < F.col("check_out")))
              .select(F.explode(F.sequence(s, e)).alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("occupied")))
    rooms = _one(room_listing.agg(F.count_if(F.col("active")).alias("rooms_active")))
    out = _one(spine.join(nights, "day", "left")).join(rooms, "_k")
    occ = F.coalesce(F.col("occupied"), F.lit(0)).cast("long")
    return out.select("day", occ.alias("occupied"),
                      F.least(pct_half_up(occ, F.col("rooms_active")), F.lit(100)).cast("int").alias("pct"))


def arrivals_departures(reservation_room: DataFrame, reservation: DataFrame, guest: DataFrame,
                        room_listing: DataFrame, day) -> DataFrame:
    """Confirmed stays arriving or leaving on ``day`` with guest and room names."""
    d = date_lit(day)
    stays = reservation_room.where((F.col("status") == "confirmed")
                                   & ((F.col("check_in") == d) | (F.col("check_out") == d)))
    moves = stays.select("item_id", "booking_id", "room_id",
                         F.explode(F.array_compact(F.array(
                             F.when(F.col("check_in") == d, F.lit("arrival")),
                             F.when(F.col("check_out") == d, F.lit("departure"))))).alias("direction"))
    return (moves.join(reservation.select("booking_id", "guest_id"), "booking_id")
            .join(guest.select("guest_id", F.col("name").alias("guest_name")), "guest_id")
            .join(room_listing.select("room_id", F.col("name").alias("room_name")), "room_id")
            .select("item_id", "direction", "booking_id", "guest_name", "room_name"))


def config_warnings(service_offer: DataFrame, bookable_resource: DataFrame, room_listing: DataFrame) -> DataFrame:
    """Active services with no resource, active resources with no hours, and no active rooms."""
    svc = (service_offer.where(F.col("active") & (F.size(F.coalesce("resource_ids", F.array())) == 0))
           .select(F.lit("service_no_resource").alias("warning"), F.col("service_id").alias("id")))
    res = (bookable_resource.where(F.col("active") & (F.size(F.coalesce("hours", F.array())) == 0))
           .select(F.lit("resource_no_hours").alias("warning"), F.col("resource_id").alias("id")))
    none = (room_listing.agg(F.count_if(F.col("active")).alias("n")).where(F.col("n") == 0)
            .select(F.lit("no_active_rooms").alias("warning"), F.lit(None).cast("string").alias("id")))
    return svc.unionByName(res).unionByName(none)


def recent_bookings(reservation: DataFrame, guest: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` most recently created bookings whose guest exists, with the guest's name.

    The top of the ledger is taken first (a distributed top-n), and only those
    candidates are joined with the guests, so the dashboard never joins the
    whole ledger. Should fewer than ``k`` candidates have a guest row, the
    candidate set doubles until it does or the ledger is exhausted.
    """
    order = [F.col("created_at").desc(), F.col("booking_id").desc()]
    names = guest.select("guest_id", F.col("name").alias("guest_name"))
    n = max(4 * k, 16)
    while True:
        cand = reservation.orderBy(*order).limit(n).persist()
        joined = cand.join(names, "guest_id")
        if joined.count() >= k or cand.count() < n:
            break
        cand.unpersist()
        n *= 2
    top = joined.orderBy(*order).limit(k).select("booking_id", "status", "total_price", "created_at", "guest_name")
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*")


def revenue_by_month(reservation: DataFrame) -> DataFrame:
    """Confirmed revenue per UTC creation month, with the paid part and unpaid count."""
    c = reservation.where(F.col("status") == "confirmed")
    return (c.groupBy(utc_month(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
                 F.coalesce(F.sum(F.when(F.col("payment_status") == "paid", F.col("total_price"))),
                            F.lit(0)).cast("decimal(20,2)").alias("revenue_paid"),
                 F.count_if(F.col("payment_status") == "unpaid").alias("unpaid")))


def hold_conversion_by_day(reservation: DataFrame) -> DataFrame:
    """How bookings created each UTC day ended.

    Confirming clears the hold expiry while cancelling and expiry keep it, so a
    cancelled row without expiry was confirmed first, and a cancelled row
    updated at or after its expiry expired.
    """
    st, exp, upd = F.col("status"), F.col("hold_expires_at"), F.col("updated_at")
    cancelled = st == "cancelled"
    return (reservation.groupBy(utc_date(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count_if(st == "confirmed").alias("confirmed"),
                 F.count_if(st == "hold").alias("still_hold"),
                 F.count_if(cancelled & exp.isNull()).alias("cancelled_after_confirm"),
                 F.count_if(cancelled & (upd < exp)).alias("cancelled_as_hold"),
                 F.count_if(cancelled & (upd >= exp)).alias("expired")))


def approx_distinct_guests_by_month(reservation: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct guests per creation month, with exact row counts.

    The sketch is mergeable, so the aggregation is partial per partition and
    its memory does not grow with the number of guests.
    """
    return (reservation.groupBy(utc_month(F.col("created_at")).alias("month"))
            .agg(F.approx_count_distinct("guest_id", rsd).cast("double").alias("guests"),
                 F.count(F.lit(1)).alias("bookings")))


def outbox_backlog_health(outbox_event: DataFrame, as_of) -> DataFrame:
    """Per target: pending, due, failed and sent counts, oldest pending row and top attempts."""
    at = ts_lit(as_of)
    st = F.col("status")
    pend = st == "pending"
    return (outbox_event.groupBy("target")
            .agg(F.count_if(pend).alias("pending"),
                 F.count_if(pend & (F.col("next_retry") <= at)).alias("due"),
                 F.count_if(st == "failed").alias("failed"),
                 F.count_if(st == "sent").alias("sent"),
                 F.min(F.when(pend, F.col("created_at"))).alias("oldest_pending"),
                 F.max(F.when(pend, F.col("attempts"))).cast("int").alias("max_attempts_pending")))


def active_catalog(room_listing: DataFrame, service_offer: DataFrame) -> DataFrame:
    """The public catalog: active rooms and services with prices, names copied as stored."""
    rooms = room_listing.where(F.col("active")).select(
        F.lit("room").alias("kind"), F.col("room_id").alias("id"), "property_id", "name",
        F.col("price_night").alias("price"), "capacity", "min_nights",
        F.lit(None).cast("int").alias("duration_min"))
    svcs = service_offer.where(F.col("active")).select(
        F.lit("service").alias("kind"), F.col("service_id").alias("id"), "property_id", "name",
        "price", F.lit(None).cast("int").alias("capacity"), F.lit(None).cast("int").alias("min_nights"),
        "duration_min")
    return rooms.unionByName(svcs)


def admin_catalog(room_listing: DataFrame, service_offer: DataFrame, bookable_resource: DataFrame,
                  cancel_policy: DataFrame) -> DataFrame:
    """The staff catalog as one document row per entry, by kind, active first, then by name.

    kind is room, service, resource, policy or published; ``doc`` is the JSON of the entry:
    rooms with their seasons and policy name, services with their resources'
    names, resources with ``HH:MM`` hours, policies with tiers and how many
    rooms and services use them. The one published row counts the rooms and services that guests see.
    """
    pol_names = cancel_policy.select(F.col("policy_id").alias("_pid"), F.col("name").alias("policy_name"))
    rooms = (room_listing.join(pol_names, F.col("cancellation_policy_id") == F.col("_pid"), "left")
             .select(F.lit("room").alias("kind"), F.col("room_id").alias("id"), "name", "active",
                     F.to_json(F.struct("room_id", "property_id", "name", "room_type", "capacity",
                                        "price_night", "min_nights", "cancellation_policy_id",
                                        "policy_name", "active",
                                        F.sort_array("price_rules").alias("seasons"))).alias("doc")))
    caps = service_offer.select("service_id", F.explode("resource_ids").alias("resource_id")).distinct()
    res_names = bookable_resource.select("resource_id", F.col("name").alias("resource_name"))
    svc_res = (caps.join(res_names, "resource_id", "left")
               .groupBy("service_id")
               .agg(F.sort_array(F.collect_list(F.struct("resource_name", "resource_id"))).alias("resources")))
    svcs = (service_offer.join(svc_res, "service_id", "left")
            .join(pol_names, F.col("cancellation_policy_id") == F.col("_pid"), "left")
            .select(F.lit("service").alias("kind"), F.col("service_id").alias("id"), "name", "active",
                    F.to_json(F.struct("service_id", "property_id", "name", "duration_min", "buffer_min",
                                       "price", "cancellation_policy_id", "policy_name", "active",
                                       F.coalesce("resources", F.array()).alias("resources"))).alias("doc")))
    hhmm = lambda m: F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int"))
    hours = F.transform(F.sort_array("hours"), lambda h: F.struct(h["weekday"].alias("weekday"),
                                                                   hhmm(h["open_min"]).alias("open"),
                                                                   hhmm(h["close_min"]).alias("close")))
    ress = bookable_resource.select(F.lit("resource").alias("kind"), F.col("resource_id").alias("id"),
                                    "name", "active",
                                    F.to_json(F.struct("resource_id", "property_id", "name", "resource_type",
                                                       "active", hours.alias("hours"))).alias("doc"))
    uses = (room_listing.select(F.col("cancellation_policy_id").alias("policy_id"), F.lit(1).alias("r"),
                                F.lit(0).alias("s"))
            .unionByName(service_offer.select(F.col("cancellation_policy_id").alias("policy_id"),
                                              F.lit(0).alias("r"), F.lit(1).alias("s")))
            .where(F.col("policy_id").isNotNull())
            .groupBy("policy_id").agg(F.sum("r").alias("rooms"), F.sum("s").alias("services")))
    pols = (cancel_policy.join(uses, "policy_id", "left")
            .select(F.lit("policy").alias("kind"), F.col("policy_id").alias("id"), "name",
                    F.lit(True).alias("active"),
                    F.to_json(F.struct("policy_id", "name", "description",
                                       F.sort_array("tiers", asc=False).alias("tiers"),
                                       F.coalesce("rooms", F.lit(0)).alias("rooms"),
                                       F.coalesce("services", F.lit(0)).alias("services"))).alias("doc")))
    shown = (room_listing.select(F.col("active").alias("rooms"), F.lit(False).alias("services"))
             .unionByName(service_offer.select(F.lit(False).alias("rooms"), F.col("active").alias("services")))
             .agg(F.count_if("rooms").alias("rooms"), F.count_if("services").alias("services"))
             .select(F.lit("published").alias("kind"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                     F.lit(True).alias("active"), F.to_json(F.struct("rooms", "services")).alias("doc")))
    return rooms.unionByName(svcs).unionByName(ress).unionByName(pols).unionByName(shown).orderBy(
        "kind", F.desc("active"), "name", "id")
