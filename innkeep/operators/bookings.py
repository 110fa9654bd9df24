"""Booking views: summaries, a guest's history, staff search and paging, detail documents.

Child rows are aggregated per booking before they meet the header, so each
join is one-to-one; per-guest top-k uses a ranking window that Spark plans as a
group limit applied before and after the shuffle, which keeps a guest with a
huge share of all bookings from landing whole in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.text import ID_LIKE_RE, like_contains_pattern
from innkeep.functions.timeutil import date_lit


def booking_summaries(reservation: DataFrame, reservation_room: DataFrame,
                      reservation_slot: DataFrame) -> DataFrame:
    """Per booking: room and service item counts (any status) and the first night."""
    rooms = reservation_room.groupBy("booking_id").agg(F.count(F.lit(1)).alias("room_count"),
                                                       F.min("check_in").alias("first_night"))
    slots = reservation_slot.groupBy("booking_id").agg(F.count(F.lit(1)).alias("service_count"))
    return (reservation.select("booking_id").join(rooms, "booking_id", "left").join(slots, "booking_id", "left")
            .select("booking_id", F.coalesce("room_count", F.lit(0)).cast("long").alias("room_count"),
                    F.coalesce("service_count", F.lit(0)).cast("long").alias("service_count"),
                    "first_night"))


def guest_history(reservation: DataFrame, summaries: DataFrame, k: int = 100) -> DataFrame:
    """Each guest's latest ``k`` bookings (newest first) with their summaries."""
    w = Window.partitionBy("guest_id").orderBy(F.col("created_at").desc(), F.col("booking_id").desc())
    top = (reservation.select("guest_id", "booking_id", "status", "total_price", "created_at",
                              F.row_number().over(w).alias("rank"))
           .where(F.col("rank") <= k))
    return (top.join(summaries, "booking_id", "left")
            .select("guest_id", F.col("rank").cast("int").alias("rank"), "booking_id", "status",
                    "total_price", "created_at", "room_count", "service_count", "first_night"))


def upcoming_stays(history: DataFrame, today) -> DataFrame:
    """Confirmed bookings of the listed history whose first night is today or later."""
    return (history.where((F.col("status") == "confirmed") & (F.col("first_night") >= date_lit(today)))
            .select("guest_id", "booking_id", "first_night", "total_price"))


def search_bookings(reservation: DataFrame, guest: DataFrame, q: str | None, status: str | None) -> DataFrame:
    """Staff search: status filter and a case-insensitive substring of name or e-mail.

    ``%`` and ``_`` in ``q`` act as wildcards. When ``q`` looks like part of a
    hex id (``^[0-9a-f-]{4,}$`` ignoring case) the booking id is also searched,
    case-sensitively.
    """
    j = reservation.join(guest.select("guest_id", F.col("name").alias("guest_name"),
                                      F.col("email").alias("guest_email")), "guest_id")
    if status:
        j = j.where(F.col("status") == status)
    if q:
        pat = like_contains_pattern(q)
        cond = F.col("guest_name").ilike(pat) | F.col("guest_email").ilike(pat)
        if re.match(ID_LIKE_RE, q, flags=re.IGNORECASE):
            cond = cond | F.col("booking_id").like(pat)
        j = j.where(F.coalesce(cond, F.lit(False)))
    return j.select("booking_id", "status", "guest_name", "guest_email", "created_at")


def page_bookings(matches: DataFrame, page: int, per_page: int = 25) -> DataFrame:
    """One page of matches, newest first, with total and page count on every row.

    The page is a distributed top-(offset + limit); only the page's rows are
    numbered. A page past the end is empty.
    """
    page = max(page, 1)
    off = (page - 1) * per_page
    order = [F.col("created_at").desc(), F.col("booking_id").desc()]
    rows = matches.orderBy(*order).offset(off).limit(per_page).select("booking_id", "created_at")
    total = matches.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(0))
    w = Window.orderBy(*order)
    numbered = rows.select((F.row_number().over(w) + F.lit(off)).cast("int").alias("position"),
                           "booking_id", "created_at").withColumn("_k", F.lit(0))
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(per_page))).cast("int")
    return numbered.join(total, "_k").select("position", "booking_id", "created_at", "total",
                                             pages.alias("total_pages"))


def booking_details(reservation: DataFrame, guest: DataFrame, reservation_room: DataFrame,
                    reservation_slot: DataFrame, room_listing: DataFrame, service_offer: DataFrame,
                    bookable_resource: DataFrame) -> DataFrame:
    """The staff detail document of every booking: header, guest contact and ordered items."""
    rooms = (reservation_room.join(room_listing.select("room_id", F.col("name").alias("room_name")),
                                   "room_id", "left")
             .groupBy("booking_id")
             .agg(F.sort_array(F.collect_list(F.struct("check_in", "item_id", "room_name", "check_out",
                                                       "price", "status"))).alias("_r")))
    slots = (reservation_slot
             .join(service_offer.select("service_id", F.col("name").alias("service_name")), "service_id", "left")
             .join(bookable_resource.select("resource_id", F.col("name").alias("resource_name")),
                   "resource_id", "left")
             .groupBy("booking_id")
             .agg(F.sort_array(F.collect_list(F.struct("starts_at", "item_id", "service_name", "resource_name",
                                                       "ends_at", "price", "status"))).alias("_s")))
    g = guest.select("guest_id", F.col("name").alias("guest_name"), F.col("email").alias("guest_email"),
                     F.col("phone").alias("guest_phone"))
    room_t = lambda x: F.struct(x["item_id"].alias("item_id"), x["room_name"].alias("room_name"),
                                x["check_in"].alias("check_in"), x["check_out"].alias("check_out"),
                                x["price"].alias("price"), x["status"].alias("status"))
    slot_t = lambda x: F.struct(x["item_id"].alias("item_id"), x["service_name"].alias("service_name"),
                                x["resource_name"].alias("resource_name"), x["starts_at"].alias("starts_at"),
                                x["ends_at"].alias("ends_at"), x["price"].alias("price"),
                                x["status"].alias("status"))
    out = (reservation.join(g, "guest_id", "left").join(rooms, "booking_id", "left")
           .join(slots, "booking_id", "left"))
    return out.select(
        "booking_id", "status", "payment_status", "total_price", "note", "created_at",
        "guest_name", "guest_email", "guest_phone",
        F.coalesce(F.transform("_r", room_t),
                   F.array().cast("array<struct<item_id:string,room_name:string,check_in:date,check_out:date,"
                                  "price:decimal(10,2),status:string>>")).alias("rooms"),
        F.coalesce(F.transform("_s", slot_t),
                   F.array().cast("array<struct<item_id:string,service_name:string,resource_name:string,"
                                  "starts_at:timestamp,ends_at:timestamp,price:decimal(10,2),"
                                  "status:string>>")).alias("services"))
