"""The staff calendar: per-room and per-resource lists over a range, the tiled
room rows (booking bars and free nights) and occupancy per property.

Lists are built per room or resource from rows already filtered to the range,
then left-joined to the catalog so empty rooms get ``[]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.timeutil import date_lit, ts_lit
from innkeep.operators.reports import pct_half_up
from innkeep.sources.schemas import ACTIVE_STATUSES

ROOM_BOOKING = ("array<struct<booking_id:string,check_in:date,check_out:date,status:string,"
                "guest_name:string>>")
RES_SLOT = "array<struct<item_id:string,service_name:string,starts_at:timestamp,ends_at:timestamp,status:string>>"
RES_OFF = "array<struct<starts_at:timestamp,ends_at:timestamp,reason:string>>"


def room_stays_in_range(room_listing: DataFrame, reservation_room: DataFrame, start, end) -> DataFrame:
    """Active stays of active rooms overlapping ``[start, end)``, one row each."""
    s, e = date_lit(start), date_lit(end)
    stays = reservation_room.where(F.col("status").isin(*ACTIVE_STATUSES) & (F.col("check_in") < e)
                                   & (F.col("check_out") > s) & (F.col("check_in") < F.col("check_out")))
    return (stays.join(room_listing.where(F.col("active")).select("room_id"), "room_id", "left_semi")
            .select("room_id", "item_id", "booking_id", "check_in", "check_out", "status"))


def with_guest_name(stays: DataFrame, reservation: DataFrame, guest: DataFrame) -> DataFrame:
    """Add ``guest_name``, null where the booking or its guest is unknown."""
    names = (reservation.select("booking_id", "guest_id")
             .join(guest.select("guest_id", F.col("name").alias("guest_name")), "guest_id", "left")
             .drop("guest_id"))
    return stays.join(names, "booking_id", "left")


def room_calendar(room_listing: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per active room with its bookings ordered by check-in then booking id."""
    agg = (bookings.groupBy("room_id")
           .agg(F.sort_array(F.collect_list(F.struct("check_in", "booking_id", "item_id", "check_out",
                                                     "status", "guest_name"))).alias("_b")))
    t = lambda x: F.struct(x["booking_id"].alias("booking_id"), x["check_in"].alias("check_in"),
                           x["check_out"].alias("check_out"), x["status"].alias("status"),
                           x["guest_name"].alias("guest_name"))
    return (room_listing.where(F.col("active")).select("room_id", F.col("name").alias("room_name"))
            .join(agg, "room_id", "left")
            .select("room_id", "room_name",
                    F.coalesce(F.transform("_b", t), F.array().cast(ROOM_BOOKING)).alias("bookings")))


def resource_calendar(bookable_resource: DataFrame, reservation_slot: DataFrame, service_offer: DataFrame,
                      absences: DataFrame, start, end) -> DataFrame:
    """One row per active resource with its active slots and its absences overlapping the range."""
    s, e = ts_lit(start), ts_lit(end)
    slots = (reservation_slot.where(F.col("status").isin(*ACTIVE_STATUSES) & (F.col("starts_at") < e)
                                    & (F.col("ends_at") > s) & (F.col("starts_at") < F.col("ends_at")))
             .join(service_offer.select("service_id", F.col("name").alias("service_name")), "service_id", "left")
             .groupBy("resource_id")
             .agg(F.sort_array(F.collect_list(F.struct("starts_at", "item_id", "service_name", "ends_at",
                                                       "status"))).alias("_s")))
    offs = (absences.where((F.col("starts_at") < e) & (F.col("ends_at") > s))
            .groupBy("resource_id")
            .agg(F.sort_array(F.collect_list(F.struct("starts_at", "seq", "ends_at",
                                                      F.col("reason_text").alias("reason")))).alias("_o")))
    st = lambda x: F.struct(x["item_id"].alias("item_id"), x["service_name"].alias("service_name"),
                            x["starts_at"].alias("starts_at"), x["ends_at"].alias("ends_at"),
                            x["status"].alias("status"))
    ot = lambda x: F.struct(x["starts_at"].alias("starts_at"), x["ends_at"].alias("ends_at"),
                            x["reason"].alias("reason"))
    return (bookable_resource.where(F.col("active")).select("resource_id", F.col("name").alias("resource_name"))
            .join(slots, "resource_id", "left").join(offs, "resource_id", "left")
            .select("resource_id", "resource_name",
                    F.coalesce(F.transform("_s", st), F.array().cast(RES_SLOT)).alias("slots"),
                    F.coalesce(F.transform("_o", ot), F.array().cast(RES_OFF)).alias("timeoffs")))


def calendar_cells(room_listing: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Tile each active room's row into booking bars clipped to the range and free one-night cells.

    Bookings are taken in (check_in, booking_id) order with a cursor that starts
    at the range start; a bar runs from max(check_in, cursor) to min(check_out,
    end) and moves the cursor to its end, so nights already covered are never
    covered twice. The cursor is the running maximum of earlier clipped ends.
    """
    s, e = date_lit(start), date_lit(end)
    w = (Window.partitionBy("room_id").orderBy("check_in", "booking_id", "item_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    clipped_end = F.least(F.col("check_out"), e)
    cursor = F.greatest(s, F.coalesce(F.max(clipped_end).over(w), s))
    bars = (bookings.select("room_id", "booking_id", "item_id", "check_in", "check_out")
            .withColumn("_cur", cursor)
            .select("room_id", "booking_id", F.greatest(F.col("check_in"), F.col("_cur")).alias("cell_start"),
                    F.least(F.col("check_out"), e).alias("_end"))
            .where(F.col("cell_start") < F.col("_end"))
            .select("room_id", "cell_start", F.datediff("_end", "cell_start").cast("int").alias("nights"),
                    "booking_id", "_end"))
    covered = bars.select("room_id", F.explode(F.sequence("cell_start", F.date_sub("_end", 1))).alias("night"))
    nights = (room_listing.where(F.col("active"))
              .select("room_id", F.explode(F.sequence(s, F.date_sub(e, 1))).alias("night")))
    free = (nights.join(covered, ["room_id", "night"], "left_anti")
            .select("room_id", F.col("night").alias("cell_start"), F.lit(1).alias("nights"),
                    F.lit(None).cast("string").alias("booking_id")))
    return bars.drop("_end").unionByName(free)


def period_occupancy(room_listing: DataFrame, cells: DataFrame, nights: int) -> DataFrame:
    """Per property: active rooms, nights covered by bars, and the rounded percentage."""
    rooms = room_listing.groupBy("property_id").agg(F.count_if(F.col("active")).alias("rooms"))
    active = room_listing.where(F.col("active")).select("room_id", "property_id")
    occ = (cells.where(F.col("booking_id").isNotNull()).join(active, "room_id")
           .groupBy("property_id").agg(F.sum("nights").alias("occupied_nights")))
    out = rooms.join(occ, "property_id", "left")
    o = F.coalesce(F.col("occupied_nights"), F.lit(0)).cast("long")
    return out.select("property_id", F.col("rooms").cast("long").alias("rooms"), o.alias("occupied_nights"),
                      pct_half_up(o, F.col("rooms") * F.lit(nights)).alias("pct"))
