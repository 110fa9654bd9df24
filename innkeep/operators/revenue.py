"""What stays earn by the month of their nights, and what bookings still owe or are owed.

A stay's price is spread evenly over its nights. Stays are split by month, not by night: a stay adds one row per
month that it touches, with the number of its nights there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.money import MONEY
from innkeep.functions.timeutil import ts_lit, utc_midnight
from innkeep.operators.pricing import booking_items, settle_lines


def nights_by_month(stays: DataFrame) -> DataFrame:
    """``stays`` (check_in, check_out, price, …) once per month: adds month, nights there and what they earn (double)."""
    first = lambda d: F.trunc(d, "month")
    months = F.sequence(first(F.col("check_in")), first(F.date_sub("check_out", 1)), F.make_ym_interval(months=F.lit(1)))
    split = stays.where("check_in < check_out").withColumn("month", F.explode(months))
    nights = F.datediff(F.least("check_out", F.add_months("month", 1)), F.greatest("check_in", "month")).cast("long")
    rate = F.col("price").cast("double") / F.datediff("check_out", "check_in")
    return split.withColumn("nights", nights).withColumn("earned", rate * F.col("nights"))


def room_revenue_by_property_month(reservation_room: DataFrame, room_listing: DataFrame) -> DataFrame:
    """Per property and month with a confirmed night: nights sold, revenue, average rate, and revenue per available night."""
    rooms = room_listing.select("room_id", "property_id")
    sold = nights_by_month(reservation_room.where("status = 'confirmed'").join(rooms, "room_id")).groupBy("property_id", "month").agg(
        F.sum("nights").alias("nights_sold"), F.sum("earned").alias("room_revenue"))
    open_ = room_listing.groupBy("property_id").agg(F.count_if("active").alias("rooms"))
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    return sold.join(open_, "property_id").withColumn("available_nights", available).select(
        "property_id", "month", "nights_sold", "room_revenue", (F.col("room_revenue") / F.col("nights_sold")).alias("average_rate"),
        "available_nights", F.try_divide("room_revenue", "available_nights").alias("revenue_per_available"))


def booking_pace_by_month(reservation: DataFrame, reservation_room: DataFrame, room_listing: DataFrame, as_of) -> DataFrame:
    """Nights and revenue on the books for each stay month, as they stood at each earlier month start up to ``as_of``.

    months_before counts back from the stay month's first day; -1 is its end. A stay is on the books from its
    booking's creation until its cancellation.
    """
    made = reservation.select("booking_id", "created_at", F.when(F.col("status") == "cancelled", F.col("updated_at")).alias("ended_at"))
    stays = reservation_room.join(made, "booking_id").join(room_listing.select("room_id", "property_id"), "room_id")
    nights = nights_by_month(stays)
    until = F.least(utc_midnight(F.add_months("month", 1)), ts_lit(as_of))
    at = lambda k: utc_midnight(F.add_months("month", -k))
    # A month start lies between creation and cancellation only for so many months back.
    furthest = F.ceil(F.months_between("month", F.col("created_at").cast("date"))).cast("int") + 1
    seen = nights.where(F.col("created_at") <= until).withColumn(
        "months_before", F.explode(F.sequence(F.lit(-1), F.greatest(furthest, F.lit(-1)))))
    k = F.col("months_before")
    there = (F.col("created_at") <= at(k)) & (at(k) <= ts_lit(as_of)) & (F.col("ended_at").isNull() | (F.col("ended_at") > at(k)))
    return seen.where(there).groupBy("property_id", F.col("month").alias("stay_month"), "months_before").agg(
        F.sum("nights").alias("nights"), F.sum("earned").alias("revenue"))


def outstanding_balances(reservation: DataFrame, payment: DataFrame, reservation_room: DataFrame, reservation_slot: DataFrame,
                         cancel_policy: DataFrame) -> DataFrame:
    """What guests still owe for confirmed bookings (collect) and are still owed for cancelled ones (refund).

    payment: (booking_id, payment_status) where it is newer than the stored one. A refund is what the policies settled when the
    booking was cancelled; one cancelled while still a hold gets nothing back.
    """
    new = payment.select("booking_id", F.col("payment_status").alias("new"))
    b = reservation.join(new, "booking_id", "left").withColumn("paid", F.coalesce("new", "payment_status"))
    owed = b.where("status = 'confirmed' AND paid = 'unpaid'").select(
        "booking_id", "guest_id", F.lit("collect").alias("direction"), F.col("total_price").alias("amount"))
    back = b.where("status = 'cancelled' AND paid = 'paid' AND hold_expires_at IS NULL").select("booking_id", "guest_id", "updated_at")
    lines = settle_lines(booking_items(reservation_room, reservation_slot).join(back, "booking_id"), cancel_policy, F.col("updated_at"), F.lit(True))
    refunds = lines.groupBy("booking_id", "guest_id").agg(F.sum("refund").cast(MONEY).alias("amount")).select(
        "booking_id", "guest_id", F.lit("refund").alias("direction"), "amount")
    return owed.unionByName(refunds).where("amount > 0")
