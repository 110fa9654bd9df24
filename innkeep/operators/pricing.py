"""Prices and refunds.

* A stay costs the nightly price of the season containing its **check-in**
  night, else the room's base price, times the nights; the check-in night's
  price applies to the whole stay even across a season boundary.
* A service slot is ``[start, start + duration + buffer)`` at the service price.
* A cancellation refunds, per item, the percentage of the policy tier with the
  largest ``hours_before`` not above the hours left until the item starts
  (inclusive, fractional hours); no tier gives 0 %. A missing policy refunds
  everything until the start and nothing after it. Holds refund and charge 0.
  Refunds are rounded half up to cents on exact decimals and the fee is the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.money import MONEY, percent_of
from innkeep.functions.timeutil import add_minutes, hours_between, utc_midnight
from innkeep.sources.schemas import ACTIVE_STATUSES


def season_price(price_rules: Column, day: Column, base: Column) -> Column:
    """Nightly price on ``day``: the first stored season containing it, else ``base``."""
    hit = F.filter(price_rules, lambda r: (r["season_from"] <= day) & (day < r["season_to"]))
    return F.coalesce(F.get(hit, 0)["price_night"], base)


def quote_stays(stays: DataFrame, room_listing: DataFrame) -> DataFrame:
    """Price stay requests ``(…, room_id, check_in, check_out)`` against the rooms.

    Adds nights, nightly_price, price, policy_id, min_nights and too_short.
    A stay so long that its price is beyond all amounts has a null price.
    Stays on unknown rooms drop out (inner join); room activity is not checked.
    """
    rooms = room_listing.select(F.col("room_id").alias("_rid"), "price_night", "price_rules",
                                "min_nights", F.col("cancellation_policy_id").alias("policy_id"))
    j = stays.join(rooms, stays["room_id"] == rooms["_rid"], "inner").drop("_rid")
    nights = F.datediff(F.col("check_out"), F.col("check_in"))
    nightly = season_price(F.col("price_rules"), F.col("check_in"), F.col("price_night"))
    return (j.withColumn("nights", nights)
             .withColumn("nightly_price", nightly.cast(MONEY))
             .withColumn("price", (F.col("nightly_price") * F.col("nights")).try_cast(MONEY))
             .withColumn("too_short", F.col("nights") < F.col("min_nights"))
             .drop("price_night", "price_rules"))


def price_service_items(items: DataFrame, service_offer: DataFrame) -> DataFrame:
    """Turn service requests ``(…, service_id, resource_id, starts_at)`` into priced slots.

    Only active services match; ends_at includes the cleanup buffer.
    """
    svc = (service_offer.where(F.col("active"))
           .select(F.col("service_id").alias("_sid"), "duration_min", "buffer_min",
                   F.col("price").alias("price"), F.col("cancellation_policy_id").alias("policy_id")))
    j = items.join(svc, items["service_id"] == svc["_sid"], "inner").drop("_sid")
    return (j.withColumn("ends_at", add_minutes(F.col("starts_at"), F.col("duration_min") + F.col("buffer_min")))
             .drop("duration_min", "buffer_min"))


def booking_items(reservation_room: DataFrame, reservation_slot: DataFrame) -> DataFrame:
    """All booked items as settlement reads them: stays start at 00:00 UTC of check-in."""
    rooms = reservation_room.select("item_id", "booking_id", F.lit("room").alias("kind"),
                                    utc_midnight(F.col("check_in")).alias("starts_at"), "price",
                                    "cancellation_policy_id", "status")
    slots = reservation_slot.select("item_id", "booking_id", F.lit("service").alias("kind"),
                                    "starts_at", "price", "cancellation_policy_id", "status")
    return rooms.unionByName(slots)


def refund_pct_for(items: DataFrame, cancel_policy: DataFrame, at: Column,
                   confirmed: Column) -> DataFrame:
    """Add hours and refund_pct to ``items`` (starts_at, price, cancellation_policy_id).

    The tier lookup is an as-of match on the threshold, done inside the row:
    items join their policy (the policy table is a small catalog) and take the
    tier with the largest ``hours_before`` not above the hours left.
    """
    pol = cancel_policy.select(F.col("policy_id").alias("_pid"), F.col("tiers").alias("_tiers"))
    with_h = items.withColumn("hours", hours_between(F.col("starts_at"), at))
    j = with_h.join(pol, with_h["cancellation_policy_id"] == pol["_pid"], "left")
    eligible = F.filter(F.col("_tiers"),
                        lambda t: t["hours_before"].cast("double") <= F.col("hours"))
    best = F.array_max(F.transform(eligible, lambda t: F.struct(t["hours_before"].alias("h"),
                                                                 t["refund_pct"].alias("p"))))
    pct = (F.when(~confirmed, F.lit(0))
           .when(F.col("cancellation_policy_id").isNull(),
                 F.when(F.col("hours") >= 0, F.lit(100)).otherwise(F.lit(0)))
           .otherwise(F.coalesce(best["p"], F.lit(0))))
    return j.withColumn("refund_pct", pct.cast("int")).drop("_pid", "_tiers")


def settle_lines(items: DataFrame, cancel_policy: DataFrame, at: Column, confirmed: Column) -> DataFrame:
    """Refund and fee per item if cancelled at ``at``."""
    r = refund_pct_for(items, cancel_policy, at, confirmed)
    refund = F.when(confirmed, percent_of(F.col("price"), F.col("refund_pct"))).otherwise(F.lit(0).cast(MONEY))
    fee = F.when(confirmed, (F.col("price") - F.col("refund")).cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    return r.withColumn("refund", refund).withColumn("fee", fee)


def refund_quotes(reservation_room: DataFrame, reservation_slot: DataFrame,
                  cancel_policy: DataFrame, as_of: Column) -> DataFrame:
    """What each active item would refund and keep if cancelled at ``as_of``.

    Item status decides: confirmed items follow their snapshot policy, hold
    items refund and charge nothing. Tiers are read now, not at booking time.
    """
    items = booking_items(reservation_room, reservation_slot).where(F.col("status").isin(*ACTIVE_STATUSES))
    lines = settle_lines(items, cancel_policy, as_of, F.col("status") == F.lit("confirmed"))
    return lines.select("item_id", "booking_id", "hours", "refund_pct", "refund", "fee")


def cancellation_totals(quotes: DataFrame) -> DataFrame:
    """Per booking: sums of the already rounded refund and fee lines, and the line count."""
    return (quotes.groupBy("booking_id")
            .agg(F.sum("refund").cast("decimal(12,2)").alias("refund_total"),
                 F.sum("fee").cast("decimal(12,2)").alias("fee_total"),
                 F.count(F.lit(1)).alias("lines")))
