"""Prices and refunds over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.timeutil import ts_lit
from innkeep.operators import pricing as pr
from innkeep.sources.requests import parse_hold_requests, room_items, service_items
from innkeep.sources.tables import Snapshot

QUOTE_AS_OF = "2026-10-01 00:00:00"



# Refund and fee per active item if cancelled at the quote instant (DuckDB).
REFUND_QUOTES_SQL = """
WITH items AS (
  SELECT item_id, booking_id, (CAST(check_in AS TIMESTAMP) AT TIME ZONE 'UTC') AS starts_at, price, cancellation_policy_id, status
  FROM reservation_room WHERE status IN ('hold', 'confirmed')
  UNION ALL
  SELECT item_id, booking_id, starts_at, price, cancellation_policy_id, status
  FROM reservation_slot WHERE status IN ('hold', 'confirmed')),
h AS (SELECT *, (epoch_us(starts_at) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')) / 3600000000.0 AS hours
      FROM items),
t AS (SELECT p.policy_id, u.t.hours_before AS hb, u.t.refund_pct AS pct
      FROM cancel_policy p, (SELECT unnest(p.tiers) AS t) u),
pc AS (SELECT h.*, CASE WHEN h.status <> 'confirmed' THEN 0
                        WHEN h.cancellation_policy_id IS NULL THEN CASE WHEN h.hours >= 0 THEN 100 ELSE 0 END
                        ELSE COALESCE((SELECT arg_max(t.pct, t.hb) FROM t
                                       WHERE t.policy_id = h.cancellation_policy_id AND t.hb <= h.hours), 0) END
                   AS refund_pct FROM h)
SELECT item_id, booking_id, CAST(hours AS DOUBLE) AS hours, CAST(refund_pct AS INTEGER) AS refund_pct,
       CAST(round(CAST(price AS DECIMAL(20,4)) * refund_pct / 100, 2) AS DECIMAL(10,2)) AS refund,
       CAST(CASE WHEN status = 'confirmed' THEN price - round(CAST(price AS DECIMAL(20,4)) * refund_pct / 100, 2)
            ELSE 0 END AS DECIMAL(10,2)) AS fee
FROM pc
"""


# Per-booking refund and fee totals at the quote instant (DuckDB).
CANCELLATION_TOTALS_SQL = """
WITH items AS (
  SELECT booking_id, (CAST(check_in AS TIMESTAMP) AT TIME ZONE 'UTC') AS starts_at, price, cancellation_policy_id, status
  FROM reservation_room WHERE status IN ('hold', 'confirmed')
  UNION ALL
  SELECT booking_id, starts_at, price, cancellation_policy_id, status
  FROM reservation_slot WHERE status IN ('hold', 'confirmed')),
h AS (SELECT *, (epoch_us(starts_at) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')) / 3600000000.0 AS hours
      FROM items),
t AS (SELECT p.policy_id, u.t.hours_before AS hb, u.t.refund_pct AS pct
      FROM cancel_policy p, (SELECT unnest(p.tiers) AS t) u),
pc AS (SELECT h.*, CASE WHEN h.status <> 'confirmed' THEN 0
                        WHEN h.cancellation_policy_id IS NULL THEN CASE WHEN h.hours >= 0 THEN 100 ELSE 0 END
                        ELSE COALESCE((SELECT arg_max(t.pct, t.hb) FROM t
                                       WHERE t.policy_id = h.cancellation_policy_id AND t.hb <= h.hours), 0) END
                   AS pct FROM h),
l AS (SELECT booking_id,
             CASE WHEN status = 'confirmed' THEN round(CAST(price AS DECIMAL(20,4)) * pct / 100, 2) ELSE 0 END AS refund,
             CASE WHEN status = 'confirmed' THEN price - round(CAST(price AS DECIMAL(20,4)) * pct / 100, 2)
                  ELSE 0 END AS fee
      FROM pc)
SELECT booking_id, CAST(sum(refund) AS DECIMAL(12,2)) AS refund_total, CAST(sum(fee) AS DECIMAL(12,2)) AS fee_total,
       count(*) AS lines
FROM l GROUP BY booking_id
"""

def refund_quotes(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return pr.refund_quotes(s.reservation_room, s.reservation_slot, s.cancel_policy, ts_lit(QUOTE_AS_OF))


def cancellation_totals(spark: SparkSession, base: str) -> DataFrame:
    return pr.cancellation_totals(refund_quotes(spark, base))


def quote_requested_stays(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    q = pr.quote_stays(room_items(parse_hold_requests(s.booking_request)), s.room_listing)
    return q.select("seq", "pos", "room_id", F.col("nights").cast("int"), "nightly_price", "price", "policy_id",
                    "too_short")


def price_requested_services(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    p = pr.price_service_items(service_items(parse_hold_requests(s.booking_request)), s.service_offer)
    return p.select("seq", "pos", "service_id", "resource_id", "starts_at", "ends_at", "price", "policy_id")
