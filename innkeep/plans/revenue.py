"""Revenue and balance reports over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import partner_feed as pf
from innkeep.operators import revenue
from innkeep.sources.tables import Snapshot

AS_OF = "2026-10-01 00:00:00"

# Nights sold and earned per property and month, night by night (DuckDB).
ROOM_REVENUE_BY_PROPERTY_MONTH_SQL = """
WITH night AS (
  SELECT r.property_id, unnest(range(s.check_in, s.check_out, INTERVAL 1 DAY)) AS n, s.price::DOUBLE / (s.check_out - s.check_in) AS earned
  FROM reservation_room s JOIN room_listing r USING (room_id) WHERE s.status = 'confirmed'),
sold AS (SELECT property_id, date_trunc('month', n)::DATE AS month, count(*) AS nights_sold, sum(earned) AS room_revenue
         FROM night GROUP BY 1, 2),
open AS (SELECT property_id, count(*) FILTER (WHERE active) AS rooms FROM room_listing GROUP BY 1)
SELECT property_id, month, nights_sold, round(room_revenue, 4), round(room_revenue / nights_sold, 4),
       rooms * day(last_day(month)) AS available_nights, round(room_revenue / nullif(rooms * day(last_day(month)), 0), 4)
FROM sold JOIN open USING (property_id)
"""

# The ledger as it stood at each month start, night by night (DuckDB).
BOOKING_PACE_BY_MONTH_SQL = """
WITH night AS (
  SELECT r.property_id, b.created_at, CASE WHEN b.status = 'cancelled' THEN b.updated_at END AS ended_at,
         date_trunc('month', unnest(range(s.check_in, s.check_out, INTERVAL 1 DAY)))::DATE AS stay_month,
         s.price::DOUBLE / (s.check_out - s.check_in) AS earned
  FROM reservation_room s JOIN reservation b USING (booking_id) JOIN room_listing r USING (room_id)),
look AS (SELECT k, m::DATE AS stay_month, (m - k * INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS t
         FROM (SELECT DISTINCT stay_month AS m FROM night), range(-1, 60) AS x(k))
SELECT property_id, stay_month, k AS months_before, count(*) AS nights, round(sum(earned), 4)
FROM night JOIN look USING (stay_month)
WHERE t <= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND created_at <= t AND (ended_at IS NULL OR ended_at > t)
GROUP BY 1, 2, 3
"""


def room_revenue_by_property_month(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return revenue.room_revenue_by_property_month(s.reservation_room, s.room_listing)


def booking_pace_by_month(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return revenue.booking_pace_by_month(s.reservation, s.reservation_room, s.room_listing, AS_OF)


def outstanding_balances(spark: SparkSession, base: str) -> DataFrame:
    """Open balances after the partner's payment events."""
    s = Snapshot(spark, base)
    paid = pf.apply_payment_status(s.reservation, pf.applied_payments(s))
    return revenue.outstanding_balances(s.reservation, paid, s.reservation_room, s.reservation_slot, s.cancel_policy)
