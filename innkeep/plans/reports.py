"""Dashboard, trend and catalog reports over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import reports as rp
from innkeep.sources.tables import Snapshot

KPI_AS_OF, KPI_TODAY, KPI_MONTH = "2026-09-30 23:30:00", "2026-09-30", "2026-09-01 00:00:00"
SERIES_FIRST, SERIES_DAYS = "2026-10-01", 14
FRONT_DESK_DAY = "2026-10-01"
OUTBOX_AS_OF = "2026-10-01 00:00:00"



# The dashboard metrics at the standard instant (DuckDB).
OVERVIEW_KPIS_SQL = """
WITH b AS (SELECT count(*) FILTER (WHERE status = 'confirmed') AS confirmed_total,
                  count(*) FILTER (WHERE status = 'hold' AND hold_expires_at > TIMESTAMPTZ '2026-09-30 23:30:00+00')
                    AS active_holds,
                  CAST(COALESCE(sum(total_price) FILTER (WHERE status = 'confirmed'
                       AND created_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'), 0) AS DECIMAL(20,2)) AS revenue_month,
                  count(*) FILTER (WHERE status = 'confirmed' AND payment_status = 'unpaid') AS unpaid_count
           FROM reservation),
r AS (SELECT count(*) FILTER (WHERE check_in = DATE '2026-09-30') AS arrivals_today,
             count(*) FILTER (WHERE check_out = DATE '2026-09-30') AS departures_today,
             count(*) FILTER (WHERE check_in <= DATE '2026-09-30' AND DATE '2026-09-30' < check_out) AS occupied_tonight
      FROM reservation_room WHERE status = 'confirmed'),
m AS (SELECT count(*) FILTER (WHERE active) AS rooms_active FROM room_listing),
o AS (SELECT count(*) FILTER (WHERE status = 'failed') AS outbox_failed,
             count(*) FILTER (WHERE status = 'pending') AS outbox_pending FROM outbox_event)
SELECT confirmed_total, active_holds, arrivals_today, departures_today, occupied_tonight, rooms_active,
       revenue_month, unpaid_count, outbox_failed, outbox_pending,
       CAST(CASE WHEN rooms_active = 0 THEN 0
                 ELSE floor((200 * occupied_tonight + rooms_active) / (2 * rooms_active)) END AS INTEGER)
         AS occupancy_pct
FROM b, r, m, o
"""

# Fourteen-night occupancy series (DuckDB).
OCCUPANCY_BY_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-10-15', INTERVAL 1 DAY) t(d)),
m AS (SELECT count(*) FILTER (WHERE active) AS ra FROM room_listing),
o AS (SELECT d.day, (SELECT count(*) FROM reservation_room s WHERE s.status IN ('hold', 'confirmed')
                     AND s.check_in <= d.day AND d.day < s.check_out) AS occupied FROM days d)
SELECT o.day, CAST(o.occupied AS BIGINT) AS occupied,
       CAST(CASE WHEN ra = 0 THEN 0 ELSE least(100, floor((200 * occupied + ra) / (2 * ra))) END AS INTEGER) AS pct
FROM o, m
"""

# Confirmed arrivals and departures of the front-desk day (DuckDB).
ARRIVALS_DEPARTURES_SQL = """
SELECT s.item_id, x.direction, s.booking_id, g.name AS guest_name, r.name AS room_name
FROM reservation_room s
JOIN (SELECT 'arrival' AS direction UNION ALL SELECT 'departure') x
  ON (x.direction = 'arrival' AND s.check_in = DATE '2026-10-01')
  OR (x.direction = 'departure' AND s.check_out = DATE '2026-10-01')
JOIN reservation b ON b.booking_id = s.booking_id
JOIN guest g ON g.guest_id = b.guest_id
JOIN room_listing r ON r.room_id = s.room_id
WHERE s.status = 'confirmed'
"""

# Catalog set-up gaps (DuckDB).
CONFIG_WARNINGS_SQL = """
SELECT 'service_no_resource' AS warning, service_id AS id FROM service_offer
 WHERE active AND len(coalesce(resource_ids, [])) = 0
UNION ALL
SELECT 'resource_no_hours', resource_id FROM bookable_resource WHERE active AND len(coalesce(hours, [])) = 0
UNION ALL
SELECT 'no_active_rooms', NULL FROM (SELECT count(*) FILTER (WHERE active) AS n FROM room_listing) WHERE n = 0
"""

# The six newest bookings with guest names (DuckDB).
RECENT_BOOKINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY b.created_at DESC, b.booking_id DESC) AS INTEGER) AS rank,
       b.booking_id, b.status, b.total_price, b.created_at, g.name AS guest_name
FROM reservation b JOIN guest g ON g.guest_id = b.guest_id
ORDER BY b.created_at DESC, b.booking_id DESC LIMIT 6
"""

# Confirmed revenue per creation month (DuckDB).
REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS bookings,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(sum(total_price) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS revenue_paid,
       count(*) FILTER (WHERE payment_status = 'unpaid') AS unpaid
FROM reservation WHERE status = 'confirmed' GROUP BY 1
"""

# How bookings of each creation day ended (DuckDB).
HOLD_CONVERSION_BY_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS created,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'hold') AS still_hold,
       count(*) FILTER (WHERE status = 'cancelled' AND hold_expires_at IS NULL) AS cancelled_after_confirm,
       count(*) FILTER (WHERE status = 'cancelled' AND updated_at < hold_expires_at) AS cancelled_as_hold,
       count(*) FILTER (WHERE status = 'cancelled' AND updated_at >= hold_expires_at) AS expired
FROM reservation GROUP BY 1
"""

# Outbox backlog per target (DuckDB).
OUTBOX_BACKLOG_HEALTH_SQL = """
SELECT target, count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'pending' AND next_retry <= TIMESTAMPTZ '2026-10-01 00:00:00+00') AS due,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'sent') AS sent,
       min(created_at) FILTER (WHERE status = 'pending') AS oldest_pending,
       CAST(max(attempts) FILTER (WHERE status = 'pending') AS INTEGER) AS max_attempts_pending
FROM outbox_event GROUP BY target
"""

# The public catalog (DuckDB).
ACTIVE_CATALOG_SQL = """
SELECT 'room' AS kind, room_id AS id, property_id, name, price_night AS price, capacity, min_nights,
       CAST(NULL AS INTEGER) AS duration_min FROM room_listing WHERE active
UNION ALL
SELECT 'service', service_id, property_id, name, price, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), duration_min
FROM service_offer WHERE active
"""

def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.overview_kpis(s.reservation, s.reservation_room, s.room_listing, s.outbox_event,
                            KPI_AS_OF, KPI_TODAY, KPI_MONTH)


def occupancy_by_day(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.occupancy_by_day(s.reservation_room, s.room_listing, SERIES_FIRST, SERIES_DAYS)


def arrivals_departures(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.arrivals_departures(s.reservation_room, s.reservation, s.guest, s.room_listing, FRONT_DESK_DAY)


def config_warnings(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.config_warnings(s.service_offer, s.bookable_resource, s.room_listing)


def recent_bookings(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.recent_bookings(s.reservation, s.guest, 6)


def revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    return rp.revenue_by_month(Snapshot(spark, base).reservation)


def hold_conversion_by_day(spark: SparkSession, base: str) -> DataFrame:
    return rp.hold_conversion_by_day(Snapshot(spark, base).reservation)


def approx_distinct_guests_by_month(spark: SparkSession, base: str) -> DataFrame:
    return rp.approx_distinct_guests_by_month(Snapshot(spark, base).reservation)


def outbox_backlog_health(spark: SparkSession, base: str) -> DataFrame:
    return rp.outbox_backlog_health(Snapshot(spark, base).outbox_event, OUTBOX_AS_OF)


def active_catalog(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.active_catalog(s.room_listing, s.service_offer)


def admin_catalog(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return rp.admin_catalog(s.room_listing, s.service_offer, s.bookable_resource, s.cancel_policy)
