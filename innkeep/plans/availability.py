"""Availability reports over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import availability as av
from innkeep.operators.partner_feed import applied_absences
from innkeep.sources.tables import Snapshot

STAY_FROM, STAY_TO = "2026-10-15", "2026-10-18"
FIRST_DAY, LAST_DAY, DAY_AFTER = "2026-10-01", "2026-10-14", "2026-10-15"
MONTH_FIRST, MONTH_LAST = "2026-10-01", "2026-10-31"



# Free rooms for the standard stay range, stated with NOT EXISTS (DuckDB).
FREE_ROOMS_SQL = """
WITH r AS (
  SELECT room_id, property_id,
         COALESCE(struct_extract(list_filter(price_rules, lambda x: x.season_from <= DATE '2026-10-15'
                  AND DATE '2026-10-15' < x.season_to)[1], 'price_night'), price_night) AS np
  FROM room_listing WHERE active)
SELECT room_id, property_id, CAST(np AS DECIMAL(10,2)) AS nightly_price, CAST(3 AS INTEGER) AS nights,
       CAST(np * 3 AS DECIMAL(10,2)) AS stay_total
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM reservation_room s WHERE s.room_id = r.room_id AND s.status IN ('hold', 'confirmed')
    AND s.check_in < DATE '2026-10-18' AND s.check_out > DATE '2026-10-15' AND s.check_in < s.check_out)
"""

# Opening windows of capable active resources per active service and day (DuckDB).
RESOURCE_WORK_WINDOWS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-10-15', INTERVAL 1 DAY) t(d)),
caps AS (SELECT DISTINCT service_id, unnest(resource_ids) AS resource_id FROM service_offer WHERE active),
hrs AS (SELECT DISTINCT resource_id, h.weekday AS weekday, h.open_min AS open_min, h.close_min AS close_min
        FROM (SELECT resource_id, unnest(hours) AS h FROM bookable_resource WHERE active))
SELECT DISTINCT c.service_id, c.resource_id, d.day,
       (CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC') + to_minutes(h.open_min) AS window_start,
       (CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC') + to_minutes(h.close_min) AS window_end
FROM caps c JOIN hrs h ON h.resource_id = c.resource_id JOIN days d ON dayofweek(d.day) = h.weekday
"""

# The room-night grid of October with the smallest covering booking and the night's price (DuckDB).
ROOM_NIGHT_GRID_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2026-10-01', DATE '2026-11-01', INTERVAL 1 DAY) t(d)),
g AS (SELECT r.room_id, n.night, r.price_night, r.price_rules FROM room_listing r, nights n WHERE r.active)
SELECT g.room_id, g.night,
       (SELECT min(s.booking_id) FROM reservation_room s WHERE s.room_id = g.room_id
          AND s.status IN ('hold', 'confirmed') AND s.check_in <= g.night AND g.night < s.check_out) IS NOT NULL
         AS occupied,
       (SELECT min(s.booking_id) FROM reservation_room s WHERE s.room_id = g.room_id
          AND s.status IN ('hold', 'confirmed') AND s.check_in <= g.night AND g.night < s.check_out) AS booking_id,
       CAST(COALESCE(struct_extract(list_filter(g.price_rules, lambda x: x.season_from <= g.night
            AND g.night < x.season_to)[1], 'price_night'), g.price_night) AS DECIMAL(10,2)) AS price
FROM g
"""

def free_rooms(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return av.free_rooms(s.room_listing, s.reservation_room, STAY_FROM, STAY_TO)


def resource_work_windows(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return av.resource_work_windows(s.service_offer, s.bookable_resource, FIRST_DAY, LAST_DAY)


def free_service_slots(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    windows = av.resource_work_windows(s.service_offer, s.bookable_resource, FIRST_DAY, LAST_DAY)
    # Opening windows may run past midnight of the last day, but not past the day after it.
    busy = av.within_days(av.busy_intervals(s.reservation_slot, applied_absences(s)), FIRST_DAY, DAY_AFTER)
    return av.free_service_slots(windows, s.service_offer, busy)


def resource_busy_intervals(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    busy = av.busy_intervals(s.reservation_slot, applied_absences(s))
    return av.resource_busy_intervals(busy, s.bookable_resource, FIRST_DAY, LAST_DAY)


def room_night_grid(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return av.room_night_grid(s.room_listing, s.reservation_room, MONTH_FIRST, MONTH_LAST)


def resource_utilization_by_day(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return av.resource_utilization_by_day(s.bookable_resource, s.reservation_slot, FIRST_DAY, LAST_DAY)
