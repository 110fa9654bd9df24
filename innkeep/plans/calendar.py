"""The staff calendar over a snapshot folder: two weeks from the snapshot day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import calendar as cal
from innkeep.operators.partner_feed import applied_absences
from innkeep.sources.tables import Snapshot

RANGE_FROM, RANGE_TO, NIGHTS = "2026-10-01", "2026-10-15", 14



# Active rooms with their active bookings overlapping the calendar range (DuckDB).
ROOM_CALENDAR_SQL = """
WITH b AS (
  SELECT s.room_id, s.booking_id, s.item_id, s.check_in, s.check_out, s.status, g.name AS guest_name
  FROM reservation_room s
  LEFT JOIN reservation r ON r.booking_id = s.booking_id
  LEFT JOIN guest g ON g.guest_id = r.guest_id
  WHERE s.status IN ('hold', 'confirmed') AND s.check_in < DATE '2026-10-15' AND s.check_out > DATE '2026-10-01'
    AND s.check_in < s.check_out)
SELECT r.room_id, r.name AS room_name,
       COALESCE((SELECT list({'booking_id': b.booking_id, 'check_in': b.check_in, 'check_out': b.check_out,
                              'status': b.status, 'guest_name': b.guest_name}
                             ORDER BY b.check_in, b.booking_id, b.item_id)
                 FROM b WHERE b.room_id = r.room_id), []) AS bookings
FROM room_listing r WHERE r.active
"""

def _stays(s: Snapshot) -> DataFrame:
    return cal.room_stays_in_range(s.room_listing, s.reservation_room, RANGE_FROM, RANGE_TO)


def room_calendar(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return cal.room_calendar(s.room_listing, cal.with_guest_name(_stays(s), s.reservation, s.guest))


def resource_calendar(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return cal.resource_calendar(s.bookable_resource, s.reservation_slot, s.service_offer, applied_absences(s),
                                 RANGE_FROM + " 00:00:00", RANGE_TO + " 00:00:00")


def calendar_cells(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return cal.calendar_cells(s.room_listing, _stays(s), RANGE_FROM, RANGE_TO)


def period_occupancy(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    cells = cal.calendar_cells(s.room_listing, _stays(s), RANGE_FROM, RANGE_TO)
    return cal.period_occupancy(s.room_listing, cells, NIGHTS)
