"""Booking views over a snapshot folder: items, summaries, history, search, detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import bookings as bk
from innkeep.operators import pricing as pr
from innkeep.sources.tables import Snapshot

HISTORY_LIMIT = 100
TODAY = "2026-10-01"
SEARCH_Q, SEARCH_STATUS, PAGE = "ová", "confirmed", 2



# All booked items as settlement reads them (DuckDB).
BOOKING_ITEMS_SQL = """
SELECT item_id, booking_id, 'room' AS kind, (CAST(check_in AS TIMESTAMP) AT TIME ZONE 'UTC') AS starts_at, price,
       cancellation_policy_id, status FROM reservation_room
UNION ALL
SELECT item_id, booking_id, 'service', starts_at, price, cancellation_policy_id, status FROM reservation_slot
"""

# Item counts and first night per booking (DuckDB).
BOOKING_SUMMARIES_SQL = """
SELECT b.booking_id,
       (SELECT count(*) FROM reservation_room r WHERE r.booking_id = b.booking_id) AS room_count,
       (SELECT count(*) FROM reservation_slot s WHERE s.booking_id = b.booking_id) AS service_count,
       (SELECT min(check_in) FROM reservation_room r WHERE r.booking_id = b.booking_id) AS first_night
FROM reservation b
"""

# Each guest's latest hundred bookings with summaries (DuckDB).
GUEST_HISTORY_SQL = """
WITH h AS (SELECT guest_id, booking_id, status, total_price, created_at,
                  row_number() OVER (PARTITION BY guest_id ORDER BY created_at DESC, booking_id DESC) AS rank
           FROM reservation)
SELECT h.guest_id, CAST(h.rank AS INTEGER) AS rank, h.booking_id, h.status, h.total_price, h.created_at,
       (SELECT count(*) FROM reservation_room r WHERE r.booking_id = h.booking_id) AS room_count,
       (SELECT count(*) FROM reservation_slot s WHERE s.booking_id = h.booking_id) AS service_count,
       (SELECT min(check_in) FROM reservation_room r WHERE r.booking_id = h.booking_id) AS first_night
FROM h WHERE rank <= 100
"""

# Upcoming confirmed stays of the listed history (DuckDB).
UPCOMING_STAYS_SQL = """
WITH h AS (SELECT guest_id, booking_id, status, total_price,
                  row_number() OVER (PARTITION BY guest_id ORDER BY created_at DESC, booking_id DESC) AS rank
           FROM reservation),
f AS (SELECT booking_id, min(check_in) AS first_night FROM reservation_room GROUP BY booking_id)
SELECT h.guest_id, h.booking_id, f.first_night, h.total_price
FROM h JOIN f ON f.booking_id = h.booking_id
WHERE h.rank <= 100 AND h.status = 'confirmed' AND f.first_night >= DATE '2026-10-01'
"""

# Staff search for the standard text and status (DuckDB).
SEARCH_BOOKINGS_SQL = """
SELECT b.booking_id, b.status, g.name AS guest_name, g.email AS guest_email, b.created_at
FROM reservation b JOIN guest g ON g.guest_id = b.guest_id
WHERE b.status = 'confirmed' AND (lower(g.name) LIKE '%ová%' OR lower(g.email) LIKE '%ová%')
"""

# Page two of the staff booking list (DuckDB).
PAGE_BOOKINGS_SQL = """
WITH m AS (SELECT b.booking_id, b.created_at
           FROM reservation b JOIN guest g ON g.guest_id = b.guest_id
           WHERE b.status = 'confirmed' AND (lower(g.name) LIKE '%ová%' OR lower(g.email) LIKE '%ová%')),
n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, booking_id DESC) AS position FROM m),
t AS (SELECT count(*) AS total FROM m)
SELECT CAST(position AS INTEGER) AS position, booking_id, created_at, total,
       CAST(greatest(1, ceil(total / 25.0)) AS INTEGER) AS total_pages
FROM n, t WHERE position BETWEEN 26 AND 50
"""


# The staff detail document of every booking (DuckDB).
BOOKING_DETAILS_SQL = """
SELECT b.booking_id, b.status, b.payment_status, b.total_price, b.note, b.created_at,
       g.name AS guest_name, g.email AS guest_email, g.phone AS guest_phone,
       COALESCE((SELECT list({'item_id': s.item_id, 'room_name': rl.name, 'check_in': s.check_in,
                              'check_out': s.check_out, 'price': s.price, 'status': s.status}
                             ORDER BY s.check_in, s.item_id)
                 FROM reservation_room s LEFT JOIN room_listing rl ON rl.room_id = s.room_id
                 WHERE s.booking_id = b.booking_id), []) AS rooms,
       COALESCE((SELECT list({'item_id': s.item_id, 'service_name': so.name, 'resource_name': br.name,
                              'starts_at': s.starts_at, 'ends_at': s.ends_at, 'price': s.price, 'status': s.status}
                             ORDER BY s.starts_at, s.item_id)
                 FROM reservation_slot s LEFT JOIN service_offer so ON so.service_id = s.service_id
                 LEFT JOIN bookable_resource br ON br.resource_id = s.resource_id
                 WHERE s.booking_id = b.booking_id), []) AS services
FROM reservation b LEFT JOIN guest g ON g.guest_id = b.guest_id
"""

def booking_items(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return pr.booking_items(s.reservation_room, s.reservation_slot)


def booking_summaries(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return bk.booking_summaries(s.reservation, s.reservation_room, s.reservation_slot)


def guest_history(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    sums = bk.booking_summaries(s.reservation, s.reservation_room, s.reservation_slot)
    return bk.guest_history(s.reservation, sums, HISTORY_LIMIT)


def upcoming_stays(spark: SparkSession, base: str) -> DataFrame:
    return bk.upcoming_stays(guest_history(spark, base), TODAY)


def search_bookings(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return bk.search_bookings(s.reservation, s.guest, SEARCH_Q, SEARCH_STATUS)


def page_bookings(spark: SparkSession, base: str) -> DataFrame:
    return bk.page_bookings(search_bookings(spark, base), PAGE)


def booking_details(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return bk.booking_details(s.reservation, s.guest, s.reservation_room, s.reservation_slot, s.room_listing,
                              s.service_offer, s.bookable_resource)
