"""Integrity audits and catalog repairs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import catalog as ct
from innkeep.operators import quality as q
from innkeep.sources.tables import Snapshot



# Default hours for missing Monday-Saturday weekdays (DuckDB).
FILL_DEFAULT_HOURS_SQL = """
SELECT r.resource_id, CAST(d.weekday AS INTEGER) AS weekday, 540 AS open_min, 1080 AS close_min
FROM bookable_resource r, (SELECT unnest([1, 2, 3, 4, 5, 6]) AS weekday) d
WHERE NOT list_contains(list_transform(coalesce(r.hours, []), lambda h: h.weekday), d.weekday)
"""

# Pairs breaking the no-overlap rules (DuckDB).
OVERLAP_VIOLATIONS_SQL = """
SELECT 'stay' AS kind, a.room_id AS key_id, a.item_id AS id_a, b.item_id AS id_b
FROM reservation_room a JOIN reservation_room b ON a.room_id = b.room_id AND a.item_id < b.item_id
WHERE a.status IN ('hold', 'confirmed') AND b.status IN ('hold', 'confirmed')
  AND a.check_in < a.check_out AND b.check_in < b.check_out
  AND a.check_in < b.check_out AND b.check_in < a.check_out
UNION ALL
SELECT 'slot', a.resource_id, a.item_id, b.item_id
FROM reservation_slot a JOIN reservation_slot b ON a.resource_id = b.resource_id AND a.item_id < b.item_id
WHERE a.status IN ('hold', 'confirmed') AND b.status IN ('hold', 'confirmed')
  AND a.starts_at < a.ends_at AND b.starts_at < b.ends_at
  AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
UNION ALL
SELECT 'season', a.room_id, a.rule_id, b.rule_id
FROM (SELECT room_id, u.r.rule_id AS rule_id, u.r.season_from AS f, u.r.season_to AS t
      FROM room_listing, (SELECT unnest(price_rules) AS r) u) a
JOIN (SELECT room_id, u.r.rule_id AS rule_id, u.r.season_from AS f, u.r.season_to AS t
      FROM room_listing, (SELECT unnest(price_rules) AS r) u) b
  ON a.room_id = b.room_id AND a.rule_id < b.rule_id
WHERE a.f < a.t AND b.f < b.t AND a.f < b.t AND b.f < a.t
"""


# Integrity audit of the snapshot (DuckDB).
CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'orphan_room' AS violation, 'reservation_room' AS table_name, item_id AS row_id FROM reservation_room
   WHERE room_id NOT IN (SELECT room_id FROM room_listing)
  UNION ALL SELECT 'orphan_service', 'reservation_slot', item_id FROM reservation_slot
   WHERE service_id NOT IN (SELECT service_id FROM service_offer)
  UNION ALL SELECT 'orphan_resource', 'reservation_slot', item_id FROM reservation_slot
   WHERE resource_id NOT IN (SELECT resource_id FROM bookable_resource)
  UNION ALL SELECT 'orphan_booking', 'reservation_room', item_id FROM reservation_room
   WHERE booking_id NOT IN (SELECT booking_id FROM reservation)
  UNION ALL SELECT 'orphan_booking', 'reservation_slot', item_id FROM reservation_slot
   WHERE booking_id NOT IN (SELECT booking_id FROM reservation)
  UNION ALL SELECT 'orphan_guest', 'reservation', booking_id FROM reservation
   WHERE guest_id NOT IN (SELECT guest_id FROM guest)
  UNION ALL SELECT 'orphan_policy', 'room_listing', room_id FROM room_listing
   WHERE cancellation_policy_id IS NOT NULL AND cancellation_policy_id NOT IN (SELECT policy_id FROM cancel_policy)
  UNION ALL SELECT 'orphan_policy', 'service_offer', service_id FROM service_offer
   WHERE cancellation_policy_id IS NOT NULL AND cancellation_policy_id NOT IN (SELECT policy_id FROM cancel_policy)
  UNION ALL SELECT 'orphan_policy', 'reservation_room', item_id FROM reservation_room
   WHERE cancellation_policy_id IS NOT NULL AND cancellation_policy_id NOT IN (SELECT policy_id FROM cancel_policy)
  UNION ALL SELECT 'orphan_policy', 'reservation_slot', item_id FROM reservation_slot
   WHERE cancellation_policy_id IS NOT NULL AND cancellation_policy_id NOT IN (SELECT policy_id FROM cancel_policy)
  UNION ALL SELECT 'dup_email', 'guest', guest_id FROM guest
   WHERE lower(email) IN (SELECT lower(email) FROM guest GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dup_erp_customer', 'guest', guest_id FROM guest
   WHERE erp_customer_id IN (SELECT erp_customer_id FROM guest WHERE erp_customer_id IS NOT NULL
                             GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dup_idempotency_key', 'reservation', booking_id FROM reservation
   WHERE idempotency_key IN (SELECT idempotency_key FROM reservation WHERE idempotency_key IS NOT NULL
                             GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dup_invoice', 'reservation', booking_id FROM reservation
   WHERE erp_invoice_id IN (SELECT erp_invoice_id FROM reservation WHERE erp_invoice_id IS NOT NULL
                            GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'bad_status', 'reservation', booking_id FROM reservation
   WHERE status NOT IN ('hold', 'confirmed', 'cancelled') OR payment_status NOT IN ('unpaid', 'paid', 'refunded')
  UNION ALL SELECT 'status_drift', 'reservation_room', r.item_id FROM reservation_room r
   JOIN reservation b ON b.booking_id = r.booking_id WHERE r.status <> b.status
  UNION ALL SELECT 'status_drift', 'reservation_slot', s.item_id FROM reservation_slot s
   JOIN reservation b ON b.booking_id = s.booking_id WHERE s.status <> b.status)
"""

def overlap_violations(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return q.overlap_violations(s.reservation_room, s.reservation_slot, s.room_listing)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return q.constraint_violations(Snapshot(spark, base))


def validate_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ct.validate_catalog_rows(s.room_listing, s.service_offer, s.bookable_resource)


def repair_overlapping_seasons(spark: SparkSession, base: str) -> DataFrame:
    return ct.repair_overlapping_seasons(Snapshot(spark, base).room_listing)


def fill_default_hours(spark: SparkSession, base: str) -> DataFrame:
    return ct.fill_default_hours(Snapshot(spark, base).bookable_resource)
