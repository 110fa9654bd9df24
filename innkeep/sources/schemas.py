"""Declared schemas of the reservation tables.

Tables are read with these schemas, never inferred. Nested catalog columns
(policy tiers, season prices, opening hours, capable resources) are split into
child tables by :func:`innkeep.sources.tables.child_tables`.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

S, I, L, B, TS, D = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType(), DateType()
MONEY = DecimalType(10, 2)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TIER = _s(("hours_before", I), ("refund_pct", I))
PRICE_RULE = _s(("rule_id", S), ("season_from", D), ("season_to", D), ("price_night", MONEY))
HOUR = _s(("weekday", I), ("open_min", I), ("close_min", I))

SCHEMAS: dict[str, StructType] = {
    "cancel_policy": _s(("policy_id", S), ("name", S), ("description", S), ("tiers", ArrayType(TIER))),
    "room_listing": _s(("room_id", S), ("property_id", S), ("name", S), ("room_type", S),
                       ("capacity", I), ("price_night", MONEY), ("min_nights", I),
                       ("cancellation_policy_id", S), ("active", B),
                       ("price_rules", ArrayType(PRICE_RULE))),
    "bookable_resource": _s(("resource_id", S), ("property_id", S), ("name", S),
                            ("resource_type", S), ("active", B), ("hours", ArrayType(HOUR))),
    "service_offer": _s(("service_id", S), ("property_id", S), ("name", S), ("duration_min", I),
                        ("buffer_min", I), ("price", MONEY), ("cancellation_policy_id", S),
                        ("active", B), ("resource_ids", ArrayType(S))),
    "guest": _s(("guest_id", S), ("erp_customer_id", S), ("name", S), ("email", S), ("phone", S),
                ("password_hash", S), ("last_login_at", TS), ("created_at", TS)),
    "reservation": _s(("booking_id", S), ("guest_id", S), ("status", S), ("hold_expires_at", TS),
                      ("idempotency_key", S), ("total_price", MONEY), ("erp_invoice_id", S),
                      ("payment_status", S), ("note", S), ("created_at", TS), ("updated_at", TS)),
    "reservation_room": _s(("item_id", S), ("booking_id", S), ("room_id", S), ("check_in", D),
                           ("check_out", D), ("price", MONEY), ("cancellation_policy_id", S),
                           ("status", S)),
    "reservation_slot": _s(("item_id", S), ("booking_id", S), ("service_id", S), ("resource_id", S),
                           ("starts_at", TS), ("ends_at", TS), ("price", MONEY),
                           ("cancellation_policy_id", S), ("status", S)),
    "booking_request": _s(("seq", L), ("received_at", TS), ("action", S), ("booking_id", S),
                          ("actor", S), ("body", S)),
    "partner_webhook": _s(("seq", L), ("received_at", TS), ("endpoint", S), ("signature", S),
                          ("raw_body", BinaryType())),
    "outbox_event": _s(("id", L), ("target", S), ("event_type", S), ("payload", S), ("status", S),
                       ("attempts", I), ("next_retry", TS), ("created_at", TS)),
    "login_attempt": _s(("id", L), ("email", S), ("ip", S), ("success", B), ("created_at", TS)),
    "staff_user": _s(("user_id", S), ("email", S), ("name", S), ("role", S), ("active", B), ("created_at", TS),
                     ("last_login_at", TS)),
    "staff_session": _s(("token_hash", S), ("user_id", S), ("created_at", TS), ("expires_at", TS), ("last_seen_at", TS),
                        ("user_agent", S)),
    "service_log": _s(("id", L), ("logged_at", TS), ("kind", S), ("token_hash", S), ("path", S), ("booking_id", S),
                      ("actor", S), ("action", S), ("detail", S), ("outbox_id", L), ("ok", B), ("invoice_id", S)),
    "catalog_edit": _s(("seq", L), ("edited_at", TS), ("actor", S), ("kind", S), ("action", S), ("target_id", S),
                       ("set_fields", ArrayType(S)), ("property_id", S), ("name", S), ("room_type", S), ("resource_type", S),
                       ("capacity", I), ("min_nights", I), ("duration_min", I), ("buffer_min", I), ("price", MONEY),
                       ("cancellation_policy_id", S), ("active", B), ("resource_ids", ArrayType(S)), ("hours", ArrayType(HOUR)),
                       ("room_id", S), ("season_from", D), ("season_to", D)),
}

# The staff's own tables and the service's log lie beside the booking tables and are not loaded with them.
STAFF_TABLES = ("staff_user", "staff_session", "service_log", "catalog_edit")
TABLES = tuple(name for name in SCHEMAS if name not in STAFF_TABLES)

# Domains of the enumerated text columns.
BOOKING_STATUSES = ("hold", "confirmed", "cancelled")
ACTIVE_STATUSES = ("hold", "confirmed")
PAYMENT_STATUSES = ("unpaid", "paid", "refunded")
RESOURCE_TYPES = ("staff", "room", "equipment")
OUTBOX_STATUSES = ("pending", "sent", "failed")
