"""Hand-made rows for the rules that are easy to get wrong: half-open intervals,
the slot grid, refund tiers and rounding, signatures, parsing, search wildcards,
calendar tiling and the per-room season fold."""

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import functions as F

from innkeep.functions.intervals import overlap_pairs
from innkeep.functions.text import like_contains_pattern
from innkeep.functions.timeutil import ts_lit
from innkeep.operators import availability as av
from innkeep.operators import calendar as cal
from innkeep.operators import catalog as ct
from innkeep.operators import pricing as pr
from innkeep.operators.bookings import page_bookings, search_bookings
from innkeep.operators.emails import render_emails
from innkeep.operators.customers import register_guest_accounts
from innkeep.sources.schemas import SCHEMAS

T = dt.datetime
D = dt.date


def df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_half_open_overlap_and_buckets(spark):
    a = spark.createDataFrame([("sauna", 7, T(2027, 2, 3, 23), T(2027, 2, 4, 1))], "ka string, ia int, sa timestamp, ea timestamp")
    b = spark.createDataFrame([("sauna", 1, T(2027, 2, 3, 22), T(2027, 2, 3, 23)),      # ends as the other starts
                               ("sauna", 2, T(2027, 2, 3, 23, 59), T(2027, 2, 4, 0, 1)),  # across midnight, inside
                               ("sauna", 3, T(2027, 2, 4, 0, 30), T(2027, 2, 4, 0, 30)),  # empty
                               ("sauna", 4, T(2027, 1, 1), T(2027, 12, 31)),            # around it, over many buckets
                               ("pool", 5, T(2027, 2, 3), T(2027, 2, 5))],              # another key
                              "kb string, ib int, sb timestamp, eb timestamp")
    for bucket in (None, 1.0, 0.02):
        got = {r.ib for r in overlap_pairs(a, b, [("ka", "kb")], ("sa", "ea"), ("sb", "eb"), bucket_days=bucket).collect()}
        assert got == {2, 4}, bucket


def _free_starts(spark, minutes, buffer, opening, taken):
    """Free starts on Wednesday 2027-03-10 of one service at one therapist."""
    resource = df(spark, "bookable_resource", [("t", "p", "Eva", "staff", True, [(3, *opening)])])
    service = df(spark, "service_offer", [("s", "p", "Kúpeľ", minutes, buffer, Decimal("31.00"), None, True, ["t"])])
    busy = spark.createDataFrame([("t", *x) for x in taken], "resource_id string, starts_at timestamp, ends_at timestamp")
    windows = av.resource_work_windows(service, resource, "2027-03-10", "2027-03-11")
    return sorted((r.slot_start.hour, r.slot_start.minute) for r in av.free_service_slots(windows, service, busy).collect())


def test_slot_grid_buffer_and_busy(spark):
    assert _free_starts(spark, 20, 5, (780, 840), []) == [(13, 0), (13, 15), (13, 30)]
    taken = [(T(2027, 3, 10, 13, 25), T(2027, 3, 10, 13, 30))]
    assert _free_starts(spark, 20, 5, (780, 840), taken) == [(13, 0), (13, 30)]
    # A service that takes no time meets nothing and fits up to the end of the window.
    assert _free_starts(spark, 0, 0, (780, 795), taken) == [(13, 0), (13, 15)]


def test_refund_tiers_rounding_and_null_policy(spark):
    policies = df(spark, "cancel_policy", [("steps", "Steps", None, [(10, 35), (100, 90)]), ("never", "Never", None, [])])
    now = T(2027, 5, 1, 6)
    cases = {  # hours ahead, price, policy -> percentage and refund
        "long before": (1000, "80.10", "steps", 90, "72.09"), "on a tier": (100, "10.00", "steps", 90, "9.00"),
        "just under": (99.9, "10.00", "steps", 35, "3.50"), "half a cent": (11, "0.30", "steps", 35, "0.11"),
        "too late": (9, "10.00", "steps", 0, "0.00"), "no tiers": (5000, "10.00", "never", 0, "0.00"),
        "no policy": (1, "12.34", None, 100, "12.34"), "no policy, begun": (-1, "12.34", None, 0, "0.00")}
    items = spark.createDataFrame([(k, now + dt.timedelta(hours=h), Decimal(p), policy) for k, (h, p, policy, _, _) in cases.items()],
                                  "item_id string, starts_at timestamp, price decimal(10,2), cancellation_policy_id string")
    for r in pr.settle_lines(items, policies, ts_lit(now), F.lit(True)).collect():
        _, price, _, percent, refund = cases[r.item_id]
        assert (r.refund_pct, r.refund, r.fee) == (percent, Decimal(refund), Decimal(price) - Decimal(refund)), r.item_id


def test_overlong_stay_has_no_price_and_leaves_others_alone(spark):
    rooms = df(spark, "room_listing", [("r", "p", "Izba", "double", 2, Decimal("99.00"), 1, None, True, [])])
    stays = spark.createDataFrame([(1, "r", D(2027, 1, 1), D(9999, 12, 31)), (2, "r", D(2027, 1, 1), D(2027, 1, 3))],
                                  "seq long, room_id string, check_in date, check_out date")
    assert {r.seq: r.price for r in pr.quote_stays(stays, rooms).collect()} == {1: None, 2: Decimal("198.00")}


def test_pages_past_a_thousand(spark):
    matches = spark.range(1005).select(F.format_string("b%05d", "id").alias("booking_id"),
                                       F.timestamp_seconds("id").alias("created_at"))
    (row,) = page_bookings(matches, page=1003, per_page=1).collect()
    assert (row.position, row.booking_id, row.total_pages) == (1003, "b00002", 1005)


def test_backslashes_in_searches(spark):
    values = spark.createDataFrame([("a\\b",), ("ab",), ("a%b",), ("end\\",)], "v string")
    found = lambda q: {r.v for r in values.where(F.col("v").like(like_contains_pattern(q))).collect()}
    assert found("a\\\\b") == {"a\\b"} and found("a\\b") == {"ab"} and found("a\\%b") == {"a%b"}
    assert found("d\\\\") == {"end\\"} and found("ab\\") == {"ab"}


def test_mail_wording_amounts_and_escaping(spark):
    # Guests and bookings are made up for the test.
    guests = df(spark, "guest", [("g", None, "<Iva & Co>", "iva@example.com", None, None, None, T(2027, 1, 1))])
    empty = lambda name: df(spark, name, [])
    rows = [("b", "g", "confirmed", None, None, Decimal("1190.50"), None, "unpaid", None, T(2027, 1, 1), T(2027, 1, 1))]
    rooms = df(spark, "reservation_room", [("i", "b", "r", D(2027, 8, 1), D(2027, 8, 3), Decimal("1190.50"), None, "confirmed")])
    listing = df(spark, "room_listing", [("r", "p", "Izba \"A\"", "double", 2, Decimal("9.00"), 1, None, True, [])])
    mails = spark.createDataFrame([(1, "b", "confirmation", None, None), (2, "b", "cancellation", Decimal(5), Decimal(0)),
                                   (3, "b", "cancellation", Decimal(5), Decimal(2)), (4, "b", "cancellation", Decimal(0), Decimal(7))],
                                  "id long, booking_id string, template string, refund decimal(10,2), fee decimal(10,2)")
    got = {r.id: r for r in render_emails(mails, df(spark, "reservation", rows), guests, rooms, empty("reservation_slot"),
                                          listing, empty("service_offer"), "https://example.com/").collect()}
    assert "1. 8. 2027 až 3. 8. 2027" in got[1].text and "1190,50 €" in got[1].text
    assert "https://example.com/bookings/b" in got[1].text and "https://" not in got[2].text
    assert "&lt;Iva &amp; Co&gt;" in got[1].html and "Izba &quot;A&quot;" in got[1].html and "<Iva" not in got[1].html
    assert "5,00 €" in got[2].text and "0,00" not in got[2].text
    assert "5,00 €" in got[3].text and "2,00 €" in got[3].text
    assert "7,00 €" in got[4].text and "0,00" not in got[4].text


def test_check_in_night_price_applies_to_whole_stay(spark):
    rooms = df(spark, "room_listing", [("r101", "p", "Izba 101", "double", 2, Decimal("75.00"), 1, None, True,
                                        [("s1", D(2026, 7, 1), D(2026, 9, 1), Decimal("95.00"))])])
    stays = spark.createDataFrame([(1, "r101", D(2026, 8, 30), D(2026, 9, 3)), (2, "r101", D(2026, 6, 29), D(2026, 7, 3))],
                                  "seq long, room_id string, check_in date, check_out date")
    got = {r.seq: r.price for r in pr.quote_stays(stays, rooms).collect()}
    assert got == {1: Decimal("380.00"), 2: Decimal("300.00")}


def test_search_wildcards_and_accents(spark):
    guests = df(spark, "guest", [("g1", None, "Ján Novák", "jan@x.sk", None, None, None, T(2026, 1, 1)),
                                 ("g2", None, "Eva Kováčová", "eva@x.sk", None, None, None, T(2026, 1, 1)),
                                 ("g3", None, "Peter Horvath", "peter@x.sk", None, None, None, T(2026, 1, 1))])
    res = df(spark, "reservation", [
        ("abcd1234-0000", "g1", "confirmed", None, None, Decimal("1"), None, "unpaid", None, T(2026, 1, 1), T(2026, 1, 1)),
        ("ef001234-0000", "g2", "cancelled", None, None, Decimal("1"), None, "unpaid", None, T(2026, 1, 1), T(2026, 1, 1)),
        ("ab991234-0000", "g3", "confirmed", None, None, Decimal("1"), None, "unpaid", None, T(2026, 1, 1), T(2026, 1, 1))])
    n = lambda q, s=None: {r.booking_id for r in search_bookings(res, guests, q, s).collect()}
    assert n("NOVÁK") == {"abcd1234-0000"}
    assert n("ová") == {"abcd1234-0000", "ef001234-0000"}
    assert n("ová", "confirmed") == {"abcd1234-0000"}
    assert n("abcd1234") == {"abcd1234-0000"}
    assert n("ABCD1234") == set()
    assert n("p_ter") == {"ab991234-0000"}


def test_calendar_cells_cursor(spark):
    rooms = df(spark, "room_listing", [("r1", "p", "R1", "t", 2, Decimal("1"), 1, None, True, [])])
    bookings = spark.createDataFrame([
        ("r1", "i1", "b1", D(2026, 9, 28), D(2026, 10, 3), "confirmed", None),
        ("r1", "i2", "b2", D(2026, 10, 2), D(2026, 10, 5), "hold", None),
        ("r1", "i3", "b3", D(2026, 10, 12), D(2026, 10, 20), "hold", None)],
        "room_id string, item_id string, booking_id string, check_in date, check_out date, status string, guest_name string")
    cells = sorted((r.cell_start, r.nights, r.booking_id)
                   for r in cal.calendar_cells(rooms, bookings, "2026-10-01", "2026-10-15").collect())
    assert (D(2026, 10, 1), 2, "b1") in cells and (D(2026, 10, 3), 2, "b2") in cells
    assert (D(2026, 10, 12), 3, "b3") in cells
    assert sum(n for _, n, _ in cells) == 14
    occ = cal.period_occupancy(rooms, cal.calendar_cells(rooms, bookings, "2026-10-01", "2026-10-15"), 14).collect()[0]
    assert (occ.rooms, occ.occupied_nights, occ.pct) == (1, 7, 50)


def test_season_fold_and_default_hours(spark):
    rooms = df(spark, "room_listing", [("r1", "p", "R1", "t", 2, Decimal("1"), 1, None, True, [
        ("s1", D(2026, 7, 1), D(2026, 8, 1), Decimal("1")), ("s2", D(2026, 7, 15), D(2026, 8, 15), Decimal("1")),
        ("s3", D(2026, 8, 1), D(2026, 9, 1), Decimal("1")), ("s4", D(2026, 9, 5), D(2026, 9, 5), Decimal("1"))])])
    got = {r.rule_id: (r.accepted, r.reason) for r in ct.repair_overlapping_seasons(rooms).collect()}
    assert got == {"s1": (True, None), "s2": (False, "overlap"), "s3": (True, None), "s4": (False, "empty")}
    res = df(spark, "bookable_resource", [("a", "p", "A", "staff", True, [(1, 540, 600), (0, 60, 120)]),
                                          ("b", "p", "B", "room", False, [])])
    filled = {(r.resource_id, r.weekday) for r in ct.fill_default_hours(res).collect()}
    assert filled == {("a", d) for d in range(2, 7)} | {("b", d) for d in range(1, 7)}


def test_registration_outcomes(spark):
    guests = df(spark, "guest", [("g1", None, "Ján", "jan@x.sk", None, None, None, T(2026, 1, 1)),
                                 ("g2", None, "Eva", "eva@x.sk", None, "hash", None, T(2026, 1, 1))])
    regs = spark.createDataFrame([
        (1, T(2026, 10, 1), True, "Ján N", "JAN@x.sk", None, "h1"), (2, T(2026, 10, 1), True, "Ján", "jan@x.sk", None, "h2"),
        (3, T(2026, 10, 1), True, "Eva", "eva@x.sk", None, "h3"), (4, T(2026, 10, 1), True, "Nový", "new@x.sk", None, "h4"),
        (5, T(2026, 10, 1), True, "Nový", "NEW@x.sk", None, "h5"), (6, T(2026, 10, 1), False, None, "bad", None, None)],
        "seq long, received_at timestamp, valid boolean, name string, email string, phone string, password_hash string")
    got = {r.seq: (r.outcome, r.guest_id) for r in register_guest_accounts(regs, guests).collect()}
    assert got[1] == ("upgraded", "g1") and got[2] == ("exists", "g1") and got[3] == ("exists", "g2")
    assert got[4][0] == "created" and got[5] == ("exists", got[4][1]) and got[6] == ("invalid", None)


def test_catalog_rules_first_failure(spark):
    rooms = df(spark, "room_listing", [
        ("ok", "p", "  Izba  ", "double", 2, Decimal("75.00"), 1, None, True, []),
        ("n", "p", "   ", "double", 2, Decimal("75.00"), 1, None, True, []),
        ("c", "p", "Izba", "double", 0, Decimal("75.00"), 0, None, True, []),
        ("s", "p", "Izba", "double", 2, Decimal("75.00"), 1, None, True,
         [("x", D(2026, 8, 1), D(2026, 8, 1), Decimal("1"))])])
    svcs = df(spark, "service_offer", [("d", "p", "Masáž", 4, 0, Decimal("1"), None, True, []),
                                       ("b", "p", "Masáž", 5, 1441, Decimal("1"), None, True, [])])
    ress = df(spark, "bookable_resource", [("t", "p", "Anna", "robot", True, []),
                                           ("h", "p", "Anna", "staff", True, [(7, 60, 120)]),
                                           ("k", "p", "Anna", "staff", True, [(1, 60, 120)] * 8)])
    got = {(r.kind, r.id): r.rule for r in ct.validate_catalog_rows(rooms, svcs, ress).collect()}
    assert got == {("room", "n"): "name", ("room", "c"): "capacity", ("room", "s"): "season",
                   ("service", "d"): "duration", ("service", "b"): "buffer",
                   ("resource", "t"): "type", ("resource", "h"): "hours", ("resource", "k"): "hours_count"}


def test_contact_upsert_rules(spark):
    from innkeep.operators.customers import upsert_guest_contacts
    guests = df(spark, "guest", [("g1", None, "Ján", "Jan@x.sk", "111", None, None, T(2026, 1, 1)),
                                 ("g0", "ERP-9", "Ján", "jan@x.sk", None, None, None, T(2025, 1, 1))])
    contacts = spark.createDataFrame([
        (1, "jan@x.sk", "Ján A", "222", "ERP-1"), (2, "JAN@x.sk", "Ján B", None, "ERP-2"),
        (3, "new@x.sk", "Nový", None, None), (4, "New@x.sk", "Nový 2", "333", "ERP-3")],
        "seq long, email string, name string, phone string, erp_customer_id string")
    got = {r.email_key: r for r in upsert_guest_contacts(contacts, guests).collect()}
    j = got["jan@x.sk"]
    assert (j.guest_id, j.email, j.name, j.phone, j.erp_customer_id) == ("g0", "jan@x.sk", "Ján B", "222", "ERP-9")
    n = got["new@x.sk"]
    assert (n.email, n.name, n.phone, n.erp_customer_id) == ("new@x.sk", "Nový 2", "333", "ERP-3")


def test_recent_bookings_skip_missing_guests(spark):
    from innkeep.operators.reports import recent_bookings
    guests = df(spark, "guest", [("g1", None, "Ján", "jan@x.sk", None, None, None, T(2026, 1, 1))])
    rows = []
    for i in range(40):
        gid = "g1" if i % 10 == 0 else "missing"
        rows.append((f"b{i:02d}", gid, "confirmed", None, None, Decimal("1"), None, "unpaid", None,
                     T(2026, 1, 1) + dt.timedelta(hours=i), T(2026, 1, 1)))
    res = df(spark, "reservation", rows)
    got = [(r.rank, r.booking_id) for r in recent_bookings(res, guests, 3).collect()]
    assert got == [(1, "b30"), (2, "b20"), (3, "b10")]
    got = [r.booking_id for r in recent_bookings(res, guests, 6).collect()]
    assert got == ["b30", "b20", "b10", "b00"]
