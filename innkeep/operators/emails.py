"""Guest mails about confirmed and cancelled bookings, in Slovak.

A mail is first put together as a list of blocks (a kind and its words). Both the plain text
and the HTML are made from that list, so they cannot say different things. All of it is
column expressions. Money reads ``1190,50 €``, dates ``11. 8. 2026``, times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.text import escape_html
from innkeep.functions.timeutil import utc_date, utc_midnight

#: Per template: subject, what stands above the items, what ends the mail.
WORDING = {
    "confirmation": ("Vaša rezervácia platí", "ďakujeme za rezerváciu. Čaká na vás:", "Do skorého videnia!"),
    "cancellation": ("Storno rezervácie je vybavené", "storno sme zapísali. Už neplatí:", "Radi vás privítame inokedy."),
}

#: How a block of each kind looks in HTML, around its escaped words.
MARKUP = {
    "hello": ("<h3>", "</h3>"),
    "item": ("<blockquote>", "</blockquote>"),
    "sum": ("<p><strong>", "</strong></p>"),
    "link": ("<p><em>", "</em></p>"),
    "say": ("<p>", "</p>"),
}


def eur(c: Column) -> Column:
    """``190,00 €``: two decimals, comma, no thousands separator."""
    return F.concat(F.replace(c.cast("decimal(20,2)").cast("string"), F.lit("."), F.lit(",")), F.lit(" €"))


def sk_date(d: Column) -> Column:
    """``11. 8. 2026``."""
    return F.date_format(d, "d. M. yyyy")


def sk_date_time(ts: Column) -> Column:
    """``11. 8. 2026 o 14:30`` in UTC."""
    day = utc_date(ts)
    mins = F.floor((F.unix_micros(ts) - F.unix_micros(utc_midnight(day))) / F.lit(60_000_000))
    return F.concat(sk_date(day), F.lit(" o "),
                    F.format_string("%02d:%02d", F.floor(mins / 60).cast("int"), (mins % 60).cast("int")))


def mail_items(reservation_room: DataFrame, reservation_slot: DataFrame, room_listing: DataFrame,
               service_offer: DataFrame, bookings: DataFrame) -> DataFrame:
    """What each booking holds, one line per item in order of time, as (booking_id, lines)."""
    rooms = reservation_room.join(room_listing.select("room_id", "name"), "room_id").select(
        "booking_id", "item_id", utc_midnight(F.col("check_in")).alias("at"), "name", "price",
        F.concat(sk_date(F.col("check_in")), F.lit(" až "), sk_date(F.col("check_out"))).alias("when"))
    services = reservation_slot.join(service_offer.select("service_id", "name"), "service_id").select(
        "booking_id", "item_id", F.col("starts_at").alias("at"), "name", "price", sk_date_time(F.col("starts_at")).alias("when"))
    line = F.concat("when", F.lit(", "), "name", F.lit(" ("), eur(F.col("price")), F.lit(")"))
    items = rooms.unionByName(services).join(bookings, "booking_id", "left_semi")
    return items.groupBy("booking_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "item_id", line.alias("line"))))["line"].alias("lines"))


def _settlement(refund: Column, fee: Column) -> Column:
    """What a cancelled guest gets back; missing amounts count as none."""
    back, cost = F.coalesce(refund, F.lit(0)), F.coalesce(fee, F.lit(0))
    return (F.when((back > 0) & (cost > 0), F.concat(F.lit("Na účet pošleme "), eur(back), F.lit(", za storno účtujeme "), eur(cost)))
            .when(back > 0, F.concat(F.lit("Na účet pošleme celú sumu "), eur(back)))
            .when(cost > 0, F.concat(F.lit("Storno prišlo neskoro, celú sumu "), eur(cost), F.lit(" si ponechávame")))
            .otherwise(F.lit("Storno vás nič nestojí")))


def _block(kind: str, words: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), words.alias("words"))


def render_emails(mails: DataFrame, reservation: DataFrame, guest: DataFrame, reservation_room: DataFrame,
                  reservation_slot: DataFrame, room_listing: DataFrame, service_offer: DataFrame,
                  web_origin: str | None = None) -> DataFrame:
    """Render mails (id, booking_id, template, refund, fee) for existing bookings.

    Returns id, booking_id, template, recipient, subject, text, html. With ``web_origin``,
    confirmations name the booking's page there.
    """
    people = guest.select("guest_id", "name", F.col("email").alias("recipient"))
    known = mails.join(reservation.select("booking_id", "guest_id", "total_price"), "booking_id").join(people, "guest_id")
    items = mail_items(reservation_room, reservation_slot, room_listing, service_offer, known.select("booking_id"))
    confirmed = F.col("template") == "confirmation"
    subject, opening, closing = (F.when(confirmed, a).otherwise(b) for a, b in zip(*WORDING.values()))
    result = F.when(confirmed, F.concat(F.lit("Cena: "), eur(F.col("total_price")))).otherwise(
        _settlement(F.col("refund"), F.col("fee")))
    page = F.concat(F.lit(f"{(web_origin or '').rstrip('/')}/bookings/"), "booking_id")
    links = F.when(confirmed & F.lit(bool(web_origin)), F.array(_block("link", page))).otherwise(F.array())
    lines = F.coalesce("lines", F.array().cast("array<string>"))
    blocks = F.concat(
        F.array(_block("hello", F.concat(F.lit("Milý hosť "), "name")), _block("say", opening)),
        F.transform(lines, lambda line: _block("item", line)), F.array(_block("sum", result)), links,
        F.array(_block("say", closing)))

    def marked(block: Column) -> Column:
        around = F.create_map(*(F.lit(x) for kind, (a, b) in MARKUP.items() for x in (kind, f"{a}|{b}")))[block["kind"]]
        return F.replace(around, F.lit("|"), escape_html(block["words"]))

    html = F.concat(F.lit('<html lang="sk"><meta charset="utf-8"><title>'), subject, F.lit("</title>"),
                    F.array_join(F.transform("blocks", marked), ""), F.lit("</html>"))
    return (known.join(items, "booking_id", "left").withColumn("blocks", blocks)
            .select("id", "booking_id", "template", "recipient", subject.alias("subject"),
                    F.array_join("blocks.words", "\n").alias("text"), html.alias("html")))
