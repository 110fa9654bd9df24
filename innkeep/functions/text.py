"""Text checks and formatting used by parsing, search and mail rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical 8-4-4-4-12 hexadecimal id, either case.
UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# local@domain.tld with no white space and no second @.
EMAIL_RE = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
# Strict calendar date text.
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO instant with a time (seconds required) and either Z or a numeric offset.
INSTANT_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
              r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
# Search text that may also be part of a booking id.
ID_LIKE_RE = r"^[0-9a-f-]{4,}$"


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_RE), F.lit(False))


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_RE), F.lit(False))


def strict_date(c: Column) -> Column:
    """Parse ``yyyy-mm-dd`` text into a date, null unless it is a real date in that exact form."""
    return F.when(c.rlike(DATE_RE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def parse_instant(c: Column) -> Column:
    """Parse an ISO instant with Z or an offset into a timestamp (an absolute instant).

    Text without a time or without a zone gives null; the offset is applied, so
    the result does not depend on the session time zone.
    """
    norm = F.regexp_replace(c, "Z$", "+00:00")
    norm = F.regexp_replace(norm, "([+-][0-9]{2})$", "$1:00")
    norm = F.regexp_replace(norm, "([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    norm = F.regexp_replace(norm, "(\\.[0-9]{6})[0-9]+", "$1")
    return F.when(c.rlike(INSTANT_RE),
                  F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def escape_html(c: Column) -> Column:
    """Escape the five HTML special characters, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))


def like_contains_pattern(q: str) -> str:
    """A LIKE pattern for "contains q" where ``%`` and ``_`` in q stay wildcards.

    A backslash escapes the character after it. Spark accepts that only before wildcards
    and backslashes, so it is dropped before others and at the end.
    """
    escapes = {"%", "_", "\\"}
    return f"%{re.sub(r'\\(.?)', lambda m: m[0] if m[1] in escapes else m[1], q, flags=re.DOTALL)}%"
