"""Money stays ``decimal(10,2)``; refunds round half up to the cent on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def percent_of(price: Column, pct: Column) -> Column:
    """``price * pct / 100`` rounded half up to cents, computed exactly."""
    exact = price.cast("decimal(20,4)") * pct.cast("decimal(10,0)") / F.lit(100).cast("decimal(10,0)")
    return F.round(exact, 2).cast(MONEY)


def round_half_up_int(c: Column) -> Column:
    """Half-up rounding to a whole number for non-negative ratios, as an int."""
    return F.floor(c + F.lit(0.5)).cast("int")
