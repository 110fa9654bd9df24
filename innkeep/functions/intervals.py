"""Half-open intervals ``[start, end)`` and keyed overlap joins.

Two intervals overlap when each starts before the other ends. An empty or
inverted interval overlaps nothing (the two-comparison test alone would let it
match), so both sides are also required to be non-empty.

A keyed overlap join planned as an equi-join on the key alone compares every
pair of rows that share a key; one busy room or therapist with a long history
makes that quadratic and lands in one task. :func:`overlap_pairs` therefore
also splits each interval into fixed time buckets and joins on ``(key,
bucket)``; a pair is kept only in the bucket holding the later of the two
starts, so each pair is produced exactly once without a ``distinct``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.timeutil import MICROS_PER_DAY


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """Half-open overlap of two non-empty intervals."""
    return (a_start < a_end) & (b_start < b_end) & (a_start < b_end) & (b_start < a_end)


def contains(start: Column, end: Column, point: Column) -> Column:
    """``start <= point < end``."""
    return (start <= point) & (point < end)


def _ordinal(c: Column, unit: str) -> Column:
    """Interval bound as a number: days for dates, microseconds for instants."""
    if unit == "date":
        return F.unix_date(c).cast("long")
    return F.unix_micros(c)


def _bucket_width(unit: str, bucket_days: float) -> int:
    if unit == "date":
        return max(1, int(bucket_days))
    return max(1, int(bucket_days * MICROS_PER_DAY))


def bucketize(df: DataFrame, start: str, end: str, unit: str, bucket_days: float,
              name: str = "_bucket") -> DataFrame:
    """Add one row per time bucket that ``[start, end)`` touches (empty intervals get none)."""
    w = F.lit(_bucket_width(unit, bucket_days))
    s = _ordinal(F.col(start), unit)
    e = _ordinal(F.col(end), unit)
    first = F.floor(s / w)
    last = F.floor((e - F.lit(1)) / w)
    return (df.where(F.col(start) < F.col(end))
              .withColumn(name, F.explode(F.sequence(first, last))))


def overlap_pairs(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  left_bounds: tuple[str, str], right_bounds: tuple[str, str],
                  unit: str = "timestamp", bucket_days: float | None = 7.0,
                  extra: Column | None = None) -> DataFrame:
    """Inner join of rows whose keys are equal and whose intervals overlap.

    ``keys`` pairs a left column with a right column; column names on the two
    sides must be distinct (prefix them first). With ``bucket_days`` set both
    sides are split into buckets of that width and joined on the bucket too,
    which bounds the work per join key by the rows of one bucket.
    """
    ls, le = left_bounds
    rs, re_ = right_bounds
    cond = overlaps(F.col(ls), F.col(le), F.col(rs), F.col(re_))
    key_cond = None
    for lk, rk in keys:
        c = F.col(lk) == F.col(rk)
        key_cond = c if key_cond is None else key_cond & c
    if extra is not None:
        cond = cond & extra
    if bucket_days is None:
        on = cond if key_cond is None else key_cond & cond
        return left.where(F.col(ls) < F.col(le)).join(right.where(F.col(rs) < F.col(re_)), on, "inner")
    lb = bucketize(left, ls, le, unit, bucket_days, "_lbucket")
    rb = bucketize(right, rs, re_, unit, bucket_days, "_rbucket")
    w = F.lit(_bucket_width(unit, bucket_days))
    owner = F.floor(_ordinal(F.greatest(F.col(ls), F.col(rs)), unit) / w)
    on = (F.col("_lbucket") == F.col("_rbucket")) & cond & (F.col("_lbucket") == owner)
    if key_cond is not None:
        on = key_cond & on
    return lb.join(rb, on, "inner").drop("_lbucket", "_rbucket")


def prefixed(df: DataFrame, prefix: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Select ``cols`` (default all) renamed with ``prefix``."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])
