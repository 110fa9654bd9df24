"""The audit trail: what changed each booking, by whom, newest first.

Audit rows come from the jobs that change the ledger (admission, lifecycle
commands and expiry, payment events, time-off conflicts); the staff view
shows the latest ``k`` per booking with a ranking window that Spark limits per
group before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("booking_id", "actor", "action", "detail", "created_at", "seq")


def audit_rows(*parts: DataFrame) -> DataFrame:
    """Union audit rows of several jobs into one log (booking_id, actor, action, detail, created_at, seq)."""
    out = None
    for p in parts:
        p = p.select(*AUDIT_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def stored_audit_rows(service_log: DataFrame) -> DataFrame:
    """The audit rows of the service's own log, in its order."""
    return service_log.where("kind = 'audit'").select(
        "booking_id", "actor", "action", "detail", F.col("logged_at").alias("created_at"), F.col("id").alias("seq"))


def audit_trail(audit_log: DataFrame, k: int = 50) -> DataFrame:
    """The latest ``k`` audit rows per booking, newest first, with their rank.

    Of rows with one created_at the later seq counts as newer. New rows can be merged into such a result: it has
    all the columns of a log.
    """
    w = Window.partitionBy("booking_id").orderBy(F.col("created_at").desc(), F.col("seq").desc_nulls_last(),
                                                 F.col("action").desc())
    return (audit_log.where(F.col("booking_id").isNotNull())
            .select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
            .select("booking_id", F.col("rank").cast("int").alias("rank"), "actor", "action", "detail", "created_at", "seq"))
