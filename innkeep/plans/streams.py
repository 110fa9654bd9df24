"""The streaming jobs run over a snapshot folder until its logs are consumed.

Each run uses a fresh work folder under the checkpoint area for its
checkpoint, published ledger versions and sinks, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.plans.outbox import AS_OF
from innkeep.session import scratch_path
from innkeep.streaming import feeds, holds, lifecycle, logins, outbox

END_EVENT_TIME = "2026-10-02 00:00:00"
OUTBOX_UNTIL = "2026-10-01 01:00:00"


def stream_hold_admission(spark: SparkSession, base: str) -> DataFrame:
    return holds.stream_hold_admission(spark, base, base, scratch_path(spark, "holds"))


def stream_booking_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.stream_booking_lifecycle(spark, base, base, scratch_path(spark, "lifecycle"), END_EVENT_TIME)


def stream_payment_status(spark: SparkSession, base: str) -> DataFrame:
    return feeds.stream_payment_status(spark, base, base, scratch_path(spark, "payments"))


def stream_timeoff_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return feeds.stream_timeoff_conflicts(spark, base, base, scratch_path(spark, "timeoff"))


def stream_login_lockouts(spark: SparkSession, base: str) -> DataFrame:
    return logins.stream_login_lockouts(spark, base, scratch_path(spark, "logins"))


def stream_outbox(spark: SparkSession, base: str) -> DataFrame:
    """One hour of the worker in half-hour ticks: failures of the first are sent again in the next."""
    return outbox.stream_outbox(spark, base, base, scratch_path(spark, "outbox"), AS_OF, OUTBOX_UNTIL, step_minutes=30)
