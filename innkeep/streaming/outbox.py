"""The outbox worker as a stream that a clock wakes, so that retries fire also when no new row arrives.

Each tick takes the rows that are pending and due by then: new ones and those whose wait after a failure is over. It
builds and writes their documents, takes the answers of the ERP and the mail service, and records the rows' new
state. Everything a tick writes lies in folders of its batch, so a tick that runs again after a crash
replaces what it wrote, and later ticks read only the batches before them. Sent mails are logged, and no later tick sends them again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.timeutil import add_minutes, epoch_micros, ts_lit
from innkeep.operators import outbox as ob
from innkeep.session import cut_lineage
from innkeep.sources.archive import latest_rows, read_batches, write_batch
from innkeep.sources.schemas import SCHEMAS
from innkeep.sources.tables import Snapshot
from innkeep.streaming.common import table_stream

QUEUE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["outbox_event"].fields) + ", tries int, handler string"
MAIL = "booking_id string, template string"


def outbox_tick(snap: Snapshot, work: str, answers: DataFrame, arrived: DataFrame, now, batch: int) -> None:
    """Deliver what is due at ``now``. answers: (outbox_id, nth, id, ok, invoice_id), the nth being that to the nth delivery.

    A delivery that nobody answers is repeated after the longest wait.
    """
    spark = snap.spark
    queue = latest_rows(spark, f"{work}/queue", QUEUE, batch)
    new = arrived.select(*SCHEMAS["outbox_event"].names, F.lit(0).alias("tries"), F.lit(None).cast("string").alias("handler"))
    queue = cut_lineage(queue.unionByName(new.join(queue.select("id"), "id", "left_anti")).dropDuplicates(["id"]))
    due = ob.due_outbox(queue, now)
    routed, docs = ob.outbox_documents(snap, due.drop("tries", "handler"), read_batches(spark, f"{work}/email_log", MAIL, batch))
    docs = cut_lineage(docs)
    made = docs.select(F.col("outbox_id").alias("id"), F.lit(True).alias("made"))
    told = (due.join(made, "id", "left").join(answers.select(F.col("outbox_id").alias("id"), (F.col("nth") - 1).alias("tries"), "ok"),
                                              ["id", "tries"], "left")
            .select(F.lit(0).cast("long").alias("id"), F.col("id").alias("outbox_id"), F.when(F.col("made").isNull(), True).otherwise(F.col("ok")).alias("ok"),
                    F.lit(None).cast("string").alias("invoice_id")).where("ok IS NOT NULL"))
    told = cut_lineage(told)
    later = add_minutes(ts_lit(now), F.lit(ob.MAX_WAIT_MIN))
    done = ob.apply_delivery_results(due.drop("handler"), told, now).drop("invoice_id").join(
        told.select(F.col("outbox_id").alias("id"), F.lit(1).alias("told")), "id", "left").join(routed.select("id", "handler"), "id")
    done = cut_lineage(done.withColumns({"next_retry": F.when(F.col("told").isNull(), later).otherwise(F.col("next_retry")),
                                         "tries": F.col("tries") + F.coalesce("told", F.lit(0))}).drop("told"))
    waiting = queue.join(done.select("id"), "id", "left_anti").join(new.select("id"), "id", "left_semi")
    sent = docs.where("target = 'email'").join(done.where("status = 'sent'").select(F.col("id").alias("outbox_id")), "outbox_id", "left_semi")
    for name, rows in {"documents": docs, "queue": done.unionByName(waiting), "email_log": sent.select(
            F.get_json_object("document", "$.bookingId").alias("booking_id"), F.col("kind").alias("template"))}.items():
        write_batch(rows, f"{work}/{name}", batch)


def stream_outbox(spark: SparkSession, snapshot: str, outbox_folder: str, work: str, start, until, step_minutes: int = 1,
                  pause_seconds: int = 0, max_files: int | None = None) -> DataFrame:
    """Run the worker from ``start`` until its clock reaches ``until``; returns the newest state of every row delivered.

    The clock moves by ``step_minutes`` each tick; ``pause_seconds`` between ticks makes it keep real time (60 for a tick a minute).
    """
    snap = Snapshot(spark, snapshot)
    turn = Window.partitionBy("outbox_id").orderBy("id")
    answers = cut_lineage(ob.delivery_answers(snap.service_log).withColumn("nth", F.row_number().over(turn)))
    clock = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1)
             .option("startTimestamp", epoch_micros(start) // 1000).option("advanceMillisPerBatch", step_minutes * 60_000).load())
    rows = table_stream(spark, outbox_folder, "outbox_event", max_files)
    both = clock.select(F.col("timestamp").alias("tick")).unionByName(rows, allowMissingColumns=True)
    reached = []

    def tick(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        micros = batch.agg(F.max(F.unix_micros("tick"))).first()[0]
        if micros is not None and micros <= epoch_micros(until):
            now = dt.datetime.fromtimestamp(micros / 1_000_000, dt.timezone.utc)
            outbox_tick(snap, work, answers, batch.where("id IS NOT NULL"), now, batch_id)
        reached.append(micros is not None and micros >= epoch_micros(until))

    q = (both.writeStream.foreachBatch(tick).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(processingTime=f"{pause_seconds} seconds").start())
    while q.isActive and not any(reached):
        time.sleep(0.2)
    q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return latest_rows(spark, f"{work}/queue", QUEUE).where("handler IS NOT NULL").select(
        "id", "target", "event_type", "handler", "status", "attempts", "next_retry")
