"""Keeping what jobs change, with Spark's own Parquet writer.

A job returns the rows that it changes or adds, by table; rows of unchanged bookings are
never rewritten. :func:`save` writes them, and :meth:`Snapshot.after` lays them over
the tables, so that the next job continues from there. A stream writes each micro-batch to a
folder of its own in overwrite mode: a batch that runs again replaces what it wrote before, and
reads only the batches before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import scratch_path


def save(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table under the new ``folder`` and return them as written."""
    out = {}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder.rstrip('/')}/{name}")
        out[name] = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.rstrip('/')}/{name}")
    return out


def save_new(spark: SparkSession, name: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`save` into a fresh folder of the session's checkpoint area."""
    return save(tables, scratch_path(spark, name))


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    """Write the rows of one micro-batch, in place of those of an earlier try."""
    rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch}")


def read_batches(spark: SparkSession, folder: str, schema, before: int | None = None, keep_batch: bool = False) -> DataFrame:
    """The rows of all batches, or of those ``before`` one; empty if there are none yet."""
    fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    try:
        rows = spark.read.schema(f"{fields}, batch int").parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], f"{fields}, batch int")
    rows = rows if before is None else rows.where(F.col("batch") < before)
    return rows if keep_batch else rows.drop("batch")


def latest_rows(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """Of all batches (or those ``before`` one) the newest row of each key, which is the first column."""
    rows = read_batches(spark, folder, schema, before, keep_batch=True)
    key, *others = [c for c in rows.columns if c != "batch"]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch").alias("row"))
    return newest.select(key, "row.*")


def insert_missing(spark: SparkSession, archive: str, rows: DataFrame, keys: Sequence[str], load: int) -> DataFrame:
    """Add to ``archive`` the rows of ``rows`` whose ``keys`` no earlier load brought; returns what was added.

    Repeated rows with equal keys collapse to one. Loads are numbered, and a load that runs again writes the same
    rows to the same place, so nothing is added twice.
    """
    present = read_batches(spark, archive, rows.schema, before=load).select(*keys)
    write_batch(rows.dropDuplicates(list(keys)).join(present, list(keys), "left_anti"), archive, load)
    return spark.read.schema(rows.schema).parquet(f"{archive.rstrip('/')}/batch={load}")
