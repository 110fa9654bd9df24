"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import cut_lineage
from innkeep.sources.archive import read_batches
from innkeep.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files in ``folder`` (matched by ``<name>*.parquet``)."""
    r = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def undecided(rows: DataFrame, outcomes: str, schema: str, batch: int) -> DataFrame:
    """The rows of a micro-batch whose seq no earlier batch decided, as ``outcomes`` tells.

    Only outcomes within the batch's own range of seqs are read.
    """
    rows = cut_lineage(rows)
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    decided = read_batches(rows.sparkSession, outcomes, schema, batch).where(F.col("seq").between(low, high))
    return cut_lineage(rows.join(decided, "seq", "left_anti"))
