"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innkeep.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage with files every executor can read, so a lost executor costs
    only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
