"""Reading the snapshot: one typed DataFrame per table, plus normalised child tables.

A :class:`Snapshot` is a lazy view of a folder holding ``<table>.parquet``
files. Each table is read with its declared schema on first use, so a job only
scans the tables (and, through column pruning, the columns) it touches.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.schemas import SCHEMAS, TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Snapshot:
    """Lazily read tables of one snapshot folder: ``snap.reservation``, ``snap["guest"]``."""

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def with_tables(self, **tables: DataFrame) -> "Snapshot":
        """A copy of this snapshot with some tables replaced."""
        out = Snapshot(self.spark, self.base, dict(self._cache))
        out._cache.update(tables)
        return out

    def after(self, changes: Mapping[str, DataFrame]) -> "Snapshot":
        """This snapshot once a job has changed it: rows of ``changes`` replace those with their key or are new.

        A table's key is its first column; ``dropped_<table>`` holds keys of rows to remove. What a job returns under
        other names is no table of the snapshot and is left out.
        """
        new = {name: replaced(self[name], rows) for name, rows in changes.items() if name in SCHEMAS}
        for name in SCHEMAS:
            if f"dropped_{name}" in changes:
                table = new.get(name, self[name])
                new[name] = table.join(changes[f"dropped_{name}"], table.columns[0], "left_anti")
        return self.with_tables(**new)


def replaced(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of those that have the same first column, and with the new ones."""
    return table.join(rows, table.columns[0], "left_anti").unionByName(rows.select(*table.columns))


def cancel_tiers(cancel_policy: DataFrame) -> DataFrame:
    """One row per tier: policy_id, hours_before, refund_pct."""
    return (cancel_policy.select("policy_id", F.explode("tiers").alias("t"))
            .select("policy_id", F.col("t.hours_before").alias("hours_before"),
                    F.col("t.refund_pct").alias("refund_pct")))


def room_price_rules(room_listing: DataFrame) -> DataFrame:
    """One row per season price: room_id, pos, rule_id, season_from, season_to, price_night."""
    return (room_listing.select("room_id", F.posexplode("price_rules").alias("pos", "r"))
            .select("room_id", "pos", F.col("r.rule_id").alias("rule_id"),
                    F.col("r.season_from").alias("season_from"),
                    F.col("r.season_to").alias("season_to"),
                    F.col("r.price_night").alias("price_night")))


def resource_hours(bookable_resource: DataFrame) -> DataFrame:
    """One row per weekly opening window: resource_id, weekday, open_min, close_min."""
    return (bookable_resource.select("resource_id", F.explode("hours").alias("h"))
            .select("resource_id", F.col("h.weekday").alias("weekday"),
                    F.col("h.open_min").alias("open_min"), F.col("h.close_min").alias("close_min")))


def service_resources(service_offer: DataFrame) -> DataFrame:
    """Distinct (service_id, resource_id) capability pairs."""
    return (service_offer.select("service_id", F.explode("resource_ids").alias("resource_id"))
            .dropDuplicates(["service_id", "resource_id"]))


def child_tables(snap: Snapshot) -> dict[str, DataFrame]:
    """The four child tables split from nested catalog columns."""
    return {
        "cancel_tier": cancel_tiers(snap.cancel_policy),
        "room_price_rule": room_price_rules(snap.room_listing),
        "resource_hours": resource_hours(snap.bookable_resource),
        "service_resource": service_resources(snap.service_offer),
    }


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """Collapse rows logged twice: the feeds repeat whole rows under the same seq."""
    return df.dropDuplicates(["seq"])


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Fail when a table's file schema does not carry the declared columns and types.

    Only the Parquet footer is read.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(base, name)).schema.fields}
    for f in SCHEMAS[name].fields:
        if f.name not in found:
            raise ValueError(f"{name}: column {f.name} is missing")
        if found[f.name].simpleString() != f.dataType.simpleString():
            raise ValueError(f"{name}.{f.name}: {found[f.name].simpleString()} is not {f.dataType.simpleString()}")


def load_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read every table with its declared schema, split the nested catalog columns
    into child tables and write those under ``out``; returns (table_name, row_count).

    No type is inferred and no row is dropped; a file whose columns do not
    match the declared schema fails the job before anything is written.
    """
    for n in TABLES:
        check_schema(spark, base, n)
    snap = Snapshot(spark, base)
    counted: dict[str, DataFrame] = {n: snap[n] for n in TABLES}
    children = child_tables(snap)
    if out is not None:
        for n, df in children.items():
            df.write.mode("errorifexists").parquet(table_path(out, n))
        children = {n: spark.read.parquet(table_path(out, n)) for n in children}
    counted.update(children)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in counted.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
