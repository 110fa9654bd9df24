"""Staff edits of the catalog over a snapshot folder. Each job writes the catalog rows that it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators.catalog_edits import apply_edits
from innkeep.sources.archive import save_new
from innkeep.sources.tables import Snapshot, resource_hours, service_resources


def _edited(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    s = Snapshot(spark, base)
    return save_new(spark, "catalog", apply_edits(s.catalog_edit, s.room_listing, s.service_offer, s.bookable_resource))


def apply_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """What became of each edit: seq, kind, action, target_id, outcome, reason."""
    return _edited(spark, base)["outcomes"]


def admit_price_rules(spark: SparkSession, base: str) -> DataFrame:
    """What became of each edit of a seasonal price; the rooms' new seasons are written with the other changes."""
    return _edited(spark, base)["seasons"]


def replace_children(spark: SparkSession, base: str) -> DataFrame:
    """The resource sets and weekly schedules that edits replace, whole: one row per child, and one with nulls where a list was cleared.

    parent names the list (``service`` or ``resource``), parent_id its owner.
    """
    s, done = Snapshot(spark, base), _edited(spark, base)
    sets = s.catalog_edit.join(done["outcomes"].where("outcome = 'applied'"), "seq", "left_semi")
    touched = lambda kind, field: sets.where((F.col("kind") == kind) & (
        F.array_contains("set_fields", field) | (F.col("action") == "insert"))).select(F.col("target_id").alias("parent_id")).distinct()
    staff = service_resources(done["service_offer"]).withColumnRenamed("service_id", "parent_id")
    week = resource_hours(done["bookable_resource"]).withColumnRenamed("resource_id", "parent_id")
    rows = touched("service", "resource_ids").join(staff, "parent_id", "left").withColumn("parent", F.lit("service"))
    rows = rows.unionByName(touched("resource", "hours").join(week, "parent_id", "left").withColumn("parent", F.lit("resource")),
                            allowMissingColumns=True)
    return rows.select("parent", "parent_id", "resource_id", "weekday", "open_min", "close_min")
