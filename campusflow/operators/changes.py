"""Comparing the current data with what an earlier run or the intake says.

Every comparison is a keyed join on unique keys ((cohort, id) or id), so no key
fans out and no group has to be gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.functions import gpa as G


def current_memberships(students: DataFrame) -> DataFrame:
    """(cohort, id) for every cohort each current student belongs to."""
    flags = students.select("id", *[G.in_cohort(c, F.col("gpa")).alias(c) for c in S.COHORTS])
    long = flags.unpivot("id", list(S.COHORTS), "cohort", "member")
    return long.where(F.col("member")).select("cohort", "id")


def stale_cohort_rows(prior: DataFrame, students: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Earlier cohort rows the current data no longer supports, with the reason."""
    old = prior.select("cohort", "id").distinct()
    members = current_memberships(students).withColumn("_member", F.lit(True))
    present = stored_ids.select("id").distinct().withColumn("_stored", F.lit(True))
    joined = (old.join(present, "id", "left")
              .join(members, ["cohort", "id"], "left"))
    reason = (F.when(F.col("_stored").isNull(), F.lit("not_in_store"))
              .when(F.col("_member").isNull(), F.lit("not_qualified")))
    return joined.select("cohort", "id", reason.alias("reason")).where(F.col("reason").isNotNull())


def cohort_changes(prior: DataFrame, students: DataFrame) -> DataFrame:
    """(cohort, id) whose membership differs between the earlier run and now."""
    old = prior.select("cohort", "id").distinct().withColumn("_old", F.lit(True))
    new = current_memberships(students).withColumn("_new", F.lit(True))
    joined = old.join(new, ["cohort", "id"], "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("entered"))
              .when(F.col("_new").isNull(), F.lit("left")))
    return joined.select("cohort", "id", change.alias("change")).where(F.col("change").isNotNull())


def comparable(df: DataFrame) -> Column:
    """A struct of the 16 record columns where equal rows compare equal.

    Maps become entry arrays sorted by key, so they compare as sets of entries;
    Spark's equality already treats NaN as equal to NaN.
    """
    parts = []
    for c in S.RECORD_COLUMNS:
        kind = S.FIELD_BY_COLUMN[c].kind
        if kind in ("string_map", "int_map", "scores"):
            parts.append(F.array_sort(F.map_entries(F.col(c))).alias(c))
        else:
            parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def store_change_capture(store: DataFrame, new_records: DataFrame) -> DataFrame:
    """For each id after merging ``new_records`` into ``store``: inserted, updated or unchanged."""
    stored = store.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(comparable(store)).alias("_old"))
    new = new_records.select("id", comparable(new_records).alias("_new"))
    joined = stored.join(new, "id", "full_outer")
    change = (F.when(F.col("_n").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNull(), F.lit("unchanged"))
              .when((F.col("_n") == 1) & F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return joined.select("id", change.alias("change"))
