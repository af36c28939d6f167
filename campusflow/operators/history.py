"""Versions of a record over time: what a keyed table forgets when it replaces rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.operators.dominance import rank_within
from campusflow.session import new_work_dir


def _comparable(field: T.StructField) -> Column:
    """A column so that equal values are written alike: maps as sorted entries, -0.0 as 0.0."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(value)).alias(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return (value + F.lit(0.0).cast(field.dataType)).alias(field.name)
    return value


def record_versions(rows: DataFrame, key: str, order: Sequence[str], record: Sequence[str], day: Column) -> DataFrame:
    """One row per version of each key's record: the ``record`` columns, ``version``, ``valid_from``, ``valid_to``.

    Rows follow each other by ``order`` within ``key``.  A row whose ``record`` columns equal
    those of the row before it belongs to the same version.  ``day`` dates a row; a version holds
    until the next one's date, the last one has no end.

    A key may hold any share of the rows: places come from ordered slices, which
    also tell what the row before holds, so no task needs a whole key.
    """
    # 128 bits tell contents apart; they can't be compressed and go wherever a row's place goes.
    content = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*[_comparable(rows.schema[c]) for c in record])), 256)), 1, 16)
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "records")
    (rows.select(*order, *record, day.alias("valid_from"), content.alias("_content"))
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    written = spark.read.parquet(path)
    # Records are wide: they stay where they are written until their versions are numbered.
    places = [*order, "_content", "_row"]
    ranked = rank_within(written.select(key, *places, "valid_from"), [key], places, "_place", "_content")
    begun = (ranked.where(F.col("previous").isNull() | (F.col("previous") != F.col("_content")))
             .select(key, "_place", "_row", "valid_from"))
    numbered = rank_within(begun, [key], ["_place"], "version").select(key, "_row", "valid_from", (F.col("version") + 1).alias("version"))
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    versions = numbered.join(following, [key, "version"], "left").drop(key)
    return (written.drop("valid_from").join(versions, "_row")
            .select(key, F.col("version").cast("long").alias("version"), "valid_from", "valid_to", *[c for c in record if c != key]))


def membership_periods(rows: DataFrame, key: str, order: Sequence[str], day: Column, groups: dict[str, Column], name: str) -> DataFrame:
    """When each key was in each of the ``groups``: ``key``, the group as ``name``, ``from_day``, ``to_day``.

    ``groups`` maps a group's name to the condition on a row.  What holds at the end of a day is the key's
    latest row by ``order`` up to that day; ``to_day`` is the first day at whose end the key is outside
    again, null if there is none.  Rows without a day don't count.

    Rows are reduced to one per key and day before any window sees them.
    """
    flags = F.struct(*[condition.alias(group) for group, condition in groups.items()])
    dated = rows.select(key, day.alias("_day"), F.struct(*order).alias("_order"), flags.alias("_in")).where(F.col("_day").isNotNull())
    daily = dated.groupBy(key, "_day").agg(F.max(F.struct("_order", "_in")).alias("_latest"))
    so_far = daily.withColumn("_latest", F.max("_latest").over(Window.partitionBy(key).orderBy("_day")))
    states = so_far.select(key, "_day", F.inline(F.array(*[
        F.struct(F.lit(group).alias(name), F.col("_latest")["_in"][group].alias("_inside")) for group in groups])))
    days = Window.partitionBy(key, name).orderBy("_day")
    changes = states.withColumn("_before", F.lag("_inside", 1, False).over(days)).where(F.col("_inside") != F.col("_before"))
    return (changes.withColumn("to_day", F.lead("_day").over(days)).where("_inside")
            .select(key, name, F.col("_day").alias("from_day"), "to_day"))
