"""Skew-safe ordered scans: ranks, strict prefix minima and 2-D dominance minima.

A running aggregate over one ordered group is normally a window partitioned by
the group, which puts the whole group into one task.  Here a group may hold a
large share of all rows (a placeholder id), so every scan runs in three parallel
steps instead:

1. range-partition all rows by (group, order): a big group is cut into many
   contiguous slices, each a bounded partition;
2. scan each slice locally (window over (slice, group) - bounded by slice size);
3. combine with a carry-in from the slices before it, computed from one summary
   row per (slice, group) - at most one row per slice.

:func:`dominating_min` builds on it: for each row L it finds the smallest value
among rows M of the same group with a larger order key and a strictly earlier
time, by divide and conquer over the order-key rank (each pair of rows meets in
exactly one level, at the highest bit where their ranks differ).  Work is
O(n log n) rows with no pairs ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import new_work_dir


def _slices(df: DataFrame, order: Sequence) -> DataFrame:
    """``df`` cut into ordered slices, written once with the slice's number.

    The borders between slices are sampled anew by each job that shuffles, so whatever
    joins on slice numbers has to read them from one written table.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, 1) * 4
    path = new_work_dir(spark, "ordered-slices")
    df.repartitionByRange(parts, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank", before: str | None = None) -> DataFrame:
    """0-based position of each row within its group by ``order`` (order must be unique).

    Also adds ``group_size``, the number of rows of the row's group.  With ``before``, the name of a
    column, adds ``previous``: the value of that column in the row before it in its group.
    """
    sliced = _slices(df, [*group, *order])
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    ranked = sliced.withColumn("_local", F.row_number().over(local) - 1)
    if before:
        # A group goes on in the next slice only with the last row of a slice: one row per slice is carried over.
        last = F.max_by(F.struct(F.struct(*group).alias("group"), F.col(before).alias("value")), F.struct(*group, *order))
        carried = sliced.groupBy("_slice").agg(last.alias("_last")).select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_last"))
        ranked = (ranked.withColumn("previous", F.lag(before).over(local)).join(F.broadcast(carried), "_slice")
                  .withColumn("previous", F.when(F.col("_local") > 0, F.col("previous")).when(F.col("_last.group") == F.struct(*group), F.col("_last.value")))
                  .drop("_last"))
    sizes = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .withColumn("group_size", F.sum("_n").over(whole)).drop("_n"))
    out = ranked.join(offsets, ["_slice", *group]).withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_slice", "_local", "_offset")


def strict_prefix_min(rows: DataFrame, group: Sequence[str], order: str, value: str) -> DataFrame:
    """For query rows (``is_point`` false): min ``value`` of point rows of the group with smaller ``order``.

    Points with an equal ``order`` do not count: queries sort before points on ties.
    Adds ``prefix_min`` (NULL when no point precedes).
    """
    keyed = rows.withColumn("_tie", F.col("is_point").cast("int"))
    sliced = _slices(keyed, [*group, order, "_tie"])
    point_value = F.when(F.col("is_point"), F.col(value))
    local = (Window.partitionBy("_slice", *group).orderBy(order, "_tie")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = sliced.withColumn("_local", F.min(point_value).over(local))
    summary = sliced.groupBy("_slice", *group).agg(F.min(point_value).alias("_slice_min"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.min("_slice_min").over(before)).drop("_slice_min")
    joined = scanned.join(carry, ["_slice", *group])
    return joined.withColumn("prefix_min", F.least("_local", "_carry")).drop("_slice", "_tie", "_local", "_carry")


def out_of_order(df: DataFrame, group: Sequence[str], order: Sequence[str], time: str) -> DataFrame:
    """Rows that some row of their group contradicts: a larger order key at an earlier time, or the reverse.

    Adds ``rank`` within the group, ``group_size``, ``is_late`` (a later-ordered row came
    earlier) and ``is_point`` (an earlier-ordered row came later).
    """
    sliced = _slices(df, [*group, *order])
    # What follows a row is scanned in falling order: a frame that only grows costs one step per row,
    # one that shrinks is computed anew for each.
    local, falling = (Window.partitionBy("_slice", *group).orderBy(*keys) for keys in (order, [F.desc(c) for c in order]))
    scanned = (sliced.withColumn("_after", F.min(time).over(falling.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_local", F.row_number().over(local) - 1)
               .withColumn("_before", F.max(time).over(local.rowsBetween(Window.unboundedPreceding, -1))))
    summary = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_min"), F.max(time).alias("_max"))
    earlier, later = (Window.partitionBy(*group).orderBy(slices).rowsBetween(Window.unboundedPreceding, -1) for slices in ("_slice", F.desc("_slice")))
    carried = summary.select(
        "_slice", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("group_size"),
        F.min("_min").over(later).alias("_later_min"), F.max("_max").over(earlier).alias("_earlier_max"))
    marked = scanned.join(carried, ["_slice", *group]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("rank"), "group_size",
        F.coalesce(F.least("_after", "_later_min") < F.col(time), F.lit(False)).alias("is_late"),
        F.coalesce(F.greatest("_before", "_earlier_max") > F.col(time), F.lit(False)).alias("is_point"))
    return marked.where(F.col("is_late") | F.col("is_point"))


def dominating_min(df: DataFrame, group: Sequence[str], order: Sequence[str], time: str,
                   value: str, row_id: str) -> DataFrame:
    """Per row: min ``value`` over rows of its group with larger ``order`` and smaller ``time``.

    Returns ``row_id`` and ``dominating_min`` for rows that have such rows.  Two running scans
    first leave only rows that can be one or the other, so a feed mostly in order costs little more.
    """
    own = list(dict.fromkeys([row_id, value]))  # may be one column
    ranked = out_of_order(df.select(*group, *order, time, *own), group, order, time)
    # A level for each bit of a rank: two rows meet at the highest bit in which their ranks differ.
    exploded = (ranked.select("*", F.explode(F.expr("sequence(0, cast(ceil(log2(group_size)) as int) - 1)")).alias("_level"))
                .withColumn("_bit", F.expr("shiftright(rank, _level) & 1"))
                .select(*group, time, *own, "_level", F.expr("shiftright(rank, _level + 1)").alias("_pair"),
                        F.explode(F.expr("filter(array(if(is_late and _bit = 0, false, null), if(is_point and _bit = 1, true, null)), p -> p is not null)"))
                        .alias("is_point")))
    scanned = strict_prefix_min(exploded, [*group, "_level", "_pair"], time, value)
    return (scanned.where(~F.col("is_point") & F.col("prefix_min").isNotNull())
            .groupBy(row_id).agg(F.min("prefix_min").alias("dominating_min")))
