"""Tables that a job writes between its steps, in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from campusflow.session import new_work_dir

BATCH_ROWS = 1000


def staged(df: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage: a lost executor costs its running tasks only, and several
    readers don't repeat the work.  Python functions get ``BATCH_ROWS`` rows at a time
    here, which bounds their memory where texts are long.
    """
    spark, rows = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, before = new_work_dir(spark, label), spark.conf.get(rows)
    spark.conf.set(rows, BATCH_ROWS)
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(rows, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, *key: str) -> list[Row]:
    """At most ``rows`` rows, those with the smallest hashes of ``key``; the same for equal tables."""
    place = F.xxhash64(F.lit("sample"), *key)
    share = min(1.0, 1.5 * rows / max(df.count(), 1) + 1e-6)
    near = df.withColumn("_place", place).where(F.pmod("_place", F.lit(1 << 40)) < int(share * (1 << 40)))
    return near.orderBy(F.pmod("_place", F.lit(1 << 40)), *key).limit(rows).drop("_place").collect()
