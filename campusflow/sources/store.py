"""Reading the stored student table the way the analytics see it.

Other writers may leave nulls in the base table.  The analytics reader turns a
null int into 0, a null GPA into 0.0 and a null collection into an empty one,
while null text stays null.  The cohort jobs then keep one row per id: the one
with the highest year (ties: larger GPA, then smaller name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schema as S


def read_store(spark: SparkSession, path: str, columns: tuple[str, ...] = S.RECORD_COLUMNS) -> DataFrame:
    """Stored student rows (only ``columns`` are read from the files)."""
    return spark.read.parquet(path).select(*columns)


def _scan_column(c: str):
    kind = S.FIELD_BY_COLUMN[c].kind
    col = F.col(c)
    if kind == "int":
        return F.coalesce(col, F.lit(0)).alias(c)
    if kind == "float":
        return F.coalesce(col, F.lit(0.0).cast("float")).alias(c)
    if kind == "string":
        return col.alias(c)
    empty = (F.array() if kind == "string_set" else F.create_map()).cast(S.SPARK_TYPES[kind])
    return F.coalesce(col, empty).alias(c)


def scan_store(store: DataFrame, as_stored: tuple[str, ...] = ()) -> DataFrame:
    """Every stored row, nulls replaced as the analytics reader sees them, except in the ``as_stored`` columns."""
    return store.select(*[F.col(c) if c in as_stored else _scan_column(c) for c in store.columns if c in S.FIELD_BY_COLUMN])


def one_row_per_id(scanned: DataFrame) -> DataFrame:
    """Keep each id's row with the highest year (ties: larger GPA, then smaller name).

    Uses ``min_by`` so a hot id is reduced map-side before the shuffle instead of
    being collected into one window partition.
    """
    others = [c for c in scanned.columns if c != "id"]
    rank = F.struct(
        (-F.col("year_of_study").cast("long")).alias("y"),
        (-F.col("gpa").cast("double")).alias("g"),
        F.col("name").alias("n"),
    )
    best = F.min_by(F.struct(*[F.col(c) for c in others]), rank).alias("best")
    return scanned.groupBy("id").agg(best).select("id", *[F.col(f"best.{c}").alias(c) for c in others])


def current_students(spark: SparkSession, path: str,
                     columns: tuple[str, ...] = ("id", "name", "year_of_study", "gpa"),
                     as_stored: tuple[str, ...] = ()) -> DataFrame:
    """One scanned row per id with the given columns; the cohort jobs' input.

    ``as_stored`` columns come along with their nulls.
    """
    return one_row_per_id(scan_store(read_store(spark, path, columns + as_stored), as_stored))


def stored_students(store: DataFrame) -> DataFrame:
    """The row of each id that :func:`one_row_per_id` keeps, with its nulls."""
    whole = F.struct(*[F.col(c) for c in store.columns]).alias("whole")
    scanned = store.select("id", _scan_column("year_of_study"), _scan_column("gpa"), "name", whole)
    return one_row_per_id(scanned).select("whole.*")
