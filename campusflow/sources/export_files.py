"""Writing students as JSON-array files in the form that the ingest job reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow import schema as S


def _json_value(field: S.Field) -> Column:
    """A stored column as ingest reads it, without nulls inside; a GPA that JSON can't hold is left out."""
    value = F.col(field.column)
    if field.kind == "float":
        wide = value.cast("double")  # every digit of the 32-bit value
        return F.when(~F.isnan(wide) & (F.abs(wide) < float("inf")), wide)
    if field.kind == "string_set":
        return F.filter(value, lambda v: v.isNotNull())
    if field.kind == "scores":
        entries = F.filter(F.map_entries(value), lambda e: e["value"].isNotNull())
        return F.transform(entries, lambda e: F.struct(e["key"].alias("subject"), e["value"].alias("score")))
    if field.kind in ("string_map", "int_map"):
        return F.map_filter(value, lambda _k, v: v.isNotNull())
    return value


def write_array_files(students: DataFrame, folder: str, rows_per_file: int = 10_000) -> None:
    """Write ``students`` to new files under ``folder``, each one JSON array of about ``rows_per_file`` objects.

    Null columns, null map values and null elements are left out.
    """
    files = students.count() // rows_per_file + 1
    record = F.to_json(F.struct(*[_json_value(f).alias(f.json_key) for f in S.FIELDS]))
    arrays = (students.select(F.pmod(F.xxhash64("id"), F.lit(files)).alias("file"), record.alias("record"))
              .groupBy("file").agg(F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")).alias("value")))
    arrays.select("value").write.option("maxRecordsPerFile", 1).text(folder)
