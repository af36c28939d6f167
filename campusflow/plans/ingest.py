"""The ingest job: raw JSON intake -> the keyed, typed student base table.

Lines (JSON Lines) or export files (JSON arrays) are parsed once and staged as
typed rows together with each line's order key and quarantine reason.  Bad input
goes to a side table instead of aborting the run; every good record is typed with
the per-field defaults; the latest record per key (largest order key, not arrival
time) then replaces the stored rows with that key while every other stored row is
kept.  Re-running with the same input leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.operators.latest import latest_per_key
from campusflow.sources import array_files as AF
from campusflow.sources import intake as I
from campusflow.sources.keyed_table import KeyedTable

LINE_ORDER = ("src_path", "line_no")
FILE_ORDER = ("batch_path", "position")


def _fresh(path: str) -> str:
    """A new folder name next to ``path``: staged output never replaces earlier files."""
    return f"{path}-{uuid.uuid4().hex[:8]}"


def stage_lines(spark: SparkSession, lines: DataFrame, staging_path: str) -> DataFrame:
    """Parse and type every line once; write the result and return it read back.

    The staged table carries the order key, the quarantine reason (NULL for good
    lines) and the 16 typed columns (NULL for bad lines).  It is partitioned by
    ``quarantined``, so ``<staging_path>/quarantined=true`` is the quarantine table
    and readers of good records skip it by partition pruning.  Writing it cuts the
    lineage, so the later steps neither re-parse nor depend on the raw scan.
    """
    parsed = I.parse_lines(lines)
    fields = parsed.select("line_id", "src_path", "line_no", "received_at", "bad_reason",
                           *I.field_columns())
    typed = fields.select("line_id", "src_path", "line_no", "received_at", "bad_reason",
                          *[F.when(F.col("bad_reason").isNull(), c).alias(n)
                            for c, n in zip(I.typed_columns(), S.RECORD_COLUMNS)],
                          F.col("bad_reason").isNotNull().alias("quarantined"))
    path = _fresh(staging_path)
    typed.write.partitionBy("quarantined").parquet(path)
    # The schema is given so an empty intake (no partition folders) still reads back.
    return spark.read.schema(typed.schema).parquet(path)


def latest_from_lines(staged: DataFrame, key: Sequence[str] = ("id",), keep_order: bool = False) -> DataFrame:
    good = staged.where(~F.col("quarantined")).select(*LINE_ORDER, *S.RECORD_COLUMNS)
    return latest_per_key(good, key, LINE_ORDER, keep_order=keep_order)


def quarantine_rows(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("quarantined"))
            .select("line_id", "src_path", "line_no", F.col("bad_reason").alias("reason")))


def ingest_lines(spark: SparkSession, lines: DataFrame, table: KeyedTable, work_dir: str,
                 base: DataFrame | None = None) -> DataFrame:
    """Load intake lines into ``table`` (upsert by ``table.key``); returns the table.

    ``base`` optionally supplies the stored rows to merge into (default: the
    table's current version).  Quarantined lines stay in the staged table under
    ``<work_dir>/staged_lines-*/quarantined=true`` (see :func:`quarantine_rows`).
    """
    staged = stage_lines(spark, lines, f"{work_dir}/staged_lines")
    latest = latest_from_lines(staged, table.key)
    if base is None:
        table.upsert(latest)
    else:
        table.commit(table.merged(latest, base=base))
    return table.read()


def stage_files(spark: SparkSession, batches: DataFrame, staging_path: str) -> tuple[DataFrame, DataFrame]:
    """Type every element of every array file; returns (typed elements, file statuses).

    Files are parsed once.  A file without elements leaves one row, which carries its status.
    """
    parsed = I.parse_batches(batches).select("batch_path", "status", F.posexplode_outer("elements").alias("position", "element"))
    placed = parsed.withColumn("position", F.col("position").cast("long"))
    path = _fresh(staging_path)
    I.type_records(placed, ["batch_path", "status", "position"], record_col="element").write.parquet(path)
    staged = spark.read.parquet(path)
    return staged.where(F.col("position").isNotNull()).drop("status"), staged.select("batch_path", "status")


def stage_array_files(spark: SparkSession, folder: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type every element of the JSON-array files under ``folder``; returns (typed elements, file statuses).

    Files may be of any size.  ``position`` increases with an element's place in its file.
    """
    segments = AF.scan_array_files(spark, folder, _fresh(f"{work_dir}/file_pieces"))
    placed = segments.select("batch_path", "kind", "segment", F.posexplode_outer("elements").alias("place", "element"))
    path = _fresh(f"{work_dir}/staged_files")
    # An element takes two bytes at least, so places never reach the next segment.
    position = F.when(F.col("place").isNotNull(), F.col("segment") + F.col("place")).alias("position")
    I.type_records(placed.select("batch_path", "kind", position, "element"), ["batch_path", "kind", "position"], record_col="element").write.parquet(path)
    staged = spark.read.parquet(path)
    statuses = AF.file_statuses(spark, folder, staged.select("batch_path", "kind"))
    rejected = statuses.where(F.col("status") != "ok")
    elements = staged.where(F.col("position").isNotNull()).drop("kind").join(rejected, "batch_path", "left_anti")
    return elements, statuses


def _load_elements(elements: DataFrame, files: DataFrame, table: KeyedTable, work_dir: str) -> DataFrame:
    """Write rejected files to a side table and upsert the latest element per key; returns the table."""
    (files.where(F.col("status") != "ok").select("batch_path", F.col("status").alias("reason"))
     .write.parquet(_fresh(f"{work_dir}/rejected_files")))
    table.upsert(latest_per_key(elements, table.key, FILE_ORDER))
    return table.read()


def ingest_files(spark: SparkSession, batches: DataFrame, table: KeyedTable, work_dir: str) -> DataFrame:
    """Load JSON-array export files into ``table``; rejected files go to a side table."""
    return _load_elements(*stage_files(spark, batches, f"{work_dir}/staged_files"), table, work_dir)


def base_table(spark: SparkSession, path: str, key: Sequence[str] = ("id",)) -> KeyedTable:
    return KeyedTable(spark, path, key, S.RECORD_SCHEMA, by_changes=True)


def ingest_lines_from_path(spark: SparkSession, input_path: str, table_path: str,
                           key: Sequence[str] = ("id",), work_dir: str | None = None) -> DataFrame:
    """Ingest an intake-lines table at ``input_path`` into the keyed table at ``table_path``."""
    table = base_table(spark, table_path, key)
    work = work_dir or f"{table_path}/_work/{uuid.uuid4().hex[:12]}"
    return ingest_lines(spark, I.read_lines(spark, input_path), table, work)


def ingest_landing_folder(spark: SparkSession, folder: str, table_path: str,
                          key: Sequence[str] = ("id",), work_dir: str | None = None) -> DataFrame:
    """Ingest a folder of raw ``.jsonl`` files into the keyed table at ``table_path``.

    Quarantined lines, with their file and reason, are under ``<work_dir>/staged_lines-*/quarantined=true``.
    """
    work = work_dir or f"{table_path}/_work/{uuid.uuid4().hex[:12]}"
    return ingest_lines(spark, I.read_landing_files(spark, folder), base_table(spark, table_path, key), work)


def ingest_export_folder(spark: SparkSession, folder: str, table_path: str,
                         key: Sequence[str] = ("id",), work_dir: str | None = None) -> DataFrame:
    """Ingest a folder of JSON-array files of any size into the keyed table at ``table_path``.

    Rejected files, with the reason, are under ``<work_dir>/rejected_files-*``.
    """
    work = work_dir or f"{table_path}/_work/{uuid.uuid4().hex[:12]}"
    return _load_elements(*stage_array_files(spark, folder, work), base_table(spark, table_path, key), work)
