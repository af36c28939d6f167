"""Intake scans: JSON Lines and JSON-array export files -> typed student records.

Lines and export bodies are plain text columns.  Each is parsed once into a
variant (``try_parse_json``); classification, typing and auditing all reuse that
one parsed value.  A JSON object with a repeated key keeps the last value
(session setting applied by :func:`campusflow.session.configure`).

Validity is strict: the parser must accept the text and the text must end where
its root value ends (the parser alone accepts a valid prefix followed by stray
text).  Blank and malformed lines are quarantined; valid JSON that is not an object
still yields a record, with every field at its default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.functions import json_values as J
from campusflow.functions.scores import pairs_to_map, score_pairs_checked, scores_or_empty
from campusflow.session import configure

JSON_WS = " \t\r\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an intake-lines table with its fixed schema (no inference)."""
    configure(spark)
    return spark.read.schema(S.LINES_SCHEMA).parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read an export-files table (one row per file, whole body as text)."""
    configure(spark)
    return spark.read.schema(S.BATCHES_SCHEMA).parquet(path)


def decoded_path(path: str) -> Column:
    """A path column without URL escapes, so that paths sort by their own characters."""
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


def file_path() -> Column:
    """The path of the row's file as it is written."""
    return decoded_path("_metadata.file_path")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of small JSON-array files: one row per file with its path, whole text and modification time.

    A file has to fit in memory; :mod:`campusflow.sources.array_files` reads files of any size.
    """
    configure(spark)
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(file_path().alias("batch_path"), F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").alias("received_at"))


def place_in_file() -> Column:
    """An order key of a text row within its file: increasing with position, not consecutive.

    It adds a row's place in its block of the file to twice the byte at which that block begins: a
    block has fewer rows than twice its bytes, so no task has to see a whole file.
    """
    return F.col("_metadata.file_block_start") * 2 + F.monotonically_increasing_id() % F.lit(1 << 33)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw ``.jsonl`` landing files as intake lines; only a line feed ends a line.

    ``line_no`` is an order key within each file (see :func:`place_in_file`), so files may be of any size.
    """
    configure(spark)
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        file_path().alias("src_path"),
        place_in_file().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    return raw.select(F.xxhash64("src_path", "line_no").alias("line_id"), "src_path", "line_no", "line", "received_at")


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WS))


def first_char(text: Column) -> Column:
    """First character after JSON white space: tells the root kind of valid JSON text."""
    return F.substring(_trimmed(text), 1, 1)


def _seal(text: Column) -> Column:
    """A number that follows from the text: found behind a parsed value, it shows that the value ends there."""
    return F.xxhash64(text).cast("string")


def parse_json_text(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one valid JSON value, else NULL.

    The parser accepts a valid value followed by anything.  Parsed as the first of two
    elements, with the text's seal as the second, the value has to end where the text does.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]")))
    sealed = F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _seal(text), F.try_variant_get(v, "$[0]", "variant")))
    return F.element_at(sealed, 1)


def parse_json_array(text: Column) -> Column:
    """Elements of ``text`` as variants when it is exactly one valid JSON array, else NULL.

    Each element is parsed on its own, so a file may be of any size.
    """
    body = _trimmed(text)
    opened = F.substring(body, F.lit(1), F.length(body) - 1)
    sealed = F.from_json(F.concat(opened, F.lit(","), _seal(text), F.lit("]")), "array<variant>")
    whole = F.transform(F.array(sealed), lambda a: F.when(
        F.try_variant_get(F.try_element_at(a, F.lit(-1)), "$", "string") == _seal(text), F.slice(a, F.lit(1), F.size(a) - 1)))
    return (F.when(body.rlike(r"^\[[ \t\r\n]*\]$"), F.array().cast("array<variant>"))
            .when(body.startswith("[") & body.endswith("]"), F.element_at(whole, 1)))


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``record`` (variant or NULL) and ``bad_reason`` (blank / malformed / NULL)."""
    configure(lines.sparkSession)
    parsed = lines.withColumn("record", parse_json_text(F.col("line")))
    return parsed.withColumn(
        "bad_reason",
        F.when(is_blank(F.col("line")), F.lit("blank"))
         .when(F.col("record").isNull(), F.lit("malformed")))


def keep_where(df: DataFrame, condition: Column, column: str) -> DataFrame:
    """Rows where ``condition`` holds, computed without re-evaluating ``column``.

    A plain filter on a condition derived from an expensive column (the parsed
    record) is pushed below the projection that computes it, so the parse would
    run twice, and before any repartition.  Exploding a one-element array keeps the
    filter above: the parse runs once, where it was placed.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.when(condition, F.array(F.col(column)))).alias(column))


def quarantined(parsed_lines: DataFrame) -> DataFrame:
    """Lines that are not a record source, with the reason."""
    bad = keep_where(parsed_lines.select("line_id", "src_path", "line_no", "bad_reason"),
                     F.col("bad_reason").isNotNull(), "bad_reason")
    return bad.select("line_id", "src_path", "line_no", F.col("bad_reason").alias("reason"))


def valid_records(parsed_lines: DataFrame) -> DataFrame:
    return keep_where(parsed_lines, F.col("bad_reason").isNull(), "record")


def typed_value(kind: str, v: Column) -> Column:
    """``v`` typed as a record field of ``kind`` (int, string, float, maps, sets, scores)."""
    if kind == "int":
        return J.int_or_default(v)
    if kind == "string":
        return J.string_or_default(v)
    if kind == "float":
        return J.float_or_default(v)
    if kind == "string_map":
        return J.string_map_or_empty(v)
    if kind == "int_map":
        return J.int_map_or_empty(v)
    if kind == "string_set":
        return J.string_set_or_empty(v)
    if kind == "scores":
        return scores_or_empty(v)
    raise ValueError(kind)


def readable_value(kind: str, v: Column) -> Column:
    """``v`` typed as a record field of ``kind``; NULL where the typing rules don't accept it."""
    if kind == "string":
        return F.when(J.is_string(v), F.try_variant_get(v, "$", "string"))
    if kind == "float":
        return F.when(J.is_number(v), F.try_variant_get(v, "$", "float"))
    checked = {"int": J.json_int, "string_map": J.string_map_checked, "int_map": J.int_map_checked,
               "string_set": J.string_set_checked, "scores": lambda x: pairs_to_map(score_pairs_checked(x))}
    return checked[kind](v)


def body_lines(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Lines of files held as rows (``path``, ``body``); only a line feed ends a line."""
    return files.select(F.col(path).alias("src_path"), F.posexplode(F.split("body", "\n")).alias("line_no", "line"))


def field_columns(record_col: str = "record") -> list[Column]:
    """The 16 fields of a parsed record as variants named ``_v_<column>``."""
    values = J.fields(F.col(record_col), [f.json_key for f in S.FIELDS])
    return [value.alias(f"_v_{f.column}") for f, value in zip(S.FIELDS, values)]


def typed_columns() -> list[Column]:
    """Typed record columns (stored order) from the ``_v_<column>`` variants."""
    return [typed_value(S.FIELD_BY_COLUMN[c].kind, F.col(f"_v_{c}")).alias(c) for c in S.RECORD_COLUMNS]


def type_records(df: DataFrame, keep: list[str], record_col: str = "record") -> DataFrame:
    """Typed 16-column records, keeping the ``keep`` columns in front.

    The fields are taken out of the record in a projection of their own, so each is read once
    per row: a later projection that refers to an expensive column twice is not merged into
    the one producing it.
    """
    return df.select(*keep, *field_columns(record_col)).select(*keep, *typed_columns())


def typed_lines(parsed_lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One typed record per valid-JSON line."""
    return type_records(valid_records(parsed_lines), list(keep))


# --- JSON-array export files -------------------------------------------------------

def parse_batches(batches: DataFrame) -> DataFrame:
    """Adds ``elements`` (variants, NULL unless the body is an array) and ``status`` (ok / empty / malformed / not_array)."""
    configure(batches.sparkSession)
    body = F.col("body")
    parsed = batches.withColumn("elements", parse_json_array(body))
    other = F.when(first_char(body) != "[", parse_json_text(body))
    return parsed.withColumn(
        "status",
        F.when(is_blank(body), F.lit("empty"))
         .when(F.col("elements").isNotNull(), F.lit("ok"))
         .when(other.isNotNull(), F.lit("not_array"))
         .otherwise(F.lit("malformed")))


def rejected_files(parsed_batches: DataFrame) -> DataFrame:
    bad = keep_where(parsed_batches.select("batch_path", "status"), F.col("status") != "ok", "status")
    return bad.select("batch_path", F.col("status").alias("reason"))


def array_elements(parsed_batches: DataFrame, keep: tuple[str, ...] = ("batch_path",)) -> DataFrame:
    """One row per element of every array file: ``keep`` columns, ``position``, ``element``."""
    return parsed_batches.select(*keep, F.posexplode("elements").alias("position", "element")).withColumn(
        "position", F.col("position").cast("long"))


def typed_elements(parsed_batches: DataFrame) -> DataFrame:
    """Typed 16-column record per array element, keyed by (batch_path, position)."""
    elements = array_elements(parsed_batches)
    return type_records(elements, ["batch_path", "position"], record_col="element")
