"""One person behind many records: master records from all feeds, and records that lost their id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.functions.scores import first_per_subject_map, score_pairs_checked, sorted_last_first
from campusflow.sources import intake as I

PERSON = ("name", "city", "age")


def _default(column: str) -> Column:
    kind = S.FIELD_BY_COLUMN[column].kind
    value = {"int": F.lit(S.INT_DEFAULT), "string": F.lit(S.STRING_DEFAULT), "float": F.lit(S.GPA_DEFAULT),
             "string_set": F.array()}.get(kind, F.create_map())
    return value.cast(S.SPARK_TYPES[kind])


def master_records(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per id; each field comes from the id's latest ``record`` in which it is readable.

    ``records`` has parsed JSON in ``record``; later means a larger ``order``.  A field that no record
    has readable takes its default.  Records without a valid id, or with -1, are left out.
    Each field is an aggregate of its own, so an id with many records is reduced before the shuffle.
    """
    fields = records.select(F.struct(*order).alias("_order"), *I.field_columns())
    paired = fields.withColumn("_v_scores", sorted_last_first(score_pairs_checked(F.col("_v_scores"))))
    readable = paired.select("_order", *[
        (first_per_subject_map(F.col("_v_scores")) if c == "scores" else I.readable_value(S.FIELD_BY_COLUMN[c].kind, F.col(f"_v_{c}"))).alias(c)
        for c in S.RECORD_COLUMNS]).where(F.col("id") != S.INT_DEFAULT)
    latest = [F.coalesce(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))), _default(c)).alias(c)
              for c in S.RECORD_COLUMNS if c != "id"]
    return readable.groupBy("id").agg(*latest)


def _described(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the person's name, city and age in comparable form; what isn't known is null."""
    text = [F.nullif(F.btrim(F.lower(c), F.lit(" ")), F.lit("")).alias(c) for c in PERSON[:2]]
    return rows.select(*keep, *text, F.nullif(F.col("age"), F.lit(S.INT_DEFAULT)).alias("age"))


def ids_per_person(known: DataFrame) -> DataFrame:
    """How many ids have a record with the same name, city and age (``candidates``), and the smallest of them."""
    people = _described(known.where(F.col("id") != S.INT_DEFAULT), "id").dropna()
    return people.distinct().groupBy(*PERSON).agg(F.count("*").alias("candidates"), F.min("id").alias("_id"))


def recovered_ids(lost: DataFrame, people: DataFrame) -> DataFrame:
    """Per lost record its number of ``candidates`` in :func:`ids_per_person`, and the id if there is exactly one.

    Write ``people`` before: Spark splits a frequent person among the lost records only then.
    """
    found = _described(lost, "line_id").join(people, list(PERSON), "left")
    return found.select("line_id", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
                        F.when(F.col("candidates") == 1, F.col("_id")).alias("recovered_id"))
