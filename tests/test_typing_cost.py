"""A JSON collection is read once, however many checks its values pass."""

import re

import pytest
from pyspark.sql import functions as F

from campusflow.functions import json_values as J
from campusflow.functions.scores import score_pairs_checked


def _reads(spark, capsys, typed) -> int:
    values = spark.createDataFrame([("{}",)], "text string").select(F.parse_json("text").alias("v"))
    values.select(typed(F.col("v")).alias("typed")).explain(extended=True)
    analyzed = capsys.readouterr().out.partition("== Analyzed Logical Plan ==")[2]
    return len(re.findall(r"\bv#\d+", next(line for line in analyzed.splitlines() if "AS typed#" in line)))


@pytest.mark.parametrize("typed", [J.string_map_checked, J.int_map_checked, J.string_set_checked])
def test_maps_and_sets_are_read_once(spark, capsys, typed):
    assert _reads(spark, capsys, typed) == 1


def test_scores_are_read_once(spark, capsys):
    assert _reads(spark, capsys, score_pairs_checked) == 1


def test_values_of_one_type_are_read_at_once(spark, monkeypatch):
    """Checking each value on its own takes most of the time of typing a record."""
    def one_by_one(_value):
        return F.raise_error(F.lit("checked one by one")).cast("string")

    monkeypatch.setattr(J, "_json_string", one_by_one)
    monkeypatch.setattr(J, "json_int", lambda value: one_by_one(value).cast("int"))
    typed = spark.createDataFrame([('{"Art": "A", "Fine Art": "B"}', '{"rent": 5}', '["b", "a", "b"]')], "texts string, amounts string, names string").select(
        J.string_map_checked(F.parse_json("texts")), J.int_map_checked(F.parse_json("amounts")), J.string_set_checked(F.parse_json("names")))
    assert tuple(typed.first()) == ({"Art": "A", "Fine Art": "B"}, {"rent": 5}, ["a", "b"])


def test_odd_values_among_others_of_one_type(spark):
    texts = ['{"a": 1, "b": 5000000000}', '{"a": 1, "b": 2.0}', '{"a": 1, "b": null}', '{"a: BIGINT, b": "x", "c": 1}', "{}", "[]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", J.int_map_checked(F.parse_json("text")).alias("m"))
    assert [r.m for r in rows.orderBy("n").collect()] == [None, {"a": 1, "b": 2}, None, None, {}, None]
    lists = ['[{"subject": "a", "score": 1}, null]', '[{"subject": "a", "score": 5000000000}, {"score": 2}]', '[{"subject": "a", "score": "7"}]']
    rows = spark.createDataFrame(list(enumerate(lists)), "n int, text string").select("n", score_pairs_checked(F.parse_json("text")).alias("p"))
    assert [r.p for r in rows.orderBy("n").collect()] == [None, [("a", -1), ("", 2)], [("a", -1)]]
