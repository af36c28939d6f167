"""GPA text rendering and approximate quantiles checked against exact computations."""

import numpy as np
from pyspark.sql import functions as F

from campusflow.functions.text import float_text
from campusflow.plans import table_jobs

from .conftest import data_dir


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.uniform(-10, 10, 2000), [0.0, -1.0, 3.0, 3.64, 1.5, 4.0, 0.1, 123.25]])
    values = values.astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "g float")
    got = [r.t for r in df.select(float_text(F.col("g")).alias("t")).collect()]
    for v, text in zip(values, got):
        want = np.format_float_positional(v, unique=True, trim="0")
        assert text == want, (float(v), text, want)
        assert np.float32(text) == v


def test_float_text_nan(spark):
    df = spark.createDataFrame([(float("nan"),)], "g float")
    assert df.select(float_text(F.col("g"))).first()[0] == "NaN"


def test_gpa_quantiles_meet_rank_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r.year_of_study: r for r in table_jobs.approx_gpa_quantiles_per_year(spark, folder).collect()}
    students = table_jobs.cohort_flags_per_student(spark, folder).where(~F.isnan("gpa")).collect()
    by_year = {}
    for s in students:
        by_year.setdefault(s.year_of_study, []).append(float(np.float32(s.gpa)))
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        row = got[year]
        assert row.students == len(values)
        for p, q in ((0.5, row.gpa_p50), (0.9, row.gpa_p90)):
            assert q in values
            below = sum(v <= q for v in values) / len(values)
            above = sum(v >= q for v in values) / len(values)
            assert below >= p - 0.01 and above >= 1 - p - 0.01
