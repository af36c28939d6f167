"""Cohort properties over generated GPAs, and the shape of the physical plans."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.operators import cohorts as C
from campusflow.plans import table_jobs

from .conftest import data_dir


def _f32(x):
    return struct.unpack("<f", struct.pack("<f", x))[0]


GPAS = st.one_of(
    st.sampled_from([3.5, 3.64, 3.6400001, 1.5, 1.49, -1.0, 0.0, 4.0, 3.63, float("nan")]),
    st.floats(min_value=-5, max_value=6, allow_nan=False, width=32),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(-1, 7), GPAS), min_size=1, max_size=60))
def test_cohort_properties(spark, rows):
    df = spark.createDataFrame([(i, y, _f32(g), f"n{i}") for i, y, g in rows],
                               "id int, year_of_study int, gpa float, name string")
    sizes = {c: C.cohort_members(df, c).count() for c in S.COHORTS}
    known = df.where(~F.isnan("gpa")).count()
    assert sizes["passed_students"] + sizes["failed_students"] == known
    flags = C.cohort_flags(df).collect()
    for r in flags:
        if r.gpa != r.gpa:
            assert not any([r.honor, r.passed, r.failed, r.scholarship33, r.scholarship50])
            continue
        assert r.passed != r.failed
        assert not (r.scholarship33 and r.scholarship50)
        assert (r.scholarship33 or r.scholarship50) == (float(r.gpa) >= 3.5)
        assert (not r.scholarship50) or r.honor
        assert (not r.honor) or r.passed
    counts = C.students_per_year(df).collect()
    assert sum(r.students_count for r in counts) == len(rows)
    assert [r.year_of_study for r in counts] == sorted(r.year_of_study for r in counts)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    base = sorted(map(tuple, table_jobs.passed_students(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, table_jobs.passed_students(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_prune_columns(spark):
    folder = data_dir("sf0.01")
    for name in ("honor_list", "typed_records_from_lines", "students_per_academic_year",
                 "duplicate_id_versions", "json_array_elements"):
        plan = _plan(getattr(table_jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    # The cohort scan reads only the four columns it needs.
    assert "struct<id:int,year_of_study:int,gpa:float,name:string>" in _plan(table_jobs.honor_list(spark, folder))


def test_year_count_has_partial_aggregate(spark):
    plan = _plan(table_jobs.students_per_academic_year(spark, data_dir("sf0.01")))
    assert "partial_count" in plan


def test_latest_per_key_combines_before_shuffle(spark):
    plan = _plan(table_jobs.latest_record_per_id_year(spark, data_dir("sf0.01")))
    assert "partial_max_by" in plan
