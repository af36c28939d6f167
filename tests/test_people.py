"""Master records, recovered ids, cohort periods and exported files against plain loops over the typed rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.operators.people import master_records
from campusflow.plans import table_jobs
from campusflow.sources import intake

from .compare import as_bag, norm
from .conftest import data_dir


@pytest.fixture(scope="module")
def typed(spark):
    lines = intake.read_lines(spark, f"{data_dir('odd')}/student_lines.parquet")
    rows = intake.typed_lines(intake.parse_lines(lines), ("src_path", "line_no", "line_id")).collect()
    return sorted(rows, key=lambda r: (r.src_path, r.line_no, r.line_id))


def test_cohort_periods(spark, typed):
    at_end = defaultdict(dict)  # id -> day -> GPA at the end of the day
    for row in typed:
        at_end[row.id][row.src_path.split("dt=")[1][:10]] = row.gpa
    inside = {"honor_list": lambda g: g > 3.5, "passed_students": lambda g: g >= 1.5, "failed_students": lambda g: g < 1.5,
              "scholarship1_recipients": lambda g: 3.5 <= g <= 3.64, "scholarship2_recipients": lambda g: g > 3.64}
    want = []
    for key, days in at_end.items():
        for cohort, holds in inside.items():
            since = None
            for day, gpa in sorted(days.items()):
                if holds(gpa) and since is None:
                    since = day
                elif not holds(gpa) and since is not None:
                    want.append((key, cohort, since, day))
                    since = None
            if since is not None:
                want.append((key, cohort, since, None))
    got = table_jobs.cohort_periods(spark, data_dir("odd")).select("id", "cohort", F.col("from_day").cast("string"), F.col("to_day").cast("string"))
    assert as_bag(got.collect()) == as_bag(want)


def test_recovered_ids(spark, typed):
    def person(row):
        name, city = ((row[c] or "").lower().strip(" ") for c in ("name", "city"))
        return (name, city, row.age) if name and city and row.age not in (None, -1) else None

    ids = defaultdict(set)
    for row in typed + spark.read.parquet(f"{data_dir('odd')}/student_store.parquet").collect():
        if row.id != -1 and person(row):
            ids[person(row)].add(row.id)
    want = []
    for row in typed:
        if row.id == -1:
            found = ids.get(person(row), set())
            want.append((row.line_id, len(found), min(found) if len(found) == 1 else None))
    assert as_bag(table_jobs.recover_lost_ids(spark, data_dir("odd")).collect()) == as_bag(want)


def test_master_record_keeps_readable_values(spark):
    rows = [  # made up for the test
        (1, '{"id": 1, "name": "Ada", "age": 20, "GPA": 3.5, "scores": [{"subject": "x", "score": 1}], "languages": ["b", "a", "b"]}'),
        (2, '{"id": 1, "name": null, "age": "21", "GPA": -1, "scores": [3], "languages": [], "city": "Rome"}'),
        (3, '{"id": 1, "name": "", "grades": {"x": 1}}'), (4, '{"id": -1, "name": "nobody"}'), (5, '{"name": "nobody"}'), (6, '[1]'), (7, '{"id": 2}')]
    records = spark.createDataFrame(rows, "place int, line string").select("place", F.parse_json("line").alias("record"))
    got = {r.id: r.asDict() for r in master_records(records, ["place"]).collect()}
    default = {c: {"int": -1, "string": "", "float": -1.0, "string_set": []}.get(S.FIELD_BY_COLUMN[c].kind, {}) for c in S.RECORD_COLUMNS}
    assert got == {1: default | {"id": 1, "age": 20, "scores": {"x": 1}, "city": "Rome"}, 2: default | {"id": 2}}


def test_master_records_of_three_feeds(spark, typed):
    got = {r.id: r for r in table_jobs.student_master_record(spark, data_dir("odd")).collect()}
    files = table_jobs.typed_records_from_files(spark, data_dir("odd")).collect()
    landed = intake.body_lines(spark.read.parquet(f"{data_dir('odd')}/landing_files.parquet"))
    raw = intake.typed_lines(intake.parse_lines(landed), ("src_path", "line_no")).collect()
    latest = {}
    for path, place, row in ([(r.src_path, (r.line_no, r.line_id), r) for r in typed] + [(r.batch_path, (r.position, 0), r) for r in files]
                             + [(r.src_path, (r.line_no, 0), r) for r in raw]):
        at = path.split("students/")[-1].split("dt=")[-1][:10], path, place
        latest[row.id] = max(latest.get(row.id, (("",),)), (at, row), key=lambda x: x[0])
    assert set(got) == set(latest) - {-1}
    for key, row in got.items():
        last = latest[key][1]
        for column in S.RECORD_COLUMNS:  # what the latest record holds beside defaults was readable
            if last[column] not in (-1, "", -1.0, [], {}):
                assert norm(row[column]) == norm(last[column])


def test_exported_files_restore_the_students(spark):
    store = spark.read.parquet(f"{data_dir('odd')}/student_store.parquet").collect()
    kept = {}
    for row in store:
        rank = (-(row.year_of_study or 0), -(math.inf if row.gpa is not None and math.isnan(row.gpa) else row.gpa or 0.0), row.name is not None, row.name or "")
        kept[row.id] = min(kept.get(row.id, (rank, row)), (rank, row), key=lambda x: x[0])
    want = []
    for _, row in kept.values():
        out = []
        for column in S.RECORD_COLUMNS:
            value, kind = row[column], S.FIELD_BY_COLUMN[column].kind
            if kind == "string_set":
                value = sorted({v for v in value or [] if v is not None})
            elif kind in ("int", "string"):
                value = value if value is not None else -1 if kind == "int" else ""
            elif kind == "float":
                value = value if value is not None and math.isfinite(value) else -1.0
            else:
                value = {k: v for k, v in (value or {}).items() if v is not None}
            out.append(value)
        want.append(out)
    assert as_bag(table_jobs.export_student_files(spark, data_dir("odd")).collect()) == as_bag(want)
