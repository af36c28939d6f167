"""Hand-built intake with odd rows: typing, quarantine, export files and the cohorts.

All records below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.plans import analytics as AN
from campusflow.plans import ingest as IN
from campusflow.plans import table_jobs
from campusflow.session import new_work_dir

from . import typing_model as R
from .compare import as_bag

# An export file exercising the GPA boundaries, wrong types and repeated keys.
EDGE_FILE = """[
  {"id": 1, "name": "Ada", "age": 20, "city": "Northport", "Year Of Study": 2,
   "scores": [{"subject": "Math", "score": 91}, {"subject": "Physics", "score": 84}],
   "grades": {"Math": "A", "Physics": "B"}, "GPA": 3.9, "attendance": 96,
   "family income": 42000, "student expenses": {"books": 120, "rent": 400},
   "siblings": 2, "children": 0, "finished credits": 64,
   "languages": ["English", "Arabic"], "health_conditions": ["Asthma"]},
  {"id": 2, "name": "Ben", "Year Of Study": 1, "GPA": 3.64},
  {"id": 3, "name": "Cy", "Year Of Study": 1, "GPA": 3.63},
  {"id": 4, "name": "Di", "Year Of Study": 2, "GPA": 3.5},
  {"id": 5, "name": "Ed", "Year Of Study": 3, "GPA": 1.5, "age": 19, "age": 21},
  {"id": 6, "name": "Flo", "Year Of Study": 3, "GPA": 1.49},
  {"id": 7, "name": 42, "age": 20.5, "Year Of Study": "2", "GPA": "3.9", "city": null,
   "family income": 3000000000, "grades": {"Math": "A", "Art": 1},
   "student expenses": {"books": 1.5, "rent": 400}, "languages": ["English", null],
   "scores": [{"subject": "Math", "score": 1}, 5]},
  {"id": 8, "name": "Hal", "age": 20.0, "attendance": 9e1, "Year Of Study": 4, "GPA": 3,
   "scores": [{"subject": "Math", "score": 50}, {"subject": "Math", "score": 70},
              {"score": 10}, {"subject": "Art"}],
   "languages": ["French", "Arabic", "French"],
   "health_conditions": ["Migraine", "Asthma", "Migraine"]},
  {"id": 9, "name": "Old", "city": "Southport", "Year Of Study": 4, "GPA": 4.0},
  {"id": 9, "name": "New", "Year Of Study": 5, "GPA": 1.0},
  {"id": 10, "name": "Jo", "Year Of Study": 5, "gpa": 3.8},
  {"name": "No id", "Year Of Study": 1, "GPA": 2.0},
  7
]"""

EXPECTED_COHORTS = {
    "honor_list": {1: 3.9, 2: 3.64, 3: 3.63},
    "passed_students": {1: 3, 2: 3, 3: 3, 4: 3, 5: 1, 8: 3},
    "failed_students": {-1: -1, 6: 1, 7: -1, 9: 1, 10: -1},
    "scholarship1_recipients": {3: 3, 4: 3},
    "scholarship2_recipients": {1: 3, 2: 3},
    "students_per_academic_year": {-1: 2, 1: 2, 2: 2, 3: 2, 4: 1, 5: 2},
}

# Odd intake lines: stray text, numbers in every shape, repeated keys and subjects,
# case variants, non-object roots, blanks and truncation.
EDGE_LINES = [
    '{"id": 11, "GPA": 3.64, "Year Of Study": 2}',
    '{"id": 12} trailing text',
    '{"id": 13, "age": 2e1, "siblings": 20.5, "children": "3", "family income": 3000000000}',
    "   ",
    "",
    '{"id": 14, "name": "cut',
    "null",
    "[]",
    '"x"',
    "true",
    "-0",
    '{"id": 15, "name": "A", "name": "B"}',
    '{"id": 16, "scores": [{"subject": "Math", "score": 1}, {"subject": "Math", "score": 2},'
    ' {"subject": "math", "score": 3}, {"subject": 5, "score": "7"}]}',
    '{"id": 17, "grades": {"M": "A", "M": "B"}, "student expenses": {"a": 12.0, "b": 1, "a": 3}}',
    '{"id": 18, "student expenses": {"a": 12.5}, "grades": {"M": null}}',
    '{"id": 19, "languages": ["b", "a", "b", "B"], "health_conditions": ["x", 1]}',
    '{"id": 20, "GPA": "NaN", "attendance": 1E+1}',
    '{"id": 21.0, "GPA": 2}',
    '{"id": -1, "name": "explicit"}',
    '{"id": 2147483648}',
    '{"id": 1.5}',
    '{"id": "5"}',
    '{"ID": 22, "gpa": 3.9, "Gpa": 2.0, "Year of study": 3}',
    '{"id": 23, "GPA": 12345678901234567890123, "city": "\\u00c5rhus"}',
    '{"id": 24, "GPA": 3.6400001, "languages": "English", "scores": {"subject": "Math"}}',
    '{"id": 25, "GPA": -0.5, "name": "  spaced  ", "advisor_note": "x"}',
    '{"id": 11, "GPA": 1.0, "Year Of Study": 3}',
    '{"id": 26, "Year Of Study": 1, "GPA": 2.0}\t',
    '{"id": 27,, "GPA": 2.0}',
    '{"a":1}{"b":2}',
]

LINE_SCHEMA = "line_id bigint, src_path string, line_no bigint, line string, received_at timestamp"
BATCH_SCHEMA = "batch_path string, body string, received_at timestamp"


@pytest.fixture(scope="module")
def edge_folder(spark):
    folder = new_work_dir(spark, "edge-input")
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)
    lines = [(i, f"landing/students/dt=2026-01-0{5 + i % 3}/batch-{i % 2}.jsonl", i + 1, text,
              t0 + dt.timedelta(minutes=i)) for i, text in enumerate(EDGE_LINES)]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{folder}/student_lines.parquet")
    bodies = [EDGE_FILE, "[]", "", "   ", "null", '{"id": 1}', "[1, 2", ' [ {"id": 3}, [4], "s", null ] ', "7"]
    batches = [(f"exports/students/2026-01-05/export-{i:02d}.json", b, t0) for i, b in enumerate(bodies)]
    spark.createDataFrame(batches, BATCH_SCHEMA).write.parquet(f"{folder}/student_batches.parquet")
    return folder


def _model(lines):
    return [(i, R.parse(t)) for i, t in enumerate(lines)]


def test_edge_lines_typed_like_model(spark, edge_folder):
    want = [(i,) + tuple(R.type_record(v)[c] for c in S.RECORD_COLUMNS)
            for i, (st, v) in _model(EDGE_LINES) if st == "ok"]
    got = table_jobs.typed_records_from_lines(spark, edge_folder).collect()
    assert as_bag(got) == as_bag(want)


def test_edge_lines_quarantine(spark, edge_folder):
    got = {r.line_id: r.reason for r in table_jobs.quarantined_lines(spark, edge_folder).collect()}
    assert got == {1: "malformed", 3: "blank", 4: "blank", 5: "malformed", 28: "malformed", 29: "malformed"}


def test_edge_typing_details(spark, edge_folder):
    rows = {r.line_id: r for r in table_jobs.typed_records_from_lines(spark, edge_folder).collect()}
    assert rows[2].age == 20 and rows[2].siblings == -1 and rows[2].children == -1 and rows[2].income == -1
    assert rows[11].name == "B"
    assert rows[12].scores == {"Math": 2, "math": 3, "": -1}
    assert rows[13].grades == {"M": "B"} and rows[13].student_expenses == {"a": 3, "b": 1}
    assert rows[14].student_expenses == {} and rows[14].grades == {}
    assert rows[15].languages == ["B", "a", "b"] and rows[15].health_conditions == []
    assert rows[16].gpa == -1.0 and rows[16].attendance == 10
    assert rows[17].id == 21
    assert rows[22].id == -1 and rows[22].gpa == -1.0 and rows[22].year_of_study == -1
    assert rows[23].city == "Århus"
    assert rows[24].gpa == pytest.approx(3.6400001, abs=1e-7) and rows[24].languages == [] and rows[24].scores == {}
    assert rows[25].name == "  spaced  "


def test_edge_id_reasons(spark, edge_folder):
    got = {r.reason: r.records for r in table_jobs.id_default_collapse(spark, edge_folder).collect()}
    assert got == {"not_object": 5, "missing": 1, "explicit": 1, "out_of_range": 1,
                   "not_integral": 1, "not_number": 1}


def test_edge_key_case(spark, edge_folder):
    got = {(r.line_id, r.expected_key): r.found_key
           for r in table_jobs.key_case_mismatches(spark, edge_folder).collect()}
    assert got == {(22, "id"): "ID", (22, "GPA"): "Gpa", (22, "Year Of Study"): "Year of study"}


def test_edge_field_audit_sums(spark, edge_folder):
    rows = table_jobs.field_default_audit(spark, edge_folder).collect()
    valid = sum(1 for _, (st, _) in _model(EDGE_LINES) if st == "ok")
    assert len(rows) == 16
    for r in rows:
        assert r.missing + r.null_value + r.wrong_type + r.ok == valid
    by = {r.field: r for r in rows}
    assert by["id"].wrong_type == 3 and by["id"].missing == 6
    assert by["GPA"].wrong_type == 1


def test_edge_export_files(spark, edge_folder):
    got = {r.batch_path[-7:-5]: r.reason for r in table_jobs.rejected_batch_files(spark, edge_folder).collect()}
    assert got == {"02": "empty", "03": "empty", "04": "not_array", "05": "not_array",
                   "06": "malformed", "08": "not_array"}
    stats = {r.batch_path[-7:-5]: (r.status, r.elements, r.objects, r.distinct_ids)
             for r in table_jobs.ingest_file_stats(spark, edge_folder).collect()}
    assert stats["00"] == ("ok", 13, 12, 11)
    assert stats["01"] == ("ok", 0, 0, 0)
    assert stats["07"] == ("ok", 4, 1, 2)
    assert stats["06"] == ("malformed", 0, 0, 0)


def test_edge_file_ingest_and_cohorts(spark, edge_folder):
    work = new_work_dir(spark, "edge-run")
    batches = spark.read.parquet(f"{edge_folder}/student_batches.parquet").where(F.col("body").startswith("[\n"))
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    base = IN.ingest_files(spark, batches, table, work)
    rows = {r.id: r for r in base.collect()}
    assert len(rows) == 11
    assert rows[1].languages == ["Arabic", "English"]
    assert rows[5].age == 21
    r7 = rows[7]
    assert (r7.name, r7.age, r7.year_of_study, r7.gpa, r7.city, r7.income) == ("", -1, -1, -1.0, "", -1)
    assert r7.grades == {} and r7.student_expenses == {} and r7.languages == [] and r7.scores == {}
    r8 = rows[8]
    assert (r8.age, r8.attendance, r8.gpa) == (20, 90, 3.0)
    assert r8.scores == {"": 10, "Art": -1, "Math": 70}
    assert r8.languages == ["Arabic", "French"] and r8.health_conditions == ["Asthma", "Migraine"]
    assert (rows[9].name, rows[9].city, rows[9].year_of_study, rows[9].gpa) == ("New", "", 5, 1.0)
    assert rows[10].gpa == -1.0
    assert rows[-1].name == ""
    tables = AN.result_tables(spark, f"{work}/results")
    AN.run_analytics(base, tables)
    long = AN.read_long_form(tables).collect()
    got = {t: {} for t in S.RESULT_TABLES}
    for r in long:
        got[r.result_table][r.key] = r.students_count if r.result_table == S.YEAR_COUNTS_TABLE else r.gpa
    assert got["honor_list"] == pytest.approx(EXPECTED_COHORTS["honor_list"], abs=1e-6)
    for t in S.RESULT_TABLES[1:]:
        assert got[t] == EXPECTED_COHORTS[t], t
    # The same file ingested twice leaves the table unchanged.
    again = IN.ingest_files(spark, batches, table, work)
    assert as_bag(again.collect()) == as_bag(base.collect())


def test_result_table_types(spark, edge_folder):
    work = new_work_dir(spark, "edge-types")
    tables = AN.result_tables(spark, work)
    store = spark.createDataFrame(
        [(1, 2, 3.99), (2, None, None), (3, 1, float("nan")), (4, 4, 4.5)],
        "id int, year_of_study int, gpa float").withColumn("name", F.lit("n"))
    AN.run_analytics(store, tables)
    for name in S.RESULT_TABLES:
        assert tables[name].read().schema == S.RESULT_SCHEMAS[name], name
    passed = {r.id: (r.year_of_study, r.gpa) for r in tables["passed_students"].read().collect()}
    assert passed == {1: ("2", 3), 4: ("4", 4)}
    failed = {r.id: (r.year_of_study, r.gpa) for r in tables["failed_students"].read().collect()}
    assert failed == {2: (0, 0)}
    years = {r.year_of_study: r.students_count for r in tables[S.YEAR_COUNTS_TABLE].read().collect()}
    assert years == {0: 1, 1: 1, 2: 1, 4: 1}


def test_upsert_keeps_stale_rows_and_overwrite_cleans(spark, edge_folder):
    work = new_work_dir(spark, "edge-rerun")
    tables = AN.result_tables(spark, work)
    first = spark.createDataFrame([(5, "Ed", 3, 1.5)], "id int, name string, year_of_study int, gpa float")
    AN.run_analytics(first, tables)
    dropped = spark.createDataFrame([(5, "Ed", 3, 1.0)], "id int, name string, year_of_study int, gpa float")
    AN.run_analytics(dropped, tables, mode="upsert")
    assert [r.id for r in tables["passed_students"].read().collect()] == [5]
    assert [r.id for r in tables["failed_students"].read().collect()] == [5]
    checks = {r.check_name: r.violations for r in AN.consistency_checks(AN.read_long_form(tables)).collect()}
    assert checks["passed_and_failed"] == 1
    AN.run_analytics(dropped, tables, mode="overwrite")
    assert tables["passed_students"].read().count() == 0
    assert [r.id for r in tables["failed_students"].read().collect()] == [5]


def test_text_reports(spark, edge_folder):
    rows = {r.line_id: r.report for r in table_jobs.student_report_text(spark, edge_folder).collect()}
    lines = rows[12].split("\n")
    assert len(lines) == 16
    assert lines[0] == "ID: 16"
    assert lines[5] == "Scores: [ -> -1, Math -> 2, math -> 3]"
    assert lines[7] == "GPA: -1.0"
    assert rows[0].split("\n")[7] == "GPA: 3.64"
    assert rows[17].split("\n")[7] == "GPA: 2.0"
    assert rows[15].split("\n")[14] == "Languages: [B, a, b]"
    assert rows[13].split("\n")[10] == "Student Expenses: [a -> 3, b -> 1]"



def test_line_ingest_is_idempotent_and_keeps_other_ids(spark, edge_folder):
    work = new_work_dir(spark, "edge-idempotent")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    other = spark.createDataFrame(
        [(999, 1, 20, 90, 0, "x", 1, 2.0, {}, [], 1, [], "kept", {}, 0, {})], S.RECORD_SCHEMA)
    table.commit(other)
    lines = spark.read.parquet(f"{edge_folder}/student_lines.parquet")
    first = IN.ingest_lines(spark, lines, table, work).collect()
    second = IN.ingest_lines(spark, lines, table, work).collect()
    assert as_bag(first) == as_bag(second)
    assert 999 in {r.id for r in second}
    assert table.current_version() == 3


def test_two_column_key_keeps_each_year(spark, edge_folder):
    work = new_work_dir(spark, "edge-two-key")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}", key=("id", "year_of_study"))
    rows = IN.ingest_lines(spark, spark.read.parquet(f"{edge_folder}/student_lines.parquet"), table, work)
    years_of_11 = sorted(r.year_of_study for r in rows.where(F.col("id") == 11).collect())
    assert years_of_11 == [2, 3]


def test_empty_intake_ingests_nothing(spark, edge_folder):
    work = new_work_dir(spark, "edge-empty")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    lines = spark.read.parquet(f"{edge_folder}/student_lines.parquet").where(F.lit(False))
    assert IN.ingest_lines(spark, lines, table, work).count() == 0
    empty_files = spark.read.parquet(f"{edge_folder}/student_batches.parquet").where(F.col("body") == "[]")
    files_table = IN.base_table(spark, f"{work}/from_files")
    assert IN.ingest_files(spark, empty_files, files_table, work).count() == 0


def test_a_line_is_exactly_one_json_value(spark):
    """Texts made up to hold one value, several, or a value and something else."""
    from campusflow.sources.intake import parse_json_array, parse_json_text

    good = ['{"a":1}', ' [1, 2] ', '"a"', "7", "null", "true", '{"a":"]}"}', "[]"]
    bad = ['"a" "b"', '{"a":1}{"b":2}', "[1,2]]", "{} x", "[1],", "1 2", "1,2", "{", "", "[1", "nul"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").repartition(2)
    got = {r.t: r.ok for r in rows.select("t", parse_json_text(F.col("t")).isNotNull().alias("ok")).collect()}
    assert {t for t, ok in got.items() if ok} == set(good)
    arrays = {r.t: r.n for r in rows.union(spark.createDataFrame([("[1] x",), ("[1] [2]",), ("[ ]",)], "t string"))
              .select("t", F.size(parse_json_array(F.col("t"))).alias("n")).collect()}
    assert {t: n for t, n in arrays.items() if n is not None and n >= 0} == {" [1, 2] ": 2, "[]": 0, "[ ]": 0}


def test_export_files_are_read_from_a_folder(spark, tmp_path):
    from campusflow.sources.intake import parse_batches, read_export_files

    (tmp_path / "a.json").write_text('[{"id": 1},\n {"id": 2}]\n', encoding="utf-8")
    (tmp_path / "b.json").write_text('{"id": 3}', encoding="utf-8")
    parsed = parse_batches(read_export_files(spark, str(tmp_path)))
    found = {r.batch_path.rsplit("/", 1)[1]: (r.status, r.n) for r in parsed.select("batch_path", "status", F.size("elements").alias("n")).collect()}
    assert found["a.json"] == ("ok", 2)
    assert found["b.json"][0] == "not_array"
