"""Every job over a folder of input tables, as ``job(spark, folder) -> DataFrame``.

The folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``student_lines`` (JSON Lines intake), ``student_batches`` (JSON-array export
files), ``student_store`` (the typed base table), ``cohort_rows_prior`` and
``year_counts_prior`` (result tables an earlier analytics run left).

Jobs that write (ingest, analytics, upserts) write into a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.functions import gpa as G
from campusflow.functions import json_values as J
from campusflow.functions.scores import map_to_sorted_pairs
from campusflow.functions.text import record_report
from campusflow.operators import audits as A
from campusflow.operators import changes as CH
from campusflow.operators import cohorts as C
from campusflow.operators import people as P
from campusflow.operators.dominance import dominating_min
from campusflow.operators.history import membership_periods, record_versions
from campusflow.operators.latest import latest_per_key
from campusflow.operators.risk_model import fail_risk
from campusflow.plans import analytics as AN
from campusflow.plans import ingest as IN
from campusflow.plans import replay as RP
from campusflow.session import new_work_dir
from campusflow.sources import intake as I
from campusflow.sources.export_files import write_array_files
from campusflow.sources.keyed_table import KeyedTable
from campusflow.sources.store import current_students, read_store, scan_store, stored_students
from campusflow.streaming.ingest_stream import HourlyMonitor, StreamingIngest, read_line_stream


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it back.

    Used where a plan branches: every branch then reads the written rows instead
    of re-parsing the intake, and the lineage is cut.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return I.read_lines(spark, table_path(folder, "student_lines"))


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return I.parse_lines(_lines(spark, folder))


def _typed_lines(spark: SparkSession, folder: str, keep=("line_id",)) -> DataFrame:
    return I.typed_lines(_parsed_lines(spark, folder), keep)


def _store(spark: SparkSession, folder: str, columns=S.RECORD_COLUMNS) -> DataFrame:
    return read_store(spark, table_path(folder, "student_store"), columns)


def _students(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return current_students(spark, table_path(folder, "student_store"),
                            ("id", "name", "year_of_study", "gpa") + extra)


def _prior(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "cohort_rows_prior"))


def _year_prior(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "year_counts_prior"))


# --- cohorts and counts over the stored table ---------------------------------------

def _cohort(spark: SparkSession, folder: str, cohort: str) -> DataFrame:
    return C.cohort_table_rows(_students(spark, folder), cohort)


def honor_list(spark: SparkSession, folder: str) -> DataFrame:
    """Students with GPA above 3.5, GPA kept as stored."""
    return _cohort(spark, folder, "honor_list")


def passed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students with GPA at least 1.5; year as text, GPA truncated."""
    return _cohort(spark, folder, "passed_students")


def failed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students with GPA below 1.5, defaults included; GPA truncated."""
    return _cohort(spark, folder, "failed_students")


def scholarship1_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """33% scholarship: GPA from 3.5 to 3.64 inclusive."""
    return _cohort(spark, folder, "scholarship1_recipients")


def scholarship2_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """50% scholarship: GPA above 3.64."""
    return _cohort(spark, folder, "scholarship2_recipients")


def students_per_academic_year(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per year over every stored row, ascending year."""
    return C.students_per_year(scan_store(_store(spark, folder, ("year_of_study",))))


def summary_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Total head count line, then one line per year."""
    return C.summary_lines(students_per_academic_year(spark, folder))


def cohort_flags_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current student with an independent flag for each of the five cohorts."""
    return C.cohort_flags(_students(spark, folder))


def cohort_counts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Students per (academic year, cohort); a student counts in every cohort it belongs to."""
    return C.cohort_counts_per_year(_students(spark, folder))


def cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the students of the five cohorts differ in attendance, income, credits and expenses."""
    return C.cohort_profile(current_students(
        spark, table_path(folder, "student_store"), as_stored=("attendance", "income", "finished_credits", "student_expenses")))


def grade_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores behind each letter grade per academic year and subject, to see whether grading is consistent."""
    return C.grade_score_report(_students(spark, folder, ("grades", "scores")))


def student_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row as the analytics read it: null ints 0, null GPA 0.0, null collections empty."""
    return scan_store(_store(spark, folder))


def stored_score_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores maps back as (subject, score) pairs numbered in subject order."""
    rows = scan_store(_store(spark, folder, ("id", "year_of_study", "scores")))
    pairs = rows.select("id", "year_of_study",
                        F.posexplode(map_to_sorted_pairs(F.col("scores"))).alias("pos", "pair"))
    return pairs.select("id", "year_of_study", (F.col("pos") + 1).cast("int").alias("ordinal"),
                        F.col("pair.subject").alias("subject"), F.col("pair.score").alias("score"))


def store_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored column: how many rows are null and how many hold the ingest default."""
    return A.store_null_audit(_store(spark, folder))


def approx_gpa_quantiles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile GPA per year (NaN excluded)."""
    students = _students(spark, folder).where(~F.isnan(F.col("gpa")))
    q = F.percentile_approx(F.col("gpa").cast("double"), [0.5, 0.9], 10000)
    per_year = students.groupBy("year_of_study").agg(F.count(F.lit(1)).alias("students"), q.alias("q"))
    return per_year.select("year_of_study", F.col("students").cast("long"),
                           F.col("q")[0].alias("gpa_p50"), F.col("q")[1].alias("gpa_p90"))


def fail_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: failed label, learned fail probability and the 0.5-threshold flag."""
    students = _students(spark, folder, tuple(c for c in S.RECORD_COLUMNS
                                              if c not in ("id", "name", "year_of_study", "gpa")))
    return fail_risk(students)


# --- earlier results ------------------------------------------------------------------

def stale_cohort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier cohort rows the current data no longer supports (student gone, or no longer qualifying)."""
    return CH.stale_cohort_rows(_prior(spark, folder), _students(spark, folder),
                                _store(spark, folder, ("id",)))


def cohort_changes_since_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Students who entered or left each cohort since the earlier run."""
    return CH.cohort_changes(_prior(spark, folder), _students(spark, folder))


def year_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh per-year counts upserted into the per-year table an earlier run left."""
    table = KeyedTable(spark, new_work_dir(spark, "year-counts"), ("year_of_study",),
                       S.RESULT_SCHEMAS[S.YEAR_COUNTS_TABLE])
    table.commit(C.conform(_year_prior(spark, folder), table.schema))
    table.upsert(students_per_academic_year(spark, folder))
    return table.read()


def cohort_result_upsert(spark: SparkSession, folder: str, cohort: str = "passed_students") -> DataFrame:
    """One cohort's fresh rows upserted into its result table holding the earlier rows."""
    table = KeyedTable(spark, new_work_dir(spark, f"cohort-{cohort}"), ("id",), S.RESULT_SCHEMAS[cohort])
    prior = _prior(spark, folder).where(F.col("cohort") == cohort)
    table.commit(C.conform(prior, table.schema))
    table.upsert(C.cohort_table_rows(_students(spark, folder), cohort))
    return table.read().select("id", "name", F.col("year_of_study").cast("string"),
                               F.col("gpa").cast("double"))


def analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """All six results written into fresh tables, returned in long form."""
    tables = AN.result_tables(spark, new_work_dir(spark, "analytics"))
    AN.run_analytics(_store(spark, folder), tables)
    return AN.read_long_form(tables)


def analytics_rerun_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Analytics upserted over the tables an earlier run left; stale rows remain."""
    tables = AN.result_tables(spark, new_work_dir(spark, "analytics-rerun"))
    AN.seed_tables(tables, AN.prior_table_rows(_prior(spark, folder), _year_prior(spark, folder)))
    AN.run_analytics(_store(spark, folder), tables, mode="upsert")
    return AN.read_long_form(tables)


def cohort_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Contradictions (e.g. passed and failed) left in the result tables by an upsert rerun."""
    return AN.consistency_checks(analytics_rerun_upsert(spark, folder))


# --- intake: lines ---------------------------------------------------------------------

def typed_records_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid-JSON intake line typed into the 16-column record with per-field defaults."""
    return _typed_lines(spark, folder)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the intake lines that are blank or not valid JSON, with the reason, to a table of their own; returns it."""
    return _staged(spark, I.quarantined(_parsed_lines(spark, folder)), "quarantined-lines")


def _typed_field(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """(line_id, <column>) typed from valid lines, without typing the other fields."""
    valid = I.valid_records(_parsed_lines(spark, folder))
    f = S.FIELD_BY_COLUMN[column]
    v = F.col("record")
    return valid.select("line_id", I.typed_value(f.kind, J.field(v, f.json_key)).alias(column))


def score_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (line, subject) of each record's scores (all-or-nothing array, last subject wins)."""
    typed = _typed_field(spark, folder, "scores")
    return typed.select("line_id", F.explode("scores").alias("subject", "score"))


def grade_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (line, subject) of each record's grades (an object of strings only, else none)."""
    typed = _typed_field(spark, folder, "grades")
    return typed.select("line_id", F.explode("grades").alias("subject", "grade"))


def expense_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (line, item) of each record's expenses (an object of 32-bit integers only, else none)."""
    typed = _typed_field(spark, folder, "student_expenses")
    return typed.select("line_id", F.explode("student_expenses").alias("item", "amount"))


def string_set_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct languages and health conditions per line (arrays of strings only, else none)."""
    valid = I.valid_records(_parsed_lines(spark, folder))
    sets = F.array(*[
        F.struct(F.lit(c).alias("field"),
                 J.string_set_or_empty(J.field(F.col("record"), S.FIELD_BY_COLUMN[c].json_key)).alias("values"))
        for c in ("languages", "health_conditions")])
    per_field = valid.select("line_id", F.inline(sets))
    return per_field.select("line_id", "field", F.explode("values").alias("value"))


def student_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled 16-line text block of every typed intake record, for checking by eye."""
    return _typed_lines(spark, folder).select("line_id", record_report().alias("report"))


def latest_record_per_id_year(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed record per (id, year_of_study), the base table's alternative key."""
    typed = _typed_lines(spark, folder, keep=IN.LINE_ORDER)
    return latest_per_key(typed, ("id", "year_of_study"), IN.LINE_ORDER).select(*S.RECORD_COLUMNS)


def student_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each student's record with the dates between which it held; returns that table."""
    order = ("src_path", "line_no", "line_id")
    versions = record_versions(_typed_lines(spark, folder, keep=order), "id", order, S.RECORD_COLUMNS,
                               F.try_to_date(RP.line_day(F.col("src_path"))))
    return _staged(spark, versions, "student-history")


def cohort_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Write when each student entered and left each GPA cohort over the whole intake; returns that table."""
    valid, order = I.valid_records(_parsed_lines(spark, folder)), ("src_path", "line_no", "line_id")
    typed = valid.select(*order, J.int_or_default(J.field(F.col("record"), "id")).alias("id"),
                         J.float_or_default(J.field(F.col("record"), "GPA")).alias("gpa"))
    periods = membership_periods(typed, "id", order, F.try_to_date(RP.line_day(F.col("src_path"))),
                                 {cohort: G.in_cohort(cohort, F.col("gpa")) for cohort in S.COHORTS}, "cohort")
    return _staged(spark, periods, "cohort-periods")


def student_master_record(spark: SparkSession, folder: str) -> DataFrame:
    """One master record per student from lines, export files and landing files, written as a keyed table.

    A later record replaces only the fields that it has readable.
    """
    raw = I.body_lines(spark.read.parquet(table_path(folder, "landing_files")))
    place = [F.col("src_path").alias("path"), F.col("line_no").cast("long").alias("place")]
    lines = I.valid_records(_parsed_lines(spark, folder)).select(*place, "line_id", "record")
    landed = I.valid_records(I.parse_lines(raw)).select(*place, F.lit(0).cast("long").alias("line_id"), "record")
    elements = I.array_elements(_parsed_batches(spark, folder)).select(
        F.col("batch_path").alias("path"), F.col("position").alias("place"), F.lit(0).cast("long").alias("line_id"), F.col("element").alias("record"))
    records = lines.union(landed).union(elements).withColumn("day", F.regexp_extract("path", r"\d{4}-\d{2}-\d{2}", 0))
    table = IN.base_table(spark, new_work_dir(spark, "master-records"))
    table.overwrite(P.master_records(records, ("day", "path", "place", "line_id")))
    return table.read()


def recover_lost_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The student behind each intake record without an id, found by name, city and age.

    The base table is loaded with the recovered ids, so these records no longer replace each other under -1.
    """
    work = new_work_dir(spark, "recovered-ids")
    typed = _staged(spark, _typed_lines(spark, folder, keep=("line_id", *IN.LINE_ORDER)), "typed-lines")
    known = typed.select("id", *P.PERSON).union(_store(spark, folder, ("id", *P.PERSON)))
    people = _staged(spark, P.ids_per_person(known), "people")
    found = _staged(spark, P.recovered_ids(typed.where(F.col("id") == S.INT_DEFAULT), people), "lost-records")
    named = typed.join(found.drop("candidates"), "line_id", "left").withColumn("id", F.coalesce("recovered_id", "id"))
    IN.base_table(spark, f"{work}/{S.BASE_TABLE}").upsert(
        latest_per_key(named.select(*IN.LINE_ORDER, *S.RECORD_COLUMNS), ("id",), IN.LINE_ORDER))
    return found


def export_student_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored students as JSON-array files and load these into an empty base table; returns the table."""
    work = new_work_dir(spark, "student-files")
    write_array_files(stored_students(_store(spark, folder)), f"{work}/files")
    return IN.ingest_export_folder(spark, f"{work}/files", f"{work}/{S.BASE_TABLE}", work_dir=f"{work}/side").select(*S.RECORD_COLUMNS)


def ingest_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Intake lines loaded into an empty keyed base table; returns the table."""
    work = new_work_dir(spark, "ingest-lines")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    return IN.ingest_lines(spark, _lines(spark, folder), table, work).select(*S.RECORD_COLUMNS)


def ingest_upsert_store(spark: SparkSession, folder: str) -> DataFrame:
    """Intake merged into the stored table: new records replace every row with their id."""
    work = new_work_dir(spark, "ingest-upsert")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    return IN.ingest_lines(spark, _lines(spark, folder), table, work,
                           base=_store(spark, folder)).select(*S.RECORD_COLUMNS)


def ingest_then_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the intake into the stored table, then write all six results from it."""
    work = new_work_dir(spark, "ingest-analytics")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    merged = IN.ingest_lines(spark, _lines(spark, folder), table, work, base=_store(spark, folder))
    tables = AN.result_tables(spark, f"{work}/results")
    AN.run_analytics(merged, tables, mode="overwrite")
    return AN.read_long_form(tables)


def store_change_capture(spark: SparkSession, folder: str) -> DataFrame:
    """For each id after merging the intake into the stored table: inserted, updated or unchanged."""
    work = new_work_dir(spark, "change-capture")
    staged = IN.stage_lines(spark, _lines(spark, folder), f"{work}/staged_lines")
    new_records = IN.latest_from_lines(staged)
    return CH.store_change_capture(_store(spark, folder), new_records)


def student_count(spark: SparkSession, folder: str) -> DataFrame:
    """Input records and distinct input ids vs stored rows and distinct stored ids."""
    typed = _typed_field(spark, folder, "id")
    store = _store(spark, folder, ("id",))
    n = F.lit(None).cast("long")
    a = typed.agg(F.count(F.lit(1)).alias("input_records"),
                  F.countDistinct("id").alias("input_students")).select(
        "input_records", "input_students", n.alias("stored_rows"), n.alias("stored_students"))
    b = store.agg(F.count(F.lit(1)).alias("stored_rows"),
                  F.countDistinct("id").alias("stored_students")).select(
        n.alias("input_records"), n.alias("input_students"), "stored_rows", "stored_students")
    both = a.unionByName(b)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in
                      ("input_records", "input_students", "stored_rows", "stored_students")])


def field_default_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per expected JSON key: how many records had it missing, null, mistyped or valid."""
    return A.field_default_audit(I.valid_records(_parsed_lines(spark, folder)))


def key_case_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Records where an expected key is absent but present in another letter case (e.g. gpa for GPA)."""
    return A.key_case_mismatches(I.valid_records(_parsed_lines(spark, folder)))


def id_default_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Why intake records lost their id and collapsed onto the shared default -1, with counts."""
    return A.id_default_collapse(I.valid_records(_parsed_lines(spark, folder)))


def duplicate_id_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per id seen more than once: records, distinct raw texts and the line ingest keeps."""
    valid = I.valid_records(_parsed_lines(spark, folder))
    typed = valid.select("line_id", "src_path", "line_no", "line",
                         J.int_or_default(J.field(F.col("record"), "id")).alias("id"))
    return A.duplicate_id_versions(_staged(spark, typed, "typed-ids"))


def latest_version_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived after a newer version of the same student had already arrived.

    A line is late when another line of the same typed id has a larger
    (src_path, line_no) but an earlier arrival; the newest such line is reported
    by its smallest line_id.
    """
    valid = I.valid_records(_parsed_lines(spark, folder))
    typed = _staged(spark, valid.select("line_id", "src_path", "line_no", "received_at",
                                        J.int_or_default(J.field(F.col("record"), "id")).alias("id")),
                    "typed-arrivals")
    newer = dominating_min(typed, ["id"], ["src_path", "line_no"], "received_at", "line_id", "line_id")
    ids = typed.select("line_id", "id")
    return newer.join(ids, "line_id").select("line_id", "id", F.col("dominating_min").alias("newer_line_id"))


def exact_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Intake line texts delivered more than once, byte for byte."""
    return A.exact_repeated_lines(_lines(spark, folder).select("line_id", "line"))


def top_ids_by_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 ids with the most intake records (placeholders and skew show up here)."""
    return A.top_ids_by_versions(_typed_field(spark, folder, "id"))


def approx_distinct_students_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records and approximate distinct students per year of study in the intake."""
    valid = I.valid_records(_parsed_lines(spark, folder))
    rec = F.col("record")
    typed = valid.select(J.int_or_default(J.field(rec, "id")).alias("id"),
                         J.int_or_default(J.field(rec, "Year Of Study")).alias("year_of_study"))
    return typed.groupBy("year_of_study").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_students"))


def approx_distinct_ids_in_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct typed ids in the whole intake."""
    return _typed_field(spark, folder, "id").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("distinct_ids"))


# --- intake: export files -------------------------------------------------------------

def _parsed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return I.parse_batches(I.read_batches(spark, table_path(folder, "student_batches")))


def json_array_elements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every JSON-array export file, with its position and JSON kind."""
    elements = I.array_elements(_parsed_batches(spark, folder))
    return elements.select("batch_path", "position", J.kind_of(F.col("element")).alias("element_type"))


def rejected_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export files that can't be ingested (empty, malformed, not an array) to a table of their own; returns it."""
    return _staged(spark, I.rejected_files(_parsed_batches(spark, folder)), "rejected-files")


def typed_records_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every JSON-array export file typed into the 16-column record."""
    return I.typed_elements(_parsed_batches(spark, folder))


def ingest_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files loaded into an empty keyed base table (latest element per id); returns the table."""
    work = new_work_dir(spark, "ingest-files")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    batches = I.read_batches(spark, table_path(folder, "student_batches"))
    return IN.ingest_files(spark, batches, table, work).select(*S.RECORD_COLUMNS)


def ingest_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: status, element count, object count and distinct typed ids."""
    return A.file_stats(_parsed_batches(spark, folder))


# --- streaming -------------------------------------------------------------------------

def _streamed_ingest(spark: SparkSession, folder: str) -> StreamingIngest:
    job = StreamingIngest(spark, new_work_dir(spark, "stream-ingest"))
    job.run(read_line_stream(spark, folder, "student_lines.parquet"))
    return job


def ingest_lines_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """The intake read as a stream and upserted per micro-batch; returns the base table."""
    return _streamed_ingest(spark, folder).records()


def streaming_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year head count of the streamed base table, kept current batch by batch."""
    return _streamed_ingest(spark, folder).year_counts()


def streaming_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each GPA cohort in the streamed base table, kept current batch by batch."""
    return _streamed_ingest(spark, folder).cohort_counts()


def lines_per_arrival_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bad lines per arrival hour, from a streaming aggregation of the intake."""
    monitor = HourlyMonitor(spark, new_work_dir(spark, "hourly-lines"))
    monitor.run(read_line_stream(spark, folder, "student_lines.parquet"))
    return monitor.counts()


# --- day-by-day replay ---------------------------------------------------------------

def _daily_job(spark: SparkSession, folder: str) -> RP.DailyReplay:
    """The daily job before its first day: the stored students and an earlier run's result tables."""
    job = RP.DailyReplay(spark, new_work_dir(spark, "daily-job"))
    job.start(_store(spark, folder), AN.prior_table_rows(_prior(spark, folder), _year_prior(spark, folder)))
    return job


def replay_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job over the whole intake, with a commit after each day; returns the final result tables."""
    job = _daily_job(spark, folder)
    job.run(_lines(spark, folder))
    return job.long_form()


def replay_final_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The result tables that the daily job ends with, computed in one pass over all days and without its commits."""
    work = new_work_dir(spark, "replay")
    lines = RP.with_day(_lines(spark, folder))
    staged = IN.stage_lines(spark, lines.drop("day"), f"{work}/staged_lines")
    typed = RP.with_day(staged.where(~F.col("quarantined")))
    return RP.replay_outcome(_store(spark, folder), typed.where(F.col("day").isNotNull()),
                             lines.where(F.col("day").isNotNull()).select("day"),
                             _prior(spark, folder), _year_prior(spark, folder))


def replay_daily_job_resume(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Run the daily job, stop it after ``stop_after`` days (half of them by default) and resume it; returns its commit log.

    The log has what each day wrote to the base table and to the six result tables.
    """
    lines = _lines(spark, folder)
    if stop_after is None:
        stop_after = RP.with_day(lines).agg(F.countDistinct("day")).first()[0] // 2
    job = _daily_job(spark, folder)
    job.run(lines, most_days=stop_after)
    resumed = RP.DailyReplay(spark, job.root)
    resumed.run(lines)
    return resumed.log()
