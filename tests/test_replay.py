"""The set-based day replay equals running the daily job day after day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.plans import analytics as AN
from campusflow.plans import replay as RP
from campusflow.plans import table_jobs
from campusflow.session import new_work_dir

from .compare import as_bag
from .conftest import data_dir

STORE_SCHEMA = ("id int, year_of_study int, age int, attendance int, children int, city string, "
                "finished_credits int, gpa float, grades map<string,string>, health_conditions array<string>, "
                "income int, languages array<string>, name string, scores map<string,int>, siblings int, "
                "student_expenses map<string,int>")


def _store_row(i, year, gpa, name):
    return (i, year, 20, 90, 0, "c", 10, gpa, None, None, 1, None, name, None, 0, None)


@pytest.fixture(scope="module")
def replay_folder(spark):
    """Made-up students whose GPA and year change over four intake days."""
    folder = new_work_dir(spark, "replay-input")
    store = [_store_row(1, 1, 3.9, "a"), _store_row(2, 2, 1.0, "b"), _store_row(3, 3, 2.0, "c"),
             _store_row(3, 4, 2.5, "c4"), _store_row(4, None, None, None), _store_row(9, 5, 3.6, "z")]
    spark.createDataFrame(store, STORE_SCHEMA).write.parquet(f"{folder}/student_store.parquet")
    t = dt.datetime(2026, 2, 1)
    lines = [
        ("2026-02-01", 1, '{"id": 1, "GPA": 1.0, "Year Of Study": 1, "name": "a1"}'),
        ("2026-02-01", 2, '{"id": 5, "GPA": 3.64, "Year Of Study": 2, "name": "e"}'),
        ("2026-02-01", 3, '{"id": 5, "GPA": 3.5, "Year Of Study": 2, "name": "e2"}'),
        ("2026-02-02", 1, "not json"),
        ("2026-02-03", 1, '{"id": 1, "GPA": 3.7, "Year Of Study": 2, "name": "a3"}'),
        ("2026-02-03", 2, '{"id": 3, "GPA": 1.2, "Year Of Study": 6, "name": "c3"}'),
        ("2026-02-03", 3, '{"GPA": 2.0}'),
        ("2026-02-04", 1, '{"id": 3, "GPA": 3.0, "Year Of Study": 6, "name": "c4"}'),
        ("2026-02-04", 2, '{"id": 2, "GPA": 2.0, "Year Of Study": 7, "name": "b4"}'),
        ("2026-02-04", 3, '{"id": 6, "GPA": 1.0, "Year Of Study": 7}'),
    ]
    rows = [(k, f"landing/students/dt={day}/batch-0.jsonl", n, text, t + dt.timedelta(hours=k))
            for k, (day, n, text) in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, src_path string, line_no bigint, line string, received_at timestamp") \
        .write.parquet(f"{folder}/student_lines.parquet")
    prior = [("honor_list", 2, "b", 1, 3.8, t), ("failed_students", 9, "z", 5, 1.0, t),
             ("passed_students", 8, "gone", 3, 2.0, t)]
    spark.createDataFrame(prior, "cohort string, id int, name string, year_of_study int, gpa float, "
                                 "written_at timestamp").write.parquet(f"{folder}/cohort_rows_prior.parquet")
    spark.createDataFrame([(0, 5), (1, 7), (9, 2)], "year_of_study int, students_count int") \
        .write.parquet(f"{folder}/year_counts_prior.parquet")
    return folder


def _daily_job(spark, folder):
    job = RP.DailyReplay(spark, new_work_dir(spark, "replay-daily"))
    prior = AN.prior_table_rows(spark.read.parquet(f"{folder}/cohort_rows_prior.parquet"),
                                spark.read.parquet(f"{folder}/year_counts_prior.parquet"))
    job.start(spark.read.parquet(f"{folder}/student_store.parquet"), prior)
    return job


def test_set_based_replay_equals_daily_job(spark, replay_folder):
    job = _daily_job(spark, replay_folder)
    job.run(spark.read.parquet(f"{replay_folder}/student_lines.parquet"))
    daily = job.long_form().collect()
    assert as_bag(table_jobs.replay_final_tables(spark, replay_folder).collect()) == as_bag(daily)
    got = {(r.result_table, r.key): r for r in daily}
    assert got[("honor_list", 1)].name == "a3"
    assert got[("failed_students", 1)].name == "a1"
    assert got[("scholarship1_recipients", 5)].name == "e2"     # day 1's latest line wins within the day
    assert ("scholarship2_recipients", 5) not in got
    assert got[("students_per_academic_year", 4)].students_count == 1   # id 3's second stored row
    assert got[("students_per_academic_year", 9)].students_count == 2   # prior row stays


def test_daily_job_resumes_after_a_stop(spark, replay_folder):
    lines = spark.read.parquet(f"{replay_folder}/student_lines.parquet")
    job = _daily_job(spark, replay_folder)
    job.run(lines.where(F.col("src_path").contains("dt=2026-02-01")))
    assert job.finished_days() == {"2026-02-01"}
    resumed = RP.DailyReplay(spark, job.root)
    resumed.run(lines)
    assert resumed.finished_days() == {"2026-02-01", "2026-02-02", "2026-02-03", "2026-02-04"}
    assert as_bag(resumed.long_form().collect()) == \
        as_bag(table_jobs.replay_final_tables(spark, replay_folder).collect())


def test_a_stop_within_a_day_leaves_no_part_of_it(spark, replay_folder, monkeypatch):
    lines, job = spark.read.parquet(f"{replay_folder}/student_lines.parquet"), _daily_job(spark, replay_folder)
    job.run(lines, most_days=2)
    before, log = as_bag(job.long_form().collect()), as_bag(job.log().collect())

    def stopped(rows):
        raise RuntimeError("stopped")

    monkeypatch.setattr(job.tables["scholarship1_recipients"], "commit", stopped)  # the third day has written some tables by then
    with pytest.raises(RuntimeError, match="stopped"):
        job.run(lines)
    resumed = RP.DailyReplay(spark, job.root)
    assert as_bag(resumed.long_form().collect()) == before and as_bag(resumed.log().collect()) == log
    resumed.run(lines)
    whole = _daily_job(spark, replay_folder)
    whole.run(lines)
    assert as_bag(resumed.log().collect()) == as_bag(whole.log().collect())
    assert as_bag(resumed.long_form().collect()) == as_bag(whole.long_form().collect())


def test_job_over_the_whole_intake_gives_the_final_tables(spark, replay_folder):
    assert as_bag(table_jobs.replay_daily_batches(spark, replay_folder).collect()) == \
        as_bag(table_jobs.replay_final_tables(spark, replay_folder).collect())


def test_log_of_the_daily_job(spark, replay_folder):
    for stop_after in (None, 3):
        log = {(str(r.day), r.table_name): (r.rows_written, r.rows_total) for r in table_jobs.replay_daily_job_resume(spark, replay_folder, stop_after).collect()}
        assert len(log) == 4 * 7
        assert [log[(f"2026-02-0{day}", "student_store")] for day in (1, 2, 3, 4)] == [(2, 7), (0, 7), (3, 7), (3, 8)]
        assert log[("2026-02-01", "honor_list")] == (1, 2)  # only 9 qualifies; the earlier row of 2 stays


def test_set_based_replay_on_given_tables(spark):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/student_lines.parquet")
    job = _daily_job(spark, folder)
    job.run(lines)
    assert as_bag(table_jobs.replay_final_tables(spark, folder).collect()) == as_bag(job.long_form().collect())


def test_a_day_writes_only_the_rows_that_it_changes(spark, replay_folder, monkeypatch):
    job, written = _daily_job(spark, replay_folder), []
    commit = job.tables[RP.BASE].commit

    def counted(rows):
        written.append(rows.count())
        return commit(rows)

    monkeypatch.setattr(job.tables[RP.BASE], "commit", counted)
    job.run(spark.read.parquet(f"{replay_folder}/student_lines.parquet"))
    assert written == [2, 0, 3, 3, 8]  # four days, then the complete table
    assert job.tables[RP.BASE].read().count() == 8
