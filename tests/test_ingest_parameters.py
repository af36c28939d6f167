"""Loading with a table path and key of the caller's, and the stored side of the student count."""

from pyspark.sql import functions as F

from campusflow.plans import table_jobs
from campusflow.plans.ingest import ingest_lines_from_path
from campusflow.session import new_work_dir

from .compare import as_bag
from .conftest import data_dir


def test_lines_are_loaded_by_the_given_key_and_again_without_change(spark):
    folder, table = data_dir("odd"), new_work_dir(spark, "students")
    want = as_bag(table_jobs.latest_record_per_id_year(spark, folder).collect())
    for _ in range(2):
        rows = ingest_lines_from_path(spark, f"{folder}/student_lines.parquet", table, key=("id", "year_of_study"))
        assert as_bag(rows.collect()) == want


def test_student_count_of_the_stored_table(spark):
    folder = data_dir("odd")
    ids = [r.id for r in spark.read.parquet(f"{folder}/student_store.parquet").select(F.col("id")).collect()]
    got = table_jobs.student_count(spark, folder).first()
    assert (got.stored_rows, got.stored_students) == (len(ids), len(set(ids) - {None}))
