"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from campusflow.plans import table_jobs
from campusflow.plans.reference_sql import reference_sql

from .compare import as_bag, duck_rows
from .conftest import data_dir

TABLES = ("student_lines", "student_batches", "student_store", "cohort_rows_prior", "year_counts_prior")
SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(table_jobs, name)(spark, folder).collect()
    want = duck_rows(SQL[name], folder, TABLES)
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)
