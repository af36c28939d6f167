"""The analytics job: five GPA cohorts and the per-year head count.

Reads the stored student table once (four columns), keeps it for the six
results, and saves each into its keyed result table.  ``mode="upsert"`` (the
default) replaces rows by key and never clears a table, so a student whose GPA
dropped can remain in an earlier cohort; ``mode="overwrite"`` writes a clean
snapshot instead.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.operators import cohorts as C
from campusflow.sources.keyed_table import KeyedTable
from campusflow.sources.store import one_row_per_id, scan_store


ANALYTICS_COLUMNS = ("id", "name", "year_of_study", "gpa")


def result_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                  options_for: dict[str, dict[str, str]] | None = None,
                  namespace: str = S.DEFAULT_NAMESPACE) -> dict[str, KeyedTable]:
    """The six keyed result tables of ``namespace`` under ``root`` (one folder each).

    A table that does not exist yet is created by its first write.  For an
    external store, ``options_for`` gives each table's connector options.
    """
    options_for = options_for or {}
    return {
        name: KeyedTable(spark, f"{root}/{namespace}/{name}", S.RESULT_KEYS[name], S.RESULT_SCHEMAS[name],
                         fmt=fmt, options=options_for.get(name))
        for name in S.RESULT_TABLES
    }


def compute_results(store: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The six result relations from a stored-student frame.

    Returns ``(results, kept)``: ``kept`` are the persisted frames the results
    share (the four-column scan and the one-row-per-id reduction, so the table is
    read and shuffled once for all six); unpersist them once the results are written.
    """
    scanned = scan_store(store.select(*ANALYTICS_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    students = one_row_per_id(scanned).persist(StorageLevel.MEMORY_AND_DISK)
    results = {c: C.cohort_table_rows(students, c) for c in S.COHORTS}
    results[S.YEAR_COUNTS_TABLE] = C.students_per_year(scanned)
    return results, [students, scanned]


def print_summary(year_counts: DataFrame) -> list[str]:
    """Print the total and per-year head counts (one small row per year)."""
    lines = [r.text for r in C.summary_lines(year_counts).orderBy("line_no").collect()]
    for line in lines:
        print(line)
    return lines


def run_analytics(store: DataFrame, tables: dict[str, KeyedTable], mode: str = "upsert",
                  version: int | None = None, summary: bool = True) -> None:
    """Derive the six results from ``store`` and save them into ``tables``."""
    if mode not in ("upsert", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    results, kept = compute_results(store)
    try:
        for name in S.RESULT_TABLES:
            table = tables[name]
            if mode == "upsert":
                table.upsert(results[name], version=version)
            else:
                table.overwrite(results[name])
        if summary:
            print_summary(results[S.YEAR_COUNTS_TABLE])
    finally:
        for frame in kept:
            frame.unpersist()


def long_form(name: str, rows: DataFrame) -> DataFrame:
    """Rows of one result table in the common long layout."""
    if name == S.YEAR_COUNTS_TABLE:
        return rows.select(
            F.lit(name).alias("result_table"),
            F.col("year_of_study").cast("int").alias("key"),
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("int").alias("year_of_study"),
            F.lit(None).cast("double").alias("gpa"),
            F.col("students_count").cast("int").alias("students_count"))
    return rows.select(
        F.lit(name).alias("result_table"),
        F.col("id").cast("int").alias("key"),
        F.col("name").cast("string").alias("name"),
        F.col("year_of_study").cast("int").alias("year_of_study"),
        F.col("gpa").cast("double").alias("gpa"),
        F.lit(None).cast("int").alias("students_count"))


def read_long_form(tables: dict[str, KeyedTable]) -> DataFrame:
    """All six result tables' current contents in the long layout."""
    out = None
    for name in S.RESULT_TABLES:
        part = long_form(name, tables[name].read())
        out = part if out is None else out.unionByName(part)
    return out


def prior_table_rows(cohort_rows_prior: DataFrame, year_counts_prior: DataFrame) -> dict[str, DataFrame]:
    """Split an earlier run's saved rows into the six tables' declared layouts."""
    out = {}
    for cohort in S.COHORTS:
        rows = cohort_rows_prior.where(F.col("cohort") == cohort)
        out[cohort] = C.conform(rows, S.RESULT_SCHEMAS[cohort])
    out[S.YEAR_COUNTS_TABLE] = C.conform(year_counts_prior, S.RESULT_SCHEMAS[S.YEAR_COUNTS_TABLE])
    return out


def seed_tables(tables: dict[str, KeyedTable], rows: dict[str, DataFrame]) -> None:
    """Commit ``rows`` as the first version of each table (an earlier run's state)."""
    for name, df in rows.items():
        tables[name].commit(df)


def consistency_checks(long_rows: DataFrame) -> DataFrame:
    """Contradictions between result tables: one row per check with its id count."""
    member = {c: F.max((F.col("result_table") == c).cast("int")) == 1 for c in S.COHORTS}
    per_id = (long_rows.where(F.col("result_table") != S.YEAR_COUNTS_TABLE)
              .groupBy("key")
              .agg(*[m.alias(c) for c, m in member.items()]))
    checks = {
        "passed_and_failed": F.col("passed_students") & F.col("failed_students"),
        "honor_not_passed": F.col("honor_list") & ~F.col("passed_students"),
        "both_scholarships": F.col("scholarship1_recipients") & F.col("scholarship2_recipients"),
        "scholarship_not_honor_or_passed":
            (F.col("scholarship1_recipients") | F.col("scholarship2_recipients")) & ~F.col("passed_students"),
    }
    counts = per_id.agg(*[F.sum(cond.cast("long")).alias(n) for n, cond in checks.items()])
    long = counts.unpivot([], list(checks), "check_name", "violations")
    return long.select("check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
