"""GPA cohorts, per-student cohort flags and head counts.

Cohorts overlap on purpose: a 3.9 is on the honor list, passed and holds the 50%
scholarship.  Each cohort is an independent filter over the current students
(one row per id); the per-year head count instead counts every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow import schema as S
from campusflow.functions import gpa as G
from campusflow.functions.text import total_line, year_line

FLAG_COLUMNS = {
    "honor_list": "honor",
    "passed_students": "passed",
    "failed_students": "failed",
    "scholarship1_recipients": "scholarship33",
    "scholarship2_recipients": "scholarship50",
}


def cohort_members(students: DataFrame, cohort: str) -> DataFrame:
    """Students of one cohort with the GPA unchanged (id, name, year_of_study, gpa)."""
    return (students.where(G.in_cohort(cohort, F.col("gpa")))
            .select("id", "name", "year_of_study", "gpa"))


def conform(rows: DataFrame, target: "S.T.StructType") -> DataFrame:
    """Keep the target's columns and convert each to its declared type.

    Floats become ints by truncation toward zero (saturating), ints become text.
    """
    out = []
    for f in target.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "integer" and rows.schema[f.name].dataType.typeName() in ("float", "double"):
            out.append(G.truncated_int(c).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*out)


def cohort_table_rows(students: DataFrame, cohort: str) -> DataFrame:
    """A cohort's rows in its result table's declared types."""
    return conform(cohort_members(students, cohort), S.RESULT_SCHEMAS[cohort])


def cohort_flags(students: DataFrame) -> DataFrame:
    """One row per student with a boolean per cohort."""
    flags = [G.in_cohort(c, F.col("gpa")).alias(FLAG_COLUMNS[c]) for c in S.COHORTS]
    return students.select("id", "year_of_study", "gpa", *flags)


def cohort_counts_per_year(students: DataFrame) -> DataFrame:
    """Students per (year, cohort); pairs without students have no row.

    Flags are summed per year in one aggregation and unpivoted afterwards, so the
    data is read and shuffled once regardless of the number of cohorts.
    """
    sums = [F.sum(G.in_cohort(c, F.col("gpa")).cast("long")).alias(c) for c in S.COHORTS]
    per_year = students.groupBy("year_of_study").agg(*sums)
    long = per_year.unpivot("year_of_study", list(S.COHORTS), "cohort", "students")
    return long.where(F.col("students") > 0)


def cohort_profile(students: DataFrame) -> DataFrame:
    """Size and mean attendance, income, credits and expenses of each cohort that has students.

    Null and -1 are unknown and left out of a mean.  A student's expenses are the sum of their
    known amounts; those without any are left out.
    """
    amounts = F.filter(F.map_values("student_expenses"), lambda v: v.isNotNull())
    spent = F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0).cast("long"), lambda a, v: a + v))
    known = students.select("gpa", spent.alias("expenses"), *[
        F.nullif(F.col(c), F.lit(S.INT_DEFAULT)).alias(c) for c in ("attendance", "income", "finished_credits")])
    members = known.select("*", F.explode(F.array_compact(F.array(*[
        F.when(G.in_cohort(c, F.col("gpa")), F.lit(c)) for c in S.COHORTS]))).alias("cohort"))
    return members.groupBy("cohort").agg(
        F.count("*").alias("students"), F.avg("attendance").alias("mean_attendance"), F.avg("income").alias("mean_income"),
        F.avg("finished_credits").alias("mean_credits"), F.avg("expenses").alias("mean_expenses"))


def grade_score_report(students: DataFrame) -> DataFrame:
    """Scores behind each letter grade, per academic year and subject.

    A student counts in a subject with both a letter and a known score under the same name.
    """
    graded = students.select("year_of_study", "scores", F.explode("grades").alias("subject", "grade")).select(
        "year_of_study", "subject", "grade", F.try_element_at("scores", "subject").alias("score"))
    both = graded.where(F.col("grade").isNotNull() & (F.col("score") != S.INT_DEFAULT))
    return both.groupBy("year_of_study", "subject", "grade").agg(
        F.count("*").alias("students"), F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def students_per_year(scanned_rows: DataFrame) -> DataFrame:
    """Head count per academic year over every stored row, in ascending year."""
    return (scanned_rows.groupBy("year_of_study")
            .agg(F.count(F.lit(1)).cast("int").alias("students_count"))
            .orderBy("year_of_study"))


def summary_lines(year_counts: DataFrame) -> DataFrame:
    """The printed summary: total head count, then one line per year (line_no from 1)."""
    total = year_counts.agg(F.coalesce(F.sum("students_count"), F.lit(0)).cast("long").alias("n"))
    header = total.select(F.lit(1).alias("line_no"), total_line(F.col("n")).alias("text"))
    # One row per distinct year: numbering them in one ordered window is cheap.
    by_year = Window.orderBy("year_of_study")
    years = year_counts.select(
        (F.row_number().over(by_year) + 1).cast("int").alias("line_no"),
        year_line(F.col("year_of_study"), F.col("students_count")).alias("text"))
    return header.unionByName(years)
