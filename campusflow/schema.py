"""Record layout, result-table layouts and the constants that define the cohorts.

A student record arrives as a JSON object with case-sensitive keys, four of them
containing spaces.  Ingest stores it as a 16-column typed row; every field that is
missing, null or of the wrong JSON type takes a fixed default instead of null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    column: str          # stored column name
    json_key: str        # key in the intake JSON object (exact spelling)
    kind: str            # int | string | float | string_map | int_map | string_set | scores
    report_label: str    # label used by the per-record text report


# The 16 record fields, in intake-key order.  Column names, JSON keys and report
# labels are the ones the student feed and its result tables use.
FIELDS: tuple[Field, ...] = (
    Field("id", "id", "int", "ID"),
    Field("name", "name", "string", "Name"),
    Field("age", "age", "int", "Age"),
    Field("city", "city", "string", "City"),
    Field("year_of_study", "Year Of Study", "int", "Year Of Study"),
    Field("scores", "scores", "scores", "Scores"),
    Field("grades", "grades", "string_map", "Grades"),
    Field("gpa", "GPA", "float", "GPA"),
    Field("attendance", "attendance", "int", "Attendance"),
    Field("income", "family income", "int", "Family Income"),
    Field("student_expenses", "student expenses", "int_map", "Student Expenses"),
    Field("siblings", "siblings", "int", "Siblings"),
    Field("children", "children", "int", "Children"),
    Field("finished_credits", "finished credits", "int", "Finished Credits"),
    Field("languages", "languages", "string_set", "Languages"),
    Field("health_conditions", "health_conditions", "string_set", "Health Conditions"),
)

FIELD_BY_COLUMN = {f.column: f for f in FIELDS}

SPARK_TYPES = {
    "int": T.IntegerType(),
    "string": T.StringType(),
    "float": T.FloatType(),
    "string_map": T.MapType(T.StringType(), T.StringType()),
    "int_map": T.MapType(T.StringType(), T.IntegerType()),
    "string_set": T.ArrayType(T.StringType()),
    "scores": T.MapType(T.StringType(), T.IntegerType()),
}

# Stored column order of the base table: key columns first, then the rest
# alphabetically (the order the keyed store lays them out in).
RECORD_COLUMNS: tuple[str, ...] = (
    "id", "year_of_study", "age", "attendance", "children", "city",
    "finished_credits", "gpa", "grades", "health_conditions", "income",
    "languages", "name", "scores", "siblings", "student_expenses",
)

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, SPARK_TYPES[FIELD_BY_COLUMN[c].kind], True) for c in RECORD_COLUMNS]
)

INT_COLUMNS = tuple(c for c in RECORD_COLUMNS if FIELD_BY_COLUMN[c].kind == "int")
STRING_COLUMNS = ("city", "name")
COLLECTION_COLUMNS = tuple(
    c for c in RECORD_COLUMNS
    if FIELD_BY_COLUMN[c].kind in ("string_map", "int_map", "string_set", "scores")
)

# Defaults given to a field the intake record does not supply correctly.
INT_DEFAULT = -1
STRING_DEFAULT = ""
GPA_DEFAULT = -1.0

# Raw intake tables.
LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# GPA cohort thresholds, compared against the exact 32-bit stored value widened
# to double: honor list above 3.5, pass at 1.5, 33% scholarship 3.5..3.64,
# 50% scholarship above 3.64.
HONOR_ABOVE = 3.5
PASS_FROM = 1.5
SCHOLARSHIP33_FROM = 3.5
SCHOLARSHIP33_TO = 3.64
SCHOLARSHIP50_ABOVE = 3.64

COHORTS: tuple[str, ...] = (
    "honor_list",
    "passed_students",
    "failed_students",
    "scholarship1_recipients",
    "scholarship2_recipients",
)
YEAR_COUNTS_TABLE = "students_per_academic_year"
RESULT_TABLES: tuple[str, ...] = COHORTS + (YEAR_COUNTS_TABLE,)

# Declared column types of the six result tables.  The cohort tables do not share
# one layout: most keep only the whole part of the GPA, and passed_students keeps
# the year as text.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "honor_list": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("year_of_study", T.IntegerType()), T.StructField("gpa", T.FloatType())]),
    "passed_students": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("year_of_study", T.StringType()), T.StructField("gpa", T.IntegerType())]),
    "failed_students": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("year_of_study", T.IntegerType()), T.StructField("gpa", T.IntegerType())]),
    "scholarship1_recipients": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("year_of_study", T.IntegerType()), T.StructField("gpa", T.IntegerType())]),
    "scholarship2_recipients": T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("year_of_study", T.IntegerType()), T.StructField("gpa", T.IntegerType())]),
    "students_per_academic_year": T.StructType([
        T.StructField("year_of_study", T.IntegerType()),
        T.StructField("students_count", T.IntegerType())]),
}
RESULT_KEYS: dict[str, tuple[str, ...]] = {
    **{c: ("id",) for c in COHORTS},
    YEAR_COUNTS_TABLE: ("year_of_study",),
}

# Long form that returns all six result tables as one relation.
LONG_RESULT_SCHEMA = T.StructType([
    T.StructField("result_table", T.StringType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("year_of_study", T.IntegerType()),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("students_count", T.IntegerType()),
])

DEFAULT_NAMESPACE = "studentslog"
BASE_TABLE = "ce_students"
