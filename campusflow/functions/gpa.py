"""GPA cohort predicates and the integer form some result tables store.

GPAs are 32-bit floats compared against decimal thresholds after widening to
double, so a stored 3.64 (3.6400001...) is above 3.64 while 3.5 and 1.5 are exact.
Spark orders NaN above every number, so every predicate excludes NaN explicitly:
a NaN GPA belongs to no cohort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow import schema as S


def _exact(gpa: Column) -> Column:
    return gpa.cast("double")


def _known(gpa: Column) -> Column:
    return gpa.isNotNull() & ~F.isnan(_exact(gpa))


def honor(gpa: Column) -> Column:
    return _known(gpa) & (_exact(gpa) > F.lit(S.HONOR_ABOVE))


def passed(gpa: Column) -> Column:
    return _known(gpa) & (_exact(gpa) >= F.lit(S.PASS_FROM))


def failed(gpa: Column) -> Column:
    return _known(gpa) & (_exact(gpa) < F.lit(S.PASS_FROM))


def scholarship33(gpa: Column) -> Column:
    g = _exact(gpa)
    return _known(gpa) & (g >= F.lit(S.SCHOLARSHIP33_FROM)) & (g <= F.lit(S.SCHOLARSHIP33_TO))


def scholarship50(gpa: Column) -> Column:
    return _known(gpa) & (_exact(gpa) > F.lit(S.SCHOLARSHIP50_ABOVE))


COHORT_PREDICATES = {
    "honor_list": honor,
    "passed_students": passed,
    "failed_students": failed,
    "scholarship1_recipients": scholarship33,
    "scholarship2_recipients": scholarship50,
}


def in_cohort(cohort: str, gpa: Column) -> Column:
    return COHORT_PREDICATES[cohort](gpa)


def truncated_int(value: Column) -> Column:
    """Whole part toward zero as INT, saturating at the int range like a JVM narrowing."""
    d = value.cast("double")
    clamped = F.greatest(F.least(d, F.lit(2147483647.0)), F.lit(-2147483648.0))
    return F.when(~F.isnan(d), clamped.cast("int"))
