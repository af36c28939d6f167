"""Text rendering of records and summaries, as column expressions.

The per-record report is the labelled 16-line block used to check parsed records by
eye; the summary is the total head count followed by one line per academic year.
Collections are rendered sorted (``[a, b]`` and ``[k -> v, ...]``) so the text is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.schema import FIELDS


def float_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same 32-bit float, with a fraction.

    ``3.0``, ``-1.0``, ``3.64``; ``NaN`` and infinities keep their names.
    """
    s = c.cast("float").cast("string")
    return F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)


def list_text(arr: Column) -> Column:
    """``[a, b]`` with elements in code-point order; ``[]`` when empty or NULL."""
    body = F.array_join(F.array_sort(F.coalesce(arr, F.array().cast("array<string>"))), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))


def map_text(m: Column) -> Column:
    """``[k -> v, ...]`` sorted by key; ``[]`` when empty or NULL."""
    entries = F.array_sort(F.map_entries(m))
    parts = F.transform(entries, lambda e: F.concat(
        e.getField("key"), F.lit(" -> "), e.getField("value").cast("string")))
    return F.concat(F.lit("["), F.coalesce(F.array_join(parts, ", "), F.lit("")), F.lit("]"))


def _value_text(column: str, kind: str) -> Column:
    c = F.col(column)
    if kind == "int":
        return c.cast("string")
    if kind == "string":
        return c
    if kind == "float":
        return float_text(c)
    if kind == "string_set":
        return list_text(c)
    return map_text(c)


def record_report(fields=FIELDS) -> Column:
    """The labelled 16-line text block of one typed record (lines joined by ``\\n``)."""
    lines = [F.concat(F.lit(f"{f.report_label}: "), _value_text(f.column, f.kind)) for f in fields]
    return F.concat_ws("\n", *lines)


def total_line(total: Column) -> Column:
    return F.format_string("The number of students is: %d", total)


def year_line(year: Column, count: Column) -> Column:
    return F.format_string("Year: %d, Students Count: %d", year, count)
