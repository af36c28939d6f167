"""Skew-safe scans against brute force on small made-up rows with a hot group."""

import random

from pyspark.sql import functions as F

from campusflow.operators.dominance import dominating_min, out_of_order, rank_within
from campusflow.plans import table_jobs

from .conftest import data_dir


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if rnd.random() < 0.4 else rnd.randint(1, 12)   # group 0 is hot
        rows.append((i, g, f"p{rnd.randint(0, 9)}", rnd.randint(1, 50), rnd.randint(0, 30), rnd.randint(0, 10_000)))
    # Keep (path, no) unique within a group, as order keys are.
    seen, out = set(), []
    for r in rows:
        if (r[1], r[2], r[3]) not in seen:
            seen.add((r[1], r[2], r[3]))
            out.append(r)
    return out


SCHEMA = "row_id long, g int, path string, no int, t int, v long"


def test_rank_within_matches_sorting(spark):
    rows = _rows()
    got = {r.row_id: (r.rank, r.group_size)
           for r in rank_within(spark.createDataFrame(rows, SCHEMA), ["g"], ["path", "no"]).collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[3]))
        for k, r in enumerate(members):
            assert got[r[0]] == (k, len(members))


def test_dominating_min_matches_brute_force(spark):
    rows = _rows()
    want = {}
    for a in rows:
        cands = [b[5] for b in rows if b[1] == a[1] and (b[2], b[3]) > (a[2], a[3]) and b[4] < a[4]]
        if cands:
            want[a[0]] = min(cands)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.row_id: r.dominating_min for r in dominating_min(df, ["g"], ["path", "no"], "t", "v", "row_id").collect()}
    assert got == want


def test_late_lines_on_given_tables(spark):
    folder = data_dir("odd")
    typed = table_jobs.typed_records_from_lines(spark, folder).select("line_id", "id")
    lines = spark.read.parquet(f"{folder}/student_lines.parquet").join(typed, "line_id").collect()
    by_id = {}
    for r in lines:
        by_id.setdefault(r.id, []).append(r)
    want = {}
    for members in by_id.values():
        for a in members:
            newer = [b.line_id for b in members
                     if (b.src_path, b.line_no) > (a.src_path, a.line_no) and b.received_at < a.received_at]
            if newer:
                want[a.line_id] = (a.id, min(newer))
    got = {r.line_id: (r.id, r.newer_line_id)
           for r in table_jobs.latest_version_late_lines(spark, folder).collect()}
    assert got == want


def test_running_scans_never_use_a_shrinking_frame(spark, capsys):
    """A frame up to the end of its group is computed anew for each row: quadratic in a large group."""
    rows = spark.createDataFrame([("g", "p", 1, 5, 1)], "g string, path string, no long, t long, id long")
    out_of_order(rows, ["g"], ["path", "no"], "t").explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan
    assert "unboundedfollowing" not in plan.replace("unboundedpreceding$(), unboundedfollowing", "")  # whole groups are computed once
