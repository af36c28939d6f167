"""Raw .jsonl landing files (made up for the test) read and ingested directly."""

import os

import pytest

from campusflow import schema as S
from campusflow.plans import ingest as IN
from campusflow.session import new_work_dir
from campusflow.sources.intake import read_landing_files


def test_landing_files_keep_file_order(spark):
    root = new_work_dir(spark, "landing")
    day1 = os.path.join(root, "dt=2026-01-05")
    day2 = os.path.join(root, "dt=2026-01-06")
    os.makedirs(day1)
    os.makedirs(day2)
    with open(os.path.join(day1, "batch-0.jsonl"), "w") as f:
        f.write('{"id": 1, "GPA": 2.0}\n{"id": 1, "GPA": 3.0}\n\n{"id": 2, "GPA": 1.0\n')
    with open(os.path.join(day2, "batch-0.jsonl"), "w") as f:
        f.write('{"id": 2, "GPA": 3.9}\n{"id": 3}\n')
    lines = read_landing_files(spark, root)
    assert lines.count() == 6
    work = new_work_dir(spark, "landing-ingest")
    table = IN.base_table(spark, f"{work}/{S.BASE_TABLE}")
    rows = {r.id: r.gpa for r in IN.ingest_lines(spark, lines, table, work).collect()}
    assert rows == {1: 3.0, 2: pytest.approx(3.9, abs=1e-6), 3: -1.0}
