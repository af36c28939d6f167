"""Generated records (made up for the test) typed by Spark and by the plain-Python model."""

import json
import random

from campusflow import schema as S
from campusflow.plans import table_jobs
from campusflow.session import new_work_dir

from . import typing_model as R
from .compare import as_bag

KEYS = ["id", "name", "age", "city", "Year Of Study", "scores", "grades", "GPA", "attendance",
        "family income", "student expenses", "siblings", "children", "finished credits", "languages",
        "health_conditions", "gpa", "note"]


def _scalar(rnd):
    return rnd.choice([
        lambda: str(rnd.randint(-5, 100)),
        lambda: f"{rnd.randint(-5, 100)}.0",
        lambda: f"{rnd.randint(-50, 50) / 10}",
        lambda: f"{rnd.randint(1, 9)}e{rnd.randint(0, 3)}",
        lambda: f"{rnd.randint(1, 9)}E-{rnd.randint(1, 3)}",
        lambda: str(rnd.choice([2 ** 31 - 1, 2 ** 31, -2 ** 31, -2 ** 31 - 1, 3000000000, 10 ** 25])),
        lambda: json.dumps(rnd.choice(["20", "3.9", "NaN", "", " x ", "Ärger", "日本"])),
        lambda: rnd.choice(["true", "false", "null"]),
        lambda: json.dumps(rnd.choice([3.64, 3.5, 1.5, 1.49, 3.6400001, 0.1, 4.0])),
    ])()


def _value(rnd, depth=0):
    kind = rnd.random()
    if depth < 2 and kind < 0.15:
        return "[" + ", ".join(_value(rnd, depth + 1) for _ in range(rnd.randint(0, 4))) + "]"
    if depth < 2 and kind < 0.3:
        items = [f'{json.dumps(rnd.choice(["Math", "Art", "math", "", "subject", "score"]))}: {_value(rnd, depth + 1)}'
                 for _ in range(rnd.randint(0, 4))]
        return "{" + ", ".join(items) + "}"
    if depth < 2 and kind < 0.45:
        pairs = []
        for _ in range(rnd.randint(0, 4)):
            parts = []
            if rnd.random() < 0.85:
                parts.append(f'"subject": {json.dumps(rnd.choice(["Math", "Art", "math", "Physics"]))}')
            if rnd.random() < 0.85:
                parts.append(f'"score": {_scalar(rnd)}')
            pairs.append("{" + ", ".join(parts) + "}")
        return "[" + ", ".join(pairs) + "]"
    return _scalar(rnd)


def _record(rnd):
    keys = rnd.sample(KEYS, rnd.randint(0, len(KEYS)))
    if rnd.random() < 0.2 and keys:
        keys.append(rnd.choice(keys))           # a repeated key
    return "{" + ", ".join(f"{json.dumps(k)}: {_value(rnd)}" for k in keys) + "}"


def test_generated_records_typed_like_model(spark):
    rnd = random.Random(11)
    texts = [_record(rnd) for _ in range(1500)]
    folder = new_work_dir(spark, "fuzz")
    rows = [(i, f"landing/students/dt=2026-01-05/f{i % 7}.jsonl", i, t, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "line_id bigint, src_path string, line_no bigint, line string, received_at timestamp") \
        .write.parquet(f"{folder}/student_lines.parquet")
    want = []
    for i, t in enumerate(texts):
        status, value = R.parse(t)
        if status == "ok":
            rec = R.type_record(value)
            want.append((i,) + tuple(rec[c] for c in S.RECORD_COLUMNS))
    got = table_jobs.typed_records_from_lines(spark, folder).collect()
    assert len(want) > 1000
    assert as_bag(got) == as_bag(want)
