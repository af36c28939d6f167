"""Intake jobs against the plain-Python model of the typing rules, over the given tables."""

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from campusflow import schema as S
from campusflow.plans import table_jobs

from . import typing_model as R
from .compare import as_bag
from .conftest import data_dir

SCALES = ["sf0.01", "odd"]
WITH_LARGEST = SCALES + ["sf0.1"]
REC_COLS = ("id", "year_of_study", "age", "attendance", "children", "city", "finished_credits", "gpa",
            "grades", "health_conditions", "income", "languages", "name", "scores", "siblings",
            "student_expenses")


def _lines(scale):
    con = duckdb.connect()
    return con.execute(
        f"SELECT line_id, src_path, line_no, line FROM read_parquet('{data_dir(scale)}/student_lines.parquet')"
    ).fetchall()


def _batches(scale):
    con = duckdb.connect()
    return con.execute(
        f"SELECT batch_path, body FROM read_parquet('{data_dir(scale)}/student_batches.parquet')").fetchall()


def _model_lines(scale):
    out = []
    for line_id, src_path, line_no, text in _lines(scale):
        status, value = R.parse(text)
        out.append((line_id, src_path, line_no, text, status, value))
    return out


def _row(rec):
    return tuple(rec[c] for c in REC_COLS)


@pytest.mark.parametrize("scale", WITH_LARGEST)
def test_typed_records_from_lines(spark, scale):
    want = [(lid,) + _row(R.type_record(v)) for lid, _, _, _, st, v in _model_lines(scale) if st == "ok"]
    got = table_jobs.typed_records_from_lines(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantined_lines(spark, scale):
    want = [(lid, p, n, st) for lid, p, n, _, st, _ in _model_lines(scale) if st != "ok"]
    got = table_jobs.quarantined_lines(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_field_entries(spark, scale):
    recs = [(lid, R.type_record(v)) for lid, _, _, _, st, v in _model_lines(scale) if st == "ok"]
    scores = [(lid, k, x) for lid, r in recs for k, x in r["scores"].items()]
    grades = [(lid, k, x) for lid, r in recs for k, x in r["grades"].items()]
    expenses = [(lid, k, x) for lid, r in recs for k, x in r["student_expenses"].items()]
    sets = [(lid, f, x) for lid, r in recs for f in ("languages", "health_conditions") for x in r[f]]
    folder = data_dir(scale)
    assert as_bag(table_jobs.score_entries(spark, folder).collect()) == as_bag(scores)
    assert as_bag(table_jobs.grade_entries(spark, folder).collect()) == as_bag(grades)
    assert as_bag(table_jobs.expense_entries(spark, folder).collect()) == as_bag(expenses)
    assert as_bag(table_jobs.string_set_entries(spark, folder).collect()) == as_bag(sets)


def _latest(model, key):
    best = {}
    for lid, p, n, _, st, v in model:
        if st != "ok":
            continue
        rec = R.type_record(v)
        k = tuple(rec[c] for c in key)
        if k not in best or (p, n) > best[k][0]:
            best[k] = ((p, n), rec)
    return [_row(rec) for _, rec in best.values()]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_json_lines_keeps_latest_per_id(spark, scale):
    want = _latest(_model_lines(scale), ("id",))
    got = table_jobs.ingest_json_lines(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_record_per_id_year(spark, scale):
    want = _latest(_model_lines(scale), ("id", "year_of_study"))
    got = table_jobs.latest_record_per_id_year(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_id_statistics(spark, scale):
    model = [m for m in _model_lines(scale) if m[4] == "ok"]
    ids = [R.type_record(v)["id"] for *_, v in model]
    folder = data_dir(scale)
    # duplicate_id_versions
    by_id = defaultdict(list)
    for (lid, p, n, text, _, v), i in zip(model, ids):
        by_id[i].append(((p, n), lid, text))
    want = [(i, len(rows), len({t for _, _, t in rows}), max(rows)[1])
            for i, rows in by_id.items() if len(rows) >= 2]
    assert as_bag(table_jobs.duplicate_id_versions(spark, folder).collect()) == as_bag(want)
    # top_ids_by_versions
    counts = Counter(ids)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [tuple(r) for r in table_jobs.top_ids_by_versions(spark, folder).orderBy("rank").collect()]
    assert got == [(k + 1, i, c) for k, (i, c) in enumerate(top)]
    # student_count (input side)
    row = table_jobs.student_count(spark, folder).first()
    assert (row.input_records, row.input_students) == (len(ids), len(set(ids)))
    # approximate distinct ids within 5%
    approx = table_jobs.approx_distinct_ids_in_lines(spark, folder).first().distinct_ids
    assert abs(approx - len(set(ids))) <= 0.05 * len(set(ids))


@pytest.mark.parametrize("scale", WITH_LARGEST)
def test_export_files(spark, scale):
    folder = data_dir(scale)
    statuses, elements, typed = [], [], []
    for path, body in _batches(scale):
        st, v = R.parse(body)
        if st == "blank":
            statuses.append((path, "empty"))
        elif st == "malformed":
            statuses.append((path, "malformed"))
        elif not isinstance(v, list):
            statuses.append((path, "not_array"))
        else:
            for pos, el in enumerate(v):
                elements.append((path, pos, R.kind(el)))
                typed.append((path, pos) + _row(R.type_record(el)))
    assert as_bag(table_jobs.rejected_batch_files(spark, folder).collect()) == as_bag(statuses)
    assert as_bag(table_jobs.json_array_elements(spark, folder).collect()) == as_bag(elements)
    assert as_bag(table_jobs.typed_records_from_files(spark, folder).collect()) == as_bag(typed)
    best = {}
    for path, pos, *rec in typed:
        if rec[0] not in best or (path, pos) > best[rec[0]][0]:
            best[rec[0]] = ((path, pos), tuple(rec))
    want = [r for _, r in best.values()]
    assert as_bag(table_jobs.ingest_json_files(spark, folder).collect()) == as_bag(want)


def _status(obj, key, kind):
    if not isinstance(obj, dict) or key not in obj:
        return "missing"
    v = obj[key]
    if v is None:
        return "null_value"
    good = {
        "int": lambda: R.as_int(v) is not None,
        "string": lambda: isinstance(v, str),
        "float": lambda: R.is_number(v),
        "string_map": lambda: isinstance(v, dict) and all(isinstance(x, str) for x in v.values()),
        "int_map": lambda: isinstance(v, dict) and all(R.as_int(x) is not None for x in v.values()),
        "string_set": lambda: isinstance(v, list) and all(isinstance(x, str) for x in v),
        "scores": lambda: isinstance(v, list) and all(isinstance(x, dict) for x in v),
    }[kind]()
    return "ok" if good else "wrong_type"


@pytest.mark.parametrize("scale", SCALES)
def test_field_default_audit(spark, scale):
    counts = {f.json_key: Counter() for f in S.FIELDS}
    for *_, st, v in _model_lines(scale):
        if st == "ok":
            for f in S.FIELDS:
                counts[f.json_key][_status(v, f.json_key, f.kind)] += 1
    want = [(k, c["missing"], c["null_value"], c["wrong_type"], c["ok"]) for k, c in counts.items()]
    got = table_jobs.field_default_audit(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("scale", SCALES)
def test_key_case_mismatches(spark, scale):
    want = []
    for lid, _, _, _, st, v in _model_lines(scale):
        if st == "ok" and isinstance(v, dict):
            for f in S.FIELDS:
                if f.json_key not in v:
                    found = sorted((k for k in v if k.lower() == f.json_key.lower()),
                                   key=lambda k: k.encode("utf-8", "surrogatepass"))
                    if found:
                        want.append((lid, f.json_key, found[0]))
    got = table_jobs.key_case_mismatches(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


def _id_reason(v):
    if not isinstance(v, dict):
        return "not_object"
    if "id" not in v:
        return "missing"
    x = v["id"]
    if x is None:
        return "null"
    if not R.is_number(x):
        return "not_number"
    if x != int(x):
        return "not_integral"
    if R.as_int(x) is None:
        return "out_of_range"
    return "explicit"


@pytest.mark.parametrize("scale", SCALES)
def test_id_default_collapse(spark, scale):
    reasons = Counter(_id_reason(v) for *_, st, v in _model_lines(scale)
                      if st == "ok" and R.type_record(v)["id"] == -1)
    got = {r.reason: r.records for r in table_jobs.id_default_collapse(spark, data_dir(scale)).collect()}
    assert got == dict(reasons)


def _text(v):
    if isinstance(v, float):
        if v != v:
            return "NaN"
        return np.format_float_positional(np.float32(v), unique=True, trim="0")
    if isinstance(v, dict):
        items = sorted(v.items(), key=lambda kv: kv[0].encode("utf-8", "surrogatepass"))
        return "[" + ", ".join(f"{k} -> {x}" for k, x in items) + "]"
    if isinstance(v, list):
        return "[" + ", ".join(v) + "]"
    return str(v)


@pytest.mark.parametrize("scale", SCALES)
def test_student_report_text(spark, scale):
    want = []
    for lid, _, _, _, st, v in _model_lines(scale):
        if st == "ok":
            rec = R.type_record(v)
            want.append((lid, "\n".join(f"{f.report_label}: {_text(rec[f.column])}" for f in S.FIELDS)))
    got = table_jobs.student_report_text(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(want)


def _store_rows(scale):
    con = duckdb.connect()
    cols = ", ".join(REC_COLS)
    return con.execute(f"SELECT {cols} FROM read_parquet('{data_dir(scale)}/student_store.parquet')").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_upsert_store_and_change_capture(spark, scale):
    new = {r[0]: r for r in _latest(_model_lines(scale), ("id",))}
    stored = _store_rows(scale)
    merged = [r for r in stored if r[0] not in new] + list(new.values())
    got = table_jobs.ingest_upsert_store(spark, data_dir(scale)).collect()
    assert as_bag(got) == as_bag(merged)

    def same(a, b):
        return as_bag([a]) == as_bag([b])

    by_id = {}
    for r in stored:
        by_id.setdefault(r[0], []).append(r)
    want = {}
    for i in set(by_id) | set(new):
        if i not in by_id:
            want[i] = "inserted"
        elif i not in new:
            want[i] = "unchanged"
        elif len(by_id[i]) == 1 and same(by_id[i][0], new[i]):
            want[i] = "unchanged"
        else:
            want[i] = "updated"
    got_changes = {r.id: r.change for r in table_jobs.store_change_capture(spark, data_dir(scale)).collect()}
    assert got_changes == want


@pytest.mark.parametrize("scale", SCALES)
def test_file_stats_and_year_estimates(spark, scale):
    folder = data_dir(scale)
    want = []
    for path, body in _batches(scale):
        st, v = R.parse(body)
        if st == "blank":
            want.append((path, "empty", 0, 0, 0))
        elif st == "malformed":
            want.append((path, "malformed", 0, 0, 0))
        elif not isinstance(v, list):
            want.append((path, "not_array", 0, 0, 0))
        else:
            ids = {R.type_record(el)["id"] for el in v}
            want.append((path, "ok", len(v), sum(isinstance(el, dict) for el in v), len(ids)))
    assert as_bag(table_jobs.ingest_file_stats(spark, folder).collect()) == as_bag(want)

    per_year = defaultdict(list)
    for *_, st, v in _model_lines(scale):
        if st == "ok":
            rec = R.type_record(v)
            per_year[rec["year_of_study"]].append(rec["id"])
    got = {r.year_of_study: r for r in table_jobs.approx_distinct_students_per_year(spark, folder).collect()}
    assert set(got) == set(per_year)
    for year, ids in per_year.items():
        assert got[year].records == len(ids)
        assert abs(got[year].distinct_students - len(set(ids))) <= 0.05 * len(set(ids))
