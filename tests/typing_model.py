"""A plain-Python model of the intake typing rules, used as a brute-force check.

It parses with Python's ``json`` module (exact decimals, last value of a repeated
key, no NaN/Infinity tokens) and applies the per-field rules record by record, so
it shares no code with the Spark implementation.
"""

from __future__ import annotations

import json
import math
import struct
from decimal import Decimal

import numpy as np

INT_KEYS = {"id": "id", "age": "age", "Year Of Study": "year_of_study", "attendance": "attendance",
            "family income": "income", "siblings": "siblings", "children": "children",
            "finished credits": "finished_credits"}
STRING_KEYS = {"name": "name", "city": "city"}


class Invalid(Exception):
    pass


def _no_constants(token):
    raise Invalid(token)


def parse(text):
    """('blank'|'malformed', None) or ('ok', value)."""
    if text is None or text.strip(" \t\n\r\x0b\x0c") == "":
        return "blank", None
    try:
        value = json.loads(text, object_pairs_hook=dict, parse_float=Decimal,
                           parse_constant=_no_constants)
    except (ValueError, Invalid, RecursionError):
        return "malformed", None
    return "ok", value


def is_number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def as_int(v):
    if not is_number(v):
        return None
    d = Decimal(v)
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -2**31 <= i < 2**31 else None


def float32_of(v) -> float:
    """Nearest 32-bit float to the exact decimal value (ties to even)."""
    d = Decimal(v)
    approx = np.float32(float(d))
    if math.isinf(approx):
        return float(approx)
    best = None
    for cand in (np.nextafter(approx, np.float32(-np.inf)), approx, np.nextafter(approx, np.float32(np.inf))):
        if math.isinf(cand):
            continue
        err = abs(Decimal(float(cand)) - d)
        bits = struct.unpack("<I", struct.pack("<f", float(cand)))[0]
        key = (err, bits & 1)
        if best is None or key < best[0]:
            best = (key, float(cand))
    return best[1]


def type_record(value):
    obj = value if isinstance(value, dict) else {}
    rec = {}
    for key, col in INT_KEYS.items():
        i = as_int(obj.get(key))
        rec[col] = -1 if i is None else i
    for key, col in STRING_KEYS.items():
        v = obj.get(key)
        rec[col] = v if isinstance(v, str) else ""
    g = obj.get("GPA")
    rec["gpa"] = float32_of(g) if is_number(g) else -1.0
    grades = obj.get("grades")
    rec["grades"] = (dict(grades) if isinstance(grades, dict)
                     and all(isinstance(x, str) for x in grades.values()) else {})
    exp = obj.get("student expenses")
    rec["student_expenses"] = ({k: as_int(x) for k, x in exp.items()} if isinstance(exp, dict)
                               and all(as_int(x) is not None for x in exp.values()) else {})
    for col in ("languages", "health_conditions"):
        arr = obj.get(col)
        ok = isinstance(arr, list) and all(isinstance(x, str) for x in arr)
        rec[col] = sorted(set(arr), key=lambda s: s.encode("utf-8", "surrogatepass")) if ok else []
    scores = obj.get("scores")
    out = {}
    if isinstance(scores, list) and all(isinstance(x, dict) for x in scores):
        for el in scores:
            subject = el.get("subject")
            score = as_int(el.get("score"))
            out[subject if isinstance(subject, str) else ""] = -1 if score is None else score
    rec["scores"] = out
    return rec


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"
