"""Secrets in texts: known formats, and strings that look drawn at random.

Known formats are found by pattern.  Other long tokens go through tests of randomness for the
encoding they seem to have: even use of the alphabet (chi-squared), runs above and below its
middle, and correlation of neighbouring signs.  A token passes when ordinary wording would
hardly look so even at its length, with the share of false finds held down for each range of
lengths over the whole corpus.  Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import staged

# Kind, pattern, group whose length counts, and its least length.
KNOWN = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
# Alphabets by the pattern a token must match, the first that does: signs in the order of their values.
ALPHABETS = (
    (r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[A-F])(?=.*[0-9])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[A-Z])(?=.*[2-7])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[a-z])(?=.*[0-9])[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*[A-Z])(?=.*[0-9])[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
# Chance that two signs of ordinary wording are equal.
WORDING_REPEAT = 0.065
_SLICE = 200
SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often and in whatever loop it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str, rank: int, kind: str, group: int = 0, least: int = 1, worded: bool = False) -> Column:
    """Leftmost non-overlapping matches as spans in code points, without those whose ``group`` is too short.

    With ``worded``, each span carries its text as ``kind``.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("own"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), (part["hit"] if worded else F.lit(kind)).alias("kind")))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(F.length(part["own"]) >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def several(done: Column, slice_of_parts: Column) -> Column:
        own = F.aggregate(slice_of_parts, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return bound(own, lambda o: F.struct(o["at"].alias("at"), F.concat(done["spans"], F.array(o["spans"])).alias("spans")))

    def spans(p: Column) -> Column:
        # Each step copies the spans before it, so they are gathered slice by slice.
        slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _SLICE).cast("int")), lambda i: F.slice(p, i * _SLICE + 1, _SLICE))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.flatten(F.aggregate(slices, start, several, lambda done: done["spans"]))

    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), bound(parts, spans)).otherwise(none)


def _total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda a, x: a + x)


def _judged(t: Column) -> Column:
    """The tests over ``values``, the places of a token's signs in an alphabet of ``k``; ``n`` of them with a mean of ``mean``."""
    values, n, k, mean = t["values"], t["n"], t["k"], t["mean"]
    squares = _total(F.transform(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda x: x == v)), F.lit(2.0))))
    chi = k * squares / n - n
    extra = (n - 1) * (k * WORDING_REPEAT - 1)
    # Small alphabets are used evenly by wording too; there a plain count of distinct signs has to do.
    extra = F.greatest(extra, (n - 1) * 1.0)
    even = (k - 1 + extra - chi) / F.sqrt(2 * (k - 1 + 2 * extra))
    above = _total(F.transform(values, lambda v: (v >= k / 2).cast("double")))
    after, before = F.slice(values, 2, F.size(values) - 1), F.slice(values, 1, F.size(values) - 1)
    runs = 1 + _total(F.zip_with(before, after, lambda a, b: ((a >= k / 2) != (b >= k / 2)).cast("double")))
    expected = 2 * above * (n - above) / n + 1
    serial = _total(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean))) / F.greatest(
        _total(F.transform(values, lambda v: (v - mean) * (v - mean))), F.lit(1e-9)) * F.sqrt(n)

    def chance(s: Column) -> Column:
        spread = F.sqrt(F.greatest((s["expected"] - 1) * (s["expected"] - 2) / (n - 1), F.lit(1e-9)))
        random = (F.abs(s["runs"] - s["expected"]) <= 3.3 * spread) & (F.abs(s["serial"]) <= 3.3) & (s["even"] > 0)
        return F.when(random, F.exp(-s["even"] * s["even"] / 2) / (F.greatest(s["even"], F.lit(1.0)) * 2.5066)).otherwise(1.0)

    return bound(F.struct(runs.alias("runs"), expected.alias("expected"), serial.alias("serial"), even.alias("even")), chance)


def unlikely_wording(token: Column) -> Column:
    """Bound on the chance that ordinary wording looks as random as ``token``; 1 if a test speaks against chance.

    Null for a token of no known encoding.  Each step is computed once, so the time grows with the token's length.
    """
    def alphabet(t: Column) -> Column:
        signs = F.lit(None).cast("string")
        for pattern, own in reversed(ALPHABETS):
            signs = F.when(t.rlike(pattern), F.lit(own)).otherwise(signs)
        return F.struct(t.alias("token"), signs.alias("signs"))

    def placed(t: Column) -> Column:
        values = F.transform(F.split(t["token"], ""), lambda sign: F.instr(t["signs"], sign).cast("double") - 1)
        return F.when(t["signs"].isNotNull(), bound(F.struct(values.alias("values"), F.length(t["signs"]).cast("double").alias("k")), measured))

    def measured(t: Column) -> Column:
        n = F.size(t["values"]).cast("double")
        return bound(F.struct(t["values"].alias("values"), t["k"].alias("k"), n.alias("n"), (_total(t["values"]) / n).alias("mean")), _judged)

    return bound(token, lambda t: bound(alphabet(t), placed))


def _limits(tokens: DataFrame, false_share: float) -> dict[int, float]:
    """Largest chance to accept per range of lengths, by the Benjamini-Hochberg rule on chances binned by power of two."""
    bins = (tokens.select(F.inline("tokens")).where("chance is not null")
            .groupBy("span_length", F.ceil(F.log2(F.greatest("chance", F.lit(1e-60)))).cast("int").alias("power")).count())
    limits: dict[int, float] = {}
    by_length: dict[int, list] = {}
    for row in bins.orderBy("span_length", "power").collect():  # 8 lengths of 200 bins at most
        by_length.setdefault(row.span_length, []).append((row.power, row["count"]))
    for length, rows in by_length.items():
        tested, found = sum(n for _, n in rows), 0
        for power, n in rows:
            found += n
            if 2.0 ** power * tested <= false_share * found:
                limits[length] = 2.0 ** power
    return limits


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), false_share: float = 0.001) -> DataFrame:
    """Spans of secrets in each text: the ``keep`` columns, ``known`` and ``spans``.

    Both are arrays of ``start``, ``rank``, ``end`` and ``kind`` in order of start; places are code
    points, ends exclusive.  ``known`` has the known formats, ``spans`` also the random strings that
    overlap none of them.  ``false_share`` is the share of false finds accepted among random strings.
    A null or empty text has no spans.  Repeated rows give a row each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_sort(F.concat(*[matches(text, pattern, rank, kind, group, least)
                                    for rank, (kind, pattern, group, least) in enumerate(KNOWN)]))
    tokens = matches(text, TOKEN, len(KNOWN), RANDOM, worded=True)
    judged = F.transform("tokens", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.least(F.floor(F.log2(s["end"] - s["start"])), F.lit(11)).cast("int").alias("span_length"),
        unlikely_wording(s["kind"]).alias("chance")))
    scanned = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], known.alias("known"), tokens.alias("tokens"))
    scanned = staged(scanned.select(*[f"_{i}" for i in range(len(keep))], "known", judged.alias("tokens")), "scanned-texts")
    limits = _limits(scanned, false_share)

    def accepted(s: Column) -> Column:
        limit = F.lit(-1.0)
        for length, most in limits.items():
            limit = F.when(s["span_length"] == length, most).otherwise(limit)
        clear = ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return (s["chance"] <= limit) & clear

    random = F.transform(F.filter("tokens", accepted), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KNOWN)).alias("rank"), s["end"].alias("end"), F.lit(RANDOM).alias("kind")))
    return scanned.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "known",
                          F.array_sort(F.concat("known", random)).alias("spans"))


def written(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"]).alias("out"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
