"""Pipeline stages on clashing columns and odd rows, and secrets in long texts.  All texts and credentials are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import queries, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, spans string, known string, lang_pred string"


def _words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=5)) for _ in range(n))


def _row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), 7, "s", "k", "l")


@pytest.fixture(scope="module")
def docs(spark):
    copy = _words(1, 60)
    rows = [_row(1, copy), _row(2, copy + " end"), _row(3, _words(3, 60)), _row(3, _words(3, 60)), _row(4, _words(4, 50)), _row(4, _words(5, 50)),
            _row(None, copy), _row(None, _words(6, 50)), _row(5, None), _row(6, "12 34"), _row(7, "password = abcdefghijkl0 " + _words(7, 20), None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_each_stage_keeps_columns_and_defines_odd_rows(spark, docs):
    def ids(rows):
        return sorted((r.doc_id or 0) for r in rows.collect())

    spoken = corpus_pipeline.identify_languages(spark, docs, "")
    assert ids(spoken) == [0, 0, 1, 2, 3, 3, 4, 4, 7] and spoken.columns == docs.columns
    single = corpus_pipeline.drop_near_copies(spark, spoken, "")
    assert ids(single) == [0, 0, 1, 3, 4, 4, 7] and single.schema == docs.schema
    masked = corpus_pipeline.mask_secrets(spark, single, "")
    assert ids(masked) == ids(single) and masked.columns == docs.columns
    assert masked.where("doc_id = 7").first().text.startswith("[secret] ")
    assert masked.where("doc_id = 1").first()[5:] == (7, "s", "k", "l")
    mixed = corpus_pipeline.mix_sources(spark, masked, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) >= {0, 7}
    assert corpus_pipeline.pack_sequences(spark, mixed, "").count() > 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0


def test_time_grows_with_the_text(spark):
    draw = random.Random(1)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(draw.choices(signs, k=24)) for _ in range(40_000)]
    blob = "".join(draw.choices(signs, k=100_000))
    long = spark.createDataFrame([(1, " ".join(tokens)), (2, f"{blob} {_words(1, 100_000)}")], "doc_id long, text string").repartition(2)
    start = time.time()
    found = {r.doc_id: r.n for r in secret_scan.find_secrets(long).select("doc_id", F.size("spans").alias("n")).collect()}
    assert found[2] == 1 and found[1] >= 0 and time.time() - start < 90


def test_known_formats_match_a_plain_scan(spark, tmp_path):
    patterns = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    draw, parts = random.Random(8), ["password", "Api_Key", "apikey", "TOKEN", " ", "  ", ":", "=", '"', "'", "é", "AKIA", "0123456789abcdef", "ABCDEFGHIJKLMN", "x", "short", "/+_.", "12345678"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secret_spans(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_assign", "bigint"), ("n_access", "bigint"), ("n_hex", "bigint"), ("base_sha256", "string"), ("spans", "string")]
    for row in found.collect():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m.group(group)) >= least]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)).encode()).hexdigest()
