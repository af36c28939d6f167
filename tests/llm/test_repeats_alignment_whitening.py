"""Repeated passages, token alignment and whitening against brute force.  All rows are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campusflow.llm import queries, repeats, token_alignment, whitening

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_words long, n_a long, groups string"


def _words(seed, n, vocabulary=300):
    draw = random.Random(seed)
    return [f"w{draw.randint(0, vocabulary)}" for _ in range(n)]


def _texts():
    passage, base = _words(1, 60), _words(2, 400)
    texts = [None, "", " \n\t ", "one", " ".join(_words(3, 49)), " ".join(_words(3, 50)), " ".join(_words(3, 50)), "Ä  日本\x85x\x1c y " * 40]
    for i in range(60):  # a shared passage at any offset, whole or short by some words
        own = _words(10 + i, random.Random(i).randint(0, 120))
        at = random.Random(-i).randint(0, len(own))
        texts.append("\t ".join(own[:at] + passage[: 45 + i % 16] + own[at:]))
    for i in range(30):  # copies with some words changed
        own = list(base)
        for at in random.Random(i).sample(range(400), i % 7):
            own[at] = f"changed{i}"
        texts.append(" ".join(own))
    return texts + ["x " * 500, "x " * 90, "y " * 30 + "x " * 60, " ".join(_words(9, 5000)), " ".join(_words(9, 6000)[900:]), texts[20], texts[20].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, 1, "extra") for i, t in enumerate(_texts())]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


def _left_by_brute_force(texts, window=50):
    seen, out = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[at:at + window]), i) < i:
                gone.update(range(at, at + window))
        out[i] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode())
    return out


@pytest.mark.parametrize("entries", [1_000_000, 500])
def test_passages_of_earlier_documents_go(docs, entries):
    expected = {i: row for i, row in _left_by_brute_force(_texts()).items() if row[1]}
    found = repeats.without_repeats(docs, bucket_entries=entries).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected and len(found) == len(expected) > 60


def test_repeats_in_odd_tables(spark, docs):
    base = " ".join(_words(2, 100))
    rows = [(None, base), (None, base), (5, base), (5, base), (6, base), (6, "other " + base), (7, base + " end")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_words, r.text) for r in found] == [(7, 101, "end")]  # 6 names two texts and stays out
    assert repeats.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("search", [repeats.block_hits, repeats.later_copies])
def test_a_task_holds_few_windows_at_once(monkeypatch, search):
    texts = MagicMock()  # keeps the function that each task runs
    texts.select.return_value = texts
    monkeypatch.setattr(repeats, "staged", lambda table, label: table)
    search(texts, 50, 50)
    send = texts.mapInArrow.call_args.args[0]
    draw = np.random.default_rng(1)
    batches = (pa.record_batch([pa.array([i]), pa.array([" ".join(map(str, draw.integers(0, 10**6, 50_000)))]), pa.array([[{"first": 0, "last": 49_000}]])],
                               ["doc_id", "text", "hits"]) for i in range(70))
    tracemalloc.start()
    try:
        assert sum(len(batch) for batch in send(batches)) >= 50
        assert tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()


def test_window_hashes_agree_with_equality_of_words():
    words = np.array([3, 5, 5, 5, 5, 3, 5, 5, 8], np.uint64)
    found = repeats.window_hashes(words, 3)
    groups = [tuple(words[i:i + 3]) for i in range(7)]
    assert all((found[i] == found[j]) == (groups[i] == groups[j]) for i in range(7) for j in range(7))
    assert len(repeats.window_hashes(words, 10)) == 0


def _tokens(text):
    own = token_alignment.aligner(*TOKENIZERS)
    one, two = own.first.encode(" " + text, add_special_tokens=False).ids, own.second.encode(text)
    return one, two, [own.first_bytes[i] for i in one], [own.second_bytes[i] for i in two]


def _aligned_by_brute_force(text):
    """Token counts, linked pairs and groups, from the byte offsets at which tokens of the whole text end."""
    if not text:
        return 0, 0, [], ""
    one, two, own, other = _tokens(text)
    if not b"".join(own) == b"".join(other) == f" {text}".encode():
        return 0, 0, [], ""
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (own, other)]
    both = sorted(set(ends[0]) & set(ends[1]))
    links = [(a, b) for end in both for a, x in zip(one, ends[0]) if x == end for b, y in zip(two, ends[1]) if y == end]
    groups = [[",".join(str(t) for t, x in zip(ids, side) if low < x <= high) for ids, side in zip((one, two), ends)] for low, high in zip([0, *both], both)]
    return len(one), len(two), links, ";".join("|".join(group) for group in groups)


def test_alignment_of_words_is_that_of_the_whole_text():
    own, draw = token_alignment.aligner(*TOKENIZERS), random.Random(4)
    parts = [" ", "  ", "   ", "\n", " \n", "The", "é", "<|endoftext|>", "<s>", "</s>", "<unk>", "\x1c", "\x85", "\xa0", "'s", "12", ". ", "日本", "😀", "s", "▁", "\t", "<0x0A>", "²", ".", "!?", "\n.", ",\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        one, two, links, groups = own.align(text)
        pairs = [divmod(int(x), len(own.second_bytes)) for x in np.frombuffer(links, "<i8")]
        assert (one, two, pairs, groups) == _aligned_by_brute_force(text), repr(text)


def test_alignment_counts_over_the_corpus(spark):
    texts = [None, "", "▁", "a b", "the cats sat", *["the cats sat on <|endoftext|>\nthe mat"] * 7, "unbelievable  antidisestablishment", "éé 日本", "x" * 3000]
    every = [_aligned_by_brute_force(t) for t in texts]
    count = Counter(pair for row in every for pair in row[2])
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = {i: (a, b, len(links), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (a, b, links, groups) in enumerate(every)}
    docs = spark.createDataFrame([(i, t, 1, 1, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = token_alignment.align_tokens(docs, *TOKENIZERS)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert token_alignment.align_tokens(docs.limit(0), *TOKENIZERS).count() == 0


def _embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, n int")


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_whitening_matches_the_plain_computation(spark, offset):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 7)) @ draw.normal(size=(7, 7)) + offset
    x[100:200] = x[7]  # copies count once
    odd = [(900, None, "a", 1), (901, [1.0, None] * 3, "a", 1), (902, [float("nan")] * 7, "a", 1), (903, [float("inf")] * 7, "a", 1), (None, x[0].tolist(), "a", 1)]
    found = whitening.whiten(_embeddings(spark, [(i, row.tolist(), "a", 1) for i, row in enumerate(x)] + odd).repartition(3)).toPandas()
    whole = [[int(v) for v in row] for row in np.floor(256 * x)]
    fit = sorted(set(map(tuple, whole)))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    assert len(found) == 301 * 4 and set(found.n) == {n} and found.identity_error.max() < 1e-8
    deviation = found.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert [int(deviation[i]) for i in range(300)] == [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    centred = np.array([[(n * v - s) / n for v, s in zip(row, sums)] for row in fit])
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert np.allclose(found.groupby("component").explained.first(), (values / values.sum())[:4])
    of = {row: i for i, row in enumerate(map(tuple, whole))}
    white = found.dropna(subset="vec_id").pivot(index="vec_id", columns="component", values="whitened").loc[[of[row] for row in fit]].to_numpy()
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-8)
    assert np.allclose(centred.T @ white / n @ np.diag(values[:4] ** -0.5) @ white.T @ white / n, centred.T @ white / n @ np.diag(values[:4] ** -0.5), atol=1e-6)
    assert np.allclose((centred @ (centred.T @ white / n) / values[:4]), white, atol=1e-6)  # each component is an eigenvector


def test_whitening_of_odd_tables(spark):
    same = whitening.whiten(_embeddings(spark, [(1, [1.0, 2.0], "a", 1), (2, [1.0, 2.0], "a", 1)])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 2
    ragged = whitening.whiten(_embeddings(spark, [(1, [1.0], "a", 1), (2, [1.0, 0.0], "a", 1), (3, [0.0, 4.0], "a", 1), (4, [1e300], "a", 1)])).collect()
    assert {r.n for r in ragged} == {3} and len(ragged) == 8  # shorter vectors are filled up with zeros
    assert whitening.whiten(_embeddings(spark, [(1, None, "a", 1)])).count() == 0


def test_queries_of_passages_tokens_and_vectors(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_passages(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        i: (n, gone, hashlib.sha256(left.encode()).hexdigest()) for i, (n, gone, left) in _left_by_brute_force(_texts()).items()}
    tokens = queries.aligned_tokens(spark, str(tmp_path))
    assert tokens.dtypes == [("doc_id", "bigint"), *((name, "bigint") for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups_sha256", "string")]
    assert tokens.select(F.count("*"), F.countDistinct("doc_id")).first() == (len(_texts()),) * 2
    _embeddings(spark, [(1, [1.0, 2.0], "a", 1), (2, [3.0, 2.5], "a", 1)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = queries.whitened_vectors(spark, str(tmp_path))
    assert vectors.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                              ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    assert vectors.count() == 4
