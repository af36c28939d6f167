"""Corpus operators against brute force, exact round trips and held-out rows.  All rows are made up for the tests."""

import glob
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import encoding, language, mixing, packing, quality, secret_scan, shingle_join, token_counts, token_store
from campusflow.llm.encoding import TextEncoder
from campusflow.llm.shingles import shingle_set
from campusflow.llm.tables import staged
from campusflow.llm.top_products import best_products, open_regions, top_products
from campusflow.llm.vector_groups import SmallWorld, near_pairs, vector_groups
from campusflow.session import new_work_dir, work_root

SCHEMA = "doc_id long, text string, lang string, source string, block string, key string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randint(0, vocabulary)}" for _ in range(n)]


def _texts():
    base = _words(1, 200)
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "A  b\nc d", "x" * 50_000, " ".join(_words(2, 30_000))]
    for i in range(60):  # near copies, some of them linked through others only
        own = list(base)
        for at in random.Random(i).sample(range(200), i % 12):
            own[at] = f"changed{i}"
        texts.append(" ".join(own))
    texts += [" ".join(_words(i, 5 + i % 40)) for i in range(100, 180)]
    return texts + texts[9:30] + ["<|endoftext|> a, b. c  d \n e"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "b"][i % 4], "extra", "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_memo_gives_the_ids_of_the_whole_text():
    own, draw = TextEncoder(TOKENIZER), random.Random(4)
    parts = [" ", "  ", "\n", " \n", "The", "é", "<|endoftext|>", "<|", "\x1c", "\x85", "'s", "'", "12", ". ", ",", "日本", "😀", "s"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own._ids(text)
        assert own.count(text) == len(own._ids(text))


def test_words_of_letters_are_encoded_without_looking_for_parts(monkeypatch):
    looked_at, of_parts = [], encoding._Memo._of_parts
    monkeypatch.setattr(encoding._Memo, "_of_parts", lambda memo, word: looked_at.append(word) or of_parts(memo, word))
    own, text = TextEncoder(TOKENIZER), "plain été words, of  letters\n 12 "
    assert np.frombuffer(own.encode(text), "<u4").tolist() == own._ids(text)
    assert not {"plain", "été", "words", "of"} & set(looked_at) and "words," in looked_at


def test_similar_groups_match_all_pairs(docs, empty):
    texts = _texts()
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(one, sets[j]))
            if shared and 4 * shared >= 3 * (len(one) + len(sets[j]) - shared):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}
    crowded = shingle_join.similar_groups(docs, bucket_entries=10)  # most frequent shingles are matched by the join
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in crowded.collect()} == got
    assert shingle_join.similar_groups(empty).count() == 0


def test_only_texts_that_may_be_similar_are_fetched(spark):
    passage = _words(1, 40)  # made up: all texts share it, but a third of a text is too little for a link
    texts = [" ".join(passage + _words(i, 80, 10**6)) for i in range(2, 60)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    before = set(glob.glob(f"{work_root(spark)}/compared-texts-*"))
    groups = {r.doc_id: r.component_id for r in shingle_join.similar_groups(docs).collect()}
    assert groups == {i: i % 58 for i in range(59)}
    fetched = set(glob.glob(f"{work_root(spark)}/compared-texts-*")) - before
    assert {r.text for path in fetched for r in spark.read.parquet(path).collect()} == {texts[0], texts[-1]}


def test_near_copies_are_joined_by_fewer_links_than_texts(spark, monkeypatch):
    base, texts, written = _words(1, 100, 10**6), [], {}  # made up: copies of one text with one or two words changed
    for i in range(400):
        own = list(base)
        for at in random.Random(i).sample(range(100), 1 + i % 2):
            own[at] = f"changed{i}"
        texts.append(" ".join(own))

    def kept(table, label):
        written[label] = staged(table, label)
        return written[label]

    monkeypatch.setattr(shingle_join, "staged", kept)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.similar_groups(docs).collect()} == {0}
    second = next(table for label, table in written.items() if label.startswith("second-"))
    assert second.count() < 4 * len(texts)


def test_any_similar_sets_share_a_signature():
    draw = np.random.default_rng(0)
    for size in [1, 2, 3, 5, 9, 20, 60, 300]:
        for _ in range(40):
            own = np.unique(draw.integers(0, 1 << 60, size).astype(np.uint64))
            drop = int(draw.integers(0, len(own) // 7 + 1))
            other = np.unique(np.concatenate([own[drop:], draw.integers(0, 1 << 60, drop).astype(np.uint64)]))
            shared = len(np.intersect1d(own, other))
            if 4 * shared < 3 * (len(own) + len(other) - shared):
                continue
            often = np.sort(np.concatenate([own, other])[draw.random(len(own) + len(other)) < draw.choice([0, 0.5, 0.97, 1])])
            often = np.unique(often)
            crowded = draw.random(len(often)) < 0.7
            one, two = (shingle_join.signatures(x, often, crowded) for x in (own, other))
            assert len(np.intersect1d(one, two))


def test_packing_holds_each_id_once(docs, empty):
    rows = packing.pack(docs, TOKENIZER, block_tokens=20_000).collect()
    own = TextEncoder(TOKENIZER)
    ids = {i: np.append(np.frombuffer(own.encode(t or ""), "<u4"), 0).astype("<u4") for i, t in enumerate(_texts())}
    sequences, covered = {}, {}
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered.setdefault(r.doc_id, []).append((r.start, r.length))
    for pieces, whole in [*((p, None) for p in sequences.values()), *((p, len(ids[d])) for d, p in covered.items())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == whole if whole else end <= 1024 and end & (end - 1) == 0
    assert set(covered) == set(ids)
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_sums_before_a_block_match_a_plain_running_total(spark):
    draw = random.Random(8)
    rows = [(part, (part << 32) + i, source, draw.randint(1, 99)) for part in (0, 2, 3, 7) for i in range(5) for source in (None, "a", "b")
            if draw.random() < 0.7]
    table = spark.createDataFrame(rows, "part long, block long, source string, tokens long").repartition(4)
    found = {(r.block, r.source): r.tokens for r in packing._sums_before(table, ("tokens",), ("source",)).collect()}
    assert found == {(block, source): sum(n for _, b, s, n in rows if s == source and b < block) for _, block, source, _ in rows}
    alone = table.where("source = 'a'")
    found = {r.block: r.tokens for r in packing._sums_before(alone, ("tokens",)).collect()}
    assert found == {block: sum(n for _, b, s, n in rows if s == "a" and b < block) for _, block, source, _ in rows if source == "a"}


def test_packing_mixes_sources_that_are_stored_apart(spark):
    rows = [(i, " ".join(_words(i, 30)), "abc"[i // 400]) for i in range(1200)]
    stored = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    sequences = {}
    for r in packing.pack(stored, TOKENIZER, block_tokens=20_000).collect():
        sequences.setdefault(r.sequence_id, []).append(r)
    full = [pieces for pieces in sequences.values() if sum(r.length for r in pieces) == 1024]
    mixed = [pieces for pieces in full if {r.source for r in pieces} == set("abc")]
    assert len(full) > 50 and len(mixed) >= 0.9 * len(full)


def test_token_store_round_trip(spark, docs, empty):
    path, own = new_work_dir(spark, "store"), TextEncoder(TOKENIZER)
    token_store.write_token_store(docs, path, TOKENIZER, block_bytes=5000)
    start = 0
    for row, text in zip(token_store.read_token_store(spark, path).orderBy("doc_id").collect(), _texts(), strict=True):
        ids = own.encode(text or "") + np.array([2], "<u4").tobytes()
        assert (bytes(row.ids), row.start, row.n_tokens, row.ids_crc32) == (ids, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    assert token_store.read_document(spark, path, 3) == [[*np.frombuffer(own.encode("one"), "<u4").tolist(), 2]]
    token_store.write_token_store(empty, path + "-none", TOKENIZER)
    assert token_store.read_token_store(spark, path + "-none").count() == 0


def test_token_counts_are_cached_once_per_text(spark, docs, empty):
    cache, own = new_work_dir(spark, "counts"), TextEncoder(TOKENIZER)
    want = {i: len(own._ids(t or "")) for i, t in enumerate(_texts())}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, TOKENIZER, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in _texts()})
    assert token_counts.count_tokens(empty, TOKENIZER, cache).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs, mixing.repeating_weights(5, 2, 1)).collect()
    assert len(rows) == len(_texts())
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
        assert own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert rows == mixing.mix(docs, mixing.repeating_weights(5, 2, 1)).collect()
    assert mixing.mix(empty, mixing.repeating_weights(1)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    words = {"a": [1], "b": [20, 11], "c": [900, 40, 60], "d": [3000, 5000]}
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate((s, n) for s, own in words.items() for n in own)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix(docs, mixing.repeating_weights(5, 2, 1)).collect()
    for source in words:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken <= 3 * r.size for r in own)


def test_block_quotas_follow_highest_quotients():
    draw = random.Random(2)
    for _ in range(50):
        targets = [draw.randint(0, 900) for _ in range(5)]
        quotients = sorted(((-t / (2 * k + 1), i) for i, t in enumerate(targets) if t for k in range(200)))
        want = [0] * 5
        for _, i in quotients[:round(sum(targets) / 10)]:
            want[i] += 1
        assert mixing.block_quotas(targets, 10) == want
    assert mixing.capped_targets([10, 100], [5, 1], 3) == [30, 80]


def test_secrets_known_and_random(spark, empty):
    # Invented credentials, made up for this test.
    made_up = ["API_KEY = 'abcdEFGH12345678'", "é password: short", "AKIA" + "ABCDEFGH12345678", "deadbeef" * 3,
               "key Zq8vT1xNw5RbYc7LmK3pHs9GdJf2QaXe0UiO6tVz end", "plain_words_joined_by_lines_and_nothing_else", None, ""]
    rows = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = secret_scan.find_secrets(rows, keep=("doc_id", "text"))
    got = {r.doc_id: (r.spans_text, r.masked) for r in found.select(
        "doc_id", secret_scan.written("spans").alias("spans_text"), secret_scan.masked(F.col("text"), F.col("spans")).alias("masked")).collect()}
    assert got[0] == ("assign:0:27", "[secret]'")
    assert got[1][0] == got[5][0] == got[6][0] == got[7][0] == ""
    assert got[2][0] == "access:0:20" and got[3][0] == "hex:0:24"
    assert got[4] == ("random:4:44", "key [secret] end")
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_strings_of_one_letter_case_with_digits(spark):
    # Invented keys, drawn for this test.
    draw, signs = random.Random(6), "0123456789abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(draw.choices(signs, k=100)) for _ in range(20)]
    keys += [key.upper() for key in keys]
    wording = ["chapter12ofthehandbookaboutthehistoryofthetownandthepeoplewholivedthere", "SECTION9OFTHEREPORTONTHESTATEOFTHEROADS"]
    rows = spark.createDataFrame(list(enumerate([f"see {text} there" for text in keys + wording])), "doc_id long, text string")
    got = {r.doc_id: r.found for r in secret_scan.find_secrets(rows).select("doc_id", secret_scan.written("spans").alias("found")).collect()}
    assert sum(got[i] == "random:4:104" for i in range(40)) >= 36
    assert got[40] == got[41] == ""


def _vectors(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 16))
    x[100:220] = x[100] + 0.05 * draw.normal(size=(120, 16))
    rows = [(i, v.tolist(), [1, 2, None][i % 3] if i < 100 else 1) for i, v in enumerate(x)]
    rows += [(400, None, 1), (401, [float("nan")] * 16, 1), (402, [0.0] * 16, 1), (403, [None] * 16, 1)]
    return x, rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_top_products_match_brute_force(spark):
    x, _, frame = _vectors(spark)
    whole = np.vstack([np.floor(256 * x), np.zeros((3, 16))])[:401]
    ids = np.append(np.arange(400), 402)
    want = []
    for query in range(0, 400, 50):
        score = whole @ whole[query]
        score[query] = -np.inf
        want += [(query, k + 1, int(ids[i]), int(score[i])) for k, i in enumerate(np.lexsort((ids, -score))[:5])]
    got = sorted(tuple(r) for r in top_products(frame, shard_rows=150, block_rows=3).where("query_id < 400").collect())
    assert got == want
    assert top_products(frame.limit(0)).count() == 0


def test_products_in_regions_out_of_reach_are_not_searched():
    draw = np.random.default_rng(5)
    centers = np.round(1000 * np.eye(20, 32))
    x = np.repeat(centers, 200, 0) + draw.integers(-9, 10, (4000, 32))
    ids, queries = np.arange(4000), np.arange(0, 4000, 50)
    score = x[queries] @ x.T
    score[np.arange(80), queries] = -np.inf
    want = np.array([np.lexsort((ids, -row))[:5] for row in score])
    scores, found = best_products(x[queries], queries, x, ids, 5)
    assert (found == want).all() and (scores == np.take_along_axis(score, want, 1)).all()
    radii = np.linalg.norm(x - np.repeat(centers, 200, 0), axis=1).reshape(20, 200).max(1)
    assert (open_regions(x[queries], scores[:, -1], centers, radii) == np.repeat(np.eye(20, dtype=bool), 4, 0)).all()


def test_vector_groups_match_brute_force(spark):
    x, rows, frame = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    labels = [r[2] for r in rows[:400]]
    near &= np.array([[a == b and a is not None for b in labels] for a in labels]) & ~np.eye(400, dtype=bool)
    got = {r.vec_id: r for r in vector_groups(frame, shard_rows=90).collect()}
    assert [got[i].n_links for i in range(400)] == near.sum(1).tolist()
    assert {got[i].component_id for i in range(100, 220)} == {100}
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 404))
    assert vector_groups(frame.limit(0)).count() == 0


def test_links_of_vectors_beside_a_crowd_are_found():
    draw, n = np.random.default_rng(3), 3000
    rows = draw.normal(size=64) + 0.3 * draw.normal(size=(n, 64))
    queries = draw.normal(size=(n, 64))
    linked = np.setdiff1d(np.arange(5, n, 30), np.linspace(0, n - 1, 64).astype(int))  # none of the evenly spaced queries
    rows[linked] = draw.normal(size=(len(linked), 64))
    queries[linked] = rows[linked] + 0.2 * draw.normal(size=(len(linked), 64))
    rows, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, queries))
    want = np.argwhere(queries @ rows.T >= 0.93)
    assert len(want) == 98 and len(near_pairs(SmallWorld(rows), queries, 0.93)) >= 0.99 * len(want)


def test_unlabelled_documents_stay_in_the_corpus(spark):
    rows = [(0, "plain words", None), (1, "日本", None), (2, "12 34", None), (3, None, None), (4, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, frame, "").collect()} == {0, 1}


def test_rare_languages_and_those_of_long_texts_are_predicted(spark):
    draw = random.Random(12)

    def text(signs, words=20):
        return " ".join("".join(draw.choices(signs, k=4)) for _ in range(words))

    rows = [(text("abcde"), "xx") for _ in range(2000)] + [("the same text", "xx")] * 500
    rows += [(text("vwxyz"), "yy") for _ in range(4)] + [(text("klmno", 6000), "zz") for _ in range(6)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_docs=200)
    new = spark.createDataFrame([(i, text(signs)) for i, signs in enumerate(["abcde", "vwxyz", "klmno"])], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(new, model).collect()}
    assert got == {0: "xx", 1: "yy", 2: "zz"}


def test_language_and_quality_on_held_out_rows(spark, empty):
    draw = random.Random(9)
    kinds = {"xx": "abcde", "yy": "vwxyz"}
    rows = [(i, " ".join("".join(draw.choices(signs, k=4)) for _ in range(20)) + (" ###" if i % 4 == 0 else ""), lang)
            for i in range(300) for lang, signs in [list(kinds.items())[i % 2]]]
    frame = spark.createDataFrame([*rows, (300, None, "xx"), (301, "12 34", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(frame.where("doc_id < 200"))
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(frame, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows[200:]) and got[300] == got[301] == "und"
    assert language.predict_languages(frame, language.train_language_model(empty)).where("lang_pred <> 'und'").count() == 0

    labels = frame.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(frame, quality.train_quality_model(frame, labels)).collect()}
    assert min(scores[i] for i in range(200, 300) if i % 4) > max(scores[i] for i in range(200, 300) if i % 4 == 0)
    assert all(0 <= s <= 1 for s in scores.values())
    quality.score_quality(empty, quality.train_quality_model(empty, labels.limit(0))).count()


def test_quality_is_learned_where_all_texts_are_long(spark):
    rows = [(i, ("zq#7 " if i % 2 else "calm words ") * 40, i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(table.select("doc_id", "text"), table.select("doc_id", "quality"), sample_chars=60)
    found = {r.doc_id: r.predicted for r in quality.score_quality(table, model).collect()}
    assert found == {i: i % 2 for i in range(200)}
