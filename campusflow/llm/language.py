"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Languages and document frequencies come from all training documents.  Weights are fitted on
a bounded sample of each language with follow-the-regularised-leader steps and elastic-net
penalties, which leave most of them at zero; a temperature fitted on rows set apart then
makes the scores probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from campusflow.llm.encoding import texts_of

FEATURES = 1 << 14
UNDETERMINED = "und"
_CHUNK = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 1-, 2- and 3-grams of the lower-cased text."""
    counts = np.zeros(FEATURES)
    for start in range(0, len(text), _CHUNK):  # two signs overlap, so no 3-gram is lost
        signs = np.frombuffer(text[max(0, start - 2):start + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        mark = np.zeros(len(signs), np.uint32)
        for size in range(min(3, len(signs))):
            mark = (mark[:len(signs) - size] + signs[size:]) * np.uint32(0x9E3779B1)
            counts += np.bincount(mark >> np.uint32(18), minlength=FEATURES)
    return counts


def _features(text: str, idf: np.ndarray) -> np.ndarray:
    found = ngram_counts(text) * idf
    return found / max(np.sqrt(found @ found), 1e-12)


def _probabilities(logits: np.ndarray) -> np.ndarray:
    likely = np.exp(logits - logits.max(-1, keepdims=True))
    return likely / likely.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and the number of documents.  Counts are summed per task first."""
    def count(batches):
        found, docs = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in texts_of(batch["text"]):
                found += ngram_counts(text) > 0
                docs += 1
        present = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(present, -1)), pa.array(np.append(found[present], docs))], ["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = {row.feature: row.n for row in rows}
    return np.array([found.get(i, 0) for i in range(FEATURES)]), found.get(-1, 0)


def _texts_by_language(known: DataFrame, sample_docs: int, least_docs: int, sample_chars: int) -> list[Row]:
    """Distinct texts of each language, those with the smallest hashes, in the order of these.

    Where many languages need more than ``sample_docs`` texts, these are cut shorter, so that
    the sample stays within about ``sample_docs * sample_chars`` characters.
    """
    excerpts = known.select("lang", F.substring("text", 1, sample_chars).alias("text"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 40))
    sizes = {row.lang: max(row.n, 1) for row in excerpts.groupBy("lang").agg(F.approx_count_distinct(place, 0.02).alias("n")).collect()}
    if not sizes:
        return []
    wanted = {lang: max(least_docs, round(sample_docs * n / sum(sizes.values()))) for lang, n in sizes.items()}
    chars = max(1, min(sample_chars, int(1.05 * sample_docs * sample_chars / sum(wanted.values()))))
    # A little more than wanted is drawn, as the numbers of texts are estimates.
    below = [(lang, int(min(1.0, (1.2 * wanted[lang] + 50) / n) * (1 << 40))) for lang, n in sizes.items()]
    limits = known.sparkSession.createDataFrame(below, "lang string, below long")
    drawn = (excerpts.withColumn("place", place).join(F.broadcast(limits), "lang").where("place < below")
             .select("place", "lang", F.substring("text", 1, chars).alias("text")).distinct().collect())
    rows, taken = [], Counter()
    for row in sorted(drawn):
        taken[row.lang] += 1
        if taken[row.lang] <= wanted[row.lang]:
            rows.append(row)
    return rows


def train_language_model(docs: DataFrame, sample_docs: int = 3000, least_docs: int = 100, sample_chars: int = 20_000,
                         rounds: int = 3, rate: float = 2.0, lasso: float = 2e-4, ridge: float = 1e-4) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``docs``; rows without either are left out.

    Every language of these rows can be predicted.  Weights and temperature see about ``sample_docs``
    distinct texts, dealt by the languages' numbers of texts, but ``least_docs`` of each language
    that has so many; of longer texts they see the first ``sample_chars`` characters, or fewer
    where there are many languages.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    found, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + found)) + 1
    rows = _texts_by_language(known, sample_docs, least_docs, sample_chars)
    languages = sorted({row.lang for row in rows})
    inputs = []
    for row in rows:
        features = _features(row.text, idf)
        at = np.flatnonzero(features)
        inputs.append((at, features[at]))
    targets = [languages.index(row.lang) for row in rows]
    shape = (FEATURES, len(languages))
    lead, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    seen, apart = Counter(), set()
    for i, target in enumerate(targets):  # every fifth text of a language, so that none is only set apart
        seen[target] += 1
        if seen[target] % 5 == 0:
            apart.add(i)
    for _ in range(rounds):
        for i in (i for i in range(len(rows)) if i not in apart):
            at, values = inputs[i]
            error = _probabilities(values @ weights[at])
            error[targets[i]] -= 1
            slope = np.outer(values, error)
            more = squares[at] + slope * slope
            lead[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / rate * weights[at]
            squares[at] = more
            weights[at] = -np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - lasso, 0) / ((1 + np.sqrt(more)) / rate + ridge)
    temperature = 1.0
    if apart:
        logits = np.array([values @ weights[at] for at, values in (inputs[i] for i in sorted(apart))])
        own = np.arange(len(apart)), [targets[i] for i in sorted(apart)]
        temperature = min(np.geomspace(0.05, 10, 60), key=lambda t: -np.log(_probabilities(logits / t)[own] + 1e-12).sum())
    return LanguageModel(languages, idf, weights, float(temperature))


def predict_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, ``lang_pred`` and ``score``, its probability.

    Only the text is looked at, all of it.  A text that is null or has no letter is ``und``
    with score 0, and so is every text where the model was fitted on no rows.
    """
    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for text in texts_of(batch[len(keep)]):
                name, score = UNDETERMINED, 0.0
                if model.languages and any(map(str.isalpha, text)):
                    likely = _probabilities(_features(text, model.idf) @ model.weights / model.temperature)
                    name, score = model.languages[int(likely.argmax())], float(likely.max())
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], columns)

    # Kept columns travel under numbers, so that their names can't clash with those added here.
    numbered = docs.select(*[F.col(name).alias(f"_{i}") for i, name in enumerate(keep)], "text")
    columns = [*numbered.columns[:-1], "lang_pred", "score"]
    types = [*numbered.schema.fields[:-1]]
    out = numbered.mapInArrow(predict, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in types), "lang_pred string", "score double"]))
    return out.select(*[F.col(f"_{i}").alias(name) for i, name in enumerate(keep)], "lang_pred", "score")
