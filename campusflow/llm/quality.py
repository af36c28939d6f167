"""Quality score of documents by a small byte-level convolutional network.

Filters of a few bytes slide over overlapping chunks that cover the whole text.  Each
filter's strongest response anywhere in the document goes into one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.encoding import texts_of
from campusflow.llm.tables import bounded_sample

WIDTH = 4
_CHUNK = 1 << 14


@dataclass
class QualityModel:
    filters: np.ndarray  # place in the window x byte x filter
    weights: np.ndarray
    bias: float


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass").ljust(WIDTH, b"\0"), np.uint8)


def strongest(signs: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response over the text, and where its window begins.

    ``pairs`` holds the summed responses to two neighbouring bytes for both halves of a window.
    """
    best, place = np.full(pairs.shape[2], -np.inf, np.float32), np.zeros(pairs.shape[2], np.int64)
    for start in range(0, len(signs) - WIDTH + 1, _CHUNK):
        chunk = signs[start:start + _CHUNK + WIDTH - 1].astype(np.int32)
        pair = chunk[:-1] * 256 + chunk[1:]
        response = pairs[0].take(pair[:-2], 0)
        response += pairs[1].take(pair[2:], 0)
        at = response.argmax(0)
        top = response[at, np.arange(len(at))]
        place = np.where(top > best, at + start, place)
        best = np.maximum(best, top)
    return best, place


def _pairs(filters: np.ndarray) -> np.ndarray:
    halves = filters.reshape(2, 2, 256, -1)
    return (halves[:, 0, :, None] + halves[:, 1, None]).reshape(2, 65536, -1).astype(np.float32)


def _chance(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def _calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn ``logits`` into log odds of label 1 (Platt scaling with smoothed labels)."""
    positive = int(labels.sum())
    if not 0 < positive < len(labels):
        return 1.0, 0.0
    smoothed = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    centre, spread = logits.mean(), max(logits.std(), 1e-9)
    inputs, fitted = np.stack([(logits - centre) / spread, np.ones(len(logits))], 1), np.zeros(2)
    for _ in range(50):  # Newton steps of bounded length
        likely = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -40, 40)))
        curve = (inputs.T * (likely * (1 - likely))) @ inputs + 1e-6 * np.eye(2)
        fitted -= np.clip(np.linalg.solve(curve, inputs.T @ (likely - smoothed)), -2, 2)
    slope = float(fitted[0] / spread)
    return (slope, float(fitted[1] - slope * centre)) if slope > 0 else (1.0, 0.0)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 2500, sample_chars: int = 20_000,
                        filters: int = 8, rounds: int = 12, rate: float = 0.02, seed: int = 3) -> QualityModel:
    """Fit to ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``sample_docs`` documents.

    A fifth of them only sets the scale of the scores, so that a score is the chance of label 1.
    Of longer texts the fit sees the first ``sample_chars`` characters.  Rows without a label or a
    text are left out; of several labels of a document the lowest counts.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = docs.sparkSession.createDataFrame(bounded_sample(known, sample_docs, "doc_id"), known.schema)
    # ``chosen`` has ``sample_docs`` rows at most.
    rows = (docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.substring("text", 1, sample_chars).alias("text"), "quality").dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda row: row.doc_id)
    random = np.random.default_rng(seed)
    parts = [random.normal(0, 0.1, (WIDTH, 256, filters)), random.normal(0, 0.5, filters), np.zeros(1)]
    texts, labels = [_bytes(row.text) for row in rows], np.array([row.quality for row in rows])
    apart = np.arange(len(texts)) % 5 == 4
    fitted_to = np.flatnonzero(~apart)
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    window, each = np.arange(WIDTH)[:, None], np.arange(filters)
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(fitted_to), -(-len(fitted_to) // 32) or 1):
            slopes, pairs = [np.zeros_like(p) for p in parts], _pairs(parts[0])
            for i in batch:
                best, place = strongest(texts[i], pairs)
                error = (_chance(best @ parts[1] + parts[2][0]) - labels[i]) / len(batch)
                np.add.at(slopes[0], (window, texts[i][place + window], each), error * parts[1])
                slopes[1] += error * best
                slopes[2] += error
            step += 1
            for p, slope, m, v in zip(parts, slopes, first, second):  # Adam
                slope += 1e-4 * p
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                p -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    pairs = _pairs(parts[0])
    logits = np.array([strongest(texts[i], pairs)[0] @ parts[1] + parts[2][0] for i in np.flatnonzero(apart)])
    slope, shift = _calibration(logits, labels[apart])
    return QualityModel(parts[0], slope * parts[1], slope * float(parts[2][0]) + shift)


def score_quality(docs: DataFrame, model: QualityModel, accept: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is better), ``predicted`` (1 from ``accept`` on).

    The whole text counts and nothing else.  Null and empty texts are scored as zero bytes.
    """
    def score(batches):
        pairs = _pairs(model.filters)
        for batch in batches:
            scores = np.array([_chance(strongest(_bytes(text), pairs)[0] @ model.weights + model.bias) for text in texts_of(batch["text"])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array((scores >= accept).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
