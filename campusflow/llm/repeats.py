"""Passages that repeat across documents, found by fixed blocks of words.

Any passage of 2 b words holds one of the blocks of b words that a document splits into.
These blocks are indexed, and every rolling window of b words of the other documents is
looked up among them.  Around each hit, all windows of the full passage length are then
compared, which extends hits to the whole exact repeat.  Of each such window the document
with the smallest ``doc_id`` keeps its copy.

Hashes travel packed, a bucket of the hash range at a time.  What documents of one task have
in common is settled there, so a passage that fills a third of the corpus is sent once per
task and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.shingles import mixed, word_hashes
from campusflow.llm.tables import staged

_FACTORS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_RANGES = "doc_id long, first long, last long"
_PACKED = "bucket long, settled boolean, n long, packed binary"


@lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    both = [np.full(size, x, np.uint64) for x in (factor, pow(factor, -1, 1 << 64))]
    for x in both:
        x[0] = 1
        np.cumprod(x, out=x)
    return both[0], both[1]


def window_hashes(words: np.ndarray, width: int, factor: int = _FACTORS[0]) -> np.ndarray:
    """A hash of each window of ``width`` consecutive words, from running sums."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    power, inverse = _powers(factor, 1 << len(words).bit_length())
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=total[1:])
    return mixed((total[width:] - total[:-width]) * inverse[:len(words) - width + 1])


def ranges(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive places of one document: document, first and last place."""
    if not len(docs):
        return docs, places, places
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1)]))
    return docs[first], places[first], places[np.append(first[1:], len(docs)) - 1]


def _pack(*columns: np.ndarray) -> bytes:
    """Columns in one compressed piece; whole numbers of 64 bits are written as steps, which are small here."""
    steps = [np.diff(column, prepend=column.dtype.type(0)) if column.dtype == np.int64 else column for column in columns]
    return zstandard.compress(b"".join(column.tobytes() for column in steps), 1)


def _unpack(table: pa.Table, *kinds: str) -> list[np.ndarray]:
    """The columns of all pieces, each joined."""
    found: list[list[np.ndarray]] = [[np.empty(0, kind)] for kind in kinds]
    for n, piece in zip(table["n"].to_pylist(), table["packed"]):
        data, at = zstandard.decompress(piece.as_buffer()), 0
        for column, kind in zip(found, kinds):
            part = np.frombuffer(data, kind, n, at)
            at += part.nbytes
            column.append(np.cumsum(part) if kind == "<i8" else part)
    return [np.concatenate(column) for column in found]


def _dealt(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket."""
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)
    parts = list(zip(*(np.split(column[order], first[1:]) for column in columns))) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int64)), pa.array(np.zeros(len(parts), bool)), pa.array([len(part[0]) for part in parts], pa.int64()),
         pa.array([_pack(*part) for part in parts], pa.binary())], ["bucket", "settled", "n", "packed"])


def _settled(bucket: int, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Ranges that need no other task, to pass through a bucket unchanged."""
    found = ranges(docs, places)
    return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([True]), pa.array([len(found[0])]), pa.array([_pack(*found)], pa.binary())],
                                      ["bucket", "settled", "n", "packed"])


def _runs(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, in the given order."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return np.flatnonzero(new)


def _exchange(texts: DataFrame, read: Callable, sift: Callable, meet: Callable, label: str, most: int = 1_000_000) -> DataFrame:
    """Ranges of words by document: ``read`` gives columns for each row, ``sift`` deals a chunk of them, ``meet`` joins a bucket.

    Ranges that ``sift`` settles within its chunk pass through some bucket unchanged.  A chunk has about ``most``
    places.  Sorting and packing them takes some 150 bytes each, which every task of an executor needs at once.
    """
    def send(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0

        def chunk() -> list[np.ndarray]:
            columns = [np.concatenate(column) for column in zip(*held)]
            held.clear()
            return columns

        for batch in batches:
            for row in range(len(batch)):
                columns = read({name: batch[name][row] for name in batch.schema.names})
                if len(columns[0]):
                    held.append(columns)
                    size += len(columns[0])
                if size >= most:
                    yield from sift(*chunk())
                    size = 0
        if held:
            yield from sift(*chunk())

    def receive(table: pa.Table) -> pa.Table:
        settled = _unpack(table.filter(table["settled"]), "<i8", "<i8", "<i8")
        found = meet(table.filter(pc.invert(table["settled"])))
        return pa.table([np.concatenate(pair) for pair in zip(settled, found)], ["doc_id", "first", "last"])

    return staged(texts.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(receive, _RANGES), label)


def block_hits(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Places of half windows that are a fixed block of one document and occur in another, as ranges by ``doc_id``.

    A few hits may be false, since 32 bits of a hash are sent besides its bucket.  Where texts of one
    task share a half window, it counts as a hit whether or not it is a fixed block.
    """
    width = window // 2

    def read(row: dict) -> tuple[np.ndarray, ...]:
        words = word_hashes(row["text"].as_py(), lower=False)
        found = window_hashes(words, width) if len(words) >= window else np.empty(0, np.uint64)
        return found, np.full(len(found), row["doc_id"].as_py()), np.arange(len(found))

    def sift(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        first = _runs(order, hashes)
        often = np.repeat(np.diff(first, append=len(order)) > 1, np.diff(first, append=len(order)))
        block = np.logical_or.reduceat(places[order] % width == 0, first)
        shared = np.sort(order[often])
        yield _settled(int(hashes[0] % np.uint64(buckets)), docs[shared], places[shared])
        back = np.argsort(order[first])
        sent = order[first][back]
        yield _dealt((hashes[sent] >> np.uint64(32)) % np.uint64(buckets), docs[sent], places[sent], hashes[sent].astype("<u4"), block[back])

    def meet(table: pa.Table) -> tuple[np.ndarray, ...]:
        docs, places, hashes, block = _unpack(table, "<i8", "<i8", "<u4", "?")
        order = np.argsort(hashes, kind="stable")
        first = _runs(order, hashes)
        if not len(first):
            return docs, places, places
        count = np.diff(first, append=len(order))
        hit = order[np.repeat((count > 1) & np.logical_or.reduceat(block[order], first), count)]
        return docs[hit], places[hit], places[hit]

    return _exchange(texts.select("doc_id", "text"), read, sift, meet, "block-hits")


def later_copies(hit: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows near the ``hits`` of each text that a document with a smaller ``doc_id`` also has, as ranges of starts."""
    width = window // 2

    def read(row: dict) -> tuple[np.ndarray, ...]:
        words = word_hashes(row["text"].as_py(), lower=False)
        near = np.zeros(len(words) + 2, np.int64)
        for end, sign in (("first", 1), ("last", -1)):  # windows that hold a hit begin up to half a window before it
            edge = row["hits"].values.field(end).to_numpy()
            np.add.at(near, np.maximum(edge - width, 0) if sign == 1 else edge + 1, sign)
        starts = np.flatnonzero(np.cumsum(near)[:max(0, len(words) - window + 1)] > 0)
        return *(window_hashes(words, window, factor)[starts] for factor in _FACTORS), np.full(len(starts), row["doc_id"].as_py()), starts

    def earliest(docs: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort(hashes)
        first = _runs(order, *hashes)
        out = np.empty(len(docs), np.int64)
        out[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(first, append=len(order))) if len(first) else 0
        return out

    def sift(hashes: np.ndarray, others: np.ndarray, docs: np.ndarray, places: np.ndarray):
        later = docs > earliest(docs, hashes)
        yield _settled(int(hashes[0] % np.uint64(buckets)), docs[later], places[later])
        yield _dealt(others[~later] % np.uint64(buckets), docs[~later], places[~later], hashes[~later])

    def meet(table: pa.Table) -> tuple[np.ndarray, ...]:
        docs, places, hashes = _unpack(table, "<i8", "<i8", "<u8")
        later = docs > earliest(docs, hashes)
        return docs[later], places[later], places[later]

    return _exchange(hit, read, sift, meet, "later-copies")


def kept_words(text: str, removed: list[tuple[int, int]]) -> tuple[list[str], int]:
    """The words of ``text`` outside ranges of words (ends exclusive), and how many words it has."""
    words = text.encode("utf-8", "surrogatepass").split()
    gone = np.zeros(len(words) + 1, np.int64)
    for start, end in removed:
        gone[start] += 1
        gone[end] -= 1
    return [words[i].decode("utf-8", "surrogatepass") for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)], len(words)


def without_repeats(docs: DataFrame, window: int = 50, bucket_entries: int = 1_000_000) -> DataFrame:
    """Documents that repeat passages of earlier ones, without these: ``doc_id``, ``n_words``, ``n_removed``, ``text``.

    Words are runs without ASCII white space.  A word goes where it lies in a window of ``window`` (an even
    number of) words that also occurs in a document with a smaller ``doc_id``.  The new ``text`` has the
    other words, joined by single spaces.  Documents that lose nothing are not in the result.

    Null and short texts have no windows.  Rows without ``doc_id``, and different texts under one
    ``doc_id``, are neither changed nor compared.  Copies of a row give one row.
    """
    digest = F.xxhash64("text")
    known = staged(docs.where("doc_id is not null and text is not null").groupBy("doc_id").agg(
        F.min(digest).alias("least"), F.max(digest).alias("most"), F.max(F.octet_length("text")).alias("size")), "document-sizes")
    total, unclear = known.agg(F.sum("size"), F.count_if(F.col("least") != F.col("most"))).first()
    texts = docs.where(f"doc_id is not null and length(text) >= {2 * window - 1}").select("doc_id", "text")
    if unclear:
        texts = texts.join(known.where("least <> most"), "doc_id", "left_anti")
    buckets = (total or 0) // 6 // bucket_entries + 1

    hits = block_hits(texts, window, buckets).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("hits"))
    near = staged(texts.join(hits, "doc_id").dropDuplicates(["doc_id"]), "texts-with-hits")
    found = later_copies(near, window, buckets).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["found"]):
                words, n = kept_words(text.as_py(), [(r["first"], r["last"] + window) for r in found.as_py()])
                rows.append((n, n - len(words), " ".join(words)))
            n, gone, left = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return near.select("doc_id", "text").join(found, "doc_id").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
