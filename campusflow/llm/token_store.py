"""Token-id files: documents compressed one by one with a shared zstandard dictionary.

A store is a Parquet folder of blocks in ascending ``doc_id`` order.  A block holds the
compressed frames of its documents end to end, where each frame begins, and the hash of
the dictionary they need; the dictionary lies beside the blocks.  One short document is
read by unpacking its own frame alone.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.encoding import encoder, texts_of
from campusflow.llm.tables import bounded_sample

BLOCK_SCHEMA = """part int, start_in_part long, dictionary string, width int,
doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer: str, width: int, sample_docs: int = 1000, sample_chars: int = 20_000,
                     dictionary_bytes: int = 65_536) -> bytes:
    """Dictionary fitted to id arrays of at most ``sample_docs`` documents of up to ``sample_chars`` characters.

    The sample is the documents with the smallest hashes, so it doesn't depend on file order.
    Empty when the sample is too small to train on; frames then stand on their own.
    """
    rows = bounded_sample(docs.where(F.length("text").between(1, sample_chars)).select("text"), sample_docs, "text")
    own = encoder(tokenizer)
    samples = [np.frombuffer(own.encode(row.text), "<u4").astype(f"<u{width}").tobytes() for row in rows]
    try:
        return zstandard.train_dictionary(min(dictionary_bytes, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_bytes: int = 4 << 20) -> None:
    """Encode every text (null: empty), append ``end_id``, and write the store to ``path``.

    Repeated ids are kept, ordered by their text's hash; null ids come first.
    """
    width = 2 if max(encoder(tokenizer).vocabulary, end_id + 1) <= 1 << 16 else 4
    trained = train_dictionary(docs, tokenizer, width)
    digest = hashlib.sha256(trained).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(tokenizer), zstandard.ZstdCompressor(level=1, dict_data=_dictionary(trained))
        end = np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block():
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            row = {"part": part, "start_in_part": before, "dictionary": digest, "width": width, "doc_ids": ids,
                   "n_tokens": counts, "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                tokens = np.frombuffer(own.encode(text) + end, "<u4")
                frames.append(packer.compress(tokens.astype(f"<u{width}").tobytes()))
                ids.append(doc_id)
                counts.append(len(tokens))
                size += len(frames[-1])
                if size >= block_bytes:
                    yield block()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("dictionary", pa.string()),
                        ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                        ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])
    spark = docs.sparkSession
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(trained))], "dictionary string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary")


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit integers,
    left null unless ``with_ids``, where the digests are enough.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    known = {row.dictionary: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpackers = {digest: zstandard.ZstdDecompressor(dict_data=_dictionary(data)) for digest, data in known.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, digest, width, doc_ids, counts, offsets, frames = (column[i] for column in batch.columns)
                frames, offsets, counts = frames.as_buffer(), offsets.as_py(), counts.as_py()
                unpacker, at, ids = unpackers[digest.as_py()], f"<u{width.as_py()}", []
                for begin, stop in zip(offsets, [*offsets[1:], frames.size]):
                    ids.append(np.frombuffer(unpacker.decompress(frames[begin:stop]), at).astype("<u4").tobytes())
                starts = start.as_py() + np.cumsum([0, *counts])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ids), pa.int32()), pa.array(doc_ids.as_py(), pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids if with_ids else [None] * len(ids), pa.binary()),
                     pa.array(map(zlib.crc32, ids), pa.int64())],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids", "ids_crc32"])

    rows = blocks.mapInArrow(documents, "part int, doc_id long, start_in_part long, n_tokens long, ids binary, ids_crc32 long")
    # One row per written part: a running total of few numbers, not of documents.
    totals = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32", "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """Ids of the documents stored under ``doc_id``, unpacking only their own frames."""
    found = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", doc_id))
    known = {row.dictionary: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    out = []
    for row in found.orderBy("part", "start_in_part").toLocalIterator():
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(known[row.dictionary]))
        for own, begin, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], len(row.frames)]):
            if own == doc_id:
                out.append(np.frombuffer(unpacker.decompress(row.frames[begin:stop]), f"<u{row.width}").tolist())
    return out
