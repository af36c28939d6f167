"""Fixed-length training sequences that hold every source in its target proportion.

Documents are spread by a hash and encoded once into blocks, so that a block holds all
sources in about their overall shares, however the table is stored.  In a block each source has a queue, and
sequences are filled by deficit round-robin: with every sequence a source earns its
share of the tokens, and the source that is owed most sends its next document.  What a
source is owed carries on from sequence to sequence and from block to block; the debt at
a block's start follows from the token totals of the blocks before it, so all blocks are
packed in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.encoding import encoder, texts_of
from campusflow.llm.tables import staged

BLOCK_SCHEMA = """block long, doc_ids array<long>, sources array<string>, lengths array<long>, ids binary,
totals array<struct<source: string, tokens: long>>"""
PIECE_SCHEMA = """doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long,
sequence_id long, offset long"""


def encoded_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_tokens: int) -> DataFrame:
    """Blocks of about ``block_tokens`` ids: whole documents in the order of a hash, each closed by ``end_id``."""
    types = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sources", pa.list_(pa.string())),
                       ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
                       ("totals", pa.list_(pa.struct([("source", pa.string()), ("tokens", pa.int64())])))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer, end = encoder(tokenizer), zstandard.ZstdCompressor(level=1), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 32
        doc_ids, sources, lengths, ids = [], [], [], []

        def block():
            totals = defaultdict(int)
            for source, length in zip(sources, lengths):
                totals[source] += length
            row = {"block": number, "doc_ids": doc_ids, "sources": sources, "lengths": lengths,
                   "ids": packer.compress(b"".join(ids)),
                   "totals": [{"source": source, "tokens": n} for source, n in totals.items()]}
            return pa.RecordBatch.from_pylist([row], types)

        for batch in batches:
            for doc_id, source, text in zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(), texts_of(batch["text"])):
                doc_ids.append(doc_id)
                sources.append(source)
                ids.append(own.encode(text) + end)
                lengths.append(len(ids[-1]) // 4)
                if sum(lengths[-1:]) >= block_tokens or len(doc_ids) % 64 == 0 and sum(lengths) >= block_tokens:
                    yield block()
                    number += 1
                    doc_ids, sources, lengths, ids = [], [], [], []
        if doc_ids:
            yield block()

    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    # Sorted too, since a partition receives its rows in the order of storage.
    spread = rows.withColumn("place", F.xxhash64("doc_id", "text")).repartition("place").sortWithinPartitions("place")
    return spread.drop("place").mapInArrow(blocks, BLOCK_SCHEMA)


def sequence_lengths(tokens: int, window: int) -> list[int]:
    """Full windows, then powers of two for the rest, which need no padding."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _sums_before(rows: DataFrame, amounts: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """``block`` and ``by``, with the sum of each of ``amounts`` over all earlier blocks.

    Parts are summed first, so that running totals cover the blocks of one part, or one row per part.
    """
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part", *by).orderBy("block").rowsBetween(*earlier)
    across = Window.partitionBy(*by).orderBy("part").rowsBetween(*earlier)
    parts = rows.groupBy("part", *by).agg(*[F.sum(name).alias(name) for name in amounts])
    carried = parts.select(*[F.col(key).alias(f"own_{key}") for key in ("part", *by)],
                           *[F.coalesce(F.sum(name).over(across), F.lit(0)).alias(f"{name}_carried") for name in amounts])
    same = [F.col(key).eqNullSafe(F.col(f"own_{key}")) for key in ("part", *by)]
    summed = rows.select("part", "block", *by, *[F.coalesce(F.sum(name).over(inside), F.lit(0)).alias(name) for name in amounts])
    return summed.join(carried, same).select("block", *by, *[(F.col(name) + F.col(f"{name}_carried")).alias(name) for name in amounts])


def _block_starts(blocks: DataFrame, weights: Mapping[str | None, float] | None, window: int) -> DataFrame:
    """Per block: its first sequence number, and what each of its sources is owed when it begins.

    Works on one row per block and source.
    """
    totals = blocks.select(F.shiftright("block", 32).alias("part"), "block", F.inline("totals"))
    size = F.sum("tokens")
    sequences = F.floor(F.col("before") / window) + F.bit_count(F.col("before") % window)
    sizes = totals.groupBy("part", "block").agg(size.alias("before")).withColumn("first_sequence", sequences)
    order = _sums_before(sizes, ("before", "first_sequence"))
    shares = totals.groupBy("source").agg(size.alias("n"))
    if weights is None:
        weight = F.col("n").cast("double")
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
    shares = shares.select("source", (weight / F.greatest(F.sum(weight).over(Window.partitionBy()), F.lit(1e-300))).alias("share"))
    sent = _sums_before(totals, ("tokens",), ("source",)).withColumnRenamed("tokens", "sent")
    owed = (sent.join(order, "block").join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("owed", F.col("share") * F.col("before") - F.col("sent")))
    return owed.groupBy("block", "first_sequence").agg(F.collect_list(F.struct("source", "share", "owed")).alias("queues"))


def _fill(queues: dict, owed: dict, share: dict, lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start in it, length, sequence, offset) of one block by deficit round-robin."""
    waiting = {source: deque(docs) for source, docs in queues.items()}
    begun = dict.fromkeys(queues, 0)
    for sequence, room in enumerate(sequence_lengths(sum(lengths), window)):
        offset = 0
        for source in waiting:
            owed[source] += share[source] * room
        while offset < room:
            source = max(waiting, key=owed.__getitem__)
            doc, start = waiting[source][0], begun[source]
            length = min(lengths[doc] - start, room - offset)
            yield doc, start, length, sequence, offset
            offset += length
            owed[source] -= length
            begun[source] = start + length
            if begun[source] == lengths[doc]:
                begun[source] = 0
                waiting[source].popleft()
                if not waiting[source]:
                    del waiting[source]


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
         weights: Mapping[str | None, float] | None = None, block_tokens: int = 2 << 20) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``source``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence.
    ``weights`` gives the target proportions by source; without it they are the sources' own
    shares of all tokens, so that no source runs out early.  Everything is packed once: when a
    source is used up, the others go on.

    A null text is an empty document (its end id alone); a null source is a source of its own;
    repeated rows are packed each.  Each block ends in sequences whose lengths are powers of two.
    """
    blocks = staged(encoded_blocks(docs, tokenizer, end_id, block_tokens), "encoded-blocks", "none")
    starts = staged(_block_starts(blocks, weights, window), "block-starts")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, sources, lengths, ids, first, states = (column[i].as_py() for column in batch.columns)
                ids, begins = memoryview(unpacker.decompress(ids)), np.cumsum([0, *lengths]).tolist()
                queues = defaultdict(list)
                for doc, source in enumerate(sources):
                    queues[source].append(doc)
                owed = {state["source"]: state["owed"] for state in states}
                share = {state["source"]: state["share"] for state in states}
                rows = []
                for doc, start, length, sequence, offset in _fill(queues, owed, share, lengths, window):
                    at = 4 * (begins[doc] + start)
                    rows.append((doc_ids[doc], sources[doc], start, length, zlib.crc32(ids[at:at + 4 * length]),
                                 lengths[doc], first + sequence, offset))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 6]
    # ``starts`` has a row per block: Spark sends it to every task while it is small, and else shuffles.
    return (blocks.drop("totals").join(starts, "block")
            .select("doc_ids", "sources", "lengths", "ids", "first_sequence", "queues").mapInArrow(pieces, PIECE_SCHEMA))
