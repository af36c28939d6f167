"""Mixing sources to target weights with integer block quotas.

Word targets are turned into whole blocks of equal size by highest quotients
(target / (2k - 1) for a source's k-th block, the Sainte-Lague rule).  A source is dealt
into shards by hash; each shard gets its part of the quota and fills it with the first
blocks of its documents in a seeded order, going round again where the mix repeats a source.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(*weights: float) -> Callable[[list], list[float]]:
    """Weights given to sources in order, beginning anew after the last."""
    return lambda sources: [float(weights[i % len(weights)]) for i in range(len(sources))]


def capped_targets(sizes: Sequence[float], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; a target stops at ``most`` times its source's size.

    What a stopped source leaves is shared again among the others by their weights.
    """
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), [i for i, w in enumerate(weights) if w > 0]
    while free:
        each = rest / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * each >= most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * each
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def block_quotas(targets: Sequence[float], block_words: int) -> list[int]:
    """Whole blocks for each target by highest quotients; their number is the sum of targets in blocks."""
    seats = round(sum(targets) / block_words)
    quotas = [int(target / block_words) for target in targets]  # never more than the rule gives to any of them
    quotients = [(-target / (2 * quota + 1), i) for i, (target, quota) in enumerate(zip(targets, quotas)) if target]
    heapq.heapify(quotients)
    for _ in range(seats - sum(quotas)):
        _, i = quotients[0]
        quotas[i] += 1
        heapq.heapreplace(quotients, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix(docs: DataFrame, weights: Callable[[list], list[float]], most: float = 3, seed: int = 17,
        block_words: int = 32, shard_words: int = 2_000_000, shard_docs: int = 10_000) -> DataFrame:
    """What a mix as large as ``docs`` takes of each document.

    ``weights`` gets all sources, by code point with null last, and returns a weight for each.
    No source is repeated more than ``most`` times.  Returns ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (both of its source), ``taken`` (words, repeats
    counted) and ``copies`` (``taken`` in whole documents).  Runs with equal ``seed`` agree.
    All blocks have ``block_words`` words, or fewer so that the smallest target has 50 blocks.

    A null text has size 0.  Repeated rows count each.  The number of sources is taken to be
    small enough for a list; a source may hold any share of the rows.
    """
    spark = docs.sparkSession
    sized = staged(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")), "document-sizes")
    totals = {row.source: row for row in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s].size for s in sources]
    targets = capped_targets(sizes, weights(sources), most)
    block_words = max(1, int(min([block_words, *[target / 50 for target in targets if target]])))
    quotas = block_quotas(targets, block_words)
    shards = [int(max(totals[s].size / shard_words, totals[s].docs / shard_docs)) + 1 for s in sources]
    plan = spark.createDataFrame(
        list(zip(range(len(sources)), sources, sizes, targets, quotas, shards)),
        "source_no int, of string, source_size long, target double, quota long, shards int")
    # One row per source, of which the list above has just been made: small enough for every task.
    dealt = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("shard", F.pmod("place", "shards")))

    def select(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id"], kind="stable")
        size = rows["size"].to_numpy()
        ends = np.cumsum(size)
        words, source_size = int(ends[-1]), int(rows["source_size"].iat[0])
        quota = int(rows["quota"].iat[0]) * words / max(source_size, 1)
        rounds, blocks = divmod(int(quota + 0.5), max(1, -(-words // block_words)))
        partly = np.clip(blocks * block_words - (ends - size), 0, size)
        rows["taken"] = rounds * size + partly
        rows["copies"] = rounds + ((2 * partly >= size) & (partly > 0))
        return rows[["doc_id", "source", "size", "source_size", "target", "taken", "copies"]]

    return dealt.groupBy("source_no", "shard").applyInPandas(
        select, "doc_id long, source string, size long, source_size long, target double, taken long, copies long")


def mixed_documents(docs: DataFrame, weights: Callable[[list], list[float]], **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: whole documents, once for each copy.

    Rows that share a ``doc_id``, or have none, are taken as often as the one of them taken most.
    """
    copies = mix(docs, weights, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(*[repeated[c] for c in docs.columns])
