"""Groups of near-equal embeddings by small-world graphs.

Vectors of one label are dealt into shards.  A shard gets a hierarchical navigable
small-world graph, which every shard of the label queries.  A beam is widened while all it
holds is within reach, and all beams are widened until samples find their nearest vectors of
the shard at the wanted recall.  Where that would take wide beams, all vectors are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.tables import staged
from campusflow.llm.vectors import finite_vectors, matrix

LINKS = 12


class SmallWorld:
    """A graph over the rows of ``x`` (unit vectors); every 16th row is also in the graph above."""

    def __init__(self, x: np.ndarray, beam: int = 32):
        self.x, n = x, len(x)
        self.links = np.full((n, 3 * LINKS), -1, np.int32)  # own links, then links from later rows
        self.used = np.full(n, LINKS, np.int64)
        self.above = SmallWorld(x[::16], beam) if n > 64 else None
        done = min(n, LINKS + 1)
        for i in range(done):
            others = [j for j in range(done) if j != i]
            self.links[i, :len(others)] = others
        while done < n:
            batch = np.arange(done, min(n, 2 * done, done + 512))
            found, near = self.search(x[batch], beam, done)
            self._connect(batch, found, near)
            done = batch[-1] + 1

    def _connect(self, batch: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link to the nearest rows, first to those nearer to the new row than to one already chosen."""
        among = np.einsum("bid,bjd->bij", self.x[found], self.x[found])
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = (np.where(chosen, among[:, i], -2).max(1) > near[:, i]) | (near[:, i] == -np.inf)
            chosen[:, i] = ~hidden & (chosen.sum(1) < LINKS)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        picked = np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1)
        self.links[batch, :picked.shape[1]] = picked
        for row, others in zip(batch.tolist(), picked.tolist()):
            for other in others:
                if other >= 0:  # the oldest of the links from later rows gives way
                    self.links[other, LINKS + self.used[other] % (2 * LINKS)] = row
                    self.used[other] += 1

    def search(self, queries: np.ndarray, beam: int, among: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``beam`` nearest found for each query, nearest first; ``-inf`` where there are fewer."""
        n, count, each = among or len(self.x), len(queries), np.arange(len(queries))[:, None]
        found, near = np.zeros((count, beam), np.int64), np.full((count, beam), -np.inf)
        entry = np.zeros((count, 1), np.int64)
        if self.above is not None:
            top = 16 * self.above.search(queries, 4)[0][:, :1]
            entry = np.where(top < n, top, 0)
        found[:, :1], near[:, :1] = entry, np.einsum("bd,bmd->bm", queries, self.x[entry])
        seen, opened = np.zeros((count, len(self.x) + 1), bool), np.zeros((count, beam), bool)
        seen[each, entry] = True
        seen[:, -1] = True
        active = np.arange(count)
        while len(active):
            waiting = np.where(opened[active], -np.inf, near[active])
            step = np.argsort(-waiting, axis=1)[:, :4] if beam <= 64 else np.argpartition(-waiting, 8, axis=1)[:, :8]
            going = np.take_along_axis(waiting, step, 1) > -np.inf
            active, step, going = active[going.any(1)], step[going.any(1)], going[going.any(1)]
            if not len(active):
                break
            rows = active[:, None]
            opened[rows, step] |= going
            nodes = np.where(going[:, :, None], self.links[found[rows, step]], -1).reshape(len(active), -1)
            nodes = np.sort(nodes, axis=1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
            nodes = np.where(seen[rows, nodes], -1, nodes)
            seen[rows, nodes] = True
            cosines = np.einsum("bd,bmd->bm", queries[active], self.x[nodes])
            cosines[nodes < 0] = -np.inf
            all_near = np.concatenate([near[active], cosines], 1)
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, keep, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.maximum(nodes, 0)], 1), keep, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], np.zeros(nodes.shape, bool)], 1), keep, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def _searched_pairs(graph: SmallWorld, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
    """Pairs (query, row) that the graph finds; a query's beam is widened while all it holds is within reach."""
    n = len(graph.x)
    parts, waiting, wide = [], np.arange(len(queries)), min(beam, n)
    while len(waiting):
        full = []
        for part in np.array_split(waiting, -(-len(waiting) * max(wide, 64) // 65536)):
            found, near = graph.search(queries[part], wide)
            more = (near[:, -1] >= least) & (wide < n)
            full.append(part[more])
            row, column = np.nonzero((near >= least) & ~more[:, None])
            parts.append(np.stack([part[row], found[row, column]], 1))
        waiting, wide = np.concatenate(full), min(2 * wide, n)
    return np.concatenate(parts)


def near_pairs(graph: SmallWorld, queries: np.ndarray, least: float, same: bool = False, recall: float = 0.99,
               audits: int = 64, nearest: int = 8) -> np.ndarray:
    """Pairs (query, row) with a cosine of ``least`` or more.

    A beam is accepted when audited queries find their ``nearest`` rows with it at the wanted
    recall, however far away these are, so that there is always something to find.  With
    ``same``, query i is row i, which doesn't count as found.  Beams over a sixteenth of the
    rows cost more than comparing with all rows, which is done when no smaller one is accepted.
    """
    n, beam = len(graph.x), 32
    sample = np.unique(np.linspace(0, len(queries) - 1, audits).astype(np.int64))
    while beam <= n // 16:
        cosines = queries[sample] @ graph.x.T
        truth = (cosines >= least).sum()
        found, near = graph.search(queries[sample], beam)
        if same:
            cosines[np.arange(len(sample)), sample] = -np.inf
            near[found == sample[:, None]] = -np.inf
        edge = np.partition(cosines, n - nearest, axis=1)[:, n - nearest, None] - 1e-9
        if np.minimum((near >= edge).sum(1), nearest).sum() >= recall * nearest * len(sample):
            pairs = _searched_pairs(graph, queries, least, beam)
            if np.isin(pairs[:, 0], sample).sum() >= recall * truth:
                return pairs
        beam *= 4
    return np.concatenate([np.argwhere(queries[i:i + 512] @ graph.x.T >= least) + [i, 0] for i in range(0, len(queries), 512)])


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Links per vector in a pair of shards, and a smaller vector that it reaches there."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    order = np.argsort(table["vec_id"].to_numpy())
    x, ids, own = matrix(table["x"])[order], table["vec_id"].to_numpy()[order], table["own"].to_numpy()[order]
    x = x / np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
    if not len(first) or not len(second):
        return pa.table({"vec_id": ids[:0], "links": ids[:0], "root": ids[:0]})
    pairs = near_pairs(SmallWorld(x[second]), x[first], least, same=low == high)
    one, other = first[pairs[:, 0]], second[pairs[:, 1]]
    code = np.unique(np.minimum(one, other) * len(ids) + np.maximum(one, other))
    one, other = code // max(len(ids), 1), code % max(len(ids), 1)
    one, other = one[one != other], other[one != other]
    links = np.bincount(one, minlength=len(ids)) + np.bincount(other, minlength=len(ids))
    root = np.arange(len(ids))
    while True:
        least_root = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, one, least_root)
        np.minimum.at(new, other, least_root)
        new = new[new]
        if (new == root).all():
            break
        root = new
    there = links > 0
    return pa.table({"vec_id": ids[there], "links": links[there], "root": ids[root[there]]})


def vector_groups(vectors: DataFrame, least: float = 0.93, shard_rows: int = 8192) -> DataFrame:
    """Links of each vector to others of its label, and the group they form.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id`` that links reach)
    and ``kept`` (true for that one).  Two vectors are linked when their labels are equal and
    their cosine is ``least`` or more.  Vectors that are null, zero, or hold null or non-finite
    components, and those without a label, link with nothing.  A repeated ``vec_id`` counts once.
    """
    usable = finite_vectors(vectors, "label").where(F.col("label").isNotNull() & F.exists("x", lambda v: v != 0))
    usable = staged(usable, "usable-vectors")
    shards = usable.groupBy("label").agg((F.floor(F.count("*") / shard_rows) + 1).cast("int").alias("shards"))
    dealt = (usable.join(shards, "label").withColumn("own", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select("label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "x"))
    found = staged(dealt.groupBy("label", "low", "high").applyInArrow(lambda table: _linked(table, least), "vec_id long, links long, root long"), "near-vectors")
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    every = vectors.select("vec_id").distinct()
    return every.join(counts, "vec_id", "left").join(roots, every.vec_id == roots.node, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"))
