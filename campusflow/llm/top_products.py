"""Exact top-k search by inner product: cover trees over queries and data, descended together.

Vectors are dealt to regions by their nearest pivot, and large regions are cut into shards.
Queries first search their own shard.  The k-th score found there rules out every region whose
radius is too small to hold a better product, so a query travels only to the shards that are left.
Within a shard, covering radii bound the product of any query in one node with any point in
another; a pair of nodes is left out when that bound is below the group's worst k-th score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import bounded_sample, staged
from campusflow.llm.vectors import finite_vectors, matrix


@dataclass
class Node:
    """Points within ``radius`` of ``center``; inner nodes have children that share the points out."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(x: np.ndarray, squares: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares + center @ center - 2 * (x @ center), 0))


def cover_tree(x: np.ndarray, leaf: int, base: float = 1.3, most: int = 16) -> Node:
    """Centres are added farthest first until they cover the node at its radius divided by ``base``, or are ``most``."""
    squares = (x * x).sum(1)

    def build(points: np.ndarray) -> Node:
        own, own_squares = x[points], squares[points]
        away = distances(own, own_squares, own[0])
        node = Node(own[0], float(away.max()), points)
        if len(points) <= leaf:
            return node
        if not node.radius:
            node.children = [Node(own[0], 0.0, points[i:i + leaf]) for i in range(0, len(points), leaf)]
            return node
        nearest, count = np.zeros(len(points), np.int64), 1
        while count < 2 or away.max() > node.radius / base and count < most:
            distance = distances(own, own_squares, own[away.argmax()])
            nearer = distance < away
            nearest[nearer], away[nearer] = count, distance[nearer]
            count += 1
        order = np.argsort(nearest, kind="stable")
        node.children = [build(part) for part in np.split(points[order], np.flatnonzero(np.diff(nearest[order])) + 1)]
        return node

    return build(np.arange(len(x)))


def largest(sizes: np.ndarray | float, radius: float, center_size: np.ndarray | float, reach: np.ndarray | float,
            product: np.ndarray | float) -> np.ndarray | float:
    """No product of points within ``radius`` and ``reach`` of two centres is larger; rounding is allowed for."""
    most = product + radius * center_size + reach * sizes + radius * reach
    return most + 1e-7 * (1 + (sizes + radius) * (center_size + reach))


def bound(group: Node, node: Node) -> float:
    return float(largest(np.linalg.norm(group.center), group.radius, np.linalg.norm(node.center), node.radius, group.center @ node.center))


def open_regions(queries: np.ndarray, worst: np.ndarray, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each query and region, whether the region may hold a product of at least the query's ``worst``."""
    sizes = np.linalg.norm(queries, axis=1)[:, None]
    return largest(sizes, 0.0, np.linalg.norm(centers, axis=1), radii, queries @ centers.T) >= worst[:, None]


def best_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int,
                  worst: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` largest products and their ids, ties to smaller ids; ``-inf`` where there are fewer.

    Products below a query's ``worst`` may be left out.
    """
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    least = np.full(len(queries), -np.inf) if worst is None else worst.copy()

    def compare(own: np.ndarray, points: np.ndarray) -> None:
        product = queries[own] @ data[points].T
        product[query_ids[own][:, None] == ids[points]] = -np.inf
        better = product >= least[own][:, None]
        if better.sum() > k * len(own) and len(points) > k:
            better &= product >= np.partition(product, -k, axis=1)[:, -k:][:, :1]
        row, at = np.nonzero(better)
        if not len(row):
            return
        rows = np.concatenate([np.repeat(np.arange(len(own)), k), row])
        score = np.concatenate([scores[own].ravel(), product[row, at]])
        name = np.concatenate([found[own].ravel(), ids[points][at]])
        order = np.lexsort((name, -score, rows))
        first = order[np.searchsorted(rows[order], np.arange(len(own)))[:, None] + np.arange(k)]
        scores[own], found[own] = score[first], name[first]
        least[own] = np.maximum(least[own], scores[own, -1])

    def descend(group: Node, node: Node) -> None:
        if bound(group, node) < least[group.points].min():
            return
        if node.children and (node.radius >= group.radius or not group.children):
            for child in sorted(node.children, key=lambda c: -bound(group, c)):
                descend(group, child)
        elif group.children:
            for part in group.children:
                descend(part, node)
        else:
            compare(group.points, node.points)

    if len(queries) and len(data):
        descend(cover_tree(queries, leaf=128), cover_tree(data, leaf=512))
    return scores, found


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: float = 256.0,
                 shard_rows: int = 4096, block_rows: int = 4096, most_regions: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are turned into whole numbers by ``floor(scale * x)``.  Queries are the rows whose
    ``vec_id`` is a multiple of ``every``; all other rows are candidates, with ties going to smaller
    ids.  Vectors that are null or hold null or non-finite components take no part; a repeated
    ``vec_id`` counts once; a shorter vector is filled up with zeros.  Scores are exact below 2^53.

    There is a region for every ``shard_rows`` vectors, ``most_regions`` at most; their pivots are the
    only vectors that leave the cluster.  A task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """
    whole = staged(finite_vectors(vectors).select("vec_id", F.transform("x", lambda v: F.floor(v * scale).cast("double")).alias("x")), "whole-vectors")
    rows, width = whole.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    pivots = bounded_sample(whole, min(rows // shard_rows + 1, most_regions), "vec_id")
    centers = np.zeros((len(pivots), width))
    for center, pivot in zip(centers, pivots):
        center[:len(pivot.x)] = pivot.x

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(pa.chunked_array([batch["x"]]), width)
            squares = (x * x).sum(1)
            away = np.stack([distances(x, squares, center) for center in centers], 1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))],
                                             ["vec_id", "x", "region", "away"])

    placed = staged(whole.mapInArrow(locate, "vec_id long, x array<double>, region int, away double"), "placed-vectors")
    is_query, place = F.col("vec_id") % every == 0, F.xxhash64("vec_id")
    radii, parts, asking = np.zeros(len(pivots)), [1] * len(pivots), [0] * len(pivots)
    for region, radius, size, queries in placed.groupBy("region").agg(F.max("away"), F.count("*"), F.count_if(is_query)).collect():
        radii[region], parts[region], asking[region] = radius, size // shard_rows + 1, queries

    def of_region(values: list[int]) -> Column:
        return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("region"))

    # Queries of one region share blocks, so that a block needs few regions.
    turn = of_region(np.cumsum([0, *asking])[:-1].tolist()) + F.pmod(place, F.greatest(of_region(asking), F.lit(1)))
    shards = placed.select("region", F.pmod(place, of_region(parts)).alias("part"), F.floor(turn / block_rows).alias("block"), "vec_id", "x")

    def search_own(table: pa.Table) -> pa.Table:
        x, ids = matrix(table["x"], width), table["vec_id"].to_numpy()
        asks = ids % every == 0
        scores, found = best_products(x[asks], ids[asks], x, ids, k)
        reach = open_regions(x[asks], scores[:, -1], centers, radii)
        there = scores > -np.inf
        out = table.filter(pa.array(asks))
        for name, value in (("worst", scores[:, -1]), ("regions", [np.flatnonzero(r).astype(np.int32) for r in reach]),
                            ("found", [i[t] for i, t in zip(found, there)]), ("scores", [s[t].astype(np.int64) for s, t in zip(scores, there)])):
            kind = {"worst": pa.float64(), "regions": pa.list_(pa.int32())}.get(name, pa.list_(pa.int64()))
            out = out.append_column(name, pa.array(value, kind))
        return out

    def search(table: pa.Table) -> pa.Table:
        x, ids, worst = matrix(table["x"], width), table["vec_id"].to_numpy(), table["worst"].to_numpy()
        asks = ~np.isnan(worst)
        scores, found = best_products(x[asks], ids[asks], x[~asks], ids[~asks], k, worst[asks])
        there = scores > -np.inf
        return pa.table({"query_id": np.repeat(ids[asks], there.sum(1)), "vec_id": found[there], "score": scores[there].astype(np.int64)})

    own = staged(shards.groupBy("region", "part").applyInArrow(
        search_own, "region int, part long, block long, vec_id long, x array<double>, worst double, regions array<int>, found array<long>, scores array<long>"), "own-shards")
    travels = own.select(F.col("region").alias("home"), F.col("part").alias("home_part"), "block", "vec_id", "x", "worst", F.explode("regions").alias("region"))
    asked = (travels.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), of_region(parts) - 1)))
             .where((F.col("region") != F.col("home")) | (F.col("part") != F.col("home_part")))
             .select("region", "part", "block", "vec_id", "x", "worst"))
    visits = asked.select("region", "part", "block").distinct()
    data = shards.drop("block").join(visits, ["region", "part"]).select("region", "part", "block", "vec_id", "x", F.lit(float("nan")).alias("worst"))
    others = data.union(asked).groupBy("region", "part", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    first = own.select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip("found", "scores")).alias("vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
