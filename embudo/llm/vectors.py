"""Exact search for the vectors with the highest inner product, through a pivot-distance index.

Some of the vectors serve as pivots. Every vector is filed under its nearest pivot, in
order of its distance to it, and the sorted list is cut into rings. For a query at
distance d from a pivot, no vector of a ring from r1 to r2 can be nearer than the gap
between d and the ring (triangle inequality), which with the ring's largest norm bounds
every inner product in it. Each query searches the rings in falling order of their bounds, a few at first and
then more a round, and stops at the first ring whose bound is below the lowest score it would still return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.llm.stored import stored

# The number of pivots is the square root of the number of vectors, up to this one.
MAX_PIVOTS = 512
RING_ROWS = 512
QUERY_ROWS = 256
# Every task knows the bounds of all rings. Beyond about this many, neighbouring rings are joined.
MAX_RINGS = 32_768
# Rings that each query searches in the first round, and by how much their number grows from round to round.
FIRST_RINGS = 4
GROWTH = 8
LOWEST = -(1 << 63)
DUE_COLUMNS = ["ring", "block", "q_ids", "least", "q_vectors"]
DUE = "ring long, block long, q_ids binary, least binary, q_vectors binary"
FOUND = "block long, query_id long, vec_id long, score long"
BLOCK = "pivot int, near double, far double, norm double, size int, ids binary, vectors binary"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(len(column), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    v, p = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((v**2).sum(1)[:, None] + (p**2).sum(1) - 2 * v @ p.T, 0))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where it holds them exactly, as that is faster."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, ties to smaller ids."""
    if scores.shape[1] > 4 * k:
        # All columns that tie with the k-th score must be compared by id.
        least = np.partition(scores, -k, axis=1)[:, -k]
        some = np.flatnonzero((scores >= least[:, None]).any(0))
    else:
        some = np.arange(scores.shape[1])
    order = np.lexsort((np.broadcast_to(ids[some], (len(scores), len(some))), -scores[:, some]), axis=1)
    return some[order[:, :k]]


def _blocks(vectors: DataFrame, pivots: np.ndarray, rows: int, name: str) -> DataFrame:
    """The vectors packed into blocks of neighbouring distances to one pivot, numbered in ``name``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column(1)), pivots)
                columns = [*batch.columns, pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pivot, distance = (batch.column(i).to_numpy() for i in (2, 3))
            ids, body = batch.column(0).to_numpy(), _matrix(batch.column(1))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
            bounds = [(i, min(i + rows, b)) for a, b in zip(cuts[:-1], cuts[1:]) for i in range(a, b, rows)]
            norms = np.sqrt((body.astype(float) ** 2).sum(1))
            made = [
                (int(pivot[a]), distance[a], distance[b - 1], norms[a:b].max(), b - a, ids[a:b].tobytes(), body[a:b].tobytes())
                for a, b in bounds
            ]
            names = ["pivot", "near", "far", "norm", "size", "ids", "vectors"]
            kinds = [pa.int32(), *[pa.float64()] * 3, pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made), kinds)], names)

    placed = vectors.mapInArrow(place, "id long, vector array<long>, pivot int, distance double")
    # The id is part of the order, so that a range can end within very many equal vectors.
    sorted_rows = placed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return stored(sorted_rows.mapInArrow(pack, BLOCK).withColumn(name, F.monotonically_increasing_id()), "vectors")


@dataclass
class Rings:
    """What is known of all rings, an entry for each: its name, pivot, nearest and farthest distance, and largest norm."""

    ring: np.ndarray
    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    def bounds(self, norms: np.ndarray, away: np.ndarray, pivot_norms: np.ndarray) -> np.ndarray:
        """For every query (row) and ring (column), a number that no inner product in the ring exceeds.

        ``away`` has the distance of each query to each pivot. Only operations on single numbers
        are used, so the bounds are the same whenever they are computed.
        """
        own, pivots, away = norms[:, None], pivot_norms[self.pivot], away[:, self.pivot]
        gap = np.maximum(np.maximum(self.near - away, away - self.far), 0)
        # 2 q.v = |q|^2 + |v|^2 - |q - v|^2, and q.v = q.p + q.(v - p) for a pivot p.
        by_gap = (own**2 + self.norm**2 - gap**2) / 2
        by_pivot = (own**2 + pivots**2 - away**2) / 2 + own * self.far
        rounding = 1 + 1e-5 * (own + self.norm + pivots) ** 2
        return np.minimum(np.minimum(by_gap, by_pivot), own * self.norm) + rounding


def ring_pieces(pieces: DataFrame, most: int = MAX_RINGS) -> DataFrame:
    """``(ring, piece, pivot, near, far, norm)``: the ring of each piece; neighbouring pieces share one if there are more than ``most``."""
    joined = -(-pieces.count() // most) or 1
    place = F.row_number().over(Window.partitionBy("pivot").orderBy("near", "far", "piece")) - 1
    ring = F.col("pivot").cast("long") * (1 << 32) + F.floor(place / joined)
    return stored(pieces.select(ring.alias("ring"), "piece", "pivot", "near", "far", "norm"), "vectors")


def _due(rings: Rings, pivot_norms: np.ndarray, start: int, stop: int):
    """For blocks of queries, the rings that each query searches next: those from ``start`` to ``stop`` in order of its bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, ids, body, away, limits = (batch.column(i)[row].as_py() for i in range(5))
                ids, limits = np.frombuffer(ids, np.int64), dict(limits or [])
                body, away = (np.frombuffer(x, t).reshape(len(ids), -1) for x, t in ((body, np.int64), (away, np.float64)))
                least = np.array([limits.get(i, LOWEST) for i in ids.tolist()], np.int64)
                bounds = rings.bounds(np.sqrt((body.astype(float) ** 2).sum(1)), away, pivot_norms)
                next_ones = np.argsort(-bounds, axis=1, kind="stable")[:, start:stop]
                query, place = np.nonzero(np.take_along_axis(bounds, next_ones, 1) >= least[:, None])
                ring = next_ones[query, place]
                order = np.argsort(ring, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(ring[order])) + 1):
                    if len(part):
                        who = query[part]
                        values = [int(rings.ring[ring[part[0]]]), block, ids[who].tobytes(), least[who].tobytes(), body[who].tobytes()]
                        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 3]
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], DUE_COLUMNS)

    return run


def _search(due: DataFrame, members: DataFrame, pieces: DataFrame, k: int) -> DataFrame:
    """``(block, query_id, vec_id, score)``: the best of each piece of a ring for the queries that search it, if they can still count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, *packed = (batch.column(i)[row].as_py() for i in range(6))
                q_ids, least, left, ids, right = (np.frombuffer(x, np.int64) for x in packed)
                scores = products(left.reshape(len(q_ids), -1), right.reshape(len(ids), -1))
                top = best(scores, ids, k + 1)  # one of them may be the query itself
                found = [np.repeat(q_ids, top.shape[1]), ids[top].ravel(), np.take_along_axis(scores, top, 1).ravel()]
                kept = (found[0] != found[1]) & (found[2] >= np.repeat(least, top.shape[1]))
                columns = [np.full(kept.sum(), block, np.int64), *(x[kept] for x in found)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["block", "query_id", "vec_id", "score"])

    full = due.join(members.select("ring", "piece"), "ring").join(pieces.select("piece", "ids", "vectors"), "piece")
    return full.select(*DUE_COLUMNS[1:], "ids", "vectors").mapInArrow(run, FOUND)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int | None = None, searched: list[int] | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every query the ``k`` other vectors with the highest inner product.

    Both inputs are ``(id long, vector array<long>)``; ids are unique within each. Ranks
    start at 1 and ties go to the smaller id. A vector with the query's id is not a
    candidate. If there are fewer than ``k`` others, all are returned. Null vectors, and vectors with null
    components, take no part; missing components at the end count as zero.

    To ``searched``, if given, each round appends how many pairs of a query and a ring it searched,
    and the last entry is the number of all such pairs.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = vectors.where(whole), queries.where(whole)
    longest, rows = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    asked_longest, asked_rows = queries.agg(F.max(F.size("vector")), F.count("*")).first()
    size = max(longest or 0, asked_longest or 0)
    pad = F.expr(f"concat(vector, array_repeat(0L, {size} - size(vector)))").alias("vector")
    vectors, queries = vectors.select("id", pad), queries.select("id", pad)
    pivots = pivots or min(MAX_PIVOTS, int(rows**0.5) + 1)
    chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()] or [[0] * size]
    centres = np.array(chosen, np.int64).reshape(len(chosen), -1)

    pieces = _blocks(vectors, centres, RING_ROWS, "piece")
    members = ring_pieces(pieces)
    of_ring = members.groupBy("ring", "pivot").agg(F.min("near"), F.max("far"), F.max("norm")).orderBy("ring").collect()
    rings = Rings(*[np.array([r[i] for r in of_ring], t) for i, t in enumerate((np.int64, np.int64, float, float, float))])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the distance of each query to each pivot."""
        for batch in batches:
            bodies = [np.frombuffer(b, np.int64).reshape(n, -1) for n, b in zip(batch.column("size").to_pylist(), batch.column("vectors").to_pylist())]
            away = pa.array([_distances(b, centres).tobytes() for b in bodies], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "ids", "vectors")), away], ["block", "ids", "vectors", "away"])

    asked = _blocks(queries, centres, QUERY_ROWS, "block").select("block", "size", "ids", "vectors")
    asked = stored(asked.mapInArrow(measured, "block long, ids binary, vectors binary, away binary"), "vectors")
    pivot_norms = np.sqrt((centres.astype(float) ** 2).sum(1))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = asked.sparkSession.createDataFrame([], FOUND)
    start, stop = 0, FIRST_RINGS
    while start < len(of_ring):
        # A query with k results needs no lower score than its last one. A block has few queries.
        last = found.groupBy("block", "query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
        limits = last.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "least"))).alias("limits"))
        due = asked.join(limits, "block", "left").select("block", "ids", "vectors", "away", "limits")
        due = stored(due.mapInArrow(_due(rings, pivot_norms, start, stop), DUE), "vectors")
        pairs = due.agg(F.sum(F.length("q_ids") / 8)).first()[0]
        if searched is not None:
            searched.append(int(pairs or 0))
        if not pairs:
            break
        ranked = found.unionByName(_search(due, members, pieces, k)).withColumn("rank", F.row_number().over(best_first))
        found = stored(ranked.where(F.col("rank") <= k).drop("rank"), "vectors")
        start, stop = stop, stop * GROWTH
    if searched is not None:
        searched.append(asked_rows * len(of_ring))
    return found.select("query_id", F.row_number().over(best_first).alias("rank"), "vec_id", "score")
