"""Cluster vectors around centroids, reading most of them through a few bits per component.

Every component falls into one of 64 cells, so a vector is six bits a component. Lookup tables give, for
each centroid and cell, the interval of its squared distance relative to the likeliest centroid; summed
over all components they bound it for the vector. The full vector is needed only where a centroid's
interval reaches that of the likeliest one, and where the vector changes its cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.lineage import saved
from civicflow.sources.tables import read_table

CELLS = 64
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def _vectors(column: pa.Array, size: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int32)


def _packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows)], pa.binary())


def _unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


class Cells:
    """Borders of the cells of every component, about equally full if the values are near normal."""

    def __init__(self, n: int, sums: np.ndarray, squares: np.ndarray, least: np.ndarray, greatest: np.ndarray):
        spread = np.sqrt(np.maximum(squares / n - (sums / n) ** 2, 0))
        at = np.array([NormalDist().inv_cdf(i / CELLS) for i in range(1, CELLS)])
        self.borders = np.floor((sums / n)[:, None] + spread[:, None] * at).astype(np.int64)
        # Cell i holds the whole numbers from lows[i] to highs[i]; an empty one bounds nothing.
        self.lows = np.concatenate([least[:, None], self.borders], 1)
        self.highs = np.concatenate([self.borders - 1, greatest[:, None]], 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        found = np.empty(vectors.shape, np.uint8)
        for i, borders in enumerate(self.borders):
            found[:, i] = np.searchsorted(borders, vectors[:, i], "right")
        return found

    def least_difference(self, centroid: np.ndarray, other: np.ndarray) -> np.ndarray:
        """By component and cell: how much nearer than ``other`` ``centroid`` can be at most, as a number below 0."""
        ends = [(e - centroid[:, None]) ** 2 - (e - other[:, None]) ** 2 for e in (self.lows, self.highs)]
        return np.minimum(*ends).ravel()


def exact_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


class Assignment:
    """Finds each vector's nearest centroid, the first of equally near ones."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids = centroids
        middle = (cells.lows + cells.highs) // 2
        self.likely = [((middle - c[:, None]) ** 2).ravel() for c in centroids]
        # The first index is the centroid to bound, the second the likeliest one.
        self.least = [np.concatenate([cells.least_difference(c, other) for other in centroids]) for c in centroids]

    def nearest(self, codes: np.ndarray, fetch: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, int]:
        """The clusters, and for how many vectors ``fetch(rows)`` was asked for the full ones."""
        places = codes + np.arange(codes.shape[1]) * CELLS
        found = np.stack([np.take(t, places).sum(1) for t in self.likely], 1).argmin(1)
        of_likeliest = places + (found * codes.shape[1] * CELLS)[:, None]
        is_open = np.zeros(len(codes), np.bool_)
        for i, table in enumerate(self.least):
            # Of equally near centroids the smaller number wins.
            is_open |= (found != i) & (np.take(table, of_likeliest).sum(1) < (found > i))
        rows = np.flatnonzero(is_open)
        if len(rows):
            found[rows] = exact_distances(fetch(rows), self.centroids).argmin(1)
        return found, len(rows)


def _moments(size: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = _vectors(batch.column("vector"), size, scale).astype(np.float64)
                columns = [np.full(size, float(len(v))), v.sum(0), (v**2).sum(0), v.min(0), v.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), *map(pa.array, columns)], ["place", "n", "s", "q", "lo", "hi"])

    return run


def _moved(size: int, after: Assignment, before: Assignment | None):
    """Per batch, what each cluster gains: vectors, and their sum by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = _unpacked(batch.column("cells"), np.uint8).astype(np.int64)
            vectors = batch.column("vector")

            def fetch(rows: np.ndarray) -> np.ndarray:
                return _unpacked(vectors.take(pa.array(rows)), np.int32).astype(np.int64)

            now, _ = after.nearest(codes, fetch)
            then = before.nearest(codes, fetch)[0] if before else np.full(len(now), -1)
            rows = np.flatnonzero(now != then)
            gains = np.zeros((len(after.centroids), size + 1), np.int64)
            full = np.pad(fetch(rows), ((0, 0), (0, 1)), constant_values=1) if len(rows) else gains[:0]
            for c in range(len(gains)):
                gains[c] = full[now[rows] == c].sum(0) - full[then[rows] == c].sum(0)
            cluster, place = np.nonzero(gains)
            columns = [cluster.astype(np.int32), place.astype(np.int32), gains[cluster, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "gain"])

    return run


def cluster_vectors(
    df: DataFrame, id_col: str, vector_col: str, size: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024
) -> DataFrame:
    """Assign every vector of ``size`` finite components to one of ``clusters`` centroids.

    Components are rounded down to whole numbers after multiplication by ``scale``, and all later
    arithmetic is exact; those beyond 2**27 count as that. The first centroids are the vectors whose
    ids have the least seeded digests, repeated ones included. Vectors of another size or with a null,
    infinite or missing component are left out; a null id is an id like any other. With fewer vectors
    than ``clusters`` there are fewer centroids, and without any the result is empty. Repeated rows are
    clustered row by row.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``, the digest of the final centroid's comma-joined components.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") == size) & finite)
    id_field = T.StructField("id", kept.schema["id"].dataType)

    of_task = kept.select("vector").mapInArrow(_moments(size, scale), "place int, n double, s double, q double, lo double, hi double")
    totals = of_task.groupBy("place").agg(F.sum("n"), F.sum("s"), F.sum("q"), F.min("lo"), F.max("hi")).orderBy("place").collect()
    if not totals:
        return df.sparkSession.createDataFrame([], T.StructType([id_field, *_RESULT.fields]))
    _, n, sums, squares, least, greatest = (np.array(c, np.float64) for c in zip(*totals, strict=True))
    cells = Cells(int(n[0]), sums, squares, least.astype(np.int64), greatest.astype(np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _vectors(batch.column("vector"), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("id"), _packed(cells.encode(v)), _packed(v)], ["id", "cells", "vector"])

    stored = saved(kept.mapInArrow(encode, T.StructType([id_field, T.StructField("cells", T.BinaryType()), T.StructField("vector", T.BinaryType())])))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = stored.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(clusters).collect()
    centroids = np.stack([np.frombuffer(r["vector"], np.int32) for r in first]).astype(np.int64)

    before, held = None, np.zeros((len(centroids), size + 1), object)
    for _ in range(rounds):
        after = Assignment(cells, centroids)
        gains = stored.select("cells", "vector").mapInArrow(_moved(size, after, before), "cluster int, place int, gain long")
        for row in gains.groupBy("cluster", "place").agg(F.sum("gain").alias("gain")).collect():
            held[row["cluster"], row["place"]] += row["gain"]
        before = after
        centroids = np.stack([(h[:size] // h[size]).astype(np.int64) if h[size] else c for h, c in zip(held, centroids, strict=True)])

    last = Assignment(cells, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpacked(batch.column("vector"), np.int32).reshape(-1, size).astype(np.int64)
            codes = _unpacked(batch.column("cells"), np.uint8).reshape(len(vectors), -1).astype(np.int64)
            cluster, _ = last.nearest(codes, lambda rows: vectors[rows])
            distance = ((vectors - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    measured = saved(stored.mapInArrow(measure, T.StructType([id_field, *_RESULT.fields[:2]])))
    inertia = {r["cluster"]: r["inertia"] for r in measured.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = [F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(name).alias("name")) for i, name in enumerate(names)]
    mine = F.array(*of_cluster)[F.col("cluster")]
    return measured.select(
        "id", "cluster", "distance", mine["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), mine["name"].alias("centroid_sha256"),
    )


_RESULT = T.StructType(
    [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()), T.StructField("cluster_inertia", T.LongType()),
     T.StructField("inertia", T.LongType()), T.StructField("centroid_sha256", T.StringType())]
)


def clustered_embeddings(spark, tables_dir: str) -> DataFrame:
    """Every complete embedding with its cluster."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
