"""Exact k-means over vectors that are stored by the distinct values of their dimensions.

Vectors are scaled to integers, so that sums and distances are exact and do
not depend on the order of the work. Each batch of vectors is then encoded
without loss: its dimensions are cut into blocks, and a vector keeps, per
block, the number of its subvector in a dictionary of the distinct ones. In a
round, the squared distance of each distinct subvector to every centroid is
computed once, and a vector's distance is the sum of those its codes name.
The encoded vectors stay where they are; only one row of sums per centroid
leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

SCALE = 1024
LARGEST = 1 << 27  # scaled components below this size keep every distance within 64 bits
WIDEST = 8  # dimensions in a block, at most
REPEATS = 4  # a block is as wide as leaves so many vectors per distinct subvector
_ENCODED = "vec_ids array<long>, width int, sizes array<int>, subvectors binary, codes binary"


def scaled(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """vec_id and, as ``point``, the floor of each scaled component.

    Left out are vectors that are null or of another length, or that hold a
    null, NaN or infinite component or one whose scaled size is ``LARGEST`` or more.
    """
    values = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(scale)))
    whole = (F.size(values) == dimensions) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return (vectors.where(F.coalesce(whole, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x)).alias("point")))


class Encoded:
    """A batch of vectors as codes into a dictionary of subvectors per block of dimensions."""

    def __init__(self, width: int, dictionaries: list[np.ndarray], codes: np.ndarray) -> None:
        self.width, self.dictionaries, self.codes = width, dictionaries, codes

    @classmethod
    def of(cls, points: np.ndarray) -> Encoded:
        """Blocks are as wide as still gives many vectors per distinct subvector, judged by the first block."""
        n, dimensions = points.shape
        width = next((w for w in range(min(WIDEST, dimensions), 1, -1)
                      if dimensions % w == 0 and REPEATS * len(np.unique(points[:, :w], axis=0)) <= n), 1)
        found = [np.unique(points[:, at:at + width], axis=0, return_inverse=True) for at in range(0, dimensions, width)]
        return cls(width, [d for d, _ in found], np.stack([c.ravel() for _, c in found]).astype(np.uint32))

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every centroid."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for block, (subvectors, codes) in enumerate(zip(self.dictionaries, self.codes)):
            part = centroids[:, block * self.width:(block + 1) * self.width]
            total += ((subvectors[:, None, :] - part[None, :, :]) ** 2).sum(axis=2)[codes]
        return total

    def sums(self, cluster: np.ndarray, n_clusters: int) -> np.ndarray:
        """Componentwise sums of the vectors of each cluster, from how often it holds each subvector."""
        out = []
        for subvectors, codes in zip(self.dictionaries, self.codes):
            size = len(subvectors)
            times = np.bincount(cluster * size + codes, minlength=n_clusters * size).reshape(n_clusters, size)
            out.append(times @ subvectors)
        return np.concatenate(out, axis=1)

    def to_row(self, vec_ids: pa.Array) -> pa.RecordBatch:
        sizes = [len(d) for d in self.dictionaries]
        offsets = pa.array([0, len(vec_ids)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(offsets, vec_ids), pa.array([self.width], pa.int32()), pa.array([sizes], pa.list_(pa.int32())),
             pa.array([np.concatenate(self.dictionaries).astype("<i4").tobytes()]), pa.array([self._kind(sizes, self.codes).tobytes()])],
            ["vec_ids", "width", "sizes", "subvectors", "codes"])

    @staticmethod
    def _kind(sizes: list[int], codes: np.ndarray) -> np.ndarray:
        return codes.astype("<u2" if max(sizes) <= 1 << 16 else "<u4")

    @classmethod
    def from_row(cls, n: int, width: int, sizes: list[int], subvectors: bytes, codes: bytes) -> Encoded:
        entries = np.frombuffer(subvectors, "<i4").reshape(-1, width).astype(np.int64)
        kind = "<u2" if max(sizes) <= 1 << 16 else "<u4"
        return cls(width, np.split(entries, np.cumsum(sizes)[:-1]), np.frombuffer(codes, kind).reshape(len(sizes), n).astype(np.int64))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield Encoded.of(points).to_row(batch.column(0))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Encoded]]:
    for batch in batches:
        for row in range(batch.num_rows):
            vec_ids = batch.column(0)[row].values
            yield vec_ids, Encoded.from_row(len(vec_ids), *(c[row].as_py() for c in batch.columns[1:]))


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of the mean of the vectors nearest to it; one without vectors stays."""
    n_clusters, dimensions = centroids.shape

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(n_clusters, np.int64)
        for _, batch in _decoded(batches):
            nearest = batch.distances(centroids).argmin(axis=1)
            total += batch.sums(nearest, n_clusters)
            count += np.bincount(nearest, minlength=n_clusters)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_clusters)), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    summed = encoded.mapInArrow(part, "cluster long, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(dimensions))).alias("total"))
    out = centroids.copy()
    for row in summed.collect():  # one row per centroid
        if row["n"]:
            out[row["cluster"]] = [x // row["n"] for x in row["total"]]
    return out


def cluster(vectors: DataFrame, n_clusters: int, rounds: int, dimensions: int, seed: int = 0) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector (vec_id, cluster, squared distance) and the centroids.

    ``vectors`` has vec_id and embedding; see :func:`scaled` for those left
    out. The first centroids are the vectors whose seeded id has the smallest
    hashes. Ties go to the smaller centroid number. Null ids count as empty
    text, repeated rows each as a vector, and with fewer vectors than
    ``n_clusters`` there are as many centroids as vectors.
    """
    points = scaled(vectors, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(n_clusters).select("point").collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, dimensions)
    encoded = stored(points.mapInArrow(_encode, _ENCODED), "encoded_vectors")
    for _ in range(rounds if first else 0):
        centroids = _moved(encoded, centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, batch in _decoded(batches):
            distances = batch.distances(centroids)
            yield pa.RecordBatch.from_arrays([vec_ids, pa.array(distances.argmin(axis=1).astype(np.int32)), pa.array(distances.min(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    return encoded.mapInArrow(nearest, "vec_id long, cluster int, distance long"), centroids
