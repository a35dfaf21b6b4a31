"""Cluster vectors around centroids in exact whole numbers, by dictionaries of their subvectors.

Vectors are scaled to whole numbers and cut into blocks of two dimensions.  A chunk of vectors keeps, for
each block, a dictionary of the distinct subvectors that occur and one code per vector, so nothing is
lost.  A round computes the distance from every dictionary entry to every centroid once and adds up
the entries' distances by code; the centroids' new sums come from counts of codes in the same way.
Chunks have a bounded size and never meet in one task.  A round sends one sum per centroid and dimension to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

DIMENSIONS, CLUSTERS, ROUNDS = 64, 16, 3
#: Components are multiplied by this and rounded down.
SCALE = 64
#: Components further from zero count as this much, so that squared distances stay within 64 bits.
LARGEST = 1 << 27
#: Dimensions per subvector, and the most vectors of a chunk: codes take 16 bits.
WIDTH, CHUNK = 2, 1 << 16
_CHUNK_SCHEMA = "vec_ids array<long>, entries array<long>, entry_counts array<int>, codes binary"


@dataclass
class Chunk:
    """Vectors as codes: ``codes[b]`` points, per vector, into the subvectors ``entries[b]`` of block b."""

    vec_ids: pa.Array
    entries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, vec_ids: pa.Array, vectors: np.ndarray) -> Chunk:
        entries, codes = [], []
        for at in range(0, vectors.shape[1], WIDTH):
            block = vectors[:, at : at + WIDTH]
            keys = block[:, 0] * (1 << 30) + (block[:, 1] if block.shape[1] > 1 else 0)
            _, first, code = np.unique(keys, return_index=True, return_inverse=True)
            entries.append(block[first])
            codes.append(code.astype(np.uint16))
        return cls(vec_ids, entries, np.stack(codes))

    @classmethod
    def read(cls, row: dict[str, pa.Scalar], dimensions: int) -> Chunk:
        values, entries, at = row["entries"].values.to_numpy(), [], 0
        counts = row["entry_counts"].values.to_numpy()
        for block, count in enumerate(counts):
            width = min(WIDTH, dimensions - block * WIDTH)
            entries.append(values[at : at + count * width].reshape(count, width))
            at += count * width
        codes = np.frombuffer(row["codes"].as_buffer(), np.uint16).reshape(len(counts), -1)
        return cls(row["vec_ids"].values, entries, codes)

    def record(self) -> pa.RecordBatch:
        columns = [
            pa.array([self.vec_ids], pa.list_(pa.int64())),
            pa.array([np.concatenate([e.ravel() for e in self.entries])], pa.list_(pa.int64())),
            pa.array([[len(e) for e in self.entries]], pa.list_(pa.int32())),
            pa.array([self.codes.tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["vec_ids", "entries", "entry_counts", "codes"])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first among equals, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for block, (entries, codes) in enumerate(zip(self.entries, self.codes, strict=True)):
            part = centroids[:, block * WIDTH : block * WIDTH + entries.shape[1]]
            total += ((entries[:, None, :] - part[None, :, :]) ** 2).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Per cluster: the sum of each component, then the number of vectors."""
        out = []
        for entries, codes in zip(self.entries, self.codes, strict=True):
            used = np.bincount(cluster * len(entries) + codes, minlength=clusters * len(entries))
            out.append(used.reshape(clusters, -1) @ entries)
        return np.hstack([*out, np.bincount(cluster, minlength=clusters)[:, None]])


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Components scaled and rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def encoded(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Chunks of the vectors that have exactly ``dimensions`` components, all of them finite numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        held: list[np.ndarray] = []
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            kept = batch.column("vec_id").filter(pa.array(finite))
            if held and sum(map(len, held)) + len(kept) > CHUNK:
                yield Chunk.encode(pa.concat_arrays(ids), np.concatenate(held)).record()
                ids, held = [], []
            numbers = whole_numbers(values[finite])
            while len(numbers) > CHUNK:
                yield Chunk.encode(kept[:CHUNK], numbers[:CHUNK]).record()
                kept, numbers = kept[CHUNK:], numbers[CHUNK:]
            if len(numbers):
                ids.append(kept)
                held.append(numbers)
        if held:
            yield Chunk.encode(pa.concat_arrays(ids), np.concatenate(held)).record()

    return vectors.where(F.size("embedding") == dimensions).mapInArrow(encode, _CHUNK_SCHEMA)


def first_centroids(vectors: DataFrame, dimensions: int, clusters: int) -> np.ndarray:
    """The vectors whose ids have the least hashes; of rows that repeat an id, the least vectors first."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ticket = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.where((F.size("embedding") == dimensions) & ~odd).orderBy(ticket, "embedding").limit(clusters).collect()
    return whole_numbers(np.array([r.embedding for r in rows], dtype=np.float64).reshape(-1, dimensions))


def _each_chunk(chunks: DataFrame, dimensions: int, work: Callable[[Chunk], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield work(Chunk.read({name: batch.column(name)[i] for name in batch.schema.names}, dimensions))

    return chunks.mapInArrow(run, schema)


def moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid that is nearest to some vectors becomes their mean, rounded down; others stay."""
    clusters, dimensions = centroids.shape

    def partial(chunk: Chunk) -> pa.RecordBatch:
        sums = chunk.sums(chunk.nearest(centroids)[0], clusters)
        cluster, place = np.indices(sums.shape, dtype=np.int32)
        return pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, sums)], names=["cluster", "place", "total"])

    partials = _each_chunk(chunks, dimensions, partial, "cluster int, place int, total long")
    sums = np.zeros((clusters, dimensions + 1), dtype=object)
    for row in partials.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    out = centroids.copy()
    for number in range(clusters):
        if sums[number, -1]:
            out[number] = [total // sums[number, -1] for total in sums[number, :-1]]
    return out


def clustered_vectors(
    vectors: DataFrame, folder: str, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving them.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are null, have
    another number of components or hold a null or non-finite one are left out.  A null id counts as an
    empty text when the first centroids are chosen, and repeated rows count each.  Returns per vector ``vec_id``, ``cluster``,
    ``distance`` (squared, in scaled units), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all; null beyond 64 bits) and ``centroid``, the cluster's final components.  No vectors give no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    chunks = stored(encoded(vectors, dimensions), folder, "chunks")
    centroids = first_centroids(vectors, dimensions, clusters)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(chunks, centroids)

    def assign(chunk: Chunk) -> pa.RecordBatch:
        cluster, distance = chunk.nearest(centroids)
        return pa.RecordBatch.from_arrays([chunk.vec_ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(_each_chunk(chunks, dimensions, assign, "vec_id long, cluster int, distance long"), folder, "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    whole = sum(int(row.total) for row in sums)

    def fitting(total: int) -> int | None:
        return total if total < 1 << 63 else None

    reports = [(row.cluster, fitting(int(row.total)), fitting(whole), centroids[row.cluster].tolist()) for row in sums]
    summary = vectors.sparkSession.createDataFrame(reports, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid.
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the ``embeddings`` table, with a digest of each vector's centroid."""
    clusters = clustered_vectors(read_table(spark, tables_dir, "embeddings"), run_folder(spark, "clusters"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.withColumn("centroid_sha256", digest).drop("centroid")
