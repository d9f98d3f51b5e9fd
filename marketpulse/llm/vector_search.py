"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Each vector is rotated and only the sign of each component is kept, with the norm and the
share of the vector that its signs explain. From these a query's inner product with every
vector is estimated, with an error bound; the exact product is computed where the bound
still reaches the nearest ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.work import stored

QUERY_BLOCK = 4096
ERROR_SCALE = 3.0  # standard deviations of the estimate that its bound covers
_CODES = "vec_id long, vector array<double>, code binary, norm float, share float"
_NEIGHBOURS = "query_id long, vec_id long, score double"


def rotation(dim: int, seed: int = 17) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _codes(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    turn = rotation(dim)
    for batch in batches:
        vectors = _matrix(batch.column(1), dim)
        norm = np.linalg.norm(vectors, axis=1)
        rotated = (vectors / norm[:, None]).astype(np.float32) @ turn
        share = np.abs(rotated).sum(1) / np.sqrt(dim)
        packed = [row.tobytes() for row in np.packbits(rotated > 0, axis=1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(packed, pa.binary()), pa.array(norm.astype(np.float32)), pa.array(share.astype(np.float32))],
            ["vec_id", "vector", "code", "norm", "share"],
        )


def index_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> dict[int, DataFrame]:
    """Codes and correction scalars of every vector that takes part, by the vectors' length.

    Left out are rows without an id and vectors that are null, zero, or hold null or
    non-finite components.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    lengths = sorted(r.dim for r in rows.select(F.size("vector").alias("dim")).distinct().collect())
    return {dim: stored(rows.where(F.size("vector") == dim).mapInArrow(lambda it, dim=dim: _codes(it, dim), _CODES), "codes") for dim in lengths}


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query, by score and then smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    starts = np.searchsorted(query, query)
    keep = np.arange(len(query)) - starts < k
    return query[keep], ids[keep], scores[keep]


def _nearest(batches: Iterator[pa.RecordBatch], queries: np.ndarray, names: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    count, dim = queries.shape
    length = np.linalg.norm(queries, axis=1).astype(np.float32)
    turned = (queries.astype(np.float32) @ rotation(dim)).T / np.float32(np.sqrt(dim))
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    reached = np.full(count, -np.inf)  # the k-th best score of each query so far
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            ids, vectors = part.column(0).to_numpy(), _matrix(part.column(1), dim)
            code = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(part), -1)
            norm, share = (part.column(c).to_numpy()[:, None] for c in (3, 4))
            signs = np.unpackbits(code, axis=1, count=dim).astype(np.float32) * 2 - 1
            estimate = signs @ turned * (norm / share)
            spread = norm * np.sqrt(np.maximum(0, 1 - share**2)) / share / np.sqrt(max(1, dim - 1))
            error = ERROR_SCALE * spread * length + 1e-5 * norm * length
            if len(part) > k:
                sure = np.partition(estimate - error, len(part) - k - 1, axis=0)[len(part) - k - 1]
                least = np.maximum(reached, sure)  # one more than k, as the query itself may be among them
            else:
                least = reached
            row, query = np.nonzero((estimate + error >= least) & (ids[:, None] != names))
            scores = np.concatenate([np.zeros(0), *(np.sum(vectors[row[i : i + 100_000]] * queries[query[i : i + 100_000]], axis=1) for i in range(0, len(row), 100_000))])
            found = _best(*(np.concatenate(x) for x in zip(found, (query, ids[row], scores))), k)
            full = np.bincount(found[0], minlength=count) >= k
            last = np.searchsorted(found[0], np.arange(count), "right") - 1
            reached[full] = found[2][last[full]]
    if len(found[0]):
        yield pa.RecordBatch.from_arrays([pa.array(names[found[0]]), pa.array(found[1]), pa.array(found[2])], ["query_id", "vec_id", "score"])


def _search(codes: DataFrame, dim: int, every: int, k: int) -> DataFrame:
    """The nearest ones that each task finds for each query among vectors of one length."""
    spark = codes.sparkSession
    queries = codes.where(F.col("vec_id") % every == 0).select("vec_id", "vector").dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERY_BLOCK)
    queries = stored(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))), "queries")
    found = spark.createDataFrame([], _NEIGHBOURS)
    for block in range(blocks):
        own = queries.where(F.col("block") == block).select("vec_id", "vector").toArrow().combine_chunks()
        if len(own):
            names, matrix = own.column("vec_id").to_numpy(), _matrix(own.column("vector").combine_chunks(), dim)
            sent = spark.sparkContext.broadcast((matrix, names))
            search = lambda it, sent=sent: _nearest(it, *sent.value, k)
            found = found.union(codes.mapInArrow(search, _NEIGHBOURS))
    return found


def nearest_neighbours(
    vectors: DataFrame, every: int, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors of each vector whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the original
    vectors in double precision; ties go to the smaller id. Queries are sent to the tasks
    in blocks of a fixed size, and each block reads the codes once. Vectors that the index
    leaves out take no part, and vectors of different lengths are never compared; repeated rows are found repeatedly, but never under the
    query's own id. Other columns are not read.
    """
    found = vectors.sparkSession.createDataFrame([], _NEIGHBOURS)
    for dim, codes in index_vectors(vectors, id_col, vector_col).items():
        found = found.union(_search(codes, dim, every, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), every=20)
