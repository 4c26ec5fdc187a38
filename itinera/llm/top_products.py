"""Exact top-k inner products with bounds that skip most exact sums.

The longest vectors come first and give each query a score that its k best must
reach. Blocks hold vectors of similar length, and a query skips those too short
to reach it. In the others, a rotation from the singular value decomposition
moves most of every product into the first coordinates; the rest is bounded by
the product of the remaining lengths (Cauchy-Schwarz). Only pairs whose bound
reaches the query's score are summed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm.batches import column
from itinera.session import checkpoint

#: Vectors per candidate block, and queries per query block.
BLOCK, QUERY_BLOCK = 4096, 1024
#: Bytes of query vectors up to which they are broadcast; more are shuffled.
BROADCAST_BYTES = 64 << 20


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``; shorter lists end in zeros."""
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, largest singular value first."""
    def gram(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "x"])

    rows = vectors.select("vector").mapInArrow(gram, "at long, x double").groupBy("at").agg(F.sum("x")).collect()
    total = np.zeros(width * width)
    for at, x in rows:
        total[at] = x
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Rows of up to ``size`` ids and integer vectors as packed bytes."""
    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            for a in range(0, len(ids), size):
                packed = [ids[a:a + size].astype("<i8").tobytes(), rows[a:a + size].astype("<i8").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], ["ids", "rows"])

    return vectors.select("id", "vector").mapInArrow(run, "ids binary, rows binary")


def _needed_lengths(least: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How long a vector must be to score ``least`` with queries of ``lengths``."""
    return np.where(least > 0, least / np.maximum(lengths, 1e-300), 0.0)


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Components become ``floor(scale * x)``. Queries are the rows where
    ``queries`` holds. Ties go to the smaller id; with fewer candidates all are
    returned. Rows that are null, lack an id or hold null or non-finite
    components take no part; of rows that repeat an id the smallest vector is
    used. Shorter vectors count as if they ended in zeros.
    """
    x = column(vector)
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = (vectors.filter(column(vec_id).isNotNull() & x.isNotNull() & F.coalesce(finite, F.lit(False)))
              .select(column(vec_id).cast("long").alias("id"), whole.alias("vector"), queries.alias("is_query"))
              .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda s, c: s + c * c)
    usable = checkpoint(usable.withColumn("length", length).repartitionByRange(F.desc("length"))
                        .sortWithinPartitions(F.desc("length")))
    width, n_queries = usable.agg(F.max(F.size("vector")), F.count_if("is_query")).first()
    width = width or 1
    turn = _rotation(usable, width)
    head = max(1, width // 2)
    longest = usable.orderBy(F.desc("length"), "id").limit(BLOCK).select("id", "vector").toArrow()
    first_ids = longest.column(0).to_numpy()
    first = _matrix(longest.column(1).combine_chunks(), width) if len(first_ids) else np.zeros((0, width), np.int64)

    # Every query block meets every candidate block: a stated set against all rows.
    # Queries too large to broadcast are copied to each of many shares of the candidates.
    small = n_queries * width * 8 <= BROADCAST_BYTES
    shares = 1 if small else int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    def add_least(batches):
        """A lower bound of each query's k-th best score, from the longest vectors."""
        longest = first.T.astype(float)
        for batch in batches:
            for ids, rows in zip(*(c.to_pylist() for c in batch.columns)):
                asking = np.frombuffer(rows, "<i8").reshape(-1, width).astype(float)
                scores = asking @ longest
                scores[np.frombuffer(ids, "<i8")[:, None] == first_ids] = -np.inf
                least = np.full(len(asking), -np.inf)
                if len(first_ids) >= k:
                    # No product exceeds that of the lengths, nor does rounding exceed this share of it.
                    rounding = 1e-9 * np.linalg.norm(asking, axis=1) * np.linalg.norm(longest[:, 0])
                    least = np.partition(scores, len(first_ids) - k, axis=1)[:, len(first_ids) - k] - 0.5 - rounding
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (ids, rows, least.astype("<f8").tobytes())],
                                                 ["query_ids", "query_rows", "least"])

    asked = (_blocks(usable.filter("is_query"), QUERY_BLOCK, width)
             .mapInArrow(add_least, "query_ids binary, query_rows binary, least binary")
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")))
    share = F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int")
    pairs = (_blocks(usable, BLOCK, width).withColumn("share", share)
             .join(F.broadcast(asked) if small else asked, "share").drop("share"))

    def run(batches):
        for batch in batches:
            for ids, rows, query_ids, query_rows, least in zip(*(c.to_pylist() for c in batch.columns)):
                ids, query_ids, least = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8"), np.frombuffer(least, "<f8")
                rows = np.frombuffer(rows, "<i8").reshape(-1, width)
                asking = np.frombuffer(query_rows, "<i8").reshape(-1, width)
                lengths = np.linalg.norm(rows, axis=1)
                needed = _needed_lengths(least, np.linalg.norm(asking, axis=1))
                reaching, long = needed <= lengths.max(), lengths >= needed.min()
                if not reaching.any():
                    continue
                ids, rows = ids[long], rows[long]
                query_ids, asking, least = query_ids[reaching], asking[reaching], least[reaching]
                turned, other = rows @ turn, asking @ turn
                bound = other[:, :head] @ turned[:, :head].T
                bound += np.outer(np.linalg.norm(other[:, head:], axis=1), np.linalg.norm(turned[:, head:], axis=1))
                out = []
                for q, own in enumerate(query_ids):
                    near = np.flatnonzero((bound[q] >= least[q]) & (ids != own))
                    scores = rows[near] @ asking[q]
                    at = _best(ids[near], scores, k)
                    out.append((np.full(len(at), own), ids[near][at], scores[at]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(vectors: DataFrame) -> DataFrame:
    """Ten best matches of every vector whose id is divisible by 100."""
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
