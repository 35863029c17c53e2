"""Exact top-k search by inner product, with sorted lists that are only read in order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsight.llm.storage import read_table, stored

# Vectors searched together, and queries that search them together, about.
SHARD, BLOCK = 4096, 512
# Queries whose bounds are held at a time.
SLICE = 128
# Parts of every list that are read before the bounds are looked at again.
DEPTHS = (0.5, 0.75, 0.875, 0.9375, 1.0)
# Vectors left in question at which a query stops reading: their scores are then resolved.
FEW = 64


class SortedLists:
    """One list per dimension of ``vectors``, sorted by value, that is read from either end.

    A query reads a dimension's list from the end where its own component brings the
    highest products. What it has not read lies between the next entry and the list's far end.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0).astype(float)

    def bounds(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """What ``depth`` entries from each end tell of every vector's components.

        Returns two arrays with a row per vector, ``nearest`` and ``farthest``: the values that
        bring the highest and the lowest product. Their first half of columns is for
        queries with a positive component, the second for those with a negative one.
        """
        nearest, farthest = [], []
        for order, values in ((self.order[::-1], self.values[::-1]), (self.order, self.values)):
            following = values[min(depth, len(values) - 1)]
            for bound, unread in ((nearest, following), (farthest, values[-1])):
                known = np.tile(unread, (len(values), 1))
                np.put_along_axis(known, order[:depth], values[:depth], axis=0)
                bound.append(known)
        return np.hstack(nearest), np.hstack(farthest)


def candidates(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query its position and those ``vectors`` that can be among its ``k`` best, ties included.

    All lists are read in step. After each part, a vector's score lies between two bounds;
    one whose upper bound is below the ``k``-th highest lower bound cannot qualify. A query
    stops once few others are left.
    """
    lists = SortedLists(vectors)
    size, k = len(vectors), min(k, len(vectors))
    # Sums of this size may be rounded by a little.
    margin = np.abs(queries).astype(float) @ np.abs(vectors).max(axis=0).astype(float) * 2.0**-45
    signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float)
    reading = np.arange(len(queries))
    for part in DEPTHS:
        depth = int(np.ceil(part * size))
        nearest, farthest = (known.T.copy() for known in lists.bounds(depth))
        going_on = []
        for at in range(0, len(reading), SLICE):
            some = reading[at : at + SLICE]
            lowest = np.partition(signed[some] @ farthest, size - k, axis=1)[:, size - k]
            open_to = signed[some] @ nearest >= (lowest - margin[some])[:, None]
            done = (open_to.sum(axis=1) <= k + FEW) | (depth == size)
            for query, rest in zip(some[done].tolist(), open_to[done]):
                yield query, np.flatnonzero(rest)
            going_on.append(some[~done])
        reading = np.concatenate(going_on) if going_on else reading[:0]


def best_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` highest inner products among ``vectors`` other than its own: ``query_id, vec_id, score``."""
    found = []
    # One more than asked for, as a query may find itself.
    for query, rest in candidates(vectors, queries, k + 1):
        rest = rest[ids[rest] != query_ids[query]]
        scores = vectors[rest] @ queries[query]
        best = np.lexsort([ids[rest], -scores])[:k]
        found.append((np.full(len(best), query_ids[query]), ids[rest[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


def _packed(vectors: DataFrame, part: str, size: int) -> tuple[DataFrame, DataFrame]:
    """``vectors`` dealt to parts of about ``size``, one row each, and the number of ``<part>s`` per ``dims``."""
    parts = vectors.groupBy("dims").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{part}s"))
    dealt = vectors.join(parts, "dims").withColumn(part, F.pmod(F.xxhash64("vec_id"), F.col(f"{part}s")).cast("int"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        ids = frame["vec_id"].to_numpy().tobytes()
        return frame[["dims", part]].head(1).assign(ids=[ids], components=[np.stack(frame["components"]).astype(np.int64).tobytes()])

    rows = dealt.groupBy("dims", part).applyInPandas(pack, f"dims int, {part} int, ids binary, components binary")
    return stored(rows, part), parts


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables hold ``vec_id long, components array<long>`` with no NULL in them and no
    ``vec_id`` twice. Vectors are compared if they have equally many components. A vector
    with a query's own ``vec_id`` is not counted; scores must fit in 64 bits.

    Returns ``(query_id, rank, vec_id, score)`` with ranks from 1; of equal scores the smaller
    ``vec_id`` comes first. Queries with fewer than ``k`` others have fewer rows.

    Vectors are dealt to shards of bounded size, and each block of queries searches every
    shard by itself; only ``k`` rows per query and shard go on.
    """
    shards, shard_numbers = _packed(vectors.withColumn("dims", F.size("components")), "shard", SHARD)
    blocks, block_numbers = _packed(queries.withColumn("dims", F.size("components")), "block", BLOCK)
    pair = ["dims", "shard", "block"]

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:  # no id was dealt to one of them
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        (ids, values), (query_ids, query_values) = (
            (np.frombuffer(f["ids"].iat[0], np.int64), np.frombuffer(f["components"].iat[0], np.int64)) for f in (shard, block)
        )
        return best_in_shard(ids, values.reshape(len(ids), -1), query_ids, query_values.reshape(len(query_ids), -1), k)

    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = shards.join(block_numbers, "dims").withColumn("block", every("blocks"))
    right = blocks.join(shard_numbers, "dims").withColumn("shard", every("shards"))
    found = left.groupBy(pair).cogroup(right.groupBy(pair)).applyInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, components)``: every component x, as double, becomes the whole number ``floor(scale * x)``.

    Rows whose vector is NULL or holds a NULL, infinite or undefined component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("embedding").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"))


def best_matches(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches among the ``embeddings`` in ``folder`` for every vector whose id is divisible by ``every``.

    Rows without a ``vec_id`` take no part. Rows with the same one count as one, that with the smallest components.
    """
    rows = whole_components(read_table(spark, folder, "embeddings")).where("vec_id is not null")
    vectors = stored(rows.groupBy("vec_id").agg(F.min("components").alias("components")), "components")
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
