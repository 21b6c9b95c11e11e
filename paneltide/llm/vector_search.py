"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors of similar direction form blocks. A block's largest and smallest value
in each dimension bound the score that any of its vectors can reach with a
query. Each query visits blocks from the highest bound down and stops when the
bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneltide.llm.common import read_table, rewritten

BLOCK = 64


def block_order(vectors: np.ndarray) -> np.ndarray:
    """An order that puts similar vectors side by side: by the signs of their widest-spread dimensions."""
    widest = np.argsort(-vectors.std(0), kind="stable")[:16]
    return np.lexsort((vectors[:, widest] > np.median(vectors[:, widest], 0)).T[::-1])


def search_shard(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each query in a shard and their ids, ties to the smaller id.

    ``query_rows`` and ``rows`` number the rows of the table, and none answers itself. Places without an answer hold
    a score of minus infinity.
    """
    order = block_order(vectors)
    vectors, rows, ids = vectors[order], rows[order], ids[order]
    starts = np.arange(0, len(vectors), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    visits = np.argsort(-bounds, axis=1)
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    live = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[live, turn]
        going = bounds[live, block] >= scores[live, -1]
        live, block = live[going], block[going]
        if not len(live):
            break
        by_block = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[by_block])) + 1
        for some in np.split(by_block, cuts):
            asking, here = live[some], slice(starts[block[some[0]]], starts[block[some[0]]] + BLOCK)
            new = queries[asking] @ vectors[here].T
            new[query_rows[asking][:, None] == rows[here]] = -np.inf
            both, names = np.hstack([scores[asking], new]), np.hstack([found[asking], np.broadcast_to(ids[here], new.shape)])
            best = np.lexsort((names, -both), axis=-1)[:, :k]
            scores[asking], found[asking] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return scores, found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of numbers; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width))
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = 5, shard_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of highest inner product for each query row.

    ``vectors`` has vec_id and ``values``, an array of whole numbers as doubles;
    ``queries`` says which of its rows are queries. Rows without values take no
    part, and missing dimensions count as zero. Every query meets every vector
    once, in pairs of bounded shards, unless its bound rules the block out.
    Scores are exact below 2^53. Of rows that share an id, each counts: every one of
    them asks and answers, but never itself. An empty table gives no rows.
    """
    vectors = vectors.where("values is not null").select("vec_id", "values", queries.alias("asks"))
    vectors = rewritten(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, asked = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = max(1, -(-total // shard_rows)), max(1, -(-asked // query_rows))
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("row", "vec_id", "values", part(shards).alias("shard"), every(groups).alias("query_group"))
    asking = vectors.where("asks").select("row", "vec_id", "values", every(shards).alias("shard"), part(groups).alias("query_group"))

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        if not asking.num_rows or not stored.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("row", "query_id", "vec_id", "score")})
        width = max(int(v.value_lengths().to_numpy().max(initial=1)) for t in (asking, stored) for v in t["values"].chunks)
        query_rows, query_ids = asking["row"].to_numpy(), asking["vec_id"].to_numpy()
        scores, found = search_shard(_matrix(asking["values"], width), query_rows, _matrix(stored["values"], width), stored["row"].to_numpy(), stored["vec_id"].to_numpy(), k)
        at, place = np.nonzero(np.isfinite(scores))
        return pa.table({"row": query_rows[at], "query_id": query_ids[at], "vec_id": found[at, place], "score": scores[at, place].astype(np.int64)})

    keys = ["shard", "query_group"]
    best = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_values(embedding: str = "embedding") -> Column:
    """floor(256 x) of each component, or null for a vector that is null or holds a null or non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled_values().alias("values"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
