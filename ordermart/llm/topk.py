"""Exact top-k search by integer inner product.

Candidates lie in strips, queries in blocks; a task scores one block against
one strip.  In a strip, candidates are processed by descending length in
slabs, after rotation onto the strip's own principal axes.  The products of
the first few rotated dimensions plus a Cauchy-Schwarz bound on the rest bound
every score from above; only candidates whose bound reaches the query's k-th
best score so far are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates of a strip, queries of a block, candidates of a slab, and the
#: rotated dimensions multiplied before pruning.
STRIP, BLOCK, SLAB, LEADING = 16384, 2048, 1024, 16
RESULT = "query_id long, vec_id long, score long"
#: Stands for "no candidate yet"; lower than any score.
NONE = -(1 << 62)


def quantize(embedding: str, scale: int) -> F.Column:
    """floor(scale * x) of every component, x taken as double; NULL if the
    vector is NULL or empty or holds a NULL, NaN or infinite component."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return F.when(finite & (F.size(embedding) > 0), whole)


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and their vectors; of rows that repeat an id,
    the first in the order of their components."""
    ids = table["vec_id"].to_numpy()
    values = pc.list_flatten(table["vector"]).to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*values.T[::-1], ids])
    ids, values = ids[order], values[order]
    first = np.concatenate([[True], ids[1:] != ids[:-1]])
    return ids[first], values[first]


def best_in_strip(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query, as parallel arrays of query id,
    candidate id and score; ties go to the smaller candidate id."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if most < 2 ** 52 else np.int64
    q, v = queries.astype(np.float64), vectors.astype(np.float64)
    length = np.linalg.norm(v, axis=1)
    order = np.lexsort([ids, -length])
    ids, vectors, v = ids[order], vectors[order].astype(exact), v[order]
    _, _, axes = np.linalg.svd(v.T @ v)
    q_turned, v_turned = q @ axes.T, v @ axes.T
    q_rest = np.linalg.norm(q_turned[:, LEADING:], axis=1)
    v_rest = np.linalg.norm(v_turned[:, LEADING:], axis=1)
    slack = 1e-9 * most + 1e-6
    rows = np.arange(len(q))[:, None]
    top = np.full((len(q), k), NONE)
    top_id = np.full((len(q), k), np.iinfo(np.int64).max)
    own = queries.astype(exact)
    for a in range(0, len(ids), SLAB):
        b = min(a + SLAB, len(ids))
        bound = q_turned[:, :LEADING] @ v_turned[a:b, :LEADING].T
        bound += np.outer(q_rest, v_rest[a:b]) + slack
        open_ = bound >= top[:, -1:]
        who, what = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
        if not len(who):
            continue
        score = (own[who] @ vectors[a + what].T).astype(np.int64)
        score[query_ids[who][:, None] == ids[a + what]] = NONE
        both = np.concatenate([top[who], score], 1)
        both_id = np.concatenate([top_id[who], np.broadcast_to(ids[a + what], score.shape)], 1)
        # Keep what reaches the k-th best score, then order the few by score and id.
        limit = -np.partition(-both, k - 1, axis=1)[:, k - 1]
        width = int((both >= limit[:, None]).sum(1).max())
        near = np.argpartition(-both, min(width, both.shape[1]) - 1, axis=1)[:, :width]
        near_score, near_id = both[rows[:len(who)], near], both_id[rows[:len(who)], near]
        near = np.lexsort([near_id, -near_score], axis=1)[:, :k]
        top[who], top_id[who] = near_score[rows[:len(who)], near], near_id[rows[:len(who)], near]
    found = top > NONE
    return np.repeat(query_ids, found.sum(1)), top_id[found], top[found]


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256,
          vec_id: str = "vec_id", embedding: str = "embedding", strip: int = STRIP,
          block: int = BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for every row where ``is_query``
    holds, the k other rows with the highest inner product of the quantized
    vectors, ties to the smaller id; all of them if there are fewer.

    Rows with a NULL id or an unusable vector take no part, rows that repeat
    an id count once, and vectors of different dimensions are not compared.
    """
    usable = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), is_query.alias("is_query"),
                             quantize(embedding, scale).alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
              .withColumn("dimension", F.size("vector")))
    total, asked = usable.agg(F.count("*"), F.coalesce(F.count_if("is_query"), F.lit(0))).head()
    strips, blocks = -(-total // strip) or 1, -(-asked // block) or 1

    def part(n: int, salt: str) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["dimension", "strip", "block"]
    queries = (usable.where("is_query").withColumn("block", part(blocks, "block"))
               .withColumn("strip", every(strips)).select(*keys, "vec_id", "vector"))
    candidates = (usable.withColumn("strip", part(strips, "strip"))
                  .withColumn("block", every(blocks)).select(*keys, "vec_id", "vector"))

    def score(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and candidates.num_rows:
            found = best_in_strip(*matrix(queries), *matrix(candidates), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(score, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
