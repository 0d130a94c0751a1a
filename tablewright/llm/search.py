"""Exact top-k inner-product search, pruned by segment statistics from coarse to fine."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment, mean and deviation, each times the root of the segment's length.

    The inner product of two such rows is at least the inner product of the vectors:
    means multiply exactly, and deviations bound what is left (Cauchy-Schwarz).
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scaled = [np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * np.sqrt(p.shape[1]) for p in parts]
    return np.concatenate(scaled, axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and rows, and scores, of each query's k best rows here.

    ``rows`` are sorted by id. Vectors are whole numbers, so scores are exact. From coarse to
    fine, rows that can't be among the k best of any query in a batch are left out.
    """
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1] < 2**53
    kind = np.float64 if exact else object
    q, r = queries.astype(kind), rows.astype(kind)
    levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in RESOLUTIONS]
    few = min(k, len(rows))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a in range(0, len(queries), 128):
        part = slice(a, a + 128)
        own = query_ids[part, None] == row_ids[None, :]
        bound = levels[0][0][part] @ levels[0][1].T
        bound[own] = -np.inf
        likely = np.argpartition(-bound, few - 1, axis=1)[:, :few]
        scores = np.einsum("qd,qkd->qk", q[part], r[likely]).astype(np.float64)
        scores[np.take_along_axis(own, likely, 1)] = -np.inf
        least = scores.min(axis=1) if few == k else np.full(len(scores), -np.inf)
        least -= 1e-9 * (1 + np.abs(np.where(own, 0, bound)).max())
        left = np.flatnonzero((bound >= least[:, None]).any(axis=0))
        for fine_q, fine_r in levels[1:]:
            left = left[((fine_q[part] @ fine_r[left].T) >= least[:, None]).any(axis=0)]
        score = q[part] @ r[left].T
        score[own[:, left]] = -np.inf
        most = min(few, len(left))
        cut = (np.partition(score, -most, axis=1) if exact else np.sort(score, axis=1))[:, -most] if most else None
        i, j = np.nonzero((score >= cut[:, None]) & ~own[:, left]) if most else (np.zeros(0, int),) * 2
        score = score[i, j]
        order = np.lexsort((j, -score, i)) if exact else np.array(
            sorted(range(len(i)), key=lambda n: (i[n], -score[n], j[n])), int)
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        out.append((i[place < k] + a, left[j[place < k]], score[place < k]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                       block_rows: int = 4096) -> DataFrame:
    """The k rows of highest inner product for every query row, over all other rows.

    Reads vec_id and embedding; each component x counts as floor(scale * x). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query
    with fewer than k candidates gets them all. Vectors that are null or empty, or hold a
    null or non-finite component, take no part, nor do null ids; vectors of different
    lengths don't meet; of rows that repeat an id with the same vector, one counts.

    Rows and queries are dealt into blocks of about ``block_rows``; every task compares one
    block of each, so its memory is bounded, and only its k best go on.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("q"),
        F.transform(wide, lambda x: F.floor(x * scale)).alias("v")).distinct()
    n, queries = whole.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    row_blocks, query_blocks = max(1, -(-n // block_rows)), max(1, -(-queries // block_rows))
    spread = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    size = F.size("v").alias("dim")
    rows = whole.select("vec_id", "v", size, spread(row_blocks).alias("rb"), every(query_blocks).alias("qb"))
    asked = whole.where("q").select("vec_id", "v", size, spread(query_blocks).alias("qb"), every(row_blocks).alias("rb"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        right = right.sort_values("vec_id")
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        i, j, score = best_in_block(np.stack(left["v"]), ids, np.stack(right["v"]), others, k)
        return pd.DataFrame({"query_id": ids[i], "vec_id": others[j], "score": score.astype("int64")})

    near = asked.groupBy("dim", "qb", "rb").cogroup(rows.groupBy("dim", "qb", "rb")).applyInPandas(
        compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
