"""Top recommendations for every user from the factors of a matrix factorisation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USERS_AT_ONCE = 256


def best_unseen(users: np.ndarray, items: np.ndarray, item_ids: np.ndarray, seen: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(user row, item id, score) of the ``k`` highest products per user, ties by item id.

    ``items`` are sorted by id; ``seen`` has the ids that each user must not get.
    """
    out = [(np.zeros(0, np.int64), item_ids[:0], np.zeros(0))]
    for start in range(0, len(users), USERS_AT_ONCE):
        scores = users[start:start + USERS_AT_ONCE] @ items.T
        for row, known in enumerate(seen[start:start + USERS_AT_ONCE]):
            scores[row, np.searchsorted(item_ids, known)] = -np.inf
        least = np.partition(scores, -min(k, len(items)), axis=1)[:, -min(k, len(items))]
        row, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        order = np.lexsort((item, -scores[row, item], row))
        row, item = row[order], item[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((row[kept] + start, item_ids[item[kept]], scores[row[kept], item[kept]]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def recommend_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int = 10,
                     block_rows: int = 4096) -> DataFrame:
    """(user, rank, item, prediction): the ``k`` items of highest predicted rating that a user has not seen.

    The factors have columns id and features, ``seen`` has user and item and may repeat pairs. Users and items are dealt into blocks of
    about ``block_rows`` by a hash. A task multiplies one block of each, with the pairs seen between the
    two, and passes on ``k`` rows a user, so neither all pairs nor one busy user's history meet anywhere. Ties go to the
    smaller item; a user with fewer items left gets fewer rows.
    """
    blocks = lambda df: max(1, -(-df.count() // block_rows))
    user_blocks, item_blocks = blocks(user_factors), blocks(item_factors)
    block = lambda of, n: F.pmod(F.xxhash64(of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    user_type, item_type = (df.schema["id"].dataType.simpleString() for df in (user_factors, item_factors))
    known = seen.groupBy("user", block("item", item_blocks).alias("ib")).agg(F.collect_set("item").alias("seen"))
    users = (user_factors.select(F.col("id").alias("user"), "features", block("id", user_blocks).alias("ub"), every(item_blocks).alias("ib"))
             .join(known, ["user", "ib"], "left"))
    items = item_factors.select("id", "features", block("id", item_blocks).alias("ib"), every(user_blocks).alias("ub"))
    schema = f"user {user_type}, item {item_type}, prediction double"

    def multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"user": [], "item": [], "prediction": []})
        right = right.sort_values("id")
        own = [np.array([], "int64") if s is None else np.asarray(s) for s in left["seen"]]
        row, item, score = best_unseen(np.stack(left["features"]).astype(float), np.stack(right["features"]).astype(float),
                                       right["id"].to_numpy(), own, k)
        return pd.DataFrame({"user": left["user"].to_numpy()[row], "item": item, "prediction": score})

    near = users.groupBy("ub", "ib").cogroup(items.groupBy("ub", "ib")).applyInPandas(multiply, schema)
    order = Window.partitionBy("user").orderBy(F.desc("prediction"), "item")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user", "rank", "item", "prediction")
