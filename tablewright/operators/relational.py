"""Relational building blocks: projections, filters, joins, aggregates and top-k.

These are thin on purpose: each one states a plan that Catalyst can push
down, prune and re-plan at run time (adaptive execution chooses broadcast or
sort-merge joins from the measured sizes, and splits skewed partitions).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# ---------------------------------------------------------------- projections

def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename old -> new."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def filter_compare(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching a predicate given as a column expression or as SQL text."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose value is one of a literal set. For a set held in a table, use ``semi_join``."""
    return df.where(F.col(col).isin(list(values)))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None,
               name: str = "drop_nulls") -> tuple[DataFrame, Observation, Observation]:
    """Drop rows with any NULL (in ``subset``), observing the counts before and after.

    The two counts are filled in by whichever action runs the returned frame, so
    counting costs no extra pass over the data.
    """
    before, after = Observation(f"{name}_before"), Observation(f"{name}_after")
    counted = df.observe(before, F.count(F.lit(1)).alias("rows"))
    kept = counted.na.drop("any", subset=list(subset) if subset else None)
    return kept.observe(after, F.count(F.lit(1)).alias("rows")), before, after


# ---------------------------------------------------------------------- joins

def semi_join(df: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``."""
    return df.join(other.select(*_cols(keys)), _cols(keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (what ``DELETE ... IN`` leaves)."""
    return df.join(other.select(*_cols(keys)), _cols(keys), "left_anti")


def update_join(target: DataFrame, updates: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Overwrite every non-key column of matched target rows with the update's values.

    A match marker decides, not ``coalesce``, so an update to NULL is kept.
    """
    keys = _cols(keys)
    values = [c for c in target.columns if c not in keys]
    upd = updates.select(*keys, *[F.col(c).alias(f"_upd_{c}") for c in values],
                         F.lit(True).alias("_matched"))
    joined = target.join(upd, keys, "left")
    return joined.select(*keys, *[
        F.when(F.col("_matched"), F.col(f"_upd_{c}")).otherwise(F.col(c)).alias(c) for c in values
    ]).select(*target.columns)


def join_aggregates(df: DataFrame, key: str, a: str, b: str,
                    a_name: str | None = None, b_name: str | None = None) -> DataFrame:
    """Per non-NULL key, the sums of ``a`` and ``b``.

    Equal to inner-joining two grouped sums of the same table on ``key``: both
    sides have one row per non-NULL key, so the join is one-to-one and a single
    grouped aggregate (one scan, one shuffle, no join) gives the same rows.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(F.col(a).cast("long")).alias(a_name or a),
                 F.sum(F.col(b).cast("long")).alias(b_name or b)))


def attach_statistics(rows: DataFrame, statistics: DataFrame, keys: str | Sequence[str],
                      most_rows: int = 100_000) -> DataFrame:
    """Left-join a table with one row per key.

    The statistics are computed and counted first. Up to ``most_rows`` of them are
    broadcast, so the rows are never shuffled on a few hot keys; more are joined by a
    shuffle, in which keys are many and adaptive execution splits the hot ones.
    """
    statistics = statistics.persist()
    small = statistics.limit(most_rows + 1).count() <= most_rows
    return rows.join(F.broadcast(statistics) if small else statistics, _cols(keys), "left")


# ----------------------------------------------------------------- aggregates

def group_sum(df: DataFrame, keys: str | Sequence[str], col: str, out: str | None = None,
              count_as: str | None = None) -> DataFrame:
    """Per key, the 64-bit sum of ``col`` (and optionally the row count)."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs.append(F.sum(F.col(col).cast("long")).alias(out or f"sum_{col}"))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def group_count_distinct(df: DataFrame, keys: str | Sequence[str], col: str,
                         out: str | None = None) -> DataFrame:
    """Per key, the exact number of distinct non-NULL values of ``col``."""
    return df.groupBy(*_cols(keys)).agg(F.count_distinct(F.col(col)).alias(out or f"distinct_{col}"))


def group_stats(df: DataFrame, keys: str | Sequence[str], col: str, prefix: str = "") -> DataFrame:
    """Per key: row count, mean, sample standard deviation, minimum and maximum."""
    c = F.col(col).cast("double")
    return df.groupBy(*_cols(keys)).agg(
        F.count(c).alias(f"{prefix}rows"),
        F.avg(c).alias(f"{prefix}mean"),
        F.stddev_samp(c).alias(f"{prefix}stddev"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every value of every column, NULL included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs))
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence,
                     names: Sequence[str] | None = None) -> DataFrame:
    """Label x prediction counts over a fixed class list, zero-filled, ordered by label."""
    names = list(names) if names is not None else [str(c) for c in classes]
    cells = [F.sum((F.col(pred) == F.lit(c)).cast("long")).alias(n) for c, n in zip(classes, names)]
    return df.groupBy(label).agg(*cells).orderBy(label)


# --------------------------------------------------------------------- top-k

def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_scored(df: DataFrame, score: str, id_col: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest score, ties by id ascending, with rank 1..k."""
    from pyspark.sql import Window

    order = [F.col(score).desc(), F.col(id_col).asc()]
    return df.orderBy(*order).limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------ set operations

def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def compare_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """(key, a_rows, b_rows): how many rows of each side have every distinct key; a null key is one too.

    Both sides are counted before they are joined, so a hot key is one row in the join.
    """
    side = lambda df, out: df.groupBy(F.col(key).alias(f"_{out}")).agg(F.count(F.lit(1)).alias(out))
    joined = side(a, "a_rows").join(side(b, "b_rows"), F.col("_a_rows").eqNullSafe(F.col("_b_rows")), "full_outer")
    return joined.select(F.coalesce("_a_rows", "_b_rows").alias(key), F.coalesce("a_rows", F.lit(0)).alias("a_rows"),
                         F.coalesce("b_rows", F.lit(0)).alias("b_rows"))


def except_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``a`` that are not keys of ``b``."""
    return compare_keys(a, b, key).where("b_rows = 0").select(key)


def intersect_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of both."""
    return compare_keys(a, b, key).where("a_rows > 0 AND b_rows > 0").select(key)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()
