"""Exact Jaccard join of documents on word shingles, by group counts.

Every document's shingle set is hashed into groups. Two sets as similar as asked differ in
fewer shingles than there are groups, so at least one group is the same in both: that is
where partners meet. Where many meet, their group counts are points of an R-tree whose
boxes bound the overlap by summed coordinate minima. Surviving pairs are verified on the
whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.words import mix, shingle_set, slices, word_hashes
from tablewright.storage import stored

COORDINATES = 256
LEAF = 32
GROWTH = 1.5  # a size class ends where the sets are this much larger than where it begins


def group_ends(shingles: np.ndarray, groups: int) -> np.ndarray:
    """Where each of ``groups`` equal ranges of hash values ends in a sorted set."""
    edges = (np.arange(1, groups + 1) * (2.0**64 / groups)).clip(max=2.0**64 - 2048).astype(np.uint64)
    edges[-1] = np.uint64(2**64 - 1)
    return np.searchsorted(shingles, edges, "right")


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key per group of a set; sets at least ``percent`` % similar share one.

    Sets of sizes a <= b that similar differ in at most a * (100 - percent) / percent
    shingles. The smaller one's size class therefore fixes the number of groups, and a
    set that could be the larger partner of the class below has that class's keys too.
    With some groups to spare, more groups agree than a set has empty ones, so empty groups,
    which tell nothing, get no key; only a set with more of them than that keeps their keys.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    own = int(math.log(n) / math.log(GROWTH) + 1e-9)
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    out = []
    for size_class in range(own + 1, -1, -1):
        low, high = math.ceil(GROWTH**size_class - 1e-6), math.ceil(GROWTH**(size_class + 1) - 1e-6) - 1
        if n < low:
            continue
        if n > high and n * percent > 100 * high:
            break
        needed = high * (100 - percent) // percent + 1
        spare = 2 + math.ceil(1.3 * needed * math.exp(-percent / (100 - percent) / GROWTH)) if needed > 1 else 0
        ends = group_ends(shingles, needed + spare)
        total = sums[ends]
        content = np.diff(total, prepend=np.uint64(0))
        place = np.arange(needed + spare, dtype=np.uint64) + np.uint64((size_class + 2) << 40)
        filled = np.diff(ends, prepend=0) > 0
        keys = mix(content + mix(place))
        out.append(keys[filled] if (~filled).sum() <= spare else keys)
    return np.concatenate(out)


def pairs_in_tree(left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of count vectors whose summed coordinate minima allow ``percent`` % similarity.

    ``right`` is packed into an R-tree of one level: neighbours by size form a leaf, whose
    box gives the most that any of its points can overlap.
    """
    share = percent / (100 + percent)
    size_l, size_r = left.sum(axis=1), right.sum(axis=1)
    order = np.lexsort((right.argmax(axis=1), size_r))
    starts = np.arange(0, len(order), LEAF)
    boxes = np.maximum.reduceat(right[order], starts)
    least = np.minimum.reduceat(size_r[order], starts)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(len(left)):
        bound = np.minimum(boxes, left[i]).sum(axis=1)
        leaves = np.flatnonzero(bound >= share * (size_l[i] + least) - 1e-6)
        if len(leaves):
            near = order[(leaves[:, None] * LEAF + np.arange(LEAF)).ravel().clip(max=len(order) - 1)]
            near = np.unique(near)
            bound = np.minimum(right[near], left[i]).sum(axis=1)
            near = near[bound >= share * (size_l[i] + size_r[near]) - 1e-6]
            found.append((np.full(len(near), i), near))
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64))


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; none for the empty set."""
    if not len(shingles):
        return None
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key and, once per task for equal sets, the meeting keys."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part["text"])
                sizes, sets, keys = [], [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    shingles = shingle_set(hashes[a:b], words)
                    name = set_name(shingles)
                    sizes.append(len(shingles))
                    sets.append(name)
                    keys.append(None if name in seen or not len(shingles) else meeting_keys(shingles, percent).view(np.int64))
                    if len(seen) > 1_000_000:
                        seen.clear()
                    seen.add(name)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(sets, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_shingles long, set_key long, keys array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """set_key, the whole shingle set and its group counts of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part["text"])
                sets = [shingle_set(hashes[a:b], words) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                counts = [np.diff(group_ends(s, COORDINATES), prepend=0).clip(max=32767).astype(np.int16) for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "set_key": pa.array(map(set_name, sets), pa.int64()), "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    "counts": pa.array(counts, pa.list_(pa.int16()))})

    return texts.select("text").mapInArrow(run, "set_key long, shingles array<long>, counts array<smallint>")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are as similar as asked, by bound and then by whole sets."""
    counts = lambda x: sets.select(F.col("set_key").alias(x), F.col("counts").alias(f"c{x}"))
    whole = lambda x: sets.select(F.col("set_key").alias(x), F.col("shingles").alias(f"s{x}"))
    total = lambda x: F.aggregate(x, F.lit(0), lambda s, v: s + v.cast("int"))
    most = total(F.zip_with("ca", "cb", lambda x, y: F.least(x, y)))
    possible = most * (100 + percent) >= percent * (total(F.col("ca")) + total(F.col("cb")))
    near = pairs.join(counts("a"), "a").join(counts("b"), "b").where(possible).select("a", "b")
    both = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    return near.join(whole("a"), "a").join(whole("b"), "b").where(similar).select("a", "b")


def _unsettled(stars: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, block: int = 2048,
               task_rows: int = 10_000) -> DataFrame:
    """Pairs that met under a key, aren't connected yet and pass the R-tree's bound.

    Keys under which the same sets meet are searched once. More than ``block`` sets under a
    key are searched block against block. A task gets whole pairs of blocks, about
    ``task_rows`` rows in all.
    """
    root = lambda x: roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root"))
    tied = stars.join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        "key", "a", "b", F.coalesce("a_root", "a").alias("a_root"), F.coalesce("b_root", "b").alias("b_root"))
    groups = (tied.groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("a_root") != F.col("b_root")).alias("open"),
                                      F.bit_xor(F.xxhash64("b")).alias("same"))
              .where("open AND n > 1").groupBy("n", "same").agg(F.min("key").alias("key")))
    groups = stored(groups.select("key", F.ceil(F.col("n") / block).cast("int").alias("of"), "n"), "similar_groups")
    tasks = 1 + (groups.agg(F.sum(F.col("n") * F.col("of"))).first()[0] or 0) // task_rows
    dealt = (tied.join(groups, "key").select("key", F.col("b").alias("set_key"), F.col("b_root").alias("root"), "of")
             .withColumn("mine", F.pmod(F.xxhash64("set_key"), F.col("of")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("of") - 1)))
             .withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other"))
             .withColumn("task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks)))
             .join(sets.select("set_key", "counts"), "set_key"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "i", "j"], ignore_index=True)
        counts, names, root = np.stack(rows["counts"]).astype(np.int32), rows["set_key"].to_numpy(), rows["root"].to_numpy()
        mine, cell = rows["mine"].to_numpy(), rows[["key", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]).any(axis=1)]))
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
            left, right = a + np.flatnonzero(mine[a:b] == cell[a, 1]), a + np.flatnonzero(mine[a:b] == cell[a, 2])
            if len(left) and len(right) and (root[a:b] != root[a]).any():
                i, j = pairs_in_tree(counts[left], counts[right], percent)
                i, j = left[i], right[j]
                apart = root[i] != root[j]
                found.append(np.sort(np.stack([names[i], names[j]], axis=1)[apart], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    return dealt.groupBy("task").applyInPandas(search, "a long, b long").distinct()


def _second_stars(stars: DataFrame) -> DataFrame:
    """Pairs of each set with the one under the same key that meets others under the most keys.

    In a family of edited copies that is one of the least edited, so it is like most of them.
    """
    often = stars.groupBy("b").agg(F.count("*").alias("n"))
    centres = stars.join(often, "b").groupBy("key").agg(F.max(F.struct("n", "b")).alias("most"))
    pairs = stars.join(centres.select("key", F.col("most.b").alias("centre")), "key").where("b <> centre")
    return pairs.select(F.least("b", "centre").alias("a"), F.greatest("b", "centre").alias("b")).distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` % on ``words``-word shingles.

    Returns doc_id, n_shingles and component_id: the least doc_id that links lead to, the
    document's own included. A text with fewer words is one shingle as a whole; a null or
    blank text has no shingle and no link. Equal texts are linked, so repeated rows share a
    component; an empty table gives no rows; only doc_id and text are read.

    Equal sets count as one from the start. Under each key all sets are first compared with
    two of them, which settles most groups in a number of pairs that grows with their size;
    only sets still apart are searched pairwise.
    """
    profiles = stored(_profiles(docs, words, percent), "similar_profiles")
    signed = profiles.where("keys IS NOT NULL").select("set_key", F.explode("keys").alias("key"))
    shared = stored(signed.groupBy("key").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).where("a < z"), "similar_keys")
    stars = stored(signed.join(shared, "key").where("set_key <> a").select("key", "a", F.col("set_key").alias("b"))
                   .distinct(), "similar_stars")
    met = stars.select(F.col("a").alias("set_key")).union(stars.select("b")).distinct()
    firsts = profiles.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(met, "set_key").select("doc_id").distinct()
    sets = stored(_sets(docs.select("doc_id", "text").join(firsts, "doc_id"), words).dropDuplicates(["set_key"]), "similar_sets")
    first = stars.select("a", "b").union(_second_stars(stars)).distinct()
    links = stored(_verified(first, sets, percent), "similar_links")
    more = _verified(_unsettled(stars, connected_components(links), sets, percent), sets, percent)
    roots = connected_components(links.unionByName(stored(more, "similar_links")))
    named = (profiles.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
             .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("root", F.coalesce("root", "set_key")))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(least, "root").select("set_key", "component_id")
    return profiles.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
