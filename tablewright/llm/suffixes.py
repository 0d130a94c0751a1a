"""Repeated passages across documents, by a sparse suffix array over content-selected positions.

Only suffixes that begin at a minimiser are kept. They are sorted over the cluster by a hash
of their first words, so those that begin alike are neighbours. Neighbours give the core of a
repeated passage, which is then extended word by word to the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import gram_hashes, slices, word_hashes
from tablewright.storage import stored

GRAM = 4  # words whose hash decides whether a position is selected


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """Positions with the least gram hash in some ``window`` of neighbours (the first on a tie)."""
    grams = gram_hashes(words, GRAM)
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(np.concatenate([views[a:a + 65536].argmin(axis=1) + np.arange(a, min(a + 65536, len(views)))
                                     for a in range(0, len(views), 65536)]))


def _suffixes(docs: DataFrame, window: int, core: int) -> DataFrame:
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part["text"])
                starts, begins = [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    at = minimisers(hashes[a:b], window)
                    at = at[at + core <= b - a]
                    starts.append(at.astype(np.int32))
                    begins.append(gram_hashes(hashes[a:b], core)[at].view(np.int64))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "at": pa.array(starts, pa.list_(pa.int32())),
                                                  "begin": pa.array(begins, pa.list_(pa.int64()))})

    mapped = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, at array<int>, begin array<long>")
    return mapped.select("doc_id", F.inline(F.arrays_zip("at", "begin")))


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes (begin, doc_id, at) of a sorted partition that begin like one of another document, with that one's place.

    Equal beginnings form a run. Its rows get the first row's place, and those of the first document the last
    row's. Only the latter wait for the end of the run, so memory is bounded by one text. A run at either end
    of the partition may go on in the next one: where that can change a row's answer, the row is
    returned in any case, with its beginning as ``edge``.
    """
    def paired(begin, doc, at, waiting, final):
        starts = np.flatnonzero(np.concatenate(([True], begin[1:] != begin[:-1])))
        sizes = np.diff(np.append(starts, len(begin)))
        low, high = np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)
        own, last = doc == doc[low], low == starts[-1]
        other = np.where(own, high, low)
        edge = (begin == opening) | (last & own)
        ready = waiting & (edge | (doc[other] != doc))
        held = np.zeros(len(begin), bool) if final else last & own
        found = ready & ~held
        held[-1] = not final
        rows = pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc[found], kind), "at": pa.array(at[found], pa.int32()), "other_doc_id": pa.array(doc[other[found]], kind),
            "other_at": pa.array(at[other[found]], pa.int32()), "edge": pa.array(begin[found], pa.int64(), mask=~edge[found])})
        return rows, (begin[held], doc[held], at[held], (waiting & own)[held])

    opening, kind, rest = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        begin, doc, at = (batch[name].to_numpy(zero_copy_only=False) for name in ("begin", "doc_id", "at"))
        new = begin, doc, at, np.ones(len(begin), bool)
        if rest is None:
            opening, kind = begin[0], batch["doc_id"].type
        else:
            new = tuple(np.concatenate(pair) for pair in zip(rest, new, strict=True))
        rows, rest = paired(*new, final=False)
        yield rows
    if rest is not None:
        yield paired(*rest, final=True)[0]


def shared_beginnings(suffixes: DataFrame) -> DataFrame:
    """doc_id, at and other, a place (doc_id, at) in another document, of all suffixes that begin like one there."""
    key = suffixes.schema["doc_id"].dataType.simpleString()
    order = ["begin", "doc_id", "at"]
    found = stored(suffixes.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        neighbours, f"doc_id {key}, at int, other_doc_id {key}, other_at int, edge long"), "passage_neighbours")
    place, other = F.struct("doc_id", "at"), F.struct(F.col("other_doc_id").alias("doc_id"), F.col("other_at").alias("at"))
    cut = found.where("edge IS NOT NULL").groupBy("edge").agg(  # two beginnings a partition at most
        F.min(F.least(place, other)).alias("low"), F.max(F.greatest(place, other)).alias("high"))
    whole = F.when(F.col("edge").isNull(), other).when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    return found.join(F.broadcast(cut), "edge", "left").select("doc_id", "at", whole.alias("other")).where("doc_id <> other.doc_id")


def _contexts(docs: DataFrame, edges: DataFrame, reach: int) -> DataFrame:
    """For every edge (doc_id, at, side), the ``reach`` words before (-1) or from (1) that word on, nearest first."""
    key = docs.schema["doc_id"].dataType.simpleString()
    asked = edges.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("at", "side")).alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = word_hashes(part["text"])
                out: list[tuple] = []
                for doc, a, b, own in zip(part["doc_id"].to_pylist(), bounds[:-1], bounds[1:], part["edges"].to_pylist(), strict=True):
                    words = hashes[a:b].view(np.int64)
                    for e in own:
                        at, side = e["at"], e["side"]
                        near = words[at: at + reach] if side > 0 else words[max(0, at - reach): at][::-1]
                        out.append((doc, at, side, near))
                columns = zip(*out, strict=True) if out else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (
                    part["doc_id"].type, pa.int32(), pa.int32(), pa.list_(pa.int64())), strict=True)], ["doc_id", "at", "side", "near"])

    return docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(run, f"doc_id {key}, at int, side int, near array<long>")


def _common(a: Column, b: Column) -> Column:
    """Number of leading elements in which two arrays agree."""
    size = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), size), F.slice(b, F.lit(1), size), lambda x, y: x == y)
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first > 0, first - 1).otherwise(size)


def _begins(cores: Column, i: Column, core: int) -> Column:
    """Whether the core at ``i`` begins a new passage: apart from the one before it, or shared with another place.

    Text that repeats itself within a core meets the same place again and again; it stays one passage.
    """
    own, before = F.get(cores, i), F.get(cores, i - 1)
    moved = own["at"] - own["other"]["at"] != before["at"] - before["other"]["at"]
    near = F.slice(cores, F.greatest(i - core + 1, F.lit(1)), F.least(i, F.lit(core)))
    again = F.exists(near, lambda c: (c["other"] == own["other"]) & (c["at"] + core > own["at"]))
    return ((i == 0) | (own["at"] > before["at"] + core) | (own["other"]["doc_id"] != before["other"]["doc_id"])
            | (moved & ~again))


def repeated_passages(docs: DataFrame, min_words: int = 50, window: int = 12) -> DataFrame:
    """Passages that occur, word for word, in more than one document.

    Returns doc_id, first_word, end_word (counted in words without white space, the end
    excluded), n_words, other_doc_id (the least doc_id that shares the passage, or, for that
    document itself, the greatest) and first (whether the document has the least doc_id).
    Where part of a longer copied text is also in an earlier document, or in another place of
    the same one, that part is a passage of its own, and those beside it may overlap it.
    Exactly the passages of at least ``min_words`` words are found. Case doesn't count. Null and short texts have no passages; a document
    that only repeats itself isn't reported, nor are rows that repeat a doc_id or have none; an empty
    table gives no rows.
    """
    core = min_words - window + 1
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    shared = shared_beginnings(stored(_suffixes(docs, window, core), "suffixes")).select("doc_id", F.struct("at", "other").alias("core"))
    cores = shared.groupBy("doc_id").agg(F.array_sort(F.collect_set("core")).alias("cores"))
    begins = F.filter("cores", lambda c, i: _begins(F.col("cores"), i, core))
    ends = F.filter("cores", lambda c, i: (i == F.size("cores") - 1) | _begins(F.col("cores"), i + 1, core))
    spans = stored(cores.select("doc_id", F.inline(F.arrays_zip(begins.alias("b"), ends.alias("e")))).select(
        "doc_id", F.col("b.at").alias("first_word"), (F.col("e.at") + core).alias("end_word"),
        F.col("b.other").alias("left"), F.struct(F.col("e.other.doc_id"), (F.col("e.other.at") + core).alias("at")).alias("right")), "passages")
    edges = spans.select(F.inline(F.array(*[F.struct(
        F.col(d).alias("doc_id"), F.col(a).cast("int").alias("at"), F.lit(side).alias("side")) for d, a, side in (
            ("doc_id", "first_word", -1), ("left.doc_id", "left.at", -1), ("doc_id", "end_word", 1), ("right.doc_id", "right.at", 1))])))
    contexts = stored(_contexts(docs, edges, window - 1).dropDuplicates(["doc_id", "at", "side"]), "passages")

    def near(rows: DataFrame, doc: str, at: str, side: int, name: str) -> DataFrame:
        found = contexts.where(F.col("side") == side).select(F.col("doc_id").alias("_doc"), F.col("at").alias("_at"), F.col("near").alias(name))
        return rows.join(found, (F.col(doc) == F.col("_doc")) & (F.col(at) == F.col("_at")), "left").drop("_doc", "_at")

    whole = near(near(spans, "doc_id", "first_word", -1, "l1"), "left.doc_id", "left.at", -1, "l2")
    whole = near(near(whole, "doc_id", "end_word", 1, "r1"), "right.doc_id", "right.at", 1, "r2")
    first, end = F.col("first_word") - _common(F.col("l1"), F.col("l2")), F.col("end_word") + _common(F.col("r1"), F.col("r2"))
    found = whole.select("doc_id", first.alias("first_word"), end.alias("end_word"), (end - first).alias("n_words"),
                         F.col("left.doc_id").alias("other_doc_id"), (F.col("doc_id") < F.col("left.doc_id")).alias("first"))
    return found.where(F.col("n_words") >= min_words)
