"""Benchmark decontamination: shared n-grams as seeds, then Smith-Waterman alignment of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm.words import gram_hashes, slices, word_hashes
from tablewright.storage import stored

MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: its score, and where it begins and ends in ``text``."""
    steps = np.arange(len(text) + 1) * GAP
    row, begin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = (0, 0, 0)
    for word in item:
        across = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        down = row[1:] + GAP
        new = np.concatenate([[0], np.maximum(0, np.maximum(across, down))])
        start = np.concatenate([[0], np.where(across >= down, begin[:-1], begin[1:])])
        start = np.where(new == 0, np.arange(len(new)), start)
        level = new - steps  # a gap in the item carries the best earlier score on
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, np.arange(len(new)), 0))
        row, begin = np.maximum(0, top + steps), start[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = int(row[at]), int(begin[at]), at
    return best


def most(item: np.ndarray, text: np.ndarray) -> int:
    """A score that no alignment of ``item``, given as sorted distinct words, with ``text`` exceeds.

    At best every word that the item has is a match, and each other one costs a gap.
    """
    known = item[np.searchsorted(item, text).clip(max=len(item) - 1)] == text
    total = np.concatenate([[0], np.cumsum(np.where(known, MATCH, GAP))])
    return int((total - np.minimum.accumulate(total)).max())


def alignments(item: np.ndarray, text: np.ndarray, score: float) -> Iterator[tuple[int, int, int]]:
    """Score, begin and end of the separate stretches of ``text`` that align with ``item`` at ``score`` or more."""
    reach = 3 * len(item)  # with more words than this, gaps outweigh all matches
    distinct = np.unique(item)
    left = [(0, len(text))]
    while left:
        lo, hi = left.pop()
        part = text[lo: min(hi, lo + 2 * reach)]
        more = lo + len(part) < hi
        found, start, end = align(item, part) if most(distinct, part) >= score else (0, 0, 0)
        if found < score:
            left += [(lo + reach, hi)] if more else []
        elif more and start >= reach:  # it may go on after this part
            left += [(lo, lo + start), (lo + start, hi)]
        else:
            yield found, lo + start, lo + end
            left += [(lo, lo + start), (lo + end, hi)]


@dataclass
class Items:
    """Benchmark items as word hashes, with the seeds that lead to them, sorted by hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def copies(self, text: np.ndarray, seed_words: int, least: float) -> list[tuple]:
        """(item id, score, first word, end word) of every stretch of ``text`` that copies an item."""
        grams = gram_hashes(text, min(seed_words, max(1, len(text))))
        first, last = np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, "right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return []
        n = (last - first)[hits]
        at = np.repeat(hits, n)
        seed = np.repeat(first[hits], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin, item = at - self.place[seed], self.item[seed]
        order = np.lexsort((begin, item))
        begin, item = begin[order], item[order]
        sizes = np.array([len(w) for w in self.words])
        slack = sizes // 2 + 2
        apart = np.diff(begin) > (sizes + 2 * slack)[item[1:]]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | apart]))
        out = []
        for a, b in zip(new, [*new[1:], len(item)], strict=True):
            words = self.words[item[a]]
            around = slack[item[a]]
            lo, hi = max(0, begin[a] - around), min(len(text), begin[b - 1] + len(words) + around)
            whole = MATCH * len(words)
            out += [(self.ids[item[a]], score / whole, int(lo + start), int(lo + end))
                    for score, start, end in alignments(words, text[lo:hi], max(1, least * whole))]
        return out


def _load(rows: list, seed_words: int) -> Items:
    """One block of items, with all their n-grams as seeds."""
    hashes, bounds = word_hashes(pa.array([r["text"] for r in rows], pa.string()))
    words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    grams = [gram_hashes(w, min(seed_words, max(1, len(w)))) for w in words]
    seeds, sizes = np.concatenate(grams), [len(g) for g in grams]
    item, place = np.repeat(np.arange(len(grams)), sizes), np.concatenate([np.arange(n) for n in sizes])
    order = np.argsort(seeds, kind="stable")
    return Items([r["item_id"] for r in rows], words, seeds[order], item[order], place[order])


def _copies(items: Items, kind: DataType, seed_words: int, least: float) -> Column:
    """A column over ``text``: the copies of ``items`` in each whole text."""
    arrow = pa.list_(pa.struct([("item_id", to_arrow_type(kind)), ("score", pa.float64()),
                                ("first_word", pa.int32()), ("end_word", pa.int32())]))

    @F.arrow_udf(f"array<struct<item_id:{kind.simpleString()},score:double,first_word:int,end_word:int>>")
    def copies(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            hashes, bounds = word_hashes(part["text"])
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                out.append([dict(zip(("item_id", "score", "first_word", "end_word"), x, strict=True))
                            for x in items.copies(hashes[a:b], seed_words, least)])
        return pa.array(out, arrow)

    return copies(F.col("text"))


def _blocks(benchmark: DataFrame, seed_words: int, least: float, block_bytes: int) -> Iterator[Column]:
    """For each block of about ``block_bytes`` of the benchmark's usable items, the column of their copies."""
    usable = benchmark.where(F.col("text").rlike(r"[^\s]")).select("item_id", "text").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield _copies(_load(rows, seed_words), benchmark.schema["item_id"].dataType, seed_words, least)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, least: float = 0.5,
                           block_bytes: int = 4_000_000) -> DataFrame:
    """One row per document and copied stretch: doc_id, item_id, score, first_word, end_word.

    score is the share of the best possible alignment score, and at least ``least``, so edited
    copies count too. A text is aligned with every item that it shares ``seed_words`` words in a
    row with, however many documents hold them. Null or blank texts and items copy nothing.
    Repeated documents and items are reported each; clean documents have no row; empty
    tables give none. Only doc_id and text are read.

    The documents are read once per ``block_bytes`` of the benchmark, and what a block finds is
    written before the next one is loaded, so no process holds more than one.
    """
    key, item = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"doc_id {key}, item_id {item}, score double, first_word int, end_word int")
    for copies in _blocks(benchmark, seed_words, least, block_bytes):
        found = found.union(stored(docs.select("doc_id", copies.alias("copies")).select("doc_id", F.inline("copies")), "benchmark_copies"))
    return found


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, least: float = 0.5,
                             block_bytes: int = 4_000_000) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``contaminated_documents`` finds nothing.

    Each block of the benchmark reads only what the blocks before it left.
    """
    for copies in _blocks(benchmark, seed_words, least, block_bytes):
        docs = stored(docs.where(F.size(copies) == 0), "benchmark_clean")
    return docs
