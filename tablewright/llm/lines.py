"""Line dedup: winnowed line hashes find repeated runs of lines, and later ones are deleted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import mix, slices
from tablewright.storage import stored


def line_runs(text: str | None, run_lines: int, long_words: int, least_words: int) -> np.ndarray:
    """The runs of filled lines to compare, one a row: fingerprint (the least line hash), own hash, first and end line.

    Those are all runs of ``run_lines`` with ``least_words`` words or more, and shorter ones that hold ``long_words`` words or are
    the whole text. One that two shorter runs cover is left out, as they stand for it.
    """
    lines = [s for x in (text or "").split("\n") if (s := x.strip())]
    if not lines:
        return np.zeros((0, 4), np.int64)
    hashes = mix(pd.util.hash_array(np.array(lines, object), categorize=False))
    words = np.cumsum([0, *(len(x.split()) for x in lines)])
    covered, found = np.zeros(len(lines) + 1, bool), []
    for n in range(1, min(run_lines, len(lines)) + 1):
        windows = np.lib.stride_tricks.sliding_window_view(hashes, n)
        whole = np.zeros(len(windows), np.uint64)
        for j in range(n):
            whole = mix(whole + windows[:, j])
        least = 0 if n == len(lines) else least_words if n == run_lines else long_words
        compared = words[n:] - words[:-n] >= least
        at = np.flatnonzero(compared & ~(covered[:-1] & covered[1:]))
        found.append(np.stack([windows.min(axis=1)[at].view(np.int64), whole[at].view(np.int64), at, at + n], axis=1))
        covered = compared
    return np.concatenate(found)


def without_runs(text: str, runs: list[dict]) -> tuple[str, int]:
    """``text`` without the filled lines in ``runs`` and the blank lines between them, and how many filled ones went."""
    lines = text.split("\n")
    filled = [i for i, x in enumerate(lines) if x.strip()]
    later = np.zeros(len(filled) + 1, bool)
    for r in runs:
        later[r["start"]: r["end"]] = True
    gone = np.zeros(len(lines), bool)
    for i in np.flatnonzero(later):
        gone[filled[i]: filled[i + 1] if later[i + 1] else filled[i] + 1] = True
    return "\n".join(x for x, g in zip(lines, gone.tolist(), strict=True) if not g), int(later.sum())


def dedup_lines(docs: DataFrame, run_lines: int = 3, long_words: int = 50, least_words: int = 10) -> DataFrame:
    """All columns of ``docs``, with every later copy of a repeated run of lines deleted from ``text``.

    A run is ``run_lines`` or more filled lines in a row with at least ``least_words`` words in every
    ``run_lines`` of them, so closing brackets and other trifles stay, or fewer lines that hold ``long_words``
    words or are the whole text. Runs are compared without white space at their ends; the copy in the
    document with the least doc_id, and there the first one, stays. Column removed_lines
    counts the deleted filled lines. A null text stays null. Rows that repeat both doc_id and text are edited
    alike, so one that occurs twice as a whole keeps its text.

    The least hash of a run is its fingerprint. Only where a fingerprint occurs at two places
    are the runs around it compared, by a grouped minimum, so no group of copies meets in a task.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [line_runs(x, run_lines, long_words, least_words) for x in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "version": part["version"],
                    **{name: pa.array([x[:, i] for x in found], pa.list_(pa.int64()))
                       for i, name in enumerate(("marks", "runs", "start", "end"))}})

    version = F.crc32(F.col("text").cast("binary"))  # tells apart the texts of rows that repeat a doc_id
    mapped = docs.select("doc_id", "text", version.alias("version")).mapInArrow(
        run, f"doc_id {key}, version long, marks array<long>, runs array<long>, start array<long>, end array<long>")
    runs = stored(mapped.select("doc_id", "version", F.inline(F.arrays_zip("marks", "runs", "start", "end"))), "line_runs")
    place = F.struct("doc_id", "version", "start")
    marks = stored(runs.groupBy("marks").agg(F.min(place).alias("a"), F.max(place).alias("z")).where("a < z").select("marks"), "line_marks")
    firsts = stored(runs.join(marks, "marks").groupBy("runs").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first < last").select("runs", "first"), "line_firsts")
    later = (runs.join(firsts, "runs").where(place > F.col("first")).groupBy("doc_id", F.col("version").alias("_version"))
             .agg(F.collect_set(F.struct("start", "end")).alias("_runs")))

    @F.arrow_udf("struct<text:string,removed:int>")
    def edited(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out, removed = [], []
        for text, own in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            kept, n = without_runs(text, own) if own and text else (text, 0)
            out.append(kept)
            removed.append(n)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    joined = docs.drop("removed_lines").withColumn("_version", version).join(
        later, ["doc_id", "_version"], "left").withColumn("_edited", edited("text", "_runs"))
    return joined.withColumns({"text": F.col("_edited.text"), "removed_lines": F.col("_edited.removed")}).select(
        *[c for c in docs.columns if c != "removed_lines"], "removed_lines")
