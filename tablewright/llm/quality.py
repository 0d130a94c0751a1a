"""Document quality by hierarchical empirical Bayes.

A document's own words give log evidence for each fault (poor text, toxic text).
The site it comes from gives the prior: a path's rate is shrunk toward its host's,
and a host's toward the whole corpus's, the more so the fewer documents it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import slices, word_hashes
from tablewright.operators.relational import attach_statistics

FEATURES = 1 << 18
FAULTS = ("poor", "toxic")


def document_features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature numbers of each text: word beginnings and endings, and how much of it repeats."""
    whole, bounds = word_hashes(texts)
    heads, tails = word_hashes(texts, first_bytes=5)[0], word_hashes(texts, last_bytes=2)[0]
    again = np.concatenate([[False], whole[1:] == whole[:-1]]) if len(whole) else np.zeros(0, bool)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if a == b:
            out.append(np.zeros(0, np.int64))
            continue
        shape = [int(10 * again[a + 1:b].mean()) if b > a + 1 else 0,
                 16 + int(10 * len(np.unique(whole[a:b])) / (b - a))]
        found = np.concatenate([heads[a:b] % np.uint64(FEATURES - 32), tails[a:b] % np.uint64(FEATURES - 32)])
        out.append(np.unique(np.concatenate([found.astype(np.int64) + 32, shape])))
    return out


@dataclass
class TextEvidence:
    """Log-odds weights per feature and fault, what a text without features has, and each fault's share."""

    weights: np.ndarray
    start: np.ndarray
    base: list[float]

    def column(self, text: Column) -> Column:
        """An array with the evidence for every fault; 0 for a null or blank text."""
        weights, start = self.weights, self.start

        @F.arrow_udf("array<double>")
        def evidence(texts: pa.Array) -> pa.Array:
            rows = []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                for found in document_features(part["text"]):
                    told = start + weights[found].sum(axis=0) if len(found) else 0 * start
                    rows.append(told.clip(-20, 20).tolist())
            return pa.array(rows, pa.list_(pa.float64()))

        return evidence(text)


def logistic_weights(row: np.ndarray, feature: np.ndarray, fault: np.ndarray, steps: int = 300) -> np.ndarray:
    """Ridge-penalised logistic regression on present features; the last weight is the constant."""
    n = int(feature.max(initial=-1)) + 1
    weights, drift, size = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        told = weights[n] + np.bincount(row, weights[feature], minlength=len(fault))
        miss = 1 / (1 + np.exp(-told.clip(-30, 30))) - fault
        slope = np.append(np.bincount(feature, miss[row], minlength=n) + 0.2 * weights[:n], miss.sum())
        drift, size = 0.9 * drift + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights = weights - 0.1 * (drift / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_text_evidence(docs: DataFrame, labels: DataFrame, most_labels: int = 40_000) -> TextEvidence:
    """Learn from the labelled documents; ``most_labels`` bounds them (those with the least id hash).

    labels: doc_id, quality (0 is poor) and toxic (1 is toxic); a null label is taken as no
    fault. Features that tell of a fault by two standard errors of their log odds are
    weighed together, so that one which only comes along with others weighs little.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull())
              .select("doc_id", F.coalesce((F.col("quality") == 0), F.lit(False)).alias("poor"),
                      F.coalesce((F.col("toxic") == 1), F.lit(False)).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "poor", "toxic").limit(most_labels))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *FAULTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, 1 + len(FAULTS)), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                marks = np.column_stack([np.ones(part.num_rows, np.int64), *(
                    part[x].to_numpy(zero_copy_only=False).astype(np.int64) for x in FAULTS)])
                for found, mark in zip(document_features(part["text"]), marks, strict=True):
                    total[found] += mark
                total[31] += marks.sum(axis=0)  # number 31 is no feature: it counts the documents
        seen = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_pydict({"feature": seen, **{
            name: total[seen, i] for i, name in enumerate(("docs", *FAULTS))}})

    counted = (sample.mapInArrow(count, "feature long, docs long, poor long, toxic long")
               .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("docs", *FAULTS)]).toPandas())
    total = np.zeros((FEATURES, 1 + len(FAULTS)))
    total[counted["feature"]] = counted[["docs", *FAULTS]]
    n, have = total[31, 0], total[31, 1:]
    with_fault, without = total[:, 1:], total[:, :1] - total[:, 1:]
    odds = np.log((with_fault + .5) / (have - with_fault + .5)) - np.log((without + .5) / (n - have - without + .5))
    telling = odds > np.maximum(1, 2 * np.sqrt(1 / (with_fault + .5) + 1 / (without + .5)))
    telling[31] = False
    kept = np.flatnonzero(telling.any(axis=1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.flatnonzero(np.isin(kept, f, assume_unique=True)) for f in document_features(part["text"])]
                yield pa.RecordBatch.from_pydict({"found": pa.array(found, pa.list_(pa.int32())), **{
                    f: part[f] for f in FAULTS}})

    rows = sample.mapInArrow(find, "found array<int>, poor boolean, toxic boolean").toPandas()
    feature = np.concatenate([np.zeros(0, np.int64), *rows["found"]]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows["found"]])
    weights, start = np.zeros((FEATURES, len(FAULTS))), np.zeros(len(FAULTS))
    for i, fault in enumerate(FAULTS):
        own = telling[kept[feature], i] if len(feature) else np.zeros(0, bool)
        learned = logistic_weights(row[own], feature[own], rows[fault].to_numpy(float))
        weights[kept[:len(learned) - 1], i], start[i] = learned[:-1], learned[-1]
    base = (have + 1) / (n + 20)
    return TextEvidence(weights, start - np.log(base / (1 - base)), [float(x) for x in base])


def _shrunk(level: DataFrame, prior: str, rate: str) -> Column:
    """(faults + s * prior) / (documents + s), with s from the spread of rates between groups."""
    p = F.col(rate) / F.col("docs")
    big = level.where(F.col("docs") > 1)
    spread, noise, mean = big.agg(F.avg((p - F.col(prior)) ** 2), F.avg(F.col(prior) * (1 - F.col(prior)) / F.col("docs")),
                                  F.avg(F.col(prior) * (1 - F.col(prior)))).first()
    between = max((spread or 0) - (noise or 0), 1e-4)
    strength = max(1.0, (mean or 0) / between)
    return (F.col(rate) + F.lit(strength) * F.col(prior)) / (F.col("docs") + F.lit(strength))


def site_priors(scored: DataFrame, base: list[float]) -> DataFrame:
    """host, path and, for each fault, the shrunken rate among the path's documents.

    scored: host, path, and the chance of each fault by text alone.
    """
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("docs"), *[F.sum(f).alias(f) for f in FAULTS]).persist()
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("docs", *FAULTS)])
    for fault, rate in zip(FAULTS, base, strict=True):
        hosts = hosts.withColumn(f"{fault}_all", F.lit(rate))
    hosts = hosts.select("host", *[_shrunk(hosts, f"{f}_all", f).alias(f"{f}_host") for f in FAULTS])
    both = paths.join(hosts, "host")
    return both.select("host", "path", *[_shrunk(both, f"{f}_host", f).alias(f"{f}_site") for f in FAULTS])


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", threshold: float = 0.35,
                  most_labels: int = 40_000) -> DataFrame:
    """All columns of ``docs`` with poor, toxic (chances from 0 to 1) and rejected (either is over ``threshold``).

    ``site`` holds a host, with or without a path after a slash; null is a site of its own. A
    null or blank text has no evidence and rests on its site alone. Repeated rows count each;
    without labels every chance is small and nothing is rejected. Columns of ``docs`` named
    like a result are replaced.
    """
    evidence = fit_text_evidence(docs, labels, most_labels)
    logit = lambda p: F.log(p / (1 - p))
    chance = lambda x: 1 / (1 + F.exp(-x))
    address = F.split(F.coalesce(F.regexp_replace(F.col(site), r"^[a-z]+://", ""), F.lit("")), "/")
    host, path = address[0], F.coalesce(F.get(address, F.lit(1)), F.lit(""))
    alone = docs.select(host.alias("host"), path.alias("path"), evidence.column(F.col("text")).alias("e")).select(
        "host", "path", *[chance(F.col("e")[i] + logit(F.lit(p))).alias(f)
                          for i, (f, p) in enumerate(zip(FAULTS, evidence.base, strict=True))])
    priors = site_priors(alone, evidence.base).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), *[F.col(f"{f}_site").alias(f"_{f}_site") for f in FAULTS])
    rows = docs.drop(*FAULTS, "rejected").withColumns(
        {"_host": host, "_path": path, "_evidence": evidence.column(F.col("text"))})
    scored = attach_statistics(rows, priors, ["_host", "_path"]).withColumns(
        {f: chance(F.col("_evidence")[i] + logit(F.col(f"_{f}_site"))) for i, f in enumerate(FAULTS)})
    return (scored.withColumn("rejected", F.greatest(*FAULTS) > threshold)
            .drop("_host", "_path", "_evidence", *[f"_{f}_site" for f in FAULTS]))
