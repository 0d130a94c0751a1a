"""Language identification by compression against per-language Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PIECE_CHARS = 512


def language_dictionaries(labelled: DataFrame, texts_per_language: int = 300,
                          dictionary_bytes: int = 1 << 15) -> dict[str, bytes]:
    """A raw-content dictionary for every language in ``lang``, from the columns text and lang.

    The only bound on what is read is ``texts_per_language``: the texts with the least
    hash, spread over the whole table. Up to eight pieces of each, evenly spaced, fill the
    dictionary in turn. Null labels and texts, and texts without a letter, teach nothing;
    equal texts of a language count once. The most common language comes first.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.select("lang", "text", F.xxhash64("text").alias("h"))
    least = hashed.select("lang", "h").distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h"))) \
                  .where(F.col("n") <= texts_per_language)
    first = hashed.join(F.broadcast(least), ["lang", "h"]).dropDuplicates(["lang", "n"])
    step = F.greatest(F.lit(PIECE_CHARS), F.ceil(F.length("text") / 8)).cast("int")
    cut = first.select("lang", "n", F.transform(
        F.sequence(F.lit(1), F.length("text"), step), lambda at: F.substring("text", at, F.lit(PIECE_CHARS))).alias("cut"))
    pieces: dict[str, list[str]] = {}
    for row in cut.orderBy("lang", "n").toLocalIterator():
        pieces.setdefault(row["lang"], []).extend(row["cut"])
    out = {}
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").toLocalIterator()
    for lang in [row["lang"] for row in common if row["lang"] in pieces]:
        found = pieces[lang]
        order = sorted(range(len(found)), key=lambda i: (i * 0x9E3779B1) % 2**32)  # early and late pieces alike
        data = "\n".join(found[i] for i in order).lower().encode()[:dictionary_bytes]
        out[lang] = data.ljust(16, b"\n")
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02,
                      block_bytes: int = 1024, level: int = 12) -> DataFrame:
    """Name the language whose dictionary compresses each whole text to the fewest bytes.

    Case doesn't count. A text is compressed in blocks, so the dictionary matters in all of a long text.
    Returns doc_id, best_lang, score (the share of bytes saved against the second-best
    language, 0 to 1; 1 if there is one language only) and lang: best_lang, or ``und``
    if the score is under ``least_margin``. A null text or one without a letter is
    ``und`` with score 0, and so is every text if ``dictionaries`` is empty. Ties go to the language that comes first in ``dictionaries``; only doc_id and text
    are read; repeated rows give repeated results, an empty table none.
    """
    names = list(dictionaries)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packers = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            packers.append(zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False))
        for batch in batches:
            best, score = [], []
            for text, letters in zip(batch["text"], batch["letters"], strict=True):
                if not letters.as_py() or not packers:
                    best.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                data = memoryview(text.as_py().lower().encode())
                sizes = np.array([sum(len(p.compress(data[i:i + block_bytes])) for i in range(0, len(data), block_bytes))
                                  for p in packers])
                first, *second = np.sort(sizes)
                best.append(names[int(sizes.argmin())])
                score.append(float(1 - first / second[0]) if second else 1.0)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "best_lang": pa.array(best, pa.string()),
                                              "score": pa.array(score, pa.float64())})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select("doc_id", "text", letters).mapInArrow(run, f"doc_id {key}, best_lang string, score double")
    sure = F.col("score") >= least_margin
    return found.withColumn("lang", F.when(sure, F.col("best_lang")).otherwise(F.lit(UNDETERMINED)))
