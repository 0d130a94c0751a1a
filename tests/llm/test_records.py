"""Token ids, shards, nearest vectors and quotation threads."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm.bpe import SPLIT, encode_documents, read_ranks
from tablewright.llm.search import top_inner_products
from tablewright.llm.sharding import rendezvous_shard, shard_documents
from tablewright.llm.threads import link_quotes


def test_tokens_equal_the_public_library(spark):
    rng = random.Random(8)
    texts = [None, "", "a  b   's \n\n x's  'tis", "x" * 2000, "=" * 300, "é中文 \U0001f600\x00z", "  lead", "trail  ",
             "The quick brown fox. " * 50, "a" * 100_000, "".join(rng.choices("etaoinshrdlu", k=100_000)),
             "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(30_000)),
             *("".join(map(chr, range(at, at + 4096))) for at in range(0, 0x32400, 4096) if not 0xD000 <= at < 0xE000)]
    ranks = read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    got = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), ranks).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(texts)


def test_shards(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(0).alias("slot"))
    rows = shard_documents(docs, 5).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {5} and 0.13 < len(moved) / len(rows) < 0.2
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and 3600 < len(part) < 4400
    assert set(rows["size"]) == {10}
    share = spark.range(20000).groupBy(rendezvous_shard(F.col("id"), [1, 3, 0]).alias("s")).count().toPandas().set_index("s")["count"]
    assert set(share.index) == {0, 1} and 2.7 < share[1] / share[0] < 3.3
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    assert shard_documents(odd).count() == 3 and shard_documents(odd.limit(0)).count() == 0


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2020, [float("nan")] * 24, 0), (2040, [None] * 24, 0), (2060, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(
        table, F.col("vec_id") % 20 == 0, k=7, block_rows=200).collect()}
    whole = np.floor(vectors.astype(np.float64) * 64).astype(np.int64)
    want = {}
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        want |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(best)}
    assert got == want


@pytest.mark.parametrize("columns", ["conv_id long, turn long, text string, root string"])
def test_threads(spark, columns):
    # Mails made up for the test.
    rows = [(1, 0, "Shall we meet?\nOn Monday.", ""), (1, 1, "Yes.\n\n> Shall we meet?\n> On Monday.", ""),
            (1, 2, "> Yes.\n>\n> > shall we  meet?\n> > on monday\n\nGood.", ""), (1, 3, "Another matter.", ""),
            (1, 4, "> Good.\n\nSee you", ""), (1, 5, "> never said\nWhat?", ""), (2, 1, "> Yes.\nOther archive", ""),
            (1, 6, None, ""), (None, 1, "> Yes.", ""), (1, None, "lost", "")]
    got = {(r.conv_id, r.turn): (r.parent, r.root, r.depth, r.reply) for r in link_quotes(spark.createDataFrame(rows, columns)).collect()}
    assert got[1, 1] == (0, 0, 1, "Yes.") and got[1, 2] == (1, 0, 2, "Good.") and got[1, 4] == (2, 0, 3, "See you")
    assert got[1, 0] == (None, 0, 0, "Shall we meet?\nOn Monday.") and got[1, 5] == (None, 5, 0, "What?")
    assert got[2, 1][:3] == (None, 1, 0) and got[1, 6] == (None, 6, 0, None) and len(got) == len(rows)
