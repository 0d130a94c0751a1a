import json
import math
import unicodedata

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from tablewright.functions.text import FOLD_FROM, FOLD_TO
from tablewright.operators.search import bm25, prefix_terms
from tablewright.plans import documents, products
from compare import assert_same


def _tokens(s):
    s = s.replace("İ", "i").replace("I", "i").lower()
    return regex.findall(r"[\p{L}\p{N}]+", s)


def _fold(s):
    return s.translate(str.maketrans(FOLD_FROM, FOLD_TO))


def _brute_ngrams(rows):
    out = set()
    for pid, name in rows:
        for t in _tokens(name or ""):
            if len(t) < 2:
                continue
            for n in range(2, min(len(t), 10) + 1):
                out.add((pid, _fold(t[:n])))
    return out


def test_edge_ngrams_equal_brute_force(spark, sf001):
    got = {tuple(r) for r in products.product_edge_ngrams(spark, sf001).collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/products.parquet")
            .select("product_id", "product_name").collect()]
    assert got == _brute_ngrams(rows)


def test_edge_ngram_rules(spark):
    # made-up product names for each tokenising and folding rule
    rows = [(1, "İstanbul ÇAY a x"), (2, "istanbul çay"), (3, "supercalifragilistic"), (4, "a b"),
            (5, "Şeker şeker ĞÜÖ"), (6, "café-Noël 12")]
    df = spark.createDataFrame(rows, "product_id long, product_name string")
    got = {}
    for r in prefix_terms(df, "product_id", "product_name").collect():
        got.setdefault(r.product_id, set()).add(r.term)
    assert got[1] == got[2]
    assert "supercalif" in got[3] and all(len(t) <= 10 for t in got[3])
    assert 4 not in got
    assert {"se", "sek", "seke", "seker", "gu", "guo"} <= got[5]
    assert {"ca", "caf", "cafe", "no", "noe", "noel", "12"} == got[6]
    assert all(t.isascii() and 2 <= len(t) <= 10 for ts in got.values() for t in ts)


def _brute_bm25(docs, query, k=10):
    toks = {i: _tokens(t) for i, t in docs}
    n = len(toks)
    avg = sum(len(t) for t in toks.values()) / n
    terms = list(dict.fromkeys(_tokens(query)))
    df = {t: sum(1 for ts in toks.values() if t in ts) for t in terms}
    scores = {}
    for i, ts in toks.items():
        s = 0.0
        for t in terms:
            tf = ts.count(t)
            if tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(ts) / avg))
        if s > 0:
            scores[i] = s
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(r + 1, i, s, len(scores)) for r, (i, s) in enumerate(ranked)]


@pytest.mark.parametrize("query", ["red mug", "RED lamp tin", "vintage", "nothingmatches"])
def test_bm25_equals_brute_force(spark, sf001, query):
    got = [tuple(r) for r in products.product_match_search(spark, sf001, query).collect()]
    p = spark.read.parquet(f"{sf001}/products.parquet").toPandas()
    docs = [(int(r.product_id), r.product_name + " " + (r.product_description or "")) for r in p.itertuples()]
    want = _brute_bm25(docs, query)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2] == pytest.approx(w[2], rel=1e-9) and g[3] == w[3]


def test_bulk_actions(spark, sf001, scratch):
    acts = products.product_bulk_actions(spark, sf001, target=f"{scratch}/a", rejects=f"{scratch}/r")
    p = spark.read.parquet(f"{sf001}/products.parquet").toPandas().set_index("product_id")
    got = acts.toPandas()
    assert len(got) == len(p)
    for r in got.itertuples():
        src = json.loads(r.source)
        assert set(src) == set(products.SOURCE_FIELDS)
        row = p.loc[int(r.doc_id)]
        assert src["product_name"] == row.product_name
        assert (src["product_description"] is None) == pd.isna(row.product_description)
    lines = [json.loads(x.value) for x in spark.read.text(f"{scratch}/a").collect()]
    assert len(lines) == len(p) and all(set(x) == {"_index", "_id", "_source"} for x in lines)


def test_bulk_rejects_rows_without_id(spark):
    from tablewright.operators.search import bulk_actions
    df = spark.createDataFrame([(None, "x"), (1, None)], "product_id long, product_name string")
    acts, rej = bulk_actions(df, "product_id", ["product_name"], "products")
    assert [json.loads(r.source) for r in acts.collect()] == [{"product_name": None}]
    assert rej.count() == 1


def test_staff_documents_roundtrip(spark, sf001, scratch):
    docs = documents.staff_document_export(spark, sf001, target=f"{scratch}/c")
    assert all(set(json.loads(r.doc)) == {"staff_id", "snapshot", "name_surname", "section"}
               for r in docs.collect())
    back = documents.staff_document_readback(spark, sf001, target=f"{scratch}/c2")
    assert_same(back, documents.STAFF_DOCUMENT_READBACK_SQL, sf001)


def test_crash_index_roundtrip(spark, sf001, scratch):
    loaded = documents.crash_geo_index_load(spark, sf001, target=f"{scratch}/i")
    assert_same(loaded, documents.CRASH_GEO_INDEX_LOAD_SQL, sf001)
    back = documents.search_index_read(spark, sf001, target=f"{scratch}/i2")
    assert_same(back, documents.CRASH_GEO_INDEX_LOAD_SQL, sf001)


def test_an_index_serves_many_queries(spark, sf001, scratch):
    path = products.index_products(spark, sf001, f"{scratch}/index")
    for query in ("red mug", "mug", "no such word here"):
        own = products.product_match_search(spark, sf001, query, index=path)
        assert own.collect() == products.product_match_search(spark, sf001, query).collect()
    plan = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(["red", "mug"]))._jdf.queryExecution().toString()
    assert "PushedFilters: [In(word" in plan


def test_a_word_in_every_text(spark, scratch):
    texts = spark.createDataFrame([(i, f"the {'mug ' * (i % 3)}") for i in range(30)] + [(90, None), (91, "")], "id long, t string")
    best = bm25(texts, "id", F.col("t"), "the mug", 3).collect()
    assert [r.id for r in best] == [2, 5, 8] and best[0].hits == 30
    assert bm25(texts.limit(0), "id", F.col("t"), "the").count() == 0
