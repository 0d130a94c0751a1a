"""The similarity join equals a comparison of all pairs."""

import random

import numpy as np
import pytest

from tablewright.llm.similar import meeting_keys, similar_documents


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        sets[i] = {tuple(found[j:j + n]) for j in range(len(found) - n + 1)} if found else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    rng = random.Random(7)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two three four")]
    for family in range(12):  # families of edited copies around a text, at many distances
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([8, 20, 60, 200]))]
        rows += [(100 * (family + 1) + i, edited(rng, base, rng.randrange(0, 7))) for i in range(25)]
    rows += [(5000 + i, "same words again and again here") for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, root string, keys int")
    got = {r[0]: (r[1], r[2]) for r in similar_documents(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_texts_that_share_an_id_keep_their_links(spark):
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(80)] for _ in range(30)]
    rows = [(1 + i % 15, " ".join(b)) for i, b in enumerate(bases)] + [(100 + i, edited(rng, b, 1)) for i, b in enumerate(bases)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100").collect()}
    assert got == {100 + i: 1 + i % 15 for i in range(30)}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for n in (1, 5, 9, 17, 40, 333, 2000):
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            changed = len(a) // 10
            b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed // 2, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * len(np.union1d(a, b)):
                assert np.intersect1d(meeting_keys(a, 80), meeting_keys(b, 80)).size
