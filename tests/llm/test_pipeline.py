"""The stages that turn documents into token ids, each on small made-up documents."""

import random

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a/b", len(t or "")) for i, t in texts], SCHEMA)


def prose(rng, lines, words=9):
    return [" ".join(f"w{rng.randrange(3000)}" for _ in range(words)) + "." for _ in range(lines)]


def test_a_near_copy_leaves_no_scrap(spark):
    rng = random.Random(2)
    first, other, run = prose(rng, 12), prose(rng, 12), prose(rng, 4)
    near = [*first[:6], "A changed sentence stands here.", *first[7:]]
    texts = [(1, "\n".join(first)), (2, "\n".join(near)), (3, "\n".join([*other[:6], *run, *other[6:]])), (4, "\n".join([*run, *prose(rng, 8)])),
             (5, None), (6, ""), (7, "\n".join(first))]
    got = {r.doc_id: r for r in P.delete_repeated_lines(spark, table(spark, texts), "").collect()}
    assert set(got) == {1, 3, 4, 5, 6} and got[1].text == texts[0][1]
    assert got[4].text == "\n".join(texts[3][1].split("\n")[4:]) and got[4].n_chars == len(got[4].text)


def test_one_of_each_group_stays(spark):
    rng = random.Random(3)
    text = " ".join(prose(rng, 12)).split()
    edited = [*text[:50], "changed", *text[51:]]
    texts = [(4, " ".join(text)), (2, " ".join(edited)), (9, " ".join(prose(rng, 9))), (10, None), (11, ""), (12, None)]
    got = P.keep_one_of_each_group(spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in got.collect()) == [2, 9, 10, 11, 12] and got.columns == table(spark, []).columns


def test_poor_and_copied_documents_go(spark, scratch):
    rng = random.Random(4)
    item = " ".join(prose(rng, 4))
    texts = [(i, " ".join([*prose(rng, 4), *(["vileword"] if i % 4 == 0 else [])])) for i in range(400)]  # the word stands for an insult
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    good = P.keep_good_documents(spark, table(spark, texts), scratch)
    assert {r.doc_id for r in good.collect()} == {i for i in range(400) if i % 4}
    leaked = table(spark, [(1, f"before {item} after"), (2, texts[1][1]), (3, None)])
    assert {r.doc_id for r in P.drop_benchmark_copies(spark, leaked, scratch).collect()} == {2, 3}
    assert {r.doc_id: r.n_tokens > 0 for r in P.encode(spark, leaked, scratch).collect()} == {1: True, 2: True, 3: False}


def test_empty_table(spark, scratch):
    for name, columns in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert P.run(spark, scratch).count() == 0
