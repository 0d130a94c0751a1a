"""Passages, lines, benchmark copies, languages and quality on small made-up texts."""

import random

from pyspark.sql import functions as F

from tablewright.llm.contamination import contaminated_documents, without_benchmark_copies
from tablewright.llm.language import identify_language, language_dictionaries
from tablewright.llm.lines import dedup_lines
from tablewright.llm.quality import score_quality
from tablewright.llm.suffixes import repeated_passages, shared_beginnings

SCHEMA = "doc_id long, text string"


def words(rng, n, kind="w"):
    return [f"{kind}{rng.randrange(5000)}" for _ in range(n)]


def test_passages_equal_all_windows(spark):
    rng = random.Random(3)
    shared = [words(rng, n, "s") for n in (30, 49, 50, 51, 80, 200)]
    texts = {i: words(rng, 150) for i in range(1, 30)}
    for passage in shared:
        for i in rng.sample(sorted(texts), 4):
            at = rng.randrange(len(texts[i]))
            texts[i][at:at] = passage
    texts[40] = ["tick"] * 300  # repeats only itself
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(50, None), (51, ""), (52, "short"), (None, " ".join(shared[5]))]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    windows = {}
    for i, t in texts.items():
        for at in range(len(t) - 49):
            windows.setdefault(tuple(t[at:at + 50]), set()).add((i, at))
    wanted = {(i, w) for places in windows.values() if len({i for i, _ in places}) > 1 for i, at in places for w in range(at, at + 50)}
    covered = {(r.doc_id, w) for r in got for w in range(r.first_word, r.end_word)}
    assert wanted <= covered and wanted
    joined = {i: f" {' '.join(t)} " for i, t in texts.items()}
    for r in got:
        assert r.n_words >= 50 and r.doc_id != r.other_doc_id
        core = " ".join(texts[r.doc_id][r.first_word + 11:r.first_word + 28])
        assert any(f" {core} " in joined[i] for i in joined if i != r.doc_id)


def test_passages_inside_a_longer_copy_keep_their_own_document(spark):
    rng = random.Random(4)
    shared, other, whole = words(rng, 80, "s"), words(rng, 70, "o"), words(rng, 300)
    whole[100:100] = shared
    texts = {1: [*words(rng, 40), *shared, *words(rng, 40), *other], 2: whole, 3: whole, 4: [*other, *shared],
             5: ["tick"] * 200, 6: ["tick"] * 200}
    got = repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], SCHEMA)).collect()
    found = {(r.doc_id, r.first_word, r.end_word, r.other_doc_id, r.first) for r in got}
    assert {(2, 100, 180, 1, False), (3, 100, 180, 1, False)} <= found
    assert {x for x in found if x[0] > 3} == {(4, 0, 70, 1, False), (4, 70, 150, 1, False), (5, 0, 200, 6, True), (6, 0, 200, 5, False)}
    assert {(x[3], x[4]) for x in found if x[0] == 2} == {(1, False), (3, True)}
    for r in got:
        assert " ".join(texts[r.doc_id][r.first_word:r.end_word]) in " ".join(texts[r.other_doc_id])


def test_runs_of_equal_beginnings_cross_batches_and_partitions(spark):
    rng = random.Random(8)
    rows = {(rng.choice([5, 5, 5, 7, *range(100, 160)]), rng.randrange(40), rng.randrange(30)) for _ in range(1500)}
    rows |= {(9, 1, at) for at in range(60)} | {(-3, doc, 0) for doc in range(200)}
    want = set()
    for begin, doc, at in rows:
        places = [r[1:] for r in rows if r[0] == begin]
        other = max(places) if doc == min(places)[0] else min(places)
        want |= {(doc, at, *other)} if other[0] != doc else set()
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = shared_beginnings(spark.createDataFrame(list(rows), "begin long, doc_id long, at int")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.doc_id, r.at, *r.other) for r in found} == want and len(want) > 500


def later_copies(docs, run):
    """The rule itself: every line in a run of ``run`` lines that came earlier is deleted."""
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - run + 1):
            key = tuple(lines[at:at + run])
            gone |= set(range(at, at + run)) if key in seen else set()
            seen.add(key)
        out[i] = "\n".join(x for at, x in enumerate(lines) if at not in gone)
    return out


def test_lines_equal_the_rule(spark):
    rng = random.Random(5)
    docs = {i: "\n".join(f"line {rng.randrange(14)}" for _ in range(rng.randrange(1, 25))) for i in range(60)}
    rows = [(i, t, 9) for i, t in docs.items()] + [(100, None, 9), (101, "", 9)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, SCHEMA + ", start int"), least_words=1).collect()}
    assert got == later_copies(docs, 3) | {100: None, 101: ""}


def test_long_lines_and_short_whole_texts_are_runs(spark):
    rng = random.Random(6)
    long, half, rest = (" ".join(words(rng, n)) for n in (50, 30, 20))
    rows = [(1, f"a\n{long}\nb\n{half}\n{rest}\nc"), (2, f"d\n {long}\ne"), (3, f"{half}\n\n{rest}\nf"), (4, f"g\n{half}\nh"),
            (5, "one line"), (6, "one line"), (7, "two\nlines"), (8, "two\n\nlines "), (9, "one line\nand\nmore"), (10, "c"),
            (11, f"{long}\n\n{half}\n{rest}\n\n{long}\ni")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (t, 0) for i, t in rows} | {2: ("d\ne", 1), 3: ("f", 2), 6: ("", 1), 8: ("", 2), 11: ("i", 4)}


def test_lines_of_a_repeated_id_are_edited_apart(spark):
    run = "one\ntwo\nthree"
    rows = [(1, run), (2, "a\nb\nc\nd\n" + run), (2, "other\ntext"), (2, run + "\nend"), (3, None)]
    got = [(r.doc_id, r.text, r.removed_lines) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA), least_words=1).collect()]
    assert sorted(got, key=str) == sorted([(1, run, 0), (2, "a\nb\nc\nd", 3), (2, "other\ntext", 0), (2, "end", 3), (3, None, 0)], key=str)


def test_trifling_lines_stay(spark):
    code = "while a:\n  if b:\n    {}\n    }}\n  }}\n}}\nreturn {};"
    licence = "use this text as you like\nat your own risk\nand keep these lines in every copy"
    rows = [(i, code.format(f"call{i}()", i) + f"\n{licence}") for i in range(3)]
    got = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: rows[0][1], 1: code.format("call1()", 1), 2: code.format("call2()", 2)}


def test_edited_copies_of_items_are_found(spark):
    rng = random.Random(11)
    items = [(i, " ".join(words(rng, 40, "b"))) for i in range(20)] + [(90, None), (91, " ")]
    rows = [(i, " ".join(words(rng, 300))) for i in range(50)]
    for i in range(20):
        copy = items[i][1].split()
        for at in range(5, 40, 9):  # every ninth word is another one, and one is missing
            copy[at] = "changed"
        rows.append((100 + i, " ".join([*words(rng, 70), *copy[:20], *copy[21:], *words(rng, 50)])))
    found = contaminated_documents(spark.createDataFrame([*rows, (500, None), (501, "")], SCHEMA),
                                   spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100 + i, i) for i in range(20)]
    assert all(68 <= r.first_word <= 72 and 105 <= r.end_word <= 112 for r in found)


def test_an_edited_copy_in_many_documents_is_found(spark):
    rng = random.Random(12)
    item = words(rng, 40, "b")
    copy = [f"changed{at}" if at % 5 == 2 else word for at, word in enumerate(item)]
    rows = [(i, " ".join([*words(rng, 60), *(copy if i % 4 == 0 else []), *words(rng, 60)])) for i in range(80)]
    rows.append((100, " ".join([*copy, *words(rng, 30), *item, *item])))
    found = contaminated_documents(spark.createDataFrame(rows, SCHEMA),
                                   spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    assert sorted(r.doc_id for r in found) == [*range(0, 80, 4), 100, 100, 100]
    assert sorted((r.first_word, r.end_word, r.score) for r in found if r.doc_id == 100) == [(0, 40, 0.7), (70, 110, 1.0), (110, 150, 1.0)]


def whole_alignment(item, text):
    """The best local alignment score, cell by cell."""
    row, best = [0] * (len(text) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(text):
            new.append(max(0, row[j] + (2 if a == b else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_copies_equal_whole_alignments_in_any_blocks(spark):
    rng = random.Random(13)
    items = [(i, words(rng, rng.randrange(6, 30), "b")) for i in range(12)]
    docs = []
    for i in range(80):
        copy = [w if rng.random() > i / 120 else f"new{rng.randrange(99)}" for w in rng.choice(items)[1]]
        docs.append((i, [*words(rng, rng.randrange(20)), *copy, *words(rng, rng.randrange(20))]))
    grams = lambda x: {tuple(x[at:at + 3]) for at in range(len(x) - 2)}
    want = {(d, i): whole_alignment(item, text) / (2 * len(item)) for d, text in docs for i, item in items if grams(item) & grams(text)}
    want = {k: v for k, v in want.items() if v >= 0.5}
    texts, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in x], f"{name} long, text string")
                    for x, name in ((docs, "doc_id"), (items, "item_id")))
    for block_bytes in (4_000_000, 500):
        best = {}
        for r in contaminated_documents(texts, bench, block_bytes=block_bytes).collect():
            best[r.doc_id, r.item_id] = max(r.score, best.get((r.doc_id, r.item_id), 0))
        assert best == want and 20 < len({d for d, _ in want}) < 80
        clean = without_benchmark_copies(texts, bench, block_bytes=block_bytes)
        assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_languages(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "sch", "ung"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame([*rows, (900, "x", None), (901, None, "aa")], SCHEMA + ", lang string")
    asked = spark.createDataFrame([(1, text("aa")), (2, text("bb").upper()), (3, None), (4, "12 !"), (5, "")], SCHEMA)
    got = {r.doc_id: (r.best_lang, r.score) for r in identify_language(asked, language_dictionaries(known)).collect()}
    assert (got[1][0], got[2][0]) == ("aa", "bb") and got[3] == got[4] == got[5] == ("und", 0.0)
    nothing = identify_language(asked, {}).collect()
    assert len(nothing) == 5 and {(r.best_lang, r.score, r.lang) for r in nothing} == {("und", 0.0, "und")}
    assert identify_language(asked.limit(0), language_dictionaries(known.limit(0))).count() == 0


def test_repeated_texts_teach_a_language_once(spark):
    texts = [f"text {name}" for name in ("one", "two", "three", "four", "five")]
    known = spark.createDataFrame([(t, "aa") for t in texts * 20], "text string, lang string")
    learned = language_dictionaries(known, texts_per_language=5)["aa"].decode()
    assert sorted(learned.split("\n")) == sorted(texts)


def test_quality(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        text = words(rng, 40, "word")
        toxic = i % 5 == 0
        if toxic:
            text[3] = "vileword"  # stands for an insult, made up for the test
        rows.append((i, " ".join(text), f"site{i % 3}/p{i % 7}"))
        labels += [(i, 1, int(toxic))] if i < 400 else []
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "site1")], SCHEMA + ", source string")
    scored = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert scored.columns[:3] == docs.columns
    assert {r.doc_id for r in scored.where(F.col("rejected")).collect()} == set(range(0, 600, 5))
