"""Tokenizer alignment against a plain one that encodes whole texts and compares all token pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from tablewright.llm.alignment import align_tokenizers, byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def plain(rows):
    """What every text's tokens, groups and links are, by the definition."""
    a, b = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    table = byte_characters()
    b_data = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for _, text in rows:
        ours = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        theirs = [(i, b_data(i)) for i in b.encode(text or "")]
        data = (" " + (text or "")).encode()
        if not text or any(b"".join(d for _, d in t) != data for t in (ours, theirs)):
            found.append(None)
            continue
        ours, theirs = spans(ours), spans(theirs)
        links = [(x, y) for x, s, e in ours for y, s2, e2 in theirs if s < e2 and s2 < e]
        cuts = sorted({e for *_, e in ours} & {e for *_, e in theirs})
        groups = [(",".join(str(i) for i, s, e in ours if lo <= s < hi), ",".join(str(i) for i, s, e in theirs if lo <= s < hi))
                  for lo, hi in zip([0, *cuts], cuts)]
        found.append((len(ours), len(theirs), groups, links))
        counts.update(links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(0,) * 6 + ("",) if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]),
        hashlib.sha256(";".join("|".join(g) for g in f[2]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("common_links", [1_000_000, 40, 0])
def test_alignment_equals_the_definition(spark, common_links):
    rng = random.Random(9)
    parts = ["tokenization", "naïve", "don't", "1234567", "中文字", "\U0001f600", "é", "x" * 70, "<|endoftext|>", "<s>", "...", "()", "a\tb", "end\n", "\n\n", "", "", " ", "ﬁ", "\x00", "\r"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(1, 25)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "a piece mark ▁ is lost"), (104, "   lead and trail  ")]
    rows += [(200 + i, "the same text again") for i in range(30)] + [(200, "the same text again")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, link string")
    got = align_tokenizers(docs, *FILES, common_links=common_links).collect()
    assert got[0].__fields__ == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got)) == sorted((i, *r) for (i, _), r in zip(rows, plain(rows), strict=True))


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
