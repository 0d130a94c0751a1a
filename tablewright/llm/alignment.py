"""How two tokenizers cut the same texts: shared boundaries, linked tokens and how usual each link is."""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bpe import SPLIT
from tablewright.llm.words import slices
from tablewright.storage import stored

# Neither tokenizer joins anything across the place before a space that follows another character than white space.
WORD_START = re.compile(r"(?<=\S)(?= )")
CACHED_WORDS = 200_000
SLICE = 1 << 19  # bytes of text, or links, that are worked on at a time


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Cut:
    """The tokens of several texts: per text how many there are, the digest of its groups, and all links in order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    a: np.ndarray
    b: np.ndarray


class Aligner:
    """Two loaded tokenizers, with the tokens of the words met so far."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        characters = byte_characters()
        vocabulary = json.loads(byte_bpe)["model"]["vocab"]
        special = {t["id"] for t in json.loads(byte_bpe).get("added_tokens", [])}
        ranks = {bytes(characters[c] for c in name): i for name, i in vocabulary.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(data) for data in ranks]
        self.sizes_b = np.array([len(data) for data in self.b_bytes])
        # How an id is written inside a group and at the end of its side of a group.
        self.written = [f"{i}{end}".encode() for ends, n in ((",|", len(self.sizes_a)), (",;", len(self.sizes_b))) for i in range(n) for end in ends]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}  # ids as 32-bit integers

    def learn(self, words: list[str]) -> None:
        """Tokenise words that begin with a space, which B adds itself. One that B doesn't rebuild has no tokens; A rebuilds all."""
        space = [self.b.piece_to_id("▁")]  # a lone space has no text for B
        for word, b in zip(words, self.b.encode([w[1:] for w in words], num_threads=1), strict=True):
            b = b or space
            same = b"".join([self.b_bytes[i] for i in b]) == word.encode()
            self.known[word] = (array("i", self.a.encode_ordinary(word)).tobytes(), array("i", b).tobytes()) if same else None

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both tokenizers for all texts in a row, and the bytes that each text has in them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [WORD_START.split(" " + text) for text in texts]
        self.learn([w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.known])
        found = [[self.known[w] for w in words] for words in split]
        sound = [None not in words for words in found]
        flat = [w for words, good in zip(found, sound, strict=True) if good for w in words]
        a, b = (np.frombuffer(b"".join([w[side] for w in flat]), np.int32).astype(np.int64) for side in (0, 1))
        return a, b, np.array([1 + len(t.encode()) if good else 0 for t, good in zip(texts, sound, strict=True)], np.int64)

    def cut(self, texts: list[str]) -> Cut:
        """Align the texts: tokens of both sides end together between groups, and are linked where they overlap."""
        a, b, sizes = self.tokens(texts)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last = np.searchsorted(ends_b, ends_a)  # the last token of b that overlaps each one of a
        closed_a, closed_b = (ends_b[last] == ends_a if len(a) else np.zeros(0, bool)), np.zeros(len(b), bool)
        closed_b[last[closed_a]] = True
        first = np.concatenate([[0], (last + closed_a)[:-1]])[:len(a)]
        links = last - first + 1
        total = np.concatenate([[0], np.cumsum(links)])
        b_of_link = np.arange(total[-1]) + np.repeat(first - total[:-1], links)

        group_ends_a, group_ends_b = np.flatnonzero(closed_a) + 1, np.flatnonzero(closed_b) + 1
        order = np.zeros(len(a) + len(b), np.int64)
        earlier = np.concatenate([[0], group_ends_b])
        order[np.arange(len(a)) + earlier[np.cumsum(closed_a) - closed_a]] = 2 * a + closed_a
        if len(b):
            order[np.arange(len(b)) + group_ends_a[np.cumsum(closed_b) - closed_b]] = 2 * (b + len(self.sizes_a)) + closed_b

        ends = np.cumsum(sizes)
        to_a, to_b = np.searchsorted(ends_a, ends, "right"), np.searchsorted(ends_b, ends, "right")
        counted = lambda n: np.diff(n, prepend=0)
        digests, at = [], 0
        for to in (to_a + to_b).tolist():
            groups = b"".join([self.written[i] for i in order[at:to].tolist()])
            digests.append(hashlib.sha256(groups[:-1]).hexdigest() if groups else "")
            at = to
        return Cut(counted(to_a), counted(to_b), counted(np.concatenate([[0], np.cumsum(closed_a)])[to_a]), counted(total[to_a]),
                   digests, np.repeat(a, links), b[b_of_link])


def aligned_texts(texts: DataFrame, byte_bpe: str, pieces: bytes) -> DataFrame:
    """Tokenise and align (text, copies): its digest, copies, sizes, the digest of its groups and its links.

    ``links`` holds the distinct linked pairs of ids, each as one 64-bit number, then how often each
    occurs in the text, compressed.
    """
    import zstandard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, packer = Aligner(byte_bpe, pieces), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                own = part["text"].to_pylist()
                cut = aligner.cut(own)
                codes = np.split(cut.a << 32 | cut.b, np.cumsum(cut.n_links)[:-1])
                yield pa.RecordBatch.from_pydict({
                    "digest": pa.array([hashlib.sha256(t.encode()).digest() for t in own], pa.binary()), "copies": part["copies"],
                    "n_a": cut.n_a, "n_b": cut.n_b, "n_groups": cut.n_groups, "n_links": cut.n_links, "groups_sha256": cut.digests,
                    "links": pa.array([packer.compress(np.concatenate(np.unique(c, return_counts=True)).tobytes()) for c in codes], pa.binary())})

    return texts.mapInArrow(run, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                 "groups_sha256 string, links binary")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A few texts at a time: their rows, every distinct link, how often it occurs, and where each text's links end."""
    import zstandard

    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        for part in slices(batch, "links", SLICE):
            halves = [np.frombuffer(reader.decompress(x), np.int64).reshape(2, -1) for x in part["links"].to_pylist()]
            codes, times = np.concatenate(halves, axis=1)
            yield part, codes, times, np.cumsum([h.shape[1] for h in halves])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n): how many links of all texts, copies counted, join the same two ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, times, ends in _links(batches):
            copies = times * np.repeat(batch["copies"].to_numpy(), np.diff(ends, prepend=0))
            order = np.argsort(codes)
            starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            if len(starts):
                yield pa.RecordBatch.from_pydict({"link": pa.array(codes[order[starts]]), "n": pa.array(np.add.reduceat(copies[order], starts))})

    parts = aligned.select("copies", "links").mapInArrow(run, "link long, n long")
    return parts.groupBy("link").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, common_links: int = 1_000_000) -> DataFrame:
    """Compare a byte-level BPE (A, a tokenizers file) with a piece model (B, a sentencepiece file) on every text.

    A's ids follow the order of its merges. A encodes a space and the text, B the text, to which it adds the space; special tokens are plain
    text. Byte offsets where tokens of both end cut the tokens into groups. Two tokens are linked if
    their bytes overlap; a link's count is how many links of the whole corpus join the same two ids. Returns per document
    doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of their B id),
    count_sum (over its links) and groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3``. A null or empty text, or one that a
    tokenizer doesn't rebuild, has zeros and ''. Repeated rows are each returned and counted; an empty
    table gives none; other columns are not read.

    Equal texts meet in a shuffle by the full text and are tokenised and aligned once. The
    ``common_links`` most frequent links are taken to the tasks; rarer ones are joined.
    """
    with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()
    texts = docs.where(F.octet_length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(aligned_texts(texts, *files), "aligned_texts")
    counts = stored(link_counts(aligned), "link_counts")
    b_id = F.col("link").bitwiseAND((1 << 32) - 1)
    best = stored(counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("best")), "best_links")  # one row per id of B
    rated = counts.join(F.broadcast(best), b_id == F.col("b")).select("link", "n", (F.col("n") == F.col("best")).alias("top"))
    common = rated.orderBy(F.desc("n"), "link").limit(common_links).toPandas().sort_values("link")
    # The last entry is no link; it stands for all that are not found.
    links, n, top = (np.append(common[c].to_numpy(), end) for c, end in (("link", np.int64(2**63 - 1)), ("n", 0), ("top", False)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, times, ends in _links(batches):
            at = np.searchsorted(links, codes)
            at[links[at] != codes] = len(links) - 1
            upto = lambda values: np.append(0, np.cumsum(values))[np.append(0, ends)]
            rare = at == len(links) - 1
            others = pa.StructArray.from_arrays([pa.array(codes[rare]), pa.array(times[rare])], ["link", "times"])
            yield pa.RecordBatch.from_pydict({
                "digest": batch["digest"], "n_best": np.diff(upto(times * top[at])), "count_sum": np.diff(upto(times * n[at])),
                "rare": pa.ListArray.from_arrays(pa.array(upto(rare), pa.int32()), others)})

    measured = stored(aligned.select("digest", "links").mapInArrow(
        measure, "digest binary, n_best long, count_sum long, rare array<struct<link:long,times:long>>"), "aligned_measures")
    others = (measured.select("digest", F.inline("rare")).join(rated, "link").groupBy("digest")
              .agg(F.sum(F.when(F.col("top"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    whole = stored(aligned.drop("links", "copies").join(measured.drop("rare"), "digest").join(others, "digest", "left").select(
        "digest", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256"), "aligned_results")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).join(whole, "digest", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
