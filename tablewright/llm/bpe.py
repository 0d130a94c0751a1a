"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark tasks.

Spark deals out the documents; each task keeps a small in-memory DuckDB with the
merge table and the words it has met, encodes the new words of a slice of texts
in one recursive query, and puts the ids of every text together in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.words import slices

# The split pattern of the rank files, and a form of it without look-ahead that gives the
# same pieces wherever no run of white space precedes a word.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = r"\t-\r \x{85}\p{Z}"
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + WHITE + r"\p{L}\p{N}]+|[" + WHITE + "]+"
SPACED = f"[{WHITE}][{WHITE}]+[^{WHITE}]"

# k holds a word's number in the upper and a token's place in the lower 32 bits, next the following
# token's k, and g the part of the word. Each step contracts, in every part, the pair of least rank at
# all its places, from the left. That equals one place at a time: a token that holds the new one and
# has a lower rank would have been contracted before. A part without a pair leaves.
MERGE_PARTS = """
WITH RECURSIVE t AS (
  SELECT k, k + 1 AS next, g, id, true AS live FROM parts
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT a.g, a.k, a.next, n.next AS after, m.id
     FROM t a JOIN t n ON n.k = a.next AND n.g = a.g JOIN merges m ON m.pair = (a.id << 32) | n.id WHERE a.live AND n.live),
   best AS MATERIALIZED (SELECT g, min(id) AS id FROM pairs GROUP BY g),
   places AS (SELECT pairs.*, lag(next, 1, -1) OVER (ORDER BY k) <> k AS apart FROM pairs JOIN best USING (g, id)),
   runs AS (SELECT *, sum(apart::INT) OVER (ORDER BY k) AS run FROM places),
   chosen AS MATERIALIZED (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY k) % 2 = 1)
   SELECT t.k, coalesce(c.after, t.next), t.g, coalesce(c.id, t.id), best.g IS NOT NULL
   FROM t LEFT JOIN best USING (g) LEFT JOIN chosen c ON c.k = t.k
   WHERE t.live AND t.k NOT IN (SELECT next FROM chosen)))
SELECT g, id FROM t WHERE NOT live ORDER BY k
"""
# The same for short parts, one place a step: k holds a part's number and the token's place in it, so the
# following token's k is one more, and places behind a contraction move up.
MERGE_SHORT_PARTS = """
WITH RECURSIVE t AS (
  SELECT k, id, true AS live FROM parts
  UNION ALL
  (WITH best AS MATERIALIZED (
     SELECT a.k >> 32 AS g, min((m.id << 32) | (a.k & 4294967295)) AS b
     FROM t a JOIN t n ON n.k = a.k + 1 JOIN merges m ON m.pair = (a.id << 32) | n.id WHERE a.live AND n.live GROUP BY 1)
   SELECT t.k - (b IS NOT NULL AND (t.k & 4294967295) > (b & 4294967295))::INT,
     CASE WHEN (t.k & 4294967295) = (b & 4294967295) THEN b >> 32 ELSE id END, b IS NOT NULL
   FROM t LEFT JOIN best ON best.g = t.k >> 32
   WHERE t.live AND (b IS NULL OR (t.k & 4294967295) <> (b & 4294967295) + 1)))
SELECT k >> 32 AS g, id FROM t WHERE NOT live ORDER BY k
"""
DECODE = """
SELECT r, string_agg(latin, '' ORDER BY p) AS latin FROM coded JOIN vocab USING (id) GROUP BY r
"""
KNOWN_WORDS = 1_000_000
LONG_PART = 64  # bytes from which a part is worth a search for every token in it
MERGED_BYTES = 1 << 19  # bytes of whole parts that one query merges


class Codec:
    """One task's DuckDB with a rank file's merge table. ``ranks``: lines of base64 token and rank."""

    def __init__(self, ranks: bytes):
        import duckdb

        rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        pairs = [((rank[t[:i]] << 32) | rank[t[i:]], n) for t, n in rank.items()
                 for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "450MB", "temp_directory": ""})
        self.db.execute("SET preserve_insertion_order = false")
        self._table("merges", pair=pa.array([p for p, _ in pairs], pa.int64()),
                    id=pa.array([n for _, n in pairs], pa.int64()))
        self._table("vocab", id=pa.array(list(rank.values()), pa.int64()), b=pa.array(list(rank), pa.binary()),
                    latin=pa.array([t.decode("latin-1") for t in rank]))
        self.byte_ids = np.array([rank[bytes([b])] for b in range(256)])
        self.joined = np.zeros((256, 256), bool)  # whether two bytes are neighbours in some token
        for token in rank:
            self.joined[list(token[:-1]), list(token[1:])] = True
        self.tokens = [t.decode("latin-1") for t in rank if len(t) > 1]
        self.finder = None
        self._forget()

    def _forget(self) -> None:
        """Begin with no known words: a word's ids are ids[starts[code]:starts[code + 1]]."""
        self.db.execute("CREATE OR REPLACE TABLE known (word VARCHAR, code BIGINT)")
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _apart(self, part: bytes) -> np.ndarray:
        """For every byte of ``part``, whether no token in it holds both that byte and the one before."""
        import ahocorasick

        if not self.finder:
            self.finder = ahocorasick.Automaton()
            for token in self.tokens:
                self.finder.add_word(token, len(token))
            self.finder.make_automaton()
        found = np.array(list(self.finder.iter(part.decode("latin-1"))), np.int64).reshape(-1, 2)
        inside = (np.bincount(found[:, 0] - found[:, 1] + 2, minlength=len(part) + 1)
                  - np.bincount(found[:, 0] + 1, minlength=len(part) + 1))
        return np.cumsum(inside)[:-1] == 0

    def _merge(self, numbers: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word number and id of every token of ``words``, in order.

        No token crosses a place that no token of the vocabulary spans, so words are cut there first.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        keys = (np.repeat(numbers, sizes) << 32) | (np.arange(len(data)) - np.repeat(starts, sizes))
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        cut[starts] = True
        edges = np.append(np.flatnonzero(cut), len(data))
        for i in np.flatnonzero(np.diff(edges) >= LONG_PART):
            cut[edges[i]:edges[i + 1]] |= self._apart(data[edges[i]:edges[i + 1]].tobytes())
        edges = np.flatnonzero(cut)
        sizes = np.diff(np.append(edges, len(data)))
        number = np.cumsum(cut) - 1
        long = sizes[number] >= LONG_PART
        ids = self.byte_ids[data]
        place = (number << 32) | (np.arange(len(data)) - edges[number])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for rows, k, query in ((np.flatnonzero(~long), place, MERGE_SHORT_PARTS), (np.flatnonzero(long), keys, MERGE_PARTS)):
            begins, at = np.flatnonzero(np.diff(number[rows], prepend=-1)), 0
            while at < len(rows):
                after = np.searchsorted(begins, at + MERGED_BYTES)
                to = begins[after] if after < len(begins) else len(rows)
                now = rows[at:to]
                self._table("parts", k=pa.array(k[now]), g=pa.array(number[now]), id=pa.array(ids[now]))
                merged = self.db.sql(query).fetchnumpy()
                found.append((merged["g"], merged["id"]))
                at = to
        parts, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(parts, kind="stable")
        word = np.repeat(numbers, [len(x) for x in words])[edges]
        return word[parts[order]], ids[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        import regex

        self._table("texts", r=pa.array(range(len(texts)), pa.int64()), text=texts)
        self.db.execute("CREATE OR REPLACE TEMP TABLE pieces AS SELECT r, unnest(w) AS word, "
                        "generate_subscripts(w, 1) AS p FROM (SELECT r, regexp_extract_all(text, $split) AS w "
                        "FROM texts WHERE text <> '' AND NOT regexp_matches(text, $spaced))",
                        {"split": PLAIN_SPLIT, "spaced": SPACED})
        spaced = self.db.execute("SELECT r, text FROM texts WHERE regexp_matches(text, $1)", [SPACED]).fetchall()
        for r, text in spaced:
            words = regex.findall(SPLIT, text)
            self._table("more", word=pa.array(words, pa.string()), p=pa.array(range(1, len(words) + 1), pa.int64()))
            self.db.execute(f"INSERT INTO pieces SELECT {r}, word, p FROM more")
        if len(self.starts) > KNOWN_WORDS:
            self._forget()
        self.db.execute("CREATE OR REPLACE TEMP TABLE unseen AS SELECT word, row_number() OVER () - 1 AS w, "
                        "encode(word) AS b FROM (SELECT DISTINCT word FROM pieces ANTI JOIN known USING (word))")
        whole = self.db.sql("SELECT w, id FROM unseen JOIN vocab USING (b)").fetchnumpy()
        fresh = self.db.sql("SELECT w, b FROM unseen ANTI JOIN vocab USING (b) ORDER BY w").to_arrow_table()
        w, ids = self._merge(fresh["w"].to_numpy(), fresh["b"].to_pylist())
        w, ids = np.concatenate([whole["w"], w]), np.concatenate([whole["id"], ids])
        new = len(whole["w"]) + len(fresh)
        self.db.execute("INSERT INTO known SELECT word, w + $1 FROM unseen", [len(self.starts) - 1])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(w, minlength=new))])
        self.ids = np.concatenate([self.ids, ids[np.argsort(w, kind="stable")].astype(np.int32)])
        found = self.db.sql("SELECT r, code FROM pieces JOIN known USING (word) ORDER BY r, p").fetchnumpy()
        first, size = self.starts[found["code"]], np.diff(self.starts)[found["code"]]
        ends = np.cumsum(size)
        flat = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.searchsorted(found["r"], np.arange(1, len(texts)))]
        return np.split(flat.astype(np.uint32), bounds) if len(texts) else []

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each row of token ids stands for."""
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
        self._table("coded", r=pa.array(np.repeat(np.arange(len(ids)), [len(x) for x in ids])),
                    p=pa.array(np.arange(len(flat))), id=pa.array(flat))
        out = [b""] * len(ids)
        for r, text in self.db.execute(DECODE).fetchall():
            out[r] = text.encode("latin-1")
        return out


_codecs: dict[str, Codec] = {}


def codec(ranks: bytes) -> Codec:
    """The codec of a rank file, kept while the Python worker lives."""
    name = hashlib.sha256(ranks).hexdigest()
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(ranks)
    return _codecs[name]


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of about a megabyte; the folder defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again, and report both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded bytes) and, if ``ids``, the ids. A null
    text counts as empty: no tokens. Repeated rows are encoded each; an empty table
    gives no rows; other columns are not read.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                coder = codec(ranks)
                coded = coder.encode(part.column("text"))
                plain = coder.decode(coded)
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(map(len, coded), pa.int64()),
                           "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in coded]),
                           "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in plain])}
                if ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in coded], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)
