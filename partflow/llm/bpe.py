"""Byte-level BPE encoding and decoding with recursive SQL.

Every task hands the distinct words of its texts to an in-process DuckDB.  There a recursive
query joins neighbouring tokens to the merge table and contracts each word's leftmost pair of
minimum rank, until no word has a pair left to merge.  An ordered aggregation over the
tokens' bytes decodes.  Texts are then put together from their words.

Encoded words stay in the worker's database, so the next task on it starts with them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.words import text_bytes, text_chunks
from partflow.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: White space by Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabulary's texts are split before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A blank between two other characters always starts a new match of SPLIT.
BETWEEN = rf"(?<=[^{SPACE}]) (?=[^{SPACE}])"

SLICE_BYTES = 1 << 20
#: Encoded words that a worker keeps.  Beyond it the later half goes: frequent words come early.
KEPT_WORDS = 600_000

ENCODE_WORDS = """
WITH RECURSIVE parts(word, tokens, ranks, best) AS (
  SELECT word, tokens, ranks, list_min(ranks) FROM new_words
  UNION ALL
  SELECT word, tokens, ranks, list_min(ranks) FROM (
    SELECT word, tokens[:place - 1] || [best] || tokens[place + 2:] AS tokens,
           CASE WHEN place > 1 THEN ranks[:place - 2] || [coalesce(l.merged, {none})] ELSE []::INT[] END
             || [coalesce(r.merged, {none})] || ranks[place + 2:] AS ranks
    FROM (SELECT *, list_position(ranks, best) AS place FROM parts WHERE best < {none})
    LEFT JOIN merges l ON l.pair = CASE WHEN place > 1 THEN tokens[place - 1]::BIGINT END * {none} + best
    LEFT JOIN merges r ON r.pair = best::BIGINT * {none} + tokens[place + 2])
)
SELECT word, tokens FROM parts WHERE best = {none}
"""
DECODE_WORDS = """
SELECT word, decode(unhex(string_agg(digits, '' ORDER BY place))) AS decoded
FROM (SELECT word, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM encoded)
JOIN vocabulary USING (token) GROUP BY word
"""


class WordCodec:
    """Encodes words with the ranks of a ``.tiktoken`` file, in the worker's DuckDB."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        #: Above every token, so it stands for "no merge" and separates the tokens of a pair.
        self.none = 1 << max(self.ids.values()).bit_length()
        self.bytes = np.array([self.ids[bytes([i])] for i in range(256)], dtype=np.int32)
        self.db = duckdb.default_connection().cursor()
        schema = "bpe_" + hashlib.sha256(ranks).hexdigest()[:16]
        new = not self.db.execute("SELECT 1 FROM duckdb_schemas() WHERE schema_name = ?", [schema]).fetchall()
        self.db.execute(f"SET threads = 1; CREATE SCHEMA IF NOT EXISTS {schema}; USE {schema}")
        if new:
            self._load_tables()
        pairs = self.db.execute("SELECT a, b, merged FROM byte_pairs").fetchnumpy()
        self.pairs = np.full((256, 256), self.none, dtype=np.int32)
        self.pairs[pairs["a"], pairs["b"]] = pairs["merged"]

    def _load_tables(self) -> None:
        halves = [(self.ids[t[:i]], self.ids[t[i:]], merged) for t, merged in self.ids.items()
                  for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        a, b, merged = np.array(halves, dtype=np.int64).reshape(-1, 3).T
        byte_of = {int(t): i for i, t in enumerate(self.bytes)}
        single = [(byte_of[x], byte_of[y], z) for x, y, z in halves if x in byte_of and y in byte_of]
        tables = {
            "merges": pa.table({"pair": a * self.none + b, "merged": merged.astype(np.int32)}),
            "byte_pairs": pa.table(dict(zip(("a", "b", "merged"), np.array(single, dtype=np.int64).reshape(-1, 3).T))),
            "vocabulary": pa.table({"token": pa.array(self.ids.values(), pa.int32()),
                                    "digits": [t.hex() for t in self.ids]}),
            "known": pa.table({"text": pa.array([], pa.string()), "ids": pa.array([], pa.string()),
                               "decoded": pa.array([], pa.string())})}
        for name, table in tables.items():
            self.db.register("loaded", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")

    def encode(self, words: list[str]) -> dict[str, tuple[str, str]]:
        """For each of the distinct ``words``: its ids, joined by commas, and the text they decode to."""
        self.db.register("asked", pa.table({"text": pa.array(words, pa.string())}))
        done = {t: (i, d) for t, i, d in self.db.execute(
            "SELECT text, ids, decoded FROM asked JOIN known USING (text)").fetchall()}
        new = [w for w in words if w not in done]
        if new:
            raw = [w.encode() for w in new]
            # a word that is a token itself is not merged up to, it is looked up
            whole = [i for i, w in enumerate(raw) if w in self.ids]
            rest = [i for i, w in enumerate(raw) if w not in self.ids]
            self.db.register("new_words", self._as_lists(rest, [raw[i] for i in rest]))
            self.db.register("whole_words", pa.table({
                "word": pa.array(whole, pa.int32()),
                "tokens": pa.array([[self.ids[raw[i]]] for i in whole], pa.list_(pa.int32()))}))
            self.db.execute("CREATE OR REPLACE TEMP TABLE encoded AS " + ENCODE_WORDS.format(none=self.none)
                            + " UNION ALL SELECT word, tokens FROM whole_words")
            self.db.register("texts", pa.table({"word": np.arange(len(new), dtype=np.int32), "text": pa.array(new, pa.string())}))
            self.db.execute(f"""CREATE OR REPLACE TEMP TABLE fresh AS SELECT text, array_to_string(tokens, ',') AS ids, decoded
                                FROM ({DECODE_WORDS}) JOIN encoded USING (word) JOIN texts USING (word)""")
            if self.db.execute("SELECT count(*) FROM known").fetchall()[0][0] + len(new) > KEPT_WORDS:
                # a new table, since deleted rows would keep their memory
                self.db.execute(f"CREATE OR REPLACE TABLE known AS SELECT * FROM known WHERE rowid < {KEPT_WORDS // 2}")
            self.db.execute("INSERT INTO known SELECT * FROM fresh")
            done |= {t: (i, d) for t, i, d in self.db.execute("SELECT * FROM fresh").fetchall()}
        return done

    def _as_lists(self, numbers: list[int], words: list[bytes]) -> pa.Table:
        """Every word's bytes as tokens, and the rank of each with the token after it."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        ranks = np.full(len(data), self.none, dtype=np.int32)
        ranks[:-1] = self.pairs[data[:-1], data[1:]]
        ranks[ends - 1] = self.none
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pa.table({"word": pa.array(numbers, pa.int32()),
                         "tokens": pa.ListArray.from_arrays(offsets, pa.array(self.bytes[data])),
                         "ranks": pa.ListArray.from_arrays(offsets, pa.array(ranks))})


class TextCodec:
    """Encodes texts from pieces between single blanks.

    Pieces are kept for one call only.  Most differ from text to text, so keeping them for a whole task would take
    more memory than its texts; their words are in the worker's database."""

    def __init__(self, ranks: bytes) -> None:
        self.words = WordCodec(ranks)
        self.split, self.between = regex.compile(SPLIT), regex.compile(BETWEEN)

    def _words(self, piece: str) -> list[str]:
        """The matches of SPLIT in a piece that follows a blank."""
        return [" " + piece] if piece.isascii() and piece.isalpha() else self.split.findall(" " + piece)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """The ids of each text, joined by commas, and the text they decode to."""
        pieces = [t.split(" ") for t in texts]
        distinct = set().union(*pieces)
        uneven = {p for p in distinct if not p or p[0].isspace() or p[-1].isspace()}
        if uneven:  # several blanks in a row: split these texts where it is safe
            pieces = [p if uneven.isdisjoint(p) else self.between.split(t) for p, t in zip(pieces, texts)]
        # pieces at the start of a text, and pieces that follow a blank
        first = {p: self.split.findall(p) for p in {p[0] for p in pieces}}
        later = {p: self._words(p) for p in set().union(*(p[1:] for p in pieces))}
        codes = self.words.encode(list({w for known in (first, later) for part in known.values() for w in part}))
        for known in (first, later):
            for piece, part in known.items():
                both = [codes[w] for w in part]
                known[piece] = both[0] if len(both) == 1 else (",".join([b[0] for b in both]), "".join([b[1] for b in both]))
        for p in pieces:
            found = [first[p[0]], *map(later.__getitem__, p[1:])]
            yield ",".join([c[0] for c in found if c[0]]), "".join([c[1] for c in found])


def with_tokens(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``tokens``: the ids of each text (``ids``, an array) and the text they decode to
    (``decoded``).  ``rank_file`` is read here and sent to the executors.  Null reads as empty."""
    codes = _coded(docs, rank_file, text, "struct<ids:array<int>,decoded:string>", lambda ids, decoded: (
        {"ids": [int(x) for x in ids.split(",")] if ids else [], "decoded": decoded}))
    return docs.withColumn("tokens", codes)


def _coded(docs: DataFrame, rank_file: str, text: str, kind: str, as_row) -> F.Column:
    with open(rank_file, "rb") as file:
        ranks = file.read()
    arrow = {"struct<ids:array<int>,decoded:string>": pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]),
             DIGEST: pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])}[kind]

    @F.arrow_udf(kind)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TextCodec(ranks)
        for batch in batches:
            _, offsets = text_bytes(batch)
            rows: list = []
            for i, j in text_chunks(offsets, SLICE_BYTES):
                texts = [x or "" for x in batch[i:j].to_pylist()]
                rows += [as_row(ids, decoded) for ids, decoded in codec.encode(texts)]
            yield pa.array(rows, arrow)

    return code(F.col(text))


DIGEST = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def _digest(ids: str, decoded: str) -> dict:
    return {"n_tokens": ids.count(",") + 1 if ids else 0, "ids_sha256": hashlib.sha256(ids.encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs`` (``doc_id``, ``text``)."""
    coded = docs.select("doc_id", _coded(docs, rank_file, "text", DIGEST, _digest).alias("code"))
    return coded.select("doc_id", "code.*")


def default_rank_file() -> str:
    """The vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; returns digests of both."""
    return token_digests(read_table(spark, tables_dir, "documents", "doc_id", "text"), default_rank_file())
