"""Document fingerprints: invertible Bloom lookup tables of paragraph digests.

A text is cut into pieces: at line ends and, within a long paragraph, after words chosen by
their hash, so an edit changes only the pieces it touches.  Every digest is added to three
cells that each hold a count, a sum of digests and a sum of checks.  Subtracting two
tables cancels what the texts share.  A cell left with a single digest gives it away; taking it
out of its other cells uncovers more, until all differing digests are known.  When cells
run out before that, the tables are built again at twice the size.

All texts of a batch are built and peeled together as NumPy arrays.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.words import mix64, powers, split_words
from partflow.tables import read_table

#: Cells of a fingerprint, a multiple of three.
CELLS = 12
#: Mean number of words of a piece within one paragraph.
PIECE_WORDS = 8
#: Text bytes that are held in memory at a time.
GROUP_BYTES = 8 << 20

_STEP = 0xD1342543DE82EF95


def piece_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all texts' pieces and the text of each; a repeated piece gets a new digest each time."""
    digests, of = [], []
    for words in split_words(texts):
        if not len(words.starts):
            continue
        hashed, text = words.hashes(), words.text_of_word()
        breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
        last = hashed % np.uint64(PIECE_WORDS) == 0
        last[:-1] |= (text[1:] != text[:-1]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
        last[-1] = True
        ends = np.flatnonzero(last) + 1
        starts = np.concatenate([[0], ends[:-1]])
        up, down = powers(_STEP, len(hashed)), powers(pow(_STEP, -1, 1 << 64), len(hashed))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * up)])
        digests.append(mix64((sums[ends] - sums[starts]) * down[starts]))
        of.append(text[starts] + words.first_text)
    if not digests:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    digest, of = np.concatenate(digests), np.concatenate(of)
    order = np.lexsort((digest, of))
    digest, of = digest[order], of[order]
    new = np.ones(len(digest), dtype=bool)
    new[1:] = (digest[1:] != digest[:-1]) | (of[1:] != of[:-1])
    at = np.arange(len(digest))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth > 0, mix64(digest + nth.astype(np.uint64)), digest), of


def _cells_of(digests: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of every digest, one in each third of the table."""
    third = np.uint64(cells // 3)
    return np.stack([mix64(digests + np.uint64(i * 1000003 + cells)) % third + np.uint64(i) * third
                     for i in range(3)]).astype(np.int64)


class Tables:
    """Lookup tables of ``n`` texts: per cell a count, a sum of digests and a sum of their checks."""

    def __init__(self, n: int, cells: int) -> None:
        self.cells = cells
        self.count, self.total, self.check = (np.zeros(n * cells, dtype=t) for t in (np.int64, np.uint64, np.uint64))

    def add(self, digests: np.ndarray, of: np.ndarray, signs: np.ndarray) -> None:
        at = (of * self.cells + _cells_of(digests, self.cells)).ravel()
        by = signs.astype(np.uint64)  # -1 wraps to 2**64 - 1, so sums subtract
        np.add.at(self.count, at, np.tile(signs, 3))
        np.add.at(self.total, at, np.tile(digests * by, 3))
        np.add.at(self.check, at, np.tile(mix64(digests) * by, 3))

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of digests recovered for each text, and whether nothing is left."""
        n = len(self.count) // self.cells
        found = np.zeros(n, dtype=np.int64)
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            signs = self.count[at]
            by = signs.astype(np.uint64)
            digests = self.total[at] * by
            single = mix64(digests) == self.check[at] * by
            at, signs, digests = at[single], signs[single], digests[single]
            if not len(at):
                break
            of = at // self.cells
            order = np.lexsort((digests, of))
            first = np.ones(len(order), dtype=bool)
            first[1:] = (digests[order][1:] != digests[order][:-1]) | (of[order][1:] != of[order][:-1])
            pick = order[first]
            found += np.bincount(of[pick], minlength=n)
            self.add(digests[pick], of[pick], -signs[pick])
        left = (self.count != 0) | (self.total != 0) | (self.check != 0)
        return found, ~left.reshape(n, self.cells).any(axis=1)


def fingerprints(digests: np.ndarray, of: np.ndarray, n: int) -> list[str]:
    """Printable tables of ``CELLS`` cells for ``n`` texts."""
    tables = Tables(n, CELLS)
    tables.add(digests, of, np.ones(len(digests), dtype=np.int64))
    raw = np.concatenate([x.astype(t).reshape(n, CELLS).view(np.uint8).reshape(n, -1) for x, t in (
        (tables.count, np.int32), (tables.total, np.uint64), (tables.check, np.uint32))], axis=1)
    return [base64.b64encode(x.tobytes()).decode() for x in raw]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """For each of ``n`` pairs of texts, the share of both texts' pieces that the other has too.

    ``a`` and ``b`` hold digests and the pair of each.  Pairs without any piece are alike."""
    differing, open_pairs, cells = np.zeros(n, dtype=np.int64), np.arange(n), CELLS
    while len(open_pairs):
        place = np.full(n, -1)
        place[open_pairs] = np.arange(len(open_pairs))
        tables = Tables(len(open_pairs), cells)
        for (digests, of), sign in ((a, 1), (b, -1)):
            own = place[of] >= 0
            tables.add(digests[own], place[of][own], np.full(int(own.sum()), sign, dtype=np.int64))
        found, whole = tables.peel()
        differing[open_pairs[whole]] = found[whole]
        open_pairs, cells = open_pairs[~whole], cells * 2
    pieces = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    return 1 - differing / np.maximum(1, pieces)


def _compare(table: pa.Table) -> pa.Table:
    """Sketches of a run of documents, each edited with the start of the one after it."""
    own = table.filter(pa.compute.equal(table["guest"], 0)).sort_by([("doc_id", "descending"), ("tie", "ascending")])
    guests = table.filter(pa.compute.equal(table["guest"], 1)).sort_by([("doc_id", "descending"), ("tie", "ascending")])
    texts = [x or "" for x in own["text"].to_pylist()]
    n = len(texts)
    following = texts[1:] + [(guests["text"][0].as_py() or "") if len(guests) else texts[0]] if n else []
    edited = []
    for text, other in zip(texts, following):
        cut = len(text) // 3
        edited.append(text[:len(text) - cut] + other[:cut])
    of_own, of_edited = piece_digests(pa.array(texts, pa.large_string())), piece_digests(pa.array(edited, pa.large_string()))
    of_next = piece_digests(pa.array(following, pa.large_string()))
    return pa.table({
        "doc_id": own["doc_id"], "n_chars": pa.array([len(x) for x in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        "fingerprint": pa.array(fingerprints(*of_own, n), pa.string()),
        "edited_fingerprint": pa.array(fingerprints(*of_edited, n), pa.string()),
        "near_edited": likeness(of_own, of_edited, n), "near_next": likeness(of_own, of_next, n)})


SKETCH_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Sketch every text of ``docs`` (``doc_id``, ``text``) and compare it with an edited version and its neighbour.

    Documents follow each other by descending ``doc_id``, the last by the first; the edit replaces the
    last third of the text with the start of the next one.  Null reads as empty; rows with
    equal ids follow each other by the hash of their text.  Texts are shuffled once, in runs of
    neighbours of about ``group_bytes``; the first document of a run is also sent to the run before it."""
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = max(1, -(-size // group_bytes))
    steps = [i / runs for i in range(1, runs)]
    cuts = np.unique(docs.agg(F.percentile_approx("doc_id", steps, 100 * runs)).first()[0] or [] if steps else []).astype(np.int64)

    @F.arrow_udf("int")
    def run_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)), pa.int32())

    placed = docs.withColumn("run", run_of("doc_id"))
    heads = [tuple(r) for r in placed.groupBy("run").agg(F.max("doc_id")).sort("run").collect()]
    # runs are in ascending order, so the document after a run's last is the head of the run below
    hosts = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    known = np.array(sorted(hosts), dtype=np.int64)
    host = np.array([hosts[x] for x in known.tolist()], dtype=np.int32)

    @F.arrow_udf("int")
    def host_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        return pa.array(host[at], pa.int32(), mask=known[at] != ids)

    stays = F.struct(F.col("run"), F.lit(0).alias("guest"))
    visits = F.struct(F.col("host").alias("run"), F.lit(1).alias("guest"))
    sent = placed.withColumn("host", host_of("doc_id")).select(
        "doc_id", "text", F.inline(F.filter(F.array(stays, visits), lambda x: x["run"].isNotNull())))
    return (sent.withColumn("tie", F.xxhash64("text")).groupBy("run").applyInArrow(_compare, SKETCH_COLUMNS))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with how alike they are."""
    return compare_with_edits(read_table(spark, tables_dir, "documents", "doc_id", "text"))
