"""Repeated passages: words in any run of 20 that also starts earlier in the corpus.

1. *Confirm phrases.*  Words have codes of one byte, so a phrase of ``PHRASE`` words is spelled by 8 bytes.
   Every run of ``WINDOW`` words is represented by one of its phrases, chosen by hash, so equal runs
   choose equal phrases.  Spellings that occur more than once in the corpus are confirmed; a run whose phrase isn't
   can't be repeated.
2. *Locate.*  Documents are dealt into blocks.  The spellings confirmed for a block are compiled
   into an Aho-Corasick automaton, and the codes of all documents of the block are streamed
   through it; it alone finds the phrases.  The runs around the hits are compared over the whole corpus by hash; the
   earliest start of each is its original.
3. *Remove.*  The blocks are streamed again, and the words of located runs that aren't originals go.

Blocks have bounded size, and a phrase or run counts once per block before it is shuffled, so a
passage found in most documents needs no more room than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.storage import saved
from partflow.llm.words import Words, mix64, powers, split_words
from partflow.tables import read_table

WINDOW, PHRASE = 20, 8
#: Text bytes that one automaton is built for.
BLOCK_BYTES = 8 << 20

_STEP = 0xD6E8FEB86659FD93


def run_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, where there is one."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(powers(_STEP + 2 * seed, length)):
        out += hashes[i:i + n] * factor
    return mix64(out + np.uint64(seed))


class Runs:
    """The runs of ``WINDOW`` words of a chunk of texts, and the phrase that represents each."""

    def __init__(self, words: Words) -> None:
        self.words = words
        self.hashes = words.hashes()
        self.codes = (self.hashes >> np.uint64(56)).astype(np.uint8)
        n = max(0, len(self.codes) - PHRASE + 1)
        self.phrases = np.zeros(n, dtype=np.uint64)  # spelled by the codes of their words, the first in the lowest byte
        for i in range(PHRASE):
            self.phrases |= self.codes[i:i + n].astype(np.uint64) << np.uint64(8 * i)
        text = words.text_of_word()
        self.starts = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:]) if len(text) >= WINDOW else np.empty(0, np.int64)
        # the least phrase hash within each run, with its place in the low bits: of equal phrases the first
        low = np.uint64((1 << len(self.phrases).bit_length()) - 1)
        least, width, need = (mix64(self.phrases) & ~low) | np.arange(len(self.phrases), dtype=np.uint64), 1, WINDOW - PHRASE + 1
        while width < need:
            step = min(width, need - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        self.phrase_at = (least[self.starts] & low).astype(np.int64) if len(self.starts) else np.empty(0, np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``phrase, block, n`` for the phrases that represent a run, counted per place in the texts."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for words in split_words(batch["text"]):
            runs = Runs(words)
            at = np.unique(runs.phrase_at)
            block = blocks[words.first_text + words.text_of_word()[at]]
            order = np.lexsort((block, runs.phrases[at]))
            phrase, block = runs.phrases[at][order], block[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (phrase[1:] != phrase[:-1]) | (block[1:] != block[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({"phrase": phrase[first].view(np.int64), "block": block[first],
                                              "n": np.diff(np.append(first, len(order))).astype(np.int32)})


def _located(docs: pa.Table, phrases: np.ndarray) -> Iterator[tuple[Runs, np.ndarray]]:
    """Runs of every chunk of ``docs``, and which of them hold one of ``phrases`` (spellings) by the automaton."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    spelled = np.unique(phrases).astype("<u8").tobytes().decode("latin-1")  # one character for each word
    for i in range(0, len(spelled), PHRASE):
        automaton.add_word(spelled[i:i + PHRASE])
    automaton.make_automaton()
    for words in split_words(docs["text"]):
        runs = Runs(words)
        hit = np.zeros(len(runs.codes), dtype=bool)
        if spelled and len(runs.starts):
            ends = np.fromiter((end for end, _ in automaton.iter(runs.codes.tobytes().decode("latin-1"))), dtype=np.int64)
            hit[ends - PHRASE + 1] = True
        yield runs, hit[runs.phrase_at]


def _run_starts(docs: pa.Table, side: pa.Table) -> pa.Table:
    """The earliest start in the block of every located run: ``run, check, doc_id, start``."""
    docs = docs.sort_by("doc_id")
    ids = docs["doc_id"].to_numpy()
    found = []
    for runs, located in _located(docs, side["phrase"].to_numpy().view(np.uint64)):
        starts = runs.starts[located]
        text = runs.words.text_of_word()[starts]
        check = run_hashes(runs.hashes, WINDOW, seed=1)[starts] >> np.uint64(32)
        found.append((run_hashes(runs.hashes, WINDOW)[starts], check.astype(np.uint32),
                      ids[runs.words.first_text + text], starts - runs.words.bounds[text]))
    run, check, doc, start = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 4
    _, first = np.unique(run, return_index=True)  # chunks are in order, so this is the earliest
    return pa.table({"run": run[first].astype(np.uint64).view(np.int64), "check": check[first].astype(np.uint32).view(np.int32),
                     "doc_id": doc[first], "start": start[first].astype(np.int32)})


def _without_repeats(docs: pa.Table, side: pa.Table) -> pa.Table:
    """Texts without the words of located runs that start earlier elsewhere."""
    docs = docs.sort_by("doc_id")
    ids = docs["doc_id"].to_numpy()
    kinds = side.filter(pc.is_null(side["start"]))["phrase"].to_numpy().view(np.uint64)
    originals = side.filter(pc.is_valid(side["start"])).sort_by([("phrase", "ascending"), ("start", "ascending")])
    doc_of, start_of = originals["phrase"].to_numpy(), originals["start"].to_numpy()
    rows: dict[str, list] = {"n_words": [], "n_removed": [], "text": []}
    for runs, located in _located(docs, kinds):
        words, bounds = runs.words, runs.words.bounds
        text = words.text_of_word()
        original = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(bounds) - 1):
            doc = ids[words.first_text + i]
            if words.first_text + i and ids[words.first_text + i - 1] == doc:
                continue  # of rows with equal ids the first holds the originals
            low, high = np.searchsorted(doc_of, [doc, doc + 1])
            own = start_of[low:high]
            original[bounds[i] + own[own < bounds[i + 1] - bounds[i]]] = True
        repeated = runs.starts[located & ~original[runs.starts]]
        cover = np.zeros(len(text) + 1, dtype=np.int64)
        cover[repeated] += 1
        cover[repeated + WINDOW] -= 1
        kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
        more = np.zeros(len(kept), dtype=np.int64)  # a blank follows unless the text's last kept word
        more[:-1] = text[kept[1:]] == text[kept[:-1]]
        data = words.data.copy()
        data[words.ends[kept[more == 1]]] = 0x20
        edge = np.zeros(len(data) + 2, dtype=np.int64)
        np.add.at(edge, words.starts[kept], 1)
        np.add.at(edge, words.ends[kept] + more, -1)
        mask = np.cumsum(edge)[:len(data)] > 0
        out, size = data[mask].tobytes(), np.concatenate([[0], np.cumsum(mask)])
        n_kept = np.bincount(text[kept], minlength=len(bounds) - 1)
        lengths = np.bincount(text[kept], weights=(words.ends - words.starts)[kept] + more, minlength=len(bounds) - 1)
        ends = np.cumsum(lengths).astype(np.int64)
        assert ends[-1] == size[-1]
        rows["n_words"] += words.counts.tolist()
        rows["n_removed"] += (words.counts - n_kept).tolist()
        rows["text"] += [out[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist())]
    return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(rows["n_words"], pa.int64()),
                     "n_removed": pa.array(rows["n_removed"], pa.int64()), "text": pa.array(rows["text"], pa.binary())})


def _digests(docs: pa.Table, side: pa.Table) -> pa.Table:
    table = _without_repeats(docs, side)
    hashed = [hashlib.sha256(x).hexdigest() for x in table["text"].to_pylist()]
    return table.drop_columns("text").append_column("kept_sha256", pa.array(hashed, pa.string()))


def _texts(docs: pa.Table, side: pa.Table) -> pa.Table:
    table = _without_repeats(docs, side)
    return table.set_column(3, "text", table["text"].cast(pa.string()))


def remove_repeats(docs: DataFrame, digests: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for ``docs`` (``doc_id``, ``text``): the kept words, joined by one blank.

    Of equal runs the one in the smallest ``doc_id``, at the first word, stays.  Null texts have no
    words; texts under 20 words lose none.  ``doc_id`` should be unique: of rows with equal ids one keeps the
    originals.  With ``digests``, ``kept_sha256`` (hex, of the UTF-8 text) takes the place of ``text``."""
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    dealt = docs.select(block.alias("block"), "doc_id", "text")
    counted = dealt.select("block", "text").mapInArrow(_phrases, "phrase long, block int, n int")
    confirmed = saved(counted.withColumn("total", F.expr("sum(n) OVER (PARTITION BY phrase)"))
                      .where("total > 1").select("phrase", "block").distinct(), "phrases")
    by_block = dealt.groupBy("block")
    starts = by_block.cogroup(confirmed.groupBy("block")).applyInArrow(
        lambda a, b: _run_starts(a, b), "run long, check int, doc_id long, start int")
    originals = (starts.groupBy("run", "check").agg(F.min(F.struct("doc_id", "start")).alias("at"))
                 .select(F.col("at.doc_id").alias("phrase"), F.pmod(F.xxhash64("at.doc_id"), F.lit(blocks)).cast("int").alias("block"),
                         F.col("at.start").alias("start")))
    side = confirmed.withColumn("start", F.lit(None).cast("int")).unionByName(originals)
    last = "kept_sha256 string" if digests else "text string"
    finish = _digests if digests else _texts
    return by_block.cogroup(side.groupBy("block")).applyInArrow(
        lambda a, b: finish(a, b), f"doc_id long, n_words long, n_removed long, {last}")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated passages, as counts and a digest of the kept words."""
    return remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"), digests=True)
