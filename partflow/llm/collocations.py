"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Every task counts phrases in a HAT-trie: a shallow trie of word ids whose leaves are hash
containers of phrase endings.  When a container grows too large, it bursts: next words with many phrases get their own.
When the trie holds too many phrases, its largest subtrees are spilled whole, each as a sorted run.  The
runs are dealt to partitions by ranges of phrases, so those with a common start lie together, a very
frequent start is split, and each partition merges its runs.

A phrase can only be frequent if all shorter phrases in it are.  So words are counted first, then pairs of frequent
words, then longer phrases made of frequent pairs.  Tasks learn which ones are frequent from a
bitmap of fixed size.  It may let others through, which costs time but changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.repeats import run_hashes
from partflow.llm.storage import saved
from partflow.llm.words import split_words, text_bytes, text_chunks
from partflow.tables import read_table

MIN_COUNT, MAX_WORDS = 30, 4
#: A phrase goes if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP = 2_000
#: Phrases in a container before it bursts, and in all of a task's memory.
BURST, LIMIT = 4_096, 400_000
#: Spilled subtrees are written in runs of about so many phrases.
RUN_ROWS = 50_000
#: The bitmap of frequent phrases has 2**26 bits (8 MB).
FILTER_BITS = 26
CHUNK_BYTES = 1 << 22

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False


class HatTrie:
    """Counts of phrases, which are tuples of word ids."""

    def __init__(self) -> None:
        self.endings: dict[tuple[int, ...], int] = {}
        self.next: dict[int, HatTrie] = {}
        self.bursts_at = BURST

    def add(self, phrases: Iterable[tuple[int, ...]], counts: Iterable[int]) -> None:
        for phrase, n in zip(phrases, counts):
            node = self
            while node.next and phrase and (after := node.next.get(phrase[0])) is not None:
                node, phrase = after, phrase[1:]
            endings = node.endings
            endings[phrase] = endings.get(phrase, 0) + n
        self.burst()

    def burst(self) -> None:
        """In containers that are too large, give every next word with many phrases a container of its own.

        The other phrases go on to share the container."""
        for node in self.next.values():
            node.burst()
        if len(self.endings) <= self.bursts_at:
            return
        starts = Counter(phrase[0] for phrase in self.endings if phrase)
        many = {word for word, n in starts.items() if n >= BURST // 16}
        for phrase in [x for x in self.endings if x and x[0] in many]:
            self.next.setdefault(phrase[0], HatTrie()).endings[phrase[1:]] = self.endings.pop(phrase)
        self.bursts_at = max(BURST, 2 * len(self.endings))

    def phrases(self, start: tuple[int, ...] = ()) -> Iterator[tuple[tuple[int, ...], int]]:
        for ending, n in self.endings.items():
            yield start + ending, n
        for word, node in self.next.items():
            yield from node.phrases((*start, word))

    def size(self) -> int:
        return len(self.endings) + sum(node.size() for node in self.next.values())

    def cut(self, keep: int) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Take out the largest subtrees, or the shared container, until no more than ``keep`` phrases are left."""
        sizes = {None: len(self.endings)} | {word: node.size() for word, node in self.next.items()}
        left = sum(sizes.values())
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if left <= keep:
                break
            left -= sizes[word]
            if word is None:
                found, self.endings, self.bursts_at = list(self.endings.items()), {}, BURST
                yield found
            else:
                yield list(self.next.pop(word).phrases((word,)))


@dataclass
class Spelled:
    """The words of a chunk of texts as ids."""

    ids: np.ndarray
    vocabulary: pa.Array
    joined: np.ndarray      # whether each word and the next one stand in the same piece of a text
    hashes: np.ndarray      # of every word


def spelled(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Spelled]:
    """Lower-cased words (only A to Z change), cut at blanks and tabs; pieces end at punctuation and line ends."""
    data, offsets = text_bytes(texts)
    for i, j in text_chunks(offsets, chunk_bytes):
        part = data[offsets[i]:offsets[j]]
        part = _LOWER[part]
        cuts = offsets[i:j] - offsets[i]
        cuts = cuts[cuts < len(part)]
        inside = np.append(_IN_WORD[part], False)
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        last = inside[:-1] & ~inside[1:]
        last[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        ends = np.flatnonzero(last) + 1
        broken = _BREAKS[part].astype(np.int32)
        broken[cuts] += 1  # a new text
        pieces = np.cumsum(broken, dtype=np.int32)
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(letters.astype(np.int64)), pa.py_buffer(part[inside[:-1]])]).cast(pa.large_string())
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        of_word = np.concatenate([w.hashes() for w in split_words(encoded.dictionary)])
        yield Spelled(ids, encoded.dictionary, np.append(pieces[starts[1:]] == pieces[starts[:-1]], False), of_word[ids])


def places(hashes: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for each phrase."""
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = places(hashes)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def distinct_phrases(ids: np.ndarray, at: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Phrases of ``length`` words that start at the places ``at``, each once, as one array for each word, and their counts."""
    key, size, shorter = ids[at], int(ids.max()) + 1, []
    for i in range(1, length):
        if i > 1:
            known, key = np.unique(key, return_inverse=True)
            shorter.append(known)
        key = key * size + ids[at + i]
    found, counts = np.unique(key, return_counts=True)
    words = []
    for _ in range(length - 2):
        words.append(found % size)
        found = shorter.pop()[found // size]
    words += [found % size, found // size] if length > 1 else [found]
    return words[::-1], counts


class _Language:
    """What a task has counted of one language: single words by id, longer phrases in a trie."""

    def __init__(self) -> None:
        self.ids: dict[str, int] = {}
        self.singles = np.zeros(1024, dtype=np.int64)
        self.trie = HatTrie()

    @property
    def held(self) -> int:
        return self.trie.size()

    def ids_of(self, vocabulary: pa.Array) -> np.ndarray:
        ids = self.ids
        return np.array([ids.setdefault(w, len(ids)) for w in vocabulary.to_pylist()], dtype=np.int64)

    def add(self, ids: np.ndarray, at: np.ndarray, length: int) -> None:
        if length == 1:
            counts = np.bincount(ids[at])
            size = max(len(counts), len(self.singles))
            self.singles = np.pad(self.singles, (0, 2 * size - len(self.singles))) if size > len(self.singles) else self.singles
            self.singles[:len(counts)] += counts
        elif len(at):
            words, counts = distinct_phrases(ids, at, length)
            self.trie.add(zip(*[w.tolist() for w in words]), counts.tolist())

    def spill(self, keep: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Sorted runs of phrases and counts, until the trie holds no more than ``keep``."""
        vocabulary = pa.array(list(self.ids), pa.string())
        rank = np.empty(len(vocabulary), dtype=np.int64)
        rank[pc.sort_indices(vocabulary).to_numpy()] = np.arange(len(vocabulary))
        singles = np.flatnonzero(self.singles)
        if len(singles) and not keep:
            singles = singles[np.argsort(rank[singles])]
            yield vocabulary.take(pa.array(singles)), self.singles[singles]
            self.singles[:] = 0
        pending: list[tuple[tuple[int, ...], int]] = []
        for subtree in self.trie.cut(keep):
            pending += subtree  # small subtrees share a run
            if len(pending) >= RUN_ROWS:
                yield from self._runs(pending, vocabulary, rank)
                pending = []
        yield from self._runs(pending, vocabulary, rank)

    @staticmethod
    def _runs(found: list[tuple[tuple[int, ...], int]], vocabulary: pa.Array, rank: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for length in sorted({len(phrase) for phrase, _ in found}):
            own = [x for x in found if len(x[0]) == length]
            words = np.array([phrase for phrase, _ in own], dtype=np.int64).T
            order = np.lexsort([rank[w] for w in words[::-1]])
            parts = [vocabulary.take(pa.array(w[order])) for w in words]
            yield pc.binary_join_element_wise(*parts, " "), np.array([n for _, n in own], dtype=np.int64)[order]


def _counter(lengths: tuple[int, ...], known: int, bits, limit: int = LIMIT):
    """A function that counts phrases of ``lengths`` made of frequent phrases of ``known`` words, as sorted runs
    ``lang, phrase, n``.  ``bits`` broadcasts the filter, or is None for single words."""

    def rows(lang: str, of: _Language, keep: int) -> Iterator[pa.RecordBatch]:
        for phrases, counts in of.spill(keep):
            yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int32))),
                                              phrases, pa.array(counts)], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _Language] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for words in spelled(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    of = languages.setdefault(lang, _Language())
                    own = of.ids_of(words.vocabulary)[words.ids]
                    frequent = None if bits is None else _passing(bits.value, run_hashes(words.hashes, known))
                    for length in lengths:
                        n = max(0, len(own) - length + 1)
                        good = np.ones(n, dtype=bool)
                        for i in range(length - 1):
                            good &= words.joined[i:i + n]
                        for i in range(length - known + 1 if frequent is not None and n else 0):
                            good &= frequent[i:i + n]
                        of.add(own, np.flatnonzero(good), length)
                    held = sum(x.held for x in languages.values())
                    if sum(len(x.ids) for x in languages.values()) > 4 * limit:
                        for name, done in languages.items():
                            yield from rows(name, done, 0)
                        languages = {}  # ids start anew
                    elif held > limit:
                        for name, part in languages.items():
                            yield from rows(name, part, 1 + part.held * limit // (2 * held))
        for name, done in languages.items():
            yield from rows(name, done, 0)

    return count


def _filter(spark: SparkSession, phrases: DataFrame):
    """Broadcast a bitmap with a bit for each of ``phrases`` (``phrase``)."""

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["phrase"], CHUNK_BYTES):
                length = int(words.counts[0])  # all phrases are equally long
                yield pa.RecordBatch.from_pydict({"place": places(run_hashes(words.hashes(), length)[words.bounds[:-1]])})

    place = F.col("place") + 1  # buckets and positions of Spark's bitmaps count from 1
    buckets = (phrases.select("phrase").mapInArrow(bits_of, "place long").groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in buckets:
        own = np.frombuffer(row.bits, dtype=np.uint8)
        bits[(row.bucket - 1) * len(own):row.bucket * len(own)] = own
    return spark.sparkContext.broadcast(bits)


def _merged(runs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` with one row per phrase: every range of phrases merges its sorted runs."""
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words with ``min_count`` occurrences or more in ``docs`` (``lang``, ``text``), as
    ``lang, phrase, words, n``, and the number of words in each language, ``lang, total``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    totals, levels, bits = None, [], None
    for known, lengths in ((0, (1,)), (1, (2,)), (2, tuple(range(3, max_words + 1)))):
        if not lengths or lengths[0] > max_words:
            break
        if levels:
            bits = _filter(spark, levels[-1])
        runs = saved(texts.mapInArrow(_counter(lengths, known, bits), "lang string, phrase string, n long"), "phrase-runs")
        if totals is None:
            totals = runs.groupBy("lang").agg(F.sum("n").alias("total"))
        found = saved(_merged(runs).where(F.col("n") >= min_count)
                      .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"), "phrases")
        levels.append(found)
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    return frequent, totals


def _part(words: F.Column, start: F.Column | int, length: F.Column | int) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int | None = TOP) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (``lang``, ``text``), or all: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; ``score`` is
    ``a / (l + r)`` in units of one two-millionth.  A phrase is left out if a longer one covers most of its
    occurrences.  Null languages count as ``und``; null and empty texts have no words."""
    frequent, totals = frequent_phrases(docs, min_count, max_words)
    wide = "decimal(20,0)"
    candidates = frequent.where("words > 1").withColumn("w", F.split("phrase", " "))
    # the counts of both parts of every cut; the parts of a frequent phrase are frequent
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("w"), 1, F.col("k")).alias("left"),
                       _part(F.col("w"), F.col("k") + 1, F.size("w")).alias("right"))
    counts = frequent.select("lang", "phrase", "n")
    cuts = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumn("score", F.expr(f"({SCALE} * CAST(a AS {wide})) DIV (CAST(l AS {wide}) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # for every shorter phrase within a candidate, the most occurrences of a longer one
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(F.col("w"), start, size))))
    around = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR 100 * CAST(longer AS {wide}) < {COVERED_PERCENT} * CAST(a AS {wide})")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").alias("score")))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(read_table(spark, tables_dir, "documents", "lang", "text"))
