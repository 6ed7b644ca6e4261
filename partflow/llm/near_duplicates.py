"""Near-duplicate texts by ProbMinHash, banding and an exact check.

A text is a set of shingles of five consecutive words, weighted by how often each occurs.
For every shingle a Poisson process with its weight as rate deals exponential arrivals to the
registers of a signature, and each register keeps the shingle that arrives first.  Two texts agree
in a register with their probability Jaccard similarity as chance.  A shingle stops as soon as its next
arrival is later than all registers, so most stop after a few.

Texts that agree in a whole band of registers meet in a bucket.  A pair is linked if the Jaccard
similarity of its shingle sets, counted exactly, reaches the threshold; linked texts form classes.
At first each text is compared with one text of its bucket only, a few times over, which joins
large groups of copies to classes.  Texts whose buckets still hold several classes are then compared by
their rarest shingles: two sets that are alike enough must share one of the rarest of each, so
texts that have only their common parts in common, such as many edits of one text, never form pairs.
That loses no link and keeps a group of copies from forming all of its pairs.  Texts with
equal words are one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partflow.llm.repeats import run_hashes
from partflow.llm.storage import saved
from partflow.llm.words import Words, mix64, split_words
from partflow.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 192
#: Every band is its own choice of registers.  Texts at the threshold miss all bands with a chance of 0.2 %, and
#: texts that share half of their shingles meet in one of 2,000 bands.
BANDS, BAND_ROWS = 72, 11
BAND_REGISTERS = np.array([np.random.default_rng(i).choice(REGISTERS, BAND_ROWS, replace=False) for i in range(BANDS)])
#: Rounds of comparing with one text per bucket before all pairs that are left.
STAR_ROUNDS = 2


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle; a text of fewer words has one, of all its words."""
    hashes, of = words.hashes(), words.text_of_word()
    whole = run_hashes(hashes, SHINGLE)
    inside = of[:len(whole)] == of[SHINGLE - 1:] if len(whole) else np.empty(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    few = np.array([mix64(run_hashes(hashes[words.bounds[i]:words.bounds[i + 1]], int(words.counts[i]))
                          + np.uint64(words.counts[i]))[0] for i in short], dtype=np.uint64)
    return np.concatenate([whole[inside], few]), np.concatenate([of[:len(whole)][inside], short])


def signatures(shingle: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` texts: in each register the first shingle to arrive."""
    order = np.lexsort((shingle, of))
    shingle, of = shingle[order], of[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    weight = 1 + np.log(np.diff(np.append(first, len(order))))
    shingle, of = shingle[first], of[first]
    # arrival time in the high half (as the bits of a float, which sort like numbers), shingle in the low half
    registers = np.full(n * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    time, state = np.zeros(len(shingle)), shingle.copy()
    while len(shingle):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / weight
        register = (mix64(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(REGISTERS)).astype(np.int64)
        arrived = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32))
        np.minimum.at(registers, of * REGISTERS + register, arrived)
        last = registers.reshape(n, REGISTERS).max(axis=1)[of]
        going = arrived < last
        shingle, of, weight, time, state = shingle[going], of[going], weight[going], time[going], state[going]
    return registers.reshape(n, REGISTERS) & np.uint64(0xFFFFFFFF)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, two hashes of all words, and a key for every band of the signature."""
    for batch in batches:
        ids = batch["doc_id"]
        for words in split_words(batch["text"]):
            n = len(words.counts)
            shingle, of = shingles(words)
            registers = signatures(shingle, of, n)
            keys = np.zeros((n, BANDS), dtype=np.uint64)
            for i in range(BAND_ROWS):
                keys = mix64(keys * np.uint64(3) + registers[:, BAND_REGISTERS[:, i]] + np.uint64(i + 1))
            place = np.arange(len(words.starts), dtype=np.uint64) - np.repeat(words.bounds[:-1], words.counts).astype(np.uint64)
            text, hashes = words.text_of_word(), words.hashes()
            whole = [np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)]
            for total, salt in zip(whole, (17, 4099)):
                np.add.at(total, text, mix64(hashes + (place + np.uint64(1)) * np.uint64(2 * salt + 1)))
            yield pa.RecordBatch.from_arrays(
                [ids[words.first_text:words.first_text + n], *[pa.array(x.view(np.int64)) for x in whole],
                 pa.array(words.counts, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "a", "b", "n_words", "keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and its distinct shingles as sorted 32-bit hashes."""
    for batch in batches:
        for words in split_words(batch["text"]):
            shingle, of = shingles(words)
            both = np.unique((of.astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32)))
            ends = np.searchsorted(both, np.arange(1, len(words.counts) + 1, dtype=np.uint64) << np.uint64(32))
            data, starts = both.astype(np.uint32), np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][words.first_text:words.first_text + len(ends)],
                 pa.array([data[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())], ["doc_id", "shingles"])


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        a, b = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(shared / max(1, len(a) + len(b) - shared))
    return pa.array(out, pa.float64())


def classes(links: DataFrame) -> DataFrame:
    """``id, class``: for every id in ``links`` (``low`` < ``high``) the smallest id it is connected to.

    In turn, ids are pointed to the smallest of their neighbours until every component is a star, a
    number of rounds that grows with the logarithm of its size."""
    edges, before = saved(links.select("low", "high").distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("low").alias("id")).agg(F.min("high").alias("least")).select("id", F.least("id", "least").alias("least"))
        # all larger neighbours, and the id itself, move to the smallest neighbour
        large = both.where("high > low").join(least, F.col("low") == F.col("id")).select(F.col("least").alias("low"), "high")
        large = large.unionByName(least.select(F.col("least").alias("low"), F.col("id").alias("high"))).where("low < high").distinct()
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(below, "high").select(F.col("least").alias("x"), F.explode(F.array("low", "high")).alias("y"))
        edges = saved(small.where("x < y").select(F.col("x").alias("low"), F.col("y").alias("high")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("class")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("class")).distinct())
        before = now


def _still_open(rows: DataFrame) -> DataFrame:
    """``rows`` (``bucket, id, class``) of the buckets that hold more than one class."""
    mixed = rows.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    return rows.join(mixed.select("bucket"), "bucket", "left_semi")


def _star_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """``low, high``: every text with one text of its bucket, another one each turn, unless they are of one class."""
    order = F.struct((F.xxhash64(F.lit(turn), "id") if turn else F.col("id")).alias("order"), "id", "class")
    centres = rows.groupBy("bucket").agg(F.min(order).alias("centre")).select("bucket", "centre.id", "centre.class").toDF("bucket", "centre", "of")
    return (rows.join(centres, "bucket").where(F.col("class") != F.col("of"))
            .select(F.least("id", "centre").alias("low"), F.greatest("id", "centre").alias("high")).distinct())


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, class, size, shingle`` for every shingle of a set of ``size`` shingles."""
    for batch in batches:
        sets = [np.frombuffer(x, dtype=np.int32) for x in batch["shingles"].to_pylist()]
        size = np.array([len(x) for x in sets], dtype=np.int32)
        yield pa.RecordBatch.from_pydict({
            "id": np.repeat(batch["id"].to_numpy(), size), "class": np.repeat(batch["class"].to_numpy(), size),
            "size": np.repeat(size, size), "shingle": np.concatenate([np.empty(0, np.int32), *sets])})


def _open_pairs(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``low, high``: the texts in ``rows`` of different classes that may still be alike.

    Sets of ``a`` and ``b`` shingles are only alike if they share ``t = s / (1 + s) * (a + b)``.  With all shingles ordered
    from rare to common, one of the first ``a - t + 1`` of one set must then be among the first ``b - t + 1`` of the other."""
    texts = rows.select("id", "class").distinct().join(sets, F.col("id") == F.col("doc_id")).select("id", "class", "shingles")
    tokens = saved(texts.mapInArrow(_spread, "id long, class long, size int, shingle int"), "open-shingles")
    shared = tokens.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    of_text = Window.partitionBy("id")
    placed = (tokens.join(shared, "shingle")  # shingles of no other text come first
              .withColumn("place", F.row_number().over(of_text.orderBy("texts", "shingle")) + F.col("size") - F.count("*").over(of_text)))

    # no set that is alike has fewer than s * size shingles
    rare = saved(placed.where(F.col("place") <= F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1)
                 .select("shingle", "id", "class", "size", "place"), "rare-shingles")
    # one side of every pair is outside the class that holds most texts with the shingle
    most = (rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max_by("class", F.struct("n", "class")).alias("most"), F.count("*").alias("classes")).where("classes > 1"))
    met = rare.join(most.select("shingle", "most"), "shingle")
    other = met.drop("most").toDF("shingle", "id_2", "class_2", "size_2", "place_2")
    least = F.ceil(similarity / (1 + similarity) * (F.col("size") + F.col("size_2")) - 1e-9)
    fits = (F.col("place") <= F.col("size") - least + 1) & (F.col("place_2") <= F.col("size_2") - least + 1)
    return (met.where("class != most").join(other, "shingle").where((F.col("class") != F.col("class_2")) & fits)
            .select(F.least("id", "id_2").alias("low"), F.greatest("id", "id_2").alias("high")).distinct())


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("left"))
    other = sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("right"))
    return saved(pairs.join(other, "high").join(one, "low").withColumn("similarity", jaccard("left", "right"))
                 .where(F.col("similarity") >= similarity).select("low", "high"), "alike")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, n_words`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents with equal ``class_id``, the smallest ``doc_id`` of the class, are near-duplicates, directly or through
    others.  Texts with the same words are always in one class, those without words (or null) too."""
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInArrow(_band_keys, "doc_id long, a long, b long, n_words int, keys array<long>"), "signatures")
    texts = saved(signed.groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys"),
                                               F.first("n_words").alias("n_words")), "texts")
    rows = texts.where("n_words > 0").select("id", F.posexplode("keys").alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    open_rows = saved(rows.join(shared, ["band", "key"]).select(F.xxhash64("band", "key").alias("bucket"), "id", F.col("id").alias("class")),
                      "buckets")
    candidates = open_rows.select(F.col("id").alias("doc_id")).distinct()
    sets = saved(docs.mapInArrow(_shingle_sets, "doc_id long, shingles binary").join(candidates, "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]), "shingles")
    of_class = None
    for turn in range(STAR_ROUNDS + 1):
        pairs = saved(_star_pairs(open_rows, turn) if turn < STAR_ROUNDS else _open_pairs(open_rows, sets, similarity), "pairs")
        if pairs.isEmpty():
            break
        links = _alike(pairs, sets, similarity)
        if of_class is not None:
            links = links.unionByName(of_class.where("class < id").select(F.col("class").alias("low"), F.col("id").alias("high")))
        of_class = saved(classes(links), "classes")
        if turn < STAR_ROUNDS:
            open_rows = saved(_still_open(open_rows.drop("class").join(of_class, "id", "left")
                                          .select("bucket", "id", F.coalesce("class", "id").alias("class"))), "buckets")
    of_text = texts.select("a", "b", "id")
    if of_class is not None:
        of_text = of_text.join(of_class, "id", "left").select("a", "b", F.coalesce("class", "id").alias("id"))
    return signed.join(of_text, ["a", "b"]).select("doc_id", F.col("id").alias("class_id"), "n_words")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents", "doc_id", "text"))
