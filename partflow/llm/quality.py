"""Text quality: logistic regression on hashed word n-grams, trained with FTRL-proximal.

Words and pairs of neighbouring words are hashed into a fixed number of weights.  A text's
score is the logistic function of the mean weight of its features, so it is a sparse dot
product that doesn't depend on the text's length.  Follow-the-regularised-leader keeps a
learning rate per weight and leaves the weights of rare features at zero.

The model is trained in one task on a bounded sample of labelled texts and is a small array;
scoring runs over all texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.words import Words, mix64, split_words
from partflow.tables import read_table

FEATURE_BITS = 18
#: The sample for training holds about this many labelled texts at most.
TRAINING_TEXTS = 12_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.1
#: Features are averaged over a text; this brings them back to a range that trains well.
SCALE = 30.0
#: From this score on a text counts as good.
GOOD = 0.3


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Weight index and text (within the chunk) of every word and word pair."""
    of, hashed = words.text_of_word(), words.hashes()
    paired = of[:-1] == of[1:]
    pairs = mix64(hashed[:-1] * np.uint64(3) + hashed[1:])[paired]
    shift = np.uint64(64 - FEATURE_BITS)
    return (np.concatenate([hashed, pairs]) >> shift).astype(np.int64), np.concatenate([of, of[:-1][paired]])


def _train(texts: pa.Array, labels: np.ndarray, epochs: int) -> np.ndarray:
    """Weights and, last, the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = []
    for words in split_words(texts):
        index, of = _features(words)
        order = np.argsort(of, kind="stable")
        index = index[order].astype(np.int32)
        ends = np.cumsum(np.bincount(of, minlength=len(words.counts)))
        examples += np.split(index, ends[:-1])
    compact = []
    for index in examples:
        which, count = np.unique(index, return_counts=True)
        compact.append((np.append(which, size - 1), np.append(count * (SCALE / max(1, len(index))), 1.0)))
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(compact)):
            which, value = compact[i]
            w = _weights(z[which], n[which])
            p = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35)))
            g = (p - labels[i]) * value
            z[which] += g - (np.sqrt(n[which] + g * g) - np.sqrt(n[which])) / ALPHA * w
            n[which] += g * g
    return _weights(z, n).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def train_quality(labelled: DataFrame, max_texts: int = TRAINING_TEXTS, epochs: int = EPOCHS) -> np.ndarray:
    """Train on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1) and return the model.

    Of more than ``max_texts`` rows a reproducible sample of about that many is used; rows
    without label don't count.  With no rows at all the model scores every text 0.5."""
    rows = labelled.where(F.col("label").isNotNull()).select("doc_id", "text", F.col("label").cast("double").alias("label"))
    share = min(1.0, max_texts / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = _train(table["text"], table["label"].to_numpy(), epochs)
        return pa.table({"model": pa.array([model.tobytes()], pa.binary())})

    models = sample.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(train, "model binary").collect()
    return np.frombuffer(models[0].model, dtype=np.float32) if models else np.zeros((1 << FEATURE_BITS) + 1, np.float32)


def _scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    out = np.empty(len(texts))
    for words in split_words(texts):
        index, of = _features(words)
        n = len(words.counts)
        total = np.bincount(of, weights=model[index], minlength=n)
        mean = total * SCALE / np.maximum(1, np.bincount(of, minlength=n))
        out[words.first_text:words.first_text + n] = 1 / (1 + np.exp(-np.clip(mean + model[-1], -35, 35)))
    return out


def with_quality(docs: DataFrame, model: np.ndarray, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with column ``name``: how likely the text is good, from 0 to 1.  Null counts as empty;
    empty texts get the score of a text without known features."""
    model = np.asarray(model)

    @F.arrow_udf("double")
    def score(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array(_scores(texts, model))

    return docs.withColumn(name, score(F.col(text)))


def is_held_out(doc_id) -> F.Column:
    """A fixed fifth of all documents, never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trained_on_labels(spark: SparkSession, tables_dir: str) -> np.ndarray:
    """The model for ``labels.quality`` of the documents that aren't held out."""
    labels = (read_table(spark, tables_dir, "labels", "doc_id", "quality")
              .where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))).distinct())
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return train_quality(docs.join(labels, "doc_id").withColumnRenamed("quality", "label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = with_quality(docs, trained_on_labels(spark, tables_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
