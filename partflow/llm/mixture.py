"""Mix sources to target weights with a low-discrepancy schedule.

Every source is an endless stream: its documents in a fixed shuffled order, then once
more.  Streams are cut into blocks of equally many words.  Slot ``i`` of the schedule takes the
point ``frac(i * golden ratio)``; the source whose share of the unit interval holds
the point fills the slot with its next block.  Such points are spread so evenly that
every stretch of the schedule is close to the target weights.  The schedule goes on until every
source has a slot for each of its blocks; the mix is what stands in the slots.

Positions in streams and ranks of slots are running totals.  They are computed within
pieces of bounded size and shifted by the totals of earlier pieces, so a source that holds
most documents is still shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.storage import saved
from partflow.llm.words import BLANKS
from partflow.tables import read_table

BLOCK_WORDS = 1024
WEIGHTS = (5, 2, 1)
#: The mix holds this many times the words of all documents ...
TOTAL = 1.5
#: ... and no more than this many times the words of any source.
MAX_REPEATS = 2
PIECE_ROWS = 50_000
#: Cells of the unit interval that slots and sources are joined on.
CELLS = 4096
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Words of a text (runs without blanks); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("bigint")


def running_total(rows: DataFrame, group: str, piece: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``value`` over all earlier rows of the group, by
    ``piece`` and then ``order``.  ``group`` may be null; no task sorts more than a piece."""
    rows = rows.withColumn("_value", value)
    pieces = rows.groupBy(group, piece).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    shift = pieces.select(F.col(group).alias("_group"), F.col(piece).alias("_piece"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("_own", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (own.join(shift, F.col(group).eqNullSafe(F.col("_group")) & (F.col(piece) == F.col("_piece")))
            .withColumn(name, F.col("_shift") + F.col("_own"))
            .drop("_value", "_group", "_piece", "_shift", "_own"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source``, ``size``): one row per source.

    Sources in code point order, null last, get the weights in turn.  A target stops at
    ``max_repeats`` times the source's size; what is cut off is shared out again by weight."""
    everything = Window.partitionBy(F.lit(0))
    of = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
          .withColumn("nth", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
          .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("nth") % len(weights)).cast("double"))
          .withColumn("most", max_repeats * F.col("source_size").cast("double")))
    # sources reach their limit in the order of limit / weight; the first that doesn't sets the level of all others
    filling = everything.orderBy(F.col("most") / F.col("weight"), "nth")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    leveled = of.withColumn("level", level).withColumn(
        "first_level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "nth", "level"))).over(everything))
    return leveled.select("source", "source_size", F.least(
        F.col("most"), F.coalesce(F.col("weight") * F.col("first_level.level"), F.col("most"))).alias("target"))


def _schedule(blocks: DataFrame) -> DataFrame:
    """``source, block, slot`` for ``blocks`` (``source``, ``n_blocks``)."""
    spark = blocks.sparkSession
    upto = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    shares = (blocks.where("n_blocks > 0")
              .withColumn("n", F.sum("n_blocks").over(Window.partitionBy(F.lit(0))))
              .withColumn("end", F.sum("n_blocks").over(upto) / F.col("n"))
              .withColumn("start", (F.sum("n_blocks").over(upto) - F.col("n_blocks")) / F.col("n")))
    cells = shares.select("source", "n_blocks", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") * CELLS), F.floor(F.col("end") * CELLS))).alias("cell"))

    def filled(first: int, upto: int, sources: DataFrame) -> DataFrame:
        points = (spark.range(first, upto).withColumnRenamed("id", "slot").withColumn("point", (F.col("slot") * GOLDEN) % 1.0)
                  .withColumn("cell", F.floor(F.col("point") * CELLS)))
        return (points.join(sources, "cell").where((F.col("point") >= F.col("start")) & (F.col("point") < F.col("end")))
                .select("source", "slot", F.floor(F.col("slot") / PIECE_ROWS).alias("piece")))

    slots = int(blocks.agg(F.sum("n_blocks")).first()[0] or 0)
    placed, first = saved(filled(0, slots, cells), "slots"), slots
    while slots:  # the points are so even that the second or third stretch completes every source
        have = placed.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("have"))
        short = cells.join(have, F.col("source").eqNullSafe(F.col("of")), "left").where("coalesce(have, 0) < n_blocks").drop("of", "have")
        if short.isEmpty():
            break
        placed, first = placed.unionByName(saved(filled(first, 2 * first + CELLS, short), "slots")), 2 * first + CELLS
    return running_total(placed, "source", "piece", ["slot"], F.lit(1), "block").select("source", "block", "slot")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
            max_repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mix of ``docs`` (``doc_id, source, size``) as word ranges in schedule order.

    Returns ``doc_id, source, size, source_size, target, place, slot, repeat, first_word,
    n_words``: words ``first_word`` to ``first_word + n_words`` of the document stand in ``slot``;
    ``repeat`` counts the passes through the source, and ``place`` is the document's position in its
    stream, so rows with the same ``doc_id`` stay apart.  A document that isn't taken, or has no words,
    gives one row with null ``slot`` and 0 words.  ``seed`` sets the shuffled order; equal inputs
    give equal mixes."""
    docs = docs.select("doc_id", "source", "size")
    pieces = max(1, docs.count() // PIECE_ROWS)
    shuffled = docs.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("piece", F.pmod("order", F.lit(pieces)))
    placed = running_total(shuffled, "source", "piece", ["order", "doc_id", "size"], F.col("size"), "place")
    targets = saved(source_targets(docs, weights, total, max_repeats), "mix-targets")
    wanted = targets.withColumn("words", F.round("target").cast("bigint"))
    schedule = _schedule(wanted.select("source", F.ceil(F.col("words") / block_words).alias("n_blocks")))
    of = wanted.select(F.col("source").alias("of"), "source_size", "target", "words")
    known = placed.drop("order", "piece").join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # the document in every pass through its source, cut off where the source's words end
    passes = known.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(int(-(-max_repeats // 1)) - 1))))
    begin = F.col("place") + F.col("repeat") * F.col("source_size")
    ranges = (passes.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), F.col("words")))
              .where((F.col("begin") < F.col("end")) | (F.col("repeat") == 0)))
    cut = ranges.withColumn("block", F.explode(F.when(F.col("begin") < F.col("end"), F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
        .otherwise(F.array(F.lit(None).cast("bigint")))))
    taken = F.col("block").isNotNull()
    from_word = F.greatest("begin", F.col("block") * block_words)
    upto_word = F.least("end", (F.col("block") + 1) * block_words)
    slots = schedule.select(F.col("source").alias("of"), F.col("block").alias("nth"), "slot")
    return (cut.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nth")), "left")
            .select("doc_id", "source", "size", "source_size", "target", "place", "slot",
                    "repeat", F.when(taken, from_word - F.col("begin")).otherwise(0).alias("first_word"),
                    F.when(F.col("slot").isNotNull(), upto_word - from_word).otherwise(0).alias("n_words")))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in the mix, and from which slot on: ``doc_id, size, source_size, target,
    taken, first_slot``."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word-counts")
    return (mixture(sizes).groupBy("doc_id", "source", "place", "size", "source_size", "target")
            .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))
