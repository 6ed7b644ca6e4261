"""Quality rules that look at lines first and at the document last.

Every line is judged on its own: by its punctuation, as navigation, and as boilerplate.  Lines that fail
are removed.  A document is kept if it passes the rules for whole texts (long enough, hardly any
repeated phrases) and if the removed lines held only a small part of its words.  So a good text with a
menu or a licence line stays, without that line, and a page of menus goes.

Lines of many texts are judged at once, as NumPy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.repeats import run_hashes
from partflow.llm.words import Words, split_words
from partflow.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Signs that stand between the items of a menu when they are words of their own.
ITEM_MARKS = "|>/-·•»›–"
#: Signs that end a sentence, or close it after its end.
SENTENCE_ENDS = ".!?…。！？:;\"')]»”’"
#: A line with one of these phrases, in any case, is boilerplate.
BOILERPLATE = ("all rights reserved", "copyright (c)", "©", "licensed under", "released under the", "terms of use",
               "terms of service", "privacy policy", "cookie policy", "uses cookies", "use of cookies", "enable javascript",
               "powered by", "lorem ipsum", "subscribe to our newsletter")
PHRASE = 5


@dataclass(frozen=True)
class Limits:
    """A line fails beyond its limits; a document fails beyond the last three."""

    noisy_words: float = 0.3       # share of a line's words with symbols or doubled end marks
    item_marks: float = 0.2        # share of a line's words that are item marks ...
    least_items: int = 3           # ... if there are at least so many of them
    unended_words: int = 4         # a line of so many words must end as a sentence does
    min_words: int = 10
    repeated_percent: int = 20     # words in phrases that occur twice or more
    removed_share: float = 0.3     # words in lines that failed


_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode(), re.IGNORECASE)


def _any_of(signs: str) -> np.ndarray:
    """Whether a byte is one of the ASCII ``signs``."""
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in signs if ord(c) < 128]] = True
    return table


_SYMBOL, _END, _ITEM, _DOUBLED = map(_any_of, (SYMBOLS, SENTENCE_ENDS, ITEM_MARKS, "!?"))


def _codes(signs: str) -> np.ndarray:
    """The UTF-8 bytes of the longer ``signs``, as numbers."""
    return np.array([int.from_bytes(c.encode(), "big") for c in signs if ord(c) >= 128], dtype=np.int64)


def _last_sign(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes before each of ``ends`` as a number."""
    return sum(data[np.maximum(0, ends - 1 - i)].astype(np.int64) << (8 * i) for i in range(length))


def _ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    longer = _codes(SENTENCE_ENDS)
    return _END[data[ends - 1]] | np.isin(_last_sign(data, ends, 2), longer) | np.isin(_last_sign(data, ends, 3), longer)


def _counts(of: np.ndarray, n: int, which: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(of if which is None else of[which], minlength=n)


@dataclass
class Judged:
    """Facts about the texts of a chunk and about their lines that hold a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    removed_words: np.ndarray
    lines: Words             # every line with a word, as one long word
    fails: np.ndarray        # rule that a line fails: 0 none, 1 punctuation, 2 navigation, 3 boilerplate


def judge(words: Words, limits: Limits) -> Judged:
    """Apply all rules to a chunk of texts."""
    data, of, n = words.data, words.text_of_word(), len(words.counts)
    starts, ends = words.starts, words.ends
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])

    # lines that hold a word, from the first byte after a line feed (or the text's start) to the next line feed
    breaks = np.flatnonzero(data == 0x0A)
    before = np.searchsorted(breaks, starts)
    line = np.cumsum(np.diff(before * (n + 1) + of, prepend=-1) != 0) - 1 if len(starts) else np.empty(0, np.int64)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    cuts = np.searchsorted(of, np.arange(n + 1))
    begin = words.text_starts
    edges = np.concatenate([[-1], breaks, [len(data)]])
    left = np.maximum(edges[before[first]] + 1, begin[of[first]])
    right = np.minimum(edges[before[first] + 1], begin[of[first] + 1])
    lines = Words(words.first_text, data, left, right, np.searchsorted(first, cuts))
    of_line, n_lines = of[first], len(first)

    # a line that equals an earlier one of its text
    hashed = lines.hashes()
    order = np.lexsort((np.arange(n_lines), hashed, of_line))
    again = np.zeros(n_lines, dtype=bool)
    again[order[1:]] = (hashed[order[1:]] == hashed[order[:-1]]) & (of_line[order[1:]] == of_line[order[:-1]])

    # words of phrases that occur twice or more in their text
    phrases = run_hashes(words.hashes(), PHRASE)
    at = np.flatnonzero(of[:len(phrases)] == of[PHRASE - 1:]) if len(phrases) else np.empty(0, np.int64)
    order = at[np.lexsort((phrases[at], of[at]))]
    same = (phrases[order[1:]] == phrases[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    cover = np.zeros(len(of) + 1, dtype=np.int64)
    cover[twice] += 1
    np.add.at(cover, twice + PHRASE, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    size = _counts(line, n_lines)
    doubled = (ends - starts > 1) & _DOUBLED[data[ends - 1]] & (data[np.maximum(0, ends - 2)] == data[ends - 1])
    noisy = doubled | ((symbols[ends] > symbols[starts]) & (ends - starts > 1))
    single = characters[ends] - characters[starts] == 1
    longer = _codes(ITEM_MARKS)
    item = single & np.where(ends - starts == 1, _ITEM[data[starts]],
                             np.isin(_last_sign(data, ends, 2), longer) | np.isin(_last_sign(data, ends, 3), longer))
    items = _counts(line, n_lines, item)
    last = np.append(first[1:], len(of))[:n_lines] - 1
    fails = np.zeros(n_lines, dtype=np.int8)
    fails[(_counts(line, n_lines, noisy) > limits.noisy_words * size)
          | ((size >= limits.unended_words) & ~_ends_sentence(data, ends[last]))] = 1
    fails[(items >= limits.least_items) & (items > limits.item_marks * size)] = 2
    hits = np.array([m.start() for m in _BOILERPLATE.finditer(data.tobytes())], dtype=np.int64)
    hit = np.searchsorted(left, hits, side="right") - 1
    fails[hit[(hit >= 0) & (hits < right[hit])] if n_lines else hit[:0]] = 3

    return Judged(words.counts, np.bincount(of, weights=characters[ends] - characters[starts], minlength=n).astype(np.int64),
                  np.diff(symbols[begin]), _counts(of_line, n, again), _counts(of, n, repeated),
                  _counts(of, n, (fails > 0)[line]), lines, fails)


FACTS = ("text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "n_removed_words long, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, "
         "base_failed boolean, kept boolean")


def line_rules(limits: Limits = Limits()):
    """A column function of texts that gives their ``FACTS``: what is left of the text, all counts, and the verdict.

    ``text`` holds the lines that pass, joined by line feeds; blank lines go.  Null counts as an empty text, which
    fails for its length."""

    @F.arrow_udf(f"struct<{FACTS}>")
    def judged(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [f.split()[0] for f in FACTS.split(", ")]
        for texts in column:
            out: list[list[np.ndarray]] = [[] for _ in names]
            for words in split_words(texts):
                found, n = judge(words, limits), len(words.counts)
                raw, passing = words.data.tobytes(), found.fails == 0
                left, right, bounds = found.lines.starts.tolist(), found.lines.ends.tolist(), found.lines.bounds.tolist()
                good = [[raw[left[i]:right[i]] for i in range(a, b) if passing[i]] for a, b in zip(bounds, bounds[1:])]
                of_line = found.lines.text_of_word()
                failed = (found.n_words < limits.min_words) | (100 * found.n_repeat_words > limits.repeated_percent * found.n_words)
                values = [np.array([b"\n".join(x).decode() for x in good], dtype=object), found.n_words, found.word_chars, found.n_symbols,
                          found.n_dup_lines, found.n_repeat_words, found.removed_words,
                          *[_counts(of_line, n, found.fails == rule) for rule in (1, 2, 3)], failed,
                          ~failed & (found.removed_words <= limits.removed_share * found.n_words)]
                for column_values, value in zip(out, values):
                    column_values.append(value)
            kinds = [pa.string(), *[pa.int64()] * 9, pa.bool_(), pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(v) if v else [], k) for v, k in zip(out, kinds)], names)

    return judged


def with_line_rules(docs: DataFrame, limits: Limits = Limits(), name: str = "rules", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``FACTS`` about column ``text``; all rows and other columns stay.

    A column that is already called ``name`` is replaced."""
    return docs.withColumn(name, line_rules(limits)(F.col(text)))


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document: ``doc_id, n_words`` and the other ``FACTS`` but for the text, as its length."""
    judged = with_line_rules(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return judged.select("doc_id", "rules.*").withColumn("text", F.length("text").cast("bigint")).withColumnRenamed("text", "kept_chars")
