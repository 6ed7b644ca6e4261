"""Counts of the line rules against a plain version, and their verdicts on clear cases."""

import re
from collections import Counter

import numpy as np

from partflow.llm import line_rules

GOOD = "The river rises in the hills and reaches the sea after nine days.\nFishers know every bend of it by name."
MENU = "Home | News | Sports | Weather | Contact"
# made up for the test: clean, noisy, short, repeated, null and blank texts, and one very long line
TEXTS = [GOOD, GOOD + "\n" + MENU, "\n".join([MENU, "About » Team » Jobs » Press » Imprint » Map"]), "BUY!! NOW!! CHEAP!! " * 9, None, "", " \n\t\n ",
         "one two three", "a b c d e f " * 20 + ".", "été | ñandú #1 $5\n\n\x0b x\n" + GOOD + "\r\n" + GOOD, "word " * 50_000 + "end.",
         GOOD + "\nCopyright (c) 2020 Example Ltd. All Rights Reserved.", "x" * 300_000 + " y"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    phrases = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = set()
    for i in range(len(words) - 4):
        if phrases[tuple(words[i:i + 5])] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(spark):
    letters = np.array(["a", "b ", " ", "\n", "|", "é", "!!", ". ", "\t"])
    texts = TEXTS + ["".join(np.random.default_rng(i).choice(letters, 80)) for i in range(200)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in line_rules.with_line_rules(frame).collect()}
    for i, text in enumerate(texts):
        rules = got[i].rules
        counts = plain_counts(text)
        assert (rules.n_words, rules.word_chars, rules.n_symbols, rules.n_dup_lines, rules.n_repeat_words) == counts, repr(text)[:200]
        assert rules.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (rules.base_failed and rules.kept) and got[i].n_words == "clash"
    assert line_rules.with_line_rules(frame.limit(0)).count() == 0


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.rules for r in line_rules.with_line_rules(frame, line_rules.Limits(removed_share=0.4)).collect()}
    assert [i for i in got if got[i].kept] == [0, 1, 11]
    assert got[1].text == got[11].text == GOOD
    assert (got[1].n_navigation_lines, got[2].n_navigation_lines, got[11].n_boilerplate_lines) == (1, 2, 1)
