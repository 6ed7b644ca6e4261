"""Collocations against counting every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from partflow.llm import collocations


def plain_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= min_count}
        covered = {p[i:i + k] for p, n in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * n >= 80 * found[p[i:i + k]]}
        ranked = []
        for p in found.keys() - covered:
            score, k = min((2_000_000 * found[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    words = np.array(["the", "The", "of", "old", "town", "hall,", "é", "É", "new.", "x\ty", "a\nb", "\x0c", "\x1c", "Zürich;", " "])
    texts = [" ".join(np.random.default_rng(i).choice(words, 60, p=np.arange(15, 0, -1) / 120)) for i in range(60)]
    out = [(("en", "de", None, "und")[i % 4], t) for i, t in enumerate(texts)]
    return out + [("en", None), ("en", ""), ("fr", " ,. "), ("en", "old town hall " * 2000), ("en", "w" * 100_000)]


def test_collocations_match_a_plain_version(spark, rows, monkeypatch):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    want = plain_collocations(rows, 3, 50)
    assert len(want) > 100
    assert sorted(map(tuple, collocations.collocations(frame, min_count=3, top=50).collect())) == want
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_longest_phrases_of_different_lengths_are_counted_in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 30)
    rows = [(f"l{i % 9}", f"a{i} b{i} c{i} d{i}. a{i} b{i} c{i} d{i}") for i in range(40)]
    frame = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    frequent, _ = collocations.frequent_phrases(frame, min_count=2)
    assert {r.words: r["count"] for r in frequent.groupBy("words").count().collect()} == {1: 160, 2: 120, 3: 80, 4: 40}


def test_small_containers_burst_and_spill_without_losing_counts(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 32)
    trie, want, got = collocations.HatTrie(), Counter(), Counter()
    for seed in range(30):
        random = np.random.default_rng(seed)
        phrases = [tuple(random.integers(0, 6, random.integers(1, 5)).tolist()) for _ in range(50)]
        trie.add(phrases, [2] * 50)
        want.update(phrases * 2)
        if seed % 7 == 6:
            for found in trie.cut(20):
                got.update(dict(found))
            assert trie.size() <= 20
    assert trie.size() == len(dict(trie.phrases()))
    for found in trie.cut(0):
        got.update(dict(found))
    assert got == want and trie.size() == 0


def test_runs_spilled_early_hold_all_counts(rows):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"lang": [r[0] or "und" for r in rows], "text": [r[1] for r in rows]})
    totals = []
    for limit in (10, 10**6):
        total = Counter()
        for run in collocations._counter((1, 2), 0, None, limit)(iter([batch, batch])):
            in_order = [x.split(" ") for x in run["phrase"].to_pylist()]
            assert in_order == sorted(in_order)
            for lang, phrase, n in zip(*(run[c].to_pylist() for c in ("lang", "phrase", "n"))):
                total[lang, phrase] += n
        totals.append(total)
    assert totals[0] == totals[1] and len(totals[0]) > 50
