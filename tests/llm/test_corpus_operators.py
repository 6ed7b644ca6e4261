"""The corpus operators against brute force, round trips and held-out accuracy, with odd rows."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from partflow.llm import (bpe, mixture, near_duplicates, pseudonyms, quality, repeats, site_lines,
                          sketches, url_rules)

WORDS = [f"w{i}" for i in range(400)]


def text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# made up for the tests: null, empty and blank texts, copies, a long text and a periodic one
TEXTS = [None, "", " \n\t ", text(1, 60), text(1, 60), text(2, 40) + "\n" + text(1, 30), text(3, 5000), "x " * 50,
         "mail jo.doe7@example.com now", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block string")


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_repeated_passages_match_brute_force(spark, docs):
    seen, want = set(), {}
    for i, t in enumerate(TEXTS):
        own = words(t)
        drop = [False] * len(own)
        for s in range(len(own) - 19):
            run = tuple(own[s:s + 20])
            if run in seen:
                drop[s:s + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(own), sum(drop), " ".join(w for w, d in zip(own, drop) if not d))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs, block_bytes=9000).collect()}
    assert got == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_pseudonyms_leave_columns_with_similar_names(spark):
    frame = spark.createDataFrame([("10.20.30.40", 1, 2, 3)], "text string, _old int, `text before` int, n_replaced int")
    got = pseudonyms.with_pseudonyms(frame, "key").first()
    assert got[1:] == (1, 2, 1) and got.text != "10.20.30.40"


def test_pseudonyms_keep_format_and_link(spark):
    # invented personal data
    values = ["4111 1111 1111 1111", "+1 (212) 555-0147", "10.20.30.40", "2024-02-29", "078-05-1120", "jo.doe7@example.com"]
    invalid = ["4111 1111 1111 1112", "10.20.30.400", "2024-02-30"]
    frame = spark.createDataFrame([(1, " ; ".join(values)), (2, "x " + values[0]), (3, " ; ".join(invalid)), (4, None), (5, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(frame, "key").collect()}
    new = got[1].text.split(" ; ")
    shape = lambda v: re.sub("[a-z]", "a", re.sub("[0-9]", "9", v))
    assert got[1].n_replaced == 6 and all(a != b for a, b in zip(new, values))
    assert [shape(v) for i, v in enumerate(new) if i != 2] == [shape(v) for i, v in enumerate(values) if i != 2]
    assert got[2].text == "x " + new[0]
    assert got[3].text == " ; ".join(invalid) and got[3].n_replaced == 0
    assert got[4].text is None and got[5].text == ""


def test_pseudonyms_of_any_area_code_and_of_dates_with_a_time(spark):
    # invented personal data
    texts = ["+1 (017) 555-7713", "(212) 055-0147", "2024-02-29T12:00", "2024-02-29", "2024-02-29th"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.with_pseudonyms(frame, "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0]) and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", got[1])
    assert got[0] != texts[0] and got[1] != texts[1]
    assert got[2] == got[3] + "T12:00" and got[3] != texts[3] and got[4] == texts[4]


def test_sketches_compare_with_edited_text(spark, docs):
    got = {r.doc_id: r for r in sketches.compare_with_edits(docs, group_bytes=9000).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        t, other = t or "", TEXTS[i - 1] or ""
        cut = len(t) // 3
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - cut] + other[:cut]).encode()).hexdigest()
    assert got[3].fingerprint == got[4].fingerprint and got[4].near_next == 1.0
    assert got[6].near_edited > 0.5 > got[6].near_next


def test_near_duplicates_form_classes(spark):
    base = text(9, 300).split()
    near = base.copy()
    near[100] = "other"
    half = base[:150] + text(10, 150).split()
    rows = [(i, " ".join(w)) for i, w in enumerate([base, near, half, base])] + [(4, None), (5, ""), (6, "one"), (7, "two")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7}


def test_near_duplicates_in_families_of_similar_texts(spark):
    # made up for the test: all texts share most words, and only two by two they are near-duplicates
    base, rows = text(50, 400).split(), []
    for i in range(60):
        random = np.random.default_rng(5000 + i)
        own = base.copy()
        for at in random.choice(80, 2, replace=False) * 5:
            own[at] = f"own{i}"
        for copy in range(2):
            new = own.copy()
            for at in np.random.default_rng(9000 + 2 * i + copy).choice(80, 4, replace=False) * 5 + 2:
                new[at] = f"copy{i}-{copy}"
            rows.append((2 * i + copy, " ".join(new)))
    sets = [{tuple(t.split()[j:j + 5]) for j in range(396)} for _, t in rows]
    of = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and of[i] != of[j]:
                of = [min(of[i], of[j]) if c in (of[i], of[j]) else c for c in of]
    assert len(set(of)) > 20
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] != c for i, c in enumerate(of)) <= 2


def test_quality_on_held_out_texts(spark):
    rows = [(i, text(i, 40) if i % 2 else text(i, 40).replace(" ", "!! "), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train_quality(frame.where("doc_id < 300"))
    got = quality.with_quality(frame.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in got) >= 95
    assert 0 <= quality.with_quality(spark.createDataFrame([(None,)], "text string"), model).first().score <= 1


def test_mixture_meets_targets(spark):
    rows = [(i, ("a", "b", None)[i % 3], 10 * (i % 7)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixture.mixture(frame, block_words=64).groupBy("doc_id", "source", "size", "target").agg({"n_words": "sum"}).collect()
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r["sum(n_words)"] for r in own) - own[0].target) <= 1
    assert len(got) == 300 and all(r["sum(n_words)"] <= 2 * r["size"] for r in got)
    assert mixture.mixture(frame.limit(0)).count() == 0


def test_targets_match_resharing_in_rounds(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 5, "e": 0, None: 700}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    weights = dict(zip(sizes, (5, 2, 1, 5, 2, 1)))
    want, open_sources = {}, set(sizes)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(want.values())
        level = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if weights[s] * level > 2 * sizes[s]}
        if not above:
            break
        want |= {s: 2 * sizes[s] for s in above}
        open_sources -= above
    want |= {s: weights[s] * level for s in open_sources}
    got = {r.source: r.target for r in mixture.source_targets(frame).collect()}
    assert got == pytest.approx(want)


def test_every_block_of_a_tiny_source_has_a_slot(spark):
    rows = [(0, "tiny", 3)] + [(i, "large", 1000) for i in range(1, 60)]
    got = mixture.mixture(spark.createDataFrame(rows, "doc_id long, source string, size long"), block_words=8)
    assert got.where("n_words > 0 AND slot IS NULL").count() == 0
    assert got.groupBy("slot").agg({"source": "min", "n_words": "sum"}).where("`sum(n_words)` > 8").count() == 0
    assert got.where("source = 'tiny'").agg({"n_words": "sum"}).first()[0] == 6

def test_bpe_matches_tiktoken_and_round_trips():
    tiktoken = pytest.importorskip("tiktoken")
    with open(bpe.default_rank_file(), "rb") as file:
        codec = bpe.TextCodec(file.read())
    exact = tiktoken.Encoding("test", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
                              mergeable_ranks=codec.words.ids, special_tokens={})
    odd = ["", " ", "a  b ", "x\n\n y", "it's  they'll\t\tgo ", "日本 語 ", "🎉 🎉🎉", "a\x1c b", "<|endoftext|>", text(5, 300)]
    for t, (ids, decoded) in zip(odd, codec.encode(odd)):
        assert ids == ",".join(map(str, exact.encode_ordinary(t))) and decoded == t


def test_bpe_keeps_no_pieces_between_calls():
    with open(bpe.default_rank_file(), "rb") as file:
        codec = bpe.TextCodec(file.read())
    tracemalloc.start()
    for start in range(0, 60_000, 20_000):  # words made up for the test, all different
        for _ in codec.encode([" ".join(f"w{i}x" for i in range(start, start + 20_000))]):
            pass
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 2_000_000


def test_boilerplate_lines_go_and_others_stay(spark):
    rows = [(i, f"own line {i}\nmenu", "s") for i in range(100)] + [(100, None, "s"), (101, "menu", "t"), (102, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(frame).collect()}
    assert got == {i: f"own line {i}" for i in range(100)} | {100: None, 101: "menu", 102: ""}


def test_copies_of_a_page_keep_their_text(spark):
    # made up for the test: a text with exact copies, one with edited copies, and pages that share a footer
    copied = "\n".join(text(i, 12) for i in range(20, 30))
    edited = [text(i, 12) for i in range(30, 40)]
    texts = [copied] * 60 + ["\n".join(edited[:i % 10] + [text(1000 + i, 12)] + edited[i % 10 + 1:]) for i in range(60)]
    texts += [text(2000 + i, 60) + "\nfooter" for i in range(80)]
    frame = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate(frame).collect()}
    assert got == {i: t.removesuffix("\nfooter") for i, t in enumerate(texts)}


def test_small_sites_lose_their_footer(spark):
    frame = spark.createDataFrame([(i, f"own line {i}\nfooter", "s") for i in range(9)], "doc_id long, text string, source string")
    assert {r.text for r in site_lines.drop_boilerplate(frame).collect()} == {f"own line {i}" for i in range(9)}


def test_pages_of_boilerplate_only_count_all_their_lines(spark, tmp_path):
    texts = [f"own line {i}, which is long enough\nmenu" for i in range(20)] + ["menu", "menu\n", "\nmenu\nmenu", "", None]
    frame = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_dropped int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in site_lines.document_lines_without_boilerplate(spark, str(tmp_path)).collect()}
    want = {}
    for i, t in enumerate(texts):
        lines = [] if t is None else t.split("\n")
        want[i] = (None if t is None else "\n".join(x for x in lines if x != "menu"), len(lines), lines.count("menu"))
    assert got == want
    assert site_lines.drop_boilerplate(frame.limit(0)).count() == 0


def test_the_ratio_alone_decides_without_the_other_conditions(spark):
    random, lines = np.random.default_rng(4), [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(random.choice(lines, 4)), "ab"[i % 2]) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {}
    for site in "ab":
        pages = {t for _, t, s in rows if s == site}
        common = {x for x in lines if sum(x in t.split("\n") for t in pages) > 0.15 * len(pages)}
        want |= {i: "\n".join(x for x in t.split("\n") if x not in common) for i, t, s in rows if s == site}
    got = site_lines.drop_boilerplate(frame, max_ratio=0.15, min_pages=1, own_share=0).collect()
    assert {r.doc_id: r.text for r in got} == want and len(set(want.values())) > 20


def test_url_rules_match_brute_force(spark):
    urls = [None, "", "no-scheme.com/en/", "http://com", "http://com/", "https://WWW.Example.com/en/x?q", "http://example.com/en/",
            "http://a.example.com/en/1#t", "http://a.net/es/", "http://a.net/e", "http://xcom/en/", "http://b.com/en/", "http://b.com/en/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def judge(url):
        _, mark, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if mark else "").groups()
        host = host.lower()
        fits = [r for r in url_rules.SITE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return (host, path, best.host + best.path, best.verdict) if best else (host, path, None, "allow")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.url_verdicts(frame, url_rules.SITE_RULES, spread=3).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
