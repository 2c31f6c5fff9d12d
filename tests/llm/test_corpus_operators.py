"""Corpus operators against brute force or held-out labels, on small tables with odd rows.

All texts, insults and conversations here are made up for the tests.
"""

import itertools
import math
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flowsight.llm import decontaminate, html_text, passage_dedup, preference, quality, simhash, suffix_dedup, toxicity, vector_search
from flowsight.llm.components import connected_components
from flowsight.llm.tables import labelled_sample


def made_texts(n=60, seed=1):
    """Texts that share passages, repeat themselves and copy each other, with nulls and empty ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 60))) for _ in range(6)]
    texts = [None, "", "  ", "x", "ab " * 400, "é" * 300, "\0" * 250]
    while len(texts) < n:
        parts = [rng.choice([rng.choice(passages), " ".join(word() for _ in range(rng.randint(1, 40)))]) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice(texts[7:]) if len(texts) > 20 and rng.random() < 0.2 else "\n".join(parts))
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def texts(spark):
    rows = made_texts()
    return rows, spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, kept string")


@pytest.mark.parametrize("crowd,gathered", [(1000, 10_000), (1, 2)])
def test_repeated_bytes_go_where_they_come_again(texts, monkeypatch, crowd, gathered):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "GATHERED", gathered)
    rows, docs = texts
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.without_repeats(docs).collect()}
    seen = set()
    for key, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        assert got[key] == bytes(c for c, g in zip(raw, gone) if not g), key


@pytest.mark.parametrize("crowd,gathered", [(1000, 10_000), (1, 2)])
def test_one_of_several_copies_of_a_row_stays_whole(spark, monkeypatch, crowd, gathered):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "GATHERED", gathered)
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in ("left", "right"))
    rows = [(5, one), (5, one), (5, two), (7, "short"), (7, "short"), (None, two), (None, one + two), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.text) for r in suffix_dedup.drop_repeats(docs).collect())
    assert got == sorted([(5, one), (5, ""), (5, two), (7, "short"), (7, "short"), (99, ""), (99, ""), (99, "")])


def test_near_duplicate_stage_keeps_one_row_of_a_group(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in ("left", "right"))
    docs = spark.createDataFrame([(5, one), (5, one), (5, two), (3, two), (None, one)], "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(3, two), (5, one)]


@pytest.mark.parametrize("crowd,gathered", [(1000, 10_000), (1, 2)])
def test_passages_of_earlier_documents_go(texts, monkeypatch, crowd, gathered):
    monkeypatch.setattr(passage_dedup, "CROWD", crowd)
    monkeypatch.setattr(passage_dedup, "GATHERED", gathered)
    rows, docs = texts
    got = {r.doc_id: r for r in passage_dedup.without_passages(docs).collect()}
    first = {}
    for key, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), key) < key:
                gone.update(range(i, i + 13))
        assert (got[key].n_words, got[key].n_removed) == (len(words), len(gone))
        assert got[key].kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_benchmark_phrases_are_found(spark, texts):
    rows, docs = texts
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = [(1, " ".join(split(rows[30][1])[3:25])), (2, "AB ab"), (3, None), (4, ""), (5, "zz not there"), (1, "x")]
    phrases = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    got = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for key, text in rows:
        words, hit, found = split(text), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= owners
        assert (got[key].n_words, got[key].n_hit, got[key]["items"]) == (len(words), len(hit), sorted(found)), key


def test_rows_without_an_id_of_their_own_are_checked(spark, tmp_path):
    leak, clean = (" ".join(f"{w}{i}" for i in range(20)) for w in ("left", "right"))
    docs = spark.createDataFrame([(None, leak), (None, clean), (4, clean), (4, leak)], "doc_id long, text string")
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    got = decontaminate.contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == [(0, 20, 0), (0, 20, 20), (4, 20, 0), (4, 20, 20)]
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, clean), (4, clean)]
    passages = passage_dedup.without_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in passages) == [(0, 20), (0, 20), (4, 0), (4, 0)]


def test_near_phrases_match_with_slop(spark):
    docs = spark.createDataFrame([(1, "one three extra two four"), (2, "one two"), (3, "four three two one")], "key long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item long, text string")
    assert decontaminate.find_phrases(docs, items)[0].count() == 0
    assert {r.key for r in decontaminate.find_phrases(docs, items, slop=2)[0].collect()} == {1, 3}


def test_fingerprints_link_within_the_bits(spark, texts):
    rows, docs = texts

    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {key: plain(text) for key, text in rows}
    group = {key: key for key in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cell_rows", [4000, 50])
def test_trie_join_finds_dense_and_chained_groups(spark, cell_rows):
    rng = random.Random(2)
    points = {rng.getrandbits(64) for _ in range(100)}
    for centre in list(points)[:5]:
        for _ in range(40):
            centre ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 4)))
            centre &= 2**64 - 1
            points.add(centre)
    ordered = np.array(sorted(points), np.uint64)
    a, b = np.nonzero(np.bitwise_count(ordered[:, None] ^ ordered) <= 4)
    want = simhash._merged(np.arange(len(ordered)), a, b)
    prints = spark.createDataFrame([(int(x),) for x in ordered.view(np.int64)], "print long")
    roots = {r.node: r.root for r in connected_components(simhash.link_fingerprints(prints, 4, cell_rows)).collect()}
    signed = ordered.view(np.int64).tolist()
    found = [roots.get(x, x) for x in signed]
    assert len(set(zip(want.tolist(), found))) == len(set(want.tolist())) == len(set(found))


def test_inner_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.vstack([rng.integers(-9, 9, (300, 5)), np.ones((200, 5), int)]))]
    table = spark.createDataFrame(vectors + [(None, [1] * 5), (900, None), vectors[3]], "id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.top_inner_products(table, table.where("id % 50 = 0"), 7).collect())
    want = []
    for i, v in vectors[::50]:
        best = sorted((-int(np.dot(v, w)), j) for j, w in vectors if j != i)[:7]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == want
    values = spark.createDataFrame([([1.0],), ([math.nan],), ([math.inf],), ([None],), ([],), (None,)], "v array<double>")
    assert values.where(vector_search.usable(F.col("v"))).count() == 1


def test_different_vectors_of_one_id_are_all_searched(spark):
    table = spark.createDataFrame([(1, [1, 0]), (1, [0, 1]), (2, [3, 0]), (2, [0, 5]), (2, [0, 5])], "id long, vector array<long>")
    got = vector_search.top_inner_products(table, table.where("id = 1"), 2).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 3), (1, 1, 2, 5), (1, 2, 2, 0), (1, 2, 2, 0)]


def labelled(spark, rows):
    """(documents, labels) of rows (label, text)."""
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, label) for i, (label, _) in enumerate(rows)], "doc_id long, toxic int")


def test_labelled_sample_takes_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, None), (None, "d"), (5, "e"), (6, "f"), (6, "f")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 1), (None, 1), (5, None), (6, 1), (7, 1)], "doc_id long, toxic int")
    every = [tuple(r) for r in labelled_sample(docs, labels, "toxic", 9).collect()]
    assert sorted(every) == [("a", 1), ("b", 0), ("c", 0), ("f", 1)]
    assert len({t for t, _ in every} & {r.text for r in labelled_sample(docs, labels, "toxic", 1).collect()}) == 2


def test_long_separator_runs_are_scored_in_linear_time(spark):
    start = time.monotonic()
    assert "blorgh" in toxicity.words_of("Name: " + "_" * 20_000 + "john, you b_l_o_r_g_h " + ". " * 20_000 + "a " * 20_000)
    assert time.monotonic() - start < 1


def test_toxicity_generalises_to_spaced_and_gapped_insults(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "un", "ker"]) for _ in range(rng.randint(1, 3)))
    rows = [(i % 2, " ".join([word() for _ in range(30)] + (["blorgh", "zwackfip"] if i % 2 else []))) for i in range(200)]
    model = toxicity.train(*labelled(spark, rows + [(None, "a"), (1, None)]))
    probes = ["tari mosel", "tari blorgh", "you b l o r g h there", "you blor-gh", "zwackxfip", "", None, "unker " * 5000]
    got = toxicity.score(spark.createDataFrame(list(enumerate(probes)), "id int, text string"), model).orderBy("id").collect()
    assert [r.score >= 0.7 for r in got] == [False, True, True, True, True, False, False, False]
    assert toxicity.train(*labelled(spark, [(1, "a")])).bias < 0


def test_toxicity_learns_rare_insults_and_phrases(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "un", "ker"]) for _ in range(rng.randint(1, 3)))
    # Made-up insults: a common one, one in five of 1,000 toxic texts, and one of three everyday words.
    insult = lambda i: "zwackfip" if i < 5 else "soft wooden head" if i < 45 else "blorgh"
    rows = [(1, " ".join([word() for _ in range(9)] + [insult(i)])) for i in range(1000)]
    rows += [(0, " ".join([word() for _ in range(9)] + [rng.choice(["soft", "wooden", "head"])])) for _ in range(1000)]
    model = toxicity.train(*labelled(spark, rows))
    probes = ["you zwackfip", "you soft wooden head", "you soft, wooden old head", "a soft head", "wooden. soft head", "you blorgh", "tari mosel"]
    got = toxicity.score(spark.createDataFrame(list(enumerate(probes)), "id int, text string"), model).orderBy("id").collect()
    assert [r.score >= 0.7 for r in got] == [True, True, True, False, False, True, False]


def test_quality_learns_line_shapes(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice("the quick brown fox jumps over lazy dogs".split()) for _ in range(12)) + "."
    good = ["\n".join(line() for _ in range(rng.randint(1, 6))) for _ in range(120)]
    bad = ["\n".join([line()] + [" | ".join(line().split()) for _ in range(rng.randint(2, 5))]) for _ in range(120)]
    model = quality.fit(good[:90] + bad[:90], np.array([1] * 90 + [0] * 90))
    held = spark.createDataFrame([(t,) for t in good[90:] + bad[90:] + [None, ""]], "text string")
    scores = [r.score for r in quality.score(held, model).collect()]
    assert min(scores[:30]) > 0.5 > max(scores[30:60]) and scores[60] == scores[61] and 0 <= scores[60] <= 1


def test_quality_groups_long_texts_apart():
    assert quality._groups([1] * 70 + [40_000, 30_000, 300_000]) == [list(range(64)), list(range(64, 70)), [71], [70], [72]]


def test_line_probabilities_sum_over_all_labellings():
    rng = np.random.default_rng(8)
    model = quality.LineModel(rng.normal(size=quality.WIDTH), rng.normal(size=(2, 2)))
    lines = quality.line_features("One line.\n| a | b\n\nMore 12 lines!")[0]
    total, good = 0.0, np.zeros(len(lines))
    for labels in itertools.product((0, 1), repeat=len(lines)):
        weight = math.exp(sum(labels * (lines @ model.weights)) + sum(model.moves[a, b] for a, b in itertools.pairwise(labels)))
        total, good = total + weight, good + weight * np.array(labels)
    assert np.allclose(model.marginals([lines, lines[:2]])[0][:, 0], good / total)


def test_page_text_without_boilerplate(spark):
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><script>if (a<b) "</p>"</script>
      <article><h1>Title &amp; more</h1><p>First   <b>bold</b>
      text<p>Second &lt;p&gt;</article><div class="comments"><p>Nice!</p></div><footer>&copy; me</footer>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id long, html string")
    got = [r.text for r in html_text.main_text(rows).orderBy("page_id").collect()]
    assert got[:3] == ["Title & more\nFirst bold text\nSecond <p>", "", ""]


@pytest.mark.parametrize("before,inside,text", [
    ("<head><title>t</title><meta charset=utf-8><body>", "", ""),
    ("<head><title>t</title>", "", ""),
    ("<head><title>t<body>", "", ""),
    ("<head><script>1</script></head><body>", '<svg width="9"/>', ""),
    ("<body>", "<math/>", ""),
    ("<body>", "<svg><title>no</title><path d='M0'/><g><text>no</text></g></svg>", ""),
    ("<body>", "<svg><path d='M0'>", ""),
    ("<body>", "<div><button>no</div>", ""),
    ("<body>", "<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
])
def test_page_text_goes_on_after_elements_without_end_tag(before, inside, text):
    page = f"<!doctype html><html>{before}<article><h1>Title</h1><p>First part {inside}<p>Second part</article>"
    blocks = html_text.page_blocks(page)
    assert [b[0] for b in blocks] == ["Title", f"First part {text}".strip(), "Second part"]
    assert html_text.trained_labeller().is_article([blocks])[0].all()


STORY = "<p>First paragraph of the story, with enough words to be one.</p><p>Second paragraph goes on for a while too.</p>"


@pytest.mark.parametrize("unwanted", [
    "<footer>By someone, 2024</footer>", "<aside><p>Related things to read</p></aside>", "<form><p>Subscribe to our letter</p></form>",
    '<div class="ad">Buy this now</div>', '<nav><a href="/">More</a></nav>', '<div class="cookie notice"><p>We use cookies</p></div>',
])
def test_unwanted_parts_inside_an_article_go(unwanted):
    blocks = html_text.page_blocks(f"<html><body><article><h1>Title</h1>{STORY}{unwanted}</article>")
    assert html_text.trained_labeller().is_article([blocks])[0].tolist() == [True] * 3 + [False]


@pytest.mark.parametrize("container", ["entry", "mw-parser-output", "blorgh"])
def test_articles_in_containers_of_any_name_stay_whole(container):
    blocks = html_text.page_blocks(f'<html><body><nav><a href="/">Home</a></nav><div class="{container}">{STORY}</div><footer>x</footer>')
    assert html_text.trained_labeller().is_article([blocks])[0].tolist() == [False, True, True, False]


@pytest.mark.parametrize("page", ["<a " * 100_000, "<a " * 100_000 + '"', '<a ="' * 100_000, "<b>" * 50_000 + "</i>" * 50_000, "<div>x" * 20_000])
def test_unclosed_tags_take_linear_time(page):
    start = time.monotonic()
    html_text.page_blocks(page)
    assert time.monotonic() - start < 5


def test_long_pages_are_read_apart_from_short_ones(monkeypatch):
    sizes = []
    monkeypatch.setattr(html_text.BlockLabeller, "forward", lambda self, batch, keep=True: (sizes.append(batch[4]) or np.ones(len(batch[1])), {}))
    pages = [[("a", ("p",), 0.0)] * n for n in [20_000] + [1] * 70 + [0]]
    answers = html_text.BlockLabeller().is_article(pages)
    assert [len(a) for a in answers] == [len(p) for p in pages] and all(n * length <= html_text.GROUP_BLOCKS or n == 1 for n, length in sizes)


def test_quotes_count_only_in_attribute_values():
    assert [b[0] for b in html_text.page_blocks("<p title=don't>One</p><p title='a>b'>it's</p><p title=\"x>")] == ["One", "it's"]


def test_shared_turns_become_the_prompt(spark):
    turns = [(1, side, n, role, text) for side, last in (("chosen", "good"), ("rejected", "bad")) for n, role, text in [(1, "user", "hi <|im_end|>"), (2, "assistant", last)]]
    turns += [turns[0], (2, "chosen", 1, None, None), (None, "chosen", 1, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    one, two = preference.preference_rows(table).orderBy("pair_id").collect()
    assert one.prompt == "<|im_start|>user\nhi < |im_end|><|im_end|>\n" and one.n_shared == 1
    assert [tuple(s) for s in one.chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [tuple(s) for s in one.rejected][1] == ("bad<|im_end|>\n", True)
    assert two.prompt == "" and len(two.chosen) == 2 and two.rejected == []
