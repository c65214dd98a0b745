"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import main_text, mixing, near_duplicates, near_vectors, quality, secrets, sharding

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, ties, repeats, long texts and a column named like results."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 120))) for _ in range(60)]
    texts += [texts[0]] * 20 + [" ".join([*texts[i].split(), "omega"]) for i in range(20)]
    texts += [None, "", " \n\t", "long " * 40_000]
    rows = [(i, text, rng.choice(["a", "b", None]), 1, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "a", 1, 1)], "doc_id long, text string, source string, shard int, size int")


def test_shards_have_near_equal_bytes_and_gapless_slots(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    small = docs.where("coalesce(length(text), 0) < 10000")
    rows = sharding.shard_by_bytes(small, sharding.shard_key(F.col("text"), [F.col("doc_id")]), size, ["doc_id"], 4).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in small.collect())
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) < 2 * 1000
    assert sharding.shard_by_bytes(docs.limit(0), F.xxhash64("text"), size, ["doc_id"], 4).count() == 0


def test_a_group_is_cut_only_where_it_is_too_large(spark):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, "hot").otherwise((F.col("id") / 2).cast("int").cast("string")).alias("text"))
    got = sharding.shard_by_bytes(rows, sharding.shard_key(F.col("text"), [F.col("doc_id")]), F.lit(10), ["doc_id"], 6, 0.1).collect()
    shards = defaultdict(set)
    for r in got:
        shards[r.text].add(r.shard)
    assert len(shards["hot"]) >= 4
    assert sum(len(s) > 1 for text, s in shards.items() if text != "hot") == 0


def test_mix_meets_targets(docs):
    mixed = mixing.mix_sources(docs, mixing.MixPlan(n_shards=4)).collect()
    words = lambda text: len((text or "").encode().split())
    assert len(mixed) == docs.count() and all(r["size"] == words(r.text) for r in mixed)
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.placements)
        assert len(r.placements) <= 2 and all(0 <= p["shard"] < 4 for p in r.placements)
    assert {r.source: r.source_size for r in mixed} == dict(sizes)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for r in mixed:
        assert r.target <= 2 * sizes[r.source] + 1e-6 and 0 <= r.target - taken[r.source] <= 40_000
    again = mixing.mix_sources(docs, mixing.MixPlan(n_shards=4)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_excess_goes_to_the_other_sources():
    assert mixing.source_targets([100, 100, 100], mixing.MixPlan()) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([0, 10], mixing.MixPlan()) == [0, 15]
    quotas = mixing.shard_quotas([7, 0, 13], 6, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == [7, 0, 13] and np.ptp(quotas.sum(axis=1)) <= 2


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((k for (k, _), h in zip(rows, group, strict=True) if h == g and k is not None), default=None) for g in group}
    want = Counter((k, len(s), lowest[g], k == lowest[g]) for (k, _), s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 64))
    near = np.concatenate([base, base[:10] * 3, base[:15] + 0.3 * rng.standard_normal((15, 64))]).astype("f4")
    odd = [None, [0.0] * 64, [None, 1.0], [float("nan"), 1.0], []]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(near)] + [(100 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")).collect()}
    units = near.astype("f8") / np.linalg.norm(near.astype("f8"), axis=1)[:, None]
    links = units @ units.T >= 0.9
    assert {i: got[i].n_links for i in range(len(near))} == {i: int(n) - 1 for i, n in enumerate(links.sum(axis=1))}
    assert all(got[i].component_id == int(np.flatnonzero(links[i])[0]) for i in range(len(near)))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(100, 105))


@pytest.mark.parametrize("length", [2, 4, 8, 16, 32, 64])
def test_close_vectors_of_any_length_share_a_cap(length):
    rng = np.random.default_rng(length)
    base = rng.standard_normal((2000, length))
    near = base + rng.uniform(0.1, 0.5, (2000, 1)) * np.linalg.norm(base, axis=1, keepdims=True) / np.sqrt(length) * rng.standard_normal((2000, length))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (base, near))
    linked = (a * b).sum(axis=1) >= 0.9
    rules = near_vectors.fitted(length, near_vectors.CapRules())
    found = [near_vectors.caps(v[linked], rules) for v in (a, b)]
    assert linked.sum() > 500
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(*found, strict=True)]) >= 0.98
    assert np.mean([len(x) for x in found[0]]) < 150


def test_text_figures():
    text = "a b c a b c\na b c a b c\n\n# $x |\x0b<y>  é"
    figures = quality.text_figures(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert figures == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": 5, "n_dup_lines": 1, "n_repeat_words": 12}


def test_quality_keeps_prose_and_drops_junk(docs, spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(20))
    menu = " | ".join(f"entry{i}" for i in range(80))
    shout = " ".join(f"BUY{i}!!" for i in range(80))
    rows = [(1, prose + "\nAll rights reserved."), (2, menu), (3, shout), (4, "Too short."), (5, None), (6, "same again here " * 40)]
    got = {r.doc_id: r.verdict for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k, v in got.items() if v.kept] == [1]
    assert got[1].clean_text == prose
    assert quality.judge_documents(docs).count() == docs.count()


def test_quality_keeps_lines_of_all_scripts_wrapped_prose_and_lists():
    rules = quality.LineRules(min_words=1, max_repeat_percent=100)

    def cleaned(text: str) -> str:
        return quality.judge(text, rules)["clean_text"]

    for word, mark in (("բառ", "։"), ("ቃል", "።"), ("စာ", "။"), ("พูด", ""), ("λόγος", "\u037e")):
        text = " ".join([word] * 20) + mark
        assert cleaned(text) == text
    wrapped = "This one sentence is so long that it goes on and on over all of the next three lines\nand no mark is in the first or in the second of them as they are all filled up with\nJohn and his many friends who have so much to say to each other that it takes a while\nto end.\n"
    lists = "## Getting started\n- Whole milk\n> * Eggs\n# Notes"
    assert cleaned(wrapped + lists) == wrapped + lists
    junk = "\n".join(["word " * 30, "- Home - News - Shop", "- - -", "-", "BUY!! NOW!!", "word " * 16])
    assert cleaned("A sentence.\n" + junk + "\nAnother sentence.") == "A sentence.\nAnother sentence."


def test_secrets(docs, spark):
    # Credentials made up for this test.
    bare = "aB3" + "xY7z" * 9 + "q"
    access = "AKIA" + "Q2W3E4R5T6Y7"
    rows = [
        (1, f"x password: token: abcdefgh12 é secret='abcdefgh' {'0af1' * 8}"),
        (2, f"key {access} with {bare} at https://store.example.com/x"),
        (3, f"only {bare} at https://store.example.com/x"),
        (4, f"{access} {'far away ' * 60} {bare}"),
        (5, None),
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.scan_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    at = rows[0][1].index
    assert got[1] == [("assign", at("secret"), at("' ")), ("hex", at("0af1"), len(rows[0][1]))]
    assert [k for k, _, _ in got[2]] == ["access", "bare", "endpoint"]
    assert [rows[1][1][a:b] for _, a, b in got[2]] == [access, bare, "https://store.example.com/x"]
    assert got[3] == [] and [k for k, _, _ in got[4]] == ["access"] and got[5] == []
    assert secrets.scan_documents(docs).count() == docs.count()


def test_secrets_of_an_env_file_are_linked(spark):
    # Credentials made up for this test.
    access, bare = "AKIA" + "Q2W3E4R5T6Y7", "aB3" + "xY7z" * 9 + "q"
    rows = [(1, f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={bare}\n"), (2, f"AWS_SECRET_ACCESS_KEY={bare}\n"), (3, f"{access} secret={bare}")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.scan_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    at = rows[0][1].index
    assert got[1] == [("access", at(access), at(access) + 16), ("bare", at(bare), at(bare) + 40)]
    assert got[2] == [] and [k for k, _, _ in got[3]] == ["access", "assign"]


def test_main_text():
    page = """<html><head><title>t</title><script>var a = "</p>, x.";</script></head><body><nav><a>Menu, one.</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><article><h1>Title &amp; more</h1><p>First,   <b>bold</b>
    text.<p>Second, with words.<br>Third.</p><div id="comments"><p>Great, nice!</p></div></article><footer>End, all.</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst, bold text.\nSecond, with words.\nThird."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""
    assert main_text.main_text("1 < 2, a &lt; b") == "1 < 2, a < b"


def test_main_text_without_an_article_element_is_whole():
    text = "".join(f"<p>Sentence {i}, which has some words, commas, and a full stop at its end.</p>" for i in range(40))
    lines = [f"Sentence {i}, which has some words, commas, and a full stop at its end." for i in range(40)]
    menu = "<div><ul><li>Home</li><li>News</li></ul></div>"
    page = f"<html><body>{menu}<div><h1>Title</h1><p>Lead</p><div>{text}</div></div>{menu}</body></html>"
    assert main_text.main_text(page).split("\n") == ["Title", "Lead", *lines]
    assert main_text.main_text(page.replace("<h1>Title</h1>", "")).split("\n") == ["Lead", *lines]
    # A last part of the article in another container than the rest.
    ending = "<div><p>At the end, as always, there is one more paragraph, with some words, and more.</p></div>"
    split = f"<html><body>{menu}<div><h1>Title</h1><div>{text}</div>{ending}</div>{menu}</body></html>"
    assert main_text.main_text(split).split("\n") == ["Title", *lines, ending[8:-10]]


SENTENCES = [f"Sentence {i}, which has some words, commas, and a full stop at its end." for i in range(12)]
PROSE = "".join(f"<p>{s}</p>" for s in SENTENCES)


def test_main_text_keeps_elements_that_only_sound_like_furniture():
    parts = [("h2 id='social-life'", "Social life"), ("section id='related-work'", "Related work is here."), ("p class='share-price'", "The price."), ("div class='popup-books'", "Books.")]
    inside = "".join(f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in parts)
    furniture = "".join(f"<div class='{name}'>Away, with this.</div>" for name in ("related-posts", "comment-list", "shareButtons", "x ad"))
    page = f"<html><body><article>{PROSE}{inside}{furniture}</article></body></html>"
    assert main_text.main_text(page).split("\n") == [*SENTENCES, *(text for _, text in parts)]


def test_ratios_overrule_names_and_choose_the_text(monkeypatch):
    menu = "<div><table><tr><td>Home</td><td>News</td></tr></table></div>"
    page = f"<html><body>{menu}<div class='popup'><div>{PROSE}</div></div>{menu}</body></html>"
    assert main_text.main_text(page).split("\n") == SENTENCES
    monkeypatch.setattr(main_text, "content_weights", lambda blocks: np.array([b.tag == "td" for b in blocks], float))
    assert "Home" in main_text.main_text(page)


def test_main_text_of_long_pages_is_read_in_one_go():
    for html in ("<div>x. " * 20_000, "<div " * 100_000, "<p><b>a, b." * 20_000, "<article>x " * 20_000, "</b>" * 100_000 + "x"):
        started = time.process_time()
        assert main_text.main_text(html)
        assert time.process_time() - started < 10
