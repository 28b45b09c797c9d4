"""Web pages, addresses and vectors: small made-up rows against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import exact_search, main_text, url_filter

# Made-up pages with an article between other blocks.
PAGE = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class='ad'>Buy "
        "{0}.</div><article><h1>Title {0}</h1><p>Some <b>bold</b> words,\n about &amp; around {0}.<p>More of it, with "
        "a line<br>break.</p><div class=comments><p>Nice article, thanks.</p></div></article><footer>&copy; {0}</footer>")


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(1)
    more = ["".join(f"<p>{'Words, and more. ' * n}</p>" for n in rng.integers(1, 30, rng.integers(0, 9)))
            for _ in range(150)]
    return main_text.fit_node_model([PAGE.format("it" * (i % 20)).replace("<p>More", text + "<p>More")
                                     for i, text in enumerate(more)])


def test_main_text_keeps_the_article_alone(model):
    odd = "<div id=cookie-notice><p>We use cookies, as you know.</p></div>"
    pages = [PAGE.format("x").replace("<article>", odd + "<article>"), None, "", "<p", "<script>if (a<b) x()"]
    assert main_text.extract_texts(pages, model) == [
        "Title x\nSome bold words, about & around x.\nMore of it, with a line break.", "", "", "", ""]


def test_headings_stay_whatever_their_ids_say(model):
    # A made-up page with ids that were made from the headings' words, and reader comments.
    heads = "".join(f"<section id={i}-x><h2 id={i}>About {i}</h2><p id={i}-1>Words, and more of them.</p></section>"
                    for i in ("comments-on-law", "tags", "related-work"))
    page = PAGE.format("x").replace("<div class=comments>", heads + "<section id=comments><p>First!</p></section><div class=comments>")
    text = main_text.extract_texts([page], model)[0]
    assert all(f"About {i}\nWords, and more of them." in text for i in ("comments-on-law", "tags", "related-work"))
    assert "First!" not in text and "thanks" not in text


@pytest.mark.parametrize(("source", "text"), [
    # Made-up markup with the faults that real pages have.
    ("a <svg viewBox='0'/> b <svg><path/><svg>x</svg>y</svg> c", "a b c"),
    ("a <datalist><option value=1><option value=2></datalist> b", "a b"),
    ("a <button-group>b</button-group> <title-bar>c</title-bar> d", "a b c d"),
    ("a <button>b <button>x</button> c", "a b c"),
    ('a <a href="x"">b</a> "c" <i title="1 > 0">d</i>', 'a b "c" d'),
    ("a <math><mi>x</mi></math> b", "a x b"),
    ("a <script src=x/>if (1 > 0) y()</script> b <script src='x'/> c <style>d", "a b c"),
    ("a <noscript>x</noscript> b <canvas> c <!-- d", "a b c"),
    ("a <textarea><p>x</p></textarea > b <title", "a b"),
])
def test_odd_markup_hides_nothing_but_its_own(source, text):
    assert [line for _, line in main_text.Page(source).blocks] == [text]


def test_every_page_gets_a_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE.format(1), "own"), (1, "u", PAGE.format(1), "own"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    assert main_text.extract_main_text(pages).count() == 3
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_the_longest_rule_decides_and_null_is_allowed(spark):
    urls = {"https://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://example.com/en": ("example.com", "/en", "com/", "allow"),
            "x://shop.net/es/#a": ("shop.net", "/es/", "net/es/", "block"),
            "http://com": ("com", "", None, None), "no address": ("", "", None, None), None: ("", "", None, "allow")}
    rows = url_filter.judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, path int")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_models_tell_held_out_addresses_apart(spark):
    rng = np.random.default_rng(0)
    # Made-up addresses: vowels with consonants are accepted, consonants alone rejected.
    good = ["".join(rng.choice(list("bdlm")) + rng.choice(list("aeio")) for _ in range(6)) for _ in range(300)]
    bad = ["".join(rng.choice(list("xqzkv"), 12)) for _ in range(300)]
    known = [(f"http://{w}.com/") for w in good[:200]] + [f"http://{w}.net/es/" for w in bad[:200]]
    new = {f"http://{w}.org/": "allow" for w in good[200:]} | {f"http://{w}.org/": "block" for w in bad[200:]}
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*known, *new]], "url string")).collect()
    assert np.mean([r.verdict == new[r.url] for r in rows if r.url in new]) > 0.95


def test_models_learn_words_and_other_scripts(spark):
    rng = np.random.default_rng(3)

    def addresses(words, end, n):
        return [f"http://{''.join(rng.choice(list('abcd'), 5))}{rng.choice(words)}{end}" for _ in range(n)]

    # Made-up addresses: the words of both kinds are told apart only by digits, by other scripts or by distant letters.
    good, bad = ["1357", "\u0431\u0434\u0433", "xyxxz"], ["2468", "\u05d0\u05d1\u05d2", "zyxxx"]
    known = addresses(good, ".com/", 300) + addresses(bad, ".net/es/", 300)
    new = dict.fromkeys(addresses(good, ".org/", 100), "allow") | dict.fromkeys(addresses(bad, ".org/", 100), "block")
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in [*known, *new]], "url string")).collect()
    assert len(rows) == len(known) + len(new)
    assert np.mean([r.verdict == new[r.url] for r in rows if r.url in new]) > 0.95


def test_no_rules_allow_everything(spark):
    assert url_filter.judge_urls(spark.createDataFrame([("http://a.b/",)], "url string"), []).first().verdict == "allow"


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CELL_CANDIDATES", 60)
    monkeypatch.setattr(exact_search, "CELL_QUERIES", 5)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (200, 20))  # few values, so many scores tie
    rows = [(i, [x / 64 for x in v.tolist()]) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20), (303, [float("inf")])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").select(
        "vec_id", exact_search.scaled("embedding").alias("v"))
    found = exact_search.top_neighbours(table.where("vec_id % 20 = 0"), table, 7).toPandas()
    assert set(found["query_id"]) == set(range(0, 200, 20))
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = pd.Series(vectors @ vectors[query]).drop(query)
        best = sorted(zip(-scores, scores.index))[:7]
        assert list(zip(-own["score"], own["vec_id"])) == best
    assert exact_search.top_neighbours(table.limit(0), table).count() == 0
