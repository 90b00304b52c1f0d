import os
import random
import time

import pytest

from jobtrail.llm import html_text, token_counts

PAGES = {
    "<p>One<p>two <b>bold</b>, x<br>next<div>block</div>tail": "One\n\ntwo bold, x\nnext\n\nblock\ntail",
    "<html><head><title>t</title><style>p{}</style><body>a &amp; b<script>if (1<2) x()</script> c": "a & b c",
    "<head><title>t</title><p>Hello": "Hello",
    "<html><head>\n<meta charset=utf-8><noscript><p>no</p></noscript><style>p{}</style>\nHello <b>you</b>": "Hello you",
    "<!doctype html><title>t</title><h1>Top</h1>text": "Top\n\ntext",
    "Let <math><semantics><mi>x</mi><annotation>no</annotation></semantics></math> be": "Let x be",
    "<p>a <math><mfrac><mn>1</mn><mn>2</mn></mfrac><mi>x</mi></math>, <math display=block><mi>y</mi></math>so": "a 1 2 x,\ny\nso",
    "<p>See <svg><title>no</title><defs><text>no</text></defs><path d='M0'/><text>Oil</text><text>Gas</text></svg> here": "See\nOil\nGas\nhere",
    "<ul><li>a<li>b<ol start=9><li>x<li>y</ol></ul>end": "- a\n- b\n\n  9. x\n  10. y\n\nend",
    "<table><tr><th>Name<th>Age<tr><td>Jo<td>7<tr><td colspan=2>long cell</table>": "Name      | Age\nJo        | 7\nlong cell |",
    "<table><tr><td rowspan=2>a<td>b<td rowspan=0>c<tr><td>d<td>e<tr><td>f</table>": "a | b | c\n  | d |   | e\nf",
    "<table><tbody><tr><td rowspan=9 colspan=2>a<td>b<tr><td>c<tbody><tr><td>d</table>": "a |  | b\n  |  | c\nd",
    "<table><tr><td><p>a<p>b</td><td>c</td></tr></table>": "a | c\n  |\nb |",
    "<div hidden>no</div><p style='display: none'>no</p>yes<template>no</template>": "yes",
    "<pre>a\n  b</pre>c": "a\n  b\n\nc",
    "</p></table>stray </div>ends": "stray ends",
    "": "",
    "plain": "plain",
}


@pytest.mark.parametrize("html", PAGES)
def test_pages(html):
    assert html_text.visible_text(html) == PAGES[html]


def test_all_words_survive_any_nesting():
    rng = random.Random(1)
    tags = "p div ul ol li table tr td th b span h1 pre dl dt dd section caption tbody a".split()
    for _ in range(300):
        out, words = [], []
        for i in range(40):
            words.append(f"w{i}")
            out.append(rng.choice([f"<{rng.choice(tags)}>", f"</{rng.choice(tags)}>", " "]) + f" w{i} ")
        assert sorted(html_text.visible_text("".join(out)).replace("|", " ").split(), key=len) != []
        got = {w for w in html_text.visible_text("".join(out)).split() if w.startswith("w")}
        assert got == set(words), "".join(out)


@pytest.mark.parametrize("piece", ["<a ", "<table><tr><td>x ", "<div>x ", "<ul><li>x ", "<div></p>", "<svg><title>t</title>"])
def test_time_grows_with_the_length_of_a_page(piece):
    """Deep and broken pages take a small multiple of what half of them takes."""

    def seconds(times):
        best = []
        for _ in range(3):
            start = time.process_time()
            html_text.visible_text(piece * times)
            best.append(time.process_time() - start)
        return min(best)

    assert seconds(8000) < 3 * seconds(4000) + 0.05


def test_deep_pages_keep_their_words():
    page = "<p>start" + "".join(f"<div><table><tr><td>w{i}" for i in range(600)) + "<div hidden><b>never</b></div>"
    assert html_text.visible_text(page).split() == ["start", *[f"w{i}" for i in range(600)]]


def test_a_tag_that_never_ends_is_no_text():
    assert html_text.visible_text("<p>1 < 2 <a href='x") == "1 < 2"
    assert html_text.visible_text("a <3") == "a <3"


def test_table_of_pages(spark):
    rows = [(1, None, "u", "old"), (2, "<p>x</p>" * 20_000, "u", "old"), (None, "<div>" * 5000 + "deep", None, "old")]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string"))
    assert out.columns == ["page_id", "url", "text"]
    got = {r.page_id: r.text for r in out.collect()}
    assert got == {1: "", 2: "\n\n".join("x" * 20_000), None: "deep"}


def plain_count(part, scores):
    best = [(0.0, 0)]
    for end in range(1, len(part) + 1):
        ways = [(best[a][0] + scores[part[a:end]], best[a][1] - 1) for a in range(end) if part[a:end] in scores]
        best.append(max(ways))
    return -best[-1][1]


def test_token_counts_match_a_plain_version(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = token_counts.read_scores(path)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("thers né,", k=rng.randint(1, 12))) for _ in range(30)) for _ in range(20)]
    texts += [None, "", " ", "  two", "x" * 3000, "the " * 50_000, "日本語"]
    docs = spark.createDataFrame([(t, "a") for t in texts], "text string, n_tokens string")
    out = token_counts.count_tokens(docs, path)
    assert out.columns == ["text", "n_tokens"]
    for r in out.collect():
        first, *rest = (r.text or "").encode().split(b" ")
        parts = [first, *[b" " + p for p in rest]]
        sizes = {p: plain_count(p, scores) for p in set(parts)}
        assert r.n_tokens == sum(sizes[p] for p in parts)


def test_unknown_bytes_are_pieces():
    trie = token_counts.PrefixTrie({b"ab": -1.0, b"a": -1.0}, most=3)
    assert [trie.total([w]) for w in (b"ab", b"ac", b"", b"cc", b"abab")] == [1, 2, 0, 2, 2]
