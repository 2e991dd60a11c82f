"""Pages, hosts, vectors and graph components on small made-up inputs."""

import time

import numpy as np
import pytest

from shopstream.llm import html_text, url_reputation, vector_pairs
from shopstream.llm.components import components


def test_layout():
    page = """<title>no</title><h1>Head &amp; line</h1><p>One <b>two<br>three<p hidden>no<p>Four<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>Size<tr><td>long name<td>1</table><pre>
 a  b
   c</pre><div style="display: none">no<p>no</div><script>if(a<b){"</p>"}</script>tail"""
    assert html_text.text_of(page) == "Head & line\n\nOne two\nthree\n\nFour\n\n- a\n- b\n  3. x\n  4. y\n\nName       Size\nlong name  1\n\n a  b\n   c\n\ntail"


def test_head_ends_where_it_is_left_open():
    for rest in ("<p>Hello", "Hello", "<br>Hello", "<meta name=a><script>no</script>\n<b>Hello</b>", "<body>Hello"):
        assert html_text.text_of(f"<html><head><title>T</title>{rest}").strip() == "Hello"


def test_all_content_of_rows_and_drawings_is_kept():
    assert html_text.text_of("<table><tr><form><td>text</td></form></tr></table>") == "text"
    page = "<div><table><tr>first<td>a<td>b</tr><tr><div>second<td>long</td></div><td>d</tr></table></div>"
    assert html_text.text_of(page) == "first\nsecond\na     b\nlong  d"
    assert html_text.text_of("<table><tr><template><td>no</td></template><td>yes</table>") == "yes"
    assert html_text.text_of("<noscript><table><tr><td>no</noscript>yes") == "yes"
    assert html_text.text_of("<svg><title>no</title><defs/><text>A</text><text>B</text><desc>no</desc></svg> <math><mi>x</mi><mo>=</mo><mn>1</mn></math>") == "A B x=1"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "a < b <3 <"), (5, "</p></td><td>x</table>"), (None, "<p>y"), (1, None)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert [r.text for r in got] == [None, "", "deep", "a < b <3 <", "x", "y", None]


def test_url_rules_and_reputation(spark):
    urls = [
        ("http://A.example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("x://b.net/fr", "b.net", "/fr", "net/", "block"),
        ("http://example.com/de/9#t", "example.com", "/de/9", "example.com/de/", "block"),
        ("http://notexample.com/de/9", "notexample.com", "/de/9", None, "allow"),
        ("http://q.org", "q.org", "", None, "allow"),
        ("http://bad.com/a", "bad.com", "/a", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(n, u[0], "clash") for n, u in enumerate(urls)], "page_id long, url string, verdict string")
    outcomes = spark.createDataFrame([("bad.com", 1)] * 200 + [("good.com", 0)] * 200 + [("q.org", None), ("b.net", 0)], "host string, bad int")
    got = sorted(url_reputation.judge(pages, outcomes).collect())
    assert [tuple(r)[1:5] for r in got] == [u[1:] for u in urls]
    assert url_reputation.judge(pages.limit(0), outcomes.limit(0)).collect() == []


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 16))
    vectors = [centres[n % 20] + rng.standard_normal(16) * 0.25 for n in range(300)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.9
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0])]
    got = {r.vec_id: r for r in vector_pairs.links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 306 and linked.sum() > 1000
    for n in range(300):
        reached, new = {n}, {n}
        while new:
            new = {int(j) for i in new for j in np.flatnonzero(linked[i])} - reached
            reached |= new
        assert (got[n].n_links, got[n].component_id, got[n].kept) == (linked[n].sum() - 1, min(reached), n == min(reached))
    assert all(got[n].n_links == 0 and got[n].kept for n, _ in odd)


def test_vectors_are_joined_from_the_table_without_a_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(n, (rng.standard_normal(6) + [n % 5, 0, 0, 0, 0, 0]).tolist()) for n in range(400)], "vec_id long, embedding array<double>")
    whole = sorted(vector_pairs.links(vectors).collect())
    plans, stored = {}, vector_pairs.stored

    def noted(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df)

    monkeypatch.setattr(vector_pairs, "stored", noted)
    monkeypatch.setattr(vector_pairs, "PACKED", 50)
    monkeypatch.setattr(vector_pairs, "STEP", 16)
    assert sorted(vector_pairs.links(vectors).collect()) == whole
    assert sum(r.n_links for r in whole) > 400
    assert "Exchange" not in plans["first", "reached", "links"]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 150)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 150)}


# Made-up pages and what a reader sees of them.
SEEN = {
    "<a title=don't>visible text, it's here</a> more": "visible text, it's here more",
    """<a href="x>y" b='>'>t</a> <a href=/x?a="b>c</a>""": "t c",
    '<p style="visibility:hidden">no <b style="visibility: visible">yes</b> no</p>': "yes",
    '<select><option>a<option>b</select><input type=submit value="Go &amp; see"><input type=hidden value=x>': "a b Go & see",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "before <b and a tag that never ends": "before",
}


@pytest.mark.parametrize("html", SEEN)
def test_what_a_reader_sees(html):
    assert html_text.text_of(html) == SEEN[html]


@pytest.mark.parametrize("part", ["<b ", "<! ", '<b x="', "<p><button><b><div>", "</", "<li>"])
def test_long_runs_of_broken_tags_take_little_time(part):
    start = time.process_time()
    html_text.text_of(part * (300_000 // len(part)))
    assert time.process_time() - start < 5
