"""Main-text extraction on made-up pages whose articles are known."""

from __future__ import annotations

import time

import pytest

from stackwise.llm.extraction import align, choose_wrapper, extract_pages, read_page
from stackwise.llm.markup import parse

COLUMNS = "page_id long, url string, html string, text string, host string, layout string"


def _texts(spark, pages: list[tuple[int, str | None, str | None]]) -> dict[int, str]:
    rows = [(*p, "clash", "clash", "clash") for p in pages]
    found = extract_pages(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def _page(k: int) -> str:
    return (
        f'<html><head><title>T{k}</title></head><body><div class="menu"><a>Home {k}</a></div><script>x="</p>"</script>'
        f'<div class="text"><h1>Head {k}</h1><p>Fish &amp; <b>chips {k}<br>are\n good<p>{"more " * 20}{k}'
        f'<div class="comments">Nice {k}</div></div><footer>Legal {k}</footer></body></html>'
    )


def _second_layout(k: int) -> str:
    return (
        f"<body><div class='top'>The Daily Example</div><table><tr><td><h1>Story {k}</h1><p>{f'word{k} ' * 30}</td></tr></table>"
        "<div class='legal'>All rights with the example</div></body>"
    )


def test_every_layout_of_a_host_has_its_wrapper(spark):
    pages = [(k, f"http://a.example/{k}", _page(k)) for k in range(9)]
    pages += [(100 + k, f"http://a.example/old/{k}", _second_layout(k)) for k in range(5)]
    got = _texts(spark, pages)
    for k in range(9):
        assert got[k] == f"Head {k}\nFish & chips {k} are good\n{'more ' * 20}{k}"
    for k in range(5):
        assert got[100 + k] == f"Story {k}\n{f'word{k} ' * 30}".strip()


def test_names_that_only_resemble_adverts_keep_their_text(spark):
    inside = (
        '<article><div data-id="comment-17">one</div><p class="ad-free">two</p><section id="notice-of-election">three</section>'
        '<p title="the class=ad">four</p><p>same on all pages</p><div class="cookie-notice">no</div><div id="adBox">no</div>'
        '<ol class="comment-list"><li>no</ol></article>'
    )
    got = _texts(spark, [(k, f"http://b.example/{k}", f"{inside}<article>own {k}</article>") for k in range(4)])
    assert got == {k: f"one\ntwo\nthree\nfour\nsame on all pages\nown {k}" for k in range(4)}


def test_copies_of_an_article_are_no_template(spark):
    copy = "<body><div class='x'><p>first part</p><p>a second and much longer part</p></div></body>"
    pages = [(k, f"http://c.example/{k}", copy) for k in range(20)] + [(30, "http://c.example/other", copy.replace("much longer", "very different"))]
    got = _texts(spark, pages)
    assert got[0] == "first part\na second and much longer part"


def test_odd_pages(spark):
    odd = [(20, None, None), (21, "x", ""), (22, "y", "<div>" * 3000 + "deep"), (23, "http://d.example", "plain"), (24, None, "<script>x")]
    assert _texts(spark, odd) == {20: "", 21: "", 22: "deep", 23: "plain", 24: ""}
    repeated = extract_pages(spark.createDataFrame([(1, "u", "<p>a")] * 3, "page_id long, url string, html string"))
    assert [r.text for r in repeated.collect()] == ["a"] * 3
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("part", ["<a ", '<a "', "<script ", "<!", "<a x='\"", "<p class=", "a" * 9, '<a "<a" '])
def test_broken_pages_are_read_in_linear_time(part):
    start = time.perf_counter()
    parse(part * 100_000)
    assert time.perf_counter() - start < 5


def test_trees_are_matched_in_order():
    template = ["/b/x/p", "/b/y/p", "/b/z"]
    assert set(align(template, ["/b/x/p", "/b/z", "/b/new"])) == {"/b", "/b/x", "/b/x/p", "/b/z"}
    assert set(align(template, ["/b/z", "/b/x/p", "/b/y/p"])) == {"/b", "/b/x", "/b/x/p", "/b/y", "/b/y/p"}
    assert choose_wrapper({"/body/div.a/p": 95, "/body/div.b": 5}) == "/body/div.a"
    assert choose_wrapper({"/body/div.a/p": 95, "/body/h1": 5}) == "/body"
    assert choose_wrapper({"/body/div": 0}) is None


def test_layout_is_where_most_text_stands():
    assert read_page(_page(1))["layout"] == "/html/body/div.text"
