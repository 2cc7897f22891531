"""Heading-to-list extraction on small hand-written pages."""

from __future__ import annotations

import time

import pytest

from tidemark.functions.html_lists import extract_page

H1 = "<h3>July 10, 2025</h3>"
H2 = "<h3>July 11, 2025</h3>"


@pytest.mark.parametrize("body,want", [
    (H1 + "<p>x</p><ol><li>a</li><li>b</li></ol>", [(0, "a"), (0, "b")]),
    (H1 + "<ul><li>a</li></ul><ul><li>b</li></ul>", [(0, "a")]),
    (H1 + " " + H2 + "<ul><li>a</li></ul>", [(0, "a"), (1, "a")]),
    (H1 + "<ul><li>a<ul><li>b</li></ul></li></ul>", [(0, "ab"), (0, "b")]),
    (H1 + "<div><ul><li>a</li></ul></div>", [(0, "a")]),
    (H1 + "\n  <div><ul><li>a</li></ul></div>", [(0, "a")]),
    (H1 + "<div><ul><li>a</li></ul></div><ul><li>b</li></ul>", [(0, "b")]),
    (H1 + "<ul><li><b>a</b> &amp; b</li></ul>", [(0, "a & b")]),
    ("<div>" + H1 + "</div><ul><li>a</li></ul>", []),
    # unclosed items swallow the next one; a stray end tag is ignored
    (H1 + "<ul><li>a<li>b</ul>", [(0, "ab"), (0, "b")]),
    (H1 + "<ol><li>a</li></ul><li>b</li></ol>", [(0, "a"), (0, "b")]),
    # comments, scripts and styles add no text
    (H1 + "<ul><li><!-- x -->a<script>var s='<li>z</li>';</script><style>p{}</style></li></ul>", [(0, "a")]),
    # all other text stays as written
    (H1 + "<ul><li><template>a<b>b</b></template><i>c</i>  <i>d</i></li></ul>", [(0, "abc  d")]),
    # void elements hold no children
    (H1 + "<ul><li>a<br>b</li><li>c<img src=x>d</li></ul>", [(0, "ab"), (0, "cd")]),
    # a heading without any list emits nothing
    (H1 + "<p>nothing</p>", []),
])
def test_page_structure(body, want):
    got = [(h, t) for h, _, _, t in extract_page(body)["items"]]
    assert got == want


def test_lookahead_counts_text_nodes():
    far = H1 + "".join("<p>x</p>\n" for _ in range(5)) + "<div><ul><li>late</li></ul></div>"
    assert extract_page(far)["items"] == []
    near = H1 + "<p>x</p><div><ul><li>near</li></ul></div>"
    assert [t for *_, t in extract_page(near)["items"]] == ["near"]


def test_page_facts():
    page = ("<html><head><title> Corporate actions </title></head><body>" + H1 +
            "<ul><li>one</li></ul><h3>No date</h3><ol></ol></body></html>")
    out = extract_page(page)
    assert out["title"] == "Corporate actions"
    assert out["h3_count"] == 2 and out["list_count"] == 2
    assert out["headings"] == ["July 10, 2025", "No date"]
    assert [(h, i, t) for h, i, _, t in out["items"]] == [(0, 0, "one")]
    assert out["error"] is None


def test_long_pages_take_time_in_proportion():
    def seconds(count):
        page = "<div>" + (H1 + "<p>x</p>") * count + "<ul>" * count + "<li>a</li>" + "</ul>" * count + "</div>"
        start = time.process_time()
        assert len(extract_page(page)["items"]) == count
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_empty_and_deep_pages():
    assert extract_page(None)["items"] == [] and extract_page("")["h3_count"] == 0
    deep = H1 + "<ul><li>x" + "<div>" * 20000 + "deep" + "</div>" * 20000 + "</li></ul>"
    items = extract_page(deep)["items"]
    assert items[0][3] == "xdeep"
