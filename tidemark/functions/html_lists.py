"""Heading-to-list extraction from one HTML page (the only Python step of the notice jobs).

Runs inside ``mapInArrow`` on the executors, one page at a time, using only
the standard library's tokenizer.  The tree is built with lenient rules:

* no end tag is implied: an unclosed element runs until an enclosing element
  closes, and an end tag with no matching open element is ignored;
* void elements (``br``, ``img``, ...) never hold children;
* text inside ``script`` and ``style``, comments and declarations add no text;
* adjacent text chunks form one text node, kept as written.

For every ``h3`` in document order, its list is the first later sibling ``ul``
or ``ol``; only when there is none, the first ``ul``/``ol`` inside the next
``lookahead`` sibling nodes (text nodes count but are skipped).  Every ``li``
below that list is one item; its text is the concatenated descendant text,
stripped.

One pass numbers the elements and notes where the text of each begins and ends in
the text of the page, so an element's text is a slice, and what lies below it is a
range of numbers.  Deep pages and pages with thousands of headings take no longer
than others of their length.
"""

from __future__ import annotations

from bisect import bisect_right
from html.parser import HTMLParser

# The void elements of the HTML standard.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
                           "track", "wbr"})
HIDDEN_TEXT_ELEMENTS = frozenset({"script", "style"})
LIST_TAGS = ("ul", "ol")


class Element:
    """``number`` to ``last`` are the numbers of the element and all below it, ``start`` to ``end`` its text.

    ``children`` has None for each text node; ``lists`` are the places of lists in it.
    """
    __slots__ = ("name", "parent", "place", "number", "last", "start", "end", "children", "lists")

    def __init__(self, name, parent, number, start):
        self.name, self.parent, self.number, self.start = name, parent, number, start
        self.last, self.end = number, start
        self.place = len(parent.children) if parent else 0
        self.children, self.lists = [], []


class Page(HTMLParser):
    """The elements of a page in document order, and its visible text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements, self.parts, self.length = [], [], 0
        self.open_counts = {}
        self.in_text = self.hidden = False
        self.stack = [Element("[document]", None, -1, 0)]
        self.feed(html)
        self.close()
        while self.stack:
            self._leave()
        self.text = "".join(self.parts)

    def _enter(self, tag) -> Element:
        parent = self.stack[-1]
        element = Element(tag, parent, len(self.elements), self.length)
        if tag in LIST_TAGS:
            parent.lists.append(element.place)
        parent.children.append(element)
        self.elements.append(element)
        self.in_text = False
        return element

    def _leave(self) -> Element:
        element = self.stack.pop()
        element.last, element.end = len(self.elements) - 1, self.length
        return element

    # -- tokenizer callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        element = self._enter(tag)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._enter(tag)

    def handle_endtag(self, tag):
        self.in_text = False
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            element = self._leave()
            self.open_counts[element.name] -= 1
            if element.name == tag:
                break

    def handle_data(self, data):
        hidden = self.stack[-1].name in HIDDEN_TEXT_ELEMENTS
        if not self.in_text or hidden != self.hidden:
            self.stack[-1].children.append(None)
        self.in_text, self.hidden = True, hidden
        if not hidden:
            self.parts.append(data)
            self.length += len(data)

    def _hidden_node(self, data):
        self.stack[-1].children.append(None)
        self.in_text = False

    handle_comment = handle_decl = handle_pi = unknown_decl = _hidden_node

    def text_of(self, element: Element) -> str:
        return self.text[element.start:element.end].strip()


def below(element: Element, found: list[Element], numbers: list[int]) -> list[Element]:
    """Those of ``found``, elements in document order with their ``numbers``, that lie below ``element``."""
    return found[bisect_right(numbers, element.number):bisect_right(numbers, element.last)]


def list_after(heading: Element, lists: list[Element], numbers: list[int], lookahead: int = 10) -> Element | None:
    """The list a heading introduces, by the sibling rule and then the look-ahead rule."""
    parent, after = heading.parent, heading.place + 1
    at = bisect_right(parent.lists, heading.place)
    if at < len(parent.lists):
        return parent.children[parent.lists[at]]
    for sibling in parent.children[after:after + lookahead]:
        if sibling is not None and sibling.last > sibling.number:
            first = bisect_right(numbers, sibling.number)
            if first < len(numbers) and numbers[first] <= sibling.last:
                return lists[first]
    return None


PREVIEW_CHARS = 1000


def extract_page(html: str | None, heading_tag: str = "h3", lookahead: int = 10) -> dict:
    """Headings, list items and page facts of one page.

    Returns ``title`` (None when absent or empty), ``headings`` (text of every
    heading in order), ``items`` (``(heading_pos, item_pos, heading, text)``),
    ``h3_count``, ``list_count``, ``preview`` and ``error`` (None on success).
    An empty page gives empty results; a page that cannot be parsed gives
    empty results and the error text.
    """
    out = {"title": None, "headings": [], "items": [], "h3_count": 0, "list_count": 0,
           "preview": "", "error": None}
    if not html:
        return out
    try:
        page = Page(html)
        lists = [e for e in page.elements if e.name in LIST_TAGS]
        items = [e for e in page.elements if e.name == "li"]
        list_numbers, item_numbers = [e.number for e in lists], [e.number for e in items]
        headings = [e for e in page.elements if e.name == heading_tag]
        title = next((e for e in page.elements if e.name == "title"), None)
        out["h3_count"], out["list_count"] = len(headings), len(lists)
        out["title"] = (page.text_of(title) or None) if title else None
        out["headings"] = [page.text_of(h) for h in headings]
        for pos, (heading, text) in enumerate(zip(headings, out["headings"])):
            found = list_after(heading, lists, list_numbers, lookahead)
            if found is not None:
                out["items"] += [(pos, i, text, page.text_of(item)) for i, item in enumerate(below(found, items, item_numbers))]
        out["preview"] = page.text[:PREVIEW_CHARS]
    except Exception as err:  # a broken page must not fail the job
        return {"title": None, "headings": [], "items": [], "h3_count": 0, "list_count": 0,
                "preview": "", "error": f"{type(err).__name__}: {err}"}
    return out
