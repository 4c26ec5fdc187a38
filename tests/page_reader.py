"""A plain reader of the museum site's pages, to compare the Spark extraction with.

It follows the events of the standard library's HTML parser, page by page.

"Text content" means the element's text with tags and script contents removed,
HTML entities decoded, runs of white space (``<br>`` included) collapsed to
one space, and trimmed. Links (``href``, ``src``) are returned exactly as
written in the markup.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_SKIP = {"script", "style"}
_WS = re.compile(r"\s+")


def _classes(attrs) -> set[str]:
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


def _attr(attrs, name):
    for k, v in attrs:
        if k == name:
            return v
    return None


def _raw_attr(tag_text: str | None, name: str) -> str | None:
    """An attribute's value as written in the start tag (no entity decoding)."""
    if not tag_text:
        return None
    m = re.search(rf"""\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", tag_text, re.IGNORECASE)
    if not m:
        return None
    return next(g for g in m.groups() if g is not None)


def _text(parts: list[str]) -> str:
    return _WS.sub(" ", "".join(parts)).strip()


class _Base(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self.skip += 1
            return
        self.start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if tag not in _SKIP:
            self.start(tag, attrs)
            self.end(tag)

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self.skip = max(0, self.skip - 1)
            return
        self.end(tag)

    def handle_data(self, data):
        if not self.skip:
            self.data(data)

    def start(self, tag, attrs):
        pass

    def end(self, tag):
        pass

    def data(self, data):
        pass


class _NextLink(_Base):
    def __init__(self):
        super().__init__()
        self.href = None
        self.found = False

    def start(self, tag, attrs):
        if not self.found and tag == "a" and "next-page" in _classes(attrs):
            self.found = True
            self.href = _raw_attr(self.get_starttag_text(), "href")


class _Collections(_Base):
    """``li`` items of every ``ul.list-items-1``: first ``h2`` text and first link."""

    def __init__(self):
        super().__init__()
        self.ul_depth = 0
        self.items: list[dict] = []
        self.cur = None
        self.h2 = None

    def _close_li(self):
        if self.cur is not None:
            if self.h2 is not None and self.cur["collection"] is None:
                self.cur["collection"] = _text(self.h2)
            self.items.append(self.cur)
        self.cur, self.h2 = None, None

    def start(self, tag, attrs):
        if tag == "ul":
            if self.ul_depth or "list-items-1" in _classes(attrs):
                self.ul_depth += 1
            return
        if not self.ul_depth:
            return
        if tag == "li" and self.ul_depth == 1:
            self._close_li()
            self.cur = {"collection": None, "href": None, "h2_seen": False}
        elif self.cur is not None:
            if tag == "h2" and not self.cur["h2_seen"]:
                self.cur["h2_seen"] = True
                self.h2 = []
            elif tag == "a" and self.cur["href"] is None:
                self.cur["href"] = _raw_attr(self.get_starttag_text(), "href")
            elif tag == "br" and self.h2 is not None:
                self.h2.append(" ")

    def end(self, tag):
        if not self.ul_depth:
            return
        if tag == "ul":
            self.ul_depth -= 1
            if not self.ul_depth:
                self._close_li()
        elif tag == "li" and self.ul_depth == 1:
            self._close_li()
        elif tag == "h2" and self.h2 is not None and self.cur is not None:
            self.cur["collection"] = _text(self.h2)
            self.h2 = None

    def data(self, data):
        if self.h2 is not None:
            self.h2.append(data)

    def result(self):
        self._close_li()
        return [(i["collection"], i["href"]) for i in self.items]


class _Cards(_Base):
    """Each ``a.roll-4``: its href, and alt and src of its first ``img``."""

    def __init__(self):
        super().__init__()
        self.cards: list[list] = []
        self.open = None

    def start(self, tag, attrs):
        if tag == "a":
            self.open = None
            if "roll-4" in _classes(attrs):
                card = [_raw_attr(self.get_starttag_text(), "href"), None, None, False]
                self.cards.append(card)
                self.open = card
        elif tag == "img" and self.open is not None and not self.open[3]:
            self.open[3] = True
            self.open[1] = _attr(attrs, "alt")
            self.open[2] = _raw_attr(self.get_starttag_text(), "src")

    def end(self, tag):
        if tag == "a":
            self.open = None

    def result(self):
        return [(c[0], c[1], c[2]) for c in self.cards]


class _Details(_Base):
    """First ``div.col-desc``, first ``p.department`` and the ``li`` items of the
    first ``div.box-cartel``. An unclosed element ends where the next element
    with class department or box-cartel starts, else at the end of the body."""

    def __init__(self):
        super().__init__()
        self.desc = None
        self.dept = None
        self.items: list[list[str]] = []
        self.mode = None
        self.depth = 0
        self.buf: list[str] | None = None
        self.done = {"desc": False, "dept": False, "cartel": False}
        self.li: list[str] | None = None

    def _finish(self):
        if self.mode == "desc":
            self.desc = _text(self.buf)
        elif self.mode == "dept":
            self.dept = _text(self.buf)
        elif self.mode == "cartel":
            self._close_li()
        self.mode, self.buf, self.depth = None, None, 0

    def _close_li(self):
        if self.li is not None:
            self.items.append(self.li)
            self.li = None

    def start(self, tag, attrs):
        cls = _classes(attrs)
        if self.mode and ({"department", "box-cartel"} & cls):
            self._finish()
        if self.mode is None:
            if tag == "div" and "col-desc" in cls and not self.done["desc"]:
                self.mode, self.depth, self.buf = "desc", 1, []
                self.done["desc"] = True
            elif tag == "p" and "department" in cls and not self.done["dept"]:
                self.mode, self.depth, self.buf = "dept", 1, []
                self.done["dept"] = True
            elif tag == "div" and "box-cartel" in cls and not self.done["cartel"]:
                self.mode, self.depth = "cartel", 1
                self.done["cartel"] = True
            return
        if tag == {"desc": "div", "dept": "p", "cartel": "div"}[self.mode]:
            self.depth += 1
        if tag == "br":
            self._put(" ")
        if self.mode == "cartel" and tag == "li":
            self._close_li()
            self.li = []

    def end(self, tag):
        if self.mode is None:
            return
        if self.mode == "cartel" and tag == "li":
            self._close_li()
            return
        if tag == {"desc": "div", "dept": "p", "cartel": "div"}[self.mode]:
            self.depth -= 1
            if self.depth == 0:
                self._finish()

    def _put(self, s):
        if self.mode in ("desc", "dept") and self.buf is not None:
            self.buf.append(s)
        elif self.mode == "cartel" and self.li is not None:
            self.li.append(s)

    def data(self, data):
        self._put(data)

    def result(self):
        if self.mode:
            self._finish()
        items = [_text(i) for i in self.items] + [None, None, None]
        return self.desc, self.dept, items[0], items[1], items[2]


# A marked section outside its place reads as a comment up to the next ">".
_STRAY_SECTION = re.compile(r"<!\[[^>]*>")


def _run(parser_cls, body):
    p = parser_cls()
    p.feed(_STRAY_SECTION.sub("", body))
    p.close()
    return p


def next_link(body: str | None) -> str | None:
    return None if body is None else _run(_NextLink, body).href


def collections(body: str | None) -> list[tuple]:
    return [] if body is None else _run(_Collections, body).result()


def cards(body: str | None) -> list[tuple]:
    return [] if body is None else _run(_Cards, body).result()


def details(body: str | None) -> tuple:
    return (None,) * 5 if body is None else _run(_Details, body).result()
