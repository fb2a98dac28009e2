"""The main text of web pages, by a tree-structured graphical model of their DOM.

Every block element is a node that is either content or not. Its tag, names and share of
links speak for one or the other, and potentials between parent and child make neighbours
in the tree agree. Sum-product messages up and down the tree give exact marginals, from
which the weights are learned on labelled pages and the content is chosen.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callscope.llm.bpe import slices

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BREAKING = {"br", "hr"}  # the other void elements stand inside a word as well
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          # Formulas. Their annotations repeat them in another notation.
          "math", "semantics", "annotation", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "merror", "mpadded", "mphantom", "mfrac", "msqrt", "mroot",
          "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mprescripts", "mtable", "mtr", "mtd"}
SILENT = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "annotation", "canvas", "audio", "video"}
# An element of the first kind ends when one of the second starts inside its parent.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
            "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "option": {"option", "optgroup"}}
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}  # all else ends an open head
MARK = "data-main"  # in labelled pages: "1" starts content, "0" ends it
NAMES = re.compile(r"[a-z]+")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.S)
# In a script, "<!--" followed by "<script" makes the next "</script" a part of it.
SCRIPT_PARTS = re.compile(r"<!--(?:-?>)?|-->|<(/?)script(?=[\s/>])", re.I)
LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Page(HTMLParser):
    """Blocks of a page in document order (parent, features, label) and its text in pieces (block, text).

    Only labelled pages are searched for labels: others use the same attribute for scripts.
    """

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe", "noscript")  # these hold no tags or comments

    def __init__(self, html: str, labelled: bool = True):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.unended: set[str] = set()  # elements without an end tag in the rest of the page
        self.parents, self.names, self.labels, self.pieces = [-1], [{"tag:root"}], [0], []
        self.chars, self.linked = [0], [0]
        self.open: list[tuple[str, int]] = [("", 0)]  # elements and the block each is in
        self.opened = Counter()  # how many of each are open; inline ones by block
        self.links = self.silent = 0
        # Python converts no number of thousands of digits; eight without leading zeros are beyond all characters.
        html = LONG_REFERENCE.sub(lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), html)
        self.feed(html)
        self.close()

    def parse_html_declaration(self, i: int) -> int:
        """Sections <![...]> are comments up to the next >, whatever they name."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return COMMENT.match(self.rawdata, i).end()

    def parse_starttag(self, i: int) -> int:
        """Pass over the content of elements without markup; only that of a textarea is text."""
        start, tag = super().parse_starttag(i), self.cdata_elem
        if not tag:
            return start
        self.clear_cdata_mode()
        end = self._content_end(tag, start)
        if end < 0:  # a script or style goes on to the end of the page; the others are read as if they held markup
            return len(self.rawdata) if tag in ("script", "style") else start
        if tag == "textarea":
            self.handle_data(unescape(self.rawdata[start:end]))
        return end

    def _content_end(self, tag: str, start: int) -> int:
        """Where the end tag stands, or -1."""
        if tag == "script" and "<!--" not in self.unended:
            commented = nested = False
            for part in SCRIPT_PARTS.finditer(self.rawdata, start):
                if part[1] is None:
                    commented = part[0] == "<!--"
                    nested &= commented
                elif not part[1]:
                    nested = commented
                elif nested:
                    nested = False
                else:
                    return part.start()
            self.unended.add("<!--")  # a comment left open: from here on, the first end tag counts
        if tag in self.unended:
            return -1
        end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(self.rawdata, start)
        if not end:
            self.unended.add(tag)
        return end.start() if end else -1

    def _end(self, at: int) -> None:
        for tag, block in self.open[at:]:
            self.opened[(tag, block) if tag in INLINE else tag] -= 1
            self.links -= tag == "a"
            self.silent -= tag in SILENT
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end(len(self.open) - 1)
        if tag in VOID:
            if tag in BREAKING:
                self.pieces.append((-1, " "))
            return
        if tag not in INLINE:
            self.pieces.append((-1, " "))
            if self.open[-1][0] != "p" and tag in ("body", "html") and len(self.open) > 2:
                return
            for i in range(len(self.open) - 1, 0, -1):
                above = self.open[i][0]
                if above == "p" or tag in ENDED_BY.get(above, ()):
                    self._end(i)
                    if above != "td" and above != "th":
                        break
                elif above not in INLINE:
                    break
            parent = self.open[-1][1]
            attrs = dict(attrs)
            known = " ".join(attrs.get(k) or "" for k in ("id", "class", "role", "aria-label")).lower()
            self.parents.append(parent)
            self.names.append({f"tag:{tag}", *(f"name:{n}" for n in NAMES.findall(known))})
            self.labels.append(int(attrs[MARK]) if self.labelled and attrs.get(MARK) else self.labels[parent])
            self.chars.append(0)
            self.linked.append(0)
        self.links += tag == "a"
        self.silent += tag in SILENT
        block = self.open[-1][1] if tag in INLINE else len(self.parents) - 1
        self.open.append((tag, block))
        self.opened[(tag, block) if tag in INLINE else tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID or tag in BREAKING:
            self.pieces.append((-1, " "))
        if not self.opened[(tag, self.open[-1][1]) if tag in INLINE else tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                return self._end(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end(len(self.open) - 1)
        if not self.silent:
            block = self.open[-1][1]
            self.pieces.append((block, data))
            self.chars[block] += len(data)
            self.linked[block] += len(data) * bool(self.links)

    def features(self) -> list[set[str]]:
        return [names | {f"links:{round(4 * linked / chars)}" if chars else "links:none"}
                for names, chars, linked in zip(self.names, self.chars, self.linked)]


@dataclass
class TreeModel:
    """Log-potentials: of content by feature, and of each pair of parent and child states."""

    index: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    def nodes(self, pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parents of all pages' blocks (-1: none), and (block, feature) where a known feature holds."""
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s) for p, s in zip(pages, starts)])
        held = [(s + i, self.index[f]) for p, s in zip(pages, starts.tolist()) for i, names in enumerate(p.features()) for f in names if f in self.index]
        block, feature = np.array(held, np.int64).reshape(-1, 2).T
        return parents, block, feature

    def marginals(self, parents: np.ndarray, block: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(content) of each block, and P(parent state, own state), by sum-product over all trees at once."""
        n = len(parents)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(block, self.weights[feature], n)
        depth = [0] * n
        for block_at, parent in enumerate(parents.tolist()):  # parents come first
            depth[block_at] = depth[parent] + 1 if parent >= 0 else 0
        by_depth = np.argsort(depth, kind="stable")
        levels = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])[1:]
        sent = np.zeros((n, 2))
        gathered = own.copy()
        for level in reversed(levels):
            sent[level] = np.logaddexp.reduce(gathered[level][:, None, :] + self.pair, axis=2)
            np.add.at(gathered, parents[level], sent[level])
        both, belief = np.zeros((n, 2, 2)), gathered.copy()
        for level in levels:
            above = belief[parents[level]] - sent[level]
            joint = above[:, :, None] + self.pair + gathered[level][:, None, :]
            joint -= np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]
            both[level] = np.exp(joint)
            belief[level] = np.logaddexp.reduce(joint, axis=1)
        belief -= np.logaddexp.reduce(belief, axis=1)[:, None]
        return np.exp(belief[:, 1]), both


def fit(pages: list[Page], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> TreeModel:
    """Learn the potentials that make the pages' labels most likely."""
    names = sorted({f for p in pages for names in p.features() for f in names})
    model = TreeModel({f: i for i, f in enumerate(names)}, np.zeros(len(names)), np.zeros((2, 2)))
    parents, block, feature = model.nodes(pages)
    labels = np.concatenate([p.labels for p in pages])
    child = parents >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[parents[child]], labels[child]), 1)
    squares = [np.zeros_like(model.weights), np.zeros((2, 2))]
    for _ in range(steps):
        content, both = model.marginals(parents, block, feature)
        slopes = [np.bincount(feature, (labels - content)[block], len(names)) / len(pages) - decay * model.weights,
                  (seen - both[child].sum(0)) / len(pages) - decay * model.pair]
        for value, slope, square in zip((model.weights, model.pair), slopes, squares):
            square += slope ** 2
            value += rate * slope / (np.sqrt(square) + 1e-6)
    return model


def labelled_page(rng: random.Random) -> str:
    """An invented page in one of many layouts, with its article marked."""
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    links = lambda n, tag="li": "".join(f"<{tag}><a href='#'>{words(1, 3)}</a></{tag}>" for _ in range(n))
    some = lambda *choices: rng.choice(choices)
    maybe = lambda text, p=0.5: text if rng.random() < p else ""
    cls = lambda *names: some(f' class="{some(*names)}"', f' id="{some(*names)}"')

    def off(tag: str, names: tuple[str, ...], inside: str) -> str:
        return f'<{tag}{cls(*names)} {MARK}="0">{inside}</{tag}>'

    prose = lambda: some(words(1, 4), words(5, 30), words(30, 120), f"{words(3, 20)} <a href='#'>{words(1, 3)}</a> {words(3, 20)}", f"<b>{words(1, 20)}<br>", f"<em>{words(1, 6)}</em> {words(4, 30)}")
    advert = lambda: off(some("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo"), some(words(3, 15), f"<p>{words(3, 15)}</p>"))
    block = lambda: some(*[f"<p>{prose()}</p>"] * 6, f"<h2>{words(1, 6)}</h2>", f"<h3>{words(1, 6)}</h3>", f"<ul>{''.join(f'<li>{words(2, 15)}</li>' for _ in range(3))}</ul>",
                         f"<blockquote><p>{words(5, 30)}</p></blockquote>", f"<pre>{words(3, 20)}</pre>", f"<figure><img src='x'><figcaption>{words(2, 9)}</figcaption></figure>",
                         f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>", f"<div>{words(5, 40)}</div>", f"<ol><li><p>{words(3, 12)}</p></li></ol>")
    body = maybe(f"<h1>{words(2, 10)}</h1>", 0.8) + "".join(block() + maybe(advert(), 0.05) for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])))
    article = some(f'<article {MARK}="1">{body}</article>', f'<article {MARK}="1">{body}</article>', f'<main><article {MARK}="1">{body}</article></main>', f'<main {MARK}="1">{body}</main>',
                   f'<div{cls("content", "article", "post", "entry", "story", "main", "text")} {MARK}="1">{body}</div>', f'<section{cls("content", "article", "post")} {MARK}="1">{body}</section>')
    menu = lambda: some(f'<nav {MARK}="0"><ul>{links(rng.randint(2, 9))}</ul></nav>', off("div", ("menu", "nav", "navigation", "navbar", "breadcrumb", "breadcrumbs"), some(f"<ul>{links(5)}</ul>", links(4, "span"))),
                        off("ul", ("menu", "nav", "navigation"), links(5)))
    header = lambda: some(f'<header {MARK}="0"><p>{words(1, 6)}</p>{maybe(menu())}</header>', off("div", ("header", "masthead", "top", "logo"), some(words(1, 5), f"<h2>{words(1, 4)}</h2><p>{words(2, 9)}</p>")))
    notice = lambda: off(some("div", "section", "p"), ("notice", "cookie", "cookies", "consent", "alert", "popup", "modal", "gdpr", "privacy"), f"{words(4, 25)} <button>{word()}</button>")
    side = lambda: some(f'<aside {MARK}="0"><h3>{words(1, 3)}</h3><p>{words(4, 30)}</p></aside>', off("div", ("sidebar", "side", "related", "widget", "recommended", "popular", "trending", "share", "social"), f"<h3>{words(1, 3)}</h3>{some(f'<ul>{links(4)}</ul>', f'<p>{words(5, 30)}</p>')}"))
    form = lambda: f'<form{cls("newsletter", "search", "login", "subscribe", "signup")} {MARK}="0"><p>{words(1, 8)}</p><label>{word()}</label><input><select><option>{word()}<option>{word()}</select><button>{word()}</button></form>'
    comments = lambda: off(some("section", "div", "ol"), ("comments", "comment", "discussion", "replies", "responses", "disqus"), f"<h3>{words(1, 3)}</h3>" + "".join(
        some(f'<div class="comment"><b>{word()}</b><p>{words(3, 40)}</p></div>', f"<article class='comment'><p>{words(3, 40)}</p></article>", f"<li><p>{words(3, 40)}</p></li>") for _ in range(rng.randint(1, 5))))
    footer = lambda: some(f'<footer {MARK}="0">{words(3, 20)}</footer>', f'<footer {MARK}="0"><p>&copy; {words(1, 9)}</p>{maybe(f"<ul>{links(3)}</ul>")}</footer>', off("div", ("footer", "copyright", "bottom", "legal"), f"<p>{words(3, 20)}</p>"))
    if rng.random() < 0.05:
        return article
    top = [maybe(header()), maybe(menu(), 0.8), maybe(notice(), 0.3), maybe(advert())]
    end = [maybe(side()), maybe(form(), 0.3), maybe(comments()), maybe(advert(), 0.3), maybe(notice(), 0.2), footer()]
    rng.shuffle(top)
    within = some("{}", "{}", '<div class="page">{}</div>', '<div id="wrapper"><div class="container">{}</div></div>')
    inner = article[: -len(tail)] + maybe(comments(), 0.15) + maybe(side(), 0.1) + tail if (tail := re.search(r"</\w+>(</main>)?$", article)[0]) else article
    return f"<html><head><title>{words(2, 6)}</title></head><body>{within.format(''.join(top) + inner + ''.join(end))}</body></html>"


@lru_cache(maxsize=1)
def trained(pages: int = 600) -> TreeModel:
    rng = random.Random(7)
    return fit([Page(labelled_page(rng)) for _ in range(pages)])


def main_texts(htmls: list[str], model: TreeModel) -> list[str]:
    """Each page's content: white space in a block is one blank, and so is what separates blocks."""
    pages = [Page(h, labelled=False) for h in htmls]
    if not pages:
        return []
    content, _ = model.marginals(*model.nodes(pages))
    out, first = [], 0
    for page in pages:
        keep = np.r_[content[first:first + len(page.parents)] >= 0.5, True].tolist()  # the last one is for breaks, -1
        out.append(" ".join("".join([text for block, text in page.pieces if keep[block]]).split()))
        first += len(page.parents)
    return out


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page in pages(page_id, url, html), from the whole html.

    Returns page_id, url and text, which is empty for null and empty pages and for those
    without content. Rows are judged alone; other columns are ignored.
    """
    model = trained()
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 100):
                texts = main_texts([h or "" for h in rows.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([rows.column("page_id").cast(pa.int64()), rows.column("url").cast(pa.string()), pa.array(texts, pa.string())], schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
