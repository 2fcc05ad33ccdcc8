"""Main text of web pages by a graphical model over the tree of their elements.

Every block element is content or not. What an element looks like (its tag, its classes,
its text and links) speaks for one of them, and so does its parent. Messages passed up and
down the tree combine both into the exact chance of each element. The model is learned
from pages whose main text is known.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 2000
ROWS = 200

MARKUP = re.compile(r"<(?:(?P<mark>!--|[!?])|(?P<end>/?)(?P<tag>[a-z][^\s/>]*))", re.I)
# What follows a tag's name; quotes only count where an attribute's value starts.
ATTRIBUTES = re.compile(r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+>""")
# Elements whose contents are not shown as text. The first ones hold no markup and never close themselves.
RAW = frozenset("script style title textarea noscript iframe".split())
HIDDEN = RAW | frozenset("template svg select button".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br img input link meta source track area base col embed param".split()
)
# Elements that end an open element of the same kind.
SIBLINGS = {name: kind for kind in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for name in kind}
# Words that page authors use in tags and classes for what isn't the article.
ASIDE = re.compile(
    r"^(?:nav\w*|menu\w*|header|masthead|foot\w*|aside|side\w*|ads?|advert\w*|banner|promo\w*|sponsor\w*|form|search|"
    r"newsletter|subscribe|cookies?|consent|notices?|alert|popup|modal|comments?|repl(?:y|ies)|discussion|related|"
    r"share|social|breadcrumbs?|copyright|widget)$", re.I,
)


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Tags and hidden stretches in order: start, end, the tag's name, whether it opens, attributes.

    Comments and hidden elements have no name. Every search either moves on to what it finds
    or is the last of its kind, so the time grows with the length of the page alone.
    """
    at, last, unclosed = 0, html.rfind(">"), set()
    while found := MARKUP.search(html, at):
        start, at, tag = found.start(), found.end(), (found["tag"] or "").lower()
        if found["mark"] == "!--":
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
        elif at > last:
            at = len(html)  # a tag that the page breaks off in
        elif tag:
            rest = ATTRIBUTES.match(html, at)
            end = rest.end() if rest else html.index(">", at) + 1
            more, at = html[at:end], end
            hidden = tag in HIDDEN and not found["end"] and (tag in RAW or not more.endswith("/>"))
            if hidden and tag not in unclosed:
                closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                if closing:
                    at = html.find(">", closing.end()) + 1 or len(html)
                elif tag in RAW:
                    at = len(html)
                else:
                    unclosed.add(tag)
            if tag not in HIDDEN:
                yield start, at, tag, not found["end"], more
                continue
        else:
            at = html.index(">", at) + 1
        yield start, at, "", False, ""


class Page:
    """Block elements of a page in page order, and its runs of text with their elements."""

    def __init__(self, html: str):
        self.parents, self.tags, self.names = [-1], ["#page"], [()]
        self.texts: list[str] = []
        self.owners: list[int] = []
        self.linked: list[int] = []
        stack, run, in_link, links, at = [0], [], False, 0, 0

        def close() -> None:
            nonlocal run, links
            text = " ".join(unescape("".join(run)).split()) if run else ""
            if text:
                self.texts.append(text)
                self.owners.append(stack[-1])
                self.linked.append(min(links, len(text)))
            run, links = [], 0

        for start, end, tag, opens, more in markup(html):
            if start > at:
                run.append(html[at:start])
                links += in_link * (start - at)
            at = end
            if not tag:
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = opens
                elif tag in ("br", "img", "input"):
                    run.append(" ")
                continue
            close()
            if tag == "hr":
                continue
            if opens:
                top = self.tags[stack[-1]]
                if len(stack) > 1 and (top == "p" or top in SIBLINGS.get(tag, ())):
                    stack.pop()
                names = NAMES.findall(more) if "=" in more else ()
                self.parents.append(stack[-1])
                self.tags.append(tag)
                self.names.append(tuple(re.split(r"[\s_-]+", " ".join(map("".join, names)).lower())) if names else ())
                stack.append(len(self.tags) - 1)
            else:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
        run.append(html[at:])
        close()

    def features(self) -> list[list[str]]:
        """What speaks for or against each element."""
        chars, links = [0] * len(self.tags), [0] * len(self.tags)
        for owner, text, linked in zip(self.owners, self.texts, self.linked):
            chars[owner] += len(text)
            links[owner] += linked
        found = []
        for tag, names, n, k in zip(self.tags, self.names, chars, links):
            aside = any(ASIDE.match(name) for name in (tag, *names))
            own = [f"tag {tag}", f"aside {aside}", f"text {n.bit_length() // 2}"]
            if n:
                own.append(f"links {4 * k // n}")
            found.append(own + [f"name {name}" for name in names])
        return found


def labels_of(page: Page, main_text: str) -> list[float]:
    """Share of the text in each element, with the elements in it, that is in the main text."""
    good, total = [0] * len(page.tags), [0] * len(page.tags)
    main_text = " ".join(main_text.split())
    for owner, text in zip(page.owners, page.texts):
        total[owner] += len(text)
        good[owner] += len(text) * (text in main_text)
    for node in range(len(page.tags) - 1, 0, -1):
        total[page.parents[node]] += total[node]
        good[page.parents[node]] += good[node]
    return [g / t if t else math.nan for g, t in zip(good, total)]


def fit(pages: Iterator[tuple[str, str]]) -> dict:
    """Learn evidence and parent-child potentials from pages with their main texts.

    Pages without any of their main text are left out. Without pages, everything counts
    as content.
    """
    counts: dict[str, list[float]] = {}
    pairs, nodes = np.ones((2, 2)), np.ones(2)
    for html, main_text in pages:
        page = Page(html)
        shares = labels_of(page, main_text)
        if not shares[0] > 0:
            continue
        for node, (share, features) in enumerate(zip(shares, page.features())):
            if share == share:
                label = int(share > 0.5)
                nodes[label] += 1
                for feature in features:
                    counts.setdefault(feature, [0.5, 0.5])[label] += 1
                if node and shares[page.parents[node]] == shares[page.parents[node]]:
                    pairs[int(shares[page.parents[node]] > 0.5), label] += 1
    return {
        "evidence": {f: math.log(yes / nodes[1]) - math.log(no / nodes[0]) for f, (no, yes) in counts.items()},
        "pairs": np.log(pairs / pairs.sum(1, keepdims=True)).tolist(),
    }


def marginals(parents: np.ndarray, evidence: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Chance that each node of a forest is content, by messages up and down the trees.

    Parents come before their children; a root's parent is -1. ``evidence`` holds log odds
    and ``pairs`` the log potentials of a parent's and a child's label.
    """
    depth = np.zeros(len(parents), np.int64)
    for node, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[node] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
    belief = np.column_stack([np.zeros(len(parents)), evidence])
    up = np.zeros_like(belief)
    for level in reversed(levels[1:]):
        up[level] = np.logaddexp(belief[level, :1] + pairs[:, 0], belief[level, 1:] + pairs[:, 1])
        np.add.at(belief, parents[level], up[level])
    for level in levels[1:]:
        above = belief[parents[level]] - up[level]
        belief[level] += np.logaddexp(above[:, :1] + pairs[0], above[:, 1:] + pairs[1])
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500)))


def extract_main_text(
    pages: DataFrame,
    labelled: DataFrame,
    id_column: str = "page_id",
    html_column: str = "html",
    training_pages: int = TRAINING_PAGES,
) -> DataFrame:
    """``pages`` with a column ``main_text``: the blocks of the article, one on each line.

    ``labelled`` has pages (``html``) with their known main texts (``main_text``); the
    model is fitted on up to ``training_pages`` of them. Character references are decoded
    and white space inside a block becomes one space. Scripts, styles and comments never
    are text. Null and empty pages, and pages without content, have an empty text.
    Repeated rows are handled each; an empty table gives no rows. The html column is left
    out and an existing column ``main_text`` is replaced.
    """
    rows = labelled.where("html is not null and main_text is not null").select("html", "main_text").limit(training_pages)
    model = fit((r.html, r.main_text) for r in rows.toLocalIterator())
    others = [c for c in pages.columns if c not in (html_column, "main_text")]
    own = pages.select(*others, F.coalesce(html_column, F.lit("")).alias("main_text"))
    return own.mapInArrow(partial(_extract, model=model), own.schema)


def _extract(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    known, pairs = model["evidence"], np.array(model["pairs"])
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            own = batch.slice(at, ROWS)
            pages = [Page(html) for html in own.column("main_text").to_pylist()]
            first = np.cumsum([0] + [len(p.tags) for p in pages])
            parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + f) for p, f in zip(pages, first)])
            evidence = np.array([sum(known.get(x, 0.0) for x in node) for p in pages for node in p.features()])
            content = (marginals(parents, evidence, pairs) >= 0.5).tolist()
            texts = ["\n".join(t for t, o in zip(p.texts, p.owners) if content[o + f]) for p, f in zip(pages, first.tolist())]
            columns = [own.column(c) if c != "main_text" else pa.array(texts, pa.string()) for c in own.schema.names]
            yield pa.RecordBatch.from_arrays(columns, own.schema.names)
