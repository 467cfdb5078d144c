"""Main text of web pages: a tree-structured graphical model over the DOM.

Every block element and every loose run of text is a node: furniture (menus, notices, adverts,
comments), a frame around other parts, or part of the article. Node potentials weigh what the
element is called, its text and its links; one table of parent-child potentials connects the
tree. Sum-product messages, first from the leaves up and then from the root down, give each
node's marginal probabilities. Pages are parsed one at a time, and the messages of many pages
pass together, level by level.

The model learns from pages whose markup says where the article is (``<article>`` or
``<main>``, with menus, forms and notices named as such). It also sees copies of them with
the names hidden, and copies with menus and adverts moved into the article, so that it
reads pages without such markup as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never read as text.
UNREAD = "script|style|title|noscript|template|iframe|object|svg|select|button|textarea"
#: Comments, elements that are skipped whole, and single tags. A tag ends at the next "<" at the latest.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>?|<[!?/][^<>]*>?",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base basefont col embed frame hr input link meta param source track".split())
#: Opening one of these closes an open element of its group.
CLOSES = {t: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in group}
#: Where looking for such an open element ends.
SCOPE = frozenset("ul ol dl table body".split())
OWN_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
PARAGRAPHS, HEADINGS = frozenset(["p", "pre", "blockquote"]), frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Words in element names, classes, ids and roles that name what surrounds an article.
FURNITURE = frozenset(
    "nav navigation navbar menu header masthead footer aside sidebar banner cookie cookies consent notice alert popup modal "
    "ad ads adv advert adverts advertisement sponsor sponsored promo form login signup subscribe newsletter search comment "
    "comments respond reply replies disqus share sharing social related recommended breadcrumb breadcrumbs pagination pager "
    "widget toolbar copyright legal contentinfo complementary".split()
)
CONTENT = frozenset("article main content post entry story".split())
FURNISHED, FRAME, ARTICLE = range(3)
#: Weights of each node feature for furniture, frames and articles. Learning starts from them.
PRIOR = {
    "any": (0, 0, 0), "named furniture": (4, -1, 0), "named content": (-2, 0, 3), "text": (0, -2, 0), "paragraph": (0, 0, 1),
    "heading": (0, 0, 0.5), "list": (0.5, 0, 0), "10 words": (-0.5, 0, 0.5), "40 words": (-1, 0, 1), "own links": (1, 0, -1),
    "sentence end": (-0.5, 0, 0.5), "copyright sign": (2, 0, -2), "links below": (1, 0, -1),
}
#: Log potentials by the state of the parent (row) and the child: a menu holds no article.
PRIOR_EDGES = ((1, -6, -6), (0, 0, 0), (-1, -6, 1))


@dataclass
class Page:
    """The block elements and loose texts of a page in document order, parents first."""

    tags: list[str] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    names: list[int] = field(default_factory=list)
    texts: list[tuple[int, str, int]] = field(default_factory=list)

    def add(self, tag: str, parent: int, names: int = 0) -> int:
        self.tags.append(tag)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.names.append(names)
        return len(self.tags) - 1


def _named(tag: str, attributes: str, in_content: bool) -> int:
    """-1 if an element is named as furniture, 1 if as content, else 0."""
    words = {tag}
    if "=" in attributes:
        for found in NAMES.findall(attributes):
            words.update(w.lower() for w in WORD.findall("".join(found)))
    if in_content:
        words -= {"header"}  # an article's own header holds its title
    return -1 if words & FURNITURE else int(bool(words & CONTENT))


def parse_page(source: str) -> Page:
    """Read HTML, however broken, in one pass."""
    page = Page()
    stack, open_tags = [page.add("body", -1)], Counter()
    run: list[str] = []
    links = at = 0
    in_link = False

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            top = stack[-1]
            node = top if page.tags[top] in OWN_TEXT else page.add("", top, min(page.names[top], 0))
            page.texts.append((node, text, links))
        run.clear()
        links = 0

    def close(tags: Iterable[str], scope: frozenset = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[i]]
            if tag in tags:
                for node in stack[i:]:
                    open_tags[page.tags[node]] -= 1
                del stack[i:]
                return
            if tag in scope:
                return

    def read(text: str) -> None:
        nonlocal links
        if text:
            run.append(text)
            links += len(text) * in_link

    for token in TOKEN.finditer(source):
        read(source[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                run.append(" ")
            continue
        flush()
        if token[2]:
            in_link = False
            if open_tags[tag] > 0:
                close((tag,))
        elif tag not in VOID and tag not in ("html", "head", "body"):
            if open_tags["p"] > 0 and page.tags[stack[-1]] == "p":
                close(("p",))
            if tag in CLOSES and any(open_tags[t] > 0 for t in CLOSES[tag]):
                close(CLOSES[tag], SCOPE)
            top = stack[-1]
            name = _named(tag, token[4], page.names[top] > 0) or min(page.names[top], 0)  # furniture names all it holds
            stack.append(page.add(tag, top, name))
            open_tags[tag] += 1
    read(source[at:])
    flush()
    return page


@dataclass
class Forest:
    """The nodes of many pages, as arrays."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1]) if len(order) else []


def plant(pages: list[Page]) -> Forest:
    """Describe the nodes of all pages by the features that PRIOR names."""
    starts = np.cumsum([0, *(len(p.tags) for p in pages)])
    n = int(starts[-1])
    parent = np.full(n, -1)
    words, chars, links, ends, signs = (np.zeros(n) for _ in range(5))
    for start, page in zip(starts, pages, strict=False):
        parent[start : start + len(page.parent)] = np.where(np.array(page.parent) < 0, -1, np.array(page.parent) + start)
        for node, text, linked in page.texts:
            i = start + node
            words[i] += text.count(" ") + 1
            chars[i] += len(text)
            links[i] += min(linked, len(text))
            ends[i] = text[-1] in ".!?:;\"'”’»)…。！？"
            signs[i] = max(signs[i], "©" in text)
    tags = np.array([t for p in pages for t in p.tags], object)
    names = np.array([v for p in pages for v in p.names], int)
    depth = np.array([d for p in pages for d in p.depth], int)
    forest = Forest(parent, depth, np.zeros((n, len(PRIOR))))
    below, linked = chars.copy(), links.copy()
    for level in reversed(forest.levels()[1:]):
        np.add.at(below, parent[level], below[level])
        np.add.at(linked, parent[level], linked[level])
    kind = {t: (t in PARAGRAPHS, t in HEADINGS, t in ("li", "ul", "ol", "dl", "dt", "dd")) for t in set(tags)}
    forest.features[:] = np.column_stack([
        np.ones(n), names < 0, names > 0, chars > 0, np.array([kind[t] for t in tags], float).reshape(n, 3), words >= 10,
        words >= 40, links * 2 > chars, ends, signs, linked * 2 > below,
    ])
    return forest


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


@dataclass
class ContentModel:
    """Weights by feature and state, and log potentials by the states of parent and child."""

    weights: np.ndarray = field(default_factory=lambda: np.array(list(PRIOR.values()), float))
    edges: np.ndarray = field(default_factory=lambda: np.array(PRIOR_EDGES, float))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of each state, and the sum of all parent-child probabilities."""
        up = forest.features @ self.weights
        message, pairs, levels = np.zeros_like(up), np.zeros_like(self.edges), forest.levels()
        for level in reversed(levels[1:]):
            message[level] = _log_sum(self.edges + up[level][:, None, :], 2)
            np.add.at(up, forest.parent[level], message[level])
        belief = up.copy()
        for level in levels[1:]:
            above = (belief[forest.parent[level]] - message[level])[:, :, None] + self.edges
            belief[level] += _log_sum(above, 1)
            joint = above + up[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return np.exp(belief - _log_sum(belief, 1)[:, None]), pairs

    def texts(self, pages: list[Page]) -> list[str]:
        """The main text of each page: its content blocks, separated by blank lines."""
        content = self.marginals(plant(pages))[0][:, ARTICLE] if pages else []
        found, start = [], 0
        for page in pages:
            found.append("\n\n".join(text for node, text, _ in page.texts if content[start + node] >= 0.5))
            start += len(page.tags)
        return found


def markup_labels(page: Page) -> np.ndarray | None:
    """The state of each node by the page's own markup; None if that does not say."""
    if not {"article", "main"} & set(page.tags):
        return None
    states = np.full(len(page.tags), FRAME)
    for i, (tag, parent, name) in enumerate(zip(page.tags, page.parent, page.names, strict=True)):
        above = states[parent] if parent >= 0 else FRAME
        if name < 0 or above == FURNISHED:
            states[i] = FURNISHED
        elif above == ARTICLE or tag in ("article", "main"):
            states[i] = ARTICLE
    return states


def _varied(page: Page, states: np.ndarray, frames: int = 3) -> Iterator[tuple[Page, np.ndarray]]:
    """The page, one without telling names and tags, and one with its furniture inside the article.

    The latter two also lie within more frames, as pages often do.
    """
    yield page, states
    n = len(page.tags)
    article = next((i for i, t in enumerate(page.tags) if t in ("article", "main") and states[i] == ARTICLE), 0)
    framed = [n + frames - 1 if p == 0 else p for p in page.parent] + [0, *range(n, n + frames - 1)]
    filled = list(framed)
    for i in range(1, n):
        if states[i] == FURNISHED and states[page.parent[i]] == FRAME:
            filled[i] = article
    plain = [("p", "li", "td")[i % 3] if t == "p" and states[i] == ARTICLE else t for i, t in enumerate(page.tags)]
    more = ["div"] * frames
    states = np.append(states, [FRAME] * frames)
    yield Page(plain + more, framed, _depths(framed), [0] * (n + frames), page.texts), states
    yield Page(page.tags + more, filled, _depths(filled), page.names + [0] * frames, page.texts), states


def _depths(parent: list[int]) -> list[int]:
    depth = np.zeros(len(parent), int)
    above = np.array(parent)
    while (above >= 0).any():
        depth += above >= 0
        above = np.where(above >= 0, np.array(parent)[above], -1)
    return depth.tolist()


def fit_content(sources: Iterable[str], steps: int = 100, rate: float = 0.1, trust: float = 0.002) -> ContentModel:
    """Fit the model to the pages among ``sources`` that are labelled by their markup.

    Gradient steps raise the likelihood of the labels: each weight moves by how often its
    feature is seen with a state, less how often the model expects it. ``trust`` pulls
    towards the prior weights, which also stand if no page is labelled.
    """
    varied = []
    for page in map(parse_page, sources):
        states = markup_labels(page)
        if states is not None:
            varied.extend(_varied(page, states))
    model = ContentModel()
    if not varied:
        return model
    forest, truth = plant([p for p, _ in varied]), np.concatenate([v for _, v in varied])
    child, n = np.flatnonzero(forest.parent >= 0), len(truth)
    known, seen = np.eye(3)[truth], np.zeros((3, 3))
    np.add.at(seen, (truth[forest.parent[child]], truth[child]), 1)
    prior = ContentModel()
    speed, scale = ([np.zeros_like(prior.weights), np.zeros_like(prior.edges)] for _ in range(2))
    for step in range(1, steps + 1):
        states, pairs = model.marginals(forest)
        slopes = (
            forest.features.T @ (known - states) / n - trust * (model.weights - prior.weights),
            (seen - pairs) / n - trust * (model.edges - prior.edges),
        )
        for i, (value, slope) in enumerate(zip((model.weights, model.edges), slopes, strict=True)):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope**2
            value += rate * speed[i] / (1 - 0.9**step) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-6)
    return model


def fit_pages(pages: DataFrame, key: str = "page_id", source: str = "html", max_pages: int = 100) -> ContentModel:
    """Fit the model to the ``max_pages`` pages with the smallest keys.

    Only these pages reach Spark's driver, and the key's statistics spare reading the others.
    """
    keys = [r[0] for r in pages.where(F.col(key).isNotNull()).select(key).orderBy(key).limit(max_pages).collect()]
    if not keys:
        return ContentModel()
    rows = pages.where((F.col(key) <= keys[-1]) & F.col(source).isNotNull()).select(source).limit(max_pages).collect()
    return fit_content(r[0] for r in rows)


def main_text(source: str | Column, model: ContentModel, pages_at_once: int = 200) -> Column:
    """The article of each page as plain text, blocks separated by blank lines.

    Null and empty pages, and pages without an article, give an empty text. No page is cut.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            texts: list[str] = []
            for at in range(0, len(sources), pages_at_once):
                texts += model.texts([parse_page(s or "") for s in sources.iloc[at : at + pages_at_once]])
            yield pd.Series(texts, dtype=object)

    return extract(F.col(source) if isinstance(source, str) else source)
