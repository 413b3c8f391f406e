"""Main text of web pages by a graphical model on the page's tree.

Every element and every run of text is a node that either holds main text or does not.  A node's
own features (tag, words of its class and id, length and links of its text) and one table of
parent-child potentials tie the nodes together; messages passed up to the root and down again
give each run of text its probability of being content.  The weights are learned from labelled
pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import chunks, table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
UNREAD = {"script", "style", "template", "noscript", "svg", "math", "iframe", "object", "textarea", "select", "title",
          "canvas", "audio", "video"}
#: Elements inside a line of text; all others start a block of their own.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output "
             "picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
#: Elements without an end tag, and the head: all that can stand in it is empty or unread, so where it ends makes no difference.
VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
#: Open elements that the start of another one ends.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that an unclosed inner element does not reach out of.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "nav", "aside", "footer", "header"}


@dataclass
class Node:
    """An element, or a run of text with ``text`` set; ``main`` is its label on training pages."""

    parent: int
    features: list[str]
    text: str | None = None
    main: bool | None = None


@dataclass
class _Run:
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def text_features(text: str, linked: int) -> list[str]:
    """What a run of text looks like: how long it is, how much of it is links, how it ends."""
    return ["#text", f"length {min(len(text), 2000).bit_length()}", f"links {round(4 * linked / len(text))}",
            f"stop {text[-1] in '.!?:;…”\"'}", *(["copyright"] if "©" in text else [])]


def parse(html: str) -> list[Node]:
    """The tree of a page's block elements and runs of text, parents before children.

    Markup that is cut off or not closed is read as browsers do: a new paragraph ends the open
    one, an end tag closes everything opened inside its element.
    """
    nodes = [Node(-1, ["root"])]
    open_: list[tuple[str, int]] = [("", 0)]
    held: Counter[str] = Counter()  # open elements by tag, so that none is looked for in vain
    run, links, start = _Run(), 0, 0

    def close_from(depth: int) -> None:
        held.subtract(tag for tag, _ in open_[depth:])
        del open_[depth:]

    def end_run() -> None:
        nonlocal run
        text = " ".join("".join(run.pieces).split())
        if text:
            nodes.append(Node(open_[-1][1], text_features(text, min(run.linked, len(text))), text))
        run = _Run()

    def add(piece: str) -> None:
        if piece:
            piece = unescape(piece)
            run.pieces.append(piece)
            if links:
                run.linked += len(piece.strip())

    for mark in MARKUP.finditer(html):
        if mark.start() < start:
            continue
        add(html[start:mark.start()])
        start, closing, tag = mark.end(), mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        if tag in UNREAD:
            if not closing and not mark[3].endswith("/"):  # nothing inside is markup, so look for the end tag only
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, start)
                start = end.end() if end else len(html)
        elif tag in ("br", "hr"):
            run.pieces.append(" ")
        elif tag in INLINE:
            links = max(0, links + (tag == "a") * (-1 if closing else 1))
        elif closing:
            end_run()
            if held[tag]:
                close_from(next(d for d in range(len(open_) - 1, 0, -1) if open_[d][0] == tag))
                links = 0
        elif tag not in VOID:
            end_run()
            links = 0
            ended = ENDS.get(tag, {"p"})
            for depth in range(len(open_) - 1, 0, -1) if any(held[t] for t in ended) else ():
                if open_[depth][0] in ended:
                    close_from(depth)
                elif open_[depth][0] in SCOPES:
                    break
            names = {w.lower() for value in NAMES.findall(mark[3]) for w in NAME_WORD.findall(value)}
            nodes.append(Node(open_[-1][1], [f"<{tag}>", *(f".{n}" for n in sorted(names))]))
            if "data-main" in mark[3]:
                nodes[-1].main = 'data-main="1"' in mark[3]
            open_.append((tag, len(nodes) - 1))
            held[tag] += 1
    add(html[start:])
    end_run()
    return nodes


@dataclass
class PageModel:
    """Log-odds weight of each feature, and log potentials of (parent, child) states."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[list[float]]]:
        """Each node's probability of holding main text, and the expected numbers of parent-child states."""
        own = [exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in n.features)))) for n in nodes]
        (p00, p01), (p10, p11) = [[exp(x) for x in row] for row in self.pairs]
        below, up = own[:], [1.0] * len(nodes)  # odds of state 1 given all below; message to the parent
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = (p10 + p11 * below[i]) / (p00 + p01 * below[i])
            parent = nodes[i].parent
            below[parent] = max(1e-200, min(1e200, below[parent] * up[i]))
        all_, expected = below[:], [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(nodes)):
            rest = all_[nodes[i].parent] / up[i]  # odds of the parent without what this child told it
            all_[i] = max(1e-200, min(1e200, below[i] * (p01 + rest * p11) / (p00 + rest * p10)))
            states = [[p00, p01 * below[i]], [rest * p10, rest * p11 * below[i]]]
            total = sum(map(sum, states))
            for a in (0, 1):
                for b in (0, 1):
                    expected[a][b] += states[a][b] / total
        return [x / (1 + x) for x in all_], expected

    def main_text(self, html: str) -> str:
        """The runs of text that are content more likely than not, in page order, joined by one space."""
        nodes = parse(html)
        return " ".join(n.text for n, p in zip(nodes, self.marginals(nodes)[0]) if n.text and p >= 0.5)


def label_tree(nodes: list[Node]) -> list[bool]:
    """Labels of all nodes: marks hold for what is below them, and what contains main text leads to it."""
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        inside[i] = inside[node.parent] if node.main is None else node.main
    labels = [bool(n.text) and x for n, x in zip(nodes, inside)]
    for i in range(len(nodes) - 1, 0, -1):
        labels[nodes[i].parent] |= labels[i]
    return labels


def train(pages: Iterable[str], rounds: int = 30, rate: float = 0.5) -> PageModel:
    """Fit the model to pages whose elements say ``data-main="1"`` or ``"0"``, by likelihood ascent."""
    trees = [(nodes, label_tree(nodes)) for nodes in map(parse, pages)]
    model, seen, pair_seen = PageModel({}, [[0.0, 0.0], [0.0, 0.0]]), {}, [[1e-6, 1e-6], [1e-6, 1e-6]]
    for _ in range(rounds):
        slopes: dict[str, float] = {}
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for nodes, labels in trees:
            chances, expected = model.marginals(nodes)
            for node, label, chance in zip(nodes, labels, chances):
                for f in node.features:
                    slopes[f] = slopes.get(f, 0.0) + label - chance
            for i, node in enumerate(nodes[1:], 1):
                pairs[labels[node.parent]][labels[i]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    pairs[a][b] -= expected[a][b]
        for f, slope in slopes.items():
            slope -= 0.02 * model.weights.get(f, 0.0)
            seen[f] = seen.get(f, 1e-6) + slope ** 2
            model.weights[f] = model.weights.get(f, 0.0) + rate * slope / seen[f] ** 0.5
        for a in (0, 1):
            for b in (0, 1):
                pair_seen[a][b] += pairs[a][b] ** 2
                model.pairs[a][b] += rate * pairs[a][b] / pair_seen[a][b] ** 0.5
    return model


#: How web pages name their parts: elements around main text, and parts that are none.
MAIN_PARTS = ["article", "main", "div class=content", "div id=main-content", "div class=post-body", "section class=article-text",
              "div class=entry-content", "div role=main", "div class=story", "div", "td", "section"]
OTHER_PARTS = ["nav", "div class=menu", "ul class=nav-menu", "div class=navigation", "div class=breadcrumbs", "header",
               "div class=site-header", "div id=top-bar", "footer", "div class=footer", "div id=page-footer", "aside",
               "div class=sidebar", "div class=widget", "div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=advertisement",
               "div class=promo-banner", "div class=cookie-notice", "div class=consent", "div class=alert-notice",
               "div role=alert", "dialog", "form", "form class=search-form", "div class=newsletter-subscribe", "div class=login",
               "div class=share-social", "div class=related-links", "section class=comments", "div id=comments",
               "div class=comment-list", "ol class=comment", "div class=user-reviews", "div class=pagination", "button",
               "div class=popup-modal", "div class=copyright", "div role=navigation", "div role=banner", "div role=complementary"]


def labelled_pages(count: int = 240, seed: int = 3) -> Iterator[str]:
    """Training pages with invented text: parts of real page layouts in varying order, each labelled."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(draw.choices("aeiounstrlmd", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
        return text.capitalize() + draw.choice([".", ".", ".", "", "!", "?"])

    def element(part: str, inner: str, main: int | None = None) -> str:
        label = "" if main is None else f' data-main="{main}"'
        return f"<{part}{label}>{inner}</{part.split()[0]}>"

    def links() -> str:
        items = "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 8)))
        return f"<ul>{items}</ul>"

    def other() -> str:
        text = [links, lambda: f"<p>{words(3, 40)}</p>", lambda: words(2, 30), lambda: f"<h3>{words(1, 4)}</h3>{links()}",
                lambda: "".join(f"<div><p>{words(5, 60)}</p></div>" for _ in range(3)), lambda: f"&copy; {words(2, 8)}"]
        return element(draw.choice(OTHER_PARTS), draw.choice(text)(), 0)

    def body_part() -> str:
        kind = draw.random()
        if kind < 0.7:
            return f"<p>{words(2, 120)}</p>"
        if kind < 0.78:
            return f"<h2>{words(1, 6)}</h2>"
        if kind < 0.84:
            return "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(4)) + "</ul>"
        if kind < 0.9:
            return element(draw.choice(["blockquote", "pre", "div", "figcaption"]), words(4, 50))
        if kind < 0.94:
            return "<table>" + "".join(f"<tr><td>{words(1, 3)}<td>{words(1, 9)}" for _ in range(3)) + "</table>"
        return other()

    for _ in range(count):
        title = f"<h1>{words(1, 10)}</h1>"
        if draw.random() < 0.2:
            title = f"<header data-main=\"1\">{title}</header>"
        main = title + "".join(body_part() for _ in range(draw.randint(1, 12)))
        parts = [*(other() for _ in range(draw.randint(1, 4))), element(draw.choice(MAIN_PARTS), main, 1),
                 *(other() for _ in range(draw.randint(1, 4)))]
        inner = "".join(parts)
        yield f"<html><body>{element('div class=' + draw.choice(['page', 'container', 'wrapper']), inner) if draw.random() < 0.5 else inner}"


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on the labelled pages above."""
    return train(labelled_pages())


def extract_text(pages: DataFrame, model: PageModel | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text``: the main text of each whole page; empty where a page is null or has none.

    White space inside a block becomes one space and blocks are joined by one space.  Each input
    row gives one row; other columns of the input are left out.
    """
    model = model or default_model()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    source = pages.select(F.col(id_col).alias("page_id"), F.coalesce(html_col, F.lit("")).alias("html"))
    return source.mapInArrow(run, f"page_id {source.schema['page_id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    facts = F.struct("page_id", "url").alias("facts")
    texts = extract_text(table(spark, tables_dir, "pages").select(facts, "html"), id_col="facts")
    return texts.select("page_id.*", "text", F.length("text").cast("bigint").alias("n_chars"))
