"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text between block-level tags.
Each block is described by the tags, classes and ids it lies in and by its own
text. The field scores whether a block belongs to the article together with
its neighbours, and Viterbi decoding picks the best labelling of the page.

The field is trained on labelled pages. ``sample_pages`` makes such pages from
common layouts, with made-up words; own labelled pages can be given instead.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.tables import read_table

#: Labelled pages that the field is trained on.
TRAINING_PAGES = 700

#: Tags that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre section select summary table tbody td "
    "textarea tfoot th thead title tr ul".split())
#: Tags without content, and tags whose content is no text of the page.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TAGS = "script|style|template"
#: An opening tag of the first kind ends an open element of the second: end tags that HTML lets out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}}

#: Attributes up to the end of a tag. A ``<`` outside quotes means that the tag was never closed.
_REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW_TAGS})(?=[\s/>]){_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>{_REST})>|<[!?][^<>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Za-z][a-z]+|[A-Z]{2,}")


@dataclass
class Block:
    """A leaf block: its text, the features of the elements it lies in, and the share of it inside links."""

    text: str
    path: tuple[str, ...]
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    """The blocks with text in page order; character references decoded, white space runs as one space."""
    blocks: list[Block] = []
    # Open elements: tag and the features of the path down to it.
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            blocks.append(Block(whole, stack[-1][1] if stack else (), min(1.0, linked / len(whole))))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if in_link:
            linked += len(piece.strip())

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
            continue
        block = tag in BLOCK_TAGS
        if block:
            end_block()
        if m["close"]:
            if tag == "a":
                in_link = max(0, in_link - 1)
            elif block and any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag == "a":
            in_link += 1
        elif block and tag not in VOID_TAGS:
            ended = CLOSED_BY.get(tag, ())
            while stack and (stack[-1][0] in ended or stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6")):
                stack.pop()
            in_link = 0
            names = {x.lower() for a in _NAMES.findall(m["attributes"] or "") for x in _PART.findall("".join(a))}
            above = stack[-1][1] if stack else ()
            stack.append((tag, tuple(dict.fromkeys((*above, "<" + tag, *sorted("." + x for x in names))))))
    if at < len(page):
        add(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features that hold for each block."""
    out = []
    for b in blocks:
        words = b.text.count(" ") + 1
        own = ["bias", *b.path, f"words{min(words.bit_length(), 7)}", f"links{round(b.linked * 4)}"]
        if b.text[-1] in ".!?:;\"”»…":
            own.append("sentence")
        if b.text[0] in "©" or "©" in b.text[:40]:
            own.append("copyright")
        out.append(own)
    return out


@dataclass
class BlockField:
    """Weights of a two-label chain: ``weights[feature]`` for the article label, ``steps[a, b]`` from label to label."""

    weights: dict[str, float]
    steps: np.ndarray

    def article(self, blocks: list[Block]) -> list[bool]:
        """The best labelling of a page's blocks (Viterbi); equal scores go to leaving a block out."""
        if not blocks:
            return []
        get, ((oo, oi), (io, ii)) = self.weights.get, self.steps.tolist()
        out, inside, back = 0.0, 0.0, []
        for i, own in enumerate(features(blocks)):
            score = sum([get(f, 0.0) for f in own])
            if i:
                from_in = (inside + io > out + oo, inside + ii > out + oi)
                out, inside = max(out + oo, inside + io), max(out + oi, inside + ii)
                back.append(from_in)
            inside += score
        label, labels = inside > out, []
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return [label, *reversed(labels)]


def train_field(pages: Iterable[tuple[list[Block], list[bool]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3,
                seed: int = 5) -> BlockField:
    """Maximise the conditional likelihood of the labels by stochastic gradient steps, one page at a time."""
    data, number = [], {}
    for blocks, labels in pages:
        if blocks:
            own = [[number.setdefault(f, len(number)) for f in fs] for fs in features(blocks)]
            rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
            data.append((rows, np.array([f for x in own for f in x]), np.array(labels, dtype=int)))
    w, steps, order = np.zeros(len(number)), np.zeros((2, 2)), random.Random(seed)
    for r in range(rounds):
        order.shuffle(data)
        pace = rate / (1 + r)
        for rows, ids, y in data:
            n = len(y)
            score = np.zeros((n, 2))
            score[:, 1] = np.bincount(rows, weights=w[ids], minlength=n)
            ahead, behind = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                ahead[i] += np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
            for i in range(n - 2, -1, -1):
                after = score[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
            norm = np.logaddexp(ahead[-1, 0], ahead[-1, 1])
            share = np.exp(ahead + behind - norm)
            np.add.at(w, ids, pace * (y - share[:, 1])[rows])
            w *= 1 - pace * decay
            if n > 1:
                pair = np.exp(ahead[:-1, :, None] + steps + (score[1:] + behind[1:])[:, None, :] - norm)
                seen = np.zeros((2, 2))
                np.add.at(seen, (y[:-1], y[1:]), 1)
                steps += pace * (seen - pair.sum(axis=0)) / n
    return BlockField({f: float(w[i]) for f, i in number.items()}, steps)


#: What surrounds an article: kind of part, and the elements it is written in.
_SURROUNDINGS = {
    "menu": ["<nav{}>", '<div class="menu">', '<ul class="nav navbar-nav">', '<div id="navigation">', '<div role="navigation">', '<div class="breadcrumbs">', "<menu>"],
    "header": ["<header>", '<div id="header">', '<div class="site-header">', '<div role="banner">', '<div class="masthead">', '<div class="logo">'],
    "footer": ["<footer>", '<div id="footer">', '<div class="site-footer">', '<div role="contentinfo">', '<div class="copyright">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<div role="complementary">', '<section class="recommended">'],
    "notice": ['<div class="cookie-notice">', '<div class="notice">', '<div id="cookie-banner">', '<div class="alert">', '<div role="alert">', '<div class="consent popup">', '<div class="newsletter modal">', "<dialog>"],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div id="ad-top">', '<div class="sponsored">', '<div class="promo">', '<div class="banner">'],
    "form": ["<form>", '<form class="search">', '<div class="login"><form>', '<form id="subscribe">'],
    "comments": ['<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div class="comment">', '<div id="disqus">', '<section class="discussion replies">', '<div class="reader-comments">'],
    "share": ['<div class="share">', '<div class="social">', '<div class="tags">', '<div class="pagination">'],
}
#: What an article is written in.
_ARTICLES = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">', '<div class="article-body">',
             '<div class="entry-content">', '<div role="main">', '<section class="story">', '<div id="main">', "<div>", "<section>", "<table><tr><td>", '<div class="text">']


def sample_pages(n: int = TRAINING_PAGES, seed: int = 11) -> Iterator[tuple[list[Block], list[bool]]]:
    """Labelled pages in common layouts, made of random words; a mark in the words carries the label."""
    r = random.Random(seed)
    mark = "qx"

    def words(least: int, most: int, inside: bool, sentence: bool = True) -> str:
        picked = ["".join(r.choices("abcdefghilmnoprstuv", k=r.randint(1, 9))) for _ in range(r.randint(least, most))]
        picked[0] = picked[0].capitalize() + (mark if inside else "")
        return " ".join(picked) + ("." if sentence else "")

    def close(opened: str) -> str:
        return "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", opened)))

    def part(kind: str) -> str:
        opened = r.choice(_SURROUNDINGS[kind]).replace("{}", "")
        long = kind in ("comments", "notice", "advert", "sidebar", "footer")
        inner = []
        for _ in range(r.randint(1, 6)):
            t = words(1, 60 if kind == "comments" else 20 if long else 4, False, long and r.random() < 0.8)
            if kind == "footer" and r.random() < 0.5:
                t = "&copy; " + t
            if kind in ("menu", "share") or r.random() < 0.3:
                t = f'<a href="/{r.randint(1, 99)}">{t}</a>'
            inner.append(r.choice([f"<p>{t}</p>", f"<div>{t}</div>", f"<ul><li>{t}</li></ul>", f"<h3>{t}</h3>", t]) if kind != "menu" else f"<li>{t}</li>")
        if kind == "form":
            inner.append("<label>Name</label><button>Send</button><select><option>One<option>Two</select>")
        return opened + ("<ul>" if kind == "menu" else "") + "".join(inner[:1] if r.random() < 0.4 else inner) + ("</ul>" if kind == "menu" else "") + close(opened)

    for _ in range(n):
        opened = r.choice(_ARTICLES)
        body = [f"<h1>{words(2, 14, True, r.random() < 0.5)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 1, 2, 4, 8, 16])):
            t = words(1, r.choice([3, 12, 60, 150]), True, r.random() < 0.9)
            if r.random() < 0.15:
                t += f' <a href="/x">{words(1, 4, True)}</a>'
            body.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>"]).format(t))
        for kind in r.choices(["advert", "share", "sidebar", "notice", "comments", "form", "menu"], k=r.choice([0, 0, 0, 1, 2])):
            body.insert(r.randint(len(body) // 2, len(body)), part(kind))
        before = [part(k) for k in ("menu", "header", "notice", "advert", "form", "sidebar") if r.random() < 0.45]
        after = [part(k) for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if r.random() < 0.4]
        r.shuffle(before)
        page = (f"<html><head><title>{words(2, 9, False, False)}</title></head><body>" + "".join(before) + opened + "".join(body) + close(opened)
                + "".join(after) + "</body></html>")
        blocks = leaf_blocks(page)
        yield blocks, [mark in b.text for b in blocks]


def main_text(page: str, field: BlockField) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = leaf_blocks(page)
    return "\n\n".join([b.text for b, inside in zip(blocks, field.article(blocks)) if inside])


def extract_main_text(pages: DataFrame, field: BlockField, page: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the main text of each whole page; empty for a null or empty page or one without an article."""
    shared = pages.sparkSession.sparkContext.broadcast(field)
    rows = pages.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce(F.col(page), F.lit("")).alias("page"))
    kept = [f"k{i}" for i in range(len(keep))]
    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept], "text string"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(text=[main_text(p, shared.value) for p in batch["page"]])

    return rows.mapInPandas(extract, schema).select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("text").alias(text_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a field trained on sample pages."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"), train_field(sample_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
