"""The main text of web pages: the article without what surrounds it.

A page is read as a sequence of leaf blocks, such as paragraphs, headings and list
items. What encloses a block, and its own text, speak for main text or for something
else; so do its neighbours. A linear-chain conditional random field learns how much
from labelled pages, and Viterbi decoding labels a page's blocks together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.chain_field import ChainField, decode, fit
from stayflow.llm.labelled_pages import labelled_pages

#: Elements that begin and end a block; all others are part of the text around them.
BLOCK_TAGS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
tr ul""".split())
#: Elements whose content isn't text of the page.
HIDDEN_TAGS = set("""audio button canvas datalist head iframe math noscript object script select style svg template textarea title
video""".split())
#: Elements that speak for or against what they enclose.
TELLING_TAGS = ["article", "main", "section", "nav", "header", "footer", "aside", "form", "dialog", "table", "ul", "ol", "figure",
                "blockquote", "p", "h1", "h2", "h3", "li", "pre"]
#: Words in an element's class, id or role that do, by what they stand for.
TELLING_NAMES = {
    "text": "article articlebody content entry post story prose text body",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc",
    "header": "branding header logo masthead top topbar",
    "footer": "bottom colophon copyright footer legal",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies gdpr modal newsletter notice overlay popup signup subscribe subscription",
    "advert": "ad ads adsense advert advertisement advertising promo promoted promotion sponsor sponsored",
    "form": "form login register search",
    "comment": "comment comments disqus discussion replies reply respond",
    "share": "follow share sharing social",
}
_BIT = {name: 1 << i for i, name in enumerate([*TELLING_TAGS, *(f".{kind}" for kind in TELLING_NAMES)])}
_NAME_BIT = {word: _BIT[f".{kind}"] for kind, words in TELLING_NAMES.items() for word in words.split()}
#: What a block's nearest telling element is chosen from.
_PARTS = sum(_BIT[x] for x in ["article", "main", "nav", "header", "footer", "aside", "form", "dialog"]) + sum(
    _BIT[f".{kind}"] for kind in TELLING_NAMES)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Blocks that a page's training looks at, and pages whose blocks are labelled at once.
TRAINING_BLOCKS, PAGES_AT_ONCE = 80, 64
TRAINING_STEPS = 300


@dataclass
class Block:
    text: str
    around: int  # bits of all elements that enclose it
    nearest: int  # bits of the innermost that is a part of the page
    link_chars: int
    main: bool  # as its page is labelled


class PageBlocks(HTMLParser):
    """Leaf blocks of one page, in order. Unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, bool]] = []
        self.hidden: list[str] = []
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_at: int | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, around, nearest, main = self.open[-1] if self.open else ("", 0, 0, False)
            self.blocks.append(Block(text, around, nearest, self.link_chars, main))
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.append(tag)
            elif tag == "body":
                self.hidden = []
        if not self.hidden and tag in HIDDEN_TAGS:
            self.hidden = [tag]
        elif tag in ("br", "wbr", "img") and not self.hidden:
            self.pieces.append(" " if tag == "br" else "")
        elif tag == "a":
            self.link_at = len(self.open)
        if self.hidden or tag not in BLOCK_TAGS:
            return
        self.end_block()
        if self.open and self.open[-1][0] == "p":
            self.open.pop()
        if tag == "hr":
            return
        own, main = _BIT.get(tag, 0), self.open[-1][3] if self.open else False
        for name, value in attrs:
            if value and name in ("class", "id", "role"):
                for word in _NAME.findall(value):
                    own |= _NAME_BIT.get(word.lower(), 0)
            elif name == "data-main-text":
                main = value == "yes"
        around, nearest = self.open[-1][1:3] if self.open else (0, 0)
        self.open.append((tag, around | own, own & _PARTS or nearest, main))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes no element of HTML

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.link_at = None
        elif tag in BLOCK_TAGS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break
            if self.link_at is not None and self.link_at > len(self.open):
                self.link_at = None

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.link_at is not None:
                self.link_chars += len(data)


def page_blocks(html: str | None) -> list[Block]:
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def block_statistics(blocks: list[Block]) -> np.ndarray:
    """What speaks for a label: enclosing elements, the nearest of them, and text."""
    bits = np.array([[b.around, b.nearest] for b in blocks], np.int64)
    told = (bits[:, :, None] >> np.arange(len(_BIT))) & 1
    text = np.array([[np.log1p(n := b.text.count(" ") + 1) / 4, b.link_chars / len(b.text) if b.link_chars else 0.0,
                      b.text[-1] in ".!?:", b.text[0] == "©", n < 4] for b in blocks], float)
    return np.concatenate([told.reshape(len(blocks), -1), text], axis=1)


def train(pages: list[str]) -> ChainField:
    """Learn from pages whose main text is marked by ``data-main-text``."""
    found = [blocks[:TRAINING_BLOCKS] for page in pages if (blocks := page_blocks(page))]
    statistics = [block_statistics(blocks) for blocks in found]
    x = np.zeros((len(found), max(map(len, found)), statistics[0].shape[1]))
    labels, filled = np.zeros(x.shape[:2]), np.zeros(x.shape[:2], bool)
    for k, blocks in enumerate(found):
        x[k, :len(blocks)], labels[k, :len(blocks)], filled[k, :len(blocks)] = statistics[k], [b.main for b in blocks], True
    return fit(x, labels, filled, TRAINING_STEPS)


def main_text(pages: list[str | None], field: ChainField) -> list[str]:
    """Main text of each page, its blocks joined by newlines."""
    found = [page_blocks(page) for page in pages]
    every = [b for blocks in found for b in blocks]
    evidence = field.evidence(block_statistics(every)).tolist() if every else []
    out, start = [], 0
    for blocks in found:
        labels = decode(evidence[start:start + len(blocks)], field.pairs)
        out.append("\n".join(b.text for b, main in zip(blocks, labels, strict=True) if main))
        start += len(blocks)
    return out


def extract_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded. White space inside a block becomes one blank,
    and blocks are joined by newlines. Whole pages are read; null, empty and broken
    ones give what text they have, or an empty one. Repeated rows are kept. Other
    columns are ignored. ``field`` is learned from made-up layouts by default.
    """
    field = field or train(labelled_pages())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                some = batch.slice(start, PAGES_AT_ONCE)
                text = main_text(some.column(2).to_pylist(), field)
                yield pa.record_batch([some.column(0), some.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html")).mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
