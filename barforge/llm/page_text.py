"""Main text of web pages: boosted trees judge each block of the page's tree.

A block is judged by the text density of its subtree, its element and attribute
names, its depth and how it compares with its siblings. The page is then decoded
as a whole: a block can only be kept inside kept blocks, and of all such choices
the most probable one is taken.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import boosting
from barforge.llm.boosting import BoostedTrees
from barforge.llm.corpus import read_corpus
from barforge.llm.page_samples import labelled_pages
from barforge.llm.page_tree import Block, join_text, measure, parse_page

TRAINING_PAGES = 1_500


@dataclass
class PageModel:
    """Trees over block features, and how much each name speaks for the main text."""

    trees: BoostedTrees
    names: dict[str, float]


def block_features(blocks: list[Block], names: dict[str, float]) -> np.ndarray:
    """One row of features for each block of a measured page."""
    total = max(1, blocks[0].chars)
    own = [[names.get(t, 0.0) for t in b.tokens] or [0.0] for b in blocks]
    lowest, highest = [0.0] * len(blocks), [0.0] * len(blocks)  # over the block and those around it
    place, among, alike, largest = ([0.0] * len(blocks) for _ in range(4))
    for i, b in enumerate(blocks):
        up = b.parent
        lowest[i] = min(own[i]) if up < 0 else min(lowest[up], *own[i])
        highest[i] = max(own[i]) if up < 0 else max(highest[up], *own[i])
        if b.children:
            sizes = [blocks[c].chars for c in b.children]
            tags, most = Counter(blocks[c].tag for c in b.children), max(1, *sizes)
            for k, c in enumerate(b.children):
                place[c], among[c] = k / len(sizes), len(sizes)
                alike[c], largest[c] = tags[blocks[c].tag] / len(sizes), blocks[c].chars / most
    return np.array(
        [
            (
                b.depth, min(own[i]), max(own[i]), lowest[i], highest[i], len(b.tokens),
                np.log1p(b.chars), b.chars / total, b.linked / max(1, b.chars), b.chars / b.tags,
                np.log1p(b.own_chars), b.points / max(1, b.chars), b.prose / max(1, b.chars), b.prose / total,
                len(b.children), b.controls, place[i], among[i], alike[i], largest[i], b.start / total,
            )
            for i, b in enumerate(blocks)
        ],
        dtype=float,
    )


def _labels(blocks: list[Block], others: list[Block]) -> np.ndarray:
    """Whether each block is in the article or holds it."""
    inside = [False] * len(blocks)
    for i, b in enumerate(blocks):
        inside[i] = (b.marked or (b.parent >= 0 and inside[b.parent])) and not others[i].marked
    around = inside[:]
    for i in range(len(blocks) - 1, 0, -1):
        if around[i]:
            around[blocks[i].parent] = True
    return np.array(around)


def fit_pages(pages: list[str] | None = None) -> PageModel:
    """Fit on pages whose article is marked ``data-main`` and foreign blocks in it
    ``data-other``; by default on pages written by the layout grammar."""
    parsed = []
    for page in labelled_pages(TRAINING_PAGES) if pages is None else pages:
        blocks, _ = parse_page(page, "data-main")
        measure(blocks)
        parsed.append((blocks, _labels(blocks, parse_page(page, "data-other")[0])))
    kept, seen = Counter(), Counter()
    for blocks, labels in parsed:
        for b, y in zip(blocks, labels):
            for t in set(b.tokens):
                seen[t] += 1
                kept[t] += bool(y)
    names = {t: float(np.log((kept[t] + 0.5) / (n - kept[t] + 0.5))) for t, n in seen.items() if n >= 5}
    x = np.concatenate([block_features(blocks, names) for blocks, _ in parsed])
    return PageModel(boosting.fit(x, np.concatenate([y for _, y in parsed]).astype(float), trees=60, depth=5), names)


def choose(blocks: list[Block], margin: np.ndarray) -> list[bool]:
    """The most probable choice of blocks in which no block is kept without its parent."""
    yes, no = -np.logaddexp(0, -margin), -np.logaddexp(0, margin)
    keep, drop = yes.tolist(), no.tolist()  # best log-probability of the subtree either way
    for i in range(len(blocks) - 1, 0, -1):
        up = blocks[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = [keep[0] > drop[0]]
    for i in range(1, len(blocks)):
        kept.append(kept[blocks[i].parent] and keep[i] > drop[i])
    return kept


def extract_pages(pages: list[str], model: PageModel) -> list[str]:
    parsed = [parse_page(p) for p in pages]
    for blocks, _ in parsed:
        measure(blocks)
    if not parsed:
        return []
    margin = model.trees.margin(np.concatenate([block_features(b, model.names) for b, _ in parsed]))
    out, at = [], 0
    for blocks, texts in parsed:
        out.append(join_text(texts, choose(blocks, margin[at : at + len(blocks)])))
        at += len(blocks)
    return out


def main_text(model: PageModel, html: str = "html") -> Column:
    """The main text of a page's whole markup; null or empty markup gives the empty text."""

    def extract(v: pa.Array) -> pa.Array:
        pages = v.to_pylist()
        out: list[str] = []
        for at in range(0, len(pages), 256):
            out += extract_pages([p or "" for p in pages[at : at + 256]], model)
        return pa.array(out, pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, table_root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, table_root, "pages")
    return pages.select("page_id", "url", main_text(fit_pages()).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
