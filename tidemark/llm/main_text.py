"""The main text of web pages: boosted trees judge every DOM node, and a page's nodes are then decided together.

Nodes are described by their tag, the words in their attributes, depth, the
density of text and links below them and how they compare with their siblings.
The trees learn from pages that mark their article up.  A page is decided as a
whole: from the root down a node lies before, in or cut out of the main text,
and nothing returns once it is cut out, so that no paragraph of a dropped block
survives and no dropped block swallows the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosted_trees import BoostedTrees
from tidemark.llm.stored import stored
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

# The model is fitted to at most this many pages of at most this many characters.
TRAINING_PAGES = 400
TRAINING_CHARS = 200_000
BATCH_ROWS = 200
# What it costs to start a region of main text, so that a stray node alone does not.
ENTRY_COST = 1.5

# Elements that hold characters instead of markup and last to the end of the page if nothing ends them.
RAW = "script style title textarea".split()
# Other elements whose content is no text; without an end tag they hide nothing.
UNSEEN = "noscript template svg iframe object canvas select button".split()
BLOCKS = ("html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
          "caption blockquote pre figure figcaption address details summary nav header footer aside form fieldset hr "
          "dialog menu search").split()
VOID = "area base br col embed hr img input link meta source track wbr".split()
TITLED = "h1 h2 h3 h4 h5 h6 p dt".split()
ARTICLE_TAGS = ("article", "main")
SIDE_TAGS = ("nav", "aside", "footer", "form", "menu", "dialog", "search", "head")
ARTICLE_WORDS = set("article articlebody content entry main maincontent post story text body".split())
SIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                 "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                 "notices pagination popup promo promoted related reply replies respond search share sharing sidebar "
                 "side signup social sponsor sponsored subscribe tags toc toolbar widget".split())

# What follows a tag's name: a quote opens a value only after an equals sign, and a slash in a value closes nothing.
REST = r"(?:[^>=/]+|(?P<{0}>/)(?=>)|/|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(RAW) + r")(?=[\s/>])" + REST.format("empty")
    + r">(?(empty)|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>" + REST.format("closed") + r")(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def attribute_words(tag: str, rest: str) -> set[str]:
    """The words in the attributes of a start tag that say what an element is for.

    Ids of headings and paragraphs are made from their own text and don't count.
    Those of sections count if they hold no other words than the known ones.
    """
    words = set()
    for name, value in ATTRIBUTES.findall(rest):
        found = {w.lower() for w in WORDS.findall(value)}
        if name.lower() == "id" and (tag in TITLED or tag == "section" and not found <= ARTICLE_WORDS | SIDE_WORDS):
            continue
        words |= found
    return words


def unseen_parts(markup: list[re.Match]) -> dict[int, int]:
    """For each start tag of an unseen element that has an end tag, the places of both in ``markup``."""
    parts, opened = {}, {tag: [] for tag in UNSEEN}
    for i, m in enumerate(markup):
        starts = opened.get(m["tag"].lower()) if m["tag"] else None
        if starts is None:
            continue
        if not m["end"]:
            if not m["closed"]:
                starts.append(i)
        elif starts:
            parts[starts.pop()] = i
    return parts


class Page:
    """The block elements of a page in order, each with its own runs of text."""

    def __init__(self, source: str):
        self.tags, self.words, self.parents, self.depths = ["html"], [set()], [-1], [0]
        self.links, self.blocks = [0], []   # characters in links by node; (node, text) in page order
        stack, text, linked = [("html", 0)], [], 0

        def end_block() -> None:
            if text and (line := " ".join("".join(text).split())):
                self.blocks.append((stack[-1][1], line))
            text.clear()

        markup = list(MARKUP.finditer(source))
        unseen, unseen_to, at = unseen_parts(markup), -1, 0
        for i, m in enumerate(markup):
            if i <= unseen_to:
                at = m.end()
                continue
            if m.start() > at:
                part = html.unescape(source[at:m.start()])
                text.append(part)
                if linked:
                    self.links[stack[-1][1]] += len(part.strip())
            at = m.end()
            if i in unseen:
                unseen_to = unseen[i]
                continue
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            if tag == "br":
                text.append(" ")
            elif m["end"]:
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if open_at:
                    if tag in BLOCKS:
                        end_block()
                    linked -= sum(t == "a" for t, _ in stack[open_at:])
                    del stack[open_at:]
            elif tag in VOID:
                if tag in BLOCKS:
                    end_block()
            elif tag in BLOCKS:
                end_block()
                # A new block ends an open paragraph, and a new item the one before it.
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == "p" or stack[k][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                        linked -= sum(t == "a" for t, _ in stack[k:])
                        del stack[k:]
                        break
                    if stack[k][0] in BLOCKS:
                        break
                if tag != "html":
                    self.tags.append(tag)
                    self.words.append(attribute_words(tag, m["rest"]) if m["rest"].strip() else set())
                    self.parents.append(stack[-1][1])
                    self.depths.append(self.depths[stack[-1][1]] + 1)
                    self.links.append(0)
                    stack.append((tag, len(self.tags) - 1))
            elif not m["closed"]:
                linked += tag == "a"
                stack.append((tag, stack[-1][1]))
        if at < len(source):
            text.append(html.unescape(source[at:]))
        end_block()

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes are marked up as article, and which as something beside it."""
        article = np.array([t in ARTICLE_TAGS or bool(w & ARTICLE_WORDS) for t, w in zip(self.tags, self.words)])
        side = np.array([t in SIDE_TAGS or bool(w & SIDE_WORDS) for t, w in zip(self.tags, self.words)])
        inside = self.below(np.array([t in ARTICLE_TAGS for t in self.tags]))
        # A header belongs to the page, unless it lies in an article.
        side |= np.array([t == "header" for t in self.tags]) & ~inside
        return article & ~side, side

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The given nodes and all their descendants."""
        out = nodes.copy()
        for i, parent in enumerate(self.parents):
            out[i] |= parent >= 0 and out[parent]
        return out

    def features(self) -> np.ndarray:
        n, parents = len(self.tags), self.parents
        own, stops, links = np.zeros(n), np.zeros(n), np.array(self.links, float)
        for node, line in self.blocks:
            own[node] += len(line)
            stops[node] += line.count(".") + line.count(",")
        text, nodes, children, same = own.copy(), np.ones(n), np.zeros(n), np.zeros(n)
        for i in range(n - 1, 0, -1):
            p = parents[i]
            text[p] += text[i]
            stops[p] += stops[i]
            links[p] += links[i]
            nodes[p] += nodes[i]
            children[p] += 1
        siblings: dict[tuple[int, str], int] = {}
        for key in zip(parents, self.tags):
            siblings[key] = siblings.get(key, 0) + 1
        same = np.array([siblings[key] for key in zip(parents, self.tags)], float)
        above = np.maximum(parents, 0)
        article, side = map(self.below, self.marks())
        kind = np.array([1.0 if t == "p" else 2.0 if t[0] == "h" and t[1:].isdigit() else 3.0 if t in ("li", "ul", "ol")
                         else 0.0 for t in self.tags])
        size = np.maximum(text, 1)
        return np.column_stack([
            article, side, kind, self.depths, np.log1p(text), np.log1p(own), links / size, stops / size, nodes / size,
            children, same, text / np.maximum(text[above], 1), np.log1p(text[above] / np.maximum(children[above], 1)),
            text / max(text[0], 1)])

    def main_blocks(self, log_odds: np.ndarray) -> list[str]:
        """The text blocks of the best consistent choice of nodes."""
        n = len(self.tags)
        before, inside, cut = -log_odds, log_odds.copy(), -log_odds
        enter, stay = np.zeros(n, bool), np.zeros(n, bool)
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            enter[i] = inside[i] - ENTRY_COST > before[i]
            stay[i] = inside[i] >= cut[i]
            before[p] += max(inside[i] - ENTRY_COST, before[i])
            inside[p] += max(inside[i], cut[i])
            cut[p] += cut[i]
        state = [1 if inside[0] - ENTRY_COST > before[0] else 0]
        for i in range(1, n):
            above = state[self.parents[i]]
            state.append((1 if enter[i] else 0) if above == 0 else (1 if stay[i] else 2) if above == 1 else 2)
        return [line for node, line in self.blocks if state[node] == 1]


def fit_node_model(sources: list[str]) -> BoostedTrees | None:
    """Fit the trees to pages that mark up their article; None if there are none.

    Each page is used in three ways: as it is; without its marks, so that the
    trees also judge nodes by their text and place alone; and with half of its
    nodes marked as something beside the article, which none of them then is,
    however much they read like one.
    """
    rows, labels, random = [], [], np.random.default_rng(0)
    for source in sources:
        page = Page(source)
        article, side = page.marks()
        if not article.any():
            continue
        label = page.below(article) & ~page.below(side)
        plain, marked = (features := page.features()).copy(), features.copy()
        plain[:, :2] = 0
        beside = random.random(len(label)) < 0.5
        marked[beside, 1] = 1
        rows += [features, plain, marked]
        labels += [label, label, label & ~beside]
    y = np.concatenate(labels).astype(float) if labels else np.zeros(0)
    return BoostedTrees().fit(np.concatenate(rows), y) if 0 < y.sum() < len(y) else None


def extract_texts(sources: list[str | None], model: BoostedTrees | None) -> list[str]:
    """The main text of each page, its blocks joined by line feeds; empty for null."""
    pages = [Page(source or "") for source in sources]
    if not pages:
        return []
    features = [page.features() for page in pages]
    x = np.concatenate(features)
    # Without a model, all that isn't marked as something else is text.
    scores = model.log_odds(x) if model else 1 - 4 * x[:, 1]
    ends = np.cumsum([len(f) for f in features])[:-1]
    return ["\n".join(page.main_blocks(s)) for page, s in zip(pages, np.split(scores, ends))]


def training_pages(pages: DataFrame) -> list[str]:
    """The html of TRAINING_PAGES rows, picked by a hash of their text."""
    rows = pages.select(F.col("html").cast("string").alias("html")).where(F.length("html") <= TRAINING_CHARS)
    # Written first, so that the driver gets this many pages in all and not as many from each part.
    picked = stored(rows.orderBy(F.xxhash64("html")).limit(TRAINING_PAGES), new_work_dir(pages.sparkSession, "training-pages"))
    return [r["html"] for r in picked.collect()]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page.

    Character references are decoded, white space in a block is one space and
    blocks are joined by line feeds in page order.  Null html gives an empty
    text; repeated rows are kept, other columns dropped.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit_node_model(training_pages(pages)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                texts = extract_texts(batch.column(2).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
