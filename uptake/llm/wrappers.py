"""Extract the main text of web pages using wrapper induction.

Each host's pages are partitioned into cohorts of bounded size, and each cohort's DOM trees are
aligned into one wrapper (see ``tree_matching``). Text that is constant within a slot is template
text; slots whose text varies hold content. Unless semantic markup identifies the article, it is
taken to be the block with most of the varying text, plus the varying paragraphs and headings around
it. Ads and reader comments also vary, so blocks marked as such are excluded first. Every page is
aligned, and a larger host simply produces more cohorts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from uptake.execution import broadcast_if_small
from uptake.llm.dom import HEADINGS, TEXT, Node, parse
from uptake.llm.texts import sanitize_text
from uptake.llm.tree_matching import Slot

COHORT_PAGES = 64
COHORT_BYTES = 8 * 2**20
# Cohort counts for this many large hosts take 32 MB.
MAX_BROADCAST_HOSTS = 2_000_000
# Minimum (fraction, count) of distinct pages that must share a slot's text for it to be template.
# Articles may share a line by chance, so the thresholds are higher for article paragraphs.
TEMPLATE_THRESHOLDS = (0.6, 2)
PROSE_TEMPLATE_THRESHOLDS = (0.9, 4)
# The article is narrowed to a block that contains at least this fraction of the varying text.
DOMINANT_SHARE = 0.7
MENU_LINK_DENSITY = 0.7

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote", "ul", "ol", "dl"}


def extract_main_text(
    df: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    output_col: str = "text",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Replace each row's HTML with its main text: the article's blocks, joined by a single space.

    Character references are decoded and whitespace is collapsed. Pages are processed in full, even
    if long or malformed. Null HTML and pages without an article yield an empty string. A page with
    no host, or the only page of its host, has no template text and is extracted from its structure
    alone. Duplicate rows are preserved, and copies of an article do not make it template text.
    Other columns pass through, except that an existing ``output_col`` is overwritten. Empty input
    returns no rows.
    """
    pages_df = df.select(
        lower(regexp_extract(sanitize_text(url_col), _HOST_PATTERN, 1)).alias("host"),
        xxhash64(url_col, html_col).alias("draw"),
        sanitize_text(html_col).alias("html"),
        struct(df.drop(html_col, output_col)["*"]).alias("row"),
    )
    n_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / COHORT_BYTES
    )
    # Group by the host's hash to keep the size of each broadcast row bounded.
    counts = pages_df.groupBy(xxhash64("host").alias("key")).agg(
        ceil(n_cohorts).alias("n")
    )
    large_hosts = broadcast_if_small(counts.filter(col("n") > 1), MAX_BROADCAST_HOSTS)
    cohort = when(col("host") == "", col("draw")).otherwise(pmod("draw", "n"))
    cohorts_df = pages_df.join(
        large_hosts, xxhash64("host") == col("key"), "left"
    ).select("host", cohort.alias("cohort"), "draw", "html", "row")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A cohort fits in one batch unless it is skewed by many rows with the same URL and HTML.
        for batch in batches:
            batch = batch.sort_by("draw")
            texts = extract_cohort_texts(batch["html"].to_pylist())
            yield pa.record_batch(
                [batch["row"], pa.array(texts, pa.string())], ["row", "text"]
            )

    schema = StructType([pages_df.schema["row"]]).add("text", "string")
    extracted_df = cohorts_df.groupBy("host", "cohort").applyInArrow(
        extract_batches, schema
    )
    return extracted_df.select("row.*", col("text").alias(output_col))


def extract_cohort_texts(pages: list[str]) -> list[str]:
    """Induce a wrapper from pages of one host and use it to extract each page's main text."""
    trees = {html: parse(html) for html in dict.fromkeys(pages)}
    wrapper = _Wrapper(list(trees.values()))
    texts = {html: wrapper.read(tree) for html, tree in trees.items()}
    return [texts[html] for html in pages]


class _Wrapper:
    """The aligned trees of a cohort, with the amount of varying text in each slot's subtree."""

    def __init__(self, trees: list[Node]) -> None:
        root = Slot("html")
        self._slots = {
            node: slot for tree in trees for node, slot in root.align(tree).items()
        }
        self._marked = {tree: _find_semantic_articles(tree) for tree in trees}
        distinct_trees = _deduplicate_articles(self._marked)
        self._n_voters = len(distinct_trees)
        for tree in distinct_trees:
            for slot, text in {(self._slots[n], n.text) for n in tree.walk() if n.text}:
                slot.texts[text] += 1
        self._varying = Counter()
        for tree in distinct_trees:
            self._weigh(tree)

    def read(self, tree: Node) -> str:
        """Return the main text of one of the cohort's trees."""
        articles = self._marked[tree]
        regions = articles or self._narrow(tree)
        return " ".join(
            text for node in regions for text in self._content(node, bool(articles))
        )

    def _weigh(self, tree: Node) -> None:
        """Add the non-link length of this page's unique text in each slot to the subtree totals."""
        totals = {}
        for node in reversed(list(tree.walk())):
            slot = self._slots[node]
            n_chars = (
                max(0, node.chars - node.link_chars)
                if slot.texts.get(node.text) == 1
                else 0
            )
            totals[node] = n_chars + sum(
                [totals[c] for c in node.children if not c.is_furniture]
            )
            self._varying[slot] += totals[node]

    def _narrow(self, node: Node) -> list[Node]:
        """Return the article regions of a page without semantic markup, in document order.

        Descends into the dominant child at each level. Siblings with varying prose at any depth are
        included, along with any nodes between them and the dominant child.
        """
        before, after = [], []
        while dominant := self._dominant_child(node):
            siblings, idx = node.children, node.children.index(dominant)
            selected = [
                i
                for i, c in enumerate(siblings)
                if i == idx or self._has_varying_prose(c)
            ]
            before.append(replace(node, children=siblings[selected[0] : idx]))
            after.append(replace(node, children=siblings[idx + 1 : selected[-1] + 1]))
            node = dominant
        return [*before, node, *reversed(after)]

    def _dominant_child(self, node: Node) -> Node | None:
        """Return the child with most of the varying text, or None if ``node`` is the article."""
        varying = [
            c
            for c in node.children
            if not c.is_furniture and self._varying[self._slots[c]]
        ]
        threshold = DOMINANT_SHARE * self._varying[self._slots[node]]
        dominant = [
            child for child in varying if self._varying[self._slots[child]] >= threshold
        ]
        if len(dominant) != 1 or any(child.tag in _PROSE_TAGS for child in varying):
            return None
        other_nodes = (
            n for child in varying if child is not dominant[0] for n in child.walk()
        )
        if any(n.tag == "h1" and self._varying[self._slots[n]] for n in other_nodes):
            return None
        return dominant[0]

    def _has_varying_prose(self, block: Node) -> bool:
        """Check whether a paragraph, heading or list in a block varies outside links and menus."""
        stack = [(block, False)]
        while stack:
            node, in_prose = stack.pop()
            if in_prose and len(node.text) > node.link_chars:
                slot = self._slots[node]
                # Near-duplicate pages are not counted, so text found only in them has a count of 0.
                if self._varying[slot] or not slot.texts[node.text]:
                    return True
            elif not node.is_furniture and not _is_menu(node):
                stack += [
                    (child, in_prose or node.tag in _PROSE_TAGS)
                    for child in node.children
                ]
        return False

    def _content(self, node: Node, is_semantic: bool) -> Iterator[str]:
        """Yield descendant text except boilerplate, template text and menus in unmarked regions."""
        stack = [(node, child) for child in reversed(node.children)]
        while stack:
            parent, child = stack.pop()
            if child.is_furniture or (not is_semantic and _is_menu(child)):
                continue
            if not child.text:
                stack += [
                    (child, grandchild) for grandchild in reversed(child.children)
                ]
            elif not self._is_constant(
                child, is_semantic and parent.label in _PROSE_TAGS
            ):
                yield child.text

    def _is_constant(self, node: Node, in_prose: bool) -> bool:
        slot = self._slots[node]
        min_fraction, min_pages = (
            PROSE_TEMPLATE_THRESHOLDS
            if in_prose or self._varying[slot]
            else TEMPLATE_THRESHOLDS
        )
        return slot.texts[node.text] >= max(min_pages, min_fraction * self._n_voters)


def _deduplicate_articles(articles_by_tree: dict[Node, list[Node]]) -> list[Node]:
    """Keep one page per group of near-duplicates so their text is not mistaken for template text.

    A page is distinct if most word trigrams in its article are new. Without semantic markup, the
    blocks not seen on any earlier page are used as the article.
    """
    distinct_trees = []
    seen_texts = set()
    seen_trigrams = set()
    for tree, articles in articles_by_tree.items():
        texts = {node.text for region in articles or [tree] for node in region.walk()}
        trigrams = set()
        for words in map(str.split, texts if articles else texts - seen_texts):
            trigrams.update(zip(words, [*words[1:], ""], [*words[2:], "", ""]))
        if 2 * len(trigrams - seen_trigrams) > len(trigrams):
            distinct_trees.append(tree)
        seen_texts |= texts
        seen_trigrams |= trigrams
    return distinct_trees


def _find_semantic_articles(tree: Node) -> list[Node]:
    """Find the largest article or main block, plus its same-label siblings if it has no ``h1``."""
    candidates = [
        (child.chars - child.link_chars, child, parent)
        for parent in tree.walk()
        for child in parent.children
        if child.is_article and not child.is_furniture
    ]
    if not candidates:
        return []
    max_size = max(size for size, _, _ in candidates)
    # Prefer an article over the enclosing main element, unless it is only a small teaser.
    articles = [c for c in candidates if c[1].tag == "article" and 2 * c[0] >= max_size]
    _, selected, parent = max(articles or candidates, key=lambda c: c[0])
    if any(node.tag == "h1" for node in selected.walk()):
        return [selected]
    return [
        n for n in parent.children if n.label == selected.label and not n.is_furniture
    ]


def _is_menu(node: Node) -> bool:
    if node.tag in HEADINGS or node.tag in (TEXT, "p"):
        return False
    return node.link_chars > MENU_LINK_DENSITY * node.chars
