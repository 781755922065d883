"""Parse HTML into a tree of block elements, flattening inline markup into text."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

TEXT = "#text"

# HTML tags, grouped by how they are rendered and closed.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_CELL_ENDS = ({"td", "th"}, {"tr", "table"})
_TERM_ENDS = ({"dd", "dt"}, {"dl"})
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": _TERM_ENDS,
    "dt": _TERM_ENDS,
    "td": _CELL_ENDS,
    "th": _CELL_ENDS,
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe".split()
)
# Modifier and taxonomy classes, which describe an element's contents or category, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_]|.*[-_](?:has|no|with)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node with the tag ``TEXT``."""

    tag: str
    label: str
    """The tag plus its first class or id with digits removed. Only equal labels are aligned."""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    """The number of text characters in this subtree, excluding boilerplate descendants."""
    link_chars: int = 0
    """The number of those characters that are inside links."""
    is_article: bool = False
    is_furniture: bool = False

    def walk(self) -> Iterator["Node"]:
        """Yield this node, then its descendants in document order, pruning boilerplate subtrees."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += [
                child for child in reversed(node.children) if not child.is_furniture
            ]


def parse(html: str) -> Node:
    """Parse any string into a tree, repairing missing and unmatched end tags like a browser."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections, which HTML treats as comments, and on
    # character references with thousands of digits, which are not valid code points anyway.
    sanitized_html = re.sub(
        "&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<! [")
    )
    builder.feed(sanitized_html)
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Node("html", "html")]
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._skipped_tags = []
        # Track depths and counts to avoid scanning the open element stack for every tag.
        self._depths = defaultdict(list)
        self._n_skipped = Counter()
        self._n_articles = 0
        self._page_wrappers = set()

    def finish(self) -> Node:
        self.close()
        self._close_from(1)
        _accumulate_char_counts(self._open[0])
        return self._open[0]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped_tags:
            self._skip(tag)
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag in _VOID_TAGS:
            self._parts += [" "] if tag in ("br", "hr") else []
        elif tag in _IGNORED_TAGS or (
            tag not in ("html", "body") and _is_inline_boilerplate(dict(attrs))
        ):
            self._skip(tag)
        elif tag == "a":
            self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_tags and self._n_skipped[tag]:
            while (inner_tag := self._skipped_tags.pop()) != tag:
                self._n_skipped[inner_tag] -= 1
            self._n_skipped[tag] -= 1
        elif tag in _BLOCK_TAGS:
            if depth := self._depth_of({tag}, set()):
                self._skipped_tags.clear()
                self._n_skipped.clear()
            self._close_from(depth or len(self._open))
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skipped_tags:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def _skip(self, tag: str) -> None:
        if tag not in _VOID_TAGS:
            self._skipped_tags.append(tag)
            self._n_skipped[tag] += 1

    def _start_block(self, tag: str, attrs: dict) -> None:
        implied_end_depth = tag in _IMPLIED_ENDS and self._depth_of(*_IMPLIED_ENDS[tag])
        self._close_from(
            implied_end_depth or len(self._open) - (self._open[-1].tag == "p")
        )
        label, has_keyword = _classify_element(
            tag, attrs.get("class") or "", attrs.get("id") or ""
        )
        role = attrs.get("role")
        node = Node(tag, label, is_article=tag in ("article", "main") or role == "main")
        node.is_furniture = (
            has_keyword
            or tag in _BOILERPLATE_TAGS
            or tag == "form"
            or (tag == "header" and not self._n_articles)
            or role in _BOILERPLATE_ROLES
            or _is_hidden(attrs)
        )
        self._depths[tag].append(len(self._open))
        self._n_articles += node.is_article
        self._open[-1].children.append(node)
        self._open.append(node)

    def _depth_of(self, tags: set[str], stop_tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = max(
            [0]
            + [depths[-1] for tag in tags | stop_tags if (depths := self._depths[tag])]
        )
        return depth if self._open[depth].tag in tags else 0

    def _close_from(self, depth: int) -> None:
        """Flush buffered text and close all open elements at ``depth`` or deeper."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            text_node = Node(
                TEXT, TEXT, text=text, chars=len(text), link_chars=self._link_chars
            )
            self._open[-1].children.append(text_node)
        self._parts, self._link_chars = [], 0
        while len(self._open) > depth:
            node, self._in_link = self._open.pop(), False
            self._depths[node.tag].pop()
            self._n_articles -= node.is_article
            if node.is_furniture and _wraps_main_content(node, self._page_wrappers):
                node.is_furniture = False
                self._page_wrappers.add(node)
            # In a nested block, a leading header followed by a paragraph is the article headline.
            if [child.tag for child in node.children[:2]] == ["header", "p"]:
                node.children[0].is_furniture &= node.children[0].label != "header"
            _accumulate_char_counts(node)


def _accumulate_char_counts(node: Node) -> None:
    for child in node.children:
        if not child.is_furniture:
            node.chars += child.chars
            node.link_chars += child.link_chars


def _wraps_main_content(node: Node, known_wrappers: set[Node]) -> bool:
    """Return whether a form or other block flagged as boilerplate contains the main content."""
    if node.tag in _BOILERPLATE_TAGS or node.tag == "header":
        return False
    tags = []
    for descendant in node.walk():
        if descendant in known_wrappers:
            return True
        tags.append(descendant.tag)
    return "main" in tags or (
        "h1" in tags and ("article" in tags or tags.count("p") > 1)
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, identifier: str) -> tuple[str, bool]:
    """Return an element's label and whether its class or id marks it as boilerplate."""
    names = [*classes.split(), *identifier.split()]
    semantic_names = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", semantic_names)}
    # A heading's id usually repeats its text, so the id alone does not indicate boilerplate.
    is_boilerplate = not words.isdisjoint(_BOILERPLATE_KEYWORDS) and (
        tag not in HEADINGS or bool(classes)
    )
    return f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag, is_boilerplate


def _is_inline_boilerplate(attrs: dict) -> bool:
    return _is_hidden(attrs) or attrs.get("class") in ("ad", "advert", "sponsored")


def _is_hidden(attrs: dict) -> bool:
    style = attrs.get("style")
    return "hidden" in attrs or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
