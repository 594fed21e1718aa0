"""Parse HTML into a flat list of text blocks with features for boilerplate classification.

The parser runs in linear time and tolerates unclosed, unmatched and truncated tags.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import chain, takewhile
from typing import NamedTuple

# Tags grouped by layout role.
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_HEADING_TAGS = _SUBHEADING_TAGS | {"h1"}
_PARAGRAPH_TAGS = frozenset("p pre blockquote".split())
_ITEM_TAGS = frozenset("li dt dd td th caption figcaption".split())
_TEXT_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _ITEM_TAGS
_BLOCK_TAGS = _TEXT_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# These tags only format text, so their words are credited to the enclosing container.
_TEXT_LAYOUT_TAGS = frozenset("blockquote dl figure header ol p pre ul".split())
_ROOT_TAGS = frozenset({"", "html", "body"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Tag names and class, id or role keywords that indicate boilerplate or main content.
_HEADER_KEYWORDS = frozenset({"header", "head"})
_COMMENT_KEYWORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"content", "main"}
# State and topic classes, such as "has-sidebar" and "tag-social", do not describe an element's role.
_IGNORED_CLASS_RE = re.compile(
    r"""(?<![^\s"'])(?:category|has|no|tag|with|without)[-_]\S*"""
)
# Keywords often have a position prefix or a container suffix, as in "topnav" and "commentlist".
_AFFIX_RE = re.compile(
    "^(?:bottom|left|main|page|right|site|top)|(?:area|bar|block|box|links|list|wrap|wrapper)$"
)
# Comment section headings in English, German, French, Spanish and Portuguese.
_COMMENT_HEADING_RE = re.compile(
    r"[\d\W]*+(?:readers?'? )?(?:comments?|replies|kommentare?|commentaires?|coment[aá]rios?)"
    r"[\d\W]*|\d+ responses?",
    re.IGNORECASE,
)

# Score multipliers applied when a container, or one of its own blocks, has the given tag.
_TAG_WEIGHTS = {"article": 3, "h1": 4, "h2": 2}

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_KEYWORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits; eight significant digits exceed any code point.
_LONG_CHAR_REF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text delimited by block-level tags or line breaks. All fields after ``text`` are features."""

    text: str
    n_words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    ends_sentence: bool
    is_title: bool
    is_heading: bool
    is_paragraph: bool
    is_item: bool
    # Inside an element marked up as boilerplate, such as navigation, an ad or a comment.
    in_furniture: bool
    # Inside the main content: the top-scoring container, or an ancestor that includes its title.
    in_main_part: bool
    # Set instead of in_main_part when the markup does not separate content from navigation.
    on_flat_page: bool
    before_title: bool


FEATURES = Block._fields[1:]


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    page = _Page(html)
    _mark_comments(page)
    _propagate_boilerplate_flags(page)
    main_content, is_flat = _find_main_content(
        page, [run for run in page.runs if not run.element.furniture]
    )
    main_elements = _include_preceding_title(page.inside(main_content), page.runs)
    # An h1 in the main content counts as a title even if it is a link, such as a permalink.
    main_titles = {
        element for element in main_elements if element.tag == "h1" and not is_flat
    }
    is_title = [
        run.element in main_titles or run.heads("h1") and not run.element.furniture
        for run in page.runs
    ]
    first_title_index = is_title.index(True) if any(is_title) else 0
    padded_stats = [
        (0, 0.0),
        *((run.n_words, run.link_density) for run in page.runs),
        (0, 0.0),
    ]
    return [
        Block(
            text,
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            ends_sentence=text.rstrip("\"'”»)").endswith((".", "!", "?", "。")),
            is_title=is_title[i],
            is_heading=element.tag in _HEADING_TAGS,
            is_paragraph=element.tag in _PARAGRAPH_TAGS,
            is_item=element.tag in _ITEM_TAGS,
            in_furniture=element.furniture,
            in_main_part=element in main_elements and not is_flat,
            on_flat_page=element in main_elements and is_flat,
            before_title=i < first_title_index,
        )
        for i, (text, _, _, element) in enumerate(page.runs)
    ]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    # This element if it starts a block, otherwise the nearest ancestor that does.
    block: "_Element | None" = None
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    comments: bool = False
    content: bool = False
    n_articles: int = 0

    def outwards(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _TextRun(NamedTuple):
    text: str
    n_words: int
    link_density: float
    element: _Element

    def heads(self, *tags: str) -> bool:
        """Return whether this run has one of the given heading tags and is not all link text."""
        return self.element.tag in tags and self.link_density < 1


class _Page:
    """A parsed page, with its ``elements`` and text ``runs`` in document order."""

    def __init__(self, html: str):
        self._current = root = _Element("")
        root.block = root
        self.elements, self.runs = [root], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0

        position = 0
        for markup in _MARKUP_RE.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._open(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_run()

    def inside(self, root: _Element) -> set[_Element]:
        """Return ``root`` and its descendants, skipping boilerplate subtrees."""
        subtree = {root}
        for element in self.elements:
            if element.parent in subtree and not element.furniture:
                subtree.add(element)
        return subtree

    def totals(self, counts: Counter[_Element]) -> Counter[_Element]:
        """Roll up per-element counts into subtree totals."""
        totals = counts.copy()
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _add_text(self, raw: str) -> None:
        if raw and not self._current.unseen:
            text = unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw)) if "&" in raw else raw
            self._pieces.append(text)
            if self._current.linked:
                self._linked_words += len(text.split())

    def _end_run(self) -> None:
        if words := "".join(self._pieces).split():
            density = min(1.0, self._linked_words / len(words))
            self.runs.append(
                _TextRun(" ".join(words), len(words), density, self._current.block)
            )
        self._pieces, self._linked_words = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        block_tag = self._current.block.tag
        if (
            tag in _BLOCK_TAGS
            and block_tag == "p"
            or (tag in _ITEM_TAGS or tag == "tr")
            and block_tag in _ITEM_TAGS
        ):
            self._close(block_tag)
        if tag in ("br", "hr") and not self._current.unseen:
            self._end_run()
        if (
            tag in _VOID_TAGS
            or tag == "head"
            or tag in _SKIPPED_TAGS
            and attributes.endswith("/")
        ):
            return
        element = _build_element(tag, attributes, self._current)
        if element.block is element and not element.unseen:
            self._end_run()
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            element = self._current
            if (
                tag not in _BLOCK_TAGS
                and element.tag in _TEXT_TAGS
                and not element.unseen
            ):
                return
            if element.block is element and not element.unseen:
                self._end_run()
            self._open_tags[element.tag] -= 1
            self._current = element.parent


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Create an element, deriving its flags from its tag, attributes and parent."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    element = _Element(tag, parent, parent.block, content=parent.content)
    element.n_articles = parent.n_articles + (tag == "article")
    hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE_RE.search(attrs["style"]))
    )
    element.unseen = (
        parent.unseen or tag in _SKIPPED_TAGS or hidden and tag not in _ROOT_TAGS
    )
    element.linked = parent.linked or tag == "a" and "href" in attrs

    # Classes on root elements, or on inline elements within text, do not describe a block.
    if tag not in _ROOT_TAGS and (
        tag in _BLOCK_TAGS or parent.block.tag not in _TEXT_TAGS
    ):
        labels = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        keywords = _extract_keywords(labels) | {tag}
        in_article = parent.content or not keywords.isdisjoint(_ARTICLE_KEYWORDS)
        is_site_header = not in_article and not keywords.isdisjoint(_HEADER_KEYWORDS)
        element.furniture = is_site_header or not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        element.comments = not keywords.isdisjoint(_COMMENT_KEYWORDS)
        element.content |= not keywords.isdisjoint(_CONTENT_KEYWORDS)
    if tag in _BLOCK_TAGS or element.furniture:
        element.block = element
    return element


@lru_cache(maxsize=1024)
def _extract_keywords(labels: str) -> frozenset[str]:
    """Extract lowercase keywords from class, id and role values, with and without affixes."""
    words = [
        word.lower() for word in _KEYWORD_RE.findall(_IGNORED_CLASS_RE.sub("", labels))
    ]
    return frozenset(words).union(_AFFIX_RE.sub("", word) for word in words)


def _first_run_by_element(runs: list[_TextRun]) -> dict[_Element, _TextRun]:
    """Map each element to the first text run in its subtree."""
    first_runs: dict[_Element, _TextRun] = {}
    for run in runs:
        for element in takewhile(
            lambda ancestor: ancestor not in first_runs, run.element.outwards()
        ):
            first_runs[element] = run
    return first_runs


def _mark_comments(page: _Page) -> None:
    """Flag comment sections that have no identifying class, id or role.

    They are detected by their heading or by nested articles, which the HTML spec suggests for
    comments.
    """
    n_nested_runs = page.totals(
        Counter(run.element for run in page.runs if run.element.n_articles > 1)
    )
    n_runs = page.totals(Counter(run.element for run in page.runs if n_nested_runs))
    first_runs = _first_run_by_element(page.runs)
    for element, run in first_runs.items():
        follows_text = first_runs.get(element.parent, run) is not run
        if (
            follows_text
            and element.tag in ("div", "section")
            and run.heads(*_SUBHEADING_TAGS)
        ):
            only_articles = (
                element.n_articles == 1
                and 0 < n_nested_runs[element] == n_runs[element] - 1
            )
            if only_articles or _COMMENT_HEADING_RE.fullmatch(run.text):
                element.furniture = element.comments = True


def _propagate_boilerplate_flags(page: _Page) -> None:
    """Propagate each element's boilerplate flag to its descendants.

    An element containing the title or main element and most of the page's words is treated as a
    mislabelled wrapper rather than boilerplate, such as a form around the whole page.
    """
    word_counts: Counter[_Element] = Counter()
    for run in page.runs:
        word_counts[run.element] += (
            run.n_words * (1 - run.link_density) * (run.element.tag != "h1")
        )
    word_counts = page.totals(word_counts)
    root, *descendants = page.elements
    content_ancestors = _find_content_ancestors(page)
    for element in descendants:
        is_wrapper = (
            element in content_ancestors
            and 2 * word_counts[element] > word_counts[root]
        )
        element.furniture = (
            element.parent.furniture or element.furniture and not is_wrapper
        )


def _find_content_ancestors(page: _Page) -> set[_Element]:
    """Return all ``h1`` and ``main`` elements and their ancestors.

    If nothing outside the boilerplate looks like an article, also include non-comment ``div`` and
    ``form`` ancestors of any ``h2`` inside a content element.
    """
    root, *descendants = page.elements
    ancestors = set(
        page.totals(Counter(e for e in descendants if e.tag in ("h1", "main")))
    )
    if any(
        element.content or element.tag in ("h1", "h2") for element in page.inside(root)
    ):
        return ancestors
    h2_counts = page.totals(
        Counter(e for e in descendants if e.tag == "h2" and e.content)
    )
    return ancestors | {
        e for e in h2_counts if e.tag in ("div", "form") and not e.comments
    }


def _find_main_content(page: _Page, runs: list[_TextRun]) -> tuple[_Element, bool]:
    """Return the main content element and whether it also contains the navigation (a flat page)."""
    n_runs = page.totals(Counter(run.element for run in runs))
    has_menu = any(run.link_density > 0.5 and run.element.tag != "p" for run in runs)
    with_menus = {
        element for element in n_runs if has_menu and n_runs[element] == len(runs)
    }
    first_runs = _first_run_by_element(runs)
    with_heading = {
        element for element, run in first_runs.items() if run.heads("h1", "h2")
    } - with_menus
    title_counts = page.totals(Counter(run.element for run in runs if run.heads("h1")))

    top_candidate = _find_top_candidate(page, runs, n_runs, with_heading)
    ancestors = [
        e
        for e in top_candidate.outwards()
        if e not in with_menus and e.tag not in _ROOT_TAGS
    ]
    candidates = chain(
        (element for element in top_candidate.outwards() if element.tag == "article"),
        (element for element in ancestors if element in title_counts),
        (
            element
            for element in reversed(ancestors)
            if element in with_heading or element.content
        ),
    )
    main_content = next(candidates, top_candidate)
    return main_content, main_content in with_menus and main_content.tag != "article"


def _include_preceding_title(
    main_elements: set[_Element], runs: list[_TextRun]
) -> set[_Element]:
    """Include the immediately preceding title if the main content has no leading h1 or h2."""
    start = next((i for i, run in enumerate(runs) if run.element in main_elements), 0)
    if start == 0 or runs[start].element.tag in ("h1", "h2"):
        return main_elements
    prev = runs[start - 1]
    return (
        main_elements | {prev.element}
        if prev.heads("h1") and not prev.element.furniture
        else main_elements
    )


def _find_top_candidate(
    page: _Page,
    runs: list[_TextRun],
    n_runs: Counter[_Element],
    with_heading: set[_Element],
) -> _Element:
    """Return the container with the highest tag-weighted count of non-link words.

    Each block is credited to the nearest article or element that groups multiple blocks.
    """
    root, *descendants = page.elements
    containers = {root: root}
    for element in descendants:
        parent = element.parent
        is_subsection = element.tag == "section" and (
            parent in with_heading or parent.content
        )
        is_layout = (
            element.tag in _TEXT_LAYOUT_TAGS
            or element.block is not element
            or is_subsection
        )
        is_container = n_runs[element] > 1 and not is_layout or element.tag == "article"
        containers[element] = element if is_container else containers[parent]
    scores, weights = Counter(), Counter()
    for run in runs:
        container = containers[run.element]
        scores[container] += (
            run.n_words * (1 - run.link_density) * _TAG_WEIGHTS.get(container.tag, 1)
        )
        weights[container] = max(
            weights[container], _TAG_WEIGHTS.get(run.element.tag, 1)
        )
    return max(
        scores,
        key=lambda container: scores[container] * weights[container],
        default=root,
    )
