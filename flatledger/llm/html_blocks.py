"""Parse a web page into text blocks and their enclosing containers.

Like a browser, the parser tolerates unclosed and unmatched tags, and markup inside scripts.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from flatledger.functions.csv_text import BYTE_ORDER_MARK

PATH_STEPS = 8

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    main menu nav ol section table tbody td tfoot thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | {"hr"}
# Maps tags that can be closed implicitly to (open tags they close, scope boundary tags).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, CONTAINER_TAGS),
}

# Boilerplate elements are identified by tag, by role, or by a keyword in their class or id.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe label menu nav noscript object
    script select style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe widget""".split()
)
# Classes with these prefixes describe an element's layout or topic rather than its purpose.
DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
DIGITS_PATTERN = re.compile(r"\d+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` is the normalised path of its nearest container, possibly itself."""

    tag: str
    parent: "Element | None"
    path: tuple[str, ...]
    first_run: int
    end_run: int = 0
    is_furniture: bool = False
    may_be_wrapper: bool = False
    is_named_article: bool = False


@dataclass(slots=True)
class TextRun:
    """Text between two tags. Consecutive runs with the same ``block`` form one block."""

    text: str
    element: Element
    block: int
    is_link: bool


class ParsedPage(HTMLParser):
    """A page's ``elements`` and ``runs``, both in document order. The first element is the body."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None, ("body",), 0)]
        self.runs: list[TextRun] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._block = 0
        # Browsers treat "<![" marked sections as comments, but HTMLParser fails on some of them.
        self.feed(html.removeprefix(BYTE_ORDER_MARK).replace("<![", "<! ["))
        # Flush the remaining input as text, unless the page is truncated inside a tag or comment.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        for element in self._open:
            element.end_run = len(self.runs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"} | HEADING_TAGS, CONTAINER_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        self._block += tag in BLOCK_TAGS or tag == "br"
        if tag not in VOID_TAGS:
            element = self._element(tag, {name: value or "" for name, value in attrs})
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS or tag == "br"
        is_scoped = tag not in CONTAINER_TAGS and tag not in BOILERPLATE_TAGS
        self._end(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            CONTAINER_TAGS if is_scoped else (),
        )

    def handle_data(self, data: str) -> None:
        self.runs.append(
            TextRun(data, self._open[-1], self._block, self._open_tags["a"] > 0)
        )

    def _end(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost of ``tags`` and its open descendants, unless one is a boundary tag."""
        if not any(map(self._open_tags.get, tags)):
            return
        depth = len(self._open) - 1
        while self._open[depth].tag not in tags:
            if self._open[depth].tag in boundary_tags:
                return
            depth -= 1
        for element in self._open[depth:]:
            element.end_run = len(self.runs)
            self._open_tags[element.tag] -= 1
        del self._open[depth:]

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        element = Element(tag, parent, parent.path, len(self.runs))
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not name.startswith(DESCRIPTIVE_PREFIXES)
        ]
        if tag in CONTAINER_TAGS:
            segment = ".".join(
                [tag, *sorted({DIGITS_PATTERN.sub("#", name) for name in classes})]
            )
            element.path = (*parent.path[1 - PATH_STEPS :], segment)

        names = " ".join(
            [*classes, attributes.get("id", "") if tag in CONTAINER_TAGS else ""]
        )
        tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(names)}
        has_boilerplate_name = tag == "form" or not tokens.isdisjoint(
            BOILERPLATE_KEYWORDS
        )
        is_definite_boilerplate = (
            tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        element.is_furniture = has_boilerplate_name or is_definite_boilerplate
        element.may_be_wrapper = has_boilerplate_name and not is_definite_boilerplate
        element.is_named_article = not tokens.isdisjoint(ARTICLE_KEYWORDS)
        return element
