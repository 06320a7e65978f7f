"""Parse HTML into an element tree with boilerplate removed and the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

# Tags that can contain a page's main content, and block-level tags that break the text flow.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_HEADING_TAGS = ("h1", "h2", "h3")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Boilerplate is detected by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's context, not its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
MAX_BYLINE_CHARS = 40
# A list or container with at least this fraction of link text is a menu or an ad, even inside the main content.
_MENU_LINK_RATIO = 0.8
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# The decoder rejects references with thousands of digits. Truncating to eight is safe: still outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A node in the element tree. Counts cover the whole subtree; ``tags`` excludes the element itself.

    ``has_frame`` is set when the subtree contains a menu or a page header or footer, and so is more than a story.
    """

    furniture = suspect = in_link = is_header = in_masthead = False
    has_blocks = has_title = has_main = has_frame = False
    chars = link_chars = tags = links = 0

    def __init__(self, tag: str, parent: Element | None, position: int) -> None:
        self.tag = tag
        self.parent = parent
        self.position = position
        self.content: list[Element | str] = []
        self.children: list[Element] = []

    @property
    def is_menu(self) -> bool:
        if self.links > 1:
            is_candidate = self.tag in CONTAINER_TAGS or self.tag in ("ul", "ol")
        else:
            is_candidate = self.links == 1 and self.tag == "div" and not self.has_title
        return is_candidate and self.link_chars >= _MENU_LINK_RATIO * self.chars


def parse(html: str) -> list[Element]:
    """Return the non-boilerplate elements in document order. The body is always present and comes first."""
    builder = _TreeBuilder()
    # The trailing space flushes buffered text. Calling close() would also emit a truncated tag or comment as text.
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + " ")
    body = builder.elements[0]
    for headline in _find_headlines(builder.headings, "".join(builder.title)):
        headline.has_title = True

    for element in reversed(builder.elements):
        element.chars += sum(
            len(text.strip()) for text in element.content if isinstance(text, str)
        )
        element.link_chars = element.chars if element.in_link else element.link_chars
        if element.suspect or _is_comment_thread(element):
            # A form, or an element with a boilerplate keyword in its class or id, may still wrap the story.
            is_story = element.has_title and (
                element.tag == "article" or 5 * element.chars > builder.chars
            )
            element.furniture |= not (is_story or element.has_main)
        is_masthead = element.is_header and element.in_masthead
        element.furniture |= is_masthead and (
            element.parent is body or element.has_frame or not element.has_title
        )
        if element.furniture:
            element.content = []
            element.parent.has_frame |= (
                is_masthead or element.has_frame or element.tag in ("nav", "footer")
            )
        elif parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links
            parent.has_blocks |= element.has_blocks or element.tag in BLOCK_TAGS
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main
            parent.has_frame |= (
                element.has_frame or element.links > 1 and element.is_menu
            )

    content_elements = [body]
    for element in builder.elements[1:]:
        element.furniture |= element.parent.furniture
        if not element.furniture:
            element.parent.children.append(element)
            content_elements.append(element)
    return content_elements


def _find_headlines(headings: dict[Element, list[str]], title: str) -> list[Element]:
    """Return the heading matching most of the page title, unless an ``h1`` follows it. Fall back to every ``h1``."""
    h1_headings = [
        heading
        for heading in headings
        if heading.tag == "h1" and not heading.in_masthead
    ]
    title = " ".join(title.split())
    for heading, fragments in headings.items():
        text = " ".join("".join(fragments).split())
        no_later_h1 = not h1_headings or heading.position >= h1_headings[-1].position
        if no_later_h1 and 2 * len(text) > len(title) and text in title:
            return [heading]
    return h1_headings


def _is_comment_thread(element: Element) -> bool:
    """Return whether an element mostly consists of blocks that each start with a byline, as user comments do."""
    if not element.has_blocks or element.parent is None:
        return False
    blocks = [child for child in _get_content_children(element) if child.has_blocks]
    return (
        len(blocks) > 1
        and 2 * sum(block.chars for block in blocks) > element.chars
        and all(map(_is_comment_post, blocks))
    )


def _is_comment_post(box: Element) -> bool:
    children = _get_content_children(box)
    if box.tag not in ("article", "div", "li", "section") or len(children) < 2:
        return False
    may_be_prose = (
        children[0].tag in _HEADING_TAGS
        or children[0].tag in ("h4", "p")
        and not children[0].links
    )
    return children[0].chars <= MAX_BYLINE_CHARS and not may_be_prose


def _get_content_children(element: Element) -> list[Element]:
    return [
        child
        for child in element.content
        if isinstance(child, Element) and child.chars and not child.furniture
    ]


class _TreeBuilder(HTMLParser):
    """Builds the element tree, handling common implied end tags, unmatched end tags and void elements like a browser."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", None, 0)]
        self.chars = 0
        self.title: list[str] = []
        self.headings: dict[Element, list[str]] = defaultdict(list)
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            self._end(("title",), ())
            return
        if tag in BLOCK_TAGS:
            self._end(("p",), ("td", "th", "button"))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])

        parent = self._open[-1]
        element = Element(tag, parent, len(self.elements))
        self._classify(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        parent.content.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), ())
        if tag in ("br", "p"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            element.content.append(data)
            self.chars += len(data.strip())
            if depth := self._innermost(_HEADING_TAGS):
                self.headings[self._open[depth]].append(data)
        elif element.tag == "title" and not element.parent.furniture:
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![ ... >`` as a comment, per the HTML spec. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _classify(self, element: Element, attrs: dict[str, str]) -> None:
        tag = element.tag
        element.links = int(tag == "a" and "href" in attrs)
        element.in_link = element.parent.in_link or bool(element.links)
        element.has_main = tag == "main" or attrs.get("role") == "main"
        element.furniture = element.parent.furniture or tag in _BOILERPLATE_TAGS
        element.suspect = tag == "form"
        element.is_header = tag == "header"
        if attrs:
            is_hidden = (
                "hidden" in attrs
                or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
            )
            element.furniture |= (
                is_hidden or attrs.get("role", "").lower() in _BOILERPLATE_ROLES
            )
            class_and_id = _MODIFIER_CLASS_PATTERN.sub(
                "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
            name_tokens = {
                token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)
            }
            in_code = self._depths["pre"] or self._depths["code"]
            element.suspect |= not in_code and not name_tokens.isdisjoint(
                _BOILERPLATE_KEYWORDS
            )
            element.is_header |= "header" in name_tokens and tag in CONTAINER_TAGS
        # A header outside <article> and <main> is treated as the page header, unless it later proves to hold the headline.
        in_story = self._depths["article"] or self._depths["main"]
        element.in_masthead = (
            element.parent.in_masthead or element.is_header and not in_story
        )

    def _end(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
