"""Parse an HTML page into a tree of block elements and their text lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Below this depth, only boilerplate and landmark elements are kept. Other elements still end lines, but those lines
# are attached to the nearest remaining ancestor.
MAX_DEPTH = 60
BOILERPLATE_MARKER = "!"

# Tags that neither start a new line nor add a node to the tree.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark nobr picture q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_LANDMARK_TAGS = frozenset({"article", "h1", "main"})
# Tags, and keywords in a class, id or role, that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to parse integers with thousands of digits, and no valid code point needs more than seven.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")


class Line(NamedTuple):
    number: int
    text: str
    link_chars: int


class Element(NamedTuple):
    """A block element. ``label`` is its tag and classes, prefixed with ``BOILERPLATE_MARKER`` if it is boilerplate."""

    label: str
    children: list[Element | Line]


def parse_page(page: str) -> tuple[Element, list[Line]]:
    """Parse any string into an element tree and lines. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    parts = _TOKEN.split(page)
    builder.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_line()
    page_chars = sum(len(line.text) for line in builder.lines)
    for element in builder.at_max_depth:
        _flatten(element, page_chars)
    return builder.root, builder.lines


def contains_main_content(tags: set[str], n_chars: int, page_chars: int) -> bool:
    """Return whether an element contains ``main``, or an ``h1`` plus an ``article`` or most of the page's text."""
    return (
        "main" in tags
        or "h1" in tags
        and (2 * n_chars > page_chars or "article" in tags)
    )


def _flatten(root: Element, page_chars: int) -> None:
    """Flatten ``root`` in place to at most four nested levels, keeping only the outermost elements of each role."""
    roles = _find_element_roles(root, page_chars)
    stack = [(child, root.children, ()) for child in reversed(root.children)]
    root.children.clear()
    while stack:
        node, siblings, ancestor_roles = stack.pop()
        if isinstance(node, Line):
            siblings.append(node)
            continue
        if (role := roles.get(id(node))) and role not in ancestor_roles:
            siblings.append(Element(node.label, []))
            siblings, ancestor_roles = siblings[-1].children, (*ancestor_roles, role)
        stack += [
            (child, siblings, ancestor_roles) for child in reversed(node.children)
        ]


def _find_element_roles(root: Element, page_chars: int) -> dict[int, str]:
    """Map ``id(element)`` to the tag for landmarks, or ``BOILERPLATE_MARKER`` for boilerplate without main content."""
    elements, subtree_stats, roles = [root], {}, {}
    for element in elements:
        elements += [child for child in element.children if isinstance(child, Element)]
    for element in reversed(elements):
        child_stats = [
            (
                subtree_stats[id(child)]
                if isinstance(child, Element)
                else ((), len(child.text))
            )
            for child in element.children
        ]
        tags = {tag for child_tags, _ in child_stats for tag in child_tags}
        n_chars = sum(length for _, length in child_stats)
        if child_stats and (tag := element.label.partition(".")[0]) in _LANDMARK_TAGS:
            tags.add(tag)
            roles[id(element)] = tag
        elif element.label.startswith(BOILERPLATE_MARKER) and not contains_main_content(
            tags, n_chars, page_chars
        ):
            roles[id(element)] = BOILERPLATE_MARKER
        subtree_stats[id(element)] = tags, n_chars
    return roles


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    if not attributes and tag != "header":
        return BOILERPLATE_MARKER + tag if tag in _BOILERPLATE_TAGS else tag
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = _SERIAL_NUMBER.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '').rstrip('0123456789')}"
    ).split()
    words = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+", " ".join([*names, attrs.get("role", "")])
        )
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = not in_article and (tag == "header" or "header" in words)
    is_boilerplate = (
        is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return BOILERPLATE_MARKER * is_boilerplate + ".".join(
        ["main" if attrs.get("role") == "main" else tag, *sorted(names)]
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("page", [])
        self.lines = []
        self.at_max_depth = []
        self._open = [("", self.root.children)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def text(self, text: str) -> None:
        self._pieces.append(
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self._link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_line()
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self.end_line()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._n_open[self._open.pop()[0]] -= 1
            if not attributes.endswith("/"):
                self._descend(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            self.end_line()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop()[0]
                self._n_open[closed_tag] -= 1

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(len(self.lines), text, min(self._link_chars, len(text)))
                )
                self._open[-1][1].append(self.lines[-1])
            self._pieces, self._link_chars = [], 0

    def _descend(self, tag: str, attributes: str) -> None:
        in_article = bool(self._n_open.get("article") or self._n_open.get("main"))
        element = Element(_build_label(tag, attributes, in_article), [])
        self._open[-1][1].append(element)
        if len(self._open) == MAX_DEPTH:
            self.at_max_depth.append(element)
        self._open.append((tag, element.children))
        self._n_open[tag] += 1
