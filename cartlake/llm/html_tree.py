"""Parse possibly malformed HTML into a tree of block elements and text runs. Inline markup is flattened to text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Block elements used for prose and for page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
_LAYOUT_TAGS = frozenset("article center div main section td".split())
_CONTENT_TAGS = "article", "main"
# Tags, ARIA roles and class name keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disclaimer discussion footer header logo masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_PAGE_HEADER_WORDS = frozenset("banner header logo masthead".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag closes implicitly, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z] (?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CONTEXT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


class Tag(NamedTuple):
    """A parsed tag. ``suspect`` marks likely boilerplate that may contain the article, such as a page-wide form."""

    name: str
    label: str = ""
    closing: bool = False
    block: bool = False
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False


class TextRun(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    text: str
    linked: int
    label: str = TEXT


@dataclass(slots=True, eq=False)
class Element:
    tag: Tag
    label: str
    furniture: bool = False
    children: "list[Element | Run]" = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page into a tree, dropping comments, scripts, styles, controls and hidden elements.

    Input may be nested to any depth. To keep the tree safe to traverse and serialize, text deeper than 100 levels is
    attached at that level, wrapped only in its own element and the nearest ``article`` or ``main``. It is marked as
    boilerplate (``furniture``) if any of its flattened ancestors is.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    for text, raw_tag in zip(parts[::3], [*parts[2::3], "br"]):
        if text and not builder.unseen:
            builder.add_text(text)
        if raw_tag:
            builder.add_tag(_parse_tag(raw_tag))
    return builder.finish()


class _OverflowContext(NamedTuple):
    """State inherited past the depth limit: a definite-boilerplate flag and the nearest suspect and content element."""

    furniture: bool = False
    suspect: Element | None = None
    content: Element | None = None


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element(Tag("body"), "body")]
        self.unseen = []
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._open_names = Counter(["body"])
        # Open elements provisionally marked as boilerplate, and the contexts of open elements past the depth limit.
        self._suspects, self._deep = [], []
        self._flattened = []

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        self._linked += self._in_link * len(self._pieces[-1])

    def add_tag(self, tag: Tag) -> None:
        if self.unseen and self._stays_unseen(tag):
            return
        if tag.block or tag.name in ("br", "hr"):
            self._end_run()
        if tag.unseen:
            self.unseen.append(tag.name)
        elif tag.block and tag.closing:
            self._close(tag.name)
        elif tag.block:
            self._start(tag)
        elif tag.name == "a":
            self._in_link = bool(tag.label)

    def finish(self) -> Element:
        """Finalise flags and return the root. Nested suspects are cleared together, so only the nearest is checked."""
        for element, suspect in self._flattened:
            element.furniture |= suspect.furniture
        return self.open[0]

    def _stays_unseen(self, tag: Tag) -> bool:
        """Track a tag inside a hidden element. Return False if it ends that element by closing a visible ancestor."""
        if tag.closing and tag.name in self.unseen:
            while self.unseen.pop() != tag.name:
                pass
        elif tag.closing and self._open_names[tag.name]:
            self.unseen.clear()
            return False
        elif not tag.closing and (tag.block or tag.name == self.unseen[0]):
            self.unseen.append(tag.name)
        return True

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._holder().children.append(
                    TextRun(text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _holder(self) -> Element:
        """Return the parent element for the next text run, creating it if past the depth limit."""
        if not self._deep:
            return self.open[-1]
        context = self._deep[-1]
        parent = self.open[_MAX_DEPTH - 1]
        tag = self.open[-1].tag
        if context.content:
            if (
                not parent.children
                or parent.children[-1].tag is not context.content.tag
            ):
                parent.children.append(
                    Element(context.content.tag, context.content.label)
                )
            parent = parent.children[-1]
        if tag.name in _CONTENT_TAGS:
            tag = _parse_tag("p")
        element = Element(tag, tag.label, context.furniture)
        parent.children.append(element)
        if context.suspect:
            self._flattened.append((element, context.suspect))
        return element

    def _start(self, tag: Tag) -> None:
        implied_end_tags = _IMPLIED_END_TAGS.get(tag.name, ())
        while (
            (name := self.open[-1].tag.name) == "p"
            or name in implied_end_tags
            or (name in HEADINGS and tag.name != "div")
        ):
            self._pop()
        while self._suspects and tag.name in ("h1", "main"):
            ancestor = self._suspects.pop()
            ancestor.furniture = ancestor.tag.furniture
        element = Element(tag, tag.label, tag.furniture or tag.suspect)
        if len(self.open) < _MAX_DEPTH:
            self.open[-1].children.append(element)
        else:
            parent_context = self._deep[-1] if self._deep else _OverflowContext()
            # Copy the cached tag so an identity check can distinguish this article from an identical preceding one.
            content = (
                Element(tag._replace(), tag.label)
                if tag.name in _CONTENT_TAGS
                else parent_context.content
            )
            suspect = element if tag.suspect else parent_context.suspect
            self._deep.append(
                _OverflowContext(
                    parent_context.furniture or tag.furniture, suspect, content
                )
            )
        self.open.append(element)
        self._open_names[tag.name] += 1
        if tag.suspect:
            self._suspects.append(element)

    def _pop(self) -> Element:
        element = self.open.pop()
        self._open_names[element.tag.name] -= 1
        if self._deep:
            self._deep.pop()
        if self._suspects and self._suspects[-1] is element:
            self._suspects.pop()
        return element

    def _close(self, name: str) -> None:
        if self._open_names[name]:
            while (element := self._pop()).tag.name != name:
                pass
            if element.label in ("div", "td") and element.children:
                element.label += ":" + element.children[0].label.partition(":")[0]


@lru_cache(maxsize=4096)
def _parse_tag(raw_tag: str) -> Tag:
    """Parse a tag. Block labels are the name plus first class or ID, minus digits. Only links get an inline label."""
    name_match = _NAME.match(raw_tag)
    name = name_match[1].lower()
    is_block = name in PROSE_TAGS or name in _LAYOUT_TAGS or name in _BOILERPLATE_TAGS
    if raw_tag[0] == "/" or name in _VOID_TAGS or name in ("html", "body"):
        return Tag(name, closing=raw_tag[0] == "/", block=is_block)
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(raw_tag, name_match.end())
    }
    hidden_by_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )
    is_ignored = bool(is_hidden or name in _IGNORED_TAGS) and not raw_tag.endswith("/")
    if not is_block:
        return Tag(name, "link" if "href" in attributes else "", unseen=is_ignored)
    class_and_id = re.sub(
        r"(?<=[a-z])(?=[A-Z])",
        "-",
        f"{attributes.get('class', '')} {attributes.get('id', '')}",
    ).lower()
    words = set(re.findall("[a-z0-9]+", _CONTEXT_CLASS.sub("", class_and_id)))
    label = ".".join([name, *re.sub(r"[^a-z\s-]", "", class_and_id).split()[:1]])
    has_boilerplate_markup = (
        name in _BOILERPLATE_TAGS - {"form"}
        or attributes.get("role") in _BOILERPLATE_ROLES
    )
    is_boilerplate = has_boilerplate_markup or (
        name not in HEADINGS and not words.isdisjoint(_PAGE_HEADER_WORDS)
    )
    maybe_boilerplate = name == "form" or not words.isdisjoint(
        _BOILERPLATE_WORDS - _PAGE_HEADER_WORDS
    )
    return Tag(
        name,
        label,
        block=True,
        unseen=is_ignored,
        furniture=is_boilerplate,
        suspect=maybe_boilerplate,
    )
