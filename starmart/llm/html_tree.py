"""A lenient HTML tree builder that infers omitted tags the way browsers do."""

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import count

# Element categories from the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li main nav p pre search section summary table xmp""".split()
    )
)
FOREIGN = frozenset("math svg".split())

# These elements are implicit in every page, and text is rendered regardless of which one contains it.
DOCUMENT_TAGS = frozenset("body head html".split())

# Scope boundaries: a tag inside one of these elements cannot close anything outside it.
SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
TABLE_SCOPES = frozenset({"table", "template"})

# Maps a start tag to the open elements it implicitly closes and the boundary elements that stop the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPES | BLOCKS),
    "li": ({"li"}, SCOPES | LISTS),
    "option": ({"option"}, SCOPES | {"select"}),
    "optgroup": ({"optgroup", "option"}, SCOPES | {"select"}),
    "tr": (TABLE_PARTS - ROW_GROUPS, TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPES | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, SCOPES | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (TABLE_PARTS, TABLE_SCOPES)),
}

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT
}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    number: int = 0
    children: list["Element | str"] = field(default_factory=list)


class TreeBuilder:
    """Parses a page into ``root`` and collects its ``style_sheets``. Accepts any input string.

    Nesting depth is unlimited. Elements are numbered in document order and open elements are indexed by tag, which
    avoids scanning ancestors and keeps parsing linear.
    """

    def __init__(self, html: str):
        self.root = Element("body")
        self.style_sheets: list[str] = []
        self._open_blocks, self._open_others = [self.root], [self.root]
        self._open_numbers: dict[str, list[int]] = {}
        self._numbers = count(1)
        position = 0
        while markup := MARKUP.search(html, position):
            self._add_text(unescape(html[position : markup.start()]))
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in DOCUMENT_TAGS:
                continue
            if markup["slash"]:
                self._end(tag)
            elif self._start(tag, markup["rest"]) and tag in RAW_TEXT:
                content = html[
                    position : RAW_TEXT_END[tag].search(html, position).start()
                ]
                self._add_text(unescape(content) if tag == "textarea" else content)
                position += len(content)
                if tag == "style" and self._current.attributes.get("media", "all") in (
                    "all",
                    "screen",
                ):
                    self.style_sheets.append(content)
        self._add_text(unescape(html[position:]))

    @property
    def _current(self) -> Element:
        block = self._open_blocks[-1]
        other = self._open_others[-1]
        return block if block.number > other.number else other

    def _add_text(self, text: str) -> None:
        if text:
            self._current.children.append(text)

    def _start(self, tag: str, attr_text: str = "") -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in TABLE_PARTS and self._find({"table"}, TABLE_SCOPES) is None:
            return False
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and self._find({"tr"}, TABLE_SCOPES) is None:
            self._start("tr")

        # For duplicate attributes, keep the first occurrence.
        attributes = {
            name.lower(): "".join(values)
            for name, *values in reversed(ATTRIBUTE.findall(attr_text))
        }
        element = Element(tag, attributes, next(self._numbers))
        self._current.children.append(element)
        if tag in VOID or (
            attr_text.endswith("/") and (tag in FOREIGN or self._find(FOREIGN, SCOPES))
        ):
            return False
        (self._open_blocks if tag in BLOCKS else self._open_others).append(element)
        self._open_numbers.setdefault(tag, []).append(element.number)
        return True

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag)
        elif tag == "template":
            self._close({tag}, set())
        elif tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, TABLE_SCOPES)
        elif tag == "p":
            if not self._close({tag}, SCOPES):
                self._current.children.append(Element(tag))
        elif tag in BLOCKS or tag in SCOPES:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                SCOPES | LISTS if tag == "li" else SCOPES,
            )
        elif number := self._find({tag}, SCOPES):
            # Closing an inline element does not close a block that is still open inside it.
            self._close_from(number, self._open_others)

    def _find(self, tags: set[str], boundary_tags: set[str]) -> int | None:
        """Return the number of the innermost open element in ``tags``, unless a boundary element is open inside it."""
        current = self._current
        if current.tag in tags:
            return current.number
        number = self._innermost(tags)
        return number if number and number >= self._innermost(boundary_tags) else None

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [
                self._open_numbers[tag][-1]
                for tag in tags
                if self._open_numbers.get(tag)
            ],
            default=0,
        )

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        number = self._find(tags, boundary_tags)
        if number:
            self._close_from(number, self._open_blocks)
            self._close_from(number, self._open_others)
        return bool(number)

    def _close_from(self, number: int, stack: list[Element]) -> None:
        while stack[-1].number >= number:
            self._open_numbers[stack.pop().tag].pop()
