"""Render the visible part of an HTML tree as plain text, preserving paragraphs, lists and table columns."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from itertools import zip_longest
from typing import NamedTuple

from starmart.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    TreeBuilder,
)

# Default browser styles: elements that are hidden, preserve whitespace, or are surrounded by blank lines.
INVISIBLE = frozenset(
    """annotation audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
PREFORMATTED = frozenset("pre textarea xmp".split())
SPACED = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
BLOCK_LEVEL_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
INDENTED = frozenset({"blockquote", "dd"})

BULLET, INDENT, COLUMN_GAP = "- ", "  ", 2

# Cap padding so that one long cell or row cannot inflate the others. Text past these limits is kept but not aligned.
MAX_COLUMN_WIDTH = 60
MAX_ALIGNED_COLUMNS = 64

# Stop adding padding past this depth of nested cells, list items and indented or preformatted blocks; otherwise output
# size would be quadratic in page size. Deeper list items keep their markers, and deeper cells go on separate lines.
MAX_PADDED_LEVELS = 128

WHITE_SPACE = re.compile(r" [ \t\n\f\r]+|[\t\n\f\r][ \t\n\f\r]*")
DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]+)")
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    tree = TreeBuilder(
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    return "\n".join(Layout(tree.style_sheets).lines_of(tree.root, Context()))


class Context(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    padded_levels: int = 0


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


class TextFlow:
    """Output line buffer. Line breaks are deferred until text follows, so breaks between adjacent blocks collapse."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False
        self._markers: list[str] = []

    def start_item(self, marker: str) -> None:
        self._markers.append(marker)

    def end_item(self) -> None:
        """End a list item, discarding its pending marker if it had no text."""
        del self._markers[-1:]

    def end_block(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def end_line(self) -> None:
        self._breaks += 1

    def add_prose(self, text: str) -> None:
        """Append text, collapsing each whitespace run to one space and trimming it at the start and end of a line."""
        text = WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def add_lines(self, lines: list[str]) -> None:
        """Append lines verbatim."""
        for index, line in enumerate(lines):
            self._breaks += index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks if self._lines else 1)]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1] += [*self._markers, text]
        self._breaks, self._space, self._markers = 0, False, []

    def lines(self) -> list[str]:
        return ["".join(parts) for parts in self._lines]


class Layout:
    """Renders the elements of one page. Only CSS selectors for a single tag, class or id are supported."""

    def __init__(self, style_sheets: list[str]):
        self._rules: dict[str, dict[str, str]] = {}
        for selector, declarations in (
            rule for sheet in style_sheets for rule in _top_level_rules(sheet)
        ):
            self._rules.setdefault(selector, {}).update(declarations)

    def lines_of(self, element: Element, context: Context) -> list[str]:
        """Render an element's content as lines, using an explicit stack of generators to avoid the recursion limit."""
        flow = TextFlow()
        stack = [self._add_children(element, context, flow)]
        while stack:
            if step := next(stack[-1], None):
                stack.append(step)
            else:
                stack.pop()
        return flow.lines()

    def _lines_to_pad(
        self, element: Element, context: Context
    ) -> Generator[Iterator, None, list[str]]:
        flow = TextFlow()
        yield self._add_children(
            element, context._replace(padded_levels=context.padded_levels + 1), flow
        )
        return flow.lines()

    def _style(self, element: Element) -> dict[str, str]:
        tag, attributes = element.tag, element.attributes
        if tag in INVISIBLE or (tag == "dialog" and "open" not in attributes):
            return {"display": "none"}
        style = {"display": "none"} if "hidden" in attributes else {}
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for selector in (tag, *classes, "#" + attributes.get("id", "")):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(DECLARATION.findall(attributes["style"].lower()))
        return style

    def _shown(
        self, parent: Element, context: Context
    ) -> Iterator[tuple[Element | str, Context, str]]:
        """Yield each child that takes part in layout, with its context and its ``display`` value (empty if unset)."""
        collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if context.visible and not collapsed:
                    yield child, context, ""
                continue
            style, child_context = self._style(child), context
            if style.get("display") == "none" or (collapsed and child.tag != "summary"):
                continue
            if style.get("visibility") in ("visible", "hidden", "collapse"):
                child_context = child_context._replace(
                    visible=style["visibility"] == "visible"
                )
            if "white-space" in style or child.tag in PREFORMATTED:
                child_context = child_context._replace(
                    preformatted=style.get("white-space", "pre").startswith("pre")
                )
            yield child, child_context, style.get("display", "")

    def _add_children(
        self,
        parent: Element,
        context: Context,
        flow: TextFlow,
        rows: list | None = None,
    ) -> Iterator:
        """Render the children. Inside a table, collect rows in ``rows`` and render other content above the table."""
        item_number = _int_attribute(parent, "start", 1)
        can_pad = context.padded_levels < MAX_PADDED_LEVELS
        for child, child_context, display in self._shown(parent, context):
            if isinstance(child, str):
                if child_context.preformatted:
                    flow.add_lines(child.split("\n"))
                else:
                    flow.add_prose(child)
                continue
            breaks = _breaks_around(child.tag, display, context)
            flow.end_block(breaks)
            if child.tag == "br":
                flow.end_line()
            elif child.tag == "table" and can_pad:
                yield self._add_table(child, child_context, flow)
            elif child.tag in CELLS and rows:
                spans = (
                    max(_int_attribute(child, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                lines = yield from self._lines_to_pad(child, child_context)
                rows[-1].append(Cell(lines, *spans))
            elif child.tag == "li" and breaks:
                item_number = _int_attribute(child, "value", item_number)
                marker = f"{item_number}. " if parent.tag == "ol" else BULLET
                yield self._add_item(
                    child, marker, child_context._replace(in_item=True), flow
                )
                item_number += 1
            elif (child.tag in INDENTED or child.tag in PREFORMATTED) and can_pad:
                lines = yield from self._lines_to_pad(child, child_context)
                flow.add_lines(
                    _hanging_indent(INDENT if child.tag in INDENTED else "", lines)
                )
            else:
                if child.tag == "tr" and rows is not None:
                    rows.append([])
                yield self._add_children(child, child_context, flow, rows)
            flow.end_block(breaks)

    def _add_item(
        self, item: Element, marker: str, context: Context, flow: TextFlow
    ) -> Iterator:
        if context.padded_levels < MAX_PADDED_LEVELS:
            lines = yield from self._lines_to_pad(item, context)
            flow.add_lines(_hanging_indent(marker, lines))
        else:
            flow.start_item(marker)
            yield self._add_children(item, context, flow)
            flow.end_item()

    def _add_table(self, table: Element, context: Context, flow: TextFlow) -> Iterator:
        rows: list[list[Cell]] = []
        yield self._add_children(table, context, flow, rows)
        flow.end_block(1)
        flow.add_lines(list(_align_table(rows)))


def _top_level_rules(sheet: str) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Yield each selector with its supported declarations, skipping conditional rules such as ``@media``."""
    depth, selectors = 0, ""
    parts = re.split(r"([{}])", CSS_COMMENT.sub("", sheet))
    for preceding_text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = preceding_text.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (declarations := DECLARATION.findall(preceding_text.lower()))
        ):
            yield from (
                (selector.strip(), declarations) for selector in selectors.split(",")
            )
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _breaks_around(tag: str, display: str, context: Context) -> int:
    """Return the number of line breaks around an element: 2 for a blank line, 1 for a plain block, 0 for inline."""
    if display.startswith("inline"):
        return 0
    if tag in SPACED and not (tag in LISTS and context.in_item):
        return 2
    return int(
        (tag in BLOCK_LEVEL_TAGS and tag not in ROW_GROUPS)
        or display in ("block", "flex", "grid", "list-item")
    )


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and INTEGER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default


def _hanging_indent(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _place_cells(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, exclusive end column, lines)."""
    next_free_row = [0] * MAX_ALIGNED_COLUMNS
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while column < MAX_ALIGNED_COLUMNS and next_free_row[column] > row_index:
                column += 1
            end = min(column + cell.columns, MAX_ALIGNED_COLUMNS)
            next_free_row[column:end] = [row_index + cell.rows] * (end - column)
            cells.append((column, end, cell.lines))
            column = end
        yield cells


def _align_table(rows: list[list[Cell]]) -> Iterator[str]:
    """Yield the lines of a table with its columns left-aligned."""
    placed_rows = list(_place_cells(rows))
    offsets = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for column, end, lines in sorted(
        (cell for row in placed_rows for cell in row), key=lambda cell: cell[1]
    ):
        if lines and end > column:
            min_offset = (
                offsets[column]
                + min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH)
                + COLUMN_GAP
            )
            if min_offset > offsets[end]:
                offsets[end:] = [min_offset] * (len(offsets) - end)
    for row in placed_rows:
        nonempty_cells = [(offsets[column], lines) for column, _, lines in row if lines]
        for texts in zip_longest(*(lines for _, lines in nonempty_cells)):
            parts, line_width = [], 0
            for (start, _), text in zip(nonempty_cells, texts):
                if text:
                    padding = max(start - line_width, COLUMN_GAP if parts else 0)
                    parts.append(" " * padding + text)
                    line_width += padding + _display_width(text)
            yield "".join(parts)
