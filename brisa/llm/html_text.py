"""Extract the visible text of web pages, preserving their rendered layout.

Paragraphs and headings are separated by a blank line, and other blocks by a line break. List items
get bullets or numbers with a hanging indent. Table cells are padded into aligned columns, and
preformatted text keeps its whitespace. Navigation and footers are visible, so they are included.

Text is excluded if its element is never rendered (scripts, the head, templates), or is hidden by an
attribute (``hidden``, a closed ``details`` or ``dialog``) or by CSS. Styles are read from the
``style`` attribute and from embedded stylesheet rules with simple tag, class or id selectors.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from brisa.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    Page,
    tag_set,
)

_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption option textarea tr")
_INDENTS = {"blockquote": "    ", "dd": "    "}
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}
_BULLET = "* "
_COLUMN_GAP = "  "
# Cells and spans beyond these limits shift their neighbours instead of adding padding to all other rows.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64

_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([\w-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_REPEATED_SPACES = re.compile(r"  +")


class _InheritedStyle(NamedTuple):
    """Style state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    alignment: str
    lines: list[str]


class _LineBuffer:
    """Text buffer that defers line breaks, so adjacent ones collapse and leading or trailing ones are dropped."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.blank = 0, False
        self.numbers: list[int] | None = None

    def ask_for(self, num_breaks: int) -> None:
        self.breaks = max(self.breaks, num_breaks)

    def write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self.breaks or " " * self.blank)
            self.parts.append(text)
            self.breaks, self.blank = 0, False

    def write_collapsed(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self.blank |= text.startswith(" ")
        self.write(
            (_REPEATED_SPACES.sub(" ", text) if "  " in text else text).strip(" ")
        )
        self.blank |= text.endswith(" ")

    def write_preformatted(self, text: str) -> None:
        if stripped := text.strip("\n"):
            self.ask_for(len(text) - len(text.lstrip("\n")))
        self.write(stripped)
        self.ask_for(len(text) - len(text.rstrip("\n")))

    def text(self) -> str:
        return "".join(self.parts)


def _int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width in screen columns: two per wide East Asian character, zero per combining mark."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _parse_style_rules(page: Page) -> dict[str, dict[str, str]]:
    """Return CSS declarations keyed by selector, skipping media-specific rules."""
    rules: dict[str, dict[str, str]] = {}
    for sheet in page.styles:
        if sheet.attributes.get("media", "all").lower() not in ("", "all", "screen"):
            continue
        depth = 0
        parts = re.split(r"([{}])", _CSS_COMMENT.sub("", "".join(sheet.children)))
        for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if (
                brace == "{"
                and not depth
                and (declarations := _CSS_DECLARATION.findall(after.lower()))
            ):
                for selector in before.rpartition(";")[2].split(","):
                    rules.setdefault(selector.strip(), {}).update(declarations)
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the aligned lines of a table. A cell spanning several columns widens the last one if needed."""
    widths = [0] * _MAX_ALIGNED_COLUMNS

    def get_span_width(first_column: int, span: int) -> int:
        return sum(
            width + len(_COLUMN_GAP)
            for width in widths[first_column : first_column + span]
            if width
        )

    for column, span, _, lines in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.span
    ):
        if (last := column + span - 1) < len(widths):
            widths[last] = max(
                widths[last],
                min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
                - get_span_width(column, span - 1),
            )
    for row in rows:
        lines: list[list[str]] = [
            [] for _ in range(max(len(cell.lines) for cell in row))
        ]
        line_widths = [0] * len(lines)
        for cell in row:
            start, width = get_span_width(0, cell.column), get_span_width(
                cell.column, cell.span
            ) - len(_COLUMN_GAP)
            for line_index, text in enumerate(cell.lines):
                if text:
                    free_width = max(width - _display_width(text), 0)
                    text_start = start + {
                        "right": free_width,
                        "center": free_width // 2,
                    }.get(cell.alignment, 0)
                    padding = max(
                        text_start - line_widths[line_index],
                        len(_COLUMN_GAP) if lines[line_index] else 0,
                    )
                    lines[line_index].append(" " * padding + text)
                    line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)


class _Renderer:
    def __init__(self, page: Page) -> None:
        self.rules = _parse_style_rules(page)

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve an element's own CSS declarations, giving precedence to more specific selectors."""
        tag, attributes = element.tag, element.attributes
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        style = {"display": "none"} if is_hidden else {}
        if self.rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            id_selector = f"#{attributes.get('id', '')}"
            for selector in (
                tag,
                *class_selectors,
                *(tag + name for name in class_selectors),
                id_selector,
                tag + id_selector,
            ):
                style |= self.rules.get(selector, {})
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        return {"display": "none"} if tag in _HIDDEN_TAGS else style

    def _shown(
        self, parent: Element, inherited: _InheritedStyle
    ) -> Iterator[tuple[Element | str, dict[str, str], _InheritedStyle]]:
        """Yield each child that takes part in the layout, with its declared and inherited styles."""
        children = parent.children
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        for child in children:
            if isinstance(child, str):
                if inherited.visible:
                    yield child, {}, inherited
            elif (style := self._style(child)).get("display") != "none":
                computed = inherited
                if style or child.tag in _PREFORMATTED_TAGS:
                    visible = _VISIBILITIES.get(
                        style.get("visibility"), computed.visible
                    )
                    white_space = style.get(
                        "white-space",
                        (
                            "pre"
                            if computed.preformatted or child.tag in _PREFORMATTED_TAGS
                            else ""
                        ),
                    )
                    computed = _InheritedStyle(
                        visible, white_space.startswith("pre"), computed.in_item
                    )
                yield child, style, computed

    def text(self, element: Element, inherited: _InheritedStyle) -> str:
        """Render an element's content in a separate buffer and return the text."""
        buffer = _LineBuffer()
        for child in self._shown(element, inherited):
            self._lay_out(buffer, *child)
        return buffer.text()

    def _lay_out(
        self,
        buffer: _LineBuffer,
        node: Element | str,
        style: dict[str, str],
        inherited: _InheritedStyle,
    ) -> None:
        if isinstance(node, str):
            (
                buffer.write_preformatted
                if inherited.preformatted
                else buffer.write_collapsed
            )(node)
            return
        tag, display = node.tag, style.get("display", "")
        num_breaks = (
            2
            if tag in _PARAGRAPH_BREAK_TAGS
            else tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item")
        )
        num_breaks = (
            0
            if display.startswith("inline")
            else num_breaks - (tag in _LIST_TAGS and inherited.in_item)
        )
        buffer.ask_for(num_breaks)
        if tag == "br":
            buffer.breaks += 1
        elif tag == "table":
            self._lay_out_table(buffer, node, inherited)
        elif num_breaks and (tag == "li" or tag in _INDENTS):
            marker = _INDENTS.get(tag) or self._next_marker(buffer, node)
            text = self.text(node, inherited._replace(in_item=tag == "li"))
            buffer.write(
                text and marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text)
            )
        else:
            outer_numbering = buffer.numbers
            if tag in _LIST_TAGS:
                buffer.numbers = self._numbering(node)
            for child in self._shown(node, inherited):
                self._lay_out(buffer, *child)
            buffer.numbers = outer_numbering
        buffer.ask_for(num_breaks)

    @staticmethod
    def _numbering(element: Element) -> list[int] | None:
        """Return the start number and step of an ordered list, or None for other lists."""
        if element.tag != "ol":
            return None
        if "reversed" not in element.attributes:
            return [_int_attribute(element, "start", 1), 1]
        return [
            _int_attribute(
                element,
                "start",
                sum(getattr(child, "tag", "") == "li" for child in element.children),
            ),
            -1,
        ]

    @staticmethod
    def _next_marker(buffer: _LineBuffer, item: Element) -> str:
        if buffer.numbers is None:
            return _BULLET
        number = _int_attribute(item, "value", buffer.numbers[0])
        buffer.numbers[0] = number + buffer.numbers[1]
        return f"{number}. "

    def _table_rows(
        self, buffer: _LineBuffer, table_part: Element, inherited: _InheritedStyle
    ) -> Iterator[list]:
        """Yield each row's cells. Captions and content outside cells render before the table, as in browsers."""
        cells = []
        for node, style, computed in self._shown(table_part, inherited):
            tag = getattr(node, "tag", "")
            if tag in CELL_TAGS:
                cells.append((node, style, computed))
            elif tag in TABLE_SECTION_TAGS or tag == "tr":
                yield from self._table_rows(buffer, node, computed)
            else:
                self._lay_out(buffer, node, style, computed)
        if cells or table_part.tag == "tr":
            yield cells

    def _lay_out_table(
        self, buffer: _LineBuffer, table: Element, inherited: _InheritedStyle
    ) -> None:
        rows, rowspan_ends = [], {}
        for row_index, cells in enumerate(self._table_rows(buffer, table, inherited)):
            row, column = [], 0
            for cell, style, computed in cells:
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                span = max(
                    1,
                    min(
                        _int_attribute(cell, "colspan", 1),
                        _MAX_ALIGNED_COLUMNS - column,
                    ),
                )
                if column < _MAX_ALIGNED_COLUMNS:
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + span),
                        row_index + _int_attribute(cell, "rowspan", 1),
                    )
                if text := self.text(cell, computed._replace(in_item=False)):
                    alignment = (
                        style.get("text-align")
                        or cell.attributes.get("align", "").lower()
                    )
                    row.append(_Cell(column, span, alignment, text.split("\n")))
                column += span
            if row:
                rows.append(row)
        buffer.ask_for(1)
        buffer.write("\n".join(_format_table(rows)))


def render_text(html: str | None) -> str:
    """Return a page's visible text, or an empty string for null. Malformed HTML is repaired as in a browser."""
    page, root = Page(html or ""), Element("html", {})
    root.children.append(page.body)
    return _Renderer(page).text(root, _InheritedStyle())


def with_visible_text(
    pages_df: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the result of :func:`render_text` for each full page.

    Preserves all rows, including duplicates, and does not shuffle.
    """

    @arrow_udf("string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                render_text((html.as_py() or b"").decode(errors="replace"))
                for html in html_batch
            ),
            pa.string(),
        )

    return pages_df.withColumn(output_col, render_batch(col(html_col).cast("binary")))
