"""Extract the visible text of web pages, laid out as a text browser would render it.

All visible text is kept, including menus and footers; filtering is left to the quality rules. Paragraphs and headings
are separated by a blank line, list items get a dash or their number, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from goalmouth.llm.batches import map_rows
from goalmouth.llm.corpus import id_field, read_corpus
from goalmouth.llm.html_layout import Cell, TextFlow, lay_out_table
from goalmouth.llm.html_style import Cascade
from goalmouth.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, parse
from goalmouth.sources.source import Source

# Default browser styles for elements.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "option", "textarea"}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-cell table-row".split()
)

_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _Renderer:
    def __init__(self, stylesheets: list[str]):
        self.flow = TextFlow()
        self._cascade = Cascade(stylesheets)
        self._next_numbers: list[int | None] = [None]
        self._tables: list[list[list[Cell]]] = []

    def visit(
        self, element: Element, visible: bool, verbatim: bool
    ) -> Iterator[tuple[Element, bool, bool]]:
        """Render an element, yielding each child element for the caller to visit, which avoids recursion."""
        tag = element.tag
        style = self._cascade.enter(element)
        if tag in _HIDDEN_TAGS or style.get("display") == "none":
            self._cascade.leave()
            return
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), visible
        )
        verbatim = (
            style["white-space"].startswith("pre")
            if "white-space" in style
            else verbatim or tag in _PREFORMATTED
        )
        is_block = (
            style["display"] in _BLOCK_DISPLAYS
            if "display" in style
            else tag in _LINE_BREAK_TAGS
        )
        has_margins = tag in _MARGIN_TAGS and not (tag in LISTS and self.flow.in_item())
        parent_flow = self.flow
        if is_block:
            parent_flow.separate(has_margins)
        self._open(element, is_block)
        for position, child in enumerate(element.children):
            if not isinstance(child, str):
                yield child, visible, verbatim
            elif visible and verbatim:
                self.flow.write_exactly(
                    child.removeprefix("\n")
                    if tag in _PREFORMATTED and not position
                    else child
                )
            else:
                # Invisible text still takes up space.
                self.flow.write(child if visible else " ")
        self._cascade.leave()
        self._close(element, is_block, parent_flow)
        if is_block:
            parent_flow.separate(has_margins)

    def _open(self, element: Element, is_block: bool) -> None:
        tag = element.tag
        if tag == "br":
            self.flow.break_line()
        elif tag in LISTS:
            self._next_numbers.append(
                _int_attribute(element, "start", 1) if tag == "ol" else None
            )
        elif tag == "li" and is_block and self._next_numbers[-1] is not None:
            number = _int_attribute(element, "value", self._next_numbers[-1])
            self._next_numbers[-1] = number + 1
            self.flow.open_item(f"{number}. ")
        elif tag in ("dd", "li") and is_block:
            self.flow.open_item("- " if tag == "li" else "  ")
        elif tag == "table":
            self._tables.append([])
        elif tag == "tr":
            self._tables[-1].append([])
        elif tag in CELLS:
            self.flow = TextFlow()

    def _close(self, element: Element, is_block: bool, parent_flow: TextFlow) -> None:
        tag = element.tag
        if tag in LISTS:
            self._next_numbers.pop()
        elif tag in ("dd", "li") and is_block:
            parent_flow.close_item()
        elif tag in CELLS:
            spans = (
                max(_int_attribute(element, name, 1), 1)
                for name in ("colspan", "rowspan")
            )
            self._tables[-1][-1].append(Cell(self.flow.finish(), *spans))
            self.flow = parent_flow
        elif tag == "table":
            # Content outside the cells has already been written above the table, matching browser behaviour.
            parent_flow.separate(False)
            parent_flow.write_exactly("\n".join(lay_out_table(self._tables.pop())))


def visible_text(page: str) -> str:
    """Render one HTML page as plain text.

    Excludes comments, scripts, styles, the title, templates, fallback content, closed dialogs, and anything
    hidden by `hidden`, `display: none` or `visibility: hidden`, whether inline or in an embedded stylesheet.
    """
    root, stylesheets = parse(page)
    renderer = _Renderer(stylesheets)
    stack = [renderer.visit(root, True, False)]
    while stack:
        if child := next(stack[-1], None):
            stack.append(renderer.visit(*child))
        else:
            stack.pop()
    return "\n".join(renderer.flow.finish())


def extract_text(pages: DataFrame) -> DataFrame:
    """Map each (`page_id`, `html`) row to one (`page_id`, `text`) row, without a shuffle.

    Null, empty and fully hidden pages produce an empty string. Malformed markup is repaired and never raises,
    and there is no limit on page length or nesting depth.
    """

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((page_id, visible_text(page or "")) for page_id, page in rows)

    sanitized_df = pages.selectExpr("page_id", "make_valid_utf8(html) AS html")
    return map_rows(sanitized_df, render, f"{id_field(pages, 'page_id')}, text string")


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's visible text and its length in code points."""
    return extract_text(read_corpus(spark, source, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
