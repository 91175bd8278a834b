"""Plain-text layout: lines with block spacing and list indents, and tables with aligned columns."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

_MAX_INDENT = 40
_COLUMN_GAP = 2

# A table with a wider cell, or with paragraphs in a cell, is treated as a layout table rather than a data table.
_MAX_CELL_WIDTH = 100

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")


class TextFlow:
    """Accumulates the rendered lines of a page or a table cell."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._indents, self._marker = [0], ""
        self._blank_due = self._space_due = False

    def write(self, text: str) -> None:
        """Append inline text, collapsing whitespace and trimming it at the start and end of each line."""
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._space_due = text.endswith(" ")

    def write_exactly(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._put(line)

    def break_line(self) -> None:
        if self._line or self._lines:
            self._lines.append("".join(self._line))
            self._line = []

    def separate(self, blank_line: bool) -> None:
        """End the current line at a block boundary. The margins of adjacent blocks collapse into one."""
        if self._line:
            self.break_line()
        self._blank_due |= blank_line and not self._marker

    def open_item(self, marker: str) -> None:
        indent = min(self._indents[-1], _MAX_INDENT)
        self._marker = self._marker[:indent].ljust(indent) + marker
        self._indents.append(len(self._marker))

    def close_item(self) -> None:
        self._indents.pop()
        self._marker = self._marker[: self._indents[-1]].rstrip()

    def in_item(self) -> bool:
        return len(self._indents) > 1

    def finish(self) -> list[str]:
        self.separate(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _put(self, text: str) -> None:
        if not self._line:
            if self._blank_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line.append(self._marker.ljust(self._indents[-1]))
        elif self._space_due:
            self._line.append(" ")
        self._line.append(text)
        self._marker, self._blank_due, self._space_due = "", False, False


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def display_width(text: str) -> int:
    """Return the number of columns that the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _assign_columns(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Assign each cell its starting column, skipping columns occupied by a rowspan from an earlier row."""
    positioned_rows, spans_by_column = [], {}
    for row_index, row in enumerate(rows):
        positioned_rows.append([])
        column = 0
        for cell in row:
            while spans_by_column.get(column, (0, 0))[0] > row_index:
                column += spans_by_column[column][1]
            positioned_rows[-1].append((column, cell))
            spans_by_column[column] = (row_index + cell.rows, cell.columns)
            column += cell.columns
    return positioned_rows


def lay_out_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines with aligned columns. Layout tables are rendered one cell after another."""
    cell_lines = [cell.lines for row in rows for cell in row if cell.lines]
    if any(
        not line or len(line) > _MAX_CELL_WIDTH
        for lines in cell_lines
        for line in lines
    ):
        return [line for lines in cell_lines for line in ("", *lines)][1:]

    positioned_rows = [
        [(column, cell) for column, cell in row if cell.lines]
        for row in _assign_columns(rows)
    ]
    spans_by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for column, cell in (entry for row in positioned_rows for entry in row):
        spans_by_end[column + cell.columns].append(
            (column, max(map(display_width, cell.lines)) + _COLUMN_GAP)
        )
        spans_by_end.setdefault(column, [])
    offsets, position = {}, 0
    for column in sorted(spans_by_end):
        position = offsets[column] = max(
            [
                position,
                *(offsets[start] + width for start, width in spans_by_end[column]),
            ]
        )

    lines = []
    for row in positioned_rows:
        height = max((len(cell.lines) for _, cell in row), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for column, cell in row:
            for line_index, text in enumerate(cell.lines):
                parts[line_index] += [
                    " " * (offsets[column] - widths[line_index]),
                    text,
                ]
                widths[line_index] = offsets[column] + display_width(text)
        lines += map("".join, parts)
    return lines
