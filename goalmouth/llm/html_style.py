"""The subset of CSS that controls whether and how text is rendered: `display`, `visibility` and `white-space`.

Supports tag, class and id selectors, with descendant and child combinators. Other selectors, and rules inside
media queries and other at-rules, are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from goalmouth.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)[\w\s-]*+(!\s*+important)?",
    re.IGNORECASE,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_COMPOUND = re.compile(r"(?:[\w-]++|\*)?(?:[.#][\w-]++)*+")
_NAME = re.compile(r"[.#]?[\w-]+")

# Specificity counts inline styles, ids, classes and tags.
_BY_DEFAULT, _INLINE = (-1, 0, 0, 0), (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the declaration that sorts last takes precedence."""

    important: bool
    specificity: tuple[int, ...]
    place: tuple[int, int]
    name: str
    value: str


class _SelectorStep(NamedTuple):
    """One compound selector: the names an element must have, and the step its parent or an ancestor must match."""

    number: int
    names: frozenset[str]
    after: int | None
    as_child: bool
    declarations: list[_Declaration]


def _parse_declarations(
    source: str, specificity: tuple[int, ...], rule_index: int = 0
) -> list[_Declaration]:
    return [
        _Declaration(
            bool(important),
            specificity,
            (rule_index, position),
            name.lower(),
            value.lower(),
        )
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(source)
        )
    ]


def _parse_rules(stylesheets: list[str]) -> Iterator[tuple[list[str], str]]:
    """Yield each supported selector, split into compound selectors and ">" combinators, with its declaration block."""
    for stylesheet in filter(_DECLARATION.search, stylesheets):
        parts, depth, selectors = (
            re.split("([{}])", _COMMENT.sub("", stylesheet)),
            0,
            "",
        )
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                selectors = "" if depth else text.rpartition(";")[2]
            elif _DECLARATION.search(text):
                for tokens in (
                    selector.replace(">", " > ").split()
                    for selector in selectors.split(",")
                ):
                    is_supported = all(
                        token == ">" or _COMPOUND.fullmatch(token) for token in tokens
                    )
                    if tokens and is_supported and ">" not in (tokens[0], tokens[-1]):
                        yield tokens, text
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _names(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    # The root element represents both html and body.
    tags = ("html", "body") if element.tag == "body" else (element.tag,)
    return {"*", *tags, *classes, f"#{element.attributes.get('id', '')}"}


class Cascade:
    """Resolves each element's style during a depth-first traversal of a page.

    Tracks the selector steps matched by the open elements, so matching never has to walk up the tree.
    """

    def __init__(self, stylesheets: list[str]):
        self._steps: dict[str, list[_SelectorStep]] = defaultdict(list)
        self._by_depth: list[set[int]] = [set()]
        self._by_ancestors: Counter[int | None] = Counter([None])
        step_ids = count()
        for tokens, source in _parse_rules(stylesheets):
            step, counts = None, Counter()
            for previous, token in zip(["", *tokens], tokens):
                if token != ">":
                    names = [
                        name if name[0] in ".#" else name.lower()
                        for name in _NAME.findall(token)
                    ]
                    counts.update(
                        name[0] if name[0] in ".#" else "tag" for name in names
                    )
                    step = _SelectorStep(
                        next(step_ids),
                        frozenset(names),
                        step and step.number,
                        previous == ">",
                        [],
                    )
                    self._steps[names[-1] if names else "*"].append(step)
            step.declarations.extend(
                _parse_declarations(
                    source, (0, counts["#"], counts["."], counts["tag"]), step.number
                )
            )

    def enter(self, element: Element) -> dict[str, str]:
        """Enter a child of the current element and return its style, excluding inherited values."""
        attributes, declarations = element.attributes, []
        if "hidden" in attributes or (
            element.tag == "dialog" and "open" not in attributes
        ):
            declarations += _parse_declarations("display: none", _BY_DEFAULT)
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"], _INLINE)
        if self._steps:
            names = _names(element)
            matched = [
                step
                for name in names
                for step in self._steps.get(name, ())
                if self._fits(step, names)
            ]
            declarations += [
                declaration for step in matched for declaration in step.declarations
            ]
            self._by_depth.append({step.number for step in matched})
            self._by_ancestors.update(self._by_depth[-1])
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }

    def leave(self) -> None:
        if self._steps:
            self._by_ancestors.subtract(self._by_depth.pop())

    def _fits(self, step: _SelectorStep, names: set[str]) -> bool:
        prefix_matched = (
            step.after in self._by_depth[-1]
            if step.as_child
            else self._by_ancestors[step.after] > 0
        )
        return prefix_matched and step.names <= names
