"""A lenient HTML parser that builds an element tree from real-world markup, inferring omitted tags."""

from __future__ import annotations

import html
import re
from collections import defaultdict

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_ROW_GROUPS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_PARTS = _ROW_GROUPS | CELLS | {"tr"}
_SCOPES = frozenset("applet button caption marquee object table td template th".split())

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_ENDS = {
    "a": (["a"], ["#block"]),
    "li": (["li"], ["#scope", *LISTS]),
    "option": (["option"], ["select"]),
    "optgroup": (["optgroup"], ["select"]),
    "tr": (["tr", "caption", "colgroup"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["#scope", "dl"])),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], ["ruby"])),
    **dict.fromkeys(CELLS, ([*CELLS, "caption", "colgroup"], ["table"])),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >?
        | !--(?: -?> | .*?(?:--!?>|\Z) )
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def _decode(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(source))
        }
        if source
        else {}
    )


class Element:
    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.ended = False


class _TreeBuilder:
    """Maintains the stack of open elements. Depths are indexed by tag and category for constant-time lookups."""

    def __init__(self):
        self.open = [Element("body", {})]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "body"):
            self.open[0].attributes |= _parse_attributes(raw_attributes)
            return
        if tag == "head" or (tag in _TABLE_PARTS and not self._innermost(["table"])):
            return
        if tag in _ROW_GROUPS:
            self._close_from(self._innermost(["table"]) + 1)
        elif tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close(["p"], ["#scope"])
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self._close_from(len(self.open) - 1)
        if tag in CELLS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr", "")
        element = Element(tag, _parse_attributes(raw_attributes))
        self.open[-1].children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in ("math", "svg") or self._innermost(["math", "svg"])
        )
        if tag not in _VOID and not is_self_closing:
            for name in self._names(tag):
                self._depths[name].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close([tag], ["table"])
        elif tag in BLOCKS or tag in _SCOPES:
            if (
                not self._close(HEADINGS if tag in HEADINGS else [tag], ["#scope"])
                and tag == "p"
            ):
                self.open[-1].children.append(Element("p", {}))
        elif not self._close([tag], ["#block"]) and self._innermost(
            [tag]
        ) > self._innermost(["#scope"]):
            # An inline end tag cannot close a nested block, so defer it until that block closes.
            self.open[self._innermost([tag])].ended = True

    @staticmethod
    def _names(tag: str) -> tuple[str, ...]:
        return (
            (tag, "#block", "#scope")
            if tag in _SCOPES
            else (tag, "#block") if tag in BLOCKS else (tag,)
        )

    def _innermost(self, names) -> int:
        return max([self._depths[name][-1] for name in names])

    def _close(self, names, boundaries) -> bool:
        depth = self._innermost(names)
        in_scope = depth > 0 and depth >= self._innermost(boundaries)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1].ended:
            for name in self._names(self.open.pop().tag):
                self._depths[name].pop()


def parse(page: str) -> tuple[Element, list[str]]:
    """Parse a page into its element tree and stylesheets. Accepts any string and runs in linear time."""
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    stylesheets = []
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.open[-1].children.append(_decode(page[position : markup.start()]))
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup[3])
            if tag in _RAW_TEXT_ENDS and builder.open[-1].tag == tag:
                text = page[
                    position : _RAW_TEXT_ENDS[tag].search(page, position).start()
                ]
                position += len(text)
                builder.open[-1].children.append(
                    _decode(text) if tag == "textarea" else text
                )
                if tag == "style" and builder.open[-1].attributes.get(
                    "media", "all"
                ) in ("all", "screen"):
                    stylesheets.append(text)
    builder.open[-1].children.append(_decode(page[position:]))
    return builder.open[0], stylesheets
