"""Parse real-world HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

import re
from html import unescape

# Elements nested deeper than this become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 200


def tag_set(names: str) -> frozenset[str]:
    """Build a set from space-separated tag names."""
    return frozenset(names.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
TABLE_SECTION_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | tag_set("caption tr")
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FOREIGN_TAGS = tag_set("math svg")
_SCOPE_TAGS = CELL_TAGS | tag_set("button caption object table template")

# Start tag -> (tags it implicitly closes, scope boundary tags). The outermost match in scope is closed.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | tag_set("dir menu ol ul")),
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    "option": (tag_set("option"), tag_set("datalist select")),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "tr": (CELL_TAGS | tag_set("caption tr"), tag_set("table template")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | tag_set("caption"), tag_set("table template tr"))
    ),
    **dict.fromkeys(
        TABLE_SECTION_TAGS | tag_set("caption"),
        (_TABLE_PART_TAGS, tag_set("table template")),
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text)."""

    __slots__ = ("tag", "attributes", "depth", "children")

    def __init__(self, tag: str, attributes: dict[str, str], depth: int = 0) -> None:
        self.tag = tag
        self.attributes = attributes
        self.depth = depth
        self.children: list[Element | str] = []


def _decode_char_refs(text: str) -> str:
    """Decode character references, replacing oversized ones first to avoid Python's integer digit limit."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value for duplicate names."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE.findall(source))
        }
        if source
        else {}
    )


class Page:
    """A parsed page's ``body`` and ``styles``. Head elements stay in ``body``, as they are hidden by tag."""

    def __init__(self, html: str) -> None:
        self.body, self.styles = Element("body", {}), []
        self._open = [self.body]
        html = (
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(_decode_char_refs(html[pos : markup.start()]))
            (is_end_tag, name, attributes), pos = markup.groups(), markup.end()
            if is_end_tag:
                self._end(name.lower())
            elif (
                name
                and self._start(tag := name.lower(), attributes)
                and tag in _RAW_TEXT_TAGS
            ):
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                text = html[pos : end_match.start() if end_match else len(html)]
                self._add_text(_decode_char_refs(text) if tag == "textarea" else text)
                pos += len(text)
        self._add_text(_decode_char_refs(html[pos:]))

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _depth_of(
        self, target_tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> int:
        """Return the depth of the innermost open target element, or 0 if none is found before a boundary tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in target_tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(
        self, target_tags: frozenset[str] | set[str], boundary_tags: frozenset[str]
    ) -> bool:
        if depth := self._depth_of(target_tags, boundary_tags):
            del self._open[depth:]
        return depth > 0

    def _start(self, tag: str, attributes: str) -> bool:
        """Process any implied tags, add the element, and return whether it remains open."""
        if tag in ("html", "body"):
            self.body.attributes = _parse_attributes(attributes) | self.body.attributes
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in _TABLE_PART_TAGS
            and not self._depth_of({"table"}, _VOID_TAGS)
        ):
            return False
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and not self._depth_of({"tr"}, _SCOPE_TAGS):
            self._start("tr", "")
        if tag in _TABLE_PART_TAGS and (
            parent_depth := self._depth_of(
                TABLE_SECTION_TAGS | {"table", "tr"}, _SCOPE_TAGS
            )
        ):
            del self._open[parent_depth + 1 :]

        if self._open[-1].depth == MAX_DEPTH:
            self._open.pop()
        element = Element(tag, _parse_attributes(attributes), self._open[-1].depth + 1)
        self._open[-1].children.append(element)
        if tag == "style":
            self.styles.append(element)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and (tag in _FOREIGN_TAGS or self._depth_of(_FOREIGN_TAGS, _SCOPE_TAGS))
        ):
            return False
        self._open.append(element)
        return True

    def _end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            self._close(
                {tag}, frozenset() if tag == "template" else tag_set("table template")
            )
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            boundary_tags = _IMPLIED_END_TAGS["li"][1] if tag == "li" else _SCOPE_TAGS
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
                )
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p", {}))
        elif tag == "br":
            self._start(tag, "")
        elif not self._close({tag}, _SCOPE_TAGS | BLOCK_TAGS) and (
            depth := self._depth_of({tag}, _SCOPE_TAGS)
        ):
            # Misnested tags: in <b><p>one</b>two</p>, the paragraph stays open after its parent closes.
            del self._open[depth]
