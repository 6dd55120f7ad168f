"""Visible text of web pages, laid out as a reader sees it.

A tree builder adds the end tags that HTML lets authors omit.  Visibility
rules drop what browsers never show.  Rendering keeps the space between
blocks, list markers and aligned table columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes datalist object audio video canvas".split())
#: Blocks with a margin stand apart by an empty line, other blocks by a line break.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
PLAIN = frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header html legend li main nav"
    " option search section summary tr caption".split()
)
#: A start tag ends these open elements, looking no further up than the listed containers.
ENDS = {
    "li": ("li", "ul ol"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "optgroup": ("optgroup", "select"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
    "thead": ("thead tbody tfoot", "table"),
    "tbody": ("thead tbody tfoot", "table"),
    "tfoot": ("thead tbody tfoot", "table"),
    "body": ("head", "html"),
} | {tag: ("p", "td th li table button") for tag in (SPACED | PLAIN) - set("li dt dd option tr caption body html".split())}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
#: Parts of a table end all that is open in it down to these, wrappers such as a form included.
TABLE_PARTS = (
    dict.fromkeys(("caption", "colgroup", "thead", "tbody", "tfoot"), ("table", "template"))
    | {"tr": ("thead", "tbody", "tfoot", "table", "template")}
    | dict.fromkeys(("td", "th"), ("tr", "thead", "tbody", "tfoot", "table", "template"))
)
#: End tags reach no further up than these; those of inline elements also stop at hidden blocks.
BLOCKS = SPACED | PLAIN | UNSEEN | frozenset("table thead tbody tfoot td th colgroup button select".split())
WALL = "hidden block"
WALLS = ("table", "template")
LIST_ITEM_WALLS = (*WALLS, "ul", "ol")
INLINE_WALLS = (*WALLS, WALL)
#: Anything else ends the head.
METADATA = frozenset("base link meta title noscript noframes style script template".split())
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
MAX_DEPTH = 200
MAX_COLUMN = 40


def _hides(attributes: str) -> bool:
    """True if a tag has the attribute ``hidden`` or a style that hides it; words in other values do not count."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and UNSEEN_STYLE.search(html.unescape("".join(values)))):
            return True
    return False


def build_tree(page: str) -> list:
    """The page as nested ``[tag, children]``; hidden elements are left out.

    Hidden elements are open like all others, so the same end tags close them,
    but their nodes hang on no parent.
    """
    root: list = ["", []]
    stack, pos = [("", root[1], False)], 0
    depths = defaultdict(list)  # where elements of each name are open, so deep pages take linear time

    def nearest(names) -> int:
        return max((depths[name][-1] for name in names if depths[name]), default=0)

    def close(names, within) -> None:
        """End the nearest open element of ``names`` and all inside it, unless one of ``within`` is nearer."""
        depth = nearest(names)
        if depth and depth > nearest(within):
            close_from(depth)

    def close_from(depth: int) -> None:
        while len(stack) > depth:
            tag, _, wall = stack.pop()
            depths[tag].pop()
            if wall:
                depths[WALL].pop()

    def open_element(tag: str, hidden: bool = False) -> None:
        children: list = []
        if not hidden:
            stack[-1][1].append([tag, children])
            if len(stack) >= MAX_DEPTH:  # what deeper elements hold goes beside them, so their text stays
                children = stack[-1][1]
        wall = hidden and tag in BLOCKS
        for name in (tag, WALL) if wall else (tag,):
            depths[name].append(len(stack))
        stack.append((tag, children, wall))

    def add_text(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            close_from(len(stack) - 1)
        stack[-1][1].append(html.unescape(text))

    while match := TAG.search(page, pos):
        if match.start() > pos:
            add_text(page[pos : match.start()])
        pos = match.end()
        if not match[2]:
            continue
        end, tag, attributes = match[1], match[2].lower(), match[3]
        if end:
            if tag == "br":
                stack[-1][1].append(["br", []])
            elif tag not in VOID:
                close((tag,), () if tag == "table" else LIST_ITEM_WALLS if tag == "li" else WALLS if tag in BLOCKS else INLINE_WALLS)
            continue
        if stack[-1][0] == "head" and tag not in METADATA:
            close_from(len(stack) - 1)
        ended, within = ENDS.get(tag, (None, None))
        if ended:
            close(ended, within)
        if tag in ("li", "dt", "dd"):
            close(*ENDS["p"])
        if depth := nearest(TABLE_PARTS.get(tag, ())):
            close_from(depth + 1)
        hidden = tag in UNSEEN or _hides(attributes)
        if tag in RAW and not attributes.endswith("/"):
            closing = re.compile(f"</{re.escape(tag)}[^>]*>|\\Z", re.I).search(page, pos)
            if not hidden:
                stack[-1][1].append(html.unescape(page[pos : closing.start()]))
            pos = closing.end()
        elif tag in VOID:
            if not hidden:
                stack[-1][1].append([tag, []])
        elif not (hidden and attributes.endswith("/")):
            if tag in ("td", "th") and stack[-1][0] != "tr":
                open_element("tr")
            open_element(tag, hidden)
    add_text(page[pos:])
    return root


def _table_parts(node: list, rows: list, loose: list) -> None:
    """Sort a table's own content into rows of cell texts and what stands outside of cells."""
    for child in node[1]:
        tag = child[0] if isinstance(child, list) else ""
        if tag == "tr":
            cells = [c for c in child[1] if isinstance(c, list) and c[0] in ("td", "th")]
            rows.append([" ".join(layout(c[1]).split()) for c in cells])
            loose += [c for c in child[1] if not (isinstance(c, list) and c[0] in ("td", "th"))]
        elif tag in ("thead", "tbody", "tfoot", "colgroup"):
            _table_parts(child, rows, loose)
        else:
            loose.append(child)


def _table(node: list, put) -> None:
    """What stands outside of cells comes first, as browsers move it in front of the table."""
    rows, loose = [], []
    _table_parts(node, rows, loose)
    for child in loose:
        _place(child, put, 0, None)
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), MAX_COLUMN))
    for row in rows:
        put(1)
        put(("as is", "  ".join(cell.ljust(w) for cell, w in zip(row, widths, strict=False)).rstrip()))
        put(1)


def _place(node, put, depth: int, marker) -> None:
    """Emit a node as texts, fixed strings and numbers of line breaks."""
    if isinstance(node, str):
        put(node)
        return
    tag, children = node
    gap = 0 if tag not in SPACED and tag not in PLAIN else 2 if tag in SPACED and depth == 0 else 1
    put(gap)
    if tag == "table":
        _table(node, put)
    elif tag == "br":
        put("\n")
    elif tag == "pre":
        put(("as is", layout(children, keep=True)))
    elif tag in ("ul", "ol"):
        number = 0
        for child in children:
            number += isinstance(child, list) and child[0] == "li"
            _place(child, put, depth + 1, f"{number}. " if tag == "ol" else "- ")
    else:
        if tag == "li":
            put(("as is", "  " * (depth - 1) + (marker or "- ")))
        for child in children:
            _place(child, put, depth, None)
        if tag in ("td", "th"):
            put(" ")
    put(gap)


def layout(nodes: list, keep: bool = False) -> str:
    """Join placed pieces: white space collapses, the largest break between blocks counts."""
    out: list[str] = []
    breaks, space = 0, False

    def put(piece) -> None:
        nonlocal breaks, space
        if isinstance(piece, int):
            breaks = max(breaks, piece)
            return
        fixed = isinstance(piece, tuple)
        text = piece[1] if fixed else piece
        if piece == "\n" and not keep:
            out.append("\n")
            space = False
            return
        if not fixed and not keep:
            words = text.split()
            if not words:
                space = space or bool(text)
                return
            lead, trail = text[0].isspace(), text[-1].isspace()
            text = " ".join(words)
        else:
            lead, trail = False, False
        if not text:
            return
        if breaks:
            if out:
                out.append("\n" * (breaks - (out[-1] == "\n")))  # a final <br> opens no line of its own
        elif (space or lead) and out and not out[-1].endswith(("\n", " ")):
            out.append(" ")
        out.append(text)
        breaks, space = 0, trail

    for node in nodes:
        _place(node, put, 0, None)
    return "".join(out).strip("\n" if keep else None)


def page_text(page: str | None) -> str:
    """The visible text of one page; null gives an empty text."""
    return layout(build_tree(page)[1]) if page else ""


def extract_text(pages: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``source`` in ``target`` instead of the markup.

    Each row keeps its other columns; an existing ``target`` is replaced.
    Null or empty pages give an empty text, text without markup stays text,
    and broken markup is read as browsers do.  Repeated rows stay repeated.
    """

    @F.pandas_udf("string")
    def render(batch: pd.Series) -> pd.Series:
        return batch.map(page_text)

    return pages.withColumn(target, render(F.col(source))).drop(*({source} - {target}))
