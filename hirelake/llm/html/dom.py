"""A lenient HTML parser that reduces pages to block elements and their text runs."""

import re
from collections import Counter
from html import unescape

# Tags grouped by node role. Text runs are also nodes, and are always leaves.
ROLES = {
    "text": "",
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav aside footer form dialog menu address fieldset",
    "box": "div section center details",
}

# Keywords in class, id, role or itemprop attributes that hint at a node's purpose.
HINTS = {
    "content": "article body content entry main post prose story text",
    "clutter": """
        ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs complementary
        consent contentinfo cookie cookies copyright dialog foot footer gdpr legal login masthead
        menu modal nav navbar navigation newsletter notice pager pagination popup promo
        recommended related search share sharing side sidebar signup skip social sponsor sponsored
        subscribe tags toolbar topbar trending widget
    """,
    "comments": "comment comments discussion disqus replies reply respond responses",
    "heading": "head header",
    "byline": "author byline date meta",
}

_ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(ROLES.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_TEXT, _BOX = 0, _ROLE_BY_TAG["div"]

_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

_MARKUP = re.compile(
    r"""<(?: !(?=--) .*? (?: --> | \Z )
           | (/?) ([a-zA-Z][^\s/>]*+) ( (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.S | re.X,
)
_HINT_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", re.IGNORECASE
)
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]++|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*+"|'[^']*+'""")
_HIDDEN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_DISPLAY_NONE = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile("&#0*([0-9]{8})[0-9]*")


class Nodes:
    """DOM nodes for a batch of pages, stored in document order as one list per property.

    Each page has a root whose parent is -1. ``ends[node]`` is the exclusive end index of the node's
    subtree. Only leaves have text. ``linked`` (link text length), ``tags`` and ``controls`` are
    per-node counts that exclude descendants.
    """

    def __init__(self, pages: list[str]):
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.roles: list[int] = []
        self.hints: list[int] = []
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.tags: list[int] = []
        self.controls: list[int] = []
        self.roots = [_Parser(self).parse(page) for page in pages]

    def add(
        self,
        parent: int,
        role: int,
        hints: int,
        text: str,
        link_chars: int,
        tag_count: int,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.roles.append(role)
        self.hints.append(hints)
        self.texts.append(text)
        self.linked.append(link_chars)
        self.tags.append(tag_count)
        self.controls.append(0)
        return len(self.parents) - 1


class _Parser:
    """Parses one page into ``Nodes`` in linear time, even if the HTML is malformed."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        # Open elements as (tag, node index). The index is None in hidden or ignored subtrees.
        self.stack: list[tuple[str, int | None]] = [
            ("", nodes.add(-1, _BOX, 0, "", 0, 1))
        ]
        self.open = Counter()
        self.link_depth = 0
        self.run: list[str] = []
        self.run_hints = self.run_linked = self.run_tags = 0
        self.after_break = False

    def parse(self, page: str) -> int:
        """Parse a page and return the index of its root node."""
        root, pos = self.stack[0][1], 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag := tag.lower(), attributes)
                if tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        self._text(page[pos:])
        while self.stack:
            self._pop()
        return root

    def _text(self, text: str) -> None:
        if self.stack[-1][1] is None or not text:
            return
        if not text.isspace():
            if "&" in text:
                # Truncate numeric references: eight digits already exceed the Unicode range,
                # and thousands would hit Python's integer conversion limit.
                text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self.run.append(text)
            self.run_linked += len(text) if self.link_depth else 0
            self.after_break = False
        elif self.run:
            self.run.append(" ")

    def _start(self, tag: str, attributes: str) -> None:
        role = _BOX if "-" in tag else _ROLE_BY_TAG.get(tag)
        if role is not None:
            while self.stack[-1][0] == "p" or self.stack[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        parent = self.stack[-1][1]
        if tag in _FORM_CONTROL_TAGS and parent is not None:
            self.nodes.controls[parent] += 1

        if tag in _VOID_TAGS or tag in _RAW_TEXT_END_PATTERNS:
            if parent is not None:
                self._separator(tag)
        elif (
            parent is None
            or tag in _IGNORED_TAGS
            or (attributes and _is_hidden(tag, attributes))
        ):
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif role is not None:
            self._flush()
            self._push(
                tag, self.nodes.add(parent, role, _extract_hints(attributes), "", 0, 1)
            )
        elif tag not in ("html", "head", "body"):
            self.run_tags += 1
            if not self.run:
                self.run_hints |= _extract_hints(attributes)
            if tag == "a" and "href" in attributes.lower():
                self.link_depth = len(self.stack)

    def _separator(self, tag: str) -> None:
        """Treat one ``<br>`` as a space; end the block on consecutive ``<br>`` tags or ``<hr>``."""
        if tag == "hr" or (tag == "br" and self.after_break):
            self._flush()
        elif tag == "br":
            self._text(" ")
            self.after_break = True

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self.stack[-1][0] in _HEADING_TAGS:
            self._pop()
        elif self.open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag == "p" and self.stack[-1][1] is not None:
            self._flush()

    def _push(self, tag: str, node: int | None) -> None:
        self.stack.append((tag, node))
        self.open[tag] += 1

    def _pop(self) -> str:
        tag, node = self.stack[-1]
        if node is not None:
            self._flush()
            self.nodes.ends[node] = len(self.nodes.ends)
        self.stack.pop()
        self.open[tag] -= 1
        if len(self.stack) < self.link_depth:
            self.link_depth = 0
        return tag

    def _flush(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            link_chars = min(self.run_linked, len(text))
            self.nodes.add(
                self.stack[-1][1],
                _TEXT,
                self.run_hints,
                text,
                link_chars,
                self.run_tags,
            )
        self.run.clear()
        self.run_hints = self.run_linked = self.run_tags = 0


def _extract_hints(attributes: str) -> int:
    hint_mask = 0
    for attribute_value in _HINT_ATTRIBUTE.findall(attributes):
        for word in _ATTRIBUTE_WORD.findall(attribute_value):
            hint_mask |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
    return hint_mask


def _is_hidden(tag: str, attributes: str) -> bool:
    # Some pages hide the entire document until a script has run.
    if tag in ("html", "body"):
        return False
    return bool(
        _DISPLAY_NONE.search(attributes) or _HIDDEN.search(_QUOTED.sub("", attributes))
    )
