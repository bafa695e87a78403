"""Parse an HTML page into a token tree of block elements and text nodes, with inline markup removed."""

import html
import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import xxhash

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that hold body text and can appear in any order.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup legend main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
# Raw text elements (content is not markup), controls (content is never prose) and void elements (no content).
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_CONTROL_TAGS = frozenset("button select label svg object video audio canvas".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies responses".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    COMMENT_WORDS,
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup recommended related share sharing sidebar "
    "signup social subscribe widget".split(),
)

# Elements beyond this depth still split text blocks, but are not nested any further.
_MAX_DEPTH = 100
# Longer texts cannot be captions, so wrappers only need to compare them for equality.
_CAPTION_CHARS = 64

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_RAW_TEXT_TAG_PATTERN})(?=[\s>/])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that describe an element's topic or state rather than its purpose.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S+")
# These references are not valid code points, and very long ones exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{64,};?")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_NO_NAMES: frozenset[str] = frozenset()


@dataclass(slots=True)
class Token:
    """An element node with ``children``, or a text node with ``text``.

    ``names`` holds the words in its class, id and role, plus each full class name prefixed with a dot. ``plain``
    and ``linked`` count the characters in its subtree that are outside and inside links, respectively.
    """

    tag: str
    names: frozenset[str] = frozenset()
    furniture: bool = False
    text: str = ""
    plain: int = 0
    linked: int = 0
    children: list["Token"] = field(default_factory=list)

    @property
    def classes(self) -> frozenset[str]:
        return self.names and filter_class_names(self.names)


def filter_class_names(names: Iterable[str]) -> frozenset[str]:
    return frozenset([name for name in names if name[0] == "."])


def tokenise(page: str) -> Token:
    """Parse HTML and return the root token. Missing, unmatched and truncated tags are repaired without losing text."""
    builder, position = _Builder(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        start, end = markup.span()
        if start > position:
            builder.add_text(page[position:start])
        position = end
        _, closing, tag, attributes = markup.groups()
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    return builder.finish()


def digest_if_long(text: str) -> str:
    """Return the text unchanged if it is short, otherwise its hash digest."""
    return (
        text
        if len(text) <= _CAPTION_CHARS
        else xxhash.xxh3_64_hexdigest(text.encode(errors="replace"))
    )


def to_skeleton(page: Token) -> str:
    """Serialize a token tree to compact JSON, hashing long texts, so it is cheap to shuffle and deserialize."""

    def serialize(tokens: list[Token]) -> list[tuple]:
        return [
            (
                token.tag,
                sorted(token.names) if token.names else (),
                token.furniture,
                token.text and digest_if_long(token.text),
                token.plain,
                token.linked,
                serialize(token.children) if token.children else (),
            )
            for token in tokens
        ]

    return json.dumps(serialize([page])[0], separators=",:", check_circular=False)


def from_skeleton(skeleton: str) -> Token:
    def deserialize(tokens: list[list]) -> list[Token]:
        return [
            Token(
                tag,
                frozenset(names),
                is_boilerplate,
                text,
                plain_chars,
                link_chars,
                children and deserialize(children),
            )
            for tag, names, is_boilerplate, text, plain_chars, link_chars, children in tokens
        ]

    return deserialize([json.loads(skeleton)])[0]


def _described(attributes: str) -> tuple[frozenset[str], bool]:
    """Parse an attribute string and return the element's names and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    if not (
        labels := [values[name] for name in ("class", "id", "role") if name in values]
    ):
        return _NO_NAMES, hidden
    words = _NAME_WORD_PATTERN.findall(
        _DESCRIPTIVE_NAME_PATTERN.sub("", " ".join(labels))
    )
    classes = _SERIAL_NUMBER_PATTERN.sub(
        "", _DESCRIPTIVE_NAME_PATTERN.sub("", values.get("class", ""))
    ).split()
    return (
        frozenset([*map(str.lower, words), *[f".{name}" for name in classes]]),
        hidden,
    )


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most texts can skip the split."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


class _Builder:
    """Incremental token tree builder. ``muted`` is the tag of the inline element, if any, whose text is being skipped."""

    def __init__(self):
        self.stack = [Token("body")]
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = self.after_break = False
        self.muted, self.muted_depth = "", 0

    def add_text(self, raw: str) -> None:
        if raw and not self.muted:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            if self.in_link:
                self.linked += len(text.strip())
            self.after_break = self.after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_text()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif self.muted:
            self.muted_depth += tag == self.muted
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            names, hidden = _described(attributes) if attributes else (_NO_NAMES, False)
            if tag in _CONTROL_TAGS or hidden or names & _ADVERT_WORDS:
                self.muted, self.muted_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            if self.pieces:
                self._end_text()
            if self.stack[-1].tag == tag:
                self._end_innermost()
            else:
                self._end_open(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        elif tag == self.muted:
            self.muted_depth -= 1
            self.muted = self.muted if self.muted_depth else ""
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Token:
        self._end_text()
        self._end_from(1)
        return self.stack[0]

    def _open_block(self, tag: str, attributes: str) -> None:
        if self.pieces:
            self._end_text()
        stack = self.stack
        if (innermost := stack[-1].tag) == "p" or (
            innermost in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._end_innermost()
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if innermost not in boundary_tags:
                self._end_open(tags_to_close, boundary_tags)
        if len(stack) < _MAX_DEPTH:
            token = Token(tag, _NO_NAMES, tag in _BOILERPLATE_TAGS)
            if attributes:
                token.names, hidden = _described(attributes)
                # Skip the keyword check for headings, whose ids are often generated from their text.
                token.furniture |= hidden or (
                    tag not in HEADING_TAGS and bool(token.names & _BOILERPLATE_WORDS)
                )
            stack[-1].children.append(token)
            stack.append(token)

    def _end_text(self) -> None:
        if text := _normalize_whitespace("".join(self.pieces)):
            link_chars = self.linked and min(self.linked, len(text))
            plain_chars = len(text) - link_chars
            parent = self.stack[-1]
            parent.children.append(
                Token(TEXT, _NO_NAMES, False, text, plain_chars, link_chars)
            )
            parent.plain += plain_chars
            parent.linked += link_chars
        self.pieces, self.linked, self.after_break = [], 0, False

    def _end_open(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                return self._end_from(depth)
            if self.stack[depth].tag in boundary_tags:
                return

    def _end_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._end_innermost()

    def _end_innermost(self) -> None:
        """Close the innermost block, along with any unclosed inline element inside it."""
        self.in_link, self.muted = False, ""
        closed, parent = self.stack.pop(), self.stack[-1]
        parent.plain += closed.plain
        parent.linked += closed.linked
        if not closed.children:
            parent.children.pop()
