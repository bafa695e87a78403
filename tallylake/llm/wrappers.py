"""Infer a site's template as a union-free regular expression (Crescenzi et al., "RoadRunner", 2001).

A wrapper is aligned with each page in turn and generalised at every mismatch. Differing text turns a literal
into a slot. An element that matches an earlier term turns that range into a repeat group. An element present on
only one side becomes optional. The expression never contains alternation.

Wrappers inferred from different pages are merged with the same alignment. Once the shape is final, literals are
distinguished from slots using counts that can be summed over any partitioning of the pages.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import xxhash

from tallylake.llm.html_tokens import (
    PROSE_TAGS,
    TEXT,
    Token,
    digest_if_long,
    filter_class_names,
)

# Minimum page count for a text to be a literal. A repeated slot holds many texts, so chance agreement is more likely.
LITERAL_PAGES, LITERAL_PAGES_IF_REPEATED = 3, 8
# Fraction of a slot's pages that must agree. Below 1 so that one outlier among thousands cannot break the template.
MIN_AGREEMENT = 0.98
# Minimum similarity (0 to 1) for a token to match a term at or before the last match, and one after it.
_LIKENESS_TO_REPEAT = 0.8
_LIKENESS_TO_GO_ON = 0.25
# Number of terms searched on either side of the last match, which bounds the length of a repeat group.
_SEARCH_WINDOW = 64
# In a container's traits, all nested prose tags except h1 are treated as equivalent.
_TAG_CATEGORIES = dict.fromkeys(PROSE_TAGS - {"h1"}, "prose")


@dataclass
class Term:
    """A wrapper node: either an element with child ``terms``, or a text node.

    ``span`` is the length of the repeat group that ends at this term, if any, and ``repeated`` is whether the term
    lies inside a repeat group at any level. ``constants`` holds the hashes of the texts on which its ``pages``
    agree. ``plain`` and ``linked`` are its total character counts, and ``weight`` is the typical number of
    characters left after removing template text and boilerplate (``furniture``).
    """

    tag: str
    furniture: bool = False
    traits: list[str] = field(default_factory=list)
    optional: bool = False
    span: int = 0
    repeated: bool = False
    pages: int = 0
    plain: int = 0
    linked: int = 0
    weight: int = 0
    constants: list[int] = field(default_factory=list)
    terms: list["Term"] = field(default_factory=list)

    @cached_property
    def classes(self) -> frozenset[str]:
        return filter_class_names(self.traits)

    def is_literal(self, text: str) -> bool:
        """Return whether the text is part of the template rather than a slot value."""
        min_pages = LITERAL_PAGES_IF_REPEATED if self.repeated else LITERAL_PAGES
        return (
            bool(self.constants)
            and self.pages >= min_pages
            and text_hash(text) in self.constants
        )

    def walk(self) -> Iterator["Term"]:
        yield self
        for term in self.terms:
            yield from term.walk()

    def expression(self) -> str:
        """Render the wrapper as a string, such as ``<ul>(<li>#TEXT</li>)+</ul>(<p>#LITERAL</p>)?``."""
        if self.tag == TEXT:
            return "#LITERAL" if self.constants and self.pages > 1 else "#TEXT"
        parts = [
            f"({term.expression()})?" if term.optional else term.expression()
            for term in self.terms
        ]
        for end, term in enumerate(self.terms):
            if term.span:
                parts[end] += ")+"
                parts[end - term.span + 1] = "(" + parts[end - term.span + 1]
        return f"<{self.tag}>{''.join(parts)}</{self.tag}>"

    def to_json(self) -> str:
        return json.dumps(
            asdict(self, dict_factory=lambda fields: {k: v for k, v in fields if v}),
            separators=",:",
        )

    @staticmethod
    def from_json(text: str) -> "Term":
        return json.loads(text, object_hook=lambda fields: Term(**fields))


class TermCount(NamedTuple):
    """The number of pages matching a term, overall or with a given ``text``. Terms are indexed in ``Term.walk`` order."""

    term: int
    text: int | None
    pages: int
    fillings: int = 0
    plain: int = 0
    linked: int = 0


def infer_wrapper(pages: list[Token]) -> Term:
    """Infer a wrapper that matches all of the pages."""
    wrapper = infer_shape(pages)
    set_tallies(wrapper, tallies(wrapper, pages))
    return wrapper


def infer_shape(pages: Iterable[Token]) -> Term:
    """Infer the wrapper's elements, optional terms and repeat groups, leaving every text as a slot."""
    wrapper = Term("body")
    for index, page in enumerate(pages):
        _generalise(wrapper, page, is_new=not index)
    return wrapper


def merge_shapes(shape: Term, other: Term) -> Term:
    """Generalise ``shape`` in place to also match everything ``other`` does, reusing terms from ``other``."""
    terms, last, matched = shape.terms, -1, []
    for index, child in enumerate(other.terms):
        pos = _find_best_match(terms, last, other.terms, index)
        if pos is None:
            pos = last + 1
            _insert_term(terms, pos, replace(child, optional=True, span=0))
        else:
            if pos <= last:
                _add_repeat_group(terms, pos, last)
            terms[pos].optional |= child.optional
            merge_shapes(terms[pos], child)
        _make_optional(terms[last + 1 : pos])
        matched.append(terms[pos])
        last = pos
    _make_optional(terms[last + 1 :])
    positions = {id(term): pos for pos, term in enumerate(terms)}
    for start, end in _get_repeat_groups(other.terms):
        first = positions[id(matched[start])]
        last = positions[id(matched[end])]
        if first <= last:
            _add_repeat_group(terms, first, last)
        _make_optional(terms[last + 1 : first])
    return shape


def tallies(shape: Term, pages: Iterable[Token]) -> list[TermCount]:
    """Count the pages, matches and characters for each term, using the same alignment as text extraction."""
    term_indices = {id(term): index for index, term in enumerate(shape.walk())}
    slot_pages, text_pages = Counter(), Counter()
    match_counts, plain_chars, link_chars = ([0] * len(term_indices) for _ in range(3))
    for page in pages:
        slots, texts = set(), set()
        for term, token in _iter_matches(shape, page):
            slots.add(slot := term_indices[id(term)])
            match_counts[slot] += 1
            plain_chars[slot] += token.plain
            link_chars[slot] += token.linked
            if token.tag == TEXT:
                texts.add((slot, text_hash(token.text)))
        slot_pages.update(slots)
        text_pages.update(texts)
    return [
        *(
            TermCount(
                slot,
                None,
                count,
                match_counts[slot],
                plain_chars[slot],
                link_chars[slot],
            )
            for slot, count in slot_pages.items()
        ),
        *(TermCount(slot, text, count) for (slot, text), count in text_pages.items()),
    ]


def set_tallies(shape: Term, totals: Iterable[TermCount]) -> None:
    """Set a shape's counts and constants in place from the totals across all of its pages."""
    terms = list(shape.walk())
    text_counts = defaultdict(list)
    for total in totals:
        if total.text is None:
            term = terms[total.term]
            term.pages, term.plain, term.linked = total.pages, total.plain, total.linked
            term.repeated = total.fillings > total.pages
        else:
            text_counts[total.term].append(total)
    for index, counts in text_counts.items():
        terms[index].constants = sorted(
            count.text
            for count in counts
            if count.pages >= MIN_AGREEMENT * terms[index].pages
        )
    _mark_optional_prose_as_content(shape)


def _mark_optional_prose_as_content(container: Term) -> None:
    """Treat classless prose missing from most of its container's pages as content, even if it always reads "Conclusion"."""
    for term in container.terms:
        if (
            term.tag in PROSE_TAGS
            and not filter_class_names(term.traits)
            and 2 * term.pages < container.pages
        ):
            for node in term.walk():
                node.constants = []
        else:
            _mark_optional_prose_as_content(term)


def _iter_matches(shape: Term, page: Token) -> Iterator[tuple[Term, Token]]:
    """Yield a (term, token) pair for each page token that matches a term, in no particular order."""
    stack = [(shape, page)]
    while stack:
        term, token = stack.pop()
        if term:
            yield term, token
            if token.children:
                stack += zip(aligned(term, token), token.children)


def aligned(term: Term | None, element: Token) -> list[Term | None]:
    """Return the matching term for each child of the element, or None for an unmatched child."""
    children = element.children
    if term is None:
        return [None] * len(children)
    terms, matches, last = term.terms, [], -1
    if len(children) == len(terms) == 1 and children[0].tag == terms[0].tag == TEXT:
        return [terms[0]]
    for index in range(len(children)):
        pos = _find_best_match(terms, last, children, index)
        matches.append(None if pos is None else terms[pos])
        last = last if pos is None else pos
    return matches


def _generalise(term: Term, token: Token, is_new: bool) -> None:
    terms, last = term.terms, -1
    for index, child in enumerate(token.children):
        pos = _find_best_match(terms, last, token.children, index)
        if is_added := pos is None:
            pos = last + 1
            _insert_term(
                terms,
                pos,
                Term(
                    child.tag,
                    child.furniture,
                    sorted(_traits(child)),
                    optional=not is_new,
                ),
            )
        elif pos <= last:
            _add_repeat_group(terms, pos, last)
        elif pos > last + 1:
            _make_optional(terms[last + 1 : pos])
        if child.tag != TEXT:
            _generalise(terms[pos], child, is_added)
        last = pos
    _make_optional(terms[last + 1 :])


def _find_best_match(
    terms: list[Term], last: int, tokens: list[Token] | list[Term], index: int
) -> int | None:
    """Return the position of the most similar term the token can match. Ties prefer the nearest term ahead, then behind.

    Traits are expensive to compute, so they are compared only if the tag and classes leave the match ambiguous.
    """
    token = tokens[index]
    is_container = token.tag != TEXT and token.tag not in PROSE_TAGS
    if not (candidates := _find_candidate_positions(terms, last, token, is_container)):
        return None
    if len(candidates) == 1 and (
        not is_container
        or (candidates[0] > last and terms[candidates[0]].classes and token.classes)
    ):
        return candidates[0]
    traits = _traits(token)
    best_pos = None
    best_similarity = -1.0
    for pos in [pos for pos in candidates if pos > last] + [
        pos for pos in candidates[::-1] if pos <= last
    ]:
        term = terms[pos]
        similarity = len(traits.intersection(term.traits)) / len(
            traits.union(term.traits)
        )
        if not is_container:
            is_match = True
        elif pos > last:
            is_match = similarity >= _LIKENESS_TO_GO_ON or bool(
                token.classes & term.classes
            )
        else:
            is_match = similarity >= _LIKENESS_TO_REPEAT and _is_tandem_repeat(
                terms, pos, last, tokens, index
            )
        if is_match and similarity > best_similarity:
            best_pos, best_similarity = pos, similarity
    return best_pos


def _find_candidate_positions(
    terms: list[Term], last: int, token: Token | Term, is_container: bool
) -> list[int]:
    """Return the positions near ``last`` whose terms have the token's tag and classes.

    A container after ``last`` needs only one class in common, and only if both sides have classes.
    """
    tag = token.tag
    classes = token.classes
    search_range = range(len(terms))
    candidates = []
    if len(terms) >= _SEARCH_WINDOW:
        search_range = search_range[
            max(last + 1 - _SEARCH_WINDOW, 0) : last + _SEARCH_WINDOW
        ]
    for pos in search_range:
        term = terms[pos]
        if term.tag != tag or term.furniture != token.furniture:
            continue
        if is_container and pos > last:
            is_match = not (
                classes and term.classes and classes.isdisjoint(term.classes)
            )
        else:
            is_match = classes == term.classes
        if is_match:
            candidates.append(pos)
    return candidates


def _is_tandem_repeat(
    terms: list[Term],
    first: int,
    last: int,
    tokens: list[Token] | list[Term],
    index: int,
) -> bool:
    """Return whether terms ``first`` to ``last`` are in a known repeat group or are repeated by the upcoming tokens."""
    if any(start <= first and last <= end for start, end in _get_repeat_groups(terms)):
        return True
    lookahead = tokens[index : index + last - first + 1]
    return len(lookahead) == last - first + 1 and all(
        term.tag == token.tag
        and (term.tag in PROSE_TAGS or set(term.traits) == _traits(token))
        for term, token in zip(terms[first + 1 : last + 1], lookahead[1:])
    )


def _traits(token: Token | Term) -> set[str]:
    """Return an element's features: its tag and names, tag paths two levels deep, and whether it is mostly link text."""
    if isinstance(token, Term):
        return set(token.traits)
    tag_pairs = {
        (child.tag, grandchild.tag)
        for child in token.children
        for grandchild in child.children or [child]
    }
    tag_paths = [
        f">{_TAG_CATEGORIES.get(child, child)}>{_TAG_CATEGORIES.get(grandchild, grandchild)}"
        for child, grandchild in tag_pairs
    ]
    return {
        token.tag,
        "#links" if token.linked > token.plain else "#words",
        *token.names,
        *tag_paths,
    }


def _get_repeat_groups(terms: list[Term]) -> list[tuple[int, int]]:
    return [(end - term.span + 1, end) for end, term in enumerate(terms) if term.span]


def _insert_term(terms: list[Term], pos: int, term: Term) -> None:
    """Insert a term at ``pos``. Inside a repeat group it becomes optional, since earlier repetitions lacked it."""
    for start, end in _get_repeat_groups(terms) if pos < len(terms) else ():
        if start < pos <= end:
            terms[end].span += 1
            term.optional = True
    terms.insert(pos, term)


def _add_repeat_group(terms: list[Term], first: int, last: int) -> None:
    """Mark terms ``first`` to ``last`` as a repeat group. Merge overlapping groups, making their extra terms optional."""
    if terms[last].span == last - first + 1:
        return
    start, end = first, last
    for other_start, other_end in _get_repeat_groups(terms):
        if other_start <= last and first <= other_end:
            start = min(start, other_start)
            end = max(end, other_end)
            terms[other_end].span = 0
    terms[end].span = end - start + 1
    _make_optional(terms[start:first] + terms[last + 1 : end + 1])


def _make_optional(terms: list[Term]) -> None:
    for term in terms:
        term.optional = True


def text_hash(text: str) -> int:
    """Return a hash that fits in a Spark long and is the same for a text and its ``digest_if_long`` form."""
    return xxhash.xxh3_64_intdigest(digest_if_long(text).encode(errors="replace")) - (
        1 << 63
    )
