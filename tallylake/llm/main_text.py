"""Main text extraction: select the wrapper slots that contain a page's article.

The wrapper separates template from data: its literals are removed, as are slots that mostly contain links across
pages. Ads and comments are data too, so they are detected by their markup or by falling outside the region that
holds most of the remaining text on the site's pages.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallylake.llm.html_tokens import (
    COMMENT_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT,
    Token,
)
from tallylake.llm.wrappers import Term, aligned, infer_wrapper

# A slot is a menu if its link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.7
# Fraction of an element's text that one child needs to be selected as the article: on a single page, averaged
# over the site's pages, or when the child includes the headline.
_PAGE_SHARE = 0.7
_SITE_SHARE = 0.5
_HEADED_SHARE = 0.25
# Fraction of a container's text that must be comments for it to be a comment section, and the maximum length
# of the author name that starts each comment.
_DISCUSSION_SHARE, _MAX_NAME_CHARS = 0.8, 40
# Captions that identify a container as boilerplate when its markup does not.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( \(\d+\))?:?|advertisement|sponsored|related (articles|posts)",
    re.IGNORECASE,
)


@dataclass(slots=True)
class _Content:
    """A token after boilerplate removal: its children (``parts``), character count (``weight``) and subtree ``tags``."""

    token: Token
    term: Term | None
    weight: int
    tags: set[str]
    parts: list["_Content"]

    @property
    def usual_weight(self) -> int:
        """The weight averaged with the slot's site-wide mean, so a long comment does not outweigh a short article."""
        return (
            (self.term.weight + self.weight) // 2
            if self.term and self.term.weight
            else self.weight
        )

    def walk(self) -> Iterator["_Content"]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.parts:
                stack += node.parts[::-1]

    def blocks(self) -> list[str]:
        return [node.token.text for node in self.walk() if node.token.tag == TEXT]


class TermWeight(NamedTuple):
    """A term's occurrence count (``fillings``) and total content characters. Terms are indexed in ``Term.walk`` order."""

    term: int
    fillings: int
    chars: int


def infer_site_wrapper(pages: list[Token]) -> Term:
    """Infer a wrapper from one site's pages and set the mean weight of each term that occurs more than once."""
    wrapper = infer_wrapper(pages)
    set_weights(wrapper, weights(wrapper, pages))
    return wrapper


def weights(wrapper: Term, pages: Iterable[Token]) -> list[TermWeight]:
    """Count each term's occurrences and characters across the pages, excluding literals and boilerplate."""
    occurrences, char_counts = Counter(), Counter()
    for page in pages:
        if root := _build_content_tree(page, wrapper, page.plain, frozenset()):
            for node in root.walk():
                occurrences[id(node.term)] += 1
                char_counts[id(node.term)] += node.weight
    term_ids = enumerate(map(id, wrapper.walk()))
    return [
        TermWeight(index, occurrences[term_id], char_counts[term_id])
        for index, term_id in term_ids
        if term_id in occurrences
    ]


def set_weights(wrapper: Term, totals: Iterable[TermWeight]) -> None:
    terms = list(wrapper.walk())
    for total in totals:
        if total.fillings > 1:
            terms[total.term].weight = total.chars // total.fillings


def extract_main_blocks(page: Token, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks in page order. Elements not in the wrapper are classified by their markup."""
    region = _build_content_tree(page, wrapper, page.plain, frozenset())
    if region is None:
        return []
    intro_blocks: list[str] = []
    while (index := _find_article_part(region)) is not None:
        intro_blocks = _extract_headline_and_lead(region.parts[:index]) or intro_blocks
        region = region.parts[index]
    return ([] if "h1" in region.tags else intro_blocks) + region.blocks()


def _extract_headline_and_lead(siblings: list[_Content]) -> list[str]:
    """Return the last headline in the siblings before the article body, plus the lead if the headline is not nested."""
    for index in reversed(range(len(siblings))):
        if siblings[index].token.tag == "h1":
            return [text for part in siblings[index:] for text in part.blocks()]
        if "h1" in siblings[index].tags:
            return [node for node in siblings[index].walk() if node.token.tag == "h1"][
                -1
            ].blocks()
    return []


def _build_content_tree(
    token: Token,
    term: Term | None,
    page_plain_chars: int,
    ancestor_tags: frozenset[str],
) -> _Content | None:
    if token.tag == TEXT:
        return (
            None
            if term and term.is_literal(token.text)
            else _Content(token, term, token.plain, {TEXT}, [])
        )
    if _is_boilerplate(token, page_plain_chars, ancestor_tags) or _is_menu(
        token, term, ancestor_tags
    ):
        return None
    ancestor_tags |= {token.tag}
    weight, tags, parts = 0, {token.tag}, []
    for child, child_term in zip(token.children, aligned(term, token)):
        if part := _build_content_tree(
            child, child_term, page_plain_chars, ancestor_tags
        ):
            weight += part.weight
            tags |= part.tags
            parts.append(part)
    return _Content(token, term, weight, tags, parts) if parts else None


def _is_boilerplate(
    token: Token, page_plain_chars: int, ancestor_tags: frozenset[str]
) -> bool:
    """Check for boilerplate, exempting an article's own header and forms or layout containers that wrap the page."""
    if (
        token.tag not in HEADING_TAGS
        and (token.tag == "header" or "header" in token.names)
        and not token.furniture
    ):
        article_markers = ancestor_tags & {"article", "main"} or token.names & {
            "article",
            "content",
            "entry",
            "post",
            "story",
        }
        return not article_markers and not (
            2 * token.plain > page_plain_chars
            and _contains_tag(token, {"article", "main"})
        )
    if not token.furniture and not (ancestor_tags and _has_boilerplate_caption(token)):
        return False
    landmarks = (
        {"h1", "main"}
        if token.names & COMMENT_WORDS or token.tag != "div"
        else {"h1", "main", "article"}
    )
    return not (2 * token.plain > page_plain_chars and _contains_tag(token, landmarks))


def _has_boilerplate_caption(container: Token) -> bool:
    if container.tag not in ("div", "section"):
        return False
    first_child = container.children[0]
    caption = (
        first_child.children[0]
        if first_child.tag in HEADING_TAGS - {"h1"}
        else first_child
    )
    return bool(
        _BOILERPLATE_CAPTION_PATTERN.fullmatch(caption.text)
    ) and not _contains_tag(container, {"h1", "main"})


def _is_menu(token: Token, term: Term | None, ancestor_tags: frozenset[str]) -> bool:
    """Check whether both the element and its slot are mostly links. Headings and body text elements are exempt."""
    if (
        not token.linked
        or not ancestor_tags
        or token.tag in HEADING_TAGS
        or token.tag in ("li", "td", "th", "tr")
    ):
        return False
    if token.tag == "p" and ancestor_tags & {"article", "main"}:
        return False
    mostly_links = all(
        node.linked > _MENU_LINK_DENSITY * (node.plain + node.linked)
        for node in (token, term or token)
    )
    return (
        mostly_links
        and not _contains_tag(token, {"h1", "main", "article"})
        and not _has_sentence(token)
    )


def _has_sentence(token: Token) -> bool:
    return (token.tag == "p" and token.plain > token.linked) or any(
        map(_has_sentence, token.children)
    )


def _contains_tag(token: Token, tags: set[str]) -> bool:
    return token.tag in tags or any(
        _contains_tag(child, tags) for child in token.children
    )


def _find_article_part(region: _Content) -> int | None:
    """Return the index of the child that contains the whole article, or None if the article spans several."""
    if region.token.tag == "article":
        return None
    parts = [
        part for part in region.parts if not _is_comment_section(part)
    ] or region.parts
    containers = [
        part
        for part in parts
        if part.token.tag != TEXT and part.token.tag not in PROSE_TAGS
    ]
    if not containers:
        return None
    with_landmark = [part for part in containers if part.tags & {"article", "main"}]
    with_headline = [
        part
        for part in with_landmark or containers
        if "h1" in part.tags and len(part.blocks()) > 1
    ]
    candidate, total_weight = _max_weight_part(
        with_headline or with_landmark or containers
    ), sum(part.usual_weight for part in parts)
    if not (with_landmark and with_headline):
        if candidate.usual_weight < _HEADED_SHARE * total_weight:
            candidate, with_landmark, with_headline = (
                _max_weight_part(containers),
                [],
                [],
            )
        siblings = [part for part in parts if part is not candidate]
        if any(
            part.token.tag in PROSE_TAGS - {"h1", "ul", "ol"}
            or _same_slot(part, candidate)
            for part in siblings
        ):
            return None
        threshold = (
            _SITE_SHARE if candidate.term and candidate.term.weight else _PAGE_SHARE
        )
        if (
            not with_landmark
            and not with_headline
            and candidate.usual_weight <= threshold * total_weight
        ):
            return None
    return next(index for index, part in enumerate(region.parts) if part is candidate)


def _is_comment_section(container: _Content) -> bool:
    """Check whether a container has no headline and is mostly sibling comments that each start with an author name."""

    def is_comment(part: _Content) -> bool:
        if part.token.tag not in ("div", "li") or len(part.parts) < 2:
            return False
        return part.parts[0].weight <= _MAX_NAME_CHARS and not part.tags & HEADING_TAGS

    if container.token.tag not in ("div", "section") or "h1" in container.tags:
        return False
    comment_lengths_per_node = (
        [part.weight for part in node.parts if is_comment(part)]
        for node in container.walk()
    )
    return any(
        len(lengths) > 1 and sum(lengths) > _DISCUSSION_SHARE * container.weight
        for lengths in comment_lengths_per_node
    )


def _max_weight_part(parts: list[_Content]) -> _Content:
    return max(parts, key=lambda part: part.usual_weight)


def _same_slot(first: _Content, second: _Content) -> bool:
    """Check whether two nodes are instances of the same repeated group, such as the sections of an article."""
    if first.term is not None and first.term is second.term:
        return True
    if (first.token.tag, first.token.names) != (second.token.tag, second.token.names):
        return False
    are_paragraphs = first.tags == second.tags == {"div", TEXT}
    both_have_prose = all(
        any(part.token.tag in PROSE_TAGS for part in node.parts)
        for node in (first, second)
    )
    return (
        are_paragraphs
        or first.token.tag in ("article", "section")
        or (bool(first.token.names) and both_have_prose)
    )
