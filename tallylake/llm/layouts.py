"""Layout clustering for sites with multiple templates.

An expression without alternation can only match dissimilar pages by making nearly everything optional, which makes
it uninformative. Pages are therefore clustered by outline first, and each cluster gets its own wrapper.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

from tallylake.llm.html_tokens import PROSE_TAGS, TEXT, Token, filter_class_names
from tallylake.llm.main_text import infer_site_wrapper
from tallylake.llm.wrappers import LITERAL_PAGES, Term

# Minimum Jaccard similarity between two pages' outlines for them to share a layout.
_LAYOUT_SIMILARITY_THRESHOLD = 0.4
_OUTLINE_DEPTH = 3
# Body text and the contents of these leaf elements vary with the article rather than the template.
_RUNNING_TEXT = PROSE_TAGS - {"h1"} | {TEXT}
_LEAVES = ("article", "table")


class Layouts:
    """An index of representative outlines, one per layout, with layout ids starting at 1."""

    def __init__(self, outlines: Iterable[Iterable[str]] = ()):
        self.outlines: dict[int, frozenset[str]] = {}
        self._holders: dict[str, list[int]] = defaultdict(list)
        for outline in outlines:
            self.add(frozenset(outline))

    def add(self, outline: frozenset[str]) -> int:
        layout_id = len(self.outlines) + 1
        self.outlines[layout_id] = outline
        for path in outline or [""]:
            self._holders[path].append(layout_id)
        return layout_id

    def number_of(self, outline: frozenset[str]) -> int:
        """Return the id of the most similar layout, or 0 if none meets the similarity threshold.

        Candidates are found by prefix filtering: any match must contain one of the outline's rarer paths.
        """
        posting_lists = sorted(
            (self._holders.get(path, ()) for path in outline or [""]), key=len
        )
        candidates = sorted(
            set().union(
                *posting_lists[
                    : int((1 - _LAYOUT_SIMILARITY_THRESHOLD) * len(posting_lists)) + 1
                ]
            )
        )
        best_id = max(
            candidates,
            key=lambda layout_id: _jaccard_similarity(
                outline, self.outlines[layout_id]
            ),
            default=0,
        )
        return (
            best_id
            if best_id
            and _jaccard_similarity(outline, self.outlines[best_id])
            >= _LAYOUT_SIMILARITY_THRESHOLD
            else 0
        )


def find_frequent_layouts(
    outline_counts: Mapping[frozenset[str], int],
) -> list[list[str]]:
    """Return the outlines of the layouts that need their own wrapper, given a site's page count per outline.

    A layout is frequent if it has enough pages to distinguish literals from slots. The result is empty for a site
    with a single layout.
    """
    layouts, page_counts = Layouts(), Counter()
    for outline in sorted(
        outline_counts, key=lambda outline: (-outline_counts[outline], sorted(outline))
    ):
        if not layouts.number_of(outline):
            layouts.add(outline)
    for outline, count in outline_counts.items():
        page_counts[layouts.number_of(outline)] += count
    total = page_counts.total()
    return [
        sorted(outline)
        for layout_id, outline in layouts.outlines.items()
        if LITERAL_PAGES <= page_counts[layout_id] < total
    ]


def infer_layout_wrappers(pages: list[Token]) -> list[Term]:
    """Return the site-wide wrapper, followed by one wrapper per frequent layout with its outline in ``traits``."""
    outlines = [extract_outline(page) for page in pages]
    layouts = Layouts(find_frequent_layouts(Counter(outlines)))
    page_layout_ids = [layouts.number_of(outline) for outline in outlines]
    wrappers = [infer_site_wrapper(pages)]
    for layout_id, outline in layouts.outlines.items():
        wrappers.append(
            infer_site_wrapper(
                [
                    page
                    for page, page_layout_id in zip(pages, page_layout_ids)
                    if page_layout_id == layout_id
                ]
            )
        )
        wrappers[-1].traits = sorted(outline)
    return wrappers


def select_wrapper(page: Token, wrappers: list[Term]) -> Term | None:
    """Select the wrapper for the page's layout from the output of ``infer_layout_wrappers``.

    Falls back to the site-wide wrapper, or returns None if ``wrappers`` is empty.
    """
    if len(wrappers) < 2:
        return next(iter(wrappers), None)
    return wrappers[
        Layouts(wrapper.traits for wrapper in wrappers[1:]).number_of(
            extract_outline(page)
        )
    ]


def extract_outline(
    element: Token, path: str = "", depth: int = _OUTLINE_DEPTH
) -> frozenset[str]:
    """Return the tag and class paths to a page's outer containers and its headline."""
    paths = set()
    for child in element.children:
        if child.tag not in _RUNNING_TEXT:
            paths.add(
                child_path := f"{path}>{child.tag}{''.join(sorted(filter_class_names(child.names)))}"
            )
            if depth > 1 and child.tag not in _LEAVES:
                paths |= extract_outline(child, child_path, depth - 1)
    return frozenset(paths)


def _jaccard_similarity(first: frozenset[str], second: frozenset[str]) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0
