"""Vocabulary that maps question phrases to metric request fragments.

Most phrases come from the datasets' column names, labels and synonyms, and from the logs' documented
values. The idioms below add business rules that prevent plausible but incorrect interpretations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

from tallylake.datasets.agent_hours import AGENT_HOURS
from tallylake.datasets.api_audit import API_AUDIT
from tallylake.datasets.chat import CHAT_ACTIVITY_LATEST_RATING
from tallylake.datasets.index_storage import INDEX_STORAGE
from tallylake.datasets.kb_sync import KB_SYNC
from tallylake.datasets.spec import Dataset, Field
from tallylake.functions.calls import NO_ERROR
from tallylake.plans.metrics import Measure
from tallylake.schemas.logs import LOG_SCHEMAS

Phrase = tuple[str, ...]

# API operation names are PascalCase, e.g. DeleteDashboard.
OPERATION_NAME_PATTERN = r"(?:[A-Z][a-z]{2,})(?:[A-Z]+[a-z]+)+"


def words(text: str) -> Phrase:
    """Tokenise text: lowercase it, drop articles, strip plural suffixes and replace commas with "and".

    Double-quoted text and API operation names are preserved verbatim.
    """
    tokens = re.findall(
        r'"[^"]*"|[^\W_]+|[,%<>=]', text.replace("n't ", " not ").replace("'s ", " ")
    )
    return tuple(
        _stem(token)
        for token in tokens
        if token.lower() not in ("a", "an", "the", "any")
    )


def _stem(token: str) -> str:
    if token[0] == '"' or re.fullmatch(OPERATION_NAME_PATTERN, token):
        return token
    return "and" if token == "," else re.sub(r"(?<=ss)es$|(?<!s)s$", "", token.lower())


# Words that can be ignored without changing the answer to a question.
STOP_WORDS = {
    (word,)
    for word in words(
        "all altogether and are ask asked at be been by can consume consumed count current currently did do does each "
        "for from get give got had has have how in is it list made make many me most much now number of on our "
        "overall overview people per please show something sum take tell that there to top total us use used using "
        "was we were what which with"
    )
}


@dataclass(frozen=True)
class RequestFragment:
    """A partial metric request derived from a phrase. ``where`` and ``unless`` hold (column, value) pairs."""

    measures: tuple[str | Measure, ...] = ()
    by: tuple[str, ...] = ()
    where: tuple[tuple[str, str], ...] = ()
    unless: tuple[tuple[str, str], ...] = ()

    def __add__(self, other: RequestFragment) -> RequestFragment:
        return RequestFragment(
            self.measures + other.measures,
            self.by + other.by,
            self.where + other.where,
            self.unless + other.unless,
        )


@dataclass(frozen=True)
class Subject:
    """A dataset and the vocabulary used to parse questions about it.

    Attributes:
        headline: the measures shown in an overview. The first is the default if a question specifies none.
        row_count: the measure that is 1 in every row. It cannot be averaged, and other measures refine it.
        named_by_spelling: the column to filter on when a token matches ``OPERATION_NAME_PATTERN``.
        misleading: synonyms to exclude because they usually mean something else in a question.
        is_current_state: whether the dataset is a current snapshot, to which period and grain do not apply.
    """

    dataset: Dataset
    headline: tuple[str | Measure, ...]
    idioms: dict[str, RequestFragment] = field(default_factory=dict)
    row_count: str | None = None
    named_by_spelling: str | None = None
    misleading: tuple[str, ...] = ()
    is_current_state: bool = False

    @cached_property
    def dimensions(self) -> dict[Phrase, str]:
        """Map phrases to dimension column names."""
        return {
            phrase: column.name
            for phrase, column in self._column_phrases()
            if not column.is_measure
        }

    @cached_property
    def meanings(self) -> dict[Phrase, RequestFragment]:
        """Map phrases to request fragments. Idioms override measures, which override column values."""
        schemas = [
            LOG_SCHEMAS[table] for table in self.dataset.tables if table in LOG_SCHEMAS
        ]
        column_values = [
            (f.column, value)
            for schema in schemas
            for f in schema.fields
            for value in f.values
        ]
        return {
            **{
                words(value): RequestFragment(where=((column, value),))
                for column, value in column_values
            },
            **{
                phrase: RequestFragment((column.name,))
                for phrase, column in self._column_phrases()
                if column.is_measure
            },
            **{words(idiom): fragment for idiom, fragment in self.idioms.items()},
        }

    def _column_phrases(self) -> list[tuple[Phrase, Field]]:
        visible_fields = [
            f
            for f in self.dataset.fields
            if not f.hidden and f.name != self.dataset.date_column
        ]
        terms = [
            (term, column)
            for column in visible_fields
            for term in (column.name, column.label, *column.synonyms)
        ]
        return [
            (words(term), column)
            for term, column in terms
            if term not in self.misleading
        ]


ACTIVE_USERS = Measure("user_name", "distinct_count")

# Unrated answers are reported as a separate group, never counted as negative feedback.
_SATISFACTION = RequestFragment(("turns",), by=("feedback_type",))
_OVERAGE = RequestFragment(("overage_hours",))
_SEARCHABLE = RequestFragment(("documents_available",))
_NOT_SEARCHABLE = RequestFragment(("documents_unavailable",))
_SYNC_FAILURES = RequestFragment(
    ("documents",),
    by=("error_type", "error_mitigation"),
    where=(("document_status", "FAILED"), ("document_status", "SKIPPED")),
)
_CHANGES = RequestFragment(("api_calls",), unless=(("operation_kind", "Read"),))
_FAILED_CALLS = RequestFragment(("failed_calls",), unless=(("error_code", NO_ERROR),))


def _value_filter_phrases(
    column: str, value: str, phrases: str
) -> dict[str, RequestFragment]:
    """Map each comma-separated phrase to the filter ``column = value``."""
    return dict.fromkeys(phrases.split(","), RequestFragment(where=((column, value),)))


SUBJECTS = (
    Subject(
        CHAT_ACTIVITY_LATEST_RATING,
        headline=("turns", ACTIVE_USERS, "failed"),
        idioms={
            "satisfaction": _SATISFACTION,
            "satisfied": _SATISFACTION,
            "adoption": RequestFragment(("turns", ACTIVE_USERS)),
            "quality": RequestFragment(
                ("succeeded", "failed", "rated_useful", "rated_not_useful")
            ),
            "answers failed": RequestFragment(("failed",)),
            "chat errors": RequestFragment(("failed",)),
            "failed": RequestFragment(("failed",)),
            "not useful": RequestFragment(("rated_not_useful",)),
            "answers": RequestFragment(("turns",)),
            **dict.fromkeys(("ratings", "votes"), RequestFragment(("was_rated",))),
            **_value_filter_phrases("feedback_type", "Not rated", "not rated, unrated"),
            **_value_filter_phrases("status_code", "request_blocked", "blocked"),
            **_value_filter_phrases(
                "status_code", "no_answer_found", "no answer, unanswered"
            ),
            **_value_filter_phrases(
                "had_attachment", "Yes", "attachment, had attachment, file upload"
            ),
            **_value_filter_phrases(
                "answer_cited_sources",
                "Yes",
                "cited, cited sources, answers cited sources, cite sources",
            ),
            **_value_filter_phrases(
                "answer_cited_sources", "Yes", "citation, grounded"
            ),
        },
        row_count="turns",
    ),
    Subject(
        AGENT_HOURS,
        headline=("usage_hours", "overage_hours"),
        idioms={"billable": _OVERAGE, "billable overage": _OVERAGE, "spend": _OVERAGE},
    ),
    Subject(INDEX_STORAGE, headline=("megabytes_consumed",), is_current_state=True),
    Subject(
        KB_SYNC,
        headline=("documents", "documents_unavailable"),
        idioms={
            "searchable": _SEARCHABLE,
            "documents are searchable": _SEARCHABLE,
            "not searchable": _NOT_SEARCHABLE,
            "documents are not searchable": _NOT_SEARCHABLE,
            "failed to sync": _SYNC_FAILURES,
            "fail to sync": _SYNC_FAILURES,
            "sync errors": _SYNC_FAILURES,
            "sync failures": _SYNC_FAILURES,
            **_value_filter_phrases("document_status", "FAILED", "failed"),
            **_value_filter_phrases("document_status", "SKIPPED", "skipped"),
        },
        row_count="documents",
    ),
    Subject(
        API_AUDIT,
        headline=("api_calls", "failed_calls"),
        idioms={
            "changes": _CHANGES,
            "changed": _CHANGES,
            "denied": _FAILED_CALLS,
            "failed": _FAILED_CALLS,
            **_value_filter_phrases("operation_kind", "Read", "reads"),
            **_value_filter_phrases("operation_kind", "Create", "created"),
            **_value_filter_phrases("operation_kind", "Update", "updated"),
            **_value_filter_phrases("operation_kind", "Delete", "deleted"),
            **_value_filter_phrases("is_read_only", "Yes", "read only, readonly"),
            **_value_filter_phrases(
                "error_code", NO_ERROR, "no errors, without errors, succeeded"
            ),
        },
        row_count="api_calls",
        named_by_spelling="event_name",
        misleading=("agent",),
    ),
)
