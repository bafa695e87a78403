"""Answer free-text questions by matching them against the semantic layer's vocabulary.

No grammar or language model is used: a question is routed to the dataset whose names, synonyms and values
match best, then converted to a metric request. Every token must be matched or be a stop word. A question
with an unmatched token, such as a name, a date or a negation, is rejected rather than answered with that
token ignored. Every answer includes how the question was interpreted and the date range it covers.
"""

import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from tallylake import defaults
from tallylake.datasets.registry import get_dataset
from tallylake.operators.frames import union_all
from tallylake.periods import Period, as_utc
from tallylake.plans.metrics import Measure, MetricRequest, aggregate, compute_metric
from tallylake.plans.time_phrases import extract_grain, extract_period
from tallylake.plans.vocabulary import (
    ACTIVE_USERS,
    STOP_WORDS,
    OPERATION_NAME_PATTERN,
    SUBJECTS,
    RequestFragment,
    Phrase,
    Subject,
    words,
)
from tallylake.sources.lake import Lake

STANDING_QUESTIONS = (
    "How many active users and questions did we have per day in the last 7 days?",
    "What was the satisfaction with answers in December 2025?",
    "What did research cost last month, by plan?",
    "How much storage is used per source type?",
    "How many documents failed to sync last week, and what is the suggested fix?",
    "Which operations were denied between 2025-12-01 and 2025-12-07?",
)

# Keywords that signal a group-by or a distinct count when they precede a dimension.
_GROUPING_CUES = {"by", "per", "each", "which", "what", "top"}
_COUNTING_CUES = {"many", "active", "distinct", "unique", "different"}
_AGGREGATION_CUES = {"average", "minimum", "maximum"}
_NEGATIONS = {("no",), ("not",), ("never",), ("without",), ("except",), ("excluding",)}
_TOP_N_PATTERN = re.compile(r"\btop (\d+)\b", re.IGNORECASE)
_OVERVIEW_PATTERN = re.compile(r"\b(system )?health overview\b", re.IGNORECASE)


def natural_language_answer(
    spark: SparkSession,
    lake_dir: str,
    questions: Sequence[str] = STANDING_QUESTIONS,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Answer questions on usage, quality, cost, storage, sync or audit, one row per metric value, largest first.

    ``answer`` is the value formatted as a sentence and ``reading`` describes the parsed request. ``day`` and
    ``breakdown`` identify the group, and ``range_start`` and ``range_end`` give the date range covered.
    """
    lake = Lake(spark, lake_dir)
    # At exactly midnight, "today" refers to the day that just ended.
    today = (as_utc(as_of) - timedelta.resolution).date()
    answer_dfs = []
    for index, question in enumerate(questions):
        requests = parse_question(question, today)
        if len(requests) > 1:
            # For an overview, skip datasets with missing tables.
            requests = [
                r for r in requests if not get_dataset(r.dataset).missing_tables(lake)
            ] or requests
        question_columns = [lit(index).alias("number"), lit(question).alias("question")]
        answer_dfs += [
            _compute_answer_rows(lake, request).select(*question_columns, "*")
            for request in requests
        ]
    return (
        union_all(answer_dfs)
        .orderBy("number", "measure", "day", desc("value"), "breakdown")
        .drop("number")
    )


def parse_question(question: str, today: date) -> list[MetricRequest]:
    """Parse a question into a single metric request, or one per subject for an overview."""
    period, remainder = extract_period(question, today)
    grain, remainder = extract_grain(remainder)
    top_n = int(match[1]) if (match := _TOP_N_PATTERN.search(remainder)) else None
    tokens = words(
        _OVERVIEW_PATTERN.sub("overview", _TOP_N_PATTERN.sub("top", remainder, count=1))
    )
    candidates = [_interpret_for_subject(subject, tokens) for subject in SUBJECTS]
    best = [c for c in candidates if c.rank == max(other.rank for other in candidates)]

    if any(phrase in _NEGATIONS for phrase in best[0].unused):
        raise ValueError(
            f"Cannot tell what {question!r} excludes. Put a value right after the negation."
        )
    if best[0].unused:
        unmatched = ", ".join(repr(" ".join(phrase)) for phrase in best[0].unused)
        raise ValueError(
            f'Cannot tell what to do with {unmatched} in {question!r}. Write a name as in: user "ann".'
        )
    if "overview" in tokens:
        best = [
            c._replace(meaning=RequestFragment(c.subject.headline) + c.meaning)
            for c in best
        ]
    elif len(best) > 1:
        choices = ", ".join(c.subject.dataset.name for c in best)
        raise ValueError(
            f"Cannot tell what {question!r} is about. It could be: {choices}."
        )
    elif best[0].subject.is_current_state and (
        grain or period not in (None, Period(today, today))
    ):
        raise ValueError(
            f"Cannot tell the answer to {question!r}: {best[0].subject.dataset.name} has no history."
        )
    return [_build_request(c.subject, c.meaning, period, grain, top_n) for c in best]


class _Interpretation(NamedTuple):
    """A candidate parse of a question for one subject, with its match score and unmatched phrases."""

    subject: Subject
    meaning: RequestFragment
    score: int
    unused: list[Phrase]

    @property
    def rank(self) -> tuple[bool, int]:
        return not self.unused, self.score


def _interpret_for_subject(subject: Subject, tokens: Phrase) -> _Interpretation:
    phrases = _split_into_phrases(subject, tokens)
    parsed, score, in_group_by, consumed = RequestFragment(), 0, False, set()
    current_measures, measure_group_count = (), 0
    for i, (prev_phrase, phrase, next_phrase) in enumerate(
        zip([("",), *phrases], phrases, [*phrases[1:], ("",)])
    ):
        dimension = subject.dimensions.get(phrase)
        in_group_by = (
            in_group_by
            or prev_phrase[-1] in _GROUPING_CUES
            or phrase in (("who",), ("why",))
        )
        fragment, consumed_offsets = _resolve_phrase(
            subject, prev_phrase, phrase, next_phrase, in_group_by
        )
        if (
            fragment.measures
            and current_measures
            and fragment.measures != current_measures
        ):
            # Unless separated by "and", one measure refines the other. Only a row count can be refined.
            if current_measures == (subject.row_count,):
                parsed = replace(parsed, measures=parsed.measures[:-1])
            elif fragment.measures == (subject.row_count,):
                fragment = replace(fragment, measures=current_measures)
            else:
                fragment = RequestFragment()
        if fragment != RequestFragment():
            consumed |= {i + offset for offset in (0, *consumed_offsets)}
            # A measure is a stronger signal of the subject than a dimension or a value.
            score += len(phrase) * (2 if fragment.measures else 1)
            # Several datasets have a user column; prefer chat, which defines active users.
            score += (
                ACTIVE_USERS in fragment.measures and ACTIVE_USERS in subject.headline
            )
        parsed += fragment
        measure_group_count += bool(fragment.measures and not current_measures)
        current_measures = (
            () if phrase == ("and",) else fragment.measures or current_measures
        )
        in_group_by = in_group_by and (dimension is not None or phrase == ("and",))
    unmatched = [
        phrase
        for i, phrase in enumerate(phrases)
        if i not in consumed and phrase not in STOP_WORDS
    ]
    unmatched = [
        phrase
        for phrase in unmatched
        if subject.dimensions.get(phrase) not in parsed.by
    ]
    return _Interpretation(
        subject,
        parsed,
        score,
        unmatched
        + _find_unsupported_phrases(subject, tokens, parsed, measure_group_count),
    )


def _find_unsupported_phrases(
    subject: Subject, tokens: Phrase, parsed: RequestFragment, measure_group_count: int
) -> list[Phrase]:
    """Return stop words that, in this question, imply something the request would not compute."""
    is_compound = tokens.count("how") > 1 or (
        measure_group_count > 1 and subject.row_count in parsed.measures
    )
    # Filters apply to every measure in a request, but a compound question may intend them for only one part.
    if is_compound and (parsed.where or parsed.unless):
        return [("and",)]
    return (
        [("many",)]
        if "many" in tokens and not parsed.measures and not subject.row_count
        else []
    )


def _resolve_phrase(
    subject: Subject,
    prev_phrase: Phrase,
    phrase: Phrase,
    next_phrase: Phrase,
    in_group_by: bool,
) -> tuple[RequestFragment, list[int]]:
    """Resolve a phrase in context, returning its fragment and the offsets (-1, 1) of adjacent phrases consumed."""
    dimension, fragment, offsets = (
        subject.dimensions.get(phrase),
        subject.meanings.get(phrase, RequestFragment()),
        [],
    )
    if dimension and next_phrase[0].startswith('"'):
        fragment, offsets = RequestFragment(
            where=((dimension, next_phrase[0][1:-1]),)
        ), [1]
    elif dimension and in_group_by:
        fragment = RequestFragment(by=(dimension,))
    elif (
        dimension
        and prev_phrase[-1] in _COUNTING_CUES
        and phrase not in subject.meanings
    ):
        fragment, offsets = RequestFragment((Measure(dimension, "distinct_count"),)), [
            -1
        ]
    elif subject.named_by_spelling and re.fullmatch(OPERATION_NAME_PATTERN, phrase[0]):
        fragment = RequestFragment(where=((subject.named_by_spelling, phrase[0]),))

    is_quantity = fragment.measures and all(
        isinstance(m, str) and m != subject.row_count for m in fragment.measures
    )
    if prev_phrase[-1] in _AGGREGATION_CUES and is_quantity:
        return replace(
            fragment,
            measures=tuple(
                Measure(name, prev_phrase[-1]) for name in fragment.measures
            ),
        ), [-1]
    if prev_phrase in _NEGATIONS and fragment.where:
        return RequestFragment(unless=fragment.where), [-1, *offsets]
    return fragment, offsets


def _split_into_phrases(subject: Subject, tokens: Phrase) -> list[Phrase]:
    """Split tokens into the subject's phrases by greedy longest match. Unknown tokens become one-word phrases."""
    phrases = []
    while tokens:
        prefixes = [tokens[:length] for length in range(len(tokens), 0, -1)]
        phrases.append(
            next(
                (
                    p
                    for p in prefixes
                    if p in subject.dimensions or p in subject.meanings
                ),
                tokens[:1],
            )
        )
        tokens = tokens[len(phrases[-1]) :]
    return phrases


def _build_request(
    subject: Subject,
    parsed: RequestFragment,
    period: Period | None,
    grain: str | None,
    top_n: int | None,
) -> MetricRequest:
    def group_values_by_column(
        pairs: tuple[tuple[str, str], ...],
    ) -> dict[str, list[str]]:
        return {
            column: sorted({value for other, value in pairs if other == column})
            for column, _ in pairs
        }

    return MetricRequest(
        dataset=subject.dataset.name,
        measures=list(dict.fromkeys(parsed.measures or subject.headline[:1])),
        by=list(dict.fromkeys(parsed.by)),
        where=group_values_by_column(parsed.where),
        unless=group_values_by_column(parsed.unless),
        period=None if subject.is_current_state else period,
        grain=None if subject.is_current_state else grain,
        top=top_n,
    )


def describe_request(request: MetricRequest) -> str:
    """Describe a request returned by ``parse_question``, using column labels."""
    dataset = get_dataset(request.dataset)
    clauses = [
        ", ".join(aggregate(dataset, measure).label for measure in request.measures)
    ]
    if request.by:
        clauses.append(
            f"by {', '.join(dataset.labels[column] for column in request.by)}"
        )
    for keyword, conditions in (("where", request.where), ("unless", request.unless)):
        clauses += [
            f"{keyword} {dataset.labels[c]} is {' or '.join(values)}"
            for c, values in conditions.items()
        ]
    if request.top:
        clauses.append(f"(top {request.top})")
    return f"{dataset.name}: {' '.join(clauses)}"


def _compute_answer_rows(lake: Lake, request: MetricRequest) -> DataFrame:
    """Run a request and unpivot its measures into the common answer schema."""
    dataset = get_dataset(request.dataset)
    measures = [aggregate(dataset, measure) for measure in request.measures]
    stack_args = ", ".join(
        f"'{measure.label}', double({measure.name})" for measure in measures
    )
    breakdown_args = "".join(
        f", '{dataset.labels[column]}: ' || coalesce({column}, '(none)')"
        for column in request.by
    )
    metrics_df = compute_metric(lake, request).selectExpr(
        "range_start",
        "range_end",
        f"date({request.grain or 'null'}) as day",
        f"nullif(concat_ws('; '{breakdown_args}), '') as breakdown",
        f"stack({len(measures)}, {stack_args}) as (measure, value)",
    )
    answer_sql = f"""concat(
        measure,
        coalesce(' [' || breakdown || ']', ''),
        coalesce(' for the {request.grain} of ' || string(day), ''),
        ': ', coalesce(format_number(value, '#,##0.##'), 'nothing logged'),
        coalesce(' (range used: ' || string(range_start) || ' to ' || string(range_end) || ' UTC)', ''))"""
    return metrics_df.select(
        expr(answer_sql).alias("answer"),
        lit(describe_request(request)).alias("reading"),
        "*",
    )
