"""Test metric requests and natural language questions."""

from datetime import date

import pytest

from tallylake import Lake, Period
from tallylake.datasets.agent_hours import AGENT_HOURS
from tallylake.plans.metrics import (
    Measure,
    MetricRequest,
    compute_metric,
    resolve_field,
)
from tallylake.plans.questions import (
    STANDING_QUESTIONS,
    parse_question,
    natural_language_answer,
    describe_request,
)
from tallylake.plans.time_phrases import extract_period
from tallylake.reports.cost import overage_by_user
from tests.support import (
    parse_timestamp,
    make_log_row,
    collect_rows,
    make_api_event,
    collect_sorted_values,
)

TODAY = date(2026, 1, 7)


@pytest.fixture
def lake(make_lake) -> Lake:
    return make_lake(
        agent_hours_logs=[
            make_log_row(
                "2025-12-01",
                user_arn="x/ann",
                usage_group="Extra",
                usage_hours=1.0,
                reporting_service="FLOW",
            ),
            make_log_row(
                "2025-12-07", user_arn="x/ann", usage_group="Included", usage_hours=5.0
            ),
            make_log_row(
                "2025-12-08",
                user_arn="x/bob",
                usage_group="Extra",
                usage_hours=1200.0,
                reporting_service="FLOW",
            ),
            make_log_row("2025-12-09", user_arn="x/bob", usage_group="Extra"),
        ]
    )


@pytest.mark.parametrize(
    "term", ["overage_hours", "Billable Overage Hours", "cost", "  Extra   HOURS "]
)
def test_resolves_names_labels_and_synonyms(term):
    assert resolve_field(AGENT_HOURS, term).name == "overage_hours"


@pytest.mark.parametrize(
    ("asked", "message"),
    [
        (
            MetricRequest("hours", ["cost"]),
            "Unknown dataset 'hours'. Available: chat_activity",
        ),
        (
            MetricRequest("agent_hours", ["money"]),
            "Unknown term 'money'.*Billable Overage Hours",
        ),
        (
            MetricRequest("agent_hours", ["overage"]),
            "ambiguous: Entitlement or Billable Overage Hours",
        ),
        (MetricRequest("agent_hours", ["user"]), "needs one of these aggregations"),
        (
            MetricRequest("agent_hours", [Measure("resource", "sum")]),
            "is an identifier",
        ),
        (
            MetricRequest("chat_activity", [Measure("conversation", "average")]),
            "is an identifier",
        ),
        (MetricRequest("agent_hours", ["cost"], by=["hours"]), "no dimension"),
        (MetricRequest("api_audit", ["calls"], by=["event_id"]), "hidden"),
    ],
)
def test_rejects_invalid_request(spark, odd_lake, asked, message):
    with pytest.raises(ValueError, match=message):
        compute_metric(Lake(spark, odd_lake), asked)


def test_computes_all_aggregations_over_full_date_range(lake):
    measures = [
        Measure("hours", aggregation)
        for aggregation in (None, "average", "minimum", "maximum", "count")
    ]
    metrics_df = compute_metric(
        lake,
        MetricRequest(
            "agent_hours", [*measures, Measure("who", "distinct_count")], grain=None
        ),
    )
    assert collect_rows(metrics_df) == [
        (1206.0, 402.0, 1.0, 1200.0, 3, 2, date(2025, 12, 1), date(2025, 12, 9))
    ]


def test_active_users_and_conversations_are_distinct_counts(make_lake):
    turns = [
        make_log_row(user_arn="x/ann", conversation_id=conversation_id)
        for conversation_id in "aab"
    ]
    request = MetricRequest(
        "chat_activity", ["active users", "Conversations", "questions"], grain=None
    )
    metrics_df = compute_metric(make_lake(chat_logs=turns, feedback_logs=[]), request)
    assert collect_rows(metrics_df, "active_users", "conversations", "turns") == [
        (1, 2, 3)
    ]


def test_weeks_start_on_monday(lake):
    metrics_df = compute_metric(
        lake, MetricRequest("agent_hours", ["hours"], grain="week")
    )
    assert dict(collect_rows(metrics_df, "week", "usage_hours")) == {
        date(2025, 12, 1): 6.0,
        date(2025, 12, 8): 1200.0,
    }


def test_exclusion_filter_keeps_null_values(lake):
    metrics_df = compute_metric(
        lake,
        MetricRequest("agent_hours", ["hours"], unless={"surface": "FLOW"}, grain=None),
    )
    assert collect_sorted_values(metrics_df, "usage_hours") == [5.0]


def test_total_index_size_is_not_summed(make_lake):
    lake = make_lake(
        index_usage_logs=[
            make_log_row(source_arn=arn, consumed_index_size=9) for arn in "ab"
        ]
    )
    assert collect_sorted_values(
        compute_metric(lake, MetricRequest("index_storage", ["index size"])),
        "total_index_bytes",
    ) == [9]


@pytest.mark.parametrize(
    ("phrase", "first", "last"),
    [
        ("today", "2026-01-07", "2026-01-07"),
        ("yesterday", "2026-01-06", "2026-01-06"),
        ("in the last 7 days", "2026-01-01", "2026-01-07"),
        ("last week", "2025-12-29", "2026-01-04"),
        ("this week", "2026-01-05", "2026-01-07"),
        ("last month", "2025-12-01", "2025-12-31"),
        ("in November", "2025-11-01", "2025-11-30"),
        ("during February 2024", "2024-02-01", "2024-02-29"),
        ("last year", "2025-01-01", "2025-12-31"),
        ("in the past week", "2026-01-01", "2026-01-07"),
        ("in Dec 2025", "2025-12-01", "2025-12-31"),
        ("since December", "2025-12-01", "2026-01-07"),
        ("after 2026-01-02", "2026-01-03", "2026-01-07"),
        ("before 2025-12-01", "1970-01-01", "2025-11-30"),
        ("between November and December", "2025-11-01", "2025-12-31"),
        ("in 2025", "2025-01-01", "2025-12-31"),
        ("since 2025-12-24", "2025-12-24", "2026-01-07"),
        ("from 2025-12-01 to 2025-12-03", "2025-12-01", "2025-12-03"),
    ],
)
def test_extracts_period_from_time_phrase(phrase, first, last):
    period, _ = extract_period(f"What happened {phrase}?", TODAY)
    assert period == Period(date.fromisoformat(first), date.fromisoformat(last))


@pytest.mark.parametrize(
    ("question", "reading"),
    [
        ("How many chat errors last week?", "Failed Answers"),
        ("How many active users did we have?", "Active Users"),
        ("How many conversations were there per role?", "Conversations by User Role"),
        ("Are people satisfied?", "Chat Turns by Feedback"),
        ("Which agents get the most thumbs down?", "Rated Not Useful by Agent"),
        ("Why were answers unhelpful?", "Rated Not Useful by Feedback Reason"),
        ('How many questions did user "Ann" ask?', "Chat Turns where User is Ann"),
        (
            "What did automation cost?",
            "Billable Overage Hours where Surface is AUTOMATION",
        ),
        (
            "Which users had the most agent hours and billable overage?",
            "Agent Hours, Billable Overage Hours by User",
        ),
        ("Top 5 users by cost", "Billable Overage Hours by User (top 5)"),
        ("Hours by surface and plan", "Agent Hours by Surface, Subscription"),
        ("How much storage does each knowledge base use?", "Bytes Consumed by Source"),
        (
            "How many documents are not searchable per knowledge base?",
            "Documents Not Indexed by Knowledge Base",
        ),
        (
            "Which knowledge base documents failed to sync?",
            "Documents by Knowledge Base, Document, Error Type, Suggested Fix"
            " where Document Status is FAILED or SKIPPED",
        ),
        (
            "Who changed something yesterday?",
            "API Calls by Actor unless Operation Kind is Read",
        ),
        ("Average hours per user", "Agent Hours (average) by User"),
        (
            "Which callers deleted something?",
            "API Calls by Actor where Operation Kind is Delete",
        ),
        (
            "How many documents were deleted?",
            "Documents where Document Status is DELETED",
        ),
        (
            "How many documents were skipped?",
            "Documents where Document Status is SKIPPED",
        ),
        ("How many ratings were there?", "Rated Answers"),
        (
            "Hours per user, excluding research",
            "Agent Hours by User unless Surface is RESEARCH",
        ),
        (
            'Calls without reads, except actor "bot"',
            "API Calls unless Operation Kind is Read unless Actor is bot",
        ),
        (
            "Which callers were denied?",
            "Failed Calls by Actor unless Error Code is None",
        ),
    ],
)
def test_parses_question_into_metric_request(question, reading):
    [request] = parse_question(question, TODAY)
    assert describe_request(request) == f"{request.dataset}: {reading}"


@pytest.mark.parametrize(
    "question",
    [
        "Will it rain tomorrow?",
        "Average questions per role",
        "How many questions did alice ask?",
        "How many agents were created last week?",
        "How many questions last Tuesday?",
        "How many questions on 12/01/2025?",
        "How many questions had a role?",
        "Which users had the fewest questions?",
        "How many conversations had failures?",
        "How much storage was used in November?",
        "How many questions were blocked, and how many had an attachment?",
        "How many calls and denied calls were there?",
        "How many spaces are there?",
    ],
)
def test_rejects_question_that_cannot_be_fully_parsed(question):
    with pytest.raises(ValueError, match="Cannot tell"):
        parse_question(question, TODAY)


def test_questions_with_filters_return_filtered_value_and_date_range(spark, make_lake):
    lake = make_lake(
        chat_logs=[
            make_log_row(
                "2025-11-30",
                status_code="request_blocked",
                file_attachment='[{"type":"pdf"}]',
            ),
            make_log_row(
                "2025-12-01",
                status_code="no_answer_found",
                file_attachment="[]",
                cited_resource='[{"id":"a"}]',
            ),
            *[
                make_log_row(
                    "2025-12-31", status_code="success", cited_resource='[{"id":"a"}]'
                )
            ]
            * 2,
            *[
                make_log_row(
                    "2026-01-01",
                    status_code="success",
                    file_attachment='[{"type":"csv"}]',
                )
            ]
            * 4,
        ],
        feedback_logs=[],
        api_events=[
            *[make_api_event("read")] * 3,
            make_api_event("denied read", error_code="AccessDenied"),
            make_api_event("deletion", event_name="DeleteDashboard", is_read_only="No"),
            make_api_event(
                "other deletion", event_name="DeleteAgent", is_read_only="No"
            ),
        ],
    )
    chat_date_range = ("2025-11-30", "2026-01-01")
    api_date_range = ("2025-12-01", "2025-12-01")
    expected = [
        ("How many questions had an attachment?", 5, *chat_date_range),
        ("How many questions had no attachment?", 3, *chat_date_range),
        ("How many questions were blocked?", 1, *chat_date_range),
        ("How many questions failed?", 2, *chat_date_range),
        ("How many answers cited sources?", 3, *chat_date_range),
        ("How many read only calls were there?", 2, *api_date_range),
        ("How many calls had no errors?", 3, *api_date_range),
        ("How many DeleteDashboard calls?", 1, *api_date_range),
        ("How many questions in the past week?", 4, "2026-01-01", "2026-01-07"),
        ("How many questions in Dec 2025?", 3, "2025-12-01", "2025-12-31"),
        ("How many questions since December?", 7, "2025-12-01", "2026-01-07"),
        ("How many questions before 2025-12-01?", 1, "1970-01-01", "2025-11-30"),
    ]
    answers_df = natural_language_answer(
        spark,
        lake.root,
        [row[0] for row in expected],
        parse_timestamp("2026-01-07 12:00"),
    )
    assert (
        collect_rows(
            answers_df, "question", "value", "string(range_start)", "string(range_end)"
        )
        == expected
    )


def test_health_overview_covers_every_subject_area():
    assert (
        len(
            parse_question(
                "Give me a system health overview for the last 7 days.", TODAY
            )
        )
        == 5
    )


def test_top_n_is_applied_per_time_bucket(lake):
    metrics_df = compute_metric(
        lake,
        MetricRequest("agent_hours", ["hours"], by=["surface"], grain="week", top=1),
    )
    assert sorted(collect_rows(metrics_df, "day(week)", "reporting_service")) == [
        (1, None),
        (8, "FLOW"),
    ]


@pytest.mark.parametrize(
    "question", ["Which calls were not denied?", "Which calls weren't denied?"]
)
def test_rejects_unsupported_negation(question):
    with pytest.raises(ValueError, match="excludes"):
        parse_question(question, TODAY)


def test_answer_includes_date_range(spark, lake):
    answers_df = natural_language_answer(
        spark,
        lake.root,
        ["Top 1 user by cost last month"],
        parse_timestamp("2026-01-07"),
    )
    assert collect_sorted_values(answers_df, "answer") == [
        "Billable Overage Hours [User: bob]: 1,200 (range used: 2025-12-01 to 2025-12-31 UTC)"
    ]


def test_overview_covers_only_available_datasets(spark, lake):
    answers_df = natural_language_answer(
        spark,
        lake.root,
        ["Give me an overview of today"],
        parse_timestamp("2025-12-02"),
    )
    assert dict(collect_rows(answers_df, "measure", "value")) == {
        "Agent Hours": 1.0,
        "Billable Overage Hours": 1.0,
    }


def test_answer_matches_report(spark, odd_lake):
    answers_df = natural_language_answer(
        spark, odd_lake, ["Which users consumed the most agent hours?"]
    )
    report_rows = collect_rows(
        overage_by_user(spark, odd_lake),
        "'User: ' || user_name",
        "round(usage_hours, 6)",
    )
    assert collect_rows(answers_df, "breakdown", "round(value, 6)") == report_rows


def test_answers_all_standing_questions(spark, sample_lake):
    answers = collect_rows(
        natural_language_answer(spark, sample_lake), "question", "answer"
    )
    assert tuple(dict(answers)) == STANDING_QUESTIONS
    assert all("range used" in answer for _, answer in answers)
