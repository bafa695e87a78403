"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallylake import defaults
from tallylake.datasets.api_audit import read_audit_calls
from tallylake.health.deliveries import approx_delivery_lag
from tallylake.jobs.adoption_sketches import (
    approx_active_users,
    build_daily_summaries,
    roll_up,
)
from tallylake.models.answer_quality import unhelpful_answer_model
from tallylake.models.api_anomalies import (
    score_days,
    unusual_api_activity,
    unusual_branch_api_activity,
)
from tallylake.models.forecast import agent_hours_forecast
from tallylake.reports.adoption import daily_adoption
from tallylake.streaming.chat import stream_daily_adoption
from tests.odd_rows import odd_tables
from tests.support import (
    make_log_row,
    collect_rows,
    make_api_event,
    collect_sorted_values,
)


def read_log(lake_dir: str, table_name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{lake_dir}/{table_name}.parquet")
    epoch = pdf.event_timestamp
    event_time = (
        epoch.where(epoch > 10**11, epoch * 1000)
        .astype("datetime64[ms]")
        .dt.tz_localize("UTC")
    )
    return pdf.assign(time=event_time, day=event_time.dt.date)


@pytest.fixture(params=["sample_lake", "odd_lake", "empty_lake"])
def any_lake(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_estimates_match_exact_counts_within_tolerance(spark, any_lake):
    groups = defaultdict(list)
    for turn in (
        read_log(any_lake, "chat_logs")
        .astype(object)
        .replace({np.nan: None})
        .itertuples()
    ):
        user_name = (
            "unknown"
            if turn.user_arn is None
            else turn.user_arn.split("/")[-1] or turn.user_arn
        )
        groups[turn.day.replace(day=1), turn.agent_id].append(
            (user_name, turn.conversation_id)
        )
    expected = {
        key: (
            len(turns),
            *[
                approx_count(len(set(values) - {None}))
                for values in zip(*turns, strict=True)
            ],
        )
        for key, turns in groups.items()
    }
    assert {
        row[:2]: row[2:] for row in collect_rows(approx_active_users(spark, any_lake))
    } == expected


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    turns_df = spark.range(600_000).selectExpr(
        "'agent' as agent_id",
        "string(id % 200000) as user_arn",
        "if(id % 2 = 0, '', null) as conversation_id",
        "1767225600 + id * 3 as event_timestamp",
    )
    assert collect_rows(roll_up(build_daily_summaries(turns_df))) == [
        (600_000, approx_count(200_000), 1)
    ]


def test_streaming_adoption_matches_batch_report_within_tolerance(spark, any_lake):
    batch_rows = collect_rows(daily_adoption(spark, any_lake))
    expected = {
        day: (turns, failures, approx_count(users))
        for day, turns, users, failures in batch_rows
    }
    assert {
        row[0]: row[1:] for row in collect_rows(stream_daily_adoption(spark, any_lake))
    } == expected


def test_lag_quantiles_are_within_one_percent_rank_error(spark, any_lake, empty_lake):
    estimates = collect_rows(approx_delivery_lag(spark, any_lake))
    assert len(estimates) == (0 if any_lake == empty_lake else 7)
    for table, row_count, median, p95, max_lag in estimates:
        pdf = read_log(any_lake, table)
        lags = sorted(lag / timedelta(seconds=1) for lag in pdf.delivered_at - pdf.time)
        assert (row_count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            assert (
                lags[int((quantile - 0.01) * row_count) - 1]
                <= estimate
                <= lags[math.ceil((quantile + 0.01) * row_count)]
            )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_answer_model_beats_citation_baseline_on_holdout(spark, samples):
    lake = str(samples / "sf0.1")
    turns = read_log(lake, "chat_logs")
    ratings = read_log(lake, "feedback_logs")
    valid_ratings = ratings[ratings.feedback_type.isin(["Useful", "Not Useful"])]
    is_not_useful = (
        (valid_ratings.feedback_type == "Not Useful")
        .groupby(valid_ratings.system_message_id)
        .any()
    )
    is_uncited = (
        turns.cited_resource.fillna("")
        .isin(["", "[]"])
        .groupby(turns.system_message_id)
        .any()
    )
    first_turn_times = turns.groupby("system_message_id").time.min()

    scores = pd.Series(dict(collect_rows(unhelpful_answer_model(spark, lake))))
    assert set(scores.index) == set(
        first_turn_times[first_turn_times >= "2025-12-22"].index
    )
    holdout_ids = scores.index.intersection(is_not_useful.index)
    labels = is_not_useful[holdout_ids]
    assert (
        compute_roc_auc(scores[holdout_ids], labels)
        >= compute_roc_auc(is_uncited[holdout_ids], labels) + 0.03
    )
    assert scores[holdout_ids].mean() == pytest.approx(labels.mean(), abs=0.04)


def test_holdout_ratings_do_not_leak_into_scores(spark, make_lake):
    turns = odd_tables()["chat_logs"]
    ratings = odd_tables()["feedback_logs"]
    scores = dict(
        collect_rows(
            unhelpful_answer_model(
                spark, make_lake(chat_logs=turns, feedback_logs=ratings).root
            )
        )
    )
    negative_ratings = [
        make_log_row(system_message_id=message_id, feedback_type="Not Useful")
        for message_id in scores
    ]
    relabelled_lake = make_lake(
        chat_logs=turns, feedback_logs=ratings + negative_ratings
    )
    assert scores and dict(
        collect_rows(unhelpful_answer_model(spark, relabelled_lake.root))
    ) == pytest.approx(scores)


def test_recent_answers_score_one_half_without_ratings(spark, make_lake):
    turns = [
        make_log_row("2025-12-22", system_message_id="recent"),
        make_log_row("2025-12-22", system_message_id="older"),
        make_log_row("2025-12-21 23:59:59.999", system_message_id="older"),
        make_log_row("2025-12-22"),
    ]
    scores_df = unhelpful_answer_model(
        spark, make_lake(chat_logs=turns, feedback_logs=[]).root
    )
    assert collect_rows(scores_df) == [("recent", pytest.approx(0.5))]


def test_single_class_training_data_yields_valid_probability(spark, make_lake):
    train_rows = [
        make_log_row(system_message_id=str(i), feedback_type="Not Useful")
        for i in range(5_000)
    ]
    lake = make_lake(
        chat_logs=[*train_rows, make_log_row("2026-01-01", system_message_id="recent")],
        feedback_logs=train_rows,
    )
    [score] = collect_sorted_values(
        unhelpful_answer_model(spark, lake.root), "p_not_useful"
    )
    assert 0.99 < score < 1


@pytest.mark.parametrize(("scale", "allowed_error"), [("sf0.01", 1.1), ("sf0.1", 0.65)])
def test_forecast_holdout_error_relative_to_daily_mean_baseline(
    spark, samples, scale, allowed_error
):
    lake = str(samples / scale)
    history = defaults.FORECAST_HISTORY
    actual = (
        read_log(lake, "agent_hours_logs")
        .groupby(["reporting_service", "day"])
        .usage_hours.sum()
        .to_dict()
    )
    train_hours = pd.Series(
        {
            key: hours
            for key, hours in actual.items()
            if history.first <= key[1] <= history.last
        }
    )
    means = train_hours.groupby(level=0).sum() / history.days

    forecast = {
        (service, day): hours
        for service, day, hours in collect_rows(agent_hours_forecast(spark, lake))
    }
    assert set(forecast) == {
        (service, date(2026, 1, day)) for service in means.index for day in range(5, 12)
    }
    error = sum(abs(hours - actual.get(key, 0)) for key, hours in forecast.items())
    assert error <= allowed_error * sum(
        abs(means[key[0]] - actual.get(key, 0)) for key in forecast
    )


def test_forecast_preserves_weekly_seasonality_despite_outlier_and_future_rows(
    spark, make_lake
):
    days = [
        defaults.FORECAST_HISTORY.first + timedelta(days=offset) for offset in range(56)
    ]
    records = [
        make_log_row(str(day), reporting_service="FLOW", usage_hours=10.0)
        for day in days
        if day.weekday() < 5
    ]
    records += [
        make_log_row(day, reporting_service="FLOW", usage_hours=900.0)
        for day in ("2025-12-30", "2026-01-05")
    ]
    records += [make_log_row(usage_hours=5.0), make_log_row(reporting_service="IDLE")]
    records += [make_log_row("2026-01-05", reporting_service="NEW")]
    forecast_df = agent_hours_forecast(spark, make_lake(agent_hours_logs=records).root)
    assert [
        hours for _, _, hours in sorted(collect_rows(forecast_df))
    ] == pytest.approx([10] * 5 + [0] * 9)


@pytest.mark.parametrize(
    ("model", "valid"),
    [
        (agent_hours_forecast, "forecast_hours between 0 and 1e6"),
        (unhelpful_answer_model, "p_not_useful between 0 and 1"),
        (unusual_api_activity, "observed > expected and surprise < 1e6"),
    ],
)
def test_model_outputs_are_in_valid_range(spark, any_lake, model, valid):
    assert all(collect_sorted_values(model(spark, any_lake), valid))


def compute_reference_scores(
    calls: list[dict], signal: str, column: str | None
) -> dict[tuple, tuple]:
    """Compute anomaly scores per actor and day with a brute-force scan of the actor's earlier calls."""
    valid_calls = [
        call
        for call in calls
        if column is None or call[column] not in (None, "unknown")
    ]
    scores = {}
    for actor, day in {
        (call["actor"], call["event_time"].date()) for call in valid_calls
    }:
        actor_calls = [
            (call["event_time"].date(), call[column or "error_code"])
            for call in valid_calls
            if call["actor"] == actor
        ]
        history, current = [
            value for call_day, value in actor_calls if call_day < day
        ], [value for call_day, value in actor_calls if call_day == day]
        if column:
            observed = sum(value not in history for value in current)
            prior_count = len(set(history))
        else:
            observed = len(current) - current.count("None")
            prior_count = len(history) - history.count("None")
        if not history:
            scores[actor, day, signal] = (len(current), observed, None, 0, 0)
            continue
        expected = len(current) * (prior_count + 0.5) / (len(history) + 1)
        outcomes = [
            (observed, expected),
            (len(current) - observed, len(current) - expected),
        ]
        log_likelihood_ratio = (
            sum(obs * math.log(obs / exp) for obs, exp in outcomes if obs)
            if observed > expected
            else 0
        )
        history_days = len({call_day for call_day, _ in actor_calls if call_day < day})
        scores[actor, day, signal] = pytest.approx(
            (len(current), observed, expected, log_likelihood_ratio, history_days)
        )
    return scores


def test_anomaly_scores_match_reference_implementation(make_lake):
    addresses = ["10.0.0.1", "10.0.0.2", "unknown", ""]
    raw_calls = [
        {**call, "source_ip": addresses[int(call["event_id"][-2:]) % 4]}
        for call in odd_tables()["api_events"]
    ]
    deduplicated_calls = list({call["event_id"]: call for call in raw_calls}.values())
    expected = (
        compute_reference_scores(deduplicated_calls, "denied_calls", None)
        | compute_reference_scores(deduplicated_calls, "new_operations", "event_name")
        | compute_reference_scores(deduplicated_calls, "new_addresses", "source_ip")
    )
    assert {
        row[:3]: row[3:]
        for row in collect_rows(
            score_days(read_audit_calls(make_lake(api_events=raw_calls)))
        )
    } == expected


def test_anomaly_detection_uses_per_actor_baseline(spark, make_lake):
    rng, calls = random.Random(11), []

    def add_calls(actor, days, denial_rate=0.05, address="10.0.0.1", operation="GetX"):
        for day in [day for day in days for _ in range(30)]:
            call = make_api_event(
                str(len(calls)),
                f"2025-12-{day:02d} 12:00",
                actor=actor,
                event_name=operation,
                source_ip=address or f"address-{len(calls)}",
                error_code="AccessDenied" if rng.random() < denial_rate else "None",
            )
            calls.extend([call] * rng.randint(1, 3))

    for actor in ("probing", "moved", "deleting", "steady"):
        add_calls(actor, range(1, 15))
    add_calls("probing", range(15, 16), denial_rate=0.7)
    add_calls("moved", range(15, 16), address="203.0.113.9")
    add_calls("deleting", range(15, 16), operation="DeleteX")
    add_calls("always failing", range(1, 16), denial_rate=0.7)
    add_calls("always roaming", range(1, 16), address=None)
    add_calls("newcomer", range(15, 16), denial_rate=1.0)

    lake = make_lake(api_events=calls)
    anomalies_df = unusual_api_activity(spark, lake.root)
    assert collect_rows(
        unusual_branch_api_activity(spark, lake.root, "api_events")
    ) == collect_rows(anomalies_df)
    assert set(collect_rows(anomalies_df, "actor", "day(day)", "signal")) == {
        ("probing", 15, "denied_calls"),
        ("moved", 15, "new_addresses"),
        ("deleting", 15, "new_operations"),
    }


def test_branch_anomalies_cover_all_signals_with_low_alert_volume(spark, samples):
    signals = collect_sorted_values(
        unusual_branch_api_activity(spark, str(samples / "sf0.1")), "signal"
    )
    assert (
        set(signals) == {"denied_calls", "new_addresses", "new_operations"}
        and len(signals) < 50
    )
