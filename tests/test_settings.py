"""Settings, declared schemas and periods, none of which needs a session."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from tallylake import Period, Settings
from tallylake.periods import as_utc
from tallylake.schemas.logs import CHAT, LogField, LogSchema


def test_sensitive_content_is_off_by_default():
    assert not Settings().include_sensitive


@pytest.mark.parametrize(
    ("source", "tables"),
    [("trail", ("api_events",)), ("bus", ("bus_events",)), ("none", ())],
)
def test_the_audit_source_decides_the_audit_table(source, tables):
    assert Settings(
        log_types=("CHAT_LOGS", "chat_logs"), audit_source=source
    ).tables == ("chat_logs", *tables)


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({"log_types": ("chat",)}, "Unknown log types: chat. Available: chat_logs"),
        ({"audit_source": "queue"}, "Available: trail, bus, none"),
        ({"include_sensitive": "false"}, "true or false"),
        ({"log_types": (), "audit_source": "none"}, "collect nothing"),
    ],
)
def test_bad_settings_are_refused(values, message):
    with pytest.raises(ValueError, match=message):
        Settings(**values)


def test_settings_survive_being_stored():
    settings = Settings(
        log_types=("dlp_logs",), include_sensitive=True, trail_dir="/trail"
    )
    assert Settings.from_json(settings.to_json()) == settings


def test_a_misspelled_setting_is_refused():
    with pytest.raises(ValueError, match="Unknown settings: regoin"):
        Settings.from_json('{"regoin": "eu-west-1"}')


def test_a_log_cannot_declare_a_field_twice():
    with pytest.raises(ValueError, match="twice: user_arn"):
        LogSchema("log", (*CHAT.fields, LogField("USER_ARN")))


def test_a_log_needs_its_envelope():
    with pytest.raises(ValueError, match="lacks envelope fields: event_timestamp"):
        LogSchema(
            "log",
            tuple(field for field in CHAT.fields if field.key != "event_timestamp"),
        )


def test_a_period_includes_both_of_its_ends():
    february = Period.month(2024, 2)
    assert (february.days, february.end) == (29, datetime(2024, 3, 1, tzinfo=UTC))
    assert Period.ending(date(2026, 1, 3), 7).first == date(2025, 12, 28)


def test_a_period_cannot_run_backwards():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2026, 1, 2), date(2026, 1, 1))


def test_a_time_without_a_zone_is_utc():
    assert as_utc(datetime(2026, 1, 1)) == as_utc(
        datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    )
