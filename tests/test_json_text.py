"""Compare strict JSON parsing with Python's parser on synthetic random and corrupted input."""

import json
import random
import re

from pyspark.sql.functions import array_size

from tallylake.functions import json_text
from tallylake.schemas.logs import CHAT
from tallylake.sources.log_files import read_log
from tests.support import create_df, collect_rows

KEYS = ["id", "ID", "parts", "items", "closed", "", "é"]
SCALARS = [None, True, 0, -12, "", "a", "😀", 'quote " \\ \n', "\\uD83D\\uDE00", "}]"]


def random_value(rng: random.Random, depth: int = 3) -> object:
    kind = rng.choice(["scalar", "array", "object", "object"]) if depth else "scalar"
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == "object":
        return {
            key: random_value(rng, depth - 1)
            for key in rng.sample(KEYS, rng.randrange(4))
        }
    return rng.choice(SCALARS)


def serialize_and_maybe_corrupt(rng: random.Random, value: object) -> str:
    """Serialize a value to JSON. Half of the time, truncate it or delete or insert a character."""
    text = json.dumps(value, ensure_ascii=False)
    position = rng.randrange(len(text) + 1)
    head, tail = text[:position], text[position:]
    return rng.choice(
        [text, text, text, head, head + tail[1:], head + rng.choice('{}[]",: 1') + tail]
    )


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def to_utf8_safe_text(value: object) -> str | None:
    """Convert to text. UTF-8 cannot encode lone surrogates, so they are escaped in JSON and become '?' in strings."""
    if value is None or isinstance(value, str):
        return value and value.encode(errors="replace").decode()
    compact_json = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        "[\ud800-\udfff]", lambda surrogate: f"\\u{ord(surrogate[0]):X}", compact_json
    )


def test_object_and_array_detection_matches_strict_parser(spark):
    rng = random.Random(1)
    df = create_df(
        spark,
        "text string",
        [(serialize_and_maybe_corrupt(rng, random_value(rng)),) for _ in range(20_000)],
    )
    result_df = df.select(
        "text",
        json_text.is_json_object("text"),
        array_size(json_text.parse("text", "array<string>")),
    )
    for text, is_object, length in collect_rows(result_df):
        value = try_parse_json(text)
        assert (is_object, length) == (
            isinstance(value, dict),
            len(value) if isinstance(value, list) else None,
        ), text


def test_input_cannot_escape_or_spoof_json_wrapper(spark):
    suffixes = [
        ',null],"x":[1',
        '],"x":[{}',
        ']},"frame":{"<":[{}',
        '],">":[]},"closed":true}',
        ",{}",
    ]
    df = create_df(
        spark, "text string", [('{"id":"a"}' + suffix,) for suffix in suffixes]
    )
    assert collect_rows(df.select(json_text.is_json_object("text"))) == [
        (False,)
    ] * len(suffixes)


def test_any_value_is_read_as_compact_text_without_affecting_other_fields(spark):
    rng = random.Random(2)
    values = [(random_value(rng), random_value(rng)) for _ in range(5_000)]
    records = [
        {"cited_resource": cited, "unknown": unknown, "agent_id": "a"}
        for cited, unknown in values
    ]
    lines = [
        (line_id, "file", serialize_and_maybe_corrupt(rng, record))
        for line_id, record in enumerate(records)
    ]
    expected = {
        line_id: [
            to_utf8_safe_text(record.get("cited_resource")),
            to_utf8_safe_text(record.get("agent_id")),
        ]
        for line_id, _, line in lines
        if isinstance(record := try_parse_json(line), dict)
    }
    parsed_df, _ = read_log(
        create_df(spark, "line_id long, object_key string, line string", lines), CHAT
    )
    assert (
        dict(collect_rows(parsed_df, "line_id", "array(cited_resource, agent_id)"))
        == expected
    )


def test_type_mismatch_does_not_affect_other_fields_or_records(spark):
    rng = random.Random(3)
    edge_cases = [
        {"id": "part"},
        {"id": "part"},
        {},
        None,
        7,
        "text",
        "",
        [],
        [{"id": "too deep"}],
    ]

    def random_record() -> object:
        parts = rng.choice(
            [rng.choices(edge_cases, k=rng.randrange(4)), {"id": "no array"}, 7]
        )
        return rng.choice([{"parts": parts, "id": "record"}] * 5 + edge_cases)

    def get_field(value: object, key: str) -> object:
        return value.get(key) if isinstance(value, dict) else None

    def extract_ids(value: object) -> list:
        parts = get_field(value, "parts")
        return [
            get_field(value, "id"),
            get_field(parts[0], "id") if parts and isinstance(parts, list) else None,
        ]

    bodies = [
        (json.dumps({"Records": [random_record() for _ in range(rng.randrange(4))]}),)
        for _ in range(5_000)
    ]
    records = json_text.parse_json_array(
        "body", "struct<parts array<struct<id string>>, id string>", under="Records"
    )
    parsed_df = create_df(spark, "body string", bodies).withColumn("records", records)
    for body, actual in collect_rows(
        parsed_df, "body", "transform(records, r -> array(r.id, get(r.parts, 0).id))"
    ):
        assert actual == [
            extract_ids(value) for value in json.loads(body)["Records"]
        ], body


def test_duplicate_key_uses_last_value(spark):
    df = create_df(spark, "text string", [('[{"id": "a", "id": "b"}]',)])
    assert collect_rows(
        df.select(json_text.parse_json_array("text", "struct<id string>")["id"])
    ) == [(["b"],)]


def test_masks_long_value_with_many_escapes(spark):
    truncated_json = json.dumps({"note": ['a"\n' * 200_000] * 3})[:-5]
    masked_df = create_df(spark, "text string", [(truncated_json,)]).select(
        json_text.mask_values("text", ["note"])
    )
    assert collect_rows(masked_df) == [('{"note": "(withheld)"',)]
