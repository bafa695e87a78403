"""Strict JSON parsing. The helpers that return SQL strings are intended for the ``result`` argument of ``parse``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    regexp_replace,
    when,
)

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

# Match a JSON string and a flat array or object, either of which may be truncated.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+(?:[\]}}]|\z)'
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"


def parse(json_col: str, sql_type: str, result: str = "parsed") -> Column:
    """Parse a JSON string, returning null unless it is exactly one complete value that fully matches ``sql_type``.

    The string type accepts any value as its JSON text. ``result`` is a SQL expression that transforms the
    parsed value, which it references as ``parsed``.

    ``from_json`` ignores trailing content, tolerates malformed input and coerces an object to a single-element
    array. To reject these cases, the input is wrapped in an envelope that must parse to the end without errors.
    The envelope is a map with exactly two keys containing a hash of the input, so the input cannot inject keys
    or spoof the envelope.
    """
    wrapped = f"""concat('{{"frame":{{"<', seal, '":[', {json_col}, '],">', seal, '":[]}},"closed":true}}')"""
    envelope = f"from_json({wrapped}, 'frame map<string, array<{sql_type}>>, closed boolean, fault string', {_JSON_OPTIONS})"
    is_valid = "f.closed and f.fault is null and map_keys(f.frame) = array('<' || seal, '>' || seal)"
    # Single-element arrays bind the hash, envelope and value to lambda variables, so each is evaluated only once.
    hash_array = f"array(string(xxhash64({json_col})))"
    valid_envelopes = f"transform({hash_array}, seal -> filter(array({envelope}), f -> {is_valid}))[0]"
    items = f"transform({valid_envelopes}, f -> map_values(f.frame)[0])"
    values = f"transform(filter({items}, items -> size(items) = 1 and items[0] is not null), items -> items[0])"
    return F.expr(f"get(transform({values}, parsed -> {result}), 0)")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream columns and filters reuse its result.

    Otherwise, predicate pushdown inlines the expression into each filter and repeats the parsing.
    """
    return explode(array(expr))


def is_json_object(json_col: str) -> Column:
    """Return whether the string is exactly one JSON object, without decoding any fields."""
    return parse(json_col, "struct<>").isNotNull()


def parse_json_object(json_col: str, struct_type: str) -> Column:
    """Parse exactly one JSON object into a struct. Fields with a type mismatch become null."""
    return coalesce(
        parse(json_col, struct_type),
        when(is_json_object(json_col), from_json(json_col, struct_type)),
    )


def strings(json_col: str) -> Column:
    """Parse a complete JSON array of strings. Non-string elements become null."""
    return parse(
        json_col,
        "array<variant>",
        f"transform(parsed, element -> {variant_string_sql('element')})",
    )


def parse_json_array(
    json_col: str, struct_type: str, under: str | None = None
) -> Column:
    """Parse a complete JSON array, at the top level or at the key ``under``, into an array of structs.

    Non-object elements become null. A single type mismatch fails the typed parse, so a fallback casts each
    element separately. The fallback is slower and rejects objects with duplicate keys.
    """
    path = f"parsed.{under}" if under else "parsed"
    typed_ddl, variant_ddl = (
        f"struct<{under} array<{t}>>" if under else f"array<{t}>"
        for t in (struct_type, "variant")
    )
    cast_sql = f"transform({path}, element -> try_cast(element as {struct_type}))"
    return coalesce(
        parse(json_col, typed_ddl, path), parse(json_col, variant_ddl, cast_sql)
    )


def parse_json_map(json_col: str, struct_type: str) -> Column:
    """Parse a complete JSON object into a map of structs. Non-object values become null. See ``parse_json_array``."""
    cast_sql = (
        f"transform_values(parsed, (key, member) -> try_cast(member as {struct_type}))"
    )
    typed_map = parse(json_col, f"map<string, {struct_type}>")
    return coalesce(typed_map, parse(json_col, "map<string, variant>", cast_sql))


def variant_string_sql(variant_sql: str) -> str:
    """Build SQL that returns a variant's value if it is a JSON string, and null otherwise."""
    return (
        f"if(schema_of_variant({variant_sql}) = 'STRING', string({variant_sql}), null)"
    )


def unescape_surrogates_sql(value_sql: str, json_col: str, key: str) -> str:
    """Build SQL that unescapes surrogate pairs, such as emoji, in the value parsed from ``key`` in ``json_col``.

    Spark escapes characters outside the Basic Multilingual Plane when it serialises an array or object back
    to JSON. This reverses that escaping. Values originally sent as strings are left unchanged.
    """
    was_nested = f"schema_of_variant(from_json({json_col}, '`{key}` variant').`{key}`) != 'STRING'"
    tokens = (
        rf"regexp_extract_all({value_sql}, r'{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+', 0)"
    )
    decoded_char = r"decode(unhex(replace(piece, r'\u')), 'UTF-16BE')"
    unescaped = f"transform({tokens}, piece -> if(piece rlike r'{_SURROGATE_PAIR_PATTERN}', {decoded_char}, piece))"
    return rf"if(contains({value_sql}, r'\uD') and {was_nested}, array_join({unescaped}, ''), {value_sql})"


def mask_values(json_col: str, keys: Iterable[str]) -> Column:
    """Redact the values of the given keys. The input does not have to be valid JSON.

    If the end of a value cannot be determined, as with deeply nested or double-encoded JSON, the rest of the
    string is redacted.
    """
    pattern = rf'(?s)("(?:{"|".join(keys)})\\*"\s*:\s*)(?:{_STRING_PATTERN}|{_CONTAINER_PATTERN}|[-+.\w]+(?=\s*[,}}])|.+)'
    return regexp_replace(json_col, pattern, '$1"(withheld)"')
