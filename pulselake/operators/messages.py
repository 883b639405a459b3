"""Parse and validate the ingestion stream's JSON messages, each of which is one health reading or workout."""

from itertools import chain

from pyspark.sql import DataFrame

from pulselake.datasets import DATASETS, Dataset, Field, FieldType
from pulselake.functions.cells import finite_or_null, exact_bigint_or_null
from pulselake.functions.sql import (
    with_columns_evaluated_once,
    literal,
    string_literals,
    regex_full_match,
    with_columns,
)
from pulselake.functions.times import parse_event_time

# Device retries resend the same text under a new record id, so messages are deduplicated by content hash.
MESSAGE_KEY = ("account_id", "digest")

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_NO_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_UNICODE_ESCAPE = literal(r"\u")
_JSON_WHITESPACE = r"[ \t\r\n]*+"

# Matches a key with an array or object value, a key far longer than any field name, or any other string (group 1).
_JSON_STRING_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_UNUSED_NAME_OR_STRING = "|".join(
    [
        rf'"{_JSON_STRING_CHAR}*+"(?={_JSON_WHITESPACE}:{_JSON_WHITESPACE}[\[{{])',
        rf'"{_JSON_STRING_CHAR}{{1000,}}+"(?={_JSON_WHITESPACE}:)',
        r'"((?s:[^"\\]|\\.)*+)"?',
    ]
)

# Spark coerces numbers and objects in a string field to text. That is never a valid timestamp, but could be
# mistaken for a name, so free-text fields are parsed as variants, which preserve the JSON type.
_PARSE_TYPES = {
    FieldType.TIME: "string",
    FieldType.NUMBER: "double",
    FieldType.WHOLE_NUMBER: "double",
    FieldType.TEXT: "variant",
    FieldType.DURATION: "variant",
}


def _parse_with_sentinel(*field_ddls: str, unlimited: bool = False) -> str:
    """Return SQL that parses ``value`` as the first of two ``items``, followed by a sentinel holding its hash.

    Spark's parser stops after the first object and ignores trailing content. The sentinel detects this:
    if anything follows the object, the sentinel is no longer the second and last item.

    ``unlimited`` disables the parser's depth and length limits. Keys that can't hold a field are blanked first:
    the key length limit isn't configurable, and a deeply nested value under a field's key would be read recursively.
    """
    json_expr = (
        f"""regexp_replace(value, {literal(_UNUSED_NAME_OR_STRING)}, '"$1"')"""
        if unlimited
        else "value"
    )
    options = _JSON_OPTIONS | _NO_LIMITS if unlimited else _JSON_OPTIONS
    wrapped_json = f"""concat('{{"items":[', {json_expr}, ',{{"_seal":', string(hash(value)), '}}]}}')"""
    schema = (
        f"items array<struct<{', '.join(['_seal: int', *field_ddls])}>>, flawed string"
    )
    return f"from_json({wrapped_json}, '{schema}', map({string_literals(chain(*options.items()))}))"


def _has_valid_sentinel(items_expr: str) -> str:
    return f"slice({items_expr}._seal, 2, 2) = array(hash(value))"


def _with_payload(records: DataFrame, fields: list[Field]) -> DataFrame:
    """Add ``payload``, a struct of ``kind`` and ``fields``; null unless ``value`` is a single JSON object."""
    field_ddls = [
        "kind: string",
        *(f"{field.name}: {_PARSE_TYPES[field.kind]}" for field in fields),
    ]
    parsed = with_columns(records, parsed=_parse_with_sentinel(*field_ddls))
    # A corrupt record may mean a type mismatch, a parser limit or invalid syntax. These few records are reparsed
    # without fields or limits, which fails only on invalid syntax, and then once more to extract their fields.
    syntax_check_items, fallback_items = (
        f"{_parse_with_sentinel(*ddls, unlimited=True)}.items"
        for ddls in ([], field_ddls)
    )
    payload_expr = f"""CASE WHEN {_has_valid_sentinel("parsed.items")} AND parsed.flawed IS NULL THEN get(parsed.items, 0)
                       WHEN {_has_valid_sentinel(syntax_check_items)} THEN get({fallback_items}, 0) END"""
    return with_columns_evaluated_once(parsed, payload=payload_expr).drop("parsed")


def _typed_field_value(field: Field) -> str:
    """Return SQL that converts the field to its declared type; null if it is missing or has the wrong JSON type."""
    field_expr = f"payload.{field.name}"
    match field.kind:
        case FieldType.TIME:
            return parse_event_time(field_expr)
        case FieldType.NUMBER:
            return finite_or_null(field_expr)
        case FieldType.WHOLE_NUMBER:
            return exact_bigint_or_null(field_expr)
        case FieldType.TEXT | FieldType.DURATION:
            return f"if(schema_of_variant({field_expr}) = 'STRING', string({field_expr}), NULL)"


def parse_messages(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the records that are valid ``dataset`` messages, with its fields added under their cleaned names."""
    kind = literal(dataset.message_kind)
    # The kind must appear either verbatim or with a Unicode escape, so skip parsing all other records.
    candidates = records.filter(
        f"contains(value, {kind}) OR contains(value, {_UNICODE_ESCAPE})"
    )
    parsed = _with_payload(candidates, list(dataset.fields)).filter(
        f"payload.kind = {kind}"
    )
    with_event_time = with_columns_evaluated_once(
        parsed, **{dataset.time.name: _typed_field_value(dataset.time)}
    )
    field_exprs = {
        field.name: _typed_field_value(field)
        for field in dataset.fields
        if field != dataset.time
    }
    return with_columns(
        with_event_time.filter(f"{dataset.time.name} IS NOT NULL"), **field_exprs
    ).drop("payload")


def parse_keyed_messages(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse ``dataset`` messages, keeping only ``MESSAGE_KEY`` and their fields so that retries are exact duplicates."""
    messages = parse_messages(records.select("account_id", "value"), dataset)
    return with_columns(messages, digest="unhex(sha2(value, 256))").drop("value")


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reason``: the record's first validation failure, or null for a valid message of either kind."""
    parsed = with_columns(
        _with_payload(records, [dataset.time for dataset in DATASETS]),
        kind="payload.kind",
    )
    event_time_cases = " ".join(
        f"WHEN '{dataset.message_kind}' THEN {_typed_field_value(dataset.time)}"
        for dataset in DATASETS
    )
    known_kinds = string_literals(dataset.message_kind for dataset in DATASETS)
    validated = with_columns(
        parsed,
        reason=f"""CASE WHEN value IS NULL OR {regex_full_match("value", _JSON_WHITESPACE)} THEN 'empty'
                        WHEN payload IS NULL THEN 'not_object'
                        WHEN kind IS NULL OR kind NOT IN ({known_kinds}) THEN 'unknown_kind'
                        WHEN CASE kind {event_time_cases} END IS NULL THEN 'bad_time' END""",
    )
    return validated.drop("payload", "kind")
