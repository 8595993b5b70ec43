"""SQL expressions for strict JSON parsing.

Spark's parsers accept single quotes and ignore trailing content after the first value. The input is therefore
parsed as the first element of an array, followed by a *sentinel*: an object containing the input's hash,
which the input cannot forge. The sentinel is the second element only if the input is exactly one JSON value.
"""

from ledgerloom.functions.expressions import sql_text

_SENTINEL_FIELD = "_seal"

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"
_STRING_OR_NUMBER = (
    r'"((?:[^"\\]++|\\.)*+)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)'
)


def parse_object(text: str, fields: str) -> str:
    """Return SQL that parses a JSON object into a struct of ``fields`` plus a null sentinel field.

    The result is null unless the input is a single object matching the schema. Duplicate keys use the last value.
    """
    schema = f"_sealed_items array<struct<{fields}, {_SENTINEL_FIELD} bigint>>, _error string"
    parsed = f"""from_json(concat('{{"_sealed_items":', {_wrap_with_sentinel(text)}, '}}'), '{schema}', {_STRICT_OPTIONS})"""
    return _verify_and_unwrap(
        text,
        f"transform(array({parsed}), whole -> IF(whole._error IS NULL, whole._sealed_items, NULL))",
    )


def parse_object_permissive(text: str, fields: str) -> str:
    """Like ``parse_object``, but a type mismatch nulls only that value, and a duplicate key nulls the whole result."""
    schema = f"array<struct<{fields}, {_SENTINEL_FIELD} bigint>>"
    return _verify_and_unwrap(
        text,
        f"array(try_variant_get(try_parse_json({_wrap_with_sentinel(text)}), '$', '{schema}'))",
    )


def quote_numbers(text: str) -> str:
    """Return SQL that quotes JSON numbers so they can be read as strings without losing precision."""
    return f"""regexp_replace({text}, {sql_text(_STRING_OR_NUMBER)}, {sql_text('"$1$2"')})"""


def _wrap_with_sentinel(text: str) -> str:
    return (
        f"""concat('[', {text}, ',{{"{_SENTINEL_FIELD}":', xxhash64({text}), '}}]')"""
    )


def _verify_and_unwrap(text: str, wrapped_items: str) -> str:
    return f"transform({wrapped_items}, items -> IF(get(items, 1).{_SENTINEL_FIELD} = xxhash64({text}), items[0], NULL))[0]"
