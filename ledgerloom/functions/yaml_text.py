"""Render catalog entries as YAML row by row, so that a full document is never held in memory."""

from ledgerloom.functions.expressions import sql_text

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
_SPECIAL_CHARS_PATTERN = sql_text(r"[\x7F-\x9F\u2028\u2029\uFEFF\uFFFE\uFFFF]")


def quote_scalar(text: str) -> str:
    """Return SQL that renders ``text`` as a double-quoted YAML scalar (a JSON string with additional escapes)."""
    json = f"btrim(to_json(array({text})), '[]')"
    escape = rf"c -> IF(c RLIKE {_SPECIAL_CHARS_PATTERN}, format_string('\\u%04X', ascii(c)), c)"
    return f"IF({text} RLIKE {_SPECIAL_CHARS_PATTERN}, array_join(transform(split({json}, ''), {escape}), ''), {json})"


def tags_meta(tags: str) -> str:
    """Return SQL that renders a column's tags as the value of its ``meta`` key."""
    items = rf"array_join(transform({tags}, tag -> '\n      - ' || {quote_scalar('tag')}), '')"
    return rf"IF(size({tags}) > 0, '\n      tags:' || {items}, ' {{}}')"


def policy_meta(policy_tag: str) -> str:
    """Return SQL that renders a column's access policy tag as the value of its ``meta`` key."""
    return rf"nvl2({policy_tag}, '\n      policy_tags: ' || {quote_scalar(policy_tag)}, ' {{}}')"


def column_entry(description: str, meta: str) -> str:
    """Return SQL that renders the entry for ``column_name``, preceded by the ``model`` header at ``position`` 1.

    A row with a null ``column_name`` represents a model with no columns.
    """
    model_yaml = rf"""concat('- name: ', {quote_scalar("model")}, '\n  description: ""\n  columns:',
                        nvl2(column_name, '\n', ' []\n'))"""
    column_yaml = rf"""concat('  - name: ', {quote_scalar("column_name")}, '\n    description: ', {quote_scalar(description)},
                         '\n    meta:', {meta}, '\n')"""
    return f"concat(IF(position > 1, '', {model_yaml}), nvl2(column_name, {column_yaml}, ''))"
