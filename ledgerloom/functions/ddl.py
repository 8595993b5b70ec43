"""Extract columns, comments and tags from CREATE TABLE statements with one column per line."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_case_when, sql_text

# Access policy ids keyed by lowercase tag value, in order of precedence.
DEFAULT_POLICIES = {"amber": "policy/amber", "red": "policy/red"}

# Captures a quoted or unquoted column name, excluding constraint keywords (group 1), and its type name (group 2).
_COLUMN_PATTERN = r'(?i)\A\s*("[^"]+(?:""[^"]*)*"|(?!(?:constraint|primary|unique|foreign)\s)\w+)\s+(?=\S)(\w*)'
_COMMENT_PATTERN = r"(?is) COMMENT '(.*)'"
# The leftmost clause matches, so tag-like text inside a comment leaves the capture group empty.
_TAG_LIST_PATTERN = r"(?i) COMMENT '|WITH TAG \(([^)]*)\)"
_TAG_PATTERN = r"([\w.]+) *= *'([^']+)'"


def extract_column_lines(ddl: str) -> Column:
    """Extract the column definition lines, skipping the header line."""
    return F.expr(
        f"filter(split({ddl}, '\\n'), (line, index) -> index > 0 AND line RLIKE {sql_text(_COLUMN_PATTERN)})"
    )


def column_name(line: str) -> Column:
    return F.regexp_replace(F.regexp_extract(line, _COLUMN_PATTERN, 1), r'\A"|"\z', "")


def extract_column_type(line: str) -> Column:
    """Extract the data type name without its length or precision."""
    return F.regexp_extract(line, _COLUMN_PATTERN, 2)


def extract_comment(line: str) -> Column:
    """Extract the column comment without unescaping doubled quotes; empty if there is no comment."""
    return F.regexp_extract(line, _COMMENT_PATTERN, 1)


def extract_tag_list(line: str) -> Column:
    """Extract the contents of the WITH TAG (...) clause; empty if there is no such clause."""
    return F.regexp_extract(line, _TAG_LIST_PATTERN, 1)


def tags(tag_list: str) -> Column:
    """Format each tag that has a value as "NAME: VALUE"."""
    names, values = (
        f"regexp_extract_all({tag_list}, {sql_text(_TAG_PATTERN)}, {group})"
        for group in (1, 2)
    )
    return F.expr(
        f"zip_with({names}, {values}, (name, value) -> name || ': ' || value)"
    )


def tag_values(tag_list: str) -> Column:
    """Extract the non-empty tag values in lowercase."""
    return F.expr(f"regexp_extract_all(lower({tag_list}), {sql_text(_TAG_PATTERN)}, 2)")


def policy(tag_values: str, policies: Mapping[str, str] = DEFAULT_POLICIES) -> Column:
    """Return the id of the first policy whose tag value is in ``tag_values``; null if none matches."""
    rules = (
        (
            f"array_contains({tag_values}, {sql_text(value.lower())})",
            sql_text(policy_id),
        )
        for value, policy_id in policies.items()
    )
    return F.expr(sql_case_when(*rules))
