"""Build Spark SQL expression strings from Python values.

Rules are written as SQL strings because analysts can read them, and because a whole rule reaches
Spark in one JVM call, whereas a tree of Column objects costs one call per node.
"""

from collections.abc import Iterable
from datetime import datetime, timezone

# The dollar sign is escaped because Spark would read ``${name}`` as a variable.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_text(value: str) -> str:
    return f"'{value.translate(_ESCAPES)}'"


def sql_list(values: Iterable[str]) -> str:
    """Build a parenthesized list of string literals for IN and LIKE ANY."""
    return f"({', '.join(map(sql_text, values))})"


def to_naive_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return (
        value
        if value.tzinfo is None
        else value.astimezone(timezone.utc).replace(tzinfo=None)
    )


def sql_timestamp(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(' ')}'"


def sql_case_when(*rules: tuple[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from (condition, value) rules, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in rules
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"
