"""Recognizing personal identifiers by their form, and strings that might be ones. Built-in functions only.

Patterns never give back what they took and start only where a run starts, so megabytes of digits or
letters cost linear time and no stack. They match exactly what their plain greedy forms would.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let, array_sum
from ledgerloom.llm.spans import find_matches, replace_spans

# Every identifier and every candidate holds one of these, so other texts need no further look.
INDICATOR_CHARS = "[0-9@_]"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?"

# Candidates: six or more digits in groups, or a token with a telltale character, such as a handle or a code.
# A dozen digits in one run are a number of their own, and join no group.
_TOKEN_PART = r"[\p{L}\p{N}_@]"
_TOKEN_TAIL = rf"(?:[.-]?{_TOKEN_PART}++)*+"
_GROUPED_DIGITS = (
    r"[0-9]{12,}+|[+(]?[0-9](?:(?!\x20[0-9]{12})[\x20().-]{0,2}+[0-9]){5,}+"
)
_INDICATOR_TOKEN = rf"(?<!{_TOKEN_PART}[.-])(?:\p{{L}}++[.-]?+)*+{INDICATOR_CHARS}"
_CANDIDATE = rf"(?<!{_TOKEN_PART})(?:{_GROUPED_DIGITS}|{_INDICATOR_TOKEN}){_TOKEN_TAIL}"
_CANDIDATE_LENGTHS = (6, 128)

SECRET = "secret"

# In lower case: the published forms of cloud, code-hosting, chat and payment keys, and the names of credentials.
_API_KEY_PATTERN = r"^(?:a[ks]ia[a-z0-9]{16}|gh[pousr]_[a-z0-9]{36,}|xox[abprs]-[a-z0-9-]{20,}|[rs]k_live_[a-z0-9]{20,})$"
_CREDENTIAL_NAME = r"""(?:password|passwd|secret|token|(?:api|access|secret)[ _-]?key)["']? ?[=:] ?["']?$"""
_RANDOM_TOKEN_PATTERN = r"(?=[a-z]*[0-9])[a-z0-9]{12}"


@dataclass(frozen=True)
class Recognizer:
    """A kind of identifier: a string that each one contains, its pattern, and the test a match must pass."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def luhn_term(from_right: Column) -> Column:
        digit = F.substring(digits, -from_right, 1).cast("int")
        return (
            F.when(from_right % 2 == 1, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    checksum = array_sum(F.transform(F.sequence(F.lit(1), F.length(digits)), luhn_term))
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Recognizer(
        "ip",
        ".",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Recognizer(
        "card",
        "",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: let(_extract_digits(value), _is_card_number),
    ),
    Recognizer(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
KINDS = tuple(form.kind for form in RECOGNIZERS)


def _as_span(match: Column, kind: Column) -> Column:
    return F.struct(
        match.start.alias("start"), match.end.alias("end"), kind.alias("kind")
    )


def recognized_spans(text: Column) -> Column:
    """``start``, ``end`` and ``kind`` of the valid matches of every form. A failing match is not retried."""

    def of_form(form: Recognizer) -> Column:
        valid = F.filter(
            find_matches(text, form.pattern), lambda match: form.is_valid(match.value)
        )
        spans = F.transform(valid, lambda match: _as_span(match, F.lit(form.kind)))
        return F.when(text.contains(form.hint), spans).otherwise(F.array())

    return F.when(
        text.rlike(INDICATOR_CHARS), sort_spans(F.concat(*map(of_form, RECOGNIZERS)))
    ).otherwise(F.array())


def candidate_spans(text: Column, recognized: Column) -> Column:
    """The spans that look like some identifier and lie outside the ``recognized`` ones.

    Their kind is null, unless one is valid by itself and only a neighbouring number spoilt its match.
    """

    def kind_of(value: Column) -> Column:
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{it.pattern}$") & it.is_valid(value), it.kind)
                for it in RECOGNIZERS
            )
        )

    rest = replace_spans(
        text, recognized, lambda span, hidden: F.repeat(F.lit("\n"), hidden)
    )
    found = let(rest, lambda masked: find_matches(masked, _CANDIDATE))
    likely = F.filter(
        found, lambda match: (match.end - match.start).between(*_CANDIDATE_LENGTHS)
    )
    return F.transform(likely, lambda match: _as_span(match, kind_of(match.value)))


def is_secret(value: Column, before: Column) -> Column:
    """Whether a candidate is surely a credential, given it and the text before it in lower case.

    A value that is only assigned to a credential's name must also look random, so ``token = next_token`` is none.
    """
    return value.rlike(_API_KEY_PATTERN) | (
        before.rlike(_CREDENTIAL_NAME) & value.rlike(_RANDOM_TOKEN_PATTERN)
    )


def sort_spans(spans: Column) -> Column:
    """By start, then by kind as ``FORMS`` lists them."""

    def keyed(span: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), span.kind)
        return F.struct(
            span.start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, keyed)).span
