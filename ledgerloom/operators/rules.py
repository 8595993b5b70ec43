"""Row classification using a data-driven set of prioritized keyword rules."""

import csv
import io
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_case_when, sql_text
from ledgerloom.functions.matching import Keywords, wildcard_to_regex
from ledgerloom.operators.lookup import lookup

# Maps each text mode to the Keywords argument that controls how its term matches the description.
_TEXT_MODES = {
    "contains": "anywhere",
    "word": "words",
    "prefix": "prefixes",
    "pattern": "patterns",
}
MODES = (*_TEXT_MODES, "mcc")

_ANCHOR_LENGTH = 6
# Uppercase so that a merchant code's anchor cannot collide with an n-gram of the lowercased text.
_MCC_MARKER = "MCC"


@dataclass(frozen=True, order=True)
class Rule:
    """Set ``flag`` to ``value`` if ``term`` matches and no rule with a lower ``priority`` number does.

    Mode ``mcc`` compares the merchant category code; see ``Keywords`` for the other modes.
    """

    flag: str
    priority: int
    mode: str
    term: str
    value: int

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"rule {self.flag}/{self.priority}: mode must be one of {', '.join(MODES)}"
            )

    def condition(self, lowercase_expr: str) -> str:
        if self.mode == "mcc":
            return f"mcc = {sql_text(self.term)}"
        return Keywords(**{_TEXT_MODES[self.mode]: [self.term]}).found_in(
            lowercase_expr
        )


def parse_rules(csv_text: str) -> list[Rule]:
    """Read a pack from CSV text with the header ``flag,priority,mode,term,value``."""
    reader = csv.DictReader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
    return [
        Rule(
            row["flag"],
            int(row["priority"]),
            row["mode"],
            row["term"],
            int(row["value"]),
        )
        for row in reader
    ]


def apply_rules(
    df: DataFrame, key: str, rules: Iterable[Rule], compile_limit: int = 100
) -> DataFrame:
    """Return the first matching rule's priority and value for each ``key`` and flag that has a match.

    ``df`` requires a unique ``key`` and the columns ``description`` and ``mcc``. Up to ``compile_limit``
    rules are compiled into one expression per flag, which avoids a shuffle. Larger rule sets use a
    join so that each row is evaluated only against its candidate rules.
    """
    rules = sorted(rules)
    if not rules:
        raise ValueError("the rule pack is empty")
    texts = df.selectExpr(key, "mcc", "lower(description) AS _text")
    matched_df = (
        _match_by_expression if len(rules) <= compile_limit else _match_by_join
    )(texts, key, rules)
    return matched_df.select(key, "flag", "rule.priority", "rule.value")


def _match_by_expression(texts: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    flag_exprs = []
    for flag, flag_rules in groupby(rules, key=lambda rule: rule.flag):
        branches = (
            (
                rule.condition("_text"),
                f"struct({rule.priority:d} AS priority, {rule.value:d} AS value)",
            )
            for rule in flag_rules
        )
        flag_exprs.append(
            f"struct({sql_text(flag)} AS flag, {sql_case_when(*branches)} AS rule)"
        )
    return texts.selectExpr(key, f"inline(array({', '.join(flag_exprs)}))").filter(
        "rule IS NOT NULL"
    )


def _match_by_join(texts: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    """Join on each rule's anchor (an n-gram any matching text must contain), then evaluate the full condition."""
    rule_rows = [
        _rule_to_row(rule) | {"place": index} for index, rule in enumerate(rules)
    ]
    rules_df = texts.sparkSession.createDataFrame(pa.Table.from_pylist(rule_rows))
    anchor_lengths = sorted(
        {len(row["anchor"]) for row in rule_rows if row["mode"] != "mcc"}
    )
    ngrams = (
        f"regexp_extract_all(_text, '(?s)(?=(.{{{length}}}))', 1)"
        for length in anchor_lengths
    )
    anchors = f"flatten(array_compact(array({', '.join([*ngrams, f'array({sql_text(_MCC_MARKER)} || mcc)'])})))"
    is_match = """CASE mode
                     WHEN 'mcc' THEN true
                     WHEN 'contains' THEN contains(_text, term)
                     WHEN 'prefix' THEN startswith(_text, term)
                     WHEN 'word' THEN contains(' ' || _text || ' ', ' ' || term || ' ') AND _text != term
                     ELSE _text RLIKE term END"""
    return (
        lookup(
            texts.selectExpr("*", f"explode(array_distinct({anchors})) AS anchor"),
            rules_df,
            ["anchor"],
            "inner",
        )
        .filter(is_match)
        .groupBy(key, "flag")
        .agg(
            F.expr(
                "min_by(struct(int(priority) AS priority, int(value) AS value), place) AS rule"
            )
        )
    )


def _rule_to_row(rule: Rule) -> dict:
    term = rule.term.lower()
    if rule.mode == "mcc":
        return vars(rule) | {"anchor": _MCC_MARKER + rule.term}
    if rule.mode == "pattern":
        return vars(rule) | {
            "anchor": max(term.split("%"), key=len)[:_ANCHOR_LENGTH],
            "term": wildcard_to_regex(term),
        }
    return vars(rule) | {"anchor": term[:_ANCHOR_LENGTH], "term": term}
