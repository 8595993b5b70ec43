"""Quality rules whose cutoffs are certified on labelled documents. Built-in functions only.

Two fixed rules reject texts that are too short or too repetitive. Every further rule offers a ladder
of cutoffs, and a *setting* picks one rung of each ladder or leaves that rule off. In each stratum,
every setting is tested against the claim "it rejects more than ``risk`` of the good documents", by
the exact binomial tail of its rejections among the good labelled ones. The test level is divided
among all strata and settings (Bonferroni), so with probability ``confidence`` all certified settings
of all strata keep the limit at once, and the most useful of them may be picked freely.

The guarantee concerns documents that pass the fixed rules, and holds if labels are a random sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import resolve_quality_labels, sanitized_text
from ledgerloom.llm.expressions import nested_literal, let, array_sum
from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """Rejects where ``signal``, SQL over ``text_counts``, is beyond a cutoff. Cutoffs run from lenient to strict."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]
    rejects_below: bool = False

    def rejects(self, cutoff: Column) -> Column:
        """A null cutoff or signal rejects nothing."""
        signal = F.expr(self.signal)
        return F.coalesce(
            signal < cutoff if self.rejects_below else signal > cutoff, F.lit(False)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (1.0, 0.3, 0.1)),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.3)),
    Rule("capitals", "try_divide(n_capital_runs, n_words)", (0.9, 0.7, 0.5)),
    Rule("long_words", "try_divide(word_chars, n_words)", (20.0, 15.0, 10.0)),
    Rule(
        "short_words",
        "try_divide(word_chars, n_words)",
        (1.5, 2.0, 3.0),
        rejects_below=True,
    ),
)


@dataclass(frozen=True)
class CalibrationPolicy:
    """At most ``risk`` of the good documents with each value of the column ``stratum`` may be rejected."""

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.9
    rules: Sequence[Rule] = RULES

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie strictly between 0 and 1")


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Per document: ``doc_id``, its ``text_counts``, ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``. A null text has no words, so it fails the fixed rules.
    Null is a stratum like any other. Where labels are too few to certify anything, only the fixed
    rules apply. A signal equal to its cutoff passes. Repeated rows are each judged, but calibrate once.
    """
    return _calibrate_and_apply(
        compute_text_metrics(docs, policy), labels, policy
    ).drop("stratum")


def filter_by_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps. Texts are stored beside their counts once, and not shuffled."""
    measured = compute_text_metrics(docs, policy, F.struct("*").alias("row"))
    return _calibrate_and_apply(measured, labels, policy).filter("kept").select("row.*")


def _calibrate_and_apply(
    measured: DataFrame, labels: DataFrame, policy: CalibrationPolicy
) -> DataFrame:
    stored = materialize(measured)
    return apply_cutoffs(stored, materialize(calibrate(stored, labels, policy)), policy)


def compute_text_metrics(
    docs: DataFrame, policy: CalibrationPolicy, *carried: Column
) -> DataFrame:
    """``doc_id``, the ``stratum`` wrapped in a struct so that null joins too, and the ``text_counts``."""
    stratum = F.struct(F.col(policy.stratum).alias("value")).alias("stratum")
    counted = docs.select(
        "doc_id", stratum, *carried, let(sanitized_text(), text_counts).alias("counts")
    )
    return counted.select("*", "counts.*").drop("counts")


def text_counts(text: Column) -> Column:
    """A struct of counts. Words lie between ASCII white space, and only lines with a word count."""

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS,
                let(_window_hashes(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(filled_lines, lambda lines: counts(words, lines))
    )


def _window_hashes(words: Column, width: int = _WINDOW_WORDS) -> Column:
    """A 64-bit hash of every ``width`` consecutive words, made from those of its two halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def paired(halves: Column) -> Column:
        count = F.size(halves) - width // 2
        first = F.slice(halves, 1, count)
        second = F.slice(halves, 1 + width // 2, count)
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return let(_window_hashes(words, width // 2), paired)


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def starts_of_twins(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (window.hash == F.get(ordered, i - 1).hash) | (
                window.hash == F.get(ordered, i + 1).hash
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.lit(_WINDOW_WORDS), start - F.get(starts, i - 1)
                ),
            )
        )

    by_hash = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(any_repeat, let(let(by_hash, starts_of_twins), covered)).otherwise(0)


def calibrate(
    measured: DataFrame, labels: DataFrame, policy: CalibrationPolicy
) -> DataFrame:
    """Per stratum with a certified setting: its ``cutoffs``, one per rule and null for off, and the evidence.

    Among certified settings, the one that misjudges fewest labelled documents wins; then the one that
    rejects fewest good ones; then the strictest.
    """
    ladders = [(None, *map(float, rule.cutoffs)) for rule in policy.rules]
    settings = [
        {
            "rungs": rungs,
            "cutoffs": [ladder[rung] for ladder, rung in zip(ladders, rungs)],
        }
        for rungs in product(*(range(len(ladder)) for ladder in ladders))
    ]
    highest_rungs_passed = F.array(
        *(
            sum((~rule.rejects(F.lit(cutoff))).cast("int") for cutoff in rule.cutoffs)
            for rule in policy.rules
        )
    )
    placed = measured.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        "doc_id", "stratum", highest_rungs_passed.alias("passed")
    )
    labelled = placed.join(resolve_quality_labels(labels), "doc_id").distinct()
    histogram = materialize(labelled.groupBy("stratum", "passed", "quality").count())

    rejected = F.array_contains(
        F.zip_with("rungs", "passed", lambda rung, passed: rung > passed), True
    )
    outcomes = (
        histogram.select(
            "*",
            F.inline(
                nested_literal(
                    settings, "array<struct<rungs:array<int>,cutoffs:array<double>>>"
                )
            ),
        )
        .withColumn("rejected", F.when(rejected, F.col("count")).otherwise(0))
        .groupBy("stratum", "rungs", "cutoffs")
        .agg(
            F.expr("sum(quality * count) AS n_good"),
            F.expr("sum(quality * rejected) AS good_rejected"),
            F.expr("sum((1 - quality) * rejected) AS bad_rejected"),
        )
    )
    # Settings that differ only along one ladder are nested, so in fixed sequence they cost a single test.
    tests = (
        len(settings)
        // max(map(len, ladders))
        * max(histogram.select("stratum").distinct().count(), 1)
    )
    sample_sizes = histogram.groupBy("stratum").agg(
        F.expr("sum(quality * count) AS n_good")
    )
    limits = max_allowed_rejections(
        sample_sizes, policy.risk, (1 - policy.confidence) / tests
    )

    merit = F.struct(
        F.expr("bad_rejected - good_rejected"),
        F.expr("-good_rejected"),
        array_sum(F.col("rungs")),
        "rungs",
    )
    evidence = F.struct(
        "cutoffs", "n_good", "tolerated", "good_rejected", "bad_rejected"
    )
    certified = outcomes.join(limits, "n_good").filter("good_rejected <= tolerated")
    return (
        certified.groupBy("stratum")
        .agg(F.max_by(evidence, merit).alias("best"))
        .select("stratum", "best.*")
    )


def max_allowed_rejections(
    sample_sizes: DataFrame, risk: float, level: float
) -> DataFrame:
    """For each ``n_good``, the greatest k with P(Binomial(n_good, risk) <= k) <= level; no row if there is none.

    Each probability follows from its neighbour's by a ratio, so no factorial is formed. Counts more than
    twelve deviations and forty from the mean weigh under 1e-25 together, which no double can register.
    """
    trials, count = F.col("n_good"), F.col("k")
    mean = trials * risk
    reach = 12 * F.sqrt(trials * risk * (1 - risk)) + 40
    counts = F.sequence(
        F.greatest(F.floor(mean - reach), F.lit(0)),
        F.least(F.ceil(mean + reach), trials),
    )
    log_ratio = F.when(
        count > 0, F.log((trials - count + 1) / count) + math.log(risk / (1 - risk))
    ).otherwise(0)
    all_counts = Window.partitionBy("n_good")
    up_to = all_counts.orderBy("k")
    return (
        sample_sizes.select("n_good")
        .distinct()
        .select("n_good", F.explode(counts).alias("k"))
        .withColumn("log_weight", F.sum(log_ratio).over(up_to))
        .withColumn(
            "weight", F.exp(F.col("log_weight") - F.max("log_weight").over(all_counts))
        )
        .withColumn(
            "tail", F.sum("weight").over(up_to) / F.sum("weight").over(all_counts)
        )
        .filter(F.col("tail") <= level)
        .groupBy("n_good")
        .agg(F.max("k").alias("tolerated"))
    )


def apply_cutoffs(
    measured: DataFrame, calibration: DataFrame, policy: CalibrationPolicy
) -> DataFrame:
    """Add the verdicts. A stored calibration serves later batches without their needing labels."""
    failures = (
        F.when(rule.rejects(F.get("cutoffs", i)), rule.name)
        for i, rule in enumerate(policy.rules)
    )
    return (
        lookup(measured, calibration.select("stratum", "cutoffs"), ["stratum"])
        .withColumns(
            {
                "base_failed": F.expr(BASE_FAILURE_CONDITION),
                "failed_rules": F.array_compact(F.array(*failures)),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("cutoffs")
    )
