import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.quality_rules import (
    CalibrationPolicy,
    Rule,
    calibrate,
    evaluate_documents,
    filter_by_quality_rules,
    compute_text_metrics,
    max_allowed_rejections,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    uses_python_udf,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_fixed_rules(text: str | None) -> bool:
    n_words, *_, n_repeat_words = reference_counts(text)
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


def test_corpus_counts_and_fixed_rules_match_reference(spark, usual, corpus_texts):
    verdicts_df = queries.quality_verdicts(spark, usual)
    expected = [
        (doc_id, *reference_counts(text), fails_fixed_rules(text))
        for doc_id, text in corpus_texts.items()
    ]
    assert to_multiset(
        verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()
    cutoff_rejected_df = verdicts_df.filter("NOT kept AND NOT base_failed").join(
        read_table(spark, usual, "labels"), "doc_id"
    )
    assert set(to_multiset(cutoff_rejected_df.select("quality"))) == {(0,)}


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(120)] + [
        "a " * 8,
        "a " * 9,
    ]
    metrics_df = compute_text_metrics(documents(spark, texts), CalibrationPolicy())
    assert to_multiset(metrics_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert not uses_python_udf(metrics_df)


def test_only_fixed_rules_apply_to_edge_case_rows_without_labels(odd, no_labels):
    expected = [
        (doc_id, *reference_counts(text), not fails_fixed_rules(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        evaluate_documents(odd, no_labels).select("doc_id", *COUNT_COLUMNS, "kept")
    ) == to_multiset(expected)
    filtered_df = filter_by_quality_rules(odd, no_labels)
    assert filtered_df.columns == odd.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in odd.collect() if not fails_fixed_rules(row.text)
    )


def test_max_allowed_rejections_matches_exact_binomial_cdf(spark):
    def reference_max_rejections(trials: int) -> int:
        cdf, risk = Fraction(0), Fraction(1, 20)
        for count in range(trials + 1):
            cdf += comb(trials, count) * risk**count * (1 - risk) ** (trials - count)
            if cdf > Fraction(1, 1000):
                return count - 1

    sample_sizes = [0, 1, 134, 135, 500, 6000]
    sizes_df = spark.createDataFrame(
        [(size,) for size in (*sample_sizes, 10**9)], "n_good long"
    )
    actual = dict(max_allowed_rejections(sizes_df, 0.05, 0.001).collect())
    assert abs(actual.pop(10**9) - (5e7 - 3.0902 * (5e7 * 0.95) ** 0.5)) < 3
    assert actual == {
        size: reference_max_rejections(size)
        for size in sample_sizes
        if reference_max_rejections(size) >= 0
    }
    assert 134 not in actual and actual[135] == 0


def test_cutoffs_are_calibrated_per_stratum(spark):
    def generate_pipe_delimited_text(seed: int) -> str:
        return generate_prose(seed, 30).replace(" ", " | ")

    groups = [
        ("prose", 1, [generate_prose(seed, 30) for seed in range(300)]),
        ("prose", 0, [generate_pipe_delimited_text(seed) for seed in range(20)]),
        (None, 1, [generate_prose(seed, 30) for seed in range(300)]),
        (None, None, [generate_pipe_delimited_text(seed) for seed in range(20)]),
        ("tables", 1, [generate_pipe_delimited_text(seed) for seed in range(300)]),
        ("tables", 0, [generate_prose(seed, 30).upper() for seed in range(20)]),
        ("rare", 1, [generate_prose(seed, 30) for seed in range(30)]),
        ("rare", 0, [generate_pipe_delimited_text(seed) for seed in range(20)]),
    ]
    langs, labels, texts = zip(
        *((lang, label, text) for lang, label, texts in groups for text in texts)
    )
    docs_df = documents(spark, texts, lang=langs, quality=labels)
    filtered_df = filter_by_quality_rules(docs_df, docs_df.select("doc_id", "quality"))
    assert to_multiset(filtered_df.select("lang", "quality")) == {
        ("prose", 1): 300,
        (None, 1): 300,
        ("tables", 1): 300,
        ("rare", 1): 30,
        ("rare", 0): 20,
    }


def test_risk_bound_holds_across_many_strata(spark):
    """The signal is uniform, so cutoff c has a true rejection rate of 1 - c.

    Without a multiple-testing correction, some strata would exceed the risk bound.
    """
    signal = (F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6).alias("signal")
    good_df = spark.range(100_000).select(
        F.col("id").alias("doc_id"), signal, F.lit(1).alias("quality")
    )
    bad_df = good_df.selectExpr(
        "doc_id + 100000 AS doc_id", "0.9 + signal / 10 AS signal", "0 AS quality"
    )
    metrics_df = good_df.unionByName(bad_df).selectExpr(
        "*",
        "struct(doc_id % 100 AS value) AS stratum",
        "100 AS n_words",
        "0 AS n_repeat_words",
    )
    policy = CalibrationPolicy(
        rules=[
            Rule("uniform", "signal", tuple(1 - step / 500 for step in range(1, 51)))
        ]
    )
    cutoffs = [
        row.cutoffs[0] for row in calibrate(metrics_df, metrics_df, policy).collect()
    ]
    assert len(cutoffs) == 100 and 0.95 <= min(cutoffs) and max(cutoffs) < 0.99


def test_empty_table(odd, no_labels):
    assert evaluate_documents(odd.limit(0), no_labels).collect() == []


def test_policy_rejects_zero_risk():
    with pytest.raises(ValueError):
        CalibrationPolicy(risk=0)
