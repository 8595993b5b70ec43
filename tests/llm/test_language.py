import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import in_fold
from ledgerloom.llm.language import identify_languages, learn_profiles
from tests.llm.samples import to_multiset, documents, make_edge_case_rows


def count_ngrams(text: str | None) -> Counter:
    words = [
        f" {''.join(chars)} "
        for is_word, chars in groupby((text or "").lower(), str.isalpha)
        if is_word
    ]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts: Counter, size: int) -> dict[str, int]:
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:size])}


def nearest(
    text: str | None, profiles: dict[str, dict], size: int, penalty: int
) -> tuple[str, float]:
    doc_profile = rank_ngrams(count_ngrams(text), size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else penalty
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, (penalty * len(doc_profile) - distance) / (penalty * len(doc_profile))


def test_held_out_accuracy(spark, usual, corpus):
    labels = dict(corpus.select("doc_id", "lang").collect())
    predictions_df = queries.predicted_languages(spark, usual)
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, usual, corpus, tmp_path):
    relabeled_df = corpus.withColumn(
        "lang", F.when(in_fold(2, 4), "xx").otherwise(F.col("lang"))
    ).drop("source")
    relabeled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        queries.predicted_languages(spark, str(tmp_path))
    ) == to_multiset(queries.predicted_languages(spark, usual))


def test_edge_case_rows_match_reference_out_of_place_distance(corpus, odd):
    training_df = corpus.filter("doc_id < 60").unionByName(
        odd, allowMissingColumns=True
    )
    counts = defaultdict(Counter)
    for row in training_df.filter("lang IS NOT NULL").collect():
        counts[row.lang] += count_ngrams(row.text)
    profiles = {
        lang: rank_ngrams(lang_counts, 200) for lang, lang_counts in counts.items()
    }
    predictions_df = identify_languages(
        training_df, learn_profiles(training_df, profile_size=200), document_size=50
    )
    assert to_multiset(predictions_df) == to_multiset(
        (row.doc_id, *nearest(row.text, profiles, 50, 200))
        for row in training_df.collect()
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(
        spark, ["same words", "same words", "123"], lang=["zz", "aa", "digits"]
    )
    assert to_multiset(
        identify_languages(docs_df, learn_profiles(docs_df))
    ) == to_multiset([(0, "aa", 1), (1, "aa", 1), (2, "und", 0)])


def test_handles_empty_training_set_and_empty_input(odd):
    predictions_df = identify_languages(odd, learn_profiles(odd.limit(0)))
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, "und", 0) for doc_id, _ in make_edge_case_rows()
    )
    assert identify_languages(odd.limit(0), learn_profiles(odd)).collect() == []


def test_rejects_oversized_profiles(odd):
    with pytest.raises(ValueError, match="max_profile_rows"):
        identify_languages(odd, learn_profiles(odd), max_profile_rows=10)
