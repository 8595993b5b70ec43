"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased words, with spaces marking
word boundaries. The out-of-place distance from a document to a language sums each document n-gram's
rank difference between the two profiles. Frequency ties are broken by length, then by code points.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import MEGABYTE, split_batches_by_size, to_python_strings
from ledgerloom.llm.corpus import select_id_and_text, sanitized_text
from ledgerloom.workspace import materialize_and_count

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_WINDOW_CHARACTERS = 1 << 18
_RANKING_BUCKETS = 256


class NgramCounter:
    """Counts n-grams, packing each losslessly into one integer at 21 bits per code point."""

    def __init__(self):
        code_points = np.arange(0x110000, dtype="<u4")
        self._letter_or_blank = np.where(
            np.char.isalpha(code_points.view("<U1")), code_points, _SPACE_CODE_POINT
        ).astype(np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts. Long texts are processed in windows."""
        padded = f" {text.lower()}  "
        starts = range(0, len(padded) - 2, _WINDOW_CHARACTERS)
        window_counts = [
            self._count_window(padded[start : start + _WINDOW_CHARACTERS + 2])
            for start in starts
        ]
        if len(window_counts) == 1:
            return window_counts[0]
        ngrams, counts = map(np.concatenate, zip(*window_counts))
        ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)

    def _count_window(self, window: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = self._letter_or_blank[
            np.frombuffer(window.encode("utf-32-le"), "<u4")
        ]
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        first_is_letter = first != _SPACE_CODE_POINT
        second_is_letter = second != _SPACE_CODE_POINT
        bigrams = first << _CODE_POINT_BITS | second
        trigrams = bigrams << _CODE_POINT_BITS | third
        ngrams = (
            first[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        )
        return np.unique(np.concatenate(ngrams), return_counts=True)


def learn_profiles(docs: DataFrame, profile_size: int = 3000) -> DataFrame:
    """Build profiles of ``lang``, packed ``gram`` and zero-based ``rank`` from all texts with a non-null ``lang``.

    A language whose texts contain no letters gets no profile. Input rows are not deduplicated.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in split_batches_by_size(batches, 8 * MEGABYTE):
            for lang in batch["lang"].unique():
                ngrams, counts = counter.count(
                    " ".join(
                        to_python_strings(
                            batch["text"].filter(pc.equal(batch["lang"], lang))
                        )
                    )
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    def keep_top_ngrams(counts: DataFrame, *partition_cols: str) -> DataFrame:
        rank = (
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(F.desc("count"), "gram")
            )
            - 1
        )
        return counts.withColumn("rank", rank).filter(F.col("rank") < profile_size)

    counts = (
        docs.filter("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("lane", F.pmod(F.xxhash64("gram"), F.lit(_RANKING_BUCKETS)))
    )
    # Rank within hash buckets first to limit the rows that a single task must sort for each language.
    return keep_top_ngrams(keep_top_ngrams(counts, "lang", "lane"), "lang").select(
        "lang", "gram", "rank"
    )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    document_size: int = 400,
    max_profile_rows: int = 3_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and ``score`` (1: all ranks match, 0: no overlap).

    An n-gram missing from a language's profile incurs a penalty equal to the longest profile's length. Ties are
    broken by language name. The result is ``und`` and 0 if the text is null or has no letters, or if there are
    no profiles. Profiles are sent to every task, so exceeding ``max_profile_rows`` raises ``ValueError``.
    """
    profiles, row_count = materialize_and_count(profiles)
    if row_count > max_profile_rows:
        raise ValueError(
            f"{row_count} profile rows exceed max_profile_rows={max_profile_rows}"
        )
    rank_table = _RankTable(profiles.toArrow(), document_size)

    def classify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in split_batches_by_size(batches):
            languages, scores = zip(
                *(
                    rank_table.nearest(*counter.count(text))
                    for text in to_python_strings(batch["text"])
                )
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        classify_partition, "doc_id long, lang_pred string, score double"
    )


class _RankTable:
    """Inverted index of all profiles, sorted by n-gram. Its size is the total profile length, not n-grams times languages."""

    def __init__(self, profiles: pa.Table, document_size: int):
        profiles = profiles.sort_by("gram")
        self._names, self._languages = np.unique(
            to_python_strings(profiles["lang"]), return_inverse=True
        )
        self._grams = profiles["gram"].to_numpy()
        self._ranks = profiles["rank"].to_numpy()
        self._document_size = document_size
        self._penalty = max(int(self._ranks.max(initial=0)) + 1, document_size)

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not len(self._names):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        posting_ends = np.searchsorted(self._grams, profile, "right")
        posting_counts = posting_ends - np.searchsorted(self._grams, profile, "left")
        doc_ranks = np.repeat(np.arange(len(profile)), posting_counts)
        postings = (
            np.arange(len(doc_ranks))
            + (posting_ends - np.cumsum(posting_counts))[doc_ranks]
        )
        ngram_scores = self._penalty - np.abs(self._ranks[postings] - doc_ranks)
        language_scores = np.bincount(
            self._languages[postings], ngram_scores, len(self._names)
        )
        best_index = language_scores.argmax()
        return self._names[best_index], language_scores[best_index] / (
            self._penalty * len(profile)
        )
