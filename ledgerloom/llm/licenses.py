"""Detect license notices in text using a positional inverted index of rare words.

Spark first computes the document frequency of each license word. For each template, the index stores the
positions of the words with the highest inverse document frequency (IDF). It stores one more word than a match
is allowed to omit, so no match is missed. Each occurrence of an indexed word gives a candidate start: its
position in the text minus its position in the template. A candidate is verified by finding the template's key
phrases, and enough of its other words, at their relative positions. Positions may be off by up to an eighth of
the template's length to allow for names and numbering.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import from_bytes, split_batches_by_size, to_byte_buffer
from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.license_templates import FAMILY_NAMES, TEMPLATES, Template

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces, so words can be split on whitespace.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Positions are encoded as text index * stride + word index, so a match cannot span two texts.
_TEXT_STRIDE = 1 << 40

_FINDINGS_SCHEMA = """doc_id long, n_words long, mentions array<struct<start:long,label:string>>,
               notices array<struct<start:long,end:long,label:string,coverage:double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    license_names: Mapping[str, str] = FAMILY_NAMES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all license name ``mentions`` and the verified ``notices`` for each row.

    Both lists are sorted by ``start``, a zero-based word index. ``coverage`` is the fraction of a template's
    words found near their expected positions. When matches mostly overlap, the one with the most matched words
    is kept, with ties broken by coverage, alignment and then earliest position. A null or empty text yields zero
    words and empty lists. Rows with a null or duplicate ID are scanned normally.
    """
    reference_texts = [*license_names, *(template.text for template in templates)]
    vocabulary = sorted({word for text in reference_texts for word in _words(text)})
    doc_frequencies = document_frequencies(docs, vocabulary)
    index = [
        _index_template(template, doc_frequencies, min_coverage)
        for template in templates
    ]
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            postings = _Postings(batch["text"], vocabulary)
            columns = [
                batch["doc_id"],
                postings.lengths,
                _find_mentions(postings, license_names),
                _find_notices(postings, index),
            ]
            yield pa.record_batch(columns, schema=schema)

    return select_id_and_text(docs).mapInArrow(scan_batches, _FINDINGS_SCHEMA)


def document_frequencies(
    docs: DataFrame, vocabulary: Sequence[bytes]
) -> dict[bytes, int]:
    """Count the documents containing each word. Collects at most one row per vocabulary word to the driver."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches_by_size(batches):
            counts += _Postings(batch["text"], vocabulary).texts_per_word
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_documents, "word long, texts long")
    )
    return {
        vocabulary[word_id]: count
        for word_id, count in partial_counts.groupBy("word")
        .agg(F.sum("texts"))
        .collect()
    }


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class _Postings:
    """Positional inverted index of the vocabulary words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]):
        data, byte_offsets = to_byte_buffer(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(
                from_bytes(normalized, byte_offsets).view(pa.string())
            )
        )
        word_offsets = words.offsets.to_numpy()
        is_blank = (
            pc.binary_length(words.values.take(word_offsets[:-1])).to_numpy() == 0
        )
        self.lengths = np.where(is_blank, 0, np.diff(word_offsets)).astype(np.int64)

        word_ids = (
            pc.index_in(words.values, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(word_ids >= 0)
        hits = hits[np.argsort(word_ids[hits], kind="stable")]
        word_ids = word_ids[hits]
        text_indices = np.searchsorted(word_offsets, hits, "right") - 1
        positions = text_indices * _TEXT_STRIDE + hits - word_offsets[text_indices]
        self._places = dict(
            zip(
                vocabulary,
                np.split(
                    positions, np.searchsorted(word_ids, range(1, len(vocabulary)))
                ),
            )
        )
        is_first_in_text = (np.diff(word_ids, prepend=-1) != 0) | (
            np.diff(text_indices, prepend=-1) != 0
        )
        self.texts_per_word = np.bincount(
            word_ids[is_first_in_text], minlength=len(vocabulary)
        )

    def places(self, *phrase: bytes) -> np.ndarray:
        """Return the start positions of exact matches of the phrase, in ascending order."""
        starts = self._places[phrase[0]]
        for offset, word in enumerate(phrase[1:], 1):
            starts = starts[
                _any_within_distance(self._places[word], starts + offset, 0)
            ]
        return starts


def _any_within_distance(
    positions: np.ndarray, targets: np.ndarray, tolerance: int
) -> np.ndarray:
    return np.searchsorted(positions, targets + tolerance, "right") > np.searchsorted(
        positions, targets - tolerance, "left"
    )


@dataclass(frozen=True)
class _IndexedTemplate:
    """A license template with the positions of its rarest words and its key phrases."""

    label: str
    words: list[bytes]
    rarest: list[int]
    key_phrases: dict[int, list[bytes]]
    needed: int

    def find(self, postings: _Postings) -> Iterator[tuple[int, int, int]]:
        """Yield each verified start with the counts of words matched within tolerance and at their exact positions."""
        starts = np.unique(
            np.concatenate(
                [postings.places(self.words[offset]) - offset for offset in self.rarest]
            )
        )
        tolerance = len(self.words) // 8
        # A start derived from a rare word may itself be off by the tolerance, so double it for the first pass.
        starts = self._with_key_phrases(postings, starts, 2 * tolerance)
        starts = np.unique(np.add.outer(starts, np.arange(-tolerance, tolerance + 1)))
        starts = self._with_key_phrases(postings, starts, tolerance)
        if len(starts):
            n_matched = self._count_words(postings, starts, tolerance)
            n_exact = self._count_words(postings, starts, 0)
            yield from np.column_stack([starts, n_matched, n_exact])[
                n_matched >= self.needed
            ].tolist()

    def _with_key_phrases(
        self, postings: _Postings, starts: np.ndarray, tolerance: int
    ) -> np.ndarray:
        for offset, phrase in self.key_phrases.items():
            if len(starts):
                starts = starts[
                    _any_within_distance(
                        postings.places(*phrase), starts + offset, tolerance
                    )
                ]
        return starts

    def _count_words(
        self, postings: _Postings, starts: np.ndarray, tolerance: int
    ) -> np.ndarray:
        return sum(
            _any_within_distance(postings.places(word), starts + i, tolerance)
            for i, word in enumerate(self.words)
        )


def _index_template(
    template: Template, doc_frequencies: Mapping[bytes, int], min_coverage: float
) -> _IndexedTemplate:
    words = _words(template.text)
    min_matches = max(math.ceil(min_coverage * len(words)), 1)
    offsets_by_rarity = sorted(
        range(len(words)), key=lambda offset: doc_frequencies.get(words[offset], 0)
    )
    phrase_matches = re.finditer(r"\[[^]]+]", template.text)
    key_phrases = {
        len(_words(template.text[: phrase.start()])): _words(phrase[0])
        for phrase in phrase_matches
    }
    return _IndexedTemplate(
        template.label,
        words,
        offsets_by_rarity[: len(words) - min_matches + 1],
        key_phrases,
        min_matches,
    )


def _find_mentions(
    postings: _Postings, license_names: Mapping[str, str]
) -> list[list[tuple]]:
    mentions_by_text = [[] for _ in postings.lengths]
    for position, label in sorted(
        (pos, label)
        for name, label in license_names.items()
        for pos in postings.places(*_words(name))
    ):
        text_index, start = divmod(int(position), _TEXT_STRIDE)
        mentions_by_text[text_index].append((start, label))
    return mentions_by_text


def _find_notices(
    postings: _Postings, index: Sequence[_IndexedTemplate]
) -> list[list[tuple]]:
    ranked_matches = sorted(
        (-n_matched, len(template.words), -n_exact, position, template.label)
        for template in index
        for position, n_matched, n_exact in template.find(postings)
    )
    notices_by_text = [[] for _ in postings.lengths]
    covered_positions = set()
    for neg_n_matched, length, _, position, label in ranked_matches:
        span = range(position, position + length)
        if 2 * len(covered_positions.intersection(span)) < length:
            covered_positions.update(span)
            text_index = (position + _TEXT_STRIDE // 2) // _TEXT_STRIDE
            start = position - text_index * _TEXT_STRIDE
            end = min(start + length, int(postings.lengths[text_index]))
            notices_by_text[text_index].append(
                (max(start, 0), end, label, -neg_n_matched / length)
            )
    return [sorted(notices) for notices in notices_by_text]
