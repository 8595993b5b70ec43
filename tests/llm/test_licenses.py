"""License detection tests. The documents, and the people and companies in their notices, are fictional."""

import random
import re

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.license_templates import FAMILY_NAMES, TEMPLATES, Template
from ledgerloom.llm.licenses import document_frequencies, scan_licenses
from tests.llm.samples import documents, make_edge_case_rows, generate_prose

BSD = next(template.text for template in TEMPLATES if template.label == "bsd-3-clause")

NOTICES = {
    "Released under the MIT License.": ["mit"],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc-4.0",
        "all-rights-reserved",
    ],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    "under the MIT license": ["mit"],
    BSD.replace("Redistributions", "* 1. Redistributions").replace(
        "the copyright holder", "Example Widgets Ltd"
    ): ["bsd-3-clause"],
    BSD.partition("Neither")[0]: ["bsd-2-clause"],
    BSD.replace("must retain", "need not retain"): [],
    "Licensed under the Acme License, Version 2.0": [],
    "We compared the wording of a MIT license to others": [],
    "License MIT the under licensed": [],
}


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_mentions(words: list[str]) -> list[tuple[int, str]]:
    phrases = [(name.split(), label) for name, label in FAMILY_NAMES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def test_corpus_findings_match_brute_force_search(spark, usual, corpus_texts):
    rows = queries.license_findings(spark, usual).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        text = corpus_texts[row.doc_id]
        mentions = dict(reference_mentions(split_words(text)))
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row[1:6] == (
            len(split_words(text)),
            *mention_stats,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert ("cc-by-nc-4.0" in row.labels) == ("under CC BY-NC 4.0" in text)
        assert (row.score >= 0.75) == bool(
            re.search("(icensed|Released) under|All rights reserved", text)
        )


@pytest.mark.parametrize(
    "padding", ["", generate_prose(0)], ids=["alone", "amid prose"]
)
def test_classifies_license_notices(spark, padding):
    findings_df = scan_licenses(
        documents(
            spark, [f"{padding}\n{text}\n{padding}" for text in NOTICES]
        ).coalesce(1)
    )
    assert [
        [notice.label for notice in row.notices] for row in findings_df.collect()
    ] == list(NOTICES.values())


def test_each_template_matches_only_itself(spark):
    rows = scan_licenses(
        documents(spark, [f"two words {template.text}" for template in TEMPLATES])
    ).collect()
    for row, template in zip(rows, TEMPLATES, strict=True):
        assert list(map(tuple, row.notices)) == [(2, row.n_words, template.label, 1.0)]


def test_rare_word_prefilter_matches_exhaustive_search(spark):
    template = Template("sample", "[a b] c d a e f g h b i j k c l m")
    template_words = split_words(template.text)
    rng = random.Random(0)

    def generate_noisy_text() -> str:
        return " ".join(
            rng.choice([word] * 14 + ["", "z", f"{word} c"]) for word in template_words
        )

    def compute_best_coverage(words: list[str]) -> float:
        def occurs_near(phrase: list[str], position: int) -> bool:
            return any(
                words[start : start + len(phrase)] == phrase
                for start in range(max(position - 2, 0), position + 3)
            )

        starts = [
            start for start in range(-4, len(words)) if occurs_near(["a", "b"], start)
        ]
        max_matches = max(
            (
                sum(
                    occurs_near([word], start + i)
                    for i, word in enumerate(template_words)
                )
                for start in starts
            ),
            default=0,
        )
        return max_matches / 16 if max_matches >= 12 else 0

    texts = [generate_noisy_text() for _ in range(500)]
    rows = scan_licenses(documents(spark, texts), [template]).collect()
    coverages = [
        max((notice.coverage for notice in row.notices), default=0) for row in rows
    ]
    assert coverages == [compute_best_coverage(split_words(text)) for text in texts]
    assert {0, 0.75, 1} <= set(coverages)


def test_phrases_do_not_match_across_documents(spark):
    texts = ["Licensed under the MIT", "License, and all rights", "reserved"]
    findings_df = scan_licenses(documents(spark, texts).coalesce(1))
    assert not any(row.mentions or row.notices for row in findings_df.collect())


def test_document_frequencies_count_each_document_once(spark):
    docs_df = documents(spark, ["MIT mit license", "license", None, "other"])
    assert document_frequencies(docs_df, [b"license", b"mit", b"unused"]) == {
        b"license": 2,
        b"mit": 1,
    }


def test_handles_edge_case_rows_and_high_mention_counts(spark, odd):
    expected = [
        (doc_id, len(split_words(text)), [], [])
        for doc_id, text in make_edge_case_rows()
    ]
    assert list(map(tuple, scan_licenses(odd).collect())) == expected
    assert scan_licenses(odd.limit(0)).collect() == []
    row = scan_licenses(
        documents(spark, ["Licensed under the MIT_License. " * 20_000])
    ).first()
    assert len(row.mentions) == len(row.notices) == 20_000
