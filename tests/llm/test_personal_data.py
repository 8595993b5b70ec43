"""All addresses, numbers, names and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.identifiers import KINDS
from ledgerloom.llm.personal_data import (
    BootstrapConfig,
    find_mentions,
    find_personal_data,
    redact,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    uses_python_udf,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ASSIGNED_TOKEN = re.compile('token = "[0-9a-f]{40}"', re.IGNORECASE)


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def is_private(text: str) -> bool:
    return bool(plain_spans(text) or ASSIGNED_TOKEN.search(text))


def collect_discovered_values(
    spark, texts: list[str], **options
) -> set[tuple[str, str]]:
    """Return the (value, kind) pairs that are in ``spans`` but not in ``recognized``."""
    rows = find_personal_data(documents(spark, texts), **options).collect()
    assert all(set(row.recognized) <= set(row.spans) for row in rows)
    discovered_spans = (
        (row.doc_id, span)
        for row in rows
        for span in set(row.spans) - set(row.recognized)
    )
    return {
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, span in discovered_spans
    }


def embed_in_prose(phrases: list[str]) -> list[str]:
    return [
        f"{generate_prose(i, 7)} {phrase} {generate_prose(1000 + i, 7)}"
        for i, phrase in enumerate(phrases)
    ]


def test_corpus_spans_match_reference_patterns(spark, usual, corpus, corpus_texts):
    rows = queries.personal_data_spans(spark, usual).collect()
    assert len(rows) == len(corpus_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain_spans(corpus_texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not uses_python_udf(find_mentions(corpus))


def test_fuzzed_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..- +_()aZ0019\né\U0001f600",
        "255",
        "256",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+44 20 7946",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([8, 25, 900]))) for _ in range(600)
    ]
    texts += [
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "0000255.0.00.1",
        "+4111 1111 1111 11 11",
        "4111111111111111@x.yz",
    ]
    rows = find_personal_data(documents(spark, texts)).collect()
    assert {row.doc_id: list(map(tuple, row.recognized)) for row in rows} == dict(
        enumerate(map(plain_spans, texts))
    )


def test_redact_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000,
        "é 10.0.0.1," * 20_000,
    ]
    texts += ["a-" * 200_000 + " 1", "+1" + " " * 300_000]
    redacted = dict(redact(documents(spark, texts)).select("doc_id", "text").collect())
    assert redacted == dict(enumerate(texts)) | {3: "[EMAIL].", 4: "é [IP]," * 20_000}


def test_bootstrapping_propagates_patterns_across_two_passes(spark):
    national_numbers = [f"020 7946 0{number}" for number in range(100, 112)]
    phrases = [f"call me on +44 161 496 0{number}" for number in range(100, 130)]
    phrases += [
        f"{cue} {number}"
        for cue in ("call me on", "Mobile:")
        for number in national_numbers
    ]
    phrases += [
        "Mobile: 07700-900123",
        "written bare 07700-900123",
        "order number 555000111",
    ]
    texts = embed_in_prose(phrases)
    first_pass_values = {(number, "phone") for number in national_numbers}
    assert (
        collect_discovered_values(spark, texts, settings=BootstrapConfig(max_passes=1))
        == first_pass_values
    )
    assert collect_discovered_values(spark, texts) == first_pass_values | {
        ("07700-900123", "phone")
    }
    redacted = [
        row.text for row in redact(documents(spark, texts)).orderBy("doc_id").tail(2)
    ]
    assert redacted == [texts[-2].replace("07700-900123", "[PHONE]"), texts[-1]]


def test_low_confidence_patterns_are_ignored(spark):
    addresses = [f"user{number}@example.org" for number in range(8)]
    generic = (
        [f"with {address}" for address in addresses]
        + ["with care"] * 60
        + ["with code_word"]
    )
    ambiguous = [
        f"see {value}"
        for value in (
            *addresses,
            *(f"10.0.0.{number}" for number in range(8)),
            "room_101",
        )
    ]
    duplicated = [f"write to {addresses[0]}"] * 20 + [
        "write to disk_drive",
        "write to tape_drive",
    ]
    reliable = [f"mail: {address}" for address in addresses] + ["mail: sam@localhost"]
    assert collect_discovered_values(
        spark, embed_in_prose(generic + ambiguous + duplicated + reliable)
    ) == {("sam@localhost", "email")}


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    seed_rows = [(f"CU-{number}", "customer") for number in range(7000, 7005)]
    seeds_df = spark.createDataFrame(
        [*seed_rows, seed_rows[0], (None, "customer"), ("x", None)],
        "value string, kind string",
    )
    texts = embed_in_prose(
        [f"{value} holds the account" for value in (*dict(seed_rows), "ZX-99812")]
    )
    assert collect_discovered_values(spark, texts, seeds=seeds_df) == {
        *seed_rows,
        ("ZX-99812", "customer"),
    }


def generate_fake_keys(count: int, length: int) -> list[str]:
    return [sha256(bytes([length, i])).hexdigest()[:length] for i in range(count)]


def test_seeds_include_credentials_but_not_benign_values(spark):
    password, token, api_key, digest = generate_fake_keys(4, 20)
    github_token = f"ghp_{generate_fake_keys(1, 36)[0]}"
    credential_phrases = [
        f"password={password}",
        f'TOKEN = "{token.upper()}"!!',
        f'{{"api_key": "{api_key}"}}',
        github_token,
    ]
    benign_phrases = [
        "token = next_token",
        "password: 123456",
        f"commit {digest}",
        "the secret is out since 2019",
    ]
    expected = {
        (value, "secret") for value in (password, token.upper(), api_key, github_token)
    }
    assert (
        collect_discovered_values(
            spark, embed_in_prose(credential_phrases + benign_phrases)
        )
        == expected
    )


def test_credentials_bootstrap_new_context_patterns(spark):
    *seed_keys, unseen_key = generate_fake_keys(7, 24)
    phrases = [f"token: {key}" for key in seed_keys] + [
        f"Authorization: Bearer {key}" for key in (*seed_keys, unseen_key)
    ]
    assert collect_discovered_values(spark, embed_in_prose(phrases)) == {
        (key, "secret") for key in (*seed_keys, unseen_key)
    }
    assert (unseen_key, "secret") not in collect_discovered_values(
        spark, embed_in_prose(phrases), settings=BootstrapConfig(max_passes=0)
    )


def test_redact_removes_credentials_and_preserves_clean_texts(corpus, corpus_texts):
    redacted = dict(redact(corpus).select("doc_id", "text").collect())
    sensitive_ids = {
        doc_id for doc_id, text in corpus_texts.items() if is_private(text)
    }
    assert any(map(ASSIGNED_TOKEN.search, corpus_texts.values())) and not any(
        map(is_private, redacted.values())
    )
    assert {
        doc_id for doc_id, text in corpus_texts.items() if redacted[doc_id] != text
    } == sensitive_ids


def test_detects_adjacent_identifiers(spark):
    phone = "+1 (202) 555-0143"
    card = "4111111111111111"
    other_card = "5555555555554444"
    texts = [
        f"{phone} {card}",
        f"10.0.0.1 {other_card} 2031",
        "1234567890123456 1234567890123457",
    ]
    assert collect_discovered_values(spark, texts) == {
        (phone, "phone"),
        (card, "card"),
        (other_card, "card"),
    }


def test_overlapping_spans_are_fully_redacted(spark):
    texts = [
        "a 4111111111111111@example.org b",
        "\U0001f600 +1 202.55.50.143 b",
        "1.2.3.4",
    ]
    redacted_df = redact(documents(spark, texts)).select("doc_id", "text")
    assert to_multiset(redacted_df) == to_multiset(
        enumerate(["a [EMAIL] b", "\U0001f600 [PHONE] b", "[IP]"])
    )


def test_edge_case_rows_pass_through_unchanged(spark, odd):
    assert to_multiset(
        find_personal_data(odd).select("doc_id", F.size("spans"))
    ) == to_multiset((row[0], 0) for row in make_edge_case_rows())
    assert redact(odd).columns == odd.columns and to_multiset(
        redact(odd)
    ) == to_multiset(odd)
    assert redact(odd.limit(0)).collect() == []
