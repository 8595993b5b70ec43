import json
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.bpe import (
    build_lexicon,
    decode_documents,
    encode_documents,
    count_words,
)
from ledgerloom.llm.corpus import tokenizer_path
from ledgerloom.llm.transducer import Transducer, compile_transducer
from ledgerloom.llm.vocabulary import STABLE_CHARACTERS, Vocabulary
from tests.llm.samples import to_multiset, documents, make_edge_case_rows

WORD_BPE = queries.WORD_TOKENIZER
BYTE_BPE = queries.PACKING_TOKENIZER
parametrize_vocabularies = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])


@cache
def ours(name: str) -> Vocabulary:
    return Vocabulary(tokenizer_path(name))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_round_trip(name: str, text: str | None) -> tuple[int, bytes, str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        library(name).decode(ids, skip_special_tokens=False),
    )


def assert_same_ids(name: str, text: str) -> None:
    words, _ = ours(name).split(pa.array([text]))
    ids = [
        token_id for word in words.to_pylist() for token_id in ours(name).merge(word)
    ]
    assert ids == library(name).encode(text, add_special_tokens=False).ids


def test_corpus_digests_match_reference_tokenizer(spark, usual, corpus_texts):
    encoded = {
        doc_id: reference_round_trip(WORD_BPE, text)
        for doc_id, text in corpus_texts.items()
    }
    assert to_multiset(queries.token_digests(spark, usual)) == to_multiset(
        (doc_id, count, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest())
        for doc_id, (count, ids, decoded) in encoded.items()
    )


@parametrize_vocabularies
def test_edge_case_rows_match_reference_tokenizer(odd, name):
    encoded_df = encode_documents(odd, ours(name), round_trip=True)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, *reference_round_trip(name, text))
        for doc_id, text in make_edge_case_rows()
    )
    assert to_multiset(decode_documents(encoded_df, ours(name))) == to_multiset(
        encoded_df.select("doc_id", "decoded")
    )
    if name == BYTE_BPE:
        assert to_multiset(encoded_df.select("doc_id", "decoded")) == to_multiset(
            (doc_id, text or "") for doc_id, text in make_edge_case_rows()
        )


@parametrize_vocabularies
def test_stable_character_splits_match_reference_tokenizer(name):
    characters = regex.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    assert_same_ids(
        name, "".join(f"a{char}b 1{char}! {char}{char}'S " for char in characters)
    )


@parametrize_vocabularies
@given(text=st.text() | st.text("aA'sl <|>e\u0301Σİ\n"))
@settings(max_examples=400, deadline=None)
def test_arbitrary_text_matches_reference_tokenizer(name, text):
    assert_same_ids(name, text)


def test_decode_ignores_null_and_unknown_ids(spark):
    count, ids, decoded = reference_round_trip(WORD_BPE, "hello world")
    input_rows = [(0, None), (1, b""), (2, b"\xff\xff\xff\x7f" + ids)]
    decoded_df = decode_documents(
        spark.createDataFrame(input_rows, "doc_id long, ids binary").coalesce(1),
        ours(WORD_BPE),
    )
    assert to_multiset(decoded_df) == to_multiset([(0, ""), (1, ""), (2, decoded)])


def test_lexicon_contains_most_frequent_words(spark):
    docs_df = documents(
        spark, ["Red red, RED green", "green blue; red blue green once", None]
    )
    counts = dict(count_words(docs_df, ours(WORD_BPE)).collect())
    assert counts == Counter(
        {"red": 4, "green": 3, "blue": 2, "once": 1, ",": 1, ";": 1}
    )
    lexicon = Transducer(
        build_lexicon(docs_df, ours(WORD_BPE), max_words=2).removeprefix("file:")
    )
    assert list(lexicon.lookup(pa.array(["red", "green", "blue"]))[0]) == [
        True,
        True,
        False,
    ]


def test_known_words_use_lexicon_ids(spark, tmp_path):
    # Use fake token IDs to verify that the result comes from the lexicon.
    (tmp_path / "made-up.arrow").write_bytes(compile_transducer({"red": [7, 8]}))
    encoded_df = encode_documents(
        documents(spark, ["red blue"]), ours(WORD_BPE), str(tmp_path / "made-up.arrow")
    )
    assert (
        encoded_df.first().ids
        == np.array([7, 8], "<u4").tobytes() + reference_round_trip(WORD_BPE, "blue")[1]
    )


def test_encodes_empty_input_and_blank_documents(spark, odd):
    assert encode_documents(odd.limit(0), ours(WORD_BPE)).collect() == []
    blank_df = encode_documents(
        documents(spark, [None, " "]).repartition(2), ours(WORD_BPE), round_trip=True
    )
    assert to_multiset(blank_df) == to_multiset([(0, 0, b"", ""), (1, 0, b"", "")])


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text("utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        Vocabulary(str(tmp_path / "changed.json"))


def make_transducer(entries: dict, directory: Path) -> Transducer:
    (directory / "arcs").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "arcs"))


WORDS = st.text("ab\x00é", max_size=5)


@given(
    entries=st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)),
    others=st.lists(WORDS),
)
@settings(deadline=None)
def test_transducer_matches_dict_lookup(tmp_path_factory, entries, others):
    lookup_words = [*others, *entries]
    accepted, ids = make_transducer(entries, tmp_path_factory.mktemp("arcs")).lookup(
        pa.array(lookup_words, pa.string())
    )
    assert list(accepted) == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [
        entries[word] for word in lookup_words if word in entries
    ]


def test_transducer_shares_suffixes(tmp_path):
    """Expect two arcs for each of the three stems, shared arcs for "ing" and "ed", and one terminal arc."""
    stems = {"ab": 1, "cd": 2, "fh": 3}
    suffixes = {"ing": 4, "ed": 5}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert make_transducer(entries, tmp_path).arc_count == 3 * 2 + 3 + 2 + 1
