"""Test that tokenization for packing matches the reference tokenizer without redundant work. All texts are synthetic."""

import json
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import packing, queries
from ledgerloom.llm.corpus import tokenizer_path
from ledgerloom.llm.vocabulary import STABLE_CHARACTERS
from tests.llm.samples import to_multiset, documents

TOKENIZER_FILE = tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


@cache
def encoder() -> packing._ChunkEncoder:
    return packing._ChunkEncoder(Path(TOKENIZER_FILE).read_text("utf-8"), by_words=True)


def assert_same_ids(texts: list[str]) -> None:
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder().encode(pa.array(texts, pa.string())).to_pylist() == expected


def assert_same_pieces(spark, tokenizer_file: str) -> None:
    texts = ["A zorblat, it's\n\n  12 Zorblats. ÿ\x00 λόγος<|endoftext|>", ""]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        ).tobytes()
        for text in texts
    ]
    pieces_df = packing.tokenize_and_split(documents(spark, texts), tokenizer_file)
    assert to_multiset(pieces_df.select("doc_id", "ids")) == to_multiset(
        enumerate(expected)
    )


def test_tokenizer_merges_words_once_and_pre_tokenizes_only_fallback_chunks(
    spark, monkeypatch
):
    merge_inputs = []
    pre_tokenizer_inputs = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer: Tokenizer, texts: list[str], **kwargs) -> list:
        (
            merge_inputs if tokenizer.pre_tokenizer is None else pre_tokenizer_inputs
        ).extend(texts)
        return original_encode(tokenizer, texts, **kwargs)

    docs_df = documents(
        spark,
        [
            "A zorblat zorblat, zorblat. λόγος",
            "The zorblat's zorblat7 zorblat!\n\n  zorblat",
        ],
    )
    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda df, func, _: list(func(df.toArrow().to_batches(1))),
    )
    packing.tokenize_and_split(docs_df, TOKENIZER_FILE)
    assert "".join(merge_inputs + pre_tokenizer_inputs).count("zorblat") == 1
    assert regex.findall(r"\w+", "".join(pre_tokenizer_inputs)) == ["λόγος"]


def test_stable_characters_match_reference_tokenizer():
    characters = regex.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    assert_same_ids([f"a{char}b 1{char}! {char}{char}'s {char}" for char in characters])


def test_short_whitespace_and_word_combinations_match_reference_tokenizer():
    assert_same_ids(list(map("".join, product(" \n\t's1.", repeat=5))))


TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x0b\x7f\x85\xa0 '.\\atsÿ²1я漢λ",
    "  ",
    "\x7f \x7f",
    "'ll",
    "the",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
@settings(max_examples=500, deadline=None)
def test_arbitrary_texts_match_reference_tokenizer(texts):
    assert_same_ids(texts)


@pytest.mark.parametrize(
    "token, merges, options",
    [
        ("ÿ,", [["ÿ", ","]], {}),
        ("Ġzorblat", [], {"ignore_merges": True}),
        ("t</w>", [], {"end_of_word_suffix": "</w>"}),
    ],
)
def test_word_boundary_sensitive_models_match_reference_tokenizer(
    spark, tmp_path, token, merges, options
):
    spec = json.loads(TOKENIZER.to_str())
    model = spec["model"]
    model |= {
        "vocab": model["vocab"] | {token: len(model["vocab"])},
        "merges": merges + model["merges"],
    } | options
    (tmp_path / "changed.json").write_text(json.dumps(spec | {"added_tokens": []}))
    assert_same_pieces(spark, str(tmp_path / "changed.json"))


def test_case_folding_vocabulary_matches_reference_tokenizer(spark):
    assert_same_pieces(spark, tokenizer_path(queries.WORD_TOKENIZER))
