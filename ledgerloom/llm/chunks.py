"""Split text at guaranteed token boundaries, so that each distinct chunk is tokenized only once.

Byte-level tokenizers pre-tokenize text into words, and no word continues from a non-whitespace character into
whitespace. Splitting at these boundaries yields exactly the same ids as tokenizing the whole text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import from_bytes, gather_lists, to_byte_buffer

ID_LIST_TYPE = pa.list_(pa.uint32())

# Pre-tokenizer patterns that are safe to chunk: the first keeps a word's leading space, the second drops whitespace.
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BARE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks. Text i consists of the ``distinct`` chunks at ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def expand(self, chunk_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct chunk, return one concatenated list per text."""
        return gather_lists(chunk_lists, self.codes, self.bounds)


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split before every space or line feed whose preceding character is guaranteed not to be whitespace."""
    data, text_offsets = to_byte_buffer(texts)
    separator_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(separator_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_whitespace = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_offsets[~may_follow_whitespace]] = is_boundary[
        text_offsets
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = from_bytes(data, chunk_offsets).dictionary_encode()
    return Chunks(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


def get_word_pattern(spec: dict) -> str:
    """Return the word pattern of a parsed tokenizer file. Raise ``ValueError`` if chunking could change token ids."""
    for token in spec["added_tokens"]:
        if any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"added token {token['content']} must match literally")
        if token["content"].split() != [token["content"]]:
            raise ValueError(f"added token {token['content']!r} holds white space")
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        if (split_steps, last_step["use_regex"], spec["normalizer"]) == (
            [],
            True,
            None,
        ):
            return SPACED_WORD_PATTERN
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        if (split_steps, last_step["use_regex"], normalizers) == (
            [_BARE_SPLIT],
            False,
            _NORMALIZERS,
        ):
            return BARE_WORD_PATTERN
    raise ValueError(
        "only byte-level tokenizers with one of the two standard word patterns are supported"
    )
