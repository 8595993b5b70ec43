"""Byte-level BPE pre-tokenization, merging and decoding for a vocabulary loaded from a ``tokenizers`` file."""

import heapq
import json
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ledgerloom.llm.batches import to_python_strings
from ledgerloom.llm.chunks import BARE_WORD_PATTERN, get_word_pattern

# Characters unchanged by normalization and consistent across all Unicode versions in use: ASCII, Latin,
# Cyrillic, dashes and quotes, and the basic CJK block. Chunks with other characters fall back to ``tokenizers``.
STABLE_CHARACTERS = (
    "\t\n\r -~\xa1-\u012f\u0131-\u017f\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5"
)


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 maps to itself; other bytes run in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


_BYTE_DECODER = _build_byte_decoder()
BYTE_ALPHABET = "".join(sorted(_BYTE_DECODER, key=_BYTE_DECODER.get))


class Vocabulary:
    """A byte-level BPE vocabulary. Raises ``ValueError`` if the tokenizer's ids cannot be reproduced exactly."""

    def __init__(self, tokenizer_file: str):
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE is supported")

        self._words = regex.compile(get_word_pattern(spec))
        self._folds_case = self._words.pattern == BARE_WORD_PATTERN
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        if any(map(self._words.fullmatch, self._special_ids)):
            raise ValueError("an added token must not be spelt like an ordinary word")
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = sorted(_BYTE_DECODER, key=_BYTE_DECODER.get)
        self._inner_ids = [ids[char] for char in alphabet]
        self._final_ids = [ids[char + suffix] for char in alphabet]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

        to_bytes, self._separator = (
            (_token_to_bytes, b"") if decoder else (str.encode, b" ")
        )
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in ids.items()}
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [bytes_by_id[token_id] for token_id in range(len(bytes_by_id))], pa.binary()
        )

    def split(self, chunks: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize chunks, returning the normalized words and special tokens along with the chunk offsets."""
        needs_fallback = pc.match_substring_regex(chunks, f"[^{STABLE_CHARACTERS}]")
        for token in self._special_ids:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        fast_path_chunks = pc.if_else(
            needs_fallback, "", pc.utf8_lower(chunks) if self._folds_case else chunks
        )
        words = list(map(self._words.findall, to_python_strings(fast_path_chunks)))
        for i, chunk in zip(
            np.flatnonzero(needs_fallback),
            to_python_strings(chunks.filter(needs_fallback)),
        ):
            words[i] = self._split_by_library(chunk)
        encoded = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        return encoded, np.cumsum([0, *map(len, words)])

    def _split_by_library(self, chunk: str) -> list[str]:
        words = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                words.append(part)
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._folds_case else part
                )
                words += [
                    _token_to_bytes(word).decode()
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def merge(self, word: str) -> list[int]:
        """Encode a word as token ids by repeatedly merging the lowest-rank pair, leftmost first. O(n log n)."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        *inner_bytes, final_byte = word.encode()
        symbols = [
            None,
            *map(self._inner_ids.__getitem__, inner_bytes),
            self._final_ids[final_byte],
            None,
        ]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((symbols[pos], symbols[right])) is not merge:
                continue
            symbols[pos], symbols[right] = merge[1], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in prev_pos[pos], pos:
                if new_merge := get_merge((symbols[left], symbols[next_pos[left]])):
                    heapq.heappush(heap, (new_merge, left))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string. Tokens are joined with spaces if no decoder is configured."""
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        in_vocab = flat_ids < len(self._spellings)
        offsets = offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids[in_vocab])
        )
        joined = to_python_strings(pc.binary_join(tokens, self._separator))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_BYTE_DECODER.__getitem__, token))
