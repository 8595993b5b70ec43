"""Parse a message into its unquoted text and the passages at each quote level."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import add, itemgetter

from xxhash import xxh3_64_digest

_QUOTE_MARKERS = re.compile(r" {0,3}(?:>[ \t]*+)++")
_ATTRIBUTION = re.compile(r"(?:wrote|writes|said|schrieb|a écrit|escribió)\s*:\s*$")
_CODE_FENCE = re.compile(r" {0,3}(?:```[^`]*|~~~[^~]*)$")
# A leading character class lets the regex engine skip non-matching characters in a tight loop.
_SENTENCE_END = re.compile(
    r"([.!?。！？\n](?:(?<=[.!?])\s|(?<=[。！？])|(?<=\n)\s*\n))"
)

# Maps each passage's hash to its length in characters.
Passages = dict[int, int]


def hash_passages(block: str) -> Passages:
    """Hash the lines and sentences of a text block after normalizing case, whitespace and Unicode form.

    Line hashes still match in partial quotes, and sentence hashes still match after re-wrapping.
    """
    splits = [*_SENTENCE_END.split(block), ""]
    parts = {*block.split("\n"), *map(add, splits[::2], splits[1::2])}
    normalized = (
        " ".join(unicodedata.normalize("NFKC", part).casefold().split())
        for part in parts
    )
    return {
        int.from_bytes(xxh3_64_digest(part.encode()), signed=True): len(part)
        for part in normalized
        if part
    }


def parse_message(
    text: str, passages_of: Callable[[str], Passages] = hash_passages
) -> tuple[str, dict[int, Passages]]:
    """Return the text without quotes or their attribution lines, and the passages of each non-empty quote level.

    Level 0 is the author's own text, 1 a direct quote, 2 a nested quote, and so on. Text without quotes is
    returned unchanged. ``passages_of`` may be memoized, since a conversation quotes the same blocks repeatedly.
    """
    lines = _drop_attributions(list(_parse_quote_levels(text)))
    blocks = [
        (level, "\n".join(map(itemgetter(1), block)))
        for level, block in groupby(lines, itemgetter(0))
    ]
    passages_by_level = {}
    for level, block in blocks:
        if passages := passages_of(block.strip()):
            passages_by_level.setdefault(level, {}).update(passages)
    if any(level for level, _ in blocks):
        text = "\n\n".join(
            block.strip("\r\n")
            for level, block in blocks
            if not level and block.strip()
        )
    return text, passages_by_level


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and remaining text. Inside fenced code, ``>`` is not a quote marker."""
    in_code = False
    for line in text.split("\n"):
        if not in_code and (markers := _QUOTE_MARKERS.match(line)):
            yield markers[0].count(">"), line[markers.end() :]
        else:
            in_code ^= bool(_CODE_FENCE.match(line))
            yield 0, line


def _drop_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop lines like "On Monday, Sam wrote:" when the next non-blank line has a deeper quote level."""
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (level < next_level and _ATTRIBUTION.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]
