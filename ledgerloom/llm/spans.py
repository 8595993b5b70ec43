"""Finding, reading and replacing stretches of a text with built-in functions.

A span has a ``start`` and an exclusive ``end`` in code points from 0. A text may hold any number of
spans: nothing here walks the whole text once per span.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let, prefix_scan

_BLOCK_SIZE = 1024


def find_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of the leftmost non-overlapping matches of a pattern that is never empty."""

    def span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(strides, lambda stride, before: stride + before)
        return F.when(F.size(values) > 0, F.zip_with(values, ends, span)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def split_into_blocks(text: Column) -> Column:
    """A text prepared for ``excerpt``. A plain substring would count code points from the very beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)


def block_substring(blocks: Column, start: Column, end: Column) -> Column:
    """The part of the text from ``start`` to ``end`` that exists; empty if ``end`` comes first."""
    start = F.greatest(start, F.lit(0))
    numbers = F.sequence(
        (start / _BLOCK_SIZE).cast("int"),
        (F.greatest(start, end) / _BLOCK_SIZE).cast("int"),
    )
    around = F.concat_ws("", F.transform(numbers, lambda number: F.get(blocks, number)))
    return F.substring(around, start % _BLOCK_SIZE + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """The text with each of the ``spans``, sorted by start, swapped for ``replacement(span, characters hidden)``.

    Where spans overlap, the later one hides only what is left of it, and vanishes if nothing is.
    """

    def rewritten(blocks: Column, reach: Column) -> Column:
        def up_to_end_of(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            hidden = span.end - F.greatest(span.start, done)
            return F.when(
                hidden > 0,
                F.concat(
                    block_substring(blocks, done, span.start), replacement(span, hidden)
                ),
            )

        return F.concat_ws(
            "",
            F.transform(spans, up_to_end_of),
            F.substr(text, F.element_at(reach, -1) + 1),
        )

    reaches = prefix_scan(spans.end, F.greatest)
    changed = let(
        split_into_blocks(text),
        lambda blocks: let(reaches, lambda reach: rewritten(blocks, reach)),
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)
