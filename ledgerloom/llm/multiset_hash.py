"""Homomorphic fingerprints of the multiset of a text's paragraphs. Built-in functions only.

Each paragraph, a non-empty line, is hashed to a vector of 64 lanes, and a fingerprint is the sum of these
vectors modulo 2**32. So order does not matter and repeats do; a paragraph is inserted by adding its vector
and deleted by subtracting it; and the fingerprints of documents add up to that of their collection.

The entries of a paragraph's vector are small and centred on zero. A fingerprint is therefore also a random
projection of its multiset, and the angle between two of them tells how much they share. Accidental
collisions are negligible, but the hash is not meant to withstand a forger.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import sanitized_text
from ledgerloom.llm.expressions import let, array_sum

LANES = 64
LANE_BITS = 32

_MODULUS = 1 << LANE_BITS
_HEX_DIGITS = LANE_BITS // 4


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and the ``fingerprint`` in hex. It is zero for a null, empty or all-line-feed text."""
    return docs.select(
        "doc_id", to_hex(fingerprint(sanitized_text())).alias("fingerprint")
    )


def fingerprint_groups(docs: DataFrame, by: str) -> DataFrame:
    """Per value of a column, as ``group``: the ``fingerprint`` of all its texts, to compare two copies of a corpus.

    Lanes are summed within each task first, so a huge group costs no more than a small one. Null is a group.
    """
    lanes = docs.select(
        F.col(by).alias("group"),
        F.posexplode(_to_signed_lanes(fingerprint(sanitized_text()))).alias(
            "lane", "n"
        ),
    )
    sums = lanes.groupBy("group", "lane").agg(
        F.pmod(F.sum("n"), F.lit(_MODULUS)).alias("n")
    )
    return sums.groupBy("group").agg(
        to_hex(F.sort_array(F.collect_list(F.struct("lane", "n"))).n).alias(
            "fingerprint"
        )
    )


def fingerprint(text: Column) -> Column:
    """The lanes of a text. Each of eight seeded hashes of a paragraph feeds eight lanes, one byte each."""

    def eight_lanes(hashes: Column) -> Column:
        def lane(shift: Column) -> Column:
            def add(sofar: Column, value: Column) -> Column:
                return sofar + F.call_function("shiftright", value, shift).bitwiseAND(
                    255
                )

            summed = F.aggregate(hashes, F.lit(0).cast("long"), add)
            return F.pmod(
                2 * summed - 255 * F.size(hashes).cast("long"), F.lit(_MODULUS)
            )

        return F.transform(F.sequence(F.lit(0), F.lit(56), F.lit(8)), lane)

    def all_lanes(paragraphs: Column) -> Column:
        def seeded(seed: Column) -> Column:
            return let(
                F.transform(paragraphs, lambda paragraph: F.xxhash64(seed, paragraph)),
                eight_lanes,
            )

        return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LANES // 8)), seeded))

    return let(
        F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), ""), all_lanes
    )


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after adding the paragraphs of a text, without reading the rest of the document."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda held, added: F.pmod(held + added, F.lit(_MODULUS)),
    )


def remove_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after removing the paragraphs of a text. It undoes ``insert``, in any order."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda held, gone: F.pmod(held - gone, F.lit(_MODULUS)),
    )


def estimate_similarity(lanes: Column, other_lanes: Column) -> Column:
    """1 for equal fingerprints; else an estimate, give or take 1/8, of the cosine of their multisets, from 0."""

    def dot(left: Column, right: Column) -> Column:
        return array_sum(F.zip_with(left, right, lambda a, b: a * b), "double")

    def cosine(left: Column, right: Column) -> Column:
        estimate = F.try_divide(
            dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
        )
        return F.when(left == right, 1.0).otherwise(
            F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        )

    return let(
        _to_signed_lanes(lanes),
        lambda left: let(
            _to_signed_lanes(other_lanes), lambda right: cosine(left, right)
        ),
    )


def _to_signed_lanes(lanes: Column) -> Column:
    return F.transform(
        lanes,
        lambda lane: F.when(lane >= _MODULUS // 2, lane - _MODULUS).otherwise(lane),
    )


def to_hex(lanes: Column) -> Column:
    return F.lower(
        F.concat_ws(
            "", F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0"))
        )
    )


def from_hex(digits: Column) -> Column:
    groups = F.regexp_extract_all(digits, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("long"))
