"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, some segment starts
a chain in which, for every length l, the first l segments contain at most l * d / m differing bits.

The first segments of that chain therefore match exactly. All but the last contain fewer than d differences
in total, so when they are split into d parts, one part also matches exactly. A *probe* picks one start and
one such part, and buckets the fingerprints by those bits. Within a bucket, a candidate pair must satisfy the
distance budgets of the longer chains before its full distance is computed. Oversized buckets are split again
on a ring of their remaining bits, so no match is lost and no compared bucket exceeds ``bucket_limit`` members.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import nested_literal
from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class Probe:
    """Bit masks for the bucket key (``fixed``) and for each chain length with a nonzero budget (``chains``)."""

    fixed: int
    chains: tuple[int, ...]


@dataclass(frozen=True)
class Ring:
    """Pigeonring search parameters for a maximum Hamming distance d.

    With 2d + 1 segments, a chain's first two segments match exactly. d = 2 gives ten probes of about 38 bits each.
    """

    distance: int
    bucket_limit: int = 1024

    def __post_init__(self):
        # An oversized bucket needs enough free bits for any two adjacent segments to contain at least one.
        if self.distance < 0 or self.bucket_limit < 2 ** (self.distance + 1):
            raise ValueError(
                f"distance {self.distance} is negative or needs a greater bucket_limit"
            )

    @property
    def segments(self) -> int:
        return 2 * self.distance + 1

    @property
    def budgets(self) -> list[int]:
        return [
            length * self.distance // self.segments
            for length in range(3, self.segments)
        ]

    def probes(self, fixed_mask: int = 0) -> list[Probe]:
        """Return the probes for fingerprints already known to match on the bits in ``fixed_mask``."""
        ring = _merge_masks(
            [1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1],
            self.segments,
        )
        probes = []
        for start in range(self.segments):
            chain = ring[start:] + ring[:start]
            chains = tuple(sum(chain[:length]) for length in range(3, self.segments))
            probes += [
                Probe(fixed_mask | sum(chain[:2]) | part, chains)
                for part in _merge_masks(chain[2:-1], self.distance)
            ]
        return probes


def _merge_masks(masks: list[int], num_parts: int) -> list[int]:
    """Merge consecutive masks into ``num_parts`` masks of roughly equal size."""
    return [
        sum(masks[len(masks) * i // num_parts : len(masks) * (i + 1) // num_parts])
        for i in range(num_parts)
    ]


def find_spanning_edges(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``ring.distance``.

    Expects distinct ``fingerprint`` values. Each bucket emits at most one edge per member, pointing to the
    first member of its component in that bucket.
    """
    members = fingerprints.select("fingerprint", F.lit(0).alias("probe"))
    parent_masks = {0: 0}
    edge_dfs = []
    while parent_masks:
        probes, children = [], {}
        for parent_id, fixed_mask in parent_masks.items():
            child_probes = ring.probes(fixed_mask)
            children[parent_id] = [
                {"probe": i, "mask": _to_signed_long(p.fixed)}
                for i, p in enumerate(child_probes, len(probes))
            ]
            probes += child_probes
        probe_map = nested_literal(
            children, "map<string,array<struct<probe:int,mask:long>>>"
        )
        entries = members.select(
            "fingerprint", F.inline(probe_map[F.col("probe").cast("string")])
        )
        entries = entries.selectExpr(
            "fingerprint", "probe", "fingerprint & mask AS bucket"
        )
        bucket_sizes = entries.groupBy("probe", "bucket").count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > ring.bucket_limit)
            .drop("count")
            .hint("rebalance")
        )
        edge_dfs.append(
            _link_within_buckets(
                lookup(entries, oversized, ["probe", "bucket"], "left_anti"),
                probes,
                ring,
            )
        )
        parent_masks = {
            row.probe: probes[row.probe].fixed
            for row in oversized.select("probe").distinct().collect()
        }
        if parent_masks:
            members = materialize(
                lookup(entries, oversized, ["probe", "bucket"], "left_semi").drop(
                    "bucket"
                )
            )
    return reduce(DataFrame.unionByName, edge_dfs)


def _to_signed_long(mask: int) -> int:
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _link_within_buckets(
    entries: DataFrame, probes: list[Probe], ring: Ring
) -> DataFrame:
    chain_masks = np.array([probe.chains for probe in probes], np.uint64).T

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["members"].flatten().to_numpy()
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            member_masks = chain_masks[
                :, np.repeat(batch["probe"].to_numpy(), bucket_sizes)
            ]
            roots = np.arange(len(fingerprints))
            for left, right in _find_close_pairs(
                fingerprints.view(np.uint64), bucket_sizes, member_masks, ring
            ):
                roots = _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )

    buckets = entries.groupBy("probe", "bucket").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return (
        buckets.filter("size(members) > 1")
        .select("probe", "members")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_sizes: np.ndarray,
    chain_masks: np.ndarray,
    ring: Ring,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``ring.distance`` in each contiguous bucket, by increasing index offset."""
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices = np.arange(len(fingerprints))
    for offset in count(1):
        left = indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for chain_mask, budget in zip(chain_masks, ring.budgets):
            within_budget = np.bitwise_count(diff_bits & chain_mask[left]) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.distance]
        yield left, left + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and return, each index maps to the smallest in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
