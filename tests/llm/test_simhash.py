import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import queries
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.pigeonring import Ring, find_spanning_edges
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def reference_result(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = group_by_hamming_distance(
        [fingerprint for _, fingerprint in hashed_rows], 2
    )
    rows_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_rows
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in rows_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def test_corpus_matches_brute_force_reference(spark, usual, corpus_texts):
    expected = reference_result(list(corpus_texts.items()))
    assert to_multiset(queries.near_duplicates(spark, usual)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_edge_case_rows_match_brute_force_reference(odd):
    actual = find_near_duplicate_groups(odd).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == to_multiset(reference_result(make_edge_case_rows()))


def test_bit_counts_do_not_overflow_on_long_text():
    text = "again " * 70_000 + generate_prose(0, 10_000)
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_deduplication_keeps_one_row_per_group(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            make_edge_case_rows(), reference_result(make_edge_case_rows())
        )
        if doc_id == component_id
    }
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_handles_many_near_duplicates_and_null_id(spark):
    rows = [(i or None, f"{generate_prose(7, 600)} ending{i}") for i in range(200)]
    ids, texts = zip(*rows)
    actual_df = find_near_duplicate_groups(documents(spark, texts, doc_id=ids)).select(
        "doc_id", "component_id"
    )
    expected = reference_result(rows)
    assert len({fingerprint for _, fingerprint, _ in expected}) > len(
        {component_id for *_, component_id in expected}
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, component_id) for doc_id, _, component_id in expected
    )


def test_empty_table(odd):
    assert (
        find_near_duplicate_groups(odd.limit(0)).collect()
        == drop_near_duplicates(odd.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_probes_cover_all_pairs_within_distance(distance):
    ring = Ring(distance)
    for fixed_mask in 0, ring.probes()[1].fixed:
        probes, free_bits = ring.probes(fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        for diff_mask in map(sum, combinations(free_bits, distance)):
            assert any(
                all(
                    (diff_mask & chain).bit_count() <= budget
                    for chain, budget in zip(probe.chains, ring.budgets)
                )
                for probe in probes
                if not diff_mask & probe.fixed
            )


@pytest.mark.parametrize(
    "ring",
    [Ring(0), Ring(1), Ring(2), Ring(2, bucket_limit=32), Ring(3), Ring(6)],
    ids=repr,
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, ring):
    """Most fingerprints share their upper 48 bits, so a low ``bucket_limit`` forces bucket splits."""
    rng = random.Random(1)
    fingerprints = {-(2**40) + rng.getrandbits(16) for _ in range(700)}
    for centre in (rng.getrandbits(62) for _ in range(30)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(4)))
            for _ in range(9)
        }
    edges = find_spanning_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        ring,
    ).collect()
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, ring.distance
    )


def test_connected_components_handles_long_path_star_and_cycles(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(250)
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component)) for node, component in components.items()
    )
