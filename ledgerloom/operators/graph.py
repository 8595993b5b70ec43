"""Graph traversal to arbitrary depth using iterative joins.

Pointer jumping resolves a chain of n edges in about log2(n) iterations. Each iteration is materialized,
which keeps query plans short and limits recomputation after executor loss to one iteration. There is
no iteration limit: traversal stops when an iteration makes no progress, which also detects cycles.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize_and_count

# Pointer jumping around a cycle doubles the edge length on every iteration; cap it to prevent overflow.
_MAX_EDGE_LENGTH = 2**31


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``root`` and ``depth`` of every ``node`` that has a ``parent``.

    The outcome is ``rooted`` if the path ends at a node without a parent, and ``dangling`` if it ends at one
    whose parent is unknown. If it enters a cycle, the outcome is ``loop`` and root and depth are null.
    """
    parents = nodes.selectExpr("node AS parent", "parent IS NULL AS is_origin")
    initial_paths = lookup(
        nodes.filter("parent IS NOT NULL"), parents, ["parent"]
    ).selectExpr(
        "node",
        "nvl2(is_origin, parent, node) AS root",
        "nvl2(is_origin, 1L, 0L) AS depth",
        "CASE WHEN is_origin THEN 'rooted' WHEN is_origin IS NULL THEN 'dangling' END AS outcome",
    )

    def jump_pointers(paths: DataFrame) -> DataFrame:
        next_hops = paths.selectExpr(
            "node AS root", "struct(root, depth, outcome) AS onward"
        )
        extended_paths = lookup(
            paths.filter("outcome IS NULL"), next_hops, ["root"]
        ).selectExpr(
            "node", "onward.root", "depth + onward.depth AS depth", "onward.outcome"
        )
        return paths.filter("outcome IS NOT NULL").unionByName(extended_paths)

    return _iterate_until_converged(
        initial_paths, jump_pointers, "outcome IS NULL"
    ).selectExpr(
        "node",
        "coalesce(outcome, 'loop') AS outcome",
        "nvl2(outcome, root, NULL) AS root",
        "nvl2(outcome, try_cast(depth AS int), NULL) AS depth",
    )


def compute_max_depths(nodes: DataFrame) -> DataFrame:
    """Compute the longest path length from each ``node`` through its ``inputs``, a list of upstream nodes.

    ``depth`` is null for a node that is part of a cycle or depends on one.
    """
    state = _iterate_until_converged(
        _init_state(nodes, "0L"),
        lambda state: _propagate_step(
            state, extended="via.value + steps", best="max", better="greatest"
        ),
        "size(links) > 0",
    )
    return state.selectExpr("node", "IF(size(links) = 0, int(value), NULL) AS depth")


def find_nearest_origins(nodes: DataFrame) -> DataFrame:
    """Find the nearest upstream ``origin`` label for every ``node`` that can reach one through ``inputs``.

    Returns ``distance`` and ``origin``, breaking ties by the smallest label. Labelled nodes have distance 0.
    """
    state = _init_state(nodes, "nvl2(origin, struct(0L AS distance, origin), NULL)")
    candidate = "nvl2(via.value, struct(via.value.distance + steps AS distance, via.value.origin), NULL)"
    return _propagate_min_values(state, candidate).selectExpr(
        "node", "int(value.distance) AS distance", "value.origin"
    )


def find_min_origins(nodes: DataFrame) -> DataFrame:
    """Like ``find_nearest_origins``, but return the smallest ``origin`` at any distance, including the node's own."""
    return _propagate_min_values(_init_state(nodes, "origin"), "via.value").selectExpr(
        "node", "value AS origin"
    )


def _propagate_min_values(state: DataFrame, extended: str) -> DataFrame:
    """Propagate minimum values until convergence and return the nodes with a non-null value."""
    state, num_updated = materialize_and_count(state, "value IS NOT NULL")
    while num_updated:
        state, num_updated = materialize_and_count(
            _propagate_step(state, extended=extended, best="min", better="least"),
            "improved",
        )
    return state.filter("value IS NOT NULL")


def _init_state(nodes: DataFrame, value_expr: str) -> DataFrame:
    edges_expr = "transform(coalesce(inputs, array()), input -> struct(input AS input, 1L AS steps))"
    return nodes.selectExpr("node", f"{value_expr} AS value", f"{edges_expr} AS links")


def _propagate_step(
    state: DataFrame, *, extended: str, best: str, better: str
) -> DataFrame:
    """Run one iteration: aggregate each node's input values and apply pointer jumping to its edges.

    An input that is unknown or has no edges is final, so the edge to it is dropped. An input with one edge
    can only change through that edge, so it is bypassed. The number of edges never increases.
    """
    inputs = state.selectExpr(
        "node AS input",
        "struct(value, size(links) AS degree, get(links, 0) AS link) AS via",
    )
    next_edge = f"""CASE coalesce(via.degree, 0)
                     WHEN 0 THEN NULL
                     WHEN 1 THEN struct(via.link.input, least(steps + via.link.steps, {_MAX_EDGE_LENGTH}) AS steps)
                     ELSE struct(input, steps) END"""
    updated_df = (
        lookup(state.selectExpr("node", "value", "inline(links)"), inputs, ["input"])
        .groupBy("node", F.col("value").alias("old"))
        .agg(
            F.expr(f"{best}({extended}) AS offered"),
            F.expr(f"collect_list({next_edge}) AS links"),
        )
        .selectExpr("node", "old", f"{better}(old, offered) AS value", "links")
        .selectExpr("node", "value", "links", "value IS DISTINCT FROM old AS improved")
    )
    resolved_df = state.filter("size(links) = 0").withColumn("improved", F.lit(False))
    return resolved_df.unionByName(updated_df)


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], is_unresolved: str
) -> DataFrame:
    """Repeat ``step`` until all rows are resolved or an iteration resolves none."""
    state, num_unresolved = materialize_and_count(state, is_unresolved)
    prev_unresolved = None
    while num_unresolved not in (0, prev_unresolved):
        prev_unresolved = num_unresolved
        state, num_unresolved = materialize_and_count(step(state), is_unresolved)
    return state
