"""Graph algorithms implemented as iterative joins.

Nodes have an `id`; edges have a `src` and a `dst`. Edges are never collected. The state, one row
per node, is broadcast if small enough and shuffled otherwise, and is written to shared storage
after every pass. All loops run until convergence, regardless of path length.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from waybill.operators.joins import make_join_hint
from waybill.operators.sizes import choose_num_partitions
from waybill.sources.storage import cached, snapshot

JoinHint = Callable[[DataFrame], DataFrame]

_RANK_STEPS_PER_PASS = 6


def node_state_hint(nodes: DataFrame) -> JoinHint:
    """Return the join hint for per-node tables with up to two ids and a few numeric columns."""
    placeholders = [lit(0.0).alias(name) for name in ("x", "y", "z")]
    return make_join_hint(
        nodes.select("id", col("id").alias("other_id"), *placeholders)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each node's PageRank `score` over edges with a `weight`, to a relative `tolerance`.

    Solves `x = 1 + damping * inflow(x)` and normalises `x` to sum to one, which is equivalent to
    letting dangling nodes teleport to any node. In this form the maximum change in a step bounds
    every node's relative error, so the tolerance is guaranteed.
    """
    hint = node_state_hint(nodes)
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    self_loops = nodes.select(col("id").alias("src"), col("id").alias("dst"), lit(0.0))
    transitions = (
        edges.join(hint(outflow), "src")
        .select("src", "dst", damped_weight)
        .union(self_loops)
    )

    scores = nodes.select("id", lit(1 / (1 - damping)).alias("score"))
    with cached(
        transitions.repartition(choose_num_partitions(edges), "dst")
    ) as transitions:
        while True:
            for _ in range(_RANK_STEPS_PER_PASS):
                src_scores = hint(scores.select(col("id").alias("src"), "score"))
                contributions = transitions.join(src_scores, "src").groupBy(
                    col("dst").alias("id")
                )
                scores = contributions.agg(
                    (1 + F.sum(col("share") * col("score"))).alias("score"),
                    F.max(when(col("src") == col("dst"), col("score"))).alias("before"),
                )
            scores = snapshot(scores)
            delta = F.abs(col("score") - col("before"))
            max_delta, total = scores.agg(F.max(delta), F.sum("score")).first()
            if max_delta is None or max_delta < tolerance / 2:
                return scores.select("id", (col("score") / lit(total)).alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's `component`, labelled with its smallest id. Edges are undirected.

    Each pass merges every component into its smallest-id neighbour and contracts the graph, so
    even a long chain takes only a logarithmic number of passes.
    """
    hint = node_state_hint(nodes)
    labels = nodes.select("id", col("id").alias("component"))
    while True:
        oriented_edges = edges.select(
            greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
        )
        edges = snapshot(oriented_edges.where(col("src") != col("dst")).distinct())
        if edges.isEmpty():
            return labels
        roots = _find_roots(edges.groupBy("src").agg(F.min("dst").alias("dst")), hint)
        labels = snapshot(remap_ids(labels, "component", roots, hint))
        edges = remap_ids(remap_ids(edges, "src", roots, hint), "dst", roots, hint)


def bellman_ford(
    nodes: DataFrame,
    edges: DataFrame,
    source: object,
    start: Column,
    offer: Column,
    floor: Column,
) -> DataFrame:
    """Return each reachable node's minimum `label` over all paths from `source` (Bellman-Ford).

    The source has the label `start`. `offer` computes the candidate label for an edge's `dst` from
    the edge's columns and the `label` of its `src`, or null if the edge can't be traversed. `floor`
    is a lower bound on an edge's candidate label. Edges that can no longer improve a label are
    periodically pruned, so later passes read few edges.
    """
    hint = node_state_hint(nodes)
    labels = nodes.where(col("id") == source).select(
        "id", start.alias("label"), lit(True).alias("improved")
    )
    for iteration in count(1):
        frontier = labels.where("improved").select(col("id").alias("src"), "label")
        candidates = edges.join(hint(frontier), "src").select(
            col("dst").alias("id"), offer.alias("offer")
        )
        current_label = F.min("label")
        best_candidate = F.min("offer")
        labels = snapshot(
            candidates.dropna()
            .unionByName(labels.drop("improved"), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                least(current_label, best_candidate).alias("label"),
                (current_label.isNull() | (best_candidate < current_label)).alias(
                    "improved"
                ),
            )
        )
        if labels.where("improved").isEmpty():
            return labels.drop("improved")
        if iteration.bit_count() == 1:
            reached = labels.select("id", "label")
            cannot_improve = (col("dst") == col("id")) & (floor >= col("label"))
            edges = snapshot(edges.join(hint(reached), cannot_improve, "left_anti"))


def remap_ids(
    df: DataFrame, column: str, id_mapping: DataFrame, hint: JoinHint
) -> DataFrame:
    """Replace the ids in `column` using an (old id, new id) table. Unmapped ids are unchanged."""
    lookup = hint(id_mapping.toDF("_old", "_new"))
    joined = df.join(lookup, col(column) == col("_old"), "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def _find_roots(parents: DataFrame, hint: JoinHint) -> DataFrame:
    """Map every node of a forest to its root by pointer jumping, halving the depth each pass."""
    while True:
        parents = snapshot(parents)
        non_roots = parents.select(col("src").alias("dst"))
        if parents.join(hint(non_roots), "dst", "left_semi").isEmpty():
            return parents
        parents = remap_ids(parents, "dst", parents, hint)
