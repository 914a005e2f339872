"""Community detection using a parallel, multi-start variant of the Louvain method.

Each node moves to the neighbouring community with the highest modularity gain. Whole communities
then move in the same way (Blondel et al., 2008), and the two phases alternate until neither
improves modularity. All moves are chosen simultaneously in a join and can conflict, so a step is
accepted only if modularity increases.

A single search can get stuck in a poor local optimum, so several searches with different
initialisations run in the same joins, each on its own copy of the graph. Once none is expected to
clearly beat the best score, the best search continues alone until it converges.

Modularity and gains are scaled by the square of the total degree. This makes them integers, so
their sums, and therefore the communities, don't depend on the partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waybill.functions.draws import random_unit
from waybill.operators.graph import JoinHint, node_state_hint, remap_ids
from waybill.operators.sizes import choose_num_partitions
from waybill.sources.storage import cached, snapshot

# After this many consecutive conflicts, apply only the single best move, which can't conflict.
_MAX_CONFLICTS = 3

# While several searches are running, defer moves whose expected relative gain is below this.
_MIN_RELATIVE_GAIN = 0.03


@dataclass(frozen=True)
class _SearchState:
    """State of one search. `nodes` holds each node's community and best move.

    `nodes` may also contain rows from other searches. `achieved` is the modularity gain over
    singleton communities, and `promised` is the total expected gain of all best moves.
    """

    nodes: DataFrame
    achieved: int
    promised: int
    best_mover: int
    clashes: int = 0


def detect_communities(edges: DataFrame, num_starts: int = 10) -> DataFrame:
    """Return the `community` of each node `id`, labelled with the community's smallest id.

    Edges are undirected and have a `src`, a different `dst` and an integer `weight`. The first
    search starts from singleton communities, the rest of the first half from the pairs with the
    highest merge gain, and the second half from a few random communities.
    """
    adjacency = _sum_edge_weights(
        edges.select("src", "dst", "weight").union(edges.select("dst", "src", "weight"))
    )
    degrees = adjacency.groupBy(col("src").alias("name")).agg(
        F.sum("weight").alias("degree")
    )
    indexed_nodes = snapshot(
        degrees.withColumn("first", monotonically_increasing_id() * num_starts)
    )
    total_degree = indexed_nodes.agg(F.sum("degree")).first()[0]
    if total_degree is None:
        return indexed_nodes.select(
            col("name").alias("id"), col("name").alias("community")
        )

    # Copies of a node get consecutive ids. Random values use the partition-independent `lot` hash.
    search_id = explode(sequence(lit(0), lit(num_starts - 1))).alias("search")
    nodes = indexed_nodes.select("*", search_id).withColumns(
        {"id": col("first") + col("search"), "lot": xxhash64("name", "search")}
    )
    hint = node_state_hint(nodes)
    base_ids = indexed_nodes.select("name", "first")
    indexed_edges = remap_ids(
        remap_ids(adjacency, "src", base_ids, hint), "dst", base_ids, hint
    ).select("*", search_id)
    adjacency = snapshot(
        indexed_edges.selectExpr("src + search AS src", "dst + search AS dst", "weight")
    )

    is_random_start = col("search") >= (num_starts + 1) // 2
    random_community = pmod("lot", 2 + col("search") % 3) * num_starts + col("search")
    nodes = nodes.withColumn(
        "community", when(is_random_start, random_community).otherwise(col("id"))
    )
    pairs = _find_best_merge_pairs(
        nodes.where((col("search") > 0) & ~is_random_start),
        adjacency,
        total_degree,
        hint,
    )
    nodes = snapshot(remap_ids(nodes, "community", pairs, hint))
    coarse_optimizer = _ModularityOptimizer(
        total_degree,
        num_starts,
        hint,
        least_lead=_MIN_RELATIVE_GAIN,
        downward_share=0.5,
    )
    fine_optimizer = _ModularityOptimizer(
        total_degree, 1, hint, least_lead=0.0, downward_share=1.0
    )
    assignments, _ = fine_optimizer.best_search(
        *coarse_optimizer.best_search(nodes, adjacency)
    )

    members = snapshot(
        assignments.join(nodes.select("id", "name"), "id").select("name", "community")
    )
    labels = members.groupBy("community").agg(F.min("name").alias("least"))
    return (
        members.join(hint(labels), "community")
        .select("name", "least")
        .toDF("id", "community")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    pairs = edges.where(col("src") != col("dst")).groupBy("src", "dst")
    return pairs.agg(F.sum("weight").alias("weight"))


def _find_best_merge_pairs(
    nodes: DataFrame, edges: DataFrame, total_degree: int, hint: JoinHint
) -> DataFrame:
    """Return the (larger id, smaller id) pairs of nodes that are each other's best merge.

    Search 1 uses the exact gains. Later searches add increasing noise to explore other pairs.
    """
    endpoints = nodes.select("id", "degree", "lot", "search")
    joined = edges.join(hint(endpoints.withColumnRenamed("id", "src")), "src").join(
        hint(endpoints.drop("search").toDF("dst", "dst_degree", "dst_lot")), "dst"
    )
    gain = col("weight") * float(total_degree) - col("degree").cast("double") * col(
        "dst_degree"
    )
    noise = random_unit(0, "pair", col("lot").bitwiseXOR(col("dst_lot")))
    merge_score = struct(gain * F.pow(noise, col("search") - 1), noise)
    best_neighbours = (
        joined.where(gain > 0)
        .groupBy("src")
        .agg(max_by("dst", merge_score).alias("dst"))
    )
    pairs = best_neighbours.groupBy(greatest("src", "dst"), least("src", "dst")).count()
    return pairs.where(col("count") == 2).drop("count")


@dataclass(frozen=True)
class _ModularityOptimizer:
    """Runs all searches in parallel. An id modulo `starts` identifies its search.

    Iteration continues while any search is expected to beat the best score by a relative margin
    of more than `least_lead`.
    """

    total: int
    starts: int
    hint: JoinHint
    least_lead: float
    downward_share: float

    def best_search(
        self, nodes: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Alternate node moves and community merges; return the best search's nodes and edges."""
        while True:
            states = self._climb(nodes, edges, [0] * self.starts)
            nodes, scores = self._nodes_of(states), [state.achieved for state in states]
            merges = self._climb(*self._contracted(nodes, edges), scores)
            if all(
                score + merge.achieved <= max(scores)
                for score, merge in zip(scores, merges)
            ):
                best_search_id = scores.index(max(scores))
                in_best_search = col("src") % self.starts == best_search_id
                return nodes.where(self._search() == best_search_id), snapshot(
                    edges.where(in_best_search)
                )
            merged = self._nodes_of(merges).select("id", "community")
            nodes = snapshot(remap_ids(nodes, "community", merged, self.hint))

    def _contracted(
        self, nodes: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Contract each community into a single node in its own singleton community."""
        assignments = nodes.select("id", "community")
        community_edges = remap_ids(
            remap_ids(edges, "src", assignments, self.hint),
            "dst",
            assignments,
            self.hint,
        )
        communities = nodes.groupBy("community").agg(
            F.sum("degree").alias("degree"), F.min("lot").alias("lot")
        )
        return snapshot(communities.withColumn("id", col("community"))), snapshot(
            _sum_edge_weights(community_edges)
        )

    def _climb(
        self, nodes: DataFrame, edges: DataFrame, base_scores: Sequence[int]
    ) -> list[_SearchState]:
        """Move nodes until no search is expected to beat the best score by over `least_lead`."""
        # A zero-weight self-loop makes each node's current community one of its candidates.
        candidate_edges = edges.union(nodes.select("id", "id", lit(0)))
        with cached(
            candidate_edges.repartition(choose_num_partitions(edges), "src")
        ) as candidate_edges:
            states = self._assess(nodes, candidate_edges)
            for step in count():
                scores = [
                    base + state.achieved for base, state in zip(base_scores, states)
                ]
                expected_gain = max(
                    score + state.promised for score, state in zip(scores, states)
                ) - max(scores)
                if expected_gain <= self.least_lead * abs(max(scores)):
                    return states
                should_move = self._moves(step, states)
                target = when(should_move, col("best.target")).otherwise(
                    col("community")
                )
                moved = self._nodes_of(states).withColumn("community", target)
                states = list(
                    map(
                        _update_search_state,
                        states,
                        self._assess(moved, candidate_edges),
                    )
                )

    def _moves(self, step: int, states: Sequence[_SearchState]) -> Column:
        """Return a predicate for the nodes that apply their best move in this step.

        Moving to a larger community is always allowed. To stop neighbours from simply swapping,
        singletons never move to a smaller one, and only a fraction `downward_share` of other nodes
        do. Each conflict halves the number of moves, but the best move overall is always applied.
        """
        move_rates = [
            0.5**state.clashes if state.clashes < _MAX_CONFLICTS else 0.0
            for state in states
        ]
        move_rate = get(lit(move_rates), self._search())
        is_best = col("id").isin([state.best_mover for state in states])
        is_target_larger = col("best.target_size") > col("size")
        is_non_singleton = col("size.volume") > col("degree")
        is_allowed = is_target_larger | (
            is_non_singleton & (random_unit(step, "coin", "lot") < self.downward_share)
        )
        is_sampled = random_unit(step, "turn", "lot") < move_rate
        return (col("gain") > 0) & ((is_allowed & is_sampled) | is_best)

    def _assess(
        self, nodes: DataFrame, candidate_edges: DataFrame
    ) -> list[_SearchState]:
        """Find each node's best move and return the state of every search."""
        size = struct(F.sum("degree").alias("volume"), F.min("lot").alias("lot")).alias(
            "size"
        )
        sizes = self.hint(nodes.groupBy("community").agg(size))
        assignments = nodes.select("id", "lot", "degree", "community").join(
            sizes, "community"
        )
        targets = assignments.select("id", "community", "size").toDF(
            "dst", "target", "target_size"
        )
        candidate_moves = (
            candidate_edges.join(self.hint(targets), "dst")
            .groupBy(col("src").alias("id"), "target", "target_size")
            .agg(F.sum("weight").alias("weight"))
            .join(self.hint(assignments), "id")
        )
        is_current = col("target") == col("community")
        other_volume = col("target_size.volume") - when(
            is_current, col("degree")
        ).otherwise(0)
        move_score = (
            col("weight") * float(self.total)
            - col("degree").cast("double") * other_volume
        )
        move = struct(
            move_score.alias("pull"), "target_size.lot", "target", "target_size"
        )
        best_moves = snapshot(
            candidate_moves.groupBy(*assignments.columns)
            .agg(
                F.max(when(is_current, move_score)).alias("home_pull"),
                F.max(move).alias("best"),
            )
            .withColumn("gain", 2 * (col("best.pull") - col("home_pull")))
        )
        search_stats = best_moves.groupBy(self._search()).agg(
            _exact_sum("home_pull"),
            _exact_sum("gain"),
            max_by("id", struct("gain", "lot")),
        )
        return [
            _SearchState(best_moves, int(achieved), int(promised), best_mover)
            for _, achieved, promised, best_mover in sorted(
                search_stats.take(self.starts)
            )
        ]

    def _nodes_of(self, states: Sequence[_SearchState]) -> DataFrame:
        """Union the nodes from each search's last accepted step."""
        search_ids_by_step: dict[DataFrame, list[int]] = {}
        for search_id, state in enumerate(states):
            search_ids_by_step.setdefault(state.nodes, []).append(search_id)
        node_dfs = [
            nodes.where(self._search().isin(ids))
            for nodes, ids in search_ids_by_step.items()
        ]
        return reduce(DataFrame.union, node_dfs)

    def _search(self) -> Column:
        return (col("id") % self.starts).cast("int")


def _update_search_state(current: _SearchState, attempt: _SearchState) -> _SearchState:
    if attempt.achieved > current.achieved:
        return replace(attempt, clashes=max(0, current.clashes - 1))
    if current.clashes == _MAX_CONFLICTS:
        return replace(current, promised=0)
    return replace(current, clashes=current.clashes + 1)


def _exact_sum(integer_col: str) -> Column:
    return F.sum(col(integer_col).cast("decimal(38,0)"))
