"""Link matching members within groups of any size, without enumerating all pairs.

Each group is compared in blocks, skipping pairs already known to be connected. A large group's most
central member, the pivot, is replicated to every block. Members connected to the pivot (anchored)
are transitively connected to each other, so only unanchored members need cross-block comparisons.
A large cluster of near-duplicates therefore costs about one comparison per member, with no loss of
connectivity.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waybill.operators.graph import connected_components
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

# Takes a block's payloads and returns a function that filters candidate rows to those matching a row.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 2**23
_LABELLED_SCHEMA = (
    "group long, id long, blocks long, payload binary, label long, is_anchored boolean"
)


def spanning_links(members: DataFrame, matcher: Matcher, block_rows: int) -> DataFrame:
    """Return `(src, dst)` edges with the same connected components as all within-group matches.

    `members` is a materialised table of `(group, id, centrality, payload)`. A task holds at most two
    blocks, each of about `block_rows` members and 8 MiB.
    """

    def label_within_block(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        all_rows = np.ones(len(table), bool)
        labels = _merge_matching_labels(
            table, matcher, ids, all_rows, all_rows, ~all_rows
        )
        is_anchored = labels == labels[ids == table["pivot"][0].as_py()].max(
            initial=ids.min()
        )
        passthrough = table.select(["group", "id", "blocks"])
        is_multi_block = table["blocks"][0].as_py() > 1
        payloads = (
            table["payload"] if is_multi_block else pa.nulls(len(table), pa.binary())
        )
        column_names = [*passthrough.column_names, "payload", "label", "is_anchored"]
        return pa.table(
            [*passthrough.columns, payloads, labels, is_anchored], column_names
        )

    def link_across_blocks(table: pa.Table) -> pa.Table:
        labels, is_probe, is_anchored = (
            table[name].to_numpy() for name in ("label", "is_probe", "is_anchored")
        )
        merged_labels = _merge_matching_labels(
            table, matcher, labels, is_probe, ~is_probe, is_anchored
        )
        sources, rows = np.unique(labels, return_index=True)
        return pa.table({"src": sources, "dst": merged_labels[rows]}).filter(
            sources != merged_labels[rows]
        )

    pivot = F.max(struct("centrality", "id"))["id"].alias("pivot")
    group_stats = members.groupBy("group").agg(
        _block_count(block_rows).alias("blocks"), pivot
    )
    large_groups = snapshot(group_stats.where(col("blocks") > 1))
    members_with_stats = lookup_join(members, large_groups, ["group"], "left").fillna(
        {"blocks": 1}
    )
    is_pivot = col("id") == col("pivot")
    block_ids = when(is_pivot, _all("blocks")).otherwise(array(_block_id("blocks")))
    blocks = members_with_stats.withColumn("block", explode(block_ids)).groupBy(
        "group", "block"
    )
    labelled = snapshot(blocks.applyInArrow(label_within_block, _LABELLED_SCHEMA))
    edges = labelled.where("id != label").selectExpr("id AS src", "label AS dst")

    multi_block_members = labelled.where(col("blocks") > 1)
    unanchored = multi_block_members.where(~col("is_anchored"))
    if unanchored.isEmpty():
        return edges
    batch_counts = snapshot(
        unanchored.groupBy("group").agg(_block_count(block_rows).alias("batches"))
    )
    probes = lookup_join(unanchored, batch_counts, ["group"]).withColumns(
        {
            "is_probe": lit(True),
            "batch": _block_id("batches"),
            "block": explode(_all("blocks")),
        }
    )
    targets = lookup_join(multi_block_members, batch_counts, ["group"]).withColumns(
        {
            "is_probe": lit(False),
            "batch": explode(_all("batches")),
            "block": _block_id("blocks"),
        }
    )
    block_pairs = probes.unionByName(targets).groupBy("group", "batch", "block")
    return edges.union(
        snapshot(block_pairs.applyInArrow(link_across_blocks, "src long, dst long"))
    )


def components(edges: DataFrame) -> DataFrame:
    """Label every `id` that has an edge with its connected component's minimum id, as `component`."""
    nodes = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    return connected_components(snapshot(nodes), edges)


def _block_count(block_rows: int) -> Column:
    return ceil(
        greatest(count("*") / block_rows, F.sum(length("payload")) / _BLOCK_BYTES)
    )


def _block_id(count_column: str) -> Column:
    return pmod(xxhash64("id"), count_column)


def _all(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _merge_matching_labels(
    table: pa.Table,
    matcher: Matcher,
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    is_anchored: np.ndarray,
) -> np.ndarray:
    """Compare each probe with the targets and return the labels with matching components merged.

    A pair of unanchored rows is compared only once, with the smaller id as the probe.
    """
    ids = table["id"].to_numpy()
    labels = labels.copy()
    find_matches = matcher(table["payload"].combine_chunks())
    for row in np.flatnonzero(is_probe):
        is_candidate = is_target & (is_anchored | (ids > ids[row]))
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        if len(candidates) and len(matches := find_matches(row, candidates)):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return labels
