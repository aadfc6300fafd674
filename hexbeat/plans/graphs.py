"""Distributed graph algorithms that need few iterations, regardless of graph diameter.

Both do as much work as possible locally, on each task's subgraph, and shuffle only to reconcile the partial
results. Every iteration ends with a reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The number of Arrow batches of edges a task merges into its union-find forest at a time, and the node count at
# which it flushes the forest. Together they bound the task's memory use.
BATCHES_PER_CONTRACTION = 10
MAX_FOREST_NODES = 400_000

ColumnArrays = dict[str, np.ndarray]
# Takes a block's node columns and its edges as row indices (node, neighbour); returns the updated columns.
BlockSolver = Callable[[ColumnArrays, np.ndarray, np.ndarray], ColumnArrays]


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``bigint`` edges ``a``, ``b`` with ``component``, the minimum node id connected to it.

    Each task runs union-find on its own edges. When two tasks assign a node different roots, those roots form an
    edge in a much smaller graph, which is processed the same way. Edges are range-partitioned on both endpoints, so
    the edges of a high-degree node are spread across tasks.
    """
    levels = []
    while True:
        symmetric_edges_df = edges_df.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        roots_df = materialize(
            symmetric_edges_df.repartitionByRange("a", "b").mapInArrow(
                _find_partition_roots, "node long, root long"
            )
        )
        min_roots_df = roots_df.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(min_roots_df)
        conflicts_df = roots_df.join(min_roots_df, "node").filter("root != component")
        edges_df = materialize(
            conflicts_df.selectExpr("root AS a", "component AS b").distinct()
        )
        if edges_df.isEmpty():
            break

    components_df = levels.pop()
    for level_df in reversed(levels):
        mapping_df = components_df.selectExpr(
            "node AS component", "component AS merged"
        )
        components_df = lookup_join(
            level_df, mapping_df, ["component"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return components_df


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    nodes = roots = np.empty(0, np.int64)
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, indices = np.unique(
            np.concatenate([nodes, *map(np.asarray, edges.columns)]),
            return_inverse=True,
        )
        existing_indices = indices[: len(roots)]
        forest = np.arange(len(nodes))
        forest[existing_indices] = existing_indices[roots]
        roots = union_components(forest, *np.split(indices[len(roots) :], 2))
        if len(nodes) >= MAX_FOREST_NODES:
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})
            nodes = roots = np.empty(0, np.int64)
    if len(nodes):
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges ``src``, ``dst`` into a union-find forest where each node points to its component's minimum node."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def solve_fixed_point(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    blocks_df: DataFrame,
    solver: BlockSolver,
    tolerance: float = 0,
) -> DataFrame:
    """Iterate node values to a fixed point, block by block (restricted additive Schwarz).

    ``nodes_df`` has ``node`` and non-null numeric columns, and ``edges_df`` has ``node`` and ``neighbour``.
    ``blocks_df`` has ``node``, ``block`` and ``owned``: every node is owned by one block of bounded size and may lie
    in the overlap of others. Each iteration runs ``solver`` on every block with outside nodes held fixed, and keeps
    each node's values from its owning block. Iteration stops when no value changes by more than ``tolerance``.
    Isolated nodes are not returned.
    """
    block_edges_df = materialize(edges_df.join(blocks_df, "node"))
    endpoints_df = block_edges_df.selectExpr(
        "block",
        "inline(array(struct(node, owned), struct(neighbour AS node, false AS owned)))",
    )
    membership_df = endpoints_df.groupBy("block", "node").agg(
        F.max("owned").alias("owned")
    )
    node_cols = nodes_df.columns
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in nodes_df.dtypes),
            "_moved boolean",
            "_open boolean",
        ]
    )

    def solve_block(block_nodes: pa.Table, block_edges: pa.Table) -> pa.Table:
        block_nodes = block_nodes.sort_by("node")
        before = {name: block_nodes[name].to_numpy() for name in node_cols}
        node_idx, neighbour_idx = (
            np.searchsorted(before["node"], block_edges[endpoint].to_numpy())
            for endpoint in ("node", "neighbour")
        )
        after = solver(before, node_idx, neighbour_idx)
        changed = np.any(
            [
                _has_changed(before[name], values, tolerance)
                for name, values in after.items()
            ],
            axis=0,
        )
        has_external_edges = np.full(
            len(changed), len(np.unique(node_idx)) < len(changed)
        )
        return pa.table(
            {**before, **after, "_moved": changed, "_open": has_external_edges}
        ).filter(block_nodes["owned"])

    edges_by_block = block_edges_df.selectExpr(
        "block AS link_block", "node AS node", "neighbour"
    ).groupBy("link_block")
    while True:
        solved_df = materialize(
            membership_df.join(nodes_df, "node")
            .groupBy("block")
            .cogroup(edges_by_block)
            .applyInArrow(solve_block, schema)
        )
        nodes_df = solved_df.select(*node_cols)
        # If no edge crosses a block boundary, the blocks are independent and one iteration is exact.
        if not all(solved_df.agg(F.max("_moved"), F.max("_open")).first()):
            return nodes_df


def _has_changed(before: np.ndarray, after: np.ndarray, tolerance: float) -> np.ndarray:
    if np.issubdtype(after.dtype, np.floating):
        return ~np.isclose(before, after, rtol=1e-14, atol=tolerance)
    return before != after
