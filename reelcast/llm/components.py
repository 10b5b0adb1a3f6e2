"""Connected components of a graph with 64-bit integer node ids, using iterative edge contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from reelcast.operators.tasks import ship_package
from reelcast.sources.workspace import ScratchSpace, materialize

MAX_EDGES_PER_BATCH = 2**19


def connected_components(
    edges: DataFrame, *, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``left``, ``right``) with the ``root`` node of its component.

    In each iteration, tasks compute local components over batches of ``links_at_once`` edges, each node is
    assigned one of its candidate roots, and the edges are rewritten to connect roots. Roots are chosen
    pseudo-randomly, so paths shrink by a constant fraction per iteration. Nodes are never grouped by component,
    and every join is between two plain shuffles, so AQE can split partitions skewed by high-degree nodes.
    """
    spark = edges.sparkSession
    ship_package(spark)
    with ScratchSpace(spark) as scratch:
        edges = scratch.materialize(edges.select("left", "right").distinct(), "links")
        root_mappings: list[DataFrame] = []
        while not root_mappings or not edges.isEmpty():
            candidates = edges.mapInArrow(
                lambda batches: _propose_roots(batches, links_at_once),
                "node long, root long",
            )
            chosen_root = min_by("root", xxhash64("root", lit(len(root_mappings))))
            root_mappings.append(
                scratch.materialize(
                    candidates.groupBy("node").agg(chosen_root.alias("root")), "roots"
                )
            )
            edges = scratch.materialize(
                _contract_edges(edges, root_mappings[-1]), "links"
            )

        labels = root_mappings.pop()
        for mapping in reversed(root_mappings):
            joined = mapping.join(labels.toDF("root", "final"), "root", "left")
            labels = joined.select("node", coalesce("final", "root").alias("root"))
        return materialize(labels, "components")


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge batch and the smallest node in each one's local component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def _propose_roots(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    def compute_roots(edges: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            list(find_local_roots(edges["left"].to_numpy(), edges["right"].to_numpy())),
            ["node", "root"],
        )

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        edges = pa.Table.from_batches([*buffered, batch])
        while len(edges) > links_at_once:
            yield compute_roots(edges[:links_at_once])
            edges = edges[links_at_once:]
        buffered = edges.to_batches()
    if buffered:
        yield compute_roots(pa.Table.from_batches(buffered))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    relabeled = edges.join(roots.toDF("left", "one"), "left").join(
        roots.toDF("right", "other"), "right"
    )
    endpoints = least("one", "other").alias("left"), greatest("one", "other").alias(
        "right"
    )
    return relabeled.filter("one != other").select(*endpoints).distinct()
