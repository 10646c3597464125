"""Graph algorithms for links between tickers. Each iteration is materialized to shared storage to truncate lineage."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from pricepanel.storage.scratch import (
    materialize,
    materialize_with_counts,
    materialize_steps,
)


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single link to ``target`` transitively, up to the first node with no outgoing link.

    Returns ``node``, its ``root`` and the number of ``hops``. Nodes whose path reaches a cycle are excluded. Pointer
    jumping doubles the distance covered in each iteration, so a chain of n links takes about log2(n) iterations. If an
    iteration resolves no new path, all remaining paths lead to cycles.
    """
    paths = links.select(
        "node", col("target").alias("root"), lit(1).cast("bigint").alias("hops")
    )
    paths = paths.withColumn("ended", lit(False))
    is_resolved = col("ended")
    prev_resolved_count = 0
    while True:
        next_paths = paths.select(
            col("node").alias("root"), struct("root", "hops", "ended").alias("onward")
        )
        extended = (
            paths.filter(~is_resolved)
            .join(next_paths, "root", "left")
            .select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("hops") + zeroifnull("onward.hops")).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        paths, counts = materialize_with_counts(
            extended.union(paths.filter(is_resolved)),
            "walks",
            ended=is_resolved,
            open=~is_resolved,
        )
        if counts["open"] == 0 or counts["ended"] == prev_resolved_count:
            return paths.filter(is_resolved).drop("ended")
        prev_resolved_count = counts["ended"]


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), "root")
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("root", column))
        .drop("root")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        non_loop_edges = oriented_edges.filter(col("a") != col("b")).distinct()
        edges, counts = materialize_with_counts(
            non_loop_edges, "edges", edges=lit(True)
        )
        if counts["edges"] == 0:
            return labels
        roots = resolve_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        )
        updated_labels = _replace_with_roots(labels, "component", roots).select(
            "node", "component"
        )
        labels = materialize(
            updated_labels.union(roots.select("node", "root")), "components"
        )
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, for undirected edges between ``a`` and ``b``.

    The smallest nodes themselves are excluded. Each iteration links every node to its smallest neighbour and contracts
    the resulting trees to their roots. The number of nodes at least halves every two iterations. Intermediate tables
    are deleted once the result is materialized.
    """
    return materialize_steps(edges, [("components", _contract_edges)])


def local_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, for a graph held in one task's memory."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = np.stack([labels[sources], labels[targets]])
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
