"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges the nodes that are connected within a partition of the edges, then relabels the edges.
Representatives are chosen by a newly salted hash in every iteration, so even a long path shrinks by a constant
factor. The edges of a high-degree node are spread over all partitions like any others, which avoids skew.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import Materializer, map_batches
from panelwright.llm.tokens import mix_hash64
from panelwright.operators.skew import look_up

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in column ``a`` or ``b`` of ``edges_df`` with the representative of its ``component``."""
    edges_df = materialize(edges_df.select("a", "b"))
    labels_df = None
    for iteration in count():
        n_edges = edges_df.count()
        if labels_df is not None and not n_edges:
            break
        partitioned_df = edges_df.repartition(n_edges // edges_per_task + 1)
        roots_df = map_batches(
            partitioned_df,
            partial(_find_local_roots, salt=iteration),
            "node long, root long, draw long",
        )
        mapping_df = materialize(
            roots_df.groupBy("node").agg(F.min_by("root", "draw").alias("component"))
        )
        labels_df = (
            mapping_df
            if labels_df is None
            else materialize(
                map_nodes_to_components(
                    labels_df, ["component"], mapping_df, 2 * n_edges
                )
            )
        )
        contracted_df = map_nodes_to_components(
            edges_df, ["a", "b"], mapping_df, 2 * n_edges
        ).where("a != b")
        edges_df = materialize(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    return labels_df


def map_nodes_to_components(
    df: DataFrame,
    columns: Sequence[str],
    components_df: DataFrame,
    max_nodes: int | None = None,
) -> DataFrame:
    """Replace each ``node`` in ``columns`` with its ``component``. Nodes not in ``components_df`` are unchanged."""
    result_df = df
    for column in columns:
        lookup_df = components_df.select(
            F.col("node").alias(column), F.col("component").alias("new")
        )
        result_df = look_up(
            result_df, lookup_df, column, max_nodes, df.groupBy(column).count()
        )
        result_df = result_df.withColumn(column, F.coalesce("new", column)).select(
            *df.columns
        )
    return result_df


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each node to the connected node with the smallest salted hash."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    endpoints = np.concatenate([np.empty((2, 0), np.int64), *endpoints], axis=1)
    hashes = mix_hash64(mix_hash64(endpoints.ravel()) + np.uint64(salt)).view(np.int64)
    unique_hashes, first_idx, node_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_idx]
    parents = np.arange(len(unique_hashes))
    a, b = node_idx.reshape(2, -1)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    yield pa.record_batch(
        [nodes, nodes[parents], unique_hashes[parents]], ["node", "root", "draw"]
    )
