"""Connected components of the links between documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatledger.llm.tasks import map_groups
from flatledger.operators.components import connected_components
from flatledger.sources.workspace import Measured, measured


def find_connected_components(links: DataFrame) -> Measured:
    """Return ``node`` and ``component`` for each non-isolated node in ``links`` (``a``, ``b``).

    The graph is contracted across the cluster until its measured size is within the broadcast
    threshold. A single task then finishes in memory, which saves several distributed passes.
    """
    return connected_components(links, finish=_find_components_in_memory)


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node id in its connected component."""
    parent = np.arange(count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _find_components_in_memory(links: DataFrame) -> Measured:
    single_group = links.withColumn("task", lit(0))
    return measured(
        map_groups(single_group, ["task"], _label_nodes, "node long, name long")
    )


def _label_nodes(links: pa.Table) -> list:
    nodes, endpoints = np.unique_inverse(np.append(links["a"], links["b"]))
    return [nodes, nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]]
