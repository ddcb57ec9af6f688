"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import Measured, measured


def connected_components(
    links: DataFrame, finish: Callable[[DataFrame], Measured] | None = None
) -> Measured:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    ``links`` is the edge list (``a``, ``b``). Each iteration relabels every node with the
    lowest-ranked node among itself and its neighbours, then drops self-loops. Randomising the
    ranking between iterations shrinks the graph by a constant factor, so even a long path needs
    only a logarithmic number of iterations. Each component is deterministically labelled with
    one of its nodes.

    The optional ``finish`` callback resolves all remaining edges in one step, returning ``node``
    and its label as ``name``. It is only called once their measured size fits in a broadcast.
    """
    edges = _deduplicate_edges(links)
    label_mappings: list[Measured] = []
    while edges.count or not label_mappings:
        if finish and edges.fits_broadcast:
            label_mappings.append(finish(edges.rows))
            break
        labels = measured(
            _find_initial_neighbours(edges.rows, shuffle=len(label_mappings))
        )
        label_mappings.append(labels)
        relabelled_df = edges.rows
        for endpoint in ("a", "b"):
            relabelled_df = join_lookup(
                relabelled_df, labels.renamed(endpoint, "name"), [endpoint], "inner"
            )
            relabelled_df = relabelled_df.drop(endpoint).withColumnRenamed(
                "name", endpoint
            )
        edges = _deduplicate_edges(relabelled_df)

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        joined_df = join_lookup(
            labels.rows, components.renamed("name", "component"), ["name"]
        )
        components = measured(
            joined_df.selectExpr("node", "coalesce(component, name) AS name")
        )
    return components.renamed("node", "component")


def _deduplicate_edges(links: DataFrame) -> Measured:
    canonical_df = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measured(canonical_df.filter("a != b").distinct())


def _find_initial_neighbours(links: DataFrame, shuffle: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    ``shuffle`` seeds the ranking. The first iteration (0) uses the natural node order, which
    immediately contracts star graphs centred on their smallest node.
    """
    a, b = (
        struct(
            (xxhash64(lit(shuffle), endpoint) if shuffle else lit(0)).alias("place"),
            col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    )
    endpoints_df = links.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["name"].alias("name"))
