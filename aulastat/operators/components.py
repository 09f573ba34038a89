"""Connected components of records that are transitively linked by shared keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.operators.hierarchies import find_roots
from aulastat.operators.sizes import with_join_hint
from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import materialize


def link_by_key(node_keys: DataFrame) -> DataFrame:
    """Build edges (`high`, `low`) from each `node` to the minimum node with the same `key`.

    A key shared by n nodes produces n - 1 edges rather than all pairs. Null keys are ignored.
    """
    node_keys = node_keys.where(F.col("key").isNotNull())
    node_bounds = node_keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared_keys = materialize(
        node_bounds.where(F.col("low") < F.col("high")).drop("high")
    )
    edges = skew_aware_join(
        node_keys, with_join_hint(shared_keys), "key"
    ).withColumnRenamed("node", "high")
    return edges.where(F.col("high") != F.col("low")).select("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the (`high`, `low`) edges to its component's minimum node, `head`.

    The minimum nodes themselves are omitted. Each iteration links every node to its smallest
    neighbour and contracts the resulting trees to single nodes. That at least halves the node
    count every two iterations, regardless of the graph's diameter.
    """
    root_mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not root_mappings or not edges.isEmpty():
        roots = find_roots(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        )
        root_mappings.append(roots.select("node", "head"))
        edges = materialize(_contract_edges(edges, root_mappings[-1]))
    if len(root_mappings) == 1:
        return root_mappings[0]
    return find_roots(
        reduce(DataFrame.union, root_mappings).toDF("node", "parent")
    ).drop("depth")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their roots, dropping self-loops and duplicates."""
    relabelled = edges
    for endpoint in ("high", "low"):
        relabelled = skew_aware_join(
            relabelled, roots.toDF(endpoint, "head"), endpoint, "left", sample=edges
        )
        relabelled = relabelled.withColumn(endpoint, F.coalesce("head", endpoint)).drop(
            "head"
        )
    endpoints = F.greatest("high", "low").alias("high"), F.least("high", "low").alias(
        "low"
    )
    return relabelled.where(F.col("high") != F.col("low")).select(*endpoints).distinct()
