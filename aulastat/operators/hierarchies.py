"""Traverse parent-child hierarchies of any depth, which may contain cycles.

Both traversals use pointer jumping: each iteration extends every path with one already computed,
so the number of iterations is logarithmic in the depth. Every iteration is materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulastat.operators.sizes import fits_broadcast
from aulastat.operators.skew import skew_aware_join
from aulastat.sinks import materialize

_JUMPS_WITHOUT_SHUFFLE = 5


def ancestor_paths(edges: DataFrame) -> DataFrame:
    """Return the `path` from each `node` through its ancestors in a catalogue-sized hierarchy.

    `is_rooted` is true if the path ends before a null or unknown `parent`; otherwise the path
    has gone once around a cycle.
    """
    paths = edges.select(
        "node", F.array("node").alias("path"), F.col("parent").alias("next")
    )
    while True:
        jump_table = paths.toDF("next", "rest", "then")
        previous_paths = paths
        for _ in range(_jumps_per_pass(jump_table)):
            path = F.coalesce(F.array_union("path", "rest"), "path").alias("path")
            paths = skew_aware_join(
                paths, jump_table, "next", "left", sample=previous_paths
            )
            paths = paths.select("node", path, F.col("then").alias("next"))
        paths = materialize(paths)
        if paths.where(~F.array_contains("path", F.col("next"))).isEmpty():
            return paths.select(
                "node", "path", F.col("next").isNull().alias("is_rooted")
            )


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` links to find the root (`head`) and `depth` of each `node`.

    A root is a node without a row in `edges`, or the minimum node of a cycle. Roots are omitted.

    Each path tracks the minimum node it has visited. A node that is its own path's minimum has
    closed a cycle and becomes a root. Other paths may have overshot it, so they are reset to their
    own minimum node, which never lies beyond a root.
    """
    first_hop = F.struct(
        F.col("parent").alias("head"), F.lit(1).cast("long").alias("depth")
    )
    paths = edges.select(
        "node", first_hop.alias("lowest"), F.lit(False).alias("is_done")
    )
    paths = materialize(paths.select("*", "lowest.*"))
    closes_cycle = F.col("lowest.head") == F.col("node")
    resolved: list[DataFrame] = []
    while True:
        all_paths = reduce(DataFrame.unionByName, resolved, paths)
        previous_paths = paths
        jump_table = all_paths.select(
            F.col("node").alias("head"), F.struct(*all_paths.columns).alias("rest")
        )
        for _ in range(_jumps_per_pass(jump_table)):
            paths = _extend_walks(
                skew_aware_join(
                    paths, jump_table, "head", "left", sample=previous_paths
                )
            )
        paths = materialize(paths)
        resolved.append(paths.where("is_done"))
        paths = paths.where(~F.col("is_done"))
        num_unresolved, num_cycles = paths.agg(
            F.count("*"), F.count_if(closes_cycle)
        ).first()
        if num_unresolved == num_cycles:
            return reduce(DataFrame.unionByName, resolved).select(
                "node", "head", "depth"
            )
        if num_cycles:
            paths = paths.where(~closes_cycle).select(
                "node", "lowest", "is_done", "lowest.*"
            )


def _extend_walks(paths: DataFrame) -> DataFrame:
    """Extend each path with `rest`, the path from its current `head`, which is null at a root."""
    depth = F.col("depth")
    suffix_min = F.struct(
        "rest.lowest.head", (depth + F.col("rest.lowest.depth")).alias("depth")
    )
    is_new_min = F.col("rest.lowest.head") < F.col("lowest.head")
    return paths.select(
        "node",
        F.when(is_new_min, suffix_min).otherwise(F.col("lowest")).alias("lowest"),
        F.coalesce("rest.is_done", F.lit(True)).alias("is_done"),
        F.coalesce("rest.head", "head").alias("head"),
        (depth + F.zeroifnull("rest.depth")).alias("depth"),
    )


def _jumps_per_pass(jump_table: DataFrame) -> int:
    """Return the number of jumps per iteration; extra jumps are cheap with a broadcast join."""
    return _JUMPS_WITHOUT_SHUFFLE if fits_broadcast(jump_table) else 1
