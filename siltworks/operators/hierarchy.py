"""Operators for parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: each iteration doubles the distance from a node to the ancestor it points at, so
the number of iterations is logarithmic in the depth. The transitive closure is never built, nodes leave the working
set once they are resolved, and each iteration is materialized to shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.columns import column, quote_identifiers
from siltworks.operators.joins import lookup_join
from siltworks.runtime import materialize, union_all


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's `root_id` and `depth`. If it leads to a cycle, both are null and `reaches_loop` is true.

    A root is a node whose parent is null or missing from `nodes`.
    """
    edges, metrics = materialize(
        nodes.select(column(node_col).alias("_node"), column(parent_col).alias("_up"))
    )
    active = _drop_unknown_parents(edges, metrics["rows"]).selectExpr(
        "_node",
        "coalesce(_up, _node) AS _up",
        "IF(_up IS NULL, 0L, 1L) AS _depth",
        "_up IS NULL AS _arrived",
    )
    resolved = []
    while True:
        active, metrics = materialize(active, arrived=F.count_if("_arrived"))
        resolved.append(active.filter("_arrived"))
        active = active.filter("NOT _arrived")
        active_count = metrics["rows"] - metrics["arrived"]
        # As long as any active node has a root, each iteration resolves at least the one closest to it.
        if not active_count or not metrics["arrived"]:
            break
        ancestors = union_all([active, *resolved]).selectExpr(
            "_node AS _up", "struct(_up, _depth, _arrived) AS _ahead"
        )
        active = lookup_join(
            active, ancestors, ["_up"], row_count=active_count
        ).selectExpr(
            "_node", "_ahead._up", "_depth + _ahead._depth AS _depth", "_ahead._arrived"
        )
    return union_all([active, *resolved]).select(
        F.col("_node").alias(node_col),
        F.expr("IF(_arrived, _up, NULL) AS root_id"),
        F.expr("CAST(IF(_arrived, _depth, NULL) AS INT) AS depth"),
        F.expr("NOT _arrived AS reaches_loop"),
    )


def roll_up(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` over each node and all its descendants, counting each once.

    At the start of an iteration, a node's sums cover its descendants fewer than d edges away, and `_up` is its
    ancestor exactly d edges away. Propagating the sums to that ancestor doubles d.
    """
    measure_cols = quote_identifiers(measures)
    base, metrics = materialize(
        nodes.select(
            column(node_col).alias("_node"),
            column(parent_col).alias("_up"),
            *measure_cols,
        )
    )
    edges = _drop_unknown_parents(base, metrics["rows"]).withColumn(
        "_least", F.col("_node")
    )
    edges, metrics = materialize(edges, climbing=F.count("_up"))
    partial_sums, active = [edges.filter("_up IS NULL")], edges.filter(
        "_up IS NOT NULL"
    )

    while metrics["climbing"]:
        prev_receiver_count = metrics.get("receivers")
        propagated, metrics = materialize(
            _propagate_to_ancestors(active, measures, metrics["climbing"]),
            climbing=F.count("_up"),
            receivers=F.count_if("_received"),
            relabelled=F.count_if("_relabelled"),
        )
        partial_sums.append(propagated.filter("_up IS NULL"))
        active = propagated.filter("_up IS NOT NULL")
        # Once the receiver count stops decreasing, the receivers are exactly the nodes on cycles. Once the minimum
        # node id among their descendants converges, it is a label shared by all nodes on the same cycle.
        if metrics["receivers"] == prev_receiver_count and not metrics["relabelled"]:
            partial_sums += [
                active.filter("NOT _received"),
                _cycle_totals(active, base, measures, metrics["receivers"]),
            ]
            break

    by_node = union_all(
        df.select("_node", *measure_cols) for df in partial_sums
    ).groupBy(F.col("_node").alias(node_col))
    return by_node.agg(*(F.sum(column(name)).alias(name) for name in measures))


def _drop_unknown_parents(edges: DataFrame, row_count: int) -> DataFrame:
    node_ids = edges.selectExpr("_node AS _up", "_node AS _known")
    children = lookup_join(
        edges.filter("_up IS NOT NULL"), node_ids, ["_up"], row_count=row_count
    )
    return edges.filter("_up IS NULL").unionByName(
        children.withColumn("_up", F.col("_known")).drop("_known")
    )


def _propagate_to_ancestors(
    active: DataFrame, measures: Sequence[str], row_count: int
) -> DataFrame:
    measure_cols = quote_identifiers(measures)
    ancestors = active.selectExpr("_node AS _up", "_up AS _further")
    advanced = lookup_join(active, ancestors, ["_up"], row_count=row_count)
    advanced = advanced.selectExpr("_node", "_further AS _up", "_least", *measure_cols)
    contributions = active.selectExpr(
        "_up AS _node", "_least AS _offered", *measure_cols
    )
    # Sums on a cycle count the same nodes repeatedly. They are discarded later, so overflow is harmless here.
    sums = (F.try_sum(column(name)).alias(name) for name in measures)
    return (
        union_all([advanced, contributions])
        .groupBy("_node")
        .agg(
            F.expr("max(_up) AS _up"),
            F.expr("least(min(_least), min(_offered)) AS _least"),
            F.expr("count(_offered) > 0 AS _received"),
            F.expr("min(_offered) < min(_least) AS _relabelled"),
            *sums,
        )
    )


def _cycle_totals(
    active: DataFrame, base: DataFrame, measures: Sequence[str], cycle_node_count: int
) -> DataFrame:
    """Assign each node on a cycle the total over that cycle and all its descendants."""
    sums = [F.sum(column(name)).alias(name) for name in measures]
    cycle_nodes = active.filter("_received").select("_node", "_least")
    # Every remaining active node points at a node on the cycle it leads to.
    per_ancestor = (
        active.select("_node", "_up")
        .join(base.drop("_up"), "_node")
        .groupBy("_up")
        .agg(*sums)
    )
    per_cycle = (
        per_ancestor.withColumnRenamed("_up", "_node")
        .join(cycle_nodes, "_node")
        .groupBy("_least")
        .agg(*sums)
    )
    return lookup_join(cycle_nodes, per_cycle, ["_least"], row_count=cycle_node_count)
