"""Join-based iterative graph algorithms. Intermediate state is checkpointed to limit the cost of executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.operators.sizes import within_broadcast_threshold
from feedtide.operators.skew import joined_repeatedly, lookup_join
from feedtide.storage.scratch import (
    MaterializedFrame,
    materialize,
    read_materialized_steps,
)

# Hops are cheap when the pointer table is broadcast, so each iteration can take several.
_BROADCAST_HOPS = 5
_ITERATIONS_PER_CHECKPOINT = 5
# Sentinel ID of the virtual node that holds the base score. Real node IDs are never negative.
_BASE = -1


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each non-root node's ``root`` and ``depth``, given a forest with one ``(node, parent)`` row for each.

    Uses pointer jumping, so the number of iterations is logarithmic in the maximum depth.
    Nodes that have reached their root are not rewritten.
    """
    unresolved_count = F.count_if(~F.col("arrived"))
    initial_state = parents.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("arrived"),
    )
    steps = [MaterializedFrame(initial_state, under_way=unresolved_count)]
    while remaining := steps[-1].figures["under_way"]:
        unresolved = steps[-1].rows.filter(~F.col("arrived"))
        pointers = read_materialized_steps(steps).filter("arrived").union(unresolved)
        next_hops = pointers.toDF("root", "next_root", "further", "next_arrived")
        for _ in range(_BROADCAST_HOPS if within_broadcast_threshold(next_hops) else 1):
            unresolved = lookup_join(
                unresolved, next_hops, ["root"], "left", remaining
            ).select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("further")).alias("depth"),
                F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
            )
        steps.append(MaterializedFrame(unresolved, under_way=unresolved_count))
    return read_materialized_steps(steps).filter("arrived").drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(low, high)``, return each ``node`` with the smallest node in its component as ``root``.

    Roots have no row of their own. Each iteration links every node to its smallest lower neighbour and
    contracts the resulting trees, which at least halves the node count every two iterations.
    """
    remaining_edges = MaterializedFrame(edges)
    root_mappings = []
    while True:
        parents = remaining_edges.rows.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        root_mappings.append(find_roots(parents).drop("depth"))
        contracted = remaining_edges.rows
        for endpoint in ("low", "high"):
            joined = lookup_join(
                contracted,
                root_mappings[-1].toDF(endpoint, "root"),
                [endpoint],
                "left",
                remaining_edges.count,
            )
            contracted = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        previous_edges = remaining_edges
        remaining_edges = MaterializedFrame(
            contracted.filter(F.col("low") != F.col("high"))
            .select(
                F.least("low", "high").alias("low"),
                F.greatest("low", "high").alias("high"),
            )
            .distinct()
        )
        previous_edges.discard()
        if not remaining_edges.count:
            break
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = lookup_join(
            mapping, roots.toDF("root", "final_root"), ["root"], "left"
        )
        roots = MaterializedFrame(
            joined.select("node", F.coalesce("final_root", "root").alias("root")).union(
                roots
            )
        ).rows
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``in_degree`` and PageRank ``score`` for each ``node`` over distinct edges ``(source, target)``.

    ``nodes`` only needs to list isolated nodes. The score of a dangling node (one with no outgoing edges)
    is redistributed across all nodes, so the scores sum to one.

    Each score is a shared base plus the ``amount`` the node has received. Modelling the base as a virtual
    node reduces an iteration to one join and sum, so several iterations fit in one query plan.
    """
    if iterations < 1:
        raise ValueError(f"PageRank needs at least one pass, not {iterations}")
    indexed_nodes = MaterializedFrame(
        _compute_degrees(nodes, edges).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    uniform_score = 1 / max(indexed_nodes.count, 1)
    weights = MaterializedFrame(
        _transition_weights(edges, indexed_nodes.rows, damping, uniform_score)
    )

    is_base = F.col("number") == _BASE
    amount = F.sum(F.col("share") * F.col("amount")) + F.when(
        is_base, uniform_score
    ).otherwise(0)
    contributions = weights.rows.filter(F.col("sender") == _BASE).withColumn(
        "amount", F.lit(uniform_score)
    )
    with joined_repeatedly(weights, ["sender"]) as join_weights:
        for remaining_iterations in reversed(range(iterations)):
            state = contributions.groupBy("number").agg(amount.alias("amount"))
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                checkpoint = MaterializedFrame(
                    state, base=F.max(F.when(is_base, F.col("amount")))
                )
                state = checkpoint.rows
            contributions = join_weights(state.withColumnRenamed("number", "sender"))
    score = (checkpoint.figures["base"] or uniform_score) + F.zeroifnull("amount")
    return indexed_nodes.rows.join(state, "number", "left").select(
        "node", "in_degree", score.alias("score")
    )


def _transition_weights(
    edges: DataFrame, indexed_nodes: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Compute the transition weight (``share``) from each ``sender`` to each target node (``number``).

    Edges from nodes with zero in-degree (most nodes in a mention graph) are merged into the base node's
    edges. Every contribution sent along an edge is subtracted from the base, split evenly across all nodes.
    """
    sources = indexed_nodes.filter(F.col("out_degree") > 0).select(
        F.col("node").alias("source"),
        F.array(F.lit(_BASE), F.when(F.col("in_degree") > 0, F.col("number"))).alias(
            "senders"
        ),
        (damping / F.col("out_degree")).alias("share"),
    )
    targets = indexed_nodes.select(F.col("node").alias("target"), "number")
    is_base_target = F.col("number").isNull()
    return (
        lookup_join(
            materialize(lookup_join(edges, sources, ["source"]).drop("source")),
            targets,
            ["target"],
        )
        .select(F.explode("senders").alias("sender"), "number", "share")
        .filter(F.col("sender").isNotNull())
        .groupingSets([["sender", "number"], ["sender"]], "sender", "number")
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "share",
            F.when(is_base_target, -uniform_score).otherwise(1) * F.col("share"),
        )
        .fillna(_BASE, "number")
    )


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        edges.unpivot([], ["source", "target"], "end", "node")
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == "source").alias("out_degree"),
            F.count_if(F.col("end") == "target").alias("in_degree"),
        )
    )


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``(node, label)`` seeds breadth-first, returning each reached node's ``label`` and distance ``step``.

    ``edges`` must contain distinct ``(source, target)`` pairs in both directions, though edges into a seed
    may be omitted. Each node takes the most frequent label among its labelled neighbours, with ties broken
    by the smallest label. Labels never change once assigned.
    """
    steps = [MaterializedFrame(seeds.select("node", "label", F.lit(0).alias("step")))]
    with joined_repeatedly(MaterializedFrame(edges), ["source"]) as join_edges:
        while steps[-1].count:
            frontier = steps[-1].rows.select(F.col("node").alias("source"), "label")
            next_frontier = (
                join_edges(frontier)
                .groupBy(F.col("target").alias("node"), "label")
                .count()
                .groupBy("node")
                .agg(F.min(F.struct(-F.col("count"), "label"))["label"].alias("label"))
                # Any visited neighbour of the frontier was labelled in the last two steps, so only check those.
                .join(read_materialized_steps(steps[-2:]), "node", "left_anti")
            )
            steps.append(
                MaterializedFrame(next_frontier.withColumn("step", F.lit(len(steps))))
            )
    return read_materialized_steps(steps)
