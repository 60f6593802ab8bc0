"""Graph operators on edge DataFrames: following parent links and connected components.

Both are iterative.  Each round is a few grouped aggregates and joins, and the
state is checkpointed to the shared checkpoint folder every round so lineage
stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_to_root(parents: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow each node's parent link to the top of its chain.

    ``parents`` holds one row per node with a nullable parent.  A chain ends
    at a node with no parent, including a parent id that is not itself a
    node.  Returns ``node, root, depth, in_cycle``; a chain that revisits a
    node has ``in_cycle`` true and null root and depth.

    Pointer jumping: an unresolved node keeps an ancestor pointer and its
    distance, and each round either resolves it through an already resolved
    ancestor or doubles the jump.  A round that resolves nothing new means
    every node left leads into a cycle.
    """
    edges = parents.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    dangling = (
        edges.where(F.col("parent").isNotNull())
        .select(F.col("parent").alias("node"))
        .join(edges.select("node"), "node", "left_anti")
        .distinct()
        .select("node", F.lit(None).cast(edges.schema["parent"].dataType).alias("parent"))
    )
    nodes = edges.unionByName(dangling)
    no_parent = F.col("parent").isNull()
    state = _cut(
        nodes.select(
            "node",
            F.when(~no_parent, F.col("parent")).alias("cur"),
            F.when(~no_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
            no_parent.alias("done"),
            F.when(no_parent, F.col("node")).alias("root"),
            F.when(no_parent, F.lit(0)).alias("depth"),
        )
    )
    resolved = state.where("done").count()
    while True:
        lookup = state.select(
            F.col("node").alias("l_node"),
            F.col("cur").alias("l_cur"),
            F.col("dist").alias("l_dist"),
            F.col("done").alias("l_done"),
            F.col("root").alias("l_root"),
            F.col("depth").alias("l_depth"),
        )
        open_ = state.where(~F.col("done")).join(lookup, F.col("cur") == F.col("l_node"), "left")
        stepped = open_.select(
            "node",
            F.when(F.col("l_done"), F.lit(None)).otherwise(F.col("l_cur")).alias("cur"),
            F.when(F.col("l_done"), F.col("dist")).otherwise(F.col("dist") + F.col("l_dist")).alias("dist"),
            F.col("l_done").alias("done"),
            F.when(F.col("l_done"), F.col("l_root")).alias("root"),
            F.when(F.col("l_done"), F.col("dist") + F.col("l_depth")).alias("depth"),
        )
        state = _cut(state.where("done").unionByName(stepped))
        now = state.where("done").count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "node",
        "root",
        F.col("depth").cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _normalised(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _normalised(out)


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smaller = both.where(F.col("dst") <= F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = smaller.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centres = low.select("src", F.col("m").alias("dst"))
    return _normalised(spokes.unionByName(centres))


def _labels(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    return both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label")).withColumnRenamed("src", "node")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    each component into a star around its smallest node in O(log^2 n) rounds.
    Per-node minima are grouped aggregates, so a node of huge degree is
    partially aggregated rather than gathered.  Returns ``node, component``.
    """
    current = _cut(_normalised(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))))
    while True:
        current = _cut(_small_star(_large_star(current)))
        labels = _labels(current)
        a = labels.select(F.col("node").alias("src"), F.col("label").alias("la"))
        b = labels.select(F.col("node").alias("dst"), F.col("label").alias("lb"))
        disagreeing = current.join(a, "src").join(b, "dst").where(F.col("la") != F.col("lb"))
        if disagreeing.isEmpty():
            break
    return _labels(current).select("node", F.col("label").alias("component"))
