"""Sums over every subtree of a forest, by parallel tree contraction.

Each round rakes the leaves into their parents and compresses chains: a node with
one child is spliced out if it draws a lower number than both its neighbours, so
a third of every chain goes and no two neighbours do. About the
logarithm of the tree's depth in rounds is needed, whatever its shape. Then the
rounds are undone, last one first, and each node's total follows from the node
that took its place. Every round is one written table, so a lost executor costs
only the round at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.sources import storage

ALIVE, RAKED, SPLICED = 0, 1, 2


def _contract(tree: DataFrame, values: list[str]) -> DataFrame:
    """One round over nodes with what they hold (``v``) and what the nodes
    spliced out above them hold (``up_v``). Returns the nodes with their new
    state; leaves raked in the round before give their sums to their parents."""
    alive, raked = F.col("state") == ALIVE, F.col("state") == RAKED
    ups = [f"up_{v}" for v in values]
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
        F.count_if(alive).alias("n"), F.min(F.when(alive, F.struct("node", "drawn", *ups))).alias("child"),
        *[F.sum(F.when(raked, F.col(v) + F.col(f"up_{v}")).otherwise(0)).alias(f"more_{v}") for v in values])
    live = tree.where(alive).join(children, F.col("node") == F.col("of"), "left").select(
        "node", "parent", "drawn", "drawn_above", F.coalesce("n", F.lit(0)).alias("n"), "child", *ups,
        *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])
    spliced = live.where("n = 1 and parent is not null and drawn < drawn_above and drawn < child.drawn")
    moves = spliced.select(F.explode(F.array(
        F.struct(F.col("node").alias("at"), F.lit(None).cast(tree.schema["node"].dataType).alias("to"), F.col("drawn_above").alias("above"),
                 *[F.lit(0).cast("long").alias(f"add_{v}") for v in values]),
        F.struct(F.col("child.node").alias("at"), F.col("parent").alias("to"), F.col("drawn_above").alias("above"),
                 *[(F.col(v) + F.col(f"up_{v}")).alias(f"add_{v}") for v in values]))).alias("m")).select("m.*")
    gone = F.col("at").isNotNull() & F.col("to").isNull()
    state = F.when(gone, SPLICED).when(F.col("at").isNull() & (F.col("n") == 0), RAKED).otherwise(ALIVE)
    return live.join(moves, F.col("node") == F.col("at"), "left").select(
        "node", F.coalesce("to", "parent").alias("parent"), state.alias("state"), F.xxhash64("drawn").alias("drawn"),
        F.xxhash64(F.coalesce("above", "drawn_above")).alias("drawn_above"),
        F.when(gone, F.col("child.node")).alias("via"),
        # what a node spliced out has more than the node below it
        *[(F.col(v) + F.when(gone, F.col(f"child.up_{v}")).otherwise(0)).alias(v) for v in values],
        *[(F.col(f"up_{v}") + F.coalesce(f"add_{v}", F.lit(0))).alias(f"up_{v}") for v in values])


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): for every row of ``tree(node, parent, *values)`` the sums
    of ``values`` over the node and all nodes below it.

    ``node`` is unique and of any type; roots have a null ``parent``, and several
    roots are fine. A null value counts as 0. Other columns are ignored. An empty
    tree gives an empty table. Nodes whose parent is no node of the table, or
    that form a ring, have no root above them and are an error.
    """
    spark = tree.sparkSession
    folder = storage.new_output_dir(spark, "subtree_sums")
    tree = tree.select("node", "parent", F.lit(ALIVE).alias("state"), F.xxhash64("node").alias("drawn"), F.xxhash64("parent").alias("drawn_above"),
                       *[F.coalesce(F.col(v).cast("long"), F.lit(0)).alias(v) for v in values],
                       *[F.lit(0).cast("long").alias(f"up_{v}") for v in values])
    rounds, left, kind = 0, None, None
    while left != 0:
        made = _contract(tree, values)
        made.write.parquet(f"{folder}/round-{rounds}")
        tree = spark.read.schema(made.schema).parquet(f"{folder}/round-{rounds}")
        now = tree.where(F.col("state") == ALIVE).count()
        if now == left and rounds > 200:
            raise ValueError(f"{now} nodes have no root above them")
        left, rounds, kind, tree = now, rounds + 1, made.schema, tree.where(F.col("state") != SPLICED)
    sums = T.StructType([kind["node"], *[kind[v] for v in values]])
    for number in reversed(range(rounds)):
        removed = spark.read.schema(kind).parquet(f"{folder}/round-{number}").where(F.col("state") != ALIVE)
        known = removed.where(F.col("state") == RAKED).select("node", *values)
        if number < rounds - 1:
            below = spark.read.schema(sums).parquet(*(f"{folder}/sums-{n}" for n in range(number + 1, rounds)))
            below = below.select(F.col("node").alias("via"), *[F.col(v).alias(f"below_{v}") for v in values])
            known = known.union(removed.where(F.col("state") == SPLICED).join(below, "via").select(
                "node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]))
        known.write.parquet(f"{folder}/sums-{number}")
    return spark.read.schema(sums).parquet(*(f"{folder}/sums-{n}" for n in range(rounds)))
