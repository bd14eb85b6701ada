"""Conversations as a tree of shared beginnings.

Each distinct beginning (the first d turns) is a node. A trainer that packs
conversations by this tree computes a shared beginning once instead of once for
every conversation that starts with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlens.llm.digests import EMPTY, ordered_digests
from flightlens.llm.tree_totals import subtree_sums
from flightlens.sources import storage

#: Ids of this many consecutive conversations are joined up before a node's
#: members are brought together.
SPAN = 4096


def place_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, last): the nodes each conversation
    passes, from the root at depth 0. Texts stay where they are: only their
    digests are shuffled. A node is named by its depth and two 64-bit sums over
    its turns, so that a running sum finds it."""
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id is not null").distinct()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("level"), "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("content"))
    starts = ids.select("conv_id", F.lit(0).alias("level"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                        F.lit(0).cast("long").alias("chars"), F.lit("").alias("content"))
    order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "role", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = starts.union(own).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    total = lambda *parts: F.sum(F.xxhash64(*parts).cast("decimal(28,0)")).over(so_far).cast("string")
    rows = rows.withColumn("node", F.md5(F.concat_ws(",", "depth", total("depth", "content"), total("content", "depth"))))
    return rows.select("conv_id", "depth", "node", F.lag("node").over(order).alias("parent"), "chars",
                       F.lead("depth").over(order).isNull().alias("last"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in
    ``turns(conv_id, turn, role, text)``.

    ``conv_id`` (the smallest id that starts so) and ``depth`` name a node, and
    ``parent_conv_id`` its parent one turn less deep. ``n_convs`` counts the
    conversations that start so, ``n_children`` the different next turns,
    ``n_leaves`` the nodes at or below it where nothing follows, ``saved_tokens``
    the characters at or below it that need not be read again, and
    ``ends_sha256`` is the digest of the ids of the conversations that end there.

    Turns are ordered by ``turn``, nulls first, and by role and content where it
    is the same, so a turn stored twice counts twice. Null roles and texts are
    empty. Rows without ``conv_id`` are left out. ``conversations(conv_id)`` may
    add conversations without turns, which end at the root. Without any
    conversation there is no node. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = storage.new_output_dir(spark, "prefix_tree")
    place_turns(turns, conversations).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    nodes = places.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    totals = subtree_sums(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    span = F.floor(F.col("conv_id") / SPAN)
    ends = places.where("last").groupBy("node", span.alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(totals, "node").join(ordered_digests(ends, "node", ["span"], "ids"), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.lit(EMPTY)).alias("ends_sha256")))
