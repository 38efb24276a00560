"""The tree of shared beginnings of conversations, found by peeling off last turns.

Every distinct sequence of first turns is a node. The tree is built from its deepest
level upwards: conversations that end at a level join the nodes left over from the level
below, equal sequences become one node, and after its last turn is stripped each node
goes on to the next level. A node's figures are complete as soon as it is found, because
all below it has been merged into it; nothing is counted again afterwards.

Equal conversations are merged before the first level. Where one sequence is the only one
with its beginning, all nodes below that beginning are a single chain and are written at
once, so the number of levels follows how much conversations share, not how long they are.
Every level aggregates before it shuffles, so a beginning that many conversations share
is no hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typoclock.llm.tables import stored
from typoclock.operators.skew import heavy_keys, salted_join

NODE_COLUMNS = ("node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
IDS_PER_PIECE = 1 << 12


def _sequence(turns: Column) -> Column:
    """Digest of a sequence of turns."""
    return F.md5(F.array_join(F.transform(turns, lambda t: t["digest"]), ""))


def _beginning(turns: Column, n: Column | int) -> Column:
    return F.slice(turns, F.lit(1), F.lit(n) if isinstance(n, int) else n)


def _with_digests(conversations: DataFrame, turns_col: str) -> DataFrame:
    """``conv_id`` and ``path``: a digest of role and text, and the number of words, for each turn."""
    def short(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")
        return F.struct(F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"), words.alias("words"))

    turns = F.coalesce(F.col(turns_col), F.slice(turns_col, 1, 0), F.array())
    return conversations.select("conv_id", F.transform(turns, short).alias("path"))


def _cut_single_chains(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split off the nodes that only one sequence reaches.

    Sequences are compared at depths 1, 2, 4 and so on. From the first of these at which
    a sequence is alone, its nodes form one chain. Returns the paths, ended where their
    chain begins and carrying its figures, and the chains' nodes below that.
    """
    depths = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda k: k <= F.size("path"))
    marks = paths.select("node", F.explode(F.transform(depths, lambda k: F.struct(k.alias("depth"), _sequence(_beginning(F.col("path"), k)).alias("start")))).alias("m"))
    alone = marks.groupBy("m.depth", "m.start").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).where("n = 1")
    cut = alone.groupBy("node").agg(F.min("depth").alias("cut"))
    paths = stored(paths.join(cut, "node", "left").withColumn("cut", F.coalesce("cut", F.size("path"))), "conversation-paths")
    below = lambda depth: F.aggregate(F.slice("path", depth, F.greatest(F.size("path"), F.lit(1))), F.lit(0).cast("long"), lambda a, t: a + t["words"])
    saved = lambda depth: (F.col("n_convs") - 1) * below(depth)
    chains = (
        paths.where("cut < size(path)")
        .withColumn("depth", F.explode(F.sequence(F.col("cut") + 1, F.size("path"))))
        .select(
            _sequence(_beginning(F.col("path"), F.col("depth"))).alias("node"),
            _sequence(_beginning(F.col("path"), F.col("depth") - 1)).alias("parent"),
            "depth",
            "conv_id",
            "n_convs",
            (F.col("depth") < F.size("path")).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            saved(F.col("depth")).alias("saved_tokens"),
        )
    )
    longer = F.col("cut") < F.size("path")
    return paths.select(
        _beginning(F.col("path"), F.col("cut")).alias("path"),
        "conv_id",
        "n_convs",
        longer.cast("long").alias("children"),
        longer.cast("long").alias("leaves"),
        F.when(longer, saved(F.col("cut") + 1)).otherwise(0).alias("saved"),
    ), chains


def shared_beginnings(conversations: DataFrame, turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of the conversations, and the beginning that each conversation is.

    ``conversations`` has a ``conv_id`` and the array ``turns_col`` of structs with
    ``role`` and ``text``, null counting as empty; further columns are not read. The first
    table has a row per node: ``node`` (digest of its turns) and ``parent``, ``depth``,
    ``conv_id`` (smallest member), ``parent_conv_id`` (its parent's), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes below it, or itself) and
    ``saved_tokens``: words that need not be read again if each node is read once, over
    the node and all below it. The root, depth 0, has every conversation as a member.
    The second table has ``node`` and ``conv_id`` for each conversation. Without
    conversations both are empty.
    """
    ends = stored(_with_digests(conversations, turns_col).withColumn("node", _sequence(F.col("path"))), "conversation-ends")
    merged = ends.groupBy("path").agg(F.min("node").alias("node"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    ended, chains = _cut_single_chains(merged)
    ended = stored(ended, "conversation-starts")
    deepest = ended.agg(F.max(F.size("path"))).first()[0]
    levels, left = [chains], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = ended.where(F.size("path") == depth)
        here = here if left is None else here.unionByName(left)
        n = F.sum("n_convs")
        words = F.lit(0) if depth == 0 else F.element_at("path", -1)["words"]
        level = stored(
            here.groupBy("path")
            .agg(
                F.min("conv_id").alias("conv_id"),
                n.alias("n_convs"),
                F.sum("children").alias("n_children"),
                F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
                F.sum("saved").alias("below"),
            )
            .withColumn("saved_tokens", F.col("below") + (F.col("n_convs") - 1) * words)
            .withColumn("node", _sequence(F.col("path")))
            .withColumn("parent", _sequence(_beginning(F.col("path"), max(depth - 1, 0))) if depth else F.lit(None).cast("string"))
            .withColumn("depth", F.lit(depth)),
            f"conversation-level-{depth}",
        )
        levels.append(level)
        left = level.select(
            _beginning(F.col("path"), max(depth - 1, 0)).alias("path"),
            "conv_id",
            "n_convs",
            F.lit(1).cast("long").alias("children"),
            F.col("n_leaves").alias("leaves"),
            F.col("saved_tokens").alias("saved"),
        )
    nodes = levels[0].select(*NODE_COLUMNS)
    for level in levels[1:]:
        nodes = nodes.unionByName(level.select(*NODE_COLUMNS))
    # A beginning with very many different continuations is split, as all of them look up the same parent.
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    named = salted_join(nodes, parents.drop("n_children"), ["parent"], heavy_keys(parents, ["parent"], "n_children"), ["node"], "left")
    return named, ends.select("node", "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the ids ending there, in ascending order and joined by commas.

    Ids are joined in pieces first. The pieces of a node then pass through one hash in
    order, so even a node where a large part of all conversations ends takes little memory.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("node", piece).agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "piece")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            nodes, sums = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    nodes.append(last)
                    sums.append(digest.hexdigest())
                last, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return pieces.select("node", "ids").mapInArrow(run, "node string, ends_sha256 string")
