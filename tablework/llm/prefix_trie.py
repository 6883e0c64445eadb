"""The tree of shared beginnings of conversations, with what a cache of those beginnings would save.

A node stands for all conversations that start with the same turns. Conversations are first cut into blocks of a fixed
number of turns, and grouped by the digests of their successive blocks: a group holds the conversations that agree up to
the end of a block. Only where a group parts, or a conversation ends, are the turns inside the block looked at one by
one; elsewhere all turns of a block have the conversations of its group.

A node is named by its smallest conversation. From the node where a conversation is the smallest for the first time, it
is so down to its end. Each node's own saving is therefore booked on that conversation, and a subtree's sum is the sum
over the node's conversations, less what its smallest one has booked above the node. No step goes through the tree level
by level, and no conversation or group is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.keys import number_rows
from tablework.functions.ordered import running_sum
from tablework.llm.common import written

#: Turns in a block.
BLOCK = 4
#: Conversation ids joined to one text before they are hashed in order.
IDS = 1024


def _digest(*parts: Column) -> Column:
    """104 bits of hash as a number that can be summed up exactly."""
    high, low = (F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") for seed in (1, 2))
    return (high * F.lit(1 << 40).cast("decimal(13,0)") + F.pmod(low, F.lit(1 << 40).cast("decimal(13,0)"))).cast("decimal(38,0)")


def tie_order(role: Column | str = "role", text: Column | str = "text") -> Column:
    """The order of turns with the same number: by role, then text; texts that agree far into them in a fixed order."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    return F.struct(role.alias("role"), F.substring(text, 1, 40).alias("text"), F.xxhash64(text).alias("hash"))


def place_turns(turns: DataFrame, tie: Column | None = None) -> DataFrame:
    """Adds ``place``, each turn's position in its conversation from 0, by ``turn`` (null first), then by ``tie``."""
    tie = tie_order() if tie is None else tie
    numbered = number_rows(turns.where("conv_id IS NOT NULL").withColumn("_tie", tie), ["conv_id", "turn", "_tie"], "_number")
    first = numbered.groupBy("conv_id").agg(F.min("_number").alias("_first"))
    return numbered.join(first, "conv_id").withColumn("place", F.col("_number") - F.col("_first")).drop("_tie", "_number", "_first")


def _up_to(turns: Column | int) -> Column:
    """The digest of a block's first turns."""
    return _digest("block", F.transform(F.slice("turns", 1, turns), lambda t: F.struct(t["one"], t["two"])))


def _blocks(turns: DataFrame) -> DataFrame:
    """conv_id, block, turns, last (depth at its end), before and after: the summed digests of the blocks above and up to it."""
    turn = F.struct("place", "one", "two", "size")
    blocks = (place_turns(turns, F.col("tie")).groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn("own", _up_to(F.size("turns"))))
    blocks = running_sum(blocks, "conv_id", F.col("own"), "after", seq="block").withColumn("after", F.col("after").cast("decimal(38,0)"))
    return written(blocks.select("conv_id", "block", "turns", (F.col("block") * BLOCK + F.size("turns")).alias("last"),
                                 (F.col("after") - F.col("own")).cast("decimal(38,0)").alias("before"), "after"), "trie")


def _segments(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """Each conversation's way down the tree: conv_id, depth and node where a segment ends, up_depth and up_node above it, sizes.

    A segment is a whole block where its group stays together, and a single turn where it parts.
    """
    root = known.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("node"))
    groups = (blocks.select(F.col("last").alias("depth"), F.col("after").alias("node")).union(root.select("depth", "node"))
              .groupBy("depth", "node").agg(F.count("*").alias("n")))
    here = groups.select(F.col("depth").alias("last"), F.col("node").alias("after"), F.col("n").alias("n_after"))
    above = groups.where(F.col("depth") % BLOCK == 0).select((F.col("depth") / BLOCK).cast("long").alias("block"), F.col("node").alias("before"),
                                                             F.col("n").alias("n_before"))
    size, start, end = F.size("turns"), F.col("start"), F.col("end")
    ends = F.when(F.col("n_after") < F.col("n_before"), F.sequence(F.lit(1), size)).otherwise(F.array(size))
    node = lambda n: (F.col("before") + F.when(n > 0, _up_to(n)).otherwise(0)).cast("decimal(38,0)")
    first = F.col("block") * BLOCK
    found = (blocks.join(here, ["last", "after"]).join(above, ["block", "before"]).withColumn("end", F.explode(ends))
             .withColumn("start", F.when(F.col("n_after") < F.col("n_before"), end - 1).otherwise(0)))
    return found.select("conv_id", (first + end).alias("depth"), node(end).alias("node"), (first + start).alias("up_depth"), node(start).alias("up_node"),
                        F.transform(F.slice("turns", start + 1, end - start), lambda t: t["size"]).alias("sizes")).union(
        root.select("*", F.lit(None).cast("long"), F.lit(None).cast("decimal(38,0)"), F.array(F.lit(0).cast("long"))))


def ends_digests(ends: DataFrame) -> DataFrame:
    """depth, node, n_ends, ends_sha256 of the ascending conversation ids that end at each node, joined by commas.

    Ids are sorted over all tasks, so that those of one node may lie in many, and travel on as texts of many ids.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple] = []
            for depth, node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if not runs or runs[-1][:2] != (depth, node) or len(runs[-1][3]) >= IDS:
                    runs.append((depth, node, conv_id, []))
                runs[-1][3].append(str(conv_id))
            columns = list(zip(*((d, k, i, len(ids), ",".join(ids)) for d, k, i, ids in runs))) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["depth", "node", "first", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hashed, n = None, None, 0
        for batch in batches:
            done = []
            for depth, node, _, more, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, node) == last:
                    hashed.update(b"," + ids.encode())
                    n += more
                    continue
                if last:
                    done.append((*last, n, hashed.hexdigest()))
                last, hashed, n = (depth, node), hashlib.sha256(ids.encode()), more
            yield result(done)
        if last:
            yield result([(*last, n, hashed.hexdigest())])

    def result(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (types[0], types[1], pa.int64(), pa.string()))],
                                          ["depth", "node", "n_ends", "ends_sha256"])

    types = [pa.int64(), pa.decimal128(38, 0), pa.int64(), pa.int64(), pa.string()]
    order = ["depth", "node", "conv_id"]
    joined = (ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join, "depth long, node decimal(38,0), first long, n long, ids string"))
    return (joined.repartition("depth", "node").sortWithinPartitions("depth", "node", "first")
            .mapInArrow(digest, "depth long, node decimal(38,0), n_ends long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (sequence of role and text) of the conversations, the empty one included.

    ``turns`` has conv_id, turn (their order, null first), role and text; null roles and texts count as empty, repeated
    rows as turns of their own, and rows without a conv_id are left out. ``ids`` (conv_id) may name conversations without
    any turn. Returns conv_id (the smallest that starts so), depth (turns), parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (in its subtree), saved_tokens (in its subtree, the bytes of each node's last text times its
    conversations but one), ends_sha256 (of the ids that end there). Without conversations there are no nodes.
    """
    known = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    known = known.where("conv_id IS NOT NULL").distinct()
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.select("conv_id", "turn", tie_order().alias("tie"), F.xxhash64(F.lit(1), role, text).alias("one"),
                         F.xxhash64(F.lit(2), role, text).alias("two"), F.octet_length(text).cast("long").alias("size"))
    blocks = _blocks(short)
    segments = written(_segments(blocks, known), "trie")

    ends = blocks.groupBy("conv_id").agg(F.max(F.struct("last", "after")).alias("end"))
    ends = known.join(ends, "conv_id", "left").select("conv_id", F.coalesce("end.last", F.lit(0)).alias("depth"),
                                                      F.coalesce("end.after", F.lit(0)).cast("decimal(38,0)").alias("node"))
    nodes = segments.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                  *(F.first(c).alias(c) for c in ("up_depth", "up_node", "sizes")))
    own = (F.col("n_convs") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    nodes = written(nodes.join(ends_digests(ends), ["depth", "node"], "left").withColumn("own", own), "trie")

    booked = nodes.groupBy("conv_id").agg(F.sum("own").alias("saved"), F.count(F.when(F.col("n_ends") == F.col("n_convs"), 1)).alias("leaves"))
    sums = (segments.select("conv_id", "depth", "node").join(booked, "conv_id").groupBy("depth", "node")
            .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves")))
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("node").alias("up_node"), F.col("conv_id").alias("parent"))
    children = nodes.groupBy(F.col("up_depth").alias("depth"), F.col("up_node").alias("node")).agg(F.count("*").alias("children"))
    whole = (running_sum(nodes, "conv_id", F.col("own"), "booked", seq="depth").join(sums, ["depth", "node"])
             .join(children, ["depth", "node"], "left").join(parents, ["up_depth", "up_node"], "left"))

    # a row for each turn of a segment: only its first has another parent, only its last parts or ends
    length, at = F.size("sizes"), F.col("at")
    above = F.aggregate(F.slice("sizes", 1, at), F.lit(0).cast("long"), lambda a, x: a + x)
    is_last = at == length - 1
    return whole.select("*", F.posexplode("sizes").alias("at", "size")).select(
        "conv_id", (F.col("depth") - length + 1 + at).alias("depth"), F.when(at == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(is_last, F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") - F.col("booked") + F.col("own") - (F.col("n_convs") - 1) * above).alias("saved_tokens"),
        F.coalesce(F.when(is_last, F.col("ends_sha256")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
