"""The tree of shared beginnings in a set of conversations, and what keeping each of them once would save.

A node stands for a distinct sequence of first turns (role and text); its members are the conversations that
start with it. The root has no turns and every conversation as a member.

Turns become 128-bit ids that depend on their depth, so the exclusive or of a conversation's first ids names
the node they lead to. Conversations are dealt out by ranges of their ids, which brings shared beginnings
together, and are handled as padded matrices of ids: rows sorted by ``numpy.lexsort``, a mask of where a
column differs from the row above, or-ed along each row, marks where nodes start, and ``reduceat`` adds up
each depth. Nodes whose members lie in several matrices are combined by name afterwards.

A matrix has ``span`` columns: a longer conversation takes several rows, each of which knows the node it
starts from. So neither a very long conversation nor a very common beginning gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from fleetpulse.llm.text_rows import plain, record_batch
from fleetpulse.session import new_run_dir

NUMBERED_TOGETHER = 1_024
NODE = ["one", "two"]  # the two halves of a node's name
PARTS = pa.schema([(c, pa.int64()) for c in ("depth", *NODE, "up_one", "up_two", "conv_id", "n", "size", "x", "y")])


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their depth, from 1. Stretches of a conversation are numbered apart and then put one after the other."""
    chunk = F.coalesce(F.floor(F.col("turn") / NUMBERED_TOGETHER), F.lit(-(1 << 62)))
    dealt = turns.withColumn("chunk", chunk)
    ahead = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("conv_id", "chunk").count().select(
        "conv_id", "chunk", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start")
    )
    place = Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "content")
    placed = dealt.withColumn("place", F.row_number().over(place)).join(starts, ["conv_id", "chunk"])
    return placed.select("conv_id", (F.col("start") + F.col("place")).alias("depth"), "content", "size")


def _matrix_rows(turns: DataFrame, conversations: DataFrame, span: int) -> DataFrame:
    """One row per conversation and ``span`` depths: its ids, sizes, and the node before them."""
    roots = conversations.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("content"), F.lit(0).alias("size"))
    lanes = [F.xxhash64(F.lit(i), "depth", "content").alias(c) for i, c in enumerate(NODE)]
    ids = roots.unionByName(_numbered(turns)).select(
        "conv_id", F.floor(F.col("depth") / span).alias("block"), "depth", *lanes, F.col("size").cast("long").alias("size")
    )
    rows = ids.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("depth", *NODE, "size"))).alias("turns"),  # at most span of them
        *[F.expr(f"bit_xor({c})").alias(f"all_{c}") for c in NODE],
    )
    path = Window.partitionBy("conv_id").orderBy("block")
    before = path.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "conv_id", "block", *[F.col(f"turns.{c}").alias(f"{c}s") for c in (*NODE, "size")],
        *[F.coalesce(F.expr(f"bit_xor(all_{c})").over(before), F.lit(0).cast("long")).alias(f"up_{c}") for c in NODE],
        *[F.expr(f"bit_xor(all_{c})").over(path).alias(f"end_{c}") for c in NODE],
        F.lead("block").over(path).isNull().alias("last"),
    )


def _padded(lists: pa.ListArray, width: int) -> np.ndarray:
    ends = lists.offsets.to_numpy()
    sizes = np.diff(ends)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.repeat(np.arange(len(lists)), sizes), np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], sizes)] = (
        lists.values.to_numpy()[ends[0] : ends[-1]]
    )
    return matrix


def fold_matrix(batch: pa.RecordBatch, span: int) -> Iterator[pa.RecordBatch]:
    """What the batch's rows add to each node they pass: members, the smallest of them, and the sums of ``xs`` and ``ys``."""
    lengths = np.diff(batch["ones"].offsets.to_numpy())
    width = int(lengths.max())
    ones, twos, sizes, xs, ys = (_padded(batch[c], width) for c in ("ones", "twos", "sizes", "xs", "ys"))
    conv_id, block, up_one, up_two = (batch[c].to_numpy() for c in ("conv_id", "block", "up_one", "up_two"))
    order = np.lexsort((*ones.T[::-1], up_one, block))
    ones, twos, sizes, xs, ys = (m[order] for m in (ones, twos, sizes, xs, ys))
    conv_id, block, up_one, up_two, lengths = (c[order] for c in (conv_id, block, up_one, up_two, lengths))

    starts = np.ones(ones.shape, bool)
    starts[1:] = (ones[1:] != ones[:-1]) | (twos[1:] != twos[:-1])
    starts[1:, 0] |= (block[1:] != block[:-1]) | (up_one[1:] != up_one[:-1]) | (up_two[1:] != up_two[:-1])
    np.logical_or.accumulate(starts, axis=1, out=starts)
    names = [np.bitwise_xor.accumulate(np.column_stack([up, ids]), axis=1) for up, ids in ((up_one, ones), (up_two, twos))]
    for j in range(width):
        at = np.flatnonzero(starts[:, j])
        members = np.diff(np.append(at, len(order)))
        columns = [
            block[at] * span + j, *(n[at, j + 1] for n in names), *(n[at, j] for n in names),
            np.minimum.reduceat(conv_id, at), members, sizes[at, j], np.add.reduceat(xs[:, j], at), np.add.reduceat(ys[:, j], at),
        ]
        real = lengths[at] > j
        yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], schema=PARTS)


def _fold(rows: DataFrame, span: int) -> DataFrame:
    """Per node, what ``fold_matrix`` finds over all rows."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from fold_matrix(batch, span)

    columns = ["conv_id", "block", "up_one", "up_two", "ones", "twos", "sizes", "xs", "ys"]
    dealt = rows.select(columns).repartitionByRange("block", "up_one", "ones", "conv_id")
    return dealt.mapInArrow(fold, from_arrow_schema(PARTS)).groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("depth", "up_one", "up_two", "conv_id", "size")],
        *[F.sum(c).alias(c) for c in ("n", "x", "y")],
    )


def _below(rows: DataFrame, own: DataFrame, span: int) -> DataFrame:
    """Give every row, for each of its depths, the sum of what its conversation owns there and further down.

    A node's values are owned by its smallest member alone, so a sum over the members of a node counts each
    node below it once.
    """
    held = own.groupBy("conv_id", F.floor(F.col("depth") / span).alias("block")).agg(
        F.collect_list(F.struct((F.col("depth") % span).alias("place"), "x", "y")).alias("held"),
        F.sum("x").alias("all_x"), F.sum("y").alias("all_y"),
    )
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(held, ["conv_id", "block"], "left")

    def sums(name: str) -> Column:
        after = F.coalesce(F.col(f"after_{name}"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), F.size("ones") - 1), lambda i: after + F.coalesce(F.aggregate(
            F.filter("held", lambda h: h["place"] >= i), F.lit(0).cast("long"), lambda s, h: s + h[name]
        ), F.lit(0))).alias(f"{name}s")

    return joined.withColumns({f"after_{c}": F.sum(f"all_{c}").over(later) for c in "xy"}).select(
        *[c for c in rows.columns if c not in ("xs", "ys")], sums("x"), sums("y")
    )


def conversation_tree(
    spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, *,
    conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", span: int = 32,
) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and the node at which each conversation ends.

    Nodes are named by their smallest member and their depth: ``conv_id``, ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children from here down) and
    ``saved_bytes``: what storing each text of the subtree once, instead of once per member, would save.
    Ends: ``member``, ``conv_id``, ``depth``.

    ``conversations`` may name further ids, of conversations that have no turns. Turns are ordered by number,
    null first, then by content; a null role or text is an empty one. Turns without a conversation id belong to
    none and are left out. Empty tables give no nodes. Other columns are ignored.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    known = plain(
        turns, conv_id=F.col(conv_id).cast("long"), turn=F.col(turn).cast("long"), size=F.octet_length(content[1]),
        content=F.md5(F.concat(F.length(content[0]).cast("string"), F.lit(":"), *content)),
    ).where("conv_id is not null")
    ids = known.select("conv_id")
    if conversations is not None:
        ids = ids.union(plain(conversations, conv_id=F.col(conv_id).cast("long")).where("conv_id is not null"))
    folder = new_run_dir(spark, "conversation-tree")
    _matrix_rows(known, ids, span).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    _fold(rows.withColumns({"xs": F.col("sizes"), "ys": F.col("sizes")}), span).drop("x", "y").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.groupBy(F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = counted.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("x"), ((F.col("n") - 1) * F.col("size")).alias("y")
    )
    subtrees = _fold(_below(rows, own, span), span).select(*NODE, F.col("x").alias("n_leaves"), F.col("y").alias("saved_bytes"))
    parents = nodes.select(F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("parent_conv_id"))
    tree = counted.join(subtrees, NODE).join(parents, ["up_one", "up_two"], "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_bytes"
    )
    ends = rows.where("last").select(F.col("conv_id").alias("member"), F.col("end_one").alias("one"), F.col("end_two").alias("two"))
    return tree, ends.join(nodes, NODE).select("member", "conv_id", "depth")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas.

    A hash reads its input in order, so each node's ids pass through one task, as a stream that keeps nothing.
    """
    kinds = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for member, *name in zip(*(batch[c].to_pylist() for c in ("member", "conv_id", "depth"))):
                if name == node:
                    state.update(b",%d" % member)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = name, hashlib.sha256(b"%d" % member)
            yield record_batch(done, kinds)
        if node:
            yield record_batch([(*node, state.hexdigest())], kinds)

    dealt = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return dealt.mapInArrow(digest, from_arrow_schema(kinds))
