"""The trie of conversation prefixes, and how much work shared prefixes save.

Conversations that begin with the same turns share nodes of a trie: one node for each
distinct sequence of first turns. The figures of a node's subtree are summed by peeling
conversations from their deepest turn upwards.

Peeling one turn of every conversation at a time would take one Spark job for each turn of
the longest conversation. Instead every node is given to one of its members, the one whose
hashed id is lowest. The nodes of one member then form a strand: the last part of its own
conversation. All strands are peeled at once, each by a running sum from its last turn
upwards that takes in, at each depth, the conversations that end or join there. A strand
joins few others on its way to the root (in the order of the logarithm of the number of
conversations), since the lowest of randomly ordered members rarely changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.hotkeys import join_unique
from quotelake.llm.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_NO_MEMBERS = hashlib.sha256().hexdigest()


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words, last) for every non-empty prefix of every conversation.

    ``a`` and ``b`` identify the sequence of turns: each is the exclusive or of one hash
    for each turn and its place, so it is summed up while the turns pass by.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long"))
    return placed.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("a"),
                         F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("b"), "words",
                         F.lead("depth").over(in_order).isNull().alias("last"))


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids; rows arrive sorted by node, then id."""
    def finished(nodes: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*nodes, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                          ["strand", "depth", "ends_sha256"])

    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for strand, depth, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (strand, depth) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (strand, depth), hashlib.sha256(b"%d" % conv_id)
        yield finished(done)
    if node is not None:
        yield finished([(*node, digest.hexdigest())])


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the conv_id of
    the parent (null for the root); ``n_convs``, members; ``n_children``; ``n_leaves``,
    childless nodes of the subtree; ``saved_tokens``, the words of the subtree's turns that
    members share with an earlier one; ``ends_sha256``, SHA-256 of the ids of members that
    end here, ascending and joined by commas. A subtree includes its top.

    Turns follow ``turn``, null first; those with equal numbers follow a hash of role and
    text. Repeated rows are turns of their own. A null role or text is an empty one. Rows
    without conv_id belong to no conversation. ``conversations`` (conv_id) may name further
    ones without turns, which are members of the root alone. Without any conversation there
    is no node. Other columns are ignored.
    """
    prefixes = materialize(_prefixes(turns), "prefixes")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "words")]
    starts = prefixes.where("depth = 1").select("conv_id", *nothing, F.lit(False).alias("last"))
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
                  .join(starts.select("conv_id"), "conv_id", "left_anti"))
        starts = starts.union(silent.select("conv_id", *nothing, F.lit(True).alias("last")))
    prefixes = prefixes.union(starts)

    key = ["depth", "a", "b"]
    nodes = materialize(prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.max("words").alias("node_words"),
        F.min(F.struct(F.xxhash64("conv_id"), "conv_id"))["conv_id"].alias("strand")), "nodes")
    placed = join_unique(prefixes.select("conv_id", *key, "last"), nodes, key, "n_convs").drop("a", "b")
    placed = materialize(placed, "placed")

    downwards = Window.partitionBy("conv_id").orderBy("depth")
    own = (placed.withColumn("parent_conv_id", F.lag("first_id").over(downwards)).where("strand = conv_id")
           .select("strand", "depth", "first_id", "parent_conv_id", "n_convs", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                   ((F.col("n_convs") - 1) * F.col("node_words")).alias("saved")))
    strands = own.groupBy(F.col("strand").alias("conv_id")).agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    passed = placed.where("strand <> conv_id").groupBy("conv_id", "strand").agg(F.max("depth").alias("depth"))
    joining = (passed.join(strands, "conv_id").groupBy("strand", "depth")
               .agg(F.count_if(F.col("depth") == F.col("top") - 1).alias("joining"), F.sum("leaf").alias("joining_leaf"), F.sum("saved").alias("joining_saved")))
    ends = placed.where("last").select("strand", "depth", "conv_id").repartition("strand", "depth").sortWithinPartitions("strand", "depth", "conv_id")
    digests = ends.mapInArrow(_id_digests, "strand long, depth long, ends_sha256 string")

    upwards = Window.partitionBy("strand").orderBy(F.desc("depth"))
    peeled = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("depth").over(upwards).isNotNull().cast("long")
    return (own.join(joining, ["strand", "depth"], "left").join(digests, ["strand", "depth"], "left")
            .select(F.col("first_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", (_or_zero("joining") + follows).alias("n_children"),
                    F.sum(F.col("leaf") + _or_zero("joining_leaf")).over(peeled).alias("n_leaves"),
                    F.sum(F.col("saved") + _or_zero("joining_saved")).over(peeled).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256")))
