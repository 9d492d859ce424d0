"""A trie of all conversation prefixes, to see how much of a corpus starts alike.

Turns become ids in positional columns, eight to a block.  One ``ROLLUP`` over
these columns groups every prefix of every conversation at once, and
``GROUPING_ID`` tells how many turns a group shares.  A longer conversation goes
on in further blocks, each grouped under the node that the block before it ends in.

A node is known by the combined hashes of its turns (128 bits), so blocks need no
order among themselves and a conversation of any length takes the same two passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers
from framewise.operators.ordered import row_numbers
from framewise.session import cut_lineage

#: Turns in a block, and so positional columns in the ROLLUP.
BLOCK = 8
#: A node with more children than this meets them where they are, instead of in one task.
MANY_CHILDREN = 10_000
#: Conversation ids are joined to text in runs of this range before a node's digest is taken.
ID_RUN = 1 << 16

_SLOTS = ", ".join(f"t{n}" for n in range(1, BLOCK + 1))
_PREFIXES = f"""
    SELECT block, a, b, chars, {_SLOTS}, {BLOCK} - bit_count(grouping_id()) AS kept,
           min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest,
           sum(leaf) AS n_leaves, sum(shared) AS shared, min(shared) AS least_shared
    FROM {{blocks}} GROUP BY block, a, b, chars, ROLLUP ({_SLOTS})"""


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block: its turns' ids, and what the blocks before it add up to."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = row_numbers(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "at")
    at = F.col("at")
    rows = rows.select(
        "conv_id", at.cast("long").alias("at"), F.xxhash64(F.lit(0), at, "role", "text").alias("a"),
        F.xxhash64("text", "role", at, F.lit(1)).alias("b"), F.char_length("text").cast("long").alias("chars"))
    if conversations is not None:  # position 0 stands for a conversation that may have no turn
        none = F.lit(0).cast("long")
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", none.alias("at"), none.alias("a"), none.alias("b"), none.alias("chars")))
    turn = F.when(at > 0, F.struct("at", "a", "b", "chars"))
    blocks = rows.groupBy("conv_id", F.greatest(F.floor((at - 1) / BLOCK), F.lit(0)).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.max("at").alias("length"),
        F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), F.sum("chars").alias("sum"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    slots = [F.get("turns", F.lit(n)).alias(f"t{n + 1}") for n in range(BLOCK)]
    return blocks.select(
        "conv_id", "block", *[F.coalesce(f.over(before), F.lit(0)).alias(c) for f, c in (
            (F.bit_xor("xa"), "a"), (F.bit_xor("xb"), "b"), (F.sum("sum"), "chars"))],
        F.max("length").over(whole).alias("length"), F.sum("sum").over(whole).alias("total"), "xa", "xb", *slots)


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct prefix of the blocks' conversations, with its own id and its parent's."""
    groups = blocks.sparkSession.sql(_PREFIXES, blocks=blocks)
    turns = F.array(*[F.col(f"t{n}") for n in range(1, BLOCK + 1)])
    last, zero = F.get(turns, F.col("kept") - 1), F.lit(0).cast("long")

    def through(field: str):
        """The groups' turns combined; those beyond the prefix are null."""
        out = F.col(field)
        for n in range(1, BLOCK + 1):
            part = F.coalesce(F.col(f"t{n}")[field], zero)
            out = out + part if field == "chars" else out.bitwiseXOR(part)
        return out

    root = (F.col("kept") == 0) & (F.col("block") == 0)
    found = groups.where(root | last.isNotNull()).select(
        (F.col("block") * BLOCK + F.col("kept")).alias("depth"), through("a").alias("a"), through("b").alias("b"),
        F.when(~root, through("a").bitwiseXOR(last["a"])).alias("up_a"),
        F.when(~root, through("b").bitwiseXOR(last["b"])).alias("up_b"),
        F.coalesce(last["chars"], zero).alias("last_chars"), through("chars").alias("chars"),
        "conv_id", "n_convs", "longest", "n_leaves", "shared", "least_shared")
    return found.withColumn("above", F.col("chars") - F.col("last_chars"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``; nodes with very many children are kept out of the shuffle."""
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"),
        F.col("n_children").alias("siblings"))
    many = parents.where(F.col("siblings") > MANY_CHILDREN).drop("siblings")  # few: each has that many rows below
    few = parents.where(F.col("siblings") <= MANY_CHILDREN).drop("siblings")
    up = ["up_a", "up_b"]
    below = nodes.join(many, up).unionByName(nodes.join(many, up, "left_anti").join(few, up))
    return below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node in which each conversation ends.

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns are ordered
    by turn (null first), then role and text; a repeated row is a further turn; null
    roles and texts are empty ones; rows without a conv_id are left out.
    ``conversations`` may name further conversations by conv_id, such as those
    without a turn.

    Nodes: (a, b) is the node's id, and conv_id with depth tells its turns: the first
    ``depth`` ones of that conversation, the smallest of the ``n_convs`` that start
    so.  parent_conv_id, n_children, n_leaves (childless nodes below or at it) and
    saved_chars (text that its subtree's turns need not repeat) follow.
    Ends: conv_id, a, b.  Empty input gives no node.
    """
    blocks = cut_lineage(_blocks(turns, conversations))
    # Inserted in the order of their ids, conversations share a first part of their turns with
    # earlier ones and create the nodes behind it, which carry their id.
    first = _nodes(blocks.withColumns({"leaf": F.lit(0), "shared": F.lit(0)}))
    created = first.groupBy("conv_id").agg(
        F.sum("last_chars").alias("created"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    known = blocks.join(created, "conv_id", "left").withColumns({
        "leaf": F.coalesce("leaf", F.lit(0)), "shared": F.col("total") - F.coalesce("created", F.lit(0))})
    nodes = cut_lineage(_nodes(known))
    counts = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(counts, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = F.col("shared") - F.col("least_shared") - (F.col("n_convs") - 1) * F.col("above")
    nodes = _with_parents(nodes).select(
        "a", "b", "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children",
        F.col("n_leaves").cast("long"), saved.alias("saved_chars"))
    ends = blocks.where(F.col("length") <= (F.col("block") + 1) * BLOCK).select(
        "conv_id", F.col("a").bitwiseXOR(F.col("xa")).alias("a"), F.col("b").bitwiseXOR(F.col("xb")).alias("b"))
    return nodes, ends


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined parts of each run of rows with the same (a, b), in constant memory."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, _, part in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield _digest_batch(done)
    if key:
        yield _digest_batch([(*key, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"a": a, "b": b, "ends_sha256": d} for a, b, d in rows],
        pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in a node: decimal, ascending, comma-joined."""
    prepare_workers(ends.sparkSession)
    run = F.floor(F.col("conv_id") / ID_RUN).alias("run")
    parts = ends.groupBy("a", "b", run).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    ordered = parts.repartition("a", "b").sortWithinPartitions("a", "b", "run")
    return ordered.mapInArrow(_digest_groups, "a long, b long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix: where it occurs, what branches off, what sharing it saves."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(end_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
