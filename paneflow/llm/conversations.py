"""Prefix tree of conversations: what they have in common up to each turn.

A node stands for a distinct sequence of first turns.  Conversations that start with it are
its members.  The tree shows what a prompt cache or a shared prefix in training saves.

1. *Blocks.*  Turns are cut into blocks of a fixed number.  Conversations are grouped by the
   digest of their first block, first two blocks and so on, so copies become one row early.
2. *Refinement.*  Where a sequence of blocks has one continuation only, all turns in that
   block have the block's members.  Only blocks with siblings are compared turn by turn.
3. *Sums over subtrees.*  Each node is credited to its smallest member, and every member
   carries its credit to all the nodes it passes, so no step follows the tree's depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneflow.llm.joins import with_details
from paneflow.session import saved

#: Turns in a block.
BLOCK = 4
#: Ids are joined to texts of at most this many neighbouring numbers before they are hashed.
IDS_TOGETHER = 1024

KEY = ["key_0", "key_1"]
PARENT = ["parent_0", "parent_1"]


def _digest(*parts: Column) -> list[Column]:
    """Two hashes of 64 bits."""
    return [F.xxhash64(F.lit(seed), *parts) for seed in (0, 1)]


def _prefix(turns: Column, length: Column | int) -> list[Column]:
    """Keys of the node after the first ``length`` turns of a block (0: the block's parent)."""
    own = _digest(F.col("number"), F.transform(F.slice(turns, 1, length), lambda x: F.struct(x["a"], x["b"])))
    return [F.when(F.lit(length) > 0, F.col(p).bitwiseXOR(k)).otherwise(F.col(p)) for p, k in zip(PARENT, own, strict=True)]


def _passages(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and block it passes: keys before and after it, and its turns.

    Block 0 holds no turn and is the same for all.
    """
    starts = conversations.union(turns.select("conv_id")).distinct()
    starts = starts.select("conv_id", F.lit(True).alias("start"), *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("turn", turns.schema["turn"].dataType), ("a", "long"), ("b", "long"), ("length", "long"))])
    turns = turns.select("conv_id", F.lit(False).alias("start"), "turn", "a", "b", "length").union(starts)
    in_order = Window.partitionBy("conv_id").orderBy(F.desc("start"), F.asc_nulls_first("turn"), "a", "b")
    turns = turns.withColumn("depth", F.row_number().over(in_order) - 1)
    blocks = turns.groupBy("conv_id", F.ceil(F.col("depth") / BLOCK).alias("number")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "length"))).alias("turns")
    )
    so_far = Window.partitionBy("conv_id").orderBy("number")
    own = _digest(F.col("number"), F.transform("turns", lambda x: F.struct(x["a"], x["b"])))
    blocks = blocks.select("*", *[k.alias(f"own_{i}") for i, k in enumerate(own)])
    blocks = blocks.select(
        "conv_id", "number", "turns", F.lead("number").over(so_far).isNull().alias("last"),
        *[F.bit_xor(f"own_{i}").over(so_far).alias(KEY[i]) for i in (0, 1)], "own_0", "own_1",
    )
    return blocks.withColumns({PARENT[i]: F.col(KEY[i]).bitwiseXOR(F.col(f"own_{i}")) for i in (0, 1)}).drop("own_0", "own_1")


def _at_turns(blocks: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Nodes inside the blocks, with ``measures`` (column: aggregate) over their members."""
    at = F.posexplode("turns").alias("at", "turn")
    points = blocks.select("*", at)
    node, before = _prefix(F.col("turns"), F.col("at") + 1), _prefix(F.col("turns"), F.col("at"))
    points = points.select(
        "alone", *[k.alias(n) for k, n in zip(node, KEY, strict=True)],
        *[k.alias(f"before_{i}") for i, k in enumerate(before)], "turn.depth", "turn.length", *measures,
    )
    shared = points.where("not alone").groupBy(*KEY).agg(
        *[F.first(c).alias(c) for c in ("before_0", "before_1", "depth", "length")],
        *[getattr(F, how)(name).alias(name) for name, how in measures.items()],
    )
    return points.where("alone").select(shared.columns).union(shared)


def _ends(passages: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node."""
    ids = passages.where("last").groupBy(*KEY, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (a, b) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    found.append((*last, digest.hexdigest()))
                last, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digests(found)
        yield _digests([(*last, digest.hexdigest())] if last else [])

    ids = ids.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    return ids.mapInArrow(hash_all, "key_0 long, key_1 long, ends_sha256 string")


def _digests(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    kinds = pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*KEY, "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of conversations with columns ``conv_id``, ``turn``,
    ``role`` and ``text``.  ``conversations`` may name further ids, whose conversations have
    no turns.

    Columns: ``conv_id`` (smallest member), ``depth`` (turns; 0 for the root),
    ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, its top included), ``saved_tokens`` (over
    the subtree, (members - 1) times the characters of a node's last text) and ``ends_sha256``
    (digest of the ids that end here, ascending and joined by commas).  ``conv_id`` and
    ``depth`` together name a node.

    Turns are ordered by number, null first; those with the same number take an order that
    depends on their role and text alone.  Repeated rows are repeated turns, a null role or text
    is empty, rows without a ``conv_id`` are left out, other columns are ignored, and an empty
    table gives an empty result.
    """
    words = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashes = [k.alias(n) for k, n in zip(_digest(*words), "ab", strict=True)]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *hashes, F.length(words[1]).cast("long").alias("length"))
    turns = turns.where("conv_id is not null")
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).where("conv_id is not null")
    passages = saved(_passages(turns, ids))

    blocks = passages.groupBy(*KEY).agg(
        *[F.first(c).alias(c) for c in ("number", "turns", *PARENT)],
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
    )
    blocks = saved(blocks)
    only = blocks.groupBy(*PARENT).agg(*[F.min(k).alias(k) for k in KEY], F.count("*").alias("siblings"))
    only = only.where("siblings = 1").select(*KEY, F.lit(True).alias("alone"))
    blocks = saved(blocks.join(only, KEY, "left").withColumn("alone", F.coalesce("alone", F.lit(False))))

    nodes = saved(_at_turns(blocks, {"n_convs": "sum", "conv_id": "min"}))
    before = ["before_0", "before_1"]
    children = nodes.where("depth > 0").groupBy(*before).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.withColumnsRenamed(dict(zip(before, KEY, strict=True))), KEY, "left")
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumns({
        "saved": (F.col("n_convs") - 1) * F.coalesce("length", F.lit(0)),
        "leaf": F.col("n_children").isNull().cast("long"),
    })
    nodes = saved(nodes.withColumns({
        "saved_before": F.coalesce(F.sum("saved").over(earlier), F.lit(0)),
        "first": F.lag("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull(),
    }))

    # A node's members hold all nodes of its subtree, and of the others only those above it.
    credit = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("n_leaves"))
    sums = passages.join(credit, "conv_id").groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("saved_below", "n_leaves")])
    sums = _at_turns(blocks.join(sums, KEY), {"saved_below": "sum", "n_leaves": "sum"}).select(*KEY, "saved_below", "n_leaves")

    tops = saved(nodes.where("first and depth > 0").select("conv_id", *[F.col(b).alias(k) for b, k in zip(before, KEY, strict=True)]))
    parents = with_details(tops, nodes.select(*KEY, F.col("conv_id").alias("above")), *KEY).select("conv_id", "above")
    nodes = nodes.join(sums, KEY).join(_ends(passages), KEY, "left")
    nodes = nodes.join(parents.withColumn("first", F.lit(True)), ["conv_id", "first"], "left")
    parent = F.when(F.col("first"), F.col("above")).otherwise(F.col("conv_id"))
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved_below") - F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
