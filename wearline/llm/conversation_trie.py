"""A prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of turns that some conversation starts with; the root is the
empty one.  Conversations are first grouped by the digests of blocks of four turns.  All
conversations of a group have the same turns, so that from here on a group counts as one,
however many copies of a conversation there are.  Single turns are told apart only within
blocks, and merged only where several blocks follow the same opening.

A digest is the exclusive or of 128 hashed bits of each turn and its place, so that blocks
are hashed apart and then combined.

Sums over subtrees take no walk through the trie.  Every node belongs to its smallest
conversation, which makes each conversation the owner of one path down the trie.  A
subtree then holds the paths of its node's members, less what its own path has above it.

Turns with the same number are ordered by role, then by the first 32 characters of their
text, then by a hash of both.  Null roles and texts count as empty, and rows without a conversation are left
out.  An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.tables import read, record_batch, written
from wearline.operators.joins import with_facts
from wearline.operators.ordering import ordered_positions

BLOCK = 4
_KEY = ["a", "b"]
_ABOVE = ["above_a", "above_b"]
_IDS_AT_ONCE = 4096
_ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def placed_turns(conversations: DataFrame) -> DataFrame:
    """``conv``, the turn's ``place`` from 1, its content's hashes ``x`` and ``y``, and its length in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), F.xxhash64(F.lit(0), role, text).alias("x"),
        F.xxhash64(F.lit(1), role, text).alias("y"), F.octet_length(text).cast("long").alias("size"),
    )
    # by ranges of conversations and turns, so that a very long conversation spreads over tasks
    return ordered_positions(turns, ["turn", "role", "start", "x", "y"], ["conv"], position="place").select("conv", "place", "x", "y", "size")


def with_borrowed_openings(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Every conversation with its first turns replaced by those of its family's first one.

    Families are runs of ``family`` ids; a hash of the id says how many turns, 0 to
    ``most``, are replaced.
    """
    turns = written(turns, "turns")
    own = F.crc32(F.col("conv").cast("string")) % (most + 1)
    heads = turns.where((F.col("conv") % family == 0) & (F.col("place") <= most)).groupBy(F.col("conv").alias("first")).agg(
        F.sort_array(F.collect_list(F.struct("place", "x", "y", "size"))).alias("head")
    )
    convs = turns.groupBy("conv").agg(F.count("*").alias("n_turns")).withColumn("first", F.col("conv") - F.col("conv") % family)
    convs = convs.join(heads, "first", "left").select("conv", "n_turns", F.slice(F.coalesce("head", F.array()), F.lit(1), own.cast("int")).alias("head"))
    convs = written(convs, "openings")
    borrowed = convs.select("conv", F.inline("head"))
    shift = convs.where(F.size("head") < own).select("conv", "n_turns", (own - F.size("head")).alias("missing"))
    kept = with_facts(turns.where(F.col("place") > own), shift, ["conv"], "n_turns", turns.count())
    kept = kept.withColumn("place", F.col("place") - F.coalesce("missing", F.lit(0)))
    start = convs.select("conv", F.lit(0).cast("long").alias("place"), *(F.lit(0).cast("long").alias(c) for c in ("x", "y", "size")))
    return start.unionByName(borrowed).unionByName(kept.select("conv", "place", "x", "y", "size"))


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and block: the digest of all turns up to its end, the
    digest before it, its turns, and whether the conversation ends there.

    ``turns`` has a row with place 0 for every conversation, which stands for the root."""
    hashes = [F.when(F.col("place") == 0, 0).otherwise(F.xxhash64("place", *pair)) for pair in (("x", "y"), ("y", "x"))]
    turns = turns.select("conv", "place", *(h.alias(c) for h, c in zip(hashes, _KEY, strict=True)), "size")
    blocks = turns.groupBy("conv", F.ceil(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *_KEY, "size"))).alias("turns"), F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b")
    )
    order = Window.partitionBy("conv").orderBy("block")
    blocks = blocks.select(
        "conv", "turns", *(F.bit_xor(f"own_{c}").over(order).alias(c) for c in _KEY),
        F.lead("block").over(order).isNull().alias("is_end"), "own_a", "own_b", F.col("block") == 0,
    ).toDF("conv", "turns", *_KEY, "is_end", "own_a", "own_b", "is_root")
    above = (F.when(~F.col("is_root"), F.col(c).bitwiseXOR(F.col(f"own_{c}"))).alias(f"above_{c}") for c in _KEY)
    return blocks.select("conv", "turns", *_KEY, *above, "is_end")


def _up_to(turn: Column, part: str) -> Column:
    """The digest of the block's turns up to this one, and of all before the block."""
    first = F.coalesce(F.col(f"above_{part}"), F.lit(0).cast("long"))
    return F.aggregate(F.filter("turns", lambda t: t["place"] <= turn["place"]), first, lambda x, t: x.bitwiseXOR(t[part]))


def turn_nodes(groups: DataFrame) -> DataFrame:
    """The nodes within blocks.  ``groups`` has one row for each distinct block after the
    same opening, with ``n_siblings``, their number; ``least`` is the smallest conversation.
    """
    last = F.element_at("turns", -1)["place"]
    each = F.transform("turns", lambda t: F.struct(
        t["place"].alias("depth"), t["size"].alias("size"), *(_up_to(t, c).alias(c) for c in _KEY), *(t[c].alias(f"own_{c}") for c in _KEY),
        F.when(t["place"] == last, F.col("ended")).otherwise(0).alias("ended"),
    ))
    sums = ["n", "paths", "leaves"]
    nodes = groups.select("n_siblings", "least", *sums, F.inline(each))
    above = (F.when(F.col("depth") > 0, F.col(c).bitwiseXOR(F.col(f"own_{c}"))).alias(f"above_{c}") for c in _KEY)
    nodes = nodes.select("n_siblings", *_KEY, *above, "depth", "size", "least", *sums, "ended")
    diverging = nodes.where("n_siblings > 1").groupBy(*_KEY, *_ABOVE, "depth", "size").agg(
        F.min("least").alias("least"), *(F.sum(c).alias(c) for c in [*sums, "ended"])
    )
    return nodes.where("n_siblings = 1").drop("n_siblings").unionByName(diverging)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, however long the run is."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield record_batch(_ENDS, list(zip(*done, strict=True)) or [[], [], []])
    if node:
        yield record_batch(_ENDS, [[node[0]], [node[1]], [digest.hexdigest()]])


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node that conversations end at, the SHA-256 of their ids in order."""
    part = F.floor(F.col("conv") / _IDS_AT_ONCE).alias("part")
    ids = ends.groupBy(*_KEY, part).agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    in_order = ids.repartition(*_KEY).sortWithinPartitions(*_KEY, "part").select(*_KEY, "ids")
    return in_order.mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every node of the trie over ``turns``, which have a row with place 0 for each conversation."""
    blocks = written(conversation_blocks(turns), "blocks")
    none = F.lit(0).cast("long")
    groups = blocks.groupBy(*_KEY, *_ABOVE, "turns").agg(
        F.count("*").alias("n"), F.min("conv").alias("least"), F.count_if("is_end").alias("ended")
    )
    groups = written(groups, "groups")
    siblings = groups.where("above_a is not null").groupBy(*_ABOVE).agg(F.count("*").alias("n_siblings"))
    groups = with_facts(groups, siblings, _ABOVE, "n_siblings", groups.count()).withColumn("n_siblings", F.coalesce("n_siblings", F.lit(1)))
    groups = written(groups, "groups")

    saved = (F.col("n") - 1) * F.col("size")
    owned = turn_nodes(groups.withColumns({"paths": none, "leaves": none})).groupBy(F.col("least").alias("conv")).agg(
        F.sum(saved).alias("paths"), F.count_if(F.col("ended") == F.col("n")).alias("leaves"), F.count("*").alias("n_owned")
    )
    members = with_facts(blocks.select("conv", *_KEY), written(owned, "paths"), ["conv"], "n_owned", blocks.count())
    sums = members.groupBy(*_KEY).agg(*(F.coalesce(F.sum(c), none).alias(c) for c in ("paths", "leaves")))
    nodes = turn_nodes(groups.join(sums, _KEY))

    path = Window.partitionBy("least").orderBy("depth")
    higher = F.coalesce(F.sum(saved).over(path.rowsBetween(Window.unboundedPreceding, -1)), none)
    nodes = nodes.withColumns({"saved_tokens": F.col("paths") - higher, "is_top": F.lag("depth").over(path).isNull()})
    children = nodes.where("depth > 0").groupBy(*(F.col(c).alias(k) for c, k in zip(_ABOVE, _KEY, strict=True))).agg(F.count("*").alias("n_children"))
    ends = ends_digests(blocks.where("is_end").select("conv", *_KEY))
    nodes = written(nodes.join(children, _KEY, "left").join(ends, _KEY, "left"), "nodes")

    # only where a path begins does the node above belong to another conversation
    parents = nodes.where("n_children > 0").select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("least").alias("parent"), F.col("n_children").alias("n_below"))
    tops = with_facts(nodes.where("is_top and depth > 0"), parents, _ABOVE, "n_below", nodes.count()).drop("n_below")
    rest = nodes.where("not is_top or depth = 0").withColumn("parent", F.when(F.col("depth") > 0, F.col("least")))
    return tops.unionByName(rest).select(
        F.col("least").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.coalesce("n_children", none).alias("n_children"), F.col("leaves").alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


def trie_report(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all ``conversations``, rebuilt to share openings within families of five."""
    return prefix_trie(with_borrowed_openings(placed_turns(read(spark, root, "conversations"))))
