"""The conversation trie against one that holds every prefix as a tuple."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from wearline.llm.conversation_trie import ends_digests, placed_turns, prefix_trie, trie_report, with_borrowed_openings


def rebuilt(rows):
    """Conversations as lists of (role, text), their openings taken from their family's first one."""
    turns = defaultdict(list)
    for r in rows:
        if r.conv_id is not None:
            turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    n = {c: crc32(str(c).encode()) % 9 for c in own}
    return {c: own.get(c - c % 5, [])[: n[c]] + ts[n[c] :] for c, ts in own.items()}


def trie(convs):
    members, below = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        for depth in range(len(convs[c]) + 1):
            members[tuple(convs[c][:depth])].append(c)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((members[node][0], len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def conversations(spark, convs):
    """A table of made-up conversations with extra columns whose names clash with the operator's own."""
    rows = [(c, turn, role, text, "a", "n") for c, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string, n string")


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def made_up():
    """Openings shared over none, some and all of a block, copies, and one long conversation."""
    base = [("user" if k % 2 else "assistant", f"turn {k} é漢") for k in range(12)]
    convs = {c: base[: c % 12 + 1] + [("user", f"own {c % 7}")] * (c % 3) for c in range(80)}
    convs |= {100 + c: base for c in range(300)}
    convs |= {1000: [("user", f"{k}") for k in range(2000)], 1001: [("user", "")], 1002: [("user", None)], 1003: [(None, "")]}
    return convs


def test_trie_equals_one_of_tuples(spark):
    table = conversations(spark, made_up())
    assert result(prefix_trie(with_borrowed_openings(placed_turns(table)))) == trie(rebuilt(table.collect()))


def test_conversations_as_they_are(spark):
    convs = {c: turns for c, turns in made_up().items() if c < 900}
    turns = placed_turns(conversations(spark, convs))
    root = turns.select("conv", *(F.lit(0).cast("long").alias(c) for c in ("place", "x", "y", "size"))).distinct()
    assert result(prefix_trie(turns.unionByName(root))) == trie(convs)


def test_many_conversations_with_one_end(spark):
    """More ids than are put together at once."""
    ends = spark.range(20000).select(F.lit(1).cast("long").alias("a"), F.lit(2).cast("long").alias("b"), F.col("id").alias("conv"))
    assert [r.ends_sha256 for r in ends_digests(ends).collect()] == [sha256(",".join(map(str, range(20000))).encode()).hexdigest()]


def test_odd_rows_and_no_rows(spark, odd):
    got = result(trie_report(spark, odd))
    assert got == trie(rebuilt(spark.read.parquet(f"{odd}/conversations.parquet").collect()))
    assert prefix_trie(with_borrowed_openings(placed_turns(conversations(spark, {1: [("user", "x")]}).limit(0)))).count() == 0
