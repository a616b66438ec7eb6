"""Connected groups of a link table, by union-find.

Every task first runs union-find over the links it holds, which leaves at most
one link per item and task.  The partial groups then meet in rounds of joins:
each item is re-linked to the smallest member it can see, until nothing moves.
No task or driver ever holds a whole group, and a group of any length needs
only a number of rounds in the order of the logarithm of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import record_batch, written

_LINKS = pa.schema([("item", pa.int64()), ("root", pa.int64())])


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int, parent: dict[int, int] = parent) -> int:
            root = x
            while parent.setdefault(root, root) != root:
                root = parent[root]
            while parent[x] != root:
                parent[x], x = root, parent[x]
            return root

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
        items = [x for x in parent if find(x) != x]
        yield record_batch(_LINKS, [items, [find(x) for x in items]])


def connected_groups(links: DataFrame) -> DataFrame:
    """``item`` and ``root``, the smallest member of its group, for every linked item.

    ``links`` has two columns of integer ids.  Items that are their own root,
    loops and an empty table give no rows.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long"), F.col(b).cast("long")).where(F.col(a) != F.col(b))
    current = written(links.mapInArrow(_union_find, "item long, root long"), "groups")
    before = None
    while True:
        both = current.union(current.select("root", "item"))
        nearest = both.groupBy("item").agg(F.min("root").alias("least")).withColumn("least", F.least("item", "least"))
        large = both.where("root > item").join(nearest, "item").select(F.col("root").alias("item"), F.col("least").alias("root")).distinct()
        least = large.groupBy("item").agg(F.min("root").alias("least"))
        small = large.join(least, "item").where("root > least").select(F.col("root").alias("item"), F.col("least").alias("root"))
        current = written(small.union(least.select("item", "least")).distinct(), "groups")
        after = current.agg(F.count("*"), F.sum(F.xxhash64("item", "root").cast("decimal(38,0)"))).first()
        if after == before:
            return current
        before = after
