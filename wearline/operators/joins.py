"""Joins that stay even when a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each key; null without one.

    ``weight`` says how many rows have the key, ``total`` how many rows there are.  At most
    a thousand keys can have over a thousandth of all rows.  These are broadcast, so that
    their rows stay where they are; all others meet their facts by key.
    """
    hot = F.broadcast(facts.where(F.col(weight) * 1000 > total))
    spread = rows.join(hot, keys)
    return spread.unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(facts, keys, "left"))
