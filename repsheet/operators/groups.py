"""Groups of linked rows: connected components of a table of links, and the settling of rows group by group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsheet.operators.ranges import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links`` (columns ``a``, ``b``).

    Each round hangs the neighbours of a node below its smallest neighbour, first the larger ones, then the smaller
    ones, until every node hangs directly below the smallest of its component. The number of rounds grows with the
    logarithm of the longest chain. Links of a node with itself are ignored; nodes without other links are left out.
    """
    edges = checkpointed(links.filter("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(rest.union(least).distinct())


def merged(pairs: Iterable[tuple[Any, Any]]) -> Iterator[tuple[Any, Any]]:
    """Each member of the pairs with the name of its group. For few pairs, held in memory."""
    head: dict[Any, Any] = {}

    def group(x: Any) -> Any:
        head.setdefault(x, x)
        while head[x] != x:
            head[x] = head[head[x]]
            x = head[x]
        return x

    for a, b in pairs:
        head[group(b)] = group(a)
    return ((x, group(x)) for x in list(head))


def by_group(rows: DataFrame, group: str, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
             rows_per_task: int) -> DataFrame:
    """Apply ``function`` to the rows of whole groups, several small groups at a time.

    Sound where rows of different groups don't affect each other. A task gets about ``rows_per_task`` rows, or one group.
    """
    tasks = rows.count() // rows_per_task + 1
    return rows.groupBy(F.pmod(F.xxhash64(group), F.lit(tasks))).applyInPandas(function, schema)
