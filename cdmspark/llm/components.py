"""Connected components of a graph given as a table of links, without bringing it to one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """For every linked node, the smallest node that the pairs connect it with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from each node to its smallest companion."""
    for batch in batches:
        links = forest(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True))
        links = [(x, low) for x, low in links.items() if x != low]
        yield pa.RecordBatch.from_pydict({
            "a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([low for _, low in links], pa.int64())
        })


def connected_components(links: DataFrame, store: Store, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node with a link to another one; the component is its smallest node.

    ``links`` has two bigint columns.  Each round stores its links anew: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every smaller one.  The
    rounds end when all links are stars around their smallest node, after about the logarithm of
    the longest path.
    """
    a, b = links.columns
    stars = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    stars = store.write(stars.mapInArrow(_contract, "a bigint, b bigint").distinct(), name, "0")
    step = 0
    while True:
        # a is the larger end of each link from here on.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = (
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b"))
            .distinct()
        )
        step += 1
        following = store.write(small, name, str(step))
        if following.count() == stars.count() and following.exceptAll(stars).isEmpty():
            return following.select(F.col("a").alias("node"), F.col("b").alias("component"))
        stars = following
