"""Connected components of large graphs, without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.sources.sinks import write_table


def connected_components(edges: DataFrame, out_dir: str) -> DataFrame:
    """One representative for each connected group of nodes.

    ``edges`` holds pairs of longs ``a`` and ``b``. Each round merges every
    node into the neighbour (or itself) that comes first in a new random order,
    which leaves a fraction of the nodes, until no edge is left. Returns
    ``node`` and ``root`` for all nodes of the edges. Tables are written below
    ``out_dir``; null nodes and loops are ignored.
    """
    spark = edges.sparkSession
    edges = write_table(edges.filter("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")), f"{out_dir}/edges_0")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        k = len(moves)
        order = F.xxhash64("to", F.lit(k))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("to")).union(edges.select("b", "a"))
        first = both.groupBy("node").agg(F.min(F.struct(order.alias("order"), "to")).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(k)).alias("order"), F.col("node").alias("to"))
        move = write_table(first.select("node", F.least("best", own)["to"].alias("to")), f"{out_dir}/moves_{k}")
        left, right = (move.select(F.col("node").alias(c), F.col("to").alias(f"new_{c}")) for c in "ab")
        merged = edges.join(left, "a").join(right, "b").filter("new_a != new_b")
        merged = merged.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct()
        edges = write_table(merged, f"{out_dir}/edges_{k + 1}")
        moves.append(move)
    if not moves:
        return spark.createDataFrame([], "node long, root long")
    roots = moves[0].withColumnRenamed("to", "root")
    for move in moves[1:]:
        later = move.select(F.col("node").alias("root"), "to")
        roots = roots.join(later, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return write_table(roots, f"{out_dir}/roots")
