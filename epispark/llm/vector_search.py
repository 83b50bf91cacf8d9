"""Exact nearest neighbours by inner product, with a Voronoi join.

Pivots divide all vectors into cells. Each query is first compared with its
own cell, which tells how good its neighbours are at least. With each cell's
reach, this bounds where better ones can be: a query goes on only to those
cells, and of a cell only the vectors far enough from its pivot are sent to
meet the queries. Every cell then solves its part with matrix products. Cells
are dealt out in blocks, so that no task depends on how many equal vectors
there are. Bounds shut out cells whose vectors keep close together; among
vectors that scatter evenly in many dimensions, no cell can be ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

#: Cells. A query may have to visit them all, so their number bounds how often it is sent.
MAX_PIVOTS = 64
QUERY_BLOCK = 8_192
DATA_BLOCK = 32_768


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pivots(vectors: DataFrame) -> np.ndarray:
    """A few distinct vectors, the first by their hash."""
    rows = vectors.select("vector", F.xxhash64("vector").alias("h")).distinct().orderBy("h").limit(MAX_PIVOTS).collect()
    return np.array([r["vector"] for r in rows], np.float64)


def _place(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector's nearest pivot (``cell``) and its distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            square = np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T, 0)
            cell = square.argmin(1)
            extra = {"cell": pa.array(cell, pa.int32()), "far": np.sqrt(square[np.arange(len(x)), cell])}
            yield pa.record_batch([*batch.columns, *map(pa.array, extra.values())], names=[*batch.schema.names, *extra])

    return vectors.mapInArrow(run, "id long, query boolean, vector array<long>, cell int, far double")


def _other_cells(asked: DataFrame, pivots: np.ndarray, reach: dict[int, float]) -> DataFrame:
    """The cells besides its own in which a query may find a neighbour.

    ``asked`` holds id, vector, cell and floor, the score that a neighbour must
    reach. A vector x at most ``reach`` from its pivot p scores at most
    ``q.p + |q| * reach``. ``away`` is the distance from p that x must have.
    """
    cells = np.array(list(reach), np.int64)
    far = np.array(list(reach.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            floor = batch.column("floor").to_numpy(zero_copy_only=False)[:, None]
            middle, norm = x @ pivots[cells].T, np.linalg.norm(x, axis=1)[:, None]
            slack = 1e-9 * (1 + np.abs(middle) + norm * far)
            row, at = np.nonzero((middle + norm * far + slack >= floor) & (batch.column("cell").to_numpy()[:, None] != cells))
            away = (floor - middle - slack)[row, at] / np.maximum(norm[row, 0], 1e-9)
            yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "vector": batch.column("vector").take(pa.array(row)),
                                   "cell": pa.array(cells[at], pa.int32()), "away": np.maximum(away * (1 - 1e-9), 0)})

    return asked.mapInArrow(run, "id long, vector array<long>, cell int, away double")


def _best_in_cells(placed: DataFrame, asked: DataFrame, plan: list[tuple[int, float, int, int]], k: int) -> DataFrame:
    """The ``k`` best vectors of each block of a cell for each query sent there.

    ``plan`` has a row for each cell: the distance from its pivot from which on
    vectors matter, and the numbers of queries and of vectors.
    """
    rows = [(cell, least, -(-queries // QUERY_BLOCK), -(-n // DATA_BLOCK)) for cell, least, queries, n in plan]
    # At most MAX_PIVOTS short rows.
    blocks = F.broadcast(placed.sparkSession.createDataFrame(rows, "cell int, least double, query_blocks int, data_blocks int"))

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    data = placed.join(blocks, "cell").filter("far >= least").select(
        "cell", each("query_blocks").alias("query_block"), block("data_blocks").alias("data_block"), "id", "vector", F.lit(False).alias("query"))
    asked = asked.join(blocks, "cell").select(
        "cell", block("query_blocks").alias("query_block"), each("data_blocks").alias("data_block"), "id", "vector", F.lit(True).alias("query"))

    def solve(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query = table["query"].to_numpy()
        ids, x = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        # A query row that occurs twice is answered once.
        asked = np.array(list({(int(ids[i]), x[i].tobytes()): i for i in np.flatnonzero(is_query)}.values()), np.int64)
        order = np.argsort(ids[~is_query], kind="stable")
        found, data_x, queries, query_x = ids[~is_query][order], x[~is_query][order], ids[asked], x[asked]
        rows = []
        products = (row for at in range(0, len(queries), 64) for row in query_x[at:at + 64] @ data_x.T)
        for query, scores in zip(queries, products):
            scores[found == query] = -np.inf
            if len(scores) > 4 * k:
                least = np.partition(scores, -k)[-k]
                at = np.flatnonzero(scores >= least)
            else:
                at = np.arange(len(scores))
            best = at[np.argsort(-scores[at], kind="stable")[:k]]
            rows += [(query, found[i], int(scores[i])) for i in best if np.isfinite(scores[i])]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    return data.union(asked).groupBy("cell", "query_block", "data_block").applyInArrow(solve, "query_id long, id long, score long")


def nearest_by_product(vectors: DataFrame, out_dir: str, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` holds ``id``, ``vector`` (equally long arrays of integers) and
    ``query``, which marks the rows to search for; a row is never its own
    neighbour. Ties go to the smaller id. Returns query_id, rank, id and score:
    fewer than ``k`` rows where there are fewer vectors, none for an empty
    table. Rows with a null id or a null vector or component take no part;
    repeated ids are told apart by nothing, so they are not neighbours of each
    other, but each counts as a neighbour of other rows. Other columns are ignored. Tables are written below ``out_dir``.
    """
    spark = vectors.sparkSession
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & F.col("id").isNotNull()
    vectors = vectors.filter(whole).select(F.col("id").cast("long"), F.coalesce("query", F.lit(False)).alias("query"), F.col("vector").cast("array<long>"))
    pivots = _pivots(vectors)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    placed = write_table(_place(vectors, pivots), f"{out_dir}/placed")
    # At most one row for each pivot.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.count_if("query").alias("queries")).orderBy("cell").collect()
    queries = placed.filter("query").select("id", "vector", "cell")
    near = write_table(_best_in_cells(placed, queries, [(c["cell"], 0.0, c["queries"], c["n"]) for c in cells if c["queries"]], k), f"{out_dir}/near")

    floors = near.groupBy("query_id").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).cast("double").alias("floor"))
    asked = queries.join(floors, queries["id"] == floors["query_id"], "left").select("id", "vector", "cell", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    asked = write_table(_other_cells(asked, pivots, {c["cell"]: c["far"] for c in cells}), f"{out_dir}/asked")
    sizes = {c["cell"]: c["n"] for c in cells}
    needed = asked.groupBy("cell").agg(F.min("away").alias("least"), F.count("*").alias("n")).orderBy("cell").collect()
    others = _best_in_cells(placed, asked, [(c["cell"], c["least"], c["n"], sizes[c["cell"]]) for c in needed], k)

    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id"))), 1, k)
    ranked = near.union(others).groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.id").alias("id"), (-F.col("found.loss")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors, by
    the inner product of their components in steps of 1/256."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.filter(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"), (F.col("vec_id") % 50 == 0).alias("query"))
    found = nearest_by_product(vectors, run_dir(spark, "nearest_embeddings"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 256)) AS v
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
pairs AS (
  SELECT q.vec_id AS query_id, x.vec_id, list_inner_product(q.v, x.v)::BIGINT AS score
  FROM usable q JOIN usable x ON q.vec_id % 50 = 0 AND q.vec_id <> x.vec_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM pairs)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
