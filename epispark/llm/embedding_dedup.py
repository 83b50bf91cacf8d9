"""Groups of nearly equal vectors, found by cross-polytope hashing.

A hash function turns a vector by random signs and fast Hadamard transforms
and names the axis that it then lies closest to. A table joins a few such
functions into buckets, and each vector also enters the bucket that it missed
most narrowly. Vectors of a bucket are compared by short sketches, which gives
clusters that may hold links; the whole vectors of each cluster are then
compared in double precision.

A group may hold any share of all vectors. In a large one, the vectors within
half the angle of a link from its centre all link with each other, so they are
counted and not compared; only the others meet all members, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm.components import connected_components
from epispark.llm.words import mix
from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

#: Members of a block, about. Larger groups are split; a task holds a number for each pair of two blocks' members.
BLOCK = 512
#: Share of the pairs right at the least cosine that hashing should bring together. Closer ones are found more often.
RECALL = 0.97
#: Sketches hold a byte for each component, which moves a cosine by less than this.
SKETCH_ERROR = 0.012
LINKED = "id long, other long, n long"


def _turned(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows turned by three rounds of random signs and a Hadamard transform."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (3, x.shape[1]))
    for sign in signs:
        x, step = x * sign, 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), -1)
            step *= 2
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def buckets(unit: np.ndarray, table: int, functions: int) -> np.ndarray:
    """Both buckets of each row in a table: its own, and the one it missed most narrowly."""
    size = 1 << max(1, unit.shape[1] - 1).bit_length()
    x = np.pad(unit, ((0, 0), (0, size - unit.shape[1]))).astype(np.float32)
    rows = np.arange(len(x))
    axes, gaps = [], []
    for f in range(functions):
        turned = _turned(x, 1000 * table + f)
        far = np.abs(turned)
        best = far.argmax(1)
        most = far[rows, best]
        far[rows, best] = -1
        second = far.argmax(1)
        gaps.append(most - far[rows, second])
        axes.append([2 * a + (turned[rows, a] < 0) for a in (best, second)])
    nearest = np.argmin(gaps, axis=0)
    own, other = np.full(len(x), table, np.uint64), np.full(len(x), table, np.uint64)
    for f, (best, second) in enumerate(axes):
        own = mix(own * np.uint64(31) + best.astype(np.uint64))
        other = mix(other * np.uint64(31) + np.where(nearest == f, second, best).astype(np.uint64))
    return np.stack((own, other), 1).view(np.int64)


def tables_needed(size: int, functions: int, cosine: float) -> int:
    """Tables that bring ``RECALL`` of all pairs with this cosine together, tried on random pairs."""
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 4000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + (1 - cosine**2) ** 0.5 * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    met, table = np.zeros(len(a), bool), 0
    while met.mean() < RECALL:
        left, right = buckets(a, table, functions), buckets(b, table, functions)
        met |= (left[:, :, None] == right[:, None]).any((1, 2))
        table += 1
    return table


def _units(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _joined(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a matrix of links, the first row that links lead to."""
    rows, columns = np.arange(len(link)), np.full(link.shape[1], len(link))
    while True:
        new_columns = np.where(link, rows[:, None], len(link)).min(0, initial=len(link))
        new_rows = np.minimum(rows, np.where(link, new_columns, len(link)).min(1, initial=len(link)))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare_runs(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compares the members of each group; groups come one after the other."""

    def linked(groups: np.ndarray, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(starts, len(ids)))
        # Most groups hold a few strangers: all their pairs are tried at once, by their distance in the table.
        run, hit = np.repeat(np.arange(len(starts)), sizes), sizes > 32
        small = np.where(hit, 0, sizes)[run]
        place = np.arange(len(ids)) - starts[run]
        for step in range(1, int(small.max(initial=0))):
            first = np.flatnonzero(place + step < small)
            close = np.einsum("ij,ij->i", x[first], x[first + step]) >= cosine
            hit[run[first[close]]] = True
        found = [(ids[:0], ids[:0], ids[:0])]
        for start, size in zip(starts[hit], sizes[hit]):
            own = slice(start, start + size)
            link = x[own] @ x[own].T >= cosine
            np.fill_diagonal(link, True)
            found.append((ids[own], ids[own][_joined(link)[0]], link.sum(1) - 1))
        return pa.record_batch(dict(zip(("id", "other", "n"), map(np.concatenate, zip(*found)))))

    held: list[tuple] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups, ids, x = batch["group"].to_numpy(), batch["id"].to_numpy(), _units(batch["vector"])
        # The last group may go on in the next batch.
        last = int(np.searchsorted(groups, groups[-1]))
        if last:
            held.append((groups[:last], ids[:last], x[:last]))
            yield linked(*map(np.concatenate, zip(*held)))
            held = []
        held.append((groups[last:], ids[last:], x[last:]))
    if held:
        yield linked(*map(np.concatenate, zip(*held)))


def _links_within(members: DataFrame, size: int, cosine: float, out_dir: str) -> DataFrame:
    """Links between members of the same group: for each member, the number of
    others that it links with (``n``, in parts that add up) and one that links
    lead to (``other``). ``members`` holds group, id and vector; an id occurs
    once in a group."""
    counts = members.groupBy("group").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK)
    large = write_table(counts, f"{out_dir}/large")
    small = members.join(large, "group", "left_anti").repartition("group").sortWithinPartitions("group")
    links = small.mapInArrow(lambda batches: _compare_runs(batches, cosine), LINKED)
    if large.isEmpty():
        return links

    members = members.join(large, "group")
    centres = members.groupBy("group").agg(F.array(*[F.avg(F.col("vector")[i]) for i in range(size)]).alias("centre"))
    centres = write_table(centres, f"{out_dir}/centres")
    half = ((1 + cosine) / 2) ** 0.5 + 1e-9

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (_units(batch["vector"]) * _units(batch["centre"])).sum(1) >= half
                yield pa.record_batch({**{c: batch[c] for c in ("group", "id", "size", "vector")}, "core": near})

    kind = dict(members.dtypes)["vector"]
    marked = members.join(centres, "group").mapInArrow(mark, f"group long, id long, size long, vector {kind}, core boolean")
    marked = write_table(marked, f"{out_dir}/marked")
    parts = marked.groupBy("group").agg(F.min(F.when(F.col("core"), F.col("id"))).alias("first"), F.count_if("core").alias("cores"),
                                        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                        F.ceil(F.count_if(~F.col("core")) / BLOCK).cast("int").alias("outer_blocks"))
    marked = marked.join(write_table(parts, f"{out_dir}/parts"), "group")
    cores = marked.filter("core").select("id", F.col("first").alias("other"), (F.col("cores") - 1).alias("n"))

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    outer = marked.filter("NOT core").select("group", own("outer_blocks").alias("i"), every("blocks").alias("j"), "id", "vector", "core", F.lit(True).alias("asks"))
    whole = marked.filter("outer_blocks > 0").select("group", every("outer_blocks").alias("i"), own("blocks").alias("j"), "id", "vector", "core", F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks, ids, core = (table[c].to_numpy() for c in ("asks", "id", "core"))
        x = _units(table["vector"].combine_chunks())
        link = x[asks] @ x[~asks].T >= cosine
        link &= ids[asks][:, None] != ids[~asks]
        rows, columns = _joined(link)
        n = link.sum(0) * core[~asks]  # the others among them ask for themselves, in this task or another
        met = columns < len(rows)
        return pa.table({"id": np.concatenate((ids[asks], ids[~asks][met])), "n": np.concatenate((link.sum(1), n[met])),
                         "other": np.concatenate((ids[asks][rows], ids[asks][columns[met]]))}).select(["id", "other", "n"])

    return links.union(cores).union(outer.union(whole).groupBy("group", "i", "j").applyInArrow(compare, LINKED))


def near_vectors(vectors: DataFrame, out_dir: str, cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    ``vectors`` holds ``id`` and ``vector``. Returns a row per input row: id,
    n_links, the number of other rows it links with, and component_id, the
    smallest id that links lead to. Hashing may miss a pair near the least
    cosine that no other vectors connect; no pair below it ever links. Vectors
    that are null, empty, all zero or hold null or non-finite components link
    with nothing; a shorter vector counts as if it ended in zeros. Repeated rows and ids are
    rows of their own and link like others; null ids are the smallest of a
    group only where it has no other. Other columns are ignored; an empty
    table gives no rows. Tables are written below ``out_dir``.
    """
    spark = vectors.sparkSession
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"),
                          F.when(finite, F.col("vector")).alias("vector"))
    rows = write_table(rows, f"{out_dir}/rows")
    usable = rows.filter("vector IS NOT NULL")
    n, size, least = usable.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if not n:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if least < size:
        zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(size) - F.size("vector"))
        usable = usable.withColumn("vector", F.concat("vector", zeros))
    # Enough functions that a bucket holds few strangers, whatever the number of vectors.
    functions = max(2, int(np.ceil(np.log(max(n / 4, 2)) / np.log(2 * max(size, 2)))))
    tables = tables_needed(size, functions, cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _units(batch["vector"])
            scale = 127 / np.abs(x).max(1, keepdims=True)
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.rint(x * scale).astype(np.int8).ravel()), size).cast(pa.list_(pa.int8()))
            for table in range(tables):
                both = buckets(x, table, functions)
                for bucket in both.T:
                    yield pa.record_batch({"group": bucket, "id": batch["row"], "vector": sketch})

    hashed = usable.select("row", "vector").mapInArrow(place, "group long, id long, vector array<tinyint>")
    near = _links_within(hashed, size, cosine - SKETCH_ERROR, f"{out_dir}/buckets")
    near = near.filter("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    clusters = connected_components(near, f"{out_dir}/clusters").select(F.col("node").alias("row"), F.col("root").alias("group"))
    members = usable.select("row", "vector").join(clusters, "row").select("group", F.col("row").alias("id"), "vector")
    links = write_table(_links_within(members, size, cosine, f"{out_dir}/members"), f"{out_dir}/links")
    counts = links.groupBy(F.col("id").alias("row")).agg(F.sum("n").alias("n_links"))
    edges = links.filter("id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))
    roots = connected_components(edges, f"{out_dir}/parts").withColumnRenamed("node", "row")
    placed = rows.select("row", "id").join(counts, "row", "left").join(roots, "row", "left")
    placed = write_table(placed.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root")), f"{out_dir}/placed")
    first = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(first, "root").select("id", "n_links", "component_id")


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its group of near copies, of which the smallest id is kept."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).toDF("id", "vector")
    found = near_vectors(vectors, run_dir(spark, "embedding_copies"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
