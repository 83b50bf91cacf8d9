"""Main text of web pages and exact vector search."""

import numpy as np
import pytest

from epispark.llm import components, vector_search
from tests.sqlcheck import duckdb_over

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav><div class="ad">Buy</div>
<article><h1>Big &amp; bold</h1><p>One  <b>two</b>
three<br><p>Last &lt;p&gt;<form>name</form><div class="comments"><p>nice</p></div></article><footer>(c)</footer></body>"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_nearest_match_sql(spark, data_root, folder):
    found = vector_search.nearest_embeddings(spark, f"{data_root}/{folder}").collect()
    wanted = duckdb_over(f"{data_root}/{folder}").execute(vector_search.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(map(tuple, found)) == sorted(map(tuple, wanted))


def test_nearest_of_odd_vectors(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 7)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 2).tolist() if i % 3 else [2, 1] for i in range(60)}  # many ties and equal rows
    rows = [(i, v, i % 5 == 0) for i, v in vectors.items()] + [(100, None, True), (101, [1, None], False), (None, [9, 9], False)]
    table = spark.createDataFrame(rows, "id long, vector array<int>, query boolean")
    found = sorted((r.query_id, r.rank, r.id, r.score) for r in vector_search.nearest_by_product(table, f"{scratch}/a", k=4).collect())
    wanted = []
    for q in range(0, 60, 5):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        wanted += [(q, rank, i, -loss) for rank, (loss, i) in enumerate(best, 1)]
    assert found == wanted
    assert vector_search.nearest_by_product(table.limit(0), f"{scratch}/b", k=4).count() == 0


def test_queries_visit_only_cells_that_may_hold_neighbours(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_PIVOTS", 12)
    rng = np.random.default_rng(4)
    centres = np.eye(6, dtype=np.int64) * 1_000
    x = centres[rng.integers(0, 6, 3_000)] + rng.integers(-40, 41, (3_000, 6))
    table = spark.createDataFrame([(i, v.tolist(), i % 50 == 0) for i, v in enumerate(x)], "id long, vector array<long>, query boolean")
    found = sorted(map(tuple, vector_search.nearest_by_product(table, scratch, k=5).collect()))
    wanted = []
    for q in range(0, 3_000, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(3_000), -scores)) if i != q][:5]
        wanted += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == wanted
    # Of 60 queries and 11 other cells each, most pairs are ruled out.
    assert spark.read.parquet(f"{scratch}/asked").count() < 60 * 11 / 2


def test_copies_of_a_row_are_neighbours_each(spark, scratch):
    rows = [(1, [1, 0], True), (1, [1, 0], True), (2, [3, 0], False), (2, [3, 0], False), (3, [1, 1], False)]
    table = spark.createDataFrame(rows, "id long, vector array<int>, query boolean")
    found = sorted(map(tuple, vector_search.nearest_by_product(table, scratch, k=2).collect()))
    assert found == [(1, 1, 2, 3), (1, 2, 2, 3)]


def test_components_of_a_chain(spark, scratch):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == 53 and len({roots[i] for i in range(51)}) == 1 and roots[100] == roots[101] != roots[0]
