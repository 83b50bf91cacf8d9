"""Near vectors compared with all pairs of small vectors made up for the test."""

import numpy as np
import pytest

from epispark.llm import embedding_dedup
from epispark.session import run_dir


def all_pairs(ids, x, cosine):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = unit @ unit.T >= cosine
    np.fill_diagonal(link, True)
    reach = link
    while (new := reach @ reach > 0).sum() > reach.sum():
        reach = new
    return {(i, int(row.sum()) - 1, min(ids[j] for j in np.flatnonzero(r))) for i, row, r in zip(ids, link, reach)}


@pytest.mark.parametrize("block", [512, 40])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    tight = centres[rng.integers(0, 5, 200)] + 0.1 * rng.normal(size=(200, 24))
    loose = centres[5] + 0.23 * rng.normal(size=(150, 24))
    x = np.round(np.concatenate((centres, tight, loose, tight[:20] * 3, rng.normal(size=(100, 24)))), 6)
    ids = [int(i) for i in rng.permutation(len(x))]
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, x)], "id long, vector array<double>, n_links int")
    found = {tuple(r) for r in embedding_dedup.near_vectors(vectors, run_dir(spark, "near_vectors")).collect()}
    expected = all_pairs(ids, x, 0.95)
    assert len(found) == len(x) and len(found & expected) >= 0.97 * len(x)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (None, [2.0, 0.0, 0.0]), (7, [3.0]), (8, None), (9, []), (10, [0.0, 0.0, 0.0]), (11, [nan, 1.0, 0.0]),
            (12, [inf, 1.0, 0.0]), (13, [None, 1.0, 0.0]), (14, [-1.0, 0.0, 0.0]), (None, None)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = sorted(map(tuple, embedding_dedup.near_vectors(vectors, run_dir(spark, "near_vectors")).collect()), key=str)
    alone = [(i, 0, i) for i in (8, 9, 10, 11, 12, 13, 14, None)]
    assert found == sorted([(1, 3, 1), (1, 3, 1), (None, 3, 1), (7, 3, 1), *alone], key=str)
    assert embedding_dedup.near_vectors(vectors.limit(0), run_dir(spark, "near_vectors")).count() == 0
