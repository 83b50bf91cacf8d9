"""Running sums over ranges against a plain loop."""

import random

from pyspark.sql import functions as F

from epispark.operators.ranking import running_counts


def test_running_counts_equal_a_plain_loop(spark):
    draw = random.Random(5)
    # One score for a third of the rows, some without a score or a number.
    rows = [(i, None if i % 50 == 7 else 0.5 if i % 3 == 0 else draw.random(), None if i % 11 == 0 else draw.randrange(9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, score double, n int").repartition(7)
    found = running_counts(df, [F.desc("score"), F.col("id")], {"place": F.lit(1), "total": F.col("n")})
    total, expected = 0, []
    for place, (i, score, n) in enumerate(sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1):
        total += n or 0
        expected.append((i, score, n, place, total))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == expected


def test_running_counts_of_no_rows(spark):
    none = spark.createDataFrame([], "score double")
    assert running_counts(none, [F.col("score")], {"place": F.lit(1)}).collect() == []
