"""Distributed global positions equal a plain sort, also with heavy ties and many ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlens.operators.ranking import global_positions


def test_positions_match_sorted_order(spark):
    rng = random.Random(7)
    # A third of the rows share one value, as a hot key would.
    rows = [(i, 0 if i % 3 == 0 else rng.randint(-50, 50)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id int, v int")
    ranked = global_positions(frame, [F.col("v").desc(), F.col("id").asc()], partitions=13)
    got = sorted((r.position, r.id) for r in ranked.collect())
    expected = [(p + 1, i) for p, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == expected


def test_nulls_first_ascending(spark):
    frame = spark.createDataFrame([(1, None), (2, 5), (3, None), (4, -1)], "id int, v int")
    ranked = global_positions(frame, [F.col("v").asc_nulls_first(), F.col("id").asc()], partitions=3)
    assert [r.id for r in ranked.orderBy("position").collect()] == [1, 3, 4, 2]
