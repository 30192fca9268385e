"""Balanced predecessor lookups agree with a lag window and a direct loop."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelwright.operators.sequence import with_predecessor
from panelwright.plans import fundamentals as FN


def test_predecessor_matches_lag_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [(1, i * 3, float(rng.randint(0, 3))) for i in range(3000)]
    rows += [(k, i, float(i % 2)) for k in range(2, 60) for i in range(rng.randint(1, 5))]
    rows += [(None, 7, 1.0), (None, 9, None)]
    df = spark.createDataFrame(rows, "k long, o long, v double").repartition(9)
    got = with_predecessor(df, ["k"], "o", ["v"]).select("k", "o", "v", "prev_o", "prev_v")
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.lag("o").over(w).alias("prev_o"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_restatements_follow_the_current_row(spark):
    header = ["cusip", "datadate", "indfmt", "at", "lt"]
    lines = [
        ("A1", "31/12/2020", "INDL", "1", "2"),
        ("A1", "31/12/2020", "INDL", "1", "2"),
        ("A1", "31/12/2020", "FS", "1.5", "2"),
        ("A1", "31/12/2020", "INDL", "1.5", "2"),
        ("A1", "31/12/2020", "INDL", "NA", "3"),
        ("B2", "31/12/2020", "INDL", "4", "4"),
    ]
    raw = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(lines)], "line_no long, " + ", ".join(f"{h} string" for h in header)
    )
    got = sorted(tuple(r) for r in FN.fundamentals_restatements(raw, items=["at", "lt"]).select(
        "line_no", "prev_line_no", "indfmt", "n_changed").collect())
    assert got == [(3, 1, "FS", 1), (5, 3, "INDL", 2)]
