"""Ranked characteristics, and jobs that share one written stock panel."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelwright import jobs
from panelwright.plans import features as FT
from panelwright.plans import securities as SC
from panelwright.sources.stock_table import save_stock_table
from tests.conftest import assert_same_rows, data_dir


def test_ranks_are_centred_and_missing_values_stand_in_the_middle(spark):
    rows = [(1, 5.0), (1, 7.0), (1, 7.0), (1, None), (1, -1.0), (1, 9.0), (2, 3.0), (2, None), (3, None)]
    ranked = spark.createDataFrame(rows, "m int, x double").select("m", "x", FT.centred_rank("x", ["m"]).alias("r"))
    assert sorted((r.m, r.x or 0.0, r.r) for r in ranked.collect()) == [
        (1, -1.0, -0.5), (1, 0.0, 0.0), (1, 5.0, -0.25), (1, 7.0, 0.125), (1, 7.0, 0.125), (1, 9.0, 0.5),
        (2, 0.0, 0.0), (2, 3.0, 0.0), (3, 0.0, 0.0),
    ]


def test_features_sum_to_zero_over_a_month(spark):
    panel = jobs.ranked_feature_panel(spark, data_dir("sf0.01"))
    sums = panel.groupBy(F.trunc("date", "month")).agg(*[F.abs(F.sum(c)).alias(c) for c in FT.CHARACTERISTICS])
    assert sums.agg(*[F.max(c) for c in FT.CHARACTERISTICS]).first() <= (1e-6,) * len(FT.CHARACTERISTICS)


def test_jobs_on_a_shared_panel_do_not_move_it_by_stock(spark):
    raw = jobs.raw_table(spark, data_dir("sf0.01"), "security_months")
    clean = SC.clean_security_returns(raw, sort=False)
    shared = save_stock_table(clean, "shared_stock_panel", os.path.join(tempfile.mkdtemp(), "panel"), 4)
    try:
        for job in (SC.stock_rolling_features, FT.market_characteristics):
            got = job(shared)
            assert_same_rows(map(tuple, got.collect()), map(tuple, job(clean).collect()))
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(stock_id" not in plan and "Bucketed: true" in plan
    finally:
        spark.sql("DROP TABLE shared_stock_panel")


def test_all_ranks_of_a_month_take_one_sort(spark):
    rows = [(1, 3.0, None), (1, 1.0, 2.0), (1, 1.0, 5.0), (2, 7.0, None)]
    table = spark.createDataFrame(rows, "m int, x double, y double")
    ranked = FT.with_centred_ranks(table, ["x", "y"], "m")
    assert sorted(map(tuple, ranked.collect())) == [(1, -0.25, -0.5), (1, -0.25, 0.5), (1, 0.5, 0.0), (2, 0.0, 0.0)]
    panel = spark.sql("SELECT 1L AS stock_id, DATE'2000-01-31' AS date, 0.1D AS stock_return, 5.0D AS price, '12345678' AS CUSIP, 10L AS ShrOut")
    firms = spark.sql("SELECT '123456789' AS cusip, DATE'1999-12-31' AS date, 1.0D AS ceq, 1.0D AS ib, 2.0D AS at, 1.0D AS lt")
    plan = FT.ranked_feature_panel(panel, firms, ["ceq", "ib", "at", "lt"])._jdf.queryExecution().optimizedPlan().toString()
    assert "rank(" not in plan  # a window for each column would hold the month again and again
