"""Joins between the clean panels."""

from __future__ import annotations

import datetime as dt

from panelwright import jobs
from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import linked as LK
from panelwright.plans import securities as SC
from tests.conftest import assert_same_rows, data_dir

D = dt.date


def test_stock_month_dataset_equals_its_parts(spark):
    folder = data_dir("sf0.01")
    panel = SC.clean_security_returns(jobs.raw_table(spark, folder, "security_months"))
    funds, items = FN.clean_fundamentals_with_items(jobs.raw_table(spark, folder, "firm_fundamentals"))
    features = FR.factor_regime_features(jobs.raw_table(spark, folder, "factor_returns"))
    got = LK.stock_month_dataset(panel, funds, items, features)
    parts = (
        SC.next_month_return(panel).select("stock_id", "date", "next_return")
        .join(LK.returns_with_fundamentals(panel, funds, items), ["stock_id", "date"])
        .join(LK.returns_with_regime(panel, features).drop("stock_return"), ["stock_id", "date"])
        .select(*got.columns)
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in parts.collect()])
    assert got.count() == panel.count()


def test_as_of_join_takes_latest_on_or_before_then_largest_cusip(spark):
    panel = spark.createDataFrame(
        [(1, D(2020, 3, 31), 0.1, " ABCDEF12 "), (1, D(2020, 1, 31), 0.2, "ABCDEF12"),
         (2, D(2020, 3, 31), 0.3, None), (3, D(2020, 3, 31), 0.4, "abcdef12")],
        "stock_id long, date date, stock_return double, CUSIP string",
    )
    funds = spark.createDataFrame(
        [("ABCDEF121", D(2020, 3, 31), 1.0), ("ABCDEF129", D(2020, 3, 31), 2.0), ("ABCDEF125", D(2020, 2, 29), 3.0)],
        "cusip string, date date, at double",
    )
    got = sorted(tuple(r) for r in LK.returns_with_fundamentals(panel, funds, ["at"]).collect())
    assert got == [
        (1, D(2020, 1, 31), 0.2, None, None, None),
        (1, D(2020, 3, 31), 0.1, "ABCDEF129", D(2020, 3, 31), 2.0),
        (2, D(2020, 3, 31), 0.3, None, None, None),
        (3, D(2020, 3, 31), 0.4, None, None, None),
    ]


def test_next_month_return_does_not_bridge_gaps(spark):
    panel = spark.createDataFrame(
        [(1, D(2020, 1, 31), 0.1), (1, D(2020, 2, 14), 0.2), (1, D(2020, 2, 28), 0.3), (1, D(2020, 4, 30), 0.4)],
        "stock_id long, date date, stock_return double",
    )
    got = sorted(tuple(r) for r in SC.next_month_return(panel).collect())
    assert got == [
        (1, D(2020, 1, 31), 0.1, D(2020, 2, 14), 0.2),
        (1, D(2020, 2, 14), 0.2, None, None),
        (1, D(2020, 2, 28), 0.3, None, None),
        (1, D(2020, 4, 30), 0.4, None, None),
    ]
