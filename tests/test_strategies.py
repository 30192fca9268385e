"""Forecasts, strategy returns and peers against plain numpy and pandas versions."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from panelwright import jobs
from panelwright.plans import return_model as RM
from panelwright.plans.features import CHARACTERISTICS
from panelwright.plans.peers import return_peers
from tests.conftest import data_dir


def month_number(dates: pd.Series) -> pd.Series:
    dates = pd.to_datetime(dates)
    return dates.dt.year * 12 + dates.dt.month


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_strategy_matches_plain_version(spark, folder):
    path, output = data_dir(folder), os.path.join(tempfile.mkdtemp(), "strategy")
    got = jobs.model_strategy_backtest(spark, path, output).toPandas().sort_values("month").reset_index(drop=True)
    rows = jobs.ranked_feature_panel(spark, path).toPandas()
    following = jobs.next_month_return(spark, path).toPandas()
    rows = rows.merge(following[["stock_id", "date", "next_return", "stock_return"]], on=["stock_id", "date"])
    rows["m"] = month_number(rows["date"])
    rows["next"] = rows["next_return"].where(np.isfinite(rows["next_return"].astype(float))).round(10)
    by_month = rows.groupby("m")["next"]
    n = by_month.transform("count")
    rows["target"] = ((by_month.rank() - 1) / (n - 1).where(n > 1) - 0.5).where(n != 1, 0.0).where(rows["next"].notna())

    names = list(CHARACTERISTICS)
    forecasts = []
    for m, now in rows[rows["m"] >= 2000 * 12 + 1].groupby("m"):
        past = rows[(rows["m"] >= m - 120) & (rows["m"] < m) & rows["target"].notna()]
        if len(past):
            # One more row for each slope, with the target 0, is the penalty.
            x = np.vstack([np.c_[np.ones(len(past)), past[names]], np.c_[np.zeros(len(names)), np.eye(len(names))]])
            found = np.linalg.lstsq(x, np.r_[past["target"], np.zeros(len(names))], rcond=None)[0]
            forecasts.append(now.assign(forecast=np.c_[np.ones(len(now)), now[names]] @ found))
    written = spark.read.parquet(f"{output}/forecasts").toPandas().sort_values(["stock_id", "month_index"])
    expected = pd.concat(forecasts).sort_values(["stock_id", "m"])
    assert written["stock_id"].tolist() == expected["stock_id"].tolist()
    np.testing.assert_allclose(written["forecast"], expected["forecast"], atol=2e-10)

    # Portfolios from the written forecasts, whose ties are settled by rounding.
    returns = {(s, m): r for s, m, r in zip(rows["stock_id"], rows["m"], rows["stock_return"]) if np.isfinite(r)}
    before, expected = {}, []
    for m, now in written.groupby("month_index"):
        now, k = now.sort_values(["forecast", "stock_id"])["stock_id"].tolist(), len(now) // 5
        weights = {s: -1 / k for s in now[:k]} | {s: 1 / k for s in now[len(now) - k :]} if k else {}
        earned = [[returns[s, m + 1] for s, w in weights.items() if w * sign > 0 and (s, m + 1) in returns] for sign in (1, -1)]
        old = before.get(m - 1, {})
        before[m] = weights
        if all(earned):
            turnover = sum(abs(weights.get(s, 0) - old.get(s, 0)) for s in weights.keys() | old.keys())
            gross = np.mean(earned[0]) - np.mean(earned[1])
            expected.append((m + 1, k, gross, turnover, gross - 0.0025 * turnover))
    assert expected
    actual = got.assign(m=month_number(got["month"]))[["m", "n_per_leg", "gross_return", "turnover", "net_return_25bp"]]
    np.testing.assert_allclose(actual.to_numpy(float), np.array(expected, float), atol=1e-9)


def test_forecast_rows_read_the_panel_once(spark):
    panel = spark.createDataFrame(
        [(1, "2000-01-31", 0.2, "ABCDEF12"), (1, "2000-02-10", 0.1, "ABCDEF12"), (1, "2000-02-28", 0.5, "ABCDEF12"),
         (2, "2000-01-31", 0.4, None), (2, "2000-02-28", 0.3, None)],
        "stock_id long, date string, stock_return double, CUSIP string",
    ).selectExpr("stock_id", "CAST(date AS DATE) AS date", "stock_return", "5.0D AS price", "CUSIP", "10L AS ShrOut")
    firms = spark.sql("SELECT 'ABCDEF129' AS cusip, DATE'1999-12-31' AS date, 1.0D AS ceq, 1.0D AS ib, 2.0D AS at, 1.0D AS lt")
    rows = RM.return_targets(panel, firms, ["ceq", "ib", "at", "lt"])
    assert sorted((r.stock_id, r.month_index, r.target, r.following_return) for r in rows.collect()) == [
        (1, 24001, -0.5, 0.5), (1, 24002, None, None), (2, 24001, 0.5, 0.3), (2, 24002, None, None),
    ]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert sum("LogicalRDD" in line and "CUSIP" in line for line in plan.splitlines()) == 1


def test_no_forecast_without_earlier_rows(spark):
    columns = "stock_id long, month_index int, date date, x double, target double, following_return double"
    rows = spark.sql("SELECT 1L, 24001, DATE'2000-01-31', 0.5D, 0.0D, 0.1D UNION ALL SELECT 1L, 24002, DATE'2000-02-29', 0.5D, NULL, 0.1D")
    rows = rows.toDF(*[c.split()[0] for c in columns.split(", ")])
    assert [tuple(r) for r in RM.return_forecasts(rows, ["x"]).select("month_index", "forecast").collect()] == [(24002, 0.0)]
    assert RM.return_forecasts(rows.limit(0), ["x"]).count() == 0


def test_peers_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("panelwright.plans.peers.BLOCK_SIZE", 7)
    rng = np.random.default_rng(3)
    common = rng.normal(size=60)
    series = {s: common * rng.uniform(-1, 1) + rng.normal(size=60) for s in range(30)}
    series[4] = series[3] + 1e4  # a constant apart: the same peers
    series[5] = np.r_[np.full(40, 0.1), rng.normal(size=20)]  # constant where only the first months are common
    rows = [(s, m, float(v)) for s, values in series.items() for m, v in enumerate(values) if (s % 5 or m < 40) and (s * 7 + m) % 11]
    table = pd.DataFrame(rows, columns=["stock_id", "month", "value"])
    wide = table.pivot(index="month", columns="stock_id", values="value")
    expected = []
    for s in wide:
        found = []
        for p in wide:
            both = wide[[s, p]].dropna().to_numpy() if s != p else np.empty((0, 2))
            if len(both) >= 24 and (np.ptp(both, axis=0) > 0).all():
                found.append((-round(np.corrcoef(both.T)[0, 1], 10), p, len(both)))
        expected += [(s, i, p, n, -r) for i, (r, p, n) in enumerate(sorted(found)[:10], 1)]
    got = sorted(map(tuple, return_peers(spark.createDataFrame(table)).collect()))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    np.testing.assert_allclose([r[4] for r in got], [r[4] for r in expected], atol=1e-9)
    assert return_peers(spark.createDataFrame(table).limit(0)).count() == 0


def test_peers_by_parts_of_the_calendar(spark, monkeypatch):
    """Short histories spread over many years: parts that never meet are left out, and no pair is lost."""
    monkeypatch.setattr("panelwright.plans.peers.BLOCK_SIZE", 6)
    rng = np.random.default_rng(8)
    rows = [(s, m, float(v)) for s in range(60) for m, v in enumerate(rng.normal(size=40), 7 * (s * 13 % 60))]
    table = pd.DataFrame(rows, columns=["stock_id", "month", "value"])
    wide = table.pivot(index="month", columns="stock_id", values="value")
    together = wide.corr(min_periods=24).round(10)
    expected = {}
    for s in wide:
        others = together[s].drop(s).dropna()
        expected[s] = sorted(others.index, key=lambda p: (-others[p], p))[:10]
    found = return_peers(spark.createDataFrame(table))
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.stock_id, []).append(r.peer_id)
    assert got == {s: p for s, p in expected.items() if p}
