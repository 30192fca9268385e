"""Rolling naive-Bayes classifier: parameters against a direct computation,
and skill on held-out months of made-up data with a real signal."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from panelwright.plans import model as MD
from panelwright.plans import securities as SC
from tests.conftest import assert_same_rows


def _dataset(spark, months=60, stocks=40, seed=7):
    """Made-up stock-months: next return follows this month's return."""
    rng = random.Random(seed)
    rows = []
    for m in range(months):
        day = dt.date(1995 + m // 12, m % 12 + 1, 28)
        for s in range(stocks):
            x = rng.gauss(0, 1)
            nxt = 0.8 * x + rng.gauss(0, 0.5) if m < months - 1 else None
            rows.append((s, day, x, nxt, 100.0, 10.0 + s, 50.0))
    return spark.createDataFrame(rows, "stock_id long, date date, stock_return double, next_return double, at double, ni double, lt double")


def test_parameters_match_direct_computation(spark):
    ds = _dataset(spark, months=15)
    rows = MD.labelled_rows(ds)
    feats = ["stock_return"]
    params = MD.rolling_parameters(MD.monthly_sums(rows, feats), feats, train_months=12)
    target = 1995 * 12 + 14 + 1
    got = params.where(F.col("month_index") == target).first()
    train = [r for r in rows.collect() if target - 14 <= r["month_index"] <= target - 3 and r["high"] is not None]
    for label, name in ((True, "h"), (False, "l")):
        xs = [r["stock_return"] for r in train if r["high"] == label]
        mu = sum(xs) / len(xs)
        var = sum((x - mu) ** 2 for x in xs) / (len(xs) - 1)
        assert got[f"{name}_stock_return_mu"] == pytest.approx(mu, rel=1e-9)
        assert got[f"{name}_stock_return_var"] == pytest.approx(var, rel=1e-9)
        assert got[f"{name}_prior"] == pytest.approx(math.log(len(xs) / len(train)), rel=1e-9)


def test_held_out_signals_beat_base_rate(spark):
    preds = MD.rolling_return_classifier(_dataset(spark), train_months=24, test_start="1998-01-01")
    assert preds.where(F.col("date") < F.lit("1998-01-01").cast("date")).count() == 0
    metrics = {r["threshold"]: r for r in MD.prediction_metrics(preds).collect()}
    assert set(metrics) == {0.5, 0.55, 0.6, 0.65}
    strong = metrics[0.65]
    assert strong["n_signals"] > 0
    assert strong["hit_rate"] > strong["base_rate"] + 0.2


def test_next_return_and_momentum_take_no_join(spark):
    """Made-up stocks with gaps, two dates in some months and an infinite return."""
    rng = random.Random(5)
    rows = []
    for m in range(80):
        for s in range(6):
            for day in (10, 25) if (m + s) % 7 == 0 else (20,):
                if rng.random() > 0.04:
                    rows.append((s, dt.date(2001 + m // 12, m % 12 + 1, day), math.inf if (s, m) == (2, 30) else rng.uniform(-0.2, 0.2)))
    panel = spark.createDataFrame(rows, "stock_id long, date date, stock_return double")
    got = SC.with_next_return_and_momentum(panel, skip=2)
    expected = SC.next_month_return(panel).join(SC.stock_momentum(panel, skip=2), ["stock_id", "date"])
    columns = ["stock_id", "date", "stock_return", "next_return", "momentum"]
    assert got.where("momentum IS NOT NULL").count() > 50
    assert_same_rows(map(tuple, got.select(columns).collect()), map(tuple, expected.select(columns).collect()))
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def _deliveries(spark, after=None):
    """Made-up tables: 30 stocks over 60 months, each month delivered in the next one.

    With ``after``, every line delivered from that time on is changed or joined by a revision.
    """
    rng = random.Random(3)
    months = [dt.date(1996 + m // 12, m % 12 + 1, 28) for m in range(60)]
    securities, statements = [], []
    for day in months:
        arrives = dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 10)
        for stock in range(30):
            later = after is not None and arrives >= after
            cells = [str(stock), f"{stock:08d}", day.isoformat(), f"{rng.gauss(0.01, 0.1) * (-3 if later else 1):.4f}", "0.01", "10"]
            securities.append((len(securities), arrives, *cells))
            if day.month == 6:
                profit = rng.gauss(5, 5) + (100 if later else 0)
                statements.append((len(statements), arrives, f"{stock:08d}1", day.strftime("%d/%m/%Y"), f"{profit:.2f}", "100", "50"))
    if after is not None:  # late revisions and first copies of old months
        for day in months[:40]:
            for stock in (1, 2, 77):
                securities.append((len(securities), after, str(stock), f"{stock:08d}", day.isoformat(), "0.9", "0.01", "10"))
        statements += [(len(statements) + i, after, f"{i:08d}1", "30/06/1998", "900", "100", "50") for i in range(30)]
    factors = [
        (i * 60 + m, "usa", f"f{i}", "monthly", "vw_cap", "1", "9", "9", day.isoformat(), f"{rng.gauss(0, 0.02):.4f}")
        for i in range(4) for m, day in enumerate(months)
    ]
    return (
        spark.createDataFrame(securities, "line_no long, delivered timestamp, PERMNO string, CUSIP string, MthCalDt string, MthRet string, sprtrn string, MthPrc string"),
        spark.createDataFrame(statements, "line_no long, delivered timestamp, cusip string, datadate string, ni string, at string, lt string"),
        spark.createDataFrame(factors, "line_no long, location string, name string, freq string, weighting string, direction string, n_stocks string, n_stocks_min string, date string, ret string"),
    )


def test_later_deliveries_leave_earlier_predictions_unchanged(spark):
    cut = dt.datetime(2000, 3, 1)

    def predictions(tables):
        found = MD.rolling_return_classifier(MD.model_dataset(*tables), train_months=12, test_start="1999-06-01")
        return {(r.stock_id, r.date): r.prob_high for r in found.where("date < '2000-02-01'").collect()}

    before, after = predictions(_deliveries(spark)), predictions(_deliveries(spark, cut))
    assert len(before) == 30 * 8 and None not in before.values()
    assert after == pytest.approx(before, rel=1e-9)


def test_rows_are_dealt_by_stock_only_once(spark):
    plan = MD.model_dataset(*_deliveries(spark))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(stock_id#\d+L, \d+\)", plan)) == 1


def test_empty_dataset_gives_no_predictions(spark):
    assert MD.rolling_return_classifier(_dataset(spark, months=0)).count() == 0
