"""Properties of the jobs over the bundled tables, and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelwright import jobs
from panelwright.functions.parse import MONTH_FIRST_FORMATS, coerce_date
from panelwright.operators.panel import dedupe_keep_last
from panelwright.plans import factors as FR
from panelwright.plans import securities as SC
from tests.conftest import assert_same_rows, data_dir

KEYS = {
    "clean_security_returns": ["stock_id", "date"],
    "clean_fundamentals": ["cusip", "date"],
    "factor_regime_features": ["date"],
    "regime_by_series": ["location", "weighting", "date"],
    "security_rejects": ["line_no"],
    "fundamentals_rejects": ["line_no"],
    "factor_rejects": ["line_no"],
    "stock_rolling_features": ["stock_id", "date"],
    "returns_with_fundamentals": ["stock_id", "date"],
    "security_firm_links": ["stock_id", "cusip"],
    "factor_calendar_grid": ["factor_name", "date"],
    "security_return_changes": ["line_no"],
    "fundamentals_restatements": ["line_no"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_output_keys_are_unique(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    keys = KEYS[name]
    assert df.count() == df.select(*keys).distinct().count()


def test_dedupe_is_idempotent(spark):
    raw = jobs.raw_table(spark, data_dir("odd"), "security_months")
    once = SC.valid_deduplicated(SC.typed_lines(raw))
    twice = dedupe_keep_last(once, list(SC.KEY), SC.ORDER)
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])


def test_appending_later_dates_keeps_earlier_regime_rows(spark):
    raw = jobs.raw_table(spark, data_dir("sf0.01"), "factor_returns")
    cutoff = F.lit("2010-12-31").cast("date")
    early = raw.where(coerce_date("date", MONTH_FIRST_FORMATS) <= cutoff)
    full = FR.factor_regime_features(raw).where(F.col("date") <= cutoff)
    assert_same_rows([tuple(r) for r in FR.factor_regime_features(early).collect()], [tuple(r) for r in full.collect()])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_security_returns", "clean_fundamentals", "factor_regime_features",
                                  "stock_month_dataset", "security_rejects"])
def test_no_python_evaluation_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_deduplication_limits_rows_before_the_shuffle(spark):
    raw = jobs.raw_table(spark, data_dir("sf0.001"), "security_months")
    plan = _plan(SC.clean_security_returns(raw, pass_through=False))
    partial = plan.index("Partial")
    exchange = plan.index("Exchange hashpartitioning(stock_id")
    assert exchange < partial, "the partial top-1 must sit below the hash exchange"
    assert plan.count("Exchange rangepartitioning") == 1


def test_sketches_are_within_their_error_bounds(spark):
    import math

    panel = SC.clean_security_returns(jobs.raw_table(spark, data_dir("sf0.01"), "security_months"), pass_through=False)
    month = F.trunc("date", "month").alias("month")
    exact = dict(tuple(r) for r in panel.groupBy(month).agg(F.count_distinct("stock_id")).collect())
    est = dict(tuple(r) for r in SC.security_distinct_approx(panel).collect())
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.1 * exact[m] for m in exact)

    finite = panel.where(~F.isnan("stock_return") & (F.abs("stock_return") != float("inf")))
    values = {}
    for r in finite.select(month, "stock_return").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in SC.monthly_return_quantiles_approx(panel).collect():
        xs = sorted(values[r.month])
        n = len(xs)
        assert r.n_returns == n
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "estimate must be a value of the month"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
