"""Golden tests on small hand-built inputs covering the cleaning rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelwright.functions.headers import SECURITY_ALIASES, bind_headers
from panelwright.functions.parse import coerce_date, to_integer_id, coerce_numeric, DAY_FIRST_FORMATS
from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import securities as SC
from tests.conftest import assert_same_rows

D = dt.date


def _raw(spark, header, rows):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(["line_no long"] + [f"`{h}` string" for h in header]))


SECURITY_HEADER = [" PERMNO ", "MthCalDt", "Mth_Ret", "MthPrc", "Ticker", "SICCD", "Extra Col"]
SECURITY_ROWS = [
    ("1", "2020-01-31", "0.10", "-12.5", "AAA", "3571", "a"),
    ("1", "2020-02-29", "0.20", "13", "AAA", "3571", "b"),
    ("1", "2020-02-29", "0.25", "14", "AAA", "3571", "c"),
    ("1", "2020-02-29", "C", "15", "AAA", "3571", "d"),
    ("1", "2020-03-31", "-1.0", "1", "AAA", "3571", "e"),
    ("2", "2020-01-31", "0.05", "20", "BBB", "6020", "f"),
    ("2", "2020-01-31", "0.06", "21", "BBB", "6020", "g"),
    ("3.9", "2020-01-15", "-0.999", "x", "NA", "Z", "h"),
    ("3", "2020-01-31", "0.00", "7", "NA", "2834", "i"),
    ("n/a", "2020-01-31", "0.01", "5", "DDD", "1000", "j"),
    ("4", "bad", "0.01", "5", "EEE", "1000", "k"),
    ("4", "2020-02-29", "-66", "5", "EEE", "1000", "l"),
]


def test_clean_security_returns_golden(spark):
    raw = _raw(spark, SECURITY_HEADER, SECURITY_ROWS)
    out = SC.clean_security_returns(raw, min_obs=2)
    assert out.columns == ["stock_id", "date", "stock_return", "price", "ticker", "SICCD", "Extra Col"]
    assert dict(out.dtypes)["SICCD"] == "string"
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        (1, D(2020, 1, 31), 0.10, 12.5, "AAA", "3571", "a"),
        (1, D(2020, 2, 29), 0.25, 14.0, "AAA", "3571", "c"),
        (3, D(2020, 1, 15), -0.999, None, None, "Z", "h"),
        (3, D(2020, 1, 31), 0.0, 7.0, None, "2834", "i"),
    ]


def test_history_rule_is_inclusive(spark):
    rows = []
    for stock, n in (("10", 23), ("11", 24)):
        for m in range(n):
            year, month = 2000 + m // 12, m % 12 + 1
            rows.append((stock, f"{year}-{month:02d}-15", "0.01", "1", "T", "1", "x"))
    raw = _raw(spark, SECURITY_HEADER, rows)
    ids = {r[0] for r in SC.clean_security_returns(raw).select("stock_id").collect()}
    assert ids == {11}


def test_security_rejects_reasons(spark):
    raw = _raw(spark, SECURITY_HEADER, SECURITY_ROWS)
    got = {r["line_no"]: r["reason"] for r in SC.security_rejects(raw, min_obs=2).collect()}
    assert got == {
        2: "superseded", 4: "missing_return", 5: "return_floor", 6: "superseded", 7: "short_history",
        10: "missing_stock_id", 11: "missing_date", 12: "return_floor",
    }


def test_change_feed_ignores_identical_resends(spark):
    header = ["PERMNO", "MthCalDt", "MthRet", "MthPrc"]
    rows = [
        ("1", "2020-01-31", "0.1", "10"),
        ("1", "2020-01-31", "0.1", "10"),
        ("1", "2020-01-31", "0.2", "10"),
        ("1", "2020-01-31", "C", "10"),
        ("1", "2020-01-31", "0.2", "-11"),
    ]
    raw = _raw(spark, header, rows).withColumn("delivered", F.lit(None).cast("timestamp"))
    got = [
        (r["line_no"], r["old_return"], r["new_return"], r["old_price"], r["new_price"])
        for r in SC.security_return_changes(raw).orderBy("line_no").collect()
    ]
    assert got == [(1, None, 0.1, None, 10.0), (3, 0.1, 0.2, 10.0, 10.0), (5, 0.2, 0.2, 10.0, 11.0)]


FUND_HEADER = ["GVKEY", "Data Date", "TIC", "CUSIP", "CONM", "A_T", "Edge", "Sparse", "CURCD"]
FUND_ROWS = [
    ("001004", "31/03/2020", " AIR ", "00036110X", " Alpha ", "100", "7", "", "USD"),
    ("001004", "31/03/2020", "AIR", "00036110X", "Alpha", "110", "", "", "USD"),
    ("001004", "01/02/2020", "AIR", " 00036110X ", "Alpha", "90", "", "", "USD"),
    ("001005", "30/06/2020", "", "12345678Y", "Beta", "oops", "", "", "USD"),
    ("001005", "30/09/2020", "BET", "12345678Y", "Beta", "55", "", "", "USD"),
    ("001006", "30/06/2020", "GAM", "NAN", "Gamma", "1", "1", "1", "USD"),
    ("001007", "30/06/2020", "DEL", "", "Delta", "1", "1", "1", "USD"),
    ("001008", "31/02/2020", "EPS", "99999999Z", "Epsilon", "1", "1", "1", "USD"),
]


def test_clean_fundamentals_golden(spark):
    raw = _raw(spark, FUND_HEADER, FUND_ROWS)
    out, kept = FN.clean_fundamentals_with_items(raw)
    assert kept == ["at", "edge"]
    assert out.columns == ["cusip", "date", "ticker", "company_name", "gvkey", "at", "edge"]
    assert [tuple(r) for r in out.orderBy("cusip", "date").collect()] == [
        ("00036110X", D(2020, 2, 1), "AIR", "Alpha", "001004", 90.0, None),
        ("00036110X", D(2020, 3, 31), "AIR", "Alpha", "001004", 110.0, None),
        ("12345678Y", D(2020, 6, 30), None, "Beta", "001005", None, None),
        ("12345678Y", D(2020, 9, 30), "BET", "Beta", "001005", 55.0, None),
    ]
    shares = {r["column_name"]: r["missing_share"] for r in FN.fundamentals_missing_profile(raw).collect()}
    assert shares == pytest.approx({"at": 0.2, "edge": 0.8, "sparse": 1.0, "curcd": 1.0})


def test_missing_required_columns_raise(spark):
    raw = _raw(spark, ["GVKEY", "TIC"], [("1", "A")])
    with pytest.raises(ValueError, match="lacks the columns cusip, date"):
        FN.clean_fundamentals(raw)


def test_two_headers_binding_one_name_raise(spark):
    raw = _raw(spark, ["date", "MthCalDt", "PERMNO", "ret"], [("1", "2", "3", "4")])
    with pytest.raises(ValueError, match="both bind"):
        bind_headers(raw, SECURITY_ALIASES)


def _factor_raw(spark):
    rows = []
    ends = [D(2020, m, 1) for m in range(2, 13)] + [D(2021, 1, 1), D(2021, 2, 1), D(2021, 3, 1)]
    dates = [d - dt.timedelta(days=1) for d in ends]
    for t, day in enumerate(dates, start=1):
        rows.append(("A", day.isoformat(), repr(t / 64)))
        rows.append(("B", day.isoformat(), repr(-1 / 32)))
        if t != 13:
            rows.append(("C", day.isoformat(), repr(1 / 16 if t % 2 else -1 / 16)))
    data = [(i + 1, "usa", "vw_cap", *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "line_no long, location string, weighting string, name string, date string, ret string")


def test_factor_regime_features_golden(spark):
    out = FR.factor_regime_features(_factor_raw(spark))
    rows = [tuple(r) for r in out.collect()]
    expected = [
        (D(2020, 12, 31), 0.039930556, 0.023437500, 0.040538620, 0.901387819, 0.136215592, 0.080502218, 1, 1),
        (D(2021, 1, 31), 0.078125000, 0.042968750, 0.028168369, 2.080125736, 0.165728152, 0.090406648, 1, 1),
        (D(2021, 2, 28), 0.085937500, 0.050781250, 0.028168369, 2.357475834, 0.154152589, 0.099274767, 1, 1),
    ]
    assert_same_rows(rows, expected, rel=1e-8, abs_tol=1e-9)


def test_regime_empty_with_one_factor(spark):
    raw = _factor_raw(spark).where("name = 'A'")
    assert FR.factor_regime_features(raw).count() == 0
    summary = FR.regime_panel_summary(FR.factor_regime_features(raw)).collect()
    assert [tuple(r) for r in summary] == [(0, None, None, 8)]


NUMBER_CASES = [
    ("1d", None), ("2F", None), ("0x1p3", None), ("1_000", None), ("1,000", None), ("5%", None),
    ("NaN", None), ("1e3", 1000.0), (" 1.5 ", 1.5), ("inf", math.inf), ("-inf", -math.inf), (".", None),
    ("NA", None), ("", None), (None, None), ("-0.999", -0.999),
]


def test_number_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBER_CASES], "s string")
    got = [r[0] for r in df.select(coerce_numeric("s")).collect()]
    assert got == [e for _, e in NUMBER_CASES]


def test_id_truncation_and_dates(spark):
    df = spark.createDataFrame([("3.9", "31/02/2020"), ("-3.9", "01/02/2020"), ("inf", "2020-02-01"), ("12345.0", "20200201")], "i string, d string")
    got = [tuple(r) for r in df.select(to_integer_id("i"), coerce_date("d", DAY_FIRST_FORMATS)).collect()]
    assert got == [(3, None), (-3, D(2020, 2, 1)), (None, D(2020, 2, 1)), (12345, D(2020, 2, 1))]


def test_results_do_not_depend_on_partitioning(spark):
    raw = _raw(spark, SECURITY_HEADER, SECURITY_ROWS)
    one = [tuple(r) for r in SC.clean_security_returns(raw.coalesce(1), min_obs=2).collect()]
    many = [tuple(r) for r in SC.clean_security_returns(raw.repartition(7), min_obs=2).collect()]
    assert one == many


def test_stock_momentum_matches_direct_loop(spark):
    import random

    rng = random.Random(5)
    months = [(2000 + m // 12, m % 12 + 1) for m in range(30)]
    rows = []
    for s in range(4):
        for i, (y, mo) in enumerate(months):
            if s == 1 and i == 15:
                continue
            r = float("inf") if (s == 2 and i == 20) else rng.uniform(-0.2, 0.2)
            rows.append((s, D(y, mo, 28), r))
            if s == 3 and i == 10:
                rows.append((s, D(y, mo, 14), rng.uniform(-0.2, 0.2)))
    panel = spark.createDataFrame(rows, "stock_id long, date date, stock_return double")
    got = {(r[0], r[1]): r[2] for r in SC.stock_momentum(panel).collect()}
    last = {}
    for s, d, r in sorted(rows, key=lambda x: (x[0], x[1])):
        last[(s, d.year * 12 + d.month)] = r
    for (s, d), m in got.items():
        mi = d.year * 12 + d.month
        window = [last.get((s, mi - k)) for k in range(11, 0, -1)]
        if any(v is None or math.isinf(v) for v in window):
            assert m is None, (s, d)
        else:
            expected = math.prod(1 + v for v in window) - 1
            assert m == pytest.approx(expected, rel=1e-9, abs=1e-12), (s, d)
    assert len(got) == len(rows)
