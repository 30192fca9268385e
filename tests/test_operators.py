"""Standalone operators on small built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from panelwright.functions.headers import (
    FACTOR_ALIASES,
    normalize_headers,
    rename_by_alias,
    require_columns,
    strip_headers,
)
from panelwright.functions.parse import abs_price, clean_text_id, coerce_date_dayfirst, finite_ratio, to_integer_id
from panelwright.operators.panel import (
    dedupe_keep_last,
    drop_blank_id,
    drop_incomplete,
    filter_returns,
    group_count,
    min_history,
    pivot_panel,
)
from panelwright.operators.profile import drop_sparse_columns, infer_column_types, missing_share
from panelwright.operators.regime import count_positive, cross_section_mean, cross_section_std
from panelwright.operators.summary import panel_summary
from panelwright.plans.fundamentals import coerce_features, select_ids_and_features

D = dt.date
INF = float("inf")


def test_header_operators(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Name ` long, `Ret_ X` long, other long")
    assert strip_headers(df).columns == ["Name", "Ret_ X", "other"]
    assert normalize_headers(df).columns == ["name", "retx", "other"]
    assert rename_by_alias(df, FACTOR_ALIASES).columns == ["factor_name", "Ret_ X", "other"]
    with pytest.raises(ValueError, match="returns.csv lacks the columns date; it has"):
        require_columns(df, ["date"], "returns.csv")


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(" 7.9 ", "-12", " ab\t", "01/02/2020", 1.0, 0.0), ("-inf", "x", None, "2020-02-30", 0.0, 0.0),
         ("1e20", "NA", "  ", "20200105", INF, 1.0)],
        "i string, p string, t string, d string, a double, b double",
    )
    got = [tuple(r) for r in df.select(
        to_integer_id("i"), abs_price("p"), clean_text_id("t"), coerce_date_dayfirst("d"), finite_ratio("a", "b")
    ).collect()]
    assert got == [
        (7, 12.0, "ab", D(2020, 2, 1), None),
        (None, None, None, None, None),
        (None, None, "", D(2020, 1, 5), None),
    ]


def test_row_filters(spark):
    df = spark.createDataFrame(
        [(1, "A", -1.0), (2, "nAn", 0.5), (3, "", INF), (4, None, -0.5), (5, "B", None)],
        "k long, id string, r double",
    )
    assert [r.k for r in filter_returns(df, "r").collect()] == [2, 3, 4]
    assert [r.k for r in drop_blank_id(df, "id").collect()] == [1, 5]
    assert [r.k for r in drop_incomplete(df, ["id", "r"]).collect()] == [1, 2, 3]


def test_dedupe_history_and_counts(spark):
    df = spark.createDataFrame(
        [(1, D(2020, 1, 1), 10, 0.1), (1, D(2020, 1, 1), 12, None), (1, D(2020, 2, 1), 11, 0.2), (2, D(2020, 1, 1), 1, 0.3)],
        "s long, d date, line long, r double",
    )
    last = dedupe_keep_last(df, ["s", "d"], "line")
    assert sorted((r.s, r.line, r.r) for r in last.collect()) == [(1, 11, 0.2), (1, 12, None), (2, 1, 0.3)]
    assert sorted(r.n_obs for r in group_count(last, "s", "r").collect()) == [1, 1, 1]
    assert sorted(r.s for r in min_history(last, "s", "r", 1).collect()) == [1, 1, 2]
    assert [r.s for r in min_history(last, "s", "r", 2).collect()] == []


def test_pivot_and_cross_sections(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 31), "a", 1.0), (D(2020, 1, 31), "b", -1.0), (D(2020, 2, 29), "a", 2.0), (D(2020, 2, 29), "c", INF)],
        "date date, f string, v double",
    )
    wide = pivot_panel(df, "date", "f", "v")
    assert wide.columns == ["date", "a", "b", "c"]
    assert [tuple(r) for r in wide.collect()] == [(D(2020, 1, 31), 1.0, -1.0, None), (D(2020, 2, 29), 2.0, None, INF)]
    means = dict(tuple(r) for r in cross_section_mean(df, "date", "v").collect())
    assert means[D(2020, 1, 31)] == 0.0 and math.isinf(means[D(2020, 2, 29)])
    stds = dict(tuple(r) for r in cross_section_std(df, "date", "v").collect())
    assert stds == {D(2020, 1, 31): pytest.approx(math.sqrt(2)), D(2020, 2, 29): None}
    assert dict(tuple(r) for r in count_positive(df, "date", "v").collect()) == {D(2020, 1, 31): 1, D(2020, 2, 29): 2}


def test_profiles(spark):
    df = spark.createDataFrame(
        [("1", " 2", "x", None), ("3", "2.5", "4", None), (None, "NA", "5", None)], "a string, b string, c string, e string"
    )
    assert infer_column_types(df, ["a", "b", "c", "e"], text_cols=["c"]) == {
        "a": "long", "b": "double", "c": "string", "e": "double",
    }
    typed = coerce_features(df, ["c"])
    shares = {r.column_name: r.missing_share for r in missing_share(typed, ["a", "b", "e"]).collect()}
    assert shares == pytest.approx({"a": 1 / 3, "b": 1 / 3, "e": 1.0})
    assert drop_sparse_columns(typed, ["a", "b", "e"], ["c"], 0.5).columns == ["c", "a", "b"]
    assert select_ids_and_features(typed, ["gvkey", "c"], ["b"]).columns == ["c", "b"]
    empty = missing_share(typed.where("false"), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", None)]


def test_summary_of_empty_and_full_panels(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1)), (1, D(2020, 3, 1)), (2, D(2019, 1, 1))], "s long, date date")
    assert [tuple(r) for r in panel_summary(df, "date", "s", 3).collect()] == [(3, 2, D(2019, 1, 1), D(2020, 3, 1), 3)]
    assert [tuple(r) for r in panel_summary(df.where("false"), "date", "s").collect()] == [(0, 0, None, None)]


def test_header_binding_report_and_failures(spark):
    from panelwright.plans.quality import header_binding

    sec = spark.createDataFrame([(1, "1", "2020-01-31", "0.1", "x")], "line_no long, PERMNO string, MthCalDt string, MthRet string, Extra string")
    fac = spark.createDataFrame([("a", "2020-01-31", "0.1")], "name string, date string, ret string")
    rows = {(r.table_name, r.raw_header): (r.bound_name, r.required) for r in header_binding(
        spark, {"security_months": sec, "factor_returns": fac}).collect()}
    assert rows[("security_months", "PERMNO")] == ("stock_id", True)
    assert rows[("security_months", "Extra")] == ("Extra", False)
    assert rows[("factor_returns", "ret")] == ("return", True)
    assert ("security_months", "line_no") not in rows
    with pytest.raises(ValueError, match="factor_returns lacks the columns return"):
        header_binding(spark, {"factor_returns": fac.drop("ret")})
    with pytest.raises(ValueError, match="both bind"):
        header_binding(spark, {"factor_returns": fac.withColumn("Factor", F.lit("b"))})


def test_pivot_keeps_names_that_differ_in_case_apart(spark, tmp_path):
    rows = [("2020-01-31", "Size", 1.0), ("2020-01-31", "size", 2.0), ("2020-02-29", "size", 3.0)]
    wide = pivot_panel(spark.createDataFrame(rows, "date string, f string, v double"), "date", "f", "v")
    wide.write.parquet(str(tmp_path / "wide"))
    assert wide.columns == ["date", "Size", "size_2"]
    assert [tuple(r) for r in wide.collect()] == [("2020-01-31", 1.0, 2.0), ("2020-02-29", None, 3.0)]


def test_long_windows_equal_the_direct_ones(spark):
    from panelwright.operators.rolling import long_window_stats, rolling_mean, rolling_sharpe, rolling_std

    rng = random.Random(3)
    rows = [(e, t, rng.choice([0.1, 1e6 + rng.random(), rng.gauss(0, 1), rng.gauss(0, 1)])) for e in range(6) for t in range(-7, 90) if rng.random() < 0.97]
    rows += [(10, t, 0.1) for t in range(60)]  # a constant series has no volatility
    rows += [(11, t, float("inf") if t == 20 else None if t == 45 else t * 0.5) for t in range(60)]
    df = spark.createDataFrame(rows, "e int, t long, x double")
    for n in (2, 5, 12):
        direct = df.select("e", "t", rolling_mean("x", ["e"], "t", n), rolling_std("x", ["e"], "t", n), rolling_sharpe("x", ["e"], "t", n))
        got = {(r[0], r[1]): r[2:] for r in long_window_stats(df, ["e"], "x", n).select("e", "t", "mean", "volatility", "sharpe").collect()}
        for e, t, *want in direct.collect():
            if e == 10 and want[0] is not None:
                want = [0.1, 0.0, None]
            for mine, theirs in zip(got[e, t], want):
                assert (mine is None) == (theirs is None) and (mine is None or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)), (n, e, t)


def test_long_windows_cost_the_same_at_any_length(spark):
    from panelwright.operators.rolling import long_window_stats

    df = spark.range(10).selectExpr("id % 3 AS e", "id AS t", "double(id) AS x")
    plans = [long_window_stats(df, ["e"], "x", n)._jdf.queryExecution().executedPlan().toString() for n in (12, 252)]
    for plan in plans:
        # Running frames, and one that holds a single row; only one exchange.
        assert plan.count("Exchange hashpartitioning") == 1 and "RangeFrame, -11, currentrow" not in plan
    assert plans[0].count("windowspecdefinition") == plans[1].count("windowspecdefinition")


def test_any_number_of_entities_fits_into_arrays(spark):
    from panelwright.operators.panel import pivot_to_arrays

    rng = random.Random(4)
    cells = {(d, e): rng.choice([None, rng.random()]) for d in range(5) for e in rng.sample(range(3000), 400)}
    df = spark.createDataFrame([(*k, v) for k, v in cells.items()] + [(1, None, 5.0)], "d int, e long, x double")
    wide, entities = pivot_to_arrays(df, "d", "e", "x")
    places = {r.place: r.e for r in entities.collect()}
    assert [places[i] for i in range(len(places))] == sorted({e for _, e in cells})
    rows = {r.d: r["values"] for r in wide.collect()}
    assert rows == {d: [cells.get((d, places[i])) for i in range(len(places))] for d in range(5)}
    assert pivot_to_arrays(df.limit(0), "d", "e", "x")[0].count() == 0


def test_summaries_of_deliveries_merge_exactly(spark):
    from panelwright.operators.summary import delivery_summary, merge_summaries, panel_summary

    rng = random.Random(5)
    rows = [(rng.choice([None, -5, 2**40, *range(0, 100_000, 997)]), rng.choice([None, rng.randint(1, 90)])) for _ in range(900)]
    df = spark.createDataFrame(rows, "id long, date int")
    parts = [delivery_summary(df.where(F.coalesce("date", F.lit(0)) % 3 == i), "id") for i in range(3)]
    merged = merge_summaries(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert merged.first() == panel_summary(df, entity="id").first()
    assert merge_summaries(parts[0].limit(0)).first() == panel_summary(df.limit(0), entity="id").first()
