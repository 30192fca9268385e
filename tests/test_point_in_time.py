"""Rows as they were known when each return first arrived; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from panelwright.plans.point_in_time import point_in_time_dataset


def _tables(spark):
    """26 months of a stock with a firm and of one without; the firm's statements arrive late and are re-sent."""
    months = [dt.date(2018 + m // 12, m % 12 + 1, 28) for m in range(26)]
    lines = [
        (2 * i + s, dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=5), str(s + 1), str(d), "0.01", cusip)
        for i, d in enumerate(months) for s, cusip in enumerate([" ABCDEF12 ", None])
    ]
    securities = spark.createDataFrame(lines, "line_no long, delivered timestamp, PERMNO string, MthCalDt string, MthRet string, CUSIP string")
    statements = [
        (1, dt.datetime(2019, 3, 1), "ABCDEF121", "31/12/2018", "10"),
        (2, dt.datetime(2019, 3, 1), "ABCDEF129", "31/12/2018", "20"),
        (3, dt.datetime(2020, 2, 20), "ABCDEF129", "31/12/2018", "30"),
        (4, dt.datetime(2020, 4, 1), "ABCDEF121", "31/12/2019", "40"),
    ]
    return securities, spark.createDataFrame(statements, "line_no long, delivered timestamp, cusip string, datadate string, at string")


def test_rows_hold_the_latest_statement_delivered_by_then(spark):
    got = sorted((r["stock_id"], str(r["date"]), r["n_history"], r["cusip"], r["at"]) for r in point_in_time_dataset(*_tables(spark)).collect())
    assert got == [
        (1, "2019-12-28", 24, "ABCDEF129", 20.0), (1, "2020-01-28", 25, "ABCDEF129", 20.0), (1, "2020-02-28", 26, "ABCDEF129", 30.0),
        (2, "2019-12-28", 24, None, None), (2, "2020-01-28", 25, None, None), (2, "2020-02-28", 26, None, None),
    ]


def test_the_security_lines_are_read_once_and_not_copied_for_each_statement(spark):
    plan = point_in_time_dataset(*_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("LogicalRDD" in line and "PERMNO" in line for line in plan.splitlines()) == 1
    assert "Join LeftOuter" in plan and "Join Inner" not in plan
