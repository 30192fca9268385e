"""CSV ingest and Parquet output."""

from __future__ import annotations

import os
import tempfile

from panelwright.sources.files import csv_scan, escape_glob, parquet_sink
from panelwright.sources.security_csv import read_security_csv
from panelwright.sources.workspace import store


def _write(folder, text):
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write(text)


def test_bracketed_folder_quoted_cells_and_blank_lines(spark):
    folder = os.path.join(tempfile.mkdtemp(), "[usa]_[all]_[monthly]")
    _write(
        folder,
        'line_no, PERMNO ,Mth Cal Dt,Mth_Ret,sprtrn,MthPrc,Ticker,CUSIP\n'
        '1,10001,2020-01-31,0.5,0.1,"1,5",AB,"Q""1"\n'
        '\n'
        '2,n/a,2020-02-29,NA,,-3,NA, X \n',
    )
    rows = sorted(tuple(r) for r in read_security_csv(spark, folder).collect())
    assert rows == [
        (1, "10001", "2020-01-31", "0.5", "0.1", "1,5", "AB", 'Q"1'),
        (2, None, "2020-02-29", None, None, "-3", None, " X "),
    ]


def test_glob_characters_are_literal(spark):
    root = tempfile.mkdtemp()
    _write(os.path.join(root, "[a]_[b]"), "x\n1\n")
    _write(os.path.join(root, "a_b"), "x\n2\n")
    assert [r[0] for r in csv_scan(spark, os.path.join(root, "[a]_[b]")).collect()] == ["1"]


def test_sorted_parquet_replaces_output(spark):
    out = os.path.join(tempfile.mkdtemp(), "panel")
    parquet_sink(spark.createDataFrame([(2, "b"), (1, "a")], "k long, v string"), out, ["k"])
    parquet_sink(spark.createDataFrame([(3, "c"), (1, "z")], "k long, v string"), out, ["k"])
    assert [tuple(r) for r in spark.read.parquet(out).orderBy("k").collect()] == [(1, "z"), (3, "c")]


def test_failed_write_leaves_the_old_output(spark):
    import pytest

    folder = tempfile.mkdtemp()
    out = os.path.join(folder, "[usa] panel")
    parquet_sink(spark.createDataFrame([(i,) for i in range(9)], "k long"), out, ["k"])
    failing = spark.range(9, numPartitions=9).selectExpr("IF(id = 7, raise_error('broken input'), id) AS k")
    with pytest.raises(Exception, match="broken input"):
        parquet_sink(failing, out, [])
    assert os.listdir(folder) == ["[usa] panel"]
    old = spark.read.parquet(escape_glob(out))
    assert old.count() == 9
    parquet_sink(old.selectExpr("k + 1 AS k"), out, ["k"])  # reads what it replaces
    assert [r.k for r in spark.read.parquet(escape_glob(out)).orderBy("k").collect()] == list(range(1, 10))
    (kept,) = set(os.listdir(folder)) - {"[usa] panel"}
    assert spark.read.parquet(os.path.join(folder, escape_glob(kept))).agg({"k": "min"}).first()[0] == 0


def test_only_files_with_open_quotes_are_read_whole(spark):
    """Cells are made up: doubled quotes, quotes at line ends, and line breaks of all kinds."""
    import csv

    folder = os.path.join(tempfile.mkdtemp(), "[usa] 50%")
    os.makedirs(folder)
    plain = [[str(i), f'a "quoted", {i}' if i % 3 else '""', "é"] for i in range(3000)]
    broken = [["b1", 'x"\ny', "z"], ["b2", "\n", ""], ["b3", 'end"', "q"]]
    for name, rows in (("large.csv", plain), ("broken #1.csv", broken), ("header.csv", [])):
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh, lineterminator="\n").writerows([["id", "text", "more"], *rows])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = csv_scan(spark, folder, order_column="place")
        splits = found.select("place.file", "place.block").distinct().groupBy("file").count().collect()
        assert {os.path.basename(r.file): r["count"] > 1 for r in splits} == {"large.csv": True, "broken%20%231.csv": False}
        rows = [[c or "" for c in r[1:]] for r in found.orderBy("place").collect()]
        assert rows == broken + plain
        assert csv_scan(spark, os.path.join(folder, "large.csv")).rdd.getNumPartitions() > 4
        assert sorted(csv_scan(spark, folder, multi_line=True).collect()) == sorted(r[1:] for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_refresh_writes_other_outputs_when_one_job_fails(spark):
    import pytest

    from panelwright import jobs
    from panelwright.plans.refresh import refresh_processed_data
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    raws = {name: jobs.raw_table(spark, folder, name) for name in ("security_months", "firm_fundamentals", "factor_returns")}
    raws["firm_fundamentals"] = raws["firm_fundamentals"].drop("cusip")
    out = os.path.join(tempfile.mkdtemp(), "processed")
    with pytest.raises(RuntimeError, match="fundamentals"):
        refresh_processed_data(spark, raws, out)
    assert sorted(os.listdir(out)) == [
        "factor_regime", "factor_regime_rejects", "security_returns", "security_returns_rejects",
    ]
    assert spark.read.parquet(os.path.join(out, "security_returns")).count() > 0


def test_keep_last_follows_file_order_across_splits(spark):
    from panelwright.operators.panel import dedupe_keep_last

    folder = os.path.join(tempfile.mkdtemp(), "[multi]_[split]")
    lines = ["key,value"] + [f"{i % 50},{i}" for i in range(20000)]
    _write(folder, "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        raw = csv_scan(spark, folder, order_column="src_order")
        assert raw.rdd.getNumPartitions() > 4
        last = dedupe_keep_last(raw, ["key"], "src_order").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {int(r["key"]): int(r["value"]) for r in last}
    assert got == {k: max(i for i in range(20000) if i % 50 == k) for k in range(50)}


def _vendor_file(folder, name, raw, cells=None):
    """One CSV file in line order without line numbers; ``cells`` replaces some texts."""
    import csv

    path = os.path.join(folder, name)
    columns = [c for c in raw.columns if c not in ("line_no", "delivered")]
    with open(path, "w", newline="") as fh:
        out = csv.writer(fh)
        out.writerow(columns)
        for row in raw.orderBy("line_no").select(*columns).collect():
            out.writerow(["" if v is None else (cells or {}).get(v, v) for v in row])
    return path


def test_line_breaks_inside_cells_of_a_bracketed_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(), "[usa]_[monthly]")
    _write(folder, 'line_no,PERMNO,MthCalDt,MthRet,Ticker\n1,10001,2020-01-31,0.5,"A\nB"\n2,10002,2020-01-31,0.1,C\n')
    rows = sorted((r["line_no"], r["stock_id"], r["ticker"]) for r in read_security_csv(spark, folder).collect())
    assert rows == [(1, "10001", "A\nB"), (2, "10002", "C")]


def test_vendor_file_without_required_columns_is_named(spark):
    import pytest

    from panelwright.functions.headers import SECURITY_ALIASES, SECURITY_REQUIRED
    from panelwright.plans.vendor_files import vendor_lines

    folder = os.path.join(tempfile.mkdtemp(), "prices")
    _write(folder, "PERMNO,MthPrc\n1,2\n")
    with pytest.raises(ValueError, match="prices lacks the columns date, stock_return"):
        vendor_lines(spark, folder, SECURITY_ALIASES, SECURITY_REQUIRED)


def test_stored_rows_keep_their_headers_and_leave_unused_columns_unread(spark):
    table = spark.sql("SELECT named_struct('file', 'a', 'row', 1L) AS line_no, 'x' AS ` Mth Ret,`, CAST(NULL AS STRING) AS `a.b`")
    stored = store(table)
    assert stored.columns == table.columns and stored.collect() == table.collect()
    plan = stored.select("line_no")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet [c0#" in plan and "c1#" not in plan
