"""Incremental jobs end equal to the batch jobs, across batches and restarts."""

from __future__ import annotations

import contextlib
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelwright import jobs
from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import securities as SC
from panelwright.streaming import incremental as INC
from panelwright.streaming.batch_log import BatchLog
from tests.conftest import assert_same_rows, data_dir

PARTS = 4


def _deliveries(spark, name, folder="sf0.01"):
    """The table split by line_no into delivery files with increasing times."""
    raw = spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix=f"deliveries-{name}-")
    bounds = raw.agg(F.min("line_no"), F.max("line_no")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // PARTS + 1
    for i in range(PARTS):
        part = raw.where((F.col("line_no") >= lo + i * step) & (F.col("line_no") < lo + (i + 1) * step))
        target = os.path.join(out, f"part{i}")
        part.coalesce(1).write.parquet(target)
        for f in os.listdir(target):
            if f.endswith(".parquet"):
                final = os.path.join(out, f"delivery-{i:03d}.parquet")
                os.rename(os.path.join(target, f), final)
                os.utime(final, (1_000_000 + i * 100, 1_000_000 + i * 100))
    return out, raw


class Stop(RuntimeError):
    """Stands for a process that ends at this moment."""


def _stopping_append(stop_at):
    """``BatchLog.append`` that ends the run once, half-way through its n-th write."""
    append, calls = BatchLog.append, {"n": 0}

    def half(self, rows, batch_id):
        calls["n"] += 1
        if calls["n"] == stop_at:
            folder = f"{self.path}/batch={batch_id}"
            rows.limit(3).write.mode("overwrite").parquet(folder)
            os.remove(os.path.join(folder, "_SUCCESS"))
            raise Stop
        append(self, rows, batch_id)

    return half


def _run_interrupted(spark, folder, handler_factory, monkeypatch, stops=(1, 2, 3, 4)):
    """Run over all deliveries, ended during several writes and started again each time."""
    root = tempfile.mkdtemp(prefix="stream-root-")
    for stop_at in stops:
        with monkeypatch.context() as patch:
            patch.setattr(BatchLog, "append", _stopping_append(stop_at))
            with contextlib.suppress(StreamingQueryException):
                INC.run_stream(INC.table_stream(spark, folder, 1), handler_factory(root), root)
    INC.run_stream(INC.table_stream(spark, folder, 1), handler_factory(root), root)
    return root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_security_returns_matches_batch(spark, monkeypatch):
    folder, raw = _deliveries(spark, "security_months")
    root = _run_interrupted(spark, folder, INC.security_batch_handler, monkeypatch)
    got = INC.read_security_panel(raw, root)
    want = SC.clean_security_returns(raw)
    assert got.columns == want.columns
    assert_same_rows(_rows(got), _rows(want))


def test_incremental_fundamentals_matches_batch(spark, monkeypatch):
    folder, raw = _deliveries(spark, "firm_fundamentals")
    root = _run_interrupted(spark, folder, INC.fundamentals_batch_handler, monkeypatch)
    got = INC.read_fundamentals_panel(raw, root)
    want = FN.clean_fundamentals(raw)
    assert got.columns == want.columns
    assert_same_rows(_rows(got), _rows(want))


def test_incremental_factor_regime_matches_batch(spark, monkeypatch):
    folder, raw = _deliveries(spark, "factor_returns")
    root = _run_interrupted(spark, folder, INC.factor_batch_handler, monkeypatch)
    assert_same_rows(_rows(INC.read_regime_features(spark, root)), _rows(FR.factor_regime_features(raw)))


def test_delivery_counts_match_batch_aggregate(spark, monkeypatch):
    folder, raw = _deliveries(spark, "security_months")
    root = _run_interrupted(spark, folder, INC.delivery_batch_handler, monkeypatch)
    typed = SC.typed_lines(raw).withColumn("delivery_day", F.to_date(F.col("delivered")))
    want = typed.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("stock_id"))).alias("stocks"),
    )
    assert_same_rows(_rows(INC.read_delivery_counts(spark, root)), _rows(want))


def test_streamed_change_feed_matches_batch(spark, monkeypatch):
    folder, raw = _deliveries(spark, "security_months")
    root = _run_interrupted(spark, folder, INC.change_batch_handler, monkeypatch)
    got = INC.read_change_events(raw, root).select(*SC.security_return_changes(raw).columns)
    assert_same_rows(_rows(got), _rows(SC.security_return_changes(raw)))


def test_change_feed_refuses_lines_out_of_order(spark):
    folder, _ = _deliveries(spark, "security_months", "sf0.001")
    for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):
        os.utime(os.path.join(folder, name), (2_000_000 + i * 100, 2_000_000 + i * 100))
    root = tempfile.mkdtemp(prefix="stream-root-")
    with pytest.raises(StreamingQueryException, match="out of order"):
        INC.run_stream(INC.table_stream(spark, folder, 1), INC.change_batch_handler(root), root)


def test_streams_without_lines_end_empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in ("security_months", "firm_fundamentals", "factor_returns"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        jobs.incremental_security_returns, jobs.incremental_fundamentals, jobs.incremental_factor_regime,
        jobs.delivery_validation_counts, jobs.streamed_return_changes,
    ):
        assert job(spark, folder).count() == 0


def test_compacted_log_reads_the_same_rows(spark):
    log = BatchLog(tempfile.mkdtemp(prefix="log-"), ["k"], "n", compact_every=2)
    for batch in range(5):
        log.append(spark.createDataFrame([(1, batch), (10 + batch, batch)], "k int, n int"), batch)
    schema = spark.createDataFrame([], "k int, n int").schema
    assert sorted(_rows(log.read(spark, schema))) == [(1, 4), (10, 0), (11, 1), (12, 2), (13, 3), (14, 4)]
    assert sorted(_rows(log.read(spark, schema, 3))) == [(1, 2), (10, 0), (11, 1), (12, 2)]


def test_spread_log_opens_only_the_parts_it_needs(spark):
    from pyspark.sql import types as T

    log = BatchLog(tempfile.mkdtemp(prefix="log-"), ["k", "day"], "n", compact_every=3, spread=["day"])
    for batch in range(5):
        log.append(spark.createDataFrame([(k, day, batch) for k in range(3) for day in range(batch, batch + 20)], "k int, day int, n int"), batch)
    schema = T.StructType.fromDDL("k int, day int, n int")
    whole = {tuple(r) for r in log.read(spark, schema).collect()}
    assert whole == {(k, day, min(day, 4)) for k in range(3) for day in range(24)}
    needed = log.read(spark, schema, needed=spark.createDataFrame([(2, 7), (9, 7)], "k int, day int"))
    rows = {tuple(r) for r in needed.collect()}
    assert {(k, 7, 4) for k in range(3)} <= rows < whole
    scans = [line for line in needed._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [isnotnull(part" in line or "PartitionFilters: [(part" in line for line in scans)


def test_registered_incremental_job_runs_over_whole_table(spark):
    panel = jobs.incremental_security_returns(spark, data_dir("sf0.001"))
    assert panel.count() == SC.clean_security_returns(
        spark.read.parquet(os.path.join(data_dir("sf0.001"), "security_months.parquet"))
    ).count()


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2020-01-01 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.collect()[0]["ts"]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame([(ts,)], "ts timestamp")
        day = shifted.select(INC.utc_day(F.col("ts"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(day) == "2020-01-01"


def test_column_types_follow_all_deliveries(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "security_months.parquet"))
    middle = raw.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    late = F.col("line_no") > middle
    # Made up for the test: later shares with a fraction, and exchanges that are numbers at first.
    raw = raw.withColumns({"ShrOut": F.when(late, "10.5").otherwise("7"), "PrimaryExch": F.when(late, "N").otherwise("12")})
    root = tempfile.mkdtemp(prefix="stream-root-")
    handle = INC.security_batch_handler(root)
    handle(raw.where(~late), 0)
    first = INC.read_security_panel(raw, root)
    assert (first.schema["ShrOut"].dataType.typeName(), first.schema["PrimaryExch"].dataType.typeName()) == ("long", "long")
    assert_same_rows(map(tuple, first.collect()), map(tuple, SC.clean_security_returns(raw.where(~late)).collect()))
    handle(raw.where(late), 1)
    both, batch = INC.read_security_panel(raw, root), SC.clean_security_returns(raw)
    assert both.dtypes == batch.dtypes and both.schema["ShrOut"].dataType.typeName() == "string"
    assert_same_rows(map(tuple, both.collect()), map(tuple, batch.collect()))
