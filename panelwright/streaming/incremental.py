"""Incremental versions of the cleaning jobs on Structured Streaming.

Each job reads its raw extract as a file stream (new delivery files are
new micro-batches) and appends what every batch contributes to batch logs
under a working folder.  Nothing is overwritten, so a stop at any point --
also while a batch is being written -- followed by a restart ends with the
same tables: no line is lost or counted twice.

Layout of a working folder ``root``::

    root/_checkpoint     stream offsets and commits
    root/state           winning lines of every batch
    root/counts          counts of every batch
    root/cells           counts of every batch's cells by column, for the column types
    root/features        recomputed feature dates of every batch
    root/events          change events of every batch
    root/last_line       last line number of every batch of the change feed

After the last line the tables equal the batch jobs' results; the
``read_*`` functions return them in the batch jobs' shape, and empty where
no line has arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators.panel import dedupe_keep_last, min_history
from panelwright.operators.profile import cell_counts, column_types
from panelwright.operators.regime import FEATURE_COLUMNS, regime_features
from panelwright.operators.summary import delivery_summary, merge_summaries
from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import securities as SC
from panelwright.sources.workspace import materialize
from panelwright.streaming.batch_log import BatchLog

def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files appearing in ``folder`` as a stream of raw lines."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_stream(source: DataFrame, handle: Callable[[DataFrame, int], None], root: str, available_now: bool = True):
    """Run ``handle`` on every micro-batch until the stream ends; returns the query.

    With ``available_now`` the query processes what is there and stops.
    """
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a Parquet table given as a folder of files or as a single file."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, "*.parquet", files_per_batch)
    return file_stream(spark, hpath.getParent().toString(), schema, hpath.getName(), files_per_batch)


# ------------------------------------------------------------- securities


def _security_log(root: str) -> BatchLog:
    return BatchLog(f"{root}/state", SC.KEY, SC.ORDER)


CELL_COUNTS_SCHEMA = "column_name string, cells long, integers long, numbers long"


def latest_security_lines(raw: DataFrame) -> DataFrame:
    """The latest valid line per stock and date, with pass-through columns as text."""
    return dedupe_keep_last(SC.typed_lines(raw, {}).where(F.col("reason").isNull()), SC.KEY, SC.ORDER).drop("reason", "delivered")


def security_batch_handler(root: str):
    """Append the winning lines of each batch of raw security lines, and what its cells say about column types."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        bound = SC.bind_security(batch)
        probed = [c for c in SC.pass_through_columns(bound) if c not in SC.TEXT_COLUMNS]
        if probed:
            BatchLog(f"{root}/cells").append(cell_counts(bound, probed), batch_id)
        _security_log(root).append(latest_security_lines(batch), batch_id)

    return handle


def read_security_panel(raw: DataFrame, root: str, min_obs: int = SC.MIN_OBS) -> DataFrame:
    """The maintained clean panel of a raw extract: winners of stocks with enough history.

    Columns get the types that all cells so far allow, as in the batch job.  Counts of
    each batch tell them, so no delivery is looked at again.
    """
    spark = raw.sparkSession
    winners = _security_log(root).read(spark, latest_security_lines(raw.limit(0)).schema)
    bound = SC.bind_security(raw)
    passed = SC.pass_through_columns(bound)
    types = column_types(BatchLog(f"{root}/cells").read(spark, T.StructType.fromDDL(CELL_COUNTS_SCHEMA)), passed)
    columns = [
        SC.pass_through_cell(c, types[c]).alias(c) if c in passed else F.col(f"`{c}`") for c in bound.columns if c not in SC.METADATA
    ]
    return min_history(winners, "stock_id", "stock_return", min_obs).select(*columns).orderBy(*SC.KEY)


# ----------------------------------------------------------- fundamentals


NULL_COUNTS_SCHEMA = "lines long, column_name string, n_null long"


def _statement_log(root: str) -> BatchLog:
    return BatchLog(f"{root}/state", FN.KEY, FN.ORDER)


def _statements(raw: DataFrame) -> DataFrame:
    return FN.valid_statements(FN.typed_statements(raw)).drop("delivered")


def fundamentals_batch_handler(root: str):
    """Append each batch's valid statement lines and its NULL counts per item."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = FN.candidate_columns(FN.bind_fundamentals(batch))
        valid = materialize(_statements(batch))
        counts = valid.agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in items],
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in items)
        long = counts.selectExpr("lines", f"stack({len(items)}, {stack}) as (column_name, n_null)")
        BatchLog(f"{root}/counts").append(long, batch_id)
        _statement_log(root).append(dedupe_keep_last(valid, FN.KEY, FN.ORDER), batch_id)

    return handle


def fundamentals_null_profile(spark: SparkSession, root: str, max_missing_share: float = FN.MAX_MISSING_SHARE) -> DataFrame:
    """Running NULL share per item over all valid lines so far."""
    counts = BatchLog(f"{root}/counts").read(spark, T.StructType.fromDDL(NULL_COUNTS_SCHEMA))
    shares = counts.groupBy("column_name").agg(
        F.try_divide(F.sum("n_null"), F.sum("lines")).cast("double").alias("missing_share")
    )
    return shares.withColumn("kept", F.coalesce(F.col("missing_share") <= max_missing_share, F.lit(False)))


def read_fundamentals_panel(raw: DataFrame, root: str, max_missing_share: float = FN.MAX_MISSING_SHARE) -> DataFrame:
    """The maintained clean fundamentals of a raw extract: identifiers and currently kept items."""
    spark = raw.sparkSession
    state = _statement_log(root).read(spark, _statements(raw.limit(0)).schema)
    items = [c for c in state.columns if c not in FN.IDENTIFIERS and c != FN.ORDER]
    kept = FN.kept_items(fundamentals_null_profile(spark, root, max_missing_share), items)
    ids = [c for c in FN.IDENTIFIERS if c in state.columns]
    return state.select(*ids, *kept).orderBy(*FN.KEY)


# ------------------------------------------------------------ factor regime


FACTOR_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("factor_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("return", T.DoubleType()),
    ]
)

FEATURES_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.LongType() if c.startswith("number_") else T.DoubleType()) for c in FEATURE_COLUMNS]
)

#: Recomputed dates of each batch; a date whose windows are not complete has no features.
FEATURE_LOG_SCHEMA = T.StructType(
    [*FEATURES_SCHEMA.fields, T.StructField("complete", T.BooleanType()), T.StructField("batch_id", T.LongType())]
)


def factor_batch_handler(root: str, short: int = 3, long: int = 12, series=FR.DEFAULT_SERIES):
    """Append factor lines and the feature dates whose windows they touch.

    A line at calendar position ``t``, new or revised, is in the windows of
    ``t .. t + long - 1`` and of no other date.
    """
    state = BatchLog(f"{root}/state", ["factor_name", "date"], FR.ORDER)
    features = BatchLog(f"{root}/features", ["date"], "batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = FR.usable(FR.typed_factor_lines(FR.select_series(batch, series)))
        touched = dedupe_keep_last(lines, ["factor_name", "date"], FR.ORDER).select(*FACTOR_PANEL_SCHEMA.names)
        state.append(touched, batch_id)
        panel = state.read(spark, FACTOR_PANEL_SCHEMA, batch_id + 1)
        calendar = materialize(FR.factor_calendar(panel))
        touched_dates = materialize(touched.select("date").distinct().join(calendar, "date"))
        ahead = F.explode(F.sequence(F.col("t"), F.col("t") + long - 1)).alias("t")
        affected = calendar.join(touched_dates.select(ahead).distinct(), "t").select("date", "t")
        span = affected.agg(F.min("t").alias("first"), F.max("t").alias("last")).first()
        if span["first"] is None:
            return
        needed = calendar.where(F.col("t").between(span["first"] - long + 1, span["last"])).select("date")
        fresh = regime_features(panel.join(needed, "date"), "factor_name", "return", "date", (), short, long)
        dated = affected.select("date").join(fresh.withColumn("complete", F.lit(True)), "date", "left")
        dated = dated.withColumn("complete", F.coalesce("complete", F.lit(False)))
        features.append(dated.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*FEATURE_LOG_SCHEMA.names), batch_id)

    return handle


def read_regime_features(spark: SparkSession, root: str) -> DataFrame:
    latest = BatchLog(f"{root}/features", ["date"], "batch_id").read(spark, FEATURE_LOG_SCHEMA)
    return latest.where("complete").select(*FEATURES_SCHEMA.names).orderBy("date")


# ------------------------------------------------------------ monitors


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def delivery_batch_handler(root: str):
    """Per-batch counts by UTC delivery day, plus the distinct (day, stock) pairs seen."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = SC.typed_lines(batch).withColumn("delivery_day", utc_day(F.col("delivered")))
        counts = typed.groupBy("delivery_day").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("valid_lines")
        )
        pairs = typed.where(F.col("reason").isNull()).select("delivery_day", "stock_id").distinct()
        BatchLog(f"{root}/counts").append(counts, batch_id)
        BatchLog(f"{root}/stocks").append(pairs, batch_id)

    return handle


def feed_summary_handler(root: str):
    """Append what each batch adds to the summary of all valid security lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = SC.typed_lines(batch).where(F.col("reason").isNull())
        BatchLog(f"{root}/summaries").append(delivery_summary(valid, "stock_id"), batch_id)

    return handle


def read_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: valid lines, distinct stocks and date range of all batches, without reading their lines again."""
    kinds = T.StructType.fromDDL("bucket long, ids binary, rows long, first_date date, last_date date")
    return merge_summaries(BatchLog(f"{root}/summaries").read(spark, kinds), "stocks")


def read_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    daily = T.StructType.fromDDL("delivery_day date, lines long, valid_lines long")
    counts = BatchLog(f"{root}/counts").read(spark, daily).groupBy("delivery_day").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("valid_lines").cast("long").alias("valid_lines")
    )
    seen = T.StructType.fromDDL("delivery_day date, stock_id long")
    stocks = BatchLog(f"{root}/stocks").read(spark, seen).groupBy("delivery_day").agg(
        F.count_distinct("stock_id").alias("stocks")
    )
    return counts.join(stocks, "delivery_day", "left").select(
        "delivery_day", "lines", "valid_lines", F.coalesce("stocks", F.lit(0)).cast("long").alias("stocks")
    )


CHANGE_STATE_SCHEMA = "stock_id long, date date, line_no long, stock_return double, price double"


def change_batch_handler(root: str):
    """Emit change events of the winning return and price, batch by batch.

    A batch's lines are compared with their predecessor in the batch, the first
    one of a key with the winner of the batches before.  Those lie in parts by
    date, and a batch reads only the parts of its own dates.  Lines have to come in
    ``line_no`` order: a batch that starts below an earlier line is an error.
    """
    state = BatchLog(f"{root}/state", SC.KEY, SC.ORDER, spread=["date"])
    lines = BatchLog(f"{root}/last_line")
    events = BatchLog(f"{root}/events")
    schema = T.StructType.fromDDL(CHANGE_STATE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = SC.typed_lines(batch).where(F.col("reason").isNull()).select(
            "stock_id", "date", SC.ORDER, "delivered", "stock_return", "price"
        )
        valid = materialize(valid)
        ends = valid.agg(F.min(SC.ORDER).alias("first"), F.max(SC.ORDER).alias("last"))
        first = ends.first()["first"]
        last = lines.read(spark, ends.schema, batch_id).agg(F.max("last")).first()[0]
        if last is not None and first is not None and first <= last:
            raise ValueError(f"security lines out of order: line {first} arrives after line {last}")
        earlier = state.read(spark, schema, batch_id, needed=valid)
        keys = valid.select(*SC.KEY).distinct()
        prior = earlier.join(keys, list(SC.KEY), "left_semi").withColumns(
            {"delivered": F.lit(None).cast("timestamp"), "_prior": F.lit(True)}
        )
        both = valid.withColumn("_prior", F.lit(False)).unionByName(prior)
        events.append(SC.change_events(both, prior_flag="_prior"), batch_id)
        state.append(dedupe_keep_last(valid, SC.KEY, SC.ORDER).select(*schema.names), batch_id)
        lines.append(ends, batch_id)

    return handle


def read_change_events(raw: DataFrame, root: str) -> DataFrame:
    """All change events of a raw extract so far."""
    return BatchLog(f"{root}/events").read(raw.sparkSession, SC.security_return_changes(raw.limit(0)).schema)
