"""Stock-month rows as they were known when each return first arrived.

The clean panels keep the latest delivery of every row, which a model trained
on the past could not have seen.  Here a return is its first valid line, its
history counts only what had arrived by then, and its firm's statement is the
latest one already delivered.  Lines delivered later change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.plans import fundamentals as FN
from panelwright.plans import securities as SC
from panelwright.plans.linked import firm_prefix
from panelwright.sources.workspace import store

# Items a statement line carries that are text in the raw file.
TEXT_ITEMS = ("curcd", "indfmt", "costat")


def first_deliveries(raw: DataFrame, min_obs: int = SC.MIN_OBS) -> DataFrame:
    """The first valid line of each stock-date, once the stock has enough history.

    ``n_history`` counts the stock's dates that had arrived by ``known_at``.  Valid lines
    are ranked first instead of filtered, so that each line is parsed once.
    """
    first = Window.partitionBy(*SC.KEY).orderBy(F.col("reason").isNotNull(), "delivered", SC.ORDER)
    ranked = SC.typed_lines(raw, types={}).withColumn("_rank", F.row_number().over(first))
    lines = ranked.where((F.col("_rank") == 1) & F.col("reason").isNull())
    arrived = Window.partitionBy("stock_id").orderBy("known_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.withColumnRenamed("delivered", "known_at")
        .withColumn("n_history", F.count(F.lit(1)).over(arrived))
        .where(F.col("n_history") >= min_obs)
        .select("stock_id", "date", "known_at", "stock_return", "n_history", firm_prefix().alias("_cusip8"))
    )


def point_in_time_dataset(securities: DataFrame, fundamentals: DataFrame, items: Sequence[str] | None = None) -> DataFrame:
    """First-delivered returns with the latest statement delivered by then.

    Among statements dated on or before the return and delivered by
    ``known_at``, the largest date wins, then the largest cusip, then the
    latest line.  ``items`` defaults to every numeric item of the file.
    """
    return with_known_statements(first_deliveries(securities), fundamentals, items)


def with_known_statements(rows: DataFrame, fundamentals: DataFrame, items: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``first_deliveries``, with any further columns, and the statement known at ``known_at``.

    Two steps keep re-sent statements from multiplying rows.  Each row meets all
    firm-dates of its firm at once, in one array with the first delivery of each, and
    takes the latest it could know.  The line comes from one ordered pass over the
    deliveries of that firm-date.  Both steps work on rows dealt by firm.
    """
    if items is None:
        items = [c for c in FN.candidate_columns(FN.bind_fundamentals(fundamentals)) if c not in TEXT_ITEMS]
    lines = FN.valid_statements(FN.typed_statements(fundamentals))
    wall_clock = dict(fundamentals.dtypes)["delivered"] == "timestamp_ntz"
    lines = lines.select(
        "cusip", F.col("date").alias("fund_date"), SC.utc_instant(F.col("delivered"), wall_clock).alias("_at"),
        F.struct(F.col(FN.ORDER), *[F.col(f"`{c}`") for c in items]).alias("_line"),
    )
    # One delivery time of a firm-date keeps only its last line.
    latest = store(lines.groupBy("cusip", "fund_date", "_at").agg(F.max_by("_line", f"_line.{FN.ORDER}").alias("_line")))
    firm_dates = latest.groupBy("cusip", "fund_date").agg(F.min("_at").alias("first"))
    firms = firm_dates.groupBy(F.substring("cusip", 1, 8).alias("_firm")).agg(
        F.collect_list(F.struct("fund_date", "cusip", "first")).alias("_firm_dates")
    )
    # No CUSIP begins with a space: rows without one match nothing and are dealt by stock.
    firm = F.coalesce("_cusip8", F.concat(F.lit(" "), F.col("stock_id").cast("string")))
    known = F.filter("_firm_dates", lambda s: (s["fund_date"] <= F.col("date")) & (s["first"] <= F.col("known_at")))
    chosen = rows.withColumn("_firm", firm).join(firms, "_firm", "left").withColumn("_known", F.array_max(known))
    keyed = chosen.select(
        "_firm", *rows.drop("_cusip8").columns, F.col("_known.cusip").alias("cusip"), F.col("_known.fund_date").alias("fund_date"),
        F.col("known_at").alias("_at"),
    )

    # Deliveries and rows of one firm-date in order of time; each row takes the
    # largest line so far.
    deliveries = latest.withColumn("_firm", F.substring("cusip", 1, 8)).repartition("_firm")
    events = keyed.unionByName(deliveries, allowMissingColumns=True)
    firm_date = Window.partitionBy("_firm", "cusip", "fund_date")
    so_far = firm_date.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_line", F.max_by("_line", f"_line.{FN.ORDER}").over(so_far)).where(F.col("stock_id").isNotNull())
    out = [*rows.drop("_cusip8").columns, "cusip", "fund_date"]
    return matched.select(*out, *[F.col(f"_line.`{c}`").alias(c) for c in items])
