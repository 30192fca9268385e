"""Joins between the clean security panel, fundamentals and regime features.

* Regime features are one row per date -- a table bounded by the calendar,
  not by the data -- and join on the calendar month; the side is broadcast
  only after its row count is checked.
* Fundamentals join *as of* the panel date.  Spark has no as-of join, so
  both panels are unioned, ordered by date within each 8-character CUSIP,
  and every panel row takes the last fundamentals row seen so far.  This
  is one shuffle by CUSIP, no range predicate and no pair explosion; each
  CUSIP holds at most one row per date on either side.  Rows without a CUSIP
  go the same way, dealt by stock, so that the panel is worked out once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import strip_text
from panelwright.operators.panel import dedupe_keep_last
from panelwright.operators.regime import FEATURE_COLUMNS
from panelwright.sources.workspace import materialize

# Up to this many regime rows (one per date) are broadcast to the panel join.
REGIME_BROADCAST_LIMIT = 100_000


def _month(c: str = "date"):
    return F.trunc(F.col(c), "month")


def firm_prefix():
    """The row's CUSIP without outer white space; a blank one is NULL and links to no firm."""
    cusip = strip_text(F.col("CUSIP"))
    return F.when(cusip != "", cusip)


def returns_with_regime(panel: DataFrame, features: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each panel row with the regime features of the same calendar month.

    When a month holds several feature dates the latest is used; rows
    without a feature month keep NULL features.  ``carry`` names further
    panel columns to keep.
    """
    monthly = dedupe_keep_last(features.withColumn("_month", _month()), ["_month"], "date").drop("date")
    monthly = materialize(monthly)
    side = F.broadcast(monthly) if monthly.count() <= REGIME_BROADCAST_LIMIT else monthly
    carry = [c for c in carry if c not in ("stock_id", "date", "stock_return")]
    base = panel.select("stock_id", "date", "stock_return", *carry).withColumn("_month", _month())
    return base.join(side, "_month", "left").select("stock_id", "date", "stock_return", *carry, *FEATURE_COLUMNS)


def returns_with_fundamentals(
    panel: DataFrame, fundamentals: DataFrame, items: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Each panel row with the latest fundamentals of its firm dated on or before it.

    A firm matches when the first 8 characters of its cusip equal the
    panel row's CUSIP with outer white space removed.  Among candidates the
    largest date wins, then the largest cusip.  ``carry`` names further
    panel columns to keep.
    """
    items = list(items)
    payload = ["cusip", "fund_date", *items]
    carry = [c for c in carry if c not in ("stock_id", "date", "stock_return")]
    # No CUSIP begins with a space: rows without one match nothing and are dealt by stock.
    firm = F.coalesce(firm_prefix(), F.concat(F.lit(" "), F.col("stock_id").cast("string")), F.lit(" "))
    left = panel.select("stock_id", "date", "stock_return", *carry, firm.alias("_cusip8"))
    carried = [left.schema[c] for c in carry]
    right = fundamentals.select(
        F.substring("cusip", 1, 8).alias("_cusip8"),
        F.col("date"),
        F.struct(F.col("cusip"), F.col("date").alias("fund_date"), *[F.col(f"`{c}`") for c in items]).alias("_fund"),
    ).where(~F.col("_cusip8").startswith(" "))
    events = left.select(
        "_cusip8", "date", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_tie"),
        "stock_id", "stock_return", *carry, F.lit(None).cast(right.schema["_fund"].dataType).alias("_fund"),
    ).unionByName(
        right.select(
            "_cusip8", "date", F.lit(0).alias("_kind"), F.col("_fund.cusip").alias("_tie"),
            F.lit(None).cast("long").alias("stock_id"), F.lit(None).cast("double").alias("stock_return"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in carried], "_fund",
        )
    )
    # Fundamentals sort before panel rows of the same date, larger cusips later.
    w = (
        Window.partitionBy("_cusip8")
        .orderBy("date", "_kind", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = events.withColumn("_asof", F.last("_fund", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    return matched.select(
        "stock_id", "date", "stock_return", *carry, *[F.col(f"_asof.`{c}`").alias(c) for c in payload]
    )


def security_firm_links(panel: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Stock-to-firm links by CUSIP prefix, with the firm's latest gvkey."""
    per_stock = (
        panel.select("stock_id", "date", firm_prefix().alias("_cusip8"))
        .where(F.col("_cusip8").isNotNull())
        .groupBy("stock_id", "_cusip8")
        .agg(F.count(F.lit(1)).alias("n_months"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    gv = F.col("gvkey") if "gvkey" in fundamentals.columns else F.lit(None).cast("string")
    firms = (
        fundamentals.select("cusip", "date", gv.alias("gvkey"))
        .groupBy("cusip")
        # max_by skips rows whose ordering is NULL, i.e. those without a gvkey.
        .agg(F.max_by("gvkey", F.when(F.col("gvkey").isNotNull(), F.col("date"))).alias("gvkey"))
        .select("cusip", F.substring("cusip", 1, 8).alias("_cusip8"), "gvkey")
    )
    return per_stock.join(firms, "_cusip8").select("stock_id", "cusip", "gvkey", "n_months", "first_date", "last_date")


def stock_month_dataset(
    panel: DataFrame, fundamentals: DataFrame, items: Sequence[str], features: DataFrame
) -> DataFrame:
    """Model-ready table: return, next-month target, as-of fundamentals and regime.

    One chain over the panel -- next-month join, as-of window, broadcast
    regime join -- each step carrying the columns of the one before, so no
    panel-sized join on (stock_id, date) is needed to put the parts together.
    """
    from panelwright.plans.securities import next_month_return

    with_target = next_month_return(panel, carry=["CUSIP"])
    with_funds = returns_with_fundamentals(with_target, fundamentals, items, carry=["next_return"])
    cols = ["next_return", "cusip", "fund_date", *items]
    out = returns_with_regime(with_funds, features, carry=cols)
    return out.select("stock_id", "date", "stock_return", *cols, *FEATURE_COLUMNS)
