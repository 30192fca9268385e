"""Size and value factors from the panel's own stocks and statements.

Each June, stocks are sorted by market value into small and big and by book-to-market
ratio into low, neutral and high.  Breakpoints come from the stocks of the main
exchange alone, so that many tiny stocks elsewhere don't move them.  The six groups
are held from July to the next June, weighted by the market value of the month before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null
from panelwright.operators.panel import dedupe_keep_last
from panelwright.plans.linked import firm_prefix

#: Exchange code of the stocks that set the breakpoints.
BREAKPOINT_EXCHANGE = "N"

SIZES, VALUES = ("small", "big"), ("low", "neutral", "high")
GROUPS = tuple(f"{size}_{value}" for size in SIZES for value in VALUES)


def monthly_values(panel: DataFrame) -> DataFrame:
    """Per stock and month, on its last date: return, market value, and that of 1 and 6 months before."""
    month = F.year("date") * 12 + F.month("date")
    rows = panel.select(
        "stock_id", "date", month.alias("month"), finite_or_null(F.col("stock_return")).alias("return"),
        (F.col("price") * F.col("ShrOut").cast("double")).alias("cap"), firm_prefix().alias("cusip8"), F.col("PrimaryExch").alias("exchange"),
    )
    rows = dedupe_keep_last(rows, ["stock_id", "month"], "date").withColumn("cap", F.when(F.col("cap") > 0, finite_or_null(F.col("cap"))))
    by_stock = Window.partitionBy("stock_id").orderBy("month")
    before = {f"cap_{n}": F.max("cap").over(by_stock.rangeBetween(-n, -n)) for n in (1, 6)}
    return rows.withColumns(before)


def june_groups(monthly: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """The group of each stock sorted in a June; ``year`` is the year of that June.

    A stock takes part with a market value in June and the December before, and
    positive common equity in its firm's last statement dated in the year before.
    """
    equity = F.col("ceq").cast("double") if "ceq" in fundamentals.columns else F.lit(None).cast("double")
    books = fundamentals.groupBy(F.substring("cusip", 1, 8).alias("cusip8"), (F.year("date") + 1).alias("year")).agg(
        F.max_by(equity, F.struct("date", "cusip")).alias("book")
    )
    junes = monthly.where("month % 12 = 6 AND cap IS NOT NULL AND cap_6 IS NOT NULL").withColumn("year", F.expr("(month - 6) DIV 12"))
    stocks = junes.join(books, ["cusip8", "year"]).where(finite_or_null(F.col("book")) > 0).select(
        "stock_id", "year", "cap", (F.col("book") / F.col("cap_6")).alias("ratio"), "exchange"
    )
    limits = stocks.where(F.col("exchange") == BREAKPOINT_EXCHANGE).groupBy("year").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cap)").alias("middle"),
        F.expr("percentile_disc(0.3) WITHIN GROUP (ORDER BY ratio)").alias("lower"),
        F.expr("percentile_disc(0.7) WITHIN GROUP (ORDER BY ratio)").alias("upper"),
    )
    size = F.when(F.col("cap") <= F.col("middle"), "small").otherwise("big")
    value = F.when(F.col("ratio") <= F.col("lower"), "low").when(F.col("ratio") > F.col("upper"), "high").otherwise("neutral")
    return stocks.join(limits, "year").select("stock_id", "year", F.concat_ws("_", size, value).alias("group"))


def size_value_factor_returns(panel: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Per month: returns of the six groups, small minus big (``smb``) and high minus low (``hml``).

    Months in which a group has no return are left out.
    """
    monthly = monthly_values(panel)
    # A month from July on belongs to the June of its own year, an earlier one to the June before.
    held = monthly.where("`return` IS NOT NULL AND cap_1 IS NOT NULL").withColumn("year", F.expr("(month - 7) DIV 12"))
    members = held.select("stock_id", "year", "month", "return", "cap_1").join(june_groups(monthly, fundamentals), ["stock_id", "year"])

    def earned(group: str):
        weight = F.when(F.col("group") == group, F.col("cap_1"))
        return F.try_divide(F.sum(weight * F.col("return")), F.sum(weight)).alias(group)

    def mean(*groups: str):
        return sum(map(F.col, groups)) / len(groups)

    first_day = F.make_date(F.expr("INT((month - 1) DIV 12)"), F.expr("INT((month - 1) % 12 + 1)"), F.lit(1))
    smb = mean(*GROUPS[:3]) - mean(*GROUPS[3:])
    hml = mean("small_high", "big_high") - mean("small_low", "big_low")
    return members.groupBy("month").agg(*map(earned, GROUPS)).dropna(subset=list(GROUPS)).select(
        first_day.alias("month"), *GROUPS, smb.alias("smb"), hml.alias("hml")
    )
