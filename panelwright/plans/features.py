"""Characteristics of stocks as ranks within each month, for return models.

Raw characteristics have very different scales and long tails.  Their ranks among
the month's stocks lie evenly between -0.5 and 0.5, so outliers don't dominate, and
a missing value can stand at the middle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null
from panelwright.plans.linked import returns_with_fundamentals
from panelwright.plans.securities import monthly_momentum, returns_with_rolling_stats

#: Accounting items that characteristics are made of.
ITEMS = ("ceq", "ib", "at", "lt")

CHARACTERISTICS = ("size", "book_to_market", "profitability", "leverage", "momentum", "reversal", "volatility")


def market_characteristics(panel: DataFrame) -> DataFrame:
    """Per stock and calendar month, on its last date: size, momentum, reversal and volatility.

    ``next_return`` and ``following_return`` are the first and the last return of the next month.
    All of them come from windows over a stock's rows, so a panel that is already
    dealt by stock is not moved.
    """
    shares = F.col("ShrOut").cast("double") if "ShrOut" in panel.columns else F.lit(None).cast("double")
    cusip = F.col("CUSIP") if "CUSIP" in panel.columns else F.lit(None).cast("string")
    sized = panel.select("stock_id", "date", "stock_return", cusip.alias("CUSIP"), (F.col("price") * shares).alias("size"))
    rolled = returns_with_rolling_stats(sized, carry=["CUSIP", "size"])
    monthly = monthly_momentum(rolled, carry=["date", "CUSIP", "size", "vol_12m"])
    return monthly.select(
        "stock_id", "date", "stock_return", "CUSIP", F.when(F.col("size") > 0, F.col("size")).alias("size"),
        "momentum", F.col("stock_return").alias("reversal"), F.col("vol_12m").alias("volatility"),
        "next_return", "following_return",
    )


def centred_rank(value: str, group: Sequence[str]) -> Column:
    """Mean rank within ``group``, spread over -0.5 to 0.5; 0 where missing or alone."""
    order = Window.partitionBy(*group).orderBy(F.col(value).asc_nulls_last())
    ties = F.count(value).over(order.rangeBetween(Window.currentRow, Window.currentRow))
    rank, n = F.rank().over(order) + (ties - 1) / 2, F.count(value).over(Window.partitionBy(*group))
    return F.when(F.col(value).isNull() | (n == 1), 0.0).otherwise((rank - 1) / (n - 1) - 0.5)


def mean_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value from 0; equal values share the mean of their ranks."""
    order = np.argsort(values, kind="stable")
    ascending = values[order]
    first = np.flatnonzero(np.r_[True, ascending[1:] != ascending[:-1]])[: len(values)]
    ties = np.diff(np.r_[first, len(values)])
    ranks = np.empty(len(values))
    ranks[order] = np.repeat(first + (ties - 1) / 2, ties)
    return ranks


def with_centred_ranks(rows: DataFrame, columns: Sequence[str], month: str) -> DataFrame:
    """Replace each column by its ``centred_rank`` within the month.

    Windows would sort the rows once for each column and hold them each time; here a
    month's stocks are brought together once for all columns.
    """

    def ranked(stocks: pa.Table) -> pa.Table:
        for name in columns:
            values = stocks[name].to_numpy()
            present = ~np.isnan(values)
            n, ranks = np.count_nonzero(present), np.zeros(len(values))
            if n > 1:
                ranks[present] = mean_ranks(values[present]) / (n - 1) - 0.5
            stocks = stocks.set_column(stocks.column_names.index(name), name, pa.array(ranks))
        return stocks

    return rows.groupBy(month).applyInArrow(ranked, rows.schema)


def characteristic_values(panel: DataFrame, fundamentals: DataFrame, items: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Per stock and calendar month: the seven characteristics before they are ranked.

    Accounting items are those of the firm's latest statement.  An item that is not
    among ``items`` is missing everywhere.  ``keep`` names further columns of
    ``market_characteristics`` to keep.
    """
    market = market_characteristics(panel)
    carry = ["size", "momentum", "reversal", "volatility"]
    rows = returns_with_fundamentals(market, fundamentals, [c for c in ITEMS if c in items], carry=[*carry, *keep])
    item = {c: F.col(c).cast("double") if c in items else F.lit(None).cast("double") for c in ITEMS}
    assets = F.when(item["at"] > 0, item["at"])
    raw = {c: F.col(c) for c in carry} | {
        "book_to_market": F.try_divide(item["ceq"], F.col("size")),
        "profitability": F.try_divide(item["ib"], assets),
        "leverage": F.try_divide(item["lt"], assets),
    }
    return rows.select("stock_id", "date", *keep, *[F.round(finite_or_null(raw[c]), 10).alias(c) for c in CHARACTERISTICS])


def ranked_feature_panel(panel: DataFrame, fundamentals: DataFrame, items: Sequence[str]) -> DataFrame:
    """Per stock and calendar month: seven characteristics as centred ranks, and how many are missing."""
    values = characteristic_values(panel, fundamentals, items).withColumn("_month", F.trunc("date", "month"))
    missing = sum(F.col(c).isNull().cast("long") for c in CHARACTERISTICS)
    ranked = with_centred_ranks(values.withColumn("n_missing", missing), CHARACTERISTICS, "_month")
    return ranked.select("stock_id", "date", *CHARACTERISTICS, "n_missing")
