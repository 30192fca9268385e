"""Trailing windows over a shared calendar.

The calendar is the sorted set of distinct dates seen for *any* entity,
numbered ``t = 1, 2, ...``.  An entity's n-window at ``t`` covers calendar
positions ``t-n+1 .. t`` and exists only when the entity has a finite value
at all ``n`` positions.  Expressed as ``rangeBetween(-(n-1), 0)`` over ``t``
with a count guard, a position missing for one entity blanks its next ``n``
windows, while a date missing for every entity is not in the calendar and
is stepped over.  Neither a per-entity ``rowsBetween`` nor month arithmetic
gets both cases right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null, finite_ratio
from panelwright.sources.workspace import materialize

# A calendar of up to this many dates is broadcast to the join; at one row
# per trading day that covers more than two centuries.  Larger calendars
# join by shuffle.
CALENDAR_BROADCAST_LIMIT = 100_000


def calendar(df: DataFrame, date: str = "date", by: Sequence[str] = ()) -> DataFrame:
    """Sorted distinct dates numbered ``t`` from 1, per ``by`` group.

    The result has one row per date, so the numbering window is small even
    without ``by``.
    """
    by = list(by)
    dates = df.select(*by, date).where(F.col(date).isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy(date) if by else Window.orderBy(date)
    return dates.withColumn("t", F.row_number().over(w).cast("long"))


def attach_positions(df: DataFrame, cal: DataFrame, date: str = "date", by: Sequence[str] = ()) -> DataFrame:
    """Add the calendar position ``t`` to each row of ``df``.

    The calendar is checkpointed and counted; it is broadcast only when its
    row count is within ``CALENDAR_BROADCAST_LIMIT``.
    """
    cal = materialize(cal)
    n_dates = cal.count()
    side = F.broadcast(cal) if n_dates <= CALENDAR_BROADCAST_LIMIT else cal
    return df.join(side, [*by, date], "inner")


def trailing(entity: Sequence[str], pos: str, n: int) -> Window:
    """Frame over the ``n`` calendar positions ending at the current one."""
    return Window.partitionBy(*entity).orderBy(pos).rangeBetween(-(n - 1), 0)


def rolling_mean(value: str, entity: Sequence[str], pos: str, n: int) -> Column:
    """Full-window mean; NULL unless all ``n`` positions hold finite values."""
    x = finite_or_null(F.col(value))
    w = trailing(entity, pos, n)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def rolling_std(value: str, entity: Sequence[str], pos: str, n: int) -> Column:
    """Full-window sample standard deviation (divisor n - 1)."""
    x = finite_or_null(F.col(value))
    w = trailing(entity, pos, n)
    return F.when(F.count(x).over(w) == n, F.stddev_samp(x).over(w))


def rolling_sharpe(value: str, entity: Sequence[str], pos: str, n: int) -> Column:
    """Window mean over window standard deviation; NULL at zero volatility."""
    return finite_ratio(rolling_mean(value, entity, pos, n), rolling_std(value, entity, pos, n))


def with_rolling_stats(
    df: DataFrame,
    entity: Sequence[str],
    value: str,
    pos: str = "t",
    short: int = 3,
    long: int = 12,
) -> DataFrame:
    """Add ``mean_short``, ``mean_long``, ``vol_long`` and ``sharpe_long``.

    The four statistics share one partitioning and ordering, so Spark
    evaluates them in a single sort of the panel.
    """
    entity = list(entity)
    df = df.select(
        *df.columns,
        rolling_mean(value, entity, pos, short).alias("mean_short"),
        rolling_mean(value, entity, pos, long).alias("mean_long"),
        rolling_std(value, entity, pos, long).alias("vol_long"),
    )
    return df.withColumn("sharpe_long", finite_ratio("mean_long", "vol_long"))


def long_window_stats(df: DataFrame, entity: Sequence[str], value: str, n: int, pos: str = "t") -> DataFrame:
    """Add ``mean``, ``volatility`` and ``sharpe`` over full windows of ``n`` positions.

    Same rules as ``with_rolling_stats``, but the cost per row does not grow with
    ``n``.  Positions are cut into blocks of ``n``; a window is the end of one block
    and the start of the next.  Statistics of both parts are running ones, and they
    are merged, never subtracted, so no precision is lost.  Positions are unique
    per entity.
    """
    entity = list(entity)
    x = finite_or_null(F.col(value))
    block = Window.partitionBy(*entity, "_block")

    def part(order: Column) -> Column:
        """Running statistics of a block in one direction."""
        w = block.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(
            F.count("_x").over(w).alias("n"), F.avg("_x").over(w).alias("mean"), F.var_pop("_x").over(w).alias("var"),
            F.min("_x").over(w).alias("low"), F.max("_x").over(w).alias("high"),
        )

    # Dealt by entity once: its blocks then need no exchange of their own.
    rows = df.repartition(*entity).withColumn("_x", x).withColumn("_block", F.floor(F.col(pos) / n))
    rows = rows.withColumn("_head", part(F.col(pos).asc())).withColumn("_tail", part(F.col(pos).desc()))
    first = Window.partitionBy(*entity).orderBy(pos).rangeBetween(-(n - 1), -(n - 1))
    rows = rows.withColumn("_from", F.max(F.struct("_block", "_tail")).over(first))
    # A window that fills one block has no part in an earlier one.
    one = F.col("_from._block") == F.col("_block")
    a, b = F.col("_from._tail"), F.col("_head")
    n_a, n_b = F.when(one, 0).otherwise(a["n"]), b["n"]
    full = n_a + n_b == n
    mean = F.when(one, b["mean"]).otherwise((a["mean"] * n_a + b["mean"] * n_b) / n)
    gap = a["mean"] - b["mean"]
    squares = b["var"] * n_b + F.when(one, 0.0).otherwise(a["var"] * n_a + gap * gap * n_a * n_b / n)
    constant = (b["low"] == b["high"]) & (one | ((a["low"] == b["low"]) & (a["high"] == b["high"])))
    volatility = F.when(constant, 0.0).otherwise(F.sqrt(squares / (n - 1)))
    out = rows.select(*df.columns, F.when(full, mean).alias("mean"), F.when(full, volatility).alias("volatility"))
    return out.withColumn("sharpe", finite_ratio("mean", "volatility"))


def series_rolling_mean(value: str, pos: str, n: int, by: Sequence[str] = ()) -> Column:
    """Full-window mean over a one-row-per-position series (NULLs break it)."""
    w = (Window.partitionBy(*by) if by else Window).orderBy(pos).rangeBetween(-(n - 1), 0)
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))
