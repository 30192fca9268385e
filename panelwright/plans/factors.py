"""Long factor returns -> clean factor panel and market-wide regime features.

The factor file holds several series, one per (location, weighting); the
regime job uses US capped value-weighted returns.  Factor names are used as
delivered: case and outer spaces distinguish factors.  Cleaning is lighter
than for securities: no return floor, no trimming of names.

``regime_by_series`` runs the same plan for every series at once, with the
series columns as extra partition keys, so one job covers all markets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.headers import FACTOR_ALIASES, FACTOR_REQUIRED, bind_headers, require_columns
from panelwright.functions.parse import MONTH_FIRST_FORMATS, coerce_date, coerce_numeric, strip_text
from panelwright.operators.panel import dedupe_keep_last, drop_incomplete, pivot_panel
from panelwright.operators.regime import FEATURE_COLUMNS, daily_breadth, entity_rolling_stats, regime_features
from panelwright.operators.rolling import CALENDAR_BROADCAST_LIMIT, attach_positions, calendar
from panelwright.operators.summary import panel_summary
from panelwright.sources.workspace import materialize

ORDER = "line_no"
SERIES = ("location", "weighting")
# The series the regime features describe: US, capped value-weighted.
DEFAULT_SERIES = ("usa", "vw_cap")
REJECT_REASONS = ("missing_date", "missing_name", "missing_return", "superseded")


def bind_factors(raw: DataFrame) -> DataFrame:
    """Canonical names; fails naming missing date, name or return columns."""
    keep = [c for c in (ORDER, *SERIES) if c in raw.columns]
    bound = bind_headers(raw, FACTOR_ALIASES, "strip", keep=keep)
    require_columns(bound, FACTOR_REQUIRED)
    return bound


def typed_factor_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every line with date, return and stock count parsed."""
    bound = bind_factors(raw)
    series = [F.col(c) for c in SERIES if c in bound.columns]
    n_stocks = (
        coerce_numeric("n_stocks") if "n_stocks" in bound.columns else F.lit(None).cast("double")
    ).alias("n_stocks")
    cols = [
        F.col(ORDER), *series, F.col("factor_name"),
        coerce_date("date", MONTH_FIRST_FORMATS).alias("date"),
        coerce_numeric("return").alias("return"),
        n_stocks,
    ]
    if keep_raw:
        cols += [F.col("date").alias("raw_date"), F.col("return").alias("raw_ret")]
    return bound.select(*cols)


def select_series(raw: DataFrame, series: Sequence[str] | None = DEFAULT_SERIES) -> DataFrame:
    """Lines of one (location, weighting) series; the filter reaches the scan.

    A file without these columns holds a single series and is used whole.
    """
    if series is None or not set(SERIES) <= set(raw.columns):
        return raw
    location, weighting = series
    return raw.where((F.col("location") == location) & (F.col("weighting") == weighting))


def usable(df: DataFrame) -> DataFrame:
    return drop_incomplete(df, ["date", "factor_name", "return"])


def factor_returns_clean(raw: DataFrame, series: Sequence[str] | None = DEFAULT_SERIES) -> DataFrame:
    """Validated, deduplicated long panel: latest line per (factor, date)."""
    lines = usable(typed_factor_lines(select_series(raw, series)))
    return dedupe_keep_last(lines, ["factor_name", "date"], ORDER).select("factor_name", "date", "return", "n_stocks")


def all_series_clean(raw: DataFrame) -> DataFrame:
    """Every series cleaned on its own: latest line per (series, factor, date)."""
    lines = usable(typed_factor_lines(raw))
    return dedupe_keep_last(lines, [*SERIES, "factor_name", "date"], ORDER)


def factor_calendar(clean: DataFrame) -> DataFrame:
    """Sorted distinct dates of the clean panel numbered from 1."""
    return calendar(clean, "date")


def factor_calendar_grid(clean: DataFrame) -> DataFrame:
    """Every factor at every calendar date, with its return or NULL.

    Each distinct factor is expanded over the calendar positions ``1..T``
    with a generator, and positions map back to dates through the small,
    checkpointed calendar; no cross join is planned.
    """
    cal = materialize(factor_calendar(clean))
    n_dates = cal.count()
    positioned = attach_positions(clean.select("factor_name", "date", "return"), cal, "date")
    names = clean.select("factor_name").distinct()
    grid = names.select("factor_name", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_dates).cast("long"))).alias("t"))
    side = F.broadcast(cal) if n_dates <= CALENDAR_BROADCAST_LIMIT else cal
    grid = grid.join(side, "t")
    return grid.join(positioned.select("factor_name", "t", "return"), ["factor_name", "t"], "left").select(
        "factor_name", "date", "t", "return"
    )


def factor_rolling_stats(clean: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """Per-factor trailing means, volatility and Sharpe ratio at dates with a return."""
    stats = entity_rolling_stats(clean, "factor_name", "return", "date", (), short, long)
    return stats.select(
        "factor_name", "date",
        F.col("mean_short").alias("mean_3m"), F.col("mean_long").alias("mean_12m"),
        F.col("vol_long").alias("vol_12m"), F.col("sharpe_long").alias("sharpe_12m"),
    )


def factor_cross_section_stats(clean: DataFrame) -> DataFrame:
    """Per calendar date: factors reporting, mean, dispersion and positives."""
    return daily_breadth(clean, "return", "date", "n_factors").select(
        "date", "n_factors", "mean_return", "return_dispersion", "n_positive"
    )


def factor_regime_features(raw: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """The eight regime features of the US capped value-weighted series."""
    clean = factor_returns_clean(raw)
    return regime_features(clean, "factor_name", "return", "date", (), short, long).orderBy("date")


def factor_regime_features_lagged(clean: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """Regime features as known before each date: those of the calendar date before it.

    ``feature_date`` is that earlier date.  A date whose predecessor is
    incomplete has no row, even where older features exist.
    """
    features = regime_features(clean, "factor_name", "return", "date", (), short, long)
    following = factor_calendar(clean).select(
        F.lead("date").over(Window.orderBy("t")).alias("date"), F.col("date").alias("feature_date")
    ).where(F.col("date").isNotNull())
    return following.join(features.withColumnRenamed("date", "feature_date"), "feature_date").select(
        "date", "feature_date", *FEATURE_COLUMNS
    )


def regime_panel_summary(features: DataFrame, n_features: int = 8) -> DataFrame:
    """One row: dates kept, date range and feature count."""
    return panel_summary(features, "date", None, n_features)


def regime_by_series(raw: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """Regime features for every (location, weighting) series, each on its own calendar."""
    clean = all_series_clean(raw)
    return regime_features(clean, "factor_name", "return", "date", SERIES, short, long)


def factor_return_matrix(clean: DataFrame) -> DataFrame:
    """Wide date x factor matrix, one column per factor name.

    The pivot values are the distinct factor names, collected up front (a
    list the size of the factor universe), so Spark plans a single
    aggregation.
    """
    return pivot_panel(clean, "date", "factor_name", "return")


def factor_rejects(raw: DataFrame) -> DataFrame:
    """Every line the per-series regime job does not use, with its reason."""
    lines = typed_factor_lines(raw, keep_raw=True)
    reason0 = (
        F.when(F.col("date").isNull(), "missing_date")
        .when(F.col("factor_name").isNull(), "missing_name")
        .when(F.col("return").isNull(), "missing_return")
    )
    lines = lines.withColumn("reason", reason0)
    winners = dedupe_keep_last(lines.where(F.col("reason").isNull()), [*SERIES, "factor_name", "date"], ORDER).select(
        ORDER, F.lit(True).alias("_winner")
    )
    fate = lines.join(winners, ORDER, "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_winner").isNull(), "superseded"))
    return fate.select(
        ORDER, reason.alias("reason"), *SERIES, F.col("factor_name").alias("name"), "raw_date", "raw_ret"
    ).where(F.col("reason").isNotNull())


def factor_name_variants(raw: DataFrame) -> DataFrame:
    """Names that differ only in case or outer spaces within a series."""
    bound = bind_factors(raw)
    counts = bound.groupBy(*SERIES, F.col("factor_name").alias("name")).agg(F.count(F.lit(1)).alias("n_lines"))
    counts = counts.where(F.col("name").isNotNull()).withColumn("folded_name", F.lower(strip_text(F.col("name"))))
    w = Window.partitionBy(*SERIES, "folded_name")
    return (
        counts.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") > 1)
        .select(*SERIES, "folded_name", "name", "n_lines")
    )


def factor_series_coverage(raw: DataFrame) -> DataFrame:
    """Per series and name: date range, dates present and dates missing from the series calendar."""
    clean = all_series_clean(raw).select(*SERIES, "factor_name", "date")
    positioned = attach_positions(clean, calendar(clean, "date", SERIES), "date", SERIES)
    per_name = positioned.groupBy(*SERIES, "factor_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        (F.max("t") - F.min("t") + 1).cast("long").alias("calendar_dates"),
    )
    return per_name.select(
        *SERIES, F.col("factor_name").alias("name"), "first_date", "last_date", "n_dates", "calendar_dates",
        (F.col("calendar_dates") - F.col("n_dates")).alias("missing_dates"),
    )


def factor_return_revisions(raw: DataFrame) -> DataFrame:
    """Factor-dates delivered more than once with valid returns, and whether revised."""
    lines = usable(typed_factor_lines(raw))
    out = lines.groupBy(*SERIES, "factor_name", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("return", ORDER).alias("first_ret"),
        F.max_by("return", ORDER).alias("last_ret"),
    ).where(F.col("n_lines") >= 2)
    return out.select(
        *SERIES, F.col("factor_name").alias("name"), "date", "n_lines", "first_ret", "last_ret",
        (~F.col("first_ret").eqNullSafe(F.col("last_ret"))).alias("revised"),
    )
