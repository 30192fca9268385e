"""Market-wide regime features from a long entity x date return panel.

Each date gets eight features describing how strong, how volatile and how
dispersed the returns of the entities (factors, or stocks) have been over
the trailing 3 and 12 calendar positions.  Features at ``t`` include the
returns at ``t``; they are not lagged, so a forecasting user must shift
them before use.

Plan: attach calendar positions (broadcast when the calendar is small) ->
per-entity windows in one sort -> one ``groupBy(date)`` with partial
aggregation -> a 12-position mean of the daily dispersion over the
calendar-sized daily table -> complete-date filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null, nan_to_null
from panelwright.operators.rolling import attach_positions, calendar, series_rolling_mean, with_rolling_stats

FEATURE_COLUMNS = (
    "factor_mean_return_3m",
    "factor_mean_return_12m",
    "factor_volatility_12m",
    "factor_sharpe_12m",
    "return_dispersion",
    "return_dispersion_12m",
    "number_positive_factors_3m",
    "number_positive_factors_12m",
)

# Features that must exist for a date to be kept.
REQUIRED_FEATURES = (
    "factor_mean_return_3m",
    "factor_mean_return_12m",
    "factor_volatility_12m",
    "factor_sharpe_12m",
    "return_dispersion_12m",
)


def entity_rolling_stats(
    panel: DataFrame,
    entity: str,
    value: str,
    date: str = "date",
    by: Sequence[str] = (),
    short: int = 3,
    long: int = 12,
) -> DataFrame:
    """Per-entity trailing statistics over the shared calendar of ``by``.

    Returns ``by..., entity, date, t, value, mean_short, mean_long,
    vol_long, sharpe_long``.
    """
    by = list(by)
    base = panel.select(*by, entity, date, value)
    positioned = attach_positions(base, calendar(base, date, by), date, by)
    return with_rolling_stats(positioned, [*by, entity], value, "t", short, long)


def dispersion(col: str) -> Column:
    """Sample standard deviation; NULL below two values or with an infinity."""
    return nan_to_null(F.stddev_samp(col))


def positives(col: str) -> Column:
    """Number of values strictly above 0; never NULL."""
    return F.count_if(F.col(col) > 0).cast("long")


def cross_section_mean(df: DataFrame, date: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per date: equal-weighted mean of ``col`` over entities, skipping NULLs."""
    return df.groupBy(*by, date).agg(F.avg(col).alias(col))


def cross_section_std(df: DataFrame, date: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per date: sample standard deviation of ``col``; NULL below two values or with an infinity."""
    return df.groupBy(*by, date).agg(dispersion(col).alias(col))


def count_positive(df: DataFrame, date: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per date: number of entities with ``col`` strictly above 0; never NULL."""
    return df.groupBy(*by, date).agg(positives(col).alias(col))


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop dates lacking any required feature: the warm-up dates and later gaps."""
    return features.dropna(subset=list(REQUIRED_FEATURES))


def cross_section(stats: DataFrame, value: str, date: str = "date", by: Sequence[str] = ()) -> DataFrame:
    """Per-date reduction of the per-entity statistics (one shuffle by date)."""
    return stats.groupBy(*by, date, "t").agg(
        F.avg("mean_short").alias("factor_mean_return_3m"),
        F.avg("mean_long").alias("factor_mean_return_12m"),
        F.avg("vol_long").alias("factor_volatility_12m"),
        F.avg("sharpe_long").alias("factor_sharpe_12m"),
        dispersion(value).alias("return_dispersion"),
        positives("mean_short").alias("number_positive_factors_3m"),
        positives("mean_long").alias("number_positive_factors_12m"),
    )


def regime_features(
    panel: DataFrame,
    entity: str,
    value: str,
    date: str = "date",
    by: Sequence[str] = (),
    short: int = 3,
    long: int = 12,
    complete_only: bool = True,
) -> DataFrame:
    """The eight regime features per date (per ``by`` group).

    ``panel`` must hold at most one row per ``by``, entity and date.  With
    ``complete_only`` dates lacking any required feature are dropped, after
    the dispersion has been smoothed.
    """
    by = list(by)
    stats = entity_rolling_stats(panel, entity, value, date, by, short, long)
    daily = cross_section(stats, value, date, by)
    daily = daily.withColumn(
        "return_dispersion_12m", series_rolling_mean("return_dispersion", "t", long, by)
    )
    if complete_only:
        daily = drop_warmup(daily)
    return daily.select(*by, date, *FEATURE_COLUMNS)


def daily_breadth(
    panel: DataFrame,
    value: str,
    date: str = "date",
    count_name: str = "n_factors",
    by: Sequence[str] = (),
) -> DataFrame:
    """Per-date count, mean, sample standard deviation and positive count.

    The standard deviation is NULL below two values or when any value is
    infinite.
    """
    v = F.col(value)
    return panel.groupBy(*by, date).agg(
        F.count(v).alias(count_name),
        nan_to_null(F.avg(v)).alias("mean_return"),
        F.when(F.count(v) == F.count(finite_or_null(v)), nan_to_null(F.stddev_samp(v))).alias(
            "return_dispersion"
        ),
        F.count_if(v > 0).cast("long").alias("n_positive"),
    )
