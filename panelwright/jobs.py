"""Runnable jobs: each takes a session and the folder holding the raw tables
(``security_months``, ``firm_fundamentals``, ``factor_returns`` as Parquet)
and returns the job's result as a lazy DataFrame.

Jobs that reuse an intermediate panel several times checkpoint it once in
the session's checkpoint folder, which cuts the lineage and means a lost
executor never forces the cleaning stages to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.panel import pivot_to_arrays
from panelwright.plans import factors as FR
from panelwright.plans import features as FT
from panelwright.plans import fundamentals as FN
from panelwright.plans import linked as LK
from panelwright.plans import peers as PR
from panelwright.plans import point_in_time as PT
from panelwright.plans import quality as QA
from panelwright.plans import return_model as RM
from panelwright.plans import securities as SC
from panelwright.plans import signals as SG
from panelwright.plans import size_value as SV
from panelwright.sources.files import escape_glob, parquet_sink, read_table
from panelwright.sources.workspace import materialize, scratch_path
from panelwright.streaming import incremental as INC

SECURITY = "security_months"
FUNDAMENTALS = "firm_fundamentals"
FACTORS = "factor_returns"


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw extract ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def _security(spark, data_dir):
    return raw_table(spark, data_dir, SECURITY)


def _fundamentals(spark, data_dir):
    return raw_table(spark, data_dir, FUNDAMENTALS)


def _factors(spark, data_dir):
    return raw_table(spark, data_dir, FACTORS)


def _core_panel(spark, data_dir) -> DataFrame:
    """Clean security panel with the five core columns, checkpointed."""
    return materialize(SC.clean_security_returns(_security(spark, data_dir), pass_through=False, sort=False))


def _linkable_panel(spark, data_dir) -> DataFrame:
    """Clean returns with the CUSIP that links them to firms.

    CUSIPs are text whatever they hold, so no column types are inferred.
    """
    panel = SC.clean_security_returns(_security(spark, data_dir), types={}, sort=False)
    return panel.select("stock_id", "date", "stock_return", "CUSIP")


def _priced_panel(spark, data_dir) -> DataFrame:
    """Clean returns with price, shares outstanding and CUSIP: all that characteristics are made of."""
    raw = _security(spark, data_dir)
    bound = SC.bind_security(raw)
    types = SC.panel_types(bound.select(*[c for c in bound.columns if c == "ShrOut"]))
    panel = SC.clean_security_returns(raw, types=types, sort=False)
    return panel.select(*[c for c in panel.columns if c in (*SC.CORE, "CUSIP", "ShrOut") and c != "mkt_return"])


# ----------------------------------------------------------------- securities


def clean_security_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, unique stock-by-date returns of stocks with at least 24 observations, sorted."""
    return SC.clean_security_returns(_security(spark, data_dir))


def security_months_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw security line with id, date, returns and price parsed; nothing dropped."""
    return SC.security_months_typed(_security(spark, data_dir))


def security_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: valid deduplicated observations, date range and the 24-observation flag."""
    return SC.security_history_counts(_security(spark, data_dir))


def security_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-dates with several valid lines: count, winning line and distinct returns."""
    return SC.security_duplicate_keys(_security(spark, data_dir))


def security_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every security line left out of the clean panel, with the first rule it fails."""
    return SC.security_rejects(_security(spark, data_dir))


def security_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: clean panel rows, distinct stocks and date range."""
    return SC.security_panel_summary(SC.clean_security_returns(_security(spark, data_dir), pass_through=False))


def latest_security_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean stock's most recent panel row."""
    return SC.latest_security_snapshot(SC.clean_security_returns(_security(spark, data_dir)))


def security_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value (thousands) of every clean stock-date from price and shares outstanding."""
    return SC.security_market_cap(SC.clean_security_returns(_security(spark, data_dir)))


def market_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean return minus the market return delivered on the same line."""
    return SC.market_adjusted_returns(SC.clean_security_returns(_security(spark, data_dir), pass_through=False))


def stock_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean stock: months spanned, months present and months missing."""
    return SC.stock_history_gaps(SC.clean_security_returns(_security(spark, data_dir), pass_through=False))


def screened_security_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel rows inside the 1970-2024 sample period with a price of at least 5."""
    return SC.screened_security_panel(SC.clean_security_returns(_security(spark, data_dir)))


def stock_cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel date: count, mean, dispersion and positives of finite clean returns."""
    return SC.stock_cross_section_stats(SC.clean_security_returns(_security(spark, data_dir), pass_through=False))


def stock_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and date: trailing 3/12-date means, 12-date volatility and Sharpe ratio."""
    return SC.stock_rolling_features(_core_panel(spark, data_dir))


def stock_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight regime features with stocks in the role of factors."""
    return SC.stock_regime_features(_core_panel(spark, data_dir))


def stock_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean stock-date: compounded return over the 11 calendar months before its month."""
    return SC.stock_momentum(_core_panel(spark, data_dir))


def stock_long_term_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean stock and month: mean, volatility and Sharpe ratio of its last 60 monthly returns."""
    return SC.stock_long_term_risk(SC.clean_security_returns(_security(spark, data_dir), pass_through=False, sort=False))


def stock_return_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel date: the returns of all clean stocks as one array, in the order of their ids."""
    return pivot_to_arrays(_core_panel(spark, data_dir), "date", "stock_id", "stock_return")[0]


def next_month_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean stock-date with the stock's first return of the following calendar month."""
    return SC.next_month_return(_core_panel(spark, data_dir))


def monthly_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: raw lines, valid lines, clean rows and clean stocks."""
    raw = _security(spark, data_dir)
    return SC.monthly_coverage_report(raw, SC.clean_security_returns(raw, pass_through=False))


def security_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct clean stocks per calendar month."""
    return SC.security_distinct_approx(SC.clean_security_returns(_security(spark, data_dir), pass_through=False))


def monthly_return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the 1st, 50th and 99th return percentiles per month."""
    return SC.monthly_return_quantiles_approx(
        SC.clean_security_returns(_security(spark, data_dir), pass_through=False)
    )


def security_return_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch change feed of each stock-date's winning return and price."""
    return SC.security_return_changes(_security(spark, data_dir))


# --------------------------------------------------------------- fundamentals


def clean_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique firm-date statements with identifiers and items at most 80% missing, sorted."""
    return FN.clean_fundamentals(_fundamentals(spark, data_dir))


def fundamentals_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw statement line with identifiers cleaned and items coerced; nothing dropped."""
    return FN.fundamentals_typed(_fundamentals(spark, data_dir))


def fundamentals_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every candidate item and whether the sparsity rule keeps it."""
    return FN.fundamentals_missing_profile(_fundamentals(spark, data_dir))


def fundamentals_missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every candidate item per statement year."""
    return FN.fundamentals_missing_by_year(_fundamentals(spark, data_dir))


def fundamentals_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-dates with several valid lines: count, winner, formats and winning assets."""
    return FN.fundamentals_duplicate_keys(_fundamentals(spark, data_dir))


def fundamentals_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: clean fundamentals rows, firms, date range and kept item count."""
    panel, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    return FN.fundamentals_panel_summary(panel, len(items))


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm's most recent clean statement."""
    return FN.latest_fundamentals(FN.clean_fundamentals(_fundamentals(spark, data_dir)))


def fundamentals_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement line left out of the clean table, with its reason."""
    return FN.fundamentals_rejects(_fundamentals(spark, data_dir))


def fundamentals_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later statement lines that change kept items of a firm-date, with the count changed."""
    return FN.fundamentals_restatements(_fundamentals(spark, data_dir))


# -------------------------------------------------------------------- factors


def factor_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight regime features per complete date of the US capped value-weighted factors."""
    return FR.factor_regime_features(_factors(spark, data_dir))


def factor_regime_features_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime features of the calendar date before each date, for forecasting."""
    return FR.factor_regime_features_lagged(materialize(FR.factor_returns_clean(_factors(spark, data_dir))))


def regime_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: regime dates kept, date range and feature count."""
    return FR.regime_panel_summary(FR.factor_regime_features(_factors(spark, data_dir)))


def regime_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime features for every (location, weighting) series on its own calendar."""
    return FR.regime_by_series(_factors(spark, data_dir))


def factor_returns_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated long panel of US capped value-weighted factor returns."""
    return FR.factor_returns_clean(_factors(spark, data_dir))


def factor_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime job's calendar: distinct factor dates numbered from 1."""
    return FR.factor_calendar(FR.factor_returns_clean(_factors(spark, data_dir)))


def factor_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every factor at every calendar date, with its return or a gap."""
    return FR.factor_calendar_grid(materialize(FR.factor_returns_clean(_factors(spark, data_dir))))


def factor_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide date-by-factor return matrix."""
    return FR.factor_return_matrix(materialize(FR.factor_returns_clean(_factors(spark, data_dir))))


def factor_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per factor and date: trailing means, volatility and Sharpe ratio on the shared calendar."""
    return FR.factor_rolling_stats(FR.factor_returns_clean(_factors(spark, data_dir)))


def factor_cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar date: factors reporting, mean, dispersion and positives."""
    return FR.factor_cross_section_stats(FR.factor_returns_clean(_factors(spark, data_dir)))


def factor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every factor line the per-series regime job does not use, with its reason."""
    return FR.factor_rejects(_factors(spark, data_dir))


def factor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor names that differ only in case or outer spaces within a series."""
    return FR.factor_name_variants(_factors(spark, data_dir))


def factor_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and factor: date range, dates present and dates missing from the calendar."""
    return FR.factor_series_coverage(_factors(spark, data_dir))


def factor_return_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor-dates delivered more than once, and whether the later copy revised the return."""
    return FR.factor_return_revisions(_factors(spark, data_dir))


# --------------------------------------------------------------------- linked


def returns_with_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean stock-date with the same-month regime features."""
    panel = SC.clean_security_returns(_security(spark, data_dir), pass_through=False, sort=False)
    return LK.returns_with_regime(panel, FR.factor_regime_features(_factors(spark, data_dir)))


def returns_with_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean stock-date with its firm's latest fundamentals dated on or before it."""
    funds, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    return LK.returns_with_fundamentals(_linkable_panel(spark, data_dir), funds, items)


def security_firm_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-to-firm links by CUSIP prefix with the firm's latest gvkey."""
    panel = _linkable_panel(spark, data_dir)
    return LK.security_firm_links(panel, FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))[0])


def stock_month_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready stock-month rows: return, target, as-of fundamentals and regime."""
    panel = materialize(_linkable_panel(spark, data_dir))
    funds, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    features = FR.factor_regime_features(_factors(spark, data_dir))
    return LK.stock_month_dataset(panel, funds, items, features)


def stock_rolling_regime_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean stock-date with its own trailing statistics and the same-month regime features."""
    panel = SC.returns_with_rolling_stats(_core_panel(spark, data_dir))
    features = FR.factor_regime_features(_factors(spark, data_dir))
    return LK.returns_with_regime(panel, features, carry=["mean_3m", "mean_12m", "vol_12m", "sharpe_12m"])


def point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-delivered returns with the firm's statement as known at that time."""
    return PT.point_in_time_dataset(_security(spark, data_dir), _fundamentals(spark, data_dir))


# -------------------------------------------------------------------- signals


def signal_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and predictor: rank correlation with the stocks' next-month returns."""
    panel = materialize(_linkable_panel(spark, data_dir))
    funds, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    with_target = SC.next_month_return(panel, carry=["CUSIP"])
    rows = LK.returns_with_fundamentals(with_target, funds, items, carry=["next_return"])
    return SG.signal_rank_correlations(rows, ["stock_return", *[c for c in items if c != "fyear"]])


def stock_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept and correlation of each stock's returns on each factor's."""
    panel = SC.clean_security_returns(_security(spark, data_dir), pass_through=False, sort=False)
    return SG.stock_factor_exposures(panel, FR.factor_returns_clean(_factors(spark, data_dir)))


def ranked_feature_panel(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Seven market and accounting characteristics per stock and month as ranks; written as Parquet."""
    output = output or scratch_path(spark, "ranked_feature_panel")
    funds, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    panel = _priced_panel(spark, data_dir)
    parquet_sink(FT.ranked_feature_panel(panel, funds, items), output, ["date", "stock_id"])
    return spark.read.parquet(escape_glob(output))


def size_value_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly size and value factors from six portfolios of the panel's stocks, sorted anew each June."""
    panel = materialize(SC.clean_security_returns(_security(spark, data_dir), sort=False))
    return SV.size_value_factor_returns(panel, FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))[0])


def long_short_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of a long-short momentum portfolio, before and after costs."""
    panel = SC.clean_security_returns(_security(spark, data_dir), pass_through=False, sort=False)
    return SG.long_short_momentum_backtest(panel)


def _model_strategy(spark: SparkSession, data_dir: str, panel: DataFrame, output: str) -> DataFrame:
    """Backtest of the forecasts for a checkpointed panel; forecasts and weights are written below ``output``."""
    funds, items = FN.clean_fundamentals_with_items(_fundamentals(spark, data_dir))
    rows = materialize(RM.return_targets(panel, funds, items))
    parquet_sink(RM.return_forecasts(rows), f"{output}/forecasts", ["month_index", "stock_id"])
    forecasts = spark.read.parquet(escape_glob(f"{output}/forecasts"))
    held = SG.ranked_portfolio(forecasts.withColumnRenamed("forecast", "signal"))
    parquet_sink(held, f"{output}/weights", ["month_index", "stock_id"])
    return SG.portfolio_returns(spark.read.parquet(escape_glob(f"{output}/weights")))


def model_strategy_backtest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Monthly returns of trading on return forecasts that are learned anew each month from the last 120.

    Forecasts and portfolio weights per stock and month are written as Parquet
    below ``output``, in ``forecasts`` and ``weights``.
    """
    panel = materialize(_priced_panel(spark, data_dir))
    return _model_strategy(spark, data_dir, panel, output or scratch_path(spark, "model_strategy"))


def strategy_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, risk and market dependence of the momentum and the model strategy at several costs."""
    panel = materialize(_priced_panel(spark, data_dir))
    momentum = SG.long_short_momentum_backtest(panel).withColumn("strategy", F.lit("momentum"))
    model = _model_strategy(spark, data_dir, panel, scratch_path(spark, "model_strategy")).withColumn("strategy", F.lit("model"))
    return SG.strategy_performance(momentum.unionByName(model), FR.factor_regime_features(_factors(spark, data_dir)))


def stock_return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stock, the ten others whose market-adjusted monthly returns are most correlated with its own."""
    return PR.return_peers(PR.monthly_excess_returns(market_adjusted_returns(spark, data_dir)))


# ------------------------------------------------------- single regime series
# Each selects one feature of the shared regime plan, on complete dates.


def _regime_series(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return FR.factor_regime_features(_factors(spark, data_dir)).select("date", name)


def factor_mean_return_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: mean over factors of their 3-date trailing mean return."""
    return _regime_series(spark, data_dir, "factor_mean_return_3m")


def factor_mean_return_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: mean over factors of their 12-date trailing mean return."""
    return _regime_series(spark, data_dir, "factor_mean_return_12m")


def factor_volatility_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: mean over factors of their 12-date return standard deviation."""
    return _regime_series(spark, data_dir, "factor_volatility_12m")


def factor_sharpe_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: mean over factors of their 12-date mean over standard deviation, zero-volatility factors left out."""
    return _regime_series(spark, data_dir, "factor_sharpe_12m")


def return_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: cross-sectional standard deviation of factor returns at the date."""
    return _regime_series(spark, data_dir, "return_dispersion")


def return_dispersion_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: 12-date trailing mean of the return dispersion."""
    return _regime_series(spark, data_dir, "return_dispersion_12m")


def number_positive_factors_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: number of factors whose 3-date trailing mean is above zero."""
    return _regime_series(spark, data_dir, "number_positive_factors_3m")


def number_positive_factors_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete date: number of factors whose 12-date trailing mean is above zero."""
    return _regime_series(spark, data_dir, "number_positive_factors_12m")


# -------------------------------------------------------------------- quality


def header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw header binds to a canonical name, and which are required."""
    tables = {name: raw_table(spark, data_dir, name) for name in (SECURITY, FUNDAMENTALS, FACTORS)}
    return QA.header_binding(spark, tables)


def unparseable_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed column: cells, missing cells and unreadable cells."""
    return QA.unparseable_cell_profile(
        _security(spark, data_dir), _fundamentals(spark, data_dir), _factors(spark, data_dir)
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date cells counted by the first format that reads them."""
    return QA.date_format_profile(_security(spark, data_dir), _fundamentals(spark, data_dir), _factors(spark, data_dir))


def pass_through_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every pass-through column of the security file."""
    return QA.pass_through_column_types(spark, _security(spark, data_dir))


# ------------------------------------------------------------------ streaming


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def incremental_security_returns(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the security deliveries into the maintained clean panel and return it."""
    root = root or scratch_path(spark, "incremental_security_returns")
    source = INC.table_stream(spark, _table_path(data_dir, SECURITY), files_per_batch)
    INC.run_stream(source, INC.security_batch_handler(root), root)
    return INC.read_security_panel(_security(spark, data_dir), root)


def incremental_fundamentals(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream statement lines into the maintained clean fundamentals and return them."""
    root = root or scratch_path(spark, "incremental_fundamentals")
    source = INC.table_stream(spark, _table_path(data_dir, FUNDAMENTALS), files_per_batch)
    INC.run_stream(source, INC.fundamentals_batch_handler(root), root)
    return INC.read_fundamentals_panel(_fundamentals(spark, data_dir), root)


def incremental_factor_regime(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream factor lines, recomputing only affected feature dates, and return the features."""
    root = root or scratch_path(spark, "incremental_factor_regime")
    source = INC.table_stream(spark, _table_path(data_dir, FACTORS), files_per_batch)
    INC.run_stream(source, INC.factor_batch_handler(root), root)
    return INC.read_regime_features(spark, root)


def delivery_validation_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the security deliveries and return lines, valid lines and stocks per delivery day."""
    root = root or scratch_path(spark, "delivery_validation_counts")
    source = INC.table_stream(spark, _table_path(data_dir, SECURITY), files_per_batch)
    INC.run_stream(source, INC.delivery_batch_handler(root), root)
    return INC.read_delivery_counts(spark, root)


def security_feed_summary(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the security deliveries and return one row: valid lines, exact distinct stocks and date range."""
    root = root or scratch_path(spark, "security_feed_summary")
    source = INC.table_stream(spark, _table_path(data_dir, SECURITY), files_per_batch)
    INC.run_stream(source, INC.feed_summary_handler(root), root)
    return INC.read_feed_summary(spark, root)


def streamed_return_changes(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The return change feed produced batch by batch from the delivery stream."""
    root = root or scratch_path(spark, "security_return_changes")
    source = INC.table_stream(spark, _table_path(data_dir, SECURITY), files_per_batch)
    INC.run_stream(source, INC.change_batch_handler(root), root)
    return INC.read_change_events(_security(spark, data_dir), root)


# -------------------------------------------------------------------- refresh


def refresh_processed_data(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the three processed datasets and return one summary row per dataset."""
    from panelwright.plans.refresh import refresh_processed_data as refresh

    output_root = output_root or scratch_path(spark, "processed")
    raws = {name: raw_table(spark, data_dir, name) for name in (SECURITY, FUNDAMENTALS, FACTORS)}
    return refresh(spark, raws, output_root)


# ---------------------------------------------------------------------- model


def rolling_return_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample probabilities of a high next-month return from January 2000."""
    from panelwright.plans import model as MD

    tables = [read(spark, data_dir) for read in (_security, _fundamentals, _factors)]
    return MD.rolling_return_classifier(materialize(MD.model_dataset(*tables)))


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, hit rate and mean next return of the classifier's signals per threshold."""
    from panelwright.plans import model as MD

    return MD.prediction_metrics(rolling_return_classifier(spark, data_dir))
