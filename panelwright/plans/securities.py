"""Monthly security returns: raw delivery lines -> clean stock x date panel.

Stages of ``clean_security_returns``:

1. bind vendor headers to canonical names and check the required ones;
2. parse ids, dates and numbers with the tolerant rules of
   :mod:`panelwright.functions.parse` and type pass-through columns from
   all their values;
3. drop lines without id, date or return, or with a return at or below -1;
4. keep the latest valid line per (stock_id, date) -- *after* validation,
   so an invalid re-send never displaces a valid earlier line;
5. keep stocks with at least ``min_obs`` remaining rows (counted over the
   whole sample, so the screen is not point-in-time);
6. sort by stock_id, date.

Physical plan: one hash exchange for deduplication (with a partial top-1
before it, so a security re-sent in every delivery costs one row per map
task), one range exchange by stock_id that serves both the per-stock count
and the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.functions.headers import SECURITY_ALIASES, SECURITY_REQUIRED, bind_headers, require_columns
from panelwright.functions.parse import (
    MONTH_FIRST_FORMATS,
    abs_price,
    finite_or_null,
    finite_ratio,
    null_tokens,
    coerce_date,
    parse_integer,
    to_integer_id,
    coerce_numeric,
    utc_instant,
)
from panelwright.operators.panel import above_floor, dedupe_keep_last, latest_rank, min_history, sort_panel
from panelwright.operators.profile import infer_column_types
from panelwright.operators.regime import FEATURE_COLUMNS, daily_breadth, regime_features
from panelwright.operators.rolling import attach_positions, calendar, long_window_stats
from panelwright.operators.sequence import with_predecessor
from panelwright.operators.summary import panel_summary

ORDER = "line_no"
METADATA = ("line_no", "delivered")
CORE = ("stock_id", "date", "stock_return", "mkt_return", "price")
KEY = ("stock_id", "date")
# Identifier columns kept as delivered text even when they look numeric.
TEXT_COLUMNS = ("CUSIP", "hdr_CUSIP", "ticker", "TradingSymbol")
MIN_OBS = 24
RETURN_FLOOR = -1.0

# Why a line does not reach the clean panel, in the order the rules apply.
REJECT_REASONS = (
    "missing_stock_id",
    "missing_date",
    "missing_return",
    "return_floor",
    "superseded",
    "short_history",
)


def bind_security(raw: DataFrame) -> DataFrame:
    """Canonical column names; fails naming missing required columns."""
    bound = bind_headers(raw, SECURITY_ALIASES, "strip", keep=[c for c in METADATA if c in raw.columns])
    require_columns(bound, SECURITY_REQUIRED)
    return bound


def pass_through_columns(bound: DataFrame) -> list[str]:
    """Columns carried to the panel without a parsing rule of their own."""
    return [c for c in bound.columns if c not in CORE and c not in METADATA]


def pass_through_types(bound: DataFrame) -> dict[str, str]:
    """Inferred type per pass-through column ('long', 'double' or 'string')."""
    return infer_column_types(bound, pass_through_columns(bound), TEXT_COLUMNS)


def pass_through_cell(name: str, kind: str) -> Column:
    """A pass-through cell as its column's type: an integer, or the text itself."""
    if kind == "long":
        return parse_integer(name).alias(name)
    return null_tokens(name).alias(name)


def core_fields(bound: DataFrame, formats: Sequence[str] = MONTH_FIRST_FORMATS) -> list[Column]:
    """Parsed id, date, return, market return and absolute price."""
    cols = [
        to_integer_id("stock_id").alias("stock_id"),
        coerce_date("date", formats).alias("date"),
        coerce_numeric("stock_return").alias("stock_return"),
    ]
    cols.append(
        coerce_numeric("mkt_return").alias("mkt_return")
        if "mkt_return" in bound.columns
        else F.lit(None).cast("double").alias("mkt_return")
    )
    cols.append(
        abs_price("price").alias("price")
        if "price" in bound.columns
        else F.lit(None).cast("double").alias("price")
    )
    return cols


def validity_reason(floor: float = RETURN_FLOOR) -> Column:
    """First validation rule a parsed line fails, or NULL for a valid line."""
    return (
        F.when(F.col("stock_id").isNull(), "missing_stock_id")
        .when(F.col("date").isNull(), "missing_date")
        .when(F.col("stock_return").isNull(), "missing_return")
        .when(~above_floor("stock_return", floor), "return_floor")
    )


def typed_lines(raw: DataFrame, types: dict[str, str] | None = None, keep_raw: Sequence[str] = ()) -> DataFrame:
    """Every line with core fields parsed, pass-through columns typed and
    the first failed validation rule in ``reason``.

    ``types`` maps pass-through columns to 'long' or text; ``None`` leaves
    them out (most derived reports need only the core fields).  ``keep_raw``
    names bound columns to carry unparsed as ``raw_<name>``.
    """
    bound = bind_security(raw)
    meta = [F.col(ORDER)] if ORDER in bound.columns else []
    if "delivered" in bound.columns:
        wall_clock = isinstance(bound.schema["delivered"].dataType, T.TimestampNTZType)
        meta.append(utc_instant(F.col("delivered"), wall_clock).alias("delivered"))
    extra = []
    if types is not None:
        extra = [pass_through_cell(c, types.get(c, "string")) for c in pass_through_columns(bound)]
    raws = [F.col(c).alias(f"raw_{c}") for c in keep_raw]
    parsed = bound.select(*meta, *core_fields(bound), *extra, *raws)
    return parsed.withColumn("reason", validity_reason())


def security_months_typed(raw: DataFrame) -> DataFrame:
    """Every raw line with its core fields parsed; nothing is dropped."""
    return typed_lines(raw).select("line_no", "delivered", *CORE)


def panel_types(bound: DataFrame) -> dict[str, str]:
    """Pass-through types for the panel: long when every non-null cell is an
    integer (an all-null column included), else text."""
    inferred = infer_column_types(bound, pass_through_columns(bound), TEXT_COLUMNS, empty_type="long")
    return {c: ("long" if t == "long" else "string") for c, t in inferred.items()}


def valid_deduplicated(typed: DataFrame) -> DataFrame:
    """Valid lines, latest valid line per (stock_id, date).

    Equivalent to filtering and then keeping the last line, but ranks valid
    lines first instead of filtering beneath the projection: a pushed-down
    filter would evaluate every parse expression twice per line.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("reason").isNotNull(), F.col(ORDER).desc())
    ranked = typed.withColumn("_rank", F.row_number().over(w))
    return ranked.where((F.col("_rank") == 1) & F.col("reason").isNull()).drop("_rank")


def clean_security_returns(
    raw: DataFrame,
    min_obs: int = MIN_OBS,
    pass_through: bool = True,
    types: dict[str, str] | None = None,
    sort: bool = True,
) -> DataFrame:
    """The clean panel: valid, unique stock returns of stocks with enough history.

    Columns are every input column in input order (``line_no`` and
    ``delivered`` excluded), sorted by stock_id, date.  With
    ``pass_through=False`` only the five core columns are produced, which
    skips the type-inference pass.  ``sort=False`` leaves out the final
    sort for panels that feed further joins or aggregates.
    """
    bound = bind_security(raw)
    if pass_through and types is None:
        types = panel_types(bound)
    typed = typed_lines(raw, types if pass_through else None)
    deduped = valid_deduplicated(typed)
    ranged = deduped.repartitionByRange("stock_id")
    kept = min_history(ranged, "stock_id", "stock_return", min_obs)
    if pass_through:
        order = [c for c in bound.columns if c not in METADATA]
    else:
        order = list(CORE)
    out = kept.select(*[F.col(f"`{c}`") for c in order])
    return sort_panel(out, KEY) if sort else out


def security_history_counts(raw: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """Per stock: deduplicated valid observations, date range and eligibility."""
    deduped = valid_deduplicated(typed_lines(raw))
    return deduped.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).withColumn("eligible", F.col("n_obs") >= min_obs)


def security_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Stock-dates with two or more valid lines, their winner and disagreement."""
    valid = typed_lines(raw).where(F.col("reason").isNull())
    return (
        valid.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.max(ORDER).alias("winner_line_no"),
            F.max_by("stock_return", ORDER).alias("winner_return"),
            F.count_distinct("stock_return").alias("n_returns"),
        )
        .where(F.col("n_lines") >= 2)
    )


def security_rejects(raw: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """Every line that does not reach the clean panel, with the first rule it fails.

    Winners are found with the same partial top-1 plan as the panel; each
    line then learns its fate by a join on its unique ``line_no``, so a hot
    stock or a key re-sent many times never lands in a single task.
    """
    typed = typed_lines(raw, keep_raw=("stock_id", "date", "stock_return"))
    winners = valid_deduplicated(typed).select("stock_id", ORDER)
    ranked = winners.withColumn(
        "_n_obs", F.count(F.lit(1)).over(Window.partitionBy("stock_id"))
    ).select(ORDER, (F.col("_n_obs") >= min_obs).alias("_eligible"))
    fate = typed.join(ranked, ORDER, "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_eligible").isNull(), "superseded")
        .when(~F.col("_eligible"), "short_history")
    )
    return fate.select(
        ORDER,
        reason.alias("reason"),
        F.col("raw_stock_id").alias("raw_permno"),
        F.col("raw_date").alias("raw_date"),
        F.col("raw_stock_return").alias("raw_return"),
    ).where(F.col("reason").isNotNull())


def security_panel_summary(panel: DataFrame) -> DataFrame:
    """One row: observations, distinct stocks and date range."""
    return panel_summary(panel, "date", "stock_id", None, "stocks")


def latest_security_snapshot(panel: DataFrame) -> DataFrame:
    """Each stock's most recent panel row."""
    return dedupe_keep_last(panel, ["stock_id"], "date")


def security_market_cap(panel: DataFrame) -> DataFrame:
    """Market value in thousands: absolute price times shares outstanding."""
    shares = F.col("ShrOut") if "ShrOut" in panel.columns else F.lit(None).cast("long")
    return panel.select(
        "stock_id", "date", "price", shares.alias("ShrOut"),
        (F.col("price") * shares).alias("market_cap"),
    )


def market_adjusted_returns(panel: DataFrame) -> DataFrame:
    """Stock return minus the market return delivered on the same line."""
    return panel.select(
        "stock_id", "date", "stock_return", "mkt_return",
        (F.col("stock_return") - F.col("mkt_return")).alias("excess_return"),
    )


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def stock_history_gaps(panel: DataFrame) -> DataFrame:
    """Per stock: calendar months between first and last row that have no row."""
    month = _month_index(F.col("date"))
    out = panel.groupBy("stock_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct(month).cast("long").alias("months_present"),
    )
    spanned = (_month_index(F.col("last_date")) - _month_index(F.col("first_date")) + 1).cast("long")
    return out.select(
        "stock_id", "first_date", "last_date", spanned.alias("months_spanned"), "months_present",
        (spanned - F.col("months_present")).alias("missing_months"),
    )


# Sample period and price floor of the optional size-and-period screen.
SCREEN_START = "1970-01-01"
SCREEN_END = "2024-12-31"
SCREEN_MIN_PRICE = 5.0


def screened_security_panel(
    panel: DataFrame, start: str = SCREEN_START, end: str = SCREEN_END, min_price: float = SCREEN_MIN_PRICE
) -> DataFrame:
    """Panel rows inside the sample period with a price of at least ``min_price``.

    The history rule is not re-applied after screening.
    """
    return panel.where(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & (F.col("price") >= F.lit(min_price))
    )


def stock_cross_section_stats(panel: DataFrame) -> DataFrame:
    """Per panel date: count, mean, sample standard deviation and positives."""
    finite = panel.where(finite_or_null(F.col("stock_return")).isNotNull())
    return daily_breadth(finite, "stock_return", "date", "n_stocks").select(
        "date", "n_stocks", "mean_return", "return_dispersion", "n_positive"
    )


def returns_with_rolling_stats(
    panel: DataFrame, short: int = 3, long: int = 12, carry: Sequence[str] = ()
) -> DataFrame:
    """Each panel row with the stock's trailing statistics over calendar months.

    The months in which any stock has a row are numbered in order.  A row's
    n-window holds its own return and, for each of the n - 1 positions before
    its month, the stock's return on its last date there; one missing or
    infinite return makes the statistic NULL.  A second date in a month is a
    row of its own that no later window sees.  ``carry`` names further columns to keep.
    """
    base = panel.select("stock_id", "date", "stock_return", *carry, month_start(F.col("date")).alias("_month"))
    rows = attach_positions(base, calendar(base, "_month"), "_month")
    in_order = Window.partitionBy("stock_id").orderBy("t", "date")  # the windows by t below need no other sort
    x = finite_or_null(F.col("stock_return"))
    is_last = ~F.lead("t").over(in_order).eqNullSafe(F.col("t"))
    rows = rows.withColumn("_x", x).withColumn("_last", F.when(is_last, x))

    def earlier(n: int) -> Window:
        return Window.partitionBy("stock_id").orderBy("t").rangeBetween(-(n - 1), -1)

    def complete(n: int, value: Column) -> Column:
        return F.when((F.count("_last").over(earlier(n)) == n - 1) & F.col("_x").isNotNull(), value)

    def mean(n: int) -> Column:
        return complete(n, (F.sum("_last").over(earlier(n)) + F.col("_x")) / n)

    # Squared deviations of the earlier returns, with the row's own merged in;
    # equal returns are compared directly, so that rounding leaves no volatility.
    w = earlier(long)
    own = F.col("_x") - F.avg("_last").over(w)
    squares = F.var_pop("_last").over(w) * (long - 1) + own * own * (long - 1) / long
    constant = (F.min("_last").over(w) == F.col("_x")) & (F.max("_last").over(w) == F.col("_x"))
    volatility = F.when(constant, F.lit(0.0)).otherwise(F.sqrt(squares / (long - 1)))
    return rows.select(
        "stock_id", "date", "stock_return", *carry,
        mean(short).alias("mean_3m"), mean(long).alias("mean_12m"), complete(long, volatility).alias("vol_12m"),
    ).withColumn("sharpe_12m", finite_ratio("mean_12m", "vol_12m"))


def stock_rolling_features(panel: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """Per stock and date: trailing means, volatility and Sharpe ratio over calendar months."""
    return returns_with_rolling_stats(panel, short, long).drop("stock_return")


def monthly_momentum(
    panel: DataFrame, lookback: int = 12, skip: int = 1, carry: Sequence[str] = ()
) -> DataFrame:
    """Per stock and calendar month: the last return, the next month's first and
    last return and the compounded return over the months ``m-lookback+1 .. m-skip``.

    Months are numbered ``year * 12 + month`` in ``month_index``.  ``carry`` names
    further columns of the month's last row to keep.
    """
    kept = [c for c in carry if c != "date"]
    base = panel.select("stock_id", "date", "stock_return", *kept, _month_index(F.col("date")).alias("month_index"))
    of_month = Window.partitionBy("stock_id", "month_index").orderBy(F.col("date").desc())
    whole = of_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = base.withColumn("_first", F.last("stock_return").over(whole))
    monthly = dedupe_keep_last(base, ["stock_id", "month_index"], "date")
    by_month = Window.partitionBy("stock_id").orderBy("month_index")
    following = by_month.rangeBetween(1, 1)
    w = by_month.rangeBetween(-(lookback - 1), -skip)
    growth = F.log1p(finite_or_null(F.col("stock_return")))
    return monthly.select(
        "stock_id", "month_index", "stock_return", *carry,
        F.max("_first").over(following).alias("next_return"),
        F.max("stock_return").over(following).alias("following_return"),
        F.when(F.count(growth).over(w) == lookback - skip, F.expm1(F.sum(growth).over(w))).alias("momentum"),
    )


def stock_momentum(panel: DataFrame, lookback: int = 12, skip: int = 1) -> DataFrame:
    """Per stock and date: compounded return over the calendar months
    ``m-lookback+1 .. m-skip`` before the row's month ``m`` (12-2 momentum).

    Each month contributes the stock's last panel row of that month.  The
    window needs a finite return in every one of its months; a month without
    a row breaks it.  The most recent ``skip`` months are left out to avoid
    short-term reversal.
    """
    base = panel.select("stock_id", "date", _month_index(F.col("date")).alias("month_index"))
    momentum = monthly_momentum(panel, lookback, skip).select("stock_id", "month_index", "momentum")
    return base.join(momentum, ["stock_id", "month_index"], "left").select("stock_id", "date", "momentum")


def with_next_return_and_momentum(panel: DataFrame, lookback: int = 12, skip: int = 1) -> DataFrame:
    """The panel with ``next_return`` as in ``next_month_return`` and ``momentum`` as in ``stock_momentum``.

    Both come from windows over a stock's rows in one order, so the panel is moved once
    and never joined with itself.
    """
    in_order = Window.partitionBy("stock_id").orderBy("month_index", "date")
    by_month = Window.partitionBy("stock_id").orderBy("month_index")
    is_last = ~F.lead("month_index").over(in_order).eqNullSafe(F.col("month_index"))
    rows = panel.withColumn("month_index", _month_index(F.col("date")))
    rows = rows.withColumn("_growth", F.when(is_last, F.log1p(finite_or_null(F.col("stock_return")))))
    w = by_month.rangeBetween(-(lookback - 1), -skip)
    return rows.select(
        *panel.columns,
        F.min(F.struct("date", "stock_return")).over(by_month.rangeBetween(1, 1))["stock_return"].alias("next_return"),
        F.when(F.count("_growth").over(w) == lookback - skip, F.expm1(F.sum("_growth").over(w))).alias("momentum"),
    )


def stock_long_term_risk(panel: DataFrame, months: int = 60) -> DataFrame:
    """Per stock and calendar month: mean, volatility and Sharpe ratio of the last ``months`` monthly returns.

    A month counts with the stock's last return in it.  Rows exist only where every
    month of the window holds a finite return; months without any stock are stepped over.
    """
    dated = panel.select("stock_id", "date", "stock_return", month_start(F.col("date")).alias("_month"))
    monthly = dedupe_keep_last(dated, ["stock_id", "_month"], "date")
    placed = attach_positions(monthly, calendar(monthly, "_month"), "_month")
    return long_window_stats(placed, ["stock_id"], "stock_return", months).where(F.col("mean").isNotNull()).select(
        "stock_id", "date", "mean", "volatility", "sharpe"
    )


def stock_regime_features(panel: DataFrame, short: int = 3, long: int = 12) -> DataFrame:
    """The eight regime features with stocks in the role of factors.

    Windows run over calendar months.  A stock's month is its last date in
    it, an infinite return counts as absent, and each month is reported at
    its latest panel date.
    """
    base = panel.select("stock_id", "date", "stock_return", month_start(F.col("date")).alias("_month"))
    monthly = dedupe_keep_last(base, ["stock_id", "_month"], "date").withColumn(
        "stock_return", finite_or_null(F.col("stock_return"))
    )
    features = regime_features(monthly, "stock_id", "stock_return", "_month", (), short, long)
    month_ends = base.groupBy("_month").agg(F.max("date").alias("date"))
    return features.join(month_ends, "_month").select("date", *FEATURE_COLUMNS)


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def next_month_return(panel: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each panel row with the stock's earliest return of the next calendar month.

    Implemented as an equi-join of the panel with its own first row per
    (stock, month) on the following month, so gaps are never bridged.
    ``carry`` names further panel columns to keep.
    """
    carry = [c for c in carry if c not in ("stock_id", "date", "stock_return")]
    base = panel.select("stock_id", "date", "stock_return", *carry)
    firsts = base.groupBy("stock_id", month_start(F.col("date")).alias("_month")).agg(
        F.min("date").alias("next_date"),
        F.min_by("stock_return", "date").alias("next_return"),
    )
    keyed = base.withColumn("_month", F.add_months(month_start(F.col("date")), 1))
    return keyed.join(firsts, ["stock_id", "_month"], "left").select(
        "stock_id", "date", "stock_return", "next_date", "next_return", *carry
    )


def monthly_coverage_report(raw: DataFrame, panel: DataFrame) -> DataFrame:
    """Per calendar month: raw lines, valid lines, clean rows and clean stocks."""
    typed = typed_lines(raw).where(F.col("date").isNotNull())
    lines = typed.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
    )
    clean = panel.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("stock_id").alias("clean_stocks"),
    )
    return lines.join(clean, "month", "left").select(
        "month", "raw_lines", "valid_lines",
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce("clean_stocks", F.lit(0)).cast("long").alias("clean_stocks"),
    )


# Relative standard deviation of the distinct-count sketch: about 1 in 50.
DISTINCT_RSD = 0.02


def security_distinct_approx(panel: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct stocks per calendar month from a HyperLogLog++ sketch."""
    return panel.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.approx_count_distinct("stock_id", rsd).cast("long").alias("n_stocks_est")
    )


# Sketch accuracy of the percentile estimates: rank error about n / 10000.
QUANTILE_ACCURACY = 10_000


def monthly_return_quantiles_approx(panel: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of finite returns per month."""
    finite = panel.where(finite_or_null(F.col("stock_return")).isNotNull())
    q = F.percentile_approx("stock_return", [0.01, 0.5, 0.99], accuracy)
    out = finite.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_returns"), q.alias("_q")
    )
    return out.select(
        "month", "n_returns",
        F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"),
    )


def change_events(lines: DataFrame, prior_flag: str | None = None) -> DataFrame:
    """Change events over valid lines (``stock_id, date, line_no, delivered,
    stock_return, price``) taken in ``line_no`` order per stock-date.

    Rows flagged by ``prior_flag`` are earlier winners that only serve as
    predecessors and raise no event themselves.  Predecessors come from
    :func:`~panelwright.operators.sequence.with_predecessor`, which stays
    balanced however many copies of one stock-date arrive.
    """
    flag = [prior_flag] if prior_flag else []
    base = lines.select("stock_id", "date", ORDER, "delivered", "stock_return", "price", *flag)
    prev = with_predecessor(base, KEY, ORDER, ["stock_return", "price"])
    changed = (
        F.col("prev_line_no").isNull()
        | ~F.col("prev_stock_return").eqNullSafe(F.col("stock_return"))
        | ~F.col("prev_price").eqNullSafe(F.col("price"))
    )
    if prior_flag:
        changed = changed & ~F.col(prior_flag)
    return prev.where(changed).select(
        "stock_id", "date", ORDER, "delivered",
        F.col("prev_stock_return").alias("old_return"), F.col("stock_return").alias("new_return"),
        F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
    )


def security_return_changes(raw: DataFrame) -> DataFrame:
    """Change feed of the winning return and price per stock-date.

    A valid line raises an event when its (return, price) differs from the
    current winner's; an identical re-send changes nothing, so the current
    winner always carries the previous valid line's values.
    """
    valid = typed_lines(raw).where(F.col("reason").isNull())
    return change_events(valid.select("stock_id", "date", ORDER, "delivered", "stock_return", "price"))
