"""Rolling classifier of high next-month returns, and its out-of-sample scores.

The model is a Gaussian naive Bayes over a handful of stock and market
features.  Its parameters are sums -- per month, class and feature: count,
sum and sum of squares -- so training on a trailing 120-month window is a
window sum over a table with one row per (month, class, feature).  There is
no driver loop of fits: one aggregate pass over the panel, one small
window, and one join of the per-month parameters (a table bounded by the
calendar, broadcast after a size check) back onto the rows to score.

Nothing from the future reaches a prediction.  The rows hold returns as first
delivered, with the statement and the history known at that time.  A return
that arrives more than ``DELIVERY_MONTHS`` after its month is neither learned
from nor scored.  The label of month ``m`` is therefore known by the end of month
``m + 1 + DELIVERY_MONTHS``, and month ``m`` trains only models for months after
that.  A row is "high" when its next-month return is above the month's
cross-sectional median (estimated with a quantile sketch).

Market conditions are the same for all stocks of a month, so on their own they
can't tell the stocks apart; they enter as multipliers of the stock's own returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null, finite_ratio
from panelwright.plans import factors as FR
from panelwright.plans import linked as LK
from panelwright.plans import securities as SC
from panelwright.plans.point_in_time import first_deliveries, with_known_statements
from panelwright.sources.workspace import materialize

TRAIN_MONTHS = 120
TEST_START = "2000-01-01"
# Months after its own in which a return must have arrived.
DELIVERY_MONTHS = 1
THRESHOLDS = (0.50, 0.55, 0.60, 0.65)
# Smallest variance used for a feature, so a constant feature cannot divide by zero.
VARIANCE_FLOOR = 1e-12
# Larger values count as these: a few returns delivered in percent, or firms almost
# without assets, would otherwise make up most of a feature's variance.
MOST_RETURN, MOST_MOMENTUM, MOST_RATIO = 0.5, 2.0, 2.0
PARAM_BROADCAST_LIMIT = 100_000


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def model_dataset(securities: DataFrame, fundamentals: DataFrame, factors: DataFrame) -> DataFrame:
    """Stock-months with target, momentum, statement items and market conditions, as known at the time.

    Momentum leaves out the two latest months, which may not have arrived yet.
    Factor lines carry no delivery time: their first copy counts, one date later.
    Target and momentum are taken while the rows are still dealt by stock, before they
    are dealt by firm for the statements.
    """
    in_time = _month_number(F.col("known_at")) - _month_number(F.col("date")) <= DELIVERY_MONTHS
    panel = SC.with_next_return_and_momentum(first_deliveries(securities).where(in_time), skip=2)
    known = with_known_statements(panel.drop("n_history"), fundamentals, items=["ni", "at", "lt"])
    first_copies = factors.withColumn(FR.ORDER, -F.col(FR.ORDER))
    market = FR.factor_regime_features_lagged(materialize(FR.factor_returns_clean(first_copies)))
    return LK.returns_with_regime(known, market, ["next_return", "ni", "at", "lt", "momentum"])


def model_features(dataset: DataFrame) -> dict[str, Column]:
    """Feature name -> expression over the stock-month dataset."""
    cols = set(dataset.columns)

    def col(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast("double")

    def bounded(value: Column, limit: float) -> Column:
        return F.when(value.isNotNull(), F.greatest(F.lit(-limit), F.least(F.lit(limit), value)))

    stock_return = bounded(finite_or_null(col("stock_return")), MOST_RETURN)
    momentum = bounded(finite_or_null(col("momentum")), MOST_MOMENTUM)
    return {
        "stock_return": stock_return,
        "momentum": momentum,
        "return_on_assets": bounded(finite_ratio(col("ni"), col("at")), MOST_RATIO),
        "leverage": bounded(finite_ratio(col("lt"), col("at")), MOST_RATIO),
        "return_in_trend": stock_return * col("factor_mean_return_3m"),
        "momentum_in_trend": momentum * col("factor_mean_return_12m"),
    }


def labelled_rows(dataset: DataFrame) -> DataFrame:
    """Rows with features, month index and the high / not-high label (NULL if unknown)."""
    feats = model_features(dataset)
    rows = dataset.select(
        "stock_id", "date", "next_return",
        F.trunc("date", "month").alias("month"),
        _month_number(F.col("date")).alias("month_index"),
        *[expr.alias(name) for name, expr in feats.items()],
    )
    medians = rows.where(F.col("next_return").isNotNull()).groupBy("month_index").agg(
        F.percentile_approx("next_return", 0.5, 10_000).alias("_median")
    )
    medians = materialize(medians)
    side = F.broadcast(medians) if medians.count() <= PARAM_BROADCAST_LIMIT else medians
    return rows.join(side, "month_index", "left").withColumn(
        "high", F.when(F.col("next_return").isNotNull(), F.col("next_return") > F.col("_median"))
    ).drop("_median")


def monthly_sums(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per (month, class): row count and, per feature, count, sum and sum of squares."""
    known = rows.where(F.col("high").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        x = F.col(f)
        aggs += [F.count(x).alias(f"{f}__n"), F.sum(x).alias(f"{f}__s"), F.sum(x * x).alias(f"{f}__q")]
    return known.groupBy("month_index", "high").agg(*aggs)


def rolling_parameters(sums: DataFrame, features: Sequence[str], train_months: int = TRAIN_MONTHS) -> DataFrame:
    """Per scored month: class log-priors and per-feature means and variances.

    The training window for a month is the latest ``train_months`` months whose
    labels had all arrived before it.
    """
    latest = 2 + DELIVERY_MONTHS
    months = sums.select("month_index").distinct()
    lo, hi = months.agg(F.min("month_index"), F.max("month_index")).first()
    if lo is None:
        lo, hi = 0, -latest - train_months  # no months
    grid = sums.sparkSession.range(lo, hi + latest + train_months).withColumnRenamed("id", "month_index")
    w = Window.orderBy("month_index").rangeBetween(1 - latest - train_months, -latest)
    cols = ["n", *[f"{f}__{k}" for f in features for k in ("n", "s", "q")]]
    per_class = {}
    for label, name in ((True, "h"), (False, "l")):
        part = sums.where(F.col("high") == label).select("month_index", *cols)
        full = grid.join(part, "month_index", "left")
        per_class[name] = full.select(
            "month_index", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(f"{name}_{c}") for c in cols]
        )
    params = per_class["h"].join(per_class["l"], "month_index")
    total = F.col("h_n") + F.col("l_n")
    out = [
        "month_index",
        F.when(F.col("h_n") > 0, F.log(F.col("h_n") / total)).alias("h_prior"),
        F.when(F.col("l_n") > 0, F.log(F.col("l_n") / total)).alias("l_prior"),
    ]
    for name in ("h", "l"):
        for f in features:
            n, s, q = (F.col(f"{name}_{f}__{k}") for k in ("n", "s", "q"))
            mean = s / n
            var = F.greatest((q - n * mean * mean) / (n - 1), F.lit(VARIANCE_FLOOR))
            out += [
                F.when(n >= 2, mean).alias(f"{name}_{f}_mu"),
                F.when(n >= 2, var).alias(f"{name}_{f}_var"),
            ]
    return params.select(*out)


def _log_variances(features: Sequence[str]) -> dict[str, Column]:
    """The part of each feature's log density that is the same for all rows of a month."""
    return {
        f"{name}_{f}_log": F.log(2 * F.lit(3.141592653589793) * F.col(f"{name}_{f}_var")) for name in ("h", "l") for f in features
    }


def _log_likelihood(name: str, features: Sequence[str]) -> Column:
    total = F.col(f"{name}_prior")
    for f in features:
        x, mu, var = F.col(f), F.col(f"{name}_{f}_mu"), F.col(f"{name}_{f}_var")
        term = -0.5 * (F.col(f"{name}_{f}_log") + (x - mu) * (x - mu) / var)
        usable = x.isNotNull() & F.col(f"h_{f}_mu").isNotNull() & F.col(f"l_{f}_mu").isNotNull()
        total = total + F.when(usable, term).otherwise(F.lit(0.0))
    return total


def rolling_return_classifier(
    dataset: DataFrame, train_months: int = TRAIN_MONTHS, test_start: str = TEST_START
) -> DataFrame:
    """Probability of a high next-month return for each stock-month from ``test_start``."""
    features = list(model_features(dataset))
    rows = materialize(labelled_rows(dataset))
    sums = materialize(monthly_sums(rows, features))
    params = materialize(rolling_parameters(sums, features, train_months).withColumns(_log_variances(features)))
    side = F.broadcast(params) if params.count() <= PARAM_BROADCAST_LIMIT else params
    start = F.lit(test_start).cast("date")
    scored = rows.where(F.col("date") >= start).join(side, "month_index", "left")
    diff = _log_likelihood("h", features) - _log_likelihood("l", features)
    prob = F.when(F.col("h_prior").isNotNull() & F.col("l_prior").isNotNull(), 1 / (1 + F.exp(-diff)))
    return scored.select("stock_id", "date", prob.alias("prob_high"), "high", "next_return")


def prediction_metrics(predictions: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Per confidence threshold: signals, coverage, hit rate and mean next return.

    A signal is a prediction with ``prob_high`` at or above the threshold;
    only rows whose label is known are scored, and the mean next return
    covers finite returns.  Missing probabilities are left out by the aggregates: a
    filter would work out every probability twice.
    """
    known = predictions.where(F.col("high").isNotNull())
    scored = F.when(F.col("prob_high").isNotNull(), F.col("high").cast("double"))
    aggs = [F.count("prob_high").alias("n_scored"), F.avg(scored).alias("base_rate")]
    for i, t in enumerate(thresholds):
        sig = F.col("prob_high") >= F.lit(t)
        aggs += [
            F.count_if(sig).alias(f"n{i}"),
            F.count_if(sig & F.col("high")).alias(f"h{i}"),
            F.avg(F.when(sig, finite_or_null(F.col("next_return")))).alias(f"r{i}"),
        ]
    one = known.agg(*aggs)
    stack = ", ".join(f"CAST({t} AS DOUBLE), n{i}, h{i}, r{i}" for i, t in enumerate(thresholds))
    long = one.selectExpr(
        "n_scored", "base_rate", f"stack({len(thresholds)}, {stack}) as (threshold, n_signals, n_hits, mean_next_return)"
    )
    return long.select(
        "threshold",
        F.col("n_scored").cast("long").alias("n_scored"),
        F.col("n_signals").cast("long").alias("n_signals"),
        F.try_divide(F.col("n_signals"), F.col("n_scored")).cast("double").alias("coverage"),
        F.try_divide(F.col("n_hits"), F.col("n_signals")).cast("double").alias("hit_rate"),
        "base_rate",
        "mean_next_return",
    )
