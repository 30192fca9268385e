"""Monthly return forecasts from ranked characteristics, and the portfolios they lead to.

Each month a ridge regression is fitted to the rows of the months before it.  All it
needs of a month are the sums of products of its features and targets, so a window of
120 months is a window over a table with one row per month.  The panel is read once
to sum and once to forecast, however many months are fitted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null
from panelwright.plans.features import CHARACTERISTICS, characteristic_values, with_centred_ranks

#: Months of training rows before a forecast, and the first month with a forecast.
TRAIN_MONTHS, FIRST_FORECAST = 120, "2000-01-01"


def return_targets(panel: DataFrame, fundamentals: DataFrame, items: Sequence[str]) -> DataFrame:
    """Ranked characteristics per stock and month, with ``month_index``, ``target`` and ``following_return``.

    The target is the rank of the next month's first return among the month's stocks,
    NULL where that return is missing or infinite.  ``following_return`` is the next
    month's last return, which a position held over that month earns.  Both come from
    the windows that make the characteristics, so the panel is not joined with itself.
    """
    values = characteristic_values(panel, fundamentals, items, keep=["next_return", "following_return"])
    target = F.round(finite_or_null(F.col("next_return")), 10)
    rows = values.select(
        "stock_id", "date", (F.year("date") * 12 + F.month("date")).alias("month_index"), *CHARACTERISTICS,
        target.alias("target"), target.isNotNull().alias("_known"), "following_return",
    )
    ranked = with_centred_ranks(rows, [*CHARACTERISTICS, "target"], "month_index")
    return ranked.withColumn("target", F.when(F.col("_known"), F.col("target"))).drop("_known")


def monthly_coefficients(
    rows: DataFrame, features: Sequence[str], train_months: int = TRAIN_MONTHS, penalty: float = 1.0
) -> DataFrame:
    """Per ``month_index`` of ``rows``: the ``coefficients`` learned from the months before, intercept first.

    They minimise the squared errors plus ``penalty`` times the squared slopes; the
    intercept is free.  Months without training rows are left out.
    """
    size = len(features) + 1
    terms = [F.lit(1.0), *[F.col(f"`{c}`") for c in features], F.col("target")]
    pairs = [pair for pair in combinations_with_replacement(range(size + 1), 2) if pair != (size, size)]
    known = F.col("target").isNotNull()
    sums = rows.groupBy("month_index").agg(*[F.sum(F.when(known, terms[i] * terms[j])).alias(f"s{i}_{j}") for i, j in pairs])
    before = Window.orderBy("month_index").rangeBetween(-train_months, -1)
    window = sums.select("month_index", F.array(*[F.sum(f"s{i}_{j}").over(before) for i, j in pairs]).alias("sums"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["sums"].flatten().to_numpy().reshape(-1, len(pairs))
            products = np.zeros((len(values), size + 1, size + 1))
            for place, (i, j) in enumerate(pairs):
                products[:, i, j] = products[:, j, i] = values[:, place]
            left = products[:, :size, :size] + penalty * np.diag([0.0] + [1.0] * (size - 1))
            found = np.linalg.solve(left, products[:, :size, size:])[..., 0]
            yield pa.RecordBatch.from_arrays([batch["month_index"], pa.array(list(found), pa.list_(pa.float64()))], ["month_index", "coefficients"])

    return window.where(F.col("sums")[0] > 0).mapInArrow(solve, "month_index int, coefficients array<double>")


def return_forecasts(
    rows: DataFrame, features: Sequence[str] = CHARACTERISTICS, train_months: int = TRAIN_MONTHS, start: str = FIRST_FORECAST
) -> DataFrame:
    """Per stock and month from ``start`` on: ``forecast``, rounded to 10 decimals, and ``following_return``.

    Months without training rows have no forecasts.
    """
    fitted = monthly_coefficients(rows, features, train_months)
    value = F.col("coefficients")[0] + sum(F.col("coefficients")[i] * F.col(f"`{c}`") for i, c in enumerate(features, 1))
    return rows.where(F.col("date") >= F.lit(start).cast("date")).join(fitted, "month_index").select(
        "stock_id", "month_index", "date", F.round(value, 10).alias("forecast"), "following_return"
    )
