"""Stocks whose returns move together.

Every stock is compared with every other one, so the work grows with the square of
the number of stocks, not with the rows of the panel.  Stocks are ordered by the
months they span and dealt into parts.  A task compares two parts, block by block,
over the months that both blocks have, and parts that never meet are not compared.
Matrix products in single precision leave out pairs that can't be among the best;
the correlations of all others are computed from the values themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import finite_or_null
from panelwright.operators.panel import dedupe_keep_last
from panelwright.operators.sequence import with_global_index
from panelwright.sources.workspace import materialize

PEERS, MIN_COMMON_MONTHS = 10, 24

#: Stocks in a block, whose products are held at once.
BLOCK_SIZE = 1024

#: Most stocks in a part, which bounds a task's memory, and how many parts there are at least if they fill a block.
PART_SIZE, LEAST_PARTS = 32_768, 16

#: Stocks are ordered by first month in steps of this many months, then by last month.
SPAN_STEP = 24

#: Where less than this share of the squares is left after taking out the mean, single
#: precision says nothing, nor do squares below ``TINY``; elsewhere it is less than
#: ``SLACK`` away from the correlation.
CANCELLED, TINY, SLACK = 0.05, 1e-25, 0.01


def monthly_excess_returns(adjusted: DataFrame) -> DataFrame:
    """``stock_id``, ``month`` and ``value``: the finite excess return on a stock's last date of each month."""
    rows = adjusted.select("stock_id", "date", "excess_return", (F.year("date") * 12 + F.month("date")).alias("month"))
    last = dedupe_keep_last(rows, ["stock_id", "month"], "date")
    return last.select("stock_id", "month", finite_or_null(F.col("excess_return")).alias("value")).where("value IS NOT NULL")


class _Block:
    """Stocks with their values and presence per month; values are taken relative to the median."""

    def __init__(self, rows: pa.Table, peers: int):
        self.ids = rows["stock_id"].to_numpy()
        sizes = pc.list_value_length(rows["months"]).to_numpy()
        months = rows["months"].combine_chunks().flatten().to_numpy()
        self.first, self.last = int(months.min()), int(months.max())
        shape = (len(rows), self.last - self.first + 1)
        self.values, self.present = np.zeros(shape), np.zeros(shape, np.float32)
        for i, (end, series) in enumerate(zip(np.cumsum(sizes), rows["values"])):
            place, series = months[end - sizes[i] : end] - self.first, series.values.to_numpy()
            series = series - np.median(series)
            self.values[i, place], self.present[i, place] = series / (np.abs(series).max() or 1.0), 1.0
        self.single = self.values.astype(np.float32)
        self.best = np.full((len(rows), peers), -np.inf)  # the highest correlations so far, ascending
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, row: np.ndarray, peer: np.ndarray, n: np.ndarray, found: np.ndarray) -> None:
        """Take in correlations and keep those that are among the best so far."""
        rounded = np.round(found, 10)
        keep = rounded >= self.best[row, 0]
        row, peer, n, found, rounded = (c[keep] for c in (row, peer, n, found, rounded))
        order = np.lexsort((-rounded, row))
        starts = np.searchsorted(row[order], row[order])
        place = np.arange(len(row)) - starts
        top = place < self.best.shape[1]
        new = np.full_like(self.best, -np.inf)
        new[row[order][top], place[top]] = rounded[order][top]
        self.best = np.sort(np.hstack([self.best, new]), axis=1)[:, self.best.shape[1] :]
        self.found.append((row, peer, n, found, rounded))

    def result(self) -> pa.Table:
        """The best peers of each stock; equal correlations go to the smaller id."""
        columns = [np.concatenate(c) for c in zip(*self.found)] if self.found else [np.zeros(0, t) for t in (int, int, int, float, float)]
        order = np.lexsort((columns[1], -columns[4], columns[0]))
        row, peer, n, found, rounded = (c[order] for c in columns)
        top = np.arange(len(row)) - np.searchsorted(row, row) < self.best.shape[1]
        return pa.table({
            "stock_id": self.ids[row[top]], "peer_id": peer[top], "n_months": n[top].astype(np.int64),
            "correlation": found[top], "rounded": rounded[top],
        })


def _direct(x: np.ndarray, y: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``x`` with that of ``y`` over common months; NaN if one is constant there."""
    n = common.sum(axis=1)
    centred, flat = [], np.zeros(len(x), bool)
    for side in (x, y):
        mean = np.einsum("ij,ij->i", side, common) / n
        rest = (side - mean[:, None]) * common
        squares = np.einsum("ij,ij->i", rest, rest)
        close = np.flatnonzero(squares <= 1e-20 * n * mean**2)  # perhaps nothing but rounding
        inside = common[close] > 0
        flat[close] |= np.where(inside, side[close], np.inf).min(axis=1) == np.where(inside, side[close], -np.inf).max(axis=1)
        centred.append((rest, np.sqrt(squares)))
    (dx, length_x), (dy, length_y) = centred
    flat |= (length_x == 0) | (length_y == 0)
    return np.where(flat, np.nan, np.einsum("ij,ij->i", dx, dy) / np.where(flat, 1, length_x) / np.where(flat, 1, length_y))


def _least(near: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Per row of estimates: what a correlation must reach to be among the best."""
    keep = best.shape[1]
    if near.shape[1] < keep or np.isfinite(best[:, 0]).all():
        return best[:, 0]
    return np.maximum(best[:, 0], np.partition(near, -keep, axis=1)[:, -keep] - SLACK)


def compare_blocks(a: _Block, b: _Block, least: int) -> None:
    """Add the pairs of two blocks, or of one block with itself, to the best peers of both.

    A pair counts with ``least`` common months in which neither stock is constant.
    """
    first, last = max(a.first, b.first), min(a.last, b.last)
    if last - first + 1 < least:
        return
    in_a, in_b = slice(first - a.first, last - a.first + 1), slice(first - b.first, last - b.first + 1)
    x, here, y, there = a.single[:, in_a], a.present[:, in_a], b.single[:, in_b].T, b.present[:, in_b].T
    n = here @ there
    counts = n >= least
    if a is b:
        counts = np.triu(counts, 1)
    if not counts.any():
        return
    months = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x @ there, here @ y, x**2 @ there, here @ y**2
    rest_x, rest_y = square_x - sum_x**2 / months, square_y - sum_y**2 / months
    sure = (rest_x > np.maximum(CANCELLED * square_x, TINY)) & (rest_y > np.maximum(CANCELLED * square_y, TINY))
    near = x @ y - sum_x * sum_y / months
    for rest in (rest_x, rest_y):
        near /= np.sqrt(np.where(sure, rest, 1))
    estimate = np.where(counts & sure, near, -np.inf)
    if a is b:
        both = np.maximum(estimate, estimate.T)
        least_a = least_b = _least(both, a.best)
    else:
        least_a, least_b = _least(estimate, a.best), _least(estimate.T, b.best)
    needed = np.minimum(least_a[:, None], least_b[None, :]) - SLACK
    i, j = np.nonzero(counts & (~sure | (near >= needed)))
    found = np.empty(len(i))
    for start in range(0, len(i), 512):
        p, q = i[start : start + 512], j[start : start + 512]
        common = (a.present[p, in_a] * b.present[q, in_b]).astype(float)
        found[start : start + 512] = _direct(a.values[p, in_a], b.values[q, in_b], common)
    known = ~np.isnan(found)
    i, j, found = i[known], j[known], np.clip(found[known], -1.0, 1.0)
    common = n[i, j]
    if a is b:
        a.add(np.r_[i, j], a.ids[np.r_[j, i]], np.r_[common, common], np.r_[found, found])
    else:
        a.add(i, b.ids[j], common, found)
        b.add(j, a.ids[i], common, found)


def return_peers(returns: DataFrame, peers: int = PEERS, min_common: int = MIN_COMMON_MONTHS) -> DataFrame:
    """For each stock, the others with the most similar monthly returns.

    ``returns`` holds ``stock_id``, ``month`` and a finite ``value``, once per stock and
    month.  Two stocks count with at least ``min_common`` common months in which
    neither is constant.  Equal correlations, to 10 decimals, go to the smaller id.
    """
    ordered = F.sort_array(F.collect_list(F.struct("month", "value")))
    series = returns.groupBy("stock_id").agg(ordered.alias("cells")).where(F.size("cells") >= min_common).select(
        "stock_id", F.col("cells.month").alias("months"), F.col("cells.value").alias("values"),
        F.floor(F.element_at("cells.month", 1) / SPAN_STEP).alias("start"), F.element_at("cells.month", -1).alias("end"),
    )
    placed = with_global_index(series, ["start", "end"], "stock_id", "place")
    stocks = placed.count()
    parts = max(-(-stocks // PART_SIZE), min(LEAST_PARTS, -(-stocks // BLOCK_SIZE)), 1)
    own = placed.select(F.floor(F.col("place") * parts / max(stocks, 1)).alias("part"), "place", "stock_id", "months", "values")
    spans = own.groupBy("part").agg(F.min(F.col("months")[0]).alias("first"), F.max(F.element_at("months", -1)).alias("last"))
    spans = materialize(spans)
    low, high = (spans.select(*[F.col(c).alias(f"{c}_{side}") for c in spans.columns]) for side in ("low", "high"))
    meet = F.least("last_low", "last_high") - F.greatest("first_low", "first_high") + 1 >= min_common
    pairs = low.join(F.broadcast(high), (F.col("part_low") <= F.col("part_high")) & meet).select(
        F.col("part_low").alias("low"), F.col("part_high").alias("high"),
        F.explode(F.array_distinct(F.array("part_low", "part_high"))).alias("part"),
    )
    dealt = own.join(F.broadcast(pairs), "part")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        rows = rows.sort_by("place")

        def blocks(part: int) -> list[_Block]:
            stocks = rows.filter(pc.equal(rows["part"], part))
            return [_Block(stocks.slice(i, BLOCK_SIZE), peers) for i in range(0, len(stocks), BLOCK_SIZE)]

        left = blocks(low)
        right = left if low == high else blocks(high)
        for i, a in enumerate(left):
            for b in right[i:] if low == high else right:
                compare_blocks(a, b, min_common)
        return pa.concat_tables([block.result() for block in (left if low == high else left + right)])

    best = dealt.groupBy("low", "high").applyInArrow(
        compare, "stock_id bigint, peer_id bigint, n_months bigint, correlation double, rounded double"
    )
    rank = F.row_number().over(Window.partitionBy("stock_id").orderBy(F.desc("rounded"), "peer_id"))
    return best.withColumn("peer_rank", rank.cast("long")).where(F.col("peer_rank") <= peers).select(
        "stock_id", "peer_rank", "peer_id", "n_months", "correlation"
    )
