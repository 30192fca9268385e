"""Annual accounting statements: raw wide lines -> clean firm x date panel.

Stages of ``clean_fundamentals``:

1. every header becomes its match key, then the identifier aliases apply;
2. the date is read day first; identifiers keep their text, stripped;
3. lines without a date or with a blank / 'nan' cusip are dropped;
4. every other column is coerced by the number rule (text columns become
   wholly missing);
5. the missing share of each candidate item is profiled over the remaining
   lines -- before deduplication -- and items more than 80% missing are
   dropped (a kept item can therefore be all NULL in the output);
6. the latest line per (cusip, date) is kept, whole;
7. identifiers, then kept items in input order, sorted by cusip, date.

The profile is one aggregate over all items; only one value per column
returns to the driver.  Deduplication uses the partial top-1 plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.headers import FUNDAMENTALS_ALIASES, FUNDAMENTALS_REQUIRED, bind_headers, require_columns
from panelwright.functions.parse import clean_text_id, coerce_date_dayfirst, coerce_numeric, is_blank_id
from panelwright.operators.panel import dedupe_keep_last, drop_blank_id, drop_incomplete, sort_panel
from panelwright.operators.profile import drop_sparse_columns, missing_share, missing_share_by
from panelwright.operators.sequence import with_predecessor
from panelwright.operators.summary import panel_summary

ORDER = "line_no"
METADATA = ("line_no", "delivered")
IDENTIFIERS = ("cusip", "date", "ticker", "company_name", "gvkey")
KEY = ("cusip", "date")
MAX_MISSING_SHARE = 0.8


def bind_fundamentals(raw: DataFrame) -> DataFrame:
    """Headers as match keys with identifier aliases; checks cusip and date."""
    bound = bind_headers(raw, FUNDAMENTALS_ALIASES, "key", keep=[c for c in METADATA if c in raw.columns])
    require_columns(bound, FUNDAMENTALS_REQUIRED)
    return bound


def candidate_columns(bound: DataFrame) -> list[str]:
    """Every column that is neither an identifier nor line metadata."""
    return [c for c in bound.columns if c not in IDENTIFIERS and c not in METADATA]


def coerce_features(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Apply the number rule to every column but ``ids`` (text columns become all NULL)."""
    ids = set(ids)
    return df.select(*[F.col(f"`{c}`") if c in ids else coerce_numeric(c).alias(c) for c in df.columns])


def select_ids_and_features(df: DataFrame, ids: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The identifiers that exist, in ``ids`` order, then ``features`` in order."""
    present = [c for c in ids if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in [*present, *features]])


def typed_statements(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line: identifiers cleaned, date parsed, candidates as doubles.

    ``keep`` names raw bound columns to carry as ``raw_<name>``.
    """
    bound = bind_fundamentals(raw)
    meta = [F.col(c) for c in METADATA if c in bound.columns]
    ids = [
        (clean_text_id(c) if c != "date" else coerce_date_dayfirst("date")).alias(c)
        for c in IDENTIFIERS
        if c in bound.columns
    ]
    items = [F.col(f"`{c}`") for c in candidate_columns(bound)]
    raws = [F.col(f"`{c}`").alias(f"raw_{c}") for c in keep]
    return coerce_features(bound.select(*meta, *ids, *items, *raws), [*METADATA, *IDENTIFIERS, *[f"raw_{c}" for c in keep]])


def fundamentals_typed(raw: DataFrame) -> DataFrame:
    """Every raw statement line, typed, before any filter."""
    typed = typed_statements(raw)
    return typed.drop("delivered")


def valid_statements(typed: DataFrame) -> DataFrame:
    """Lines with a readable date and a usable cusip."""
    return drop_blank_id(drop_incomplete(typed, ["date"]), "cusip")


def missing_profile(valid: DataFrame, items: Sequence[str], max_missing_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """``column_name, missing_share, kept`` for every candidate item."""
    shares = missing_share(valid, items)
    return shares.withColumn(
        "kept", F.coalesce(F.col("missing_share") <= F.lit(max_missing_share), F.lit(False))
    )


def kept_items(profile: DataFrame, items: Sequence[str]) -> list[str]:
    """Items the sparsity rule keeps, in input order (a schema-sized collect)."""
    kept = {r["column_name"] for r in profile.where("kept").select("column_name").collect()}
    return [c for c in items if c in kept]


def clean_fundamentals_with_items(
    raw: DataFrame, max_missing_share: float = MAX_MISSING_SHARE
) -> tuple[DataFrame, list[str]]:
    """The clean panel (unsorted, for further joins) and the list of kept items."""
    bound = bind_fundamentals(raw)
    items = candidate_columns(bound)
    valid = valid_statements(typed_statements(raw))
    ids = [c for c in IDENTIFIERS if c in bound.columns]
    dense = drop_sparse_columns(valid, items, [ORDER, *ids], max_missing_share)
    kept = dense.columns[1 + len(ids) :]
    deduped = dedupe_keep_last(dense, KEY, ORDER)
    return select_ids_and_features(deduped, IDENTIFIERS, kept), kept


def clean_fundamentals(raw: DataFrame, max_missing_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """Unique firm-date rows with identifiers and the items that are not too sparse, sorted."""
    return sort_panel(clean_fundamentals_with_items(raw, max_missing_share)[0], KEY)


def fundamentals_missing_profile(raw: DataFrame, max_missing_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """Missing share of every candidate column over valid lines, and the keep decision."""
    bound = bind_fundamentals(raw)
    valid = valid_statements(typed_statements(raw))
    return missing_profile(valid, candidate_columns(bound), max_missing_share)


def fundamentals_missing_by_year(raw: DataFrame) -> DataFrame:
    """Missing share of every candidate column per statement year."""
    bound = bind_fundamentals(raw)
    valid = valid_statements(typed_statements(raw)).withColumn("year", F.year("date"))
    return missing_share_by(valid, candidate_columns(bound), ["year"]).select(
        "column_name", F.col("year").cast("int").alias("year"), "lines", "missing_share"
    )


def fundamentals_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Firm-dates with two or more valid lines, the winner and the formats involved."""
    bound = bind_fundamentals(raw)
    fmt = F.col("raw_indfmt") if "indfmt" in bound.columns else F.lit(None).cast("string")
    valid = valid_statements(typed_statements(raw, keep=[c for c in ("indfmt",) if c in bound.columns]))
    at = F.col("at") if "at" in valid.columns else F.lit(None).cast("double")
    return (
        valid.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.max(ORDER).alias("winner_line_no"),
            F.count_distinct(fmt).alias("n_formats"),
            F.max_by(at, ORDER).alias("winner_at"),
        )
        .where(F.col("n_lines") >= 2)
    )


def fundamentals_panel_summary(panel: DataFrame, n_items: int) -> DataFrame:
    """One row: rows, distinct cusips, date range and kept item count."""
    return panel_summary(panel, "date", "cusip", n_items, "firms")


def latest_fundamentals(panel: DataFrame) -> DataFrame:
    """Each firm's most recent clean statement."""
    return dedupe_keep_last(panel, ["cusip"], "date")


def fundamentals_rejects(raw: DataFrame) -> DataFrame:
    """Every statement line left out of the clean table, with its reason.

    Winners come from the partial top-1 plan; lines learn their fate by a
    join on their unique ``line_no``.
    """
    typed = typed_statements(raw, keep=["cusip", "date"])
    reason0 = F.when(F.col("date").isNull(), "missing_date").when(is_blank_id(F.col("cusip")), "missing_cusip")
    lines = typed.select(ORDER, "cusip", "date", "raw_cusip", "raw_date", reason0.alias("reason"))
    winners = dedupe_keep_last(lines.where(F.col("reason").isNull()), KEY, ORDER).select(
        ORDER, F.lit(True).alias("_winner")
    )
    fate = lines.join(winners, ORDER, "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_winner").isNull(), "superseded"))
    return fate.select(ORDER, reason.alias("reason"), "raw_cusip", "raw_date").where(F.col("reason").isNotNull())


def fundamentals_restatements(raw: DataFrame, items: Sequence[str] | None = None) -> DataFrame:
    """Later lines that change any kept item of a firm-date, with the count changed.

    A line equal to the current row on every kept item changes nothing, so
    the current row always carries the previous line's values; the previous
    line number reported is that of the last line that did change it (or
    of the first line).  Both lookups use the skew-balanced predecessor
    join, so a firm-date delivered many times is never sorted in one task.
    """
    bound = bind_fundamentals(raw)
    if items is None:
        items = clean_fundamentals_with_items(raw)[1]
    items = list(items)
    keep = [c for c in ("indfmt",) if c in bound.columns]
    valid = valid_statements(typed_statements(raw, keep=keep)).select(
        *KEY, ORDER,
        (F.col("raw_indfmt") if keep else F.lit(None).cast("string")).alias("indfmt"),
        *[F.col(f"`{c}`").alias(f"_i{i}") for i, c in enumerate(items)],
    )
    item_cols = [f"_i{i}" for i in range(len(items))]
    prev = with_predecessor(valid, KEY, ORDER, item_cols)
    n_changed = sum(
        (F.when(F.col(c).eqNullSafe(F.col(f"prev_{c}")), 0).otherwise(1) for c in item_cols), F.lit(0)
    ).cast("long")
    current = prev.select(
        *KEY, ORDER, "indfmt", n_changed.alias("n_changed"), F.col("prev_line_no").isNull().alias("_first")
    ).where(F.col("_first") | (F.col("n_changed") > 0))
    return (
        with_predecessor(current, KEY, ORDER, [])
        .where(~F.col("_first"))
        .select(*KEY, ORDER, "prev_line_no", "indfmt", "n_changed")
    )
