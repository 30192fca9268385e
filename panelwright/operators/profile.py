"""Column profiles: missing shares, sparse-column screens and type inference.

Each profile is one aggregate pass over the data, however many columns it
covers, so a wide table costs a single job.  Only the schema-sized result
(one value per column) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.parse import NULL_TOKENS, NUMBER_PATTERN, is_integer_text, null_tokens


def _unpivot(row_df: DataFrame, cols: Sequence[str], value_name: str) -> DataFrame:
    aliased = row_df.select(*[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', v{i}" for i, c in enumerate(cols))
    return aliased.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, {value_name})")


def missing_share(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``DataFrame(column_name, missing_share)``: NULL rows over all rows.

    The share is NULL when ``df`` is empty.
    """
    total = F.count(F.lit(1))
    shares = df.agg(
        *[F.try_divide(F.count_if(F.col(f"`{c}`").isNull()), total).cast("double").alias(c) for c in cols]
    )
    return _unpivot(shares, cols, "missing_share")


def missing_share_by(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Missing share of every column per ``by`` group, in long form."""
    counted = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}" for i, c in enumerate(cols))
    return counted.selectExpr(*by, "_lines", f"stack({len(cols)}, {stack}) as (column_name, _missing)").select(
        "column_name", *by, F.col("_lines").alias("lines"),
        (F.col("_missing") / F.col("_lines")).alias("missing_share"),
    )


def kept_columns(profile: DataFrame, cols: Sequence[str], max_missing_share: float = 0.8) -> list[str]:
    """Columns whose missing share is at most the limit, in ``cols`` order."""
    shares = {r["column_name"]: r["missing_share"] for r in profile.collect()}
    return [c for c in cols if shares.get(c) is not None and shares[c] <= max_missing_share]


def drop_sparse_columns(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], max_missing_share: float = 0.8
) -> DataFrame:
    """Keep ``keep`` columns and those of ``cols`` at most ``max_missing_share`` missing."""
    kept = kept_columns(missing_share(df, cols), cols, max_missing_share)
    return df.select(*[F.col(f"`{c}`") for c in [*keep, *kept]])


def cell_counts(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """``column_name`` with its non-null ``cells`` after null tokens, and how many are ``integers`` and ``numbers``.

    The counts of several deliveries can be put together: ``column_types`` adds them up.
    """
    exprs = []
    for i, c in enumerate(cols):
        cell = null_tokens(c, tokens)
        exprs += [
            F.count(cell).alias(f"n{i}"),
            F.count_if(is_integer_text(cell)).alias(f"i{i}"),
            F.count_if(cell.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
        ]
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{i}, i{i}, d{i}" for i, c in enumerate(cols))
    return df.agg(*exprs).selectExpr(f"stack({len(cols)}, {stack}) as (column_name, cells, integers, numbers)")


def column_types(counts: DataFrame, cols: Sequence[str], empty_type: str = "double") -> dict[str, str]:
    """The type of each column by the ``cell_counts`` of all its deliveries; ``'string'`` without any.

    ``'long'`` if every non-null cell is an integer, else ``'double'`` if every one is a
    number, else ``'string'``.  An all-null column gets ``empty_type``.
    """
    cells, integers, numbers = (F.sum(c) for c in ("cells", "integers", "numbers"))
    kind = F.when(cells == 0, empty_type).when(integers == cells, "long").when(numbers == cells, "double").otherwise("string")
    found = dict(map(tuple, counts.groupBy("column_name").agg(kind).collect()))
    return {c: found.get(c, "string") for c in cols}


def infer_column_types(
    df: DataFrame,
    cols: Sequence[str],
    text_cols: Sequence[str] = (),
    tokens: Sequence[str] = NULL_TOKENS,
    empty_type: str = "double",
) -> dict[str, str]:
    """One type per text column from all its values, as in ``column_types``; ``text_cols`` are always ``'string'``."""
    probe = [c for c in cols if c not in set(text_cols)]
    if not probe:
        return {c: "string" for c in cols}
    return column_types(cell_counts(df, probe, tokens), cols, empty_type)
