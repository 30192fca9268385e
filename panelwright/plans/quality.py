"""Data-quality reports over the three raw inputs.

Each report is one aggregate pass per table, unpivoted to long form, so it
scales with the data while only a handful of rows come out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.functions.headers import (
    FACTOR_ALIASES,
    FACTOR_REQUIRED,
    FUNDAMENTALS_ALIASES,
    FUNDAMENTALS_REQUIRED,
    SECURITY_ALIASES,
    SECURITY_REQUIRED,
    bound_names,
    require_columns,
)
from panelwright.functions.parse import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    NUMBER_PATTERN,
    date_format_label,
    null_tokens,
    coerce_date,
)
from panelwright.plans import securities

METADATA = ("line_no", "delivered")

# How each input binds its headers: aliases, unmatched-header policy and
# the canonical names it requires.
BINDINGS = {
    "security_months": (SECURITY_ALIASES, "strip", SECURITY_REQUIRED),
    "firm_fundamentals": (FUNDAMENTALS_ALIASES, "key", FUNDAMENTALS_REQUIRED),
    "factor_returns": (FACTOR_ALIASES, "strip", FACTOR_REQUIRED),
}


def header_binding(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw header: the canonical name it binds to and whether required.

    Raises ``ValueError`` when a table lacks a required name or two of its
    headers bind to the same name.
    """
    rows = []
    for name, df in tables.items():
        aliases, unmatched, required = BINDINGS[name]
        headers = [c for c in df.columns if c not in METADATA]
        names = bound_names(headers, aliases, unmatched)
        require_columns(names, required, name)
        rows += [(name, h, b, b in required) for h, b in zip(headers, names)]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("raw_header", T.StringType()),
            T.StructField("bound_name", T.StringType()),
            T.StructField("required", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _cell_profile(df: DataFrame, table: str, numbers: Sequence[str], dates: dict[str, Sequence[str]]) -> DataFrame:
    """One aggregate over ``df``, unpivoted to a row per column."""
    cols = [*dates, *numbers]
    exprs = [F.count(F.lit(1)).alias("_lines")]
    for i, c in enumerate(cols):
        present = null_tokens(c)
        readable = coerce_date(c, dates[c]).isNotNull() if c in dates else present.rlike(NUMBER_PATTERN)
        exprs += [
            F.count_if(present.isNull()).alias(f"m{i}"),
            F.count_if(present.isNotNull() & ~F.coalesce(readable, F.lit(False))).alias(f"u{i}"),
        ]
    parts = ", ".join(f"'{c}', _lines, m{i}, u{i}" for i, c in enumerate(cols))
    return df.agg(*exprs).selectExpr(
        f"'{table}' as table_name",
        f"stack({len(cols)}, {parts}) as (column_name, n_cells, n_missing, n_unreadable)",
    )


def unparseable_cell_profile(security: DataFrame, fundamentals: DataFrame, factors: DataFrame) -> DataFrame:
    """Per parsed input column: cells, missing cells and present-but-unreadable cells."""
    fcols = fundamentals.columns
    after_costat = fcols[fcols.index("costat") + 1:] if "costat" in fcols else []
    parts = [
        _cell_profile(security, "security_months", ["PERMNO", "MthRet", "sprtrn", "MthPrc"], {"MthCalDt": MONTH_FIRST_FORMATS}),
        _cell_profile(fundamentals, "firm_fundamentals", after_costat, {"datadate": DAY_FIRST_FORMATS}),
        _cell_profile(factors, "factor_returns", ["ret", "n_stocks"], {"date": MONTH_FIRST_FORMATS}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def date_format_profile(security: DataFrame, fundamentals: DataFrame, factors: DataFrame) -> DataFrame:
    """Count of date cells by the first accepted format that reads them."""
    specs = [
        (security, "security_months", "MthCalDt", MONTH_FIRST_FORMATS),
        (fundamentals, "firm_fundamentals", "datadate", DAY_FIRST_FORMATS),
        (factors, "factor_returns", "date", MONTH_FIRST_FORMATS),
    ]
    parts = [
        df.groupBy(date_format_label(F.col(col), formats).alias("format"))
        .agg(F.count(F.lit(1)).alias("n_cells"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "format", "n_cells")
        for df, table, col, formats in specs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pass_through_column_types(spark: SparkSession, security: DataFrame) -> DataFrame:
    """Inferred type of every pass-through column of the security file."""
    bound = securities.bind_security(security)
    types = securities.pass_through_types(bound)
    rows = [(c, types[c]) for c in securities.pass_through_columns(bound)]
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("inferred_type", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)
