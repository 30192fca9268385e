"""Ingest of a security extract delivered as headed CSV.

The file is read by literal path (a folder named like ``[usa]_[monthly]``
is not a glob), with every cell as text.  Quoted commas, line breaks and
doubled quotes stay inside their cells.  Large files are split across tasks,
except those with line breaks inside cells.
Headers are trimmed and bound by alias; null tokens become NULL; every
other cell keeps its text exactly.  The result is what the cleaning job
takes as its raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.headers import SECURITY_ALIASES, bind_headers, strip_headers
from panelwright.functions.parse import null_tokens
from panelwright.sources.files import csv_scan

# Columns the ingest reports, after binding.
INGEST_COLUMNS = ("stock_id", "date", "stock_return", "mkt_return", "price", "ticker", "CUSIP")


def read_security_csv(
    spark: SparkSession, path: str, order_column: str = "line_no", multi_line: bool | None = None
) -> DataFrame:
    """Raw security lines from CSV: bound names, null tokens removed, text kept."""
    df = strip_headers(csv_scan(spark, path, literal_path=True, multi_line=multi_line))
    bound = bind_headers(df, SECURITY_ALIASES, "strip", keep=[c for c in (order_column, "delivered") if c in df.columns])
    order = null_tokens(F.col(order_column)).try_cast("long").alias(order_column)
    cells = [null_tokens(F.col(f"`{c}`")).alias(c) for c in INGEST_COLUMNS if c in bound.columns]
    return bound.select(order, *cells)
