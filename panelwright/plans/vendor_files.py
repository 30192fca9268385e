"""Plain vendor CSV files: clean one by itself, or join three into the model table.

Vendor files have headers but no line numbers, so a line's place in its file
says which of two deliveries is the later.  A file is cleaned and written as
Parquet without looking at the others; the model table is joined from what was
written.  Files with line breaks inside cells are read whole, others in splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions import headers as H
from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import linked as LK
from panelwright.plans import securities as SC
from panelwright.plans.refresh import SUMMARY_SCHEMA, refresh_dataset
from panelwright.sources.files import csv_scan, parquet_sink
from panelwright.sources.workspace import store


def vendor_lines(
    spark: SparkSession, path: str, aliases: Mapping[str, Sequence[str]], required: Sequence[str], multi_line: bool | None = None
) -> DataFrame:
    """The file's lines as delivered, with their position as ``line_no``.

    Fails naming the file and the required columns it lacks.  The lines are
    written as Parquet, which fixes their positions for every later step.
    """
    lines = csv_scan(spark, path, multi_line=multi_line, order_column="line_no")
    H.require_columns(H.bound_names([c for c in lines.columns if c != "line_no"], aliases), required, path)
    return store(lines)


#: What binds the columns of each dataset's file, and the columns it must have.
VENDOR_HEADERS = {
    "security_returns": (H.SECURITY_ALIASES, H.SECURITY_REQUIRED),
    "fundamentals": (H.FUNDAMENTALS_ALIASES, H.FUNDAMENTALS_REQUIRED),
    "factor_regime": (H.FACTOR_ALIASES, H.FACTOR_REQUIRED),
}


def clean_vendor_file(spark: SparkSession, dataset: str, path: str, output_root: str) -> DataFrame:
    """Run one cleaning job over its own file and report what it wrote.

    Writes ``dataset`` and its rejected lines under ``output_root``, replacing older
    ones, and needs no other input.  Returns one row: the summary of
    ``refresh_processed_data`` with ``lines_read``, the file's lines after its header.
    """
    lines = vendor_lines(spark, path, *VENDOR_HEADERS[dataset])
    summary = refresh_dataset(spark, dataset, lines, output_root)
    return spark.createDataFrame([summary], SUMMARY_SCHEMA).select(
        "dataset", F.lit(lines.count()).cast("long").alias("lines_read"), *SUMMARY_SCHEMA.names[1:]
    )


def vendor_csv_to_model_dataset(
    spark: SparkSession, security_csv: str, fundamentals_csv: str, factors_csv: str, output_root: str, multi_line: bool | None = None
) -> DataFrame:
    """Clean the three files and join them into one row per stock and date.

    Writes ``security_returns``, ``fundamentals``, ``factor_regime`` and
    ``stock_month_dataset`` under ``output_root``, replacing older ones, and
    returns the last.  ``multi_line=False`` skips the search for line breaks inside
    cells, where there are known to be none.
    """
    securities = vendor_lines(spark, security_csv, H.SECURITY_ALIASES, H.SECURITY_REQUIRED, multi_line)
    statements = vendor_lines(spark, fundamentals_csv, H.FUNDAMENTALS_ALIASES, H.FUNDAMENTALS_REQUIRED, multi_line)
    factors = vendor_lines(spark, factors_csv, H.FACTOR_ALIASES, H.FACTOR_REQUIRED, multi_line)

    def written(name: str, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        folder = f"{output_root.rstrip('/')}/{name}"
        parquet_sink(df, folder, order_by)
        return spark.read.parquet(folder)

    panel = written("security_returns", SC.clean_security_returns(securities, sort=False), SC.KEY)
    clean_statements, items = FN.clean_fundamentals_with_items(statements)
    firms = written("fundamentals", clean_statements, FN.KEY)
    regime = written("factor_regime", FR.factor_regime_features(factors), ["date"])
    return written("stock_month_dataset", LK.stock_month_dataset(panel, firms, items, regime), ["date", "stock_id"])
