"""Refresh of the processed datasets: the three cleaning jobs, run independently.

Each job writes its output as sorted Parquet, replacing the old folder,
with its rejected lines beside it; the summary row is computed from the
written output.  A job that fails does not stop the others: their outputs
are written and summarised, and the failure is raised at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.plans import factors as FR
from panelwright.plans import fundamentals as FN
from panelwright.plans import securities as SC
from panelwright.sources.files import escape_glob, parquet_sink

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("entities", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("features", T.LongType()),
    ]
)


def _write_security(raw: DataFrame, out: str) -> tuple[str | None, int | None]:
    parquet_sink(SC.clean_security_returns(raw), out, list(SC.KEY))
    parquet_sink(SC.security_rejects(raw), f"{out}_rejects", ["line_no"])
    return "stock_id", None


def _write_fundamentals(raw: DataFrame, out: str) -> tuple[str | None, int | None]:
    panel, items = FN.clean_fundamentals_with_items(raw)
    parquet_sink(panel, out, list(FN.KEY))
    parquet_sink(FN.fundamentals_rejects(raw), f"{out}_rejects", ["line_no"])
    return "cusip", len(items)


def _write_factor_regime(raw: DataFrame, out: str) -> tuple[str | None, int | None]:
    parquet_sink(FR.factor_regime_features(raw), out, ["date"])
    parquet_sink(FR.factor_rejects(raw), f"{out}_rejects", ["line_no"])
    return None, 8


# Dataset name -> (raw input name, writer).
DATASETS: dict[str, tuple[str, Callable[[DataFrame, str], tuple[str | None, int | None]]]] = {
    "security_returns": ("security_months", _write_security),
    "fundamentals": ("firm_fundamentals", _write_fundamentals),
    "factor_regime": ("factor_returns", _write_factor_regime),
}


def refresh_dataset(spark: SparkSession, name: str, raw: DataFrame, output_root: str) -> Row:
    """Run one cleaning job into ``output_root/<name>`` and summarise what it wrote."""
    out = f"{output_root.rstrip('/')}/{name}"
    entity, features = DATASETS[name][1](raw, out)
    written = spark.read.parquet(escape_glob(out))
    entities = F.count_distinct(entity) if entity else F.lit(None)
    return written.agg(
        F.lit(name).alias("dataset"),
        F.count(F.lit(1)).alias("rows"),
        entities.cast("long").alias("entities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.lit(features).cast("long").alias("features"),
    ).first()


def refresh_processed_data(spark: SparkSession, raws: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Run every cleaning job into ``output_root/<dataset>``; one summary row each."""
    summaries, failures = [], {}
    for name, (source, _) in DATASETS.items():
        try:
            summaries.append(refresh_dataset(spark, name, raws[source], output_root))
        except Exception as exc:
            failures[name] = exc
    if failures:
        detail = "; ".join(f"{k}: {type(v).__name__}: {v}" for k, v in failures.items())
        raise RuntimeError(f"Cleaning jobs failed ({detail}); the other outputs were written")
    return spark.createDataFrame(summaries, SUMMARY_SCHEMA)
