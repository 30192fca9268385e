"""The clean stock panel as a table that later jobs need not shuffle by stock.

The table is dealt into buckets by stock and sorted in each.  Windows over a stock's
rows then work where the rows lie; without the table, every job cleans the raw file
and moves the panel again.  How the rows are dealt is kept in the session's catalog,
so other sessions find it there if the catalog lasts, as a Hive metastore does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKET_KEY, BUCKET_ORDER = "stock_id", "date"


def save_stock_table(panel: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write a panel as a new table ``name`` with its files under ``path``, and return it.

    ``buckets`` should leave a few hundred MB in each; by default there are as many
    as shuffle partitions.  An existing table is never replaced.
    """
    spark = panel.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = panel.repartition(buckets, BUCKET_KEY)
    dealt.write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY, BUCKET_ORDER).option("path", path).saveAsTable(name)
    return spark.table(name)
