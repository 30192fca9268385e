"""Row-level operators on long panels: validation, keep-last deduplication,
history screens and ordering.

All operators are ``DataFrame -> DataFrame`` and compose with
``DataFrame.transform``.  Deduplication uses ``row_number() == 1`` over the
key, which Spark plans as a partial ``WindowGroupLimit`` *before* the
shuffle: every map task keeps only its latest row per key, so a key that is
re-sent millions of times costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.parse import is_blank_id
from panelwright.operators.sequence import with_global_index
from panelwright.sources.workspace import materialize


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``subset``."""
    return df.dropna(subset=list(subset))


def drop_blank_id(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose identifier is NULL, empty or 'nan' in any case."""
    return df.where(~is_blank_id(F.col(col)))


def above_floor(col: str, floor: float = -1.0) -> Column:
    """Whether a return is strictly above ``floor``; +infinity is."""
    return F.col(col) > F.lit(floor)


def filter_returns(df: DataFrame, col: str, floor: float = -1.0) -> DataFrame:
    """Keep returns strictly above ``floor``; +infinity passes, NULL does not."""
    return df.where(above_floor(col, floor))


def latest_rank(keys: Sequence[str], order: str | Sequence[str]) -> Column:
    """1 for the row with the largest ``order`` per key, 2 for the next, ..."""
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order])
    return F.row_number().over(w)


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep the whole row with the largest ``order`` per key.

    ``order`` stands for file position: the later line wins, NULL cells
    included.  Unlike ``dropDuplicates`` the winner is deterministic.
    """
    return df.withColumn("_rank", latest_rank(keys, order)).where("_rank = 1").drop("_rank")


def group_count(df: DataFrame, entity: str | Sequence[str], col: str, name: str = "n_obs") -> DataFrame:
    """Attach the entity's count of non-missing ``col`` to each of its rows."""
    entity = [entity] if isinstance(entity, str) else list(entity)
    return df.withColumn(name, F.count(col).over(Window.partitionBy(*entity)))


def min_history(df: DataFrame, entity: str, col: str, min_obs: int = 24) -> DataFrame:
    """Keep every row of entities with at least ``min_obs`` non-missing ``col``.

    Run it after deduplication: an entity then holds at most one row per
    date, so the per-entity window is bounded by the calendar, however hot
    the entity is in the raw feed.
    """
    return group_count(df, entity, col, "_n_obs").where(F.col("_n_obs") >= min_obs).drop("_n_obs")


def sort_panel(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending global sort by ``keys``."""
    return df.orderBy(*keys)


def pivot_to_arrays(df: DataFrame, date: str, entity: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Long -> wide for any number of entities: one array per date.

    Returns the dates with ``values``, and the entities with their ``place`` in
    every array, from 0 in their sort order.  An entity without a row at a date has
    a NULL there.  Keys must be unique per (date, entity); rows without an entity
    are left out.
    """
    known = df.where(F.col(entity).isNotNull())
    entities = with_global_index(known.select(entity).distinct(), [entity], entity, "place").select(entity, "place")
    entities = materialize(entities)
    size = entities.count()
    cells = known.join(entities, entity).groupBy(date).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place").cast("int").alias("place"), F.col(value).alias("value")))).alias("cells")
    )
    absent = F.lit(None).cast(df.schema[value].dataType)

    def with_gap(cell: Column, i: Column) -> Column:
        """The cell after as many NULLs as entities are missing before it."""
        before = F.when(i == 0, -1).otherwise(F.get("cells", i - 1)["place"])
        return F.concat(F.array_repeat(absent, cell["place"] - before - 1), F.array(cell["value"]))

    after = F.array_repeat(absent, size - 1 - F.element_at("cells", -1)["place"])
    values = F.concat(F.flatten(F.transform("cells", with_gap)), after)
    return cells.select(date, values.alias("values")), entities


def pivot_panel(df: DataFrame, date: str, entity: str, value: str, entities: Sequence[str] | None = None) -> DataFrame:
    """Long -> wide: one row per date, one column per entity, NULL where absent.

    Keys must be unique per (date, entity), e.g. after deduplication.  The
    entity values are collected first unless given (a list the size of
    the entity universe, such as a few dozen factors), so Spark plans a
    single aggregation.  Entities whose names differ only in case are
    different ones; as column names they would clash, so all but the first
    in sort order get the suffix ``_2``, ``_3`` and so on.
    """
    if entities is None:
        entities = sorted(r[0] for r in df.select(entity).distinct().where(F.col(entity).isNotNull()).collect())
    names, taken = [], {date.lower()}
    for entity_name in map(str, entities):
        name, number = entity_name, 1
        while name.lower() in taken:
            number += 1
            name = f"{entity_name}_{number}"
        names.append(name)
        taken.add(name.lower())
    cells = [F.first(F.when(F.col(entity) == e, F.col(value)), ignorenulls=True).alias(n) for e, n in zip(entities, names)]
    return df.groupBy(date).agg(*cells).orderBy(date)
