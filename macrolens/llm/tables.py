"""Helpers that several operations share: written intermediate tables and row removal."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.session import new_run_dir

#: Most ids that are sent to every executor; a longer list is joined by shuffling.
BROADCAST_IDS = 2_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it again.

    This cuts the lineage: work that follows survives lost executors without
    repeating what led to the table, and the table is computed once however
    often it is used.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator, rows: int = 256) -> Iterator:
    """Arrow batches in smaller parts, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def lasting(name: str) -> dict:
    """A dictionary that outlasts the task, as Spark reuses Python workers.

    Functions reach the workers by value, so their globals are new in each task.
    """
    import sys
    from types import ModuleType

    return vars(sys.modules.setdefault("_macrolens_worker", ModuleType("_macrolens_worker"))).setdefault(name, {})


def with_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting if its ``rows`` are few enough to hold everywhere."""
    return F.broadcast(df) if rows <= BROADCAST_IDS else df


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids``; a null id always stays.

    ``ids`` must be a written table: it is counted to choose the join.
    """
    return docs.join(with_small(ids.select("doc_id"), ids.count()), "doc_id", "left_anti").select(docs.columns)


def id_range(docs: DataFrame, ranges: int):
    """A column that numbers up to ``ranges`` ranges of ``doc_id`` from 0, in order and of similar size.

    Up to 128 bounds come from quantiles of the ids; further ranges split the
    span between two bounds evenly. Null ids belong to range 0.
    """
    outer = min(ranges, 128)
    bounds = docs.agg(F.percentile_approx("doc_id", [i / outer for i in range(outer + 1)], 10_000)).first()[0]
    if not bounds or len(set(bounds)) < 2:
        return F.lit(0)
    bounds, inner, doc_id = sorted(set(bounds)), ranges // outer, F.col("doc_id")
    known = F.lit(bounds).cast("array<bigint>")
    # Rows outside the bounds belong to the first and the last span.
    span = F.greatest(F.lit(0), F.least(F.lit(len(bounds) - 2), F.size(F.filter(known, lambda b: b <= doc_id)) - 1))
    if inner > 1:
        low, high = F.get(known, span), F.get(known, span + 1)
        part = F.floor((doc_id - low).cast("double") * inner / (high - low))
        span = span * inner + F.greatest(F.lit(0), F.least(F.lit(inner - 1), part))
    return F.when(doc_id.isNull(), 0).otherwise(span).cast("int")
