"""As-of lookup: for each (key, time) row, the latest event at or before it.

Spark's DataFrame API has no public as-of join, so this is a union of the
two sides and one running ``last(..., ignorenulls)`` window partitioned by
the key. Each window partition holds one key's events plus its query rows,
so no partition grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(queries: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str,
                event_time_col: str, values: Sequence[str], stamp_as: str | None = None) -> DataFrame:
    """Attach to each row of ``queries`` the ``values`` of the latest event
    with the same ``keys`` and ``event_time_col <= time_col``.

    ``events`` must hold at most one row per (keys, event time). Query rows
    with no earlier event get nulls. ``stamp_as`` names an optional column
    holding the matched event's time.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(v).alias(v) for v in values], F.col(event_time_col).alias("__at"))
    ev = events.select(*keys, F.col(event_time_col).alias("__t"), F.lit(0).alias("__side"),
                       payload.alias("__ev"))
    q_cols = [c for c in queries.columns]
    q = queries.select(*[F.col(k) for k in keys], F.col(time_col).alias("__t"), F.lit(1).alias("__side"),
                       F.lit(None).cast(ev.schema["__ev"].dataType).alias("__ev"),
                       F.struct(*[F.col(c).alias(c) for c in q_cols]).alias("__row"))
    ev = ev.withColumn("__row", F.lit(None).cast(q.schema["__row"].dataType))
    both = ev.unionByName(q)
    w = (Window.partitionBy(*keys).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("__hit", F.last("__ev", ignorenulls=True).over(w)).filter(F.col("__side") == 1)
    out = found.select(*[F.col(f"__row.{c}").alias(c) for c in q_cols],
                       *[F.col(f"__hit.{v}").alias(v) for v in values],
                       *([F.col("__hit.__at").alias(stamp_as)] if stamp_as else []))
    return out
