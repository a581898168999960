"""The value at a position of a very large column, found by counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1024


def value_at(rows: DataFrame, column: str, position: int) -> tuple[float, int]:
    """The ``position``-th smallest value (from 1) of a numeric column without
    nulls, and how many rows have a smaller one.

    Each step counts the rows of 1024 equal ranges between the lowest and the
    highest value, and goes on inside the range that holds the position. Nothing
    is sorted, and only these counts reach the driver, however many rows there are.
    """
    value, before = F.col(column), 0
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.least(F.floor((value - F.lit(low)) / F.lit((high - low) / RANGES)), F.lit(RANGES - 1))
        ranges = (rows.filter(value.between(low, high)).groupBy(part.alias("part"))
                  .agg(F.count("*").alias("count"), F.min(value).alias("low"), F.max(value).alias("high"))
                  .orderBy("part").collect())
        for found in ranges:
            if before + found["count"] >= position:
                break
            before += found["count"]
        low, high = found["low"], found["high"]
    return low, before
