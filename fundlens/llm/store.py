"""Tables written once in the shared folder and read back.

A written table cuts lineage: a lost executor costs the tasks it ran, not the
steps before them, and steps that use the table twice don't compute it twice.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fundlens
from fundlens.session import work_dir

# White space as all operators of this package split words: space and tab to carriage return.
SPACE = "[\\x20\\x09-\\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and reread."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One text table of a folder."""
    # Python workers that share this file system find the package where the driver has it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(fundlens.__file__).parents[1]))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def any_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
