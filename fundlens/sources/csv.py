"""Report CSV files: headed, no index, null as an empty field, and fields
holding commas, quotes or newlines quoted with doubled inner quotes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Keep surrounding spaces: a fund name may end in one.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A header that differs from the declared names stops the read instead of filling wrong columns.
READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="false")


def write_csv(df: DataFrame, path: str) -> None:
    """Write (replacing) a headed CSV folder."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report CSV back with the same rules and a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, headers: Mapping[str, str] | None = None,
                     multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file whose columns may stand in any order.

    ``headers`` maps header names that differ from the schema's to it. A missing
    column stops the read before any row is looked at, and a value that is not of
    its column's type stops the job. Without line breaks inside fields
    (``multi_line=False``) Spark reads a large file in parts.
    """
    options = {**WRITE_OPTIONS, "multiLine": str(multi_line).lower(), "mode": "FAILFAST"}
    raw = spark.read.options(**options).csv(path)
    raw = raw.toDF(*[(headers or {}).get(name, name) for name in raw.columns])
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    return raw.select(*[F.col(f"`{field.name}`").cast(field.dataType).alias(field.name) for field in schema])
