"""Tables of results that change: every write adds the rows that changed, and the newest row of each key counts.

Nothing that was written is changed or removed.  A batch that is written again after a failure adds the same rows again,
which changes nothing, so no record of finished writes is needed.  The tables are plain Parquet folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create(spark: SparkSession, path: str, schema: str) -> None:
    """Make an empty table unless there is one, so that it can be read before the first change."""
    spark.createDataFrame([], f"{schema}, batch BIGINT").write.mode("ignore").parquet(path)


def add(rows: DataFrame, path: str, batch: int) -> None:
    """Add changed rows.  Of rows with the same key, those of the largest ``batch`` count."""
    rows.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(path)


def newest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of each key, with the columns of ``schema``."""
    rows = spark.read.schema(f"{schema}, batch BIGINT").parquet(path)
    names = [c for c in rows.columns if c != "batch"]
    values = F.struct(*[c for c in names if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("newest")).select(*[c if c in keys else f"newest.{c}" for c in names])
