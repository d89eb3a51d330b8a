"""Import plain text log files, as collectors write them, into a log table that every analysis can read."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.sources.box_log import ANY_AGE

LOG_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, source_file STRING, line STRING"


def _table(spark: SparkSession, path: str) -> DataFrame:
    """All imported rows with their ``batch``.  A batch that was written again after a failure counts once, as written last.

    The list of batches, a few numbers each, is broadcast: shuffled by batch, all rows of one would be a single task's.
    """
    rows = spark.read.schema(f"{LOG_SCHEMA}, batch BIGINT, written BIGINT").parquet(path)
    last = rows.groupBy("batch").agg(F.max("written").alias("written"))
    return rows.join(F.broadcast(last), ["batch", "written"]).drop("written")


def import_text_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Add the records of all files in ``folder`` that weren't imported before to the log table ``target``.

    A record is a line, kept verbatim without its line end; empty ones count.  ``source_file`` is the file it was in,
    ``received_at`` the file's time of change, and ``line_id`` a number that no other row has.  A stream's checkpoint beside
    the table remembers the files, so each is imported once however old it is and however often this runs, and rows that are
    there keep their values.  Returns the whole table.
    """
    table = f"{target}/log"
    empty = spark.createDataFrame([], f"{LOG_SCHEMA}, batch BIGINT, written BIGINT")
    empty.write.mode("ignore").partitionBy("batch", "written").parquet(table)

    def add(batch: DataFrame, number: int) -> None:
        last = _table(spark, table).where(F.col("batch") < number).agg(F.max("line_id")).first()[0]
        rows = batch.withColumn("line_id", F.monotonically_increasing_id() + F.lit((last or 0) + 1))
        rows = rows.withColumn("batch", F.lit(number)).withColumn("written", F.lit(time.time_ns()))
        rows.write.mode("append").partitionBy("batch", "written").parquet(table)

    lines = spark.readStream.option("maxFileAge", ANY_AGE).text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"))
    stream = lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{target}/progress").trigger(availableNow=True).start()
    stream.awaitTermination()
    return _table(spark, table).select("line_id", "received_at", "source_file", "line")
