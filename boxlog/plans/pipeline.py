"""Whole-log pipelines: decode once, then run every core analysis from the decoded table.

``run_all_analyses`` is the batch entry point a scheduler calls for a day or a
month of logs.  The log is decoded into a Parquet table partitioned by event
code (payloads are parsed exactly once), and each analysis then reads only its
own event-code partitions and columns from that table.  Each result and each
total is written to its own folder.

The results are independent, and most read only a small slice of the decoded
table, so their writes are submitted as concurrent Spark jobs (a few at a
time) instead of one after another; the scheduler fills idle executors with
the next job's tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlog.operators import reports
from boxlog.plans.tables import decode_box_log, read_decoded
from boxlog.session import run_dir

_SUMMARY_SCHEMA = "analysis STRING, kind STRING, path STRING, rows BIGINT"

# Result writes submitted at the same time.
PARALLEL_WRITES = 8


def run_concurrently(tasks: list[Callable[[], object]], max_parallel: int = PARALLEL_WRITES) -> list[object]:
    """Run independent Spark actions from a few driver threads; results in task order, first error raised."""
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def run_analyses_on(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Write every core analysis and total computed from a decoded event table under ``out``.

    Returns one row per written result: its name, kind, folder and row count
    (counted from the written files).
    """
    results = [(name, "rows", analysis) for name, analysis in reports.ROW_ANALYSES.items()]
    results += [(name, "total", total) for name, (total, _label) in reports.TOTALS.items()]

    def write(name: str, kind: str, compute) -> tuple:
        path = f"{out}/{name}"
        compute(events).write.parquet(path)
        return name, kind, path, spark.read.parquet(path).count()

    rows = run_concurrently([lambda r=r: write(*r) for r in results])
    return spark.createDataFrame(rows, _SUMMARY_SCHEMA)


def run_all_analyses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the log once, then write each analysis result and total to its own folder."""
    out = out_dir or run_dir(spark, "run_all_analyses")
    decode_box_log(spark, tables_dir, f"{out}/decoded")
    events = read_decoded(spark, f"{out}/decoded/events")
    return run_analyses_on(spark, events, f"{out}/results")


def analysis_text_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each analysis as text: ``(key,value)`` lines per row and ``label : number`` lines per total.

    Returns the written lines as ``(report, line)`` read back from the text files.
    """
    out = out_dir or run_dir(spark, "analysis_text_reports")
    decode_box_log(spark, tables_dir, f"{out}/decoded")
    events = read_decoded(spark, f"{out}/decoded/events")
    reports_to_write = {name: reports.row_report(analysis(events)) for name, analysis in reports.ROW_ANALYSES.items()}
    reports_to_write.update({name: reports.summary_report(total(events), label)
                             for name, (total, label) in reports.TOTALS.items()})
    run_concurrently([lambda n=n, df=df: df.write.text(f"{out}/reports/{n}") for n, df in reports_to_write.items()])
    names = list(reports_to_write)
    parts = [spark.read.text(f"{out}/reports/{n}").select(F.lit(n).alias("report"), F.col("value").alias("line"))
             for n in names]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined
