"""Programs to suggest to a device, learned from what all devices record.

Devices and programs get short lists of factors whose product tells how well they go together (alternating least squares
on implicit feedback).  A device's own recordings decide its factors.  Scores are worked out for many devices at once against
a block of programs; of each block only a device's best stay, so that no table of all pairs comes about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.operators import analyses as an

#: Programs whose factors are sent to every task at a time, and devices that are scored together.
PROGRAMS, DEVICES = 50_000, 256


def recorded_programs(log: DataFrame, guide: DataFrame) -> DataFrame:
    """How often each device recorded each program of the guide: ``device_id, program_id, times``; copies of a line count once."""
    rows = an.recording_rows(log, min_fields=6).where(F.col("duration_secs").isNotNull() & (F.col("device_id") != ""))
    times = rows.select("line_id", "device_id", "program_id").dropDuplicates(["line_id"]).groupBy("device_id", "program_id").agg(F.count("*").alias("times"))
    return times.join(guide.select("program_id"), "program_id", "left_semi")


def _numbers(rows: DataFrame, name: str, number: str) -> DataFrame:
    """The distinct values of a column and their place in order, from 0, as the factorisation needs numbers."""
    sorted_rows = rows.select(name).distinct().orderBy(name).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("row", 33)
    parts = sorted_rows.groupBy(part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return sorted_rows.withColumn("part", part).join(parts, "part").select(name, (F.col("row") + F.col("shift")).cast("int").alias(number))


def best_programs(devices: DataFrame, programs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best programs of each device that aren't its own: ``device, program, score``, at most ``k`` per block of programs.

    ``devices`` has ``device, features, own`` (the numbers of its programs), ``programs`` has ``program, features``.
    """
    blocks = [r.block for r in programs.select(F.floor(F.col("program") / PROGRAMS).alias("block")).distinct().collect()]
    found = None
    for block in sorted(blocks):
        rows = programs.where(F.floor(F.col("program") / PROGRAMS) == block).orderBy("program").collect()  # PROGRAMS at most
        numbers, factors = np.array([r.program for r in rows]), np.array([r.features for r in rows], np.float64)

        def score(batches: Iterator[pa.RecordBatch], numbers=numbers, factors=factors) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, DEVICES):
                    device, features, own = (c.to_pylist() for c in batch.slice(start, DEVICES).columns)
                    scores = np.array(features, np.float64) @ factors.T
                    for row, mine in enumerate(own):
                        place = np.minimum(np.searchsorted(numbers, mine), len(numbers) - 1)
                        scores[row, place[numbers[place] == mine]] = -np.inf
                    least = np.partition(scores, -k, axis=1)[:, -k] if k < len(numbers) else np.full(len(scores), -np.inf)
                    picked = [np.flatnonzero((s >= low) & (s > -np.inf)) for s, low in zip(scores, least)]
                    picked = [p[np.argsort(-s[p], kind="stable")][:k] for p, s in zip(picked, scores)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(np.array(device, np.int32), [len(p) for p in picked])),
                        pa.array(numbers[np.concatenate(picked)].astype(np.int32)),
                        pa.array(np.concatenate([s[p] for s, p in zip(scores, picked)]))], names=["device", "program", "score"])

        best = devices.select("device", "features", "own").mapInArrow(score, "device int, program int, score double")
        found = best if found is None else found.unionByName(best)
    return found


def _ranked(best: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("device").orderBy(F.desc("score"), "program"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def _own(rows: DataFrame) -> DataFrame:
    return rows.groupBy("device").agg(F.sort_array(F.collect_list("program")).alias("own"))


def _numbered(log: DataFrame, guide: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    times = recorded_programs(log, guide).checkpoint()
    devices, programs = _numbers(times, "device_id", "device"), _numbers(times, "program_id", "program")
    rows = times.join(devices, "device_id").join(programs, "program_id").select("device", "program", F.log1p("times").cast("float").alias("weight"))
    return rows.checkpoint(), devices, programs


#: Weight of a recording over a program that wasn't recorded, and how much large factors cost.
CONFIDENCE, PENALTY = 1.0, 1.0


def _learned(rows: DataFrame, k: int, rank: int, seed: int) -> DataFrame:
    """The best programs of each device by factors learned from ``rows``.

    A program's share of all devices is added as one more factor, so that taste decides where a device's recordings show one
    and popularity where they don't.
    """
    model = ALS(rank=rank, maxIter=10, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True,
                userCol="device", itemCol="program", ratingCol="weight", seed=seed).fit(rows)
    with_factor = lambda value: F.concat(F.col("features").cast("array<double>"), F.array(value)).alias("features")
    devices = model.userFactors.select(F.col("id").alias("device"), with_factor(F.lit(1.0)))
    shares = rows.groupBy("program").agg((F.count("*") / devices.count()).alias("share"))
    programs = model.itemFactors.withColumnRenamed("id", "program").join(shares, "program").select("program", with_factor(F.col("share")))
    return best_programs(devices.join(_own(rows), "device"), programs, k)


def program_recommendations(log: DataFrame, guide: DataFrame, k: int = 10, rank: int = 8, seed: int = 7) -> DataFrame:
    """The ``k`` programs that each device is most likely to record next, best first; ties go by program id.

    Every program of the guide that some device recorded is a candidate, except those the device has recorded itself.
    """
    rows, devices, programs = _numbered(log, guide)
    if rows.isEmpty():
        return devices.select("device_id", F.lit(0).alias("rank"), F.lit("").alias("program_id"), F.lit(0.0).alias("score"))
    return _ranked(_learned(rows, k, rank, seed), k).join(devices, "device").join(programs, "program").select("device_id", "rank", "program_id", "score")


def recommendation_hit_rates(log: DataFrame, guide: DataFrame, k: int = 10, rank: int = 8, seed: int = 7) -> DataFrame:
    """How often a recording that was held out is among a device's ``k`` suggestions.

    One program of every device with at least two is held out of the training, chosen by a hash.  ``method`` is ``learned`` or
    ``most_recorded``, which suggests the programs that most devices recorded.  Returns ``method, devices, hits, hit_rate``.
    """
    rows, _, _ = _numbered(log, guide)
    order = Window.partitionBy("device").orderBy(F.xxhash64("device", "program"), "program")
    marked = rows.withColumn("place", F.row_number().over(order)).withColumn("n", F.count("*").over(Window.partitionBy("device"))).checkpoint()
    held_out = (F.col("place") == 1) & (F.col("n") > 1)
    train, test = marked.where(~held_out).select("device", "program", "weight"), marked.where(held_out).select("device", "program")
    if test.isEmpty():
        return test.select(F.lit("").alias("method"), F.lit(0).alias("devices"), F.lit(0).alias("hits"), F.lit(0.0).alias("hit_rate"))
    known = train.groupBy("program").agg(F.array(F.count("*").cast("double")).alias("features"))
    popular = best_programs(_own(train).withColumn("features", F.array(F.lit(1.0))), known, k)
    results = []
    for method, best in (("learned", _learned(train, k, rank, seed)), ("most_recorded", popular)):
        hits = test.join(_ranked(best, k).select("device", "program", F.lit(1).alias("hit")), ["device", "program"], "left")
        results.append(hits.agg(F.count("*").alias("devices"), F.count("hit").alias("hits")).select(
            F.lit(method).alias("method"), "devices", "hits", (F.col("hits") / F.col("devices")).alias("hit_rate")))
    return results[0].unionByName(results[1])
