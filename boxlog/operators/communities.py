"""Communities of programs that are recorded by the same devices.

The program-device recording graph is bipartite.  Communities come from
label propagation on it, in half steps: every device takes the most common
label among the programs it recorded, then every program takes the most
common label among the devices that recorded it (ties go to the smallest
label).  Labels start as the program ids, so a community is named by one of
its programs.

Each half step is one join of the edge list with the current labels and one
``mode`` aggregation, which Spark combines map-side; no step lists the pairs
of programs a device recorded, so a device that recorded every program
costs one row per program, not one per pair.  The label table is
checkpointed after every half step, which keeps each plan the same size
and lets the size check before a broadcast read a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.operators import analyses as an


def program_recording_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(program_id, device_id)`` pairs of recording events with both ids present."""
    rows = an.recording_rows(log)
    return (rows.where((F.col("program_id") != "") & (F.col("device_id") != ""))
            .select("program_id", "device_id").distinct())


def _most_common(edges: DataFrame, labels: DataFrame, on: str, by: str) -> DataFrame:
    """For each ``by`` node, the most common label among its ``on`` neighbours (smallest on ties)."""
    return edges.join(labels, on).groupBy(by).agg(F.mode("label", deterministic=True).alias("label"))


def label_propagation(edges: DataFrame, max_iterations: int = 10_000) -> tuple[DataFrame, int]:
    """Program labels after propagation until no program changes label.

    Returns ``(labels, iterations)`` where ``labels`` has ``program_id,
    label``.  Raises an error if labels still change after
    ``max_iterations``, rather than returning unfinished communities.
    """
    edges = edges.checkpoint()
    labels = edges.select("program_id").distinct().select("program_id", F.col("program_id").alias("label"))
    labels = labels.checkpoint()
    for step in range(1, max_iterations + 1):
        devices = _most_common(edges, labels, "program_id", "device_id").checkpoint()
        new = _most_common(edges, devices, "device_id", "program_id").checkpoint()
        changed = (new.alias("n").join(labels.alias("o"), "program_id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            return labels, step
    raise RuntimeError(f"program communities still change after {max_iterations} steps")


def co_recording_communities(log: DataFrame, max_iterations: int = 10_000) -> DataFrame:
    """Per program: its community, the number of programs in it, and the devices that recorded the program."""
    edges = program_recording_edges(log)
    labels, _ = label_propagation(edges, max_iterations)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_programs"))
    devices = edges.groupBy("program_id").agg(F.count(F.lit(1)).alias("devices"))
    return (labels.join(sizes, "label").join(devices, "program_id")
            .select("program_id", F.col("label").alias("community"), "community_programs", "devices"))
