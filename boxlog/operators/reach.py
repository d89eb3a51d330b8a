"""Which channels to put first so that a few of them together reach as many households as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.operators.audience import live_viewing
from boxlog.operators.enrich import registry_current

PLAN = "rank INT, channel_number INT, households BIGINT, added_households BIGINT, reached_share DOUBLE"


def household_channels(log: DataFrame, registry: DataFrame, lineup: DataFrame) -> DataFrame:
    """Per household: the channels of the lineup that any of its boxes watched."""
    watched = live_viewing(log).select("device_id", "channel_number").distinct()
    owners = registry_current(registry).select("device_id", "household_id")
    return watched.join(lineup.select("channel_number").distinct(), "channel_number", "left_semi").join(owners, "device_id").groupBy(
        "household_id").agg(F.collect_set("channel_number").alias("channels"))


def reach_steps(households: DataFrame, together: int = 12) -> list[tuple[int, int, int, int, float]]:
    """Channels in the order in which each adds the most households not reached before; of equal ones, the smallest number.

    What a channel adds can only shrink as others are chosen.  So each pass counts what all channels would add, then groups the
    households left by which of the ``together`` best channels they watch.  These few numbers tell the next choices exactly, for
    as long as none of the other channels could add more.  The driver holds a number per channel and at most
    2 ** ``together`` groups, whatever the number of households.
    """
    steps, chosen, reached, total, alone = [], [], 0, 0, {}
    while True:
        left = households.where(~F.arrays_overlap("channels", F.array(*map(F.lit, chosen)))) if chosen else households
        counts = left.select(F.explode("channels").alias("channel")).groupBy("channel").count().collect()
        if not counts:
            return steps
        if not steps:
            alone, total = {r.channel: r["count"] for r in counts}, households.count()
        ranked = sorted((-r["count"], r.channel) for r in counts)
        best, bound = [c for _, c in ranked[:together]], (ranked[together:] or [(0, 0)])[0]
        seen = F.array_sort(F.array_intersect("channels", F.array(*map(F.lit, best))))
        groups = [(set(r.seen), r["count"]) for r in left.groupBy(seen.alias("seen")).count().collect()]
        while best:
            added, channel = min((-sum(n for g, n in groups if c in g), c) for c in best)
            if not added or (added, channel) >= bound:
                break
            reached -= added
            steps.append((len(steps) + 1, channel, alone[channel], -added, reached / total))
            chosen.append(channel)
            best.remove(channel)
            groups = [(g, n) for g, n in groups if channel not in g]


def channel_reach_plan(log: DataFrame, registry: DataFrame, lineup: DataFrame) -> DataFrame:
    """The steps of :func:`reach_steps` for the households in the log, with the names of the channels."""
    steps = reach_steps(household_channels(log, registry, lineup).checkpoint())
    names = lineup.groupBy("channel_number").agg(F.min("channel_name").alias("channel_name"))
    return log.sparkSession.createDataFrame(steps, PLAN).join(names, "channel_number").select(
        "rank", "channel_number", "channel_name", "households", "added_households", "reached_share").orderBy("rank")
