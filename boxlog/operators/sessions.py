"""Per-device sequences of tuning events: sessions, channel switches, and models built on them.

Ordering a device's events needs a window partitioned by device, and one
device may own a large share of the log, which would put it in one task.
Both sequence jobs therefore run in two steps:

1. a window partitioned by (device, arrival bucket) handles everything inside
   one bucket (``bucket_secs``, an hour by default), spreading a hot device
   over as many tasks as it has busy hours;
2. a second window partitioned by device works on one summary row per
   bucket (or per bucket-local session), and stitches neighbouring buckets
   together.  Its partitions are bounded by the time the log covers, not by
   the device's volume: a day holds at most 24 buckets and fewer than
   ``86400 / gap_secs + 1`` sessions.

Copies of a re-delivered line share ``received_at`` and ``line_id``, so the
(received_at, line_id) order puts them side by side and they are recognised
without a separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxlog.operators import analyses as an
from boxlog.operators import profiles

DEFAULT_BUCKET_SECS = 3600


def _bucket(ts: str, bucket_secs: int):
    return F.floor(F.unix_micros(ts) / F.lit(int(bucket_secs) * 1_000_000)).cast("bigint")


# ---------------------------------------------------------------------------
# Viewing sessions.


def session_pieces(events: DataFrame, gap_secs: int = 1800, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Sessions of ``events`` inside each (device, arrival bucket); copies of a line count once.

    ``events`` has ``device_id, received_at, line_id, duration``.  Returns
    ``device_id, session_start, session_end, events, total_duration``;
    :func:`stitch_sessions` joins pieces that belong together.
    """
    gap = int(gap_secs) * 1_000_000
    ts = F.unix_micros("received_at")
    local = Window.partitionBy("device_id", "bucket").orderBy("received_at", "line_id")
    step1 = events.select("device_id", "received_at", "line_id", "duration", _bucket("received_at", bucket_secs).alias("bucket"))
    step1 = step1.select(
        "*",
        (F.lag("line_id").over(local) == F.col("line_id")).alias("copy"),
        (ts - F.unix_micros(F.lag("received_at").over(local))).alias("since_prev"),
    )
    starts = (F.col("since_prev").isNull() | (F.col("since_prev") > gap)).cast("int")
    step1 = step1.withColumn("local_session", F.sum(starts).over(local.rowsBetween(Window.unboundedPreceding, 0)))
    first_copy = F.coalesce(~F.col("copy"), F.lit(True))
    return step1.groupBy("device_id", "bucket", "local_session").agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count(F.when(first_copy, 1)).alias("events"),
        F.sum(F.when(first_copy, F.col("duration"))).cast("bigint").alias("total_duration"),
    ).drop("bucket", "local_session")


def stitch_sessions(pieces: DataFrame, gap_secs: int = 1800) -> DataFrame:
    """Merge session pieces of a device that are no more than ``gap_secs`` apart.

    Pieces may overlap or come in any order (the running maximum of earlier
    ends decides), so pieces of different origin, such as open sessions and a
    new batch of events, can be stitched together.  The window is per device
    but holds one row per piece, which is bounded by the time covered.
    """
    gap = int(gap_secs) * 1_000_000
    per_device = Window.partitionBy("device_id").orderBy("session_start", "session_end")
    prev_end = F.max(F.unix_micros("session_end")).over(per_device.rowsBetween(Window.unboundedPreceding, -1))
    new = (prev_end.isNull() | (F.unix_micros("session_start") - prev_end > gap)).cast("int")
    numbered = pieces.withColumn("session", F.sum(new).over(per_device.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("total_duration").cast("bigint").alias("total_duration"),
    ).drop("session")


def viewing_sessions_from(events: DataFrame, gap_secs: int = 1800, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Sessions of ``events`` (``device_id, received_at, line_id, duration``), split by silences over ``gap_secs``.

    Copies of a line (same ``line_id``) count once.
    """
    return stitch_sessions(session_pieces(events, gap_secs, bucket_secs), gap_secs)


def session_events(log: DataFrame) -> DataFrame:
    """Tuning events kept by the duration ranking: six fields, well-formed XML, duration parses."""
    return an.tuning_rows(log).where(F.col("duration").isNotNull()).select(
        "device_id", "received_at", "line_id", "duration")


def viewing_sessions(log: DataFrame, gap_secs: int = 1800, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Viewing sessions per device, separated by more than ``gap_secs`` of silence (arrival time)."""
    return viewing_sessions_from(session_events(log), gap_secs, bucket_secs)


# ---------------------------------------------------------------------------
# Channel switches.


def transition_events(log: DataFrame) -> DataFrame:
    """Tuning events with a parsable channel number, six fields and well-formed XML."""
    return an.tuning_rows(log).where(F.col("channel_number").isNotNull()).select(
        "device_id", "received_at", "line_id", "channel_number")


def consecutive_pairs(
    events: DataFrame, value: str, bucket_secs: int = DEFAULT_BUCKET_SECS, with_first: bool = False,
) -> DataFrame:
    """Each event's ``value`` with the same device's previous ``value``, in (received_at, line_id) order.

    Returns ``device_id, prev, curr, prev_line_id, line_id``; a device's first
    event has no row, or one with a null ``prev`` if ``with_first``.  ``value`` must not be null.  A copy of a line follows
    the line itself, so ``prev_line_id == line_id`` marks a copy.  Pairs inside an arrival bucket come from a
    window per (device, bucket); the pair that crosses into a bucket comes
    from the previous bucket's last event, found on one summary row per bucket.
    Both read the same shuffled events, so the log is read and parsed once.
    """
    events = events.select("device_id", "received_at", "line_id", value, _bucket("received_at", bucket_secs).alias("bucket"))
    events = events.repartition("device_id", "bucket")
    local = Window.partitionBy("device_id", "bucket").orderBy("received_at", "line_id")
    inside = events.select(
        "device_id", F.lag(value).over(local).alias("prev"), F.col(value).alias("curr"),
        F.lag("line_id").over(local).alias("prev_line_id"), "line_id",
    )
    ends = events.groupBy("device_id", "bucket").agg(
        F.min(F.struct("received_at", "line_id", value)).alias("first"),
        F.max(F.struct("received_at", "line_id", value)).alias("last"),
    )
    per_device = Window.partitionBy("device_id").orderBy("bucket")
    across = ends.select(
        "device_id",
        F.lag(F.col(f"last.{value}")).over(per_device).alias("prev"),
        F.col(f"first.{value}").alias("curr"),
        F.lag(F.col("last.line_id")).over(per_device).alias("prev_line_id"),
        F.col("first.line_id").alias("line_id"),
    )
    if not with_first:
        across = across.where(F.col("prev").isNotNull())
    return inside.where(F.col("prev").isNotNull()).unionByName(across)


def channel_transitions_from(events: DataFrame, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Counts of consecutive (from_channel, to_channel) pairs with different channels, over all devices."""
    pairs = consecutive_pairs(events, "channel_number", bucket_secs).where(F.col("prev") != F.col("curr"))
    return pairs.groupBy(F.col("prev").alias("from_channel"), F.col("curr").alias("to_channel")).agg(
        F.count(F.lit(1)).alias("transitions"))


def channel_transitions(log: DataFrame, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Channel switches over all devices, in arrival order; copies of a line switch nothing."""
    return channel_transitions_from(transition_events(log), bucket_secs)


def next_channel_model(transitions: DataFrame) -> DataFrame:
    """Most likely next channel after each channel, its probability and the transitions behind it.

    Ties go to the smallest channel number: ``max`` over (count, -channel).
    """
    best = transitions.groupBy("from_channel").agg(
        F.sum("transitions").cast("bigint").alias("support"),
        F.max(F.struct(F.col("transitions"), (-F.col("to_channel")).alias("neg_to"))).alias("best"),
    )
    return best.select(
        "from_channel",
        (-F.col("best.neg_to")).cast("int").alias("predicted_channel"),
        (F.col("best.transitions") / F.col("support")).alias("probability"),
        "support",
    )


def channel_switch_rank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """Stationary score of the channel-switch graph (PageRank with uniform teleport and dangling mass).

    Power iteration on DataFrames: each step joins the rank vector with the
    weighted edges, sums contributions per target, and adds the teleport and
    dangling shares (a scalar subquery).  Every step is checkpointed to the
    shared checkpoint folder, which keeps the plan the same size however many
    steps run; every ``check_every`` steps the largest relative change
    decides whether to stop.
    """
    edges = transitions.select(F.col("from_channel").alias("src"), F.col("to_channel").alias("dst"),
                               F.col("transitions").cast("double").alias("w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    edges = edges.checkpoint()
    ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    has_out = edges.select(F.col("src").alias("node")).distinct().select("node", F.lit(True).alias("has_out"))
    nodes = ends.join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("channel_number"), F.lit(0.0).alias("rank"))

    rank = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    for i in range(1, max_iterations + 1):
        # Rank held by nodes without out-edges, spread evenly: a scalar subquery, evaluated once per step.
        dangling = rank.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = rank.join(edges, rank["node"] == edges["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        new = (
            rank.select("node", "has_out", F.col("rank").alias("old"))
            .join(contrib, F.col("node") == F.col("dst"), "left")
            .select("node", "has_out", "old",
                    (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / n)).alias("rank"))
        ).checkpoint()
        rank = new.drop("old")
        if i % check_every == 0:
            change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            if change is not None and change < tolerance:
                break
    else:
        raise RuntimeError(f"channel ranks still change after {max_iterations} steps")
    return rank.select(F.col("node").cast("int").alias("channel_number"), "rank")


# ---------------------------------------------------------------------------
# Power cycles.


def power_cycle_counts(log: DataFrame, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Per device with ``ON``/``OFF`` events: how often an ``OFF`` is directly followed by an ``ON``.

    Events are the power rows whose state is exactly ``ON`` or ``OFF``, in
    arrival order (received_at, then line_id); other states are skipped.
    Copies of a line sit side by side in that order and repeat the same
    state, so they add no cycle.  A box that reboots often shows up here.
    """
    events = an.power_rows(log).where(F.col("power_state").isin(*an.POWER_STATES)).select(
        "device_id", "received_at", "line_id", "power_state")
    pairs = consecutive_pairs(events, "power_state", bucket_secs, with_first=True)
    cycle = (F.col("prev") == "OFF") & (F.col("curr") == "ON")
    return pairs.groupBy("device_id").agg(F.count_if(cycle).alias("power_cycles"))


# ---------------------------------------------------------------------------
# Key-press sequences.


def button_transitions(log: DataFrame, bucket_secs: int = DEFAULT_BUCKET_SECS) -> DataFrame:
    """Counts of consecutive key presses (from_button, to_button) over all devices, in arrival order.

    Repeated presses of one key count (``VolUp`` then ``VolUp``); a copy of a
    line does not.  Buttons are read as in the per-button jobs, with ``''``
    for a press without a name.
    """
    events = an.button_rows(log).select("device_id", "received_at", "line_id", "button_name")
    pairs = consecutive_pairs(events, "button_name", bucket_secs).where(F.col("prev_line_id") != F.col("line_id"))
    return pairs.groupBy(F.col("prev").alias("from_button"), F.col("curr").alias("to_button")).agg(
        F.count(F.lit(1)).alias("transitions"))


# ---------------------------------------------------------------------------
# Purchases after browsing.

VOD_CHANNEL = "VodMediaChannel"


def purchases_after_vod_tuning(log: DataFrame, window_secs: int = 3600) -> DataFrame:
    """Per offer: purchases, and how many followed a video-on-demand tuning event of the same device.

    A purchase (a distinct priced purchase line with a device id) follows
    browsing when the device has a tuning event on a ``VodMediaChannel`` that
    arrived at most ``window_secs`` before it (or at the same instant).
    Arrival time is cut into buckets of ``window_secs``; each tuning event is
    placed in its own bucket and the next, so the look-back of every purchase
    lies inside its own (device, bucket) window partition, which holds at most
    two buckets of one device's events however busy the device is.
    """
    width = int(window_secs) * 1_000_000
    buys = (profiles.priced_purchases(log).where(F.col("device_id").isNotNull() & (F.col("device_id") != ""))
            .select("line_id", "device_id", "received_at", "offer_id").dropDuplicates(["line_id"]))
    bucket = _bucket("received_at", window_secs)
    marks = an.tuning_rows(log).where(F.col("channel_type") == VOD_CHANNEL).select(
        "device_id", "received_at", F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    events = marks.select("device_id", "received_at", "bucket", F.lit(0).alias("kind"),
                          F.lit(None).cast("string").alias("offer_id")).unionByName(
        buys.select("device_id", "received_at", bucket.alias("bucket"), F.lit(1).alias("kind"), "offer_id"))
    w = (Window.partitionBy("device_id", "bucket").orderBy("received_at", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    last_vod = F.max(F.when(F.col("kind") == 0, F.unix_micros("received_at"))).over(w)
    flagged = events.select("kind", "offer_id", "received_at", last_vod.alias("last_vod")).where(F.col("kind") == 1)
    after = F.col("last_vod").isNotNull() & (F.unix_micros("received_at") - F.col("last_vod") <= F.lit(width))
    counts = flagged.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count(F.when(after, 1)).alias("after_vod_tuning"))
    return counts.select("offer_id", "purchases", "after_vod_tuning",
                         (F.col("after_vod_tuning") / F.col("purchases")).alias("share"))


# ---------------------------------------------------------------------------
# Duration anomalies.


def viewing_duration_anomalies(log: DataFrame, factor: float = 5.0) -> DataFrame:
    """Distinct tuning lines whose duration exceeds ``factor`` times their channel's median.

    The exact median keeps one counter per distinct duration of a channel,
    not its rows, and is computed with partial aggregation; the per-channel
    medians are then joined back.  Both sides read whole rows of the same
    de-duplicated events, so the plan shuffles them once and reuses that
    shuffle; the medians side is one row per channel, and adaptive execution
    turns the join into a broadcast from its measured size.  (Counting the
    medians up front to prove them small would run the whole parse twice.)
    """
    rows = an.tuning_rows(log, min_fields=5).where(F.col("duration").isNotNull() & F.col("channel_number").isNotNull())
    events = rows.groupBy("line_id").agg(F.min(F.struct("device_id", "channel_number", "duration")).alias("event")).select(
        "line_id", "event.*")
    medians = events.groupBy("channel_number").agg(F.median("duration").alias("channel_median"))
    medians = medians.where(F.col("channel_median") > 0)
    joined = events.join(medians, "channel_number")
    return joined.where(F.col("duration") > F.lit(float(factor)) * F.col("channel_median")).select(
        "line_id", "device_id", "channel_number", "duration", "channel_median")
