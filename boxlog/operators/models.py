"""Models over the log: volume forecast, fault and purchase scoring, viewing clusters.

Device features come from a per-(device, day) activity table that two
partial aggregations build from the log (:func:`device_daily_activity`); a
feature window is a sum over its days, so a model's input has one row per
device however much a device logs, and several windows cost one read of the
log.  Training uses Spark MLlib, which fits on the executors.  The training
table is checkpointed to the shared folder before fitting: scaling and the
optimiser pass over it many times, and without the checkpoint every pass
would go back to the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.functions.attributes import has_attribute, int_last, text_last
from boxlog.functions.fields import utc_day
from boxlog.operators import analyses as an
from boxlog.operators import profiles
from boxlog.operators.decode import select_events


def _count_if(cond):
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------------------
# Daily tuning volume forecast.


def daily_tuning_volume(log: DataFrame) -> DataFrame:
    """Distinct tuning lines per channel and arrival day."""
    rows = an.tuning_rows(log, min_fields=5).where(F.col("channel_number").isNotNull())
    once = rows.select("line_id", "received_at", "channel_number").dropDuplicates(["line_id"])
    return once.groupBy("channel_number", utc_day("received_at").alias("day")).agg(F.count(F.lit(1)).alias("events"))


def forecast_from_volume(volume: DataFrame, first_day: dt.date, weeks: int, horizon_days: int = 7,
                         earliest: dt.date | None = None) -> DataFrame:
    """Forecast daily volume per channel for ``horizon_days`` after ``weeks`` full weeks starting ``first_day``.

    The forecast for a day is the channel's mean volume on that weekday over
    the observed weeks, scaled by the channel's linear trend in weekly totals
    (least squares over week numbers 0..weeks-1, extrapolated one week).  Days
    without events count as zero, so no channel-by-day grid is needed: every
    sum is taken over the days that have rows.  Days from ``earliest`` up to
    ``first_day`` are too few for a week of their own; they count for the mean
    of their weekday, but not for the trend.
    """
    start = F.lit(first_day)
    obs = volume.select(
        "channel_number", "events", "day",
        F.floor(F.datediff("day", start) / 7).cast("int").alias("week"),
        F.pmod(F.datediff("day", start), F.lit(7)).alias("weekday"),
    ).where((F.col("week") < weeks) & (F.col("day") >= F.lit(earliest or first_day)))
    n = float(weeks)
    sum_k = sum(range(weeks))
    sum_k2 = sum(k * k for k in range(weeks))
    per_channel = obs.where("week >= 0").groupBy("channel_number").agg(
        F.sum("events").alias("total"),
        F.sum(F.col("week") * F.col("events")).alias("week_weighted"),
    )
    denominator = n * sum_k2 - sum_k * sum_k
    slope = (F.lit(n) * F.col("week_weighted") - F.lit(float(sum_k)) * F.col("total")) / F.lit(float(denominator or 1))
    mean_week = F.col("total") / F.lit(n)
    next_week = F.greatest(mean_week + slope * F.lit(n - sum_k / n), F.lit(0.0))
    trend = per_channel.select(
        "channel_number", "total",
        F.when(F.col("total") > 0, next_week / mean_week).otherwise(F.lit(0.0)).alias("scale"))
    extra = (first_day - (earliest or first_day)).days  # the weekdays just before the first day occur once more
    occurs = F.lit(n) + (F.col("weekday") >= 7 - extra).cast("int")
    seasonal = obs.groupBy("channel_number", "weekday").agg(F.sum("events").alias("events")).select(
        "channel_number", "weekday", (F.col("events") / occurs).alias("weekday_mean"))
    horizon_start = first_day + dt.timedelta(days=7 * weeks)
    days = F.sequence(F.lit(horizon_start), F.lit(horizon_start + dt.timedelta(days=horizon_days - 1)))
    ahead = trend.select("channel_number", "scale", F.explode(days).alias("day")).withColumn(
        "weekday", F.pmod(F.datediff("day", start), F.lit(7)))
    joined = ahead.join(seasonal, ["channel_number", "weekday"], "left")
    return joined.select(
        "channel_number", "day",
        (F.coalesce("weekday_mean", F.lit(0.0)) * F.col("scale")).alias("forecast_events"),
    )


def daily_volume_forecast(log: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Daily tuning volume per channel for the days after the log's last one, from all its days."""
    volume = daily_tuning_volume(log).checkpoint()
    first, last = volume.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return volume.select("channel_number", "day", F.lit(0.0).alias("forecast_events")).limit(0)
    weeks = max(1, ((last - first).days + 1) // 7)
    start = last - dt.timedelta(days=7 * weeks - 1)
    return forecast_from_volume(volume, start, weeks, horizon_days, min(first, start))


# ---------------------------------------------------------------------------
# Per-device activity features.

_COUNTS = ("lines", "tuning", "power", "purchases", "buttons", "recordings", "diagnostics")


def device_daily_activity(log: DataFrame) -> DataFrame:
    """One row per (device, UTC arrival day): what every feature window is summed from.

    Two passes over the log, each a partial aggregation to (device, day): the
    split-only pass counts well-formed lines per kind of event, and the parse
    pass, which parses only tuning and diagnostic payloads, adds the viewing
    mix, duration sums, a HyperLogLog sketch of the channels watched and the
    bad-block lines.  The result is far smaller than the log, so a job
    checkpoints it once and derives any number of training or scoring windows
    from it without reading the log again.
    """
    code = F.col("event_code")
    day = utc_day("received_at").alias("day")
    counts = profiles._well_formed_records(log).groupBy("device_id", day).agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(code == an.TUNING).alias("tuning"),
        _count_if(code == an.POWER).alias("power"),
        _count_if(code.isin(*an.PURCHASE)).alias("purchases"),
        _count_if(code == an.BUTTON).alias("buttons"),
        _count_if(code.isin(*an.RECORDING)).alias("recordings"),
        _count_if(code == an.DIAGNOSTIC).alias("diagnostics"),
    )
    parsed = select_events(log, [an.TUNING, an.DIAGNOSTIC], min_fields=5,
                           columns=("received_at", "device_id", "field_count", "event_code"))
    tuning = (code == an.TUNING) & (F.col("field_count") >= 6)
    junk = (code == an.DIAGNOSTIC) & F.col("payload").contains("<d>") & has_attribute("attrs", an.BAD_BLOCKS)
    duration = F.when(tuning, int_last("attrs", "Duration"))
    channel_type = text_last("attrs", "ChannelType")
    viewing = parsed.where(F.col("device_id").isNotNull()).groupBy("device_id", day).agg(
        _count_if(tuning & (channel_type == an.LIVE_TV)).alias("live_events"),
        _count_if(tuning & (channel_type == "VodMediaChannel")).alias("vod_events"),
        F.sum(duration).alias("duration_sum"),
        F.count(duration).alias("duration_n"),
        F.hll_sketch_agg(F.when(tuning, int_last("attrs", "ChannelNumber")), HLL_LG_K).alias("channel_sketch"),
        _count_if(junk).alias("bad_block_lines"),
    )
    return counts.join(viewing, ["device_id", "day"], "left")


# Precision of the per-day channel sketches (2^12 registers, about 1.6% error).
HLL_LG_K = 12


def features_from_daily(daily: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per-device features over the days in ``[start, end)`` (all days when open), from :func:`device_daily_activity`."""
    rows = daily
    if start is not None:
        rows = rows.where(F.col("day") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("day") < F.lit(end))
    totals = rows.groupBy("device_id").agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.coalesce(F.sum("live_events"), F.lit(0)).alias("live_events"),
        F.coalesce(F.sum("vod_events"), F.lit(0)).alias("vod_events"),
        (F.sum("duration_sum") / F.sum("duration_n")).alias("mean_duration"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("channel_sketch", True)), F.lit(0)).alias("channels"),
        F.coalesce(F.sum("bad_block_lines"), F.lit(0)).alias("bad_block_lines"),
    )
    total = F.greatest(F.col("lines"), F.lit(1))
    return totals.select(
        "device_id", "lines", "purchases", "diagnostics", "bad_block_lines",
        F.log1p("lines").alias("log_lines"),
        (F.col("tuning") / total).alias("tuning_share"),
        (F.col("buttons") / total).alias("button_share"),
        (F.col("recordings") / total).alias("recording_share"),
        (F.col("power") / total).alias("power_share"),
        (F.col("live_events") / F.greatest(F.col("tuning"), F.lit(1))).alias("live_share"),
        (F.col("vod_events") / F.greatest(F.col("tuning"), F.lit(1))).alias("vod_share"),
        F.log1p(F.coalesce(F.col("mean_duration"), F.lit(0.0))).alias("log_mean_duration"),
        F.log1p("channels").alias("log_channels"),
    )


def device_features(log: DataFrame) -> DataFrame:
    """Per-device activity counts and viewing mix over the whole log."""
    return features_from_daily(device_daily_activity(log))


FEATURES = ("log_lines", "tuning_share", "button_share", "recording_share", "power_share",
            "live_share", "vod_share", "log_mean_duration", "log_channels")


def _assembler(cols):
    return VectorAssembler(inputCols=list(cols), outputCol="raw_features", handleInvalid="keep")


# ---------------------------------------------------------------------------
# Viewing clusters.


def device_viewing_clusters(log: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster devices by their viewing mix with k-means on standardised features."""
    feats = device_features(log).checkpoint()
    pipeline = Pipeline(stages=[
        _assembler(FEATURES),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    return scored.select("device_id", F.col("cluster").cast("int").alias("cluster"), *FEATURES)


# ---------------------------------------------------------------------------
# Purchase propensity.


def purchase_training_table(log: DataFrame, offers: DataFrame | None, cut: dt.date, daily: DataFrame | None = None,
                            history_days: int = 21) -> DataFrame:
    """Per device: features of the ``history_days`` before ``cut``, and whether it bought an offer from then on (1.0) or not (0.0).

    With ``offers`` only purchases of catalogue offers count.  ``daily`` is
    the log's :func:`device_daily_activity`, if it is at hand.
    """
    daily = device_daily_activity(log) if daily is None else daily
    feats = features_from_daily(daily, cut - dt.timedelta(days=history_days), cut)
    bought = profiles.priced_purchases(log).where(F.col("device_id").isNotNull() & (utc_day("received_at") >= F.lit(cut)))
    if offers is not None:
        bought = bought.join(offers.select("offer_id"), "offer_id", "left_semi")
    buyers = bought.select("device_id").distinct().withColumn("bought", F.lit(1.0))
    return feats.join(buyers, "device_id", "left").fillna(0.0, ["bought"])


def fit_purchase_model(table: DataFrame):
    """Logistic regression on the viewing features."""
    return Pipeline(stages=[
        _assembler(FEATURES),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="bought", regParam=0.01, maxIter=50),
    ]).fit(table)


def offer_purchase_propensity(log: DataFrame, offers: DataFrame | None = None, history_days: int = 21) -> DataFrame:
    """Each device's likelihood of buying an offer in the week after the log, from its recent viewing.

    The model (logistic regression) learns which devices bought in the log's
    last week from what they did before it.  A device without recent lines is
    scored as one without any activity.  ``propensity`` is null where the log
    has no day before its last week to learn from.
    """
    daily = device_daily_activity(log).checkpoint()
    last = daily.agg(F.max("day")).first()[0]
    devices = daily.select("device_id").distinct()
    cut = last - dt.timedelta(days=6) if last else None
    if cut is None or daily.where(F.col("day") < F.lit(cut)).isEmpty():
        return devices.select("device_id", F.lit(None).cast("double").alias("propensity"), F.lit(None).cast("boolean").alias("bought_last_week"))
    train = purchase_training_table(log, offers, cut, daily, history_days).checkpoint()
    end = last + dt.timedelta(days=1)
    recent = features_from_daily(daily, end - dt.timedelta(days=history_days), end)
    scored = fit_purchase_model(train).transform(devices.join(recent, "device_id", "left").fillna(0))
    return scored.select("device_id", vector_to_array("probability")[1].alias("propensity")).join(
        train.select("device_id", F.col("bought").cast("boolean").alias("bought_last_week")), "device_id", "left")


# ---------------------------------------------------------------------------
# Fault classifier.


def fault_training_table(log_or_daily: DataFrame, registry: DataFrame, label_start: dt.datetime,
                         label_days: int = 7, history_days: int = 21) -> DataFrame:
    """Per device: features from ``history_days`` before ``label_start`` and whether it reports bad blocks after.

    A device reports bad blocks when a bad-block diagnostic line of it
    arrives within ``label_days`` from ``label_start`` (a UTC midnight).
    Accepts the log or its :func:`device_daily_activity` table.
    """
    daily = log_or_daily if "channel_sketch" in log_or_daily.columns else device_daily_activity(log_or_daily)
    label_day = label_start.date() if isinstance(label_start, dt.datetime) else label_start
    feats = features_from_daily(daily, label_day - dt.timedelta(days=history_days), label_day)
    future = daily.where((F.col("day") >= F.lit(label_day))
                         & (F.col("day") < F.lit(label_day + dt.timedelta(days=label_days))))
    labels = future.where(F.col("bad_block_lines") > 0).select("device_id").distinct().withColumn("faulty", F.lit(1.0))
    known = registry.select("device_id").distinct().withColumn("registered", F.lit(1.0))
    table = (feats.join(labels, "device_id", "left").join(known, "device_id", "left")
             .fillna(0.0, ["faulty", "registered"]))
    return table.withColumn("log_past_bad_blocks", F.log1p("bad_block_lines"))


FAULT_FEATURES = FEATURES + ("log_past_bad_blocks", "registered")


def fit_fault_model(table: DataFrame):
    """Logistic regression on the fault features."""
    return Pipeline(stages=[
        _assembler(FAULT_FEATURES),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="faulty", regParam=0.01, maxIter=50),
    ]).fit(table)


def device_fault_classifier(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Train on the last full week as labels, then score every device for the week after the log.

    Returns ``device_id, fault_probability`` from the most recent
    ``history_days`` of activity, plus the label the model was trained on.
    """
    first, last = log.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return log.select(F.lit(None).cast("string").alias("device_id"), F.lit(0.0).alias("fault_probability"),
                          F.lit(False).alias("faulty_last_week")).limit(0)
    end = last.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    label_start = end - dt.timedelta(days=7)
    daily = device_daily_activity(log).checkpoint()
    train = fault_training_table(daily, registry, label_start).checkpoint()
    model = fit_fault_model(train)
    current = fault_training_table(daily, registry, end).checkpoint()
    scored = model.transform(current).select("device_id", vector_to_array("probability")[1].alias("fault_probability"))
    return scored.join(train.select("device_id", F.col("faulty").cast("boolean").alias("faulty_last_week")),
                       "device_id", "left")
