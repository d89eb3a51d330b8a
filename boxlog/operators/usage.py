"""Daily usage per device: the base of reports on viewing, purchases and recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.functions.attributes import decimal_last_nonempty, has_attribute, int_last, text_last
from boxlog.functions.fields import utc_day
from boxlog.operators import analyses as an
from boxlog.operators.decode import decode_payload, guard, split_log
from boxlog.operators.tables import reject_reason

USAGE_LINES = "line_id BIGINT, received_at TIMESTAMP, device_id STRING, event_code INT, secs INT, live BOOLEAN, price DOUBLE, counted BOOLEAN"
USAGE_KEYS = ["device_id", "day"]
USAGE = ("device_id STRING, day DATE, lines BIGINT, tunings BIGINT, viewing_secs BIGINT, live_tv_secs BIGINT, purchases BIGINT, "
         "spend DOUBLE, button_presses BIGINT, recordings BIGINT, bad_block_lines BIGINT")


def usage_lines(log: DataFrame) -> DataFrame:
    """The usable lines of devices, repeats kept, with the few values that daily usage needs.

    ``counted`` tells whether a recording or a diagnostic line counts: both need a payload with ``<d>``, the latter bad blocks, too.
    """
    split = split_log(log).where(F.col("event_code").isNotNull() & (F.col("device_id") != ""))
    events = decode_payload(split, ["line_id", "received_at", "device_id", "event_code"])
    code = F.col("event_code")
    events = events.where(reject_reason(code, F.col("device_id"), F.col("bad_xml"), F.col("attrs")).isNull())
    tuning = code == an.TUNING
    return events.select(
        "line_id", "received_at", "device_id", "event_code",
        F.when(tuning, int_last("attrs", "Duration")).alias("secs"),
        F.when(tuning, text_last("attrs", "ChannelType") == an.LIVE_TV).alias("live"),
        F.when(code.isin(*an.PURCHASE), decimal_last_nonempty("attrs", "Price")).alias("price"),
        F.when(code.isin(*an.RECORDING), guard()).when(code == an.DIAGNOSTIC, guard() & has_attribute("attrs", an.BAD_BLOCKS)).alias("counted"))


def usage_by_day(lines: DataFrame) -> DataFrame:
    """Usage per device and UTC day of arrival, from distinct lines of :func:`usage_lines`."""
    code = F.col("event_code")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return lines.groupBy("device_id", utc_day("received_at").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(code == an.TUNING).alias("tunings"),
        total("secs").alias("viewing_secs"),
        total(F.when(F.col("live"), F.col("secs"))).alias("live_tv_secs"),
        F.count_if(code.isin(*an.PURCHASE)).alias("purchases"),
        total("price").cast("double").alias("spend"),
        F.count_if(code == an.BUTTON).alias("button_presses"),
        F.count_if(code.isin(*an.RECORDING) & F.col("counted")).alias("recordings"),
        F.count_if((code == an.DIAGNOSTIC) & F.col("counted")).alias("bad_block_lines"))
