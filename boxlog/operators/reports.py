"""Plain-text renderings of analysis results, and the catalogue of analyses they cover.

Two report shapes exist: a row report prints one ``(key,value)`` line per
result row, and a summary report prints ``label : number`` lines for totals.
Rendering is a column expression, so a report is written by the executors
straight from the result DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxlog.operators import analyses as an

# The core analyses, in the order they are run and reported.
ROW_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_devices_by_duration": an.top_devices_by_duration,
    "top_channels_by_duration": an.top_channels_by_duration,
    "live_tv_events_by_device": an.live_tv_events_by_device,
    "power_state_events_by_device": an.power_state_events_by_device,
    "max_price_by_offer": an.max_price_by_offer,
    "junk_records": an.junk_records,
    "devices_by_button": an.devices_by_button,
    "durations_by_program": an.durations_by_program,
    "once_events_by_device": an.once_events_by_device,
}

# Totals and the label printed before each number; a total with several rows
# puts its first column after the label.
TOTALS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "live_tv_device_total": (an.live_tv_device_total, "Live TV devices"),
    "power_state_device_totals": (an.power_state_device_totals, "Devices reporting"),
    "duration_extremes": (an.duration_extremes, "Recording duration"),
    "junk_record_total": (an.junk_record_total, "Bad-block lines"),
    "once_device_total": (an.once_device_total, "One-off recording devices"),
}


def _text(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.ArrayType):
        return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", ", "null"), F.lit("]"))
    return F.coalesce(c.cast("string"), F.lit("null"))


def row_report(result: DataFrame) -> DataFrame:
    """One ``(key,value)`` line per row: the row's columns in order, comma-separated, in parentheses."""
    parts = [_text(F.col(f.name), f.dataType) for f in result.schema.fields]
    return result.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def summary_report(totals: DataFrame, label: str) -> DataFrame:
    """``label : number`` lines.

    A one-column total gives one line per row.  With a text first column
    (such as a power state) that value joins the label; every other numeric
    column gives its own line named after the column.
    """
    fields = totals.schema.fields
    lines = []
    if isinstance(fields[0].dataType, T.StringType) and len(fields) == 2:
        lines.append(F.concat_ws(" ", F.lit(label), F.col(fields[0].name), F.lit(":"), _text(F.col(fields[1].name), fields[1].dataType)))
    elif len(fields) == 1:
        lines.append(F.concat_ws(" ", F.lit(label), F.lit(":"), _text(F.col(fields[0].name), fields[0].dataType)))
    else:
        for f in fields:
            lines.append(F.concat_ws(" ", F.lit(f"{label} {f.name}"), F.lit(":"), _text(F.col(f.name), f.dataType)))
    return totals.select(F.explode(F.array(*lines)).alias("value"))
