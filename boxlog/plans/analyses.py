"""Job entry points for the core analyses: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder that holds ``box_log.parquet`` and the reference
tables.  Each job reads what it needs with a declared schema and returns a
lazy DataFrame; nothing runs until the caller acts on it.

Lines an analysis cannot use are skipped (and listed by the rejects job).
With ``on_error="fail"`` the job instead checks the lines it depends on first
and raises :class:`~boxlog.operators.tables.RejectedLine` on the first bad one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxlog.operators import analyses as ops
from boxlog.operators.tables import require_usable
from boxlog.sources.box_log import read_box_log

ON_ERROR = ("skip", "fail")


def _log(
    spark: SparkSession, tables_dir: str, codes, on_error: str, numbers=(), min_fields: int = 6, guarded: bool = False,
) -> DataFrame:
    """The log, in strict mode after a check of what the analysis reads: numbers, fields, guarded payloads."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    log = read_box_log(spark, tables_dir)
    return require_usable(log, codes, numbers, min_fields, guarded) if on_error == "fail" else log


def top_devices_by_duration(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Five devices with the longest single tuning event."""
    return ops.top_devices_by_duration(_log(spark, tables_dir, [ops.TUNING], on_error, ["Duration"]))


def top_channels_by_duration(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Five channel numbers with the longest single tuning event."""
    return ops.top_channels_by_duration(_log(spark, tables_dir, [ops.TUNING], on_error, ["Duration", "ChannelNumber"], min_fields=5))


def live_tv_events_by_device(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Live-TV tuning events per device, most active first."""
    return ops.live_tv_events_by_device(_log(spark, tables_dir, [ops.TUNING], on_error))


def live_tv_device_total(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Distinct devices with a live-TV tuning event."""
    return ops.live_tv_device_total(_log(spark, tables_dir, [ops.TUNING], on_error))


def power_state_events_by_device(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Power events per state (ON, OFF) and device."""
    return ops.power_state_events_by_device(_log(spark, tables_dir, [ops.POWER], on_error))


def power_state_device_totals(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Distinct devices that reported ON, and separately OFF."""
    return ops.power_state_device_totals(_log(spark, tables_dir, [ops.POWER], on_error))


def max_price_by_offer(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Highest price paid per video-on-demand offer."""
    return ops.max_price_by_offer(_log(spark, tables_dir, ops.PURCHASE, on_error, ["Price"], min_fields=5))


def duration_extremes(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Longest and shortest code-118 recording duration."""
    return ops.duration_extremes(_log(spark, tables_dir, [ops.RECORDING_118], on_error, ["DurationSecs"], min_fields=5))


def junk_records(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Diagnostic lines that report bad blocks."""
    return ops.junk_records(_log(spark, tables_dir, [ops.DIAGNOSTIC], on_error, min_fields=5, guarded=True))


def junk_record_total(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Number of diagnostic lines that report bad blocks."""
    return ops.junk_record_total(_log(spark, tables_dir, [ops.DIAGNOSTIC], on_error, min_fields=5, guarded=True))


def devices_by_button(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Every device per remote button, duplicates kept."""
    return ops.devices_by_button(_log(spark, tables_dir, [ops.BUTTON], on_error))


def button_press_counts(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Presses per button and device."""
    return ops.button_press_counts(_log(spark, tables_dir, [ops.BUTTON], on_error))


def durations_by_program(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """All recording durations per program, duplicates kept."""
    return ops.durations_by_program(_log(spark, tables_dir, ops.RECORDING, on_error, ["DurationSecs"], min_fields=5, guarded=True))


def program_duration_counts(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Occurrences of each duration per program."""
    return ops.program_duration_counts(_log(spark, tables_dir, ops.RECORDING, on_error, ["DurationSecs"], min_fields=5, guarded=True))


def once_events_by_device(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """One-off recordings per device, most active first."""
    return ops.once_events_by_device(_log(spark, tables_dir, ops.RECORDING, on_error, guarded=True))


def once_device_total(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Distinct devices with a one-off recording."""
    return ops.once_device_total(_log(spark, tables_dir, ops.RECORDING, on_error, guarded=True))
