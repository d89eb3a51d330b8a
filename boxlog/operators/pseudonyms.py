"""Replace device ids by pseudonyms, so that a log can be given to others."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxlog.functions.fields import DEVICE_FIELD, field, split_fields

BLOCK = 64  # bytes that SHA-256 reads at a time


def pseudonymise(log: DataFrame, secret: bytes) -> DataFrame:
    """The log with every non-empty device id replaced by its HMAC-SHA-256 under ``secret``, in hex; all else stays verbatim.

    The same secret gives the same pseudonyms in every run.  It reaches the tasks as data, not as part of the query, because
    Spark writes the text of queries to its logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (secret if len(secret) <= BLOCK else hashlib.sha256(secret).digest()).ljust(BLOCK, b"\0")
    pads = log.sparkSession.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner_pad BINARY, outer_pad BINARY")
    inner, outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()
    device = field(split_fields("line"), DEVICE_FIELD)
    pseudonym = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, device.cast("binary")), 256))), 256)
    start = F.length(F.substring_index("line", "^", DEVICE_FIELD)) + 2
    return log.withColumn("line", F.when(device != "", F.overlay("line", pseudonym, start, F.length(device))).otherwise(F.col("line")))
