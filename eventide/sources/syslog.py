"""Syslog lines: the ``<PRI>`` prefix split into facility and severity.

Lines arrive from a listener; the parser keeps every line, flagging those
without a usable prefix instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import col_of

PRI_PREFIX = "^<([0-9]{1,3})>"
MAX_PRI = 191


def parse_syslog(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``facility``, ``severity``, ``body`` and ``valid``.

    Valid lines start with ``<``, one to three ASCII digits giving a PRI of at
    most 191, and ``>``: facility is PRI div 8, severity PRI mod 8 and the body
    is the rest.  Other lines keep the whole line as body.
    """
    text = col_of(line)
    prefix = F.regexp_extract(text, PRI_PREFIX, 0)
    pri = F.regexp_extract(text, PRI_PREFIX, 1).try_cast("int")
    valid = (F.length(prefix) > 0) & (pri <= MAX_PRI)
    return df.select(
        "*",
        F.when(valid, F.floor(pri / 8).cast("int")).alias("facility"),
        F.when(valid, F.pmod(pri, F.lit(8)).cast("int")).alias("severity"),
        F.when(valid, F.substr(text, F.length(prefix) + 1)).otherwise(text).alias("body"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
