"""Timestamps: validating and parsing ISO text, and rounding to whole seconds.

Values are zone-less (timestamp_ntz). An offset or Z is accepted and ignored: the written wall
time is kept, never shifted, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally T or one space and HH:mm:ss with up to six fraction digits,
# then optionally Z or +HH:mm / -HH:mm. The first group is all but the zone.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?)(?:Z|[+-]\d{2}:\d{2})?$"
)


def _wall_text(text: Column) -> Column:
    """The text without its zone and the space around it, or an empty text if malformed."""
    return F.regexp_extract(F.regexp_replace(text, r"^\s+|\s+$", ""), TIMESTAMP_PATTERN, 1)


def parse_timestamp(text: Column) -> Column:
    """Wall time written in the text; null for null, malformed or impossible values."""
    return _wall_text(text).try_cast("timestamp_ntz")


def timestamp_valid(text: Column) -> Column:
    """True for null text and for text that parses; false otherwise."""
    return text.isNull() | parse_timestamp(text).isNotNull()


def conform_datetime(ts: Column) -> Column:
    """Round a timestamp_ntz to the nearest whole second, halves up.

    Built from an offset in microseconds, which never consults the session zone.
    """
    half, second = 500_000, 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.timestamp_add("MICROSECOND", half - F.pmod(micros + half, F.lit(second)), ts)


def file_time(path: Column) -> Column:
    """Landing time stamped in a file name: the yyyyMMdd_HHmmss after 'transactions_'."""
    stamp = r"^.*?transactions_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2}).*$"
    text = F.regexp_replace(path, stamp, "$1-$2-$3 $4:$5:$6")
    return F.when(path.rlike(stamp), text).try_cast("timestamp_ntz")
