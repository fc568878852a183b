"""Time arithmetic on epoch seconds.

Every function here is independent of the session time zone: dates and hours are computed from
epoch arithmetic, or from TIMESTAMP_NTZ values that carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# Local time of the fact store: a fixed shift of two hours, all year.
LOCAL_SHIFT_S = 7200

_DAY_S = 86400
_EPOCH_NTZ_TEXT = "1970-01-01 00:00:00"


def epoch_date(epoch_s: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_s / _DAY_S).cast(IntegerType()))


def epoch_hour(epoch_s: Column) -> Column:
    """UTC hour of day (0 to 23) of an epoch-seconds value."""
    return (F.pmod(epoch_s, F.lit(_DAY_S)) / 3600).cast(IntegerType())


def local_date(snapshot_ts: Column, shift_s: int = LOCAL_SHIFT_S) -> Column:
    """Date of the partition a snapshot is stored under: the UTC date of snapshot_ts + shift."""
    return epoch_date(snapshot_ts + F.lit(shift_s))


def local_hour(snapshot_ts: Column, shift_s: int = LOCAL_SHIFT_S) -> Column:
    """Hour of the partition a snapshot is stored under: the UTC hour of snapshot_ts + shift."""
    return epoch_hour(snapshot_ts + F.lit(shift_s))


def fact_file_name(snapshot_ts: Column, shift_s: int = LOCAL_SHIFT_S) -> Column:
    """Name of a snapshot's fact file: the shifted epoch in decimal, then .csv."""
    return F.concat((snapshot_ts + F.lit(shift_s)).cast("string"), F.lit(".csv"))


def file_stem_epoch(file_name: Column) -> Column:
    """The integer stem of a file name such as 1710596200.pb or 1710603400.csv, else null."""
    return F.regexp_extract(file_name, r"^([0-9]+)\.[A-Za-z]+$", 1).try_cast(LongType())


def zoned_wall_clock(epoch_s: Column, zone: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in a named zone, by the time-zone database."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz_from_epoch(epoch_s))


def seconds_between_ntz(start: Column, end: Column) -> Column:
    """Whole seconds from one TIMESTAMP_NTZ to another."""
    return F.timestamp_diff("SECOND", start, end)


def ntz_from_epoch(epoch_s: Column) -> Column:
    """The UTC wall clock of an epoch-seconds value, as TIMESTAMP_NTZ."""
    return F.lit(_EPOCH_NTZ_TEXT).cast("timestamp_ntz") + F.make_dt_interval(secs=epoch_s.cast("decimal(18,6)"))
