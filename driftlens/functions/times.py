"""Time column functions.

Capture times are 14-digit UTC strings (``yyyyMMddHHmmss``); forum times are epoch seconds.  Every
function here gives the same answer whatever the session time zone is: instants are parsed with an
explicit ``Z`` offset and wall times are computed on ``TIMESTAMP_NTZ`` values.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Zurich"
TS14_PATTERN = r"^[0-9]{14}\z"
_TS_FORMAT = "yyyyMMddHHmmss"


def is_ts14(ts: Column) -> Column:
    """True when the text is exactly 14 digits."""
    return F.coalesce(ts.rlike(TS14_PATTERN), F.lit(False))


def capture_instant(ts: Column) -> Column:
    """The UTC instant of a 14-digit capture time; null unless it is a valid date and time."""
    return F.when(
        is_ts14(ts), F.try_to_timestamp(F.concat(ts, F.lit("Z")), F.lit(_TS_FORMAT + "X"))
    )


def capture_wall_utc(ts: Column) -> Column:
    """The UTC wall time of a capture as ``TIMESTAMP_NTZ``; null for malformed times."""
    return F.when(capture_instant(ts).isNotNull(), F.to_timestamp_ntz(ts, F.lit(_TS_FORMAT)))


def wall_time_in_zone(utc_wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant given as its UTC wall time.

    When clocks go back, two instants give the same local time; keep the UTC value beside it for
    ordering.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def capture_local(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall time of a 14-digit capture time in ``zone``."""
    return wall_time_in_zone(capture_wall_utc(ts), zone)


def quarter_key(ts: Column) -> Column:
    """``yyyy-Qn`` of a 14-digit time, n from 1 to 4 by month."""
    month = F.substring(ts, 5, 2).cast("int")
    return F.concat(F.substring(ts, 1, 4), F.lit("-Q"), (F.floor((month - 1) / 3) + 1).cast("string"))


def period_key(ts: Column, mode: str) -> Column:
    """Sampling period of a 14-digit time: ``yyyy``, ``yyyy-Qn``, ``yyyyMM``, or the whole time."""
    if mode == "yearly":
        return F.substring(ts, 1, 4)
    if mode == "quarterly":
        return quarter_key(ts)
    if mode == "monthly":
        return F.substring(ts, 1, 6)
    return ts


def report_month(ts: Column) -> Column:
    """``yyyy-MM`` of a 14-digit time."""
    return F.concat(F.substring(ts, 1, 4), F.lit("-"), F.substring(ts, 5, 2))


def nan_to_null(x: Column) -> Column:
    """Map NaN to null, leaving other values unchanged."""
    return F.when(~F.isnan(x), x)


def epoch_wall_utc(seconds: Column) -> Column:
    """Naive UTC time of epoch seconds, truncated to whole microseconds; null for null or NaN."""
    clean = nan_to_null(seconds.try_cast("double"))
    micros = (clean * 1000000.0).try_cast("long")
    # Days apart from the rest of the day, so that times far ahead (milliseconds, say) fit the interval.
    day = F.lit(86_400_000_000).cast("long")
    days = F.floor(micros / day).cast("int")
    secs = (F.pmod(micros, day).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(
        clean.isNotNull(), epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)
    )


def checked_zone(zone: str) -> str:
    """``zone`` if it names a known time zone, else ``UTC`` (local times then equal UTC times)."""
    try:
        ZoneInfo(zone)
        return zone
    except Exception:
        return "UTC"


def epoch_month(seconds: Column) -> Column:
    """``yyyy-MM`` of epoch seconds in UTC."""
    return F.date_format(epoch_wall_utc(seconds), "yyyy-MM")
