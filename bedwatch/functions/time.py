"""Time handling that does not depend on the session time zone.

Instants are ``TIMESTAMP`` values; local wall-clock values (Seoul by default)
are ``TIMESTAMP_NTZ``. Conversions go through epoch microseconds so that a
session set to any zone produces the same wall-clock values, and flooring is
done on the wall-clock fields themselves.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Asia/Seoul"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def micros_to_ntz(micros: Column) -> Column:
    """Wall-clock value ``micros`` microseconds after 1970-01-01 00:00."""
    return epoch_ntz() + micros * F.expr("INTERVAL '0.000001' SECOND")


def instant_to_local(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Instant (``TIMESTAMP``) to wall-clock time in ``tz`` (``TIMESTAMP_NTZ``)."""
    utc_wall = micros_to_ntz(F.unix_micros(_col(ts)))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock value (a sortable, range-able long).

    Computed from the zone-free interval between the two wall-clock values;
    ``timestamp_diff`` would pass through the session zone and skip DST gaps.
    """
    interval = _col(ntz) - epoch_ntz()
    return (interval.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def local_to_instant_micros(ntz: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Epoch microseconds of the instant a ``tz`` wall-clock value denotes."""
    return local_micros(F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ntz)))


def floor_hour(ntz: Column | str) -> Column:
    """Wall-clock value floored to the hour, computed on its own fields."""
    c = _col(ntz)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_text(ntz: Column | str) -> Column:
    """Wall-clock value as ISO-8601 text with microseconds, built from its own fields."""
    c = _col(ntz)
    micros = F.pmod(local_micros(c), F.lit(1_000_000))
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), micros,
    )


def hour_key(ntz: Column | str) -> Column:
    """``yyyyMMddHH`` of a wall-clock value, for hourly partitions."""
    c = _col(ntz)
    return F.format_string("%04d%02d%02d%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c))


def parse_local_iso(text: Column | str) -> Column:
    """ISO-8601 local date-time text (fraction optional) to ``TIMESTAMP_NTZ``; NULL when unreadable."""
    t = _col(text)
    return F.when(t.rlike(_ISO_LOCAL), t.try_cast("timestamp_ntz"))


def local_literal(value: _dt.datetime) -> Column:
    """A naive wall-clock ``datetime`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant_to_local_hour(value: _dt.datetime, tz: str = LOCAL_TZ) -> _dt.datetime:
    """Python-side bound conversion: an instant (naive means UTC) to its local hour, naive."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    local = value.astimezone(ZoneInfo(tz))
    return local.replace(minute=0, second=0, microsecond=0, tzinfo=None)
