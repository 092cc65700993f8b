"""Time expressions of the lake.

All lake times are zone-less UTC wall-clock times (``TIMESTAMP_NTZ``), so none
of these expressions depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.schemas import BATCH_ID_PATTERN

# Daily runs at 07:00 UTC search [run - 27 h, run + 21 h): 48 hours that
# overlap the previous run's range by 24 hours.
RUN_HOUR = 7
RANGE_BEFORE_HOURS = 27
RANGE_AFTER_HOURS = 21


def parse_created_at(c: Column | str) -> Column:
    """ISO creation text -> zone-less timestamp of whole seconds.

    Reads the first 19 characters as ``yyyy-MM-dd HH:mm:ss`` with 'T' or a
    space between date and time; fraction and zone suffix are ignored.  Null
    stays null; any other text raises (ANSI mode), failing the job.
    """
    return F.to_timestamp_ntz(_spaced(c), F.lit("yyyy-MM-dd HH:mm:ss"))


def _spaced(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 19)
    return F.when(F.substring(head, 11, 1) == F.lit("T"),
                  F.overlay(head, F.lit(" "), F.lit(11), F.lit(1))).otherwise(head)


def readable_time(c: Column | str) -> Column:
    """Whether :func:`parse_created_at` can read a text (null -> false)."""
    return F.try_to_timestamp(_spaced(c), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def utc_offset_seconds(c: Column | str) -> Column:
    """Seconds that a creation text's clock is ahead of UTC; null unless the text has the full form.

    That is yyyy-MM-dd, 'T' or a space, HH:mm:ss, an optional fraction, and 'Z',
    an offset of at most 18 hours as +HH:mm or -HH:mm, or nothing for UTC.
    """
    c = F.col(c) if isinstance(c, str) else c
    form = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|([+-])([0-9]{2}):([0-5][0-9]))?\z"
    hours, minutes = (F.coalesce(F.regexp_extract(c, form, i).try_cast("int"), F.lit(0)) for i in (2, 3))
    seconds = (hours * 60 + minutes) * 60
    signed = F.when(F.regexp_extract(c, form, 1) == "-", -seconds).otherwise(seconds)
    return F.when(c.rlike(form) & (seconds <= 18 * 3600), signed).cast("bigint")


def is_batch_id(c: Column | str) -> Column:
    """Whether a value is a real time in the batch id form yyyyMMdd'T'HHmmss (null -> false)."""
    c = F.col(c) if isinstance(c, str) else c
    real = F.try_to_timestamp(F.when(c.rlike(rf"\A{BATCH_ID_PATTERN}\z"), c), F.lit("yyyyMMdd'T'HHmmss"))
    return real.isNotNull()


def batch_id_of(ts: Column | str) -> Column:
    """Run time -> batch id text ``yyyyMMdd'T'HHmmss`` (zone independent)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d%02d%02dT%02d%02d%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts), F.second(ts).cast("int"))


def day_label_of(ts: Column | str) -> Column:
    """Run time -> day label ``yyyyMMdd``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d%02d%02d", F.year(ts), F.month(ts), F.dayofmonth(ts))


def iso_with_00z(ts: Column | str) -> Column:
    """Time -> ``yyyy-MM-dd'T'HH:mm:ss`` followed by the literal ``.00Z``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.00Z", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts).cast("int"))


def batch_time(batch_id: Column | str) -> Column:
    """Batch id text -> run time (zone-less)."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.to_timestamp_ntz(b, F.lit("yyyyMMdd'T'HHmmss"))


def range_start(run: Column) -> Column:
    return run - F.expr(f"INTERVAL {RANGE_BEFORE_HOURS} HOURS")


def range_end(run: Column) -> Column:
    return run + F.expr(f"INTERVAL {RANGE_AFTER_HOURS} HOURS")


def covering_run_times(ts: Column | str) -> Column:
    """The two daily run times whose ranges contain ``ts`` (array, ascending).

    Run L covers ts when L - 27 h <= ts < L + 21 h, so the later covering run
    is the last 07:00 at or before ts + 27 h, i.e. 07:00 on the date of
    ts + 20 h, and the earlier one is a day before it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    shift = RANGE_BEFORE_HOURS - RUN_HOUR  # 20 hours
    day = F.to_date(ts + F.expr(f"INTERVAL {shift} HOURS"))
    later = day.cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")
    earlier = later - F.expr("INTERVAL 1 DAY")
    return F.array(earlier, later)


def ntz_literal(value: datetime) -> Column:
    """A fixed clock value as a zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
