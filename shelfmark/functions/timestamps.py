"""ISO-8601 parsing and rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, optional time (seconds and fraction optional), optional offset or Z,
# optional bracketed zone id after an offset.  T and Z in either case.
ISO_SHAPE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[Tt](\d{2}):(\d{2})(?::([0-5]\d)(?:\.(\d{1,9}))?)?"
    r"([Zz]|[+-]\d{2}:\d{2}(?::\d{2})?)?(\[[^\]\s]+\])?)?\z"
)


def parse_iso_instant(raw: Column, zone: str = "UTC") -> Column:
    """Parse offset, zoned, instant, local date-time and local date shapes into a timestamp.

    Local shapes are read in ``zone``.  Anything else, including impossible dates,
    gives null; fractions beyond microseconds are cut.
    """
    ok = raw.rlike(ISO_SHAPE)

    def g(i: int) -> Column:
        return F.regexp_extract(raw, ISO_SHAPE, i)

    has_time = g(4) != ""
    offset = F.upper(g(8))
    bracket = g(9)
    # A bracketed zone needs an offset in front of it.
    shape_ok = ok & ~((bracket != "") & (offset == "")) & ~((offset != "") & ~has_time)
    hour = F.when(has_time, g(4)).otherwise(F.lit("00"))
    minute = F.when(has_time, g(5)).otherwise(F.lit("00"))
    second = F.when(g(6) != "", g(6)).otherwise(F.lit("00"))
    frac = F.rpad(F.substring(g(7), 1, 6), 6, "0")
    seconds = F.concat(second, F.lit("."), frac).cast("decimal(8,6)")
    tz = (
        F.when(offset == "Z", F.lit("UTC"))
        .when(offset != "", F.substring(offset, 1, 6))
        .otherwise(F.lit(zone))
    )
    ts = F.try_make_timestamp(
        g(1).cast("int"), g(2).cast("int"), g(3).cast("int"),
        hour.cast("int"), minute.cast("int"), seconds, tz,
    )
    # Offsets with seconds (+hh:mm:ss) are applied in full.
    off_secs = F.when(
        F.length(offset) == 9, F.substring(offset, 8, 2).cast("int") * F.when(offset.startswith("-"), -1).otherwise(1)
    ).otherwise(F.lit(0))
    ts = F.when(off_secs != 0, F.timestamp_micros(F.unix_micros(ts) - off_secs * F.lit(1_000_000))).otherwise(ts)
    return F.when(shape_ok, ts).cast("timestamp")


def iso_instant_string(ts: Column) -> Column:
    """Render as ISO instant in UTC: seconds always, 0, 3 or 6 fraction digits, ``Z``."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    in_day = micros - day.cast("long") * F.lit(86_400_000_000)
    secs = F.floor(in_day / F.lit(1_000_000)).cast("long")
    frac = in_day - secs * F.lit(1_000_000)
    hh = F.lpad((secs / 3600).cast("long").cast("string"), 2, "0")
    mi = F.lpad(((secs % 3600) / 60).cast("long").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    frac_txt = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    date_txt = F.date_from_unix_date(day).cast("string")
    return F.when(
        ts.isNotNull(),
        F.concat(date_txt, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, frac_txt, F.lit("Z")),
    )
