"""Calendar parts and display strings of epoch-second times, always in UTC.

Everything is computed from whole-day and second arithmetic on the epoch
value, so results never depend on the session or machine time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts) -> Column:
    """Days since 1970-01-01 of an epoch-second time (floor division)."""
    return F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date (DateType) of an epoch-second time."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_day(ts) -> Column:
    """UTC date of an epoch-second time as 'yyyy-MM-dd'."""
    return utc_date(ts).cast("string")


def utc_hour(ts) -> Column:
    """UTC hour 0-23."""
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts) -> Column:
    """UTC weekday, Sunday 0 through Saturday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_day(ts) + 4, F.lit(7)).cast("int")


def iso_time(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00' in UTC; NULL stays NULL."""
    ts = _col(ts)
    sod = F.pmod(ts, F.lit(SECONDS_PER_DAY))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(utc_day(ts), F.lit("T"), two((sod / 3600).cast("int")), F.lit(":"),
                    two(F.pmod((sod / 60).cast("int"), F.lit(60))), F.lit(":"),
                    two(F.pmod(sod, F.lit(60))), F.lit("+00:00"))


_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def display_date(day) -> Column:
    """'yyyy-MM-dd' text to 'dd-MM-yyyy'.

    NULL or '' gives NULL; a valid year-month-day date with one- or two-digit
    month and day is reformatted; any other text passes through unchanged.
    """
    day = _col(day)
    y = F.regexp_extract(day, _YMD, 1)
    m = F.regexp_extract(day, _YMD, 2)
    d = F.regexp_extract(day, _YMD, 3)
    parsed = F.try_to_timestamp(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")),
                                F.lit("yyyy-MM-dd"))
    formatted = F.concat(F.lpad(d, 2, "0"), F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), y)
    return (F.when(day.isNull() | (day == ""), F.lit(None).cast("string"))
            .when(day.rlike(_YMD) & parsed.isNotNull(), formatted)
            .otherwise(day))
