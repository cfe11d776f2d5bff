"""Event-time parsing.

Raw lines carry their date day-first, ``yyyy-dd-MM HH:mm:ss`` with an optional
fraction of one to nine digits, read as wall-clock time with no zone.  The text
is split by a regular expression and rebuilt with ``try_make_timestamp_ntz``,
so impossible dates (month 13, day 32, 30 February) become NULL instead of
rolling over, and no session time zone is involved.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \\z is the end of the text; $ would also match before a last line terminator.
DAY_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?\z"


def _timestamp_of_parts(parts: Column, year_i: int, month_i: int, day_i: int) -> Column:
    def part(i: int) -> Column:
        return F.get(parts, i)

    # Fractions beyond microseconds are truncated, as Spark's parser does.
    frac = F.rpad(F.substring(F.coalesce(part(6), F.lit("")), 1, 6), 6, "0")
    seconds = F.concat(part(5), F.lit("."), frac).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        part(year_i).try_cast("int"),
        part(month_i).try_cast("int"),
        part(day_i).try_cast("int"),
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        seconds,
    )
    # make_timestamp turns second 60 into the next minute; that is no real time.
    return F.when(part(5).try_cast("int") < 60, ts)


def day_first_timestamp(col: Column | str) -> Column:
    """TIMESTAMP_NTZ of a ``yyyy-dd-MM HH:mm:ss[.f]`` text, NULL when it names no
    real time."""
    c = F.col(col) if isinstance(col, str) else col
    return _timestamp_of_parts(F.when(c.rlike(DAY_FIRST), F.split(c, r"[-: .]")), 0, 2, 1)


def with_day_first_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with column ``out``, the TIMESTAMP_NTZ of the day-first text in
    column ``text``.

    The text is split once into a staged array column, read by every date
    part.  The time is produced by a one-element ``explode`` (one output row
    per input row): a filter on a generated column stays above the
    generator, so a later ``where`` on the time tests the finished column
    instead of being pushed down with a copy of the whole parse inlined for
    every use.
    """
    staged = df.withColumn(
        "_time_parts", F.when(F.col(text).rlike(DAY_FIRST), F.split(text, r"[-: .]"))
    )
    ts = _timestamp_of_parts(F.col("_time_parts"), 0, 2, 1)
    return staged.withColumn(out, F.explode(F.array(ts))).drop("_time_parts")


def day_first_text(day: date) -> str:
    """How every day-first text of a time on ``day`` begins."""
    return f"{day.year:04d}-{day.day:02d}-{day.month:02d} "


def dateval_text(ts: Column | str) -> Column:
    """Unpadded ``year-month-day`` partition text of a timestamp, e.g. 2018-8-3."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.when(t.isNotNull(), F.concat_ws("-", F.year(t), F.month(t), F.dayofmonth(t)))


def dateval_date(col: Column | str) -> Column:
    """DATE of an unpadded ``year-month-day`` text, NULL when it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    p = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\z"
    return F.when(
        c.rlike(p),
        F.try_make_timestamp_ntz(
            F.regexp_extract(c, p, 1).cast("int"),
            F.regexp_extract(c, p, 2).cast("int"),
            F.regexp_extract(c, p, 3).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0).cast("decimal(8,6)"),
        ).cast("date"),
    )


def hour_start(col: Column | str) -> Column:
    """A TIMESTAMP_NTZ truncated to its whole hour, zone-free.

    ``date_trunc`` goes through the session time zone and returns a zoned
    timestamp; rebuilding from the wall-clock parts keeps the value plain.
    """
    t = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )
