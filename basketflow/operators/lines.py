"""Raw purchase lines: event-day tagging, typed parsing and defect classes.

A raw line is ``product,price,date,category,ip``.  The date is written
day-first (``yyyy-dd-MM HH:mm:ss`` with an optional fraction).  Everything
here is a column expression over the ``line`` column, so the same functions
serve a batch DataFrame and a streaming one, and run inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.dates import dateval_text, with_day_first_time
from basketflow.functions.text import strip_ctl

# A decimal number as written in the price field: '12.5', '.75', '3'.
PRICE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

FIELD_COUNT = 5


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with the staged parts every later step reads: ``_blank``,
    the comma fields ``_fields``, their number ``_nfields`` and the event time
    ``_event_ts``.

    Each part is its own column, so the strip, split and date parsing run
    once per line rather than once for every expression that uses them.
    """
    staged = lines.withColumn("_stripped", strip_ctl(F.col(line)))
    staged = staged.withColumns(
        {
            "_blank": F.col("_stripped") == "",
            "_fields": F.split("_stripped", ",", -1),
        }
    ).drop("_stripped")
    # Stripping the line changes only its first and last field, and field 3
    # is stripped on its own, so it is read from the raw line with a plain
    # (non-regex) split.
    date_text = strip_ctl(F.split_part(F.col(line), F.lit(","), F.lit(3)))
    staged = staged.withColumns({"_nfields": F.size("_fields"), "_date_text": date_text})
    return with_day_first_time(staged, "_date_text", "_event_ts").drop("_date_text")


STAGED = ["_blank", "_fields", "_nfields", "_event_ts"]


def tag_event_day(lines: DataFrame, line: str = "line") -> DataFrame:
    """Drop blank lines and add ``year``, ``month``, ``day`` and ``dateval`` of
    the event date (all NULL for a line that cannot be dated), and the ingest
    rejection ``reason`` ('short' for fewer than three fields, 'bad_date', or
    NULL for a landable line).  The line itself is never altered."""
    staged = split_lines(lines, line).where(~F.col("_blank"))
    return staged.withColumns(
        {
            "year": F.year("_event_ts"),
            "month": F.month("_event_ts"),
            "day": F.dayofmonth("_event_ts"),
            "dateval": dateval_text("_event_ts"),
            "reason": F.when(F.col("_nfields") < 3, "short").when(
                F.col("_event_ts").isNull(), "bad_date"
            ),
        }
    ).drop(*STAGED)


def _empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


PARSED_COLUMNS = ["seq", "product", "price", "pdate", "category", "ip", "dateval"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``reason`` (NULL when parseable: exactly five
    fields and a real day-first date; else 'short', 'long' or 'bad_date') and
    the typed purchase fields.

    product, category and ip are the field texts as they are (NULL when
    empty); price is the field read as a decimal number, NULL when empty or
    not a number; pdate the event time; dateval its unpadded day.
    """
    staged = split_lines(lines).where(~F.col("_blank"))
    n = F.col("_nfields")
    price_text = F.get("_fields", 1)
    return staged.withColumns(
        {
            "reason": F.when(n < FIELD_COUNT, "short")
            .when(n > FIELD_COUNT, "long")
            .when(F.col("_event_ts").isNull(), "bad_date"),
            "product": _empty_to_null(F.get("_fields", 0)),
            "price": F.when(price_text.rlike(PRICE_TEXT), price_text.try_cast("double")),
            "pdate": F.col("_event_ts"),
            "category": _empty_to_null(F.get("_fields", 3)),
            "ip": _empty_to_null(F.get("_fields", 4)),
            "dateval": dateval_text("_event_ts"),
        }
    ).drop(*STAGED)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(purchases, rejects)`` of raw lines.

    purchases has the purchase schema plus ``seq``; rejects keeps ``seq``,
    the raw ``line`` and the ``reason``.  Blank lines appear in neither.
    """
    classified = classify_lines(lines)
    accepted = classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return accepted, rejected


def parse_lines_strict(lines: DataFrame) -> DataFrame:
    """Typed purchases of raw lines; the job fails, naming a delivery number,
    as soon as it meets a non-blank line that cannot be parsed.

    The check is inside the plan (``raise_error``), so nothing is computed
    twice; a writer using this frame fails its whole job and Spark's commit
    protocol leaves no output behind.
    """
    classified = classify_lines(lines)
    failed = F.raise_error(
        F.concat(
            F.lit("unparseable line, seq "),
            F.col("seq").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    checked = classified.withColumn("_check", F.when(F.col("reason").isNotNull(), failed))
    return checked.where(F.col("_check").isNull()).select(*PARSED_COLUMNS)


def line_field_quality(lines: DataFrame) -> DataFrame:
    """Rows per defect class ``(kind, rows)``; the kind of a line is its first
    defect: blank, short, long, bad_date, bad_price, empty_field, or ok."""
    staged = split_lines(lines)
    n = F.col("_nfields")
    price_text = F.get("_fields", 1)

    def empty(i: int) -> Column:
        return strip_ctl(F.get("_fields", i)) == ""

    kind = (
        F.when(F.col("_blank"), "blank")
        .when(n < FIELD_COUNT, "short")
        .when(n > FIELD_COUNT, "long")
        .when(F.col("_event_ts").isNull(), "bad_date")
        .when(~price_text.rlike(PRICE_TEXT), "bad_price")
        .when(empty(0) | empty(3) | empty(4), "empty_field")
        .otherwise("ok")
    )
    return staged.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def dedup_redelivered(lines: DataFrame) -> DataFrame:
    """One row per delivery number ``seq`` (redelivered copies are identical,
    so any one of them stands for all)."""
    return lines.dropDuplicates(["seq"]).select("seq", "received_at", "line")


def accepted_times(lines: DataFrame) -> DataFrame:
    """``event_day, seq, delay_hours`` of every accepted line; the delay from
    event time to arrival is NULL unless positive."""
    staged = split_lines(lines.select("seq", "received_at", "line"))
    # Both times are zone-free wall clock, so the difference needs no zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("_event_ts"), F.col("received_at"))
    landed = ~F.col("_blank") & (F.col("_nfields") >= 3) & F.col("_event_ts").isNotNull()
    return staged.where(landed).select(
        F.to_date("_event_ts").alias("event_day"),
        "seq",
        F.when(delay > 0, delay / F.lit(1_000_000.0) / F.lit(3600.0)).alias("delay_hours"),
    )


def with_threshold(days: DataFrame) -> DataFrame:
    """``days`` (one row per event day, with its ``first_seq``) with
    ``threshold``, the smallest delivery number of all later days."""
    later = Window.orderBy(F.desc("event_day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("threshold", F.min("first_seq").over(later))


def by_event_day(report: DataFrame) -> DataFrame:
    """The columns of the late-line report."""
    parts = [part("event_day").alias(name) for name, part in (("year", F.year), ("month", F.month), ("day", F.day))]
    return report.select(*parts, "lines", "late_lines", "max_delay_hours")


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per event day: accepted lines, lines that arrived late, and the
    largest arrival delay in hours.

    A line is late when an earlier delivery (smaller ``seq``) carried a later
    event day, that is when its ``seq`` is above the smallest one of all later
    days.  That threshold is one number per event day, so no line is shuffled.
    """
    accepted = accepted_times(lines)
    days = with_threshold(accepted.groupBy("event_day").agg(F.min("seq").alias("first_seq")))
    # One row per event day.
    counted = accepted.join(F.broadcast(days), "event_day").groupBy("event_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("seq") > F.col("threshold")).alias("late_lines"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return by_event_day(counted)
