"""Reading free-text night notes into structured fields.

A note is multi-line text such as::

    Date: 5/20-5/21/2025
    Start time: 11:00 ( ) AM (x) PM
    End time: 6:00 (x) AM ( ) PM
    INTERRUPTIONS TOTAL #: 2
    Start time: 1:00 AM
    End time: 1:20 AM
    Hours: 6
    Minutes: 30

Every step is a row-local projection of built-in string, regex and array
functions, so extraction is one narrow stage with no shuffle. It runs before
any join, so only the compact fields, never the note text, cross the network.

Rules (labels match ignoring case, anywhere in the text, first match wins):

* date: rest of the line after ``Date`` and separators; dash variants become
  '-', the text is split on '-', and the first part must be ``M/D`` or
  ``M/D/Y``. The year is the first part's, else a ``/YY(YY)`` closing the
  second part, else the run's default year; years below 100 gain 2000.
* clock lines: from ``Start time`` / ``End time`` to the end of the line. The
  time is the first ``H:MM``; AM/PM comes from a ticked box, else the first
  whole-word token after the time, else the first token on the line.
* count: ``INTERUPPTIONS TOTAL #`` first, else ``INTERRUPTIONS`` with an
  optional `` TOTAL`` and ``#``; totals: digits after ``Hours`` / ``Minutes``.
* interruption pairs: the text after the section header line (else after the
  first end line); its k-th start line pairs with its k-th end line, and
  pairs lacking either minute are dropped after pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions import patterns as P
from nocturne.functions.columns import (
    circular_minute,
    clock_minutes,
    extract,
    minute_angle,
    minute_timestamp,
    normalized_name,
    to_bigint,
)


def note_text(c: Column) -> Column:
    """Note text as parsed: NULL is empty and carriage returns are removed.
    The text is lower-cased for matching; every field read from it is a number
    or a case-insensitive token."""
    return F.lower(F.replace(F.coalesce(c, F.lit("")), F.lit("\r"), F.lit("")))


def _normalize_year(y: Column) -> Column:
    yi = y.try_cast("int")
    return F.when(yi < 100, yi + 2000).otherwise(yi)


def date_year(default_year: Column, corrected: bool = False) -> Column:
    """Year of the note's date from the parts and the run's default year.

    As written, a range's second part lends its trailing ``/YY`` as the year,
    so in ``5/21-5/22`` the 22 is read as 2022. The corrected reading only
    takes the year of a full second date and steps back a year over New Year
    (``12/31-1/1/2025`` is 2024)."""
    if not corrected:
        return F.coalesce(F.col("date_year_own"), F.col("date_year_second"), default_year)
    second = F.when(
        F.col("date_second_full_month") < F.col("date_month"),
        F.col("date_second_full_year") - 1,
    ).otherwise(F.col("date_second_full_year"))
    return F.coalesce(F.col("date_year_own"), second, default_year)


def date_text(year: Column) -> Column:
    """'M/D/YYYY' without zero padding and without a calendar check."""
    return F.when(
        F.col("date_month").isNotNull(),
        F.concat_ws("/", F.col("date_month"), F.col("date_day"), year),
    )


def _period(letter: Column) -> Column:
    return F.when(letter == "a", F.lit("AM")).when(letter == "p", F.lit("PM"))


def _line_minutes(line: Column) -> Column:
    return clock_minutes(line["time"], _period(line["period"]))


def extract_note_fields(notes: DataFrame, text: str = "progress_note", name: str = "resident_name",
                        keep: tuple[str, ...] = ("upload_id", "note_id")) -> DataFrame:
    """Expand every note into its structured fields (one row out per row in).

    Extraction runs in stages, each reading the previous stage's columns, so
    every regular expression runs once per row. The date stays in parts here;
    ``date_text`` needs the run's default year, which is joined on after
    extraction so that the note text never crosses a shuffle.
    """
    keep_cols = [F.col(c) for c in keep]
    kept = list(keep)
    # Stage 1: the text and the spans every field is read from.
    s0 = notes.select(*keep_cols, normalized_name(F.col(name)).alias("Name"), note_text(F.col(text)).alias("_t"))
    t = F.col("_t")
    has_header = t.rlike(P.SECTION_HEADER)
    region = F.when(has_header, F.regexp_extract(t, P.AFTER_SECTION_HEADER, 1)).otherwise(
        F.regexp_extract(t, P.AFTER_END_LINE, 1)
    )
    s1 = s0.select(
        *kept,
        "Name",
        extract(t, P.DATE_FIELD, 1).alias("_date_field"),
        extract(t, P.START_LINE, 0).alias("_start_line"),
        extract(t, P.END_LINE, 0).alias("_end_line"),
        F.regexp_extract(t, P.COUNT_MISSPELT, 1).alias("_misspelt"),
        F.regexp_extract(t, P.COUNT_LABEL, 1).alias("_count"),
        to_bigint(F.regexp_extract(t, P.HOURS, 1)).alias("hours"),
        to_bigint(F.regexp_extract(t, P.MINUTES, 1)).alias("minutes"),
        region.alias("_region"),
    )
    # Stage 2: split the date field; read the time and period of every clock line.
    dashed = F.regexp_replace(F.col("_date_field"), P.DATE_DASHES, "-")

    def lines(label: str) -> Column:
        return F.arrays_zip(
            *[
                F.regexp_extract_all(F.col("_region"), F.lit(P.each_line(label, piece)), 1).alias(name)
                for name, piece in (("time", P.LINE_TIME), ("period", P.LINE_PERIOD))
            ]
        )

    s2 = s1.select(
        *kept, "Name", "hours", "minutes",
        F.when(F.col("_misspelt") != "", to_bigint(F.col("_misspelt")))
        .otherwise(to_bigint(F.col("_count"))).alias("interruptions"),
        extract(dashed, P.DATE_PARTS, 1).alias("_first"),
        extract(dashed, P.DATE_PARTS, 2).alias("_second"),
        extract(F.col("_start_line"), P.CLOCK_TIME, 1).alias("start_time"),
        extract(F.col("_end_line"), P.CLOCK_TIME, 1).alias("end_time"),
        F.regexp_extract(F.col("_start_line"), f"^{P.LINE_PERIOD}", 1).alias("_start_period"),
        F.regexp_extract(F.col("_end_line"), f"^{P.LINE_PERIOD}", 1).alias("_end_period"),
        lines("start time").alias("_sts"),
        lines("end time").alias("_ets"),
    )
    # Stage 3: date pieces, clock fields and interruption pairs.
    first, second = F.col("_first"), F.col("_second")
    ok = first.rlike(P.DATE_FIRST)
    second_full = ok & second.rlike(P.DATE_SECOND_FULL)
    written = lambda i: F.get(F.split(first, "/"), F.lit(i))
    paired = F.zip_with(
        "_sts", "_ets",
        lambda s, e: F.when(
            s.isNotNull() & e.isNotNull(),
            F.struct(_line_minutes(s).alias("s"), _line_minutes(e).alias("e")),
        ),
    )
    kept_pairs = F.filter(paired, lambda p: p.isNotNull() & p["s"].isNotNull() & p["e"].isNotNull())
    s3 = s2.select(
        *kept, "Name",
        F.when(ok, written(0).try_cast("int")).alias("date_month"),
        F.when(ok, written(1).try_cast("int")).alias("date_day"),
        F.when(ok, _normalize_year(written(2))).alias("date_year_own"),
        F.when(ok, _normalize_year(F.regexp_extract(second, P.DATE_SECOND_YEAR, 1))).alias("date_year_second"),
        F.when(second_full, _normalize_year(extract(second, P.DATE_SECOND_FULL, 3))).alias("date_second_full_year"),
        F.when(second_full, extract(second, P.DATE_SECOND_FULL, 1).try_cast("int")).alias("date_second_full_month"),
        "start_time",
        _period(F.col("_start_period")).alias("start_ampm"),
        "end_time",
        _period(F.col("_end_period")).alias("end_ampm"),
        "interruptions", "hours", "minutes",
        kept_pairs.alias("_pairs"),
    )
    # Stage 4: the two minute lists (NULL, never empty) and, in one pass over
    # the pairs, the sine and cosine sums behind their circular means.
    has_pairs = F.size("_pairs") > 0
    zero = F.struct(*[F.lit(0.0).alias(k) for k in ("ss", "sc", "es", "ec")])
    sums = F.aggregate(
        "_pairs",
        zero,
        lambda acc, p: F.struct(
            (acc["ss"] + F.sin(minute_angle(p["s"]))).alias("ss"),
            (acc["sc"] + F.cos(minute_angle(p["s"]))).alias("sc"),
            (acc["es"] + F.sin(minute_angle(p["e"]))).alias("es"),
            (acc["ec"] + F.cos(minute_angle(p["e"]))).alias("ec"),
        ),
    )
    s4 = s3.select(
        *[c for c in s3.columns if c != "_pairs"],
        F.when(has_pairs, F.transform("_pairs", lambda p: p["s"])).alias("intr_start_mins_list"),
        F.when(has_pairs, F.transform("_pairs", lambda p: p["e"])).alias("intr_end_mins_list"),
        sums.alias("_sums"),
        F.size("_pairs").cast("double").alias("_n"),
    )
    # Stage 5: circular means of each list.
    n = F.col("_n")
    return s4.withColumns(
        {
            "intr_start_mean_min": circular_minute(F.col("_sums.ss"), F.col("_sums.sc"), n),
            "intr_end_mean_min": circular_minute(F.col("_sums.es"), F.col("_sums.ec"), n),
        }
    ).drop("_sums", "_n")


NOTE_FIELD_COLUMNS = (
    "date", "start_time", "start_ampm", "end_time", "end_ampm", "interruptions",
    "hours", "minutes", "intr_start_mins_list", "intr_end_mins_list",
    "intr_start_mean_min", "intr_end_mean_min", "intr_start_mean_ts", "intr_end_mean_ts",
)


def with_mean_timestamps(fields: DataFrame) -> DataFrame:
    return fields.withColumns(
        {
            "intr_start_mean_ts": minute_timestamp(F.col("intr_start_mean_min")),
            "intr_end_mean_ts": minute_timestamp(F.col("intr_end_mean_min")),
        }
    )
