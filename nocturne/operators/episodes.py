"""From note fields or parsed rows to sleep episodes.

An episode is one sleep period: a person's name, start and end timestamps
(wall-clock, TIMESTAMP_NTZ), hours asleep, the stated interruption count and
the interruption minute lists with their circular means.

Raw order: name, note fields, timestamps, overnight rollover, duration,
future-date repair (with the rollover redone), drop rows lacking a start or a
duration. Parsed order: name, typed values, repair, drop. Duration is settled
before dates are repaired, so a repaired end never changes it.

All steps read only their own row: no grouping, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions.columns import (
    keep_rows,
    normalized_name,
    parse_number,
    parse_timestamp,
    repair_future,
    roll_overnight,
    seconds_between,
    years_back,
)


# ----------------------------------------------------------------------------
# Timestamps, rollover, duration
# ----------------------------------------------------------------------------

def _clock(time_col: Column) -> tuple[Column, Column]:
    """Hour and minute as written."""
    parts = F.split(time_col, ":")
    return parts.getItem(0).try_cast("int"), parts.getItem(1).try_cast("int")


def readable_clock(time_col: Column, ampm_col: Column) -> Column:
    """Whether a clock time can be placed in a day: hour 1-12, minute 0-59, AM or PM."""
    h, m = _clock(time_col)
    return F.coalesce(h.between(1, 12) & m.between(0, 59) & ampm_col.isNotNull(), F.lit(False))


def note_timestamp(time_col: Column, ampm_col: Column, year: Column) -> Column:
    """The note's date plus a clock time and AM/PM, or NULL when the clock time is
    not readable, the year not four digits or the date not a real calendar date."""
    h, m = _clock(time_col)
    h24 = F.when(ampm_col == "AM", F.when(h == 12, 0).otherwise(h)).otherwise(
        F.when(h == 12, 12).otherwise(h + 12)
    )
    ok = F.col("date_month").isNotNull() & year.between(1000, 9999) & readable_clock(time_col, ampm_col)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            year, F.col("date_month"), F.col("date_day"), h24, m, F.lit(0).cast("decimal(16,6)")
        ),
    )


def build_timestamps(fields: DataFrame, year: Column) -> DataFrame:
    """start_dt and end_dt from the note's one date and its two clock times.
    A start after midnight stays on the note's date (no rollover here)."""
    return fields.withColumns(
        {
            "start_dt": note_timestamp(F.col("start_time"), F.col("start_ampm"), year),
            "end_dt": note_timestamp(F.col("end_time"), F.col("end_ampm"), year),
        }
    )


def with_rollover(df: DataFrame) -> DataFrame:
    return df.withColumn("end_dt", roll_overnight(F.col("start_dt"), F.col("end_dt")))


def stated_duration() -> Column:
    """Hours from the stated totals when either is stated (the other read as 0)."""
    h, m = F.col("hours"), F.col("minutes")
    return F.when(
        h.isNotNull() | m.isNotNull(),
        (F.coalesce(h, F.lit(0)).cast("double") * 60 + F.coalesce(m, F.lit(0)).cast("double")) / 60.0,
    )


def clock_duration() -> Column:
    """End minus start in hours, NULL if either is missing."""
    return seconds_between(F.col("start_dt"), F.col("end_dt")) / 3600.0


def with_duration(df: DataFrame) -> DataFrame:
    """Stated totals win over clock times; interruptions are not subtracted."""
    return df.withColumn("duration_hr", F.coalesce(stated_duration(), clock_duration()))


# ----------------------------------------------------------------------------
# Future-date repair
# ----------------------------------------------------------------------------

def with_future_repair(df: DataFrame, as_of: Column, corrected: bool = False) -> DataFrame:
    """Move future starts and ends back by whole years to no later than
    ``as_of``, then redo the overnight rollover.

    As written, start and end move independently, so a night starting on
    ``as_of`` keeps its start while its end moves back a year. The corrected
    repair moves the end by the start's number of years, keeping the night
    whole (the end is repaired alone when there is no start)."""
    start_after = repair_future(F.col("start_dt"), as_of)
    if corrected:
        n = (F.year(F.col("start_dt")) - F.year(start_after)).cast("int")
        end_after = F.when(
            F.col("start_dt").isNull(), repair_future(F.col("end_dt"), as_of)
        ).otherwise(years_back(F.col("end_dt"), n))
    else:
        end_after = repair_future(F.col("end_dt"), as_of)
    repaired = df.withColumns({"start_dt": start_after, "end_dt": end_after})
    return with_rollover(repaired)


def keep_valid(df: DataFrame) -> DataFrame:
    """Keep rows with a start and a duration; zero, negative and over-24-hour
    durations stay."""
    return keep_rows(df, lambda r: r["start_dt"].isNotNull() & r["duration_hr"].isNotNull())


# ----------------------------------------------------------------------------
# Parsed rows
# ----------------------------------------------------------------------------

def coerce_parsed(rows: DataFrame, keep: tuple[str, ...] = ("upload_id", "line_no")) -> DataFrame:
    """Type the text columns of parsed-layout rows; unreadable values become
    NULL and no row is dropped."""
    cols = [F.col(c) for c in keep]
    return rows.select(
        *cols,
        normalized_name(F.col("name")).alias("Name"),
        parse_timestamp(F.col("start_dt")).alias("start_dt"),
        parse_timestamp(F.col("end_dt")).alias("end_dt"),
        parse_number(F.col("duration_hr")).alias("duration_hr"),
        parse_number(F.col("interruptions")).alias("interruptions"),
        parse_number(F.col("intr_start_mean_min")).try_cast("int").alias("intr_start_mean_min"),
        parse_number(F.col("intr_end_mean_min")).try_cast("int").alias("intr_end_mean_min"),
    )
