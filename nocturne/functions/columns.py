"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside the JVM (and inside whole-stage code generation
where Spark supports it). No Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from nocturne.functions import patterns as P

MINUTES_PER_DAY = 1440


def keep_rows(df, condition):
    """Rows of ``df`` for which ``condition(row_struct)`` holds.

    The test runs inside a generator (``inline`` of a filtered one-element
    array), so the optimizer cannot push it below the projections that
    compute the tested columns; a plain filter on derived columns is pushed
    down with the derivation inlined, which evaluates every expression twice
    and can outgrow generated-code limits."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), condition)))


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces too)."""
    return F.btrim(col_or_name(c), F.lit(P.WHITESPACE_CHARS))


def extract(c: Column | str, pattern: str, idx: int = 1) -> Column:
    """First match of ``pattern`` (group ``idx``), NULL when nothing matches."""
    return F.nullif(F.regexp_extract(col_or_name(c), pattern, idx), F.lit(""))


def to_bigint(c: Column) -> Column:
    """Digits to BIGINT; NULL for NULL or values beyond the BIGINT range."""
    return c.try_cast("bigint")


def normalized_name(c: Column | str) -> Column:
    """Person key: a missing name becomes 'Individual', then outer whitespace goes."""
    return F.when(col_or_name(c).isNull(), F.lit("Individual")).otherwise(strip_ws(c))


# ----------------------------------------------------------------------------
# Clock lines
# ----------------------------------------------------------------------------

def clock_minutes(time_text: Column, period: Column) -> Column:
    """Minute of day (0..1439) of 'H:MM' plus AM/PM; 12 AM is hour 0, PM hours
    other than 12 gain 12, the total wraps modulo 1440 without a range check."""
    h = F.substring_index(time_text, ":", 1).try_cast("int")
    m = F.substring_index(time_text, ":", -1).try_cast("int")
    half = F.when(period == "AM", F.lit(0)).when(period == "PM", F.lit(12))
    h24 = h + half - F.when(h == 12, F.lit(12)).otherwise(F.lit(0))
    return F.pmod(h24 * 60 + m, F.lit(MINUTES_PER_DAY)).cast("int")


# ----------------------------------------------------------------------------
# Circular means of minutes of day
# ----------------------------------------------------------------------------

def minute_angle(minutes: Column) -> Column:
    return minutes.cast("double") * F.lit(2.0 * math.pi / MINUTES_PER_DAY)


def circular_minute(sin_sum: Column, cos_sum: Column, n: Column) -> Column:
    """Circular mean minute from sums of sines and cosines over ``n`` values.

    atan2 of the mean sine and mean cosine, mapped to [0, 1440), rounded to
    six places and then half to even, modulo 1440. NULL when there are no
    values or the mean vector is shorter than 1e-9 (opposite times).
    """
    ms = F.try_divide(sin_sum, n)
    mc = F.try_divide(cos_sum, n)
    a = F.atan2(ms, mc)
    a = F.when(a < 0, a + F.lit(2.0 * math.pi)).otherwise(a)
    mins = a * F.lit(MINUTES_PER_DAY / (2.0 * math.pi))
    rounded = F.pmod(F.bround(F.round(mins, 6), 0), F.lit(MINUTES_PER_DAY)).cast("int")
    return F.when(
        (n > 0) & (F.sqrt(ms * ms + mc * mc) >= F.lit(1e-9)), rounded
    )


def minute_of_day(ts: Column) -> Column:
    """Minute of day of a timestamp with seconds as a fraction (sub-second ignored)."""
    return F.hour(ts) * 60 + F.minute(ts) + F.second(ts).cast("double") / 60.0


def half_even(x: Column, scale: int = 0) -> Column:
    """Round half to even after rounding to six places (so binary noise on a
    tie does not decide the result)."""
    return F.bround(F.round(x, 6), scale)


def minute_timestamp(minutes: Column) -> Column:
    """2000-01-01 at the given minute of day, NULL with it."""
    return F.when(
        minutes.isNotNull(),
        F.make_timestamp_ntz(
            F.lit(2000), F.lit(1), F.lit(1),
            F.floor(minutes / 60).cast("int") % 24, minutes % 60, F.lit(0),
        ),
    )


def clock_label(minutes: Column) -> Column:
    """'h:mm AM' / 'h:mm PM' with hour 1-12 unpadded; 'NA' for NULL."""
    h = F.pmod(F.floor(minutes / 60), F.lit(24))
    m = F.pmod(minutes, F.lit(60))
    h12 = F.when(F.pmod(h, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    suffix = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(minutes.isNull(), F.lit("NA")).otherwise(
        F.format_string("%d:%02d %s", h12.cast("int"), m.cast("int"), suffix)
    )


# ----------------------------------------------------------------------------
# Typed values of parsed rows
# ----------------------------------------------------------------------------

def parse_number(text: Column) -> Column:
    """Numeric text to DOUBLE: outer whitespace trimmed, plain decimal or
    exponent notation only; NaN, infinities and anything else give NULL."""
    t = strip_ws(text)
    v = F.when(t.rlike(P.NUMBER), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_timestamp(text: Column) -> Column:
    """Timestamp text to TIMESTAMP_NTZ in one of the accepted layouts:
    yyyy-MM-dd HH:mm[:ss[.fraction]], yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd,
    M/d/yyyy H:mm, M/d/yyyy h:mm AM|PM. A four-digit year and a real calendar
    date are required, else NULL."""
    t = strip_ws(text)

    def g(pattern: str, i: int) -> Column:
        return extract(t, pattern, i)

    def ts(y, mo, d, h, mi, s) -> Column:
        return F.try_make_timestamp_ntz(
            y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
            h.try_cast("int"), mi.try_cast("int"), s,
        )

    # In the ISO layouts every part has its fixed place, so no part needs a search.
    part = lambda at, size: F.substring(t, at, size)
    day = part(1, 4), part(6, 2), part(9, 2)
    seconds = F.when(F.length(t) > 16, part(18, 9)).otherwise(F.lit("0")).try_cast("decimal(16,6)")
    iso_time = F.when(t.rlike(P.TS_ISO_SPACE) | t.rlike(P.TS_ISO_T), ts(*day, part(12, 2), part(15, 2), seconds))
    iso_date = F.when(t.rlike(P.TS_ISO_DATE), ts(*day, F.lit("0"), F.lit("0"), F.lit(0).cast("decimal(16,6)")))
    us24 = F.when(
        t.rlike(P.TS_US_24H),
        ts(g(P.TS_US_24H, 3), g(P.TS_US_24H, 1), g(P.TS_US_24H, 2),
           g(P.TS_US_24H, 4), g(P.TS_US_24H, 5), F.lit(0).cast("decimal(16,6)")),
    )
    h12 = g(P.TS_US_12H, 4).try_cast("int")
    h12_ok = (h12 >= 1) & (h12 <= 12)
    h24 = F.when(g(P.TS_US_12H, 6) == "AM", F.when(h12 == 12, 0).otherwise(h12)).otherwise(
        F.when(h12 == 12, 12).otherwise(h12 + 12)
    )
    us12 = F.when(
        t.rlike(P.TS_US_12H) & h12_ok,
        ts(g(P.TS_US_12H, 3), g(P.TS_US_12H, 1), g(P.TS_US_12H, 2),
           h24.cast("string"), g(P.TS_US_12H, 5), F.lit(0).cast("decimal(16,6)")),
    )
    return F.coalesce(iso_time, iso_date, us24, us12)


# ----------------------------------------------------------------------------
# Dates and years
# ----------------------------------------------------------------------------

def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock timestamp to another, as DOUBLE.

    Computed from the day-time interval ``end - start``, so no time zone (and
    no daylight-saving shift) is involved whatever the session zone is."""
    iv = end - start
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )


def ts_at_midnight(d: Column) -> Column:
    return F.to_timestamp_ntz(d.cast("string"))


def years_back(ts: Column, n: Column) -> Column:
    """Move a timestamp back ``n`` whole years. The first year is taken on its
    own, so February 29 becomes February 28 and stays there."""
    one = ts - F.make_ym_interval(F.lit(1), F.lit(0))
    return F.when(n <= 0, ts).otherwise(one - F.make_ym_interval((n - 1).cast("int"), F.lit(0)))


def repair_future(ts: Column, as_of: Column) -> Column:
    """Move a timestamp whose date is after ``as_of`` back by whole years until
    its date is not after ``as_of`` (closed form of stepping year by year)."""
    one = ts - F.make_ym_interval(F.lit(1), F.lit(0))
    more = F.greatest(F.lit(0), F.year(one) - F.year(as_of)).cast("int")
    two = one - F.make_ym_interval(more, F.lit(0))
    three = F.when(F.to_date(two) > as_of, two - F.make_ym_interval(F.lit(1), F.lit(0))).otherwise(two)
    return F.when(ts.isNull() | (F.to_date(ts) <= as_of), ts).otherwise(three)


def roll_overnight(start: Column, end: Column) -> Column:
    """End moved to the next day when it falls strictly before the start."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (end < start),
        end + F.make_dt_interval(F.lit(1)),
    ).otherwise(end)


def slug_base(name: Column) -> Column:
    """Output file stem of a name: runs of characters other than ASCII letters,
    digits, '_', '.', '-' become '_', outer '_' are stripped, empty becomes
    'Individual'."""
    s = F.btrim(F.regexp_replace(name, P.SLUG_RUN, "_"), F.lit("_"))
    return F.when(s == "", F.lit("Individual")).otherwise(s)
