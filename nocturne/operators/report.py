"""Per-block statistics: the numbers printed on each report page.

Everything is computed in one grouped aggregation over (person, block) with
algebraic aggregates only (counts, sums, averages, regression moments), so
Spark combines partial results on the map side and a person with many rows
never gathers into a single task.

* means: mean hours asleep; mean stated interruption count (missing counts
  skipped, not read as 0).
* typical start: circular mean of the start's minute of day.
* typical end: typical start plus the mean duration rounded to minutes,
  modulo 1440 (recorded ends are never read).
* interruption times: circular means pooled over every interruption of the
  block; when a block has none, the per-episode mean columns are used.
* trend: least-squares line of hours on start time in days, evaluated at the
  first and last start; absent unless there are two distinct durations and
  two distinct start times.
* span: first and last start dates (widened three days each way when equal)
  and the tick spacing of the chart axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.operators.numbering import number_rows
from nocturne.functions.columns import (
    MINUTES_PER_DAY,
    circular_minute,
    half_even,
    minute_angle,
    minute_of_day,
    seconds_between,
    ts_at_midnight,
)

REPORT_METRICS = (
    "n_episodes", "avg_hr", "avg_interruptions", "avg_start_min", "avg_end_min",
    "avg_intr_start_min", "avg_intr_end_min", "trend_slope", "trend_first_hr", "trend_last_hr",
    "obs_start", "obs_end", "span_days", "tick_unit", "tick_step",
)


def _list_sum(list_col: Column, fn) -> Column:
    return F.aggregate(F.coalesce(list_col, F.array().cast("array<int>")), F.lit(0.0),
                       lambda acc, v: acc + fn(minute_angle(v)))


def block_partials(assigned: DataFrame, group: Sequence[str], x_origin: Column | None = None) -> DataFrame:
    """Mergeable per-group sums behind every block statistic."""
    a_start = minute_angle(minute_of_day(F.col("start_dt")))
    origin = x_origin if x_origin is not None else ts_at_midnight(F.col("block_start"))
    x = seconds_between(origin, F.col("start_dt")) / 86400.0
    y = F.col("duration_hr")
    fs = F.col("intr_start_mean_min")
    fe = F.col("intr_end_mean_min")
    return assigned.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg(y).alias("avg_hr"),
        F.avg("interruptions").alias("avg_interruptions"),
        F.sum(F.sin(a_start)).alias("_s_sin"),
        F.sum(F.cos(a_start)).alias("_s_cos"),
        F.sum(_list_sum(F.col("intr_start_mins_list"), F.sin)).alias("_ps_sin"),
        F.sum(_list_sum(F.col("intr_start_mins_list"), F.cos)).alias("_ps_cos"),
        F.sum(F.coalesce(F.array_size("intr_start_mins_list"), F.lit(0))).alias("n_pool_start"),
        F.sum(_list_sum(F.col("intr_end_mins_list"), F.sin)).alias("_pe_sin"),
        F.sum(_list_sum(F.col("intr_end_mins_list"), F.cos)).alias("_pe_cos"),
        F.sum(F.coalesce(F.array_size("intr_end_mins_list"), F.lit(0))).alias("n_pool_end"),
        F.sum(F.sin(minute_angle(fs))).alias("_fs_sin"),
        F.sum(F.cos(minute_angle(fs))).alias("_fs_cos"),
        F.count(fs).alias("_fs_n"),
        F.sum(F.sin(minute_angle(fe))).alias("_fe_sin"),
        F.sum(F.cos(minute_angle(fe))).alias("_fe_cos"),
        F.count(fe).alias("_fe_n"),
        F.regr_slope(y, x).alias("_slope"),
        F.avg(x).alias("_ax"),
        F.min(x).alias("_minx"),
        F.max(x).alias("_maxx"),
        F.min(y).alias("_miny"),
        F.max(y).alias("_maxy"),
        F.min("start_dt").alias("_first_start"),
        F.max("start_dt").alias("_last_start"),
    )


def mean_start() -> Column:
    return circular_minute(F.col("_s_sin"), F.col("_s_cos"), F.col("n_episodes").cast("double"))


def mean_end(start_min: Column) -> Column:
    """(typical start + round(mean hours * 60)) modulo 1440."""
    return F.pmod(start_min + half_even(F.col("avg_hr") * 60).try_cast("long"), F.lit(MINUTES_PER_DAY)).cast("int")


def pooled_means() -> dict[str, Column]:
    return {
        "pool_start_min": circular_minute(F.col("_ps_sin"), F.col("_ps_cos"), F.col("n_pool_start").cast("double")),
        "pool_end_min": circular_minute(F.col("_pe_sin"), F.col("_pe_cos"), F.col("n_pool_end").cast("double")),
    }


def final_interruption_means() -> dict[str, Column]:
    pooled = pooled_means()
    fs = circular_minute(F.col("_fs_sin"), F.col("_fs_cos"), F.col("_fs_n").cast("double"))
    fe = circular_minute(F.col("_fe_sin"), F.col("_fe_cos"), F.col("_fe_n").cast("double"))
    return {
        "avg_intr_start_min": F.when(F.col("n_pool_start") > 0, pooled["pool_start_min"]).otherwise(fs),
        "avg_intr_end_min": F.when(F.col("n_pool_end") > 0, pooled["pool_end_min"]).otherwise(fe),
    }


def trend() -> dict[str, Column]:
    ok = (F.col("_miny") < F.col("_maxy")) & (F.col("_minx") < F.col("_maxx"))
    ay = F.col("avg_hr")
    slope = F.col("_slope")
    return {
        "trend_slope": F.when(ok, slope),
        "trend_first_hr": F.when(ok, ay + slope * (F.col("_minx") - F.col("_ax"))),
        "trend_last_hr": F.when(ok, ay + slope * (F.col("_maxx") - F.col("_ax"))),
    }


def span() -> dict[str, Column]:
    d0 = F.to_date("_first_start")
    d1 = F.to_date("_last_start")
    same = d0 == d1
    obs_start = F.when(same, F.date_sub(d0, 3)).otherwise(d0)
    obs_end = F.when(same, F.date_add(d1, 3)).otherwise(d1)
    days = F.datediff(obs_end, obs_start)
    months = F.greatest(F.lit(1), F.bround(days / 30.0, 0).cast("int"))
    return {
        "obs_start": obs_start,
        "obs_end": obs_end,
        "span_days": days.cast("int"),
        "tick_unit": F.when(days <= 60, F.lit("day")).otherwise(F.lit("month")),
        "tick_step": F.when(days <= 60, F.greatest(F.lit(1), F.floor(days / 8)))
        .when(months <= 6, F.lit(1))
        .when(months <= 12, F.lit(2))
        .otherwise(F.lit(3))
        .cast("int"),
    }


def finish_report(partials: DataFrame, group: Sequence[str]) -> DataFrame:
    start = mean_start()
    with_start = partials.withColumn("avg_start_min", start)
    cols = {"avg_end_min": mean_end(F.col("avg_start_min"))}
    cols.update(final_interruption_means())
    cols.update(trend())
    cols.update(span())
    out = with_start.withColumns(cols)
    return out.select(*group, *REPORT_METRICS)


def block_report_from_assigned(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per person and non-empty block with every report statistic."""
    group = [*keys, "block_index", "block_start", "block_end"]
    return finish_report(block_partials(assigned, group), group)


def block_series(assigned: DataFrame, keys: Sequence[str] = ("upload_id", "Name")) -> DataFrame:
    """The plotted points of every block, numbered in time order (ties on
    start broken by duration; rows tied on both are interchangeable)."""
    group = [*keys, "block_index"]
    points = assigned.select(*group, "start_dt", "duration_hr")
    return number_rows(points, group, ["start_dt", "duration_hr"], "point_no").select(
        *group, "point_no", "start_dt", "duration_hr"
    )


def block_duration_quantiles(assigned: DataFrame, keys: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours asleep per block; each
    is an actual duration of the block, within 1/accuracy of the rank."""
    q = F.percentile_approx("duration_hr", [0.5, 0.9], accuracy)
    g = assigned.groupBy(*keys, "block_index").agg(q.alias("_q"))
    return g.select(*keys, "block_index", F.col("_q")[0].alias("p50_hr"), F.col("_q")[1].alias("p90_hr"))


def person_overall_means(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-history summary per person, ignoring blocks."""
    a_start = minute_angle(minute_of_day(F.col("start_dt")))
    g = episodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.min("start_dt").alias("first_start"),
        F.max("start_dt").alias("last_start"),
        F.avg("duration_hr").alias("avg_hr"),
        F.avg("interruptions").alias("avg_interruptions"),
        F.sum(F.sin(a_start)).alias("_s_sin"),
        F.sum(F.cos(a_start)).alias("_s_cos"),
    )
    g = g.withColumn("avg_start_min", mean_start())
    return g.select(
        *keys, "n_episodes", "first_start", "last_start", "avg_hr", "avg_interruptions", "avg_start_min",
        mean_end(F.col("avg_start_min")).alias("avg_end_min"),
    )


def approx_people(episodes: DataFrame, run: str, lg_k: int = 14) -> DataFrame:
    """Exact episode count and an HLL estimate of distinct names per run.

    The DataSketches HLL sketch keeps exact coupons for small counts and has a
    relative standard error of about 0.8% at lg_k=14; sketches are merged on
    the map side, so no name list is ever gathered."""
    return episodes.groupBy(run).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Name", lg_k)).alias("approx_people"),
    )


def circular_delta(a: Column, b: Column) -> Column:
    """Signed difference a - b of two minutes of day, folded into -720..719."""
    return (F.pmod(a - b + 720, F.lit(MINUTES_PER_DAY)) - 720).cast("int")


def block_to_block_changes(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per person and block, the change from the next older non-empty block:
    hours asleep, typical sleep and wake times (shortest way round the clock)
    and interruption count. The oldest block of a person has no predecessor
    and NULL changes. The window holds one person's report rows, a few per
    year of history."""
    w = Window.partitionBy(*keys).orderBy(F.col("block_index").desc())
    prev = {c: F.lag(c).over(w) for c in ("block_index", "avg_hr", "avg_start_min", "avg_end_min",
                                          "avg_interruptions")}
    staged = report.select(*keys, "block_index", "avg_hr", "avg_start_min", "avg_end_min", "avg_interruptions",
                           *[v.alias(f"prev_{k}") for k, v in prev.items()])
    return staged.select(
        *keys, "block_index", "prev_block_index",
        "avg_hr", (F.col("avg_hr") - F.col("prev_avg_hr")).alias("delta_hr"),
        "avg_start_min", circular_delta(F.col("avg_start_min"), F.col("prev_avg_start_min")).alias("delta_start_min"),
        "avg_end_min", circular_delta(F.col("avg_end_min"), F.col("prev_avg_end_min")).alias("delta_end_min"),
        (F.col("avg_interruptions") - F.col("prev_avg_interruptions")).alias("delta_interruptions"),
    )
