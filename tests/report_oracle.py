"""A plain-Python block report over collected episodes, written from the
documented block and statistic rules, used only to check the Spark report."""

import calendar
import cmath
import datetime as dt
import math


def circular(minutes):
    """Minute of day in which the mean of the minutes' directions points; None if they cancel out."""
    total = sum(cmath.rect(1, math.tau * m / 1440) for m in minutes)
    if not minutes or abs(total) < 1e-9 * len(minutes):
        return None
    return round(round(cmath.phase(total) % math.tau * 1440 / math.tau, 6)) % 1440


def minus_months(d, months):
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def blocks(first, last):
    out, k, end = [], 0, last
    while end >= first:
        nxt = minus_months(end, 6)
        out.append((k, max(nxt + dt.timedelta(days=1), first), end))
        end, k = nxt, k + 1
    return out


def _days(ts, origin):
    return (ts - origin).total_seconds() / 86400.0


def report(episodes, corrected=False):
    """episodes: list of dicts with run, Name, start_dt, duration_hr,
    interruptions, lists and means. Returns {(run, Name, k): stats}."""
    people = {}
    for e in episodes:
        people.setdefault((e["run"], e["Name"]), []).append(e)
    out = {}
    for key, eps in people.items():
        dates = [e["start_dt"].date() for e in eps]
        for k, b0, b1 in blocks(min(dates), max(dates)):
            if corrected:
                sub = [e for e in eps if b0 <= e["start_dt"].date() <= b1]
            else:
                lo, hi = dt.datetime.combine(b0, dt.time()), dt.datetime.combine(b1, dt.time())
                sub = [e for e in eps if lo <= e["start_dt"] <= hi]
            if not sub:
                continue
            n = len(sub)
            ys = [e["duration_hr"] for e in sub]
            avg_hr = sum(ys) / n
            ints = [e["interruptions"] for e in sub if e["interruptions"] is not None]
            starts = [e["start_dt"].hour * 60 + e["start_dt"].minute + e["start_dt"].second / 60.0 for e in sub]
            s_min = circular(starts)
            end_min = None if s_min is None else (s_min + int(round(round(avg_hr * 60, 6)))) % 1440
            pool_s = [v for e in sub for v in (e["intr_start_mins_list"] or [])]
            pool_e = [v for e in sub for v in (e["intr_end_mins_list"] or [])]
            fb_s = [e["intr_start_mean_min"] for e in sub if e["intr_start_mean_min"] is not None]
            fb_e = [e["intr_end_mean_min"] for e in sub if e["intr_end_mean_min"] is not None]
            origin = dt.datetime.combine(b0, dt.time())
            xs = [_days(e["start_dt"], origin) for e in sub]
            slope = first_hr = last_hr = None
            if len(set(ys)) > 1 and len(set(xs)) > 1:
                mx, my = sum(xs) / n, avg_hr
                slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
                first_hr = my + slope * (min(xs) - mx)
                last_hr = my + slope * (max(xs) - mx)
            o0, o1 = min(dates_ := [e["start_dt"].date() for e in sub]), max(dates_)
            if o0 == o1:
                o0, o1 = o0 - dt.timedelta(days=3), o1 + dt.timedelta(days=3)
            span = (o1 - o0).days
            out[(key[0], key[1], k)] = {
                "block_start": b0, "block_end": b1, "n_episodes": n, "avg_hr": avg_hr,
                "avg_interruptions": sum(ints) / len(ints) if ints else None,
                "avg_start_min": s_min, "avg_end_min": end_min,
                "avg_intr_start_min": circular(pool_s) if pool_s else circular(fb_s),
                "avg_intr_end_min": circular(pool_e) if pool_e else circular(fb_e),
                "trend_slope": slope, "trend_first_hr": first_hr, "trend_last_hr": last_hr,
                "obs_start": o0, "obs_end": o1, "span_days": span,
            }
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
