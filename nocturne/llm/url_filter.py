"""URL filters by a temporal list join.

A filter list changes over time: entries are added and removed on dates. The
entries of a domain become validity intervals, and every capture is judged by the
intervals that held when it was fetched, for its host and all parent domains.

Captures with a null or hostless URL or a null fetch time match nothing. Entries
without domain or date are ignored; of entries with the same domain and time, a
removal counts last. Repeated captures get a row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(found, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to`` (exclusive, null while open) of ``entries`` (domain, changed_at, listed)."""
    order = Window.partitionBy("domain").orderBy("changed_at")
    changes = (
        entries.where("domain is not null and changed_at is not null")
        .groupBy(F.lower("domain").alias("domain"), "changed_at")
        .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
        .withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False)))
        .where("listed <> before")
    )
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(order))
        .where("listed")
        .select("domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per capture (page_id, url, fetched_at): also ``host, blocked, domain, valid_from``.

    ``domain`` is the longest listed domain that covers the host at the fetch time.
    """
    known = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    # Each distinct host and time is judged once, however many captures share it.
    asked = known.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.array_size(labels)), lambda i: F.array_join(F.slice(labels, i, F.array_size(labels)), ".")
    )
    intervals = validity_intervals(entries)
    active = (F.col("valid_from") <= F.col("fetched_at")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    verdicts = (
        asked.withColumn("domain", F.explode(parents))
        .join(intervals, "domain")
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.max_by(F.struct("domain", "valid_from"), F.length("domain")).alias("entry"))
    )
    return known.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id",
        "url",
        "host",
        "fetched_at",
        F.col("entry").isNotNull().alias("blocked"),
        "entry.domain",
        "entry.valid_from",
    )
