"""Sleep histories for research, without names or true dates.

A secret key turns every resident into a subject and a number of weeks by which all of
the resident's dates move back. Whole weeks keep clock times, weekdays and the time
between nights. Without the key, a known name leads neither to its subject nor to its
dates. The key travels to the tasks inside a function, never as a value in the query
plan, which Spark writes to its logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WEEKS = 52
MIN_KEY_BYTES = 16


def _keyed_digest(key: bytes):
    """Column function: the HMAC-SHA-512 of a text."""

    @F.pandas_udf("binary")
    def digest(names: pd.Series) -> pd.Series:
        return names.map(lambda n: hmac.digest(key, n.encode(), hashlib.sha512))

    return digest


def research_export(episodes: DataFrame, key: bytes) -> DataFrame:
    """Episodes with ``resident`` as rows of ``subject`` and shifted times.

    Rows are dealt out and sorted by what they show, so that their places in the written
    files tell nothing about names or true dates either."""
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the secret key needs at least {MIN_KEY_BYTES} bytes")
    digest = F.hex(_keyed_digest(key)("resident"))
    coded = episodes.withColumn("_digest", digest)
    weeks = F.conv(F.substring("_digest", 65, 12), 16, 10).cast("long") % MAX_WEEKS + 1
    back = F.make_dt_interval(days=(weeks * 7).cast("int"))
    shown = coded.select(
        F.lower(F.substring("_digest", 1, 64)).alias("subject"),
        (F.col("start_dt") - back).alias("start_dt"), (F.col("end_dt") - back).alias("end_dt"),
        "duration_hr", "interruptions", "intr_start_mins_list", "intr_end_mins_list",
    )
    return shown.repartition("subject", "start_dt").sortWithinPartitions("subject", "start_dt")
