"""How alike a person's sleeping and waking are from one day to the next.

A night runs from noon to noon and is kept as 24 numbers, one for each hour, whose 60
bits are its minutes. Spans asleep and awake are united bit by bit with partial
aggregation, so a person's night has the same size however many notes tell of it. Two
nights are compared by the bits in which they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.functions.columns import MINUTES_PER_DAY
from nocturne.operators.blocks import person_blocks
from nocturne.plans import wakefulness as W

HOURS = range(24)


def asleep_spans(episodes: DataFrame) -> DataFrame:
    """``Name, night, begin, until`` of every sleep, cut at noon. A sleep lasts to its end if
    that follows its start, else as long as its stated hours, and a day at most."""
    begin, end = W.minute_of(F.col("start_dt")), W.minute_of(F.col("end_dt"))
    stated = begin + F.round(F.least(F.col("duration_hr"), F.lit(24.0)) * 60).cast("long")
    until = F.least(F.when(end > begin, end).otherwise(stated), begin + MINUTES_PER_DAY)
    return W.cut_at_noon(episodes.select("Name", begin.alias("begin"), until.alias("until")))


def _minutes(hour: int) -> Column:
    """Bits of the minutes of an hour of the night that lie between ``begin`` and ``until``."""
    first = F.col("night") * MINUTES_PER_DAY + W.NOON + 60 * hour

    def below(minute: str) -> Column:
        n = F.greatest(F.lit(0), F.least(F.lit(60), F.col(minute) - first)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1

    return below("until").bitwiseXOR(below("begin"))


def recorded_nights(episodes: DataFrame) -> DataFrame:
    """``Name, night, asleep`` of every night in which an episode starts; being awake wins over being asleep."""
    started = episodes.select("Name", W.night_of(W.minute_of(F.col("start_dt"))).alias("night"), F.lit("start").alias("kind"))
    spans = asleep_spans(episodes).withColumn("kind", F.lit("asleep")).unionByName(
        W.awake_spans(episodes).withColumn("kind", F.lit("awake"))
    )
    told = spans.unionByName(started, allowMissingColumns=True)
    bits = lambda kind, h: F.coalesce(F.bit_or(F.when(F.col("kind") == kind, _minutes(h))), F.lit(0).cast("long"))
    asleep = [bits("asleep", h).bitwiseAND(F.bitwise_not(bits("awake", h))) for h in HOURS]
    nights = told.groupBy("Name", "night").agg(F.array(*asleep).alias("asleep"), F.bool_or(F.col("kind") == "start").alias("recorded"))
    return nights.where("recorded").drop("recorded")


def sleep_regularity(episodes: DataFrame) -> DataFrame:
    """Sleep Regularity Index per Name and six-month block with pairs of successive recorded nights.

    It is 100 if every moment finds the person as 24 hours before, asleep or awake, and
    -100 if none does. A pair belongs to the block that holds both dates. The window holds
    each night of one person once."""
    by_night = Window.partitionBy("Name").orderBy("night")
    nights = recorded_nights(episodes).select(
        "Name", "night", "asleep", F.lead("night").over(by_night).alias("_next"), F.lead("asleep").over(by_night).alias("_after")
    )
    differ = sum(F.bit_count(F.get("asleep", F.lit(h)).bitwiseXOR(F.get("_after", F.lit(h)))) for h in HOURS)
    pairs = nights.where("_next = night + 1").select("Name", W.night_date(F.col("night")).alias("_date"), differ.alias("_differ"))
    held = (F.col("_date") >= F.col("block_start")) & (F.col("_date") < F.col("block_end"))
    n = F.count("*")
    return (
        pairs.join(person_blocks(episodes, ("Name",)), "Name").where(held)
        .groupBy("Name", "block_index", "block_start", "block_end")
        .agg(n.alias("n_pairs"), (100 - 200 * F.sum("_differ") / (n * MINUTES_PER_DAY)).alias("regularity"))
    )
