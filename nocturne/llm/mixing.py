"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equal word counts. Slot numbers in van der
Corput order run through the cumulative quotas of the sources, so every stretch
of the schedule holds each source close to its share. The k-th slot of a source
takes the k-th block of the source's shuffled documents laid end to end; a
source whose target exceeds its size starts over. Only built-in functions are
used, and reruns give the same mix.

Null and wordless texts have size 0 and are never taken. A null source is a
source of its own, last in order. An empty table gives an empty mix. Repeated
rows are mixed like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nocturne.llm.running import bucket_bits, running_total
from nocturne.session import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a slot.
SLOT_WORDS = 4_096
#: A source is repeated so often at most.
REPEATS = 3
#: Slots that one row is expanded into at once.
CHUNK = 1_024


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, weight).

    Targets share the sum of all sizes by weight. None exceeds ``repeats`` times
    its source's size; what is cut off is shared again among the others.
    """
    ratio = F.col("source_size") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    # In order of size per weight, the sources that reach their limit come first.
    levels = sizes.withColumn(
        "level",
        (F.sum("source_size").over(Window.partitionBy()) - repeats * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        / F.sum("weight").over(later),
    )
    free = F.min(F.when(F.col("level") < repeats * ratio, F.struct(ratio, "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn(
        "target",
        F.least(repeats * F.col("source_size").cast("double"), F.coalesce(free, F.lit(0.0)) * F.col("weight")),
    ).drop("level")


def _schedule(targets: DataFrame) -> DataFrame:
    """``source, rank, turn``: the rank-th slot of a source comes at ``turn``."""
    quotas = targets.select("source", F.ceil(F.round("target") / SLOT_WORDS).alias("quota")).where("quota > 0")
    slots = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    bits = max(1, (int(slots) - 1).bit_length())
    before = F.sum("quota").over(Window.orderBy(F.col("source").asc_nulls_last())) - F.col("quota")
    points = (
        quotas.withColumn("from", before)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / CHUNK))))
        .repartition("source", "chunk")
        .select(
            "source",
            F.explode(
                F.sequence(
                    F.col("from") + F.col("chunk") * CHUNK,
                    F.col("from") + F.least(F.col("quota"), (F.col("chunk") + 1) * CHUNK) - 1,
                )
            ).alias("point"),
        )
    )
    # Reversing the bits of a point gives its place in the van der Corput sequence.
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    turns = points.select("source", turn.alias("turn"), F.lit(1).alias("one"))
    bucket = F.shiftright("turn", max(0, bits - bucket_bits(int(slots))))
    return running_total(turns, "source", bucket, ["turn"], "one", "rank").drop("one")


def mix_sources(documents: DataFrame, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """The documents in their sources' order, and the pieces that the mix takes of them.

    The first table has ``doc_id, source, size, source_size, target, place``; the
    second has ``source, place, turn, from_word, words`` for each piece, where a
    document is known by its source and ``place``. Sources in order of code points,
    null last, weigh 1, 2 and 3 in turn.
    """
    sized = work.table(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("shuffled"),
            F.crc32(F.col("text").cast("binary")).alias("tie"),
        )
    )
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = work.table(source_targets(sums.withColumn("weight", weight)))

    bits = bucket_bits(targets.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    bucket = F.shiftright("shuffled", 64 - bits) if bits else F.lit(0)
    goals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = work.table(
        running_total(sized, "source", bucket, ["shuffled", "doc_id", "tie", "size"], "size", "place")
        .join(goals, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "source_size", "target", "place")
    )

    limit = F.round("target").cast("long")
    pieces = (
        placed.where("size > 0")
        .withColumn("start", F.explode(F.transform(F.sequence(F.lit(0), F.lit(REPEATS - 1)), lambda e: F.col("place") + e * F.col("source_size"))))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), limit))
        .where("start < stop")
        .withColumn("slot", F.explode(F.sequence(F.floor(F.col("start") / SLOT_WORDS), F.floor((F.col("stop") - 1) / SLOT_WORDS))))
        .withColumn("first", F.greatest("start", F.col("slot") * SLOT_WORDS))
        .withColumn("words", F.least("stop", (F.col("slot") + 1) * SLOT_WORDS) - F.col("first"))
        .select("source", "place", "slot", (F.col("first") - F.col("start")).alias("from_word"), "words")
    )
    schedule = _schedule(targets).select(F.col("source").alias("_source"), "rank", "turn")
    return placed, pieces.join(
        schedule, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("rank"))
    ).select("source", "place", "turn", "from_word", "words")


def words_taken(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id, size, source_size, target, taken, source``; repeats count in ``taken``."""
    with WorkTables(documents.sparkSession, "mixing") as work:
        placed, pieces = mix_sources(documents, work)
        taken = pieces.groupBy(F.col("source").alias("_source"), F.col("place").alias("_place")).agg(F.sum("words").alias("words"))
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("_place")) & (F.col("size") > 0)
        return work.keep(
            placed.join(taken, same, "left").select(
                "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"), "source"
            )
        )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix as whole documents: each row as often as the mix starts on it.

    Columns stay as they are. Rows without words, and those of a source's shuffled
    order that its target no longer reaches, are left out.
    """
    with WorkTables(documents.sparkSession, "mixing") as work:
        placed, _ = mix_sources(documents, work)
        starts = F.ceil((F.round("target") - F.col("place")) / F.col("source_size"))
        copies = work.keep(
            placed.where("size > 0")
            .groupBy("doc_id")
            .agg(F.max(F.greatest(F.lit(0), F.least(starts, F.lit(REPEATS)))).cast("int").alias("_copies"))
            .where("_copies > 0")
            .withColumnRenamed("doc_id", "_id")
        )
        rows = documents.where(F.regexp_like("text", F.lit(WORD))).select(F.struct("*").alias("kept"))
        return (
            rows.join(copies.hint("merge"), F.col("kept.doc_id").eqNullSafe(F.col("_id")))
            .select("kept", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("kept.*")
        )
