"""Removal of lines that resemble an earlier line: an exact set-similarity join.

The words of a line are a set. Words are ordered by rarity in the corpus, and only
the rarest of a line (its prefix) can nominate partners: two lines whose overlap
reaches the threshold share a prefix word. Of the nominated pairs, those whose
lengths, word positions or parity bits leave too little to share are dropped, and
the rest are verified by their whole sets. A line goes if it matches one in an
earlier place, by doc_id and line number.

One earlier match is enough to remove a line. So every line first meets only the
earliest line that holds one of its prefix words, which settles most members of a
large family of near copies, and only lines left after that meet all others.

Rarity is counted over all lines by word buckets, so that its table has a fixed
size; any fixed order gives exact results. Only built-in functions are used. Lines
without words, null texts and rows without a doc_id lose nothing. Rows that share a
doc_id count as one document, which keeps a line number if any of them keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.session import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
#: Word buckets whose counts order words by rarity.
BUCKETS_LOG2 = 18
#: Low bits of a word's number that come from its hash; the rarity level is above them.
HASH_BITS = 57


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line, text`` of every line."""
    return documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))


def _hashes(text: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))


def _bucket(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - BUCKETS_LOG2).cast("int")


def _rarity_levels(lines: DataFrame) -> Column:
    """One byte for each word bucket: twice the binary logarithm of the lines that hold its words."""
    level = F.least(F.lit(63), F.floor(2 * F.log2(F.count("*") + 1))).cast("int")
    counted = lines.select(F.explode(_hashes("text")).alias("w")).groupBy(_bucket(F.col("w")).alias("b")).agg(level.alias("level"))
    levels = bytearray(1 << BUCKETS_LOG2)
    for bucket, level in counted.toLocalIterator():
        levels[bucket] = level
    return F.lit(bytes(levels))


def _by_rarity(text: str, levels: Column) -> Column:
    """Distinct numbers of a line's words, rarest first."""

    def number(word: Column) -> Column:
        level = F.ascii(F.substring(levels, _bucket(word) + 1, 1).cast("string")).cast("long")
        return F.shiftleft(level, HASH_BITS).bitwiseOR(word.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    return F.array_sort(F.transform(_hashes(text), number))


def _parity(words: str, half: int) -> Column:
    """64 of 128 bits, each the parity of the words whose hash chooses it; ``half`` is 0 or 1."""
    chosen = lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(1 - half))
    bit = lambda w: F.call_function("shiftleft", chosen(w), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _may_match(percent: int) -> Column:
    """Whether sizes, positions of the shared word and parity bits allow lines p and q to match."""
    p, q = F.col("p.n"), F.col("q.n")
    # Before a shared word lie at most as many others as in the line where it comes first.
    room = F.least("p.at", "q.at") + F.least(p - F.col("p.at"), q - F.col("q.at"))
    # Every differing bit stands for at least one word that only one of the lines has.
    differ = sum(F.bit_count(F.col(f"p.{bits}").bitwiseXOR(F.col(f"q.{bits}"))) for bits in ("even", "odd"))
    return (
        (p * 100 >= q * percent)
        & (q * 100 >= p * percent)
        & (room * (100 + percent) >= (p + q) * percent)
        & (differ * (100 + percent) <= (p + q) * (100 - percent))
    )


def _pair(*, of: str) -> Column:
    return F.struct(f"{of}.doc_id", f"{of}.line").alias(of)


def _verified(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``doc_id, line`` of every q in ``pairs`` (p, q: places) that matches its p by whole sets."""
    place = F.struct("doc_id", "line")
    asked = pairs.select("p.*").union(pairs.select("q.*")).distinct()
    whole = lines.join(asked, ["doc_id", "line"]).select(place.alias("place"), _hashes("text").alias("words"))
    side = lambda c: whole.select(F.col("place").alias(c), F.col("words").alias(f"{c}_words"))
    shared = F.array_size(F.array_intersect("p_words", "q_words"))
    union = F.array_size("p_words") + F.array_size("q_words") - shared
    return pairs.join(side("q"), "q").join(side("p"), "p").where(shared * 100 >= union * percent).select("q.*").distinct()


def similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id, n_lines, removed``, the numbers of the lines that go, from 0."""
    place = ["doc_id", "line"]
    with WorkTables(documents.sparkSession, "lines") as work:
        # Tested on the text: a test of the sets would be pushed below them and make them twice.
        lines = _lines(documents).where(F.col("text").rlike(WORD))
        sets = lines.select(*place, _by_rarity("text", _rarity_levels(lines)).alias("words"))
        size = F.array_size("words")
        described = sets.select(
            *place,
            size.alias("n"),
            F.xxhash64("words").alias("a"),
            F.hash("words").alias("b"),
            _parity("words", 0).alias("even"),
            _parity("words", 1).alias("odd"),
            F.slice("words", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1).alias("prefix"),
        )
        # Equal sets match; only the first of them can match others.
        first = F.min(F.struct(*place, "even", "odd", "prefix")).alias("first")
        firsts = work.table(described.groupBy("n", "a", "b").agg(first).select("n", "first.*"))
        posted = firsts.select(*place, "n", "even", "odd", F.posexplode("prefix").alias("at", "word"))
        # Very short lines match equal ones only.
        posted = posted.where((F.floor(F.col("n") * 100 / percent) > F.col("n")) | (F.ceil(F.col("n") * percent / 100) < F.col("n")))
        holder = F.struct(*place, "n", "at", "even", "odd")
        heads = posted.groupBy("word").agg(F.min(holder).alias("p"), F.count("*").alias("held")).where("held > 1")
        # Words that a single line holds nominate nobody.
        met = work.table(posted.select("word", holder.alias("q")).join(heads.select("word", "p"), "word"))
        earlier = F.struct("p.doc_id", "p.line") < F.struct("q.doc_id", "q.line")

        nearest = met.where(earlier & _may_match(percent)).groupBy(_pair(of="q")).agg(F.min(_pair(of="p")).alias("p"))
        settled = work.table(_verified(work.table(nearest), lines, percent))
        open_ = met.select("word", "q", "q.doc_id", "q.line").join(settled, place, "left_anti").select("word", "q")
        pairs = work.table(
            met.select("word", F.col("q").alias("p"))
            .join(open_, "word")
            .where(earlier & _may_match(percent))
            .select(_pair(of="p"), _pair(of="q"))
            .distinct()
        )
        matched = settled.union(_verified(pairs, lines, percent))
        kept = firsts.select(*place).join(matched, place, "left_anti").groupBy("doc_id").agg(F.collect_set("line").alias("kept"))
        parts = F.split("text", "\n")
        worded = F.filter(F.transform(parts, lambda t, i: F.when(t.rlike(WORD), i)), lambda i: i.isNotNull())
        none = F.array().cast("array<int>")
        removed = F.when(F.col("doc_id").isNull(), none).otherwise(F.array_except("worded", F.coalesce("kept", none)))
        return work.keep(
            documents.select("doc_id", F.coalesce(F.array_size(parts), F.lit(0)).alias("n_lines"), F.coalesce(worded, none).alias("worded"))
            .join(kept, "doc_id", "left")
            .select("doc_id", "n_lines", removed.alias("removed"))
        )
