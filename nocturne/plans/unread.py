"""Ways of writing dates and times that the note parser cannot read.

The texts behind a note's date and clock times are cut out in the same pass that parses
it, and only those of notes without an episode travel on. Texts are grouped by shape:
``05/21/25 Wed`` and ``6/1/24 Sunday`` are both ``9/9/9 a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nocturne.functions import patterns as P
from nocturne.functions.columns import strip_ws
from nocturne.operators import episodes as E
from nocturne.operators import notes as N
from nocturne.plans import uploads as U
from nocturne.plans.consolidation import version_key

FIELDS = {"date": P.DATE_FIELD, "start": r"start time([^\n]*)", "end": r"end time([^\n]*)"}


def _said(pattern: str) -> Column:
    """The text of a field as written, without outer colons and whitespace; empty if missing."""
    text = F.replace(F.coalesce("progress_note", F.lit("")), F.lit("\r"), F.lit(""))
    return F.btrim(F.regexp_extract(text, f"(?i){pattern}", 1), F.lit(":" + P.WHITESPACE_CHARS))


def shape(text: Column) -> Column:
    """The text with each run of digits as 9, of letters and words as a, and of whitespace as one space."""
    digits = F.regexp_replace(text, "[0-9]+", "9")
    words = F.regexp_replace(digits, rf"\p{{L}}+(?:{P.WS}+\p{{L}}+)*", "a")
    return F.regexp_replace(words, f"{P.WS}+", " ")


def unread_note_formats(uploads: DataFrame, notes: DataFrame) -> DataFrame:
    """Per field and shape: notes whose latest version gives no episode and whose field is
    missing (empty shape) or cannot be used, with their uploads and the smallest text.

    Notes without any of the three fields do not count. The end counts only where no
    total is stated."""
    said = notes.withColumns({f"{f}_said": _said(p) for f, p in FIELDS.items()})
    stages = U.note_stages(said, U.runs_with_layout(uploads, "raw"), keep_extra=("revised_at", *[f"{f}_said" for f in FIELDS]))
    date_used = E.note_timestamp(F.lit("12:00"), F.lit("PM"), N.date_year(F.col("default_year"))).isNotNull()
    unread = {
        "date": ~date_used,
        "start": ~E.readable_clock(F.col("start_time"), F.col("start_ampm")),
        "end": ~E.readable_clock(F.col("end_time"), F.col("end_ampm")) & F.col("hours").isNull() & F.col("minutes").isNull(),
    }
    found = F.array(*[F.when(u, F.struct(F.lit(f).alias("field"), F.col(f"{f}_said").alias("text"))) for f, u in unread.items()])
    lost = F.col("start_dt").isNull() | F.col("duration_hr").isNull()
    told = F.concat(*[f"{f}_said" for f in FIELDS]) != ""
    versions = stages.select(
        "note_id", "upload_id", version_key(F.col("revised_at"), F.col("uploaded_at"), F.col("upload_id")).alias("vkey"),
        F.when(lost & told, F.array_compact(found)).alias("unread"),
    )
    latest = versions.groupBy("note_id").agg(F.max_by(F.struct("upload_id", "unread"), "vkey").alias("v"))
    texts = latest.select(F.col("v.upload_id").alias("upload_id"), F.inline("v.unread"))
    return texts.groupBy("field", shape(F.col("text")).alias("shape")).agg(
        F.count("*").alias("n_notes"), F.count_distinct("upload_id").alias("n_uploads"), F.min("text").alias("example")
    )
