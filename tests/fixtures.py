"""Small hand-made inputs shared by the tests. All names and notes are invented."""

import datetime as dt

from pyspark.sql import types as T

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

NOTE_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("resident_name", T.StringType()),
    T.StructField("progress_note", T.StringType()),
    T.StructField("note_type", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("revised_at", T.TimestampNTZType()),
])

ROW_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "name", "start_dt", "end_dt", "duration_hr", "interruptions",
        "intr_start_mean_min", "intr_end_mean_min", "unit", "details")]
)

AS_OF = dt.datetime(2025, 6, 30, 12, 0)

GOLDEN_NOTES = [
    (" Ada Lane ", "Date: 5/20-5/21/2025\nStart time: 11:00 ( ) AM (x) PM\nEnd time: 6:00 (x) AM ( ) PM\n"
     "INTERRUPTIONS TOTAL #: 2\nStart time: 1:00 AM\nEnd time: 1:20 AM\nStart time: 3:00 AM\n"
     "End time: 3:20 AM\nHours: 6\nMinutes: 30"),
    ("Ada Lane", "Date: 5/22/25\nStart time: 1:00 a.m.\nEnd time: 8:00 a.m.\nINTERUPPTIONS TOTAL # 1\n"
     "Start time: 2:00 AM\nEnd time: 2:20 AM"),
    ("Ada Lane", "Date: 5/23\nStart time: 12:00 AM\nHours: 9"),
    ("Ada Lane", "Date: 5/24/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM\nINTERRUPTIONS: 0"),
    (None, "Date: 12/31-1/1/2025\nStart time: 9:00 PM\nEnd time: 5:00 AM"),
    ("Ada Lane", 'Said "fine", slept well.'),
]


def golden_frames(spark, header=("Resident Name", "Progress Note Note"), as_of=AS_OF):
    uploads = spark.createDataFrame([(1, "notes.csv", as_of, list(header))], UPLOAD_SCHEMA)
    notes = spark.createDataFrame(
        [(i + 1, 1, n, t, "Sleep Log", None, None) for i, (n, t) in enumerate(GOLDEN_NOTES)], NOTE_SCHEMA
    )
    rows = spark.createDataFrame([], ROW_SCHEMA)
    return uploads, notes, rows


def notes_frames(spark, texts, as_of=AS_OF, names=None):
    uploads = spark.createDataFrame([(1, "n.csv", as_of, ["Name", "Details"])], UPLOAD_SCHEMA)
    names = names or ["P"] * len(texts)
    notes = spark.createDataFrame(
        [(i + 1, 1, n, t, None, None, None) for i, (n, t) in enumerate(zip(names, texts))], NOTE_SCHEMA
    )
    return uploads, notes


def rows_frames(spark, rows, as_of=AS_OF, header=("Name", "start_dt", "end_dt", "duration_hr", "interruptions")):
    uploads = spark.createDataFrame([(2, "p.csv", as_of, list(header))], UPLOAD_SCHEMA)
    data = []
    for i, r in enumerate(rows):
        r = tuple(r) + (None,) * (9 - len(r))
        data.append((2, i + 1) + r)
    return uploads, spark.createDataFrame(data, ROW_SCHEMA)
