"""Trap spool files: text records written by the trap receivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A record starts at a line beginning with the receiver's time stamp and tag.
RECORD_START = r"\d{2}:\d{2}:\d{2} \d{4}/\d{2}/\d{2} ZBXTRAP "


def _records(files: DataFrame, text: str, *keep: Column) -> DataFrame:
    records = F.split(F.col(text), rf"(?md)(?=^{RECORD_START})")
    return files.select(*keep, F.posexplode(records).alias("position", "record")).where(F.col("record").rlike(rf"^{RECORD_START}"))


def split_spool(files: DataFrame, text: str = "value") -> DataFrame:
    """Split whole spool texts into ``(header_time, host, record)`` rows.

    Each input row is one finished spool file read whole.  A record runs
    from a header line to the next header line or the end of the file, so
    a record is never cut as long as files are cut only between records.
    """
    rows = _records(files, text)
    return rows.select(*_header(), "record")


def _header() -> list[Column]:
    first_line = F.regexp_extract(F.col("record"), r"^([^\n]*)", 1)
    return [
        F.substring(F.col("record"), 1, 19).alias("header_time"),
        F.regexp_extract(first_line, r"^.{19} ZBXTRAP (.*)\z", 1).alias("host"),
    ]


def record_varbinds(record: Column) -> Column:
    """The variable bindings written in a full-layout record: an array of ``(oid, type, value)``.

    They follow the first line that is exactly ``VARBINDS:``.  A line that
    starts no binding goes on with the value before it.
    """
    start = r"  [.0-9]+ +type=[0-9]+ +value="
    listed = F.regexp_extract(record, r"(?sd)^.*?\nVARBINDS:\n(.*?)\n?\z", 1)
    pieces = F.filter(F.split(listed, rf"(?md)\n?(?=^{start})"), lambda p: p.rlike(rf"^{start}"))
    part = lambda p, n: F.regexp_extract(p, r"(?s)^  ([.0-9]+) +type=([0-9]+) +value=(.*)\z", n)
    return F.transform(pieces, lambda p: F.struct(part(p, 1).alias("oid"), part(p, 2).cast("int").alias("type"), part(p, 3).alias("value")))


def spool_records(files: DataFrame, text: str = "value", path: str = "path") -> DataFrame:
    """``(record_id, header_time, host, varbinds)`` for every record; its file and its place there name it."""
    rows = _records(files, text, F.col(path).alias("path"))
    return rows.select(F.concat_ws("#", "path", "position").alias("record_id"), *_header(), record_varbinds(F.col("record")).alias("varbinds"))


def read_trap_spool(spark: SparkSession, path: str) -> DataFrame:
    """Records of every finished spool file under ``path``.

    Files still being written must carry a name starting with ``.`` or
    ``_`` (Spark skips those); rotation renames them into place when done.
    """
    files = spark.read.text(path, wholetext=True)
    return split_spool(files)


def stream_spool_files(spark: SparkSession, path: str, max_files: int = 16) -> DataFrame:
    """Finished spool files as a stream of ``(path, value)``: each is read whole in one micro-batch."""
    files = spark.readStream.option("maxFilesPerTrigger", max_files).text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), "value")
