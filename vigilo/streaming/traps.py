"""Continuous trap ingestion and routing with Structured Streaming.

Both jobs read arriving trap records from files, keep their progress in a
checkpoint, and append to a Parquet table through Spark's file sink, which
commits each micro-batch exactly once: after a stop, a restart with the
same checkpoint resumes at the first unconsumed input with no row lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilo.operators import traps as tp
from vigilo.sources.spool import spool_records
from vigilo.streaming.batches import append_batches, read_batches


def trap_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Trap records arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def normalise_traps(traps: DataFrame, tz: str) -> DataFrame:
    """Source host, escaped header fields and the full text record of each trap; stateless."""
    return traps.select(
        "trap_id",
        "received_at",
        tp.source_host(F.col("pdu")).alias("source_host"),
        tp.hex_escape_pdu(F.col("pdu")).alias("pdu"),
        "varbinds",
        tp.full_record(traps, tz).alias("record"),
    )


def _run(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    query = (
        df.writeStream.format(fmt)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_traps(traps: DataFrame, sink: str, checkpoint: str, tz: str) -> None:
    """Append every arriving trap, repeats included, with its normalised fields and record."""
    _run(normalise_traps(traps, tz), sink, checkpoint)


def ingest_traps_to_spool(traps: DataFrame, spool: str, checkpoint: str, tz: str) -> None:
    """Append the full text records to a text spool, one file per micro-batch and task."""
    records = tp.format_traps(traps, "full", tz).select(F.regexp_replace("record", r"\n\z", "").alias("value"))
    _run(records, spool, checkpoint, fmt="text")


def route_traps_stream(traps: DataFrame, hosts: DataFrame, items: DataFrame, sink: str, checkpoint: str, tz: str) -> None:
    """Route arriving traps against the current host and item tables.

    Every delivery is routed and appended, however late it comes, so the
    stream keeps no state.  :func:`read_routed_traps` leaves repeated
    deliveries out.
    """
    _run(tp.route_traps(traps, hosts, items, tz), sink, checkpoint)


def read_routed_traps(spark: SparkSession, sink: str) -> DataFrame:
    """Routed traps, one row for each trap, host and item."""
    return spark.read.parquet(sink).dropDuplicates(["trap_id", "hostid", "itemid"])


SPOOL_SCHEMA = "header_time string, host string, varbinds array<struct<oid:string,type:int,decoded:string>>"


def ingest_spool(files: DataFrame, nodes: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every record of arriving spool files, repeats included, with its bindings decoded.

    ``files`` comes from :func:`vigilo.sources.spool.stream_spool_files`; ``nodes`` is the
    catalogue as :func:`vigilo.operators.mib.prepare_nodes` gives it.
    """

    def decode(batch: DataFrame) -> DataFrame:
        return tp.decode_records(spool_records(batch), nodes, "record_id").select("header_time", "host", "varbinds")

    append_batches(files, decode, sink, checkpoint)


def read_ingested_spool(spark: SparkSession, sink: str) -> DataFrame:
    """The records that :func:`ingest_spool` appended."""
    return read_batches(spark, sink, SPOOL_SCHEMA)
