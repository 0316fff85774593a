"""Streams whose batches need joins and aggregations that a continuous plan can't hold.

Each micro-batch goes through an ordinary DataFrame function and is written to
a folder of its own.  Spark marks a folder once all its files are there.  A
batch that is repeated after a stop is left out if its folder is marked, and
otherwise written to a fresh one, so every row counts exactly once and nothing
is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilo.sources.store import glob_paths

MARK = "_SUCCESS"


def append_batches(stream: DataFrame, apply: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    """Append ``apply`` of every batch to the table at ``sink``, until all that has arrived is taken up.

    ``checkpoint`` keeps what was taken up, so a later call goes on from there.
    """

    def write(batch: DataFrame, number: int) -> None:
        folder = f"{sink}/batch={number}"
        if not glob_paths(batch.sparkSession, f"{folder}/*/{MARK}"):
            apply(batch).write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")

    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows of all finished batches at ``sink``."""
    marks = glob_paths(spark, f"{sink}/batch=*/*/{MARK}")
    if not marks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[m.rsplit("/", 1)[0] for m in marks])
