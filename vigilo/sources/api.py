"""Saved JSON-RPC responses of the monitoring server's API."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_api_results(responses: DataFrame, fields: Mapping[str, str], body: str = "body") -> DataFrame:
    """Flatten the ``result`` array of each response body into one row per element.

    The API sends every field as a JSON string; ``fields`` maps each wanted
    field to the Spark type it is cast to.  Parsing uses ``from_json`` with
    a fixed schema (no inference) and ``inline``, so it runs per row.
    """
    element = ", ".join(f"`{name}`: STRING" for name in fields)
    schema = f"STRUCT<result: ARRAY<STRUCT<{element}>>>"
    parsed = responses.select(F.from_json(F.col(body), schema).alias("_r"))
    rows = parsed.select(F.inline(F.col("_r.result")))
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields.items()])


def read_api_files(spark, path: str, fields: Mapping[str, str]) -> DataFrame:
    """The same for response files on disk, one JSON document per file."""
    bodies = spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
    return read_api_results(bodies, fields)
