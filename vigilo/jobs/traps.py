"""SNMP trap jobs: source address, escaping, decoding, layouts, routing, streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.jobs.common import RUN_TZ, table
from vigilo.operators import traps as tp
from vigilo.operators.mib import prepare_nodes
from vigilo.sources.store import RunStore, list_dir
from vigilo.sources.tables import HOSTS, ITEMS, MIB_NODES, TRAPS, table_path
from vigilo.streaming import traps as stream


def _traps(spark: SparkSession, root: str) -> DataFrame:
    return tp.unique_traps(table(spark, root, TRAPS))


def trap_source_host(spark: SparkSession, root: str) -> DataFrame:
    """Source address of each trap from the receiver's transport field."""
    return _traps(spark, root).select("trap_id", tp.source_host(F.col("pdu")).alias("source_host"))


def trap_source_host_shell(spark: SparkSession, root: str) -> DataFrame:
    """Source address of each trap as the shell receiver finds it."""
    return _traps(spark, root).select("trap_id", tp.shell_source_host(F.col("raw")).alias("source_host"))


def hex_escape_pdu(spark: SparkSession, root: str) -> DataFrame:
    """Header fields as text, unprintable values as lower-case hex."""
    return _traps(spark, root).select("trap_id", tp.hex_escape_pdu(F.col("pdu")).alias("pdu"))


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return tp.decode_varbinds(_traps(spark, root), prepare_nodes(table(spark, root, MIB_NODES)))


def decode_varbinds(spark: SparkSession, root: str) -> DataFrame:
    """Typed, enumeration-labelled varbind values."""
    return _decoded(spark, root)


def format_traps_full(spark: SparkSession, root: str) -> DataFrame:
    return tp.format_traps(_traps(spark, root), "full", RUN_TZ)


def format_traps_varbind(spark: SparkSession, root: str) -> DataFrame:
    return tp.format_traps(_traps(spark, root), "varbind", RUN_TZ, decoded=_decoded(spark, root))


def format_traps_shell(spark: SparkSession, root: str) -> DataFrame:
    return tp.format_traps(_traps(spark, root), "shell", RUN_TZ)


def format_traps_raw(spark: SparkSession, root: str) -> DataFrame:
    return tp.format_traps(_traps(spark, root), "raw", RUN_TZ)


def route_traps(spark: SparkSession, root: str) -> DataFrame:
    """Each trap matched to its hosts' trap items, else their fallback item."""
    return tp.route_traps(_traps(spark, root), table(spark, root, HOSTS), table(spark, root, ITEMS), RUN_TZ)


def uncaught_traps(spark: SparkSession, root: str) -> DataFrame:
    """Traps that no specific item takes, by device and notification, to show which trap items are missing."""
    return tp.uncaught_traps(*[table(spark, root, t) for t in (TRAPS, HOSTS, ITEMS, MIB_NODES)], RUN_TZ)


def _arriving(spark: SparkSession, root: str) -> DataFrame:
    """The trap table as a stream, be it one file or a folder of part files."""
    path = table_path(root, TRAPS)
    folder, files = (path, "*.parquet") if list_dir(spark, path) != [f"{TRAPS}.parquet"] else (root, f"{TRAPS}.parquet")
    return stream.trap_stream(spark, folder, table(spark, root, TRAPS).schema, files)


def ingest_traps_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trap table into a normalised trap table and return what was appended."""
    store = RunStore(spark, "ingest-traps")
    sink, checkpoint = store.path("traps.parquet"), store.path("checkpoints", "ingest")
    stream.ingest_traps(_arriving(spark, root), store.claim(sink), store.claim(checkpoint), RUN_TZ)
    return spark.read.parquet(sink)


def route_traps_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trap table through routing and return the routed rows."""
    store = RunStore(spark, "route-traps")
    sink, checkpoint = store.path("routed.parquet"), store.path("checkpoints", "route")
    stream.route_traps_stream(
        _arriving(spark, root),
        table(spark, root, HOSTS),
        table(spark, root, ITEMS),
        store.claim(sink),
        store.claim(checkpoint),
        RUN_TZ,
    )
    return stream.read_routed_traps(spark, sink)


_RF = "decode(pdu['receivedfrom'])"
_INSIDE = f"regexp_extract({_RF}, '\\[([^\\]]*)\\]', 1)"
TRAP_SOURCE_HOST_SQL = f"""
SELECT DISTINCT trap_id,
       CASE WHEN {_RF} IS NULL OR {_RF} = '' OR {_INSIDE} = '' THEN 'unknown' ELSE {_INSIDE} END AS source_host
FROM mon_traps
"""
_SHELL_HOST = """coalesce(list_filter(list_transform(
    list_filter(string_split(raw, chr(10)), lambda l: starts_with(l, 'UDP')),
    lambda l: regexp_extract(l, '([0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+)', 1)), lambda ip: ip <> '')[1], '')"""
TRAP_SOURCE_HOST_SHELL_SQL = f"SELECT DISTINCT trap_id, {_SHELL_HOST} AS source_host FROM mon_traps"
FORMAT_TRAPS_RAW_SQL = "SELECT DISTINCT trap_id, regexp_replace(raw, '\\n+$', '') || chr(10) AS record FROM mon_traps"
FORMAT_TRAPS_SHELL_SQL = f"""
SELECT DISTINCT trap_id, 'ZBXTRAP ' || {_SHELL_HOST} || chr(10) || regexp_replace(raw, '\\n+$', '') || chr(10) AS record
FROM mon_traps
"""

_PRINTABLE = "coalesce(list_bool_and(list_transform(regexp_extract_all(hex(e.value), '..'), lambda p: p >= '20' AND p <= '7E')), true)"
HEX_ESCAPE_PDU_SQL = f"""
SELECT trap_id, map_from_entries(list_transform(map_entries(pdu), lambda e: {{'key': e.key,
         'value': CASE WHEN {_PRINTABLE} THEN decode(e.value) ELSE '0x' || lower(hex(e.value)) END}})) AS pdu
FROM (SELECT DISTINCT ON (trap_id) trap_id, pdu FROM mon_traps)
"""
