"""SNMP traps: source address, header escaping, varbind decoding, text layouts, routing.

Every operator here is row-local (projections over one trap) except the
enumeration lookup of :func:`decode_varbinds` and the host/item joins of
:func:`route_traps`, so they run unchanged on batch and streaming frames.
The lookup groups, so streams decode batch by batch (``vigilo.streaming.batches``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions.calendar import local_time_text
from vigilo.functions.text import split_type_value

HEADER_TAG = "ZBXTRAP"
UNKNOWN_HOST = "unknown"
FALLBACK_KEY = "snmptrap.fallback"
TRAP_OID_BINDING = ".1.3.6.1.6.3.1.1.4.1.0"
LAYOUTS = ("full", "varbind", "shell", "raw")


def unique_traps(traps: DataFrame) -> DataFrame:
    """One row per ``trap_id``: repeated deliveries are identical copies."""
    return traps.dropDuplicates(["trap_id"])


def source_host(pdu: Column) -> Column:
    """First bracketed text of the ``receivedfrom`` header field, else ``unknown``."""
    received = F.try_element_at(pdu, F.lit("receivedfrom")).cast("string")
    inside = F.regexp_extract(received, r"\[([^\]]*)\]", 1)
    return F.when(received.isNull() | (received == "") | (inside == ""), F.lit(UNKNOWN_HOST)).otherwise(inside)


def shell_source_host(raw: Column) -> Column:
    """First IPv4 address on a line starting with ``UDP`` (empty when there is none)."""
    udp_lines = F.filter(F.split(raw, "\n"), lambda line: line.startswith("UDP"))
    found = F.filter(
        F.transform(udp_lines, lambda line: F.regexp_extract(line, r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)", 1)),
        lambda ip: ip != "",
    )
    return F.coalesce(F.try_element_at(found, F.lit(1)), F.lit(""))


def printable_or_hex(value: Column) -> Column:
    """Bytes all in 0x20-0x7E become text; anything else ``0x`` plus lower-case hex."""
    text = value.cast("string")
    return F.when(text.rlike(r"^[\x20-\x7E]*\z"), text).otherwise(F.concat(F.lit("0x"), F.lower(F.hex(value))))


def hex_escape_pdu(pdu: Column) -> Column:
    return F.transform_values(pdu, lambda _k, v: printable_or_hex(v))


def header_line(received_at: Column, host: Column, tz: str) -> Column:
    """``HH:MM:SS YYYY/MM/DD ZBXTRAP <host>`` with the arrival time in ``tz``."""
    return F.concat(local_time_text(received_at, tz), F.lit(f" {HEADER_TAG} "), host)


def _trim_lf(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\n+\z", "")


def full_record(df: DataFrame, tz: str) -> Column:
    """The receiver's full text record: header, sorted header fields, typed varbinds."""
    entries = F.array_sort(F.map_entries(hex_escape_pdu(F.col("pdu"))))
    pdu_lines = F.array_join(
        F.transform(entries, lambda e: F.format_string("  %-30s %s\n", e["key"], e["value"])), ""
    )
    vb_lines = F.array_join(
        F.transform(
            F.col("varbinds"),
            lambda v: F.format_string("  %-30s type=%-2s value=%s\n", v["oid"], v["type"].cast("string"), v["value"]),
        ),
        "",
    )
    return F.concat(
        header_line(F.col("received_at"), source_host(F.col("pdu")), tz),
        F.lit("\nPDU INFO:\n"),
        pdu_lines,
        F.lit("VARBINDS:\n"),
        vb_lines,
    )


def decode_varbinds(traps: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per ``(trap_id, position)`` with the type name and the decoded value.

    A value ``TYPE: rest`` becomes ``TYPE: rest`` plus `` (label)`` when the
    catalogue node whose OID is the longest prefix of the varbind's OID has
    an enumeration label numbered ``rest``.  The lookup explodes each
    varbind's OID prefixes (bounded by the OID depth) and joins them to the
    node table; only matches are shuffled.
    """
    vb = traps.select("trap_id", F.posexplode("varbinds").alias("position", "vb")).select(
        "trap_id", F.col("position").cast("int").alias("position"), "vb.oid", "vb.type", "vb.value"
    )
    kind, _ = split_type_value(F.col("value"))
    vb = vb.withColumn("type_name", kind).withColumn(
        "rest",
        F.when(F.col("type_name").isNotNull(), F.replace(F.col("value"), F.concat(F.col("type_name"), F.lit(": ")), F.lit(""))),
    )
    parts = F.split(F.substring(F.col("oid"), 2, 1 << 30), r"\.")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(F.lit("."), F.array_join(F.slice(parts, 1, i), ".")))
    cand = vb.where(F.col("type_name").isNotNull() & F.col("oid").startswith(".")).select(
        "trap_id", "position", "rest", F.posexplode(prefixes).alias("plen", "prefix")
    )
    catalogue = nodes.select(F.col("oid").alias("prefix"), "enums").dropDuplicates(["prefix"])
    best = cand.join(catalogue, "prefix", "inner").groupBy("trap_id", "position", "rest").agg(
        F.max_by("enums", "plen").alias("enums")
    )
    labels = best.select(
        "trap_id",
        "position",
        F.array_min(
            F.map_keys(F.map_filter(F.col("enums"), lambda _k, v: v.cast("string") == F.col("rest")))
        ).alias("label"),
    )
    out = vb.join(labels, ["trap_id", "position"], "left")
    decoded = F.when(
        F.col("type_name").isNotNull(),
        F.concat(
            F.col("type_name"),
            F.lit(": "),
            F.col("rest"),
            F.when(F.col("label").isNotNull(), F.concat(F.lit(" ("), F.col("label"), F.lit(")"))).otherwise(F.lit("")),
        ),
    ).otherwise(F.col("value"))
    return out.select("trap_id", "position", "oid", "type", "type_name", decoded.alias("decoded"))


def decode_records(records: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """``records`` with the values in ``varbinds`` decoded: an array of ``(oid, type, decoded)``.

    ``key`` names each record.  Bindings stay in order; a record without any
    has an empty array.
    """
    decoded = decode_varbinds(records.select(F.col(key).alias("trap_id"), "varbinds"), nodes)
    binding = F.struct("position", F.struct("oid", "type", "decoded").alias("binding"))
    bound = decoded.groupBy(F.col("trap_id").alias(key)).agg(F.sort_array(F.collect_list(binding)).alias("_bound"))
    empty = F.array().cast("array<struct<oid:string,type:int,decoded:string>>")
    return records.drop("varbinds").join(bound, key, "left").withColumn("varbinds", F.coalesce("_bound.binding", empty)).drop("_bound")


def format_traps(traps: DataFrame, layout: str, tz: str = "UTC", decoded: DataFrame | None = None) -> DataFrame:
    """``(trap_id, record)`` in one of the receiver layouts.

    full: header, ``PDU INFO:`` with sorted header fields, ``VARBINDS:`` with
    typed lines.  varbind: header and decoded varbind lines (``decoded`` from
    :func:`decode_varbinds`).  shell: ``ZBXTRAP <UDP address>`` then the raw
    text.  raw: the raw text alone, which carries no header and so cannot be
    split back into records.
    """
    if layout == "full":
        return traps.select("trap_id", full_record(traps, tz).alias("record"))
    if layout == "raw":
        return traps.select("trap_id", F.concat(_trim_lf(F.col("raw")), F.lit("\n")).alias("record"))
    if layout == "shell":
        return traps.select(
            "trap_id",
            F.concat(F.lit(f"{HEADER_TAG} "), shell_source_host(F.col("raw")), F.lit("\n"), _trim_lf(F.col("raw")), F.lit("\n")).alias("record"),
        )
    if layout == "varbind":
        if decoded is None:
            raise ValueError("the varbind layout needs decoded varbinds")
        lines = decoded.groupBy("trap_id").agg(
            F.sort_array(F.collect_list(F.struct("position", F.format_string("  %-50s %s\n", F.col("oid"), F.col("decoded")).alias("l")))).alias("_l")
        )
        t = traps.join(lines, "trap_id", "left")
        return t.select(
            "trap_id",
            F.concat(
                header_line(F.col("received_at"), source_host(F.col("pdu")), tz),
                F.lit("\nVARBINDS:\n"),
                F.coalesce(F.array_join(F.col("_l.l"), ""), F.lit("")),
            ).alias("record"),
        )
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def trap_item_patterns(items: DataFrame) -> DataFrame:
    """Enabled trap items per host: ``(hostid, patterns, fallback_itemid)``.

    A key ``snmptrap[R]`` or ``snmptrap["R"]`` gives the regular expression
    R; ``snmptrap.fallback`` marks the host's catch-all item.
    """
    trap_items = items.where((F.col("type") == 17) & (F.col("status") == 0))
    quoted = F.regexp_extract(F.col("key_"), r'^snmptrap\["(.*)"\]\z', 1)
    bare = F.regexp_extract(F.col("key_"), r"^snmptrap\[(.*)\]\z", 1)
    pattern = F.when(F.col("key_").rlike(r'^snmptrap\[".*"\]\z'), quoted).when(F.col("key_").rlike(r"^snmptrap\[.*\]\z"), bare)
    keyed = trap_items.select("hostid", "itemid", "key_", pattern.alias("pattern"))
    return keyed.groupBy("hostid").agg(
        F.collect_list(F.when(F.col("pattern").isNotNull(), F.struct("itemid", "pattern"))).alias("patterns"),
        F.collect_list(F.when(F.col("key_") == FALLBACK_KEY, F.col("itemid"))).alias("fallbacks"),
    )


def route_traps(traps: DataFrame, hosts: DataFrame, items: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(trap_id, hostid, itemid, value)``: each trap to every matching trap item of its hosts.

    Hosts are the monitored hosts whose ``ip`` equals the trap's source; a
    host with no matching item gets its fallback item.  ``value`` is the full
    record without its header line.  The joins are to per-host lookup rows,
    so each trap is matched locally after at most two joins, and works for
    streaming input as a stream-static join.
    """
    record = full_record(traps, tz)
    t = traps.select(
        "trap_id",
        source_host(F.col("pdu")).alias("_src"),
        F.regexp_replace(record, r"^[^\n]*\n", "").alias("value"),
    )
    monitored = hosts.where((F.col("status") == 0) & F.col("ip").isNotNull()).select(F.col("ip").alias("_src"), "hostid")
    lookup = trap_item_patterns(items)
    joined = t.join(monitored, "_src", "left").join(lookup, "hostid", "left")
    matched = F.filter(F.coalesce(F.col("patterns"), F.array()), lambda p: F.regexp_like(F.col("value"), p["pattern"]))
    targets = F.when(F.size(matched) > 0, F.transform(matched, lambda p: p["itemid"])).otherwise(
        F.coalesce(F.col("fallbacks"), F.array().cast("array<bigint>"))
    )
    return joined.select("trap_id", "hostid", F.explode_outer(targets).alias("itemid"), "value")


def trap_oid(varbinds: Column) -> Column:
    """The notification's OID: the value of the first ``snmpTrapOID.0`` binding, null without one."""
    named = F.filter(varbinds, lambda v: v["oid"] == TRAP_OID_BINDING)
    return F.regexp_replace(F.try_element_at(named, F.lit(1))["value"], r"^OID: ", "")


def uncaught_traps(traps: DataFrame, hosts: DataFrame, items: DataFrame, nodes: DataFrame, tz: str = "UTC") -> DataFrame:
    """Traps that no item but a fallback takes, counted by source and notification.

    Returns ``(source_host, trap_oid, monitored, module, label, traps,
    first_received, last_received)``.  Routing as in :func:`route_traps`: the
    trap item patterns of all monitored hosts with one address form one
    lookup row, so each trap is judged after a single join.  The catalogue
    names the notifications after they are counted.
    """
    monitored = hosts.where((F.col("status") == 0) & F.col("ip").isNotNull()).select(F.col("ip").alias("source_host"), "hostid")
    patterns = monitored.join(trap_item_patterns(items), "hostid", "left").groupBy("source_host").agg(
        F.flatten(F.collect_list("patterns")).alias("patterns"), F.lit(True).alias("monitored")
    )
    text = F.regexp_replace(full_record(traps, tz), r"^[^\n]*\n", "")
    sent = traps.select("trap_id", "received_at", source_host(F.col("pdu")).alias("source_host"), trap_oid(F.col("varbinds")).alias("trap_oid"), text.alias("_text"))
    caught = F.exists(F.coalesce("patterns", F.array()), lambda p: F.regexp_like(F.col("_text"), p["pattern"]))
    missed = sent.join(patterns, "source_host", "left").where(~caught)
    counted = missed.select("trap_id", "source_host", "trap_oid", "monitored", "received_at").dropDuplicates(["trap_id"]).groupBy("source_host", "trap_oid").agg(
        F.coalesce(F.max("monitored"), F.lit(False)).alias("monitored"),
        F.count(F.lit(1)).alias("traps"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    names = nodes.select(F.col("oid").alias("trap_oid"), "module", "label").dropDuplicates(["trap_oid"])
    return counted.join(names, "trap_oid", "left").select(
        "source_host", "trap_oid", "monitored", "module", "label", "traps", "first_received", "last_received"
    )
