"""Trap jobs against plain SQL and against direct Python renderings of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, database, duck, spark_rows
from vigilo.jobs import traps as jobs
from vigilo.operators import traps as tp
from vigilo.operators.mib import prepare_nodes
from vigilo.sources import spool as spool_files
from vigilo.sources.store import RunStore
from vigilo.sources.tables import read_table
from vigilo.streaming import traps as stream
from vigilo.streaming.batches import append_batches

SQL_CASES = [
    (jobs.trap_source_host, jobs.TRAP_SOURCE_HOST_SQL),
    (jobs.trap_source_host_shell, jobs.TRAP_SOURCE_HOST_SHELL_SQL),
    (jobs.format_traps_raw, jobs.FORMAT_TRAPS_RAW_SQL),
    (jobs.format_traps_shell, jobs.FORMAT_TRAPS_SHELL_SQL),
    (jobs.hex_escape_pdu, jobs.HEX_ESCAPE_PDU_SQL),
]


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, db, job, sql):
    root = database(db)
    assert_same_rows(job(spark, root), duck(root), sql)


def _rows(db: str, table: str):
    return pq.read_table(f"{database(db)}/{table}.parquet").to_pylist()


def _unique(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["trap_id"], r)
    return list(seen.values())


def py_host(pdu) -> str:
    rf = dict(pdu or []).get("receivedfrom")
    if not rf:
        return "unknown"
    m = re.search(r"\[(.*?)\]", rf.decode("utf-8", "replace"))
    return m.group(1) if m and m.group(1) else "unknown"


def py_value(b: bytes) -> str:
    if all(0x20 <= x <= 0x7E for x in b):
        return b.decode("ascii")
    return "0x" + b.hex()


def py_header(r) -> str:
    local = r["received_at"].astimezone(ZoneInfo("Europe/Riga"))
    return f"{local:%H:%M:%S %Y/%m/%d} ZBXTRAP {py_host(r['pdu'])}"


def py_full(r) -> str:
    out = [py_header(r), "PDU INFO:"]
    for k, v in sorted(dict(r["pdu"]).items(), key=lambda kv: kv[0].encode()):
        out.append(f"  {k:<30} {py_value(v)}")
    out.append("VARBINDS:")
    for v in r["varbinds"]:
        out.append(f"  {v['oid']:<30} type={v['type']:<2} value={v['value']}")
    return "\n".join(out) + "\n"


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_full_records_match_python(spark, db):
    want = {r["trap_id"]: py_full(r) for r in _unique(_rows(db, "mon_traps"))}
    got = {r.trap_id: r.record for r in jobs.format_traps_full(spark, database(db)).collect()}
    assert got == want


def test_hex_escape_matches_python(spark):
    want = {r["trap_id"]: {k: py_value(v) for k, v in r["pdu"]} for r in _unique(_rows("odd", "mon_traps"))}
    got = {r.trap_id: dict(r.pdu) for r in jobs.hex_escape_pdu(spark, database("odd")).collect()}
    assert got == want


def _longest_prefix_enums(nodes, oid):
    arcs = oid.split(".")
    for n in range(len(arcs), 1, -1):
        hit = nodes.get(".".join(arcs[:n]))
        if hit is not None:
            return hit
    return None


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_decode_matches_python(spark, db):
    nodes = {}
    for n in _rows(db, "mon_mib_nodes"):
        nodes.setdefault(n["oid"], dict(n["enums"] or []))
    want = {}
    for r in _unique(_rows(db, "mon_traps")):
        for i, v in enumerate(r["varbinds"]):
            m = re.match(r"^([A-Za-z0-9_-]+): .+\Z", v["value"], re.S)
            if m:
                kind = m.group(1)
                rest = v["value"].replace(kind + ": ", "")
                enums = _longest_prefix_enums(nodes, v["oid"]) or {}
                labels = sorted(k for k, n in enums.items() if str(n) == rest)
                decoded = f"{kind}: {rest}" + (f" ({labels[0]})" if labels else "")
            else:
                kind, decoded = None, v["value"]
            want[(r["trap_id"], i)] = (v["oid"], v["type"], kind, decoded)
    got = {(r.trap_id, r.position): (r.oid, r.type, r.type_name, r.decoded) for r in jobs.decode_varbinds(spark, database(db)).collect()}
    assert got == want


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_route_matches_python(spark, db):
    hosts = [h for h in _rows(db, "mon_hosts") if h["status"] == 0 and h["ip"] is not None]
    items = [i for i in _rows(db, "mon_items") if i["type"] == 17 and i["status"] == 0]
    want = set()
    for r in _unique(_rows(db, "mon_traps")):
        src, value = py_host(r["pdu"]), py_full(r).split("\n", 1)[1]
        matched_hosts = [h for h in hosts if h["ip"] == src]
        if not matched_hosts:
            want.add((r["trap_id"], None, None, value))
        for h in matched_hosts:
            own = [i for i in items if i["hostid"] == h["hostid"]]
            hits = []
            for i in own:
                m = re.match(r'^snmptrap\["(.*)"\]\Z', i["key_"]) or re.match(r"^snmptrap\[(.*)\]\Z", i["key_"])
                if m and re.search(m.group(1), value):
                    hits.append(i["itemid"])
            if not hits:
                hits = [i["itemid"] for i in own if i["key_"] == "snmptrap.fallback"]
            for itemid in hits or [None]:
                want.add((r["trap_id"], h["hostid"], itemid, value))
    got = spark_rows(jobs.route_traps(spark, database(db)))
    assert set(got) == want and max(got.values()) == 1


def test_ingest_stream_equals_batch(spark):
    root = database("odd")
    streamed = jobs.ingest_traps_stream(spark, root)
    batch = stream.normalise_traps(read_table(spark, root, "mon_traps"), "Europe/Riga")
    assert spark_rows(streamed) == spark_rows(batch)


def test_route_stream_equals_batch(spark):
    root = database("odd")
    assert spark_rows(jobs.route_traps_stream(spark, root)) == spark_rows(jobs.route_traps(spark, root))


def test_source_host_edges(spark):
    # Made-up receiver header fields for the test.
    pdus = [({"receivedfrom": b"UDP: [192.0.2.7]:41070->[192.0.2.1]"},), ({"receivedfrom": b""},), ({},),
            ({"receivedfrom": b"UDP: 192.0.2.9"},)]
    df = spark.createDataFrame(pdus, "pdu map<string,binary>")
    assert [r.h for r in df.select(tp.source_host(F.col("pdu")).alias("h")).collect()] == ["192.0.2.7", "unknown", "unknown", "unknown"]
    assert [r.v for r in spark.createDataFrame([(bytearray(b"\x00\xff"),)], "b binary").select(tp.printable_or_hex(F.col("b")).alias("v")).collect()] == ["0x00ff"]


def test_streams_resume_after_a_stop_without_loss_or_doubles(spark):
    root = database("odd")
    traps = read_table(spark, root, "mon_traps")
    hosts, items = read_table(spark, root, "mon_hosts"), read_table(spark, root, "mon_items")
    store = RunStore(spark, "stream-restart")
    inbox = store.path("inbox")
    ids = sorted(r.trap_id for r in traps.select("trap_id").collect())
    cut = ids[len(ids) // 2]
    # The older half comes second, weeks late.
    first, second = traps.where(F.col("trap_id") > cut), traps.where(F.col("trap_id") <= cut)
    store.write(first.coalesce(1), f"{inbox}/batch=1")
    sink, ckpt = store.claim(store.path("out")), store.claim(store.path("ckpt"))
    rsink, rckpt = store.claim(store.path("routed")), store.claim(store.path("rckpt"))

    def run():
        src = stream.trap_stream(spark, inbox, traps.schema, "*.parquet")
        stream.ingest_traps(src, sink, ckpt, "Europe/Riga")
        src = stream.trap_stream(spark, inbox, traps.schema, "*.parquet")
        stream.route_traps_stream(src, hosts, items, rsink, rckpt, "Europe/Riga")

    run()  # the first half arrives, then the job stops
    store.write(second.coalesce(1), f"{inbox}/batch=2")
    run()  # restart on the same checkpoints
    run()  # a restart with nothing new adds nothing
    want = spark_rows(stream.normalise_traps(traps, "Europe/Riga"))
    assert spark_rows(spark.read.parquet(sink).select(*stream.normalise_traps(traps, "Europe/Riga").columns)) == want
    assert spark_rows(stream.read_routed_traps(spark, rsink)) == spark_rows(jobs.route_traps(spark, root))


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_varbind_layout_matches_python(spark, db):
    decoded = {(r.trap_id, r.position): r.decoded for r in jobs.decode_varbinds(spark, database(db)).collect()}
    want = {}
    for r in _unique(_rows(db, "mon_traps")):
        lines = [py_header(r), "VARBINDS:"]
        for i, v in enumerate(r["varbinds"]):
            lines.append(f"  {v['oid']:<50} {decoded[(r['trap_id'], i)]}")
        want[r["trap_id"]] = "\n".join(lines) + "\n"
    got = {r.trap_id: r.record for r in jobs.format_traps_varbind(spark, database(db)).collect()}
    assert got == want


def test_streams_read_a_folder_of_part_files(spark):
    root, store = database("odd"), RunStore(spark, "folder-database")
    for name in ("mon_traps", "mon_hosts", "mon_items"):
        store.write(read_table(spark, root, name).repartition(3), store.path(f"{name}.parquet"))
    assert spark_rows(jobs.route_traps_stream(spark, store.root)) == spark_rows(jobs.route_traps(spark, root))
    assert jobs.ingest_traps_stream(spark, store.root).count() == read_table(spark, root, "mon_traps").count()


def test_text_spool_round_trip(spark):
    root = database("odd")
    store = RunStore(spark, "spool-test")
    traps = read_table(spark, root, "mon_traps")
    spool, ckpt = store.claim(store.path("spool")), store.claim(store.path("ckpt"))
    stream.ingest_traps_to_spool(stream.trap_stream(spark, root, traps.schema, "mon_traps.parquet"), spool, ckpt, "Europe/Riga")
    got = Counter(r.record for r in spool_files.read_trap_spool(spark, spool).collect())
    want = Counter(py_full(r) for r in _rows("odd", "mon_traps"))
    assert got == want


@pytest.mark.parametrize("db", ["sf0.01", "odd"])
def test_uncaught_traps_match_python(spark, db):
    hosts = [h for h in _rows(db, "mon_hosts") if h["status"] == 0 and h["ip"] is not None]
    items = [i for i in _rows(db, "mon_items") if i["type"] == 17 and i["status"] == 0]
    nodes = {n["oid"]: (n["module"], n["label"]) for n in _rows(db, "mon_mib_nodes")}
    want, caught = {}, 0
    for r in _unique(_rows(db, "mon_traps")):
        src, value = py_host(r["pdu"]), py_full(r).split("\n", 1)[1]
        own = {h["hostid"] for h in hosts if h["ip"] == src}
        patterns = [re.fullmatch(r'snmptrap\["?(.*?)"?\]', i["key_"]) for i in items if i["hostid"] in own]
        if any(m and re.search(m.group(1), value) for m in patterns):
            caught += 1
            continue
        oid = next((v["value"].removeprefix("OID: ") for v in r["varbinds"] if v["oid"] == ".1.3.6.1.6.3.1.1.4.1.0"), None)
        at = r["received_at"].replace(tzinfo=None)
        row = want.setdefault((src, oid), [bool(own), *nodes.get(oid, (None, None)), 0, at, at])
        row[3:] = row[3] + 1, min(row[4], at), max(row[5], at)
    got = {(r[0], r[1]): list(r[2:]) for r in spark_rows(jobs.uncaught_traps(spark, database(db)))}
    assert got == want
    assert sum(r[3] for r in got.values()) + caught == len(_unique(_rows(db, "mon_traps")))


def _decoded_records(spark, root, rows):
    bound = {}
    for r in jobs.decode_varbinds(spark, root).orderBy("trap_id", "position").collect():
        bound.setdefault(r.trap_id, []).append((r.oid, r.type, r.decoded))
    return Counter((py_header(r)[:19], py_host(r["pdu"]), tuple(bound.get(r["trap_id"], ()))) for r in rows)


def test_spool_stream_resumes_between_files(spark):
    root = database("odd")
    store = RunStore(spark, "spool-stream")
    records = tp.format_traps(read_table(spark, root, "mon_traps"), "full", "Europe/Riga").select(F.regexp_replace("record", r"\n\z", "").alias("value"))
    spool = store.write(records.repartition(5), store.path("spool"), fmt="text")
    files = spool_files.stream_spool_files(spark, spool, max_files=2)
    nodes = prepare_nodes(read_table(spark, root, "mon_mib_nodes"))
    sink, ckpt = store.path("out"), store.path("ckpt")
    taken = []

    def stops_after_one(batch):
        # The second batch fails before anything of it is written.
        if taken:
            raise RuntimeError("made-up stop for the test")
        taken.append(1)
        return tp.decode_records(spool_files.spool_records(batch), nodes, "record_id").select("header_time", "host", "varbinds")

    with pytest.raises(Exception, match="made-up stop"):
        append_batches(files, stops_after_one, sink, ckpt)
    part = stream.read_ingested_spool(spark, sink).count()
    for _ in range(2):  # the second restart finds nothing new
        stream.ingest_spool(files, nodes, sink, ckpt)
    want = _decoded_records(spark, root, _rows("odd", "mon_traps"))
    assert 0 < part < sum(want.values())
    assert spark_rows(stream.read_ingested_spool(spark, sink)) == want


def test_varbind_lines_of_a_record(spark):
    # A made-up record: a header field that looks like the mark, and values with line feeds of their own.
    record = (
        "10:00:00 2024/01/01 ZBXTRAP a\nPDU INFO:\n  VARBINDS:\nVARBINDS:\n"
        "  .1.3.6                         type=4  value=STRING: x\n  y\n\n  .1.3.7 type=2  value=\n"
    )
    df = spark.createDataFrame([(record,), ("10:00:00 2024/01/01 ZBXTRAP b\nPDU INFO:\nVARBINDS:\n",)], "r string")
    got = [[tuple(v) for v in r.v] for r in df.select(spool_files.record_varbinds(F.col("r")).alias("v")).collect()]
    assert got == [[(".1.3.6", 4, "STRING: x\n  y\n"), (".1.3.7", 2, "")], []]
