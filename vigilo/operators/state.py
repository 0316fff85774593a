"""Latest state, restore scripts, problems, hosts, maintenance and SLA."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.lines import line_changes
from vigilo.functions.sequence import time_bucket, with_neighbours
from vigilo.operators.housekeeping import CLEANUP_FLAGS, pair_condition
from vigilo.operators.samples import latest_value

# Application name that marks items kept for disaster recovery.
DR_TAG = "DR"
# Acknowledgement written when problems are closed in bulk.
CLOSE_ACTION = 1
CLOSE_MESSAGE = "Problem resolved."
# A maintenance lasts one day and holds one one-off period of an hour.
MAINTENANCE_SECONDS = 86400
MAINTENANCE_PERIOD_TYPE = 0
MAINTENANCE_PERIOD_SECONDS = 3600
# (source, object) pairs of events that point at items.
ITEM_OBJECT_PAIRS = ((3, 4), (3, 5))
# (source, object) pairs of events that open and close problems.
PROBLEM_OBJECT_PAIRS = ((0, 0), (3, 0), *ITEM_OBJECT_PAIRS)
RECOVERY_COLUMNS = ("r_eventid", "r_clock", "r_ns")


def tagged_items(
    items: DataFrame,
    hosts: DataFrame,
    items_applications: DataFrame,
    applications: DataFrame,
    tag: str = DR_TAG,
) -> DataFrame:
    """Enabled items (flags 0 or 4) on monitored hosts that belong to the application ``tag``.

    The name match is exact.  Returns itemid, hostid, host, item_name and value_type, one row per item however many tagged links it has.
    """
    tag_apps = applications.where(F.col("name") == tag).select("applicationid")
    tagged_ids = items_applications.join(tag_apps, "applicationid", "left_semi").select("itemid")
    live = items.where((F.col("status") == 0) & F.col("flags").isin(*CLEANUP_FLAGS)).join(tagged_ids, "itemid", "left_semi")
    monitored = hosts.where(F.col("status") == 0).select("hostid", "host")
    return live.join(monitored, "hostid", "inner").select("itemid", "hostid", "host", F.col("name").alias("item_name"), "value_type")


def tagged_hosts(tagged: DataFrame) -> DataFrame:
    """Distinct technical host names of tagged items."""
    return tagged.select("host").distinct()


def restore_scripts(tagged: DataFrame, text_samples: DataFrame) -> DataFrame:
    """One shell document per tagged host: each item's name and latest text value.

    The document is ``#!/bin/bash``, an empty line, then per item in
    ascending itemid ``# <name>``, the latest value byte for byte (``NULL``
    for a null value; omitted when the item has no sample) and an empty
    line.  The text is data and is never executed.
    """
    latest = latest_value(text_samples, tagged).select("itemid", F.lit(True).alias("_has"), F.col("value").alias("_v"))
    piece = F.concat(
        F.lit("# "),
        F.col("item_name"),
        F.lit("\n"),
        F.when(F.col("_has"), F.concat(F.coalesce(F.col("_v"), F.lit("NULL")), F.lit("\n"))).otherwise(F.lit("")),
        F.lit("\n"),
    )
    parts = tagged.join(latest, "itemid", "left").select("host", "itemid", piece.alias("piece"))
    docs = parts.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("itemid", "piece"))).alias("_p"))
    return docs.select("host", F.concat(F.lit("#!/bin/bash\n\n"), F.array_join(F.col("_p.piece"), "")).alias("script"))


def config_file_changes(tagged: DataFrame, text_samples: DataFrame, *, bucket_seconds: int = 86400) -> DataFrame:
    """Each new version of a tagged item's text, with how many lines it added and removed.

    A sample is a new version if it is the item's first or its value differs
    from the sample's before it (two nulls are equal).  As the value before
    it is then the version before it, the lines are compared inside the row.
    """
    own = text_samples.join(tagged.select("itemid"), "itemid", "left_semi")
    versions = with_neighbours(own, "itemid", ["clock", "ns"], ["value"], time_bucket("clock", bucket_seconds), following=False)
    changed = versions.where(F.col("_prev").isNull() | ~F.col("value").eqNullSafe(F.col("_prev.value")))
    counted = changed.select("itemid", "clock", "ns", line_changes(F.col("_prev.value"), F.col("value")).alias("_lines"))
    return counted.join(tagged.select("itemid", "host", "item_name"), "itemid").select(
        "itemid", "host", "item_name", "clock", "ns", F.col("_lines.added").alias("lines_added"), F.col("_lines.removed").alias("lines_removed")
    )


def select_problems(problems: DataFrame, time_till: int, limit: int, triggers: DataFrame | None = None) -> DataFrame:
    """The ``limit`` oldest (smallest eventid) open trigger problems per trigger up to ``time_till``.

    ``row_number() <= limit`` is planned as a ``WindowGroupLimit`` that
    trims each trigger to ``limit`` rows before the shuffle, so a flapping
    trigger costs no more than any other.
    """
    cand = problems.where(
        (F.col("source") == 0) & (F.col("object") == 0) & F.col("r_eventid").isNull() & (F.col("clock") <= time_till)
    )
    if triggers is not None:
        cand = cand.join(triggers.select(F.col("triggerid").alias("objectid")), "objectid", "left_semi")
    w = Window.partitionBy("objectid").orderBy("eventid")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("eventid", "objectid", "clock", "name", "rank")


def acknowledgements(selected: DataFrame, now: int) -> DataFrame:
    """One closing acknowledgement per selected problem."""
    return selected.select(
        "eventid",
        F.lit(CLOSE_ACTION).cast("int").alias("action"),
        F.lit(CLOSE_MESSAGE).alias("message"),
        F.lit(now).cast("bigint").alias("clock"),
    )


def close_problems(problems: DataFrame, selected: DataFrame, now: int) -> DataFrame:
    """Problems with ``r_clock = now`` on the selected rows, every other row unchanged."""
    marks = selected.select("eventid", F.lit(True).alias("_close"))
    joined = problems.join(marks, "eventid", "left")
    return joined.select(
        *[
            F.when(F.col("_close"), F.lit(now).cast(problems.schema["r_clock"].dataType)).otherwise(F.col("r_clock")).alias("r_clock")
            if c == "r_clock"
            else F.col(c)
            for c in problems.columns
        ]
    )


def problem_recoveries(events: DataFrame, *, bucket_events: int = 1_000_000) -> DataFrame:
    """Every problem event with the recovery that ended it, in ``r_eventid``, ``r_clock`` and ``r_ns``.

    The recovery is the next event with value 0 of the same object by event
    id; all three are null without one.  An object's events are worked on in
    spans of ``bucket_events`` ids, so one that flaps all the time is spread
    over many tasks; only the first recovery of each span is passed on.
    """
    series = ["source", "object", "objectid"]
    own = events.where(pair_condition(PROBLEM_OBJECT_PAIRS)).withColumn("_span", F.floor(F.col("eventid") / bucket_events))
    recovery = F.when(F.col("value") == 0, F.struct("eventid", "clock", "ns"))
    # Larger ids come first, so the frame grows row by row.
    within = Window.partitionBy(*series, "_span").orderBy(F.desc("eventid")).rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*series).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = own.groupBy(*series, "_span").agg(F.min(recovery).alias("_first")).withColumn("_later", F.min("_first").over(later))
    found = own.repartition(*series, "_span").withColumn("_within", F.min(recovery).over(within)).where(F.col("value") == 1)
    ended = found.join(spans.drop("_first"), [*series, "_span"], "left").withColumn("_r", F.coalesce("_within", "_later"))
    return ended.select(*events.columns, *[F.col(f"_r.{c[2:]}").alias(c) for c in RECOVERY_COLUMNS])


def problem_repairs(problems: DataFrame, events: DataFrame, *, bucket_events: int = 1_000_000) -> DataFrame:
    """What the event log says is wrong with the problem table, as rows of that table with an ``action``.

    ``closed`` rows are known problems whose recovery is missing or another
    one; ``added`` rows are open problems that the table lacks.  Recovered
    problems that it lacks were cleaned up and stay out.  Columns that events
    don't have are null in added rows.
    """
    known = problems.select("eventid", F.struct(*RECOVERY_COLUMNS).alias("_known"))
    found = problem_recoveries(events, bucket_events=bucket_events).join(known, "eventid", "left")
    changed = F.col("r_eventid").isNotNull() & ~F.struct(*RECOVERY_COLUMNS).eqNullSafe(F.col("_known"))
    action = F.when(F.col("_known").isNull(), F.when(F.col("r_eventid").isNull(), "added")).when(changed, "closed")
    row = [F.col(c) if c in found.columns else F.lit(None).alias(c) for c in problems.columns]
    return found.withColumn("action", action).where("action IS NOT NULL").select(*row, "action")


def repair_problems(problems: DataFrame, repairs: DataFrame) -> DataFrame:
    """The problem table with ``repairs`` made, and what was done to each row in ``action``: closed, added or kept."""
    closed = repairs.where("action = 'closed'").select("eventid", F.struct(*RECOVERY_COLUMNS, "action").alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    rows = problems.join(closed, "eventid", "left").select(
        *[value(c) if c in RECOVERY_COLUMNS else F.col(c) for c in problems.columns], F.coalesce("_new.action", F.lit("kept")).alias("action")
    )
    return rows.unionByName(repairs.where("action = 'added'"))


def create_maintenance(hosts: DataFrame, requests: DataFrame, now: int, name: str) -> DataFrame:
    """A maintenance from ``now`` for one day for each requested host name found exactly."""
    wanted = requests.select(F.col("host")).distinct()
    found = hosts.join(wanted, "host", "left_semi").select("hostid", "host")
    return found.select(
        F.lit(name).alias("maintenance_name"),
        "hostid",
        "host",
        F.lit(now).cast("bigint").alias("active_since"),
        F.lit(now + MAINTENANCE_SECONDS).cast("bigint").alias("active_till"),
        F.lit(MAINTENANCE_PERIOD_TYPE).cast("int").alias("timeperiod_type"),
        F.lit(MAINTENANCE_PERIOD_SECONDS).cast("int").alias("period"),
    )


def update_macros(macros: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace values of global macros found by exact name; unknown names are not inserted.

    ``updates`` has ``macro`` and ``value``; the last update of a name wins
    when several are given (by their order column ``seq`` if present).
    """
    if "seq" in updates.columns:
        w = Window.partitionBy("macro").orderBy(F.col("seq").desc())
        updates = updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "seq")
    upd = updates.select("macro", F.col("value").alias("_new"))
    joined = macros.join(upd, "macro", "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), F.col("value")).alias("value") if c == "value" else F.col(c) for c in macros.columns]
    )


def unreachable_hosts(hosts: DataFrame) -> DataFrame:
    """Monitored hosts (status 0) the server cannot reach (available 2)."""
    return hosts.where((F.col("available") == 2) & (F.col("status") == 0))


def drop_unreachable_hosts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Remove unreachable monitored hosts and everything that hangs off them.

    ``tables`` maps ``hosts``, ``items``, ``applications``,
    ``items_applications``, ``events`` and any sample tables (other keys)
    to frames.  Items and applications of removed hosts go, then links to
    them, then samples of removed items and the item events (``(3,4)`` and
    ``(3,5)``) pointing at them.  Rows that were already orphans stay.
    """
    hosts = tables["hosts"]
    gone_hosts = unreachable_hosts(hosts).select("hostid")
    gone_items = tables["items"].join(gone_hosts, "hostid", "left_semi").select("itemid")
    gone_apps = tables["applications"].join(gone_hosts, "hostid", "left_semi").select("applicationid")
    out = {
        "hosts": hosts.join(gone_hosts, "hostid", "left_anti"),
        "items": tables["items"].join(gone_hosts, "hostid", "left_anti"),
        "applications": tables["applications"].join(gone_hosts, "hostid", "left_anti"),
        "items_applications": tables["items_applications"]
        .join(gone_items, "itemid", "left_anti")
        .join(gone_apps, "applicationid", "left_anti"),
    }
    events = tables["events"]
    is_item_event = F.lit(False)
    for source, obj in ITEM_OBJECT_PAIRS:
        is_item_event = is_item_event | ((F.col("source") == source) & (F.col("object") == obj))
    item_events = events.where(is_item_event).join(gone_items.withColumnRenamed("itemid", "objectid"), "objectid", "left_anti")
    out["events"] = events.where(~is_item_event).unionByName(item_events.select(*events.columns))
    for name, df in tables.items():
        if name not in out:
            out[name] = df.join(gone_items, "itemid", "left_anti")
    return {name: df.select(*tables[name].columns) for name, df in out.items()}


def problem_alarms(problems: DataFrame) -> DataFrame:
    """Service alarms of trigger-backed services: ``(clock, 1)`` at each problem, ``(r_clock, 0)`` at recovery."""
    trig = problems.where((F.col("source") == 0) & (F.col("object") == 0))
    starts = trig.select(F.col("objectid").alias("serviceid"), "clock", F.lit(1).alias("value"))
    ends = trig.where(F.col("r_clock").isNotNull()).select(
        F.col("objectid").alias("serviceid"), F.col("r_clock").alias("clock"), F.lit(0).alias("value")
    )
    return starts.unionByName(ends)


def service_sla(alarms: DataFrame, first: int, period: int, count: int, *, bucket_seconds: int = 86400) -> DataFrame:
    """Availability of every service in ``count`` half-open periods ``[first + k*period, +period)``.

    A value-1 alarm starts problem state until the service's next alarm
    (ordered by clock, value 0 before 1 at equal clock); a service is OK
    before its first alarm.  Problem spans are cut at period edges by
    arithmetic (no join); each span touches only the periods it overlaps.
    """
    nb = with_neighbours(alarms, "serviceid", ["clock", "value"], ["clock"], time_bucket("clock", bucket_seconds), previous=False)
    last_end = first + period * count
    spans = nb.where(F.col("value") == 1).select(
        "serviceid",
        F.greatest(F.col("clock"), F.lit(first)).alias("s"),
        F.least(F.coalesce(F.col("_next.clock"), F.lit(last_end)), F.lit(last_end)).alias("e"),
    ).where(F.col("e") > F.col("s"))
    k0 = F.floor((F.col("s") - first) / period).cast("int")
    k1 = F.floor((F.col("e") - 1 - first) / period).cast("int")
    pieces = spans.select("serviceid", "s", "e", F.explode(F.sequence(k0, k1)).alias("k"))
    lo = F.lit(first) + F.col("k").cast("bigint") * period
    busy = pieces.select(
        "serviceid", "k", (F.least(F.col("e"), lo + period) - F.greatest(F.col("s"), lo)).alias("t")
    ).groupBy("serviceid", "k").agg(F.sum("t").alias("problem_time"))
    services = alarms.select("serviceid").distinct()
    grid = services.select("serviceid", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("k"))
    out = grid.join(busy, ["serviceid", "k"], "left")
    period_from = (F.lit(first) + F.col("k").cast("bigint") * period)
    problem = F.coalesce(F.col("problem_time"), F.lit(0)).cast("bigint")
    return out.select(
        "serviceid",
        period_from.alias("period_from"),
        (period_from + period).alias("period_to"),
        (F.lit(period) - problem).cast("bigint").alias("ok_time"),
        problem.alias("problem_time"),
        (F.lit(100.0) * (F.lit(period) - problem) / F.lit(float(period))).alias("sla"),
    )
