"""MIB catalogue to monitoring definitions.

Input is a node table (one row per OID: label, module, type, access,
status, units, description, enums, indexes, varbinds).  Many module roots
are converted in one job, keyed by ``root_oid``.

The tree needs no recursion: an OID spells out every ancestor, so each
node's prefixes are generated with ``posexplode`` and matched to nodes and
roots by equi-joins.  Per-node work is bounded by the OID depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.text import clean_description, indent_lines
from vigilo.functions.units import normalize_units

TRAP_TYPES = ("NOTIF", "TRAP")
READABLE = ("ReadOnly", "ReadWrite")
# Node type -> item value type (0 float, 3 unsigned, 4 text); others have none.
VALUE_TYPES = {
    "COUNTER": 3,
    "COUNTER32": 3,
    "COUNTER64": 3,
    "GAUGE": 3,
    "GAUGE32": 3,
    "TICKS": 3,
    "UNSIGNED32": 3,
    "INTEGER": 0,
    "INTEGER32": 0,
    "BITS": 4,
    "IPADDR": 4,
    "NETADDR": 4,
    "NETADDDR": 4,
    "OBJECTID": 4,
    "OCTETSTR": 4,
    "OPAQUE": 4,
}
# SNMP item types by protocol version, and the trap item type.
SNMP_ITEM_TYPES = {1: 1, 2: 4, 3: 6}
TRAP_ITEM_TYPE = 17
TRAP_VALUE_TYPE = 2
VALUEMAP_NAME_MAX = 64
DISCOVERY_KEY_MAX = 255
# Root element and format version that the monitoring server's template import expects.
EXPORT_ROOT_TAG = "zabbix_export"
EXPORT_VERSION = "3.0"
# What follows a column's OID in the OID of an item prototype.
PROTOTYPE_INDEX = r"\.\{#SNMPINDEX\}$"


# SNMPv3 option names (matched case-insensitively) and their codes.
V3_SECURITY_LEVELS = {"noauthnopriv": 0, "authnopriv": 1, "authpriv": 2}
V3_AUTH_PROTOCOLS = {"md5": 0, "sha": 1}
V3_PRIV_PROTOCOLS = {"des": 0, "aes": 1}


@dataclass(frozen=True)
class TemplateOptions:
    """Options of a catalogue conversion.

    Version 3 templates carry user, context and passphrase macros instead
    of the community; their security level and protocols are validated by
    :meth:`v3_codes`.
    """

    snmp_version: int = 2
    port: int = 161
    community: str = "public"
    group: str = "Templates"
    delay: int = 60
    history: int = 7
    trends: int = 365
    disc_delay: int = 3600
    lifetime: int = 30
    item_status: int = 1
    v3_user: str = ""
    v3_context: str = ""
    v3_security_level: str = "noAuthNoPriv"
    v3_auth_protocol: str = "md5"
    v3_auth_pass: str = ""
    v3_priv_protocol: str = "des"
    v3_priv_pass: str = ""

    def __post_init__(self):
        if self.snmp_version not in SNMP_ITEM_TYPES:
            raise ValueError(f"unknown SNMP version {self.snmp_version}")
        if self.snmp_version == 3:
            self.v3_codes()

    def v3_codes(self) -> tuple[int, int, int]:
        """``(security level, auth protocol, privacy protocol)`` codes; unknown names fail."""
        codes = []
        for value, table, what in (
            (self.v3_security_level, V3_SECURITY_LEVELS, "authentication level"),
            (self.v3_auth_protocol, V3_AUTH_PROTOCOLS, "authentication protocol"),
            (self.v3_priv_protocol, V3_PRIV_PROTOCOLS, "privacy protocol"),
        ):
            if value.lower() not in table:
                raise ValueError(f"unknown {what} {value!r}")
            codes.append(table[value.lower()])
        return tuple(codes)


def _dotted(col: Column) -> Column:
    return F.when(col.startswith("."), col).otherwise(F.concat(F.lit("."), col))


def arcs(oid: Column) -> Column:
    """OID arcs as numbers, for arc-by-arc ordering (``.10`` after ``.9``)."""
    return F.transform(F.split(F.substring(oid, 2, 1 << 30), r"\."), lambda a: a.try_cast("bigint"))


def prepare_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct nodes with dotted OIDs, numeric arcs and the flags used by every step."""
    n = nodes.withColumn("oid", _dotted(F.col("oid"))).withColumn("parent_oid", _dotted(F.col("parent_oid")))
    n = n.dropDuplicates(["oid"])
    is_trap = F.col("type").isin(*TRAP_TYPES)
    is_current = is_trap | (F.col("status").isNotNull() & (F.col("status") != "Obsolete"))
    return (
        n.withColumn("arcs", arcs(F.col("oid")))
        .withColumn("nlen", F.size("arcs"))
        .withColumn("is_trap", F.coalesce(is_trap, F.lit(False)))
        .withColumn("is_current", F.coalesce(is_current, F.lit(False)))
    )


def mib_roots(nodes: DataFrame) -> DataFrame:
    """Nodes whose parent OID is not itself a node."""
    parents = nodes.select(F.col("oid").alias("parent_oid"))
    return nodes.join(parents, "parent_oid", "left_anti").select(
        F.col("oid").alias("root_oid"), F.col("nlen").alias("root_len"), F.col("label").alias("root_label"), F.col("module").alias("root_module")
    )


def _prefixes(nodes: DataFrame) -> DataFrame:
    """``(oid, prefix, plen)`` for every prefix of every node, the node itself included."""
    parts = F.split(F.substring(F.col("oid"), 2, 1 << 30), r"\.")
    seq = F.sequence(F.lit(1), F.size(parts))
    pref = F.transform(seq, lambda i: F.concat(F.lit("."), F.array_join(F.slice(parts, 1, i), ".")))
    return nodes.select("oid", "nlen", F.posexplode(pref).alias("pos", "prefix")).select(
        "oid", "nlen", "prefix", (F.col("pos") + 1).alias("plen")
    )


def mib_subtree(nodes: DataFrame) -> DataFrame:
    """Every node under each root with its depth, label path and reach.

    ``nodes`` comes from :func:`prepare_nodes`.  A node is under a root when
    the root's OID is a prefix of its own.  ``label_path`` joins the labels
    of the nodes on the way from the root down (missing OIDs are skipped);
    ``reached`` is true when none of those ancestors, the node excluded, is
    current, because the descent stops at current nodes.
    """
    roots = mib_roots(nodes)
    pref = _prefixes(nodes)
    membership = pref.join(roots, pref.prefix == roots.root_oid, "inner").select("oid", "nlen", "root_oid", "root_len")
    ancestors = pref.join(
        nodes.select(F.col("oid").alias("prefix"), F.col("label").alias("a_label"), F.col("is_current").alias("a_current")),
        "prefix",
        "inner",
    ).select("oid", "plen", "a_label", "a_current")
    chain = membership.join(ancestors, "oid", "inner").where(F.col("plen") >= F.col("root_len"))
    agg = chain.groupBy("root_oid", "oid", "nlen", "root_len").agg(
        F.sort_array(F.collect_list(F.struct("plen", "a_label"))).alias("_path"),
        F.max(F.when(F.col("plen") < F.col("nlen"), F.col("a_current").cast("int")).otherwise(0)).alias("_blocked"),
    )
    out = agg.select(
        "root_oid",
        "oid",
        (F.col("nlen") - F.col("root_len")).cast("int").alias("depth"),
        F.array_join(F.col("_path.a_label"), ".").alias("label_path"),
        (F.col("_blocked") == 0).alias("reached"),
    )
    return out.join(nodes, "oid", "inner")


def classify(nodes: DataFrame) -> DataFrame:
    """Add ``node_class`` (trap, scalar, table, other) to prepared nodes.

    table: current, ``NoAccess``, exactly one child, and that child is
    ``NoAccess`` with a non-empty index list.
    """
    children = nodes.groupBy(F.col("parent_oid").alias("oid")).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.max(F.struct("oid", "label", "access", F.coalesce(F.size("indexes"), F.lit(-1)).alias("n_idx"))).alias("child"),
    )
    n = nodes.join(children, "oid", "left")
    scalar = ~F.col("is_trap") & F.col("is_current") & F.col("type").isNotNull() & F.col("access").isin(*READABLE)
    table = (
        F.col("is_current")
        & (F.col("access") == "NoAccess")
        & (F.coalesce(F.col("n_children"), F.lit(0)) == 1)
        & (F.col("child.access") == "NoAccess")
        & (F.col("child.n_idx") > 0)
    )
    cls = (
        F.when(F.col("is_trap"), F.lit("trap"))
        .when(F.coalesce(scalar, F.lit(False)), F.lit("scalar"))
        .when(F.coalesce(table, F.lit(False)), F.lit("table"))
        .otherwise(F.lit("other"))
    )
    return n.withColumn("node_class", cls).withColumn("row_oid", F.when(cls == "table", F.col("child.oid"))).drop("n_children", "child")


def classified_subtree(nodes: DataFrame) -> DataFrame:
    """``mib_subtree`` rows with each node's class (``nodes`` may already be classified)."""
    return mib_subtree(nodes if "node_class" in nodes.columns else classify(nodes))


def value_type_of(node_type: Column) -> Column:
    expr = None
    for name, vt in VALUE_TYPES.items():
        cond = node_type == name
        expr = F.when(cond, F.lit(vt)) if expr is None else expr.when(cond, F.lit(vt))
    return expr.otherwise(F.lit(None)).cast("int")


def valuemap_name(module: Column, label: Column) -> Column:
    """``module::label``, cut to 61 characters plus ``...`` when longer than 64."""
    name = F.concat(module, F.lit("::"), label)
    return F.when(F.length(name) > VALUEMAP_NAME_MAX, F.concat(F.substring(name, 1, VALUEMAP_NAME_MAX - 3), F.lit("..."))).otherwise(name)


def _has_enums() -> Column:
    return F.coalesce(F.size("enums"), F.lit(0)) > 0


def _item_fields() -> list[Column]:
    u = normalize_units(F.col("units"), F.col("type"))
    return [
        value_type_of(F.col("type")).alias("value_type"),
        u["units"].alias("units"),
        u["multiplier"].alias("multiplier"),
        u["formula"].alias("formula"),
        u["delta"].alias("delta"),
        F.when(_has_enums(), valuemap_name(F.col("module"), F.col("label"))).otherwise(F.lit("")).alias("valuemap"),
    ]


def _with_parent_label(df: DataFrame, nodes: DataFrame, oid_col: str = "parent_oid", out: str = "parent_label") -> DataFrame:
    parents = nodes.select(F.col("oid").alias("_p_oid"), F.col("label").alias(out))
    return df.join(parents, df[oid_col] == parents["_p_oid"], "left").drop("_p_oid")


def mib_items(tree: DataFrame, nodes: DataFrame, options: TemplateOptions = TemplateOptions()) -> DataFrame:
    """One polling item per reached scalar node."""
    scalars = _with_parent_label(tree.where((F.col("node_class") == "scalar") & F.col("reached")), nodes)
    return scalars.select(
        "root_oid",
        "oid",
        F.col("label").alias("name"),
        F.concat(F.col("module"), F.lit("."), F.col("label")).alias("item_key"),
        F.concat(F.col("oid"), F.lit(".0")).alias("snmp_oid"),
        F.lit(SNMP_ITEM_TYPES[options.snmp_version]).alias("item_type"),
        *_item_fields()[:5],
        F.coalesce(clean_description(F.col("description")), F.lit("")).alias("description"),
        _item_fields()[5],
        F.concat(F.col("module"), F.lit("::"), F.col("parent_label")).alias("application"),
        F.lit(options.item_status).alias("status"),
        F.lit(options.delay).alias("delay"),
        F.lit(options.history).alias("history"),
        F.lit(options.trends).alias("trends"),
    )


def _table_columns(tree: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reached tables with their row, and the scalar columns of each such row."""
    tables = tree.where((F.col("node_class") == "table") & F.col("reached"))
    tables = _with_parent_label(tables, nodes, "parent_oid", "table_parent_label").select(
        "root_oid",
        F.col("oid").alias("table_oid"),
        F.col("label").alias("table_label"),
        F.col("module").alias("table_module"),
        "table_parent_label",
        "row_oid",
    )
    rows = nodes.select(F.col("oid").alias("row_oid"), F.col("label").alias("row_label"), F.col("module").alias("row_module"))
    tables = tables.join(rows, "row_oid", "inner")
    classified = nodes if "node_class" in nodes.columns else classify(nodes)
    cols = classified.where(F.col("node_class") == "scalar").drop("row_oid").withColumnRenamed("parent_oid", "row_oid")
    return tables, tables.join(cols, "row_oid", "inner")


def mib_discovery_rules(tree: DataFrame, nodes: DataFrame, options: TemplateOptions = TemplateOptions()) -> DataFrame:
    """One discovery rule per reached table whose row has scalar columns.

    The expression starts ``discovery[``; every ``*Descr`` column adds
    ``{#SNMPVALUE},<oid>,``; then every column adds ``{#<LABEL>},<oid>,``
    only while the text stays within 255 characters (a column that does not
    fit is skipped and later, shorter ones are still tried); the last
    character becomes ``]``.  Columns go in numeric OID order; the fold is
    an ``aggregate`` over the sorted column array.
    """
    _, cols = _table_columns(tree, nodes)
    per_table = cols.groupBy("root_oid", "table_oid", "row_oid", "row_label", "row_module").agg(
        F.sort_array(F.collect_list(F.struct("arcs", "oid", "label"))).alias("_cols")
    )
    descr = F.filter(F.col("_cols"), lambda c: c["label"].endswith("Descr"))
    head = F.concat(
        F.lit("discovery["),
        F.array_join(F.transform(descr, lambda c: F.concat(F.lit("{#SNMPVALUE},"), c["oid"], F.lit(","))), ""),
    )
    folded = F.aggregate(
        F.col("_cols"),
        head,
        lambda acc, c: F.when(
            F.length(F.concat(acc, F.lit("{#"), F.upper(c["label"]), F.lit("},"), c["oid"], F.lit(","))) <= DISCOVERY_KEY_MAX,
            F.concat(acc, F.lit("{#"), F.upper(c["label"]), F.lit("},"), c["oid"], F.lit(",")),
        ).otherwise(acc),
    )
    expression = F.concat(F.expr("substring(_folded, 1, length(_folded) - 1)"), F.lit("]"))
    return (
        per_table.withColumn("_folded", folded)
        .withColumn("_has_descr", F.size(descr) > 0)
        .select(
            "root_oid",
            "table_oid",
            F.concat(F.col("row_label"), F.lit(" Discovery")).alias("rule_name"),
            F.concat(F.col("row_module"), F.lit("."), F.col("row_label")).alias("rule_key"),
            expression.alias("expression"),
            F.when(F.col("_has_descr"), F.lit("{#SNMPVALUE}")).otherwise(F.lit("{#SNMPINDEX}")).alias("index_macro"),
            F.lit(options.disc_delay).alias("delay"),
            F.lit(options.lifetime).alias("lifetime"),
        )
    )


def mib_item_prototypes(tree: DataFrame, nodes: DataFrame, options: TemplateOptions = TemplateOptions()) -> DataFrame:
    """One item prototype per scalar column of each discovered table."""
    tables, cols = _table_columns(tree, nodes)
    rules = mib_discovery_rules(tree, nodes, options).select("root_oid", "table_oid", "index_macro")
    c = cols.join(rules, ["root_oid", "table_oid"], "inner")
    return c.select(
        "root_oid",
        "oid",
        "table_oid",
        F.concat(F.col("label"), F.lit(" for "), F.col("index_macro")).alias("name"),
        F.concat(F.col("label"), F.lit("["), F.col("index_macro"), F.lit("]")).alias("item_key"),
        F.concat(F.col("oid"), F.lit(".{#SNMPINDEX}")).alias("snmp_oid"),
        *_item_fields(),
        F.concat(F.col("table_module"), F.lit("::"), F.col("table_parent_label")).alias("application"),
    )


def mib_value_maps(items: DataFrame, prototypes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Value maps of converted nodes with enums; on a name clash within a root the highest OID wins."""
    sources = items.select("root_oid", "oid").unionByName(prototypes.select("root_oid", "oid"))
    src = sources.join(nodes.where(_has_enums()), "oid", "inner").select(
        "root_oid", "oid", "arcs", "enums", valuemap_name(F.col("module"), F.col("label")).alias("valuemap_name")
    )
    winner = src.groupBy("root_oid", "valuemap_name").agg(F.max_by("enums", F.struct("arcs", "oid")).alias("_enums"))
    return winner.select("root_oid", "valuemap_name", F.explode(F.col("_enums")).alias("newvalue", "value")).select(
        "root_oid", "valuemap_name", F.col("value").cast("bigint").alias("value"), "newvalue"
    )


def valuemap_collisions(items: DataFrame, prototypes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes whose value map is dropped because a higher OID of the same root gave the same name."""
    sources = items.select("root_oid", "oid").unionByName(prototypes.select("root_oid", "oid"))
    src = sources.join(nodes.where(_has_enums()), "oid", "inner").select(
        "root_oid", "oid", "arcs", valuemap_name(F.col("module"), F.col("label")).alias("valuemap_name")
    )
    w = Window.partitionBy("root_oid", "valuemap_name").orderBy(F.col("arcs").desc())
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).select("root_oid", "oid")


def mib_trap_items(tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """One trap item per reached notification and per direct child of it.

    The key is ``snmptrap["\\s<oid with escaped dots>\\s"]``.  The
    description is the cleaned text, then, for notifications with varbinds,
    a ``Varbinds:`` block numbered from 0 that names each varbind's type and
    indented description when the same module defines that label.
    """
    traps = _with_parent_label(tree.where((F.col("node_class") == "trap") & F.col("reached")), nodes)
    app = F.concat(F.col("module"), F.lit("::"), F.col("parent_label"))
    heads = traps.select("root_oid", F.col("oid").alias("item_oid"), app.alias("application"))
    kids = traps.select("root_oid", F.col("oid").alias("_trap"), app.alias("application")).join(
        nodes.select(F.col("parent_oid").alias("_trap"), F.col("oid").alias("item_oid")), "_trap", "inner"
    ).drop("_trap")
    targets = heads.unionByName(kids).join(nodes.withColumnRenamed("oid", "item_oid"), "item_oid", "inner")

    # Varbind descriptions: look each label up among nodes of the same module.
    vb = targets.select("root_oid", "item_oid", "module", F.posexplode(F.coalesce(F.col("varbinds"), F.array())).alias("i", "vb_label"))
    lookup = nodes.groupBy(F.col("module"), F.col("label").alias("vb_label")).agg(
        F.min(F.struct("arcs", "type", "description")).alias("_vb")
    )
    vb = vb.join(lookup, ["module", "vb_label"], "left")
    typed = F.col("_vb.type").isNotNull() & (F.col("_vb.type") != "")
    has_desc = F.col("_vb.description").isNotNull() & (F.col("_vb.description") != "")
    found = F.col("_vb").isNotNull()
    line = F.concat(
        F.col("i").cast("string"),
        F.lit(". "),
        F.col("vb_label"),
        F.when(
            found,
            F.concat(
                F.when(typed, F.concat(F.lit(" ("), F.col("_vb.type"), F.lit(")\n"))).otherwise(F.lit("")),
                F.when(has_desc, F.concat(indent_lines(F.col("_vb.description")), F.lit("\n\n"))).otherwise(F.lit("")),
            ),
        ).otherwise(F.lit("\n")),
    )
    blocks = vb.groupBy("root_oid", "item_oid").agg(F.sort_array(F.collect_list(F.struct("i", line.alias("line")))).alias("_lines"))
    t = targets.join(blocks, ["root_oid", "item_oid"], "left")
    base = F.coalesce(clean_description(F.col("description")), F.lit(""))
    has_vb = F.coalesce(F.size("varbinds"), F.lit(0)) > 0
    desc = F.when(
        has_vb,
        F.concat(
            base,
            F.when(base != "", F.lit("\n\n")).otherwise(F.lit("")),
            F.lit("Varbinds:\n"),
            F.array_join(F.col("_lines.line"), ""),
        ),
    ).otherwise(base)
    return t.select(
        "root_oid",
        F.col("item_oid").alias("oid"),
        F.concat(F.lit("SNMP Trap: "), F.col("module"), F.lit("::"), F.col("label")).alias("name"),
        F.concat(F.lit('snmptrap["\\s'), F.regexp_replace(F.col("item_oid"), r"\.", r"\\."), F.lit('\\s"]')).alias("item_key"),
        F.lit(TRAP_ITEM_TYPE).alias("item_type"),
        F.lit(TRAP_VALUE_TYPE).alias("value_type"),
        "application",
        desc.alias("description"),
    )


def template_macros(options: TemplateOptions) -> list[tuple[str, Column]]:
    """Template macros: the root, its path and module, the port, then the credentials."""
    pairs = [
        ("{$OID}", F.col("root_oid")),
        ("{$OID_PATH}", F.col("root_path")),
        ("{$OID_MOD}", F.col("root_module")),
        ("{$SNMP_PORT}", F.lit(str(options.port))),
    ]
    if options.snmp_version in (1, 2):
        pairs.append(("{$SNMP_COMMUNITY}", F.lit(options.community)))
    else:
        pairs += [
            ("{$SNMP_USER}", F.lit(options.v3_user)),
            ("{$SNMP_CONTEXT}", F.lit(options.v3_context)),
            ("{$SNMP_AUTHPASS}", F.lit(options.v3_auth_pass)),
            ("{$SNMP_PRIVPASS}", F.lit(options.v3_priv_pass)),
        ]
    return pairs


def _sorted_set(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.groupBy("root_oid").agg(F.sort_array(F.collect_set(col)).alias(alias))


def mib_templates(
    tree: DataFrame,
    items: DataFrame,
    trap_items: DataFrame,
    rules: DataFrame,
    prototypes: DataFrame,
    value_maps: DataFrame,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """One template row per root with sorted distinct arrays of what was converted."""
    roots = tree.where(F.col("oid") == F.col("root_oid")).select(
        "root_oid", F.col("label").alias("root_label"), F.col("module").alias("root_module"), F.col("label_path").alias("root_path")
    )
    apps = items.select("root_oid", "application").unionByName(trap_items.select("root_oid", "application")).unionByName(
        prototypes.select("root_oid", "application")
    ).where(F.col("application").isNotNull())
    keys = items.select("root_oid", "item_key").unionByName(trap_items.select("root_oid", "item_key"))
    out = roots
    for frame, col, alias in (
        (apps, "application", "applications"),
        (keys, "item_key", "item_keys"),
        (rules, "rule_key", "rule_keys"),
        (prototypes, "item_key", "prototype_keys"),
        (value_maps, "valuemap_name", "valuemap_names"),
    ):
        out = out.join(_sorted_set(frame, col, alias).hint("merge"), "root_oid", "left").withColumn(
            alias, F.coalesce(F.col(alias), F.array().cast("array<string>"))
        )
    suffix = " v3" if options.snmp_version == 3 else ""
    macros = template_macros(options)
    return out.select(
        "root_oid",
        F.concat(F.lit("Template SNMP "), F.col("root_module"), F.lit(" - "), F.col("root_label"), F.lit(suffix)).alias("template_name"),
        F.lit(options.group).alias("group_name"),
        "applications",
        "item_keys",
        "rule_keys",
        "prototype_keys",
        "valuemap_names",
        F.create_map(*[x for k, v in macros for x in (F.lit(k), v)]).alias("macros"),
    )


def lint_mib(tree: DataFrame, nodes: DataFrame, items: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Catalogue problems met while converting, one row per (root_oid, oid, check)."""
    typed = nodes.select("oid", "type")
    unmapped = (
        items.select("root_oid", "oid", "value_type")
        .unionByName(prototypes.select("root_oid", "oid", "value_type"))
        .join(typed, "oid", "inner")
        .where(F.col("type").isNotNull() & F.col("value_type").isNull())
        .select("root_oid", "oid", F.lit("unmapped_type").alias("check"))
    )
    tables, cols = _table_columns(tree, nodes)
    table_label = tables.where(~F.col("table_label").contains("Table")).select(
        "root_oid", F.col("table_oid").alias("oid"), F.lit("table_label").alias("check")
    )
    row_label = tables.where(~F.col("row_label").contains("Entry")).select(
        "root_oid", F.col("row_oid").alias("oid"), F.lit("row_label").alias("check")
    )
    with_cols = cols.select("root_oid", "table_oid").distinct()
    no_columns = tables.join(with_cols, ["root_oid", "table_oid"], "left_anti").select(
        "root_oid", F.col("table_oid").alias("oid"), F.lit("no_columns").alias("check")
    )
    collisions = valuemap_collisions(items, prototypes, nodes).select("root_oid", "oid", F.lit("valuemap_collision").alias("check"))
    return unmapped.unionByName(table_label).unionByName(row_label).unionByName(no_columns).unionByName(collisions).distinct()



def connection_fields(options: TemplateOptions, polled: bool = True) -> list[Column]:
    """How an exported object reaches its device: port and credentials, as macros of its template.

    Traps arrive by themselves, so their objects (``polled`` false) have empty fields.
    """
    community = polled and options.snmp_version < 3
    user = polled and options.snmp_version == 3
    level, auth, priv = options.v3_codes() if user else (0, 0, 0)
    fields = {
        "port": "{$SNMP_PORT}" if polled else "",
        "snmp_community": "{$SNMP_COMMUNITY}" if community else "",
        "snmpv3_securityname": "{$SNMP_USER}" if user else "",
        "snmpv3_contextname": "{$SNMP_CONTEXT}" if user else "",
        "snmpv3_authpassphrase": "{$SNMP_AUTHPASS}" if user else "",
        "snmpv3_privpassphrase": "{$SNMP_PRIVPASS}" if user else "",
        "snmpv3_securitylevel": level,
        "snmpv3_authprotocol": auth,
        "snmpv3_privprotocol": priv,
    }
    return [F.lit(value).alias(name) for name, value in fields.items()]


def _plural(frame: DataFrame, fields: list, wrapper: str, element: str, alias: str, sort: list[str]) -> DataFrame:
    """Per root, ``<wrapper><element>...</element>...</wrapper>`` as a struct of an array."""
    grouped = frame.groupBy("root_oid").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(s) for s in sort], F.struct(*fields).alias("_e")))).alias("_l")
    )
    return grouped.select("root_oid", F.struct(F.col("_l._e").alias(element)).alias(alias))


def template_documents(
    templates: DataFrame,
    items: DataFrame,
    trap_items: DataFrame,
    rules: DataFrame,
    prototypes: DataFrame,
    value_maps: DataFrame,
    export_date: str,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """One XML export document per template: ``(root_oid, template_name, xml)``.

    The root element is :data:`EXPORT_ROOT_TAG` with :data:`EXPORT_VERSION`; collections are
    plural tags wrapping singular ones, and elements carry no attributes.
    """
    item_fields = [
        F.col("name"), F.col("item_type").alias("type"), F.col("snmp_oid"), F.col("item_key").alias("key"),
        F.col("value_type"), F.col("units"), F.col("multiplier"), F.col("formula"), F.col("delta"),
        F.col("description"), F.col("status"), F.col("delay"), F.col("history"), F.col("trends"),
        F.struct(F.struct(F.col("application").alias("name")).alias("application")).alias("applications"),
        F.struct(F.col("valuemap").alias("name")).alias("valuemap"), *connection_fields(options),
    ]
    trap_fields = [
        F.col("name"), F.col("item_type").alias("type"), F.lit("").alias("snmp_oid"), F.col("item_key").alias("key"),
        F.col("value_type"), F.lit("").alias("units"), F.lit(0).alias("multiplier"), F.lit("1").alias("formula"),
        F.lit(0).alias("delta"), F.col("description"), F.lit(options.item_status).alias("status"), F.lit(0).alias("delay"),
        F.lit(options.history).alias("history"), F.lit(options.trends).alias("trends"),
        F.struct(F.struct(F.col("application").alias("name")).alias("application")).alias("applications"),
        F.struct(F.lit("").alias("name")).alias("valuemap"), *connection_fields(options, polled=False),
    ]
    all_items = items.select("root_oid", "oid", *item_fields).unionByName(trap_items.select("root_oid", "oid", *trap_fields))
    item_block = _plural(all_items.withColumn("_arcs", arcs(F.col("oid"))), [c for c in all_items.columns if c not in ("root_oid", "oid")], "items", "item", "items", ["_arcs"])
    polling_type = F.lit(SNMP_ITEM_TYPES[options.snmp_version]).alias("type")
    proto = prototypes.select(
        "root_oid", "table_oid", F.col("oid"),
        F.struct(
            F.col("name"), polling_type, F.col("snmp_oid"), F.col("item_key").alias("key"), F.col("value_type"),
            F.col("units"), F.col("multiplier"), F.col("formula"), F.col("delta"),
            F.struct(F.struct(F.col("application").alias("name")).alias("application")).alias("applications"),
            F.struct(F.col("valuemap").alias("name")).alias("valuemap"), *connection_fields(options),
        ).alias("_p"),
    )
    proto_lists = proto.groupBy("root_oid", "table_oid").agg(
        F.sort_array(F.collect_list(F.struct(arcs(F.col("oid")).alias("_a"), F.col("_p")))).alias("_l")
    ).select("root_oid", "table_oid", F.struct(F.col("_l._p").alias("item_prototype")).alias("item_prototypes"))
    rule_rows = rules.join(proto_lists.hint("merge"), ["root_oid", "table_oid"], "left").withColumn("_arcs", arcs(F.col("table_oid")))
    rule_block = _plural(
        rule_rows,
        [F.col("rule_name").alias("name"), polling_type, F.col("expression").alias("snmp_oid"),
         F.col("rule_key").alias("key"), F.col("delay"), F.col("lifetime"), *connection_fields(options), F.col("item_prototypes")],
        "discovery_rules", "discovery_rule", "discovery_rules", ["_arcs"],
    )
    maps = value_maps.groupBy("root_oid", "valuemap_name").agg(
        F.sort_array(F.collect_list(F.struct("value", "newvalue"))).alias("_m")
    ).select("root_oid", "valuemap_name", F.struct(F.col("_m").alias("mapping")).alias("mappings"))
    map_block = _plural(maps, [F.col("valuemap_name").alias("name"), F.col("mappings")], "value_maps", "value_map", "value_maps", ["valuemap_name"])
    # Together the blocks are as large as all documents, so none is sent whole to every task.
    t = (
        templates.join(item_block.hint("merge"), "root_oid", "left")
        .join(rule_block.hint("merge"), "root_oid", "left")
        .join(map_block.hint("merge"), "root_oid", "left")
    )
    macro_list = F.transform(
        F.array_sort(F.map_entries(F.col("macros"))), lambda e: F.struct(e["key"].alias("macro"), e["value"].alias("value"))
    )
    doc = F.struct(
        F.lit(EXPORT_VERSION).alias("version"),
        F.lit(export_date).alias("date"),
        F.struct(F.struct(F.col("group_name").alias("name")).alias("group")).alias("groups"),
        F.struct(
            F.struct(
                F.col("template_name").alias("template"),
                F.col("template_name").alias("name"),
                F.struct(F.struct(F.col("group_name").alias("name")).alias("group")).alias("groups"),
                F.struct(F.transform(F.col("applications"), lambda a: F.struct(a.alias("name"))).alias("application")).alias("applications"),
                F.col("items"),
                F.col("discovery_rules"),
                F.struct(macro_list.alias("macro")).alias("macros"),
            ).alias("template")
        ).alias("templates"),
        F.col("value_maps"),
    )
    xml = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n'),
        F.to_xml(doc, {"rowTag": EXPORT_ROOT_TAG, "nullValue": ""}),
        F.lit("\n"),
    )
    return t.select("root_oid", "template_name", xml.alias("xml"))


# What is read back of every exported object, in the form that from_xml takes.
_OBJECT_XML = """name STRING, type INT, snmp_oid STRING, key STRING, port STRING, snmp_community STRING,
  snmpv3_securityname STRING, snmpv3_contextname STRING, snmpv3_authpassphrase STRING, snmpv3_privpassphrase STRING,
  snmpv3_securitylevel INT, snmpv3_authprotocol INT, snmpv3_privprotocol INT"""
TEMPLATE_XML = f"""templates STRUCT<template: STRUCT<
  items: STRUCT<item: ARRAY<STRUCT<{_OBJECT_XML}>>>,
  discovery_rules: STRUCT<discovery_rule: ARRAY<STRUCT<{_OBJECT_XML},
    item_prototypes: STRUCT<item_prototype: ARRAY<STRUCT<{_OBJECT_XML}>>>>>>,
  macros: STRUCT<macro: ARRAY<STRUCT<macro STRING, value STRING>>>>>"""


def exported_objects(documents: DataFrame, nodes: DataFrame, xml: str = "xml") -> DataFrame:
    """The items, traps, rules and prototypes in template documents, read back from their XML.

    Keeps the other columns of ``documents`` and adds ``kind``, ``oid`` (the
    node's, for a rule its table's) and the fields of the XML elements.  A
    document names a rule's columns only, so ``nodes`` gives their table.
    """
    template = F.from_xml(xml, TEMPLATE_XML)["templates"]["template"]
    read = documents.withColumn("_t", template).drop(xml)
    kept = read.drop("_t").columns
    fields = [f.split()[0] for f in _OBJECT_XML.split(",")]
    each = lambda rows, kind: rows.select(*kept, kind.alias("kind"), *[F.col(f"_o.{f}") for f in fields], "_table")
    first_column = F.regexp_replace(F.get(F.col("_o.item_prototypes.item_prototype"), F.lit(0))["snmp_oid"], PROTOTYPE_INDEX, "")
    no_table = F.lit(None).cast("string").alias("_table")
    items = read.select(*kept, F.explode("_t.items.item").alias("_o"), no_table)
    rules = read.select(*kept, F.explode("_t.discovery_rules.discovery_rule").alias("_o"))
    prototypes = rules.select(*kept, F.explode("_o.item_prototypes.item_prototype").alias("_o"), no_table)
    parents = nodes.select("oid", "parent_oid")
    tables = parents.alias("c").join(parents.alias("r"), F.col("c.parent_oid") == F.col("r.oid")).select(F.col("c.oid").alias("_column"), F.col("r.parent_oid").alias("_table"))
    # Only rules need a table; other objects would all meet in the task of the missing column.
    rules = rules.withColumn("_column", first_column).join(tables, "_column", "left")
    found = (
        each(items, F.when(F.col("_o.type") == TRAP_ITEM_TYPE, F.lit("trap")).otherwise(F.lit("item")))
        .unionByName(each(rules, F.lit("rule")))
        .unionByName(each(prototypes, F.lit("prototype")))
    )
    oid = (
        F.when(F.col("kind") == "rule", F.col("_table"))
        .when(F.col("kind") == "trap", F.replace(F.regexp_extract("key", r"^snmptrap\[\"\\s(.*)\\s\"\]$", 1), F.lit("\\.")  , F.lit(".")))
        .when(F.col("kind") == "item", F.regexp_replace("snmp_oid", r"\.0$", ""))
        .otherwise(F.regexp_replace("snmp_oid", PROTOTYPE_INDEX, ""))
    )
    return found.select(*kept, "kind", oid.alias("oid"), *fields)
