"""Judge web addresses by rules on a host, its subdomains and the start of a path.

With its labels reversed, a host sorts right before its subdomains, so a rule
covers an interval of hosts.  Addresses and rules are range-partitioned and
sorted together, separately for each path that rules name.  A sweep over them
carries the stack of nested rules that the last rule passed opened; those whose
interval has ended are popped, and what is left covers the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written

# (host, path, verdict); a rule covers the host, its subdomains and all paths that start so.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def sort_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a zero character."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\0"), F.lit("\0"))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: list[tuple[str, str, str]] = RULES,
    default: str = "allow",
) -> DataFrame:
    """The longest rule that covers each address, and its verdict.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path; NULL if
    none covers the address) and ``verdict``.  Of rules of one length the one
    with the longer host wins.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pages = pages.select(F.col(id_col).alias("page_id"), F.translate(host, upper, upper.lower()).alias("host"), path.alias("path"))
    distinct = pages.select("host", "path").distinct()

    table = spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string")
    table = table.withColumn("key", sort_key(F.col("rule_host"))).dropDuplicates(["rule_path", "key"])
    # A rule's stack: itself and the rules that enclose it, all of one path.
    outer = table.select("rule_path", F.col("key").alias("outer_key"), F.struct("key", "rule_host", "verdict").alias("outer_rule"))
    stacks = table.join(outer, "rule_path").filter(F.startswith("key", "outer_key"))
    stacks = stacks.groupBy("rule_path", "key").agg(F.array_sort(F.collect_list("outer_rule")).alias("stack"))

    paths = sorted({rule[1] for rule in rules})
    fitting = F.filter(F.array(*map(F.lit, paths)), lambda p: F.startswith("path", p))
    asked = distinct.select("host", "path", F.explode(fitting).alias("rule_path")).withColumn("key", sort_key(F.col("host")))
    events = asked.unionByName(stacks, allowMissingColumns=True)
    # The path is part of the order so that one busy host can spread over partitions.
    order = ["rule_path", "key", "path"]
    events = events.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    events = written(events, "addresses")

    opened = "CASE WHEN stack IS NOT NULL THEN struct(rule_path, stack) END"
    swept = events.withColumn(
        "last", F.expr(f"last({opened}, true) OVER (PARTITION BY part ORDER BY rule_path, key, path NULLS FIRST)")
    )
    # What the partitions before opened: one row per partition.
    ends = events.groupBy("part").agg(F.max_by(F.expr(opened), F.when(F.col("stack").isNotNull(), F.struct("rule_path", "key"))).alias("end"))
    carried = ends.select(
        "part", F.expr("last(end, true) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)").alias("carried")
    )
    swept = swept.filter("stack IS NULL").join(F.broadcast(carried), "part", "left")
    last = F.coalesce("last", "carried")
    open_rules = F.filter(last["stack"], lambda rule: F.startswith("key", rule["key"]) & (last["rule_path"] == F.col("rule_path")))
    top = F.element_at(F.when(F.size(open_rules) > 0, open_rules), -1)
    covering = swept.select("host", "path", "rule_path", top.alias("top")).filter("top IS NOT NULL")
    name = F.concat("top.rule_host", "rule_path")
    longest = F.max(F.struct(F.length(name), F.length("top.rule_host"), name.alias("rule"), F.col("top.verdict").alias("verdict")))
    judged = covering.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.verdict")
    result = pages.join(written(judged, "addresses"), ["host", "path"], "left")
    return result.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
