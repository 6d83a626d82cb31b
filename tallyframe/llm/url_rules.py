"""Judging URLs by rules for hosts and paths, with a sort-merge range join.

A host's labels are reversed and followed by the path, so everything that a rule covers shares
the rule's key as a prefix and lies in one interval of the sorted keys.  Rules and URLs are
sorted together.  The last rule before a URL carries the stack of rules that enclose it, and the
deepest of these whose interval still holds the URL is the one that fits.  Rules also fit
subdomains, so a URL is looked up once for each of its host's parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.layout import deal_ranges
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Host, path and verdict.
CRAWL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Stands between host and path in a key, and sorts before every other character.
END_OF_HOST = "\0"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url_col: str) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty when it is null or has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``key, stack`` per rule: itself and all rules that enclose it, the widest first.

    Of rules with one host and path, a blocking one wins.
    """
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(END_OF_HOST), "path")
    rule = F.struct(key.alias("key"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    single = rules.groupBy(lower_ascii(F.col("host")).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    keyed = cut_lineage(single.select(key.alias("key"), rule.alias("enclosing"), "path"))
    ends = F.sequence(F.length("key") - F.length("path"), F.length("key"))
    prefixes = keyed.select("key", F.explode(F.transform(ends, lambda n: F.left("key", n))).alias("prefix"))
    found = prefixes.join(keyed.select(F.col("key").alias("prefix"), "enclosing"), "prefix")
    return found.groupBy("key").agg(F.sort_array(F.collect_list("enclosing")).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``urls`` with the added columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains
    where the URL's path starts with the rule's; the longest rule wins, then the one with the
    longer host.  A URL that no rule fits, a null one among them, gets a null rule and
    ``default``.  Columns of these names in ``urls`` are replaced.
    """
    host, path = url_parts(url_col)
    added = ("host", "path", "rule", "verdict")
    parted = urls.withColumn("_host", host).withColumn("_path", path).drop(*added)
    addresses = parted.select("_host", "_path").distinct()
    stacks = cut_lineage(rule_stacks(rules))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.reverse(F.split("_host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    looked_up = addresses.select("_host", "_path", F.explode(parents).alias("parent")).select(
        F.concat("parent", F.lit(END_OF_HOST), "_path").alias("key"), F.lit(1).alias("place"), "_host", "_path"
    )
    # A rule sorts before the URLs with its own key; the host spreads URLs that share a key.
    order = ["key", "place", "_host", "_path"]
    swept = deal_ranges(looked_up.unionByName(stacks.withColumn("place", F.lit(0)), allowMissingColumns=True), order)
    lasts = swept.where("place = 0").groupBy("_range").agg(F.max_by("stack", "key").alias("_last"))
    ranges = swept.select("_range").distinct().join(lasts, "_range", "left")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    entering = ranges.select("_range", F.last("_last", ignorenulls=True).over(earlier).alias("_entering"))
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = swept.withColumn("_stack", F.last("stack", ignorenulls=True).over(so_far)).where("place = 1")
    active = F.filter(F.coalesce("_stack", "_entering"), lambda r: F.startswith(F.col("key"), r["key"]))
    fitting = stacked.join(F.broadcast(entering), "_range").withColumn("_rule", F.try_element_at(active, F.lit(-1)))
    strength = F.struct(F.length("_rule.rule"), "_rule.host_length")
    judged = fitting.where("_rule IS NOT NULL").groupBy("_host", "_path").agg(F.max_by("_rule", strength).alias("_rule"))
    joined = join_dimension(parted, cut_lineage(judged), ["_host", "_path"], "left")
    return joined.select(
        *[c for c in urls.columns if c not in added],
        F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"),
    )


def pages_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's host, path, and verdict by ``CRAWL_RULES``."""
    rows = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in CRAWL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {rows} AS rules(host, path, verdict)")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
