"""URL filter lists matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import table
from quaycast.operators.joins import sized

#: Hosts with path prefixes and what they decide. The longest that fits a URL decides it.
DEFAULT_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Hex digits of the digest that the join runs on; the full digest is compared afterwards.
SHORT_HASH_DIGITS = 8


def url_parts(url) -> dict:
    """Columns for host (lower-cased A-Z) and path of a URL column; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return {"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            "path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)}


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Decide every URL of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains where the URL's path starts with the rule's path. The
    longest host plus path wins, then the longer host, then ``block``. Each URL is expanded into
    its host suffixes and those path prefixes whose length some rule has; expressions meet rules on
    a short hash and are confirmed by the full digest. URLs that no rule fits get ``otherwise``.
    A null URL, or one without ``://``, has empty host and path and fits no rule with a host; rules
    with a null host or path are ignored. Repeated pages give repeated rows; other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns(url_parts("url"))
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("reach"),
        F.col("verdict").alias("decided"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("rule_digest")).distinct()
    rules = rules.withColumn("short", F.substring("rule_digest", 1, SHORT_HASH_DIGITS))
    # At most as many as the longest rule path has characters.
    reaches = F.array(*[F.lit(r.reach) for r in rules.select("reach").distinct().collect()]).cast("array<int>")
    sites = pages.select("host", "path").distinct()
    expanded = sites.select("host", "path", F.posexplode(F.split("host", "[.]")).alias("at", "label")).select(
        "host", "path", F.expr(r"substring_index(host, '.', at - size(split(host, '[.]')))").alias("suffix"),
        F.explode(F.filter(reaches, lambda n: n <= F.length("path"))).alias("reach"))
    expanded = expanded.withColumn(
        "digest", F.sha2(F.concat_ws("\n", "suffix", F.expr("left(path, reach)")), 256)).withColumn(
        "short", F.substring("digest", 1, SHORT_HASH_DIGITS)).drop("reach")
    best = expanded.join(sized(rules), "short").where("digest = rule_digest").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), "host_length", F.col("decided").alias("decided"), "rule")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.decided", F.lit(otherwise)).alias("verdict"), "url")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages"), rules)
