"""Allow and block urls by host and path rules, as a sort-merge range join.

Reversed and closed by a dot, a host is a key ("org.example.") that begins with the key of every domain above it, so
a rule's host covers an interval of keys, and such intervals nest. Urls and interval ends are
sorted together; at each interval end the active rules change to a known stack, and
a url takes the longest rule of the latest stack that its path fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A to Z); '' if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``example.org`` as ``org.example.``: hosts of a domain sort together, right after the domain itself."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Interval ends of the rules' hosts: key and stack, the rules active from that key on.

    ``rules`` has host, path and verdict (allow or block). Rows without a host or path, or repeated, count once or not at all.
    A host's stack holds its own rules and those of every domain above it.
    """
    clean = rules.select(F.lower("host").alias("host"), "path", "verdict").where("host != '' AND path IS NOT NULL").distinct()
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), "host", "path", "verdict")
    own = clean.groupBy("host").agg(F.collect_list(rule).alias("own"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chains = own.select(F.col("host").alias("below"), F.explode(above).alias("host"))
    stacks = chains.join(own, "host").groupBy("below").agg(F.flatten(F.collect_list("own")).alias("stack"))
    key = host_key(F.col("below"))
    # '/' follows '.' in the order of characters, and no host holds it
    end = F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))
    outer = F.filter("stack", lambda r: r["host"] != F.col("below"))
    ends = F.array(F.struct(key.alias("key"), F.col("stack").alias("stack")), F.struct(end.alias("key"), outer.alias("stack")))
    return stacks.select(F.explode(ends).alias("at")).select("at.key", "at.stack")


def judge_urls(urls: DataFrame, rules: DataFrame, row_id: str = "page_id", url: str = "url", otherwise: str = "allow",
               sweeps: int | None = None) -> DataFrame:
    """Row id, host, path, rule and verdict of every url.

    A rule fits its host and all subdomains if the url's path starts with the rule's; the longest fitting rule (host and path
    together) decides. Without one, rule is null and the verdict is ``otherwise``. A null url, or one without ``://``, has
    an empty host and path. Urls are dealt by a hash to ``sweeps`` sorted runs (default: the session's shuffle partitions), each of which
    also gets the interval ends; so a host with a third of all urls is spread like any other,
    and no rule list has to fit in memory.
    """
    sweeps = sweeps or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = rule_stacks(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), "key", F.lit(0).alias("kind"), "stack")
    rows = urls.select(F.col(row_id).alias("id"), F.col(url).alias("url"))
    rows = rows.select(F.pmod(F.xxhash64("id", "url"), F.lit(sweeps)).cast("int").alias("sweep"), "id",
                       url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.select("sweep", host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), "id", "host", "path")
    order = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.unionByName(ends, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(order))
    fitting = F.filter("active", lambda r: F.col("path").startswith(r["path"]))
    best = swept.where("kind = 1").select("id", "host", "path", F.array_max(fitting).alias("best"))
    return best.select(F.col("id").alias(row_id), "host", "path", F.concat("best.host", "best.path").alias("rule"),
                       F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
