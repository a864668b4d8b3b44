"""URL rules looked up by token, in DataFrame functions alone.

A rule is a regular expression together with literal tokens that every URL it fits must
contain. Each rule is filed under the one of its tokens that is rarest among the URLs.
The tokens of a URL fetch the rules filed under them, and only those run their
expression. Rules without a literal are filed under the empty token, which every URL has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_TOKEN = "[^a-z0-9]+"

# Sites by host and path; the longest that fits decides.
SITE_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

# Kinds of pages unfit for a text corpus, for URLs that no site rule fits.
PATTERN_RULES_SQL = r"""
SELECT * FROM VALUES
  ('gambling', array('casino'), r'^[^/]*\bcasino\b'),
  ('betting', array('bets'), r'^[^/]*\bbets\b'),
  ('pharmacy spam', array('pills'), r'^[^/]*\bpills\b'),
  ('advertising', array('ads'), r'^[^/]*\bads\b'),
  ('sign-in page', array('login'), r'/login\b'),
  ('shopping cart', array('cart'), r'/cart\b')
AS rules(name, tokens, pattern)
"""


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_union(F.array(F.lit("")), F.split(F.lower(address), NOT_TOKEN))


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules (name, tokens, pattern, verdict, priority) from sites (host, path, verdict).

    A site rule fits its host and all subdomains where the path starts with the rule's;
    a longer rule has priority. A path's last token may go on in the URL, so it is no
    literal unless a separator ends it.
    """
    whole = F.concat("host", F.regexp_replace("path", "[A-Za-z0-9]+$", ""))
    return sites.select(
        F.concat("host", "path").alias("name"),
        F.array_remove(F.split(F.lower(whole), NOT_TOKEN), "").alias("tokens"),
        F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "host", "path", F.lit(r"\E")).alias("pattern"),
        "verdict",
        (F.length("host") + F.length("path")).alias("priority"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row (page_id, host, path, rule, verdict, priority) per page: the fitting rule of highest
    priority (of equal ones the last by name) and its verdict, or null and ``otherwise``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has the columns that
    :func:`site_rules` returns, and its size is left to Spark, which broadcasts it only
    while it is small. Null URLs and URLs without ``://`` have an empty host and path.
    Repeated rows give repeated results.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    found = urls.select("row", "page_id", "host", "path", F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = found.join(wanted, "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    filed = (
        rules.select("*", F.explode_outer("tokens").alias("token"))
        .join(seen, "token", "left")
        .groupBy("name", "pattern", "verdict", "priority")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), F.coalesce("token", F.lit("")).alias("token")))["token"].alias("token"))
    )
    fits = F.rlike(F.concat("host", "path"), "pattern")
    best = F.max(F.when(fits, F.struct("priority", F.col("name").alias("rule"), "verdict")))
    judged = found.join(filed, "token", "left").groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    return judged.select("page_id", "host", "path", "best.rule", verdict, "best.priority")


def default_rules(spark: SparkSession) -> DataFrame:
    """The site rules, and below them the pattern rules, which block."""
    patterns = spark.sql(PATTERN_RULES_SQL).withColumns({"verdict": F.lit("block"), "priority": F.lit(0)})
    return site_rules(spark.sql(SITE_RULES_SQL)).unionByName(patterns)
