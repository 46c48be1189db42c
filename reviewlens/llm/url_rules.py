"""URL filtering by rules that are looked up through their rarest literal token.

A blocklist may hold millions of rules, and running them all on every URL is
out of the question.  Each rule therefore names literal tokens that every URL
it fits must hold, and is filed under the one that is rarest among the URLs at
hand.  URLs look up their own tokens, and only the rules found that way run
their regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``, as written; empty for null or without ``://``."""
    return _part(url, 2)


def _tokens(text: Column) -> Column:
    """Distinct runs of ASCII letters and digits, lower-cased."""
    return F.array_distinct(F.filter(F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+"), lambda t: t != ""))


def host_rules(rules: DataFrame) -> DataFrame:
    """Rules for hosts with all their subdomains, from ``host``, ``path`` (a prefix) and ``verdict``.

    The longer rule has the higher rank.  A path's last token may continue in
    the URL, so it is no literal token unless something follows it.
    """
    name = F.concat("host", "path")
    return rules.select(
        name.alias("rule"),
        F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "host", "path", F.lit(r"\E")).alias("pattern"),
        F.array_union(_tokens(F.col("host")), _tokens(F.regexp_replace("path", "[A-Za-z0-9]+$", ""))).alias("tokens"),
        F.length(name).alias("rank"),
        "verdict",
    )


def word_rules(words: DataFrame, verdict: str = "block") -> DataFrame:
    """Rules for URLs with a ``word`` (lower-case letters and digits) as a token, at rank 0."""
    return words.select(
        F.col("word").alias("rule"),
        F.concat(F.lit("(?i)(?<![a-z0-9])"), "word", F.lit("(?![a-z0-9])")).alias("pattern"),
        F.array("word").alias("tokens"),
        F.lit(0).alias("rank"),
        F.lit(verdict).alias("verdict"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``rank`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``rule``, ``pattern`` (searched in host and path), ``tokens``,
    ``rank`` and ``verdict``, as ``host_rules`` and ``word_rules`` make them; a
    rule without tokens is never looked up.  The fitting rule of highest rank
    decides, ties go to the first by name, and a URL that none fits gets
    ``default`` with a null rule.  Repeated rows keep their own result rows.
    """
    address = F.concat(url_host(F.col(url)), url_path(F.col(url)))
    urls = pages.select(address.alias("address")).filter("address <> ''").distinct()
    spread = urls.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
    literals = rules.select("rule", "pattern", "rank", "verdict", F.explode("tokens").alias("token"))
    common = spread.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = (
        literals.join(common, "token", "left")
        .groupBy("rule", "pattern", "rank", "verdict")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), F.col("token"))).alias("token"))
    )
    fitting = spread.join(rarest, "token").filter(F.expr("address rlike pattern"))
    judged = fitting.groupBy("address").agg(
        F.min_by(F.struct("rule", "rank", "verdict"), F.struct(-F.col("rank"), F.col("rule"), F.col("verdict"))).alias("by")
    )
    rows = pages.select(
        F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), address.alias("address")
    )
    return rows.join(judged, "address", "left").select(
        F.col("key").alias(key), "host", "path", "by.rule", "by.rank", F.coalesce("by.verdict", F.lit(default)).alias("verdict")
    )
