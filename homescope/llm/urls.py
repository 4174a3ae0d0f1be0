"""Allow and block decisions for urls, carried over to their aliases.

A url is judged by the longest rule that fits its host and path. Urls that
redirect to each other or name each other as canonical are one page under
several addresses, so a url without a rule takes the decision of its aliases:
it is blocked if a rule blocks one of them, unless a rule explicitly allows
another. Everything here is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.components import connected_components
from homescope.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The address in a canonical link (either order of attributes) and in an immediate client-side redirect.
_ADDRESS = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
CANONICAL = (r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref" + _ADDRESS,)
REDIRECT = (r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl" + _ADDRESS,)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``rule, rule_host, rule_path, allow`` from pairs like ``("block", "example.com/en/")``."""
    rows = [(rule, rule.partition("/")[0], "/" + rule.partition("/")[2], verdict == "allow") for verdict, rule in rules]
    return spark.createDataFrame(rows, "rule string, rule_host string, rule_path string, allow boolean")


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target``: the canonical link and the redirect that each page declares, as whole urls.

    Addresses without a host are taken relative to the page. Pages without
    html, a url or such an element give no row.
    """
    html, url = F.col(html_col), F.col(url_col)
    found = [F.nullif(F.regexp_extract(html, p, 1), F.lit("")) for p in CANONICAL + REDIRECT]
    links = (pages.where(html.rlike("(?i)canonical|http-equiv")).select(url.alias("source"), F.explode(F.array(*found)).alias("to"))
             .where("source IS NOT NULL AND to IS NOT NULL"))
    site = F.regexp_extract("source", r"^(?s:.*?)://[^/?#]*", 0)
    folder = F.regexp_extract("source", r"^(?s:.*?)://[^/?#]*(?:[^?#]*/)?", 0)
    to = F.regexp_replace("to", "&amp;", "&")
    whole = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
             .when(to.startswith("/"), F.concat(site, to))
             .otherwise(F.concat(folder, F.when(folder.endswith("/") & (folder != F.concat(site, F.lit(""))), F.lit(""))
                                 .otherwise(F.lit("/")), to)))
    return links.select("source", _without_dots(whole).alias("target"))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken; none leads above the host."""
    site, rest = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0), F.regexp_extract(url, r"(?s)[?#].*$", 0)
    steps = F.split(path_of(url), "/")
    up = lambda taken: F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda taken, step: F.when(
        step == "..", up(taken)).when(step == ".", taken).otherwise(F.concat(taken, F.array(step))))
    folder = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.when(url.rlike(r"/\.\.?(?:[/?#]|$)"), F.concat(site, F.array_join(taken, "/"), folder, rest)).otherwise(url)


def _fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, best`` for the places that a rule fits: the longest rule, allowing ones first among equals."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    best = F.max(F.struct(F.length("rule").alias("size"), "allow", "rule")).alias("best")
    return (places.select("host", "path", F.explode(suffixes).alias("rule_host")).join(rules, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path"))).groupBy("host", "path").agg(best))


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow`` or ``block``).

    ``links`` has ``source`` and ``target`` urls. Urls that differ in scheme,
    query or fragment only are one place. A url without a rule or a judged
    alias is allowed; so are null urls and texts that are no url, which have an
    empty host and path. Columns of ``pages`` with the names of results are
    replaced.
    """
    results = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*results).withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    place = lambda url: F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    links = stored(links.select(place("source").alias("a"), place("target").alias("b"))
                   .where("a.host != '' AND b.host != '' AND a != b").distinct(), "aliases")
    places = pages.select("host", "path").union(links.select("a.*")).union(links.select("b.*")).distinct()
    ruled = stored(_fitting_rules(places.where("host != ''"), rules), "ruled")
    node = lambda c: F.xxhash64(f"{c}.host", f"{c}.path")
    roots = connected_components(links.select(node("a").alias("a"), node("b").alias("b")))
    named = ruled.select(F.xxhash64("host", "path").alias("node"), "best.allow").join(roots, "node")
    blocked = named.groupBy("root").agg(F.max("allow").alias("allowed")).where("NOT allowed").select("root")
    ends = links.select(F.explode(F.array("a", "b")).alias("p")).select("p.*").distinct()
    tainted = (ends.withColumn("node", F.xxhash64("host", "path")).join(roots, "node").join(blocked, "root")
               .select("host", "path", F.lit(True).alias("alias_blocked")))
    judged = ruled.join(tainted, ["host", "path"], "full")
    return (pages.join(judged, ["host", "path"], "left")
            .withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.when(F.coalesce("best.allow", ~F.col("alias_blocked"), F.lit(True)), "allow")
                        .otherwise("block"))
            .select(*[c for c in pages.columns if c not in results], *results))
