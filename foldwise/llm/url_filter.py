"""Block and allow rules for page addresses, carried over to their aliases.

A rule names a host and the start of a path. Pages that no rule fits take the verdict
of the pages they are equivalent to: spellings of one address, and addresses tied by
redirects or canonical links, found as connected components of the link graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.storage import stored
from foldwise.sources.tables import read_table

ADDRESS = "://([^/?#]*)([^?#]*)"
CANONICAL_LINK = "(?i)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>"
REFRESH = "(?i)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>"
TARGET = "(?i)\\b(?:href|url)\\s*=\\s*[\"']?\\s*([^\"'\\s>]+)"

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """One spelling for the usual variants of an address: no scheme, ``www.`` or ``m.``,
    query, fragment, ``.html`` or closing slash. A query is kept where the path is only
    a script, as it then names the page. Null where there is no host."""
    path = F.regexp_replace(path_of(url), "(/index)?(\\.html?)?/*$", "")
    query = F.when(path.rlike("\\.(php|cgi|aspx?|jsp)$"), F.regexp_extract(url, "(\\?[^#]*)", 1)).otherwise("")
    host = F.regexp_replace(host_of(url), "^(www|m)\\.(?=.*\\.)", "")
    return F.when(host != "", F.concat(host, path, query))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule (verdict, host, path start) that fits the
    host or a parent domain of it; null if none does. Of equally long rules, allow wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def resolved(target: Column, url: Column) -> Column:
    """The full address of a link target on the page ``url``. Null if the target is empty;
    targets with a scheme of their own stay as they are."""
    own, rest = F.regexp_extract(target, "^([^?#]*)", 1), F.regexp_extract(target, "^[^?#]*(.*)", 1)
    path = F.when(own == "", path_of(url)).when(own.startswith("/"), own).otherwise(
        F.concat(F.coalesce(F.nullif(F.regexp_extract(path_of(url), "^(.*/)", 1), F.lit("")), F.lit("/")), own))
    # "." and ".." name folders; as the last part they leave a closing slash.
    parts = F.split(F.regexp_replace(path, "(/\\.\\.?)$", "$1/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    return (F.when(target == "", None).when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .otherwise(F.concat(F.lit("http://"), host_of(url), F.array_join(kept, "/"), rest)))


def declared_links(pages: DataFrame) -> DataFrame:
    """Addresses ``src, dst`` tied by canonical links and refresh redirects in the pages' HTML."""
    tags = F.concat(*[F.regexp_extract_all("html", F.lit(tag), F.lit(0)) for tag in (CANONICAL_LINK, REFRESH)])
    return (pages.select("url", F.explode(tags).alias("tag"))
            .select(F.col("url").alias("src"), resolved(F.regexp_extract("tag", TARGET, 1), F.col("url")).alias("dst")))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).

    Returns ``page_id, host, path, rule, verdict``. The longest fitting rule decides. Where
    none fits, the page takes its aliases' verdict: allow if a rule allows any of them,
    else block if a rule blocks any, else allow. Aliases count whether or not they are among
    the pages. ``redirects`` may add known redirects as
    ``src, dst`` addresses. A null url, or one without ``://``, has an empty host and path,
    no aliases and the verdict allow. Repeated rows are judged alike; further columns are
    ignored.
    """
    url = F.col("url")
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), plain_address(url).alias("address"))
              .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    links = declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("src", "dst"))
    links = stored(links.dropna().distinct(), "links")
    component = stored(connected_components(links.select(plain_address(F.col("src")).alias("src"), plain_address(F.col("dst")).alias("dst"))), "aliases")

    end = F.col("end")
    ends = (links.select(F.explode(F.array("src", "dst")).alias("end"))
            .select(plain_address(end).alias("address"), fitting_rule(host_of(end), path_of(end), rules).alias("found")))
    votes = (judged.select("address", "found").union(ends).where("found IS NOT NULL AND address IS NOT NULL").groupBy("address")
             .agg(F.min("found.verdict").alias("vote"))  # "allow" comes before "block"
             .join(component.withColumnRenamed("node", "address"), "address", "left"))
    group_votes = votes.where("component IS NOT NULL").groupBy("component").agg(F.min("vote").alias("vote"))
    tied = component.join(group_votes, "component").select(F.col("node").alias("address"), "vote")
    alone = votes.where("component IS NULL").select("address", "vote")
    return (judged.join(tied.union(alone), "address", "left")
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "vote", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every crawled page under the standing rules."""
    return filter_urls(read_table(spark, folder, "pages"), RULES)
