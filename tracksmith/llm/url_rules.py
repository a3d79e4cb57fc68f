"""Allow and block decisions for URLs, carried over redirects and canonical links.

A URL is judged by the longest rule that fits its host and path.  URLs without
a rule take the decision of their aliases: pages linked by redirects and
canonical links form components, and a component with an allowed member is
allowed, one with only blocked members is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, stored
from tracksmith.operators.components import component_roots

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A decision for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """The part between :// and the next /, ? or #, lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part between the host and the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Struct (length, allowed, rule) of the longest fitting rule, or null; allow wins a tie."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict == ALLOW).alias("allowed"),
                            F.lit(r.host + r.path).alias("rule"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,allowed:boolean,rule:string>")


def url_key(url: Column) -> Column:
    """Hash of the URL without scheme, fragment and a last slash, which never lead to another page."""
    return F.xxhash64(url_host(url), F.regexp_replace(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1), "/$", ""))


def resolved(target: Column, base: Column) -> Column:
    """The URL that ``target`` means on the page ``base``, without . and .. in relative paths; null when it is no web address."""
    scheme, site = F.regexp_extract(base, "^[^:/?#]*:", 0), F.regexp_extract(base, "^[^:/?#]*://[^/?#]*", 0)
    path = url_path(base)
    # Path and the rest of the target, from the site's root on.
    whole = (F.when(target.startswith("/"), target)
             .when(target.rlike("^[?]"), F.concat(path, target))
             .otherwise(F.concat(F.coalesce(F.nullif(F.regexp_extract(path, "^.*/", 0), F.lit("")), F.lit("/")), target)))
    parts = F.split(F.regexp_extract(whole, "^/?([^?#]*)", 1), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda out, x: (
        F.when(x == "..", F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0)))).when(x == ".", out).otherwise(F.concat(out, F.array(x)))))
    last = F.when(F.element_at(parts, -1).isin(".", "..") & (F.size(kept) > 0), "/").otherwise("")
    relative = F.concat(site, F.lit("/"), F.array_join(kept, "/"), last, F.regexp_extract(whole, "[?#].*$", 0))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (target == "") | (site == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("#"), base)
            .otherwise(relative))


def page_aliases(pages: DataFrame) -> DataFrame:
    """(src, dst) URLs that a page names as its canonical address or redirects to."""
    tags = F.filter(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*+>"), F.lit(0)),
                    lambda t: t.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b|\bhttp-equiv\s*=\s*["']?refresh\b"""))
    target = F.regexp_extract("tag", r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)\s*([^"'\s>]+)""", 1)
    named = F.col("html").rlike("(?i)canonical|http-equiv")
    return (pages.where(named & F.col("url").isNotNull()).select(F.col("url").alias("src"), F.explode(tags).alias("tag"))
            .select("src", resolved(F.regexp_replace(target, "&amp;", "&"), F.col("src")).alias("dst")).where("dst is not null"))


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``aliases`` holds pairs (src, dst) of URLs that lead to the same page.
    URLs that neither a rule nor an alias decides on are allowed.  A null URL,
    and one without ://, has an empty host and path and no aliases.  Repeated rows and null ids are
    judged like all others; other columns are ignored.
    """
    def judged(df: DataFrame) -> DataFrame:
        parts = df.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
        return parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("key", url_key(F.col("url")))

    complete = [F.contains(F.col(c), F.lit("://")) for c in ("src", "dst", "url")]
    links = stored(aliases.where(complete[0] & complete[1]).select("src", "dst").distinct(), "url_aliases")
    edges = links.select(F.lit(0).cast("long").alias("event_id"), url_key(F.col("src")).alias("src"), url_key(F.col("dst")).alias("dst"))
    roots = component_roots(edges).select(F.col("hit_id").alias("key"), "root")
    # Decisions of every aliased URL, whether or not it has a row of its own.
    ends = judged(links.select(F.explode(F.array("src", "dst")).alias("url")).distinct())
    allowed = (ends.join(roots, "key").groupBy("root").agg(F.max("match.allowed").alias("alias_allowed")))
    by_key = roots.join(allowed, "root").select("key", F.lit(True).alias("complete"), "alias_allowed")
    # Incomplete URLs have no aliases; a key from the page's id keeps them apart.
    page = judged(pages.select("page_id", "url")).withColumn("complete", F.coalesce(complete[2], F.lit(False)))
    page = page.withColumn("key", F.when(F.col("complete"), F.col("key")).otherwise(F.xxhash64("page_id")))
    out = page.join(by_key, ["key", "complete"], "left")
    verdict = F.when(F.coalesce("match.allowed", F.when(F.col("url").isNotNull(), F.col("alias_allowed")), F.lit(True)), ALLOW).otherwise(BLOCK)
    return out.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; aliases come from the pages' own redirects and canonical links."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, page_aliases(pages))
