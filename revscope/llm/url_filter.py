"""Allow and block rules for web pages that follow redirects and canonical links.

Pages that redirect to each other or name the same canonical address are one
page under several addresses. A block therefore holds for all of them, unless an
explicit rule allows one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.graph import connected_components
from revscope.llm.words import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name a campaign and not a page.
TRACKING = r"(?i)(utm_[a-z]+|gclid|fbclid)=[^&]*&?"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host in ASCII lower case, path and query; all empty for a null url or one without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def address(url: Column) -> Column:
    """What identifies a page: its url without scheme, fragment and tracking parameters."""
    host, path, query = split_url(url)
    kept = F.rtrim(F.regexp_replace(query, TRACKING, ""), F.lit("&"))
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept))))


def resolve(link: Column, url: Column) -> Column:
    """The full url of a link that stands in the page `url`."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?)://", 1), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"(?s)[?#].*", 0)
    own = split_url(url)[1]
    folder = F.when(path.startswith("/"), "").otherwise(F.regexp_extract(own, r"(?s)^.*/", 0))
    # A last step of one or two dots names a folder.
    steps = F.split(F.regexp_replace(F.regexp_replace(F.concat(folder, path), r"(^|/)(\.\.?)$", "$1$2/"), "^/", ""), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    ))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(path == "", F.concat(site, own, rest)).otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"), rest))
    )


def _link(html: Column, tag: str, attribute: str) -> Column:
    """What the first such tag points to, as written; empty without one."""
    return F.regexp_replace(F.regexp_extract(F.regexp_extract(html, tag, 0), attribute, 1), "&amp;", "&")


def page_aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirects and canonical links as (from_url, to_url), read from each page's markup."""
    canonical = _link(F.col(html), r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = _link(F.col(html), r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?is)\burl\s*=\s*['\"]?([^\"'\s>]+)")
    links = pages.where(F.col(url).isNotNull()).select(F.col(url).alias("from_url"), F.explode(F.array(canonical, refresh)).alias("link")).where("link <> ''")
    return links.select("from_url", resolve(F.col("link"), F.col("from_url")).alias("to_url"))


def _fits(rule: str, host: Column, path: Column) -> Column:
    name, slash, start = rule.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def _judge(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):  # later ones are longer and win
        fits = _fits(text, host, path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], aliases: DataFrame | None = None, url: str = "url", key: str = "page_id") -> DataFrame:
    """Judge every page by the longest rule that fits, else by the pages that it is an alias of.

    rules is a short list of (verdict, host/path start), such as ("block",
    "example.org/ads/"); it fits the host, its subdomains and paths that begin so,
    and `allow` wins a tie. aliases has from_url and to_url, which need not be pages. A
    page without a rule is blocked if one of its aliases is blocked by rule and none
    is allowed by rule; else it is allowed. Returns key, host, path, rule, verdict and
    alias_group (null for a page without aliases). A null url has no host, path,
    rule or alias and is allowed. Every input row gives a row.
    """
    host, path, _ = split_url(F.col(url))
    split = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.xxhash64(address(F.col(url))).alias("_node"), address(F.col(url)).isNull().alias("_none"))
    rule, verdict = _judge(rules, F.col("host"), F.col("path"))
    judged = split.select("*", rule.alias("rule"), verdict.alias("_ruled"))
    if aliases is None:
        return judged.select(key, "host", "path", "rule", F.coalesce("_ruled", F.lit("allow")).alias("verdict"), F.lit(None).cast("bigint").alias("alias_group"))
    node = lambda of: F.when(address(F.col(of)).isNotNull(), F.xxhash64(address(F.col(of))))
    groups = stored(connected_components(aliases.select(node("from_url").alias("a"), node("to_url").alias("b"))), "alias-groups")
    known = judged.join(groups, (F.col("_node") == F.col("node")) & ~F.col("_none"), "left").drop("node", "_node", "_none")
    # Every address of a group counts, also one that is no page here. The least verdict is allow, if any of them has it.
    ends = aliases.select(F.explode(F.array("from_url", "to_url")).alias("end"))
    host, path, _ = split_url(F.col("end"))
    ruled = ends.select(node("end").alias("node"), _judge(rules, host, F.when(path == "", "/").otherwise(path))[1].alias("_ruled")).where("node is not null and _ruled is not null").distinct()
    grouped = ruled.join(groups, "node").groupBy(F.col("component").alias("_group")).agg(F.min("_ruled").alias("_least"))
    return known.join(grouped, F.col("component") == F.col("_group"), "left").select(
        key, "host", "path", "rule", F.coalesce("_ruled", "_least", F.lit("allow")).alias("verdict"), F.col("component").alias("alias_group")
    )
