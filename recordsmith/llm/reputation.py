"""URL filters: listed rules first, then an empirical-Bayes reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.work import lookup, saved

#: Public suffixes of several labels, for callers without a table of their own; a last label is a suffix anyway.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")

#: Standard deviations from the mean to the posterior bound (one-sided, 95%), and the rate it is held against.
BOUND, BAD = 1.645, 0.5

#: Least and most pages that a prior counts for.
LEAST, MOST = 2.0, 200.0

LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule, such as `example.com/en/`, that fits; else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        on, slash, under = rule.partition("/")
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(slash + under)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _domains(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Public suffix and registered domain; a host that is a suffix is its own domain."""
    suffix, domain = F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)
    for labels in range(2, 1 + max((s.count(".") + 1 for s in suffixes), default=1)):
        end = F.substring_index(host, ".", -labels)
        listed = end.isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix, domain = F.when(listed, end).otherwise(suffix), F.when(listed, F.substring_index(host, ".", -labels - 1)).otherwise(domain)
    return suffix, domain


def _strength(rates: DataFrame) -> float:
    """Pages that the level above counts for as a prior, from how far rates scatter about it.

    Of a beta-binomial with mean m and strength k, the variance of a rate over n pages is
    m (1 - m) (1 / n + (1 - 1 / n) / (k + 1)); k is solved from the sums over all groups.
    """
    m, n = F.col("prior"), F.col("pages")
    spread, noise, scale = rates.where("pages > 1").agg(
        F.sum(n * (F.col("bad") / n - m) ** 2), F.sum(m * (1 - m)), F.sum(m * (1 - m) * (n - 1))).first()
    if not scale or spread is None:
        return LEAST
    within = (spread - noise) / scale
    return min(MOST, max(LEAST, 1 / within - 1)) if within > 0 else MOST


def reputations(labelled: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Rate of bad pages of every host, domain and suffix of (host, bad 0/1, null: not labelled).

    Returns level, name, rows, pages (labelled rows), mean, bound. From the top down, each group's rate is
    shrunk to that of the group it is in, by a beta prior as strong as groups of its level are alike, but
    never stronger than what is known of that group: without labels anywhere, nothing is certain.
    `bound` is the lower bound of the posterior, by its standard deviation. Names without a label get
    the rate of the level above.
    """
    suffix, domain = _domains(F.col("host"), suffixes)
    hosts = labelled.groupBy("host").agg(F.count("*").alias("rows"), F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = saved(hosts.withColumns({"suffix": suffix, "domain": domain}), "hosts")
    bad, pages = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    above = None
    levels = []
    for at, level in enumerate(LEVELS):
        keys = list(LEVELS[: at + 1])
        sums = hosts.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if above is None:  # all pages together, seen from a prior of one page that is half bad
            rates = sums.withColumns({"prior": F.lit((bad + 0.5) / (pages + 1)), "known": F.lit(pages + 1.0)})
        else:
            rates = sums.join(above, keys[:-1])
        rates = saved(rates, level)
        k = F.least(F.lit(_strength(rates)), "known")
        a, n = F.col("bad") + F.col("prior") * k, F.col("pages") + k
        mean = a / n
        levels.append(rates.select(F.lit(level).alias("level"), F.col(level).alias("name"), "rows", "pages", mean.alias("mean"),
                                   (mean - BOUND * F.sqrt(mean * (1 - mean) / (n + 1))).alias("bound")))
        above = rates.select(*keys, mean.alias("prior"), n.alias("known"))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def looks_bad(html: str = "html") -> Column:
    """1 when over a tenth of a page's words come with runs of three or more symbols, 0 when fewer do, null without words.

    Scripts, styles, comments and tags are not looked at.
    """
    text = F.regexp_replace(html, r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>", " ")
    text = F.regexp_replace(text, r"&(amp|lt|gt|quot|#\d+);", "&")
    words = F.regexp_count(text, F.lit(r"\S+"))
    noise = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s.]{3,}"))
    return F.when(words > 0, (noise * 10 > words).cast("int"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Allow or block every page (page_id, url) by the longest fitting rule, else by its host.

    `bad` is a page's own outcome: 1, 0 or null where none is known. It gives hosts their reputation; the
    rules don't. A host is blocked when even the lower posterior bound of its rate of bad pages is above
    `BAD`, so one of which nothing is known is allowed. Returns page_id, host, path, rule, verdict, bad_rate
    (the host's mean). A null or malformed URL has an empty host.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), bad.cast("int").alias("bad"))
    hosts = reputations(parts.select("host", "bad"), suffixes).where("level = 'host'")
    named = saved(hosts.select(F.col("name").alias("host"), "rows", F.col("mean").alias("bad_rate"), "bound"), "reputations")
    ruled = parts.drop("bad").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    out = lookup(ruled, named, ["host"], "rows", F.col("page_id"))
    by_host = F.when(F.col("bound") > BAD, "block").otherwise("allow")
    return out.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "bad_rate")
