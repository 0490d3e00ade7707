"""Allow or block web pages by rules and by the reputation of their hosts.

Pages that a rule decides are labelled outcomes. From these, a host's share of blocked pages is
estimated by empirical Bayes: the counts of a host are shrunk towards those of its registered domain,
the domain's towards its suffix, and the suffix's towards all pages. Each level's prior is a beta
distribution whose strength is fitted to how much the shares of that level vary. A page without a
rule is blocked only if even the lower bound of its host's share is above a limit. A host without
labelled pages is judged by its domain, or else its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import materialize
from panelspark.sources.tables import read_table

# Rules of the form host/path; the host also stands for its subdomains.
ALLOW = ("com/", "www.example.com/en/")
BLOCK = ("example.com/en/", "net/es/", "net/fr/")
# Suffixes of two labels under which domains are registered; pass others where they matter.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "com.cn", "co.za")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first '://' up to '/', '?', '#' or the end, A-Z lower-cased; else ''."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' without a '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule that fits a page, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_levels(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """(registered domain, suffix) of a host; a host of one label is both itself."""
    two, three = F.substring_index(host, ".", -2), F.substring_index(host, ".", -3)
    long = two.isin(*long_suffixes)
    return F.when(long, three).otherwise(two), F.when(long, two).otherwise(F.substring_index(host, ".", -1))


def _shrunk(level: DataFrame, parent: str) -> DataFrame:
    """``level`` (n, bad, and the parent's mean) with the beta posterior of each row as a and b.

    The prior's strength is n0 in Beta(mean * n0, (1 - mean) * n0), by the method of moments: the
    less the shares of a level differ beyond chance, the stronger it is. Rows with an ``n`` of 0 have
    no share to fit and get the prior itself.
    """
    share, mean = F.col("bad") / F.col("n"), F.col(parent)
    spread = F.sum(F.col("n") * (share - mean) ** 2 - mean * (1 - mean))
    scale = F.sum((F.col("n") - 1) * mean * (1 - mean))
    between = F.least(F.greatest(spread / F.when(scale > 0, scale), F.lit(0.001)), F.lit(0.5))
    strength = level.where("n > 0").agg(F.coalesce(1 / between - 1, F.lit(1.0))).first()[0]
    return (level.withColumn("a", F.col("bad") + mean * strength)
            .withColumn("b", F.col("n") - F.col("bad") + (1 - mean) * strength)
            .withColumn("mean", F.col("a") / (F.col("a") + F.col("b"))))


def host_reputation(outcomes: DataFrame, margin: float = 1.645,
                    long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> DataFrame:
    """(host, domain, suffix, n, n_bad, bad_share, bad_bound) for the hosts of ``outcomes``.

    ``outcomes`` holds one row per host with its labelled pages ``n``, which may be 0, and how many of
    them are ``bad``. ``bad_bound`` is the posterior mean less ``margin`` standard deviations. Hosts
    under a suffix without any labelled page are left out.
    """
    domain, suffix = host_levels(F.col("host"), long_suffixes)
    hosts = outcomes.withColumn("domain", domain).withColumn("suffix", suffix)
    bad, n = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).where("n > 0").withColumn("all_mean", F.lit((bad + 1) / (n + 2))), "all_mean")
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*counts)
                      .join(suffixes.select("suffix", F.col("mean").alias("suffix_mean")), "suffix"), "suffix_mean")
    found = _shrunk(hosts.join(domains.select("domain", F.col("mean").alias("domain_mean")), "domain"), "domain_mean")
    a, b = F.col("a"), F.col("b")
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return found.select("host", "domain", "suffix", "n", F.col("bad").alias("n_bad"), F.col("mean").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("mean") - margin * deviation).alias("bad_bound"))


def judge_pages(pages: DataFrame, allow: tuple[str, ...] = ALLOW, block: tuple[str, ...] = BLOCK,
                limit: float = 0.5, margin: float = 1.645, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_bound) for every row of ``pages``.

    The longest fitting rule decides. Without one, a page is blocked if its host's ``bad_bound`` is
    above ``limit``; a host under a suffix without labelled pages has none and is allowed, as is a page
    without a readable url. Repeated rows are pages of their own. ``long_suffixes`` are the suffixes of two
    labels, such as co.uk, under which domains are registered.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), (*allow, *block)))
    outcomes = materialize(ruled.groupBy("host").agg(
        F.count("rule").alias("n"), F.count(F.when(F.col("rule").isin(*block), 1)).alias("bad")))
    known = host_reputation(outcomes, margin, long_suffixes).select("host", "bad_bound")
    verdict = (F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("bad_bound") > limit, "block").otherwise("allow"))
    return (ruled.join(known, "host", "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_bound"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may enter the corpus, by rule or else by its host's reputation."""
    return judge_pages(read_table(spark, data_dir, "pages"))
