"""Judging urls by rules on hosts and paths, and by the reputation of hosts.

Reputation comes from pages with a known outcome.  Outcome counts are shrunk
through beta-binomial priors: the rate over all pages is the prior of a
suffix, a suffix that of its registered domains, and a domain that of its
hosts.  How strongly each level is shrunk follows from how much its members
differ.  A host is blocked when even the lower bound of its posterior rate of
bad pages is above the limit, so hosts with little evidence stay allowed.  A
host without any outcome gets the rate of the nearest level that has some.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import stored

# Second-level labels under which names are registered in some countries.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest fitting rule of a short list, or null.

    A rule ``host/path`` fits its host and all subdomains where the url's path
    starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    labels = F.split(host, r"\.")
    second = (F.size(labels) > 2) & F.element_at(labels, -2).isin(*SECOND_LEVEL) & (F.length(F.element_at(labels, -1)) == 2)
    domain = F.when(second, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return domain, F.when(second, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def reputation(outcomes: DataFrame, host: str = "host", bad: str = "bad", spread: float = 1.645) -> DataFrame:
    """``(level, name, pages, bad_rate, bad_at_least)`` from pages with known outcomes.

    ``level`` is ``host``, ``domain`` or ``suffix``, or ``all`` for the one row
    over all pages.  ``outcomes`` has a row per page; rows without a host or an
    outcome of 0 or 1 are left out.  ``bad_at_least`` lies ``spread`` standard
    deviations under the posterior mean of a host.  Above the level of hosts it
    is meant for a host without outcomes, so it allows for how much the members
    of each level below differ.
    """
    domain, suffix = levels(F.col(host))
    hosts = stored(outcomes.where(F.col(bad).isin(0, 1) & (F.col(host) != ""))
                   .groupBy(F.col(host).alias("host")).agg(F.count("*").alias("pages"), F.sum(bad).alias("bad"))
                   .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    whole = suffixes.agg(F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    pages, found = whole.first()
    overall = (found + 1) / (pages + 2)
    of_suffix, of_domain, of_host = (prior_weight(level, overall) for level in (suffixes, domains, hosts))

    def rated(level: str, members: DataFrame, name: Column, prior: Column, weight: float, below: list[float]) -> DataFrame:
        rate = (F.col("bad") + weight * prior) / (F.col("pages") + weight)
        scatter = 1 / (F.col("pages") + weight + 1) + sum(1 / (w + 1) for w in below)
        return members.select(F.lit(level).alias("level"), name.alias("name"), "pages", rate.alias("bad_rate"),
                              (rate - spread * F.sqrt(rate * (1 - rate) * scatter)).alias("bad_at_least"))

    def under(members: DataFrame, level: str, above: DataFrame) -> DataFrame:
        return members.join(above.select(F.col("name").alias(level), F.col("bad_rate").alias("prior")), level)

    top = rated("all", whole.where("pages > 0"), F.lit(""), F.lit(0.5), 2.0, [of_suffix, of_domain, of_host])
    by_suffix = rated("suffix", suffixes, F.col("suffix"), F.lit(overall), of_suffix, [of_domain, of_host])
    by_domain = rated("domain", under(domains, "suffix", by_suffix), F.col("domain"), F.col("prior"), of_domain, [of_host])
    by_host = rated("host", under(hosts, "domain", by_domain), F.col("host"), F.col("prior"), of_host, [])
    return by_host.unionByName(by_domain).unionByName(by_suffix).unionByName(top)


def prior_weight(level: DataFrame, overall: float, least: float = 1.0, most: float = 1000.0) -> float:
    """How many pages the prior of a level counts for, by the method of moments.

    Members that differ no more than chance allows get the largest weight.
    """
    chance = overall * (1 - overall)
    row = level.agg(F.count("*"), F.sum("pages"), F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - overall, 2))).first()
    members, pages, squares = row[0], float(row[1] or 0), float(row[2] or 0)
    if pages <= members:
        return most
    between = (squares - members * chance) / (pages - members)
    return most if between <= 0 else min(max(chance / between - 1, least), most)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], known: DataFrame, url: str = "url",
               max_bad_rate: float = 0.25) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Without one, a page is blocked when its
    host's rate of bad pages is above ``max_bad_rate`` beyond doubt.  A host
    without known outcomes is judged by its registered domain, else by its
    suffix, else by all pages; a page without a host is allowed.  ``known``
    comes from ``reputation``.  A column of ``pages`` with the name of a new one
    is replaced.
    """
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = stored(known, "reputation")
    domain, suffix = levels(F.col("host"))
    sites = pages.select(host.alias("host")).where("host <> ''").distinct().withColumns({"domain": domain, "suffix": suffix})
    for level in ("host", "domain", "suffix"):
        sites = sites.join(known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("bad_at_least").alias(f"by_{level}")), level, "left")
    rest = known.where("level = 'all'").first()
    at_least = F.coalesce("by_host", "by_domain", "by_suffix", F.lit(rest.bad_at_least if rest else None))
    blocked = sites.where(at_least > max_bad_rate).select(F.col("host").alias("_blocked"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                         F.when(F.col("_blocked").isNotNull(), F.lit("block")), F.lit("allow"))
    return judged.join(blocked, F.col("host") == F.col("_blocked"), "left").withColumn("verdict", by_rule).drop("_blocked")
