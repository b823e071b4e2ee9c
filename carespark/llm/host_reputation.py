"""URL filter: fixed rules, and for all other pages the reputation of their host.

The reputation is an empirical-Bayes estimate of the share of bad pages. Labelled pages
are counted by host, registered domain and suffix. Each level's share is a beta-binomial
posterior whose prior is the level above, counted without the group itself, so that a
host with few labels is judged by its neighbours and one with many by its own pages. A
page is blocked if the share of its host is above a limit even at its lower bound.

Counts are combined before every shuffle, and what joins the pages is one row per host.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.tables import stored, table

# Names that stand before a country's own ending to form a suffix, as in example.co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]
BAD_SHARE = 0.5  # a host whose share of bad pages is surely above it is blocked
DEVIATIONS = 2.0  # how many standard deviations the lower bound lies below the estimate
# Bounds of the correlation of pages of one group: priors that weigh as much as between
# 1 and 10,000 labelled pages.
CORRELATION = (1e-4, 0.5)


class Rule(NamedTuple):
    """A verdict for the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url and for one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain of a host and its suffix; a numeric address is its own domain.

    User names, ports and a final dot don't count.
    """
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.get(labels, F.size(labels) - 1)) == 2) & F.get(labels, F.size(labels) - 2).isin(SECOND_LEVEL)
    last = lambda count: F.when(country, F.substring_index(name, ".", -count - 1)).otherwise(F.substring_index(name, ".", -count))
    numeric = name.rlike(r"^[\d.]+$|^\[")
    return F.when(numeric, name).otherwise(last(2)), F.when(numeric, "").otherwise(last(1))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in ordered]
    none = F.lit(None).cast("string")
    texts = [F.when(fit, r.host + r.path) for fit, r in zip(fits, ordered)]
    verdicts = [F.when(fit, r.verdict) for fit, r in zip(fits, ordered)]
    return F.coalesce(*texts, none), F.coalesce(*verdicts, none)


def _shrunk(groups: DataFrame, level: str, above: str | None) -> DataFrame:
    """``groups`` with the prior of each ``level`` and the weight of that prior in pages.

    The prior is the posterior mean of the level above without the group's own pages.
    The weight follows from how much more the groups differ than chance explains.
    """
    n, bad = F.col(f"{level}_n"), F.col(f"{level}_bad")
    others, bad_others = F.col(f"{above}_n") - n, F.col(f"{above}_bad") - bad
    weight = F.col(f"{above}_weight") if above != "all" else F.lit(2.0)
    prior = F.col(f"{above}_prior") if above != "all" else F.lit(0.5)
    groups = groups.withColumn(f"{level}_prior", (bad_others + weight * prior) / (others + weight))
    p = F.col(f"{level}_prior")
    once = groups if level == "host" else groups.select(*{"suffix", level}, n, bad, p).distinct()
    chance = n * p * (1 - p)
    excess = F.try_divide(F.sum((bad - n * p) ** 2 - chance), F.sum(chance * (n - 1)))
    least, most = map(F.lit, CORRELATION)
    correlation = F.least(F.greatest(F.coalesce(excess, least), least), most)
    return groups.join(F.broadcast(once.agg((1 / correlation - 1).alias(f"{level}_weight"))))  # a single row


def reputations(pages: DataFrame) -> DataFrame:
    """Per ``host`` of ``pages`` (host, bad): labelled pages, bad ones, ``bad_share`` and its lower bound.

    ``bad`` is null for pages without a label. A host without labelled pages has the
    share of its domain, and with no labels at all every share is one half.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = pages.groupBy("host").agg(F.count("bad").alias("host_n"), F.count_if("bad").alias("host_bad"))
    groups = stored(hosts.select("*", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    keys = {"domain": ["suffix", "domain"], "suffix": ["suffix"], "all": []}
    for level, below in (("domain", "host"), ("suffix", "domain"), ("all", "suffix")):
        totals = groups.groupBy(*keys[level]).agg(
            F.sum("host_n").alias(f"{level}_n"), F.sum("host_bad").alias(f"{level}_bad")
        )
        groups = groups.join(totals, keys[level]) if keys[level] else groups.join(F.broadcast(totals))
    groups = stored(groups, "host-counts")
    for level, above in (("suffix", "all"), ("domain", "suffix"), ("host", "domain")):
        groups = _shrunk(groups, level, above)
    a = F.col("host_bad") + F.col("host_prior") * F.col("host_weight")
    total = F.col("host_n") + F.col("host_weight")
    share = a / total
    bound = F.greatest(share - DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1)), F.lit(0.0))
    return groups.select(
        "host", F.col("host_n").alias("labelled"), F.col("host_bad").alias("bad"), share.alias("bad_share"), bound.alias("bound")
    )


def judge(
    pages: DataFrame, known: DataFrame, rules: Sequence[Rule] = RULES, limit: float = BAD_SHARE
) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and the reputation of the host in ``known``.

    A null url or one without ``://`` has an empty host and path; such pages are one host
    of their own. Hosts that ``known`` lacks are allowed. Repeated rows are each judged;
    other columns of ``pages`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    found = F.when(F.col("bound") > limit, "block").otherwise("allow")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed.join(known.select("host", "bad_share", "bound"), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, found).alias("verdict"), "bad_share", "bound"
    )


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``host`` of each of ``pages`` and ``bad``: whether the document it shows is labelled poor or toxic.

    A page shows the document whose number ends its path. A document with several labels
    is bad if one of them says so. ``bad`` is null without a number or a label for it.
    """
    host, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/(\d{1,18})(?:/|\.html?)?$", 1).try_cast("long")
    # Pages without a number get a key that no document has, each its own, and so spread over all tasks.
    key = F.coalesce(number, -1 - F.monotonically_increasing_id())
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    outcomes = (
        labels.where("doc_id >= 0 AND (quality IS NOT NULL OR toxic IS NOT NULL)")
        .groupBy(F.col("doc_id").alias("number"))
        .agg(F.max(bad).alias("bad"))
    )
    return pages.select(host.alias("host"), key.alias("number")).join(outcomes, "number", "left").drop("number")


def run_judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the urls of all ``pages``, with the outcomes that ``labels`` gives for their documents."""
    pages = table(spark, data_dir, "pages")
    known = reputations(labelled_pages(pages, table(spark, data_dir, "labels")))
    # Written, the table has a known size: Spark broadcasts it only while it is small.
    return judge(pages, stored(known, "host-reputations"))
